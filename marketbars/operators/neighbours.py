"""Approximate nearest-neighbour search over symbols, by correlation of their return profiles.

An all-pairs comparison is too expensive, so the search uses random projection trees. Each tree
splits the profiles into small buckets (the `cell` column) with random hyperplanes, and only
profiles in the same bucket are compared. Similar profiles are rarely separated in every tree. An
oversized bucket is split again through its centroid, so even a highly correlated market yields
small buckets, and no profile is ever dropped from a tree.

Identical profiles cannot be split, so they are deduplicated by hash (the `shape` column) first.
"""

import itertools
import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    inline,
    lit,
    log2,
    pandas_udf,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from marketbars.functions.vectors import subtract, mean_vector
from marketbars.operators.kernels import register_pickle_by_value
from marketbars.operators.skew import salted_join
from marketbars.session import checkpoint, get_shuffle_partitions

NUM_NEIGHBOURS = 5
MIN_CORRELATION = 0.7

_BUCKET_SIZES = (128, 2048)
_MISS_PROBABILITY = 0.01


def find_nearest_neighbours(
    profiles: DataFrame,
    num_neighbours: int = NUM_NEIGHBOURS,
    min_correlation: float = MIN_CORRELATION,
    bucket_size: int | None = None,
) -> DataFrame:
    """Return up to `num_neighbours` neighbours per symbol with their exact correlation.

    The search is approximate, so a few neighbours may be missed.
    """
    register_pickle_by_value()
    profile_hash = unhex(sha2(col("profile").cast("string"), 256))
    hashed_profiles = checkpoint(
        profiles.select("symbol", "profile", profile_hash.alias("shape"))
    )
    # Keep one extra match, since every symbol also matches itself.
    top_n = num_neighbours + 1
    distinct_profiles = (
        _top_n_per_profile(hashed_profiles, [col("symbol")], top_n)
        .groupBy("shape", "profile")
        .agg(collect_list("symbol").alias("symbols"))
    )
    matches = (
        _assign_buckets(distinct_profiles, min_correlation, bucket_size)
        .repartition(get_shuffle_partitions(profiles.sparkSession), "cell")
        .groupBy("cell")
        .applyInPandas(
            lambda bucket: _top_matches_in_bucket(bucket, top_n, min_correlation),
            "shape binary, symbols array<string>, correlation double",
        )
        .select("shape", explode("symbols").alias("neighbour"), "correlation")
        .groupBy("shape", "neighbour")
        .agg(F.max("correlation").alias("correlation"))
    )
    top_matches = (
        _top_n_per_profile(matches, [desc("correlation"), col("neighbour")], top_n)
        .groupBy("shape")
        .agg(collect_list(struct("place", "neighbour", "correlation")).alias("best"))
    )
    non_self_matches = F.filter(
        sort_array("best"), lambda match: match["neighbour"] != col("symbol")
    )
    return (
        salted_join(hashed_profiles.drop("profile"), top_matches, ["shape"], ["symbol"])
        .select("symbol", inline(F.slice(non_self_matches, 1, num_neighbours)))
        .drop("place")
    )


def _top_n_per_profile(
    df: DataFrame, order_cols: list[Column], top_n: int
) -> DataFrame:
    """Keep the `top_n` rows per profile hash. Each task limits its own rows before the shuffle."""
    row_num = row_number().over(Window.partitionBy("shape").orderBy(*order_cols))
    return df.withColumn("place", row_num).where(col("place") <= top_n)


def _assign_buckets(
    profiles: DataFrame, min_correlation: float, bucket_size: int | None
) -> DataFrame:
    """Return one row per distinct profile and tree, with its bucket ID in `cell`."""
    num_profiles, num_dims = profiles.agg(count("*"), F.max(size("profile"))).first()
    bucket_size = bucket_size or int(
        np.clip(8 * math.sqrt(num_profiles), *_BUCKET_SIZES)
    )
    centroid = mean_vector(col("profile"), num_dims or 1)
    tree_ids = sequence(
        lit(1), lit(_required_tree_count(num_profiles / bucket_size, min_correlation))
    )
    pending = profiles.withColumn("tree", explode(tree_ids)).withColumn(
        "cell", xxhash64("tree")
    )
    assigned = []
    for depth in itertools.count():
        num_planes = ceil(log2(2 * count("*") / bucket_size))
        oversized = checkpoint(
            pending.groupBy("cell")
            .agg(num_planes.alias("planes"), centroid.alias("centre"))
            .where(col("planes") > 1)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, assigned, pending).drop("tree")
        if depth > 0:
            assigned.append(
                salted_join(
                    pending, oversized, ["cell"], ["shape"], "anti", num_profiles
                )
            )
        pending = checkpoint(
            salted_join(
                pending, oversized, ["cell"], ["shape"], largest_key=num_profiles
            )
            .withColumn("cell", xxhash64("cell", _hyperplane_hash(depth)))
            .drop("planes", "centre")
        )


def _required_tree_count(num_buckets: float, min_correlation: float) -> int:
    """Return the tree count that makes missing a pair at `min_correlation` unlikely."""
    same_side_prob = 1 - math.acos(min(min_correlation, 0.99)) / math.pi
    split_prob = (
        1 - same_side_prob ** math.ceil(math.log2(2 * num_buckets))
        if num_buckets > 1
        else 0
    )
    return math.ceil(
        math.log(_MISS_PROBABILITY) / math.log(max(split_prob, _MISS_PROBABILITY))
    )


def _hyperplane_hash(depth: int) -> Column:
    """Hash a profile to one sign bit per random hyperplane through its bucket's centroid."""

    @pandas_udf("bigint")
    def compute_sign_bits(
        tree_ids: pd.Series, num_planes: pd.Series, centred: pd.Series
    ) -> pd.Series:
        vectors = np.stack(centred)
        bit_values = 1 << np.arange(num_planes.max())
        bits = np.zeros(len(tree_ids), dtype=np.int64)
        for tree_id, row_indices in tree_ids.groupby(tree_ids).indices.items():
            rng = np.random.default_rng([tree_id, depth])
            normals = rng.standard_normal((len(bit_values), vectors.shape[1]))
            bits[row_indices] = (vectors[row_indices] @ normals.T > 0) @ bit_values
        return pd.Series(bits % (1 << num_planes.to_numpy()))

    return compute_sign_bits("tree", "planes", subtract(col("profile"), col("centre")))


def _top_matches_in_bucket(
    bucket: pd.DataFrame, top_n: int, min_correlation: float
) -> pd.DataFrame:
    """Return each profile's `top_n` matches within one bucket, including ties."""
    profiles = np.stack(bucket["profile"])
    correlations = np.minimum(profiles @ profiles.T / profiles.shape[1], 1.0)
    kth = max(len(bucket) - top_n, 0)
    thresholds = np.maximum(
        np.partition(correlations, kth, axis=1)[:, [kth]], min_correlation
    )
    query_idx, match_idx = np.nonzero(correlations >= thresholds)
    return pd.DataFrame(
        {
            "shape": bucket["shape"].to_numpy()[query_idx],
            "symbols": bucket["symbols"].to_numpy()[match_idx],
            "correlation": correlations[query_idx, match_idx],
        }
    )
