"""Helpers for joins and aggregations on skewed keys."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
)

from marketbars.functions.columns import all_not_null
from marketbars.session import get_shuffle_partitions

SALT = "_salt"
_MIN_ROWS_PER_SALT = 100
_SPLITS_PER_TASK = 4
_MAX_UNSALTED_ROWS = 1000


def salt_hot_keys(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
) -> tuple[DataFrame, DataFrame]:
    """Add a `SALT` column to both sides so that a join on key and salt is balanced across tasks.

    `skewed_df` may have any number of rows per key; `lookup_df` must have a bounded number. The
    target bucket size divides `skewed_df` into a few equal buckets per shuffle task. A key that
    exceeds one bucket is hot: it gets one salt per bucket, its rows are distributed by the hash of
    `salt_by`, and its `lookup_df` rows are replicated to every salt. Other keys get a single salt.

    There are fewer hot keys than buckets at any data size, which bounds both the broadcast and the
    replication. Hot keys are collected eagerly so that both sides use the same list.
    """
    num_buckets = _SPLITS_PER_TASK * get_shuffle_partitions(skewed_df.sparkSession)
    key_counts = skewed_df.filter(all_not_null(*join_keys)).groupBy(*join_keys).count()
    bucket_size = greatest(
        skewed_df.agg(count("*")).scalar() / num_buckets, lit(_MIN_ROWS_PER_SALT)
    )
    salts_needed = ceil(col("count") / bucket_size).cast("int").alias("_salts")
    hot_keys_df = key_counts.select(*join_keys, salts_needed).filter("_salts > 1")
    hot_keys = hot_keys_df.toArrow()

    def add_salt_count(df: DataFrame) -> DataFrame:
        if not len(hot_keys):
            return df.withColumn("_salts", lit(1))
        salt_counts_df = df.sparkSession.createDataFrame(hot_keys, hot_keys_df.schema)
        return df.join(broadcast(salt_counts_df), [*join_keys], "left")

    num_salts = coalesce("_salts", lit(1))
    # Null keys never match, so their rows can be spread across all buckets.
    row_salt = pmod(
        F.hash(*salt_by),
        when(all_not_null(*join_keys), num_salts).otherwise(num_buckets),
    )
    exploded_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        add_salt_count(skewed_df).withColumn(SALT, row_salt).drop("_salts"),
        add_salt_count(lookup_df).withColumn(SALT, exploded_salts).drop("_salts"),
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
    largest_key: int | None = None,
) -> DataFrame:
    """Compute `skewed_df.join(lookup_df, join_keys, how)` with hot keys salted across tasks.

    `largest_key` is a known upper bound on rows per key. A small bound skips hot key detection.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"A {how} join would repeat the copied side's unmatched rows")
    if largest_key is not None and largest_key <= _MAX_UNSALTED_ROWS:
        return skewed_df.join(lookup_df, [*join_keys], how)
    skewed_df, lookup_df = salt_hot_keys(skewed_df, lookup_df, join_keys, salt_by)
    return skewed_df.join(lookup_df, [*join_keys, SALT], how).drop(SALT)


def salted_fanout_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    salt_by: Sequence[str],
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run a salted inner join at full parallelism, for outputs far larger than their inputs.

    The result retains `SALT` and stays partitioned by key and salt. `prepare` is applied to
    `lookup_df` just before the join, where operations per key and salt need no extra shuffle.
    """
    num_partitions = get_shuffle_partitions(skewed_df.sparkSession)
    salted_dfs = salt_hot_keys(skewed_df, lookup_df, join_keys, salt_by)
    skewed_df, lookup_df = (
        df.repartition(num_partitions, *join_keys, SALT) for df in salted_dfs
    )
    return skewed_df.join(
        prepare(lookup_df) if prepare else lookup_df, [*join_keys, SALT]
    )


def in_hot_share(df: DataFrame, key_cols: Sequence[str]) -> Column:
    """Return a predicate for rows whose key may have too many rows for a single task.

    Keys are hashed into a few buckets per shuffle task, and a bucket is hot if it exceeds twice
    the expected size. Counting buckets instead of keys keeps the shuffle minimal and bounds the
    collected result. Keys in the same bucket as a hot key are also treated as hot.
    """
    num_buckets = _SPLITS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    bucket = pmod(F.hash(*key_cols), lit(num_buckets))
    sizes = dict(df.groupBy(bucket).count().collect())
    expected_size = max(sum(sizes.values()) / num_buckets, _MIN_ROWS_PER_SALT)
    return bucket.isin(
        [bucket_id for bucket_id, size in sizes.items() if size > 2 * expected_size]
    )
