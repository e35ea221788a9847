"""Deterministic range partitioning and sorting, with shards balanced by weight, not row count.

`repartitionByRange` draws a new random sample for every plan, so its partitions cannot be used for
reproducible file names, or be counted in one job and assigned offsets in the next.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    from_json,
    get,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from marketbars.llm import arrays
from marketbars.session import cached

SHARD_BITS = 15
_MIN_SHARDS = 8
_SAMPLES_PER_SHARD = 32


@dataclass(frozen=True)
class Ranges:
    """Contiguous ranges over a key of long columns. Each splitter is an inclusive upper bound."""

    key: Sequence[str]
    splitters: Sequence[dict[str, int]]

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], weight: Column, shard_weight: int
    ) -> "Ranges":
        """Compute ranges of about `shard_weight` each, targeting between 8 and 32,768 ranges.

        Splitters are quantiles of a hash-based sample that selects keys in proportion to their
        total row weight. The sample has about 32 keys per range, regardless of the row count.
        """
        with cached(df.groupBy(*key).agg(F.sum(weight).alias("weight"))) as weights:
            total = weights.agg(F.sum("weight")).first()[0] or 0
            n_shards = min(
                max(math.ceil(total / shard_weight), _MIN_SHARDS), 1 << SHARD_BITS
            )
            step = lit(max(1, total // (n_shards * _SAMPLES_PER_SHARD)))
            sampled_keys = weights.filter(pmod(xxhash64(*key), step) < col("weight"))
            sample = sampled_keys.withColumn(
                "weight", greatest("weight", step)
            ).toArrow()
        if not len(sample):
            return cls(key, [])
        sample = sample.sort_by([(name, "ascending") for name in key])
        cumsum = np.cumsum(sample["weight"].to_numpy())
        idx = np.unique(
            np.searchsorted(cumsum, np.arange(1, n_shards) * (cumsum[-1] / n_shards))
        )
        return cls(key, sample.select([*key]).take(idx).to_pylist())

    def __len__(self) -> int:
        return len(self.splitters) + 1

    def shard(self) -> Column:
        """Return each row's shard index, found by binary search over the splitters."""
        fields = ", ".join(f"{name}: bigint" for name in self.key)
        splitters = from_json(
            lit(json.dumps(self.splitters)), f"array<struct<{fields}>>"
        )
        steps = array(
            *(lit(1 << bit) for bit in reversed(range(len(self).bit_length())))
        )

        def advance(index: Column, step: Column) -> Column:
            exceeds_splitter = get(splitters, index + step - 1) < struct(*self.key)
            return when(exceeds_splitter, index + step).otherwise(index)

        return aggregate(steps, lit(0), advance)

    def sort(self, df: DataFrame, *tiebreakers: str | Column) -> DataFrame:
        """Add `shard`, create one partition per shard, and sort each by key and `tiebreakers`."""
        sharded = df.withColumn("shard", self.shard()).repartitionById(
            len(self), "shard"
        )
        return sharded.sortWithinPartitions(*self.key, *tiebreakers)

    def starts(self, sharded: DataFrame, size: Column) -> np.ndarray:
        """Return each shard's start offset: the sum of `size` over all preceding shards."""
        sizes = np.zeros(len(self), np.int64)
        for shard, total in sharded.groupBy("shard").agg(F.sum(size)).collect():
            sizes[shard] = total
        return arrays.offsets(sizes)[:-1]
