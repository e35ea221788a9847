"""Hot key handling for rows duplicated so often, id included, that they overload a single task.

Such duplicates come from crawler retries and from failed fetches that have neither id nor text.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    least,
    lit,
    sequence,
    sqrt,
)

from marketbars.llm.rows import ROW_KEY
from marketbars.session import get_shuffle_partitions

UNIQUE_ROW_KEY = [*ROW_KEY, "repeat"]

_MAX_HOT_KEYS = 1 << 15
_MIN_HOT_KEY_ROWS = 1000


@dataclass(frozen=True)
class Floods:
    """Hot row keys. Each accounts for more than 1/32,768 of all rows, which bounds their number."""

    keys: pa.Table

    @classmethod
    def of(cls, df: DataFrame) -> "Floods":
        """Detect hot keys by row count. The input is scanned twice and should be materialized."""
        threshold = max(df.count() / _MAX_HOT_KEYS, _MIN_HOT_KEY_ROWS)
        hot_keys = df.groupBy(*ROW_KEY).count().filter(col("count") > threshold)
        return cls(hot_keys.select(*ROW_KEY).toArrow())

    def thinned(self, df: DataFrame) -> DataFrame:
        """Deduplicate rows with a hot key, leaving all other rows unchanged."""
        if not len(self.keys):
            return df
        return self._join(df, "anti").union(self._join(df, "semi").distinct())

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add a `repeat` column: a zero-based index within each hot key, and 0 for other rows.

        Hot key rows are counted and then regenerated in blocks spread across tasks, so the
        numbering does not depend on the input partitioning.
        """
        zero = lit(0).cast("long")
        if not len(self.keys):
            return df.withColumn("repeat", zero)
        last = col("count") - 1
        size = ceil(sqrt("count"))
        first = col("first")
        hot_rows = (
            self._join(df, "semi")
            .groupBy(*df.columns)
            .count()
            .withColumn("first", explode(sequence(zero, last, size)))
            .repartition(get_shuffle_partitions(df.sparkSession), *ROW_KEY, first)
            .withColumn(
                "repeat", explode(sequence(first, least(first + size - 1, last)))
            )
            .drop("count", "first")
        )
        return self._join(df, "anti").withColumn("repeat", zero).unionByName(hot_rows)

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            broadcast(df.sparkSession.createDataFrame(self.keys)), ROW_KEY, how
        )
