"""JDBC source and sink for a price table in a relational database."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set

from marketbars.functions.columns import any_of
from marketbars.schemas import MESSAGE_ID

_DEFAULT_OPTIONS = {"batchsize": "10000", "fetchsize": "10000", "numPartitions": "16"}
# Candidate partition columns for parallel reads, most evenly distributed first.
_PARTITION_COLUMNS = (("seq", "bigint"), ("msg_offset", "bigint"), ("date", "date"))
_NUM_OFFSET_RANGES = 64


@dataclass(frozen=True)
class JdbcTable:
    """A database table accessed through Spark's JDBC data source.

    `options`, such as `user` and `password`, are passed through unchanged. `numPartitions` sets the
    number of read connections and caps write connections. Callers that deduplicate rows themselves
    should set `keep_repeats` to avoid a shuffle on all columns.
    """

    url: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    keep_repeats: bool = False
    _untried: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def append(self, df: DataFrame, label: str | None = None) -> None:
        """Append rows, creating the table on the first write.

        `label` identifies a streaming micro-batch, which may already be fully or partially written.
        To keep replays idempotent, only messages missing from the table are inserted. Once a batch
        is entirely new, subsequent batches are too, so they skip the lookup until a failure occurs.
        """
        is_new = not label or label in self._untried
        self._untried.discard(label)
        if not is_new:
            self._write(df.limit(0))
            existing_ids_df = self._stored_ids(df)
            is_new = existing_ids_df.isEmpty()
        self._write(
            df
            if is_new
            else df.join(existing_ids_df, [*MESSAGE_ID], "anti")[df.columns]
        )
        stream_id, _, batch_id = (label or "").rpartition("-")
        if is_new and batch_id.isdigit():
            self._untried.add(f"{stream_id}-{int(batch_id) + 1}")

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table in parallel, with predicate pushdown and column pruning.

        A write task retried after committing inserts its rows again, so messages are deduplicated
        on read unless `keep_repeats` is set.
        """
        df = self._scan(spark, **self._split_options(spark))
        has_message_ids = set(MESSAGE_ID) <= set(df.columns)
        return df.distinct() if has_message_ids and not self.keep_repeats else df

    def _stored_ids(self, batch_df: DataFrame) -> DataFrame:
        """Return existing message IDs within the batch's offsets, using a few range predicates."""
        partition_group = col("msg_partition") % _NUM_OFFSET_RANGES
        offset_ranges_df = batch_df.groupBy(partition_group.alias("group")).agg(
            collect_set("msg_partition").alias("partitions"),
            F.min("msg_offset").alias("low"),
            F.max("msg_offset").alias("high"),
        )
        in_offset_range = any_of(
            col("msg_partition").isin(row.partitions)
            & col("msg_offset").between(row.low, row.high)
            for row in offset_ranges_df.collect()
        )
        return (
            self._scan(batch_df.sparkSession)
            .filter(in_offset_range)
            .select(*MESSAGE_ID)
        )

    def _split_options(self, spark: SparkSession) -> dict[str, str]:
        """Build JDBC options for a range-partitioned read, unless the caller has set them."""
        dtypes = self._scan(spark).dtypes
        partition_column = next(
            (name for name, dtype in _PARTITION_COLUMNS if (name, dtype) in dtypes),
            None,
        )
        if partition_column is None or "partitionColumn" in self.options:
            return {}
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        quoted_column = dialect.quoteIdentifier(partition_column)
        bounds_query = f"(SELECT MIN({quoted_column}) AS lo, MAX({quoted_column}) AS hi FROM {self.name}) bounds"
        low, high = self._scan(spark, dbtable=bounds_query).first()
        if low is None:
            return {}
        return {
            "partitionColumn": partition_column,
            "lowerBound": str(low),
            "upperBound": str(high),
        }

    def _settings(self) -> dict[str, str]:
        return {
            **_DEFAULT_OPTIONS,
            **self.options,
            "url": self.url,
            "dbtable": self.name,
        }

    def _scan(self, spark: SparkSession, **options: str) -> DataFrame:
        return spark.read.format("jdbc").options(**self._settings() | options).load()

    def _write(self, df: DataFrame) -> None:
        df.write.format("jdbc").options(**self._settings()).mode("append").save()
