"""Streaming deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in its first micro-batch. For use with `run_aggregation`.

    Streaming `dropDuplicates` would shuffle every duplicate of a row to the same task, whereas an
    aggregation combines them map-side first. The state tracks the timestamps of the first and
    latest batches containing the row, which are equal only when the row is new.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
