"""Spark session setup and helpers for checkpointing, caching and partitioning."""

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs more than running a small job.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_TASKS_PER_SPLIT = 8


def build_session(
    app_name: str = "marketbars", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master and sizing come from `conf` or spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SPARK_CONF, **(conf or {})}).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="marketbars-"))
    return sc.getCheckpointDir()


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return `out_dir`, defaulting to a unique path under the checkpoint directory."""
    return (
        out_dir or f"{get_checkpoint_dir(spark).rstrip('/')}/marketbars-{uuid4().hex}"
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage so that it survives executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse across actions and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count, for explicitly repartitioning compute-bound stages.

    Adaptive query execution would otherwise coalesce their small partitions into too few tasks.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition input that is expensive to parse if the scan would leave most cores idle.

    Large inputs already have enough splits and are not shuffled. For small inputs, the partition
    count is capped so that a large cluster does not write thousands of tiny files.
    """
    num_splits = df.rdd.getNumPartitions()
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism, _TASKS_PER_SPLIT * num_splits
    )
    return df.repartition(num_tasks) if 0 < 2 * num_splits <= num_tasks else df
