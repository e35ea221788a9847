"""Run streaming queries that write each micro-batch with foreachBatch."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from marketbars.session import resolve_output_dir
from marketbars.sources.files import Folder
from marketbars.sources.tables import FolderTable

# Takes a micro-batch and its commit label, which is stable across replays of that batch.
BatchWriter = Callable[[DataFrame, str], None]

# Trigger interval for long-running streams. Every micro-batch adds commits.
INTERVAL_SETTING = "spark.marketbars.streaming.interval"
DEFAULT_INTERVAL = "30 seconds"

# State is never evicted, so use RocksDB to keep it off the JVM heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def resolve_stream_folder(
    spark: SparkSession, out_dir: str | None, job_signature: str
) -> str:
    """Resolve and claim the folder for a stream's tables and checkpoint.

    A folder claimed by another job is rejected, because resuming from its checkpoint would
    silently skip rows. `job_signature` must include every parameter that affects the state.
    """
    folder = resolve_output_dir(spark, out_dir)
    Folder(spark, folder).claim(job_signature)
    return folder


def run_stream(
    stream_df: DataFrame, write_batch: BatchWriter, folder: str, follow: bool = False
) -> None:
    """Call `write_batch` on each micro-batch, resuming from the checkpoint in `folder`.

    Blocks until all available data is processed or, with `follow`, until the query is stopped. If
    no data arrives, `write_batch` is called with an empty batch so its tables are still created.
    """
    spark = stream_df.sparkSession
    has_written = False

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal has_written
        # The query ID is tied to the checkpoint, so a new stream never reuses a commit label.
        write_batch(
            batch_df,
            f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}-{batch_id}",
        )
        has_written = True

    interval = spark.conf.get(INTERVAL_SETTING, DEFAULT_INTERVAL)
    trigger = {"processingTime": interval} if follow else {"availableNow": True}
    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode("update")
        .trigger(**trigger)
        .option("checkpointLocation", f"{folder}/checkpoint")
    )
    with _apply_state_defaults(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not has_written:
        write_batch(spark.createDataFrame([], stream_df.schema).limit(0), "empty")


def run_aggregation(
    aggregated_df: DataFrame,
    table: FolderTable,
    folder: str,
    follow: bool = False,
    then: BatchWriter | None = None,
) -> None:
    """Append each micro-batch's updated aggregates to `table` and pass the commit to `then`.

    Evaluating a batch updates the state store, so each batch is evaluated exactly once, even when
    it is a replay that has already been committed.
    """
    spark = aggregated_df.sparkSession

    def write_batch(updates_df: DataFrame, commit_label: str) -> None:
        if table.holds(spark, commit_label):
            updates_df.write.format("noop").mode("append").save()
        else:
            table.append(updates_df, commit_label)
        if then:
            then(table.read_commit(spark, commit_label), commit_label)

    run_stream(aggregated_df, write_batch, folder, follow)


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which a query copies on start."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
