"""Jobs that process the daily-series vendor's responses."""

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators import bars, reconcile
from marketbars.session import cached, resolve_output_dir
from marketbars.sources import daily_series
from marketbars.sources.inputs import Source, read_bars, read_responses
from marketbars.sources.tables import FolderTable


def cast_vendor_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Parse valid responses into typed daily bars without writing any output."""
    return daily_series.to_bars(read_responses(spark, source)).drop("fetched_at")


def daily_series_ingest(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Validate the vendor's responses and load the valid ones as typed bars.

    Every response goes either to `vendor_bars` or, with a reason, to `rejected_responses`.
    """
    folder = resolve_output_dir(spark, out_dir)
    with cached(read_responses(spark, source)) as responses:
        _quarantine(responses, folder)
        vendor_bars = daily_series.to_bars(responses).drop("fetched_at")
        return FolderTable(f"{folder}/vendor_bars").replace(vendor_bars)


def route_bad_payloads(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Return responses that yield no bars, with the rejection reason and the vendor's note.

    Also writes them, including their bodies, to `rejected_responses`.
    """
    rejected_df = _quarantine(
        read_responses(spark, source), resolve_output_dir(spark, out_dir)
    )
    return rejected_df.select("response_id", "symbol", "reason", "note")


def merge_daily_series(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert the vendor's bars into the stored bars by symbol and date.

    Writes the merged `bars` and the `rejected_responses`. The merge is idempotent.
    """
    folder = resolve_output_dir(spark, out_dir)
    with cached(read_responses(spark, source)) as responses:
        _quarantine(responses, folder)
        merged_df = reconcile.merge(
            read_bars(spark, source), daily_series.to_bars(responses)
        )
        return FolderTable(f"{folder}/bars").replace(bars.cluster_by_symbol(merged_df))


def vendor_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each symbol's stored bars with the vendor's latest valid response."""
    vendor_bars = daily_series.to_bars(
        daily_series.latest(read_responses(spark, source))
    )
    return reconcile.reconcile_bars(read_bars(spark, source), vendor_bars)


def _quarantine(responses: DataFrame, folder: str) -> DataFrame:
    return FolderTable(f"{folder}/rejected_responses").replace(
        daily_series.get_rejected_responses(responses)
    )
