"""Merge and reconcile stored bars with those from the daily-series vendor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, struct, when

from marketbars.operators.bars import BY_SYMBOL, deduplicate_bars
from marketbars.schemas import BAR_KEY, OHLC, OHLCV


def merge(stored_bars: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Upsert vendor bars, using the latest response per key, and label each bar's `outcome`.

    The vendor provides no adjusted close, so the stored value is preserved.
    """
    old, new = col("old"), col("new")
    latest_bars = deduplicate_bars(vendor_bars, order=("fetched_at", "response_id"))
    outcome = (
        when(old.isNull(), "inserted")
        .when(new.isNotNull() & ~new.eqNullSafe(old), "updated")
        .otherwise("unchanged")
    )
    return (
        stored_bars.select(*BAR_KEY, "adj_close", struct(*OHLCV).alias("old"))
        .join(
            latest_bars.select(*BAR_KEY, struct(*OHLCV).alias("new")),
            [*BAR_KEY],
            "full",
        )
        .withColumns({"bar": coalesce(new, old), "outcome": outcome})
        .select(
            *BAR_KEY,
            *(f"bar.{name}" for name in OHLC),
            "adj_close",
            "bar.volume",
            "outcome",
        )
    )


def reconcile_bars(stored_bars: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Summarize the differences between stored bars and one vendor response, per symbol."""
    stored, vendor = col("ours"), col("theirs")
    values = struct("close", "volume")
    joined = stored_bars.select(*BAR_KEY, values.alias("ours")).join(
        vendor_bars.select(*BAR_KEY, "response_id", values.alias("theirs")),
        [*BAR_KEY],
        "full",
    )
    vendor_date = when(vendor.isNotNull(), col("date"))
    in_vendor_range = col("date").between(
        F.min(vendor_date).over(BY_SYMBOL.whole()),
        F.max(vendor_date).over(BY_SYMBOL.whole()),
    )
    is_matched = stored.isNotNull() & vendor.isNotNull()
    mismatch_counts = (
        count_if(is_matched & ~stored[name].eqNullSafe(vendor[name])).alias(
            f"{name}_differs"
        )
        for name in ("close", "volume")
    )
    return (
        joined.withColumn("is_covered", in_vendor_range)
        .filter("is_covered")
        .groupBy("symbol")
        .agg(
            F.max("response_id").alias("response_id"),
            count(vendor).alias("vendor_days"),
            count_if(stored.isNull()).alias("not_stored"),
            count_if(vendor.isNull()).alias("stored_only"),
            *mismatch_counts,
            F.max(F.abs(stored["close"] - vendor["close"])).alias("max_close_gap"),
        )
    )
