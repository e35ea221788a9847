"""Feed monitoring: hourly health metrics and sessionization of publishing activity."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    timestamp_micros,
    unix_micros,
)

from marketbars.functions.dates import to_micros, time_bucket, utc_day
from marketbars.operators.bars import SeriesSpec
from marketbars.sources import messages

SESSION_GAP = timedelta(minutes=5)

_HOUR = timedelta(hours=1)


def compute_hourly_health(records: DataFrame) -> DataFrame:
    """Count messages, bytes, null keys and unparseable values per topic and UTC hour."""
    hour_start = timestamp_micros(
        time_bucket(col("msg_time"), _HOUR) * to_micros(_HOUR)
    )
    return records.groupBy("topic", hour_start.alias("hour_start")).agg(
        count("*").alias("messages"),
        F.sum(coalesce(octet_length("value"), lit(0))).alias("total_bytes"),
        count_if(col("msg_key").isNull()).alias("unkeyed"),
        count_if(~messages.is_readable()).alias("unreadable"),
    )


def to_single_row_sessions(prices: DataFrame) -> DataFrame:
    """Convert each price row with a non-null symbol to a single-row session for merging."""
    return prices.filter(col("symbol").isNotNull()).select(
        "symbol",
        utc_day(col("sent_at")).alias("day"),
        col("sent_at").alias("session_start"),
        col("sent_at").alias("session_end"),
        lit(1).cast("bigint").alias("row_count"),
        col("date").alias("first_date"),
        col("date").alias("last_date"),
    )


def merge_sessions_across_days(
    sessions: DataFrame, max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge per-`day` sessions across day boundaries. At most two per symbol and day can cross."""
    padded_start = col("session_start") - max_gap
    padded_end = col("session_end") + max_gap
    is_within_day = utc_day(padded_start) == utc_day(padded_end)
    merged = merge_sessions(sessions.filter(~is_within_day), ["symbol"], max_gap)
    return merged.unionByName(sessions.filter(is_within_day).drop("day"))


def merge_sessions(
    sessions: DataFrame, key: Sequence[str], max_gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Merge sessions with the same key that are at most `max_gap` apart.

    Sessions starting in the same `max_gap`-sized time bucket always merge. Pre-aggregating them
    before the shuffle leaves only one row per bucket to sort, even for a hot symbol.
    """
    aggregations = (
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("row_count").alias("row_count"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    series = SeriesSpec(key=tuple(key), order="session_start")
    previous_end = F.max("session_end").over(series.earlier())
    gap_micros = unix_micros("session_start") - unix_micros(previous_end)
    return (
        sessions.groupBy(*key, time_bucket(col("session_start"), max_gap))
        .agg(*aggregations)
        .withColumn("follows_pause", gap_micros > to_micros(max_gap))
        .withColumn("session_no", count_if("follows_pause").over(series.so_far()))
        .groupBy(*key, "session_no")
        .agg(*aggregations)
        .drop("session_no")
    )
