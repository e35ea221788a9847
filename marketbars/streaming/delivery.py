"""Match price rows to history requests to track delivery counts and latency."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    countDistinct,
    desc,
    explode,
    floor,
    inline,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from marketbars.functions.dates import to_micros, time_bucket
from marketbars.operators.bars import filter_date_range, drop_null_keys
from marketbars.operators.skew import SALT, salted_fanout_join, salt_hot_keys
from marketbars.session import checkpoint, get_shuffle_partitions
from marketbars.sources.tables import FolderTable, KeyedTable

ANSWER_TIME = timedelta(seconds=60)
# A (symbol, slot) key is hot if its open requests or its sent rows exceed these thresholds.
MAX_PAIRED_REQUESTS = 100
MAX_PAIRED_ROWS = 50_000

_SLOT_BUCKETS = 2**16
_SLOTS_PER_DAY = timedelta(days=1) // ANSWER_TIME
_BLOCK_MICROS = 100_000
_ALL_BLOCKS = -1
_SLOT_KEY = ["symbol", "slot"]
_TIMELINE_KEY = [*_SLOT_KEY, "date", "block"]
_REQUEST = ("request_id", *_SLOT_KEY, "day", "start_date", "end_date", "requested_at")
_ROW = ("seq", *_SLOT_KEY, "day", "date", "sent_at")
_TOTALS = {
    "delivered": (F.sum, "row_count"),
    "first_sent_at": (F.min, "sent_at"),
    "last_sent_at": (F.max, "sent_at"),
}


def union_requests_and_prices(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Union requests and price rows into one stream so that they share a checkpoint.

    Time is bucketed into slots of `ANSWER_TIME`, and each event is assigned a `slot` and `day`.
    """
    events = requests.unionByName(drop_null_keys(prices), allowMissingColumns=True)
    slot = time_bucket(coalesce("requested_at", "sent_at"), ANSWER_TIME)
    bucketed = events.withColumns({"slot": slot, "day": _slot_to_day(slot)})
    return bucketed.select(*dict.fromkeys(_REQUEST + _ROW))


class DeliveryLedger:
    """Per-request delivery metrics, updated incrementally as requests and rows arrive in any order.

    Either side may arrive days late, so both are logged. Each batch recomputes only the requests
    it contains or could match, using the logged rows for the same symbols and time slots.
    """

    def __init__(self, folder: str):
        self._requests = FolderTable(f"{folder}/requests")
        self._rows = FolderTable(f"{folder}/sent_rows")
        self._outcomes = KeyedTable(f"{folder}/deliveries", key=["request_id"])

    def update(self, batch: DataFrame, label: str) -> None:
        """Process a micro-batch from `union_requests_and_prices`."""
        spark = batch.sparkSession
        is_request = col("request_id").isNotNull()
        batch = batch.sortWithinPartitions("day")
        self._requests.append(batch.filter(is_request).select(*_REQUEST), label)
        self._rows.append(batch.filter(~is_request).select(*_ROW), label)
        requests, rows = (
            log.read_commit(spark, label) for log in (self._requests, self._rows)
        )
        logged_rows = rows
        if self._outcomes.exists(spark):
            batch_keys = requests.select(*_SLOT_KEY).union(rows.select(*_SLOT_KEY))
            affected, logged_rows = self._logged_near(batch_keys)
            rows = logged_rows.join(
                _get_slots_with_adjacent(affected, +1), _SLOT_KEY, "semi"
            )
            requests = affected.unionByName(requests.filter(col("symbol").isNull()))
        self._outcomes.upsert(deliveries(requests, rows, logged_rows), label)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return each request's delivered row count and first and last send times."""
        return self._outcomes.read(spark)

    def _logged_near(self, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the requests the batch may affect and all logged rows for the surrounding days."""
        nearby_days = explode(
            array(*(_slot_to_day(col("slot") + step) for step in (-1, 1)))
        )
        # The scans skip files for all other days, including days between a late row and today.
        days = [row[0] for row in batch.select(nearby_days).distinct().collect()]
        requests, rows = (
            log.read(batch.sparkSession).filter(col("day").isin(days))
            for log in (self._requests, self._rows)
        )
        return (
            requests.join(_get_slots_with_adjacent(batch, -1), _SLOT_KEY, "semi"),
            rows,
        )


def deliveries(
    requests: DataFrame, rows: DataFrame, logged_rows: DataFrame | None = None
) -> DataFrame:
    """Aggregate the rows matching each request's symbol and date range, sent within `ANSWER_TIME`.

    A request's window spans the rest of its slot and the start of the next. Requests are normally
    joined directly to rows. For hot keys, that join would overload a task and grow quadratically
    with traffic, so their metrics are looked up from running totals instead.

    If `rows` was filtered from `logged_rows` by a join, hot keys are detected on `logged_rows`, so
    only counts are shuffled.
    """
    ends = _explode_request_endpoints(requests)
    is_hot_key = _is_crowded(ends, rows if logged_rows is None else logged_rows)
    regular_metrics = _join_requests_to_rows(
        ends.filter(~is_hot_key), rows.filter(~is_hot_key)
    )
    hot_metrics = _aggregate_from_running_totals(
        ends.filter(is_hot_key), rows.filter(is_hot_key)
    )
    return (
        regular_metrics.unionByName(hot_metrics)
        .unionByName(requests.select("request_id", "symbol"), allowMissingColumns=True)
        .groupBy("request_id", "symbol")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in _TOTALS.items()))
        .fillna({"delivered": 0})
    )


def _explode_request_endpoints(requests: DataFrame) -> DataFrame:
    """Emit two rows per request, for the slots in which its window starts and ends."""
    ends = requests.withColumn("is_start", explode(lit([True, False])))
    return ends.withColumn("slot", col("slot") + when(col("is_start"), 0).otherwise(1))


def _is_crowded(ends: DataFrame, rows: DataFrame) -> Column:
    """Check whether a (symbol, slot) key is hot or shares a hash bucket with a hot key.

    Collecting buckets instead of keys bounds the list size regardless of data volume. False
    positives do not change the results.
    """
    hot_request_keys, hot_row_keys = (
        df.groupBy(*_SLOT_KEY).count().filter(col("count") > threshold)
        for df, threshold in ((ends, MAX_PAIRED_REQUESTS), (rows, MAX_PAIRED_ROWS))
    )
    bucket = pmod(xxhash64(*_SLOT_KEY), lit(_SLOT_BUCKETS))
    return bucket.isin(
        [
            row[0]
            for row in hot_request_keys.union(hot_row_keys)
            .select(bucket)
            .distinct()
            .collect()
        ]
    )


def _join_requests_to_rows(ends: DataFrame, rows: DataFrame) -> DataFrame:
    """Join requests to their matching rows. Deduplication and the join share one shuffle."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    sent = rows.select("seq", *_SLOT_KEY, "date", "sent_at").repartition(
        num_partitions, *_SLOT_KEY
    )
    joined = sent.distinct().join(ends, _SLOT_KEY)
    latency_micros = unix_micros("sent_at") - unix_micros("requested_at")
    return (
        filter_date_range(joined, col("start_date"), col("end_date"))
        .filter(latency_micros.between(0, to_micros(ANSWER_TIME)))
        .withColumn("row_count", col("seq").isNotNull().cast("bigint"))
        .withColumns({name: col(column) for name, (_, column) in _TOTALS.items()})
        .select("request_id", "symbol", *_TOTALS)
    )


def _aggregate_from_running_totals(ends: DataFrame, rows: DataFrame) -> DataFrame:
    """Compute each request's partial aggregates from running totals for each date in its range.

    Each slot has a block-level timeline, and each block has a microsecond-level timeline. Both are
    small enough to replicate, so requests for a hot key can be salted across many tasks.
    """
    row_count = countDistinct("seq").alias("row_count")
    counts_by_time = rows.groupBy(*_SLOT_KEY, "date", "sent_at").agg(row_count)
    tick_totals = (
        counts_by_time.select("*", _timeline_positions("sent_at", lit(0)))
        .groupBy(*_TIMELINE_KEY, "tick")
        .agg(
            *(agg_fn(column).alias(name) for name, (agg_fn, column) in _TOTALS.items())
        )
    )
    lookups = checkpoint(_build_timeline_lookups(ends, rows))
    lookups, tick_totals = salt_hot_keys(
        lookups, tick_totals, _TIMELINE_KEY, ["request_id"]
    )
    window = Window.partitionBy(*_TIMELINE_KEY, SALT)
    asc_window = window.orderBy("tick")
    desc_window = window.orderBy(desc("tick"))
    running_totals = {
        name: when(col("is_start"), agg_fn(name).over(desc_window)).otherwise(
            agg_fn(name).over(asc_window)
        )
        for name, (agg_fn, _) in _TOTALS.items()
    }
    return (
        lookups.unionByName(tick_totals, allowMissingColumns=True)
        .withColumns(running_totals)
        .filter(col("request_id").isNotNull())
        .select("request_id", "symbol", *_TOTALS)
    )


def _build_timeline_lookups(ends: DataFrame, rows: DataFrame) -> DataFrame:
    """Map each request window endpoint onto both timelines, for each requested date in its slot."""
    is_end = when(col("is_start"), 0).otherwise(1)
    dates = rows.select(*_SLOT_KEY, "date").distinct()
    ends_with_dates = salted_fanout_join(ends, dates, _SLOT_KEY, ["request_id"])
    # Block-level lookups exclude the window's first and last blocks, which it only partly covers.
    return filter_date_range(
        ends_with_dates, col("start_date"), col("end_date")
    ).select(
        "request_id",
        *_SLOT_KEY,
        "date",
        "is_start",
        _timeline_positions("requested_at", 1 - 2 * is_end),
    )


def _timeline_positions(timestamp_col: str, block_offset: Column) -> Column:
    """Explode a timestamp into its `block` and `tick` on the microsecond and block timelines."""
    micros_in_slot = pmod(unix_micros(timestamp_col), lit(to_micros(ANSWER_TIME)))
    block = floor(micros_in_slot / _BLOCK_MICROS)
    positions = (block, micros_in_slot), (lit(_ALL_BLOCKS), block + block_offset)
    return inline(
        array(*(struct(b.alias("block"), t.alias("tick")) for b, t in positions))
    )


def _slot_to_day(slot: Column) -> Column:
    return floor(slot / _SLOTS_PER_DAY)


def _get_slots_with_adjacent(rows: DataFrame, direction: int) -> DataFrame:
    """Return the distinct (symbol, slot) keys, including each adjacent slot in `direction`."""
    slots = array("slot", col("slot") + direction)
    return rows.select("symbol", explode(slots).alias("slot")).distinct()
