"""Tables derived from each symbol's latest bars and updated incrementally per batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from marketbars.operators.bars import (
    arrival_order_columns,
    drop_null_keys,
    deduplicate_bars,
    get_recent_bars,
)
from marketbars.schemas import BAR_KEY
from marketbars.sources.tables import KeyedTable

_STATE_COLUMNS = (*BAR_KEY, "high", "low", "close")


class SymbolBoard:
    """A materialized view that depends only on each symbol's latest `depth` bars.

    Only those bars are kept as state. An evicted bar can never affect the result again, and a
    correction replaces the bar with the same date if it is newer. The board therefore matches a
    full recomputation regardless of arrival order, and only symbols with new rows are
    rewritten.
    """

    def __init__(self, folder: str, name: str, depth: int):
        self._depth = depth
        self._recent = KeyedTable(f"{folder}/recent_bars", key=["symbol"])
        self._board = KeyedTable(f"{folder}/{name}", key=["symbol"])

    def update(
        self, prices: DataFrame, label: str, derive: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge new price rows into the state and recompute the affected symbols with `derive`."""
        incoming = drop_null_keys(prices).select(
            *_STATE_COLUMNS, *arrival_order_columns(prices)
        )
        combined = self._recent.with_current_rows(incoming)
        self._recent.upsert(
            get_recent_bars(deduplicate_bars(combined), self._depth).drop("recency"),
            label,
        )
        self._board.upsert(
            derive(self._recent.read_commit(prices.sparkSession, label)), label
        )

    def exists(self, spark: SparkSession) -> bool:
        """Return whether any update has been committed."""
        return self._board.exists(spark)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current snapshot of the board."""
        return self._board.read(spark)
