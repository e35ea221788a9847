"""Ingest micro-batches of topic records as bars."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from marketbars.schemas import BAR_KEY, MESSAGE_ID, NARROW_MESSAGE_SCHEMA
from marketbars.session import cached, repartition_small_scan
from marketbars.sources import messages
from marketbars.sources.tables import Table
from marketbars.streaming.runner import BatchWriter

PREVIEW_ROWS = 5

Validator = Callable[[DataFrame, StructType], DataFrame]

log = logging.getLogger(__name__)


def narrow_writer(table: Table) -> BatchWriter:
    """Return a writer that appends all records, even malformed, in the six-field wire schema."""

    def write(records: DataFrame, label: str) -> None:
        table.append(
            messages.decode(repartition_small_scan(records), NARROW_MESSAGE_SCHEMA),
            label,
        )

    return write


def validating_writer(
    write_bars: BatchWriter,
    quarantine: Table,
    schema: StructType,
    extra: Sequence[Column] = (),
    validate: Validator = messages.validate,
) -> BatchWriter:
    """Return a writer that quarantines invalid messages and passes valid bars to `write_bars`.

    Any `extra` columns are included with the bars.
    """

    def write(records: DataFrame, label: str) -> None:
        rejected_value = when(col("reason").isNotNull(), col("value"))
        df = validate(repartition_small_scan(records), schema).withColumn(
            "value", rejected_value
        )
        with cached(df.drop("topic", "msg_key")) as validated:
            bars = messages.get_accepted_bars(validated, extra)
            quarantine.append(messages.get_rejected_messages(validated), label)
            write_bars(bars, label)
            if log.isEnabledFor(logging.INFO):
                for row in preview(bars).collect():
                    log.info("Batch %s: %s", label, row)

    return write


def preview(bars: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first `num_rows` bars of a batch, ordered by symbol and date."""
    return bars.orderBy(*BAR_KEY, *MESSAGE_ID).limit(num_rows)
