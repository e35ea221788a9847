"""Track which price rows an incremental job has already processed."""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit

from marketbars.sources.tables import FolderTable


class IncrementalBatch:
    """The unprocessed `rows` of a price table, based on high-water marks stored in a folder.

    A high-water mark is the maximum `seq` processed. `seq` increases in arrival order, so late rows
    are picked up however old their dates are. Rows from a topic have one mark per partition.
    """

    def __init__(self, prices: DataFrame, folder: str):
        self._spark = prices.sparkSession
        self._table = FolderTable(folder)
        partition = (
            col("msg_partition") if "msg_partition" in prices.columns else lit(0)
        )
        is_first_run = not self._table.exists(self._spark)
        previous_marks = (
            {} if is_first_run else dict(self._table.read(self._spark).collect())
        )
        unprocessed = prices.filter(~_is_processed(previous_marks, partition))
        new_marks = dict(
            unprocessed.groupBy(partition.alias("feed")).agg(F.max("seq")).collect()
        )
        self._marks = previous_marks | new_marks
        self.is_empty = not new_marks
        # A database may receive inserts during the read; defer those rows to the next run.
        self.rows = unprocessed.filter(_is_processed(new_marks, partition))

    def mark_as_seen(self) -> None:
        """Commit the high-water marks to record this batch as processed."""
        marks = self._spark.range(0, 1, numPartitions=1).select(
            explode(_marks_to_map(self._marks))
        )
        self._table.replace(marks.toDF("feed", "seq"))


def _is_processed(marks: dict[int, int], partition: Column) -> Column:
    high_water_mark = _marks_to_map(marks)[partition]
    return high_water_mark.isNotNull() & (col("seq") <= high_water_mark)


def _marks_to_map(marks: dict[int, int]) -> Column:
    return create_map(*map(lit, chain(*marks.items()))).cast("map<bigint, bigint>")
