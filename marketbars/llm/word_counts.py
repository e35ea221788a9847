"""Segment names into words using corpus word counts, with no limit on vocabulary size.

The counts stay in a DataFrame. Each distinct letter run is joined to the counts of its candidate
words. Viterbi needs no other counts, so the result is the same as with the full table in memory.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from marketbars.llm.batches import (
    CHUNK_BYTES,
    Columns,
    iter_chunks,
    map_partitions,
    map_texts,
    rows_to_columns,
)
from marketbars.llm.scratch import Scratch, stored
from marketbars.llm.segmentation import (
    MAX_WORD_LENGTH,
    Segmenter,
    extract_letter_runs,
    candidate_words,
)


@dataclass(frozen=True)
class CorpusSegmenter:
    """A unigram model with a materialized `word`/`count` table, count overrides and a total count.

    Join inputs are materialized so that adaptive query execution can split skewed keys.
    """

    counts: DataFrame
    overrides: Mapping[str, float]
    total: float

    def words(self, name: str) -> list[str]:
        """Segment one name into lowercase words. Triggers Spark jobs; use `split` for many names."""
        names = self.counts.sparkSession.range(1).select(lit(name).alias("name"))
        return self.split(names).first().name_words

    def split(self, names: DataFrame) -> DataFrame:
        """Return distinct rows with `<column>_words` added per column. Inputs must be non-null."""

        def find_runs(*columns: list[str]) -> Columns:
            return {
                "runs": [
                    [
                        (col_index, run)
                        for col_index, name in enumerate(row)
                        for run in extract_letter_runs(name)
                    ]
                    for row in zip(*columns)
                ]
            }

        with Scratch(names.sparkSession) as scratch:
            distinct_names = scratch.store(
                _with_row_id(names.distinct().select(struct("*").alias("names")))
            )
            columns = (col("names")[name] for name in names.columns)
            runs = map_texts(
                find_runs, "runs array<struct<part: int, run: string>>", *columns
            )
            runs_df = distinct_names.select("number", runs["runs"].alias("runs"))
            runs_df = runs_df.select("number", posexplode("runs")).select(
                "number", "pos", "col.*"
            )
            runs_df = scratch.store(runs_df)

            segmented = runs_df.join(
                self._split_runs(runs_df.select("run"), scratch), "run", "left"
            )
            sorted_runs = sort_array(collect_list(struct("pos", "part", "words")))
            runs_by_row = segmented.groupBy("number").agg(sorted_runs.alias("runs"))
            word_exprs = (
                F.expr(
                    f"coalesce(flatten(filter(runs, run -> run.part = {part}).words), array())"
                )
                for part in range(len(names.columns))
            )
            word_columns = (
                expr.alias(f"{name}_words")
                for name, expr in zip(names.columns, word_exprs)
            )
            return stored(
                distinct_names.join(runs_by_row, "number", "left").select(
                    "names.*", *word_columns
                )
            )

    def _split_runs(self, runs: DataFrame, scratch: Scratch) -> DataFrame:
        """Segment each distinct `run` into `words`."""
        overrides, total = self.overrides, self.total

        def segment_runs(
            letter_runs: list[str], candidate_counts: list[list[dict] | None]
        ) -> Columns:
            counts = {
                entry["word"]: entry["count"]
                for entries in candidate_counts
                for entry in entries or ()
            }
            segmenter = Segmenter.of({**counts, **overrides}, total)
            return {"words": [segmenter.viterbi(run) for run in letter_runs]}

        runs = scratch.store(_with_row_id(runs.distinct()))
        candidates = scratch.store(
            map_partitions(runs, _explode_candidate_words, "number long, word string")
        )
        # Force a sort-merge join: both tables compress so well that Spark would broadcast oversized ones.
        matches_by_run = candidates.join(self.counts.hint("merge"), "word").groupBy(
            "number"
        )
        counts_by_run = matches_by_run.agg(
            collect_list(struct("word", "count")).alias("known")
        )
        words = map_texts(
            segment_runs, "words array<string>", col("run"), col("known")
        )["words"]
        return scratch.store(
            runs.join(counts_by_run, "number", "left").select(
                "run", words.alias("words")
            )
        )


def _with_row_id(df: DataFrame) -> DataFrame:
    return df.withColumn("number", monotonically_increasing_id())


def _explode_candidate_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "run", CHUNK_BYTES // MAX_WORD_LENGTH):
        runs = zip(chunk["number"].to_pylist(), chunk["run"].to_pylist())
        rows = ((run_id, word) for run_id, run in runs for word in candidate_words(run))
        yield rows_to_columns(rows, ["number", "word"])
