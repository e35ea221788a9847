"""Benchmark decontamination: detect n-gram overlap between test items and training documents.

The benchmark's normalised n-grams are broadcast as a hash set. Each document's word n-grams are
hashed and looked up, and every hit is verified against the text to rule out hash collisions. The
corpus is scanned once, without a shuffle. A benchmark too large for one broadcast is processed in
chunks, with one scan per chunk, and the few hits from earlier chunks are joined to the final scan.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, flatten, lit, struct

from marketbars.llm import arrays
from marketbars.llm.batches import Columns, map_texts
from marketbars.llm.rows import (
    ROW_KEY,
    row_key,
    text_bytes,
    with_struct_fields,
    join_annotation,
)
from marketbars.llm.scratch import stored
from marketbars.llm.words import WordIndex

_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(
    range(0x80, 0x100)
)
_NORMALISATION_TABLE = bytes(
    code if code in _WORD_BYTES else ord(" ") for code in range(0x100)
).lower()
_FILTER_BITS = 23
_HITS_SCHEMA = (
    "struct<hit_spans: array<struct<start: int, end: int>>, item_ids: array<string>>"
)
_RESULT_SCHEMA = (
    "n_words long, n_hit long, hit_spans array<struct<start: int, end: int>>, "
    "item_ids array<string>, clean_text binary"
)

BenchmarkItem = tuple[str | None, bytes]


@dataclass(frozen=True)
class _NgramSet:
    """Benchmark n-grams sorted by hash, each with its byte range in `data` and its item index."""

    data: bytes
    item_ids: list[str | None]
    lengths: list[int]
    occupied: np.ndarray
    hashes: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, items: Sequence[BenchmarkItem], window: int) -> "_NgramSet":
        words = WordIndex([text for _, text in items], _NORMALISATION_TABLE)
        word_hashes = words.hashes()
        counts = words.counts()
        ngram_lengths = np.repeat(np.minimum(counts, window), counts)
        lengths = np.unique(ngram_lengths).tolist()
        hashes = np.zeros(len(words), np.uint64)
        is_start = np.zeros(len(words), bool)
        for length in lengths:
            mask = words.fits(length) & (ngram_lengths == length)
            hashes[mask], is_start[mask] = (
                arrays.rolling_hashes(word_hashes, length)[mask],
                True,
            )

        positions = np.flatnonzero(is_start)[np.argsort(hashes[is_start])]
        end_offsets = words.starts[positions + ngram_lengths[positions]] - 1
        entries = np.column_stack(
            [words.starts[positions], end_offsets, words.text_of(positions)]
        )
        occupied = np.zeros(1 << _FILTER_BITS, bool)
        occupied[hashes[positions] >> (64 - _FILTER_BITS)] = True
        item_ids = [item_id for item_id, _ in items]
        return cls(
            words.data,
            item_ids,
            lengths,
            occupied,
            hashes[positions],
            entries.astype("u4"),
        )

    def candidates(
        self, hashes: np.ndarray, valid_mask: np.ndarray
    ) -> tuple[np.ndarray, list[slice]]:
        """Return the positions whose hash is in the set and the matching entry slice for each."""
        positions = np.flatnonzero(
            self.occupied[hashes >> (64 - _FILTER_BITS)] & valid_mask
        )
        low, high = (
            np.searchsorted(self.hashes, hashes[positions], side)
            for side in ("left", "right")
        )
        has_match = low < high
        return positions[has_match], list(
            map(slice, low[has_match].tolist(), high[has_match].tolist())
        )

    def items_with(self, window: bytes, entry_slice: slice) -> set[str | None]:
        """Return the item IDs of the entries in `entry_slice` that exactly match the n-gram."""
        rows = self.entries[entry_slice].tolist()
        return {
            self.item_ids[item_idx]
            for start, end, item_idx in rows
            if self.data[start:end] == window
        }


def find_contamination(
    docs: DataFrame,
    benchmark_df: DataFrame,
    window: int = 10,
    part_bytes: int = 16 << 20,
) -> DataFrame:
    """Annotate documents with their overlap with `benchmark_df` (columns `item_id` and `text`).

    A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. Each
    benchmark item is split into n-grams of `window` words; a shorter item is a single n-gram.

    Adds or replaces these columns:

    - `n_words`: total word count.
    - `n_hit`: number of words covered by any matching n-gram.
    - `hit_spans`: word index ranges of those words.
    - `item_ids`: IDs of the matched items, as sorted strings.
    - `clean_text`: the text with the matched spans removed.

    Each broadcast holds at most `part_bytes` of items, or a single oversized item, and uses about
    five times that in memory.

    Null and empty texts in either table have no words; a null text stays null. Matching ignores
    IDs, so duplicate documents get identical results. Items that share an ID are listed once. An
    item with a null ID still matches but is omitted from `item_ids`. If the benchmark is empty,
    every document is clean.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    sc = docs.sparkSession.sparkContext
    no_hits = lit(None).cast(_HITS_SCHEMA)

    chunks = _iter_benchmark_chunks(benchmark_df, part_bytes)
    items, prior_hits_df = next(chunks), None
    for next_items in chunks:
        ngrams_bc = sc.broadcast(vars(_NgramSet.of(items, window)))
        scanned_df = docs.select(*row_key(), _scan(ngrams_bc, no_hits).alias("found"))
        contaminated_df = scanned_df.filter("found.n_hit > 0")
        hits = stored(
            contaminated_df.select(*ROW_KEY, "found.hit_spans", "found.item_ids")
        )
        ngrams_bc.destroy()
        items = next_items
        prior_hits_df = hits if prior_hits_df is None else prior_hits_df.union(hits)

    ngrams_bc = sc.broadcast(vars(_NgramSet.of(items, window)))
    if prior_hits_df is None:
        result_df = with_struct_fields(docs, _scan(ngrams_bc, no_hits))
    else:
        aggs = (
            flatten(collect_set(name)).alias(name) for name in ("hit_spans", "item_ids")
        )
        annotations_df = prior_hits_df.groupBy(*ROW_KEY).agg(
            struct(*aggs).alias("hits")
        )
        docs, hits = join_annotation(docs, annotations_df, "hits")
        result_df = with_struct_fields(docs, _scan(ngrams_bc, col(hits))).drop(hits)
    return result_df.withColumn(
        "clean_text", coalesce(col("clean_text").cast("string"), "text")
    )


def _iter_benchmark_chunks(
    benchmark_df: DataFrame, part_bytes: int
) -> Iterator[list[BenchmarkItem]]:
    """Yield size-bounded chunks of items (always at least one), fetching one partition at a time."""
    chunk, chunk_size = [], 0
    items_df = benchmark_df.select(col("item_id").cast("string"), text_bytes())
    for item_id, text in items_df.toLocalIterator():
        item_size = len(text) + len(item_id or "") + 1
        if chunk and chunk_size + item_size > part_bytes:
            yield chunk
            chunk, chunk_size = [], 0
        chunk.append((item_id, bytes(text)))
        chunk_size += item_size
    yield chunk


def _scan(ngrams_bc: Broadcast, prior_hits_col: Column) -> Column:
    def kernel(texts: list[bytes], prior_hits: list[dict | None]) -> Columns:
        return _scan_texts(
            texts, [hits or {} for hits in prior_hits], _NgramSet(**ngrams_bc.value)
        )

    return map_texts(kernel, _RESULT_SCHEMA, text_bytes(), prior_hits_col)


def _scan_texts(
    texts: list[bytes], prior_hits: list[dict], ngrams: _NgramSet
) -> Columns:
    words = WordIndex(texts, _NORMALISATION_TABLE)
    word_hashes = words.hashes()
    is_hit = words.flags([hits.get("hit_spans") for hits in prior_hits])
    item_ids = [set(hits.get("item_ids", ())) for hits in prior_hits]
    match_cache = {}
    for length in ngrams.lengths:
        hashes = arrays.rolling_hashes(word_hashes, length)
        positions, entry_slices = ngrams.candidates(hashes, words.fits(length))
        locations = zip(positions.tolist(), words.text_of(positions).tolist())
        for (start, text_idx), ngram, entry_slice in zip(
            locations, words.windows(positions, length), entry_slices
        ):
            if ngram not in match_cache:
                match_cache[ngram] = ngrams.items_with(ngram, entry_slice)
            if match_cache[ngram]:
                is_hit[start : start + length] = True
                item_ids[text_idx] |= match_cache[ngram]

    n_hit = words.counts(is_hit)
    return {
        "n_words": words.counts(),
        "n_hit": n_hit,
        "hit_spans": words.spans(is_hit),
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
        "clean_text": [
            text if n else None for text, n in zip(words.without(is_hit), n_hit)
        ],
    }
