"""Exact substring deduplication, using one suffix array per shard of the corpus.

A *window* is a byte substring of the minimum duplicate length. Texts are packed into shards whose
arrays fit in the CPU cache. Within a shard, identical windows are adjacent in the suffix array and
share a long common prefix. Cross-shard duplicates are found by binary search: windows from one
shard are looked up in another shard's suffix array.

Comparing all pairs of shards would be quadratic, so each window is routed to only one shard. The
routing key is its *anchor*, or minimizer: the minimum hash of its fixed-length substrings, which
identical windows share. The first shard containing an anchor owns it, and all other shards send it
their windows with that anchor. A window missing from the owner may still occur in two senders.
Only these few unresolved windows go into the next pass, which uses longer anchors. In the third
pass the anchor covers the whole window, so only a hash collision can require a fourth.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    explode,
    lit,
    struct,
    when,
)

from marketbars.llm import arrays, suffix_arrays
from marketbars.llm.batches import (
    Columns,
    iter_chunks,
    map_cogroups,
    map_partitions,
    map_texts,
    rows_to_columns,
)
from marketbars.llm.bundles import (
    BUNDLE_SCHEMA,
    build_bundle,
    get_bundle_data,
    process_bundle_requests,
)
from marketbars.llm.rows import (
    ROW_KEY,
    row_key,
    text_bytes,
    with_struct_fields,
    join_annotation,
)
from marketbars.llm.scratch import Scratch, stored

_ORIGIN_COLUMNS = [*ROW_KEY, "start"]
_SHARDS_SCHEMA = f"{BUNDLE_SCHEMA}, id array<long>, tag array<long>, start array<long>, anchors array<long>"
_PASSAGES_SCHEMA = "id long, tag long, start long, end long, text binary"
_RESULT_SCHEMA = "n_removed long, spans array<struct<start: long, end: long>>, kept_bytes binary, text string"


def remove_repeated_bytes(
    docs: DataFrame, length: int = 200, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Remove every byte covered by a substring of `length` bytes that occurs more than once.

    Texts are compared as UTF-8. All occurrences are removed, including the first. They may overlap
    or be in the same document, but never cross document boundaries. Duplicates are detected in the
    input only, not in the text remaining after removal.

    Adds or replaces `n_bytes`, `n_removed`, `spans` (the maximal removed byte ranges) and
    `kept_bytes` (the remaining bytes). `text` is replaced by the decoded remaining bytes, dropping
    any characters split by a span boundary.

    Null text is treated as empty and stays null. Texts longer than a shard are split across shards.
    IDs may be null or duplicated: each row is a separate document, so identical rows count as
    duplicates of each other. Empty input returns an empty DataFrame.
    """
    annotated_df, spans_col = join_annotation(
        docs, find_repeated_spans(docs, length, shard_bytes), "spans"
    )
    affected_text = when(col(spans_col).isNotNull(), text_bytes())
    deduped = col(spans_col)
    result = struct(
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        deduped["n_removed"].alias("n_removed"),
        deduped["spans"].alias("spans"),
        coalesce(deduped["kept_bytes"], text_bytes()).alias("kept_bytes"),
        coalesce(deduped["text"], "text").alias("text"),
    )
    annotated_df = annotated_df.withColumn(
        spans_col,
        map_texts(_remove_spans_batch, _RESULT_SCHEMA, affected_text, col(spans_col)),
    )
    return with_struct_fields(annotated_df, result).drop(spans_col)


def find_repeated_spans(
    docs: DataFrame, length: int = 200, shard_bytes: int = 1 << 18
) -> DataFrame:
    """Return the row key and duplicate byte `spans` of each affected document. Spans may overlap."""
    if not 2 <= length <= shard_bytes // 2 or shard_bytes > suffix_arrays.MAX_BYTES:
        raise ValueError(
            "A shard must be under 2 MiB and hold two windows of two bytes or more"
        )
    passages = docs.select(
        *row_key(), lit(0).alias("start"), text_bytes().alias("text")
    )
    duplicate_dfs = []
    with Scratch(docs.sparkSession) as scratch:
        for anchor in chain([length // 2, length - length // 20], repeat(length)):
            results = _run_dedup_pass(passages, length, anchor, shard_bytes, scratch)
            duplicate_dfs.append(results.filter(col("text").isNull()))
            passages = results.filter(col("text").isNotNull())
            if passages.isEmpty():
                break
        spans = collect_set(struct("start", "end")).alias("spans")
        return stored(
            reduce(DataFrame.union, duplicate_dfs).groupBy(*ROW_KEY).agg(spans)
        )


def _run_dedup_pass(
    passages: DataFrame,
    length: int,
    anchor: int,
    shard_bytes: int,
    output_scratch: Scratch,
) -> DataFrame:
    """Run one pass, returning duplicate ranges (with null `text`) and unresolved passages."""
    with Scratch(passages.sparkSession) as scratch:
        pack = partial(
            _pack_shards, length=length, anchor=anchor, shard_bytes=shard_bytes
        )
        shards = scratch.store(
            map_partitions(
                passages.select(*_ORIGIN_COLUMNS, "text"), pack, _SHARDS_SCHEMA
            )
        )

        anchors = shards.select("bundle", explode("anchors").alias("anchor"))
        anchor_owners = anchors.groupBy("anchor").agg(
            F.min("bundle").alias("owner"), count("*").alias("shards")
        )
        # Materialize both sides of the join so AQE can split a skewed anchor found in every shard.
        shared_anchors = scratch.store(
            anchor_owners.filter("shards > 1").drop("shards")
        )
        routes = anchors.join(shared_anchors, "anchor").filter("bundle != owner")
        routes = scratch.store(routes.select("bundle", "anchor", "owner"))

        shards = shards.drop("anchors")
        route = partial(_route_passages, length=length, anchor=anchor)
        sent = scratch.store(
            map_cogroups(
                shards, routes, ["bundle"], route, f"bundle long, {_PASSAGES_SCHEMA}"
            )
        )
        find_repeats = partial(_find_shard_repeats, length=length)
        size = col("end") - col("start")
        return output_scratch.store(
            process_bundle_requests(
                shards, sent, size, 2 * shard_bytes, find_repeats, _PASSAGES_SCHEMA
            )
        )


class _Passages:
    """Concatenated passages, with the source document and byte offset of each."""

    def __init__(
        self, data: bytes, lengths: np.ndarray, origins: list[np.ndarray], window: int
    ):
        self.data, self._window = data, window
        self._bounds = arrays.offsets(lengths)
        self._ids, self._tags, self._starts = origins
        self.fits = arrays.valid_window_mask(self._bounds, window)

    @classmethod
    def of_shard(cls, shard: pa.Table, window: int) -> "_Passages":
        lengths, *origins = (
            shard[name][0].values.to_numpy() for name in ["lengths", *_ORIGIN_COLUMNS]
        )
        return cls(get_bundle_data(shard), lengths, origins, window)

    @classmethod
    def of_rows(cls, rows: pa.Table, window: int) -> "_Passages":
        texts = rows["text"].to_pylist()
        origins = [rows[name].to_numpy() for name in _ORIGIN_COLUMNS]
        return cls(b"".join(texts), [len(text) for text in texts], origins, window)

    def rows(
        self, run_starts: np.ndarray, run_stops: np.ndarray, with_text: bool
    ) -> list[tuple]:
        """Map each run of windows to its source document and byte range."""
        ends = run_stops + self._window - 1
        passage_idx = np.searchsorted(self._bounds, run_starts, side="right") - 1
        shifts = self._starts[passage_idx] - self._bounds[passage_idx]
        columns = (
            self._ids[passage_idx],
            self._tags[passage_idx],
            run_starts + shifts,
            ends + shifts,
        )
        texts = (
            (self.data[start:end] for start, end in zip(run_starts, ends))
            if with_text
            else repeat(None)
        )
        return list(zip(*(column.tolist() for column in columns), texts))


def _compute_minimizers(data: bytes, length: int, anchor: int) -> np.ndarray:
    """Return the minimum hash over the `anchor`-byte substrings of the window at each offset."""
    minimizers = arrays.rolling_hashes(np.frombuffer(data, np.uint8), anchor).view(
        np.int64
    )
    num_covered = 1
    hashes_per_window = length - anchor + 1
    while num_covered < hashes_per_window:
        step = min(num_covered, hashes_per_window - num_covered)
        minimizers[:-step] = np.minimum(minimizers[:-step], minimizers[step:])
        num_covered += step
    return minimizers


def _pack_shards(
    batches: Iterator[pa.RecordBatch], length: int, anchor: int, shard_bytes: int
) -> Iterator[Columns]:
    first_shard_id = TaskContext.get().partitionId() << 32
    for shard_id, segments in enumerate(
        _split_into_shards(batches, length, shard_bytes), first_shard_id
    ):
        *origins, texts = zip(*segments)
        valid_mask = arrays.valid_window_mask(
            arrays.offsets([len(text) for text in texts]), length
        )
        anchors = _compute_minimizers(b"".join(texts), length, anchor)[valid_mask]
        yield {
            **build_bundle(shard_id, texts),
            **{name: [values] for name, values in zip(_ORIGIN_COLUMNS, origins)},
            "anchors": [np.unique(anchors[arrays.find_run_boundaries(anchors)[:-1]])],
        }


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[list[tuple]]:
    """Group texts into shards of at most `shard_bytes`.

    Long texts are split into overlapping segments so that each window is in exactly one segment.
    """
    segments, size = [], 0
    for chunk in iter_chunks(batches, "text"):
        for row_id, tag, start, text in zip(*chunk.to_pydict().values()):
            for offset in range(0, len(text) - length + 1, shard_bytes - length + 1):
                segment = text[offset : offset + shard_bytes]
                if size + len(segment) > shard_bytes:
                    yield segments
                    segments, size = [], 0
                segments.append((row_id, tag, start + offset, segment))
                size += len(segment)
    if segments:
        yield segments


def _route_passages(
    shard: pa.Table, routes: pa.Table, length: int, anchor: int
) -> Columns:
    """Return runs of windows whose anchors belong to the same remote shard, keyed by that shard."""
    column_names = ["bundle", *_ORIGIN_COLUMNS, "end", "text"]
    if not len(routes):
        return rows_to_columns([], column_names)
    passages = _Passages.of_shard(shard, length)
    routes = routes.sort_by("anchor")
    routed_anchors = routes["anchor"].to_numpy()
    owners = routes["owner"].to_numpy()

    anchors = _compute_minimizers(passages.data, length, anchor)
    bounds = arrays.find_run_boundaries(anchors)
    anchors = anchors[bounds[:-1]]
    route_idx = np.searchsorted(routed_anchors, anchors).clip(
        max=len(routed_anchors) - 1
    )
    targets = np.repeat(
        np.where(routed_anchors[route_idx] == anchors, owners[route_idx], -1),
        np.diff(bounds),
    )
    targets[~passages.fits] = -1

    bounds = arrays.find_run_boundaries(targets)
    outgoing_runs = np.flatnonzero(targets[bounds[:-1]] >= 0)
    rows = passages.rows(
        bounds[outgoing_runs], bounds[outgoing_runs + 1], with_text=True
    )
    # Send each distinct passage once; this shard's suffix array already finds its local duplicates.
    deduped_rows = {
        row[-1]: (owner, *row)
        for owner, row in zip(targets[bounds[outgoing_runs]].tolist(), rows)
    }
    return rows_to_columns(deduped_rows.values(), column_names)


def _find_shard_repeats(shard: pa.Table, sent: pa.Table, length: int) -> Columns:
    """Find duplicates within a shard, and between the shard and the passages routed to it."""
    local = _Passages.of_shard(shard, length)
    incoming = _Passages.of_rows(sent, length)
    suffix_array = suffix_arrays.build_suffix_array(local.data, length)
    # Identical windows are adjacent in the suffix array. Map each offset to an ID for its group.
    group_ids = np.empty(len(suffix_array), np.int32)
    group_ids[suffix_array] = np.cumsum(
        suffix_arrays.build_lcp_array(local.data, suffix_array, length) < length
    )
    occurrences = np.bincount(group_ids[local.fits], minlength=len(suffix_array) + 1)

    starts = np.flatnonzero(incoming.fits)
    offsets = suffix_arrays.find_substrings(
        local.data, suffix_array, incoming.data, starts, length
    )
    is_found = (offsets >= 0) & (occurrences[group_ids[offsets]] > 0)
    occurrences[group_ids[offsets[is_found]]] += 1

    duplicate_mask = local.fits & (occurrences > 1)[group_ids]
    matched_mask = np.zeros_like(incoming.fits)
    matched_mask[starts[is_found]] = True
    rows = chain(
        local.rows(*arrays.find_true_runs(duplicate_mask), with_text=False),
        incoming.rows(*arrays.find_true_runs(matched_mask), with_text=False),
        incoming.rows(
            *arrays.find_true_runs(incoming.fits & ~matched_mask), with_text=True
        ),
    )
    return rows_to_columns(rows, [*_ORIGIN_COLUMNS, "end", "text"])


def _remove_spans_batch(
    texts: list[bytes | None], spans: list[list[dict] | None]
) -> Columns:
    rows = (
        _remove_spans(text, doc_spans) if doc_spans else (0, [], None, None)
        for text, doc_spans in zip(texts, spans)
    )
    return rows_to_columns(rows, ["n_removed", "spans", "kept_bytes", "text"])


def _remove_spans(text: bytes, spans: list[dict]) -> tuple:
    starts, ends = ([span[field] for span in spans] for field in ("start", "end"))
    removed_mask = arrays.range_coverage_mask(starts, ends, len(text))
    kept_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
    merged_spans = list(
        zip(*(bounds.tolist() for bounds in arrays.find_true_runs(removed_mask)))
    )
    return (
        len(text) - len(kept_bytes),
        merged_spans,
        kept_bytes,
        kept_bytes.decode(errors="ignore"),
    )
