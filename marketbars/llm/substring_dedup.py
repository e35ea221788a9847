"""Exact word-level substring deduplication using fixed-block anchors. Keeps the first occurrence.

Each document is split into non-overlapping blocks of half a window, so every window contains a full
block. Only the blocks are indexed, but the index is probed with the rolling hash at every word,
which finds duplicates at any alignment:

1. Probes and blocks are bucketed by hash. A probe hits only the earliest block with its hash, so a
   passage shared by a million documents produces one hit per probe, not a million.
2. Hits on consecutive blocks form a chain. Its words are fetched with some context on either side
   and compared with the probing text, and the match is extended in both directions. If a chain has
   any mismatch, each of its blocks is compared and extended separately.
3. A common phrase appears in many contexts, and the earliest may not be the one a window duplicates.
   In that case, the window and its first occurrence both contain a hit whose extension did not cover
   them. These few unresolved windows are compared directly, using a 128-bit BLAKE2 digest.

Documents are sorted by id and bundled, so a word's *position* (bundle id and word offset) also
defines a global order. Probes are shuffled as packed arrays, at about five bytes per probe.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from hashlib import blake2b
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from marketbars.llm import arrays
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
    process_bundle_requests,
    get_bundle_texts,
)
from marketbars.llm.floods import Floods
from marketbars.llm.ranges import SHARD_BITS, Ranges
from marketbars.llm.rows import (
    ROW_KEY,
    row_key,
    text_bytes,
    with_struct_fields,
    join_annotation,
)
from marketbars.llm.scratch import Scratch, stored
from marketbars.llm.words import WordIndex
from marketbars.session import get_shuffle_partitions

_WORD_BITS = 30
_WORD_MASK = (1 << _WORD_BITS) - 1
_BUNDLE_BITS = 63 - _WORD_BITS - SHARD_BITS
_BUNDLES_PER_RANGE = 8
_BUNDLES_PER_BUCKET = 8
_MAX_FAN_OUT = 256
_REBUCKET_CHUNK_BYTES = 4 << 20
_ENTRIES_SCHEMA = "bucket int, is_probe boolean, hashes binary, gaps binary"
_ENTRY_SORT_KEY = ("bucket", "is_probe")
_HITS_SCHEMA = "bundle long, probes array<int>, blocks array<long>"
_CHAINS_SCHEMA = "prober long, bundle long, first int, size int, probes array<int>"
_EXCERPTS_SCHEMA = (
    "bundle long, size int, probes array<int>, before binary, core binary, after binary"
)
_WINDOWS_SCHEMA = (
    "id long, tag long, start int, end int, position long, high long, low long"
)
_RESULT_SCHEMA = "n_words long, n_removed long, spans array<struct<start: int, end: int>>, text binary"

_BucketFn = Callable[[bool, np.ndarray, np.ndarray], Columns]
_Excerpt = tuple[bytes, bytes, bytes]


def remove_repeated_words(
    docs: DataFrame, window: int = 20, bundle_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that has an earlier occurrence.

    Words are split on ASCII whitespace and compared exactly. Occurrences are ordered by `doc_id`,
    then by start offset within the document. Matching uses the original input, before any removal.

    Adds or replaces `n_words`, `n_removed` and `spans`, the maximal removed ranges as word offsets.
    The spans are removed from `text`, preserving the surrounding whitespace.

    A null text has no words and stays null. Long texts are never truncated. Null ids sort last, and
    different texts with the same id are ordered by hash. Rows with the same id and text count as one
    document and all receive its result. Empty input gives empty output.
    """

    def remove_spans(texts: list[bytes], spans: list[list[dict] | None]) -> Columns:
        words = WordIndex(texts)
        is_removed = words.flags(spans)
        n_removed = words.counts(is_removed)
        return {
            "n_words": words.counts(),
            "n_removed": n_removed,
            "spans": words.spans(is_removed),
            "text": [
                text if n else None
                for text, n in zip(words.without(is_removed), n_removed)
            ],
        }

    annotated_df, annotation_col = join_annotation(
        docs, find_repeated_spans(docs, window, bundle_bytes), "spans"
    )
    annotated_df = annotated_df.withColumn(
        annotation_col,
        map_texts(remove_spans, _RESULT_SCHEMA, text_bytes(), col(annotation_col)),
    )
    text = coalesce(col(annotation_col)["text"].cast("string"), "text")
    return with_struct_fields(
        annotated_df, col(annotation_col).withField("text", text)
    ).drop(annotation_col)


def find_repeated_spans(
    docs: DataFrame, window: int = 20, bundle_bytes: int = 2 << 20
) -> DataFrame:
    """Return the row key and duplicate word `spans` of each affected document. Spans may overlap."""
    if window < 2:
        raise ValueError("A window needs at least two words")
    block = (window + 1) // 2
    with Scratch(docs.sparkSession) as scratch:
        bundles_df = scratch.store(_build_sorted_bundles(docs, bundle_bytes, scratch))
        chains_df = scratch.store(
            _build_chains(_hits(bundles_df, block, scratch), block)
        )
        fetch_fn = partial(_fetch_excerpts, margin=window - block)
        excerpt_words = col("size") + window
        words_per_call = bundle_bytes // 16
        excerpts_df = scratch.store(
            process_bundle_requests(
                bundles_df,
                chains_df,
                excerpt_words,
                words_per_call,
                fetch_fn,
                _EXCERPTS_SCHEMA,
            )
        )
        extend_fn = partial(_extend_chains, window=window, block=block)
        candidates_df = scratch.store(
            map_cogroups(
                bundles_df, excerpts_df, ["bundle"], extend_fn, _WINDOWS_SCHEMA
            )
        )

        unresolved_df = candidates_df.filter(col("position").isNotNull())
        digest_stats_df = unresolved_df.groupBy("high", "low").agg(
            F.min("position").alias("first"), count("*").alias("occurrences")
        )
        # With both join sides materialized, AQE can split a skewed digest found in every bundle.
        later_windows_df = unresolved_df.join(
            scratch.store(digest_stats_df.filter("occurrences > 1")), ["high", "low"]
        )
        later_windows_df = later_windows_df.filter("position > first").select(
            candidates_df.columns
        )
        duplicates_df = candidates_df.filter(col("position").isNull()).union(
            later_windows_df
        )
        spans = collect_list(struct("start", "end")).alias("spans")
        return stored(duplicates_df.groupBy(*ROW_KEY).agg(spans))


def _build_sorted_bundles(
    docs: DataFrame, bundle_bytes: int, scratch: Scratch
) -> DataFrame:
    """Deduplicate documents and pack them into bundles whose ids follow row key order."""
    texts_df = docs.select(*row_key(), text_bytes().alias("text"))
    sizes_df = scratch.store(texts_df.select(*ROW_KEY, length("text").alias("size")))
    hot_keys = Floods.of(sizes_df)
    texts_df = hot_keys.thinned(texts_df)
    sizes_df = hot_keys.thinned(sizes_df)
    ranges = Ranges.of(
        sizes_df, ROW_KEY, col("size") + 1, _BUNDLES_PER_RANGE * bundle_bytes
    )
    row_num = row_number().over(Window.partitionBy(*ROW_KEY, "shard").orderBy("shard"))
    deduped_df = (
        ranges.sort(texts_df, "shard")
        .withColumn("repeat", row_num)
        .filter("repeat = 1")
    )

    def build_partition_bundles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk_index, chunk in enumerate(iter_chunks(batches, "text", bundle_bytes)):
            if chunk_index >> _BUNDLE_BITS:
                raise ValueError("Too many bundles to number them; take larger ones")
            bundle_id = chunk["shard"][0].as_py() << _BUNDLE_BITS | chunk_index
            keys = {name: [chunk[name].to_numpy()] for name in ROW_KEY}
            yield {**build_bundle(bundle_id, chunk["text"].to_pylist()), **keys}

    return map_partitions(
        deduped_df,
        build_partition_bundles,
        f"{BUNDLE_SCHEMA}, id array<long>, tag array<long>",
    )


def _hits(bundles_df: DataFrame, block: int, scratch: Scratch) -> DataFrame:
    """Return the probes that hit an earlier block and the block positions, per bundle and bucket.

    A bucket's index must fit in memory, so the bucket count grows with the corpus. Splitting a bundle
    across too many buckets at once would produce one row per probe. Bucketing therefore runs in
    passes, each with a fan-out of a few hundred: one pass for 4 GB of text, and three for 250 TB.
    """
    min_buckets = min(get_shuffle_partitions(bundles_df.sparkSession), _MAX_FAN_OUT)
    target_buckets = max(
        math.ceil(bundles_df.count() / _BUNDLES_PER_BUCKET), min_buckets, 2
    )
    num_passes = math.ceil(math.log(target_buckets, _MAX_FAN_OUT))
    fan_out = math.ceil(target_buckets ** (1 / num_passes))
    num_partitions = min(fan_out**num_passes, 1 << SHARD_BITS)

    bucket_fn = partial(_bucket_hashes, buckets=fan_out, is_last=num_passes == 1)
    entries_df = map_partitions(
        bundles_df,
        partial(_bucket_bundle_hashes, block=block, deal=bucket_fn),
        _ENTRIES_SCHEMA,
    )
    for pass_num in range(2, num_passes + 1):
        salt = pmod(
            xxhash64("gaps"), lit(math.ceil(num_partitions / fan_out ** (pass_num - 1)))
        )
        shuffled_df = entries_df.repartition(
            num_partitions, "bucket", salt
        ).sortWithinPartitions(*_ENTRY_SORT_KEY)
        bucket_fn = partial(
            _bucket_hashes, buckets=fan_out**pass_num, is_last=pass_num == num_passes
        )
        entries_df = scratch.store(
            map_partitions(
                shuffled_df, partial(_rebucket_entries, deal=bucket_fn), _ENTRIES_SCHEMA
            )
        )
    blocks_first_df = entries_df.repartitionById(
        num_partitions, "bucket"
    ).sortWithinPartitions(*_ENTRY_SORT_KEY)
    return map_partitions(blocks_first_df, _probe_buckets, _HITS_SCHEMA)


def _bucket_bundle_hashes(
    batches: Iterator[pa.RecordBatch], block: int, deal: _BucketFn
) -> Iterator[Columns]:
    for bundle in (
        batch.slice(row, 1) for batch in batches for row in range(len(batch))
    ):
        words = WordIndex(get_bundle_texts(bundle))
        base_position = bundle["bundle"][0].as_py() << _WORD_BITS
        hashes = arrays.rolling_hashes(words.full_hashes(), block)
        probe_mask = words.fits(block)
        word_offsets = np.arange(len(words)) - np.repeat(
            words.bounds[:-1], words.counts()
        )
        for is_probe, mask in (
            (False, probe_mask & (word_offsets % block == 0)),
            (True, probe_mask),
        ):
            yield deal(is_probe, hashes[mask], base_position + np.flatnonzero(mask))


def _rebucket_entries(
    batches: Iterator[pa.RecordBatch], deal: _BucketFn
) -> Iterator[Columns]:
    for chunk in iter_chunks(batches, "hashes", _REBUCKET_CHUNK_BYTES):
        for (_, is_probe), rows in groupby(
            chunk.to_pylist(), itemgetter(*_ENTRY_SORT_KEY)
        ):
            yield deal(is_probe, *_unpack_entries(rows))


def _bucket_hashes(
    is_probe: bool,
    hashes: np.ndarray,
    positions: np.ndarray,
    buckets: int,
    is_last: bool,
) -> Columns:
    """Pack hashes into one row per bucket by their upper 32 bits, which the last pass drops.

    Positions are delta-encoded and split into byte planes, which compresses best.
    """
    bucket_ids = ((hashes >> 32) * buckets >> 32).astype(np.int64)
    sorted_keys = np.sort(bucket_ids << _WORD_BITS | np.arange(len(hashes)))
    bucket_ids = sorted_keys >> _WORD_BITS
    order = sorted_keys & _WORD_MASK
    hashes = hashes[order].astype("<u4" if is_last else "<u8")
    positions = positions[order]
    rows = []
    for start, end in pairwise(arrays.find_run_boundaries(bucket_ids).tolist()):
        byte_planes = (
            np.diff(positions[start:end], prepend=0).view(np.uint8).reshape(-1, 8).T
        )
        compressed_deltas = zstandard.compress(byte_planes.tobytes(), 1)
        rows.append(
            (
                int(bucket_ids[start]),
                is_probe,
                hashes[start:end].tobytes(),
                compressed_deltas,
            )
        )
    return rows_to_columns(rows, [*_ENTRY_SORT_KEY, "hashes", "gaps"])


def _unpack_entries(rows: Iterable[dict]) -> tuple[np.ndarray, np.ndarray]:
    """Decode the hashes and positions from rows produced by `_bucket_hashes`."""
    hashes, positions = [], []
    for row in rows:
        byte_planes = np.frombuffer(
            zstandard.decompress(row["gaps"]), np.uint8
        ).reshape(8, -1)
        positions.append(np.cumsum(np.frombuffer(byte_planes.T.tobytes(), np.int64)))
        hashes.append(
            np.frombuffer(
                row["hashes"], f"<u{len(row['hashes']) // byte_planes.shape[1]}"
            )
        )
    return np.concatenate(hashes), np.concatenate(positions)


def _probe_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Index each bucket's blocks, then stream its probes and look them up in the index."""
    rows = (
        row for chunk in iter_chunks(batches, "hashes") for row in chunk.to_pylist()
    )
    indexed_bucket = None
    for (bucket, is_probe), group in groupby(rows, itemgetter(*_ENTRY_SORT_KEY)):
        if not is_probe:
            indexed_bucket, index = bucket, _earliest_blocks(*_unpack_entries(group))
        elif bucket == indexed_bucket:
            yield from (_probe_index(*index, *_unpack_entries([row])) for row in group)


def _earliest_blocks(
    hashes: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the earliest position of each."""
    order = np.argsort(hashes)
    starts = arrays.find_run_boundaries(hashes[order])[:-1]
    return hashes[order[starts]], np.minimum.reduceat(positions[order], starts)


def _probe_index(
    block_hashes: np.ndarray,
    block_positions: np.ndarray,
    hashes: np.ndarray,
    positions: np.ndarray,
) -> Columns:
    order = np.argsort(hashes)
    slots = np.empty(len(hashes), np.int64)
    slots[order] = np.searchsorted(block_hashes, hashes[order]).clip(
        max=len(block_hashes) - 1
    )
    is_hit = (block_hashes[slots] == hashes) & (block_positions[slots] < positions)
    bundle_ids = positions[is_hit] >> _WORD_BITS
    probe_offsets = positions[is_hit] & _WORD_MASK
    bounds = arrays.find_run_boundaries(bundle_ids)
    return {
        "bundle": bundle_ids[bounds[:-1]],
        "probes": pa.ListArray.from_arrays(bounds, probe_offsets.astype(np.int32)),
        "blocks": pa.ListArray.from_arrays(bounds, block_positions[slots[is_hit]]),
    }


def _build_chains(hits_df: DataFrame, block: int) -> DataFrame:
    """Merge each probing bundle's hits into runs of blocks to fetch, with their probe offsets."""

    def build_partition_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(*batch.columns))
        for probe_bundle_id, group in groupby(rows, lambda row: row[0].as_py()):
            hit_arrays = (
                [field.values.to_numpy() for field in row[1:]] for row in group
            )
            yield _chain_hits(
                probe_bundle_id, *map(np.concatenate, zip(*hit_arrays)), block
            )

    return map_partitions(
        hits_df.repartition("bundle").sortWithinPartitions("bundle"),
        build_partition_chains,
        _CHAINS_SCHEMA,
    )


def _chain_hits(
    probe_bundle_id: int,
    probe_offsets: np.ndarray,
    block_positions: np.ndarray,
    block: int,
) -> Columns:
    order = np.lexsort([probe_offsets, block_positions - probe_offsets])
    probe_offsets = probe_offsets[order]
    block_positions = block_positions[order]
    is_consecutive = (np.diff(probe_offsets) == block) & (
        np.diff(block_positions) == block
    )
    chain_starts = np.flatnonzero(np.concatenate([[True], ~is_consecutive]))
    sizes = block * np.diff(chain_starts, append=len(probe_offsets))

    probes_by_run = {}
    for start, size, offset in zip(
        block_positions[chain_starts].tolist(),
        sizes.tolist(),
        probe_offsets[chain_starts].tolist(),
    ):
        probes_by_run.setdefault(
            (start >> _WORD_BITS, start & _WORD_MASK, size), []
        ).append(offset)
    rows = ((probe_bundle_id, *run, offsets) for run, offsets in probes_by_run.items())
    return rows_to_columns(rows, ["prober", "bundle", "first", "size", "probes"])


def _iter_excerpts(
    words: WordIndex, starts: np.ndarray, sizes: int | np.ndarray, margin: int
) -> Iterator[_Excerpt]:
    """Yield each word range with up to `margin` context words from the same text on either side."""
    ends, data = starts + sizes, words.data
    context_starts = np.maximum(starts - margin, words.bounds[words.text_of(starts)])
    context_ends = np.minimum(ends + margin, words.bounds[words.text_of(ends - 1) + 1])
    for context_start, start, end, context_end in zip(
        *(
            words.starts[indices]
            for indices in (context_starts, starts, ends, context_ends)
        )
    ):
        yield data[context_start:start], data[start : end - 1], data[end:context_end]


def _fetch_excerpts(bundle: pa.Table, chains: pa.Table, margin: int) -> Columns:
    starts = chains["first"].to_numpy()
    sizes = chains["size"].to_numpy()
    excerpts = _iter_excerpts(
        WordIndex(get_bundle_texts(bundle)), starts, sizes, margin
    )
    return {
        **rows_to_columns(excerpts, ["before", "core", "after"]),
        "bundle": chains["prober"],
        "size": chains["size"],
        "probes": chains["probes"],
    }


def _extend_chains(
    bundle: pa.Table, excerpts: pa.Table, window: int, block: int
) -> Columns:
    """Return a bundle's verified duplicate spans, plus unresolved windows with position and digest."""
    words = WordIndex(get_bundle_texts(bundle))
    is_window_start = words.fits(window)
    hit_starts, hit_ends, match_starts, match_ends = _verify_and_extend_matches(
        words, excerpts, block, window - block
    )
    is_duplicate = is_window_start & arrays.range_coverage_mask(
        match_starts, match_ends - window + 1, len(words)
    )
    contains_hit = is_window_start & arrays.range_coverage_mask(
        hit_starts - block + 1, hit_ends - block + 1, len(words)
    )

    unresolved_starts = np.flatnonzero(contains_hit & ~is_duplicate)
    first_offset_by_text = {}
    for offset, text in zip(
        unresolved_starts.tolist(), words.windows(unresolved_starts, window)
    ):
        is_duplicate[offset] = first_offset_by_text.setdefault(text, offset) != offset
    digests = b"".join(
        blake2b(text, digest_size=16).digest() for text in first_offset_by_text
    )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    offsets = np.fromiter(first_offset_by_text.values(), np.int64)
    positions = (bundle["bundle"][0].as_py() << _WORD_BITS) + offsets

    run_starts, run_ends = arrays.find_true_runs(is_duplicate)
    starts = np.concatenate([run_starts, offsets])
    text_indices = words.text_of(starts)
    null_padding = pa.nulls(len(run_starts), pa.int64())
    return {
        **{name: bundle[name][0].values.take(text_indices) for name in ROW_KEY},
        "start": starts - words.bounds[text_indices],
        "end": np.concatenate([run_ends - 1, offsets])
        + window
        - words.bounds[text_indices],
        "position": pa.concat_arrays([null_padding, pa.array(positions)]),
        "high": pa.concat_arrays([null_padding, pa.array(high)]),
        "low": pa.concat_arrays([null_padding, pa.array(low)]),
    }


def _verify_and_extend_matches(
    words: WordIndex, excerpts: pa.Table, block: int, margin: int
) -> tuple[np.ndarray, ...]:
    """Return the word ranges of all hash hits and the extended ranges of the verified matches."""
    probes = excerpts["probes"].combine_chunks()
    starts = probes.flatten().to_numpy()
    row_indices = probes.value_parent_indices().to_numpy()
    sizes = excerpts["size"].to_numpy()[row_indices]
    source_excerpts = list(
        zip(*(excerpts[name].to_pylist() for name in ("before", "core", "after")))
    )

    matches = []
    probe_excerpts = _iter_excerpts(words, starts, sizes, margin)
    for start, size, row, chain in zip(
        starts.tolist(), sizes.tolist(), row_indices.tolist(), probe_excerpts
    ):
        pairs = [(chain, source_excerpts[row])]
        if size > block and chain[1] != source_excerpts[row][1]:
            pairs = zip(
                *(
                    _split_chain_into_blocks(excerpt, size, block, margin)
                    for excerpt in pairs[0]
                )
            )
            size = block
        for n, ((before, core, after), source) in enumerate(pairs):
            if core == source[1]:
                left = _common_prefix_length(
                    before.split()[::-1], source[0].split()[::-1]
                )
                right = _common_prefix_length(after.split(), source[2].split())
                matches.append(
                    (start + n * size - left, start + (n + 1) * size + right)
                )
    return starts, starts + sizes, *np.array(matches, np.int64).reshape(-1, 2).T


def _split_chain_into_blocks(
    chain: _Excerpt, size: int, block: int, margin: int
) -> Iterator[_Excerpt]:
    """Split a chain, which may span multiple texts, into one excerpt per block."""
    before, core, after = chain
    words = WordIndex((before + core + b" " + after).split(b"\n"))
    return _iter_excerpts(
        words, len(before.split()) + np.arange(0, size, block), block, margin
    )


def _common_prefix_length(left: list[bytes], right: list[bytes]) -> int:
    """Return the number of leading words that match."""
    mismatches = (n for n, (a, b) in enumerate(zip(left, right)) if a != b)
    return next(mismatches, min(len(left), len(right)))
