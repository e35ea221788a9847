"""Near-duplicate detection using SimHash fingerprints and deletion-variant signatures.

If two fingerprints within Hamming distance k are split into k // 2 + 1 segments, some segment
differs in at most one bit. Treating that bit as a wildcard makes the two segments equal. Each
fingerprint is therefore bucketed by its 64 single-wildcard variants, and the Hamming distance is
verified within each bucket. There are no false negatives, and the keys are almost twice as long as
with the usual k + 1 exact segments, which makes random collisions far rarer.

Exact duplicates share a fingerprint and are indexed once. A skewed variant is split into blocks,
and the block pairs are distributed across tasks. Fingerprints in a bucket are compared only if they
also match on a band of their other bits. Tasks emit a spanning forest rather than all matching pairs.
"""

from collections.abc import Iterator
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from marketbars.llm import arrays
from marketbars.llm.batches import Columns, map_partitions, map_texts
from marketbars.llm.rows import ROW_KEY, row_key, text_bytes
from marketbars.llm.scratch import Scratch, stored
from marketbars.llm.words import WordIndex
from marketbars.operators.components import roots
from marketbars.operators.skew import salted_join
from marketbars.session import get_shuffle_partitions

_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], 1, bitorder="little"
)
_SHINGLE_BATCH_SIZE = 1 << 12
# Random collisions alone fill a block only at around 30 billion distinct fingerprints.
_BLOCK_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (a signed long) and `component_id` for each document.

    Documents are connected if their fingerprints differ in at most `max_distance` bits. The
    `component_id` is the minimum `doc_id` in the connected component, including the document's own.

    Texts without words, including nulls, have fingerprint zero and are matched like any other.
    Duplicate rows are preserved. Null ids stay null and never label a component, so a component with
    only null ids has a null `component_id`. Other columns are ignored. Empty input gives empty output.
    """
    members_df = _assign_components(docs, shingle, max_distance, block_size)
    component_ids_df = members_df.groupBy("root").agg(
        F.min("doc_id").alias("component_id")
    )
    labeled_df = salted_join(members_df, component_ids_df, ["root"], ["place"])
    return labeled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 4,
    max_distance: int = 4,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the lowest `doc_id` is kept, with nulls last. Ties are broken by text hash, then
    arbitrarily for rows with the same id and text. All texts without words form a single group.
    """
    members_df = _assign_components(docs, shingle, max_distance, block_size)
    canonical_keys_df = (
        members_df.groupBy("root")
        .agg(F.min(struct(*ROW_KEY)).alias("key"))
        .select("key.*")
    )
    keyed_df = docs.select(*row_key(), struct("*").alias("row"))
    row_num = row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
    deduped_df = keyed_df.withColumn("repeat", row_num).filter("repeat = 1")
    return deduped_df.join(canonical_keys_df, ROW_KEY, "semi").select("row.*")


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """Compute the SimHash of a binary text column: the bits set in over half of its shingle hashes.

    Text is split on ASCII whitespace, with A-Z lowercased. A shingle is `shingle` consecutive
    words, or all words if there are fewer, joined by spaces and hashed with XXH64.
    """
    result = map_texts(
        lambda texts: {"bits": _compute_fingerprints(texts, shingle)}, "bits long", text
    )
    return result["bits"]


def _compute_fingerprints(texts: list[bytes], shingle: int) -> np.ndarray:
    words = WordIndex([text.lower() for text in texts])
    word_counts = words.counts()
    is_shingle_start = words.fits(shingle)
    is_shingle_start[words.bounds[:-1][word_counts > 0]] = True
    shingle_starts = np.flatnonzero(is_shingle_start)
    shingle_counts = words.counts(is_shingle_start)
    lengths = np.repeat(np.minimum(word_counts, shingle), shingle_counts)

    hashes = np.empty(len(shingle_starts), "<u8")
    hash_fn = xxhash.xxh64_intdigest
    for start in range(0, len(shingle_starts), _SHINGLE_BATCH_SIZE):
        batch = slice(start, start + _SHINGLE_BATCH_SIZE)
        shingles = words.windows(shingle_starts[batch], lengths[batch])
        hashes[batch] = np.fromiter(
            map(hash_fn, shingles, repeat(_SEED)), np.uint64, len(shingles)
        )

    # Counting byte values per text takes 8 passes over the hashes, whereas counting bits takes 64.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        .reshape(-1, 256)
        .astype(float)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _assign_components(
    docs: DataFrame, shingle: int, max_distance: int, block_size: int
) -> DataFrame:
    """Return each row's key, id, fingerprint and `root`, its component's minimum fingerprint."""
    if shingle < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "A shingle needs a word, and the distance must be from 0 to 63 bits"
        )
    fingerprint_col = fingerprint(text_bytes(), shingle).alias("fingerprint")
    # Salt by a unique row id rather than the row key so duplicate rows are spread out too.
    row_id = monotonically_increasing_id().alias("place")
    with Scratch(docs.sparkSession) as scratch:
        fingerprints_df = scratch.store(
            docs.select(*row_key(), col("doc_id").cast("long"), fingerprint_col, row_id)
        )
        distinct_df = scratch.store(fingerprints_df.select("fingerprint").distinct())
        roots_df = roots(find_spanning_edges(distinct_df, max_distance, block_size))
        roots_df = roots_df.withColumnRenamed("node", "fingerprint")
        members_df = salted_join(
            fingerprints_df, roots_df, ["fingerprint"], ["place"], "left"
        )
        return stored(members_df.withColumn("root", coalesce("root", "fingerprint")))


def find_spanning_edges(
    distinct_df: DataFrame, max_distance: int = 4, block_size: int = _BLOCK_SIZE
) -> DataFrame:
    """Return edges that span each near-duplicate component of the distinct `fingerprint` values."""
    bounds = np.linspace(0, 64, max_distance // 2 + 2).astype(int).tolist()
    segments = array(*(_segment(start, end) for start, end in pairwise(bounds)))
    segment_value = col("fingerprint").bitwiseAND(col("mask")).alias("value")
    segments_df = distinct_df.select("fingerprint", inline(segments)).select(
        "*", segment_value
    )

    # A variant covers two segment values, so it can be skewed only if one of them is frequent.
    frequent_df = (
        segments_df.groupBy("first", "last", "value")
        .count()
        .filter(2 * col("count") > block_size)
    )
    blocks_needed = ceil(F.sum("count") / block_size).alias("blocks")
    skewed_df = stored(
        _one_bit_variants(frequent_df).groupBy("wildcard", "variant").agg(blocks_needed)
    )

    num_blocks = coalesce("blocks", lit(1))
    block = pmod(xxhash64("fingerprint"), num_blocks)
    other_block = col("other")
    bucket_id = xxhash64(
        "wildcard", "variant", least(block, other_block), greatest(block, other_block)
    )
    # Fingerprints are small but explode into many variants, so input splits would be too coarse.
    num_partitions = get_shuffle_partitions(distinct_df.sparkSession)
    entries_df = (
        _one_bit_variants(segments_df.repartition(num_partitions, "fingerprint"))
        .join(skewed_df, ["wildcard", "variant"], "left")
        .withColumn("other", explode(sequence(lit(0), num_blocks - 1)))
        .select(bucket_id.alias("cell"), "fingerprint")
        .repartition(num_partitions, "cell")
        .sortWithinPartitions("cell")
    )

    def find_partition_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for bucket_ids, fingerprints in _iter_complete_buckets(batches):
            yield _build_spanning_forest(bucket_ids, fingerprints, max_distance)

    return map_partitions(
        entries_df, find_partition_edges, "fingerprint long, other long"
    )


def _segment(start: int, end: int) -> Column:
    mask = lit(int(np.uint64((1 << end) - (1 << start)).view(np.int64))).cast("long")
    return struct(
        lit(start).alias("first"), lit(end - 1).alias("last"), mask.alias("mask")
    )


def _one_bit_variants(segments_df: DataFrame) -> DataFrame:
    """Explode each segment value into one row per bit, with that bit cleared."""
    wildcards_df = segments_df.withColumn(
        "wildcard", explode(sequence("first", "last"))
    )
    return wildcards_df.withColumn("variant", expr("value & ~shiftleft(1L, wildcard)"))


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield sorted entries as arrays of bucket ids and fingerprints, never splitting a bucket."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        entries = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        last_bucket_start = np.searchsorted(entries[0], entries[0, -1])
        yield entries[:, :last_bucket_start]
        pending = entries[:, last_bucket_start:]
    yield pending


def _build_spanning_forest(
    bucket_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> Columns:
    """Connect the near duplicates in each bucket without an all-pairs comparison.

    With the bits split into `max_distance` + 1 bands, near duplicates match on at least one band.
    Each bucket is therefore self-joined on each band in turn. Key collisions across buckets are
    harmless, since any pair within `max_distance` is a valid edge.
    """
    bucket_sizes = np.diff(arrays.find_run_boundaries(bucket_ids))
    is_candidate = np.repeat(bucket_sizes > 1, bucket_sizes)
    nodes, node_ids = np.unique(fingerprints[is_candidate], return_inverse=True)
    bucket_ids = bucket_ids[is_candidate].view(np.uint64)
    bits = fingerprints[is_candidate].view(np.uint64)
    parents = np.arange(len(nodes))
    for band in range(max_distance + 1):
        join_keys = bucket_ids ^ (
            bits & sum(1 << bit for bit in range(band, 64, max_distance + 1))
        )
        order = np.lexsort([-parents[node_ids], join_keys])
        sorted_ids = node_ids[order]
        sorted_bits = bits[order]
        for left, right in _iter_candidate_pairs(join_keys[order], parents[sorted_ids]):
            is_match = (
                np.bitwise_count(sorted_bits[left] ^ sorted_bits[right]) <= max_distance
            )
            _union_sets(
                parents, sorted_ids[left[is_match]], sorted_ids[right[is_match]]
            )
    is_child = nodes != nodes[parents]
    return {"fingerprint": nodes[is_child], "other": nodes[parents[is_child]]}


def _iter_candidate_pairs(
    keys: np.ndarray, root_ids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs with equal keys by increasing offset, except within a key's last component.

    Entries are sorted by key, then by descending root. A large component of near duplicates is most
    likely to have the lowest root, so once it is connected its members are not compared again.
    """
    bounds = arrays.find_run_boundaries(keys)
    last_indices = np.repeat(bounds[1:] - 1, np.diff(bounds))
    left = np.flatnonzero(root_ids != root_ids[last_indices])
    offset = 1
    while len(left):
        yield left, left + offset
        left = left[left + offset < last_indices[left]]
        offset = offset + 1


def _union_sets(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each node pair in place, compressing all paths to each set's minimum."""
    while (is_disjoint := parents[left] != parents[right]).any():
        left = parents[left[is_disjoint]]
        right = parents[right[is_disjoint]]
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents[:] = grandparents
