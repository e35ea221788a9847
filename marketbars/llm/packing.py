"""Pack documents into training sequences, keeping similar documents adjacent.

Each document's token counts are reduced to a few dimensions by a random projection derived from
token hashes. A Hilbert curve orders the projected documents so that neighbours on the curve are
close in every dimension. Documents are range-sorted by curve key, concatenated and split into
sequences. Each shard starts at its global token offset, so only the final sequence can be partial.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)

from marketbars.llm import arrays
from marketbars.llm.batches import Columns, iter_chunks, map_partitions
from marketbars.llm.hilbert import hilbert_keys
from marketbars.llm.ranges import Ranges
from marketbars.llm.scratch import stored
from marketbars.llm.tokens import (
    ENCODE_CHUNK_BYTES,
    TEXT_KEY,
    Encoder,
    Vocabulary,
    serialize_token_ids,
    prepare_texts,
)

_TOKENIZED_SCHEMA = "id long, tag long, split long, doc_id long, curve_key long, doc_tokens long, ids binary"
_SEGMENTS_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)
# With this slope, the logistic function approximates the standard normal CDF.
_LOGISTIC_SLOPE = 1.702


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    sequence_length: int = 4096,
    end_id: int = 2,
    dimensions: int = 6,
    shard_tokens: int = 8 << 20,
) -> DataFrame:
    """Tokenize documents, append `end_id` to each, and split them into sequence segments.

    Each segment has a `doc_id`, its `start` within that document, its `length`, the document's
    `doc_tokens`, its `sequence_id` and `offset` in that sequence, and its `ids` as little-endian
    unsigned 32-bit integers. Every token is in exactly one segment, and sequences have no gaps.

    Null or empty text produces only the end id. Long documents span as many sequences as needed.
    Documents with the same curve key, such as duplicates, are ordered by id with nulls last and may
    span many shards. The same applies to duplicate rows, which are all packed. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    vocabulary.check(end_id)
    if sequence_length < 1 or not 2 <= dimensions <= 31:
        raise ValueError(
            "Sequences need a positive length, and the curve 2 to 31 dimensions"
        )
    tokenize = partial(
        _tokenize, vocabulary=vocabulary, end_id=end_id, dimensions=dimensions
    )
    tokenized = stored(map_partitions(prepare_texts(docs), tokenize, _TOKENIZED_SCHEMA))

    n_tokens = col("doc_tokens")
    ranges = Ranges.of(tokenized, ["curve_key", *TEXT_KEY], n_tokens, shard_tokens)
    split_shard = partial(
        _split_shard_into_segments,
        id_type=vocabulary.id_type,
        shard_starts=ranges.starts(
            tokenized.withColumn("shard", ranges.shard()), n_tokens
        ),
        sequence_length=sequence_length,
    )
    return map_partitions(ranges.sort(tokenized), split_shard, _SEGMENTS_SCHEMA)


def assemble_sequences(
    segments: DataFrame, sequence_length: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Concatenate the segments from `pack_documents` into one training row per `sequence_id`.

    `ids` is padded to `sequence_length` unless the unpadded token count, `n_tokens`, is a power of
    two. `offsets` and `doc_ids` give each segment's start and source document, for attention masks.
    """
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    sequences = segments.groupBy("sequence_id").agg(
        parts, F.sum("length").alias("n_tokens")
    )
    pad_len = when(bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - col("n_tokens")
    )
    padding = unhex(
        repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_len.cast("int"))
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        concat(ids, padding).alias("ids"),
        col("parts.offset").alias("offsets"),
        col("parts.doc_id").alias("doc_ids"),
    )


def _tokenize(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    dimensions: int,
) -> Iterator[Columns]:
    encoder = Encoder(vocabulary, end_id)
    projection = _build_projection_matrix(vocabulary.size, dimensions)
    for chunk in iter_chunks(batches, "text", ENCODE_CHUNK_BYTES):
        ids, lengths = encoder.encode(chunk["text"])
        yield {
            **{name: chunk[name] for name in (*TEXT_KEY, "doc_id")},
            "curve_key": _compute_curve_keys(
                _project_documents(ids, lengths, projection)
            ),
            "doc_tokens": lengths,
            "ids": serialize_token_ids(ids, lengths, vocabulary.id_type),
        }


def _build_projection_matrix(vocab_size: int, dimensions: int) -> np.ndarray:
    """Build a `dimensions` x `vocab_size` matrix of +1/-1 values from the bits of token hashes."""
    hashes = arrays.mix_bits(
        arrays.mix_bits(np.arange(1, vocab_size + 1, dtype=np.uint64))
    )
    return (hashes >> np.arange(dimensions, dtype=np.uint64)[:, None] & 1) * 2.0 - 1


def _project_documents(
    ids: np.ndarray, lengths: np.ndarray, projection: np.ndarray
) -> np.ndarray:
    """Project L2-normalized term frequencies, log-scaled so that common tokens do not dominate."""
    doc_prefixes = np.repeat(np.arange(len(lengths)) << 32, lengths)
    pairs = np.sort(doc_prefixes | ids)
    bounds = arrays.find_run_boundaries(pairs)
    pairs = pairs[bounds[:-1]]
    weights = 1 + np.log(np.diff(bounds))
    doc_starts = arrays.find_run_boundaries(pairs >> 32)[:-1]
    tokens = pairs & 0xFFFFFFFF
    sums = [
        np.add.reduceat(signs[tokens] * weights, doc_starts) for signs in projection
    ]
    return (sums / np.sqrt(np.add.reduceat(weights**2, doc_starts))).T


def _compute_curve_keys(points: np.ndarray) -> np.ndarray:
    """Compute Hilbert keys. An approximate normal CDF spreads the near-normal points evenly."""
    bits = 63 // points.shape[1]
    cdf = (1 + np.tanh(_LOGISTIC_SLOPE / 2 * points)) / 2
    return hilbert_keys(np.minimum(cdf * (1 << bits), (1 << bits) - 1), bits)


def _split_shard_into_segments(
    batches: Iterator[pa.RecordBatch],
    id_type: np.dtype,
    shard_starts: np.ndarray,
    sequence_length: int,
) -> Iterator[Columns]:
    tokens_processed = 0
    for chunk in iter_chunks(batches, "ids"):
        position = int(shard_starts[chunk["shard"][0].as_py()]) + tokens_processed
        ids = np.frombuffer(b"".join(chunk["ids"].to_pylist()), id_type)
        bounds = arrays.offsets(chunk["doc_tokens"].to_numpy())
        splits = np.union1d(
            bounds, np.arange(-position % sequence_length, len(ids), sequence_length)
        )
        starts, lengths = splits[:-1], np.diff(splits)
        doc_indices = np.searchsorted(bounds, starts, side="right") - 1
        sequence_ids, offsets = np.divmod(position + starts, sequence_length)
        yield {
            "doc_id": chunk["doc_id"].take(doc_indices),
            "start": starts - bounds[doc_indices],
            "length": lengths,
            "doc_tokens": chunk["doc_tokens"].take(doc_indices),
            "sequence_id": sequence_ids,
            "offset": offsets,
            "ids": serialize_token_ids(ids, lengths),
        }
        tokens_processed += len(ids)
