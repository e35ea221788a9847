"""Read and write a corpus as compact token ID files, ordered by `doc_id`.

Token IDs are replaced by their corpus-wide frequency rank, so the most frequent take one byte, and
are encoded with Stream VByte. Each file is self-contained. All integers are little-endian:

    file:   "TOKSVB01", uint32 rank count, uint32 token ID per rank, uint32 CRC of the IDs, blocks
    block:  uint64 start, uint32 documents, uint32 tokens, uint32 size and uint32 CRC of the body
    body:   int64 doc_ids, uint32 lengths, one null flag byte per document (1 if doc_id is null),
            control bytes, data bytes

A block's `start` is its token offset in the corpus. Documents never span blocks.
"""

import struct
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length

from marketbars.llm import arrays, shard_files, stream_vbyte
from marketbars.llm.batches import Columns, iter_chunks, map_partitions
from marketbars.llm.ranges import Ranges
from marketbars.llm.scratch import Scratch
from marketbars.llm.tokens import (
    ENCODE_CHUNK_BYTES,
    TEXT_KEY,
    Encoder,
    Vocabulary,
    serialize_token_ids,
    prepare_texts,
)

_MAGIC = b"TOKSVB01"
_BLOCK_HEADER_FORMAT = "<QIIII"
_BLOCKS_SCHEMA = "shard int, start long, tokens long, doc_ids array<long>, lengths array<long>, ids binary"
_MANIFEST_SCHEMA = f"{shard_files.FILE_SCHEMA}, shard int, start long, tokens long"
_DOCUMENTS_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    end_id: int = 1,
    max_file_bytes: int = 1 << 30,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Tokenize every text once, append `end_id`, write the files, and return their manifest.

    Files roll over after the block that reaches `max_file_bytes`. Writing to the same folder again
    replaces its manifest and leaves older files in place.

    Null or empty text encodes to just `end_id`. Texts are never truncated. Null document IDs sort
    last and stay null. Rows with the same ID are ordered by text hash, and duplicate rows are all
    written. Other columns are ignored. Empty input produces an empty manifest.
    """
    vocabulary.check(end_id)
    spark = docs.sparkSession
    texts = prepare_texts(docs)
    ranges = Ranges.of(texts, TEXT_KEY, octet_length("text") + 1, shard_bytes)
    with Scratch(spark) as scratch:
        tokenize = partial(_tokenize_shard, vocabulary=vocabulary, end_id=end_id)
        blocks = scratch.store(
            map_partitions(ranges.sort(texts), tokenize, _BLOCKS_SCHEMA)
        )
        write = partial(
            _write_blocks,
            folder=shard_files.resolve_folder_uri(spark, folder, create=True),
            id_type=vocabulary.id_type,
            ranked_ids=_ids_by_frequency(blocks, vocabulary),
            shard_starts=ranges.starts(blocks, col("tokens")),
            max_file_bytes=max_file_bytes,
        )
        return shard_files.manifest_table(folder).replace(
            map_partitions(blocks, write, _MANIFEST_SCHEMA)
        )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian 32-bit integers).

    A missing, corrupt or truncated file fails the job.
    """
    uri = shard_files.resolve_folder_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with shard_files.open_manifest_entry(uri, entry) as file:
                yield from read_blocks(file)

    return map_partitions(
        shard_files.read_manifest(spark, folder), read_partition, _DOCUMENTS_SCHEMA
    )


def _tokenize_shard(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, end_id: int
) -> Iterator[Columns]:
    """Yield blocks of uncompressed token IDs, each with its token offset within the shard."""
    encoder, start = Encoder(vocabulary, end_id), 0
    for chunk in iter_chunks(batches, "text", ENCODE_CHUNK_BYTES):
        ids, lengths = encoder.encode(chunk["text"])
        yield {
            "shard": chunk["shard"][:1],
            "start": [start],
            "tokens": [len(ids)],
            "doc_ids": [chunk["doc_id"].to_pylist()],
            "lengths": [lengths],
            "ids": [ids.tobytes()],
        }
        start += len(ids)


def _ids_by_frequency(blocks: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Collect the observed token IDs, most frequent first. Vocabulary size bounds the result."""
    vocab_size = vocabulary.size
    id_type = vocabulary.id_type

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(vocab_size, np.int64)
        for ids in (ids for batch in batches for ids in batch["ids"]):
            counts += np.bincount(
                np.frombuffer(ids.as_py(), id_type), minlength=vocab_size
            )
        yield {"token": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_partitions(
        blocks.select("ids"), count_tokens, "token long, n long"
    )
    counts = partial_counts.groupBy("token").agg(F.sum("n").alias("n")).toArrow()
    ranked = counts.sort_by([("n", "descending"), ("token", "ascending")])
    return ranked["token"].to_numpy().astype("<u4")


def _write_blocks(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    id_type: np.dtype,
    ranked_ids: np.ndarray,
    shard_starts: np.ndarray,
    max_file_bytes: int,
) -> Iterator[Columns]:
    """Write each run of consecutive blocks to a file. Blocks are stored in order."""
    id_to_rank = np.zeros(ranked_ids.max(initial=0) + 1, np.uint32)
    id_to_rank[ranked_ids] = np.arange(len(ranked_ids))
    rank_table = ranked_ids.tobytes()
    header = _MAGIC + struct.pack(
        f"<I{len(rank_table)}sI", len(ranked_ids), rank_table, zlib.crc32(rank_table)
    )

    blocks = (
        block for chunk in iter_chunks(batches, "ids") for block in chunk.to_pylist()
    )
    block = next(blocks, None)
    while block:
        shard = block["shard"]
        shard_offset = int(shard_starts[block["shard"]])
        start = end = shard_offset + block["start"]
        with shard_files.PendingFile(folder) as file:
            file.write(header)
            while block and (block["shard"], shard_offset + block["start"]) == (
                shard,
                end,
            ):
                file.write(
                    _encode_block(
                        block, end, id_to_rank[np.frombuffer(block["ids"], id_type)]
                    )
                )
                end, block = end + block["tokens"], next(blocks, None)
                if file.size >= max_file_bytes:
                    break
            entry = file.commit(f"tokens-{start:016d}", ".svb")
            yield {**entry, "shard": [shard], "start": [start], "tokens": [end - start]}


def _encode_block(block: dict, start: int, ranks: np.ndarray) -> bytes:
    doc_ids = np.array([doc_id or 0 for doc_id in block["doc_ids"]], "<i8").tobytes()
    lengths = np.array(block["lengths"], "<u4").tobytes()
    null_mask = bytes(doc_id is None for doc_id in block["doc_ids"])
    body = b"".join([doc_ids, lengths, null_mask, *stream_vbyte.encode(ranks)])
    header = struct.pack(
        _BLOCK_HEADER_FORMAT,
        start,
        len(null_mask),
        len(ranks),
        len(body),
        zlib.crc32(body),
    )
    return header + body


def read_blocks(file: pa.NativeFile) -> Iterator[Columns]:
    """Yield the documents in an open file, block by block. Usable directly by a training loader."""
    if file.read(len(_MAGIC)) != _MAGIC:
        raise ValueError("This is no token file")
    rank_table = file.read(4 * int.from_bytes(file.read(4), "little"))
    if file.read(4) != struct.pack("<I", zlib.crc32(rank_table)):
        raise ValueError("The table of ranks is damaged")
    ranked_ids = np.frombuffer(rank_table, "<u4")

    while header := file.read(struct.calcsize(_BLOCK_HEADER_FORMAT)):
        start, num_docs, num_tokens, body_size, checksum = struct.unpack(
            _BLOCK_HEADER_FORMAT, header
        )
        body = file.read(body_size)
        if zlib.crc32(body) != checksum:
            raise ValueError(f"The block at token {start} is damaged")
        section_sizes = [
            8 * num_docs,
            4 * num_docs,
            num_docs,
            stream_vbyte.control_size(num_tokens),
        ]
        sections = np.split(np.frombuffer(body, np.uint8), np.cumsum(section_sizes))
        doc_ids, lengths, null_mask, control, data = sections
        lengths = lengths.view("<u4").astype(np.int64)
        yield {
            "doc_id": pa.array(doc_ids.view("<i8"), mask=null_mask.view(bool)),
            "start": start + arrays.offsets(lengths)[:-1],
            "n_tokens": lengths,
            "ids": serialize_token_ids(
                ranked_ids[stream_vbyte.decode(control, data, num_tokens)], lengths
            ),
        }
