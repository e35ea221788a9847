"""Read and write deterministic, sharded WARC archives.

Pages are range-sorted by ID into shards, and each task writes its shard to files that roll over at
a compressed size limit. Headers, record IDs and digests are derived only from the pages, so the
same input produces identical file names and contents regardless of partitioning or task retries.
"""

from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    make_valid_utf8,
    sha2,
    struct,
    unhex,
)

from marketbars.llm import shard_files, warc_records
from marketbars.llm.batches import (
    CHUNK_BYTES,
    Columns,
    iter_chunks,
    map_partitions,
    rows_to_columns,
)
from marketbars.llm.floods import UNIQUE_ROW_KEY, Floods
from marketbars.llm.ranges import Ranges
from marketbars.llm.rows import ROW_KEY, row_key, text_bytes
from marketbars.llm.scratch import Scratch
from marketbars.llm.warc_records import PageIdentity, Record
from marketbars.operators.skew import salted_join

_MANIFEST_SCHEMA = (
    f"{shard_files.FILE_SCHEMA}, shard int, records long, first_id long, last_id long"
)
_HEADER_BYTES = 500
_DEFAULT_DATE = datetime(1970, 1, 1, tzinfo=timezone.utc)


def write_archives(
    pages: DataFrame,
    folder: str,
    max_file_bytes: int = 1_000_000_000,
    min_revisit_bytes: int = 1000,
    captured_at: datetime = _DEFAULT_DATE,
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row and return the manifest.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the highest ID gets the
    response record and the others get revisit records. A file exceeds `max_file_bytes` only if a
    single record does. Shards hold about `shard_bytes` before compression, or more once the limit
    of 32,768 shards is reached. Writing to the same folder again replaces its manifest and leaves
    older files in place.

    Null `html` is written as an empty payload. A null or empty URL is read back as null. Whitespace,
    control and non-ASCII characters in URLs are percent-encoded. Null IDs are written last but rank
    lowest when choosing the response. Duplicate rows each get a record of the same type. Other
    columns are ignored. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    records = pages.select(
        *row_key("page_id", "url", "html"),
        col("page_id").cast("long"),
        make_valid_utf8(col("url").cast("string")).alias("url"),
        text_bytes("html").alias("payload"),
    )
    write = partial(
        _write_shard,
        folder=shard_files.resolve_folder_uri(spark, folder, create=True),
        max_file_bytes=max_file_bytes,
        date=captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"),
    )
    with Scratch(spark) as scratch:
        payload_metadata = {
            "size": length("payload"),
            "digest": unhex(sha2("payload", 256)),
        }
        digests = scratch.store(records.withColumns(payload_metadata).drop("payload"))
        hot_keys = Floods.of(digests)
        records, digests = hot_keys.numbered(records), hot_keys.numbered(digests)
        ranges = Ranges.of(
            digests, UNIQUE_ROW_KEY, col("size") + _HEADER_BYTES, shard_bytes
        )
        # Sort each revisit marker just before its page to avoid shuffling payloads for a join.
        revisit_markers = _find_revisits(
            digests.filter(col("size") >= min_revisit_bytes)
        )
        combined_df = records.unionByName(revisit_markers, allowMissingColumns=True)
        sorted_df = ranges.sort(combined_df, col("original").isNull(), "url")
        return shard_files.manifest_table(folder).replace(
            map_partitions(sorted_df, write, _MANIFEST_SCHEMA)
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all files in a folder's manifest into a DataFrame with `warc_records.Record` columns.

    A missing, corrupt or truncated file fails the job.
    """
    read = partial(_read_files, folder=shard_files.resolve_folder_uri(spark, folder))
    return map_partitions(
        shard_files.read_manifest(spark, folder), read, warc_records.RECORD_SCHEMA
    )


def _find_revisits(digests: DataFrame) -> DataFrame:
    """Return the row key of each revisit and the `original` page it refers to."""
    page = struct("page_id", "tag", "url")
    originals = digests.groupBy("digest").agg(
        F.max(page).alias("original"), count("*").alias("n")
    )
    duplicates = salted_join(
        digests, originals.filter("n > 1"), ["digest"], UNIQUE_ROW_KEY
    )
    return duplicates.filter(page != col("original")).select(
        *UNIQUE_ROW_KEY, "original"
    )


def _iter_compressed_records(
    batches: Iterator[pa.RecordBatch], date: str
) -> Iterator[tuple[dict, bytes]]:
    """Yield the row and compressed WARC record for each page."""
    rows = (
        row for chunk in iter_chunks(batches, "payload") for row in chunk.to_pylist()
    )
    for (*_, duplicate_idx), group in groupby(rows, itemgetter(*UNIQUE_ROW_KEY)):
        original = None
        for row in group:
            if row["original"]:
                original = PageIdentity(**row["original"])
            else:
                page = PageIdentity(
                    row["page_id"], row["url"], row["tag"], duplicate_idx
                )
                yield row, warc_records.encode(page, row["payload"], date, original)
                duplicate_idx += 1


def _write_shard(
    batches: Iterator[pa.RecordBatch], folder: str, max_file_bytes: int, date: str
) -> Iterator[Columns]:
    gzip_members = _iter_compressed_records(batches, date)
    part = 0
    row, gzip_member = next(gzip_members, (None, b""))
    while row:
        first_row, num_records = row, 0
        with shard_files.PendingFile(folder) as file:
            while row and (
                not num_records or file.size + len(gzip_member) <= max_file_bytes
            ):
                file.write(gzip_member)
                last_row, num_records = row, num_records + 1
                row, gzip_member = next(gzip_members, (None, b""))
            yield {
                **file.commit(f"pages-{first_row['shard']:05d}-{part:05d}", ".warc.gz"),
                "shard": [first_row["shard"]],
                "records": [num_records],
                "first_id": [first_row["page_id"]],
                "last_id": [last_row["page_id"]],
            }
        part += 1


def _read_files(batches: Iterator[pa.RecordBatch], folder: str) -> Iterator[Columns]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        records, buffered_bytes, num_records = [], 0, 0
        with shard_files.open_manifest_entry(folder, entry) as file:
            for num_records, record in enumerate(warc_records.decode(file), 1):
                records.append(record)
                buffered_bytes += len(record.payload or b"") + _HEADER_BYTES
                if buffered_bytes >= CHUNK_BYTES:
                    yield rows_to_columns(records, Record._fields)
                    records, buffered_bytes = [], 0
        if num_records != entry["records"]:
            raise ValueError(
                f"{entry['file']} holds {num_records} records, not {entry['records']}"
            )
        yield rows_to_columns(records, Record._fields)
