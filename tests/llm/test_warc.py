"""Test that WARC archives are complete, ordered, deterministic, and rejected when corrupt."""

import gzip
from hashlib import sha1
from io import BytesIO

import pytest

from marketbars.llm import warc_records
from marketbars.llm.shard_files import PendingFile
from marketbars.llm.warc import read_archives, write_archives
from tests.llm.corpora import (
    make_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "page_id long, url string, html string"
POPULAR = generate_text("popular", 300)
JUST_ENOUGH = "é" * 500
TOO_SMALL = "x" * 999
# Synthetic pages, including WARC header and record injection attempts.
PAGES = [
    *(
        (n, f"http://a.example/{n}", POPULAR if n % 3 == 0 else generate_text(n, 200))
        for n in range(90)
    ),
    *(
        (n, "http://b.example/", html)
        for n, html in enumerate([JUST_ENOUGH, TOO_SMALL] * 2, 100)
    ),
    (110, None, None),
    (111, "", ""),
    (112, "http://c.example/ü b\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\r\n"),
    *[(113, "http://d.example/", generate_text("twice", 300))] * 2,
    *[(-1, "http://e.example/", POPULAR)] * 2,
    (None, "http://f.example/", POPULAR),
    (114, "http://g.example/", generate_text("very long", 300_000)),
]


def expected_records():
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        canonical_id = max(
            other_id
            for other_id, _, other_html in PAGES
            if other_html == html and other_id is not None
        )
        is_revisit = len(payload) >= 1000 and canonical_id != page_id
        type_fields = (
            ("revisit", canonical_id, None)
            if is_revisit
            else ("response", None, payload)
        )
        yield page_id, len(payload), sha1(payload).hexdigest(), *type_fields


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    pages = with_conflicting_columns(make_df(spark, PAGES, SCHEMA))
    return (
        archive_dir,
        write_archives(pages, str(archive_dir), 8000, shard_bytes=40_000).collect(),
    )


def test_round_trip_ignores_files_outside_the_manifest(spark, archive):
    archive_dir, _ = archive
    (archive_dir / "_left_by_a_lost_task.open").write_bytes(b"half a record")
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    )
    records = read_archives(spark, str(archive_dir)).select(*columns, "url").collect()
    assert sort_rows(row[:-1] for row in records) == sort_rows(expected_records())
    urls = {row.page_id: row.url for row in records}
    assert urls[110] is urls[111] is None
    assert urls[112] == "http://c.example/%C3%BC%20b%0D%0AWARC-Type:%20revisit"


def test_files_roll_over_at_size_limit_and_are_ordered_by_page_id(archive):
    archive_dir, manifest = archive
    assert len(manifest) > len({entry.shard for entry in manifest}) > 1
    assert all(entry.bytes <= 8000 or entry.records == 1 for entry in manifest)
    ids = []
    for name in sorted(entry.file for entry in manifest):
        with (archive_dir / name).open("rb") as file:
            ids += [record.page_id for record in warc_records.decode(file)]
    assert ids == [*sorted(page[0] for page in PAGES if page[0] is not None), None]


def test_revisits_reference_response_record_ids(archive):
    archive_dir, manifest = archive
    lines = gzip.decompress(
        b"".join((archive_dir / e.file).read_bytes() for e in manifest)
    ).splitlines()
    ids = [line.split()[1] for line in lines if line.startswith(b"WARC-Record-ID:")]
    referenced_ids = {
        line.split()[1] for line in lines if line.startswith(b"WARC-Refers-To:")
    }
    assert len(set(ids)) == len(PAGES)
    assert len(referenced_ids) == 2 and referenced_ids < set(ids)


def test_output_is_independent_of_input_partitioning(spark, archive, tmp_path):
    pages = make_df(spark, PAGES[::-1], SCHEMA, parts=5)
    manifest = write_archives(pages, str(tmp_path), 8000, shard_bytes=40_000).collect()
    assert sort_rows(manifest) == sort_rows(archive[1])


def test_rejects_corrupted_record():
    record = warc_records.encode(
        warc_records.PageIdentity(1, None, 0), b"hello", "1970-01-01T00:00:00Z"
    )
    corrupted = gzip.compress(gzip.decompress(record).replace(b"hello", b"HELLO"))
    with pytest.raises(ValueError, match="damaged"):
        list(warc_records.decode(BytesIO(corrupted)))


def test_failed_task_cleans_up_partial_file(tmp_path):
    with pytest.raises(RuntimeError), PendingFile(tmp_path.as_uri()) as file:
        file.write(b"half a record")
        raise RuntimeError
    assert not list(tmp_path.iterdir())


def test_empty_table(spark, tmp_path):
    assert write_archives(make_df(spark, [], SCHEMA), str(tmp_path)).isEmpty()
    assert read_archives(spark, str(tmp_path)).isEmpty()
