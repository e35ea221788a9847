"""Test report queries on the sample tables against reference SQL or brute-force implementations."""

import re
import zlib
from hashlib import sha256
from pathlib import Path

import duckdb
import numpy as np
import pytest

from marketbars.llm import queries, queries_sql
from tests.llm import test_quality, test_simhash
from tests.llm.corpora import sort_rows


@pytest.fixture(scope="module")
def database(sample):
    with duckdb.connect() as connection:
        for table_name in ("documents", "pages", "benchmark", "labels"):
            path = Path(sample, f"{table_name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(table_name)
        yield connection


@pytest.fixture(scope="module")
def texts(database):
    return dict(
        database.sql("SELECT doc_id, coalesce(text, '') FROM documents").fetchall()
    )


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "warc_round_trip", "block_anchor_dedup"]
)
def test_report_matches_reference_sql(spark, sample, database, name):
    result_df = getattr(queries, name)(spark, sample)
    expected = database.sql(getattr(queries_sql, name.upper()))
    assert result_df.columns == expected.columns
    assert sort_rows(result_df.collect()) == sort_rows(expected.fetchall())


def test_quality_rules_agree_with_labels(spark, sample, database, texts):
    rows = {
        row.doc_id: row for row in queries.host_quality_rules(spark, sample).collect()
    }
    assert {doc_id: row[1:6] for doc_id, row in rows.items()} == {
        doc_id: test_quality.brute_force_quality_metrics(text)
        for doc_id, text in texts.items()
    }
    labels = database.sql("SELECT doc_id, quality FROM labels").fetchall()
    good_kept = [
        rows[doc_id].kept
        for doc_id, quality in labels
        if quality == 1 and not rows[doc_id].base_failed
    ]
    bad_kept = [rows[doc_id].kept for doc_id, quality in labels if quality == 0]
    assert sum(good_kept) >= 0.99 * len(good_kept) and sum(bad_kept) <= 0.4 * len(
        bad_kept
    )


def test_fingerprints_are_unsigned_hex(spark, sample, texts):
    rows = queries.simhash_near_duplicates(spark, sample).collect()
    assert {row.doc_id: row.fingerprint for row in rows} == {
        doc_id: f"{test_simhash.brute_force_fingerprint(text):016x}"
        for doc_id, text in texts.items()
    }


def test_secret_digests_match_regex_search(spark, sample, texts):
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    rows = queries.secret_spans(spark, sample).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = [
            (kind, *match.span())
            for kind, pattern, group, min_length in rules
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[group]) >= min_length
        ]
        formatted_spans = [
            ":".join(map(str, span)) for span in sorted(spans, key=lambda span: span[1])
        ]
        assert row.base_sha256 == sha256(",".join(formatted_spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
        assert set(formatted_spans) <= set(row.spans.split(","))


def test_suffix_array_dedup_matches_brute_force(spark, sample, texts):
    encoded = {doc_id: text.encode() for doc_id, text in texts.items()}
    window_hashes = (
        hash(text[i : i + 200])
        for text in encoded.values()
        for i in range(len(text) - 199)
    )
    hashes = np.fromiter(window_hashes, np.int64)
    order = np.argsort(hashes)
    is_duplicate = np.zeros(len(hashes), bool)
    duplicate_indices = np.flatnonzero(np.diff(hashes[order]) == 0)
    is_duplicate[order[duplicate_indices]] = is_duplicate[
        order[duplicate_indices + 1]
    ] = True

    expected = []
    end_offsets = np.cumsum([max(len(text) - 199, 0) for text in encoded.values()])
    for (doc_id, text), doc_mask in zip(
        encoded.items(), np.split(is_duplicate, end_offsets)
    ):
        prefix_sums = np.cumsum(np.pad(doc_mask, (200, len(text) - len(doc_mask))))
        is_removed = prefix_sums[200:] > prefix_sums[: len(text)]
        digest = sha256(np.frombuffer(text, np.uint8)[~is_removed]).hexdigest()
        num_spans = np.diff(is_removed, prepend=False, append=False).sum() // 2
        expected.append(
            (doc_id, len(text), int(is_removed.sum()), int(num_spans), digest)
        )
    assert sort_rows(queries.suffix_array_dedup(spark, sample).collect()) == sort_rows(
        expected
    )


def test_checksums_match_tokenizer_output(spark, sample, texts, tokenizer):
    encodings = tokenizer.encode_batch_fast(
        list(texts.values()), add_special_tokens=False
    )
    token_ids = {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}

    expected, offset = [], 0
    for doc_id in sorted(token_ids):
        expected.append(
            (
                doc_id,
                offset,
                len(token_ids[doc_id]) + 1,
                zlib.crc32(np.array([*token_ids[doc_id], 1], "<u4")),
            )
        )
        offset += len(token_ids[doc_id]) + 1
    assert sort_rows(
        queries.token_file_round_trip(spark, sample).collect()
    ) == sort_rows(expected)

    pieces = queries.hilbert_packing(spark, sample).collect()
    assert sum(piece.length for piece in pieces) == offset
    for piece in pieces:
        expected_ids = np.array([*token_ids[piece.doc_id], 2], "<u4")[piece.start :][
            : piece.length
        ]
        assert piece.ids_crc32 == zlib.crc32(expected_ids)


def test_url_classifier_blocks_only_suspicious_hosts(spark, sample):
    rows = queries.url_filter(spark, sample).filter("rule IS NULL").collect()
    suspicious_pattern = re.compile("casino|bets|pills|adult|spam|ads-")
    assert {
        (bool(suspicious_pattern.search(row.host)), row.verdict) for row in rows
    } == {
        (True, "block"),
        (False, "allow"),
    }
