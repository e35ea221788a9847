"""Test skew handling: heavily duplicated rows are spread across tasks without changing results."""

import gzip
import re
from collections import Counter

from marketbars.llm.floods import Floods
from marketbars.llm.substring_dedup import remove_repeated_words
from marketbars.llm.warc import read_archives, write_archives
from tests.llm.corpora import documents, make_df, sort_rows, generate_text


def test_only_hot_keys_are_deduplicated_and_numbered(spark):
    other_rows = [(2, 0, "twice"), (2, 0, "twice"), (1, 5, "same id")]
    df = make_df(
        spark, [(1, 0, None)] * 1234 + other_rows, "id long, tag long, text string"
    )
    hot_keys = Floods.of(df)
    assert sort_rows(hot_keys.thinned(df).collect()) == sort_rows(
        [(1, 0, None), *other_rows]
    )
    expected = [(1, 0, None, i) for i in range(1234)] + [
        (*row, 0) for row in other_rows
    ]
    assert sort_rows(hot_keys.numbered(df).collect()) == sort_rows(expected)


def test_skewed_revisit_records_are_spread_across_archives(spark, tmp_path):
    html = generate_text("page", 300)
    rows = [(1, "http://a.example/", html)] * 3000 + [(2, "http://b.example/", html)]
    pages_df = make_df(spark, rows, "page_id long, url string, html string")
    manifest = write_archives(pages_df, str(tmp_path)).collect()
    assert max(entry.records for entry in manifest) < 3000 / 4

    records_df = read_archives(spark, str(tmp_path)).select(
        "page_id", "record_type", "refers_to"
    )
    assert Counter(records_df.collect()) == {
        (1, "revisit", 2): 3000,
        (2, "response", None): 1,
    }
    content = b"".join(
        gzip.decompress((tmp_path / entry.file).read_bytes()) for entry in manifest
    )
    assert len(set(re.findall(rb"WARC-Record-ID: (\S+)", content))) == 3001


def test_substring_dedup_is_consistent_across_hot_key_rows(spark):
    passage = generate_text("passage", 25)
    rows = [
        (1, passage),
        *[(2, f"{passage} {generate_text('own', 30)}")] * 1500,
        (3, generate_text("own", 30)),
    ]
    result_df = remove_repeated_words(documents(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert Counter(result_df.collect()) == {(1, 0): 1, (2, 25): 1500, (3, 30): 1}
