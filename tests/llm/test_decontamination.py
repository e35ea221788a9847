"""Test benchmark decontamination against a brute-force n-gram search."""

import re

import pytest

from marketbars.llm.decontamination import find_contamination
from tests.llm.corpora import (
    documents,
    make_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = generate_text("question", 30)
SHARED = generate_text("shared", 12)
# Hash collision: these words differ only in bytes that the fast word hash skips.
LONG_WORD = "a" * 10 + "x" + "a" * 40
ITS_TWIN = "a" * 10 + "y" + "a" * 40
BENCHMARK = [
    (1, QUESTION),
    (10, f"first {SHARED}"),
    (2, f"{SHARED} second"),
    (2, "Short, but WHOLE"),
    (3, None),
    (4, "?!"),
    (None, "nameless item"),
    (5, "Éa"),
    (6, LONG_WORD),
]
DOCUMENTS = [
    (1, f"Before. {QUESTION.upper().replace(' ', ',  ')}! After."),
    (2, " ".join(QUESTION.split()[:9])),
    (3, " ".join(QUESTION.split()[9:19])),
    (4, f"{SHARED} and again {SHARED}"),
    (5, "short but\nwhole, short but not"),
    (6, "a nameless item, éa"),
    (7, "ÉA"),
    (8, ITS_TWIN),
    *[(9, LONG_WORD)] * 2,
    (None, SHARED),
    (10, generate_text("very long", 250_000) + " " + SHARED),
    *make_edge_case_documents(),
]


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text):
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK
    ):
        size = min(10, len(item_words))
        ngrams = {
            tuple(item_words[i : i + size])
            for i in range(len(item_words) - size + 1)
            if size
        }
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in ngrams:
                hit_positions.update(range(i, i + size))
                item_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize(
    "part_bytes", [1 << 20, 200], ids=["one broadcast", "in parts"]
)
def test_contamination_matches_brute_force(spark, part_bytes):
    docs_df = documents(spark, DOCUMENTS)
    benchmark_df = make_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    result_df = find_contamination(docs_df, benchmark_df, part_bytes=part_bytes)
    rows = result_df.select(
        "doc_id", "n_words", "n_hit", "item_ids", "_hits", "_id"
    ).collect()
    expected = [
        (doc_id, *brute_force_contamination(text), "mine", "mine")
        for doc_id, text in DOCUMENTS
    ]
    assert sort_rows(rows) == sort_rows(expected)


def test_removes_only_contaminated_spans(spark):
    docs_df = documents(spark, [DOCUMENTS[0], (2, "Quite\tclean. "), (3, None)])
    rows = (
        find_contamination(docs_df, make_df(spark, BENCHMARK, BENCHMARK_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.clean_text for row in rows] == [
        "Before. ! After.",
        "Quite\tclean. ",
        None,
    ]
    assert [row.hit_spans for row in rows] == [[(1, 31)], [], []]


def test_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), make_df(spark, BENCHMARK, BENCHMARK_SCHEMA)
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, DOCUMENTS[:3]), make_df(spark, [], BENCHMARK_SCHEMA)
    )
    assert [row.n_hit for row in result_df.collect()] == [0, 0, 0]
