"""Test quality metrics against a Python reference, and host verdicts on hosts of known quality."""

import re
from collections import Counter

import numpy as np
import pytest

from marketbars.llm.quality import (
    compute_host_verdicts,
    with_quality_metrics,
    with_verdicts,
)
from tests.llm.corpora import (
    documents,
    make_df,
    sort_rows,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"


def brute_force_quality_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force(spark):
    eight_words = generate_text("eight", 8)
    seven_words = generate_text("seven", 7)
    # Hash collision: these words differ only in bytes that the fast word hash skips.
    colliding_words = ["a" * 10 + letter + "a" * 40 for letter in "xy"]
    rows = [
        (1, f"{eight_words} x {seven_words} y {seven_words} z\n{eight_words}"),
        (2, eight_words),
        (3, "a\n\n \n \na\na \nb\r\nb\n\na"),
        (4, "#1 <b>*</b> 5% & $|"),
        (5, "la " * 9),
        (6, f"{seven_words} {colliding_words[0]} {seven_words} {colliding_words[1]}"),
        *((i, generate_text(i, 40, vocabulary=2)) for i in range(10, 30)),
        *make_edge_case_documents(long_words=250_000),
    ]
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    actual = with_quality_metrics(documents(spark, rows)).select(*columns).collect()
    assert sort_rows(actual) == sort_rows(
        (doc_id, *brute_force_quality_metrics(text or "")) for doc_id, text in rows
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0], ids=["broadcast", "salted"])
def test_low_quality_host_is_blocked_unless_sample_is_small(spark, broadcast_bytes):
    good_text, junk_text = generate_text("good", 20), generate_text(
        "junk", 30, stem="#"
    )
    rows = [
        *(
            (0, junk_text if i < 90 else good_text, f"site{i % 30}.example")
            for i in range(900)
        ),
        *((0, None, f"https://www.Farm.example:80/{i}") for i in range(300)),
        (1, good_text, "farm.example"),
        *[(0, "", "small.example")] * 2,
        (2, good_text, "small.example"),
        *[(0, junk_text, None)] * 50,
        (3, good_text, None),
        (4, generate_text("short", 19), "site0.example"),
        (5, junk_text, "site0.example"),
        (None, good_text, "site0.example"),
    ]
    metrics_df = with_quality_metrics(
        with_conflicting_columns(make_df(spark, rows, SCHEMA))
    )
    verdicts = with_verdicts(metrics_df, broadcast_bytes=broadcast_bytes).collect()
    assert len(verdicts) == len(rows) and all(
        row.domain == row.row == "mine" for row in verdicts
    )
    assert {
        r.doc_id: (r.base_failed, r.host_blocked, r.kept)
        for r in verdicts
        if r.doc_id != 0
    } == {
        1: (False, True, False),
        2: (False, False, True),
        3: (False, False, True),
        4: (True, False, False),
        5: (False, False, False),
        None: (False, False, True),
    }


def test_duplicate_line_ratio_ignores_blank_lines(spark):
    def make_text(num_distinct, num_duplicates):
        lines = [generate_text(i, 30) for i in range(num_distinct - 1)] + [
            "read more"
        ] * (num_duplicates + 1)
        return "\n \n\n".join(lines)

    rows = [
        (1, make_text(6, 4), "a"),
        (2, make_text(7, 3), "b"),
        (3, make_text(10, 0), "b"),
    ]
    verdicts = (
        with_verdicts(with_quality_metrics(make_df(spark, rows, SCHEMA)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.kept for row in verdicts] == [False, True, True]
    assert {(row.n_lines, row.base_failed) for row in verdicts} == {(10, False)}
    assert verdicts[0].host_failure_rate > verdicts[1].host_failure_rate


def test_shrinkage_reduces_failure_rate_error(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(2, 8, 400)
    rows = [
        (str(host), bool(rng.random() < rate))
        for host, rate in enumerate(true_rates)
        for _ in range(2 + host % 9)
    ]
    hosts = compute_host_verdicts(
        make_df(spark, rows, "domain string, failed boolean")
    ).collect()
    raw_error = sum(
        (h.failures / h.documents - true_rates[int(h.domain)]) ** 2 for h in hosts
    )
    shrunk_error = sum(
        (h.host_failure_rate - true_rates[int(h.domain)]) ** 2 for h in hosts
    )
    assert shrunk_error < raw_error / 2


def test_empty_table(spark):
    assert with_verdicts(with_quality_metrics(make_df(spark, [], SCHEMA))).isEmpty()
