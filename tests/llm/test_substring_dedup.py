"""Test word-level substring deduplication against a brute-force sliding-window scan."""

import pytest

from marketbars.llm.substring_dedup import remove_repeated_words
from marketbars.llm.words import WordIndex
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)


def brute_force_dedup(rows, window):
    seen, results = set(), {}
    for row in sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0)):
        words, removed = (row[1] or "").encode().split(), set()
        for n in range(len(words) - window + 1):
            if (ngram := tuple(words[n : n + window])) in seen:
                removed.update(range(n, n + window))
            seen.add(ngram)
        kept_words = [word for n, word in enumerate(words) if n not in removed]
        results[row] = row[0], len(words), len(removed), kept_words
    return [results[row] for row in rows]


def assert_matches_brute_force(spark, rows, window, bundle_bytes):
    result = remove_repeated_words(
        documents(spark, rows), window, bundle_bytes
    ).collect()
    actual = [
        (r.doc_id, r.n_words, r.n_removed, (r.text or "").encode().split())
        for r in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, window))
    assert all(row.id == row["_spans"] == "mine" for row in result)
    return {row.doc_id: row for row in result}


def test_deduplicates_passages_at_every_alignment_and_edge_cases(spark):
    passage = generate_text("passage", 20)
    short = generate_text("short", 19)
    phrase = generate_text("phrase", 10)
    # The phrase is a block of documents 100 and 101, but only 101 has the context that 102 repeats.
    in_context = f"{generate_text('left', 5)} {phrase} {generate_text('right', 5)}"
    # These words collide because they differ only in bytes that the fast word hash skips.
    colliding_words = ["a" * 10 + letter + "a" * 40 for letter in "xyy"]
    rows = [
        *(
            (
                n,
                f"{generate_text(n, n)} {passage} {generate_text(-n, 7)} {short} end{n}",
            )
            for n in range(40, 0, -1)
        ),
        *((n, generate_text("copy", 100)) for n in range(50, 90)),
        (100, f"{phrase} {generate_text(100, 30)}"),
        (101, f"{generate_text(101, 5)} {in_context} {generate_text(-101, 9)}"),
        (102, "Keep\tthis\n" + in_context.replace(" ", "\n ") + "  too"),
        (103, "la " * 45),
        *(
            (104 + n, f"{generate_text('a', 12)} {word} {generate_text('b', 12)}")
            for n, word in enumerate(colliding_words)
        ),
        (None, passage),
        (10_000, generate_text("long", 3000)[5000:9000]),
        *make_edge_case_documents(),
    ]
    result = assert_matches_brute_force(spark, rows, 20, 2048)
    assert (result[102].text, result[102].spans) == ("Keep\tthis\n  too", [(2, 22)])
    assert result[9001].text is None


def test_full_hash_depends_on_every_byte():
    words = [
        b"a" * prefix_len + b"b" + b"a" * suffix_len
        for prefix_len in range(40)
        for suffix_len in range(40)
    ]
    assert len(set(WordIndex(words).full_hashes().tolist())) == len(words)


@pytest.mark.parametrize("collide", [False, True])
def test_removes_duplicate_spans_around_hash_collision(spark, monkeypatch, collide):
    if collide:
        monkeypatch.setattr(WordIndex, "full_hashes", WordIndex.hashes)
    # These URLs are synthetic test data.
    colliding_urls = [
        f"https://example.com/2023/{day}/index.html" for day in ("07/11", "08/12")
    ]
    rows = [
        (
            2 * left + n,
            f"{generate_text(left, left)} {url} {generate_text(-left, 199 - left)}",
        )
        for left in range(95, 105)
        for n, url in enumerate(colliding_urls)
    ]
    result = assert_matches_brute_force(spark, rows, 20, 2048)
    assert (result[200].spans, result[201].spans) == ([], [(0, 100), (101, 200)])


def test_match_chain_crossing_document_boundary_on_one_side(spark):
    a, b, c, d, e, f = (
        generate_text(n, size) for n, size in enumerate([30, 30, 30, 30, 10, 10])
    )
    texts = [a, b, f"{a} {b}", f"{c} {d}", c, d, e, f, f"{e} {f}"]
    result = assert_matches_brute_force(
        spark, [(0, generate_text("first", 9000)), *enumerate(texts, 1)], 20, 1 << 20
    )
    assert [result[n].n_removed for n in range(1, 10)] == [0, 0, 60, 0, 30, 30, 0, 0, 0]


@pytest.mark.parametrize("window, vocabulary", [(7, 3), (12, 2)])
def test_random_texts_with_all_blocks_duplicated(spark, window, vocabulary):
    assert_matches_brute_force(
        spark,
        [(n, generate_text(n, n % 50, vocabulary)) for n in range(150)],
        window,
        512,
    )


def test_three_level_bucket_fan_out(spark, monkeypatch):
    monkeypatch.setattr("marketbars.llm.substring_dedup._MAX_FAN_OUT", 2)
    rows = [
        (n, f"{generate_text(n, n % 13)} {generate_text(n % 20, 30, stem='v')}")
        for n in range(100)
    ]
    assert_matches_brute_force(spark, rows, 20, 1024)


def test_empty_table(spark):
    assert remove_repeated_words(documents(spark, [])).isEmpty()
