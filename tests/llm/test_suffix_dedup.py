"""Test suffix arrays against naive sorting, and deduplication against brute-force window counts."""

import os
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from marketbars.llm import suffix_arrays
from marketbars.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)

SHORT_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9]), max_size=40
).map(b"".join)


@settings(deadline=None, max_examples=300)
@given(SHORT_BYTES_STRATEGY.filter(len), SHORT_BYTES_STRATEGY, st.integers(2, 50))
def test_suffix_array_lcp_and_search_match_brute_force(data, query, depth):
    def get_prefix(text, start):
        return text[start : start + depth].ljust(depth, b"\0")

    suffix_array = suffix_arrays.build_suffix_array(data, depth)
    prefixes = [get_prefix(data, start) for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(data))) and prefixes == sorted(
        prefixes
    )

    expected_lcp = [
        len(os.path.commonprefix([data[a:], data[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    lcp_array = suffix_arrays.build_lcp_array(data, suffix_array, depth)
    assert list(lcp_array) == [0, *np.minimum(expected_lcp, depth)]

    patterns = [get_prefix(query, start) for start in range(len(query))]
    ranks = suffix_arrays.search(
        data, suffix_array, query, np.arange(len(query)), depth
    )
    assert list(ranks) == [
        prefixes.index(pattern) if pattern in prefixes else -1 for pattern in patterns
    ]
    offsets = suffix_arrays.find_substrings(
        data, suffix_array, query, np.arange(len(query)), depth
    )
    assert [n >= 0 and get_prefix(data, n) for n in offsets] == [
        pattern in prefixes and pattern for pattern in patterns
    ]


def brute_force_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[n : n + length] for t in texts for n in range(len(t) - length + 1)
    )
    for (doc_id, original_text), text in zip(rows, texts):
        removed = [False] * len(text)
        for n in range(len(text) - length + 1):
            if counts[text[n : n + length]] > 1:
                removed[n : n + length] = [True] * length
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removed) if not is_removed
        )
        spans = [(run[0], run[-1] + 1) for run in runs]
        kept_text = original_text and kept_bytes.decode(errors="ignore")
        yield doc_id, len(text), sum(removed), kept_bytes, kept_text, spans


def assert_matches_brute_force(spark, rows, length, shard_bytes):
    result = remove_repeated_bytes(
        documents(spark, rows), length, shard_bytes
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, r.n_removed, r.kept_bytes, r.text, [*map(tuple, r.spans)])
        for r in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force_dedup(rows, length))
    assert all(row.id == row["_spans"] == "mine" for row in result)


def test_deduplicates_passages_documents_and_edge_cases_across_shards(spark):
    passage = generate_text("passage", 60)
    phrase = generate_text("phrase", 25)
    rows = [
        *(
            (n, f"{generate_text(n, 30)} {passage} {generate_text(-n, 30)}")
            for n in range(1, 30)
        ),
        *(
            (n, f"{generate_text(n, 30)} {phrase} {generate_text(n % 5, 30, stem='v')}")
            for n in range(30, 60)
        ),
        *((n, generate_text("copy", 120)) for n in range(60, 90)),
        (90, "A" + generate_text("exact", 60)[:200] + "B"),
        (91, "C" + generate_text("one short", 60)[:199] + "D"),
        (92, "z" * 200),
        (93, "y" * 201),
        (94, "halves " + generate_text("halves", 60)[:150]),
        (95, generate_text("halves", 60)[150:] + generate_text(95, 30)),
        *make_edge_case_documents(),
        (96, "E" + generate_text("exact", 60)[:200] + "F"),
        (97, "G" + generate_text("one short", 60)[:199] + "H"),
        (98, generate_text("halves", 60)[:300]),
        (99, generate_text("long", 3000)[3900:4300]),
        (100, "é" + generate_text("cut character", 50) + "é"),
        (101, "ũ" + generate_text("cut character", 50) + "è"),
    ]
    assert_matches_brute_force(spark, rows, 200, 4096)


def test_random_texts_with_all_anchors_duplicated(spark):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices("ab", k=rng.randrange(400)))) for n in range(80)]
    assert_matches_brute_force(spark, rows, 20, 256)


def test_empty_table(spark):
    assert remove_repeated_bytes(documents(spark, [])).isEmpty()


def test_rejects_shard_smaller_than_two_windows(spark):
    with pytest.raises(ValueError, match="two windows"):
        remove_repeated_bytes(documents(spark, []), 200, 300)
