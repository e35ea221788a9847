"""Test secret scanning on hand-written cases and held-out credentials.

All credentials in this file are fake; most come from a seeded random generator.
"""

import math
import random
import string
from hashlib import sha256
from itertools import product

import pytest

from marketbars.llm import automata, queries
from marketbars.llm.secret_scan import find_secrets, learn_formats
from tests.llm.corpora import documents, make_df, sort_rows, make_edge_case_documents

SYLLABLES = [
    "in",
    "ter",
    "na",
    "tion",
    "al",
    "re",
    "con",
    "struct",
    "ing",
    "de",
    "ment",
    "ex",
]


def made_up_key(generator):
    return "zq_test_" + "".join(
        generator.choices(string.ascii_letters + string.digits, k=24)
    )


def long_word(generator):
    return "".join(generator.choices(SYLLABLES, k=14))


def test_state_merging_infers_loop_and_preserves_fixed_prefix():
    rng = random.Random(0)
    examples = ["XY-" + "7" * (1 + int(rng.expovariate(0.2))) for _ in range(500)]
    automaton = automata.infer_automaton(examples)
    assert len(automaton) <= 7
    assert automata.negative_log_likelihood(automaton, "XY-" + "7" * 100) < 40
    assert (
        automata.negative_log_likelihood(automaton, "YX-777")
        > automata.negative_log_likelihood(automaton, "XY-777") + 15
    )
    assert automata.negative_log_likelihood(automaton, "XY-7z") == math.inf
    for transitions in automaton:
        assert math.isclose(sum(2**-bits for bits, _ in transitions.values()), 1)


def test_pattern_spans_and_masks(spark):
    hex_digits = "0123456789abcdef01234567"
    access_key = "AKIA" + "MADEUP12" * 2
    cases = [
        (
            '😀 PassWord\' :  "abc123" é',
            [("assign", 16, 22)],
            '😀 PassWord\' :  "[SECRET]" é',
        ),
        ("apikey=abcde, token\t= abcdef, ſecret=abcdef", [], None),
        ("token=token=abcdef", [("assign", 6, 18)], "token=[SECRET]"),
        ("token=token: abcdef", [], None),
        (
            f"api_key={hex_digits}X.",
            [("assign", 8, 34), ("hex", 8, 32)],
            "api_key=[SECRET]",
        ),
        (f"{hex_digits[1:]} {access_key[:-1]}", [], None),
        (
            f"x{access_key} {hex_digits}",
            [("access", 1, 21), ("hex", 22, 46)],
            "x[SECRET] [SECRET]",
        ),
        (
            " " * 2_000_000 + hex_digits,
            [("hex", 2_000_000, 2_000_024)],
            " " * 2_000_000 + "[SECRET]",
        ),
        *((text, [], None) for _, text in make_edge_case_documents()),
    ]
    result_df = find_secrets(
        documents(spark, [(i // 2 or None, case[0]) for i, case in enumerate(cases)])
    )
    actual = [
        (row.text, [*map(tuple, row.secrets)], row.masked_text)
        for row in result_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(
        (text, spans, masked or text) for text, spans, masked in cases
    )


def test_learned_formats_detect_secrets_without_keywords(spark):
    rng = random.Random(1)
    labelled_docs = [(0, f"token = {made_up_key(rng)}") for _ in range(40)]
    clean_docs = [(1, " ".join(long_word(rng) for _ in range(20))) for _ in range(200)]
    hard_negatives = [
        (1, "_".join(words * 3)) for words in product(SYLLABLES[:4], repeat=4)
    ]
    numeric_docs = [(1, f"order {rng.getrandbits(72)}") for _ in range(50)]
    held_out_docs = [(2, f"use {made_up_key(rng)}.") for _ in range(100)]
    result_df = find_secrets(
        documents(
            spark,
            labelled_docs + clean_docs + hard_negatives + numeric_docs + held_out_docs,
        )
    )
    actual = {(row.doc_id, *map(tuple, row.secrets)) for row in result_df.collect()}
    assert actual == {(0, ("assign", 8, 40)), (1,), (2, ("format", 4, 36))}


def test_report_includes_full_matches_and_inferred_spans(spark, tmp_path):
    # These are fake credentials.
    rng = random.Random(5)
    hex_digits = "0123456789abcdef01234567"
    cases = [
        ('😀 PassWord\' :  "abc123" é', "", "assign:2:22"),
        (f"api_key={hex_digits}X.", "", "assign:0:34,hex:8:32"),
        (
            f"{hex_digits}apikey=AKIA{'MADEUP12' * 2}",
            "",
            "hex:0:25,assign:24:51,access:31:51",
        ),
        (f"{made_up_key(rng)} secret:abcdef", "format:0:32,", "assign:33:46"),
        ("password=abcde", "", ""),
        (None, "", ""),
        (" ".join(long_word(rng) for _ in range(4000)), "", ""),
        *((f"token = {made_up_key(rng)}", "", "assign:0:40") for _ in range(40)),
    ]
    docs_df = documents(spark, [(i, case[0]) for i, case in enumerate(cases)])
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    rows = sorted(queries.secret_spans(spark, tmp_path).collect())
    assert [(row.spans, row.base_sha256) for row in rows] == [
        (inferred + base, sha256(base.encode()).hexdigest())
        for _, inferred, base in cases
    ]


@pytest.mark.parametrize("taught, bare", [(6, 6), (12, 12), (40, 32), (300, 300)])
def test_keys_of_any_length_are_learned_and_scored(spark, taught, bare):
    rng = random.Random(3)

    # These are fake keys.
    def make_key(length):
        return "Zq_" + "".join(rng.choices(string.ascii_uppercase, k=length - 3))

    labelled_docs = [(0, f"token = {make_key(taught)}") for _ in range(40)]
    clean_docs = [
        (1, " ".join(long_word(rng)[:length] for length in range(2, 30)) * 9)
    ] * 200
    rows = (
        labelled_docs + clean_docs + [(2, f"use {make_key(bare)}.") for _ in range(10)]
    )
    result_rows = find_secrets(documents(spark, rows)).collect()
    actual = {(row.doc_id, *map(tuple, row.secrets)) for row in result_rows}
    assert actual == {
        (0, ("assign", 8, 8 + taught)),
        (1,),
        (2, ("format", 4, 4 + bare)),
    }
    assert {row.masked_text for row in result_rows if row.doc_id == 2} == {
        "use [SECRET]."
    }


@pytest.mark.parametrize("count", [0, 5, 200])
def test_batch_scores_match_individual_scores(count):
    rng = random.Random(4)
    factories = made_up_key, long_word
    formats = [
        automata.infer_automaton([factory(rng) for _ in range(50)])
        for factory in factories
    ]
    texts = [
        factories[i % 2](rng)[: i % 41] + "é" * (i % 17 == 3) for i in range(count)
    ]
    expected = [
        min(automata.negative_log_likelihood(automaton, text) for automaton in formats)
        for text in texts
    ]
    assert automata.min_negative_log_likelihoods(formats, texts).tolist() == expected


def test_learns_formats_from_caller_supplied_credentials(spark):
    rng = random.Random(2)
    examples = [("vendor", made_up_key(rng)) for _ in range(30)]
    examples += [(None, None), ("odd", "é" * 20)]
    labelled_df = make_df(spark, examples, "kind string, value string")
    text = " ".join(long_word(rng) for _ in range(500))
    docs_df = documents(spark, [(1, f"{made_up_key(rng)} {text}")])
    result_df = find_secrets(
        docs_df, learn_formats(docs_df, labelled_df, examples_per_kind=20)
    )
    assert result_df.first().masked_text == f"[SECRET] {text}"


def test_empty_table(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
