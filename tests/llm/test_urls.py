"""Test URL rules on hand-written cases and the URL classifier on held-out hosts."""

import random
from collections import Counter
from itertools import permutations, product

from marketbars.llm.queries import URL_RULES
from marketbars.llm.segmentation import Segmenter
from marketbars.llm.urls import fit_model, fit_segmenter, classify_urls
from tests.llm.corpora import make_df, sort_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
# All hosts are synthetic.
GAMBLING_WORDS = ["casino", "lucky", "bonus", "spins", "roulette", "wager"]
BENIGN_WORDS = [
    "garden",
    "library",
    "recipes",
    "weather",
    "school",
    "roads",
    "museum",
    "history",
]
NEUTRAL_WORDS = ["best", "online", "daily", "world"]
HTML = f"<p>{' '.join(GAMBLING_WORDS + BENIGN_WORDS + NEUTRAL_WORDS)}.</p>"


def test_viterbi_prefers_most_likely_segmentation_over_greedy():
    segmenter = Segmenter.of(
        {"the": 90, "there": 20, "rest": 10, "st": 1, "stop": 9, "op": 1}
    )
    assert segmenter.words("TheRestStop24-qzx") == ["the", "rest", "stop", "qzx"]
    assert segmenter.words("12.-") == []


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = [
        ("http://a.example.net/de/1", "a.example.net", "/de/1", "net/", "block"),
        (
            "HTTP://A.Example.NET/en/X?q=/#f",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("://org/fr/\nx://y", "org", "/fr/\nx://y", "org/fr/", "allow"),
        ("http://a.net?/x", "a.net", "", None, "allow"),
        ("http://É.net:80/", "É.net:80", "/", None, "allow"),
        ("http://a.net/" + "x" * 20_000, "a.net", "/" + "x" * 20_000, "net/", "block"),
        *[("a.net/x", "", "", None, "allow")] * 2,
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = make_df(
        spark,
        [(n or None, case[0], None) for n, case in enumerate(cases)],
        PAGES_SCHEMA,
    )
    classified = classify_urls(with_conflicting_columns(pages), URL_RULES)
    rows = classified.select("url", "host", "path", "rule", "verdict").collect()
    assert sort_rows(rows) == sort_rows(cases)


def make_concatenated_word_urls():
    rng = random.Random(0)
    urls = [
        (
            f"https://{prefix}{first}{second}.example/{rng.choice(NEUTRAL_WORDS)}",
            words is GAMBLING_WORDS,
        )
        for words in (GAMBLING_WORDS, BENIGN_WORDS)
        for first, second in permutations(words, 2)
        for prefix in NEUTRAL_WORDS
    ]
    rng.shuffle(urls)
    return urls[:250], urls[250:]


def accuracy(spark, model, held_out):
    urls = make_df(spark, held_out, "url string, blocked boolean")
    predictions = classify_urls(urls, model=model).collect()
    return sum(row.blocked == (row.verdict == "block") for row in predictions) / len(
        predictions
    )


def test_supervised_model_generalizes_to_unseen_hosts(spark):
    training, held_out = make_concatenated_word_urls()
    labelled = make_df(
        spark, [*training, (None, True), ("x", None)], "url string, blocked boolean"
    )
    model = fit_model(
        make_df(spark, [(1, None, HTML)], PAGES_SCHEMA), labelled, seeds=()
    )
    assert model.segmenter.words("bestluckyspins") == ["best", "lucky", "spins"]
    assert accuracy(spark, model, held_out) >= 0.98


def test_seed_words_provide_weak_labels_and_match_only_whole_words(spark):
    training, held_out = make_concatenated_word_urls()
    pages = make_df(
        spark, [(n, url, HTML) for n, (url, _) in enumerate(training)], PAGES_SCHEMA
    )
    model = fit_model(pages, seeds=["casino", "wager", "roulette", "ads"])
    assert accuracy(spark, model, held_out) >= 0.95
    urls_without_seeds = [
        ("http://luckyspins.example/", True),
        ("http://bestroads.example/", False),
    ]
    assert accuracy(spark, model, urls_without_seeds) == 1


def test_segmenter_retains_rare_words_in_large_vocabulary(spark):
    common_words = ["".join(letters) for letters in product("bdfghjmqvwx", repeat=5)]
    html = f"<p>{' '.join(common_words * 2)} lucky roads</p>"
    segmenter = fit_segmenter(make_df(spark, [(1, None, html)], PAGES_SCHEMA), seeds=())
    assert segmenter.words("luckyroads") == ["lucky", "roads"]
    assert segmenter.total == 2 * len(common_words) + 2


def test_distributed_segmentation_matches_in_memory_segmenter(spark):
    rng = random.Random(1)

    def random_string(alphabet, max_length):
        return "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))

    words = [*(random_string("abcé", 7) for _ in range(3000)), "x" * 24, "y" * 25]
    url_parts = [
        (random_string("abcéB.-", 30), random_string("abcéqz/1", 60))
        for _ in range(200)
    ]
    url_parts += [("", "1"), ("a" + "x" * 24, "y" * 25)]
    pages = make_df(spark, [(1, None, f"<p>{' '.join(words)}</p>")], PAGES_SCHEMA)
    segmented = fit_segmenter(pages, ["qz"]).split(
        make_df(spark, url_parts * 2, "host string, path string")
    )
    reference = Segmenter.of(Counter([*words, "qz"]))
    assert sort_rows(segmented.collect()) == sort_rows(
        (*parts, *map(reference.words, parts)) for parts in {*url_parts}
    )


def test_empty_table(spark):
    assert classify_urls(make_df(spark, [], PAGES_SCHEMA), URL_RULES).isEmpty()
