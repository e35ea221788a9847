"""URL filtering: explicit rules first, then a classifier on the words in the host and path.

Host names concatenate words, so they are first segmented with a unigram model fitted on the page
text. Multinomial naive Bayes then scores the words. Without labelled URLs, it is trained on all
pages using weak supervision: pages whose host contains a seed word are labelled as blocked, so the
model learns the words that co-occur with the seeds.
"""

import math
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    exists,
    explode,
    flatten,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from marketbars.llm.batches import (
    Columns,
    iter_chunks,
    map_partitions,
    map_texts,
    rows_to_columns,
)
from marketbars.llm.rows import unique_column_name
from marketbars.llm.scratch import stored
from marketbars.llm.segmentation import MAX_WORD_LENGTH
from marketbars.llm.word_counts import CorpusSegmenter

# Words that indicate gambling, pornography, pill-selling, advertising and spam hosts.
SEED_WORDS = (
    *("casino", "bets", "betting", "poker", "slots", "jackpot"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra"),
    *("ads", "adserver", "spam", "warez"),
)
_SEED_SHARE = 1e-4
_NUM_FEATURES = 1 << 18
_HOST_COUNT_INDEX = _NUM_FEATURES
_SMOOTHING_WEIGHT = 0.05
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Match standalone words in body text, excluding tag names, attributes and addresses.
_TEXT_WORD_PATTERN = r"[\s>](\p{L}++)(?=[.,;:!?]*+(?:[\s<]|\z))"


class Rule(NamedTuple):
    """An `allow` or `block` rule matching a host (including subdomains) and a path prefix."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """A word segmenter and naive Bayes log odds of blocking: a prior and hashed word weights."""

    segmenter: CorpusSegmenter
    prior: float
    weights: np.ndarray

    def score(self, host_words: Column, path_words: Column) -> Column:
        """Return the log odds that a URL with these words should be blocked."""
        prior, weights = self.prior, self.weights

        def sum_weights(part: str, words: str) -> float:
            return weights[_hash_features(part, words.split())].sum()

        def score_batch(paths: list[str], hosts: list[str]) -> Columns:
            urls = zip(hosts, paths)
            weight_sums = (
                sum_weights("host", host) + sum_weights("path", path)
                for host, path in urls
            )
            return {"score": [prior + weight_sum for weight_sum in weight_sums]}

        joined_words = (array_join(words, " ") for words in (path_words, host_words))
        return map_texts(score_batch, "score double", *joined_words)["score"]


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule] = (), model: UrlModel | None = None
) -> DataFrame:
    """Add or replace the `host`, `path`, `rule`, `block_score` and `verdict` columns.

    The matching rule with the longest combined host and path takes precedence, with ties going to
    the first. If none matches, `rule` is null and the verdict is `block` if the score is positive.
    If `model` is not provided, one is fitted on `pages`, which must then have an `html` column.

    A null URL, or one without `://`, has an empty host and path and is scored by the prior alone.
    An empty path does not match the `/` prefix. URLs are never truncated. IDs are ignored, and
    duplicate rows get the same verdict. Empty input returns an empty DataFrame.
    """
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("A rule's verdict is either allow or block")
    segmenter = model.segmenter if model else fit_segmenter(pages)
    segmented_df = _segment_urls(segmenter, pages)
    model = model or _fit_naive_bayes(
        segmenter, _label_by_seed_words(segmented_df, SEED_WORDS)
    )
    score = model.score(col("host_words"), col("path_words"))

    host_col, path_col, score_col = (
        unique_column_name(pages, name) for name in ("host", "path", "score")
    )
    url_scores = stored(
        segmented_df.select("host", "path", score).toDF(host_col, path_col, score_col)
    )
    join_condition = (col("host") == col(host_col)) & (col("path") == col(path_col))
    scored_df = pages.withColumns(_url_parts()).join(url_scores, join_condition, "left")
    scored_df = scored_df.withColumn("block_score", col(score_col)).drop(
        host_col, path_col, score_col
    )

    rule = _longest_matching_rule(rules, col("host"), col("path"))
    model_verdict = when(col("block_score") > 0, "block").otherwise("allow")
    verdict = coalesce(rule["verdict"], model_verdict)
    return scored_df.withColumns({"rule": rule["name"], "verdict": verdict})


def fit_model(
    pages: DataFrame,
    labelled: DataFrame | None = None,
    seeds: Sequence[str] = SEED_WORDS,
) -> UrlModel:
    """Fit the segmenter on all `pages`, and naive Bayes on `labelled` (or all pages if omitted).

    `labelled` has the columns `url` and `blocked`; rows with a null label are ignored. Each word is
    counted once per host so that hosts with many pages do not dominate. The model's word counts
    are stored in the shared folder until the session ends.
    """
    segmenter = fit_segmenter(pages, seeds)
    if labelled is None:
        return _fit_naive_bayes(
            segmenter, _label_by_seed_words(_segment_urls(segmenter, pages), seeds)
        )

    labelled = labelled.select("url", col("blocked").cast("boolean")).dropna(
        subset="blocked"
    )
    labels = (
        labelled.withColumns(_url_parts()).select("host", "path", "blocked").distinct()
    )
    return _fit_naive_bayes(
        segmenter, labels.join(_segment_urls(segmenter, labelled), ["host", "path"])
    )


def _segment_urls(segmenter: CorpusSegmenter, urls: DataFrame) -> DataFrame:
    """Return each distinct `host` and `path` pair with its `host_words` and `path_words`."""
    return segmenter.split(urls.withColumns(_url_parts()).select("host", "path"))


def _label_by_seed_words(segmented_df: DataFrame, seeds: Sequence[str]) -> DataFrame:
    return segmented_df.withColumn(
        "blocked", exists("host_words", lambda word: word.isin(*seeds))
    )


def _fit_naive_bayes(segmenter: CorpusSegmenter, examples: DataFrame) -> UrlModel:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "path"):
            rows = {
                (url["host"], url["blocked"], feature)
                for url in chunk.to_pylist()
                for part in ("host", "path")
                for feature in (
                    *_hash_features(part, url[f"{part}_words"]),
                    _HOST_COUNT_INDEX,
                )
            }
            yield rows_to_columns(rows, ["host", "blocked", "feature"])

    host_features = map_partitions(
        examples, extract_features, "host string, blocked boolean, feature int"
    ).distinct()
    counts = np.zeros((2, _NUM_FEATURES + 1))
    for blocked, feature, count in (
        host_features.groupBy("blocked", "feature").count().collect()
    ):
        counts[int(blocked), feature] = count
    allowed_hosts, blocked_hosts = counts[:, _HOST_COUNT_INDEX]
    prior = math.log((blocked_hosts + 1) / (allowed_hosts + 1))
    return UrlModel(segmenter, prior, _log_odds(counts[:, :_NUM_FEATURES]))


def fit_segmenter(
    pages: DataFrame, seeds: Sequence[str] = SEED_WORDS
) -> CorpusSegmenter:
    """Fit a segmenter on all words in `html` and hyphenated URL parts. Seeds get a minimum count."""
    text_words = regexp_extract_all(col("html").cast("string"), lit(_TEXT_WORD_PATTERN))
    hyphenated_pattern = r"(?<=-)\p{L}++|(?<!\p{L})\p{L}++(?=-)"
    url_words = regexp_extract_all(
        col("url").cast("string"), lit(hyphenated_pattern), 0
    )
    words = pages.select(
        explode(flatten(array_compact(array(text_words, url_words)))).alias("w")
    )
    # Words too long for the segmenter get a null key: they add to the total but never match a join.
    word = when(length("w") <= MAX_WORD_LENGTH, lower("w")).alias("word")
    counts = stored(words.groupBy(word).count())

    seed_or_null = when(col("word").isin(*seeds), col("word"))
    totals = dict(counts.groupBy(seed_or_null).sum("count").collect())
    min_seed_count = max(1, _SEED_SHARE * sum(totals.values()))
    seed_counts = {seed: max(totals.get(seed, 0), min_seed_count) for seed in seeds}
    return CorpusSegmenter(counts, seed_counts, sum((totals | seed_counts).values()))


def _url_parts() -> dict[str, Column]:
    url = make_valid_utf8(coalesce(col("url").cast("string"), lit("")))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return {
        "host": translate(host, string.ascii_uppercase, string.ascii_lowercase),
        "path": path,
    }


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Return the `name` and `verdict` of the longest matching rule."""
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("name"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<name: string, verdict: string>")
    )


def _hash_features(part: str, words: Sequence[str]) -> list[int]:
    return [zlib.crc32(f"{part}:{word}".encode()) % _NUM_FEATURES for word in words]


def _log_odds(counts: np.ndarray) -> np.ndarray:
    """Compute each feature's log-likelihood ratio from its counts in blocked versus allowed hosts.

    Both classes are smoothed with the pooled frequencies. Additive smoothing would make any rare
    word look typical of the much smaller blocked class.
    """
    totals = counts.sum(axis=1, keepdims=True)
    observed_mask = counts.any(axis=0)
    weights = np.zeros(counts.shape[1])
    if totals.all():
        counts = counts[:, observed_mask]
        pooled_probs = counts.sum(axis=0) / totals.sum()
        allowed_probs, blocked_probs = (
            1 - _SMOOTHING_WEIGHT
        ) * counts / totals + _SMOOTHING_WEIGHT * pooled_probs
        weights[observed_mask] = np.log(blocked_probs / allowed_probs)
    return weights
