"""Document quality rules and host-level blocking.

Heuristic rules catch only part of a low-quality host's output, so when most of a host's documents
fail, the rest are rejected too. Raw failure rates would block small hosts by chance, so they are
shrunk towards the mean using a beta prior fitted across all hosts.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    monotonically_increasing_id,
    nullif,
    octet_length,
    regexp_extract,
    struct,
    var_pop,
)

from marketbars.llm import arrays
from marketbars.llm.batches import Columns, map_texts
from marketbars.llm.rows import text_bytes, with_struct_fields
from marketbars.llm.scratch import stored
from marketbars.llm.words import WHITESPACE, WordIndex
from marketbars.operators.skew import salted_join

_SYMBOLS = b"#*$%&|<>"
_UNCOUNTED_BYTES = WHITESPACE + bytes(range(0x80, 0xC0))
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
    "n_repeat_words long"
)
_MIN_PRIOR_DOCUMENTS = 2.0
_MAX_PRIOR_DOCUMENTS = 1000.0
_BYTES_PER_HOST = 64


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for documents (word count, percent of words or lines) and host failure rates."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_symbol_percent: int = 25
    max_dup_line_percent: int = 30
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return a predicate on the metric columns for too short or too repetitive documents."""
        too_short = col("n_words") < self.min_words
        return too_short | _exceeds_percent("n_repeat_words", self.max_repeat_percent)

    def any_failed(self) -> Column:
        """Return a predicate for failing the base, symbol or duplicate line rules."""
        return (
            self.base_failed()
            | _exceeds_percent("n_symbols", self.max_symbol_percent)
            | _exceeds_percent("n_dup_lines", self.max_dup_line_percent, of="n_lines")
        )


def _exceeds_percent(metric: str, percent: int, of: str = "n_words") -> Column:
    return 100 * col(metric) > percent * col(of)


def with_quality_metrics(docs: DataFrame, window: int = 8) -> DataFrame:
    """Add the metrics used by the quality rules, replacing existing columns of the same names.

    Words are delimited by ASCII whitespace. The metrics are `n_words`; `word_chars`, code points in
    words; `n_symbols`, characters in `#*$%&|<>`; `n_lines`, non-blank lines; `n_dup_lines`,
    non-blank lines that duplicate an earlier line; and `n_repeat_words`, words covered by an n-gram
    of `window` words that occurs more than once in the text. All are zero for null or empty text.
    Long texts are not truncated.
    """

    def compute_metrics(texts: list[bytes]) -> Columns:
        words = WordIndex(texts)
        lines_by_doc = [_non_blank_lines(text) for text in texts]
        return {
            "n_words": words.counts(),
            "word_chars": [
                len(text.translate(None, _UNCOUNTED_BYTES)) for text in texts
            ],
            "n_symbols": [
                len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
            ],
            "n_lines": [len(lines) for lines in lines_by_doc],
            "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_by_doc],
            "n_repeat_words": words.counts(_repeated_ngram_mask(words, window)),
        }

    return with_struct_fields(
        docs, map_texts(compute_metrics, _METRICS_SCHEMA, text_bytes())
    )


def _non_blank_lines(text: bytes) -> list[bytes]:
    return [line for line in text.split(b"\n") if line.strip(WHITESPACE)]


def _repeated_ngram_mask(words: WordIndex, window: int) -> np.ndarray:
    """Flag words in repeated n-grams. Candidates are found by hash and verified byte for byte."""
    starts = np.flatnonzero(words.fits(window))
    doc_idx = np.repeat(
        np.arange(len(words.bounds) - 1, dtype=np.uint64), words.counts()
    )[starts]
    hashes = arrays.rolling_hashes(words.hashes(), window)[starts] + doc_idx
    sorted_hashes = np.sort(hashes)
    dup_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(dup_hashes):
        return np.zeros(len(words), bool)

    is_candidate = (
        dup_hashes.take(np.searchsorted(dup_hashes, hashes), mode="clip") == hashes
    )
    starts = starts[is_candidate]
    ngrams = list(zip(doc_idx[is_candidate].tolist(), words.windows(starts, window)))
    counts = Counter(ngrams)
    starts = starts[[counts[ngram] > 1 for ngram in ngrams]]
    return arrays.range_coverage_mask(starts, starts + window, len(words))


def extract_domain(source: Column) -> Column:
    """Return the lowercase domain of a name, host or URL (no `www.`/port/path), null if empty."""
    host = regexp_extract(
        lower(source), r"^(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#:]*)", 1
    )
    return nullif(host, lit(""))


def compute_host_verdicts(
    failures: DataFrame, max_failure_rate: float = 0.5
) -> DataFrame:
    """Aggregate per-document `failed` flags into a smoothed rate and blocked flag per `domain`.

    A host is blocked if its rate exceeds both `max_failure_rate` and the mean across hosts. This
    avoids penalizing individual hosts when the failure rate is high across the whole corpus.
    """
    counts = count("*").alias("documents"), count_if("failed").alias("failures")
    hosts = stored(
        failures.filter(col("domain").isNotNull()).groupBy("domain").agg(*counts)
    )
    mean, strength = _fit_beta_prior(hosts)
    # Round so that floating-point summation order does not affect the verdict.
    rate = F.round(
        (col("failures") + mean * strength) / (col("documents") + strength), 6
    )
    blocked = rate > max(max_failure_rate, round(mean, 6))
    return hosts.withColumns({"host_failure_rate": rate, "host_blocked": blocked})


def _fit_beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """Estimate the prior mean and strength (in documents) by beta-binomial method of moments.

    Hosts are weighted equally so that a very large host does not dominate the prior.
    """
    rate = col("failures") / col("documents")
    moments = hosts.agg(avg(rate), var_pop(rate), avg(1 / col("documents")))
    mean, variance, mean_inverse_size = moments.first()
    if not variance or mean_inverse_size >= 1:
        return mean or 0.0, _MAX_PRIOR_DOCUMENTS
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    strength = 1 / correlation - 1 if correlation > 0 else _MAX_PRIOR_DOCUMENTS
    return mean, min(max(strength, _MIN_PRIOR_DOCUMENTS), _MAX_PRIOR_DOCUMENTS)


def with_verdicts(
    metrics_df: DataFrame,
    host: str = "source",
    rules: QualityThresholds = QualityThresholds(),
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Apply document rules and host blocking to the output of `with_quality_metrics`.

    `host` names the column that identifies each document's host. Adds or replaces `base_failed`,
    `rule_failed`, `host_failure_rate`, `host_blocked` and `kept`, which is true if no rule failed
    and the host is not blocked. The input is materialized so that metrics are computed only once;
    drop unneeded columns first. Host verdicts are broadcast if they fit in `broadcast_bytes`.
    Otherwise a salted join handles skewed hosts.

    Documents without a host are subject only to the document rules and have a null rate. Ids are
    ignored. Duplicate rows all count towards their host and get the same verdict. Empty input
    returns an empty DataFrame.
    """
    domain = extract_domain(col(host).cast("string")).alias("domain")
    failed = rules.any_failed().alias("failed")
    row_id = monotonically_increasing_id().alias("place")
    df = stored(metrics_df.select(struct("*").alias("row"), domain, failed, row_id))

    verdicts = compute_host_verdicts(df, rules.max_host_failure_rate)
    size_bytes = (
        verdicts.agg(F.sum(octet_length("domain") + _BYTES_PER_HOST)).first()[0] or 0
    )
    if size_bytes <= broadcast_bytes:
        joined = df.join(broadcast(verdicts), "domain", "left")
    else:
        joined = salted_join(df, verdicts, ["domain"], ["place"], "left")

    blocked = coalesce("host_blocked", lit(False))
    added = {
        "rule_failed": col("failed"),
        "host_failure_rate": col("host_failure_rate"),
        "host_blocked": blocked,
        "kept": ~col("failed") & ~blocked,
    }
    inputs = {
        name: col("row")[name]
        for name in metrics_df.columns
        if name.lower() not in added
    }
    result = joined.select(
        *(column.alias(name) for name, column in {**inputs, **added}.items())
    )
    return result.withColumn("base_failed", rules.base_failed())
