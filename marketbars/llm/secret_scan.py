"""Detect and mask credentials using regex patterns and formats inferred from their matches.

The patterns only match credentials that follow a keyword or have a well-known format. Their matches
serve as labelled examples for inferring one automaton per format. Every other string of six or more
characters in the corpus is then scored against all formats, and is flagged as a secret if it is
much more likely under one of them than under a background model of the corpus text.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, create_map, length, lit, pmod, xxhash64

from marketbars.llm import arrays, automata
from marketbars.llm.batches import (
    Columns,
    iter_chunks,
    map_partitions,
    map_texts,
    rows_to_columns,
)
from marketbars.llm.rows import text_bytes, with_struct_fields
from marketbars.session import cached

_MIN_SECRET_LENGTH = 6
# Maps each kind to a regex that captures the credential, and the credential's minimum length.
_PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        _MIN_SECRET_LENGTH,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
# A run of credential characters with no leading or trailing dots, plus any base64 padding.
_CANDIDATE_PATTERN = re.compile(
    rf"(?<![\w+/-])(?=[\w+/.=-]{{{_MIN_SECRET_LENGTH}}})[\w+/-][\w+/.-]*(?<!\.)=*",
    re.ASCII,
)
INFERRED_KIND = "format"
_KINDS = [*_PATTERNS, INFERRED_KIND]
_MIN_EXAMPLES = 3
_BIGRAM_PRIOR_WEIGHT = 1000
_ALPHABET = "".join(automata.CLASS_OF)
_ALPHABET_INDEX_TABLE = bytes(
    _ALPHABET.index(char if char in _ALPHABET else automata.END)
    for char in map(chr, range(256))
)
_SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long>>"
_RESULT_SCHEMA = (
    f"secrets {_SPANS_SCHEMA}, masked_text string, secret_matches {_SPANS_SCHEMA}"
)


class Span(NamedTuple):
    """A credential's kind and its half-open range in code points."""

    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretFormatModel:
    """One automaton per secret format, plus background character bigram costs in bits."""

    automata: Sequence[automata.Automaton]
    pair_bits: np.ndarray

    def evidence(self, candidates: Sequence[str]) -> np.ndarray:
        """Return each candidate's log-likelihood ratio in bits, best format versus background."""
        if not candidates:
            return np.zeros(0)
        codes = _to_alphabet_indices([candidate.encode() for candidate in candidates])
        starts = arrays.offsets([len(candidate) + 1 for candidate in candidates])[:-1]
        background_bits = np.add.reduceat(self.pair_bits[codes[:-1], codes[1:]], starts)
        return background_bits - automata.min_negative_log_likelihoods(
            self.automata, candidates
        )


def find_secrets(
    docs: DataFrame,
    model: SecretFormatModel | None = None,
    min_bits: float = 20.0,
    mask: str = "[SECRET]",
) -> DataFrame:
    """Add or replace the `secrets`, `masked_text` and `secret_matches` columns.

    Spans in `secrets` cover only the credential, which is the part that is masked. Spans in
    `secret_matches` cover the full match, including any leading keyword. The `assign`, `access` and
    `hex` kinds come from the regex patterns and may overlap. The `format` kind marks additional
    strings that are at least 2 ** `min_bits` times as likely under an inferred format as under the
    background model. Spans are sorted by start, then kind. If omitted, `model` is fitted on `docs`.

    Null and empty texts have no spans, and null text stays null. Long texts are not truncated. Ids
    are ignored, and duplicate rows get the same result. If no format has at least three examples,
    only the patterns apply. Empty input returns an empty DataFrame.
    """
    model = model or learn_formats(docs)

    def scan_texts(texts: list[bytes]) -> Columns:
        decoded = [text.decode(errors="replace") for text in texts]
        secret_spans, match_spans = _find_pattern_spans(decoded)
        _add_inferred_spans(decoded, secret_spans, model, min_bits)
        for spans, matches in zip(secret_spans, match_spans):
            matches += (span for span in spans if span.kind == INFERRED_KIND)
        for spans in chain(secret_spans, match_spans):
            spans.sort(key=lambda span: (span.start, _KINDS.index(span.kind)))
        masked = [
            _mask_spans(text, spans, mask) for text, spans in zip(decoded, secret_spans)
        ]
        return {
            "secrets": secret_spans,
            "masked_text": masked,
            "secret_matches": match_spans,
        }

    scanned = with_struct_fields(
        docs, map_texts(scan_texts, _RESULT_SCHEMA, text_bytes())
    )
    return scanned.withColumn("masked_text", coalesce("masked_text", "text"))


def extract_labelled_credentials(docs: DataFrame) -> DataFrame:
    """Return the `kind` and `value` of every credential matched by the regex patterns."""

    def extract_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for chunk in iter_chunks(batches, "text"):
            texts = [
                text.decode(errors="replace") for text in chunk["text"].to_pylist()
            ]
            pairs = zip(texts, _find_pattern_spans(texts)[0])
            rows = (
                (kind, text[start:end])
                for text, spans in pairs
                for kind, start, end in spans
            )
            yield rows_to_columns(rows, ["kind", "value"])

    texts = docs.select(text_bytes().alias("text"))
    return map_partitions(texts, extract_matches, "kind string, value string")


def learn_formats(
    docs: DataFrame, labelled: DataFrame | None = None, examples_per_kind: int = 1000
) -> SecretFormatModel:
    """Infer formats from `labelled` credentials, defaulting to the pattern matches in `docs`.

    Automata are fitted on a sample: for each kind, the `examples_per_kind` distinct values with the
    lowest hashes among those that meet the minimum credential length of six characters. Values with
    the same character set form one format. The background model is fitted on all of `docs`.
    """
    labelled = extract_labelled_credentials(docs) if labelled is None else labelled
    is_valid = (length("value") >= _MIN_SECRET_LENGTH) & col("value").rlike(
        r"^[\w+/.=-]+\z"
    )
    values = _sample_per_kind(labelled.filter(is_valid), examples_per_kind)

    by_format = defaultdict(list)
    for value in sorted(values):
        by_format[_charset_signature(value)].append(value)
    groups = [group for group in by_format.values() if len(group) >= _MIN_EXAMPLES]
    return SecretFormatModel(
        [automata.infer_automaton(group) for group in groups],
        _compute_bigram_costs(docs),
    )


def _sample_per_kind(labelled: DataFrame, size: int) -> set[str]:
    """Sample up to `size` distinct values per kind by lowest hash. Collects about twice as many."""
    hash_fraction = (pmod(xxhash64("value"), lit(2**53)) / 2**53).alias("draw")
    kind = coalesce(col("kind").cast("string"), lit("")).alias("kind")
    by_kind = defaultdict(list)
    with cached(labelled.select(hash_fraction, kind, "value").distinct()) as distinct:
        counts = chain(*distinct.groupBy("kind").count().collect())
        kind_count = create_map(*map(lit, counts)).cast("map<string, bigint>")[
            col("kind")
        ]
        for row in sorted(
            distinct.filter(col("draw") * kind_count < 2 * size).collect()
        ):
            by_kind[row.kind].append(row.value)
    return {value for values in by_kind.values() for value in values[:size]}


def _charset_signature(value: str) -> tuple[bool, ...]:
    return tuple(
        bool(re.search(regex, value))
        for regex in ("[a-z]", "[A-Z]", "[g-zG-Z]", "[_.-]")
    )


def _to_alphabet_indices(texts: Sequence[bytes]) -> np.ndarray:
    """Map bytes to alphabet indices. Unknown bytes and text boundaries map to the end marker."""
    return np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(_ALPHABET_INDEX_TABLE), np.uint8
    )


def _compute_bigram_costs(docs: DataFrame) -> np.ndarray:
    """Compute each character's cost in bits given the previous one, from corpus bigram counts."""
    size = len(_ALPHABET)

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(size * size, np.int64)
        for chunk in iter_chunks(batches, "text"):
            codes = _to_alphabet_indices(chunk["text"].to_pylist())
            counts += np.bincount(
                codes[:-1] * np.uint16(size) + codes[1:], minlength=len(counts)
            )
        yield {"pair": np.flatnonzero(counts), "n": counts[counts > 0]}

    pairs = map_partitions(
        docs.select(text_bytes().alias("text")), count_pairs, "pair long, n long"
    )
    counts = np.zeros((size, size))
    for pair, count in pairs.groupBy("pair").sum("n").collect():
        counts.flat[pair] = count
    # Smooth with a unigram prior so that rare characters stay unlikely after a rare character.
    unigram_counts = counts.sum(axis=0) + 1
    counts += _BIGRAM_PRIOR_WEIGHT * unigram_counts / unigram_counts.sum()
    return -np.log2(counts / counts.sum(axis=1, keepdims=True))


def _find_pattern_spans(texts: list[str]) -> tuple[list[list[Span]], list[list[Span]]]:
    """Return the credential spans and the enclosing full-match spans for each text.

    Texts are prefiltered with Arrow's much faster regex engine, then `re` finds the match offsets.
    """
    secret_spans = [[] for _ in texts]
    match_spans = [[] for _ in texts]
    column = pa.array(texts, pa.large_string())
    for kind, (pattern, min_length) in _PATTERNS.items():
        for index in pc.indices_nonzero(
            pc.match_substring_regex(column, pattern)
        ).to_pylist():
            for match in re.finditer(pattern, texts[index], re.ASCII):
                if len(match[1]) >= min_length:
                    secret_spans[index].append(Span(kind, *match.span(1)))
                    match_spans[index].append(Span(kind, *match.span()))
    return secret_spans, match_spans


def _add_inferred_spans(
    texts: list[str],
    secret_spans: list[list[Span]],
    model: SecretFormatModel,
    min_bits: float,
) -> None:
    """Score distinct candidates and append those reaching `min_bits`, unless already covered."""
    if not model.automata:
        return
    candidates_by_doc = [_CANDIDATE_PATTERN.findall(text) for text in texts]
    candidates = [
        c for c in set().union(*candidates_by_doc) if len(c) >= _MIN_SECRET_LENGTH
    ]
    secrets = {
        candidates[i] for i in np.flatnonzero(model.evidence(candidates) >= min_bits)
    }

    for text, doc_candidates, spans in zip(texts, candidates_by_doc, secret_spans):
        if secrets.isdisjoint(doc_candidates):
            continue
        _, starts, ends = rows_to_columns(spans, Span._fields).values()
        covered = arrays.range_coverage_mask(starts, ends, len(text))
        for match in _CANDIDATE_PATTERN.finditer(text):
            if match[0] in secrets and not covered[match.start() : match.end()].all():
                spans.append(Span(INFERRED_KIND, *match.span()))


def _mask_spans(text: str, spans: list[Span], mask: str) -> str | None:
    """Replace each group of overlapping spans with one mask. Return None if there are no spans."""
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += text[cursor:start], mask
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]]) if spans else None
