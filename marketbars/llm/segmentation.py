"""Segment concatenated names, such as `bestcheapflights`, into their most likely words."""

import math
import re
from collections.abc import Mapping
from dataclasses import dataclass

MAX_WORD_LENGTH = 24
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_UNKNOWN_LETTER_COST = math.log(10)


def extract_letter_runs(name: str) -> list[str]:
    """Return the lowercased runs of consecutive letters in `name`."""
    return _LETTERS_PATTERN.findall(name.lower())


def candidate_words(letters: str) -> set[str]:
    """Return every substring of `letters` that segmentation may consider as a word."""
    sizes = range(1, min(len(letters), MAX_WORD_LENGTH) + 1)
    return {
        letters[i : i + size] for size in sizes for i in range(len(letters) - size + 1)
    }


@dataclass(frozen=True)
class Segmenter:
    """Unigram word segmenter with negative log probabilities for known and unknown words.

    The probability of an unknown word decreases by a factor of ten per letter.
    """

    costs: Mapping[str, float]
    unknown_cost: float

    @classmethod
    def of(cls, counts: Mapping[str, float], total: float | None = None) -> "Segmenter":
        """Build a segmenter from word counts, which may be a subset of a larger `total`."""
        log_total = math.log((sum(counts.values()) if total is None else total) + 1)
        return cls(
            {word: log_total - math.log(n) for word, n in counts.items()}, log_total
        )

    def words(self, name: str) -> list[str]:
        """Segment each run of letters in `name` into lowercase words."""
        return [word for run in extract_letter_runs(name) for word in self.viterbi(run)]

    def viterbi(self, letters: str) -> list[str]:
        """Find the minimum-cost segmentation by scoring each prefix, then backtracking."""
        best = [(0.0, 0)]
        for end in range(1, len(letters) + 1):
            starts = range(max(0, end - MAX_WORD_LENGTH), end)
            best.append(
                min((best[i][0] + self._cost(letters[i:end]), i) for i in starts)
            )
        words, end = [], len(letters)
        while end:
            start = best[end][1]
            words.append(letters[start:end])
            end = start
        return words[::-1]

    def _cost(self, word: str) -> float:
        return self.costs.get(word) or self.unknown_cost + _UNKNOWN_LETTER_COST * len(
            word
        )
