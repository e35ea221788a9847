"""Tokenize a batch of texts into one buffer so that word windows can be read as slices."""

from collections.abc import Sequence

import numpy as np
import xxhash

from marketbars.llm import arrays

WHITESPACE = b" \t\n\x0b\x0c\r"
WHITESPACE_TO_SPACE = bytes.maketrans(WHITESPACE, b" " * len(WHITESPACE))

_SPACE, _LINE_FEED = b" \n"
_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


class WordIndex:
    """An index of words, numbered consecutively across a batch of texts.

    Texts are translated with `table`, then split on spaces. In `data`, the last word of each text
    is followed by a line feed and all other words by a space. `starts` holds each word's offset in
    `data`, and `bounds` holds the index of each text's first word. Both have a trailing end offset.
    """

    def __init__(self, texts: Sequence[bytes], table: bytes = WHITESPACE_TO_SPACE):
        buffer = np.frombuffer(b" ".join([*texts, b""]).translate(table), np.uint8)
        keep_mask = buffer != _SPACE
        self._texts = texts
        self._text_starts = arrays.offsets([len(text) + 1 for text in texts])
        self._source_starts, self._source_ends = arrays.find_true_runs(keep_mask)
        self.starts = arrays.offsets(self._source_ends - self._source_starts + 1)
        self.bounds = np.searchsorted(self._source_starts, self._text_starts)

        keep_mask[self._source_ends] = True
        buffer = buffer[keep_mask]
        buffer[self.starts[self.bounds[self.bounds > 0]] - 1] = _LINE_FEED
        self.data = buffer.tobytes()

    def __len__(self) -> int:
        return len(self.starts) - 1

    def counts(self, flags: np.ndarray | None = None) -> np.ndarray:
        """Count the words in each text, or only the flagged words if `flags` is given."""
        return np.diff(
            self.bounds if flags is None else arrays.offsets(flags)[self.bounds]
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.searchsorted(self.bounds, word_indices, side="right") - 1

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of start positions where a window of `length` words fits within one text."""
        return arrays.valid_window_mask(self.bounds, length)

    def windows(
        self, start_indices: np.ndarray, lengths: int | np.ndarray
    ) -> list[bytes]:
        """Return space-separated windows of one or more words starting at the given word indices."""
        data = self.data
        starts = self.starts[start_indices]
        ends = self.starts[start_indices + lengths] - 1
        return [data[start:end] for start, end in zip(starts.tolist(), ends.tolist())]

    def hashes(self) -> np.ndarray:
        """Compute a fast hash from each word's length and its first, middle and last eight bytes.

        Collisions are possible, so callers must verify any matches.
        """
        uint64_view = arrays.sliding_uint64_view(self.data)
        starts = self.starts[:-1]
        lengths = np.diff(self.starts) - 1
        hashes = arrays.mix_bits(
            uint64_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        )
        long_indices = np.flatnonzero(lengths > 8)
        starts = starts[long_indices]
        suffix_offsets = lengths[long_indices] - 8
        partial_hashes = arrays.mix_bits(
            hashes[long_indices] + uint64_view[starts + suffix_offsets // 2]
        )
        hashes[long_indices] = arrays.mix_bits(
            partial_hashes + uint64_view[starts + suffix_offsets]
        )
        return hashes + lengths.astype(np.uint64)

    def full_hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word. The fast hash covers words of up to 24 bytes."""
        hashes = self.hashes()
        long_indices = np.flatnonzero(np.diff(self.starts) - 1 > 24)
        hashes[long_indices] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.windows(long_indices, 1)), np.uint64
        )
        return hashes

    def without(self, flags: np.ndarray) -> list[bytes]:
        """Return the texts with runs of flagged words removed, preserving all other bytes."""
        texts = list(self._texts)
        for text_index in np.flatnonzero(self.counts(flags)).tolist():
            word_slice = slice(self.bounds[text_index], self.bounds[text_index + 1])
            starts, ends = arrays.find_true_runs(flags[word_slice])
            cut_starts = (
                self._source_starts[word_slice][starts] - self._text_starts[text_index]
            ).tolist()
            cut_ends = (
                self._source_ends[word_slice][ends - 1] - self._text_starts[text_index]
            ).tolist()
            text = texts[text_index]
            texts[text_index] = b"".join(
                text[a:b] for a, b in zip([0, *cut_ends], [*cut_starts, None])
            )
        return texts

    def spans(self, flags: np.ndarray) -> list[list[tuple[int, int]]]:
        """Return the maximal runs of flagged words as word index ranges relative to each text."""
        spans = [[] for _ in self._texts]
        for text_index in np.flatnonzero(self.counts(flags)).tolist():
            starts, ends = arrays.find_true_runs(
                flags[self.bounds[text_index] : self.bounds[text_index + 1]]
            )
            spans[text_index] = list(zip(starts.tolist(), ends.tolist()))
        return spans

    def flags(self, spans: Sequence[Sequence[dict] | None]) -> np.ndarray:
        """Return a mask of the words covered by each text's spans, given as `start` and `end`."""
        ranges = [
            (offset + span["start"], offset + span["end"])
            for offset, text_spans in zip(self.bounds.tolist(), spans)
            for span in text_spans or ()
        ]
        return arrays.range_coverage_mask(*np.reshape(ranges, (-1, 2)).T, len(self))
