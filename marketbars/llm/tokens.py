"""Encode text as token IDs using a vocabulary file from the `tokenizers` library."""

import os
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, spark_partition_id
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from marketbars.llm import arrays
from marketbars.llm.rows import ROW_KEY, row_key, text_bytes

ENCODE_CHUNK_BYTES = 4 << 20
TEXT_KEY = [*ROW_KEY, "split"]

_DEFAULT_TOKENIZER_FILE = "word_bpe_49k.json"
_MAX_CACHE_BYTES = 32 << 20
_WORDS_PER_CALL = 512
_TRAILING_PUNCTUATION = '.,:;!?)"#$%&*'
# Latin, Greek and Cyrillic letters that remain letters after normalisation (unlike dotted I).
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿα-ωА-я]+$"
_PROBE_TEXT = " It's  TWO\tlines,\r\n\x0b 42. \u0301Words?! Éa... (x)\x0c\n"


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, broadcast so that executors do not need access to the file."""

    definition: Broadcast
    size: int
    ends_word: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str | None = None) -> "Vocabulary":
        """Read a tokenizer file, by default `word_bpe_49k.json` in the folder `TOKENIZER_DIR`."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER_FILE)
        )
        definition = file.read_text("utf-8")
        tokenizer = Tokenizer.from_str(definition)
        token_to_id = tokenizer.get_vocab()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        ends_word = np.zeros(max(token_to_id.values()) + 1, bool)
        ends_word[
            [
                token_id
                for token, token_id in token_to_id.items()
                if suffix and token.endswith(suffix)
            ]
        ] = True
        return cls(spark.sparkContext.broadcast(definition), len(ends_word), ends_word)

    @property
    def id_type(self) -> np.dtype:
        """The smallest dtype (uint16 or uint32) that can hold every token ID."""
        return np.dtype("<u2" if self.size <= 1 << 16 else "<u4")

    def check(self, token_id: int) -> None:
        """Raise `ValueError` if `token_id` is outside the vocabulary range."""
        if not 0 <= token_id < self.size:
            raise ValueError(
                f"The vocabulary has ids from 0 to {self.size - 1}, not {token_id}"
            )


def prepare_texts(docs: DataFrame) -> DataFrame:
    """Select `TEXT_KEY`, `doc_id` and `text`. Null text becomes empty; invalid UTF-8 is replaced.

    The key ends with the input partition ID so that a range sort can spread heavily duplicated rows
    across partitions. It only breaks ties between identical rows, so results are unaffected.
    """
    text = make_valid_utf8(text_bytes().cast("string")).alias("text")
    partition_id = spark_partition_id().cast("long").alias("split")
    return docs.select(*row_key(), partition_id, col("doc_id").cast("long"), text)


class Encoder:
    """A per-task tokenizer with a word-level cache.

    A tokenizer that drops whitespace, lowercases, and splits words from punctuation encodes each
    word independently. If a probe text confirms this behaviour, each distinct word is encoded once
    and cached, giving the same IDs many times faster. Other tokenizers encode full texts.
    """

    def __init__(self, vocabulary: Vocabulary, end_id: int):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(vocabulary.definition.value)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Words containing only a-z need no normalisation and go directly to the tokenizer's model.
        self._bare = Tokenizer(self._tokenizer.model)
        self._bare.pre_tokenizer = CharDelimiterSplit(" ")
        self._id_type = vocabulary.id_type
        self._ends_word = vocabulary.ends_word
        self._end_id = end_id
        self._known = pa.schema({"word": pa.string(), "ids": pa.binary()}).empty_table()
        probe = pa.array([_PROBE_TEXT])
        self._by_words = self._ends_word.any() and self._word_by_word(
            probe
        ) == self._whole(probe)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs, with `end_id` after each text, and the count per text."""
        encoded = self._word_by_word(texts) if self._by_words else self._whole(texts)
        ids = np.frombuffer(b"".join(encoded.to_pylist()), self._id_type)
        lengths = (
            pc.binary_length(encoded).to_numpy().astype(np.int64)
            // self._id_type.itemsize
        )
        return np.insert(ids, np.cumsum(lengths), self._end_id), lengths + 1

    def _ids(self, text: str, tokenizer: Tokenizer) -> np.ndarray:
        (encoding,) = tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, self._id_type)

    def _whole(self, texts: pa.Array) -> pa.Array:
        encoded = [
            self._ids(text, self._tokenizer).tobytes() for text in texts.to_pylist()
        ]
        return pa.array(encoded, pa.binary())

    def _word_by_word(self, texts: pa.Array) -> pa.Array:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        stripped_words = pc.ascii_rtrim(words.dictionary, _TRAILING_PUNCTUATION)
        is_plain = pc.match_substring_regex(stripped_words, _PLAIN_WORD_PATTERN)
        prefixes = pc.if_else(
            is_plain, pc.ascii_lower(stripped_words), words.dictionary
        )
        word_parts = pa.concat_arrays(
            [prefixes, _strip_prefixes(words.dictionary, prefixes)]
        ).dictionary_encode()
        ids = self._recall(word_parts.dictionary).take(word_parts.indices)
        word_ids = pc.binary_join_element_wise(
            ids[: len(prefixes)], ids[len(prefixes) :], b""
        )
        ids_per_text = pa.ListArray.from_arrays(
            word_lists.offsets, word_ids.take(words.indices)
        )
        return pc.binary_join(ids_per_text, b"")

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up token IDs for distinct words, encoding cache misses. Clear the cache when full."""
        cache = (
            self._known
            if self._known.nbytes <= _MAX_CACHE_BYTES
            else self._known.slice(0, 0)
        )
        word_idx = pc.index_in(cache["word"], words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)

        encoders_fastest_first = (
            (
                pc.match_substring_regex(words, "^[a-z]+$"),
                partial(self._together, self._bare),
            ),
            (pc.utf8_is_alpha(words), partial(self._together, self._tokenizer)),
            (True, self._whole),
        )
        for is_eligible, encode in encoders_fastest_first:
            miss_idx = np.flatnonzero(np.asarray(is_eligible) & (cache_idx < 0))
            new_words, cache_idx[miss_idx] = words.take(miss_idx), len(
                cache
            ) + np.arange(len(miss_idx))
            batch_starts = range(0, len(new_words), _WORDS_PER_CALL)
            ids = [
                encode(new_words.slice(start, _WORDS_PER_CALL))
                for start in batch_starts
            ]
            new_entries = pa.table(
                {"word": new_words, "ids": pa.chunked_array(ids, pa.binary())}
            )
            cache = pa.concat_tables([cache, new_entries])
        self._known = cache.combine_chunks()
        return self._known["ids"].take(cache_idx).combine_chunks()

    def _together(self, tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
        """Encode alphabetic words in a single call and split the result at end-of-word tokens."""
        ids = self._ids(" ".join(words.to_numpy(zero_copy_only=False)), tokenizer)
        lengths = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        is_aligned = len(lengths) == len(words)
        return (
            serialize_token_ids(ids, lengths, self._id_type)
            if is_aligned
            else self._whole(words)
        )


def _strip_prefixes(words: pa.Array, prefixes: pa.Array) -> pa.Array:
    """Return the suffix of each word after skipping the byte length of its prefix."""
    offsets = np.frombuffer(
        words.buffers()[1], np.int32, len(words) + 1, 4 * words.offset
    )
    split_offsets = np.repeat(offsets, 2)[:-1]
    split_offsets[1::2] += pc.binary_length(prefixes).to_numpy()
    buffers = [None, pa.py_buffer(split_offsets), words.buffers()[2]]
    suffix_idx = np.arange(1, 2 * len(words), 2)
    return pa.Array.from_buffers(pa.string(), 2 * len(words), buffers).take(suffix_idx)


def serialize_token_ids(
    ids: np.ndarray, lengths: np.ndarray, id_type: np.dtype | str = "<u4"
) -> pa.Array:
    """Split `ids` by `lengths` into binary values, encoded as little-endian uint32 by default."""
    ids = ids.astype(id_type)
    buffers = [
        None,
        pa.py_buffer(ids.itemsize * arrays.offsets(lengths)),
        pa.py_buffer(ids),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )
