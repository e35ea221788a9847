"""Test that token files round-trip exactly the IDs the tokenizer produces for full documents."""

import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from marketbars.llm import stream_vbyte
from marketbars.llm.token_files import read_blocks, read_token_files, write_token_files
from marketbars.llm.tokens import Encoder, Vocabulary
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\x0b\x1c\x85\u2003\u0301'Σİ.,!IJab\u030c",
    "'s",
    "<|endoftext|>",
]


@given(st.lists(st.integers(0, 32).flatmap(lambda bits: st.integers(0, 2**bits - 1))))
def test_stream_vbyte_round_trip(values):
    encoded = stream_vbyte.encode(np.array(values, np.uint32))
    assert stream_vbyte.decode(*encoded, len(values)).tolist() == values


def test_stream_vbyte_layout():
    control, data = stream_vbyte.encode(np.array([255, 256, 65536, 2**24]))
    assert (control, data.hex()) == (
        bytes([0b11100100]),
        "ff" "0001" "000001" "00000001",
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(spark, name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    reference = Tokenizer.from_file(path)
    encoder = Encoder(Vocabulary.load(spark, path), 7)

    @settings(deadline=None, max_examples=1000)
    @example(" ".join(f"A{chr(code)}." for code in range(0x3000)))
    @given(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map(
            "".join
        )
    )
    def assert_ids_match(text):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == [
            *reference.encode(text, add_special_tokens=False).ids,
            7,
        ]

    assert_ids_match()


def test_round_trip_is_ordered_by_doc_id(spark, tmp_path, tokenizer, vocabulary):
    rows = [
        *((n * 37 % 101, generate_text(n, n)) for n in range(101)),
        *make_edge_case_documents(200_000),
    ]
    rows += [(20_000 + n, generate_text(n, 1500)) for n in range(150)]
    manifest = write_token_files(
        documents(spark, rows), str(tmp_path), vocabulary
    ).collect()
    result = read_token_files(spark, str(tmp_path)).orderBy("start").collect()

    encodings = tokenizer.encode_batch_fast(
        [t or "" for _, t in rows], add_special_tokens=False
    )
    expected = [(row[0], [*encoding.ids, 1]) for row, encoding in zip(rows, encodings)]
    actual = [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in result]
    assert sort_rows(actual) == sort_rows(expected)
    non_null_ids = sorted(n for n, _ in rows if n is not None)
    assert [row.doc_id for row in result] == [*non_null_ids, None, None]
    assert [row.start for row in result] == [
        0,
        *np.cumsum([row.n_tokens for row in result])[:-1],
    ]

    counts = Counter(token for _, ids in expected for token in ids)
    content = (tmp_path / manifest[0].file).read_bytes()
    ids_by_frequency = np.frombuffer(content, "<u4", len(counts), offset=12).tolist()
    assert ids_by_frequency == sorted(counts, key=lambda token: (-counts[token], token))
    assert (
        len(manifest) > 1
        and sum(entry.bytes for entry in manifest) < 1.3 * counts.total()
    )
    with pytest.raises(ValueError, match="damaged"):
        list(read_blocks(pa.BufferReader(content[:-1])))


def test_skewed_duplicate_rows_are_spread_across_tasks(spark, tmp_path, vocabulary):
    columns = lit(None).cast("long").alias("doc_id"), lit("river " * 9).alias("text")
    docs = spark.range(4000, numPartitions=8).select(*columns)
    manifest = write_token_files(docs, str(tmp_path), vocabulary)
    assert max(entry.tokens for entry in manifest.collect()) <= 40_000 / 4
    result = read_token_files(spark, str(tmp_path)).collect()
    assert sorted(row.start for row in result) == list(range(0, 40_000, 10))


def test_empty_table(spark, tmp_path, vocabulary):
    assert write_token_files(documents(spark, []), str(tmp_path), vocabulary).isEmpty()
    assert read_token_files(spark, str(tmp_path)).isEmpty()
