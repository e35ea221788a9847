"""Test that sequence packing emits each token once, leaves no gaps and groups similar documents."""

import random
from itertools import groupby, pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, spark_partition_id, struct

from marketbars.llm.hilbert import hilbert_keys
from marketbars.llm.packing import pack_documents, assemble_sequences
from marketbars.llm.ranges import Ranges
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_documents,
    generate_text,
)

TOPICS = [
    "river forest mountain valley lake meadow cloud rain",
    "piano violin drum flute song choir melody rhythm",
    "bread butter cheese apple soup pepper honey rice",
    "engine wheel brake road fuel truck bridge tunnel",
]


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(1 << bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_range_partitioning_splits_hot_key_evenly(spark):
    df = spark.range(30_000).withColumn("key", expr("if(id % 2 = 0, 7, -id)"))
    ranges = Ranges.of(df, ["key", "id"], lit(1), 3000)
    sort_key = struct("key", "id")
    shards = (
        ranges.sort(df)
        .groupBy("shard")
        .agg(count("*"), F.min(sort_key), F.max(sort_key))
    )
    shards = shards.orderBy("shard").collect()
    assert len(shards) == 10 and max(size for _, size, _, _ in shards) < 4500
    assert all(previous[3] < current[2] for previous, current in pairwise(shards))


def test_pieces_reconstruct_documents_and_fill_sequences(spark, tokenizer, vocabulary):
    rows = [
        *((i, generate_text(i % 40, i % 40 * 9)) for i in range(80)),
        *make_edge_case_documents(200_000),
    ]
    pieces = (
        pack_documents(documents(spark, rows), vocabulary)
        .orderBy("sequence_id", "offset")
        .collect()
    )

    reconstructed, position = [], 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(position, 4096)
        assert 0 < piece.length == len(piece.ids) // 4 <= 4096 - piece.offset
        if piece.start == 0:
            reconstructed.append((piece.doc_id, piece.doc_tokens, []))
        assert (piece.doc_id, piece.start) == (
            reconstructed[-1][0],
            len(reconstructed[-1][2]),
        )
        reconstructed[-1][2].extend(np.frombuffer(piece.ids, "<u4").tolist())
        position += piece.length
    encodings = tokenizer.encode_batch_fast(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    expected = [
        (row[0], len(encoding) + 1, [*encoding.ids, 2])
        for row, encoding in zip(rows, encodings)
    ]
    assert sort_rows(reconstructed) == sort_rows(expected)


def test_heavily_duplicated_row_is_packed_across_partitions(spark, vocabulary):
    columns = lit(None).cast("long").alias("doc_id"), lit("river " * 9).alias("text")
    pieces_df = pack_documents(
        spark.range(4096, numPartitions=8).select(*columns), vocabulary
    )
    partition_sizes = (
        pieces_df.groupBy(spark_partition_id()).agg(F.sum("length")).collect()
    )
    assert max(num_tokens for _, num_tokens in partition_sizes) <= 40_960 / 4
    sequence_lengths = pieces_df.groupBy("sequence_id").agg(F.sum("length")).collect()
    assert dict(sequence_lengths) == dict.fromkeys(range(10), 4096)


def test_packing_clusters_documents_by_topic(spark, vocabulary):
    rng = random.Random(0)
    rows = [(i, " ".join(rng.choices(TOPICS[i % 4].split(), k=80))) for i in range(200)]
    pieces = (
        pack_documents(documents(spark, rows), vocabulary)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert len(list(groupby(piece.doc_id % 4 for piece in pieces))) <= 25


@pytest.mark.parametrize("words, padded", [(19, [16, 4]), (20, [16, 16])])
def test_last_sequence_is_padded_unless_length_is_power_of_two(
    spark, vocabulary, words, padded
):
    pieces_df = pack_documents(
        documents(spark, [(5, "river " * words)]), vocabulary, sequence_length=16
    )
    rows = assemble_sequences(pieces_df, 16, pad_id=9).orderBy("sequence_id").collect()
    assert [len(row.ids) // 4 for row in rows] == padded
    assert [(row.offsets, row.doc_ids) for row in rows] == [([0], [5])] * 2
    token_ids = np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist()
    assert token_ids[words:] == [2] + [9] * (sum(padded) - words - 1)


def test_empty_table(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary).isEmpty()
