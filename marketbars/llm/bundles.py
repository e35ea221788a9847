"""Bundles store a few megabytes of text in one compressed row, the unit of work for exact matching.

Several matching stages need the raw text bytes. Bundles reduce the data transferred to each stage
and allow a position in the corpus to be addressed by a single integer.
"""

from collections.abc import Callable, Sequence
from itertools import pairwise

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, explode, lit, pmod, sequence, xxhash64

from marketbars.llm import arrays
from marketbars.llm.batches import Columns, map_cogroups
from marketbars.llm.scratch import stored

BUNDLE_SCHEMA = "bundle long, data binary, lengths array<int>"


def build_bundle(bundle_id: int, texts: Sequence[bytes]) -> Columns:
    """Compress the texts into a single bundle row."""
    data = zstandard.compress(b"".join(texts), 1)
    return {
        "bundle": [bundle_id],
        "data": [data],
        "lengths": [[len(text) for text in texts]],
    }


def get_bundle_data(bundle: pa.Table | pa.RecordBatch) -> bytes:
    """Decompress a bundle and return its concatenated texts."""
    return zstandard.decompress(bundle["data"][0].as_py())


def get_bundle_texts(bundle: pa.Table | pa.RecordBatch) -> list[bytes]:
    """Decompress a bundle and split it into individual texts."""
    data = get_bundle_data(bundle)
    offsets = arrays.offsets(bundle["lengths"][0].values.to_numpy())
    return [data[start:end] for start, end in pairwise(offsets.tolist())]


def process_bundle_requests(
    bundles_df: DataFrame,
    requests_df: DataFrame,
    weight: Column,
    weight_per_call: int,
    kernel: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Cogroup bundles and requests on the `bundle` column and apply `kernel` to each group.

    A bundle with common passages can be requested by much of the corpus, causing skew. These hot
    bundles are replicated and salted so each call gets requests totalling about `weight_per_call`.
    `requests_df` is read twice and should be materialised first.
    """
    num_salts = ceil(F.sum(weight) / weight_per_call).alias("copies")
    # Materialise so Spark knows the table's size and can broadcast it if small, avoiding a shuffle.
    hot_keys_df = stored(
        requests_df.groupBy("bundle")
        .agg(num_salts)
        .filter("copies > 1")
        .hint("rebalance")
    )
    num_copies = coalesce("copies", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys_df, "bundle", "left")
            .withColumn("salt", salt)
            .drop("copies")
        )

    replicated_bundles_df = add_salt(
        bundles_df, explode(sequence(lit(0), num_copies - 1))
    )
    salted_requests_df = add_salt(
        requests_df, pmod(xxhash64(*requests_df.columns), num_copies)
    )
    return map_cogroups(
        replicated_bundles_df, salted_requests_df, ["bundle", "salt"], kernel, schema
    )
