"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "tag",
        "_id",
        "_tag",
        "_fields",
        "_spans",
        "_hits",
        "row",
        "shard",
        "root",
        "domain",
    ),
    *(
        "N_WORDS",
        "spans",
        "kept",
        "fingerprint",
        "secrets",
        "start",
        "ids",
        "host",
        "dotted.name",
    ),
)


def make_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str, parts: int = 3
) -> DataFrame:
    """Build a DataFrame with at most `parts` partitions."""
    column_names = [column.split()[0] for column in schema.split(", ")]
    if not rows:
        return spark.createDataFrame([], schema).limit(0)
    table = pa.table(
        {name: list(column) for name, column in zip(column_names, zip(*rows))}
    )
    return spark.createDataFrame(table, schema).coalesce(parts)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Sequence[Document], parts: int = 3
) -> DataFrame:
    """Build a documents DataFrame with extra columns that test for name collisions."""
    return with_conflicting_columns(
        make_df(spark, rows, "doc_id long, text string", parts)
    )


def generate_text(
    seed: object, num_words: int, vocabulary: int = 5000, stem: str = "w"
) -> str:
    rng = random.Random(str(seed))
    return " ".join(f"{stem}{rng.randrange(vocabulary)}" for _ in range(num_words))


def make_edge_case_documents(long_words: int = 3000) -> list[Document]:
    """Build documents covering nulls, empty, long and non-ASCII text, and duplicate rows and IDs."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c "),
        (None, generate_text("no id", 60)),
        (None, None),
        (9004, generate_text("repeated row", 70)),
        (9004, generate_text("repeated row", 70)),
        (9005, generate_text("one of two", 50)),
        (9005, generate_text("other of two", 50)),
        (
            -9006,
            "Ünï çödé ÉÀ 😀 \x00\x1c 東京 " + generate_text("unicode", 40, stem="é"),
        ),
        (9007, generate_text("long", long_words)),
    ]


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(map(tuple, rows), key=repr)
