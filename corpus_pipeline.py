"""From raw documents to packed training sequences, in five stages.

Each stage takes a SparkSession, the previous stage's output and the input table directory. Its
result is checkpointed to Parquet and read back, so a failure loses at most one stage of work.

All stages except the last return only `DOCUMENT_COLUMNS`. Every stage accepts nulls in any column,
texts of any length, duplicate rows and empty input; see its docstring for how these edge cases are
handled.
"""

import argparse
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, when

from marketbars.llm import decontamination, packing, quality, secret_scan, simhash
from marketbars.llm.queries import read_table
from marketbars.llm.tokens import Vocabulary
from marketbars.session import build_session, resolve_output_dir, repartition_small_scan
from marketbars.sources.files import Folder
from marketbars.sources.tables import FolderTable

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source whose documents mostly fail.

    Null and empty texts fail. Documents without a source are evaluated individually, and duplicate
    rows get the same result.
    """
    metrics_df = quality.with_quality_metrics(docs.select(DOCUMENT_COLUMNS))
    return quality.with_verdicts(metrics_df).filter("kept").select(DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash, keeping the row with the lowest ID (nulls last) in each cluster.

    Exact duplicates share a cluster, as do all texts without words.
    """
    return simhash.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle=4, max_distance=4
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark n-gram. Texts without words are kept."""
    contamination_df = decontamination.find_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.filter("n_hit = 0").select(DOCUMENT_COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials and recompute `n_chars` for the affected rows. Other rows are unchanged."""
    n_chars = when(size("secrets") > 0, length("masked_text")).otherwise(col("n_chars"))
    masked_columns = {"text": col("masked_text"), "n_chars": n_chars}
    return (
        secret_scan.find_secrets(docs)
        .withColumns(masked_columns)
        .select(DOCUMENT_COLUMNS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all texts, even empty ones, into 4,096-token sequences; return segments with token IDs."""
    return packing.pack_documents(docs, Vocabulary.load(spark)).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage writes a table with its name to `out_dir`. An interrupted run resumes after the last
    completed stage, so use a new output directory if the input documents change.
    """
    output_path = resolve_output_dir(spark, out_dir)
    docs = read_table(spark, sf_dir, "documents")
    Folder(spark, output_path).claim(f"corpus-{zlib.crc32(str(sf_dir).encode()):08x}")
    for name, stage in STAGES:
        table = FolderTable(f"{output_path}/{name}")
        if not table.exists(spark):
            table.replace(stage(spark, repartition_small_scan(docs), sf_dir))
        docs = table.read(spark)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out_dir", help="folder for the table of each stage")
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir, options.out_dir)
