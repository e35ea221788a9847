"""Reports that run each operator on a full table and return counts and digests instead of text.

`data_dir` contains `documents.parquet`, `pages.parquet` and `benchmark.parquet`. The reports are
small enough to retain for every run and to compare across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from marketbars.llm import (
    decontamination,
    packing,
    quality,
    secret_scan,
    simhash,
    substring_dedup,
    suffix_dedup,
    token_files,
    urls,
    warc,
)
from marketbars.llm.tokens import Vocabulary
from marketbars.session import resolve_output_dir, repartition_small_scan

URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table}.parquet")


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return repartition_small_scan(
        read_table(spark, data_dir, "documents").select("doc_id", "text", *more)
    )


def _joined_sha256(parts: Column) -> Column:
    return sha2(array_join(parts, ","), 256)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark 10-grams, and the items it matches."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _joined_sha256(col("item_ids")).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and list the records."""
    output_dir = resolve_output_dir(spark, out_dir)
    warc.write_archives(read_table(spark, data_dir, "pages"), output_dir)
    records = warc.read_archives(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing all 200-byte substrings that occur more than once."""
    return suffix_dedup.remove_repeated_bytes(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def hilbert_packing(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Report the position of each document segment in the packed 4,096-token sequences."""
    segments = packing.pack_documents(
        _read_documents(spark, data_dir), Vocabulary.load(spark, tokenizer)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer: str | None = None,
) -> DataFrame:
    """Write all documents to token files, then read them back and list the documents."""
    output_dir = resolve_output_dir(spark, out_dir)
    vocabulary = Vocabulary.load(spark, tokenizer)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"), output_dir, vocabulary
    )
    documents = token_files.read_token_files(spark, output_dir)
    return documents.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, rule results and whether its host is blocked."""
    metrics_df = quality.with_quality_metrics(
        _read_documents(spark, data_dir, "source")
    )
    return quality.with_verdicts(metrics_df.drop("text")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "rule_failed", "host_failure_rate", "host_blocked"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL using `URL_RULES`, falling back to the words in the URL."""
    classified = urls.classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fingerprint and the minimum id in its near-duplicate cluster."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, including keywords, without exposing the values."""
    matches = col("secret_matches")

    def format_spans(spans: Column) -> Column:
        return transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )

    def count_matches(kind: str) -> Column:
        spans = F.filter(matches, lambda span: span["kind"] == kind)
        return size(spans).cast("long").alias(f"n_{kind}")

    pattern_matches = F.filter(
        matches, lambda span: span["kind"] != secret_scan.INFERRED_KIND
    )
    return secret_scan.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *map(count_matches, ("assign", "access", "hex")),
        _joined_sha256(format_spans(pattern_matches)).alias("base_sha256"),
        array_join(format_spans(matches), ",").alias("spans"),
    )


def block_anchor_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing every 20-word n-gram after its first occurrence."""
    normalized = regexp_replace(coalesce("text", lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")
    return substring_dedup.remove_repeated_words(
        _read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(trim(normalized), 256).alias("kept_sha256"),
    )
