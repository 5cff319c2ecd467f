"""Queries that run each operator on a full dataset table, replacing large outputs with digests."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from pantrylake.llm import (
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    pieces,
    quality,
    repeats,
    secret_scan,
    sharding,
    token_counts,
    warc,
)
from pantrylake.llm.columns import sanitize_text
from pantrylake.llm.tables import read_corpus_table
from pantrylake.operators.lineage import materialize_table
from pantrylake.session import scratch_path

SHARDS = 8
TOKEN_LIMIT = 1024


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight shards balanced by byte size, co-locating identical texts."""
    doc_stats = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_size().alias("size"),
        crc32(sanitize_text()).alias("text_crc32"),
        sha2(sanitize_text(), 256).alias("text_sha256"),
    )
    sharded = sharding.assign_shards(
        materialize_table(doc_stats), SHARDS, col("text_sha256"), col("size")
    )
    size_metric = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", size_metric, "shard", "slot", grown_shard
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize PII per document: counts and a digest of the pattern matches, plus all detected spans."""
    findings_df = personal_data.find_personal_data(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _summarize_findings(findings_df, personal_data.KINDS, "n_disguised")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 10-grams shared with benchmark items, and hash the matching item ids."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize secrets per document: counts and a digest of the pattern matches, plus all detected spans."""
    findings_df = secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents")
    )
    return _summarize_findings(findings_df, list(secret_scan.PATTERNS), "n_random")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = pieces.tokenize_and_chunk(
        read_corpus_table(spark, data_dir, "documents"), packing.CAPACITY
    )
    return packing.pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds 1,024 tokens."""
    counts_df = token_counts.count_tokens(
        read_corpus_table(spark, data_dir, "documents")
    )
    return counts_df.select(
        "doc_id",
        _n_bytes(),
        "n_tokens",
        (col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC files, storing duplicate payloads as revisit records, and read the records back."""
    warc_dir = scratch_path(spark, "warc")
    warc.write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    records = warc.read_warc(spark, warc_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates, identified by its smallest document id."""
    classes = near_duplicates.near_duplicate_classes(
        read_corpus_table(spark, data_dir, "documents")
    )
    return classes.select("doc_id", "class_id", "class_size")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, whether it is too short or repetitive, and its quality rule results."""
    assessed = quality.assess_quality(read_corpus_table(spark, data_dir, "documents"))
    base_failed = (col("n_words") < 50) | (2 * col("n_repeat_words") > col("n_words"))
    return assessed.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (col("kept") & ~base_failed).alias("kept"),
        array_join("failed_rules", ",").alias("failed_rules"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings, and hash the remaining bytes."""
    return repeats.remove_repeats(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        _n_bytes(),
        (_n_bytes() - length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def _n_bytes() -> Column:
    return octet_length(sanitize_text()).cast("long").alias("n_bytes")


def _summarize_findings(
    findings_df: DataFrame, kinds: Sequence[str], other_count_col: str
) -> DataFrame:
    def format_findings(col_name: str) -> Column:
        return array_join(
            transform(
                col_name,
                lambda finding: concat_ws(
                    ":", finding.kind, finding.start, finding.end
                ),
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter("plain", lambda finding: finding.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return findings_df.withColumn(
        "plain", F.filter("findings", lambda finding: finding.by_pattern)
    ).select(
        "doc_id",
        *map(count_matches, kinds),
        sha2(format_findings("plain"), 256).alias("base_sha256"),
        format_findings("findings").alias("spans"),
        (size("findings") - size("plain")).cast("long").alias(other_count_col),
    )
