"""Pipeline that converts raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the dataset directory. All stages except the
last preserve the document schema. See the operator docstrings for how nulls, empty and very long texts, ties
and duplicate rows are handled. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from pantrylake.llm.decontamination import drop_contaminated
from pantrylake.llm.near_duplicates import drop_near_duplicates
from pantrylake.llm.packing import pack_documents
from pantrylake.llm.personal_data import mask_personal_data
from pantrylake.llm.quality import drop_low_quality
from pantrylake.llm.tables import read_corpus_table
from pantrylake.operators.lineage import materialize_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near-duplicate documents, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop whole documents that overlap the dataset's benchmark, since the surrounding text may leak the answer."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def scrub(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal data (PII) with placeholders and update `n_chars`. No documents are dropped."""
    return mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each chunk with its token ids, sequence and offset in that sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", scrub),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs
