"""Corpus pipeline: quality filtering, exact and near deduplication, then sequence packing.

Each stage takes a SparkSession, the previous stage's output, and the data directory. The three
filter stages preserve all input columns, regardless of their names. In every stage, null text is
treated as empty, rows with a null id are processed normally but rank last in tie-breaks, and
empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.llm.exact_dedup import drop_exact_duplicates
from tellerlake.llm.jaccard import drop_near_duplicates
from tellerlake.llm.packing import pack_documents
from tellerlake.llm.queries import (
    END_OF_DOCUMENT,
    MIN_QUALITY,
    SEQUENCE_LENGTH,
    WORD_TOKENIZER,
    quality_rules,
    read_table,
)
from tellerlake.llm.tokens import resolve_tokenizer_path
from tellerlake.session import materialize_and_clean_shuffles


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the data directory's quality rules. Duplicate rows are all kept or all dropped."""
    return quality_rules(spark, sf_dir).keep(docs, MIN_QUALITY)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalized text, keeping the longest text, then the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near duplicates by shingle similarity and keep one lowest-id row per cluster.

    Documents with no words are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning each chunk's token ``ids``, sequence and offset."""
    chunks_df = pack_documents(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), SEQUENCE_LENGTH, END_OF_DOCUMENT
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("jaccard_near_dedup", remove_near_copies),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table, materializing each result to shared Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, sf_dir))
    return docs
