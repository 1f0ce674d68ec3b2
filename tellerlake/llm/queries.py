"""Jobs that run each operator on a full table in a data directory, using production settings.

Where an operator outputs text, token ids or payloads, the job reports their digests instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.llm.bpe import decode_ids, encode_texts
from tellerlake.llm.chat import render_speaker_perspectives, with_token_masks
from tellerlake.llm.embedding_dedup import group_near_duplicate_vectors
from tellerlake.llm.exact_dedup import group_exact_duplicates
from tellerlake.llm.jaccard import JaccardJoin
from tellerlake.llm.language_model import score_documents
from tellerlake.llm.line_dedup import LineIndex
from tellerlake.llm.packing import pack
from tellerlake.llm.quality import RuleEnsemble, fit_rules
from tellerlake.llm.tokens import (
    TOKEN_ID_DTYPE,
    tokenize_and_chunk,
    resolve_tokenizer_path,
)
from tellerlake.llm.warc import WarcArchive
from tellerlake.sources.filesystem import Folder
from tellerlake.sources.inputs import input_path, repartition_if_small
from tellerlake.sources.tables import output_path

SEQUENCE_LENGTH = 4096
END_OF_DOCUMENT = 1
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
MIN_QUALITY = 0.7

# A document is held out if the CRC-32 of its id modulo the number of folds equals this value.
HELD_OUT_FOLD = 2
QUALITY_FOLDS = 4
LANGUAGE_MODEL_FOLDS = 7


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(input_path(data_dir, table))


def read_repartitioned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table, repartitioning it across the cores if it is a single small file."""
    df = read_table(spark, data_dir, table)
    source = Folder(spark, input_path(data_dir, table))
    return repartition_if_small(df, source.size_bytes()) if source.is_file() else df


def held_out(n_folds: int) -> Column:
    """Return whether ``doc_id`` is held out from training. Null ids are never held out."""
    return (F.crc32(F.expr("binary(string(doc_id))")) % n_folds).eqNullSafe(
        HELD_OUT_FOLD
    )


def quality_rules(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality classifier on the labels that are not held out."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~held_out(QUALITY_FOLDS)
    )
    return fit_rules(read_table(spark, data_dir, "documents"), train_labels)


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences and return the position of each chunk."""
    docs = read_repartitioned(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    chunks = tokenize_and_chunk(docs, tokenizer_path, SEQUENCE_LENGTH, END_OF_DOCUMENT)
    digests = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    # Rows are tiny without token ids, and fewer, larger partitions improve packing efficiency.
    return pack(digests.hint("rebalance"), SEQUENCE_LENGTH)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical up to whitespace and pick one to keep per group."""
    return group_exact_duplicates(read_table(spark, data_dir, "documents"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    docs = read_repartitioned(spark, data_dir, "documents")
    encoded = encode_texts(docs, tokenizer_path, as_binary=True)
    return decode_ids(encoded.select("doc_id", "ids"), tokenizer_path).selectExpr(
        "doc_id",
        f"length(ids) div {TOKEN_ID_DTYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def warc_round_trip(
    spark: SparkSession,
    data_dir: str,
    *,
    crawled_at: datetime = datetime(2025, 5, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Write all pages to WARC, read them back through the index, and return payload metadata."""
    archive = WarcArchive(spark, output_path(spark, output_dir, "warc"))
    archive.write(read_table(spark, data_dir, "pages"), crawled_at)
    return archive.pages(archive.index()).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )


def near_vectors(
    spark: SparkSession, data_dir: str, *, min_cosine: float = 0.93
) -> DataFrame:
    """Group near-duplicate embeddings within each label by cosine similarity."""
    return group_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine
    )


def near_copies(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.8
) -> DataFrame:
    """Group documents into connected components by Jaccard similarity of five-word shingles."""
    jaccard_join = JaccardJoin(
        read_repartitioned(spark, data_dir, "documents"), threshold
    )
    return jaccard_join.components().select("doc_id", "n_shingles", "component_id")


def chat_examples(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Render every conversation from each speaker's perspective, with token ids and loss masks."""
    dialogues = render_speaker_perspectives(
        read_table(spark, data_dir, "conversations")
    )
    return with_token_masks(
        dialogues, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Index all documents by line and keep each shared line only in its first document."""
    docs = read_table(spark, data_dir, "documents")
    index = LineIndex(spark, output_path(spark, output_dir, "line_index"))
    index.insert(docs)
    return index.apply(docs).selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on the labels and score every document."""
    docs = read_repartitioned(spark, data_dir, "documents").select("doc_id", "text")
    return (
        quality_rules(spark, data_dir)
        .score(docs)
        .select(
            "doc_id",
            held_out(QUALITY_FOLDS).alias("held_out"),
            "score",
            (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
        )
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a recurrent language model and compute each document's log-probability."""
    return score_documents(
        read_table(spark, data_dir, "documents"), held_out(LANGUAGE_MODEL_FOLDS)
    )
