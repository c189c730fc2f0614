"""Predefined corpus queries. Each takes a session and data directory and processes a full table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from evenhand.cluster import spread
from evenhand.llm.chat import format_chats
from evenhand.llm.embedding_dedup import group_near_duplicate_vectors
from evenhand.llm.jaccard_join import group_near_duplicates
from evenhand.llm.line_dedup import extract_host, remove_boilerplate_lines
from evenhand.llm.markup import extract_text
from evenhand.llm.piece_model import PieceModel
from evenhand.llm.pieces import encode_pieces
from evenhand.llm.quality import assess_quality, fit_line_labeller
from evenhand.llm.recipe import build_standard_mix
from evenhand.llm.toxicity import fit_toxicity, score_toxicity
from evenhand.sources.tables import read_table


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it across all cores if it is a single small file."""
    df = read_table(spark, data_dir, name)
    return spread(df) if len(df.inputFiles()) == 1 else df


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, content share and ``kept`` flag."""
    labels = read_table(spark, data_dir, "labels")
    labeller = fit_line_labeller(read_table(spark, data_dir, "documents"), labels)
    return assess_quality(
        _table(spark, data_dir, "documents"), labeller, keep=["doc_id"]
    )


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    documents = _table(spark, data_dir, "documents")
    return encode_pieces(documents, PieceModel.load(), verify=True, keep=["doc_id"])


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's text and remove lines repeated across pages of the same host."""
    pages = extract_text(_table(spark, data_dir, "pages"), keep=["page_id", "url"])
    return remove_boilerplate_lines(
        pages.withColumn("host", extract_host("url")), "host"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count in the standard mix, along with its source's target."""
    return build_standard_mix(read_table(spark, data_dir, "documents")).report()


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count (cosine >= 0.95), group and group-representative flag."""
    return group_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out 20% of the labels for evaluation."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = fit_toxicity(read_table(spark, data_dir, "documents"), train_labels)
    scored = score_toxicity(
        _table(spark, data_dir, "documents"), model, keep=["doc_id"]
    )
    return scored.select("doc_id", held_out.alias("held_out"), *scored.columns[1:])


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as training text and report any repairs to its turn order."""
    return format_chats(read_table(spark, data_dir, "conversations"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.75 on five-word shingles."""
    return group_near_duplicates(_table(spark, data_dir, "documents"))
