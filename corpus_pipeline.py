"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Each stage takes a session, the previous stage's output and the data directory. All stages but the
last preserve the input columns, including extra columns with arbitrary names.
Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from evenhand.cluster import new_scratch_path
from evenhand.llm.jaccard_join import group_near_duplicates
from evenhand.llm.line_dedup import remove_boilerplate_lines
from evenhand.llm.piece_model import PieceModel
from evenhand.llm.pieces import encode_pieces
from evenhand.llm.quality import assess_quality, fit_line_labeller
from evenhand.llm.recipe import build_standard_mix
from evenhand.sources.tables import read_table

_DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def _alias_extra_columns(docs: DataFrame) -> DataFrame:
    """Rename extra columns so they cannot collide with columns that operators use."""
    names = enumerate(docs.columns)
    return docs.toDF(
        *[name if name in _DOCUMENT_COLUMNS else f"extra_{i}" for i, name in names]
    )


def _restore_input_columns(docs: DataFrame, result: DataFrame) -> DataFrame:
    return result.select(_alias_extra_columns(docs).columns).toDF(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out short, repetitive or mostly boilerplate documents, including null and empty ones.

    The line labeller is trained on ``labels`` in ``sf_dir``. Duplicate rows get the same result.
    """
    labeller = fit_line_labeller(docs, read_table(spark, sf_dir, "labels"))
    return _restore_input_columns(
        docs, assess_quality(_alias_extra_columns(docs), labeller).filter("kept")
    )


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines repeated across a source's documents and update ``n_chars`` on changed rows.

    Duplicate documents keep their body regardless of their count, so the next stage can retain one.
    No rows are dropped, including duplicates and rows whose text is null or becomes empty.
    """
    cleaned = remove_boilerplate_lines(
        _alias_extra_columns(docs), "source", copy_share=0.5
    )
    n_chars = when(col("n_dropped_lines") > 0, length("text")).otherwise(col("n_chars"))
    return _restore_input_columns(docs, cleaned.withColumn("n_chars", n_chars))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping one row with the lowest ``doc_id`` per group.

    Texts with no words never match other documents and are kept. Rows with a null id are dropped.
    """
    representatives = group_near_duplicates(docs).filter("doc_id = component_id")
    deduplicated = (
        _alias_extra_columns(docs)
        .join(representatives, "doc_id", "semi")
        .dropDuplicates(["doc_id"])
    )
    return _restore_input_columns(docs, deduplicated)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the standard mix in training order. A document sampled twice produces two rows.

    Documents with no words or a null id are dropped. Duplicate rows count as one document.
    """
    return _restore_input_columns(
        docs, build_standard_mix(docs).rows(_alias_extra_columns(docs))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece ids (null for null text) and flag if they round-trip."""
    return encode_pieces(
        docs, PieceModel.load(), verify=True, keep=["doc_id", "lang", "source"]
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", drop_boilerplate_lines),
    ("jaccard_join", drop_near_copies),
    ("source_mix", mix_to_weights),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage writes Parquet under ``output`` (by default, a new shared scratch directory) for
    the next stage to read, so losing an executor recomputes at most one stage.
    """
    output = output or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs
