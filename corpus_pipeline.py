"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  Stages are written
as Parquet in the shared checkpoint folder, so a lost executor rereads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.decontamination import mark_contaminated
from loanlake.llm.near_duplicates import group_near_duplicates
from loanlake.llm.packing import pack_texts
from loanlake.llm.quality_model import KEEP_AT, quality_model, score_quality
from loanlake.llm.tables import read_table, small_batches, stored
from loanlake.llm.toxicity import REJECT_AT, score_toxicity, toxicity_model


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below the rejection threshold."""
    scored = score_toxicity(docs, toxicity_model(spark, sf_dir))
    return scored.where(F.col("score") < REJECT_AT).select(*docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    scored = score_quality(docs, quality_model(spark, sf_dir))
    return scored.where(F.col("score") >= KEEP_AT).select(*docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id."""
    grouped = group_near_duplicates(docs)
    first = grouped.where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    return first.dropDuplicates(["group_id"]).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    marked = mark_contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return marked.where(~F.col("contaminated")).select(*docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of the documents, placed in sequences of 4,096 tokens."""
    return pack_texts(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", keep_good),
    ("near_duplicates", keep_one_copy),
    ("decontamination", drop_contaminated),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    with small_batches(spark):
        for name, stage in STAGES:
            docs = stored(stage(spark, docs, sf_dir), name)
    return docs
