"""The monthly run: new extract files in, merged loan book and scores out."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.config import OPEN_STATUSES
from loanlake.functions.columns import exact_in, missing
from loanlake.operators.book import current_book
from loanlake.plans.common import tables, work_dir
from loanlake.plans.extracts import ingest_lines, upsert_into
from loanlake.plans.modeling import TrainedModel, probability_of_default, saved_default_model
from loanlake.sources.versions import write_version

#: So many loan numbers are sent to every task, about 100 MB.
MAX_SENT_LOANS = 5_000_000


def score_complete(trained: TrainedModel, loans: DataFrame) -> DataFrame:
    """loan_id and pd of every loan; pd is null where a feature is still missing after its fills."""
    cleaner, encoder, assembler, forest = trained.model.stages
    featured = encoder.transform(cleaner.transform(loans))
    gap = reduce(lambda a, b: a | b, [missing(featured, name) for name in trained.features])
    scored = probability_of_default(forest.transform(assembler.transform(featured.where(~gap)))).select("loan_id", "pd")
    return scored.unionByName(featured.where(gap).select("loan_id", F.lit(None).cast("double").alias("pd")))


def run_month(lines: DataFrame, loan_book: DataFrame, trained: TrainedModel, output: str) -> DataFrame:
    """Take in extract lines, merge them into the loan book and score all open loans before and after.

    Only loans with a record from the extracts are scored twice, as the others keep theirs.  Accepted
    and rejected lines, the merged book and the scores are written below `output`; a file that was
    taken in before adds nothing.
    """
    spark = lines.sparkSession
    accepted, _ = ingest_lines(lines, f"{output}/extracts")
    merged = upsert_into(spark, loan_book, accepted, f"{output}/loan_book")

    def open_loans(book: DataFrame) -> DataFrame:
        return book.where(exact_in(F.col("loan_status"), OPEN_STATUSES))

    def scored(origin: str) -> DataFrame:
        loans = open_loans(merged.where(F.col("origin") == origin)).drop("origin")
        return score_complete(trained, loans).select("loan_id", F.lit(origin).alias("origin"), "pd")

    renewed = merged.where(F.col("origin") == "extract").select("loan_id")
    if renewed.count() <= MAX_SENT_LOANS:
        # Other loans then leave before the book is shuffled for its newest records.
        loan_book = loan_book.join(F.broadcast(renewed), "loan_id", "left_semi")
    previous = score_complete(trained, open_loans(current_book(loan_book))).withColumnRenamed("pd", "previous_pd")
    scores = scored("book").withColumn("previous_pd", F.col("pd")) \
        .unionByName(scored("extract").join(previous, "loan_id", "left")) \
        .withColumn("pd_change", F.col("pd") - F.col("previous_pd"))
    return write_version(scores, f"{output}/scores")


def score_monthly_extract(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The whole monthly run over the extract files, with the saved default model."""
    t = tables(spark, tables_dir)
    trained = saved_default_model(spark, tables_dir)
    return run_month(t.loan_csv_lines, t.loan_book, trained, output or work_dir(spark, "monthly_run"))
