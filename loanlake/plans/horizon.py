"""Defaults within 12 months: labels, a model of their probability, and the loss it forecasts.

A past snapshot of a performing loan is labelled by what happened in the
12 months after it.  A forest fitted on such snapshots, without class weights,
estimates how many loans really default, so its probabilities can be summed and
multiplied with losses.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.config import DEFAULT_FOREST, DEFAULT_STATUSES, LEAKAGE_COLUMNS, OPEN_STATUSES, ForestConfig
from loanlake.functions.columns import exact_in, utc_add_months
from loanlake.operators.book import extract_snapshots
from loanlake.operators.metrics import roc_auc
from loanlake.operators.sequence import next_matching
from loanlake.operators.split import stratified_split
from loanlake.operators.stages import CategoricalEncoder, FeatureAssembler, LoanCleaner
from loanlake.plans.common import current, tables
from loanlake.plans.loss import expected_loss, latest_exposure
from loanlake.plans.modeling import forest_classifier, in_fixed_order, model_folder, score_loans
from loanlake.session import cut_lineage, path_exists
from loanlake.sources.files import load_model, save_model

MONTHS = 12


def performing_snapshots(loan_book: DataFrame) -> DataFrame:
    """One record per loan and extract, of loans still open at that extract."""
    return extract_snapshots(loan_book).where(exact_in(F.col("loan_status"), OPEN_STATUSES))


def defaults_after(snapshots: DataFrame, events: DataFrame, months: int = MONTHS) -> DataFrame:
    """The first default in the `months` after each snapshot (loan_id, extract_date), and its label.

    Snapshots and default events are put in one order of time per loan, where the
    next default after a snapshot is found without joining them.  An event
    at the very time of the extract is not after it.  The label stays null where the
    window ends after the latest event of all loans: such a window is not over.
    """
    last = events.agg(F.max(F.unix_micros("event_time"))).first()[0]
    defaults = events.where(exact_in(F.col("loan_status"), DEFAULT_STATUSES))
    timeline = snapshots.select("loan_id", F.col("extract_date").alias("at"), F.lit(0).alias("is_default"), F.lit(1).alias("place")) \
        .unionByName(defaults.select("loan_id", F.col("event_time").alias("at"), F.lit(1).alias("is_default"), F.lit(0).alias("place")))
    found = next_matching(timeline.withColumn("matches", F.col("is_default") == 1), "loan_id", ["at", "place"], "matches", "at", "next_default")
    end = utc_add_months(F.col("at"), months)
    time = F.when(F.col("next_default") <= end, F.col("next_default"))
    over = F.unix_micros(end) <= F.lit(last).cast("long")
    return found.where("is_default = 0").select(
        "loan_id", F.col("at").alias("extract_date"), time.alias("first_default_time"),
        F.when(over, time.isNotNull().cast("int")).alias("default_12m"))


def default_within_12_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past snapshots of performing loans, labelled by default within the following 12 months."""
    t = tables(spark, tables_dir)
    return defaults_after(performing_snapshots(t.loan_book), t.status_events)


DEFAULT_WITHIN_12_MONTHS_SQL = """WITH s AS (
  SELECT loan_id, extract_date FROM (
    SELECT * FROM loan_book
    QUALIFY row_number() OVER (PARTITION BY loan_id, extract_date ORDER BY loaded_at DESC) = 1)
  WHERE loan_status IN ('Current', 'In Grace Period')),
d AS (SELECT loan_id, event_time FROM loan_status_events
      WHERE loan_status IN ('Charged Off', 'Late (31-120 days)', 'Late (16-30 days)')),
f AS (SELECT s.loan_id, s.extract_date, min(event_time) AS first_default_time
      FROM s LEFT JOIN d ON d.loan_id = s.loan_id AND event_time > extract_date
                        AND event_time <= extract_date + INTERVAL 12 MONTH
      GROUP BY 1, 2)
SELECT loan_id, extract_date, first_default_time,
  CAST(CASE WHEN extract_date + INTERVAL 12 MONTH <= (SELECT max(event_time) FROM loan_status_events)
            THEN CASE WHEN first_default_time IS NULL THEN 0 ELSE 1 END END AS INTEGER) AS default_12m
FROM f"""


def labelled_snapshots(loan_book: DataFrame, events: DataFrame) -> DataFrame:
    """Snapshots whose 12 months are over, with the loan's values at that extract and default_12m."""
    kept = [c for c in loan_book.columns if c not in LEAKAGE_COLUMNS]
    snapshots = cut_lineage(performing_snapshots(loan_book.select(*kept)))
    labels = defaults_after(snapshots, events).where(F.col("default_12m").isNotNull())
    return snapshots.join(labels.select("loan_id", "extract_date", "default_12m"), ["loan_id", "extract_date"])


def train_pd_model(rows: DataFrame, model_path: str, forest: ForestConfig = DEFAULT_FOREST) -> DataFrame:
    """Fit, save over any earlier model, and report on `rows` (as from `labelled_snapshots`) per split.

    All snapshots of a loan fall on one side, since they share most of their
    values; a loan counts as a default if any of its snapshots is one.  Levels and
    medians come from the training side alone.
    """
    loans = rows.groupBy("loan_id").agg(F.max("default_12m").alias("defaulted"))
    split = stratified_split(loans, "defaulted", "loan_id", forest.seed, forest.test_share)
    split = cut_lineage(rows.join(split, "loan_id"))
    extra = ["defaulted", "default_12m", "split", "snapshot"]
    cleaner = LoanCleaner(labelAndFilter=False)
    cleaned = cleaner.transform(split.where("split = 'train'").withColumn("snapshot", F.col("extract_date")))
    encoder = CategoricalEncoder().fit(cleaned)
    featured = encoder.transform(cleaned)
    assembler = FeatureAssembler(inputCols=[c for c in featured.columns if c not in ("loan_id", *extra)], outputCol="features")
    train = assembler.transform(in_fixed_order(featured, forest, "loan_id", "snapshot")).select("features", "default_12m")
    fitted = forest_classifier(forest, len(assembler.getInputCols()), "default_12m").fit(cut_lineage(train))
    model = PipelineModel(stages=[cleaner, encoder, assembler, fitted])
    save_model(model, model_path)
    scored = cut_lineage(score_loans(model, split, keep=("split", "defaulted", "default_12m")))
    per_loan = scored.groupBy("split", "loan_id").agg(
        F.max("defaulted").alias("defaulted"), F.count(F.lit(1)).alias("n"), F.sum("default_12m").alias("defaults"), F.sum("pd").alias("pd"))
    report = per_loan.groupBy("split").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("defaulted").cast("long").alias("default_loans"), F.sum("n").cast("long").alias("row_count"),
        (F.sum("defaults") / F.sum("n")).alias("default_rate"), (F.sum("pd") / F.sum("n")).alias("avg_pd"))
    return report.join(roc_auc(scored, "pd", "default_12m", ["split"]).select("split", "auc"), "split")


def pd_model_folder(spark: SparkSession, tables_dir: str) -> str:
    return model_folder(spark, tables_dir, "pd-12-months")


def train_12_month_pd_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """The whole training job of the 12-month probability of default; a report per split."""
    t = tables(spark, tables_dir)
    return train_pd_model(labelled_snapshots(t.loan_book, t.status_events), model_path or pd_model_folder(spark, tables_dir))


def forecast_12_month_loss(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Expected loss of every open loan over the next 12 months, by the saved model.

    The model is trained first only if none has been saved.
    """
    path = model_path or pd_model_folder(spark, tables_dir)
    if not path_exists(spark, path):
        train_12_month_pd_model(spark, tables_dir, path)
    open_loans = current(spark, tables_dir).where(exact_in(F.col("loan_status"), OPEN_STATUSES))
    scored = score_loans(load_model(path), open_loans).select("loan_id", "pd")
    exposure = latest_exposure(tables(spark, tables_dir).exposure_inputs).select("loan_id", "lgd", "ead")
    return expected_loss(open_loans.select("loan_id"), scored, exposure).select("loan_id", "pd", "lgd", "ead", "expected_loss")
