"""Expected loss: EL = PD x LGD x EAD per loan, and portfolio totals per grade.

PD comes from the latest outside score of a loan; LGD and EAD from the most
recent loss figures supplied for it.  Each input is reduced to one row per
loan before the joins, so every join is between unique keys.  The PD is a
ranking score, not a calibrated 12-month probability, so the totals are a
relative measure of loss, not a provision.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.config import DEFAULT_STATUSES, OPEN_STATUSES
from loanlake.functions.columns import exact_in, nan_to_null, present_value, utc_add_months
from loanlake.operators.book import current_book, latest_rows
from loanlake.plans.bureau import latest_scores
from loanlake.plans.common import CURRENT_BOOK_CTE, current, tables
from loanlake.plans.rates import ISSUE_DATE_SQL, issue_date


def latest_exposure(exposure: DataFrame) -> DataFrame:
    """Per loan the loss figures with the latest as_of, values as supplied."""
    return latest_rows(exposure, ["loan_id"], [F.col("as_of").desc()]).select(
        "loan_id", "as_of", "ead", "lgd", "source")


def exposure_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most recent LGD and EAD supplied for each loan."""
    return latest_exposure(tables(spark, tables_dir).exposure_inputs)


EXPOSURE_LATEST_SQL = """SELECT loan_id, as_of, ead, lgd, source FROM exposure_inputs
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY as_of DESC) = 1"""


def expected_loss(loans: DataFrame, pd: DataFrame, exposure: DataFrame) -> DataFrame:
    """Left-join PD and loss figures onto loans and multiply; null when any factor is missing."""
    df = loans.join(pd, "loan_id", "left").join(exposure, "loan_id", "left")
    return df.withColumn("expected_loss", F.col("pd") * F.col("lgd") * F.col("ead"))


def book_losses(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    """Expected loss of every current-book loan, with some of its own columns."""
    t = tables(spark, tables_dir)
    loans = current(spark, tables_dir).select("loan_id", *columns)
    pd = latest_scores(t.bureau_scores).select("loan_id", "pd")
    exposure = latest_exposure(t.exposure_inputs).select("loan_id", "lgd", "ead")
    return expected_loss(loans, pd, exposure).select("loan_id", *columns, "pd", "lgd", "ead", "expected_loss")


def expected_loss_by_loan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected loss of every current-book loan."""
    return book_losses(spark, tables_dir, "grade")


EXPECTED_LOSS_BY_LOAN_SQL = f"""WITH {CURRENT_BOOK_CTE},
s AS (SELECT loan_id, pd FROM bureau_scores WHERE pd IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY scored_at DESC, score_id DESC) = 1),
e AS (SELECT loan_id, lgd, ead FROM exposure_inputs
      QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY as_of DESC) = 1)
SELECT b.loan_id, b.grade, s.pd, e.lgd, e.ead, s.pd * e.lgd * e.ead AS expected_loss
FROM current_book b LEFT JOIN s USING (loan_id) LEFT JOIN e USING (loan_id)"""


def loss_totals(losses: DataFrame, group: str) -> DataFrame:
    """Loans, loans with a loss figure, EAD and expected-loss totals and loss rate per group."""
    has = F.col("expected_loss").isNotNull()
    per = losses.groupBy(group).agg(
        F.count(F.lit(1)).alias("loans"),
        F.count_if(has).alias("loans_with_loss"),
        F.sum(F.when(has, F.col("ead"))).alias("total_ead"),
        F.sum("expected_loss").alias("total_expected_loss"))
    return per.withColumn(
        "loss_rate",
        F.when(F.col("total_ead") != 0, F.col("total_expected_loss") / F.col("total_ead")))


def expected_loss_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio loss totals per credit grade."""
    return loss_totals(expected_loss_by_loan(spark, tables_dir), "grade")


EXPECTED_LOSS_BY_GRADE_SQL = f"""WITH l AS ({EXPECTED_LOSS_BY_LOAN_SQL})
SELECT grade, count(*) AS loans, count(expected_loss) AS loans_with_loss,
  sum(CASE WHEN expected_loss IS NOT NULL THEN ead END) AS total_ead,
  sum(expected_loss) AS total_expected_loss,
  CASE WHEN sum(CASE WHEN expected_loss IS NOT NULL THEN ead END) <> 0
       THEN sum(expected_loss) / sum(CASE WHEN expected_loss IS NOT NULL THEN ead END) END AS loss_rate
FROM l GROUP BY grade"""


def expected_loss_by_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Portfolio loss totals per issue month; loans with an unreadable month form one row."""
    losses = book_losses(spark, tables_dir, "issue_month")
    return loss_totals(losses.withColumn("issue_date", issue_date(F.col("issue_month"))), "issue_date")


EXPECTED_LOSS_BY_VINTAGE_SQL = f"""WITH l AS ({EXPECTED_LOSS_BY_LOAN_SQL}),
{CURRENT_BOOK_CTE},
v AS (SELECT l.*, {ISSUE_DATE_SQL} AS issue_date FROM l JOIN current_book USING (loan_id))
SELECT issue_date, count(*) AS loans, count(expected_loss) AS loans_with_loss,
  sum(CASE WHEN expected_loss IS NOT NULL THEN ead END) AS total_ead,
  sum(expected_loss) AS total_expected_loss,
  CASE WHEN sum(CASE WHEN expected_loss IS NOT NULL THEN ead END) <> 0
       THEN sum(expected_loss) / sum(CASE WHEN expected_loss IS NOT NULL THEN ead END) END AS loss_rate
FROM v GROUP BY issue_date"""


def balance_at_default(events: DataFrame, exposure: DataFrame) -> DataFrame:
    """What each defaulted loan owed at its first default, beside the latest exposure supplied by then.

    The first default event carries its own balance.  The supplied figure is
    the latest at or before the default; figures of a later date are never used.
    """
    is_default = exact_in(F.col("loan_status"), DEFAULT_STATUSES)
    first = events.where(is_default).groupBy("loan_id") \
        .agg(F.min(F.struct("event_time", "event_id", "balance")).alias("d")) \
        .select("loan_id", F.col("d.event_time").alias("default_time"), F.col("d.balance").alias("balance_at_default"))
    by_then = exposure.select("loan_id", "as_of", "ead").join(first.select("loan_id", "default_time"), "loan_id") \
        .where(F.col("as_of") <= F.col("default_time")) \
        .groupBy("loan_id").agg(F.max(F.struct("as_of", "ead")).alias("s")) \
        .select("loan_id", F.col("s.as_of").alias("supplied_as_of"), F.col("s.ead").alias("supplied_ead"))
    return first.join(by_then, "loan_id", "left") \
        .withColumn("ead_error", F.col("supplied_ead") - F.col("balance_at_default"))


def exposure_at_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owed and supplied exposure of every defaulted loan, to judge the supplied figures."""
    t = tables(spark, tables_dir)
    return balance_at_default(t.status_events, t.exposure_inputs)


EXPOSURE_AT_DEFAULT_SQL = """WITH d AS (
  SELECT loan_id, event_time AS default_time, balance AS balance_at_default FROM loan_status_events
  WHERE loan_status IN ('Charged Off', 'Late (31-120 days)', 'Late (16-30 days)')
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY event_time, event_id) = 1),
s AS (SELECT x.loan_id, x.as_of, x.ead FROM exposure_inputs x JOIN d ON d.loan_id = x.loan_id AND x.as_of <= d.default_time
      QUALIFY row_number() OVER (PARTITION BY x.loan_id ORDER BY x.as_of DESC) = 1)
SELECT d.loan_id, default_time, balance_at_default, s.as_of AS supplied_as_of, s.ead AS supplied_ead,
  s.ead - balance_at_default AS ead_error
FROM d LEFT JOIN s USING (loan_id)"""

def loss_after_default(events: DataFrame) -> DataFrame:
    """The share of each defaulted loan's balance that was not paid back after its first default.

    What the loan paid between its first default and its last event is recovered.
    Interest counts as well, so the share may be below 0.  A missing figure, or a
    balance of 0 or less, leaves what depends on it null.
    """
    is_default = exact_in(F.col("loan_status"), DEFAULT_STATUSES)
    event = F.struct("event_time", "event_id", nan_to_null(F.col("balance")).alias("balance"),
                     nan_to_null(F.col("paid_total")).alias("paid"))
    ends = events.groupBy("loan_id").agg(F.min(F.when(is_default, event)).alias("first"), F.max(event).alias("last")) \
        .where(F.col("first").isNotNull())
    balance = F.col("balance_at_default")
    return ends.select(
        "loan_id", F.col("first.event_time").alias("default_time"), F.col("last.event_time").alias("last_event_time"),
        F.col("first.balance").alias("balance_at_default"), (F.col("last.paid") - F.col("first.paid")).alias("recovered")) \
        .withColumn("lgd", F.when(balance > 0, 1 - F.col("recovered") / balance))


def loss_given_default(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed loss given default of every defaulted loan."""
    return loss_after_default(tables(spark, tables_dir).status_events)


LOSS_GIVEN_DEFAULT_SQL = """WITH e AS (
  SELECT DISTINCT loan_id, event_id, event_time, loan_status, CASE WHEN NOT isnan(balance) THEN balance END AS balance,
    CASE WHEN NOT isnan(paid_total) THEN paid_total END AS paid FROM loan_status_events),
d AS (SELECT * FROM e WHERE loan_status IN ('Charged Off', 'Late (31-120 days)', 'Late (16-30 days)')
      QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY event_time, event_id) = 1),
l AS (SELECT * FROM e QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC, event_id DESC) = 1)
SELECT loan_id, d.event_time AS default_time, l.event_time AS last_event_time, d.balance AS balance_at_default,
  l.paid - d.paid AS recovered, CASE WHEN d.balance > 0 THEN 1 - (l.paid - d.paid) / d.balance END AS lgd
FROM d JOIN l USING (loan_id)"""


BACKTEST_CUTOFF = dt.datetime(2020, 3, 1, tzinfo=dt.timezone.utc)
BACKTEST_MONTHS = 12


def loss_backtest(loan_book: DataFrame, events: DataFrame, scores: DataFrame, exposure: DataFrame,
                  cutoff: dt.datetime = BACKTEST_CUTOFF) -> DataFrame:
    """Defaults and losses forecast at `cutoff` against those of the following 12 months, per grade.

    The forecast reads every table as it stood: only extracts, scores and loss
    figures dated at or before the cut-off.  Events after it give the outcome.
    Loans without a probability, LGD or EAD by then are left out.
    """
    at = F.lit(cutoff)
    book = current_book(loan_book.where(F.col("extract_date") <= at).select("loan_id", "extract_date", "loaded_at", "loan_status", "grade"))
    loans = book.where(exact_in(F.col("loan_status"), OPEN_STATUSES)).select("loan_id", "grade")
    pd = latest_scores(scores.where((F.col("scored_at") <= at) & ~F.isnan("pd"))).select("loan_id", "pd")
    figures = latest_exposure(exposure.where(F.col("as_of") <= at)) \
        .where(present_value(F.col("lgd")) & present_value(F.col("ead"))).select("loan_id", "lgd", "ead")
    after = events.where((F.col("event_time") > at) & (F.col("event_time") <= utc_add_months(at, BACKTEST_MONTHS))
                         & exact_in(F.col("loan_status"), DEFAULT_STATUSES))
    defaults = after.groupBy("loan_id").agg(F.min(F.struct("event_time", "event_id", "balance")).alias("first_default"))
    outcomes = loans.join(pd, "loan_id").join(figures, "loan_id").join(defaults, "loan_id", "left")
    owed = nan_to_null(F.col("first_default.balance"))
    return outcomes.groupBy("grade").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("pd").alias("expected_defaults"),
        F.count("first_default").alias("defaults"), F.sum(F.col("pd") * F.col("lgd") * F.col("ead")).alias("expected_loss"),
        F.coalesce(F.sum(F.col("lgd") * owed), F.lit(0.0)).alias("observed_loss"))


def backtest_expected_loss(spark: SparkSession, tables_dir: str, cutoff: dt.datetime = BACKTEST_CUTOFF) -> DataFrame:
    """Backtest of the loss forecast at a past date, per grade."""
    t = tables(spark, tables_dir)
    return loss_backtest(t.loan_book, t.status_events, t.bureau_scores, t.exposure_inputs, cutoff)


BACKTEST_EXPECTED_LOSS_SQL = """WITH t AS (SELECT TIMESTAMPTZ '2020-03-01 00:00:00+00' AS cutoff),
b AS (SELECT loan_id, grade, loan_status FROM loan_book, t WHERE extract_date <= cutoff
      QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY extract_date DESC, loaded_at DESC) = 1),
s AS (SELECT loan_id, pd FROM bureau_scores, t WHERE scored_at <= cutoff AND pd IS NOT NULL AND NOT isnan(pd)
      QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY scored_at DESC, score_id DESC) = 1),
x AS (SELECT loan_id, lgd, ead FROM exposure_inputs, t WHERE as_of <= cutoff
      QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY as_of DESC) = 1),
d AS (SELECT loan_id, balance, event_id FROM loan_status_events, t
      WHERE event_time > cutoff AND event_time <= cutoff + INTERVAL 12 MONTH
        AND loan_status IN ('Charged Off', 'Late (31-120 days)', 'Late (16-30 days)')
      QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY event_time, event_id) = 1)
SELECT grade, count(*) AS loans, sum(pd) AS expected_defaults, count(d.event_id) AS defaults,
  sum(pd * lgd * ead) AS expected_loss,
  coalesce(sum(CASE WHEN NOT isnan(d.balance) THEN lgd * d.balance END), 0.0) AS observed_loss
FROM b JOIN s USING (loan_id) JOIN x USING (loan_id) LEFT JOIN d USING (loan_id)
WHERE loan_status IN ('Current', 'In Grace Period')
  AND lgd IS NOT NULL AND NOT isnan(lgd) AND ead IS NOT NULL AND NOT isnan(ead)
GROUP BY grade"""
