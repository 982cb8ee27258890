"""The 12-month default chain on the test tables and on small rows made for the test."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from loanlake.operators.sequence import next_matching
from loanlake.plans import horizon as hq
from loanlake.plans.loss import BACKTEST_CUTOFF, loss_backtest
from loanlake.plans.common import tables

from table_checks import data_root, rows_of


def test_next_match_across_partitions(spark):
    """One key holds nearly all rows, so its matches lie partitions away."""
    rows = [(1, t, t % 97 == 5) for t in range(400)] + [(0, 3, True), (2, 1, False), (2, 2, True), (3, 9, False)]
    df = spark.createDataFrame(rows, "k long, t long, hit boolean")
    found = {(r.k, r.t): r.later for r in next_matching(df, "k", ["t"], "hit", "t", "later", partitions=9).collect()}
    assert found == {(k, t): min((u for key, u, hit in rows if hit and key == k and u > t), default=None) for k, t, _ in rows}


def test_window_borders(spark):
    utc = dt.timezone.utc
    start, end = dt.datetime(2020, 2, 29, 12, tzinfo=utc), dt.datetime(2021, 2, 28, 12, tzinfo=utc)
    snapshots = spark.createDataFrame([(i, start) for i in range(5)] + [(0, end)], "loan_id long, extract_date timestamp")
    second = dt.timedelta(seconds=1)
    events = spark.createDataFrame(
        [(0, start, "Charged Off"), (1, end, "Charged Off"), (2, end + second, "Charged Off"), (3, start + second, "charged off"),
         (4, start + second, "Late (16-30 days)"), (4, start + 2 * second, "Charged Off")],
        "loan_id long, event_time timestamp, loan_status string")
    found = {(r.loan_id, r.late): r.default_12m for r in hq.defaults_after(snapshots, events)
             .withColumn("late", F.col("extract_date") > F.lit(start)).collect()}
    assert found == {(0, False): 0, (1, False): 1, (2, False): 0, (3, False): 0, (4, False): 1, (0, True): None}


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(data_root(), "sf0.1")


def test_model_report_and_forecast(spark, sf01, scratch_dir):
    path = os.path.join(scratch_dir, "pd-model")
    report = {r["split"]: r for r in hq.train_12_month_pd_model(spark, sf01, path).collect()}
    labelled = hq.default_within_12_months(spark, sf01).where("default_12m IS NOT NULL")
    assert report["train"].row_count + report["test"].row_count == labelled.count()
    loans = labelled.select("loan_id").distinct().count()
    assert report["test"].loans == -(-loans // 5) and report["train"].loans == loans - report["test"].loans
    test = report["test"]
    assert test.default_loans < 100 or (test.auc >= 0.6 and abs(test.avg_pd / test.default_rate - 1) < 0.3)
    first = rows_of(hq.forecast_12_month_loss(spark, sf01, path).collect())
    assert first == rows_of(hq.forecast_12_month_loss(spark, sf01, path).collect())
    assert all(0 <= row[1] <= 1 for row in first) and len({row[0] for row in first}) == len(first)
    book = hq.current(spark, sf01).where(F.col("loan_status").isin("Current", "In Grace Period"))
    assert len(first) == book.count()


def test_later_rows_change_no_forecast(spark, sf001):
    """Only the observed side of the backtest may know what came after the cut-off."""
    t = tables(spark, sf001)
    after, forecast = F.lit(BACKTEST_CUTOFF + dt.timedelta(days=1)), ("grade", "loans", "expected_defaults", "expected_loss")
    book, scores, exposure = (
        t.loan_book.withColumn("extract_date", after).withColumn("grade", F.lit("Z")),
        t.bureau_scores.withColumn("scored_at", after).withColumn("pd", F.lit(1.0)),
        t.exposure_inputs.withColumn("as_of", after).withColumn("ead", F.lit(1e9)))
    plain = loss_backtest(t.loan_book, t.status_events, t.bureau_scores, t.exposure_inputs).select(*forecast)
    more = loss_backtest(t.loan_book.unionByName(book), t.status_events, t.bureau_scores.unionByName(scores),
                         t.exposure_inputs.unionByName(exposure)).select(*forecast)
    rounded = [F.round(c, 6).alias(c) if c.startswith("expected") else F.col(c) for c in forecast]
    assert rows_of(plain.select(*rounded).collect()) == rows_of(more.select(*rounded).collect())
