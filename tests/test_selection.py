"""Model selection, yearly validation, score explanations and the monthly run."""

from __future__ import annotations

import os
import threading
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loanlake.config import ForestConfig
from loanlake.plans import explain, modeling, monthly
from loanlake.plans.common import labelled
from loanlake.session import cut_lineage
from loanlake.sources.versions import latest_version, write_version

from table_checks import rows_of

SMALL = ForestConfig(num_trees=8, max_depth=4)


@pytest.fixture(scope="module")
def cohort(spark, sf001):
    return cut_lineage(labelled(spark, sf001))


def test_contributions_follow_the_path():
    """A tree with two splits and one that is a leaf only, worked out by hand."""
    nodes = pd.DataFrame(
        [(0, 0, 1, 2, 0, 5.0, [6.0, 2.0]), (0, 1, -1, -1, -1, None, [4.0, 0.0]), (0, 2, 3, 4, 1, 0.5, [2.0, 2.0]),
         (0, 3, -1, -1, -1, None, [2.0, 0.0]), (0, 4, -1, -1, -1, None, [0.0, 2.0]), (1, 0, -1, -1, -1, None, [1.0, 1.0])],
        columns=["tree", "id", "left", "right", "feature", "threshold", "weights"])
    paths = explain.ForestPaths(nodes)
    assert paths.base == 0.375
    found = paths.contributions(np.array([[5.0, 1.0], [6.0, 0.5], [6.0, 1.0]]), np.array([1, 0]), 3)
    assert found.tolist() == [[0.0, -0.125, 0.0], [-0.25, 0.125, 0.0], [0.25, 0.125, 0.0]]


def test_contributions_add_up_to_the_score(spark, sf001):
    rows = explain.explain_open_loan_scores(spark, sf001)
    scores = modeling.score_open_loans(spark, sf001).select("loan_id", F.col("pd").alias("score"))
    sums = rows.groupBy("loan_id").agg(
        F.count("*").alias("n"), F.countDistinct("feature").alias("names"), F.countDistinct("reason_rank").alias("ranks"),
        (F.max("base_pd") + F.sum("contribution")).alias("total"), F.max("pd").alias("pd"))
    wrong = sums.join(scores, "loan_id", "full").where(
        "not (n = 24 and names = 24 and ranks = 24 and pd = score and abs(total - pd) < 0.000001) or n is null or score is null")
    assert wrong.count() == 0
    in_order = rows.groupBy("loan_id").agg(F.sort_array(F.collect_list(F.struct("reason_rank", "contribution"))).alias("r"))
    assert in_order.where(~F.expr("forall(sequence(1, 23), i -> r[i - 1].contribution >= r[i].contribution)")).count() == 0


def test_monthly_run_again_changes_nothing(spark, sf001, scratch_dir):
    output = os.path.join(scratch_dir, "month")
    first = monthly.score_monthly_extract(spark, sf001, output)
    rows = rows_of(first.collect())
    assert rows == rows_of(monthly.score_monthly_extract(spark, sf001, output).collect())
    assert first.where("origin = 'book' and not (pd <=> previous_pd)").count() == 0
    assert first.where("origin = 'extract' and pd is not null").count() > 0
    merged = latest_version(spark, f"{output}/loan_book").where("loan_status in ('Current', 'In Grace Period')")
    assert merged.select("loan_id").exceptAll(first.select("loan_id")).count() == 0 and merged.count() == first.count()
    assert {"accepted", "rejected"} == {r.outcome for r in spark.read.parquet(f"{output}/extracts").select("outcome").distinct().collect()}


def test_monthly_run_scores_only_renewed_loans_twice(spark, sf001, scratch_dir, monkeypatch):
    scored, score = [], monthly.score_complete
    monkeypatch.setattr(monthly, "score_complete", lambda trained, loans: scored.append(loans.count()) or score(trained, loans))
    rows = monthly.score_monthly_extract(spark, sf001, os.path.join(scratch_dir, "month-once"))
    assert sum(scored) <= rows.count() + latest_version(spark, os.path.join(scratch_dir, "month-once", "loan_book")).where("origin = 'extract'").count()


def test_interrupted_version_is_not_read(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "versions")
    assert latest_version(spark, folder) is None
    write_version(spark.range(3), folder)
    os.makedirs(os.path.join(folder, "version-000002"))
    assert latest_version(spark, folder).count() == 3
    assert write_version(latest_version(spark, folder).where("id > 0"), folder).count() == 2
    assert latest_version(spark, folder).count() == 2
