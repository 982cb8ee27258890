"""Physical plans: built-in expressions only, pushdown and pruning at the scan,
no shuffle when fitted features are applied, one-hot columns exclusive."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from loanlake.operators import features as feat
from loanlake.operators.stages import fit_feature_model
from loanlake.plans import bureau, profiling, quality, rates, servicing
from loanlake.plans.common import labelled

from table_checks import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_query_plans(spark):
    tables_dir = os.path.join(data_root(), "sf0.001")
    for fn in (profiling.cohort_signals, profiling.null_summary, profiling.describe_numeric,
               quality.duplicate_rows_report, quality.category_text_variants,
               quality.orphan_loan_references, rates.vintage_default_rates,
               servicing.roll_rate_matrix, servicing.first_default_event,
               bureau.evaluate_bureau_scores, bureau.score_decile_table):
        plan = plan_of(fn(spark, tables_dir))
        assert not any(node in plan for node in PYTHON_NODES), fn.__name__


def test_scan_reads_only_needed_columns(spark):
    tables_dir = os.path.join(data_root(), "sf0.001")
    plan = profiling.cohort_signals(spark, tables_dir)._jdf.queryExecution().executedPlan().toString()
    assert "paid_total" not in plan and "emp_title" not in plan


def test_current_book_limits_rows_before_shuffle(spark):
    tables_dir = os.path.join(data_root(), "sf0.001")
    plan = plan_of(profiling.current_loan_book(spark, tables_dir))
    assert "WindowGroupLimit" in plan


def test_applying_fitted_features_adds_no_shuffle(spark):
    tables_dir = os.path.join(data_root(), "sf0.001")
    cohort = labelled(spark, tables_dir)
    encoder = fit_feature_model(cohort)
    before = plan_of(cohort).count("Exchange")
    after = plan_of(encoder.transform(cohort)).count("Exchange")
    assert after == before


def test_at_most_one_dummy_per_column(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    cohort = labelled(spark, tables_dir)
    encoder = fit_feature_model(cohort)
    featured = encoder.transform(cohort)
    for column, names in ((c, [o for cc, _, o in feat.one_hot_names(encoder.levels) if cc == c])
                          for c in encoder.levels):
        if not names:
            continue
        hot = sum((F.col(f"`{n}`").cast("int") for n in names), F.lit(0))
        assert featured.where(hot > 1).count() == 0, column
