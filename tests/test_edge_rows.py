"""Edge cases on small hand-built loan rows.

All rows here are made up for the test; they exercise nulls, NaN, unknown
statuses and grades, case variants and ties.
"""

from __future__ import annotations

import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loanlake.functions.columns import round_half_even
from loanlake.operators import features as feat
from loanlake.operators import gates, profile
from loanlake.operators.stages import FeatureAssembler, fit_feature_model
from loanlake.plans.loss import expected_loss
from loanlake.plans.schema import LOAN_BOOK_RAW_COLUMNS

NAN = float("nan")
SCHEMA = ", ".join(f"{n} {t}" for n, t in LOAN_BOOK_RAW_COLUMNS)

# (loan_id, loan_status, application_type, grade, homeownership, emp_length,
#  debt_to_income, annual_income_joint, verification_income_joint, months_since_last_delinq)
EDGE = [
    (1, "Fully Paid", "individual", "A", "RENT", 1.0, 10.0, None, None, None),
    (2, "Charged Off", "joint", "G", "OWN", 2.0, 20.0, 90000.0, "Verified", 12.0),
    (3, "Late (16-30 days)", "joint", "C", "MORTGAGE", 3.0, NAN, 90000.0, None, 0.0),
    (4, "Late (31-120 days)", "individual", "B", None, 10.0, 40.0, None, None, None),
    (5, "Fully Paid", None, "Z", "RENT", None, 30.0, 50000.0, "Not Verified", None),
    (6, "Current", "individual", "A", "ANY", 0.0, 99.0, 70000.0, None, 5.0),
    (7, "In Grace Period", "joint", "D", "OWN", 0.0, 99.0, None, "Verified", None),
    (8, None, "individual", "B", "RENT", 0.0, 99.0, None, None, None),
]


def edge_book(spark):
    import datetime as dt
    ts = dt.datetime(2020, 1, 1)
    rows = []
    for (k, status, app, grade, home, emp, dti, aij, vij, msld) in EDGE:
        rec = {"loan_id": k, "extract_date": ts, "loaded_at": ts, "emp_title": "clerk",
               "emp_length": emp, "state": "CA", "homeownership": home, "annual_income": 60000.0,
               "verified_income": "Verified", "debt_to_income": dti, "annual_income_joint": aij,
               "verification_income_joint": vij, "debt_to_income_joint": 5.0,
               "months_since_last_delinq": msld, "months_since_90d_late": None,
               "months_since_last_credit_inquiry": 3.0, "num_accounts_120d_past_due": None,
               "num_accounts_30d_past_due": 0, "loan_purpose": "car", "application_type": app,
               "loan_amount": 1000, "term": 36, "interest_rate": 7.5, "grade": grade,
               "sub_grade": f"{grade}1", "issue_month": "Mar-2018", "loan_status": status,
               "initial_listing_status": "whole", "disbursement_method": "Cash", "balance": 1.0,
               "paid_total": 1.0, "paid_principal": 1.0, "paid_interest": 1.0, "paid_late_fees": 0.0}
        rows.append(tuple(rec[n] for n, _ in LOAN_BOOK_RAW_COLUMNS))
    return spark.createDataFrame(rows, SCHEMA)


def by_id(df, col):
    return [r[col] for r in df.orderBy("loan_id").collect()]


def test_label_and_cohort(spark):
    book = edge_book(spark)
    assert by_id(feat.encode_target(book), "default") == [0, 1, 1, 1, 0, 0, 0, 0]
    kept = feat.filter_ambiguous(feat.encode_target(book))
    assert by_id(kept, "loan_id") == [1, 2, 3, 4, 5]
    assert "loan_status" not in kept.columns


def test_flags_and_fills(spark):
    cohort = feat.labelled_cohort(edge_book(spark))
    assert by_id(cohort, "is_joint_app") == [0, 1, 1, 0, 0]
    assert by_id(cohort, "ever_delinquent") == [0, 1, 1, 0, 0]
    assert by_id(cohort, "months_since_last_delinq") == [999.0, 12.0, 0.0, 999.0, 999.0]
    assert by_id(cohort, "verification_income_joint") == ["0", "Verified", "0", "0", "Not Verified"]
    assert by_id(cohort, "annual_income_joint") == [0.0, 90000.0, 90000.0, 0.0, 50000.0]


def test_flags_read_before_fill(spark):
    # Presence taken after the sentinel fill would mark every row present.
    book = edge_book(spark)
    wrong = feat.presence_flags(feat.sentinel_fill(book))
    right = feat.presence_flags(book)
    assert sum(by_id(wrong, "ever_delinquent")) == 8
    assert sum(by_id(right, "ever_delinquent")) == 3


def test_grade_rank_and_gate(spark):
    cohort = feat.labelled_cohort(edge_book(spark))
    assert by_id(feat.ordinal_grade(cohort), "grade") == [1, 7, 3, 2, None]
    encoder = fit_feature_model(cohort)
    featured = encoder.transform(cohort)
    with pytest.raises(gates.GateError, match="grade"):
        gates.require_no_nulls(featured)


def test_one_hot_levels_and_medians(spark):
    cohort = feat.labelled_cohort(edge_book(spark))
    encoder = fit_feature_model(cohort)
    assert encoder.levels["homeownership"] == ["MORTGAGE", "OWN", "RENT"]
    assert encoder.levels["verification_income_joint"] == ["0", "Not Verified", "Verified"]
    featured = encoder.transform(cohort)
    cols = featured.columns
    assert "homeownership_OWN" in cols and "homeownership_RENT" in cols
    assert "homeownership_MORTGAGE" not in cols
    assert "verification_income_joint_Not Verified" in cols
    assert "verification_income_joint_0" not in cols
    # A column with a single level yields no column.
    assert not any(c.startswith("loan_purpose_") for c in cols)
    rows = {r.loan_id: r for r in featured.collect()}
    assert not rows[3]["homeownership_OWN"] and not rows[3]["homeownership_RENT"]
    assert not rows[4]["homeownership_OWN"] and not rows[4]["homeownership_RENT"]
    assert rows[5]["emp_length"] == 2.5
    assert rows[3]["debt_to_income"] == 25.0


def test_output_column_order(spark):
    cohort = feat.labelled_cohort(edge_book(spark))
    featured = fit_feature_model(cohort).transform(cohort)
    cols = featured.columns
    tail = cols[cols.index("default"):]
    assert tail[:4] == ["default", "is_joint_app", "ever_delinquent", "ever_90d_late"]
    assert all("_" in c for c in tail[4:])


def test_unseen_level_is_all_false(spark):
    cohort = feat.labelled_cohort(edge_book(spark))
    encoder = fit_feature_model(cohort)
    scoring = feat.cleaning_steps(feat.drop_columns(edge_book(spark), ["extract_date", "loaded_at"]),
                                  label_and_filter=False)
    row6 = encoder.transform(scoring).where("loan_id = 6").first()
    assert not row6["homeownership_OWN"] and not row6["homeownership_RENT"]


def test_dotted_level_assembles(spark):
    # A made-up level with a dot and a space in it.
    df = spark.createDataFrame([(1, "a.b c"), (2, "x")], "loan_id long, kind string")
    encoded = feat.one_hot_encode(df, {"kind": ["a.b c", "x"]})
    assert encoded.columns == ["loan_id", "kind_x"]
    df2 = feat.one_hot_encode(df, {"kind": ["0", "a.b c"]})
    vec = FeatureAssembler(inputCols=["kind_a.b c"], outputCol="v").transform(df2)
    assert vec.count() == 2


def test_case_collision_is_refused(spark):
    df = spark.createDataFrame([(1, "RENT"), (2, "rent"), (3, "OWN")], "loan_id long, home string")
    with pytest.raises(ValueError, match="collides"):
        feat.one_hot_encode(df, {"home": ["OWN", "RENT", "rent"]})


def test_joint_audit_on_all_rows(spark):
    audit = {r.column_name: (r.missing_when_joint, r.present_when_individual)
             for r in profile.joint_null_audit(edge_book(spark)).collect()}
    assert audit["annual_income_joint"] == (1, 1)
    assert audit["verification_income_joint"] == (1, 0)


def test_status_counts_skip_null(spark):
    counts = profile.value_counts(edge_book(spark), "loan_status").collect()
    assert len(counts) == 6 and sum(r["count"] for r in counts) == 7


def test_listing_order(spark):
    cohort = profile.cohort(edge_book(spark), ["Fully Paid", "Charged Off", "Late (31-120 days)",
                                               "Late (16-30 days)"])
    rows = profile.listing(cohort, ["loan_id"], "annual_income_joint",
                           [F.desc("annual_income_joint"), F.desc_nulls_last("annual_income"),
                            F.asc("loan_id")]).collect()
    assert [r.loan_id for r in rows] == [2, 3, 5]


def test_empty_table(spark):
    empty = edge_book(spark).where(F.lit(False))
    rows = profile.null_summary(empty).collect()
    assert all(r.percent_missing is None and r.missing_count == 0 for r in rows)
    assert feat.fit_medians(empty, ["emp_length"]) == {"emp_length": None}


def test_all_null_median_stays_null(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "loan_id long, emp_length double")
    medians = feat.fit_medians(df, ["emp_length"])
    assert medians == {"emp_length": None}
    assert by_id(feat.fill_values(df, medians), "emp_length") == [None, None]


def test_exact_median_on_even_count(spark):
    df = spark.createDataFrame([(i, float(i)) for i in (1, 2, 3, 4)], "loan_id long, v double")
    assert feat.fit_medians(df, ["v"]) == {"v": 2.5}


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,)], "x double")
    got = [r.r for r in df.select(round_half_even(F.col("x"), 2).alias("r")).collect()]
    assert got == [0.12, 1.01, 0.55]


def test_expected_loss_example(spark):
    loans = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C"), (4, "D")], "loan_id long, grade string")
    pd = spark.createDataFrame([(1, 0.125), (2, 0.75), (3, 0.625), (4, 0.25)], "loan_id long, pd double")
    ex = spark.createDataFrame([(1, 0.5, 8000.0), (2, 0.5, 4000.0), (3, 0.25, 1600.0), (4, 1.0, 1000.0)],
                               "loan_id long, lgd double, ead double")
    el = expected_loss(loans, pd, ex)
    assert by_id(el, "expected_loss") == [500.0, 1500.0, 250.0, 250.0]
    assert el.agg(F.sum("expected_loss")).first()[0] == 2500.0


def test_duplicate_report_by_key_equals_full_rows(spark):
    from loanlake.plans import quality
    from table_checks import data_root
    tables_dir = os.path.join(data_root(), "odd")
    by_key = quality.duplicate_rows_report(spark, tables_dir).first()
    by_row = quality.duplicate_rows_report(spark, tables_dir, copy_key=None).first()
    assert by_key == by_row
