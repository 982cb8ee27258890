"""Shared building blocks of the query plans: the current book, the cohort and
the labelled cohort.

Every plan takes `(spark, tables_dir)` and returns a lazy DataFrame over the
Parquet tables in that folder.  Beside most plans sits a SQL statement of the
same result over tables of the same names; the tests run it in DuckDB and
compare.  The common table expressions below are shared by those statements.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from loanlake.config import KNOWN_OUTCOME_STATUSES
from loanlake.operators.book import current_book
from loanlake.operators.features import labelled_cohort
from loanlake.operators.profile import cohort
from loanlake.session import checkpoint_root
from loanlake.sources.tables import LoanTables


def tables(spark: SparkSession, tables_dir: str) -> LoanTables:
    return LoanTables(spark, tables_dir)


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current book: one record per loan, latest extract then latest load."""
    return current_book(tables(spark, tables_dir).loan_book)


def known_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-book loans whose status is exactly a known outcome."""
    return cohort(current(spark, tables_dir), KNOWN_OUTCOME_STATUSES)


def labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled cohort over the current book."""
    return labelled_cohort(current(spark, tables_dir))


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's written tables, under the shared checkpoint folder."""
    base = checkpoint_root(spark).rstrip("/")
    if base.startswith("file:"):
        base = base[len("file:"):]
    return os.path.join(base, "loanlake", f"{name}-{uuid.uuid4().hex[:12]}")


# ------------------------------------------------------------------ SQL text

CURRENT_BOOK_CTE = """current_book AS (
  SELECT * FROM loan_book
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY extract_date DESC, loaded_at DESC) = 1
)"""

COHORT_CTE = CURRENT_BOOK_CTE + """,
cohort AS (
  SELECT * FROM current_book
  WHERE loan_status IN ('Fully Paid', 'Charged Off', 'Late (31-120 days)', 'Late (16-30 days)')
)"""

LABELLED_COHORT_CTE = CURRENT_BOOK_CTE + """,
labelled_cohort AS (
  SELECT loan_id, emp_title, emp_length, state, homeownership, annual_income, verified_income,
         debt_to_income,
         coalesce(CASE WHEN isnan(annual_income_joint) THEN NULL ELSE annual_income_joint END, 0.0)
           AS annual_income_joint,
         coalesce(verification_income_joint, '0') AS verification_income_joint,
         coalesce(CASE WHEN isnan(debt_to_income_joint) THEN NULL ELSE debt_to_income_joint END, 0.0)
           AS debt_to_income_joint,
         coalesce(CASE WHEN isnan(months_since_last_delinq) THEN NULL ELSE months_since_last_delinq END, 999.0)
           AS months_since_last_delinq,
         coalesce(CASE WHEN isnan(months_since_90d_late) THEN NULL ELSE months_since_90d_late END, 999.0)
           AS months_since_90d_late,
         coalesce(CASE WHEN isnan(months_since_last_credit_inquiry) THEN NULL
                       ELSE months_since_last_credit_inquiry END, 999.0)
           AS months_since_last_credit_inquiry,
         num_accounts_120d_past_due, num_accounts_30d_past_due, loan_purpose, application_type,
         loan_amount, term, interest_rate, grade, sub_grade, issue_month, initial_listing_status,
         disbursement_method,
         CAST(CASE WHEN loan_status IN ('Charged Off', 'Late (31-120 days)', 'Late (16-30 days)')
                   THEN 1 ELSE 0 END AS INTEGER) AS "default",
         CAST(CASE WHEN application_type = 'joint' THEN 1 ELSE 0 END AS INTEGER) AS is_joint_app,
         CAST(CASE WHEN months_since_last_delinq IS NOT NULL AND NOT isnan(months_since_last_delinq)
                   THEN 1 ELSE 0 END AS INTEGER) AS ever_delinquent,
         CAST(CASE WHEN months_since_90d_late IS NOT NULL AND NOT isnan(months_since_90d_late)
                   THEN 1 ELSE 0 END AS INTEGER) AS ever_90d_late
  FROM current_book
  WHERE loan_status IN ('Fully Paid', 'Charged Off', 'Late (31-120 days)', 'Late (16-30 days)')
)"""
