"""Profiling jobs over the current loan book and its known-outcome cohort.

These answer the first questions asked of a loan table: what is missing,
how the numbers are spread, how the statuses split, and how delinquency
signals differ between repaid and defaulted loans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.config import KNOWN_OUTCOME_STATUSES
from loanlake.operators import profile
from loanlake.operators.features import default_label
from loanlake.plans.common import COHORT_CTE, CURRENT_BOOK_CTE, current, known_outcomes, tables
from loanlake.session import cut_lineage

# Numeric loan-book columns described by describe_numeric, in table order.
LOAN_BOOK_NUMERIC = (
    "emp_length", "annual_income", "debt_to_income", "annual_income_joint",
    "debt_to_income_joint", "months_since_last_delinq", "months_since_90d_late",
    "months_since_last_credit_inquiry", "num_accounts_120d_past_due",
    "num_accounts_30d_past_due", "loan_amount", "term", "interest_rate", "balance",
    "paid_total", "paid_principal", "paid_interest", "paid_late_fees",
)


def current_loan_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current record per loan: latest extract, then latest load."""
    return current(spark, tables_dir)


CURRENT_LOAN_BOOK_SQL = f"WITH {CURRENT_BOOK_CTE} SELECT * FROM current_book"


def cohort_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-book loans with a known outcome, with their status kept."""
    return known_outcomes(spark, tables_dir).select(
        "loan_id", "loan_status", "grade", "application_type", "loan_amount", "annual_income")


COHORT_FILTER_SQL = f"""WITH {COHORT_CTE}
SELECT loan_id, loan_status, grade, application_type, loan_amount, annual_income FROM cohort"""


def null_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the cohort, most missing first."""
    return profile.null_summary(known_outcomes(spark, tables_dir))


def _null_summary_sql() -> str:
    from loanlake.plans.schema import LOAN_BOOK_COLUMNS
    parts = []
    for i, (name, dtype) in enumerate(LOAN_BOOK_COLUMNS):
        cond = f"{name} IS NULL" + (f" OR isnan({name})" if dtype == "double" else "")
        parts.append(f"SELECT '{name}' AS column_name, {i + 1} AS position, "
                     f"count(*) FILTER (WHERE {cond}) AS missing_count, "
                     f"count(*) AS n, '{dtype}' AS data_type FROM cohort")
    union = "\nUNION ALL ".join(parts)
    return (f"WITH {COHORT_CTE}, m AS ({union})\n"
            "SELECT column_name, missing_count, "
            "CASE WHEN n = 0 THEN NULL ELSE missing_count * 100.0 / n END AS percent_missing, "
            "data_type FROM m ORDER BY missing_count DESC, position")


NULL_SUMMARY_SQL = _null_summary_sql()


def joint_null_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint fields missing on joint applications or present on individual ones."""
    return profile.joint_null_audit(current(spark, tables_dir))


JOINT_NULL_AUDIT_SQL = f"WITH {CURRENT_BOOK_CTE}\n" + "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name,
  count(*) FILTER (WHERE ({c} IS NULL{' OR isnan(' + c + ')' if c != 'verification_income_joint' else ''})
                   AND application_type = 'joint') AS missing_when_joint,
  count(*) FILTER (WHERE {c} IS NOT NULL{' AND NOT isnan(' + c + ')' if c != 'verification_income_joint' else ''}
                   AND application_type = 'individual') AS present_when_individual
FROM current_book"""
    for c in ("annual_income_joint", "verification_income_joint", "debt_to_income_joint"))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, std, min, quartiles and max of each numeric cohort column."""
    return profile.describe_numeric(known_outcomes(spark, tables_dir), exclude=("loan_id",))


DESCRIBE_NUMERIC_SQL = f"WITH {COHORT_CTE}\n" + "\nUNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
  min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
  quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM (SELECT CAST(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE {c} END AS DOUBLE) AS v FROM cohort)"""
    for c in LOAN_BOOK_NUMERIC)


def status_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans per exact status text in the current book, largest first."""
    return profile.value_counts(current(spark, tables_dir), "loan_status")


STATUS_VALUE_COUNTS_SQL = f"""WITH {CURRENT_BOOK_CTE}
SELECT loan_status, count(*) AS count FROM current_book WHERE loan_status IS NOT NULL
GROUP BY loan_status ORDER BY count DESC, loan_status"""


def raw_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per exact status text over the raw loan book feed, largest first."""
    return profile.value_counts(tables(spark, tables_dir).loan_book, "loan_status")


RAW_STATUS_COUNTS_SQL = """SELECT loan_status, count(*) AS count FROM loan_book
WHERE loan_status IS NOT NULL GROUP BY loan_status ORDER BY count DESC, loan_status"""


def cohort_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delinquency signals per known-outcome status."""
    return profile.cohort_signals(known_outcomes(spark, tables_dir))


COHORT_SIGNALS_SQL = f"""WITH {COHORT_CTE}
SELECT loan_status,
  count(*) AS record_count,
  count(*) FILTER (WHERE application_type = 'joint') AS joint_app_count,
  round_even(avg(num_accounts_30d_past_due) * 1000, 0) / 1000 AS avg_30d_past_due,
  round_even(avg(CASE WHEN isnan(num_accounts_120d_past_due) THEN NULL
                      ELSE num_accounts_120d_past_due END) * 1000, 0) / 1000 AS avg_120d_past_due,
  round_even(avg(CASE WHEN isnan(months_since_last_delinq) THEN NULL
                      ELSE months_since_last_delinq END) * 1000, 0) / 1000 AS avg_months_deliq,
  round_even(count(*) FILTER (WHERE months_since_last_delinq IS NOT NULL
                              AND NOT isnan(months_since_last_delinq)) * 100.0 / count(*) * 100, 0)
    / 100 AS pct_ever_deliq
FROM cohort GROUP BY loan_status"""


LISTING_COLUMNS = ("loan_id", "application_type", "annual_income", "annual_income_joint",
                   "verified_income", "verification_income_joint", "loan_amount", "loan_status")


def joint_income_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort loans reporting a joint income, highest joint income first, no limit."""
    return profile.listing(
        known_outcomes(spark, tables_dir), LISTING_COLUMNS, "annual_income_joint",
        [F.desc("annual_income_joint"), F.desc_nulls_last("annual_income"), F.asc("loan_id")])


JOINT_INCOME_LISTING_SQL = f"""WITH {COHORT_CTE}
SELECT {', '.join(LISTING_COLUMNS)} FROM cohort
WHERE annual_income_joint IS NOT NULL AND NOT isnan(annual_income_joint)
ORDER BY annual_income_joint DESC, annual_income DESC NULLS LAST, loan_id"""


def label_mapping(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The label every distinct status text receives, before outcomes are filtered."""
    book = current(spark, tables_dir).select(
        "loan_status", default_label(F.col("loan_status")).alias("default"))
    return profile.label_mapping(book)


LABEL_MAPPING_SQL = f"""WITH {CURRENT_BOOK_CTE}
SELECT DISTINCT loan_status,
  CAST(CASE WHEN loan_status IN ('Charged Off', 'Late (31-120 days)', 'Late (16-30 days)')
            THEN 1 ELSE 0 END AS INTEGER) AS "default"
FROM current_book ORDER BY "default", loan_status NULLS LAST"""


def shape_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shape of the raw loan table as stored: rows, columns, positions and types."""
    return profile.shape_report(tables(spark, tables_dir).loan_book)


def _shape_report_sql() -> str:
    from loanlake.plans.schema import LOAN_BOOK_RAW_COLUMNS
    rows = ", ".join(
        f"('{n}', {i + 1}, '{t}', {'true' if t == 'string' else 'false'})"
        for i, (n, t) in enumerate(LOAN_BOOK_RAW_COLUMNS))
    return (f"SELECT c.column_name, CAST(c.position AS INTEGER) AS position, c.data_type, c.is_text,"
            f" (SELECT count(*) FROM loan_book) AS row_count, false AS missing_expected"
            f" FROM (VALUES {rows}) AS c(column_name, position, data_type, is_text)")


SHAPE_REPORT_SQL = _shape_report_sql()


def profile_loan_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole profiling job as one long report.

    Runs the null profile, joint audit, numeric statistics, status counts,
    outcome signals and joint-income listing over one current book, and
    returns them stacked as (section, item, metric, value) rows so a single
    table holds the profile.  The current book is checkpointed once, so the
    six sections read it instead of each re-reducing the whole feed.
    """
    book = cut_lineage(current(spark, tables_dir))
    cohort_rows = profile.cohort(book, KNOWN_OUTCOME_STATUSES)

    def stack(df: DataFrame, section: str, item: str, metrics: list[str]) -> DataFrame:
        structs = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
                   for m in metrics]
        return df.select(F.lit(section).alias("section"), F.col(item).cast("string").alias("item"),
                         F.inline(F.array(*structs)))

    parts = [
        stack(profile.null_summary(cohort_rows), "null_summary", "column_name",
              ["missing_count", "percent_missing"]),
        stack(profile.joint_null_audit(book), "joint_null_audit", "column_name",
              ["missing_when_joint", "present_when_individual"]),
        stack(profile.describe_numeric(cohort_rows), "describe_numeric", "column_name",
              ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        stack(profile.value_counts(book, "loan_status"), "status_value_counts", "loan_status",
              ["count"]),
        stack(profile.cohort_signals(cohort_rows), "cohort_signals", "loan_status",
              ["record_count", "joint_app_count", "avg_30d_past_due", "avg_120d_past_due",
               "avg_months_deliq", "pct_ever_deliq"]),
        stack(profile.listing(cohort_rows, LISTING_COLUMNS, "annual_income_joint",
                              [F.desc("annual_income_joint"), F.desc_nulls_last("annual_income"),
                               F.asc("loan_id")]),
              "joint_income_listing", "loan_id", ["annual_income", "annual_income_joint", "loan_amount"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
