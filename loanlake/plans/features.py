"""Feature-building jobs: each step of the raw-loans-to-features chain as a query,
and the whole chain that writes the featured table for training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.config import DEFAULT_FEATURES as CFG
from loanlake.operators import features as feat
from loanlake.operators import gates
from loanlake.operators.profile import missing_counts, stacked_value_counts
from loanlake.plans.common import (CURRENT_BOOK_CTE, LABELLED_COHORT_CTE, current, labelled,
                                   work_dir)
from loanlake.plans.schema import LOAN_BOOK_RAW_COLUMNS
from loanlake.session import cut_lineage

_BOOK_NAMES = [n for n, _ in LOAN_BOOK_RAW_COLUMNS]


def _book_sql_without(drop: tuple[str, ...]) -> str:
    cols = ", ".join(n for n in _BOOK_NAMES if n not in drop)
    return f"WITH {CURRENT_BOOK_CTE} SELECT {cols} FROM current_book"


def drop_leakage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current book without the repayment columns known only after origination."""
    return feat.drop_leakage(current(spark, tables_dir))


DROP_LEAKAGE_SQL = _book_sql_without(CFG.leakage)


def drop_high_cardinality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current book without the free-text and high-cardinality columns."""
    return feat.drop_high_cardinality(current(spark, tables_dir))


DROP_HIGH_CARDINALITY_SQL = _book_sql_without(CFG.high_cardinality)


def encode_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default label of every current-book loan, beside its status."""
    return feat.encode_target(current(spark, tables_dir)).select("loan_id", "loan_status", "default")


ENCODE_TARGET_SQL = f"""WITH {CURRENT_BOOK_CTE}
SELECT loan_id, loan_status,
  CAST(CASE WHEN loan_status IN ('Charged Off', 'Late (31-120 days)', 'Late (16-30 days)')
            THEN 1 ELSE 0 END AS INTEGER) AS "default"
FROM current_book"""


def filter_ambiguous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled loans with a known outcome, status column removed."""
    labelled_book = feat.encode_target(current(spark, tables_dir))
    return feat.filter_ambiguous(labelled_book).select("loan_id", "default", "grade", "loan_amount")


FILTER_AMBIGUOUS_SQL = f"""WITH {CURRENT_BOOK_CTE}
SELECT loan_id,
  CAST(CASE WHEN loan_status IN ('Charged Off', 'Late (31-120 days)', 'Late (16-30 days)')
            THEN 1 ELSE 0 END AS INTEGER) AS "default",
  grade, loan_amount
FROM current_book
WHERE loan_status IN ('Fully Paid', 'Charged Off', 'Late (31-120 days)', 'Late (16-30 days)')"""


def joint_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """is_joint_app for every current-book loan."""
    return feat.joint_flag(current(spark, tables_dir)).select(
        "loan_id", "application_type", "is_joint_app")


JOINT_FLAG_SQL = f"""WITH {CURRENT_BOOK_CTE}
SELECT loan_id, application_type,
  CAST(CASE WHEN application_type = 'joint' THEN 1 ELSE 0 END AS INTEGER) AS is_joint_app
FROM current_book"""


def joint_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint columns filled on every current-book loan."""
    return feat.joint_fill(current(spark, tables_dir)).select(
        "loan_id", "annual_income_joint", "debt_to_income_joint", "verification_income_joint")


JOINT_FILL_SQL = f"""WITH {CURRENT_BOOK_CTE}
SELECT loan_id,
  coalesce(CASE WHEN isnan(annual_income_joint) THEN NULL ELSE annual_income_joint END, 0.0)
    AS annual_income_joint,
  coalesce(CASE WHEN isnan(debt_to_income_joint) THEN NULL ELSE debt_to_income_joint END, 0.0)
    AS debt_to_income_joint,
  coalesce(verification_income_joint, '0') AS verification_income_joint
FROM current_book"""


def presence_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ever_delinquent and ever_90d_late from the unfilled months-since values."""
    return feat.presence_flags(current(spark, tables_dir)).select(
        "loan_id", "ever_delinquent", "ever_90d_late")


PRESENCE_FLAGS_SQL = f"""WITH {CURRENT_BOOK_CTE}
SELECT loan_id,
  CAST(CASE WHEN months_since_last_delinq IS NOT NULL AND NOT isnan(months_since_last_delinq)
            THEN 1 ELSE 0 END AS INTEGER) AS ever_delinquent,
  CAST(CASE WHEN months_since_90d_late IS NOT NULL AND NOT isnan(months_since_90d_late)
            THEN 1 ELSE 0 END AS INTEGER) AS ever_90d_late
FROM current_book"""


def sentinel_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months-since columns with 999 for 'never'."""
    return feat.sentinel_fill(current(spark, tables_dir)).select("loan_id", *CFG.months_since)


SENTINEL_FILL_SQL = f"""WITH {CURRENT_BOOK_CTE}
SELECT loan_id, """ + ",\n  ".join(
    f"coalesce(CASE WHEN isnan({c}) THEN NULL ELSE {c} END, 999.0) AS {c}" for c in CFG.months_since
) + "\nFROM current_book"


def ordinal_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The grade letter and its rank, null for anything but exactly A-G."""
    book = current(spark, tables_dir)
    return book.select("loan_id", "grade", feat.grade_rank(F.col("grade")).alias("grade_rank"))


ORDINAL_GRADE_SQL = f"""WITH {CURRENT_BOOK_CTE}
SELECT loan_id, grade,
  CAST(CASE grade WHEN 'A' THEN 1 WHEN 'B' THEN 2 WHEN 'C' THEN 3 WHEN 'D' THEN 4
                  WHEN 'E' THEN 5 WHEN 'F' THEN 6 WHEN 'G' THEN 7 END AS INTEGER) AS grade_rank
FROM current_book"""


def labelled_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled known-outcome loans with joint and delinquency gaps resolved."""
    return labelled(spark, tables_dir)


LABELLED_COHORT_SQL = f"WITH {LABELLED_COHORT_CTE} SELECT * FROM labelled_cohort"


def zero_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """num_accounts_120d_past_due with missing counts as zero."""
    return feat.zero_fill(labelled(spark, tables_dir)).select("loan_id", "num_accounts_120d_past_due")


ZERO_FILL_SQL = f"""WITH {LABELLED_COHORT_CTE}
SELECT loan_id, coalesce(CASE WHEN isnan(num_accounts_120d_past_due) THEN NULL
                              ELSE num_accounts_120d_past_due END, 0.0) AS num_accounts_120d_past_due
FROM labelled_cohort"""


def median_impute(spark: SparkSession, tables_dir: str) -> DataFrame:
    """emp_length and debt_to_income filled with their exact labelled-cohort medians."""
    cohort = cut_lineage(labelled(spark, tables_dir).select(CFG.key, *CFG.median))
    medians = feat.fit_medians(cohort, CFG.median)
    return feat.fill_values(cohort, medians).select("loan_id", *CFG.median)


MEDIAN_IMPUTE_SQL = f"""WITH {LABELLED_COHORT_CTE},
m AS (SELECT median(CASE WHEN isnan(emp_length) THEN NULL ELSE emp_length END) AS me,
             median(CASE WHEN isnan(debt_to_income) THEN NULL ELSE debt_to_income END) AS md
      FROM labelled_cohort)
SELECT loan_id,
  coalesce(CASE WHEN isnan(emp_length) THEN NULL ELSE emp_length END, m.me) AS emp_length,
  coalesce(CASE WHEN isnan(debt_to_income) THEN NULL ELSE debt_to_income END, m.md) AS debt_to_income
FROM labelled_cohort, m"""


def one_hot_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted one-hot levels per nominal column, with the output column each becomes.

    Levels are found with one distributed distinct over the unpivoted nominal
    columns; ranks are positions in the code-point order of each column's
    levels, computed by `running_totals`, so even a column with very many
    levels is ranked across many tasks.
    """
    from loanlake.operators.sequence import running_totals
    cohort = labelled(spark, tables_dir)
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("level")) for c in CFG.nominal]
    levels = (cohort.select(F.inline(F.array(*structs)))
                    .where(F.col("level").isNotNull())
                    .distinct()
                    .withColumn("__one", F.lit(1)))
    ranked = running_totals(levels, ["level"], ["__one"], groups=["column_name"]).withColumn(
        "level_rank", (F.col("before___one") + 1).cast("int"))
    return ranked.select(
        "column_name", "level", "level_rank",
        F.when(F.col("level_rank") > 1, F.concat_ws("_", "column_name", "level")).alias("output_column"))


ONE_HOT_LEVELS_SQL = f"""WITH {LABELLED_COHORT_CTE},
lv AS (""" + "\n  UNION ".join(
    f"SELECT DISTINCT '{c}' AS column_name, {c} AS level FROM labelled_cohort WHERE {c} IS NOT NULL"
    for c in CFG.nominal) + """)
SELECT column_name, level,
  CAST(row_number() OVER (PARTITION BY column_name ORDER BY level) AS INTEGER) AS level_rank,
  CASE WHEN row_number() OVER (PARTITION BY column_name ORDER BY level) > 1
       THEN column_name || '_' || level END AS output_column
FROM lv"""


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled cohort with each nominal column replaced by fitted booleans."""
    cohort = cut_lineage(labelled(spark, tables_dir))
    levels = feat.fit_levels(cohort, CFG.nominal, CFG.max_levels)
    return feat.one_hot_encode(cohort, levels)


def encode_categoricals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grade rank, one-hot columns, free-text drop, median and zero fill over the cohort."""
    cohort = cut_lineage(labelled(spark, tables_dir))
    levels = feat.fit_levels(cohort, CFG.nominal, CFG.max_levels)
    medians = feat.fit_medians(cohort, CFG.median)
    return feat.encode_categoricals(cohort, levels, medians)


def residual_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of the labelled cohort still holding missing values, with the table total."""
    return missing_counts(labelled(spark, tables_dir), only_missing=True)


def _residual_nulls_sql() -> str:
    from loanlake.plans.schema import LOAN_BOOK_RAW_COLUMNS
    types = dict(LOAN_BOOK_RAW_COLUMNS)
    names = ["loan_id", "emp_title", "emp_length", "state", "homeownership", "annual_income",
             "verified_income", "debt_to_income", "annual_income_joint",
             "verification_income_joint", "debt_to_income_joint", "months_since_last_delinq",
             "months_since_90d_late", "months_since_last_credit_inquiry",
             "num_accounts_120d_past_due", "num_accounts_30d_past_due", "loan_purpose",
             "application_type", "loan_amount", "term", "interest_rate", "grade", "sub_grade",
             "issue_month", "initial_listing_status", "disbursement_method"]
    parts = []
    for n in names:
        cond = f"{n} IS NULL" + (f" OR isnan({n})" if types[n] == "double" else "")
        parts.append(f"SELECT '{n}' AS column_name, count(*) FILTER (WHERE {cond}) AS missing_count "
                     "FROM labelled_cohort")
    return (f"WITH {LABELLED_COHORT_CTE}, m AS (" + "\nUNION ALL ".join(parts) + ")\n"
            "SELECT column_name, missing_count, "
            "CAST((SELECT sum(missing_count) FROM m) AS BIGINT) AS table_total "
            "FROM m WHERE missing_count > 0")


RESIDUAL_NULLS_SQL = _residual_nulls_sql()

FLAGS = ("default", "is_joint_app", "ever_delinquent", "ever_90d_late")


def flag_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frequency of each value of the label and the three derived flags."""
    return stacked_value_counts(labelled(spark, tables_dir), FLAGS)


FLAG_VALUE_COUNTS_SQL = f"WITH {LABELLED_COHORT_CTE}\n" + "\nUNION ALL ".join(
    f"""SELECT '{f}' AS flag, "{f}" AS value, count(*) AS count FROM labelled_cohort GROUP BY "{f}\""""
    for f in FLAGS)


def featured_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The featured table: labelled cohort, fitted encodings applied (lazy)."""
    from loanlake.operators.stages import fit_feature_model
    cohort = cut_lineage(labelled(spark, tables_dir))
    return fit_feature_model(cohort).transform(cohort)


def write_featured_table(spark: SparkSession, tables_dir: str, fmt: str = "parquet", output: str | None = None):
    """Build the featured table, check it and write it to `output`; returns (path, fitted encoder).

    The labelled cohort is checkpointed once, so fitting levels and medians
    and writing the table read it instead of recomputing the current book.
    """
    from loanlake.operators.stages import fit_feature_model
    from loanlake.sources.files import write_featured
    cohort = cut_lineage(labelled(spark, tables_dir))
    encoder = fit_feature_model(cohort)
    featured = encoder.transform(cohort)
    gates.require_columns(featured, [CFG.label])
    gates.require_no_nulls(featured)
    path = output or work_dir(spark, "featured_loans")
    write_featured(featured, path, fmt)
    return path, encoder


def build_featured_loans(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """The whole feature job: raw loans to a labelled, null-free numeric table on disk.

    Runs the steps in order, writes the table as Parquet to `output`, or else to the
    job folder, and returns it as read back.  Nothing is written if a cell is missing.
    """
    path, _ = write_featured_table(spark, tables_dir, output=output)
    return spark.read.parquet(path)


def read_featured_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The featured table written as headed CSV, read back with inferred types and the gates.

    CSV is the exchange format of the single-machine tools; the round trip
    keeps every value, with booleans and integers typed again on read.
    """
    from loanlake.sources.files import read_featured
    path, _ = write_featured_table(spark, tables_dir, fmt="csv")
    return read_featured(spark, path, fmt="csv", label=CFG.label)


def require_label_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate report on the labelled cohort: is the default label present?"""
    cohort = labelled(spark, tables_dir)
    gates.require_columns(cohort, [CFG.label])
    return gates.label_present_report(spark, cohort, CFG.label)


REQUIRE_LABEL_COLUMN_SQL = "SELECT true AS label_present"


def require_no_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate report on the featured table: columns holding a missing cell (fails if any)."""
    featured = featured_table(spark, tables_dir)
    gates.require_columns(featured, [CFG.label])
    return gates.require_no_nulls(featured)


def assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One feature vector per featured loan: every column but key and label."""
    from loanlake.operators.stages import FeatureAssembler
    featured = featured_table(spark, tables_dir)
    inputs = [c for c in featured.columns if c not in (CFG.key, CFG.label)]
    vec = FeatureAssembler(inputCols=inputs, outputCol="features").transform(featured)
    return vec.select(CFG.key, CFG.label, "features")
