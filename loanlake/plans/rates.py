"""Observed default rates of the labelled cohort by grade, purpose, state and
vintage, default curves by age, and debt-to-income quantiles per grade.

Grouped rates are one hash aggregate each: map-side partial sums mean a
state holding a large share of the loans costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.config import DEFAULT_STATUSES
from loanlake.functions.columns import exact_in, nan_to_null, utc_date
from loanlake.plans.common import COHORT_CTE, CURRENT_BOOK_CTE, LABELLED_COHORT_CTE, current, \
    known_outcomes, labelled, tables

# English three-letter month abbreviations, January first.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun",
                       "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def default_rates(df: DataFrame, key: str, label: str = "default",
                  extra: list[Column] | None = None) -> DataFrame:
    """Loans, defaults and default rate per value of `key` (null forms its own group)."""
    return df.groupBy(key).agg(
        F.count(F.lit(1)).alias("loans"),
        F.sum(F.col(label)).cast("long").alias("defaults"),
        (F.sum(F.col(label)) / F.count(F.lit(1))).alias("default_rate"),
        *(extra or []))


def default_rate_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed default rate per grade text."""
    return default_rates(labelled(spark, tables_dir), "grade")


def default_rate_by_purpose(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed default rate per loan purpose."""
    return default_rates(labelled(spark, tables_dir), "loan_purpose")


def default_rate_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Observed default rate and amount lent per borrower state."""
    return default_rates(labelled(spark, tables_dir), "state",
                         extra=[F.sum("loan_amount").cast("long").alias("total_amount")])


def _rates_sql(key: str, extra: str = "") -> str:
    return (f'WITH {LABELLED_COHORT_CTE} SELECT {key}, count(*) AS loans, '
            f'CAST(sum("default") AS BIGINT) AS defaults, sum("default") / count(*) AS default_rate'
            f'{extra} FROM labelled_cohort GROUP BY {key}')


DEFAULT_RATE_BY_GRADE_SQL = _rates_sql("grade")
DEFAULT_RATE_BY_PURPOSE_SQL = _rates_sql("loan_purpose")
DEFAULT_RATE_BY_STATE_SQL = _rates_sql("state", ", CAST(sum(loan_amount) AS BIGINT) AS total_amount")


def issue_date(issue_month: Column) -> Column:
    """First day of the issue month, from 'Mon-YYYY' or 'YYYY-MM'; other text gives null."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS])
    mon = F.regexp_extract(issue_month, r"^([A-Z][a-z]{2})-([0-9]{4})$", 1)
    mon_year = F.regexp_extract(issue_month, r"^([A-Z][a-z]{2})-([0-9]{4})$", 2)
    by_name = F.array_position(names, mon).cast("int")
    iso_year = F.regexp_extract(issue_month, r"^([0-9]{4})-([0-9]{2})$", 1)
    iso_mon = F.regexp_extract(issue_month, r"^([0-9]{4})-([0-9]{2})$", 2)
    iso_m = F.when(iso_mon != "", iso_mon.cast("int"))
    return (F.when(by_name > 0, F.make_date(mon_year.cast("int"), by_name, F.lit(1)))
             .when(iso_m.between(1, 12), F.make_date(iso_year.cast("int"), iso_m, F.lit(1))))


def vintage_default_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default rate per issue-month vintage; unreadable months form one null row."""
    cohort = labelled(spark, tables_dir).withColumn("issue_date", issue_date(F.col("issue_month")))
    return default_rates(cohort, "issue_date")


#: The first day of the issue month in SQL, for a table with issue_month.
ISSUE_DATE_SQL = """CASE
    WHEN regexp_matches(issue_month, '^(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)-[0-9]{4}$')
      THEN make_date(CAST(right(issue_month, 4) AS INTEGER),
                     CAST(list_position(['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct',
                                         'Nov','Dec'], left(issue_month, 3)) AS INTEGER), 1)
    WHEN regexp_matches(issue_month, '^[0-9]{4}-(0[1-9]|1[0-2])$')
      THEN make_date(CAST(left(issue_month, 4) AS INTEGER), CAST(right(issue_month, 2) AS INTEGER), 1)
  END"""

VINTAGE_DEFAULT_RATES_SQL = f"""WITH {LABELLED_COHORT_CTE},
v AS (SELECT "default", {ISSUE_DATE_SQL} AS issue_date FROM labelled_cohort)
SELECT issue_date, count(*) AS loans, CAST(sum("default") AS BIGINT) AS defaults,
  sum("default") / count(*) AS default_rate
FROM v GROUP BY issue_date"""


def default_curves(loans: DataFrame, events: DataFrame) -> DataFrame:
    """Cumulative defaults by months on book for `loans` (loan_id, issue_date), per issue_date.

    A loan defaults in the month of its first default event in or after its
    issue month.  Every age up to that of the latest event has a row, also
    without defaults.  Events are reduced to one row per loan and month before
    they meet the loans.
    """
    loans = loans.where(F.col("issue_date").isNotNull())
    month = F.trunc(utc_date(F.col("event_time")), "month")
    months = events.where(exact_in(F.col("loan_status"), DEFAULT_STATUSES)) \
        .select("loan_id", month.alias("month")).distinct()
    age = F.months_between("month", "issue_date").cast("int")
    defaulted = months.join(loans, "loan_id").where(F.col("month") >= F.col("issue_date")) \
        .groupBy("loan_id", "issue_date").agg(F.min(age).alias("months_on_book")) \
        .groupBy("issue_date", "months_on_book").agg(F.count(F.lit(1)).alias("defaults"))
    latest = events.agg(F.max(month).alias("month"))
    # One row per vintage and month: the grid is as small as the calendar.
    ages = loans.groupBy("issue_date").agg(F.count(F.lit(1)).alias("loans")).crossJoin(F.broadcast(latest)) \
        .where(F.col("month") >= F.col("issue_date")) \
        .select("issue_date", "loans", F.explode(F.sequence(F.lit(0), age)).alias("months_on_book"))
    to_date = Window.partitionBy("issue_date").orderBy("months_on_book")
    curve = ages.join(defaulted, ["issue_date", "months_on_book"], "left") \
        .withColumn("defaults_to_date", F.coalesce(F.sum("defaults").over(to_date), F.lit(0)).cast("long"))
    return curve.select("issue_date", "months_on_book", "loans", "defaults_to_date",
                        (F.col("defaults_to_date") / F.col("loans")).alias("default_rate"))


def default_curve_by_vintage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative default curve of every issue-month vintage of the current book."""
    loans = current(spark, tables_dir).select("loan_id", issue_date(F.col("issue_month")).alias("issue_date"))
    return default_curves(loans, tables(spark, tables_dir).status_events)


DEFAULT_CURVE_BY_VINTAGE_SQL = f"""WITH {CURRENT_BOOK_CTE},
v AS (SELECT loan_id, {ISSUE_DATE_SQL} AS issue_date FROM current_book),
d AS (SELECT v.loan_id, issue_date, min(date_diff('month', issue_date, CAST(event_time AS DATE))) AS age
      FROM v JOIN loan_status_events e ON e.loan_id = v.loan_id AND CAST(event_time AS DATE) >= issue_date
      WHERE e.loan_status IN ('Charged Off', 'Late (31-120 days)', 'Late (16-30 days)') GROUP BY 1, 2),
g AS (SELECT issue_date, count(*) AS loans,
        date_diff('month', issue_date, (SELECT CAST(max(event_time) AS DATE) FROM loan_status_events)) AS last_age
      FROM v WHERE issue_date IS NOT NULL GROUP BY issue_date),
a AS (SELECT issue_date, loans, CAST(unnest(generate_series(0, last_age)) AS INTEGER) AS months_on_book FROM g)
SELECT a.issue_date, months_on_book, loans, count(d.loan_id) AS defaults_to_date, count(d.loan_id) / loans AS default_rate
FROM a LEFT JOIN d ON d.issue_date = a.issue_date AND d.age <= months_on_book GROUP BY 1, 2, 3"""


def dti_quartiles_by_grade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact, interpolated debt-to-income quartiles per grade of the cohort."""
    from loanlake.operators.quantiles import exact_quantiles
    cohort = known_outcomes(spark, tables_dir).select(
        "grade", nan_to_null(F.col("debt_to_income")).alias("dti"))
    return exact_quantiles(cohort, "dti", [0.25, 0.5, 0.75], ["grade"], ["p25", "p50", "p75"])


DTI_QUARTILES_BY_GRADE_SQL = f"""WITH {COHORT_CTE},
c AS (SELECT grade, CASE WHEN isnan(debt_to_income) THEN NULL ELSE debt_to_income END AS v FROM cohort)
SELECT grade, count(v) AS n, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
  quantile_cont(v, 0.75) AS p75
FROM c GROUP BY grade"""


def approx_dti_quantiles_by_grade(spark: SparkSession, tables_dir: str,
                                  accuracy: int = 1000) -> DataFrame:
    """Approximate 10/50/90% debt-to-income quantiles per grade of the current book.

    Greenwald-Khanna sketches of bounded size replace an exact sort; with
    `accuracy` 1000 the rank error is at most n / 1000, well inside 1% of n,
    and every returned value occurs in its group.
    """
    book = current(spark, tables_dir)
    dti = nan_to_null(F.col("debt_to_income"))
    q = F.percentile_approx(dti, F.array(F.lit(0.1), F.lit(0.5), F.lit(0.9)), accuracy)
    return (book.groupBy("grade")
                .agg(F.count(dti).alias("n"), q.alias("q"))
                .select("grade", "n", F.col("q")[0].alias("q10"), F.col("q")[1].alias("q50"),
                        F.col("q")[2].alias("q90")))


# Exact counterpart of the approximate quantiles, for checking rank error bounds.
DTI_VALUES_BY_GRADE_SQL = f"""WITH {CURRENT_BOOK_CTE}
SELECT grade, debt_to_income AS v FROM current_book
WHERE debt_to_income IS NOT NULL AND NOT isnan(debt_to_income)"""
