"""Stability of the model's features between the loans it learnt from and those it scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.config import DEFAULT_FEATURES as CFG
from loanlake.config import KNOWN_OUTCOME_STATUSES, OPEN_STATUSES
from loanlake.functions.columns import exact_in, is_floating, nan_to_null, quoted
from loanlake.operators.features import cleaning_steps
from loanlake.operators.sequence import join_on, running_totals
from loanlake.plans.common import CURRENT_BOOK_CTE, LABELLED_COHORT_CTE, current

BANDS = 10
EMPTY_SHARE = 0.0001


def population_stability(df: DataFrame, features: list[str], is_baseline: str, bands: int = BANDS) -> DataFrame:
    """The population stability index of each feature between baseline and other rows.

    A text feature has one band per text.  A numeric one has bands between the baseline's
    quantiles: a value lies above the k-th edge exactly if at least k of `bands` parts of
    the baseline are below it, so running counts of the baseline give every value's band
    and all features are done in one pass.  Missing values form a band of their own.
    The index is null if either side has no rows.
    """
    def entry(name: str):
        c = quoted(name)
        text = df.schema[name].dataType.simpleString() == "string"
        number = nan_to_null(c) if is_floating(df, name) else c.cast("double")
        return F.struct(F.lit(name).alias("feature"), (c if text else F.lit(None).cast("string")).alias("text"),
                        (F.lit(None).cast("double") if text else number.cast("double")).alias("number"))

    base, recent = F.count_if(F.col(is_baseline)), F.count_if(~F.col(is_baseline))
    # Values are counted first, so that a value of a third of all rows is one row from here on.
    counts = df.select(is_baseline, F.inline(F.array(*[entry(f) for f in features]))) \
        .groupBy("feature", "text", "number").agg(base.alias("base"), recent.alias("recent"))
    numbers = running_totals(counts.where(F.col("number").isNotNull()), ["number"], ["base"], ["feature"])
    present = numbers.groupBy("feature").agg(F.sum("base").alias("present"))
    band = F.when(F.col("present") > 0, F.least(F.floor(bands * F.col("before_base") / F.col("present")), F.lit(bands - 1))).otherwise(0)
    banded = join_on(numbers, present, ["feature"]).select("feature", band.cast("string").alias("band"), "base", "recent") \
        .unionByName(counts.where(F.col("number").isNull()).select("feature", F.col("text").alias("band"), "base", "recent"))
    totals = df.agg(base.alias("all_base"), recent.alias("all_recent"))

    def share(n: str, total: str):
        return F.when(F.col(n) == 0, EMPTY_SHARE).otherwise(F.col(n) / F.col(total))

    b, r = share("base", "all_base"), share("recent", "all_recent")
    psi = banded.groupBy("feature", "band").agg(F.sum("base").alias("base"), F.sum("recent").alias("recent")) \
        .crossJoin(F.broadcast(totals)).where("all_base > 0 and all_recent > 0") \
        .groupBy("feature").agg(F.sum((r - b) * F.log(r / b)).alias("psi"))
    names = df.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(psi, "feature", "left")


def feature_drift_psi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of every model feature from the labelled cohort to the open loans."""
    status = F.col(CFG.status)
    book = current(spark, tables_dir).where(exact_in(status, (*KNOWN_OUTCOME_STATUSES, *OPEN_STATUSES))) \
        .withColumn("in_cohort", exact_in(status, KNOWN_OUTCOME_STATUSES)).drop("extract_date", "loaded_at")
    loans = cleaning_steps(book, CFG, label_and_filter=False).drop(CFG.key, *CFG.high_cardinality)
    return population_stability(loans, [c for c in loans.columns if c != "in_cohort"], "in_cohort")


def _feature_drift_sql() -> str:
    text = ("homeownership", "verified_income", "verification_income_joint", "loan_purpose", "application_type",
            "grade", "initial_listing_status", "disbursement_method")
    number = ("emp_length", "annual_income", "debt_to_income", "annual_income_joint", "debt_to_income_joint",
              "months_since_last_delinq", "months_since_90d_late", "months_since_last_credit_inquiry",
              "num_accounts_120d_past_due", "num_accounts_30d_past_due", "loan_amount", "term", "interest_rate",
              "is_joint_app", "ever_delinquent", "ever_90d_late")
    # The cohort's own rules, applied to the open loans.
    recent = LABELLED_COHORT_CTE[len(CURRENT_BOOK_CTE):].replace("labelled_cohort AS", "open_loans AS").replace(
        "WHERE loan_status IN ('Fully Paid', 'Charged Off', 'Late (31-120 days)', 'Late (16-30 days)')",
        "WHERE loan_status IN ('Current', 'In Grace Period')")
    values = " UNION ALL ".join(
        f"SELECT '{c}' AS feature, {side} AS side, "
        + (f"{c} AS t, CAST(NULL AS DOUBLE) AS v" if c in text else f"CAST(NULL AS VARCHAR) AS t, CAST({c} AS DOUBLE) AS v")
        + f" FROM {table}" for c in (*text, *number) for side, table in ((0, "labelled_cohort"), (1, "open_loans")))
    return f"""WITH {LABELLED_COHORT_CTE}{recent},
x AS (SELECT feature, side, t, CASE WHEN NOT isnan(v) THEN v END AS v FROM ({values})),
edges AS (SELECT feature, quantile_disc(v, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9]) AS e
          FROM x WHERE side = 0 AND v IS NOT NULL GROUP BY feature),
banded AS (SELECT x.feature, side, coalesce(t, CASE WHEN v IS NOT NULL THEN CAST(len(list_filter(e, lambda k: k < v)) AS VARCHAR) END) AS band
           FROM x LEFT JOIN edges USING (feature)),
n AS (SELECT feature, band, count(*) FILTER (WHERE side = 0) AS b, count(*) FILTER (WHERE side = 1) AS r
      FROM banded GROUP BY 1, 2),
s AS (SELECT feature, CASE WHEN b = 0 THEN 0.0001 ELSE b / (SELECT count(*) FROM labelled_cohort) END AS b,
        CASE WHEN r = 0 THEN 0.0001 ELSE r / (SELECT count(*) FROM open_loans) END AS r FROM n)
SELECT feature, sum((r - b) * ln(r / b)) AS psi FROM s GROUP BY feature"""


FEATURE_DRIFT_PSI_SQL = _feature_drift_sql()
