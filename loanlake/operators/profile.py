"""Profiling and validation reports over a loan table.

Each report is one aggregate pass: per-column figures are computed together
in a single ``agg`` (partial aggregation on every task, one tiny final
merge) and then unpivoted with ``inline`` into one row per column.  Only the
final report, a row per column or per group, is ever small enough to sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.functions.columns import (NUMERIC, clean, exact_eq, exact_in, missing,
                                        present, quoted, round_half_even, type_name)


def cohort(df: DataFrame, statuses: Sequence[str], status: str = "loan_status") -> DataFrame:
    """Rows whose status is exactly one of `statuses` (null and variants excluded)."""
    return df.where(exact_in(F.col(status), statuses))


def _unpivot(row: DataFrame, structs: list[Column], keep: Sequence[str] = ()) -> DataFrame:
    return row.select(F.inline(F.array(*structs)), *keep)


def null_summary(df: DataFrame) -> DataFrame:
    """Missing values per column, most missing first, then by column position.

    missing_count counts nulls, and NaN in floating columns; percent_missing is
    100 * missing_count / rows, null on an empty table.
    """
    cols = df.columns
    aggs = [F.count_if(missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)]
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    structs = [F.struct(F.lit(c).alias("column_name"),
                        F.lit(i + 1).alias("position"),
                        F.col(f"m{i}").alias("missing_count"),
                        F.lit(type_name(df.schema[c].dataType)).alias("data_type"))
               for i, c in enumerate(cols)]
    long = _unpivot(row, structs, ["__rows"])
    return (long.select(
                "column_name",
                "missing_count",
                F.try_divide(F.col("missing_count") * F.lit(100.0), F.col("__rows")).alias("percent_missing"),
                "data_type",
                "position")
            .orderBy(F.desc("missing_count"), F.asc("position"))
            .drop("position"))


def missing_counts(df: DataFrame, only_missing: bool = True) -> DataFrame:
    """Missing values per column with the table total on every row.

    With `only_missing`, columns with no missing value are left out.
    """
    cols = df.columns
    aggs = [F.count_if(missing(df, c)).alias(f"m{i}") for i, c in enumerate(cols)]
    row = df.agg(*aggs) if aggs else df.agg(F.lit(0).alias("m"))
    structs = [F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"),
                        F.col(f"m{i}").alias("missing_count"))
               for i, c in enumerate(cols)]
    total = sum((F.col(f"m{i}") for i in range(len(cols))), F.lit(0).cast("long"))
    long = row.select(F.inline(F.array(*structs)), total.alias("table_total"))
    if only_missing:
        long = long.where(F.col("missing_count") > 0)
    return long.orderBy(F.desc("missing_count"), "position").drop("position")


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC) and f.name not in exclude]


def describe_numeric(df: DataFrame, exclude: Sequence[str] = ("loan_id",),
                     exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per numeric column.

    Statistics skip null and NaN.  Columns are unpivoted to (column, value)
    pairs so one grouped aggregate covers them all.  Exact quartiles
    interpolate linearly between the closest ranks (position 1 + p(n - 1)) and
    are computed by `exact_quantiles`, which never holds a column in one
    buffer; `exact=False` uses bounded approximate sketches instead.  A column
    without values has count 0, also in an empty table.
    """
    from loanlake.operators.quantiles import exact_quantiles
    cols = numeric_columns(df, exclude)
    structs = [F.struct(F.lit(c).alias("column_name"), clean(df, c).cast("double").alias("v"))
               for c in cols]
    pairs = df.select(F.inline(F.array(*structs)))
    stats = pairs.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"), F.max("v").alias("max"))
    if exact:
        quart = exact_quantiles(pairs, "v", [0.25, 0.5, 0.75], ["column_name"], ["p25", "p50", "p75"])
    else:
        q = F.percentile_approx("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
        quart = pairs.groupBy("column_name").agg(q.alias("q")).select(
            "column_name", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
            F.col("q")[2].alias("p75"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return names.join(stats, "column_name", "left").join(quart.select("column_name", "p25", "p50", "p75"), "column_name", "left").select(
        "column_name", F.coalesce("count", F.lit(0)).alias("count"), "mean", "std", "min", "p25", "p50", "p75", "max")


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Frequency of each non-null value, largest first, ties by value."""
    return (df.where(quoted(column).isNotNull())
              .groupBy(quoted(column).alias(column))
              .agg(F.count(F.lit(1)).alias(name))
              .orderBy(F.desc(name), F.asc(column)))


def stacked_value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of each (column, value) over several integer columns in one pass.

    Rows are unpivoted with ``inline`` and grouped once, so the table is read
    a single time whatever the number of columns.
    """
    structs = [F.struct(F.lit(c).alias("flag"), quoted(c).cast("int").alias("value"))
               for c in columns]
    return (df.select(F.inline(F.array(*structs)))
              .where(F.col("value").isNotNull())
              .groupBy("flag", "value")
              .agg(F.count(F.lit(1)).alias("count"))
              .orderBy("flag", F.desc("count"), "value"))


def cohort_signals(df: DataFrame, status: str = "loan_status") -> DataFrame:
    """Delinquency signals per outcome status.

    Averages skip null and NaN and are rounded half-even to 3 decimals;
    pct_ever_deliq is the share of rows with a months-since-delinquency value,
    times 100, to 2 decimals.
    """
    def avg3(c: str) -> Column:
        return round_half_even(F.avg(clean(df, c).cast("double")), 3)

    rows = F.count(F.lit(1))
    return (df.where(F.col(status).isNotNull())
              .groupBy(status)
              .agg(rows.alias("record_count"),
                   F.count_if(exact_eq(F.col("application_type"), "joint")).alias("joint_app_count"),
                   avg3("num_accounts_30d_past_due").alias("avg_30d_past_due"),
                   avg3("num_accounts_120d_past_due").alias("avg_120d_past_due"),
                   avg3("months_since_last_delinq").alias("avg_months_deliq"),
                   round_half_even(F.count_if(present(df, "months_since_last_delinq")) * F.lit(100.0)
                                   / rows, 2).alias("pct_ever_deliq")))


def joint_null_audit(df: DataFrame, application_type: str = "application_type",
                     suffix: str = "_joint") -> DataFrame:
    """For each column ending in `suffix`: missing on joint rows, present on individual rows."""
    cols = [c for c in df.columns if c.endswith(suffix)]
    app = F.col(application_type)
    is_joint, is_individual = exact_eq(app, "joint"), exact_eq(app, "individual")
    aggs = []
    for i, c in enumerate(cols):
        aggs += [F.count_if(missing(df, c) & is_joint).alias(f"mj{i}"),
                 F.count_if(present(df, c) & is_individual).alias(f"pi{i}")]
    row = df.agg(*aggs)
    structs = [F.struct(F.lit(c).alias("column_name"),
                        F.col(f"mj{i}").alias("missing_when_joint"),
                        F.col(f"pi{i}").alias("present_when_individual"))
               for i, c in enumerate(cols)]
    return _unpivot(row, structs)


def shape_report(df: DataFrame, expected: Sequence[str] = ()) -> DataFrame:
    """Row count and column list with positions, types and text flags.

    Columns named in `expected` but absent from the table are listed with
    position null and missing_expected true, to confirm a drop step worked.
    """
    structs = [F.struct(F.lit(f.name).alias("column_name"),
                        F.lit(i + 1).cast("int").alias("position"),
                        F.lit(type_name(f.dataType)).alias("data_type"),
                        F.lit(isinstance(f.dataType, T.StringType)).alias("is_text"),
                        F.lit(False).alias("missing_expected"))
               for i, f in enumerate(df.schema.fields)]
    structs += [F.struct(F.lit(c).alias("column_name"),
                         F.lit(None).cast("int").alias("position"),
                         F.lit(None).cast("string").alias("data_type"),
                         F.lit(None).cast("boolean").alias("is_text"),
                         F.lit(True).alias("missing_expected"))
                for c in expected if c not in df.columns]
    row = df.agg(F.count(F.lit(1)).alias("row_count"))
    return row.select(F.inline(F.array(*structs)), "row_count").select(
        "column_name", "position", "data_type", "is_text", "row_count", "missing_expected")


def label_mapping(df: DataFrame, status: str = "loan_status", label: str = "default") -> DataFrame:
    """Distinct (status, label) pairs, by label then status with null last."""
    return (df.select(status, label).distinct()
              .orderBy(F.asc(label), F.asc_nulls_last(status)))


def listing(df: DataFrame, columns: Sequence[str], require_present: str,
            order: Sequence[Column]) -> DataFrame:
    """Rows where `require_present` is neither null nor NaN, fully sorted, no limit."""
    return df.where(present(df, require_present)).orderBy(*order).select(*columns)
