"""Gates that refuse training input: a missing label column or any missing cell.

A gate returns its findings as a small DataFrame and raises when the input
must not be used, so a job stops before it writes or trains anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanlake.operators.profile import missing_counts


class GateError(ValueError):
    """Raised when training input fails a gate."""


def label_present_report(spark: SparkSession, df: DataFrame, label: str = "default") -> DataFrame:
    present = label in df.columns
    schema = T.StructType([T.StructField("label_present", T.BooleanType(), False)])
    return spark.createDataFrame([(present,)], schema)


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail when any named column is absent; no Spark job runs."""
    absent = [c for c in columns if c not in df.columns]
    if absent:
        raise GateError(f"required column(s) missing: {', '.join(absent)}")


def null_report(df: DataFrame) -> DataFrame:
    """(column_name, missing_count) for each column holding a null or NaN."""
    return missing_counts(df, only_missing=True).select("column_name", "missing_count")


def require_no_nulls(df: DataFrame) -> DataFrame:
    """Fail, naming the columns, when any cell is null or NaN; else return the empty report.

    One aggregate job; only the per-column counts reach the driver.
    """
    report = null_report(df)
    rows = report.collect()
    if rows:
        detail = ", ".join(f"{r['column_name']} ({r['missing_count']})" for r in rows)
        raise GateError(f"missing values in training input: {detail}")
    return report.where(F.lit(False))
