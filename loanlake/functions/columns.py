"""Column expressions shared by the operators.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
They encode the missing-value and rounding rules of the loan workflow:
NaN counts as missing, membership tests on a missing value are false, and
rounding is half-to-even on the decimal value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FLOATING = (T.DoubleType, T.FloatType)
NUMERIC = (T.LongType, T.IntegerType, T.ShortType, T.ByteType, T.DoubleType,
           T.FloatType, T.DecimalType)


def col_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(col_type(df, name), FLOATING)


def exact_name(name: str) -> str:
    """The name as `select` takes it, dots and spaces included; cheaper than a column for one that is only passed on."""
    return "`" + name.replace("`", "``") + "`"


def quoted(name: str) -> Column:
    """Reference a column by its exact name, dots and spaces included."""
    return F.col(exact_name(name))


def missing(df: DataFrame, name: str) -> Column:
    """True when the value is null, or NaN in a floating-point column."""
    c = quoted(name)
    if is_floating(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def present(df: DataFrame, name: str) -> Column:
    """True when the value is neither null nor NaN."""
    return ~missing(df, name)


def present_value(c: Column) -> Column:
    """Null- and NaN-safe presence test for a floating-point column."""
    return c.isNotNull() & ~F.isnan(c)


def nan_to_null(c: Column) -> Column:
    """Map NaN to null so aggregates skip it like a missing value."""
    return F.nanvl(c, F.lit(None).cast("double"))


def clean(df: DataFrame, name: str) -> Column:
    """The column with NaN turned into null when it is floating point."""
    c = quoted(name)
    return nan_to_null(c) if is_floating(df, name) else c


def exact_in(c: Column, values: Iterable[str]) -> Column:
    """Exact membership that is false, never null, on a missing value."""
    return F.coalesce(c.isin(list(values)), F.lit(False))


def exact_eq(c: Column, value) -> Column:
    """Exact equality that is false on a missing value."""
    return c.eqNullSafe(F.lit(value))


def flag(condition: Column) -> Column:
    """A boolean condition as an integer 0/1 flag."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0)).cast("int")


def round_half_even(c: Column, digits: int) -> Column:
    """Round half to even on the decimal value of c * 10**digits.

    0.125 gives 0.12 and 0.545 gives 0.55, as a float kernel that scales,
    rounds half to even and unscales would give.
    """
    scale = float(10 ** digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_midnight(d: Column) -> Column:
    """Midnight UTC of a date as a timestamp."""
    return F.timestamp_seconds(F.unix_date(d).cast("long") * F.lit(86_400))


def utc_month_start(ts: Column) -> Column:
    """First instant of the UTC calendar month of a timestamp."""
    return utc_midnight(F.trunc(utc_date(ts), "month"))


def utc_add_months(ts: Column, months: int) -> Column:
    """The same UTC time of day so many calendar months later; a day the month lacks becomes its last."""
    day = F.unix_date(F.add_months(utc_date(ts), months)).cast("long") * F.lit(86_400_000_000)
    return F.timestamp_micros(day + F.pmod(F.unix_micros(ts), F.lit(86_400_000_000)))


def whole_days_between(start: Column, end: Column) -> Column:
    """Whole days from start to end, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(86_400_000_000)).cast("long")


def type_name(dtype: T.DataType) -> str:
    """Spark SQL type name: bigint, double, string, timestamp, ..."""
    return dtype.simpleString()
