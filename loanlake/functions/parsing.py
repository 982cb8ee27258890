"""Text-to-type rules for raw extract files, as built-in column expressions.

A CSV line is split with one regular expression (a field is a quoted run
with doubled quotes inside, or an unquoted run), so parsing stays in the
JVM and needs no Python per row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.config import MISSING_TOKENS
from loanlake.functions.columns import quoted, utc_midnight

# One CSV field after its comma: a double-quoted run (a doubled quote inside is
# one quote), or an unquoted run that does not start with a quote, or nothing.
# Lines are matched with a comma put in front, so every match is non-empty and
# an empty first field is kept.  The repeats never give back what they took
# (`*+`), so a long quoted field does not use up the stack.
CSV_FIELD = ',("[^"]*+(?:""[^"]*+)*+"|[^,"][^,]*|)'
INTEGER_TEXT = r"^-?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Texts read as booleans.
TRUE_TEXTS = ("True", "TRUE", "true")
FALSE_TEXTS = ("False", "FALSE", "false")


def split_csv_line(line: Column) -> Column:
    """Array of raw field texts (quotes still on) of one CSV line."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(CSV_FIELD), F.lit(1))


def parse_fields(line: Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """Array of field values: unquoted, with missing-value tokens as null."""
    token_array = F.array(*[F.lit(t) for t in tokens])

    def one(f: Column) -> Column:
        is_quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
        v = F.when(is_quoted, inner).otherwise(f)
        return F.when(F.array_contains(token_array, v), F.lit(None).cast("string")).otherwise(v)

    return F.transform(split_csv_line(line), one)


def is_integer_text(c: Column) -> Column:
    return c.rlike(INTEGER_TEXT) & c.try_cast("long").isNotNull()


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_TEXT)


def is_boolean_text(c: Column) -> Column:
    return c.isin(*TRUE_TEXTS, *FALSE_TEXTS)


def is_date_text(c: Column) -> Column:
    return c.rlike(DATE_TEXT) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def parses_as(c: Column, dtype: str) -> Column:
    """True when a non-null text is a valid literal of `dtype` (null counts as valid)."""
    checks = {"bigint": is_integer_text, "double": is_decimal_text,
              "boolean": is_boolean_text, "timestamp": is_date_text}
    check = checks.get(dtype)
    if check is None:
        return F.lit(True)
    return c.isNull() | check(c)


def typed_value(c: Column, dtype: str) -> Column:
    """The text as `dtype`; a text that is not a valid literal gives null."""
    if dtype == "bigint":
        return F.when(is_integer_text(c), c.try_cast("long"))
    if dtype == "double":
        return F.when(is_decimal_text(c), c.try_cast("double"))
    if dtype == "boolean":
        return F.when(c.isin(*TRUE_TEXTS), F.lit(True)).when(c.isin(*FALSE_TEXTS), F.lit(False))
    if dtype == "timestamp":
        return F.when(is_date_text(c), utc_midnight(F.try_to_date(c, "yyyy-MM-dd")))
    return c.cast("string")


def inferred_type(values: int, nulls: int, non_integer: int, non_decimal: int,
                  non_boolean: int) -> str:
    """Type rule from per-column counts: bigint, double, boolean or string."""
    if nulls == 0 and non_integer == 0 and values > 0:
        return "bigint"
    if non_decimal == 0:
        return "double"
    if non_boolean == 0:
        return "boolean"
    return "string"


def type_rule(rows: Column, nulls: Column, non_integer: Column, non_decimal: Column,
              non_boolean: Column) -> Column:
    """The same rule as `inferred_type`, as a column over aggregated counts."""
    return (F.when((nulls == 0) & (non_integer == 0) & (rows > 0), F.lit("bigint"))
             .when(non_decimal == 0, F.lit("double"))
             .when(non_boolean == 0, F.lit("boolean"))
             .otherwise(F.lit("string")))


def type_counts(c: Column, i: int) -> list[Column]:
    """Aggregates that decide the type of text column `c` (values already nulled)."""
    return [F.count(F.lit(1)).alias(f"r{i}"),
            F.count_if(c.isNull()).alias(f"n{i}"),
            F.count_if(c.isNotNull() & ~is_integer_text(c)).alias(f"i{i}"),
            F.count_if(c.isNotNull() & ~is_decimal_text(c)).alias(f"d{i}"),
            F.count_if(c.isNotNull() & ~is_boolean_text(c)).alias(f"b{i}")]


def infer_types_row(texts: DataFrame) -> Mapping[str, str]:
    """Infer a type per text column; only one row of counts per column reaches the driver.

    Columns are unpivoted to (column, value) pairs and counted by one grouped
    aggregate, which keeps the generated code small however wide the file is.
    """
    structs = [F.struct(F.lit(c).alias("column_name"), quoted(c).alias("v")) for c in texts.columns]
    pairs = texts.select(F.inline(F.array(*structs)))
    rows = pairs.groupBy("column_name").agg(*type_counts(F.col("v"), 0)).collect()
    found = {r["column_name"]: inferred_type(r["r0"], r["n0"], r["i0"], r["d0"], r["b0"]) for r in rows}
    return {c: found.get(c, "double") for c in texts.columns}
