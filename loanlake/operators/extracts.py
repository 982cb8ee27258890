"""Ingest raw loan extract files delivered as text lines.

Each file carries its own header, so columns are matched by name per file:
header lines are parsed once into per-file column positions (a table with
one row per file), and every data line looks its fields up by position.
The whole parse is built-in expressions; a line is accepted, or quarantined
with the first reason that applies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.functions.parsing import parse_fields, parses_as, split_csv_line, type_rule, \
    type_counts, typed_value
from loanlake.operators.book import distinct_by, latest_rows
from loanlake.plans.schema import EXTRACT_COLUMNS

NUMERIC_OR_DATE = ("bigint", "double", "timestamp")


def _position_col(name: str) -> str:
    return f"__p_{name}"


def file_headers(lines: DataFrame, columns=EXTRACT_COLUMNS) -> DataFrame:
    """One row per file: its header field count and the position of each known column."""
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", split_csv_line(F.col("line")).alias("__header"))
    names = F.transform("__header", lambda f: F.regexp_replace(
        F.regexp_replace(f, r'^"(.*)"$', "$1"), '""', '"'))
    types = F.create_map(*[x for n, t in columns for x in (F.lit(n), F.lit(t))])
    return headers.select(
        "file_name", names.alias("header"), F.size("__header").alias("header_fields"),
        F.transform(names, lambda n: F.coalesce(F.try_element_at(types, n), F.lit("string")))
        .alias("header_types"),
        *[F.array_position(names, n).cast("int").alias(_position_col(n)) for n, _ in columns])


def _valid_as(value: Column, dtype: Column) -> Column:
    """True when a text is null or a valid literal of the type named by `dtype`."""
    check = F.lit(True)
    for t in reversed(NUMERIC_OR_DATE):
        check = F.when(dtype == F.lit(t), parses_as(value, t)).otherwise(check)
    return check


def _field(fields: Column, name: str) -> Column:
    pos = F.col(_position_col(name))
    return F.when(pos > 0, F.try_element_at(fields, pos))


def classify_lines(lines: DataFrame, columns=EXTRACT_COLUMNS) -> DataFrame:
    """Every non-header, non-blank line with its parsed text values and its fate.

    Columns: file_name, line_no, line, reason (null when accepted), then one
    text column per known extract column.  Copies of a (file, line) count once.
    """
    lines = distinct_by(lines, ["file_name", "line_no"])
    headers = file_headers(lines, columns)
    data = lines.where((F.col("line_no") > 1) & ~F.col("line").rlike(r"^\s*$"))
    joined = data.join(headers, "file_name", "left")
    # Split each line once; the per-column lookups below read the array.
    split = joined.withColumn("__fields", parse_fields(F.col("line")))
    fields = F.col("__fields")
    parsed = split.select("file_name", "line_no", "line", "header_fields", "__fields",
                          "header_types", F.size(fields).alias("__n"),
                          *[_field(fields, n).alias(n) for n, _ in columns])
    # One pass over the fields, each checked against its header column's type, so
    # the split line is referenced once here even where a filter inlines it.
    bad_value = F.exists(F.arrays_zip(F.col("__fields").alias("v"), F.col("header_types").alias("t")),
                         lambda x: ~_valid_as(x["v"], x["t"]))
    count_off = F.col("header_fields").isNull() | (F.col("__n") != F.col("header_fields"))
    reason = (F.when(count_off, F.lit("field_count"))
               .when(F.col("loan_id").isNull(), F.lit("missing_key"))
               .when(bad_value, F.lit("bad_value")))
    return parsed.select("file_name", "line_no", "line", reason.alias("reason"),
                         *[n for n, _ in columns])


def typed_columns(columns=EXTRACT_COLUMNS) -> list[Column]:
    """Each extract column's text converted to its loan-book type."""
    return [typed_value(F.col(n), t).alias(n) for n, t in columns]


def typed_records(classified: DataFrame, columns=EXTRACT_COLUMNS) -> DataFrame:
    """Accepted lines as typed extract records keyed by (source_file, source_line)."""
    accepted = classified.where(F.col("reason").isNull())
    return accepted.select(F.col("file_name").alias("source_file"),
                           F.col("line_no").alias("source_line"), *typed_columns(columns))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantined lines with the first reason that applies, original text unchanged."""
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line",
                                                                "reason")


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Inferred type and null count per header column name over all files.

    Uses data lines whose field count matches their header.  Values are
    unpivoted to (column, value) pairs by zipping each line with its header,
    then one grouped aggregate decides every column.
    """
    lines = distinct_by(lines, ["file_name", "line_no"])
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name",
        F.transform(split_csv_line(F.col("line")), lambda f: F.regexp_replace(
            F.regexp_replace(f, r'^"(.*)"$', "$1"), '""', '"')).alias("header"))
    data = lines.where((F.col("line_no") > 1) & ~F.col("line").rlike(r"^\s*$"))
    fields = parse_fields(F.col("line"))
    pairs = (data.join(headers, "file_name")
                 .select("header", fields.alias("fields"))
                 .where(F.size("fields") == F.size("header"))
                 .select(F.inline(F.arrays_zip(F.col("header").alias("column_name"),
                                               F.col("fields").alias("value")))))
    counts = pairs.groupBy("column_name").agg(*type_counts(F.col("value"), 0))
    return counts.select(
        "column_name",
        type_rule(F.col("r0"), F.col("n0"), F.col("i0"), F.col("d0"), F.col("b0")).alias("inferred_type"),
        F.col("n0").alias("missing_count"))


BOOK_COLUMNS = [n for n, _ in EXTRACT_COLUMNS]


def merge_latest(book: DataFrame, records: DataFrame) -> DataFrame:
    """Newest record per loan from loan-book rows and extract records, with its origin.

    One window over the union: latest extract_date first; on equal dates an
    extract record beats a book row; book rows then order by latest load and
    extract records by greatest (source_file, source_line).
    """
    book_rows = book.select(*BOOK_COLUMNS,
                            F.lit("book").alias("origin"), F.lit(0).alias("__priority"),
                            (F.col("loaded_at") if "loaded_at" in book.columns
                             else F.lit(None).cast("timestamp")).alias("__loaded"),
                            F.lit(None).cast("string").alias("__file"),
                            F.lit(None).cast("long").alias("__line"))
    extract_rows = records.select(*BOOK_COLUMNS,
                                  F.lit("extract").alias("origin"), F.lit(1).alias("__priority"),
                                  F.lit(None).cast("timestamp").alias("__loaded"),
                                  F.col("source_file").alias("__file"),
                                  F.col("source_line").alias("__line"))
    both = book_rows.unionByName(extract_rows)
    newest = latest_rows(both, ["loan_id"], [
        F.col("extract_date").desc_nulls_last(), F.col("__priority").desc(),
        F.col("__loaded").desc_nulls_last(), F.col("__file").desc_nulls_last(),
        F.col("__line").desc_nulls_last()])
    return newest.drop("__priority", "__loaded", "__file", "__line")


def latest_records(records: DataFrame) -> DataFrame:
    """Per loan the extract record an upsert keeps among extract records alone."""
    return latest_rows(records, ["loan_id"], [F.col("extract_date").desc_nulls_last(),
                                              F.col("source_file").desc(),
                                              F.col("source_line").desc()])


def change_summary(records: DataFrame, current: DataFrame) -> DataFrame:
    """Per extract month: records for new loans, changed statuses and unchanged statuses."""
    kept = latest_records(records).select("loan_id", "extract_date",
                                          F.col("loan_status").alias("__new"))
    known = current.select("loan_id", F.col("loan_status").alias("__old"), F.lit(True).alias("__in"))
    joined = kept.join(known, "loan_id", "left")
    present = F.col("__in").isNotNull()
    same = F.col("__new").eqNullSafe(F.col("__old"))
    return joined.groupBy("extract_date").agg(
        F.count_if(~present).alias("new_loans"),
        F.count_if(present & ~same).alias("status_changed"),
        F.count_if(present & same).alias("status_unchanged"))
