"""Extract ingestion against a line-by-line Python parse of the same rules."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re

import duckdb
import pytest

from loanlake.config import MISSING_TOKENS
from loanlake.operators import extracts as ex
from loanlake.plans import extracts as xq
from loanlake.plans.schema import EXTRACT_COLUMNS

from table_checks import data_root

INT = re.compile(r"^-?[0-9]+$")
DEC = re.compile(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$")
DATE = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")


def _fields(line: str) -> list[str | None]:
    row = next(csv.reader([line], quotechar='"', doublequote=True, strict=False))
    return [None if f in MISSING_TOKENS else f for f in row]


def _valid(v: str | None, t: str) -> bool:
    if v is None:
        return True
    if t == "bigint":
        return bool(INT.match(v)) and -2**63 <= int(v) < 2**63
    if t == "double":
        return bool(DEC.match(v))
    if t == "timestamp":
        if not DATE.match(v):
            return False
        try:
            dt.date.fromisoformat(v)
            return True
        except ValueError:
            return False
    return True


def brute_force(lines_path: str):
    con = duckdb.connect()
    rows = con.execute(f"SELECT DISTINCT file_name, line_no, line FROM '{lines_path}'").fetchall()
    headers = {f: _fields(line) for f, n, line in rows if n == 1}
    accepted, rejected = {}, {}
    for f, n, line in rows:
        if n == 1 or re.match(r"^\s*$", line):
            continue
        header = headers.get(f)
        vals = _fields(line)
        if header is None or len(vals) != len(header):
            rejected[(f, n)] = "field_count"
            continue
        rec = dict(zip(header, vals))
        if rec.get("loan_id") is None:
            rejected[(f, n)] = "missing_key"
            continue
        if not all(_valid(rec.get(c), t) for c, t in EXTRACT_COLUMNS):
            rejected[(f, n)] = "bad_value"
            continue
        accepted[(f, n)] = rec
    return accepted, rejected


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_classification_matches_line_parse(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    want_ok, want_bad = brute_force(os.path.join(tables_dir, "loan_csv_lines.parquet"))
    bad = xq.quarantine_bad_lines(spark, tables_dir).collect()
    assert {(r.file_name, r.line_no): r.reason for r in bad} == want_bad
    ok = xq.accepted_records(spark, tables_dir).collect()
    got = {(r.source_file, r.source_line): r for r in ok}
    assert set(got) == set(want_ok)
    for key, rec in want_ok.items():
        row = got[key]
        assert row.loan_id == int(rec["loan_id"])
        assert row.emp_title == rec.get("emp_title")
        assert row.loan_status == rec.get("loan_status")
        for c in ("annual_income", "debt_to_income", "interest_rate"):
            v = rec.get(c)
            assert (row[c] is None) if v is None else row[c] == float(v)
        assert row.extract_date.replace(tzinfo=None) == dt.datetime.fromisoformat(rec["extract_date"])


def test_every_data_line_lands_once(spark, scratch_dir):
    tables_dir = os.path.join(data_root(), "sf0.01")
    out = os.path.join(scratch_dir, "ingest-once")
    accepted, rejected = xq.ingest_lines(spark.read.parquet(
        os.path.join(tables_dir, "loan_csv_lines.parquet")), out)
    n_ok, n_bad = accepted.count(), rejected.count()
    # Ingesting the same files again adds nothing.
    accepted2, rejected2 = xq.ingest_lines(spark.read.parquet(
        os.path.join(tables_dir, "loan_csv_lines.parquet")), out)
    assert (accepted2.count(), rejected2.count()) == (n_ok, n_bad)
    lines = duckdb.connect().execute(
        f"SELECT count(*) FROM (SELECT DISTINCT file_name, line_no FROM "
        f"'{tables_dir}/loan_csv_lines.parquet' WHERE line_no > 1)").fetchall()[0][0]
    assert n_ok + n_bad == lines


def test_inferred_types(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    got = {r.column_name: r.inferred_type for r in xq.infer_extract_schema(spark, tables_dir).collect()}
    assert got["extract_date"] == "string"
    assert got["emp_title"] == "string"
    assert got["loan_status"] == "string"
    assert got["annual_income"] in ("double", "string")


def test_csv_field_rules(spark):
    from pyspark.sql import functions as F
    from loanlake.functions.parsing import parse_fields
    # Made-up lines exercising quoting, doubled quotes and missing tokens.
    lines = ['1,"clerk, ""senior""",NA,,x', 'a,"",N/A,"b"', "single", ",x", ",", ",,", "a,"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r.f for r in df.select(parse_fields(F.col("line")).alias("f")).collect()]
    assert got == [_fields(s) for s in lines]


def test_upsert_is_idempotent(spark, scratch_dir):
    tables_dir = os.path.join(data_root(), "sf0.01")
    book = spark.read.parquet(os.path.join(tables_dir, "loan_book.parquet"))
    records = xq.accepted_records(spark, tables_dir)
    table = os.path.join(scratch_dir, "merged")
    a = xq.upsert_into(spark, book, records, table)
    b = xq.upsert_into(spark, book, records, table)
    assert a.count() == b.count() == a.select("loan_id").distinct().count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    loans = book.select("loan_id").union(records.select("loan_id")).distinct().count()
    assert a.count() == loans


def test_second_ingest_into_one_place_adds_nothing(spark, sf001, scratch_dir):
    table = os.path.join(scratch_dir, "ingested")
    first = xq.ingest_loan_extract(spark, sf001, table).count()
    assert xq.ingest_loan_extract(spark, sf001, table).count() == first > 0


def test_change_summary_adds_up(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    summary = xq.extract_change_summary(spark, tables_dir).collect()
    kept = ex.latest_records(xq.accepted_records(spark, tables_dir))
    per_month = {r.extract_date: r["count"] for r in kept.groupBy("extract_date").count().collect()}
    assert {r.extract_date: r.new_loans + r.status_changed + r.status_unchanged for r in summary} == per_month


def test_long_quoted_field_is_split_whole(spark):
    from pyspark.sql import functions as F

    from loanlake.functions.parsing import split_csv_line

    long = '"' + 'a,""' * 50_000 + '"'
    row = spark.createDataFrame([(f"1,{long},2",)], "line string").select(split_csv_line(F.col("line"))).first()
    assert row[0] == ["1", long, "2"]
