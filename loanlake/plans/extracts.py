"""Extract-file jobs: ingest with quarantine, type inference, upsert into the
current book, and a summary of what an extract changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.operators import extracts as ex
from loanlake.plans.common import current, tables, work_dir
from loanlake.session import path_exists
from loanlake.sources.versions import latest_version, write_version

UPSERT_COLUMNS = ("loan_id", "extract_date", "origin", "loan_status", "grade", "loan_amount",
                  "annual_income", "balance", "emp_title", "debt_to_income")


def ingest_lines(lines: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Parse extract lines, write accepted and quarantined rows, return both as written.

    One pass writes a staging table partitioned by outcome: the `accepted`
    part is the typed loan table, the `rejected` part the quarantine with a
    reason.  Lines already present in an earlier ingest at `output` (same
    file and line) are skipped, so a file delivered again adds no rows.
    """
    spark = lines.sparkSession
    classified = ex.classify_lines(lines)
    staged = classified.select(
        F.col("file_name").alias("source_file"), F.col("line_no").alias("source_line"),
        "line", "reason",
        F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        *ex.typed_columns())
    if path_exists(spark, output):
        seen = spark.read.parquet(output).select("source_file", "source_line")
        staged = staged.join(seen, ["source_file", "source_line"], "left_anti")
    staged.write.mode("append").partitionBy("outcome").parquet(output)
    written = spark.read.parquet(output)
    accepted = written.where(F.col("outcome") == "accepted").select(
        "source_file", "source_line", *ex.BOOK_COLUMNS)
    rejected = written.where(F.col("outcome") == "rejected").select(
        F.col("source_file").alias("file_name"), F.col("source_line").alias("line_no"),
        "line", "reason")
    return accepted, rejected


def ingest_loan_extract(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Typed loan records of every accepted extract line, added to the loan table at `output`."""
    accepted, _ = ingest_lines(tables(spark, tables_dir).loan_csv_lines,
                               output or work_dir(spark, "loan_extract_ingest"))
    return accepted


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract lines that ingestion rejects, with the first reason that applies."""
    return ex.rejected_lines(ex.classify_lines(tables(spark, tables_dir).loan_csv_lines))


def infer_extract_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inferred type and missing count per header column of the raw extract files."""
    return ex.infer_column_types(tables(spark, tables_dir).loan_csv_lines)


def accepted_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed records of the accepted extract lines (not written)."""
    return ex.typed_records(ex.classify_lines(tables(spark, tables_dir).loan_csv_lines))


def upsert_into(spark: SparkSession, book: DataFrame, records: DataFrame, output: str) -> DataFrame:
    """Merge extract records into the loan table kept at `output` and return it with each row's origin.

    The table at `output` is the one merged into; `book` starts it where there is none yet.
    The result is a new version of the table, so readers keep the old one until all of it is written.
    """
    kept = latest_version(spark, output)
    if kept is not None:
        book = kept.drop("origin")
    return write_version(ex.merge_latest(book, records), output)


def upsert_loan_extract(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Current book merged with the accepted extract records, newest record per loan, kept at `output`."""
    merged = upsert_into(spark, tables(spark, tables_dir).loan_book, accepted_records(spark, tables_dir),
                         output or work_dir(spark, "loan_book_merged"))
    return merged.select(*UPSERT_COLUMNS)


def extract_change_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per extract month: new loans, status changes and unchanged loans the extract brings."""
    return ex.change_summary(accepted_records(spark, tables_dir), current(spark, tables_dir))


# ------------------------------------------------------------------ SQL text

def _parsed_lines_cte() -> str:
    """Lines split by their file's header, with the first reject reason (or null)."""
    from loanlake.config import MISSING_TOKENS
    from loanlake.functions.parsing import CSV_FIELD, DATE_TEXT, DECIMAL_TEXT, INTEGER_TEXT
    csv_field = CSV_FIELD.replace("*+", "*")  # DuckDB's patterns never backtrack and have no `*+`
    from loanlake.plans.schema import EXTRACT_COLUMNS
    tokens = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)
    unq = ("CASE WHEN length(f) >= 2 AND starts_with(f, '\"') AND ends_with(f, '\"') "
           "THEN replace(substr(f, 2, length(f) - 2), '\"\"', '\"') ELSE f END")
    kinds = {"bigint": [n for n, t in EXTRACT_COLUMNS if t == "bigint"],
             "double": [n for n, t in EXTRACT_COLUMNS if t == "double"],
             "timestamp": [n for n, t in EXTRACT_COLUMNS if t == "timestamp"]}
    def names(xs):
        return ", ".join(f"'{x}'" for x in xs)
    valid = (f"x.v IS NULL OR CASE "
             f"WHEN x.h IN ({names(kinds['bigint'])}) THEN regexp_matches(x.v, '{INTEGER_TEXT}') "
             f"AND TRY_CAST(x.v AS BIGINT) IS NOT NULL "
             f"WHEN x.h IN ({names(kinds['double'])}) THEN regexp_matches(x.v, '{DECIMAL_TEXT}') "
             f"WHEN x.h IN ({names(kinds['timestamp'])}) THEN regexp_matches(x.v, '{DATE_TEXT}') "
             f"AND TRY_CAST(x.v AS DATE) IS NOT NULL ELSE true END")
    return f"""l AS (SELECT DISTINCT file_name, line_no, line FROM loan_csv_lines),
hd AS (SELECT file_name, regexp_extract_all(',' || line, '{csv_field}', 1) AS raw FROM l WHERE line_no = 1),
hn AS (SELECT file_name, len(raw) AS hf,
              list_transform(raw, lambda f: {unq}) AS header FROM hd),
dl AS (SELECT file_name, line_no, line,
              list_transform(regexp_extract_all(',' || line, '{csv_field}', 1),
                             lambda f: CASE WHEN ({unq}) IN ({tokens}) THEN NULL ELSE ({unq}) END) AS fields
       FROM l WHERE line_no > 1 AND NOT regexp_matches(line, '^\\s*$')),
pl AS (SELECT dl.*, hn.header, hn.hf,
          CASE WHEN hn.hf IS NULL OR len(dl.fields) <> hn.hf THEN 'field_count'
               WHEN list_position(hn.header, 'loan_id') IS NULL
                    OR dl.fields[list_position(hn.header, 'loan_id')] IS NULL THEN 'missing_key'
               WHEN len(list_filter(list_transform(range(1, len(dl.fields) + 1),
                                                   lambda i: struct_pack(h := hn.header[i], v := dl.fields[i])),
                                    lambda x: NOT ({valid}))) > 0 THEN 'bad_value'
          END AS reason
       FROM dl LEFT JOIN hn USING (file_name))"""


def _typed_select() -> str:
    from loanlake.plans.schema import EXTRACT_COLUMNS
    parts = []
    for n, t in EXTRACT_COLUMNS:
        v = f"fields[list_position(header, '{n}')]"
        if t == "bigint":
            parts.append(f"TRY_CAST({v} AS BIGINT) AS {n}")
        elif t == "double":
            parts.append(f"TRY_CAST({v} AS DOUBLE) AS {n}")
        elif t == "timestamp":
            parts.append(f"(CAST(CAST({v} AS DATE) AS TIMESTAMP) AT TIME ZONE 'UTC') AS {n}")
        else:
            parts.append(f"{v} AS {n}")
    return ", ".join(parts)


PARSED_LINES_CTE = _parsed_lines_cte()
ACCEPTED_CTE = (PARSED_LINES_CTE + ",\naccepted AS (SELECT file_name AS source_file, line_no AS source_line, "
                + _typed_select() + " FROM pl WHERE reason IS NULL)")

QUARANTINE_BAD_LINES_SQL = f"""WITH {PARSED_LINES_CTE}
SELECT file_name, line_no, line, reason FROM pl WHERE reason IS NOT NULL"""

INGEST_LOAN_EXTRACT_SQL = f"WITH {ACCEPTED_CTE} SELECT * FROM accepted"

STREAM_INGEST_EXTRACT_SQL = f"""WITH {ACCEPTED_CTE}
SELECT source_file, source_line, loan_id, extract_date, loan_status, grade, loan_amount, annual_income
FROM accepted"""


def _infer_schema_sql() -> str:
    from loanlake.functions.parsing import DECIMAL_TEXT, INTEGER_TEXT
    return f"""WITH {PARSED_LINES_CTE},
pairs AS (SELECT unnest(header) AS column_name, unnest(fields) AS v FROM pl WHERE len(fields) = hf),
c AS (SELECT column_name, count(*) AS r, count(*) FILTER (WHERE v IS NULL) AS n,
        count(*) FILTER (WHERE v IS NOT NULL AND NOT (regexp_matches(v, '{INTEGER_TEXT}')
                         AND TRY_CAST(v AS BIGINT) IS NOT NULL)) AS i,
        count(*) FILTER (WHERE v IS NOT NULL AND NOT regexp_matches(v, '{DECIMAL_TEXT}')) AS d,
        count(*) FILTER (WHERE v IS NOT NULL
                         AND v NOT IN ('True', 'TRUE', 'true', 'False', 'FALSE', 'false')) AS b
      FROM pairs GROUP BY column_name)
SELECT column_name,
  CASE WHEN n = 0 AND i = 0 AND r > 0 THEN 'bigint' WHEN d = 0 THEN 'double'
       WHEN b = 0 THEN 'boolean' ELSE 'string' END AS inferred_type,
  n AS missing_count
FROM c"""


INFER_EXTRACT_SCHEMA_SQL = _infer_schema_sql()


def _upsert_sql() -> str:
    from loanlake.plans.common import CURRENT_BOOK_CTE
    from loanlake.plans.schema import EXTRACT_COLUMNS
    cols = ", ".join(n for n, _ in EXTRACT_COLUMNS)
    return f"""WITH {ACCEPTED_CTE}, {CURRENT_BOOK_CTE},
u AS (SELECT {cols}, 'book' AS origin, 0 AS pri, loaded_at, NULL AS sf, NULL AS sl FROM current_book
      UNION ALL
      SELECT {cols}, 'extract', 1, NULL, source_file, source_line FROM accepted)
SELECT {', '.join(UPSERT_COLUMNS)} FROM u
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY extract_date DESC NULLS LAST, pri DESC,
                           loaded_at DESC NULLS LAST, sf DESC NULLS LAST, sl DESC NULLS LAST) = 1"""


UPSERT_LOAN_EXTRACT_SQL = _upsert_sql()


def _change_summary_sql() -> str:
    from loanlake.plans.common import CURRENT_BOOK_CTE
    return f"""WITH {ACCEPTED_CTE}, {CURRENT_BOOK_CTE},
k AS (SELECT loan_id, extract_date, loan_status FROM accepted
      QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY extract_date DESC NULLS LAST,
                                 source_file DESC, source_line DESC) = 1),
j AS (SELECT k.extract_date, k.loan_status AS new_status, b.loan_status AS old_status,
             b.loan_id IS NOT NULL AS present
      FROM k LEFT JOIN current_book b USING (loan_id))
SELECT extract_date,
  count(*) FILTER (WHERE NOT present) AS new_loans,
  count(*) FILTER (WHERE present AND new_status IS DISTINCT FROM old_status) AS status_changed,
  count(*) FILTER (WHERE present AND new_status IS NOT DISTINCT FROM old_status) AS status_unchanged
FROM j GROUP BY extract_date"""


EXTRACT_CHANGE_SUMMARY_SQL = _change_summary_sql()
