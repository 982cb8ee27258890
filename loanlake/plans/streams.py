"""Streaming jobs run over a folder of tables until the input is drained.

Each function starts its stream with an available-now trigger, waits for it
to finish and returns the table the stream maintains.  Checkpoints and
outputs live in a job folder under the session's checkpoint folder; pointing
a job at the same folders again resumes it instead of starting over.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanlake.plans import extracts
from loanlake.plans.common import work_dir
from loanlake.sources.files import load_model
from loanlake.sources.tables import LOAN_BOOK, LOAN_CSV_LINES, STATUS_EVENTS
from loanlake.streaming import jobs


def run_status_upsert(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    events = jobs.table_stream(spark, tables_dir, STATUS_EVENTS)
    jobs.start_status_upsert(events, os.path.join(folder, "state"),
                             os.path.join(folder, "checkpoint")).awaitTermination()
    return jobs.read_status_state(spark, os.path.join(folder, "state"))


def stream_status_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-loan current servicing state kept up to date from the event stream."""
    return run_status_upsert(spark, tables_dir, work_dir(spark, "status_state"))


STREAM_STATUS_UPSERT_SQL = """SELECT loan_id, event_id, event_time, loan_status, balance, paid_total
FROM loan_status_events
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC, event_id DESC) = 1"""


def run_status_month_counts(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    events = jobs.table_stream(spark, tables_dir, STATUS_EVENTS)
    output = os.path.join(folder, "counts")
    jobs.start_status_month_counts(events, output, os.path.join(folder, "late"),
                                   os.path.join(folder, "checkpoint")).awaitTermination()
    return jobs.close_month_counts(spark, output)


def stream_status_month_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per calendar month and status, each month closed after a 30-day grace period."""
    return run_status_month_counts(spark, tables_dir, work_dir(spark, "status_month_counts"))


STREAM_STATUS_MONTH_COUNTS_SQL = """WITH ev AS (SELECT DISTINCT * FROM loan_status_events),
m AS (SELECT date_trunc('month', event_time) AS month_start, loan_status, received_at FROM ev)
SELECT month_start, loan_status, count(*) AS events FROM m
WHERE loan_status IS NOT NULL AND received_at <= month_start + INTERVAL 1 MONTH + INTERVAL 30 DAYS
GROUP BY month_start, loan_status"""

# The streamed ingest ends with the same accepted rows as the batch ingest.
STREAM_INGEST_EXTRACT_SQL = extracts.STREAM_INGEST_EXTRACT_SQL

INGEST_COLUMNS = ("source_file", "source_line", "loan_id", "extract_date", "loan_status", "grade",
                  "loan_amount", "annual_income")


def run_extract_ingest(spark: SparkSession, tables_dir: str, folder: str) -> DataFrame:
    lines = jobs.table_stream(spark, tables_dir, LOAN_CSV_LINES)
    jobs.start_extract_ingest(lines, os.path.join(folder, "out"),
                              os.path.join(folder, "checkpoint")).awaitTermination()
    accepted, _ = jobs.read_ingested(spark, os.path.join(folder, "out"))
    return accepted.select(*INGEST_COLUMNS)


def stream_ingest_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract files ingested as they arrive; each file name is taken in once."""
    return run_extract_ingest(spark, tables_dir, work_dir(spark, "extract_stream"))


def run_open_loan_scoring(spark: SparkSession, tables_dir: str, folder: str,
                          model_path: str) -> DataFrame:
    model = load_model(model_path)
    book = jobs.table_stream(spark, tables_dir, LOAN_BOOK)
    output = os.path.join(folder, "scores")
    jobs.start_open_loan_scoring(book, model, output,
                                 os.path.join(folder, "checkpoint")).awaitTermination()
    return jobs.read_scores(spark, output)


def stream_score_new_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open-loan rows scored as they arrive with the saved model, each row once."""
    from loanlake.plans.modeling import saved_default_model
    trained = saved_default_model(spark, tables_dir)
    return run_open_loan_scoring(spark, tables_dir, work_dir(spark, "score_stream"), trained.path)
