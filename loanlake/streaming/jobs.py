"""Structured Streaming jobs over the loan feeds.

Every job keeps its progress in a checkpoint folder, so a stopped job
restarts where it left off.  Each batch writes into folders named by its batch
id, overwritten when the batch is replayed, and reads only what earlier batches
wrote.  What a batch adds depends on those tables alone, not on a time limit:
rows may come in any order, be split over deliveries in any way, and be
delivered again.  Keys already written are looked up only in the periods that
the batch touches.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from loanlake.config import OPEN_STATUSES
from loanlake.functions.columns import exact_in, utc_date, utc_midnight, utc_month_start
from loanlake.operators import extracts as ex
from loanlake.operators.book import distinct_by, latest_rows
from loanlake.session import cut_lineage, is_folder, path_exists
from loanlake.sources.tables import table_path

EVENT_STATE_COLUMNS = ("loan_id", "event_id", "event_time", "loan_status", "balance", "paid_total")


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one Parquet table of a folder of tables, stored as one file or as a folder of parts."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    if is_folder(spark, path):
        return folder_stream(spark, path, schema, max_files_per_trigger)
    return folder_stream(spark, tables_dir, schema, max_files_per_trigger, os.path.basename(path))


def folder_stream(spark: SparkSession, folder: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None, file_names: str | None = None) -> DataFrame:
    """Stream every Parquet file that lands in `folder`, or those whose name matches."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_names:
        reader = reader.option("pathGlobFilter", file_names)
    return reader.parquet(folder)


def _start(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
           available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def _write(df: DataFrame, root: str, batch_id: int, *partitions: str) -> None:
    """Write what one batch adds to the table at `root`."""
    df.write.mode("overwrite").partitionBy(*partitions).parquet(os.path.join(root, f"batch={batch_id}"))


def _written(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """The table at `root` with the batch of each row, as it stood before a batch; empty if there is none."""
    schema += ", batch long"
    if not path_exists(spark, root):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).parquet(root)
    return rows if before is None else rows.where(F.col("batch") < before)


def only_new(rows: DataFrame, root: str, batch_id: int, keys: Sequence[str], period: Column) -> DataFrame:
    """Rows whose keys no earlier batch noted at `root`, each once; notes them for later batches.

    `period` is an int that follows from the keys' row and takes few values in
    a batch, such as its month; only notes of the same periods are read.
    """
    spark = rows.sparkSession
    rows = cut_lineage(distinct_by(rows, keys).withColumn("period", period))
    periods = [r[0] for r in rows.select("period").distinct().collect()]
    noted = _written(spark, root, ", ".join(f"`{k}` {rows.schema[k].dataType.simpleString()}" for k in keys) + ", period int", batch_id)
    fresh = cut_lineage(rows.join(noted.where(F.col("period").isin(periods)).select(*keys), list(keys), "left_anti"))
    _write(fresh.select(*keys, "period"), root, batch_id, "period")
    return fresh.drop("period")


def _month_number(time: Column) -> Column:
    return (F.year(utc_date(time)) * 100 + F.month(utc_date(time))).cast("int")


# ---------------------------------------------------------------- status upsert

_STATE = "loan_id long, event_id long, event_time timestamp, loan_status string, balance double, paid_total double"


def start_status_upsert(events: DataFrame, state_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the latest event per loan (latest event_time, then greatest event_id).

    Each batch merges its events into the last state and writes the next one,
    one row per loan.  A redelivered or older event changes nothing.
    Readers see the last complete state; earlier ones can be expired at any time.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        state = _last_state(batch.sparkSession, state_path, batch_id)
        _write(_latest(state.unionByName(batch.select(*EVENT_STATE_COLUMNS))), state_path, batch_id)

    return _start(events, write, checkpoint, available_now)


def _latest(events: DataFrame) -> DataFrame:
    return latest_rows(events, ["loan_id"], [F.col("event_time").desc(), F.col("event_id").desc()])


def _last_state(spark: SparkSession, state_path: str, before: int | None = None) -> DataFrame:
    states = _written(spark, state_path, _STATE, before)
    last = states.agg(F.max("batch")).first()[0]
    return states.where(F.col("batch") == F.lit(last)).select(*EVENT_STATE_COLUMNS)


def read_status_state(spark: SparkSession, state_path: str) -> DataFrame:
    """The per-loan state after the last batch."""
    return _last_state(spark, state_path)


# ---------------------------------------------------------- monthly status counts

GRACE_DAYS = 30
_COUNTS = "month_start timestamp, loan_status string, events long"


def _closing_time(month_start: Column) -> Column:
    return utc_midnight(F.add_months(utc_date(month_start), 1)) + F.expr(f"INTERVAL {GRACE_DAYS} DAYS")


def on_time_rule(events: DataFrame) -> DataFrame:
    """Add month_start and on_time: received at most 30 days after the month's end."""
    month = events.withColumn("month_start", utc_month_start(F.col("event_time")))
    return month.withColumn("on_time", F.col("received_at") <= _closing_time(F.col("month_start")))


def start_status_month_counts(events: DataFrame, output: str, late_output: str, checkpoint: str,
                              available_now: bool = True) -> StreamingQuery:
    """Count on-time events per (month, status); divert late events to their own table.

    Each batch adds what its new events change.  A month is published once
    its grace period has passed by the latest receipt seen; an on-time event that
    is read after that publishes the month again, corrected.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _write(batch.agg(F.max("received_at").alias("received_at")), os.path.join(output, "received"), batch_id)
        new = only_new(on_time_rule(batch), os.path.join(output, "event_ids"), batch_id, ["event_id"],
                       _month_number(F.col("event_time")))
        _write(new.where(~F.col("on_time")).drop("on_time"), late_output, batch_id)
        counted = new.where(F.col("on_time") & F.col("loan_status").isNotNull())
        _write(counted.groupBy("month_start", "loan_status").agg(F.count(F.lit(1)).alias("events")),
               os.path.join(output, "changes"), batch_id)
        received = _written(spark, os.path.join(output, "received"), "received_at timestamp", batch_id + 1)
        publish_months(spark, output, batch_id, F.lit(received.agg(F.max(F.unix_micros("received_at"))).first()[0]))

    return _start(events, write, checkpoint, available_now)


def publish_months(spark: SparkSession, output: str, batch_id: int, until: Column | None = None) -> None:
    """Publish the months closed at `until` (microseconds; None closes all) that changed or were open until now."""
    changes = _written(spark, os.path.join(output, "changes"), _COUNTS, batch_id + 1)
    totals = changes.groupBy("month_start", "loan_status").agg(
        F.sum("events").alias("events"), F.max("batch").alias("changed"))
    if until is not None:
        totals = totals.where(F.unix_micros(_closing_time(F.col("month_start"))) < until)
    done = _written(spark, os.path.join(output, "months"), _COUNTS, batch_id) \
        .groupBy("month_start", "loan_status").agg(F.max("batch").alias("published"))
    due = totals.join(done, ["month_start", "loan_status"], "left") \
        .where(F.col("published").isNull() | (F.col("changed") > F.col("published")))
    _write(due.select("month_start", "loan_status", "events"), os.path.join(output, "months"), batch_id)


def read_month_counts(spark: SparkSession, output: str) -> DataFrame:
    """The published counts, each as last corrected."""
    months = _written(spark, os.path.join(output, "months"), _COUNTS)
    return latest_rows(months, ["month_start", "loan_status"], [F.col("batch").desc()]).drop("batch")


def close_month_counts(spark: SparkSession, output: str) -> DataFrame:
    """Publish the months still open at the end of the input and return all counts.

    If the job goes on later, its next batch takes the place of this closing, and
    months that are open again are published when they close.
    """
    last = _written(spark, os.path.join(output, "received"), "received_at timestamp").agg(F.max("batch")).first()[0]
    if last is not None:
        publish_months(spark, output, last + 1)
    return read_month_counts(spark, output)


# -------------------------------------------------------------- extract ingest

_LINES = "file_name string, line_no long, line string"


def start_extract_ingest(lines: DataFrame, output: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Ingest extract lines as they arrive: typed rows and a quarantine.

    Every (file, line) is taken in once, however often and in whatever parts its
    file is delivered.  The header of each file is kept for lines that come in
    later batches; lines that come before their header wait for it.
    """
    headers_root, waiting_root = os.path.join(output, "headers"), os.path.join(output, "waiting")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = only_new(batch.select("file_name", "line_no", "line"), os.path.join(output, "lines"), batch_id,
                       ["file_name", "line_no"], F.pmod(F.xxhash64("file_name"), F.lit(1000)).cast("int"))
        new_headers = new.where(F.col("line_no") == 1)
        headers = _written(spark, headers_root, _LINES, batch_id).drop("batch").unionByName(new_headers)
        waiting = _written(spark, waiting_root, _LINES, batch_id).drop("batch")
        ready = new.where(F.col("line_no") != 1).join(headers.select("file_name"), "file_name", "left_semi") \
            .unionByName(waiting.join(new_headers.select("file_name"), "file_name", "left_semi"))
        used = headers.join(ready.select("file_name"), "file_name", "left_semi")
        classified = cut_lineage(ex.classify_lines(ready.unionByName(used)))
        _write(ex.typed_records(classified), os.path.join(output, "accepted"), batch_id)
        _write(ex.rejected_lines(classified), os.path.join(output, "rejected"), batch_id)
        _write(new.where(F.col("line_no") != 1).join(headers.select("file_name"), "file_name", "left_anti"), waiting_root, batch_id)
        _write(new_headers, headers_root, batch_id)

    return _start(lines, write, checkpoint, available_now)


def read_ingested(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """Accepted records and rejected lines; lines still without a header count as rejected."""
    accepted = spark.read.parquet(os.path.join(output, "accepted")).drop("batch")
    rejected = spark.read.parquet(os.path.join(output, "rejected")).drop("batch")
    headers = _written(spark, os.path.join(output, "headers"), _LINES).select("file_name")
    waiting = _written(spark, os.path.join(output, "waiting"), _LINES).drop("batch").join(headers, "file_name", "left_anti")
    return accepted, rejected.unionByName(ex.rejected_lines(ex.classify_lines(waiting)))


# --------------------------------------------------------------- open-loan scoring

SCORE_KEYS = ("loan_id", "extract_date", "loaded_at")


def start_open_loan_scoring(book: DataFrame, model, output: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Score open-loan rows as they arrive, each (loan, extract, load) once.

    The model is loaded once by the caller and applied to every batch.  Scores
    are appended under `output`/scores.
    """
    from loanlake.plans.modeling import score_loans

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = only_new(batch.where(exact_in(F.col("loan_status"), OPEN_STATUSES)), os.path.join(output, "rows"),
                        batch_id, SCORE_KEYS, _month_number(F.col("extract_date")))
        _write(score_loans(model, rows, keep=SCORE_KEYS[1:]), os.path.join(output, "scores"), batch_id)

    return _start(book, write, checkpoint, available_now)


def read_scores(spark: SparkSession, output: str) -> DataFrame:
    """All scores written so far."""
    return _written(spark, os.path.join(output, "scores"),
                    "loan_id long, extract_date timestamp, loaded_at timestamp, pd double, predicted int").drop("batch")
