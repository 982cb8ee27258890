"""Servicing-event jobs: de-duplication, status as of a date, roll rates and
first default.

Events are delivered at least once and out of order.  Where only the latest
or earliest event of a loan matters, redelivered copies need no separate
de-duplication pass: they are identical and lose nothing in a max or min.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.config import DEFAULT_STATUSES
from loanlake.functions.columns import exact_in, utc_month_start, whole_days_between
from loanlake.operators.book import distinct_by, extract_snapshots, latest_rows
from loanlake.operators.sequence import consecutive_pairs, next_matching
from loanlake.plans.common import tables, work_dir

EVENT_COLUMNS = ("event_id", "loan_id", "event_time", "loan_status", "balance", "paid_total",
                 "received_at")
DEFAULT_CUTOFF = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)


def deduplicated_events(events: DataFrame) -> DataFrame:
    """One row per event_id; redelivered copies are identical, so any one is kept."""
    return distinct_by(events, ["event_id"])


def status_event_dedupe(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """Write the de-duplicated events table and return it as written."""
    events = deduplicated_events(tables(spark, tables_dir).status_events)
    path = output or work_dir(spark, "status_events_deduped")
    events.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


STATUS_EVENT_DEDUPE_SQL = "SELECT DISTINCT * FROM loan_status_events"


def status_as_of(events: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Each loan's latest event strictly before `cutoff` (ties to the greatest event_id)."""
    before = events.where(F.col("event_time") < F.lit(cutoff))
    latest = latest_rows(before, ["loan_id"], [F.col("event_time").desc(), F.col("event_id").desc()])
    return latest.select("loan_id", "event_id", "event_time", "loan_status", "balance")


def loan_status_as_of(spark: SparkSession, tables_dir: str,
                      cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Each loan's servicing status as of the cut-off, whenever events were received."""
    return status_as_of(tables(spark, tables_dir).status_events, cutoff)


LOAN_STATUS_AS_OF_SQL = """SELECT loan_id, event_id, event_time, loan_status, balance
FROM loan_status_events WHERE event_time < TIMESTAMPTZ '2021-01-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY event_time DESC, event_id DESC) = 1"""


def roll_rates(events: DataFrame) -> DataFrame:
    """Counts and shares of status-to-status moves between consecutive events.

    Pairs are formed over all events (a null status breaks the chain) and
    then pairs with a null side are skipped.  Events are range-partitioned on
    (loan, time, id), so one very active loan does not sit on one task.
    """
    return _roll_shares(events, [])


def _roll_shares(events: DataFrame, by: list[Column]) -> DataFrame:
    """Status moves counted per `by` (columns over next_time), with their share of each starting status."""
    events = events.select("loan_id", "event_time", "event_id", "loan_status", F.col("event_time").alias("time"))
    pairs = consecutive_pairs(events, "loan_id", ["event_time", "event_id"], ["loan_status", "time"],
                              dedupe_on="event_id")
    moves = (pairs.where(F.col("loan_status").isNotNull() & F.col("next_loan_status").isNotNull())
                  .groupBy(*by, F.col("loan_status").alias("from_status"),
                           F.col("next_loan_status").alias("to_status"))
                  .agg(F.count(F.lit(1)).alias("transitions")))
    total = F.sum("transitions").over(Window.partitionBy(*moves.columns[:len(by)], "from_status"))
    return moves.withColumn("share", F.col("transitions") / total)


def roll_rate_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll-rate matrix of servicing statuses between consecutive events."""
    return roll_rates(tables(spark, tables_dir).status_events)


ROLL_RATE_MATRIX_SQL = """WITH ev AS (SELECT DISTINCT * FROM loan_status_events),
p AS (SELECT loan_status AS from_status,
             lead(loan_status) OVER (PARTITION BY loan_id ORDER BY event_time, event_id) AS to_status,
             lead(event_id) OVER (PARTITION BY loan_id ORDER BY event_time, event_id) AS nxt
      FROM ev)
SELECT from_status, to_status, count(*) AS transitions,
  count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share
FROM p WHERE nxt IS NOT NULL AND from_status IS NOT NULL AND to_status IS NOT NULL
GROUP BY from_status, to_status"""


def roll_rate_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The roll-rate matrix of each reporting month, by the month of the later event."""
    month = utc_month_start(F.col("next_time")).alias("month_start")
    return _roll_shares(tables(spark, tables_dir).status_events, [month])


ROLL_RATE_BY_MONTH_SQL = """WITH ev AS (SELECT DISTINCT * FROM loan_status_events),
p AS (SELECT loan_status AS from_status,
             lead(loan_status) OVER (PARTITION BY loan_id ORDER BY event_time, event_id) AS to_status,
             lead(event_time) OVER (PARTITION BY loan_id ORDER BY event_time, event_id) AS next_time
      FROM ev)
SELECT date_trunc('month', next_time) AS month_start, from_status, to_status, count(*) AS transitions,
  count(*) / sum(count(*)) OVER (PARTITION BY date_trunc('month', next_time), from_status) AS share
FROM p WHERE next_time IS NOT NULL AND from_status IS NOT NULL AND to_status IS NOT NULL
GROUP BY 1, from_status, to_status"""


def first_defaults(events: DataFrame) -> DataFrame:
    """When each loan first reached a default status, and days since its first event.

    One grouped aggregate: the earliest event of any status and the earliest
    default event (time, then smallest event_id) per loan.
    """
    is_default = exact_in(F.col("loan_status"), DEFAULT_STATUSES)
    first = (events.groupBy("loan_id")
                   .agg(F.min("event_time").alias("first_event_time"),
                        F.min(F.when(is_default, F.struct("event_time", "event_id", "loan_status")))
                        .alias("__d"))
                   .where(F.col("__d").isNotNull()))
    return first.select(
        "loan_id", "first_event_time",
        F.col("__d.event_time").alias("first_default_time"),
        F.col("__d.loan_status").alias("default_status"),
        whole_days_between(F.col("first_event_time"), F.col("__d.event_time")).alias("days_to_default"))


def first_default_event(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First default event per loan from the servicing history."""
    return first_defaults(tables(spark, tables_dir).status_events)


FIRST_DEFAULT_EVENT_SQL = """WITH d AS (
  SELECT loan_id, event_time, event_id, loan_status FROM loan_status_events
  WHERE loan_status IN ('Charged Off', 'Late (31-120 days)', 'Late (16-30 days)')
  QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY event_time, event_id) = 1),
f AS (SELECT loan_id, min(event_time) AS first_event_time FROM loan_status_events GROUP BY loan_id)
SELECT d.loan_id, f.first_event_time, d.event_time AS first_default_time, d.loan_status AS default_status,
  CAST(floor((epoch_us(d.event_time) - epoch_us(f.first_event_time)) / 86400000000) AS BIGINT)
    AS days_to_default
FROM d JOIN f USING (loan_id)"""


def compare_with_events(loan_book: DataFrame, events: DataFrame) -> DataFrame:
    """Per extract, how many loans the book and the servicing events agree to be in default.

    Each loan of an extract is compared with its latest event at or before the
    extract.  Both are put in one order of time per loan, latest first, where that event is
    the next one after the extract, so a loan with very many events spreads over many tasks.
    """
    def in_default(status):
        return exact_in(status, DEFAULT_STATUSES)

    snapshots = extract_snapshots(loan_book.select("loan_id", "extract_date", "loaded_at", "loan_status")) \
        .select("loan_id", F.col("extract_date").alias("at"), F.lit(0).alias("is_event"), in_default(F.col("loan_status")).alias("defaulted"))
    states = events.groupBy("loan_id", F.col("event_time").alias("at")).agg(F.max(F.struct("event_id", "loan_status")).alias("last")) \
        .select("loan_id", "at", F.lit(1).alias("is_event"), in_default(F.col("last.loan_status")).alias("defaulted"))
    timeline = snapshots.unionByName(states).withColumn("back", -F.unix_micros("at")).withColumn("matches", F.col("is_event") == 1)
    found = next_matching(timeline, "loan_id", ["back", "is_event"], "matches", "defaulted", "by_event").where("is_event = 0")
    book, event = F.col("defaulted"), F.col("by_event")
    return found.groupBy(F.col("at").alias("extract_date")).agg(
        F.count(F.lit(1)).alias("snapshots"), F.count_if(event.isNull()).alias("no_event"),
        F.count_if(book & event).alias("both_default"), F.count_if(~book & ~event).alias("neither_default"),
        F.count_if(book & ~event).alias("book_only"), F.count_if(~book & event).alias("events_only"))


def reconcile_book_with_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agreement of the loan book with the servicing events on defaults, per extract."""
    t = tables(spark, tables_dir)
    return compare_with_events(t.loan_book, t.status_events)


RECONCILE_BOOK_WITH_EVENTS_SQL = """WITH s AS (
  SELECT loan_id, extract_date, coalesce(loan_status IN ('Charged Off', 'Late (31-120 days)', 'Late (16-30 days)'), false) AS book
  FROM loan_book QUALIFY row_number() OVER (PARTITION BY loan_id, extract_date ORDER BY loaded_at DESC) = 1),
j AS (SELECT s.*, e.event_id,
        coalesce(e.loan_status IN ('Charged Off', 'Late (31-120 days)', 'Late (16-30 days)'), false) AS event
      FROM s LEFT JOIN loan_status_events e ON e.loan_id = s.loan_id AND e.event_time <= s.extract_date
      QUALIFY row_number() OVER (PARTITION BY s.loan_id, s.extract_date ORDER BY e.event_time DESC NULLS LAST, e.event_id DESC) = 1)
SELECT extract_date, count(*) AS snapshots, count(*) FILTER (WHERE event_id IS NULL) AS no_event,
  count(*) FILTER (WHERE event_id IS NOT NULL AND book AND event) AS both_default,
  count(*) FILTER (WHERE event_id IS NOT NULL AND NOT book AND NOT event) AS neither_default,
  count(*) FILTER (WHERE event_id IS NOT NULL AND book AND NOT event) AS book_only,
  count(*) FILTER (WHERE event_id IS NOT NULL AND NOT book AND event) AS events_only
FROM j GROUP BY extract_date"""
