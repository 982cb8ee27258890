"""Streaming jobs: final tables equal their batch definitions, and a stopped
job resumes from its checkpoint without losing or repeating rows."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from loanlake.plans import extracts as xq
from loanlake.plans import streams as st
from loanlake.streaming import jobs

from table_checks import assert_same_rows, data_root, duck


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_status_upsert_matches_latest_event(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    got = st.stream_status_upsert(spark, tables_dir)
    assert_same_rows(got, duck(tables_dir), st.STREAM_STATUS_UPSERT_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_month_counts_match_rule(spark, folder):
    tables_dir = os.path.join(data_root(), folder)
    got = st.stream_status_month_counts(spark, tables_dir)
    assert_same_rows(got, duck(tables_dir), st.STREAM_STATUS_MONTH_COUNTS_SQL)


def test_stream_ingest_matches_batch(spark):
    tables_dir = os.path.join(data_root(), "odd")
    got = st.stream_ingest_extract(spark, tables_dir)
    want = xq.accepted_records(spark, tables_dir).select(*st.INGEST_COLUMNS)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def _split_into_files(table: str, folder: str, parts: int) -> list[str]:
    t = pq.read_table(table)
    step = -(-t.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_status_upsert_resumes_after_stop(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    work = tempfile.mkdtemp(prefix="run-")
    staged = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    parts = _split_into_files(os.path.join(tables_dir, "loan_status_events.parquet"), staged, 4)
    schema = spark.read.parquet(parts[0]).schema
    state, ck = os.path.join(work, "state"), os.path.join(work, "ck")
    for i, p in enumerate(parts):
        os.link(p, os.path.join(source, os.path.basename(p)))
        if i in (1, 3):
            # Stop after the second file arrives, then start again from the checkpoint.
            stream = jobs.folder_stream(spark, source, schema, max_files_per_trigger=1)
            jobs.start_status_upsert(stream, state, ck).awaitTermination()
    got = jobs.read_status_state(spark, state)
    assert_same_rows(got, duck(tables_dir), st.STREAM_STATUS_UPSERT_SQL)


def test_extract_stream_restart_and_redelivery(spark):
    import pyarrow.compute as pc
    tables_dir = os.path.join(data_root(), "odd")
    lines = pq.read_table(os.path.join(tables_dir, "loan_csv_lines.parquet"))
    names = sorted(set(lines.column("file_name").to_pylist()))
    work = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(work, "source")
    os.makedirs(source)
    first = lines.filter(pc.equal(lines.column("file_name"), names[0]))
    rest = lines.filter(pc.not_equal(lines.column("file_name"), names[0]))
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    pq.write_table(first, os.path.join(source, "a.parquet"))
    jobs.start_extract_ingest(jobs.folder_stream(spark, source, spark.read.parquet(
        os.path.join(source, "a.parquet")).schema), out, ck).awaitTermination()
    # Restart from the checkpoint after the other files arrive, one of them a
    # second delivery of the first file.
    pq.write_table(rest, os.path.join(source, "b.parquet"))
    pq.write_table(first, os.path.join(source, "c.parquet"))
    schema = spark.read.parquet(os.path.join(source, "a.parquet")).schema
    jobs.start_extract_ingest(jobs.folder_stream(spark, source, schema, max_files_per_trigger=1),
                              out, ck).awaitTermination()
    accepted, rejected = jobs.read_ingested(spark, out)
    want_ok = xq.accepted_records(spark, tables_dir)
    want_bad = xq.quarantine_bad_lines(spark, tables_dir)
    assert accepted.count() == want_ok.count()
    assert accepted.exceptAll(want_ok.select(*accepted.columns)).count() == 0
    assert rejected.count() == want_bad.count()
    assert rejected.select("file_name", "line_no").distinct().count() == rejected.count()


def test_late_events_go_to_late_table(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    folder = tempfile.mkdtemp(prefix="run-")
    st.run_status_month_counts(spark, tables_dir, folder)
    late = spark.read.parquet(os.path.join(folder, "late"))
    con = duck(tables_dir)
    want = con.execute("""SELECT count(*) FROM (SELECT DISTINCT * FROM loan_status_events)
        WHERE received_at > date_trunc('month', event_time) + INTERVAL 1 MONTH + INTERVAL 30 DAYS""").fetchall()[0][0]
    assert late.count() == want
    assert late.select("event_id").distinct().count() == late.count()


def _deliveries(table: str, way: str) -> str:
    """A folder of files that hold the rows of a table in some order, one of them twice."""
    rows, folder = pq.read_table(table), tempfile.mkdtemp(prefix="run-")
    if way == "arrival":
        rows = rows.sort_by("received_at")
    elif way == "mixed":
        rows = rows.take(np.random.default_rng(4).permutation(rows.num_rows))
    step = -(-rows.num_rows // 4)
    for i, at in enumerate((0, 1, 1, 2, 3)):
        pq.write_table(rows.slice(at * step, step), os.path.join(folder, f"part-{i}.parquet"))
    return folder


@pytest.mark.parametrize("way", ["arrival", "mixed"])
def test_month_counts_hold_for_any_deliveries(spark, way):
    tables_dir = os.path.join(data_root(), "sf0.001")
    table = os.path.join(tables_dir, "loan_status_events.parquet")
    source, work = _deliveries(table, way), tempfile.mkdtemp(prefix="run-")
    stream = jobs.folder_stream(spark, source, spark.read.parquet(table).schema, max_files_per_trigger=1)
    out = os.path.join(work, "counts")
    jobs.start_status_month_counts(stream, out, os.path.join(work, "late"), os.path.join(work, "ck")).awaitTermination()
    assert_same_rows(jobs.close_month_counts(spark, out), duck(tables_dir), st.STREAM_STATUS_MONTH_COUNTS_SQL)


def test_month_is_published_after_its_grace_period(spark):
    table = os.path.join(data_root(), "sf0.001", "loan_status_events.parquet")
    source, work = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    events = spark.read.parquet(table).where("received_at < TIMESTAMP '2020-07-10 00:00:00'")
    events.write.mode("overwrite").parquet(source)
    out = os.path.join(work, "counts")
    jobs.start_status_month_counts(jobs.folder_stream(spark, source, events.schema), out, os.path.join(work, "late"),
                                   os.path.join(work, "ck")).awaitTermination()
    published = {str(r.month_start)[:7] for r in jobs.read_month_counts(spark, out).collect()}
    closed = {str(r.month_start)[:7] for r in jobs.close_month_counts(spark, out).collect()}
    assert max(published) == "2020-05" and closed - published >= {"2020-06"}


def test_month_counts_resume_after_closing(spark):
    """Months published at the end of the input are corrected when more comes in."""
    tables_dir = os.path.join(data_root(), "sf0.001")
    table, source, work = os.path.join(tables_dir, "loan_status_events.parquet"), tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for i, part in enumerate(_split_into_files(table, tempfile.mkdtemp(prefix="run-"), 2)):
        os.link(part, os.path.join(source, f"{i}.parquet"))
        stream = jobs.folder_stream(spark, source, spark.read.parquet(table).schema)
        jobs.start_status_month_counts(stream, os.path.join(work, "counts"), os.path.join(work, "late"),
                                       os.path.join(work, "ck")).awaitTermination()
        got = jobs.close_month_counts(spark, os.path.join(work, "counts"))
    assert_same_rows(got, duck(tables_dir), st.STREAM_STATUS_MONTH_COUNTS_SQL)


def test_scores_hold_for_any_deliveries(spark):
    from loanlake.plans.modeling import saved_default_model
    tables_dir = os.path.join(data_root(), "sf0.001")
    model = saved_default_model(spark, tables_dir).model
    table = os.path.join(tables_dir, "loan_book.parquet")
    work = tempfile.mkdtemp(prefix="run-")
    stream = jobs.folder_stream(spark, _deliveries(table, "mixed"), spark.read.parquet(table).schema, max_files_per_trigger=1)
    jobs.start_open_loan_scoring(stream, model, os.path.join(work, "out"), os.path.join(work, "ck")).awaitTermination()
    got, keys = jobs.read_scores(spark, os.path.join(work, "out")).select(*jobs.SCORE_KEYS), list(jobs.SCORE_KEYS)
    book = spark.read.parquet(table)
    want = book.where(F.col("loan_status").isin("Current", "In Grace Period")).select(*keys).distinct()
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_extract_file_split_over_triggers(spark):
    """The lines of every file come in any order and batch, headers after their lines too."""
    tables_dir = os.path.join(data_root(), "odd")
    table = os.path.join(tables_dir, "loan_csv_lines.parquet")
    work = tempfile.mkdtemp(prefix="run-")
    stream = jobs.folder_stream(spark, _deliveries(table, "mixed"), spark.read.parquet(table).schema, max_files_per_trigger=1)
    jobs.start_extract_ingest(stream, os.path.join(work, "out"), os.path.join(work, "ck")).awaitTermination()
    accepted, rejected = jobs.read_ingested(spark, os.path.join(work, "out"))
    want_ok, want_bad = xq.accepted_records(spark, tables_dir), xq.quarantine_bad_lines(spark, tables_dir)
    assert accepted.count() == want_ok.count() and accepted.exceptAll(want_ok.select(*accepted.columns)).isEmpty()
    assert rejected.count() == want_bad.count() and rejected.exceptAll(want_bad.select(*rejected.columns)).isEmpty()


def test_tables_stored_as_folders(spark):
    """A table may be a folder of part files."""
    tables_dir, copy = os.path.join(data_root(), "sf0.001"), tempfile.mkdtemp(prefix="run-")
    for name in ("loan_status_events", "loan_csv_lines"):
        spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(copy, f"{name}.parquet"))
    assert_same_rows(st.stream_status_upsert(spark, copy), duck(tables_dir), st.STREAM_STATUS_UPSERT_SQL)
    assert_same_rows(st.stream_status_month_counts(spark, copy), duck(tables_dir), st.STREAM_STATUS_MONTH_COUNTS_SQL)
    assert_same_rows(st.stream_ingest_extract(spark, copy), duck(tables_dir), st.STREAM_INGEST_EXTRACT_SQL)
