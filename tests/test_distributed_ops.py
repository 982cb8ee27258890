"""Distributed operators against brute-force Python on small made-up data,
including a value or key that holds a third of all rows."""

from __future__ import annotations

import os
import random

import duckdb
import numpy as np
from pyspark.sql import functions as F

from loanlake.operators.quantiles import exact_quantiles
from loanlake.operators.sequence import consecutive_pairs, running_totals
from loanlake.plans import quality, rates

from table_checks import data_root


def test_running_totals_exact_with_hot_value(spark):
    rnd = random.Random(1)
    rows = [(i, "a" if i % 3 else "b", 7.0 if i % 3 == 0 else rnd.random(), rnd.randint(1, 5))
            for i in range(600)]
    df = spark.createDataFrame(rows, "k long, g string, v double, w long")
    for parts in (1, 5, 13):
        got = running_totals(df.repartition(parts), ["v", "k"], ["w"], groups=["g"], partitions=parts)
        got = {r.k: r.before_w for r in got.collect()}
        for g in ("a", "b"):
            ordered = sorted((r for r in rows if r[1] == g), key=lambda r: (r[2], r[0]))
            acc = 0
            for r in ordered:
                assert got[r[0]] == acc
                acc += r[3]


def test_exact_quantiles_match_numpy(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(500):
        g = rnd.choice(["x", "y", None])
        v = None if i % 17 == 0 else (5.0 if i % 3 == 0 else round(rnd.uniform(0, 100), 2))
        rows.append((g, v))
    rows.append(("empty", None))
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r for r in exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["g"], ["a", "b", "c"]).collect()}
    for g in ("x", "y", None, "empty"):
        vals = [v for gg, v in rows if gg == g and v is not None]
        assert got[g].n == len(vals)
        if not vals:
            assert got[g].b is None
            continue
        want = np.percentile(np.array(vals), [25, 50, 75], method="linear")
        assert np.allclose([got[g].a, got[g].b, got[g].c], want, rtol=1e-12)


def test_consecutive_pairs_with_hot_loan(spark):
    rnd = random.Random(3)
    rows = []
    eid = 0
    for loan in range(6):
        n = 120 if loan == 0 else 15
        for _ in range(n):
            eid += 1
            day = 0 if loan == 0 else rnd.randint(0, 40)
            status = rnd.choice(["A", "B", "C", None])
            rows.append((eid, loan, day * 86_400 + rnd.randint(0, 3), status))
    rows += rows[:10]  # redelivered copies
    df = spark.createDataFrame(rows, "event_id long, loan_id long, t long, loan_status string") \
        .withColumn("event_time", F.timestamp_seconds("t"))
    want = []
    unique = {r[0]: r for r in rows}.values()
    for loan in range(6):
        seq = sorted((r for r in unique if r[1] == loan), key=lambda r: (r[2], r[0]))
        want += [(loan, a[3] or "", b[3] or "") for a, b in zip(seq, seq[1:])]
    for parts in (1, 4, 9):
        pairs = consecutive_pairs(df.repartition(3), "loan_id", ["event_time", "event_id"], ["loan_status"],
                                  dedupe_on="event_id", partitions=parts)
        got = sorted((r.loan_id, r.loan_status or "", r.next_loan_status or "") for r in pairs.collect())
        assert got == sorted(want)


def test_approx_quantiles_rank_error(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    got = rates.approx_dti_quantiles_by_grade(spark, tables_dir).collect()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW loan_book AS SELECT * FROM '{tables_dir}/loan_book.parquet'")
    values = {}
    for g, v in con.execute(rates.DTI_VALUES_BY_GRADE_SQL).fetchall():
        values.setdefault(g, []).append(v)
    for r in got:
        vals = sorted(values.get(r.grade, []))
        assert r.n == len(vals)
        for p, q in ((0.1, r.q10), (0.5, r.q50), (0.9, r.q90)):
            if not vals:
                assert q is None
                continue
            assert q in vals
            below = sum(1 for v in vals if v < q)
            at_or_below = sum(1 for v in vals if v <= q)
            n = len(vals)
            assert below - 0.01 * n <= p * n <= at_or_below + 0.01 * n


def test_cardinality_estimate_within_five_percent(spark):
    tables_dir = os.path.join(data_root(), "sf0.01")
    got = {r.column_name: r for r in quality.category_cardinality_check(spark, tables_dir).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW loan_book AS SELECT * FROM '{tables_dir}/loan_book.parquet'")
    from loanlake.plans.common import CURRENT_BOOK_CTE
    for c, r in got.items():
        true = con.execute(f"WITH {CURRENT_BOOK_CTE} SELECT count(DISTINCT {c}) FROM current_book").fetchall()[0][0]
        assert abs(r.approx_distinct - true) <= 0.05 * true
        if true <= 95 or true >= 105:
            assert r.over_limit == (true > 100)
