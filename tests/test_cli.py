"""The command-line runner writes a query's result where asked."""

from __future__ import annotations

import os
import tempfile

from loanlake.__main__ import main

from table_checks import data_root


def test_runner_writes_query_output(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-"), "signals")
    main(["loanlake.plans.profiling:cohort_signals", os.path.join(data_root(), "sf0.001"),
          "--output", out])
    written = spark.read.parquet(out)
    assert written.columns[:2] == ["loan_status", "record_count"]
    assert written.count() >= 1
