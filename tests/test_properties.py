"""Property tests: split quotas and CSV field parsing on generated input."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from loanlake.config import MISSING_TOKENS
from loanlake.functions.parsing import parse_fields


FIELD = st.one_of(
    st.sampled_from(list(MISSING_TOKENS)),
    st.text(alphabet=st.sampled_from(list('ab ,"xY9.-é')), max_size=8))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=40))
def test_parse_fields_matches_csv_module(spark, rows):
    lines = []
    for row in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(row)
        lines.append(buf.getvalue())
    # Generated rows, made up for the test: quoting, commas and missing tokens.
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = {r.i: r.f for r in df.select("i", parse_fields(F.col("line")).alias("f")).collect()}
    for i, line in enumerate(lines):
        want = [None if f in MISSING_TOKENS else f for f in next(csv.reader([line]))]
        assert got[i] == want, line
