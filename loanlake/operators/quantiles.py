"""Exact quantiles with linear interpolation, computed without one big buffer.

Spark's `percentile` keeps every distinct value of a group in one aggregation
buffer, merged in a single task for an ungrouped aggregate.  Here values are
first counted per (group, value); cumulative counts over the value order come
from `running_totals`; each wanted rank then picks its value from the one
row whose count range holds it.  Work and memory per task stay bounded by a
range of distinct values, whatever the size of a group.

The quantile at p is the value at position h = 1 + p (n - 1) of the sorted
values, interpolated between positions floor(h) and ceil(h).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.operators.sequence import join_on, running_totals

_ALL = "__all"


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float],
                    groups: Sequence[str] = (), names: Sequence[str] | None = None) -> DataFrame:
    """One row per group: n (non-null values) and one column per probability.

    `value` must already hold null for anything that is not a value (NaN
    included).  Quantiles are null for a group with no value; every group
    present in `df` gets a row, a null group included.
    """
    names = list(names or [f"q{i}" for i in range(len(probs))])
    keys = list(groups) or [_ALL]
    if not groups:
        df = df.withColumn(_ALL, F.lit(0))
    counts = (df.where(F.col(value).isNotNull())
                .groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__c")))
    ranked = running_totals(counts, [F.col(value)], ["__c"], keys)
    sizes = df.groupBy(*keys).agg(F.count(F.col(value)).alias("n"))
    joined = join_on(ranked, sizes, keys)
    start = F.col("before___c")
    end = F.col("before___c") + F.col("__c")
    picks = []
    for i, p in enumerate(probs):
        h = F.lit(1.0) + F.lit(float(p)) * (F.col("n") - 1)
        lo, hi = F.floor(h), F.ceil(h)
        picks += [F.max(F.when((start < lo) & (lo <= end), F.col(value))).alias(f"__lo{i}"),
                  F.max(F.when((start < hi) & (hi <= end), F.col(value))).alias(f"__hi{i}"),
                  F.max(h - lo).alias(f"__f{i}")]
    per = joined.groupBy(*keys).agg(*picks)
    out = join_on(sizes, per, keys, "left")
    return out.select(
        *groups, "n",
        *[(F.col(f"__lo{i}") + F.col(f"__f{i}") * (F.col(f"__hi{i}") - F.col(f"__lo{i}")))
          .alias(names[i]) for i in range(len(probs))])
