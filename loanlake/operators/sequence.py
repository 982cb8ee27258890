"""Order-dependent operators that stay distributed when one key is very large.

`consecutive_pairs` pairs each event with the next event of the same key.
Events are range-partitioned on (key, time, id), so a key holding a third of
all events is still spread over many tasks; the pair that crosses a
partition border comes from a table with one row per partition.

`next_matching` finds for each row the next row of its key that meets a
condition, in the same way.

`running_totals` gives, for every row, the sum of some columns over all rows
before it in a total order.  It range-partitions on the order (the sampled
bounds split even a single hot value), checkpoints to fix the partition of
every row, adds per-partition offsets from a table with one row per
partition, and finishes with a window inside each partition.  Nothing is
collected and no task sees more than its range.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.session import cut_lineage

_PART = "__part"


def consecutive_pairs(df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str],
                      dedupe_on: str | None = None, partitions: int | None = None) -> DataFrame:
    """Each row with the `carry` columns of the next row of its key, as next_<col>.

    `order` must be a total order inside a key (ties broken by an id).  Rows
    are range-partitioned on (key, order), so even one key holding a third of
    all rows, on a single day, is spread over many tasks; a checkpoint fixes
    each row's partition.  Pairs inside a partition come from a window; the
    last row of a partition pairs with the first row of the next non-empty
    partition, found in a table with one row per partition.  With
    `dedupe_on`, identical copies sharing that id (always in one partition)
    count once.  The last row of a key gets no pair.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, F.col(key), *[F.col(o) for o in order])
                           .withColumn(_PART, F.spark_partition_id()))
    w = Window.partitionBy(_PART).orderBy(key, *order)
    rows = ranged
    if dedupe_on:
        rows = (rows.withColumn("__prev", F.lag(dedupe_on).over(w))
                    .where(F.col("__prev").isNull() | (F.col("__prev") != F.col(dedupe_on)))
                    .drop("__prev"))
    nxt = rows.select(_PART, key, *carry,
                      F.lead(key).over(w).alias("__next_key"),
                      *[F.lead(c).over(w).alias(f"next_{c}") for c in carry],
                      F.lead(F.lit(1)).over(w).alias("__has_next"))
    inside = (nxt.where(F.col("__has_next").isNotNull() & (F.col("__next_key") == F.col(key)))
                 .select(key, *carry, *[f"next_{c}" for c in carry]))
    firsts = rows.groupBy(_PART).agg(F.min(F.struct(key, *order, *carry)).alias("__first"))
    # One row per partition, a proven bound: ordering it needs no partitioning.
    following = firsts.select(_PART, F.lead("__first").over(Window.orderBy(_PART)).alias("__nf"))
    lasts = nxt.where(F.col("__has_next").isNull()).select(_PART, key, *carry)
    across = (lasts.join(F.broadcast(following), _PART)
                   .where(F.col(f"__nf.{key}") == F.col(key))
                   .select(key, *carry, *[F.col(f"__nf.{c}").alias(f"next_{c}") for c in carry]))
    return inside.unionByName(across)


def next_matching(df: DataFrame, key: str, order: Sequence[str], matches: str, value: str,
                  name: str, partitions: int | None = None) -> DataFrame:
    """Add `name`: `value` of the first later row of the same key where `matches` is true.

    Later means after the row in `order`; null when no later row matches.
    Rows are range-partitioned on (key, order), so one very large key is spread
    over many tasks.  What a key finds beyond its partition comes from a table
    with at most one row per partition: the first match of the key that the
    partition starts with.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, F.col(key), *[F.col(o) for o in order])
                           .withColumn(_PART, F.spark_partition_id()))
    # Backwards in time, the next match is the last one seen.
    seen = Window.partitionBy(_PART, key).orderBy(*[F.desc(o) for o in order]) \
        .rowsBetween(Window.unboundedPreceding, -1)
    inside = ranged.withColumn(name, F.last(F.when(F.col(matches), F.col(value)), ignorenulls=True).over(seen))
    starts = ranged.groupBy(_PART).agg(F.min(key).alias(key))
    firsts = (ranged.where(F.col(matches)).join(F.broadcast(starts), [_PART, key])
                    .groupBy(_PART, key).agg(F.min(F.struct(*order, F.col(value).alias("__v"))).alias("__first")))
    heads = firsts.groupBy(key).agg(F.sort_array(F.collect_list(
        F.struct(F.col(_PART).alias("part"), F.col("__first.__v").alias("v")))).alias("__heads"))
    beyond = F.get(F.filter("__heads", lambda h: h["part"] > F.col(_PART)), F.lit(0))["v"]
    return (inside.join(F.broadcast(heads), key, "left")
                  .withColumn(name, F.coalesce(F.col(name), beyond)).select(*df.columns, name))


def running_totals(df: DataFrame, order: Sequence[Column | str], values: Sequence[str],
                   groups: Sequence[str] = (), partitions: int | None = None,
                   prefix: str = "before_") -> DataFrame:
    """Add `before_<v>`: the sum of v over rows strictly before each row.

    Rows are ordered by `order` inside each combination of `groups`; the
    order must be total (ties broken by a key) for the sums to be exact.
    Cuts lineage with a reliable checkpoint, so the session needs a
    checkpoint folder.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranged = cut_lineage(df.repartitionByRange(n, *[F.col(g) for g in groups], *order_cols)
                           .withColumn(_PART, F.spark_partition_id()))
    sums = [F.sum(v).alias(v) for v in values]
    per_part = ranged.groupBy(*groups, _PART).agg(*sums)
    prior = Window.partitionBy(*groups).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        *groups, _PART, *[F.coalesce(F.sum(v).over(prior), F.lit(0)).alias(f"__off_{v}") for v in values])
    inner = Window.partitionBy(*groups, _PART).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.select(
        "*", *[F.coalesce(F.sum(v).over(inner), F.lit(0)).alias(f"__loc_{v}") for v in values])
    # Without groups the offsets hold one row per partition, a proven bound, so
    # they are broadcast; with groups the planner sizes the join at run time.
    joined = join_on(local, offsets if groups else F.broadcast(offsets), [*groups, _PART])
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"__off_{v}") + F.col(f"__loc_{v}")).alias(f"{prefix}{v}") for v in values])


def join_on(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on `keys` where a null key matches a null key; keys appear once."""
    r = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])
