"""Every row has one place, shards are even, and places follow from row numbers alone."""

from __future__ import annotations

import os

import numpy as np
import pytest

from loanlake.llm.sharding import permuted, restored, shuffle_into_shards, write_shards


@pytest.mark.parametrize("total", [1, 2, 3, 5, 16, 17, 1000, 65_537])
def test_permutation(total):
    rows = np.arange(total)
    places = permuted(rows, total)
    assert sorted(places) == rows.tolist()
    assert (restored(places, total) == rows).all()
    if total > 100:
        assert (places == rows).mean() < 0.05 and abs(np.corrcoef(rows, places)[0, 1]) < 0.15
        assert (permuted(rows, total, seed=1) != places).any()


def test_even_gapless_and_repeatable(spark):
    rows = [(i % 90 if i % 11 else None, f"t{i % 7}", i) for i in range(200)] + [(5, "copy", 1)] * 100
    docs = spark.createDataFrame(rows, "doc_id long, text string, shard long")
    found = shuffle_into_shards(docs.repartition(7), ["doc_id"], 8).collect()
    slots = {}
    for row in found:
        slots.setdefault(row["shard"], []).append(row["slot"])
        assert permuted(np.array([row["row_number"]]), 300)[0] == row["slot"] * 8 + row["shard"]
    assert sorted(slots) == list(range(8)) and {len(s) for s in slots.values()} <= {37, 38}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = shuffle_into_shards(docs.repartition(2), ["doc_id"], 8).collect()
    places = [sorted(str(r.asDict() | {}) for r in some) for some in (found, again)]
    assert places[0] == places[1]


def test_keys_may_have_any_name(spark):
    docs = spark.createDataFrame([(3, "c"), (1, "a"), (2, "b")], "slot long, text string")
    rows = shuffle_into_shards(docs, ["slot"], 2).collect()
    assert {r["text"]: r["row_number"] for r in rows} == {"a": 0, "b": 1, "c": 2}


def test_written_shards(spark, scratch_dir):
    docs = spark.range(50).selectExpr("id AS doc_id", "concat('text ', id) AS text")
    path = os.path.join(scratch_dir, "shards")
    write_shards(docs, ["doc_id"], path, 4)
    back = spark.read.parquet(path)
    assert sorted(r["text"] for r in back.collect()) == sorted(f"text {i}" for i in range(50))
    assert sorted(r["count"] for r in back.groupBy("shard").count().collect()) == [12, 12, 13, 13]


def test_no_rows(spark):
    assert shuffle_into_shards(spark.createDataFrame([], "doc_id long"), ["doc_id"]).collect() == []
