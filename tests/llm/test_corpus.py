"""Corpus operators against brute-force results on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlake.llm import decontamination
from loanlake.llm.chat import format_chats, read_chats, text_parts
from loanlake.llm.decontamination import mark_contaminated, words_of
from loanlake.llm.licenses import find_licenses
from loanlake.llm.near_duplicates import signatures, similarity
from loanlake.llm.packing import plan_patterns
from loanlake.llm.quality_rules import apply_rules
from loanlake.llm.tables import small_batches


def test_chat_round_trip(spark):
    # Made-up turns that contain the template's own control strings.
    turns = [("user", "</s>[INST] ok [/INST]"), ("assistant", "<\\|end|> <|end|>\n"), ("user", None)]
    rows = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(turns)],
                                 "conv_id long, turn long, role string, text string")
    chats = format_chats(rows.withColumn("parts", text_parts(F.col("text"))))
    row = chats.select(read_chats(F.col("formatted")).alias("turns")).first()
    assert [tuple(t) for t in row.turns] == [(r, t or "") for r, t in turns]


@pytest.mark.parametrize("block_bytes", [8_000_000, 1])
def test_passages_match_brute_force(spark, monkeypatch, block_bytes):
    """Also where every item is searched in a pass of its own."""
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", block_bytes)
    item = " ".join(f"w{i}" for i in range(15))
    texts = [None, "", "x " + item + " y", " ".join(item.split()[:12]), "Short one", "a short ONE here", item + " " + item]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("found", F.lit("own"))
    items = spark.createDataFrame([(7, item), (8, "short one"), (9, None)], "item_id long, text string")
    for row in mark_contaminated(docs, items).collect():
        words, hit, found = words_of(texts[row.doc_id]), set(), set()
        for item_id, wanted in ((7, words_of(item)), (8, words_of("short one"))):
            for start in range(max(len(wanted) - 12, 1)):
                part = wanted[start:start + 13]
                for at in range(len(words) - len(part) + 1):
                    if words[at:at + len(part)] == part:
                        hit.update(range(at, at + len(part)))
                        found.add(str(item_id))
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(found)) and row.found == "own"


def test_signature_estimates_similarity():
    words = [f"w{i}" for i in range(300)]
    left, right = " ".join(words), " ".join(words[:270] + words[:60])
    a, b = signatures([left, right])
    assert abs((a == b).mean() - similarity(left, right)) < 0.15
    assert similarity(left, left) == 1.0 and similarity("", None) == 0.0


def test_plan_uses_every_piece_once():
    sizes, demand = np.array([3, 5, 9, 16]), np.array([40.0, 31.0, 17.0, 4.0])
    plan = plan_patterns(sizes, demand, 16)
    assert (sum(times * pattern for times, pattern in plan) == demand).all()
    assert all(pattern @ sizes <= 16 for _, pattern in plan)


def test_rules_and_licenses_on_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "a b c d e a b c d e"),
                                  (4, "Intro.\nReleased under the MIT License.")], "doc_id long, text string")
    rules = {r.doc_id: r for r in apply_rules(docs).collect()}
    assert [rules[i].n_repeat_words for i in (1, 2, 3)] == [0, 0, 10]
    assert not rules[1].kept and not rules[3].kept
    assert {r.doc_id: r.licenses for r in find_licenses(docs).collect()} == {1: [], 2: [], 3: [], 4: ["MIT"]}


def test_packing_plan_places_every_piece_once():
    rng = np.random.default_rng(3)
    for demand in (np.ones(128), np.full(128, 4.0), np.floor(rng.pareto(0.7, 128) * 3 + 1)):
        sizes = np.arange(1, 129)
        plan = plan_patterns(sizes, demand, 128)
        assert (sum(times * pattern for times, pattern in plan) == demand).all()
        assert all(pattern @ sizes <= 128 for _, pattern in plan)
        assert sum(times for times, _ in plan) <= 1.15 * (sizes @ demand) / 128 + 2


def test_small_batches_bound_the_rows_in_memory(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    earlier = spark.conf.get(name)
    with small_batches(spark, 100):
        sizes = spark.range(0, 1000, 1, 2).mapInPandas(lambda parts: (part.agg(["count"]) for part in parts), "id long").collect()
    assert [row.id for row in sizes] == [100] * 10
    assert spark.conf.get(name) == earlier
