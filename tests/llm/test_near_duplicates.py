"""Near-duplicate groups equal those of comparing every pair."""

from __future__ import annotations

import numpy as np

from loanlake.llm import near_duplicates
from loanlake.llm.near_duplicates import SHINGLE_WORDS, SIMILARITY, group_near_duplicates


def shingles(text: str) -> set[tuple[str, ...]]:
    words = text.split()
    return set(zip(*(words[k:] for k in range(SHINGLE_WORDS))))


def made_up_texts(count: int) -> list[str]:
    """Texts of which two of a pair have similarity 0.82, and any others 0.75 as they share a long passage."""
    passage = [f"w{i}" for i in range(107)]
    return [" ".join([*passage, *(f"p{i // 2}x{k}" for k in range(5)), *(f"o{i}x{k}" for k in range(12))]) for i in range(count)]


def test_groups_of_texts_that_share_a_long_passage(spark):
    texts = made_up_texts(500)
    bags, wanted = [shingles(text) for text in texts], list(range(len(texts)))
    for i, left in enumerate(bags):
        for j in range(i):
            shared = len(left & bags[j])
            if shared >= SIMILARITY * (len(left) + len(bags[j]) - shared):
                wanted = [wanted[j] if group == wanted[i] else group for group in wanted]
    assert len(set(wanted)) == len(texts) // 2
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4).selectExpr("*", "doc_id AS content")
    found = {row.content: row.class_id for row in group_near_duplicates(docs).collect()}
    assert [found[i] for i in range(len(texts))] == wanted


def test_frequency_table_has_one_byte_per_place(spark):
    texts = ["a b c d e"] * 100 + ["f g h i j"] * 3 + ["k l m n o", None]
    table = near_duplicates.frequency_ranks(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    assert table.nbytes == 1 << near_duplicates.PLACE_BITS
    assert table[table > 0].tolist() in ([40, 10], [10, 40])


def test_similar_texts_share_a_rare_unit():
    """Whatever the frequencies say, no pair of similar texts may miss each other."""
    rng = np.random.default_rng(5)
    frequency = rng.integers(0, 4, 1 << near_duplicates.PLACE_BITS)
    similar = 0
    for _ in range(300):
        words = rng.integers(0, 60, rng.integers(1, 80)).tolist()
        other = [w if rng.random() > 0.02 else 99 for w in words] + [7] * int(rng.integers(0, 3))
        pair = [" ".join(f"w{w}" for w in part) for part in (words, other)]
        if near_duplicates.similarity(*pair) >= near_duplicates.SIMILARITY:
            one, two = near_duplicates.rarest_units(pair, frequency)
            assert np.intersect1d(one, two).size
            similar += 1
    assert similar > 50
    assert [len(units) for units in near_duplicates.rarest_units([None, "", "a", "a b c d e f g h i"], frequency)] == [0, 0, 1, 2]


def test_components_of_chains(spark):
    """Every node gets the smallest node of its chain, however long and in whatever order the chain is linked."""
    chains = [[5, 40, 7, 33, 9, 21, 6, 50, 8, 12], [100, 101], [3, 90, 2]]
    links = spark.createDataFrame([(max(p), min(p)) for chain in chains for p in zip(chain, chain[1:])], "node long, leader long")
    found = near_duplicates.components(links)
    assert found.columns == ["node", "component"]
    assert sorted(map(tuple, found.collect())) == sorted((node, min(chain)) for chain in chains for node in chain)
