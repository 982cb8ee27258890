"""Rare toxic wording is found, and shared counts come from every document."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd

from loanlake.llm.toxicity import REJECT_AT, count_continuations, fit_toxicity


def test_words_of_few_toxic_texts_are_found():
    # Made-up words; each of the 20 insults is in four toxic texts only.
    rng = np.random.default_rng(5)
    plain = [" ".join(f"w{i}" for i in rng.integers(0, 60, 40)) for _ in range(500)]
    toxic = [f"{text} insult{i % 20} you insult{(i + 7) % 20}" for i, text in enumerate(plain[:40])]
    sample = pd.DataFrame({"text": toxic + plain[40:440], "label": [1] * 40 + [0] * 400})
    model = fit_toxicity(sample, lambda words: np.full(len(words), 10.0))
    assert (model.score([f"{text} insult{i % 20} you insult{(i + 3) % 20}" for i, text in enumerate(plain[440:])]) >= REJECT_AT).all()
    assert (model.score([*plain[440:], "", None]) < REJECT_AT).all()


def test_fitting_needs_little_memory_beside_the_words():
    rng = np.random.default_rng(6)
    # Made-up words, about 1,000,000 in all.
    texts = [" ".join(f"w{i}" for i in rng.integers(0, 20_000, 500)) for _ in range(2000)]
    sample = pd.DataFrame({"text": texts, "label": (np.arange(2000) % 10 == 0).astype(int)})

    def continuations(words):
        tracemalloc.start()
        return np.full(len(words), 10.0)

    try:
        fit_toxicity(sample, continuations)
        assert tracemalloc.get_traced_memory()[1] < 38e6
    finally:
        tracemalloc.stop()


def test_continuations_of_all_documents(spark):
    texts = ["a b a b c", "C b", None, "", "b", "a b. d b"] * 3
    docs = spark.createDataFrame([(t,) for t in texts], "text string").repartition(4)
    # b follows a, c and d; a follows b; c follows b; x is nowhere.
    assert count_continuations(docs, ["b", "a", "c", "x"]).tolist() == [3, 1, 1, 0]
