"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from loanlake.llm import collocations
from loanlake.llm.collocations import PhraseTrie, mine_collocations, phrase_runs


def plain(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang if lang is not None else "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                for at in range(len(words) - size + 1):
                    counts[lang, tuple(words[at:at + size])] += 1
    result = {}
    for (lang, phrase), a in counts.items():
        if len(phrase) == 1 or a < min_count:
            continue
        cut = min((1_000_000 * a * a // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase)))
        longer = [n for (other, p), n in counts.items() if other == lang and len(p) > len(phrase) and n >= min_count
                  and any(p[i:i + len(phrase)] == phrase for i in range(len(p)))]
        if longer and 100 * max(longer) >= 50 * a:
            continue
        l, r = counts[lang, phrase[:cut[1]]], counts[lang, phrase[cut[1]:]]
        result.setdefault(lang, []).append((-cut[0], -a, " ".join(phrase).encode(), l, r))
    return sorted((lang, rank, phrase.decode(), -a, l, r, totals[lang], -score) for lang, found in result.items()
                  for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1))


@pytest.fixture
def rows():
    draw = random.Random(3)
    words = ["new", "York", "CITY", "é x", "of", "the", "-", "ß"] + [f"w{i}" for i in range(30)]
    texts = [" ".join(draw.choices(words, [9] * 8 + [1] * 30, k=draw.randint(0, 40))) for _ in range(150)]
    texts = [re.sub(" of ", draw.choice([" of\t", ". ", "\n", " new york city "]), t) for t in texts]
    return [(draw.choice(["en", "de", None]), t) for t in texts] + [("en", None), ("fr", ""), (None, " \t.,\n")] + [("en", "a b c")] * 12


@pytest.mark.parametrize("top", [5, 1000])
def test_equals_plain_count(spark, rows, top):
    docs = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    found = mine_collocations(docs, min_count=4, top=top).collect()
    assert sorted(map(tuple, found)) == plain(rows, 4, top)


@pytest.mark.parametrize("bits", [21, 9])
def test_slices_bursts_and_runs_keep_counts(rows, monkeypatch, bits):
    """Texts cut into slices, containers that burst, tries that spill and word numbers that run out change no count."""
    joined = [("en", " ".join(t or "" for _, t in rows)), *rows]
    batch = pa.RecordBatch.from_pydict({"lang": [lang or "und" for lang, _ in joined], "text": [t for _, t in joined]})

    everything = np.full(1 << collocations.FILTER_BITS - 3, 255, np.uint8)

    def counted():
        total = Counter()
        for run in phrase_runs(iter([batch, batch]), 3, everything):
            for row in run.to_pylist():
                total[row["lang"], row["phrase"]] += row["n"]
        return total

    expected = counted()
    for name, value in (("SLICE", 50), ("BURST", 20), ("HELD", 60), ("WORD_BITS", bits)):
        monkeypatch.setattr(collocations, name, value)
    assert counted() == expected


def test_only_frequent_phrases_are_counted_in_full(spark):
    """Three frequent words and pairs don't let the rare phrases made of them through."""
    draw = random.Random(5)
    texts = [" ".join(draw.choices([f"w{i}" for i in range(25)], k=200)) for _ in range(40)] + ["new york city"] * 12
    docs = spark.createDataFrame([("en", t) for t in texts], "lang string, text string").repartition(3)
    table = collocations.frequent_table(docs, 3, 10)
    counts = Counter(" ".join(words[at:at + size]) for words in map(str.split, texts) for size in (1, 2, 3) for at in range(len(words) - size + 1))
    frequent = {phrase for phrase, n in counts.items() if n >= 10}
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * len(texts), "text": texts})
    found = {row["phrase"]: row["n"] for run in phrase_runs(iter([batch]), 3, table) for row in run.to_pylist() if row["phrase"]}
    assert {phrase: found.get(phrase) for phrase in frequent} == {phrase: counts[phrase] for phrase in frequent}
    assert len(found) <= len(frequent) + 5 < len(counts) / 5


def test_parts_may_span_batches():
    """However sorted rows are cut into batches, each phrase is counted once."""
    rows = [(1, b"abc" * 2), (1, b"abcxyz"), (1, b"abc"), (2, b"abc" * 3), (3, b"abc"), (3, b"abc" * 3), (4, b"xyz")]

    def marked(size):
        table = pa.table({"part": pa.array([r[0] for r in rows], pa.int32()), "rests": pa.array([r[1] for r in rows], pa.binary())})
        return [tuple(row.values()) for batch in collocations.frequent_places(iter(table.to_batches(size)), 4) for row in batch.to_pylist()]

    assert len(marked(7)) == 2
    assert all(marked(size) == marked(7) for size in range(1, 7))


def test_rare_words_are_forgotten():
    words = collocations.Words()
    assert words.read("en", [b"a", b".", b"b", b"a"]).tolist()[1] == 0
    first = words.words.index(b"a")
    place = words.keep(np.array([w == b"a" for w in words.words[1:]]))
    assert place[first] == 1 and words.words == [b"", b"a"] and set(words.numbers["en"]) == {b".", b"a"}
    number = words.read("en", [b"b", b"a"])
    assert words.keep(np.array([True]))[number].tolist() == [2, 1]


def test_containers_stay_small(monkeypatch):
    monkeypatch.setattr(collocations, "BURST", 20)
    seen = PhraseTrie()
    for codes in np.array_split(np.random.default_rng(1).integers(0, 500, 3000) << 42, 10):
        seen.add(*np.unique(codes, return_counts=True))
    runs = list(seen.spill(0))
    assert len(runs) > 20 and sum(counts.sum() for _, counts in runs) == 3000 and seen.held == 0


def test_no_rows(spark):
    assert mine_collocations(spark.createDataFrame([], "text string, lang string, n long, phrase string")).collect() == []
