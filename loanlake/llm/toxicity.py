"""Toxicity scores from two class-conditional Kneser-Ney bigram models.

Every word is compared by its log-likelihood, given the word before it, under a
model of toxic and a model of ordinary text.  A text is scored by the mean
difference over its most toxic expressions, so neither its length nor the clean
rest of a long text hides them.  Both
models back off to continuation counts shared by the classes, which are taken
from labelled and unlabelled documents alike.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.labelled import labelled_sample
from loanlake.llm.tables import fold, read_table

WORD = re.compile(r"\w+")
#: Candidates for what is taken from every count of documents; cross-validation chooses.
DISCOUNTS = (1.0, 2.0, 4.0, 8.0)
FOLDS = 5
#: A text is judged by this many of its most toxic expressions.
EXPRESSIONS = 2
SAMPLE_ROWS = 12_000
REJECT_AT = 0.7
#: Texts taken at a time, which bounds the memory of a task.
CHUNK = 500


class Numbers(dict):
    """Word numbers; a word that is not in `known` gets the next one."""

    def __init__(self, known: dict[str, int] | None = None):
        super().__init__()
        self.known, self.next = known or {}, len(known or {})

    def __missing__(self, word: str) -> int:
        number = self.known.get(word)
        if number is None:
            number, self.next = self.next, self.next + 1
        self[word] = number
        return number


@dataclass
class Words:
    """The words of some texts in order: text number, word number, and that of the word before (-1 at the start)."""

    text: np.ndarray
    word: np.ndarray
    before: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> Words:
        return Words(self.text[rows], self.word[rows], self.before[rows])


def read_words(texts: list[str | None], numbers: Numbers) -> Words:
    """The words of `texts`, each pair of neighbours once per text."""
    parts = [(np.array([], np.int32),) * 3]
    for i, text in enumerate(texts):
        word = np.array([numbers[w] for w in WORD.findall((text or "").lower())], dtype=np.int64)
        pair = np.unique((np.r_[-1, word[:-1]][:len(word)] + 1 << 32) | word)
        parts.append((np.full(len(pair), i, np.int32), (pair & 0xFFFFFFFF).astype(np.int32), ((pair >> 32) - 1).astype(np.int32)))
    return Words(*(np.concatenate(column) for column in zip(*parts)))


def _once_per_text(words: Words) -> np.ndarray:
    """Each distinct word of each text, as text number * 2 ** 32 + word number."""
    once = words.text.astype(np.int64) << 32 | words.word
    once.sort()
    return once[np.r_[True, once[1:] != once[:-1]][:len(once)]]


def _counts(numbers: np.ndarray, per_text: np.ndarray, texts: np.ndarray, size: int) -> np.ndarray:
    """How often each of `size` numbers occurs in the chosen texts, in slices that bound the memory."""
    chosen, counts = np.repeat(texts, per_text), np.zeros(size, np.int64)
    for at in range(0, len(numbers), 500_000):
        counts += np.bincount(numbers[at:at + 500_000][chosen[at:at + 500_000]], minlength=size)
    return counts


class Sample:
    """The words of the labelled texts, laid out so that counts over any of the texts are sums without sorting.

    `size` is the number of common words, which are numbered first.  Other words
    count in all totals but have no share of their own.  Words stay in the order of
    their texts, so numbers per text tell which words belong to which text.
    """

    def __init__(self, words: Words, size: int, n_texts: int):
        self.size = size
        once = _once_per_text(words)
        self.distinct = np.bincount(once >> 32, minlength=n_texts)
        once = once[once & 0xFFFFFFFF < size]
        self.n_words, self.word = np.bincount(once >> 32, minlength=n_texts), (once & 0xFFFFFFFF).astype(np.int32)
        del once
        after = (words.before >= 0) & (words.before < size)
        self.n_after, self.after = np.bincount(words.text[after], minlength=n_texts), words.before[after]
        after &= words.word < size
        # A pair of one text can have no share, however small the discount.
        pairs = words.before[after] * np.int64(size + 1) + words.word[after]
        pairs.sort()
        again = pairs[1:][pairs[1:] == pairs[:-1]]
        self.pairs = again[np.r_[True, again[1:] != again[:-1]][:len(again)]]
        del pairs, again
        self.n_pairs, numbers, inner = np.zeros(n_texts, np.int64), [np.zeros(0, np.int32)], np.flatnonzero(after)
        for at in range(0, len(inner), 500_000):
            rows = inner[at:at + 500_000]
            pair = words.before[rows] * np.int64(size + 1) + words.word[rows]
            number = np.minimum(np.searchsorted(self.pairs, pair), max(0, len(self.pairs) - 1))
            kept = self.pairs[number] == pair if len(self.pairs) else np.zeros(len(pair), bool)
            self.n_pairs += np.bincount(words.text[rows[kept]], minlength=n_texts)
            numbers.append(number[kept].astype(np.int32))
        self.pair = np.concatenate(numbers)


class ClassModel:
    """Discounted word and word-pair shares of one class, and what is left to the lower order.

    The place after the last common word stands for any other word.
    """

    def __init__(self, sample: Sample, texts: np.ndarray, discount: float):
        """`texts` tells for each text of the sample whether it belongs to the class."""
        size = sample.size
        counts = _counts(sample.word, sample.n_words, texts, size + 1)
        self.words = np.maximum(counts - discount, 0) / max(1, sample.distinct[texts].sum())
        self.left = 1 - self.words.sum()
        total = _counts(sample.after, sample.n_after, texts, size + 1)
        counts = _counts(sample.pair, sample.n_pairs, texts, len(sample.pairs))
        known = np.flatnonzero(counts > discount)
        pairs = sample.pairs[known]
        first = pairs // (size + 1)
        shares = (counts[known] - discount) / total[first]
        self.left_after = 1 - np.bincount(first, shares, size + 1)
        # The last pair is one that no text has, so every search ends inside.
        self.pairs, self.shares = np.r_[pairs, np.iinfo(np.int64).max], np.r_[shares, 0.0]

    def share(self, before: np.ndarray, word: np.ndarray, shared: np.ndarray) -> np.ndarray:
        pair = before.astype(np.int64) * len(self.words) + word
        at = np.searchsorted(self.pairs, pair)
        lower = self.words[word] + self.left * shared[word]
        return np.where(self.pairs[at] == pair, self.shares[at], 0.0) + self.left_after[before] * lower


@dataclass
class ToxicityModel:
    numbers: dict[str, int]
    toxic: ClassModel
    ordinary: ClassModel
    #: For each known word, its share of the distinct word pairs that end in one.
    shared: np.ndarray
    slope: float = 1.0
    middle: float = 0.0

    def evidence(self, words: Words, n_texts: int) -> np.ndarray:
        """The mean log-likelihood ratio of each text's most toxic distinct words; 0 without words."""
        size = len(self.shared) - 1
        word, before = np.minimum(words.word, size), np.where(words.before < 0, size, np.minimum(words.before, size))
        ratio = np.log(self.toxic.share(before, word, self.shared) / self.ordinary.share(before, word, self.shared))
        total, found = np.zeros(n_texts), np.zeros(n_texts)
        for _ in range(EXPRESSIONS):
            best = np.full(n_texts, -np.inf)
            np.maximum.at(best, words.text, ratio)
            some = np.isfinite(best)
            total[some] += best[some]
            found += some
            top, chosen = np.flatnonzero(np.isfinite(ratio) & (ratio == best[words.text])), np.full(n_texts, -1)
            chosen[words.text[top]] = words.word[top]
            ratio = np.where(words.word == chosen[words.text], -np.inf, ratio)
        return total / np.maximum(found, 1)

    def score(self, texts: list[str | None]) -> np.ndarray:
        evidence = self.evidence(read_words(texts, Numbers(self.numbers)), len(texts))
        return 1 / (1 + np.exp(-np.clip(self.slope * (evidence - self.middle), -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and middle of a logistic curve through (x, y) by Newton steps."""
    design, weights = np.stack([x, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - 0.01 * weights
        curve = (design * (p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -5, 5)
    return float(weights[0]), float(-weights[1] / weights[0]) if weights[0] else 0.0


def _precision(evidence: np.ndarray, labels: np.ndarray) -> float:
    """Average precision of ranking by evidence."""
    hits = labels[np.argsort(-evidence, kind="stable")] == 1
    return float((np.cumsum(hits) / np.arange(1, len(hits) + 1))[hits].mean())


def fit_toxicity(sample: pd.DataFrame, continuations: Callable[[list[str]], np.ndarray]) -> ToxicityModel | None:
    """Fit on columns text and label (1 is toxic); None if a class is missing.

    `continuations` gives for each of some words the number of distinct words that
    it follows.  The discount is the one that ranks left-out rows best, and the
    curve from evidence to probability is fitted to the evidence of left-out rows.
    """
    if sample["label"].nunique() < 2:
        return None
    sample = sample.drop_duplicates("text")  # copies would make the words of one text look common
    numbers = Numbers()
    words, labels = read_words(sample["text"].tolist(), numbers), sample["label"].to_numpy()
    del sample
    # A word of one text keeps no count of its own, so it is left out of all tables; the common words are numbered first.
    common = np.bincount(_once_per_text(words) & 0xFFFFFFFF, minlength=len(numbers)) > min(DISCOUNTS)
    order = np.argsort(~common, kind="stable")
    place = np.empty(len(order) + 1, np.int32)
    place[order], place[-1] = np.arange(len(order)), -1
    words.word, words.before = place[words.word], place[words.before]
    names = [name for name, kept in zip(numbers, common) if kept]
    del numbers
    known = dict(zip(names, range(len(names))))
    ends = np.r_[continuations(names), 0.0]
    shared = (ends + 0.5) / max(1.0, ends.sum())

    counted = Sample(words, len(known), len(labels))

    def model(rows: np.ndarray, discount: float) -> ToxicityModel:
        toxic, ordinary = (ClassModel(counted, rows & (labels == label), discount) for label in (1, 0))
        return ToxicityModel(known, toxic, ordinary, shared)

    part = np.zeros(len(labels), int)
    for label in (0, 1):
        rows = np.flatnonzero(labels == label)
        part[np.random.default_rng(7).permutation(rows)] = np.arange(len(rows)) % FOLDS
    evidence = {}
    for discount in DISCOUNTS:
        evidence[discount] = np.zeros(len(labels))
        for k in range(FOLDS):
            fitted, left_out = model(part != k, discount), np.flatnonzero(part == k)
            for at in range(0, len(left_out), CHUNK):
                texts = np.isin(np.arange(len(labels)), left_out[at:at + CHUNK])
                evidence[discount][texts] = fitted.evidence(words[texts[words.text]], len(labels))[texts]
    best = max(DISCOUNTS, key=lambda discount: _precision(evidence[discount], labels))
    fitted = model(np.full(len(labels), True), best)
    fitted.slope, fitted.middle = _logistic(evidence[best], labels.astype(float))
    return fitted


def count_continuations(docs: DataFrame, words: list[str]) -> np.ndarray:
    """For each of `words`, the number of distinct words that it follows anywhere in `docs`."""
    known = docs.sparkSession.sparkContext.broadcast({word: i for i, word in enumerate(words)})

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                numbers = Numbers()
                found = read_words(batch["text"].iloc[at:at + CHUNK].tolist(), numbers)
                places = np.array([known.value.get(word, -1) for word in numbers], dtype=np.int64)
                # 44 bits tell any words apart that one word follows, and take less room in the shuffle.
                hashes = (pd.util.hash_array(np.array(list(numbers), dtype=object)) >> np.uint64(20)).view(np.int64)
                found = found[found.before >= 0]
                found = found[places[found.word] >= 0]
                pair = np.unique(found.word.astype(np.int64) << 32 | found.before)
                yield pd.DataFrame({"word": places[pair >> 32], "before": hashes[pair & 0xFFFFFFFF]})

    # One row per word of the list.
    rows = docs.select("text").mapInPandas(pairs, "word int, before long").distinct().groupBy("word").count().toPandas()
    counts = np.zeros(len(words))
    counts[rows["word"].to_numpy(int)] = rows["count"]
    return counts


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """`docs` with a column score (0 to 1); null and empty texts are scored as texts without words.

    Without a model (no labelled rows of both classes) every score is 0.  An
    existing column named score is replaced.
    """
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [shared.value.score(texts.iloc[at:at + CHUNK].tolist()) for at in range(0, len(texts), CHUNK)]
            yield pd.Series(np.concatenate([np.array([]), *parts]))

    return docs.withColumn("score", score("text"))


def toxicity_model(spark: SparkSession, tables_dir: str) -> ToxicityModel | None:
    """The model learnt outside fold 1 of 3: classes from at most 12,000 labelled documents, shared counts from all."""
    docs, learnable = read_table(spark, tables_dir, "documents"), fold(F.col("doc_id"), 3) != 1
    sample = labelled_sample(docs, read_table(spark, tables_dir, "labels"), "toxic", learnable, SAMPLE_ROWS)
    return fit_toxicity(sample, lambda words: count_continuations(docs.where(learnable), words))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document; held-out documents took no part in learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(spark, tables_dir))
    return scored.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "score",
                         (F.col("score") >= REJECT_AT).cast("int").alias("predicted"))
