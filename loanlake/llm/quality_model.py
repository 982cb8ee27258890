"""Document quality by attention-based multiple-instance learning.

A document is a bag of passages and only the bag has a label.  Each passage is
encoded, a gated attention layer weighs the passages, and the weighted mean of
their encodings is scored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.labelled import labelled_sample
from loanlake.llm.tables import fold, read_table

PASSAGE_WORDS = 32
SYMBOLS = "#*$%&|<>!?.,;:@/\\{}[]()=_-\"'"
SAMPLE_ROWS = 6000
KEEP_AT = 0.3


def encode_passages(text: str | None) -> np.ndarray:
    """One row of character, word and repetition shares per passage of 32 words.

    A text without words has one passage.
    """
    words = (text or "").split()
    seen: Counter = Counter()
    rows = []
    for at in range(0, max(len(words), 1), PASSAGE_WORDS):
        passage = words[at:at + PASSAGE_WORDS]
        joined = "".join(passage)
        n, chars = max(len(passage), 1), max(len(joined), 1)
        counts = Counter(joined)
        triples = list(zip(passage, passage[1:], passage[2:]))
        repeated = sum(seen[t] > 0 for t in triples)
        seen.update(triples)
        rows.append([
            *(counts[s] / n for s in SYMBOLS),
            sum(map(str.isupper, joined)) / chars, sum(map(str.isdigit, joined)) / chars,
            sum(map(str.isalpha, joined)) / chars, min(len(joined) / n, 40) / 10,
            len(set(passage)) / n, repeated / max(len(triples), 1),
            sum(len(w) == 1 for w in passage) / n, sum(len(w) <= 3 for w in passage) / n,
            min(len(words), 1000) / 1000, float(not words)])
    return np.sqrt(np.array(rows))


@dataclass
class QualityModel:
    centre: np.ndarray
    spread: np.ndarray
    weights: dict[str, np.ndarray]

    def forward(self, passages: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Scores of the bags that begin at `starts` in the (standardised) passages."""
        w = self.weights
        encoded = np.tanh(passages @ w["encode"] + w["encode_bias"])
        content, gate = np.tanh(encoded @ w["content"]), 1 / (1 + np.exp(-(encoded @ w["gate"])))
        raw = np.exp(np.clip((content * gate) @ w["attend"], -20, 20))
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(passages))))
        attention = raw / np.add.reduceat(raw, starts)[bag]
        pooled = np.add.reduceat(encoded * attention[:, None], starts)
        score = 1 / (1 + np.exp(-np.clip(pooled @ w["score"] + w["score_bias"], -30, 30)))
        return {"encoded": encoded, "content": content, "gate": gate, "attention": attention,
                "bag": bag, "pooled": pooled, "score": score}

    def score(self, text: str | None) -> float:
        passages = (encode_passages(text) - self.centre) / self.spread
        return float(self.forward(np.clip(passages, -8, 8), np.array([0]))["score"][0])


def _gradients(model: QualityModel, x: np.ndarray, starts: np.ndarray, y: np.ndarray,
               bag_weights: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the weighted log loss with respect to every weight."""
    w, f = model.weights, model.forward(x, starts)
    error = (f["score"] - y) * bag_weights
    on_pooled = np.outer(error, w["score"])[f["bag"]]
    a, h, t, g = f["attention"], f["encoded"], f["content"], f["gate"]
    on_attention = (on_pooled * h).sum(axis=1)
    mean = np.add.reduceat(on_attention * a, starts)[f["bag"]]
    on_logit = a * (on_attention - mean)
    on_content = on_logit[:, None] * w["attend"] * g * (1 - t * t)
    on_gate = on_logit[:, None] * w["attend"] * t * g * (1 - g)
    on_encoded = (on_pooled * a[:, None] + on_content @ w["content"].T + on_gate @ w["gate"].T) * (1 - h * h)
    return {"encode": x.T @ on_encoded, "encode_bias": on_encoded.sum(axis=0),
            "content": h.T @ on_content, "gate": h.T @ on_gate, "attend": (t * g).T @ on_logit,
            "score": f["pooled"].T @ error, "score_bias": error.sum()}


def fit_quality(sample: pd.DataFrame, steps: int = 400, width: int = 16) -> QualityModel | None:
    """Fit on columns text and label (1 is good); None if a class is missing."""
    if sample["label"].nunique() < 2:
        return None
    bags = [encode_passages(t) for t in sample["text"]]
    x, sizes = np.concatenate(bags), np.array([len(b) for b in bags])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    y = sample["label"].to_numpy(dtype=float)
    rng = np.random.default_rng(11)
    centre, spread = x.mean(axis=0), x.std(axis=0) + 0.05
    model = QualityModel(centre, spread, {
        "encode": rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], width)), "encode_bias": np.zeros(width),
        "content": rng.normal(0, 0.25, (width, 8)), "gate": rng.normal(0, 0.25, (width, 8)),
        "attend": rng.normal(0, 0.25, 8), "score": rng.normal(0, 0.25, width), "score_bias": np.zeros(())})
    x = np.clip((x - centre) / spread, -8, 8)
    # Both classes weigh the same, however many rows each has.
    bag_weights = np.where(y == 1, 0.5 / (y == 1).sum(), 0.5 / (y == 0).sum())
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for step in range(1, steps + 1):
        for name, slope in _gradients(model, x, starts, y, bag_weights).items():
            slope = slope + 1e-4 * model.weights[name]
            first[name] = 0.9 * first[name] + 0.1 * slope
            second[name] = 0.99 * second[name] + 0.01 * slope * slope
            model.weights[name] = model.weights[name] - 0.02 * (first[name] / (1 - 0.9 ** step)) / (
                np.sqrt(second[name] / (1 - 0.99 ** step)) + 1e-8)
    return model


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """`docs` with a column score (0 to 1, higher is better); null text is scored as empty.

    Without a model (no labelled rows of both classes) every score is 1.  An
    existing column named score is replaced.
    """
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(1.0))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(shared.value.score).astype(float)

    return docs.withColumn("score", score("text"))


def quality_model(spark: SparkSession, tables_dir: str) -> QualityModel | None:
    """The model learnt from labelled documents outside fold 0 of 5, at most 6,000."""
    return fit_quality(labelled_sample(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), "quality",
        fold(F.col("doc_id"), 5) != 0, SAMPLE_ROWS))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document; held-out documents took no part in learning."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, quality_model(spark, tables_dir))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= KEEP_AT).cast("int").alias("predicted"))
