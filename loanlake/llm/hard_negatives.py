"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Every vector is stored with its norm and its angles to a few reference directions.
By the triangle inequality, the angle between two vectors is at least the difference
and at most the sum of their angles to a direction.  That bounds the cosine, and with
the norms the score, of an anchor and a whole window of rows with like angles.  Only
windows whose bounds reach the scores still wanted are scored, in exact integers.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.llm.tables import stored

DIRECTIONS = 16
#: Rows that are bounded and scored together, and anchors that are searched in one pass over the rows.
WINDOW_ROWS, BLOCK_ANCHORS = 1024, 4096
#: Vectors whose integer norm reaches this take no part: their scores do not fit a long.
MAX_NORM = 2.0 ** 28
#: Widens angle bounds by more than the rounding of stored angles.
ANGLE_SLACK = 1e-5
_INDEX = "id long, label long, vector binary, norm double, angles binary"


def _directions(dimensions: int) -> np.ndarray:
    """Up to `DIRECTIONS` perpendicular unit vectors, one per row, the same in every run."""
    drawn = np.random.default_rng(11).normal(size=(dimensions, min(DIRECTIONS, dimensions)))
    return np.linalg.qr(drawn)[0].T


def index_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """The searchable form of `rows` (id, label, vector), stored, rows with like angles together.

    Every component x becomes floor(scale * x).  Left out are rows with a null id,
    label or vector and those with a null or non-finite component.  Rows that share an id
    count once.  Shorter vectors are filled up with zeros.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    valid = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite) \
        .select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<double>")).dropDuplicates(["id"])
    dimensions = max(1, rows.agg(F.max(F.size("vector"))).first()[0] or 1)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        directions = _directions(dimensions)
        for batch in batches:
            vectors = np.zeros((len(batch), dimensions))
            for at, values in enumerate(batch["vector"]):
                vectors[at, :len(values)] = values
            vectors = np.floor(scale * vectors)
            norm = np.sqrt((vectors ** 2).sum(axis=1))
            batch, vectors, norm = batch[norm < MAX_NORM], vectors[norm < MAX_NORM], norm[norm < MAX_NORM]
            angles = np.arccos(np.clip(vectors @ directions.T / np.maximum(norm, 1)[:, None], -1, 1))
            nearest = angles.argmin(axis=1) if len(angles) else np.zeros(0)
            order = np.lexsort((angles.min(axis=1, initial=9), nearest))
            yield pd.DataFrame({"id": batch["id"].to_numpy()[order], "label": batch["label"].to_numpy()[order],
                                "vector": [v.tobytes() for v in vectors.astype("<i4")[order]], "norm": norm[order],
                                "angles": [a.tobytes() for a in angles.astype("<f4")[order]]})

    return stored(valid.mapInPandas(build, _INDEX), "vectors")


def _matrix(values: pd.Series, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(values), kind).reshape(len(values), -1)


def score_bounds(angles: np.ndarray, norms: np.ndarray, window_angles: np.ndarray, window_norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The least and greatest score that each anchor can have with any row of a window."""
    low, high = window_angles.min(axis=0), window_angles.max(axis=0)
    nearest = np.maximum(np.maximum(low - angles, angles - high).max(axis=1, initial=0) - ANGLE_SLACK, 0)
    # Two angles to a direction that add up to more than half a turn leave the rest of the turn between the vectors.
    farthest = np.where((angles + low <= np.pi) & (angles + high >= np.pi), np.pi,
                        np.maximum(np.minimum(angles + low, 2 * np.pi - angles - low), np.minimum(angles + high, 2 * np.pi - angles - high)))
    farthest = np.minimum(farthest.min(axis=1, initial=np.pi) + ANGLE_SLACK, np.pi)
    products = np.stack([norms * window_norms.min(), norms * window_norms.max()])
    margin = 1 + 1e-9 * products[1]
    return (np.cos(farthest) * products).min(axis=0) - margin, (np.cos(nearest) * products).max(axis=0) + margin


@dataclass
class Wanted:
    """What to search: per request the number of its anchor, the allowed scores, and whether labels must be equal."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray
    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    size: int


@dataclass
class Best:
    """The best rows found so far for each request: higher scores first, then smaller ids."""

    wanted: Wanted
    request: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    score: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    row: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def __post_init__(self):
        self.least = self.wanted.low.copy()

    def search(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, norms: np.ndarray, angles: np.ndarray) -> None:
        """Score one window of rows where its bounds overlap the scores that are still wanted."""
        w = self.wanted
        lowest, highest = score_bounds(w.angles, w.norms, angles, norms)
        open_requests = np.flatnonzero((highest[w.anchor] >= self.least) & (lowest[w.anchor] <= w.high))
        if not len(open_requests):
            return
        anchors, place = np.unique(w.anchor[open_requests], return_inverse=True)
        exact_in_doubles = w.norms.max() * norms.max() < 2.0 ** 52
        kind = np.float64 if exact_in_doubles else np.int64
        scores = (w.vectors[anchors].astype(kind) @ vectors.T.astype(kind)).astype(np.int64)
        labels_fit = (w.labels[anchors][:, None] == labels) == w.same_label
        fits = (labels_fit & (w.ids[anchors][:, None] != ids))[place]
        scores = scores[place]
        fits &= (scores >= self.least[open_requests][:, None]) & (scores <= w.high[open_requests][:, None])
        request, column = np.nonzero(fits)
        self.merge(open_requests[request], scores[request, column], ids[column])

    def merge(self, request: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        if not len(request):
            return
        request, score, row = np.r_[self.request, request], np.r_[self.score, score], np.r_[self.row, row]
        order = np.lexsort((row, -score, request))
        request, score, row = request[order], score[order], row[order]
        rank = np.arange(len(request)) - np.searchsorted(request, request)
        kept = rank < self.wanted.size
        last = rank == self.wanted.size - 1
        self.least[request[last]] = score[last]
        self.request, self.score, self.row = request[kept], score[kept], row[kept]


def best_rows(index: DataFrame, wanted: Wanted) -> DataFrame:
    """(request, score, row, rank) of the best `wanted.size` indexed rows for each request."""
    shared, step = index.sparkSession.sparkContext.broadcast(wanted), WINDOW_ROWS

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(shared.value)
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.iloc[at:at + step]
                best.search(part["id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"], "<i4"),
                            part["norm"].to_numpy(), _matrix(part["angles"], "<f4").astype(float))
        yield pd.DataFrame({"request": best.request, "score": best.score, "row": best.row})

    found = index.mapInPandas(search, "request long, score long, row long")
    order = Window.partitionBy("request").orderBy(F.desc("score"), "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= wanted.size)


def mine_hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                        low_percent: int = 30, high_percent: int = 90) -> DataFrame:
    """Hard negatives for each anchor and each of its nearest rows of the same label.

    `rows` has id, label and vector (see `index_vectors` for what is left out);
    `is_anchor` is a condition on id and label.  For a positive of score p the negatives are
    the best rows of other labels whose score is between `low_percent` and
    `high_percent` of p, bounds included.  Ties go to the smaller id.  Anchors are taken in blocks of
    bounded size, two passes over the stored rows each.
    """
    index = index_vectors(rows)
    anchors = index.where(is_anchor)
    blocks, results = anchors.count() // BLOCK_ANCHORS + 1, []
    for block in range(blocks):
        # About BLOCK_ANCHORS rows of one vector each.
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas().sort_values("id", ignore_index=True)
        if not len(chosen):
            continue
        known = (chosen["id"].to_numpy(), chosen["label"].to_numpy(), _matrix(chosen["vector"], "<i4"),
                 chosen["norm"].to_numpy(), _matrix(chosen["angles"], "<f4").astype(float))
        each = np.arange(len(chosen))
        limits = np.full(len(chosen), 2 ** 62)
        # At most `positives` rows per anchor of the block.
        near = best_rows(index, Wanted(*known, each, -limits, limits, True, positives)).toPandas() \
            .sort_values(["request", "rank"], ignore_index=True)
        if not len(near):
            continue
        score = near["score"].to_numpy()
        asked = Wanted(*known, near["request"].to_numpy(), -(-low_percent * score // 100), high_percent * score // 100, False, negatives)
        pairs = near.assign(anchor_id=known[0][near["request"]], pair=near.index)[["pair", "anchor_id", "row", "score"]]
        pairs = index.sparkSession.createDataFrame(pairs, "pair long, anchor_id long, positive_id long, positive_score long")
        results.append(stored(best_rows(index, asked).join(F.broadcast(pairs), F.col("request") == F.col("pair")).select(
            "anchor_id", "positive_id", "rank", F.col("row").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "negatives"))
    if not results:
        return index.sparkSession.createDataFrame(
            [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    result = results[0]
    for part in results[1:]:
        result = result.unionByName(part)
    return result


def embedded_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for the rows of `embeddings` (vec_id, label, embedding) whose id is divisible by 100."""
    rows = embeddings.select(F.col("vec_id").alias("id"), "label", F.col("embedding").alias("vector"))
    return mine_hard_negatives(rows, F.col("id") % 100 == 0)
