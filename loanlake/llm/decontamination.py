"""Exact benchmark passages in training documents, through a positional inverted index.

The index is split by document: each task lists, for every term of the searched
passages, the positions where it stands in the task's documents.  A passage is
found by taking the positions of its rarest term, shifted by the term's offset,
and intersecting them with the positions of the next rarest terms in turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from loanlake.llm.tables import read_table, stored

WINDOW = 13
#: Passages are searched in blocks of this many bytes of text, so what each task holds is bounded.
BLOCK_BYTES = 8_000_000
#: Words of documents indexed at a time.
SHARD_WORDS = 1_000_000
_ANY = -2
#: Lower-cases A-Z and turns every ASCII character but letters and digits into a space.
_WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words_of(text: str | None) -> list[bytes]:
    """Lower-case runs of ASCII letters, digits and non-ASCII characters; null has none."""
    return (text or "").encode().translate(_WORD_BYTES).split()


@dataclass
class Passages:
    """Every window of the searched items as term numbers, padded with `_ANY`."""
    terms: dict[bytes, int]
    windows: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str]


def passages_of(items: list[tuple[str, str | None]], window: int) -> Passages:
    terms: dict[bytes, int] = {}
    seen: dict[tuple, None] = {}
    for at, (_, text) in enumerate(items):
        ids = [terms.setdefault(w, len(terms)) for w in words_of(text)]
        for start in range(max(len(ids) - window + 1, 1) if ids else 0):
            part = ids[start:start + window]
            seen[(at, len(part), *part, *[_ANY] * (window - len(part)))] = None
    rows = np.array(list(seen), dtype=np.int64).reshape(-1, window + 2)
    return Passages(terms, rows[:, 2:], rows[:, 1], rows[:, 0], [item_id for item_id, _ in items])


class Postings:
    """The positions of each term in a run of documents."""

    def __init__(self, tokens: np.ndarray, n_terms: int):
        self.tokens = tokens
        known = np.flatnonzero(tokens >= 0)
        self.positions = known[np.argsort(tokens[known], kind="stable")]
        self.counts = np.bincount(tokens[known], minlength=n_terms)
        self.starts = np.concatenate([[0], np.cumsum(self.counts)])

    def find(self, windows: np.ndarray, limit: int = 2_000_000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(window number, start position) of every occurrence, in portions of about `limit` candidates."""
        counts = np.where(windows == _ANY, np.iinfo(np.int64).max, self.counts[windows])
        possible = np.flatnonzero(counts.min(axis=1) > 0)
        rarest_first = np.argsort(counts[possible], axis=1, kind="stable")
        sizes = counts[possible].min(axis=1)
        portion = np.cumsum(sizes) // limit
        for number in np.unique(portion):
            chosen = np.flatnonzero(portion == number)
            row = np.repeat(chosen, sizes[chosen])
            nth = np.arange(len(row)) - np.repeat(np.cumsum(sizes[chosen]) - sizes[chosen], sizes[chosen])
            offset = rarest_first[row, 0]
            start = self.positions[self.starts[windows[possible[row], offset]] + nth] - offset
            row, start = row[start >= 0], start[start >= 0]
            for rank in range(1, windows.shape[1]):
                offset = rarest_first[row, rank]
                term, at = windows[possible[row], offset], start + offset
                there = (term == _ANY) | ((at < len(self.tokens)) &
                                          (self.tokens[np.minimum(at, len(self.tokens) - 1)] == term))
                row, start = row[there], start[there]
            yield possible[row], start


def _search(texts: list[str | None], passages: Passages) -> Iterator[tuple[int, list[int], list[str]]]:
    """(words, start and end of every hit run, found item ids) per text, in order."""
    at = 0
    while at < len(texts):
        documents, size = [], 0
        while at < len(texts) and (not documents or size < SHARD_WORDS):
            words = words_of(texts[at])
            documents.append(np.array([passages.terms.get(w, -1) for w in words] + [-1], dtype=np.int64))
            size += len(words) + 1
            at += 1
        ends = np.cumsum([len(d) for d in documents])
        edges = np.zeros(size + 1, dtype=np.int64)
        found: list[set[str]] = [set() for _ in documents]
        for window, start in Postings(np.concatenate(documents), len(passages.terms)).find(passages.windows):
            np.add.at(edges, start, 1)
            np.add.at(edges, start + passages.lengths[window], -1)
            pairs = np.unique(np.stack([np.searchsorted(ends, start, "right"), passages.items[window]]), axis=1)
            for document, item in pairs.T:
                found[document].add(passages.item_ids[item])
        hit = np.concatenate([[0], np.cumsum(edges[:-1]) > 0, [0]]).astype(np.int8)
        borders = np.flatnonzero(np.diff(hit))
        cuts = np.searchsorted(borders, ends - 1, "right")
        begin = 0
        for k, document in enumerate(documents):
            first = ends[k] - len(document)
            yield len(document) - 1, (borders[begin:cuts[k]] - first).tolist(), sorted(found[k])
            begin = cuts[k]


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """`docs` with n_words, hit_runs and item_ids; existing columns of those names are replaced.

    `items` has item_id and text.  An item matches where `window` of its words
    follow one another in a document; a shorter item must occur whole, and one
    without words never matches.  hit_runs lists the first word and the end of
    each run of matched words, item_ids the matched items as sorted strings (a
    null item_id as an empty string).  Items are read in blocks of bounded size,
    one pass over `docs` each.
    """
    docs = docs.drop("n_words", "hit_runs", "item_ids")
    blocks = _blocks(items)
    first = next(blocks)
    second = next(blocks, None)
    if second is None:
        return docs.withColumn("__found", _searching(docs, first, window)("text")) \
            .select(*docs.columns, "__found.n_words", "__found.hit_runs", "__found.item_ids")
    # Several passes: rows get a number that stays, and each pass stores only what it finds.
    numbered = stored(docs.withColumn("__row", F.monotonically_increasing_id()), "numbered")
    found = None
    for block in chain((first, second), blocks):
        hits = numbered.select("__row", _searching(docs, block, window)("text").alias("found")).select("__row", "found.*")
        hits = stored(hits if found is None else hits.where(F.size("hit_runs") > 0), "passages")
        found = hits if found is None else found.unionByName(hits)
    merged = found.groupBy("__row").agg(
        F.max("n_words").alias("n_words"), merge_runs(F.flatten(F.collect_list("hit_runs"))).alias("hit_runs"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
    return numbered.join(merged, "__row").select(*docs.columns, "n_words", "hit_runs", "item_ids")


def _blocks(items: DataFrame) -> Iterator[list[tuple[str, str | None]]]:
    """The items in blocks of bounded size; at least one block."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        if block and size + len(row[1] or "") > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row[0] or "", row[1]))
        size += len(row[1] or "")
    yield block


def _searching(docs: DataFrame, block: list[tuple[str, str | None]], window: int):
    """A function that searches texts for the passages of one block; each block needs one of its own."""
    shared = docs.sparkSession.sparkContext.broadcast(passages_of(block, window))

    @F.pandas_udf("n_words long, hit_runs array<long>, item_ids array<string>")
    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(list(_search(texts.tolist(), shared.value)), columns=["n_words", "hit_runs", "item_ids"])

    return search


@F.pandas_udf(ArrayType(LongType()))
def merge_runs(runs: pd.Series) -> pd.Series:
    """The union of runs, each given as start and end after one another."""
    def union(edges) -> list[int]:
        merged: list[int] = []
        for start, end in sorted(zip(edges[::2], edges[1::2])):
            if merged and start <= merged[-1]:
                merged[-1] = max(merged[-1], end)
            else:
                merged += [start, end]
        return merged
    return runs.map(union)


def mark_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """`find_passages` with n_hit and contaminated: at least a twentieth of the words are hit."""
    runs = F.col("hit_runs")
    signed = F.transform(runs, lambda edge, at: F.when(at % 2 == 0, -edge).otherwise(edge))
    found = find_passages(docs, items).withColumn("n_hit", F.aggregate(signed, F.lit(0).cast("long"), lambda a, b: a + b))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    marked = mark_contaminated(docs, read_table(spark, tables_dir, "benchmark"))
    return marked.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                         F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
                         "contaminated")
