"""Packing documents into training sequences by cutting-stock column generation.

Sequences are stock of fixed length and pieces of documents the ordered cuts.
A linear program over cutting patterns is solved on the histogram of piece
lengths; a knapsack over the dual prices finds each better pattern.  Rounded
patterns are then filled with the ranked pieces of each length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.llm.tables import read_table, stored, tokenizer_file

CAPACITY = 4096
#: Piece lengths are planned in steps of this many tokens.
GRAIN = 32
#: The program stops within this share of the fewest sequences possible.
TOLERANCE = 0.01
#: It also stops after so many exchanges of patterns; any set of patterns places every piece.
EXCHANGES = 1000
KNOWN_WORDS = 1_000_000
#: Documents encoded at a time, and new words joined for the tokenizer.
BATCH, JOINED_WORDS = 1000, 512


def _best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of sizes within the capacity, by dynamic programming."""
    best, choice = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        fitting = np.searchsorted(sizes, room, "right")
        best[room] = best[room - 1]
        if fitting:
            values = prices[:fitting] + best[room - sizes[:fitting]]
            top = int(values.argmax())
            if values[top] > best[room]:
                best[room], choice[room] = values[top], top
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if choice[room] < 0:
            room -= 1
        else:
            pattern[choice[room]] += 1
            room -= sizes[choice[room]]
    return best[capacity], pattern


def plan_patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> list[tuple[int, np.ndarray]]:
    """(times, pieces per size) patterns that together use every piece exactly once.

    `sizes` are distinct, ascending and at most `capacity`; `demand` is positive.
    """
    if not len(sizes):
        return []
    basis, inverse = np.diag((capacity // sizes).astype(float)), np.diag(1 / (capacity // sizes))
    fewest = sizes @ demand / capacity
    # Equal ratios would let the exchange of patterns go round in circles for ever; uneven demands have none.
    uneven = demand * (1 + 1e-3 * np.random.default_rng(5).random(len(sizes)))
    for _ in range(EXCHANGES):
        uses = np.maximum(inverse @ uneven, 0)
        value, pattern = _best_pattern(sizes, inverse.sum(axis=0), capacity)
        fewest = max(fewest, uses.sum() / value)
        if value <= 1 + 1e-9 or uses.sum() <= (1 + TOLERANCE) * fewest:
            break
        change = inverse @ pattern
        ratio = np.full(len(uses), np.inf)
        ratio[change > 1e-9] = uses[change > 1e-9] / change[change > 1e-9]
        out = ratio.argmin()
        basis[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    left, plan = demand.astype(np.int64), []
    for times, pattern in sorted(zip(uses, basis.T), key=lambda p: -p[0]):
        pattern = pattern.round().astype(np.int64)
        times = min(int(times + 1e-6), int((left[pattern > 0] // pattern[pattern > 0]).min()))
        if times:
            plan.append((times, pattern))
            left = left - times * pattern
    # What rounding down leaves is less than one sequence per pattern: fill each with the largest that fit.
    while left.any():
        pattern, room = np.zeros_like(left), capacity
        for k in range(len(sizes) - 1, -1, -1):
            pattern[k] = min(left[k], room // sizes[k])
            room -= pattern[k] * sizes[k]
        plan.append((1, pattern))
        left = left - pattern
    return plan


#: Words of letters that stay letters of one code point each, however they are normalised, and the punctuation after them.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#*$%&]*)")


def for_letters(tokenizer):
    """A tokenizer with the same model for lower-case letters between spaces and full stops.

    Such words need no normalising and have no borders inside, which is most of a tokenizer's work.
    """
    from tokenizers import Tokenizer, pre_tokenizers
    light = Tokenizer(tokenizer.model)
    light.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return light


def encode_by_word(tokenizer, texts: list[str], known: dict[str, bytes], light=None) -> list[bytes]:
    """The ids of each text (little-endian, 4 bytes each), for a lower-casing byte-level tokenizer that drops
    white space, never joins words across it, and keeps letters and punctuation apart.

    `known` keeps the ids of words between calls and is emptied when it is large.  `light`, as from
    `for_letters`, gives the same ids for plain words in less time.
    """
    if len(known) > KNOWN_WORDS:
        known.clear()
    known[""] = b""
    split = [text.replace("\n", " ").split(" ") for text in texts]
    # Words that differ in case or closing punctuation share the ids of their letters.
    letters, others, parts = set(), set(), []
    for word in set().union(*split).difference(known):
        plain = _PLAIN.fullmatch(word)
        if plain:
            start, end = plain[1].lower(), plain[2]
            letters.add(start)
            if end:
                others.add(end)
            if end or start != word:
                parts.append((word, start, end))
        else:
            others.add(word)
    letters, others = list(letters.difference(known)), list(others.difference(known))
    known.update(zip(letters, _encode_letters(light or tokenizer, letters)))
    encoded = tokenizer.encode_batch_fast(others, add_special_tokens=False)
    known.update(zip(others, (np.array(e.ids, dtype="<u4").tobytes() for e in encoded)))
    known.update((word, known[start] + known[end]) for word, start, end in parts)
    return [b"".join(map(known.__getitem__, words)) for words in split]


def _encode_letters(tokenizer, words: list[str]) -> Iterator[bytes]:
    """The ids of each of `words`, which are lower-case letters only.

    A text of many words is encoded in half the time of its single words; a full stop, which has an id of its own, tells them apart.
    """
    (stop,) = tokenizer.encode(".", add_special_tokens=False).ids
    texts = [" . ".join(words[at:at + JOINED_WORDS]) for at in range(0, len(words), JOINED_WORDS)]
    for encoded in tokenizer.encode_batch_fast(texts, add_special_tokens=False):
        ids = np.array(encoded.ids, dtype="<u4")
        stops, ids = (4 * np.flatnonzero(ids == stop)).tolist(), ids.tobytes()
        yield from (ids[start:end] for start, end in zip([0, *(at + 4 for at in stops)], [*stops, len(ids)]))


#: The ids of words by tokenizer file, kept as long as a Python worker lives.
_KNOWN: dict[str, dict[str, bytes]] = {}


def cut_documents(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document's token ids, cut every `capacity` tokens, with `end_id` last.

    `docs` has doc_id and text; a null text is empty, and every row is a document
    of its own.  Short pieces that follow one another are bundled.  task, size and
    nth number the bundles of each planned size, and at orders the pieces of a bundle.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one task per core
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(tokenizer_path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        light, known, end = for_letters(tokenizer), _KNOWN.setdefault(tokenizer_path, {}), np.array([end_id], dtype="<u4").tobytes()
        bundles = Bundles(TaskContext.get().partitionId(), capacity)
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part, rows = batch.iloc[at:at + BATCH], []
                for doc_id, encoded in zip(part["doc_id"], encode_by_word(tokenizer, part["text"].tolist(), known, light)):
                    ids = encoded + end
                    for start in range(0, len(ids), 4 * capacity):
                        piece = ids[start:start + 4 * capacity]
                        rows += bundles.add((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
                yield pd.DataFrame(rows, columns=names)
        yield pd.DataFrame(bundles.close(), columns=names)

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "task", "size", "nth", "at"]
    texts = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    pieces = texts.mapInPandas(cut, "doc_id string, " + ", ".join(f"{n} long" for n in names[1:]))
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


class Bundles:
    """Gathers short pieces of a task into bundles, which are placed whole, so that planning in steps wastes little."""

    def __init__(self, task: int, capacity: int):
        self.task, self.short, self.full = task, capacity // 8, capacity // 4
        self.waiting, self.length = [], 0
        self.seen = np.zeros(capacity // GRAIN + 2, dtype=np.int64)

    def add(self, piece: tuple) -> list[tuple]:
        """The finished rows once `piece` (with its length third) is taken in."""
        if piece[2] > self.short:
            return self._numbered([piece], piece[2])
        done = self.close() if self.length + piece[2] > self.full else []
        self.waiting.append(piece)
        self.length += piece[2]
        return done

    def close(self) -> list[tuple]:
        pieces, length = self.waiting, self.length
        self.waiting, self.length = [], 0
        return self._numbered(pieces, length) if pieces else []

    def _numbered(self, pieces: list[tuple], length: int) -> list[tuple]:
        size = -(-length // GRAIN)
        self.seen[size] += 1
        return [(*piece, self.task, size, self.seen[size] - 1, at) for at, piece in enumerate(pieces)]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """`pieces` (as from `cut_documents`) with sequence_id and offset.

    Every piece is placed once, the lengths in a sequence add up to at most
    `capacity`, and offsets run from 0 without gaps.
    """
    pieces = stored(pieces, "pieces")
    per_task = stored(pieces.groupBy("task", "size").agg((F.max("nth") + 1).alias("n")), "piece-counts")
    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "size", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    # One row per planned size: at most capacity / GRAIN.
    histogram = per_task.groupBy("size").agg(F.sum("n").alias("n")).orderBy("size").toPandas()
    plan = plan_patterns(histogram["size"].to_numpy(dtype=np.int64), histogram["n"].to_numpy(dtype=float),
                         capacity // GRAIN)
    first_sequence = np.cumsum([0, *(times for times, _ in plan)])
    slots = {}
    for k, size in enumerate(histogram["size"]):
        used = [(times * p[k], p[k], first) for (times, p), first in zip(plan, first_sequence) if p[k]]
        totals, each, first = (np.array(c, dtype=np.int64) for c in zip(*used))
        slots[int(size)] = (np.cumsum(totals) - totals, each, first)

    @F.pandas_udf("long")
    def sequence(sizes: pd.Series, ranks: pd.Series) -> pd.Series:
        result = np.zeros(len(sizes), dtype=np.int64)
        for size in sizes.unique():
            rows = np.flatnonzero(sizes == size)
            starts, each, first = slots[int(size)]
            rank = ranks.to_numpy()[rows]
            at = np.searchsorted(starts, rank, "right") - 1
            result[rows] = first[at] + (rank - starts[at]) // each[at]
        return pd.Series(result)

    placed = pieces.join(before, ["task", "size"]).withColumn("sequence_id", sequence("size", F.col("nth") + F.col("before")))
    in_sequence = Window.partitionBy("sequence_id").orderBy(F.desc("size"), "task", "nth", "at")
    ends = F.sum("length").over(in_sequence.rowsBetween(Window.unboundedPreceding, 0))
    return placed.withColumn("offset", ends - F.col("length")).drop("task", "size", "nth", "at", "before")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return pack_texts(read_table(spark, tables_dir, "documents"))


def pack_texts(docs: DataFrame) -> DataFrame:
    """The packed pieces of `docs`, each document ending in id 2."""
    pieces = cut_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pack(pieces).select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
