"""Collocations: phrases of two or three words that occur together far more often than apart.

Each task counts phrases in a trie of word numbers whose leaves are hash
containers.  A container that grows too large bursts into several at word borders;
when all together hold too much, the largest subtrees leave the task as sorted
runs, which a shuffle by phrase prefix merges.  All phrases are first counted by
hash alone, which takes three bytes each in a shuffle.  The frequent ones are marked in a
bit table of fixed size, and only phrases that it holds are then counted in full: the table
may let a rare phrase through but never stops a frequent one.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from operator import add

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.llm.hashing import mix
from loanlake.llm.tables import read_table, stored

MIN_COUNT = 10
#: A phrase is dropped if a longer one makes up this share of its occurrences, in percent.
INSIDE_PERCENT = 50
TOP = 2000
#: Words counted at a time, entries of a container before it bursts, and entries of a task before it spills.
SLICE, BURST, HELD = 500_000, 50_000, 1_500_000
#: Bits of a word's number in a phrase code; three words fill 63 bits.
WORD_BITS = 21
#: The bit table of frequent phrases has 2 ** FILTER_BITS bits, 8 MB.
FILTER_BITS = 26
#: A phrase is first counted by a short hash: the number of a part, and three bytes that tell phrases apart there.
PART_BITS, REST_BITS = 14, 24
_RUN = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])
#: Lower-cases A-Z and turns every character that ends a piece into a full stop.
_PIECE_BYTES = bytes(46 if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256)).lower()


class Words:
    """Numbers of (group, word) pairs, from 1 on; 0 is the border between pieces."""

    def __init__(self):
        self.clear()

    def clear(self) -> None:
        self.numbers: dict[str, dict[bytes, int]] = {}
        self.groups, self.words = [""], [b""]

    def read(self, group: str, words: list[bytes]) -> np.ndarray:
        known = self.numbers.setdefault(group, {b".": 0})
        new = set(words).difference(known)
        known.update(zip(new, range(len(self.words), len(self.words) + len(new))))
        self.words.extend(new)
        self.groups.extend([group] * len(new))
        return np.fromiter(map(known.__getitem__, words), np.int64, len(words))

    def keep(self, kept: np.ndarray) -> np.ndarray:
        """Forget those of the last `len(kept)` words that are not kept, and give the new number of every word.

        A forgotten word gets the number of a border, as no phrase may hold it.
        """
        since = len(self.words) - len(kept)
        place = np.r_[np.arange(since), np.where(kept, since + np.cumsum(kept) - 1, 0)]
        latest = list(zip(self.groups[since:], self.words[since:], place[since:].tolist()))
        del self.groups[since:], self.words[since:]
        for group, word, number in latest:
            if number:
                self.numbers[group][word] = number
                self.groups.append(group)
                self.words.append(word)
            else:
                del self.numbers[group][word]
        return place


class PhraseTrie:
    """Counts by phrase code; its leaves, in order, are hash containers that each start at a word border."""

    def __init__(self):
        self.starts, self.containers, self.held = np.zeros(1, np.int64), [{}], 0

    def add(self, codes: np.ndarray, counts: np.ndarray) -> None:
        """Add counts of distinct codes in ascending order."""
        cuts = np.searchsorted(codes, self.starts[1:])
        parts = zip(np.r_[0, cuts], np.r_[cuts, len(codes)])
        for container, (a, b) in zip(self.containers, parts):
            before, added = len(container), codes[a:b].tolist()
            sums = map(add, map(container.get, added, repeat(0)), counts[a:b].tolist())
            container.update(zip(added, sums))
            self.held += len(container) - before
        for at in range(len(self.containers) - 1, -1, -1):
            if len(self.containers[at]) > BURST:
                self.burst(at)

    def burst(self, at: int) -> None:
        """Deal a container to smaller ones that start where the first word changes, or else the second or third."""
        full = self.containers[at]
        codes = np.sort(np.fromiter(full, np.int64, len(full)))
        for shift in (2 * WORD_BITS, WORD_BITS, 0):
            borders = np.unique(codes[::BURST // 2] >> shift << shift)
            borders = borders[borders > codes[0]]
            if len(borders):
                parts = np.split(codes, np.searchsorted(codes, borders))
                self.containers[at:at + 1] = [dict(zip(part, map(full.get, part))) for part in map(np.ndarray.tolist, parts)]
                self.starts = np.insert(self.starts, at + 1, borders)
                return

    def spill(self, keep: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Empty the largest containers, each as a sorted run, until at most `keep` entries are held."""
        for at in sorted(range(len(self.containers)), key=lambda i: -len(self.containers[i])):
            if self.held <= keep:
                return
            container, self.containers[at] = self.containers[at], {}
            self.held -= len(container)
            codes = np.fromiter(container.keys(), np.int64, len(container))
            order = np.argsort(codes)
            yield codes[order], np.fromiter(container.values(), np.int64, len(container))[order]


def _phrase_hashes(hashes: list[np.ndarray]) -> np.ndarray:
    """One hash per phrase, from the hashes of its words in order."""
    phrase = np.zeros(len(hashes[0]), np.uint64)
    for part in hashes:
        phrase = mix(phrase ^ part)
    return phrase


def _word_hashes(groups: list[str], words: list[bytes]) -> np.ndarray:
    return pd.util.hash_array(np.array(words, dtype=object)) ^ pd.util.hash_array(np.array(groups, dtype=object))


def _slices(batches: Iterator[pa.RecordBatch], words: Words, overlap: int,
            totals: Counter) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(word numbers, whether a phrase may start there) of about `SLICE` words each.

    A long text is cut; a part also holds the first words of the next one, so that no phrase is lost.
    Adds the number of words per group to `totals`.
    """
    ids, starts, size = [], [], 0
    for batch in batches:
        for group, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            found = (text.as_py() or "").encode().translate(_PIECE_BYTES).replace(b".", b" . ").split()
            totals[group] += len(found) - found.count(b".")
            for at in range(0, len(found), SLICE):
                part = found[at:at + SLICE + overlap]
                ids += [words.read(group, part), np.zeros(1, np.int64)]
                starts += [np.arange(len(part) + 1) < SLICE]
                size += len(part)
                if size >= SLICE:
                    yield np.concatenate(ids), np.concatenate(starts)
                    ids, starts, size = [], [], 0
    if ids:
        yield np.concatenate(ids), np.concatenate(starts)


def _phrases(ids: np.ndarray, starts: np.ndarray, length: int) -> list[np.ndarray]:
    """The first, second, ... word numbers of all phrases of `length` words that may start where they do."""
    padded = np.r_[ids, np.zeros(length, np.int64)]
    shifted = [padded[k:k + len(ids)] for k in range(length)]
    at = np.flatnonzero(np.logical_and.reduce([starts, *(s > 0 for s in shifted)]))
    return [s[at] for s in shifted]


def hashed_phrases(batches: Iterator[pa.RecordBatch], max_words: int, min_count: int) -> Iterator[pa.RecordBatch]:
    """(part, rests) of the phrases of up to `max_words` words in the rows (lang, text) of one task.

    `rests` holds the last three bytes of each phrase's short hash, once per occurrence but at most
    `min_count` times, after which the phrase is known to be frequent.
    """
    words, held = Words(), []

    def packed() -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(held), return_counts=True)
        found = np.repeat(found, np.minimum(n, min_count))
        part = (found >> np.uint64(REST_BITS)).astype(np.int32)
        first = np.flatnonzero(np.r_[len(part) > 0, part[1:] != part[:-1]][:len(part)])
        rests = np.ascontiguousarray(found.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :3])
        ends = (3 * np.r_[first, len(found)]).astype(np.int32)
        return pa.RecordBatch.from_arrays([pa.array(part[first]), pa.Array.from_buffers(
            pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(rests)])], ["part", "rests"])

    for ids, starts in _slices(batches, words, max_words - 1, Counter()):
        hashes = _word_hashes(words.groups, words.words)
        words.clear()
        for length in range(1, max_words + 1):
            held.append(_phrase_hashes([hashes[i] for i in _phrases(ids, starts, length)]) >> np.uint64(64 - PART_BITS - REST_BITS))
        if sum(map(len, held)) > 8 * SLICE:
            yield packed()
            held = []
    if held:
        yield packed()


def frequent_places(batches: Iterator[pa.RecordBatch], min_count: int) -> Iterator[pa.RecordBatch]:
    """(at, bits): the 64-bit words of the bit table that have frequent phrases.

    The rows (part, rests) are sorted by part, and all rows of a part are in one task.
    """
    def marked(found: np.ndarray) -> pa.RecordBatch:
        found, n = np.unique(found, return_counts=True)
        place = found[n >= min_count] >> PART_BITS + REST_BITS - FILTER_BITS
        at, first = np.unique(place >> 6, return_index=True)
        bits = np.bitwise_or.reduceat(1 << (place & 63), first) if len(at) else at
        return pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(bits)], ["at", "bits"])

    held = []
    for batch in batches:
        if not len(batch):
            continue
        part, rests = batch.column(0).to_numpy(), batch.column(1)
        sizes = pc.binary_length(rests).to_numpy() // 3
        rest = np.frombuffer(b"".join(rests.to_pylist()), np.uint8).reshape(-1, 3).astype(np.int64)
        found = np.repeat(part.astype(np.int64) << REST_BITS, sizes) | rest[:, 0] | rest[:, 1] << 8 | rest[:, 2] << 16
        # The next batch may go on with the last part.
        done = sizes[:np.searchsorted(part, part[-1])].sum()
        if held and (done or part[0] != held[-1][-1] >> REST_BITS):
            yield marked(np.concatenate([*held, found[:done]]))
            held = []
        elif done:
            yield marked(found[:done])
        held.append(found[done:])
    if held:
        yield marked(np.concatenate(held))


def _known(numbers: list[np.ndarray], table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether `table` has each phrase."""
    place = _phrase_hashes([hashes[n] for n in numbers]) >> np.uint64(64 - FILTER_BITS)
    return table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def phrase_runs(batches: Iterator[pa.RecordBatch], max_words: int, table: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sorted runs of (lang, phrase, n) for the rows (lang, text) of one task, of phrases that `table` lets through.

    An empty phrase counts all words of a language.
    """
    words, trie, totals, hashes = Words(), PhraseTrie(), Counter(), np.zeros(1, np.uint64)

    def spilled(keep: int) -> Iterator[pa.RecordBatch]:
        if trie.held <= keep:
            return
        names, langs = pa.array(words.words, pa.binary()).cast(pa.string()), pa.array(words.groups)
        for codes, counts in trie.spill(keep):
            parts = [codes >> WORD_BITS * k & (1 << WORD_BITS) - 1 for k in (2, 1, 0)]
            phrase = names.take(pa.array(parts[0]))
            for part in parts[1:]:
                longer = pc.binary_join_element_wise(phrase, names.take(pa.array(part)), " ")
                phrase = pc.if_else(pa.array(part > 0), longer, phrase)
            yield pa.RecordBatch.from_arrays([langs.take(pa.array(parts[0])), phrase, pa.array(counts)], schema=_RUN)

    for ids, starts in _slices(batches, words, max_words - 1, totals):
        # A rare word is in no frequent phrase, so only the frequent ones are remembered.
        new = _word_hashes(words.groups[len(hashes):], words.words[len(hashes):])
        frequent = _known([np.arange(len(new))], table, new)
        hashes, ids = np.r_[hashes, new[frequent]], words.keep(frequent)[ids]
        codes = []
        for length in range(1, max_words + 1):
            numbers = _phrases(ids, starts, length)
            kept = _known(numbers, table, hashes)
            codes.append(sum(n[kept] << WORD_BITS * (2 - k) for k, n in enumerate(numbers)))
        trie.add(*np.unique(np.concatenate(codes), return_counts=True))
        # The next slice may bring so many new words; their numbers must fit a phrase code.
        full = len(words.words) + 2 * SLICE + 100 > 1 << WORD_BITS
        yield from spilled(0 if full else HELD)
        if full:
            words.clear()
            hashes = hashes[:1]
    yield from spilled(0)
    yield pa.RecordBatch.from_pydict({"lang": list(totals), "phrase": [""] * len(totals), "n": list(totals.values())}, _RUN)


def frequent_table(texts: DataFrame, max_words: int, min_count: int) -> np.ndarray:
    """A bit table of the hashes of all phrases of `texts` (lang, text) that occur `min_count` times.

    Its size is fixed, whatever their number.
    """
    hashed = texts.select("lang", "text").mapInArrow(lambda batches: hashed_phrases(batches, max_words, min_count),
                                                     "part int, rests binary")
    places = hashed.repartition("part").sortWithinPartitions("part") \
        .mapInArrow(lambda batches: frequent_places(batches, min_count), "at int, bits long")
    table = np.zeros(1 << FILTER_BITS - 6, "<i8")
    for batch in places.toArrow().to_batches():
        table[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    return table.view(np.uint8)


def count_phrases(texts: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """(lang, phrase, n) of the phrases of up to `max_words` words that occur at least `min_count` times.

    `texts` has lang and text without nulls.  An empty phrase stands for the number of all words.
    """
    table = texts.sparkSession.sparkContext.broadcast(frequent_table(texts, max_words, min_count))
    runs = texts.select("lang", "text").mapInArrow(lambda batches: phrase_runs(batches, max_words, table.value),
                                                   "lang string, phrase string, n long")
    # Grouping by the prefix as well lets the sums use the same partitions; it is not moved itself.
    prefix = F.xxhash64("lang", F.substring_index("phrase", " ", 2))
    counts = runs.repartition(prefix).withColumn("prefix", prefix).groupBy("prefix", "lang", "phrase").agg(F.sum("n").alias("n")).drop("prefix")
    return counts.where((F.col("n") >= min_count) | (F.col("phrase") == ""))


def mine_collocations(docs: DataFrame, max_words: int = 3, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The best `top` phrases of 2 to `max_words` (2 or 3) words per language.

    Words are runs without spaces and tabs, A-Z lower-cased, in pieces that end at
    punctuation or a line end.  A phrase that occurs `a` >= `min_count` times is
    cut in two where floor(1,000,000 a a / (l r)) is lowest, with l and r the
    counts of both parts.  Phrases that mostly occur inside a longer one are left out.
    A null text has no words; a null lang counts as `und`.
    Returns lang, rank, phrase, a, l, r, n (all words of the language) and score.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    length = F.size(F.split("phrase", " "))
    counts = stored(count_phrases(texts, max_words, min_count), "phrases")
    parts = F.split("phrase", " ")
    several = counts.where(length > 1).withColumnRenamed("n", "a")

    def piece(start, size):
        return F.array_join(F.slice(parts, start, size), " ")

    cuts = several.select("*", F.explode(F.sequence(F.lit(1), length - 1)).alias("k")) \
        .select("lang", "phrase", "a", "k", piece(F.lit(1), F.col("k")).alias("first"), piece(F.col("k") + 1, length - F.col("k")).alias("rest"))
    known = counts.where("phrase != ''")
    scored = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]) \
        .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]) \
        .withColumn("score", F.expr("cast(1000000 * cast(a as decimal(15, 0)) * cast(a as decimal(15, 0)) "
                                    "div (cast(l as decimal(15, 0)) * cast(r as decimal(15, 0))) as long)"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))
    inside = several.where(length > 2).select("lang", F.explode(F.array(piece(F.lit(1), length - 1), piece(F.lit(2), length - 1))).alias("phrase"), "a") \
        .groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score").join(inside, ["lang", "phrase"], "left") \
        .where(F.col("longer").isNull() | (100 * F.col("longer") < INSIDE_PERCENT * F.col("a")))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(counts.where("phrase = ''").select("lang", "n"), "lang") \
        .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The collocations of every language in the documents."""
    return mine_collocations(read_table(spark, tables_dir, "documents"))
