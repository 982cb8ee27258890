"""Near-duplicate groups by BagMinHash over multisets of five-word shingles.

Every unit of a shingle's weight is a level with its own random point process.
Levels are drawn in blocks that double in size, each block as one Poisson
process whose points above the shingle's weight are thinned out, so a weight w
costs about log w processes.  The first point to reach each slot is the
signature; two texts share a slot with probability equal to their weighted
Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from loanlake.llm.decontamination import words_of
from loanlake.llm.hashing import mix
from loanlake.llm.tables import read_table, stored

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_SLOTS = 25, 5
SLOTS = BANDS * BAND_SLOTS
#: How often texts that match neither leader of their bucket get new leaders before the remaining pairs are compared.
PASSES = 3
#: Shingles are ordered by frequency in a table of 2 ** PLACE_BITS ranks, 1 MB whatever their number.
PLACE_BITS = 20


def shingle_bags(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, shingle hash, count) of each distinct shingle, sorted by the first two.

    A text of one to four words has one shingle, a text without words none.
    """
    words = [words_of(t) for t in texts]
    lengths = np.array([len(w) for w in words])
    padded = [w for part in words for w in (*part, *[b""] * (SHINGLE_WORDS - 1))]
    if not padded:
        return np.array([], int), np.array([], np.uint64), np.array([], int)
    hashes = pd.util.hash_array(np.array(padded, dtype=object))
    starts = np.cumsum(lengths + SHINGLE_WORDS - 1) - (lengths + SHINGLE_WORDS - 1)
    n_shingles = np.where(lengths > 0, np.maximum(lengths - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(texts)), n_shingles)
    first = starts[text] + np.arange(len(text)) - np.repeat(np.cumsum(n_shingles) - n_shingles, n_shingles)
    shingle = np.zeros(len(text), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        shingle = mix(shingle ^ hashes[first + k])
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    new = np.flatnonzero(np.r_[len(text) > 0, (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])][:len(text)])
    return text[new], shingle[new], np.diff(np.r_[new, len(text)])


def signatures(texts: list[str | None]) -> np.ndarray:
    """One row of `SLOTS` first arrival times per text; infinite for a text without words."""
    text, shingle, weight = shingle_bags(texts)
    slots = np.full((len(texts), SLOTS), np.inf)
    low, size, blocks = 0, 1, []
    while (weight > low).any():
        reached = np.flatnonzero(weight > low)
        blocks.append((text[reached], mix(shingle[reached] ^ np.uint64(low)), weight[reached] - low,
                       np.full(len(reached), size)))
        low, size = low + size, low + size
    if not blocks:
        return slots
    text, seed, covered, size = (np.concatenate(column) for column in zip(*blocks))
    time = np.zeros(len(text))
    while len(text):
        seed = mix(seed)
        time = time - np.log(((seed >> np.uint64(11)) + np.uint64(1)) * 2.0 ** -53) / size
        active = time < slots.max(axis=1)[text]
        text, seed, covered, size, time = (c[active] for c in (text, seed, covered, size, time))
        place = mix(seed ^ np.uint64(0x5851F42D4C957F2D))
        level = (place >> np.uint64(32)) * 2.0 ** -32 * size
        lands = level < covered
        slot = (place & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS)
        np.minimum.at(slots, (text[lands], slot[lands].astype(int)), time[lands])
    return slots


@F.pandas_udf(ArrayType(LongType()))
def _band_keys(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        keys = []
        for at in range(0, len(texts), 512):
            slots = signatures(texts.iloc[at:at + 512].tolist())
            bits, key = slots.view(np.uint64).reshape(-1, BANDS, BAND_SLOTS), np.arange(BANDS, dtype=np.uint64)
            for k in range(BAND_SLOTS):
                key = mix(key ^ bits[:, :, k])
            keys += [row if known else [] for row, known in zip(key.view(np.int64).tolist(), np.isfinite(slots[:, 0]))]
        yield pd.Series(keys)


def similarity(left: str | None, right: str | None) -> float:
    """Weighted Jaccard similarity of the shingle multisets; 0 if both are empty."""
    text, shingle, weight = shingle_bags([left, right])
    order = np.argsort(shingle, kind="stable")
    text, shingle, weight = text[order], shingle[order], weight[order]
    both = np.flatnonzero(shingle[1:] == shingle[:-1])
    shared = np.minimum(weight[both], weight[both + 1]).sum()
    return float(shared / (weight.sum() - shared)) if len(weight) else 0.0


@F.pandas_udf(DoubleType())
def _similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    found = []
    for at in range(0, len(left), 512):
        # Each distinct text is cut into shingles once, however many pairs it is in.
        places, texts = pd.factorize(pd.concat([left.iloc[at:at + 512], right.iloc[at:at + 512]]))
        text, shingle, weight = shingle_bags(list(texts))
        ends = np.searchsorted(text, np.arange(len(texts) + 1))
        bags = [(shingle[a:b], weight[a:b], weight[a:b].sum()) for a, b in zip(ends[:-1], ends[1:])]
        for a, b in places.reshape(2, -1).T:
            (one, counts, total), (other, other_counts, other_total) = bags[a], bags[b]
            _, i, j = np.intersect1d(one, other, assume_unique=True, return_indices=True)
            shared = np.minimum(counts[i], other_counts[j]).sum()
            found.append(shared / max(1, total + other_total - shared))
    return pd.Series(found, dtype=float)


@F.pandas_udf(LongType())
def _size(texts: pd.Series) -> pd.Series:
    """The number of shingles of each text, repeats included."""
    return texts.map(lambda text: max(len(words_of(text)) - SHINGLE_WORDS + 1, 1)).astype("int64")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (node, leader) whose texts are similar enough, stored.

    Only texts that are in a pair are moved.
    """
    paired = pairs.select(F.explode(F.array("node", "leader")).alias("node")).distinct()
    involved = texts.select("node", "text").join(paired, "node", "left_semi")
    compared = pairs.join(involved.withColumnRenamed("text", "left"), "node") \
        .join(involved.select(F.col("node").alias("leader"), F.col("text").alias("right")), "leader")
    return stored(compared.where(_similarity("left", "right") >= SIMILARITY).select("node", "leader"), "links")


def _sizes_fit(size: str, other: str) -> Column:
    """Texts whose numbers of shingles differ more than this can't be similar."""
    return F.least(size, other) >= SIMILARITY * F.greatest(size, other) - 1e-6


def _linked(texts: DataFrame) -> DataFrame:
    """Verified links (node, leader) between the distinct texts (node, text, size, keys).

    In each bucket all texts are first compared with its first and its last, and
    those that match neither again among themselves, which joins large groups at
    a cost that grows with the rows.  Then the texts of a bucket that are not yet in
    one group are compared where they share a rare shingle, as all similar ones do.
    """
    rows, buckets, links, tested = texts.select("node", "size", F.explode("keys").alias("key")), None, None, None
    for _ in range(PASSES):
        leaders = rows.groupBy("key").agg(F.min(F.struct("node", "size")).alias("low"), F.max(F.struct("node", "size")).alias("high")) \
            .where("low.node < high.node")
        led = stored(rows.join(leaders, "key"), "buckets")
        # Buckets of one text are gone from here on.
        buckets = led.select("node", "size", "key") if buckets is None else buckets
        pairs = led.select("node", "size", F.explode(F.array("low", "high")).alias("other")) \
            .where((F.col("node") != F.col("other.node")) & _sizes_fit("size", "other.size")) \
            .select(F.greatest("node", "other.node").alias("node"), F.least("node", "other.node").alias("leader")).distinct()
        found = _verified(pairs, texts)
        links = found if links is None else links.unionByName(found)
        tested = pairs if tested is None else tested.unionByName(pairs)
        either = found.unionByName(found.select(F.col("leader").alias("node"), F.col("node").alias("leader")))
        rows = led.select("node", "size", "key", F.col("low.node").alias("low"), F.col("high.node").alias("high")) \
            .where("node != low and node != high") \
            .join(either.withColumnRenamed("leader", "low"), ["node", "low"], "left_anti") \
            .join(either.withColumnRenamed("leader", "high"), ["node", "high"], "left_anti").select("node", "size", "key")
    return links.unionByName(_verified(_untested(buckets, links, tested, texts), texts))


def _units(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every unit of weight: the first, second, ... copy of each shingle of a text."""
    text, shingle, weight = shingle_bags(texts)
    copy = np.arange(weight.sum()) - np.repeat(np.cumsum(weight) - weight, weight)
    return np.repeat(text, weight), mix(np.repeat(shingle, weight) ^ mix(copy.astype(np.uint64)))


def _place_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many units of the texts of one task fall into each place of the frequency table."""
    counts = np.zeros(1 << PLACE_BITS, np.int64)
    for batch in batches:
        for at in range(0, len(batch), 512):
            units = _units(batch["text"].iloc[at:at + 512].tolist())[1]
            counts += np.bincount((units >> np.uint64(64 - PLACE_BITS)).astype(np.int64), minlength=len(counts))
    used = np.flatnonzero(counts)
    yield pd.DataFrame({"place": used, "n": counts[used]})


def frequency_ranks(texts: DataFrame) -> np.ndarray:
    """For each place of the frequency table a rank from 0 to 255 that grows with the logarithm of its count.

    Counts a twelfth apart may share a rank, which lets the driver hold one byte per place.
    """
    counts = texts.select("text").mapInPandas(_place_counts, "place int, n long").groupBy("place").agg(F.sum("n").alias("n"))
    ranks = counts.select("place", F.least(F.round(6 * F.log2("n")), F.lit(255)).cast("short").alias("rank")).where("rank > 0").toPandas()
    table = np.zeros(1 << PLACE_BITS, np.uint8)
    table[ranks["place"]] = ranks["rank"]
    return table


def rarest_units(texts: list[str | None], frequency: np.ndarray) -> list[np.ndarray]:
    """Per text its rarest units, so many that two texts of similarity `SIMILARITY` have one of them in common.

    Similar texts share at least that part of each one's units, so in any common
    order of all units the first ones of both can't be wholly different.
    """
    text, unit = _units(texts)
    order = np.lexsort((unit, frequency[(unit >> np.uint64(64 - PLACE_BITS)).astype(np.int64)], text))
    ends = np.searchsorted(text, np.arange(len(texts) + 1))
    return [unit[order[a:b - int(np.ceil(SIMILARITY * (b - a) - 1e-6)) + 1]].view(np.int64) if b > a else np.zeros(0, np.int64)
            for a, b in zip(ends[:-1], ends[1:])]


def _untested(buckets: DataFrame, links: DataFrame, tested: DataFrame, texts: DataFrame) -> DataFrame:
    """Pairs (node, leader) that may be similar, that `links` do not join and that are not in `tested`.

    Of the texts whose bucket holds several groups, those that share one of their
    rarest shingles are paired.  No similar pair is lost, while texts that
    only have a widespread passage in common don't meet.
    """
    grouped = stored(buckets.join(components(links), "node", "left")
                     .select("node", "size", "key", F.coalesce("component", "node").alias("component")), "buckets")
    mixed = grouped.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rows = grouped.join(mixed.select("key"), "key", "left_semi").select("node", "size", "component").distinct()
    left = stored(texts.select("node", "text").join(rows, "node"), "ungrouped")
    table = texts.sparkSession.sparkContext.broadcast(frequency_ranks(left))

    @F.pandas_udf(ArrayType(LongType()))
    def rarest(batch: pd.Series) -> pd.Series:
        return pd.Series([units for at in range(0, len(batch), 512)
                          for units in rarest_units(batch.iloc[at:at + 512].tolist(), table.value)], dtype=object)

    units = stored(left.select("node", "size", "component", F.explode(rarest("text")).alias("unit")), "units")
    others = units.select("unit", F.col("node").alias("leader"), F.col("component").alias("other"), F.col("size").alias("other_size"))
    pairs = units.join(others, "unit") \
        .where((F.col("node") > F.col("leader")) & (F.col("component") != F.col("other")) & _sizes_fit("size", "other_size"))
    return stored(pairs.select("node", "leader").distinct().join(tested, ["node", "leader"], "left_anti"), "pairs")


def components(links: DataFrame) -> DataFrame:
    """(node, component): the smallest node that links lead to, for every node with a link."""
    both = stored(links.select("node", F.col("leader").alias("other")).unionByName(
        links.select(F.col("leader").alias("node"), F.col("node").alias("other"))).distinct(), "edges")
    labels = stored(both.groupBy("node").agg(F.least("node", F.min("other")).alias("component")), "components")
    while True:
        offered = both.join(labels.select(F.col("node").alias("other"), "component"), "other").select("node", "component")
        # Only a node's own row has its label so far.
        lowest = labels.withColumn("earlier", F.col("component")).unionByName(offered, allowMissingColumns=True) \
            .groupBy("node").agg(F.min("component").alias("via"), F.min("earlier").alias("earlier"))
        # Follow the label's own label too, which halves long chains.
        jumped = lowest.join(labels.select(F.col("node").alias("via"), "component"), "via")
        after = stored(jumped.select("node", F.least("via", "component").alias("component"), "earlier"), "components")
        labels = after.select("node", "component")
        if after.where("component != earlier").isEmpty():
            return labels


def group_near_duplicates(docs: DataFrame) -> DataFrame:
    """`docs` with group_id (one value per group) and class_id, the group's smallest doc_id.

    Equal texts are one group, a null text counting as empty.  Different texts
    are grouped where a chain of links of similarity 0.8 or more joins them; texts
    without words only with equal ones.  Rows may repeat and doc_id may be null or
    shared by several texts.  Existing columns group_id and class_id are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = docs.drop("group_id", "class_id").withColumn("__content", F.sha2(text.cast("binary"), 256))
    distinct = docs.select(F.col("__content").alias("content"), text.alias("text")).dropDuplicates(["content"])
    # Written once, so the numbers given to the texts stay as they are.
    texts = stored(distinct.select("content", "text", F.monotonically_increasing_id().alias("node"),
                                   _size("text").alias("size"), _band_keys("text").alias("keys")), "texts")
    groups = texts.select("content", "node").join(components(_linked(texts)), "node", "left") \
        .select("content", F.coalesce("component", "node").alias("group_id"))
    members = docs.select("doc_id", F.col("__content").alias("content")).join(groups, "content")
    classes = members.groupBy("group_id").agg(F.min("doc_id").alias("class_id"))
    known = stored(groups.join(classes, "group_id").withColumnRenamed("content", "__content"), "groups")
    return docs.join(known, "__content").drop("__content")


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document, named by its smallest doc_id."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return group_near_duplicates(docs).select("doc_id", "class_id")
