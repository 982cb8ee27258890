"""A reproducible global shuffle of documents into shards of equal row counts.

Rows are numbered in the order of a key, and a Feistel network permutes the
numbers.  The network works on a power of four that holds all numbers; a result
past the last row is sent through it again until it falls inside.  So a row's
shard and slot, and the row at a shard and slot, follow from the row number, the
number of rows and the seed alone, without any table of positions.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlake.llm.hashing import mix
from loanlake.llm.tables import read_table
from loanlake.operators.sequence import running_totals

SHARDS = 24
SEED = 20
ROUNDS = 6


def _network(values: np.ndarray, half: int, seed: int, rounds: Sequence[int]) -> np.ndarray:
    """One pass through the given rounds; the reverse order of rounds undoes a pass."""
    left, right = values >> np.uint64(half), values & np.uint64((1 << half) - 1)
    if rounds[0] > rounds[-1]:
        left, right = right, left
    for number in rounds:
        key = np.uint64((seed << 8) + number & 0xFFFFFFFFFFFFFFFF)
        left, right = right, left ^ (mix(right ^ mix(np.array([key]))) & np.uint64((1 << half) - 1))
    if rounds[0] > rounds[-1]:
        left, right = right, left
    return left << np.uint64(half) | right


def _walk(values: np.ndarray, total: int, seed: int, rounds: Sequence[int]) -> np.ndarray:
    half = max(1, ((total - 1).bit_length() + 1) // 2)
    result, outside = np.asarray(values).astype(np.uint64), np.arange(len(values))
    while len(outside):
        result[outside] = _network(result[outside], half, seed, rounds)
        outside = outside[result[outside] >= np.uint64(total)]
    return result.astype(np.int64)


def permuted(row_numbers: np.ndarray, total: int, seed: int = SEED) -> np.ndarray:
    """The place of each row number (0 to total - 1) in the shuffled order."""
    return _walk(row_numbers, total, seed, range(ROUNDS))


def restored(places: np.ndarray, total: int, seed: int = SEED) -> np.ndarray:
    """The row number at each place of the shuffled order."""
    return _walk(places, total, seed, range(ROUNDS - 1, -1, -1))


def shuffle_into_shards(docs: DataFrame, keys: Sequence[str], shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """`docs` with row_number, shard (0 to shards - 1) and slot (0, 1, ... in each shard).

    Rows are numbered by `keys`, nulls first, then by a hash of the whole row; only
    equal rows can change places between runs.  Shards differ by one row at most.
    Existing columns of these names are replaced, unless they are keys.
    """
    added = ("row_number", "shard", "slot")
    order = [F.col(key).alias(f"__key{i}") for i, key in enumerate(keys)]
    plain = [c for c in docs.columns if c not in added]
    # The last column lets one row that repeats very often be numbered by many tasks.
    rows = docs.select(*plain, *order, F.xxhash64(*[F.to_json(F.struct(F.col(c))) if "map<" in t else F.col(c)
                                                    for c, t in docs.dtypes]).alias("__row"),
                       F.monotonically_increasing_id().alias("__copy"), F.lit(1).alias("__one"))
    numbered = running_totals(rows, [*[f"__key{i}" for i in range(len(keys))], "__row", "__copy"], ["__one"])
    total = docs.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permuted(numbers.to_numpy(), total, seed))

    placed = numbered.withColumn("__place", place("before___one"))
    return placed.select(*plain, F.col("before___one").cast("long").alias("row_number"),
                         (F.col("__place") % shards).cast("int").alias("shard"),
                         F.floor(F.col("__place") / F.lit(shards)).cast("long").alias("slot"))


def write_shards(docs: DataFrame, keys: Sequence[str], path: str, shards: int = SHARDS, seed: int = SEED) -> None:
    """Write the shuffled documents to `path`, one folder per shard, its files in the order of slots."""
    placed = shuffle_into_shards(docs, keys, shards, seed)
    placed.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot") \
        .write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard and slot of every document, with the size and checksum of its text."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(docs, ["doc_id"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
