"""Reducing the loan-book feed: latest record per key, repeats and restatements.

The loan book arrives as monthly extracts; a loan appears in many of them and
a load may be delivered twice or restated later.  "Latest per key" is written
as ``row_number() = 1`` over a window, which Spark plans with a partial
window-group-limit before the shuffle: each map task keeps only its best row
per key, so a key holding a third of all rows never reaches one task whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__rank"


def latest_rows(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep, per key, the first row under `order` (give it descending columns).

    The order must make the choice unique, or ties pick an arbitrary row.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(_RANK, F.row_number().over(window))
              .where(F.col(_RANK) == 1)
              .drop(_RANK))


def current_book(loan_book: DataFrame, key: str = "loan_id",
                 extract: str = "extract_date", loaded: str = "loaded_at") -> DataFrame:
    """One record per loan: the latest extract, and in it the latest load.

    A restatement (same loan and extract, later load) supersedes the earlier
    load; identical repeats collapse.  Columns and values are unchanged.
    """
    return latest_rows(loan_book, [key], [F.col(extract).desc(), F.col(loaded).desc()])


def extract_snapshots(loan_book: DataFrame, key: str = "loan_id",
                      extract: str = "extract_date", loaded: str = "loaded_at") -> DataFrame:
    """One record per (loan, extract): the latest load of that extract."""
    return latest_rows(loan_book, [key, extract], [F.col(loaded).desc()])


def distinct_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key when rows sharing the key are identical copies.

    Planned as a hash aggregate with a map-side partial step, so redelivered
    copies collapse before the shuffle.
    """
    return df.dropDuplicates(list(keys))
