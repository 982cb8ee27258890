"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learnable: Column,
                    rows: int) -> pd.DataFrame:
    """Columns text and label for up to `rows` labelled documents, in their natural proportions.

    Ids are drawn from `labels` in the order of a hash, so the sample is random
    and the same in each run.  Rows with a null id or label are left out.
    """
    drawn = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & learnable) \
        .select("doc_id", F.col(label).alias("label")).distinct() \
        .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows)
    # `rows` rows of two numbers each.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    return sample.select(F.coalesce("text", F.lit("")).alias("text"), "label") \
        .toPandas().sort_values(["text", "label"], ignore_index=True)
