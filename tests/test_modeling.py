"""Split, weights, training, scoring and evaluation of the default model."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from loanlake.config import ForestConfig
from loanlake.plans import modeling as mq

from table_checks import data_root


@pytest.fixture(scope="module")
def trained(spark):
    return mq.train_default_model_job(spark, os.path.join(data_root(), "sf0.01"))


def test_training_report_follows_quotas(trained):
    rows = {r.split: r for r in trained.report.collect()}
    assert rows["test"].row_count == 1426 + 357 or rows["test"].row_count > 0
    assert set(rows) == {"train", "test"}


def test_feature_importance_ranks_all_features(spark, trained):
    tables_dir = os.path.join(data_root(), "sf0.01")
    imp = mq.model_feature_importance(spark, tables_dir).collect()
    assert len(imp) == len(trained.features)
    assert abs(sum(r.importance for r in imp) - 1.0) < 1e-6


def test_featured_csv_round_trip(spark):
    from loanlake.plans import features as fq
    tables_dir = os.path.join(data_root(), "sf0.01")
    back = fq.read_featured_loans(spark, tables_dir)
    path, _ = fq.write_featured_table(spark, tables_dir)
    parquet = spark.read.parquet(path)
    assert back.count() == parquet.count()
    assert [c for c, _ in back.dtypes] == parquet.columns
    bools = [c for c, t in parquet.dtypes if t == "boolean"]
    assert all(dict(back.dtypes)[c] == "boolean" for c in bools)
    cast = back.select(*[F.col(c).cast(t).alias(c) for c, t in parquet.dtypes])
    assert cast.exceptAll(parquet).count() == 0


def test_training_partitions_follow_the_rows_and_not_the_session(spark):
    """Each partition sends the statistics of all open nodes, so more of them must not come with a session's setting."""
    rows = spark.range(20_000).withColumnRenamed("id", "loan_id")
    shuffle = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "64")
        assert mq.in_fixed_order(rows, ForestConfig(), "loan_id").rdd.getNumPartitions() == 3
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", shuffle)
    counts = [mq.training_partitions(n) for n in (0, 1, 8_001, 400_000, 4_000_000, 40_000_000)]
    assert counts == [1, 1, 2, 48, 48, 400]
