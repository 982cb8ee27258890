"""Why a loan has its score: what each feature adds to its probability of default."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from loanlake.config import OPEN_STATUSES
from loanlake.functions.columns import exact_in
from loanlake.operators.features import one_hot_names
from loanlake.plans.common import current
from loanlake.plans.modeling import TrainedModel, probability_of_default, saved_default_model

#: Loans followed through the trees at a time.
BLOCK = 1000


class ForestPaths:
    """The nodes of a saved forest as arrays, to follow many loans through all trees at once.

    Their number is bounded by the forest's settings, not by the data.
    """

    def __init__(self, nodes: pd.DataFrame):
        nodes = nodes.sort_values(["tree", "id"], ignore_index=True)
        self.roots = np.flatnonzero(nodes["id"] == 0)
        own = np.arange(len(nodes))
        first = self.roots[np.cumsum(nodes["id"] == 0) - 1]
        leaf = (nodes["left"] < 0).to_numpy()
        # A leaf leads to itself.
        self.left = np.where(leaf, own, first + nodes["left"])
        self.right = np.where(leaf, own, first + nodes["right"])
        self.feature = np.where(leaf, 0, nodes["feature"])
        self.threshold = nodes["threshold"].fillna(0.0).to_numpy()
        weights = np.array(nodes["weights"].tolist())
        self.risk = weights[:, 1] / weights.sum(axis=1)

    @property
    def base(self) -> float:
        return float(self.risk[self.roots].mean())

    def contributions(self, values: np.ndarray, group: np.ndarray, n_groups: int) -> np.ndarray:
        """Per row of `values` and group of features, the change of risk at the splits on them, averaged over the trees."""
        rows = np.arange(len(values))[:, None]
        at = np.repeat(self.roots[None, :], len(values), axis=0)
        total = np.zeros(len(values) * n_groups)
        while True:
            feature = self.feature[at]
            child = np.where(values[rows, feature] <= self.threshold[at], self.left[at], self.right[at])
            if (child == at).all():
                return total.reshape(len(values), n_groups) / len(self.roots)
            change = self.risk[child] - self.risk[at]
            total += np.bincount((rows * n_groups + group[feature]).ravel(), change.ravel(), len(total))
            at = child


def saved_nodes(spark: SparkSession, trained: TrainedModel) -> pd.DataFrame:
    """The nodes of the forest in a saved pipeline."""
    stages = trained.model.stages
    node = spark.read.parquet(f"{trained.path}/stages/{len(stages) - 1}_{trained.forest.uid}/data").select("treeID", "nodeData.*")
    return node.select(
        F.col("treeID").alias("tree"), "id", F.col("leftChild").alias("left"), F.col("rightChild").alias("right"),
        F.col("split.featureIndex").alias("feature"), F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"),
        F.col("impurityStats").alias("weights")).toPandas()


def explain_scores(trained: TrainedModel, loans: DataFrame) -> DataFrame:
    """One row per loan and feature with its contribution to the loan's probability of default.

    The base probability, that of the trees' roots, plus all contributions of a loan is
    its probability.  The levels of a text column count together.  reason_rank is 1 for the
    feature that raises the probability most, ties by name.
    """
    column_of = {out: column for column, _, out in one_hot_names(trained.model.stages[1].levels)}
    sources = [column_of.get(name, name) for name in trained.features]
    names = sorted({*sources, *trained.model.stages[1].levels})
    group = np.array([names.index(source) for source in sources])
    paths = ForestPaths(saved_nodes(loans.sparkSession, trained))

    @F.pandas_udf(ArrayType(DoubleType()))
    def contributions(values: pd.Series) -> pd.Series:
        blocks = [paths.contributions(np.stack(values.iloc[at:at + BLOCK]), group, len(names)) for at in range(0, len(values), BLOCK)]
        return pd.Series([row for block in blocks for row in block])

    scored = probability_of_default(trained.model.transform(loans)).select(
        "loan_id", "pd", contributions(vector_to_array("features")).alias("found"))
    ranked = F.sort_array(F.zip_with("found", F.array(*[F.lit(n) for n in names]),
                                     lambda c, n: F.struct((-c).alias("lowered"), n.alias("feature"))))
    return scored.select("loan_id", "pd", F.posexplode(ranked).alias("at", "reason")).select(
        "loan_id", "reason.feature", (-F.col("reason.lowered")).alias("contribution"),
        (F.col("at") + 1).alias("reason_rank"), F.lit(paths.base).alias("base_pd"), "pd")


def explain_open_loan_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reasons behind the score of every open loan, by the saved default model."""
    open_loans = current(spark, tables_dir).where(exact_in(F.col("loan_status"), OPEN_STATUSES))
    return explain_scores(saved_default_model(spark, tables_dir), open_loans)
