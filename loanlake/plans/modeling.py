"""Model jobs: split, weights, the training job, scoring, evaluation and importances.

The training job gates the featured table, splits it exactly, weights the
classes, fits a 200-tree forest and saves one pipeline that starts from raw
loans: cleaning steps, the fitted encoder (levels and medians), the feature
vector and the forest.  Scoring any loan table with the saved pipeline
rebuilds features exactly as training did.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.config import DEFAULT_FEATURES as CFG
from loanlake.config import DEFAULT_FOREST, OPEN_STATUSES, ForestConfig
from loanlake.functions.columns import exact_in, round_half_even
from loanlake.operators import gates
from loanlake.operators import metrics as m
from loanlake.operators.split import balanced_weights, features_per_split, stratified_split
from loanlake.operators.stages import FeatureAssembler, LoanCleaner
from loanlake.plans.common import current, labelled, work_dir
from loanlake.sources.files import load_model, save_model
from loanlake.session import cut_lineage, path_exists

#: Training rows that are worth a task of their own, and those that fit in one.
MIN_TASK_ROWS, MAX_TASK_ROWS = 8_000, 100_000
#: Tasks that training gets before they have to grow with the rows.
MAX_SMALL_TASKS = 48


def split_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keys and labels of the labelled cohort with their train/test split."""
    return stratified_split(labelled(spark, tables_dir).select(CFG.key, CFG.label), CFG.label, CFG.key,
                            DEFAULT_FOREST.seed, DEFAULT_FOREST.test_share)


def split_labelled_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact 80/20 split of the labelled cohort by class, repeatable from the seed."""
    return split_cohort(spark, tables_dir).select("loan_id", "default", "split")


def balanced_class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per training loan the weight that gives each class equal total weight."""
    train = split_cohort(spark, tables_dir).where(F.col("split") == "train")
    return balanced_weights(train.select("loan_id", "default")).select("loan_id", "default", "weight")


class TrainedModel:
    """A fitted scoring pipeline with its held-out test rows and split report."""

    def __init__(self, model: PipelineModel, split: DataFrame, path: str):
        self.model = model
        self.split = split
        self.path = path

    @property
    def test_rows(self) -> DataFrame:
        return self.split.where(F.col("split") == "test").drop("split")

    @property
    def report(self) -> DataFrame:
        return split_report(self.split)

    @property
    def features(self) -> list[str]:
        return self.model.stages[-2].getInputCols()

    @property
    def forest(self):
        return self.model.stages[-1]


def split_report(split: DataFrame) -> DataFrame:
    """Rows and default rate (half-even, 3 decimals) per split."""
    return split.groupBy("split").agg(
        F.count(F.lit(1)).alias("row_count"),
        round_half_even(F.avg(F.col(CFG.label).cast("double")), 3).alias("default_rate"))


class ForestModel(RandomForestClassificationModel):
    """A fitted forest that hands over its trees when they are asked for.

    PySpark otherwise wraps every single tree as soon as a forest is fitted, which for
    200 trees takes as long as several passes over a small table.
    """

    @property
    def trees(self):
        return super().trees


class ForestClassifier(RandomForestClassifier):
    """The random forest of Spark, with a model that is quick to return."""

    def _create_model(self, java_model) -> ForestModel:
        return ForestModel(java_model)


def forest_classifier(forest: ForestConfig, n_features: int, label: str, weight: str | None = None) -> RandomForestClassifier:
    """A forest over the vector column `features` with the given settings."""
    rf = ForestClassifier(
        featuresCol="features", labelCol=label,
        numTrees=forest.num_trees, maxDepth=forest.max_depth, maxBins=forest.max_bins,
        impurity="gini", bootstrap=True, subsamplingRate=forest.subsampling_rate,
        minInstancesPerNode=forest.min_instances_per_node,
        maxMemoryInMB=forest.max_memory_mb, cacheNodeIds=forest.cache_node_ids,
        featureSubsetStrategy=features_per_split(n_features), seed=forest.seed)
    return rf.setWeightCol(weight) if weight else rf


def training_partitions(rows: int) -> int:
    """Partitions for so many training rows.

    At each level every partition sends the statistics of all open nodes, whatever its
    number of rows.  So small tables get few partitions, and their number stands still
    until the rows of one would fill a task's memory.
    """
    return max(1, min(-(-rows // MIN_TASK_ROWS), MAX_SMALL_TASKS), -(-rows // MAX_TASK_ROWS))


def in_fixed_order(df: DataFrame, forest: ForestConfig, *keys: str) -> DataFrame:
    """Training rows dealt by key to a number of partitions that follows from their count, and sorted.

    The seeded forest then depends neither on how the input happened to be partitioned
    nor on the session's settings.
    """
    parts = forest.train_partitions or training_partitions(df.count())
    return df.repartition(parts, *keys).sortWithinPartitions(*keys)


def training_vectors(train: DataFrame, assembler: FeatureAssembler, forest: ForestConfig) -> DataFrame:
    """The feature vectors, labels and class weights of featured rows, in a fixed order.

    Tree learners make several passes before they cache their own sample; with
    checkpointed vectors those passes do not repeat the shuffle and sort.
    """
    weighted = balanced_weights(train, CFG.label, "weight")
    return cut_lineage(assembler.transform(in_fixed_order(weighted, forest, CFG.key)).select("features", CFG.label, "weight"))


def train_forest(featured: DataFrame, encoder, model_path: str,
                 forest: ForestConfig = DEFAULT_FOREST) -> TrainedModel:
    """Gate, split, weight and fit on a featured table; save the raw-loan scoring pipeline.

    The rows with their split are saved beside the pipeline, so that a later job can
    evaluate the model on the rows it has not seen.
    """
    gates.require_columns(featured, [CFG.label])
    gates.require_no_nulls(featured)
    spark = featured.sparkSession
    features = [c for c in featured.columns if c not in (CFG.key, CFG.label)]
    split_path = split_folder(model_path)
    stratified_split(featured, CFG.label, CFG.key, forest.seed, forest.test_share) \
        .write.mode("overwrite").parquet(split_path)
    split = spark.read.parquet(split_path)
    assembler = FeatureAssembler(inputCols=features, outputCol="features")
    vectors = training_vectors(split.where(F.col("split") == "train"), assembler, forest)
    fitted = forest_classifier(forest, len(features), CFG.label, "weight").fit(vectors)
    scoring = PipelineModel(stages=[LoanCleaner(labelAndFilter=False), encoder, assembler, fitted])
    save_model(scoring, model_path)
    return TrainedModel(scoring, split, model_path)


def split_folder(model_path: str) -> str:
    return model_path.rstrip("/") + "-rows"


def model_folder(spark: SparkSession, tables_dir: str, name: str = "default-forest") -> str:
    """Where the model of a folder of tables is kept unless the caller names a place."""
    base = os.path.dirname(work_dir(spark, "model"))
    tag = hashlib.sha1(os.path.abspath(tables_dir).encode()).hexdigest()[:12]
    return os.path.join(base, f"{name}-{tag}")


def train_default_model_job(spark: SparkSession, tables_dir: str, forest: ForestConfig = DEFAULT_FOREST,
                            model_path: str | None = None) -> TrainedModel:
    """Build features from the loan book, train, and save over any earlier model."""
    from loanlake.plans.features import write_featured_table
    featured_path, encoder = write_featured_table(spark, tables_dir)
    return train_forest(spark.read.parquet(featured_path), encoder, model_path or model_folder(spark, tables_dir), forest)


def saved_default_model(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> TrainedModel:
    """The model last saved for these tables; it is trained first if there is none."""
    path = model_path or model_folder(spark, tables_dir)
    if not path_exists(spark, path):
        return train_default_model_job(spark, tables_dir, model_path=path)
    return TrainedModel(load_model(path), spark.read.parquet(split_folder(path)), path)


def train_default_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole training job; returns row count and default rate per split."""
    return train_default_model_job(spark, tables_dir).report


def probability_of_default(scored: DataFrame) -> DataFrame:
    """pd (probability of class 1) and predicted (pd > 0.5) from a scored frame."""
    pd = vector_to_array(F.col("probability"))[1]
    return scored.withColumn("pd", pd).withColumn("predicted", (F.col("pd") > 0.5).cast("int"))


def score_loans(model: PipelineModel, loans: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score raw loans with a saved pipeline: loan_id, `keep` columns, pd and predicted class.

    The cleaning stage drops columns such as the extract and load times, so
    `keep` columns travel through the pipeline under side names.  pd ranks
    loans by risk; it is not a calibrated 12-month probability.
    """
    carried = loans.select("*", *[F.col(c).alias(f"__keep_{c}") for c in keep])
    scored = probability_of_default(model.transform(carried))
    return scored.select("loan_id", *[F.col(f"__keep_{c}").alias(c) for c in keep], "pd", "predicted")


def score_open_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score current-book loans still open ('Current', 'In Grace Period') with the saved model."""
    trained = saved_default_model(spark, tables_dir)
    open_loans = current(spark, tables_dir).where(exact_in(F.col("loan_status"), OPEN_STATUSES))
    return score_loans(trained.model, open_loans)


def evaluate_scores(scored: DataFrame, label: str = "default") -> DataFrame:
    """Confusion counts at pd > 0.5, precision, recall, F1 and exact ROC AUC."""
    return m.classification_summary(scored, "pd", label, 0.5, strict=True, rows_name="test_rows")


def evaluate_default_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trained model on its held-out test rows."""
    trained = saved_default_model(spark, tables_dir)
    assembled = trained.model.stages[2].transform(trained.test_rows)
    scored = probability_of_default(trained.forest.transform(assembled))
    return evaluate_scores(scored.select(CFG.label, "pd"))


def model_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features ranked by their share of the forest's impurity reduction."""
    trained = saved_default_model(spark, tables_dir)
    weights = trained.forest.featureImportances.toArray().tolist()
    rows = list(zip(trained.features, [float(w) for w in weights]))
    df = spark.createDataFrame(rows, "feature string, importance double")
    return df.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("importance"), F.asc("feature"))).cast("int"))


def save_default_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save the scoring pipeline, then list the stages of the reloaded copy."""
    trained = train_default_model_job(spark, tables_dir)
    reloaded = load_model(trained.path)
    rows = [(i + 1, type(stage).__name__, stage.uid) for i, stage in enumerate(reloaded.stages)]
    return spark.createDataFrame(rows, "position int, stage string, uid string")


# ------------------------------------------------------------------ SQL text

def _split_cte() -> str:
    from loanlake.plans.common import LABELLED_COHORT_CTE
    seed = DEFAULT_FOREST.seed
    return f"""{LABELLED_COHORT_CTE},
cls AS (SELECT "default" AS y, count(*) AS m FROM labelled_cohort GROUP BY 1),
tot AS (SELECT sum(m) AS n, (sum(m) + 4) // 5 AS n_test FROM cls),
base AS (SELECT y, m, (n_test * m) // n AS q0, (n_test * m) % n AS rem, n, n_test FROM cls, tot),
lft AS (SELECT n_test - sum(q0) AS extra FROM base GROUP BY n_test),
quota AS (SELECT y, q0 + CASE WHEN row_number() OVER (ORDER BY rem DESC, y) <= extra THEN 1 ELSE 0 END
                 AS q FROM base, lft),
ranked AS (SELECT l.loan_id, l."default",
             row_number() OVER (PARTITION BY l."default"
                                ORDER BY md5('{seed}:' || CAST(l.loan_id AS VARCHAR)), l.loan_id) AS pos
           FROM labelled_cohort l),
split AS (SELECT r.loan_id, r."default", CASE WHEN r.pos <= q.q THEN 'test' ELSE 'train' END AS split
          FROM ranked r JOIN quota q ON r."default" = q.y)"""


SPLIT_CTE = _split_cte()

STRATIFIED_SPLIT_SQL = f"WITH {SPLIT_CTE} SELECT loan_id, \"default\", split FROM split"

BALANCED_CLASS_WEIGHTS_SQL = f"""WITH {SPLIT_CTE},
tr AS (SELECT * FROM split WHERE split = 'train'),
c AS (SELECT "default" AS y, count(*) AS m FROM tr GROUP BY 1)
SELECT tr.loan_id, tr."default",
  (SELECT count(*) FROM tr) / ((SELECT count(*) FROM c) * c.m) AS weight
FROM tr JOIN c ON tr."default" = c.y"""

TRAIN_DEFAULT_MODEL_SQL = f"""WITH {SPLIT_CTE}
SELECT split, count(*) AS row_count, round_even(avg(CAST("default" AS DOUBLE)) * 1000, 0) / 1000
  AS default_rate
FROM split GROUP BY split"""
