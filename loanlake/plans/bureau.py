"""Evaluation of outside probability-of-default scores against observed outcomes.

Every job starts from the latest non-null score per loan (or per loan and
model version) joined to the labelled cohort's label: two tables with one
row per loan, so the join has no hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.functions.columns import utc_date
from loanlake.operators import metrics as m
from loanlake.operators.book import latest_rows
from loanlake.plans.common import LABELLED_COHORT_CTE, labelled, tables


def latest_scores(scores: DataFrame, keys: tuple[str, ...] = ("loan_id",)) -> DataFrame:
    """Latest non-null pd per key: greatest scored_at, then greatest score_id."""
    present = scores.where(F.col("pd").isNotNull())
    return latest_rows(present, list(keys), [F.col("scored_at").desc(), F.col("score_id").desc()])


def scored_outcomes(spark: SparkSession, tables_dir: str,
                    keys: tuple[str, ...] = ("loan_id",)) -> DataFrame:
    """(keys, pd, default) for loans that have both a score and a known outcome."""
    scores = latest_scores(tables(spark, tables_dir).bureau_scores, keys).select(*keys, "pd")
    labels = labelled(spark, tables_dir).select("loan_id", "default")
    return scores.join(labels, "loan_id")


SCORED_CTE = LABELLED_COHORT_CTE + """,
s AS (SELECT loan_id, pd FROM bureau_scores WHERE pd IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY scored_at DESC, score_id DESC) = 1),
j AS (SELECT s.loan_id, s.pd, l."default" AS y FROM s JOIN labelled_cohort l USING (loan_id))"""

_AUC_SQL = """(SELECT sum(CASE WHEN a.y = 1 AND b.y = 0 THEN
                (CASE WHEN a.pd > b.pd THEN 1.0 WHEN a.pd = b.pd THEN 0.5 ELSE 0 END) END)
          / nullif(count(*) FILTER (WHERE a.y = 1 AND b.y = 0), 0)
   FROM {src} a JOIN {src} b ON {on})"""


def evaluate_bureau_scores(spark: SparkSession, tables_dir: str, threshold: float = 0.5) -> DataFrame:
    """Confusion counts at `threshold` (pd >= t), precision, recall, F1 and exact ROC AUC."""
    return m.classification_summary(scored_outcomes(spark, tables_dir), "pd", "default", threshold)


EVALUATE_BUREAU_SCORES_SQL = f"""WITH {SCORED_CTE},
c AS (SELECT count(*) AS loans, count(*) FILTER (WHERE y = 1) AS positives,
  count(*) FILTER (WHERE pd >= 0.5 AND y = 1) AS tp, count(*) FILTER (WHERE pd >= 0.5 AND y = 0) AS fp,
  count(*) FILTER (WHERE pd < 0.5 AND y = 0) AS tn, count(*) FILTER (WHERE pd < 0.5 AND y = 1) AS fn
  FROM j),
r AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
               CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall FROM c)
SELECT loans, positives, tp, fp, tn, fn, precision, recall,
  CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1,
  {_AUC_SQL.format(src='j', on='true')} AS auc
FROM r"""


def auc_by_model_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact ROC AUC of each outside model version on known outcomes."""
    joined = scored_outcomes(spark, tables_dir, keys=("loan_id", "model_version"))
    return m.roc_auc(joined, "pd", "default", groups=["model_version"]).select(
        "model_version", "loans", "positives", "auc")


AUC_BY_MODEL_VERSION_SQL = f"""WITH {LABELLED_COHORT_CTE},
s AS (SELECT loan_id, model_version, pd FROM bureau_scores WHERE pd IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY loan_id, model_version
                                 ORDER BY scored_at DESC, score_id DESC) = 1),
j AS (SELECT s.model_version, s.pd, l."default" AS y FROM s JOIN labelled_cohort l USING (loan_id))
SELECT v.model_version, count(*) AS loans, count(*) FILTER (WHERE y = 1) AS positives,
  (SELECT sum(CASE WHEN a.pd > b.pd THEN 1.0 WHEN a.pd = b.pd THEN 0.5 ELSE 0 END)
          / nullif(count(*), 0)
   FROM j a JOIN j b ON a.model_version = b.model_version AND a.y = 1 AND b.y = 0
   WHERE a.model_version = v.model_version) AS auc
FROM j v GROUP BY v.model_version"""


def ks_statistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kolmogorov-Smirnov separation of scores between defaulted and repaid loans."""
    return m.ks_statistic(scored_outcomes(spark, tables_dir), "pd", "default")


KS_STATISTIC_SQL = f"""WITH {SCORED_CTE},
t AS (SELECT count(*) FILTER (WHERE y = 1) AS p, count(*) FILTER (WHERE y = 0) AS n FROM j),
d AS (SELECT pd, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
      FROM j GROUP BY pd),
c AS (SELECT pd, sum(pos) OVER (ORDER BY pd) AS cp, sum(neg) OVER (ORDER BY pd) AS cn FROM d),
g AS (SELECT pd, abs(CAST(cp AS HUGEINT) * t.n - CAST(cn AS HUGEINT) * t.p) AS gap, t.p, t.n FROM c, t)
SELECT CASE WHEN p > 0 AND n > 0 THEN CAST(gap AS DOUBLE) / (CAST(p AS DOUBLE) * n) END AS ks,
       CASE WHEN p > 0 AND n > 0 THEN pd END AS ks_pd
FROM g ORDER BY gap DESC, pd LIMIT 1"""


def calibration_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted against observed default rate in ten probability bands."""
    joined = scored_outcomes(spark, tables_dir)
    band = m.probability_band(F.col("pd"))
    per = joined.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("loans"), F.avg("pd").alias("avg_pd"),
        F.avg(F.col("default").cast("double")).alias("default_rate"))
    return per.select((F.col("band") / 10.0).alias("band_low"),
                      ((F.col("band") + 1) / 10.0).alias("band_high"),
                      "loans", "avg_pd", "default_rate",
                      (F.col("default_rate") - F.col("avg_pd")).alias("gap"))


CALIBRATION_BY_BAND_SQL = f"""WITH {SCORED_CTE},
b AS (SELECT least(CAST(floor(pd * 10) AS INTEGER), 9) AS band, pd, y FROM j)
SELECT band / 10.0 AS band_low, (band + 1) / 10.0 AS band_high, count(*) AS loans,
  avg(pd) AS avg_pd, avg(CAST(y AS DOUBLE)) AS default_rate, avg(CAST(y AS DOUBLE)) - avg(pd) AS gap
FROM b GROUP BY band"""


def score_decile_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gains table: default rate by decile of the (pd, loan_id) order."""
    joined = scored_outcomes(spark, tables_dir)
    ranked = m.deciles(joined, "pd", "loan_id")
    return ranked.groupBy("decile").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("default").cast("long").alias("defaults"),
        (F.sum("default") / F.count(F.lit(1))).alias("default_rate"),
        F.min("pd").alias("min_pd"), F.max("pd").alias("max_pd"), F.avg("pd").alias("avg_pd"))


SCORE_DECILE_TABLE_SQL = f"""WITH {SCORED_CTE},
r AS (SELECT *, row_number() OVER (ORDER BY pd, loan_id) AS i, count(*) OVER () AS n FROM j)
SELECT CAST(ceil(10.0 * i / n) AS INTEGER) AS decile, count(*) AS loans,
  CAST(sum(y) AS BIGINT) AS defaults, sum(y) / count(*) AS default_rate,
  min(pd) AS min_pd, max(pd) AS max_pd, avg(pd) AS avg_pd
FROM r GROUP BY 1"""

SWEEP = tuple(k / 20 for k in range(1, 20))


def threshold_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confusion counts, precision and recall at cut-offs 0.05, 0.10, ..., 0.95 in one pass."""
    joined = scored_outcomes(spark, tables_dir)
    y, pd = F.col("default"), F.col("pd")
    aggs = [a for i, t in enumerate(SWEEP) for a in m.confusion_aggs(pd, y, t, suffix=str(i))]
    row = joined.agg(*aggs)
    structs = [F.struct(F.lit(t).alias("threshold"), F.col(f"tp{i}").alias("tp"),
                        F.col(f"fp{i}").alias("fp"), F.col(f"tn{i}").alias("tn"),
                        F.col(f"fn{i}").alias("fn"))
               for i, t in enumerate(SWEEP)]
    long = row.select(F.inline(F.array(*structs)))
    return long.select("threshold", "tp", "fp", "tn", "fn",
                       m.ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                       m.ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"))


THRESHOLD_SWEEP_SQL = f"""WITH {SCORED_CTE},
t AS (SELECT k / 20.0 AS threshold FROM range(1, 20) r(k)),
c AS (SELECT threshold,
  count(*) FILTER (WHERE pd >= threshold AND y = 1) AS tp,
  count(*) FILTER (WHERE pd >= threshold AND y = 0) AS fp,
  count(*) FILTER (WHERE pd < threshold AND y = 0) AS tn,
  count(*) FILTER (WHERE pd < threshold AND y = 1) AS fn
  FROM t LEFT JOIN j ON true GROUP BY threshold)
SELECT threshold, tp, fp, tn, fn,
  CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall
FROM c"""


def score_drift_psi(spark: SparkSession, tables_dir: str, floor_share: float = 0.0001) -> DataFrame:
    """Population stability index of all non-null scores, 2020 against 2019, in ten bands.

    One pass counts every (year, band) cell; empty bands are kept, and a zero
    share is replaced by `floor_share` inside the logarithm term only.
    """
    scores = tables(spark, tables_dir).bureau_scores.where(F.col("pd").isNotNull())
    year = F.year(utc_date(F.col("scored_at")))
    band = m.probability_band(F.col("pd"))
    aggs = []
    for b in range(10):
        aggs += [F.count_if((year == 2019) & (band == b)).alias(f"b{b}"),
                 F.count_if((year == 2020) & (band == b)).alias(f"r{b}")]
    row = scores.agg(F.count_if(year == 2019).alias("bn"), F.count_if(year == 2020).alias("rn"), *aggs)
    structs = [F.struct(F.lit(b / 10).alias("band_low"),
                        m.ratio(F.col(f"b{b}"), F.col("bn")).alias("baseline_share"),
                        m.ratio(F.col(f"r{b}"), F.col("rn")).alias("recent_share"))
               for b in range(10)]
    long = row.select(F.inline(F.array(*structs)))
    floor = F.lit(floor_share)
    bs = F.when(F.col("baseline_share") == 0, floor).otherwise(F.col("baseline_share"))
    rs = F.when(F.col("recent_share") == 0, floor).otherwise(F.col("recent_share"))
    parts = long.withColumn("psi_part", (rs - bs) * F.log(rs / bs))
    return parts.withColumn("psi_total", F.sum("psi_part").over(Window.partitionBy()))


SCORE_DRIFT_PSI_SQL = """WITH s AS (
  SELECT least(CAST(floor(pd * 10) AS INTEGER), 9) AS band, year(scored_at) AS yr
  FROM bureau_scores WHERE pd IS NOT NULL AND year(scored_at) IN (2019, 2020)),
b AS (SELECT range AS band FROM range(0, 10)),
c AS (SELECT b.band,
        (SELECT count(*) FROM s WHERE s.band = b.band AND yr = 2019) * 1.0
          / (SELECT count(*) FROM s WHERE yr = 2019) AS baseline_share,
        (SELECT count(*) FROM s WHERE s.band = b.band AND yr = 2020) * 1.0
          / (SELECT count(*) FROM s WHERE yr = 2020) AS recent_share
      FROM b),
p AS (SELECT band / 10.0 AS band_low, baseline_share, recent_share,
        (CASE WHEN recent_share = 0 THEN 0.0001 ELSE recent_share END
         - CASE WHEN baseline_share = 0 THEN 0.0001 ELSE baseline_share END)
        * ln((CASE WHEN recent_share = 0 THEN 0.0001 ELSE recent_share END)
             / (CASE WHEN baseline_share = 0 THEN 0.0001 ELSE baseline_share END)) AS psi_part
      FROM c)
SELECT band_low, baseline_share, recent_share, psi_part, sum(psi_part) OVER () AS psi_total FROM p"""
