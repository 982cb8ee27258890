"""Data-quality jobs: repeats and restatements, value-domain checks, category
hygiene, orphan keys and late loads.

Counting jobs pre-aggregate before any join or wide shuffle: copies of a row
collapse in the map-side partial aggregate, and feeds are reduced to one row
per loan before they meet the loan book, so a hot key or a heavily repeated
row never lands whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlake.config import ALL_STATUSES, CATEGORY_COLUMNS, TEXT_COLUMNS
from loanlake.functions.columns import (exact_eq, exact_in, present_value, utc_month_start,
                                        whole_days_between)
from loanlake.operators.book import distinct_by, extract_snapshots
from loanlake.plans.common import CURRENT_BOOK_CTE, current, tables
from loanlake.plans.schema import LOAN_BOOK_RAW_COLUMNS


def duplicate_rows_report(spark: SparkSession, tables_dir: str,
                          copy_key: tuple[str, ...] | None = ("loan_id", "extract_date", "loaded_at"),
                          ) -> DataFrame:
    """Total, distinct and repeated rows, restated (loan, extract) keys and distinct loans.

    The loan-book feed guarantees that rows equal in loan, extract and load
    time are copies of one load, so identical rows are found by that key and
    only three columns are shuffled.  With `copy_key=None` rows are compared
    on every column instead.  Four reductions are chained from fine to coarse
    keys; each step shrinks the data before the next shuffle.
    """
    book = tables(spark, tables_dir).loan_book
    key = list(copy_key) if copy_key else book.columns
    rows = book.groupBy(*key).agg(F.count(F.lit(1)).alias("copies"))
    per_extract = (rows.groupBy("loan_id", "extract_date")
                       .agg(F.sum("copies").alias("total"), F.count(F.lit(1)).alias("distinct_rows"),
                            F.countDistinct("loaded_at").alias("loads")))
    per_loan = (per_extract.groupBy("loan_id")
                           .agg(F.sum("total").alias("total"),
                                F.sum("distinct_rows").alias("distinct_rows"),
                                F.count_if(F.col("loads") > 1).alias("restated")))
    return per_loan.agg(
        F.coalesce(F.sum("total"), F.lit(0)).cast("long").alias("total_rows"),
        F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("long").alias("distinct_rows"),
        (F.coalesce(F.sum("total"), F.lit(0)) - F.coalesce(F.sum("distinct_rows"), F.lit(0)))
        .cast("long").alias("repeated_rows"),
        F.coalesce(F.sum("restated"), F.lit(0)).cast("long").alias("restated_keys"),
        F.count(F.lit(1)).cast("long").alias("distinct_loans"))


_ALL_BOOK = ", ".join(n for n, _ in LOAN_BOOK_RAW_COLUMNS)
DUPLICATE_ROWS_REPORT_SQL = f"""SELECT
  (SELECT count(*) FROM loan_book) AS total_rows,
  (SELECT count(*) FROM (SELECT DISTINCT {_ALL_BOOK} FROM loan_book)) AS distinct_rows,
  (SELECT count(*) FROM loan_book) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL_BOOK} FROM loan_book))
    AS repeated_rows,
  (SELECT count(*) FROM (SELECT loan_id, extract_date FROM loan_book GROUP BY 1, 2
                         HAVING count(DISTINCT loaded_at) > 1)) AS restated_keys,
  (SELECT count(DISTINCT loan_id) FROM loan_book) AS distinct_loans"""


def _domain_rules(book: DataFrame) -> list[tuple[str, object]]:
    grade, status, app = F.col("grade"), F.col("loan_status"), F.col("application_type")
    sub = F.col("sub_grade")
    last = F.substring(sub, -1, 1)
    sub_ok = F.coalesce((F.concat(grade, last) == sub) & last.isin("1", "2", "3", "4", "5")
                        & (F.length(sub) == F.length(grade) + 1), F.lit(False))
    dti = F.col("debt_to_income")
    return [
        ("grade_unknown", ~exact_in(grade, ["A", "B", "C", "D", "E", "F", "G"])),
        ("status_unknown", ~exact_in(status, ALL_STATUSES)),
        ("application_type_unknown", ~exact_in(app, ["individual", "joint"])),
        ("sub_grade_mismatch", ~sub_ok),
        ("dti_out_of_range", F.coalesce(F.isnan(dti) | (dti < 0) | (dti > 100), F.lit(False))),
        ("joint_income_on_individual",
         exact_eq(app, "individual") & F.coalesce(present_value(F.col("annual_income_joint")),
                                                  F.lit(False))),
        ("amount_not_positive", F.coalesce(F.col("loan_amount") <= 0, F.lit(False))),
    ]


def domain_rule_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the current book breaking each value-domain rule, zero counts included."""
    book = current(spark, tables_dir)
    rules = _domain_rules(book)
    row = book.agg(F.count(F.lit(1)).alias("__n"),
                   *[F.count_if(cond).alias(f"v{i}") for i, (_, cond) in enumerate(rules)])
    structs = [F.struct(F.lit(name).alias("rule"), F.col(f"v{i}").alias("violating_rows"))
               for i, (name, _) in enumerate(rules)]
    return row.select(F.inline(F.array(*structs)), "__n").select(
        "rule", "violating_rows",
        F.try_divide(F.col("violating_rows").cast("double"), F.col("__n")).alias("share"))


DOMAIN_RULE_VIOLATIONS_SQL = f"""WITH {CURRENT_BOOK_CTE},
r AS (SELECT
  count(*) AS n,
  count(*) FILTER (WHERE grade IS NULL OR grade NOT IN ('A','B','C','D','E','F','G')) AS grade_unknown,
  count(*) FILTER (WHERE loan_status IS NULL OR loan_status NOT IN
     ('Current','Fully Paid','Charged Off','Late (31-120 days)','Late (16-30 days)','In Grace Period'))
     AS status_unknown,
  count(*) FILTER (WHERE application_type IS NULL OR application_type NOT IN ('individual','joint'))
     AS application_type_unknown,
  count(*) FILTER (WHERE NOT coalesce(length(sub_grade) = length(grade) + 1
                                      AND sub_grade = grade || right(sub_grade, 1)
                                      AND right(sub_grade, 1) IN ('1','2','3','4','5'), false))
     AS sub_grade_mismatch,
  count(*) FILTER (WHERE isnan(debt_to_income) OR debt_to_income < 0 OR debt_to_income > 100)
     AS dti_out_of_range,
  count(*) FILTER (WHERE application_type = 'individual' AND annual_income_joint IS NOT NULL
                   AND NOT isnan(annual_income_joint)) AS joint_income_on_individual,
  count(*) FILTER (WHERE loan_amount <= 0) AS amount_not_positive
FROM current_book)
SELECT rule, violating_rows, CASE WHEN n = 0 THEN NULL ELSE violating_rows / n END AS share
FROM (""" + "\n UNION ALL ".join(
    f"SELECT '{r}' AS rule, {r} AS violating_rows, n FROM r"
    for r in ("grade_unknown", "status_unknown", "application_type_unknown", "sub_grade_mismatch",
              "dti_out_of_range", "joint_income_on_individual", "amount_not_positive")) + ")"


def category_cardinality_check(spark: SparkSession, tables_dir: str, limit: int = 100,
                               rsd: float = 0.01) -> DataFrame:
    """Estimated distinct texts per string column, and whether they exceed `limit`.

    The text columns are unpivoted to (column, value) pairs and one
    HyperLogLog++ sketch per column is kept by a grouped aggregate: bounded
    memory per column whatever the table size, and a 1% standard error keeps
    the estimate within 5% of the true count.
    """
    book = current(spark, tables_dir)
    cols = [c for c in TEXT_COLUMNS if c in book.columns]
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]
    pairs = book.select(F.inline(F.array(*structs)))
    return (pairs.groupBy("column_name")
                 .agg(F.approx_count_distinct("value", rsd).cast("long").alias("approx_distinct"))
                 .withColumn("over_limit", F.col("approx_distinct") > F.lit(limit)))


def normalized_text(c) -> object:
    """Trim surrounding white space and lower-case the text."""
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def category_text_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category values that differ only in case or surrounding spaces from another value.

    Values are counted per column first; the variant test then runs over
    distinct values only.
    """
    book = current(spark, tables_dir)
    cols = [c for c in CATEGORY_COLUMNS if c in book.columns]
    structs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in cols]
    values = (book.select(F.inline(F.array(*structs)))
                  .where(F.col("raw_value").isNotNull())
                  .groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
                  .withColumn("normalized_value", normalized_text(F.col("raw_value"))))
    w = Window.partitionBy("column_name", "normalized_value")
    return (values.withColumn("__variants", F.count(F.lit(1)).over(w))
                  .where(F.col("__variants") > 1)
                  .select("column_name", "raw_value", "normalized_value", "rows"))


CATEGORY_TEXT_VARIANTS_SQL = f"""WITH {CURRENT_BOOK_CTE},
v AS (""" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS raw_value, count(*) AS rows FROM current_book "
    f"WHERE {c} IS NOT NULL GROUP BY {c}" for c in CATEGORY_COLUMNS) + """),
n AS (SELECT *, lower(regexp_replace(raw_value, '^\\s+|\\s+$', '', 'g')) AS normalized_value FROM v)
SELECT column_name, raw_value, normalized_value, rows FROM n
QUALIFY count(*) OVER (PARTITION BY column_name, normalized_value) > 1"""


def normalized_title(c):
    """Trim, collapse inner white-space runs to one space, lower-case."""
    return F.lower(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " "))


def top_employer_titles(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The `top` most common normalised job titles in the current book.

    Planned as a partial top-k on every task followed by one small merge.
    """
    book = current(spark, tables_dir)
    titles = (book.select(normalized_title(F.col("emp_title")).alias("title"))
                  .where(F.col("title").isNotNull() & (F.col("title") != ""))
                  .groupBy("title").agg(F.count(F.lit(1)).alias("loans")))
    best = titles.orderBy(F.desc("loans"), F.asc("title")).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(F.desc("loans"), F.asc("title"))).cast("int").alias("rank"),
        "title", "loans")


TOP_EMPLOYER_TITLES_SQL = f"""WITH {CURRENT_BOOK_CTE},
t AS (SELECT lower(regexp_replace(regexp_replace(emp_title, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g'))
             AS title FROM current_book),
c AS (SELECT title, count(*) AS loans FROM t WHERE title IS NOT NULL AND title <> '' GROUP BY title)
SELECT CAST(row_number() OVER (ORDER BY loans DESC, title) AS INTEGER) AS rank, title, loans
FROM c ORDER BY loans DESC, title LIMIT 20"""


def orphan_loan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and loans in each loan-keyed feed whose loan_id the loan book does not know.

    Each feed is first reduced to (feed, loan_id, rows); the three reduced
    feeds meet the distinct book keys in one join of unique keys.
    """
    t = tables(spark, tables_dir)
    events = distinct_by(t.status_events, ["event_id"])
    feeds = None
    for name, df in (("loan_status_events", events), ("exposure_inputs", t.exposure_inputs),
                     ("bureau_scores", t.bureau_scores)):
        per_loan = df.groupBy("loan_id").agg(F.count(F.lit(1)).alias("rows")) \
                     .withColumn("source_table", F.lit(name))
        feeds = per_loan if feeds is None else feeds.unionByName(per_loan)
    known = t.loan_book.select("loan_id").distinct().withColumn("__known", F.lit(True))
    joined = feeds.join(known, "loan_id", "left")
    orphan = F.col("__known").isNull()
    return (joined.groupBy("source_table")
                  .agg(F.sum("rows").cast("long").alias("row_count"),
                       F.coalesce(F.sum(F.when(orphan, F.col("rows"))), F.lit(0)).cast("long")
                       .alias("orphan_rows"),
                       F.count_if(orphan).cast("long").alias("orphan_loans")))


ORPHAN_LOAN_REFERENCES_SQL = """WITH ev AS (SELECT DISTINCT * FROM loan_status_events),
book AS (SELECT DISTINCT loan_id FROM loan_book),
f AS (SELECT 'loan_status_events' AS source_table, loan_id FROM ev
      UNION ALL SELECT 'exposure_inputs', loan_id FROM exposure_inputs
      UNION ALL SELECT 'bureau_scores', loan_id FROM bureau_scores)
SELECT source_table, count(*) AS row_count,
  count(*) FILTER (WHERE loan_id NOT IN (SELECT loan_id FROM book) OR loan_id IS NULL) AS orphan_rows,
  count(DISTINCT loan_id) FILTER (WHERE loan_id NOT IN (SELECT loan_id FROM book)) AS orphan_loans
FROM f GROUP BY source_table"""


def late_arrival_report(spark: SparkSession, tables_dir: str, book_days: int = 30,
                        event_days: int = 7) -> DataFrame:
    """Late rows per month for loan-book loads and status events.

    A load is late when loaded_at is more than `book_days` after its
    extract_date; an event when received_at is more than `event_days` after
    event_time.
    """
    t = tables(spark, tables_dir)
    book = t.loan_book.select(F.lit("loan_book").alias("source"),
                              F.col("extract_date").alias("at"), F.col("loaded_at").alias("seen"),
                              F.lit(book_days).alias("allowed"))
    events = distinct_by(t.status_events, ["event_id"]).select(
        F.lit("loan_status_events").alias("source"), F.col("event_time").alias("at"),
        F.col("received_at").alias("seen"), F.lit(event_days).alias("allowed"))
    both = book.unionByName(events)
    delay_us = F.unix_micros("seen") - F.unix_micros("at")
    return (both.groupBy("source", utc_month_start(F.col("at")).alias("month"))
                .agg(F.count(F.lit(1)).alias("row_count"),
                     F.count_if(delay_us > F.col("allowed").cast("long") * F.lit(86_400_000_000))
                     .alias("late_rows"),
                     F.max(whole_days_between(F.col("at"), F.col("seen"))).alias("max_delay_days")))


LATE_ARRIVAL_REPORT_SQL = """WITH ev AS (SELECT DISTINCT * FROM loan_status_events),
u AS (SELECT 'loan_book' AS source, extract_date AS t0, loaded_at AS t1, 30 AS allowed FROM loan_book
      UNION ALL SELECT 'loan_status_events', event_time, received_at, 7 FROM ev)
SELECT source, date_trunc('month', t0) AS month, count(*) AS row_count,
  count(*) FILTER (WHERE epoch_us(t1) - epoch_us(t0) > allowed * 86400000000) AS late_rows,
  CAST(max(floor((epoch_us(t1) - epoch_us(t0)) / 86400000000)) AS BIGINT) AS max_delay_days
FROM u GROUP BY source, date_trunc('month', t0)"""


def status_mix_by_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loans per status in each monthly extract, and their share of the extract."""
    snaps = extract_snapshots(tables(spark, tables_dir).loan_book)
    counts = snaps.groupBy("extract_date", "loan_status").agg(F.count(F.lit(1)).alias("loans"))
    total = F.sum("loans").over(Window.partitionBy("extract_date"))
    return counts.withColumn("share", F.col("loans") / total)


STATUS_MIX_BY_EXTRACT_SQL = """WITH s AS (
  SELECT * FROM loan_book
  QUALIFY row_number() OVER (PARTITION BY loan_id, extract_date ORDER BY loaded_at DESC) = 1)
SELECT extract_date, loan_status, count(*) AS loans,
  count(*) / sum(count(*)) OVER (PARTITION BY extract_date) AS share
FROM s GROUP BY extract_date, loan_status"""
