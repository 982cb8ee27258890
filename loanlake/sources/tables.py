"""Readers for the loan tables stored as Parquet, one folder per table set.

Each reader returns a lazy scan; Catalyst pushes later filters and column
choices down into it, so a query reading two columns scans two columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LOAN_BOOK = "loan_book"
LOAN_CSV_LINES = "loan_csv_lines"
STATUS_EVENTS = "loan_status_events"
EXPOSURE_INPUTS = "exposure_inputs"
BUREAU_SCORES = "bureau_scores"

TABLES = (LOAN_BOOK, LOAN_CSV_LINES, STATUS_EVENTS, EXPOSURE_INPUTS, BUREAU_SCORES)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one Parquet table from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


class LoanTables:
    """The loan tables of one folder, read lazily by name."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.tables_dir, name)

    @property
    def loan_book(self) -> DataFrame:
        return self.read(LOAN_BOOK)

    @property
    def loan_csv_lines(self) -> DataFrame:
        return self.read(LOAN_CSV_LINES)

    @property
    def status_events(self) -> DataFrame:
        return self.read(STATUS_EVENTS)

    @property
    def exposure_inputs(self) -> DataFrame:
        return self.read(EXPOSURE_INPUTS)

    @property
    def bureau_scores(self) -> DataFrame:
        return self.read(BUREAU_SCORES)
