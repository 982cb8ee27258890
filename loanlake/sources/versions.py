"""Tables that are replaced as a whole: each write adds a version, readers take the last complete one.

A job that dies while it writes leaves a version without its success mark, which
nobody reads.  Old versions stay until their owner removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlake.session import path_exists

_PREFIX = "version-"


def _versions(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of all versions in a folder, complete or not, in order."""
    if not path_exists(spark, folder):
        return []
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [status.getPath().getName() for status in found]
    return sorted(int(name[len(_PREFIX):]) for name in names if name.startswith(_PREFIX))


def latest_version(spark: SparkSession, folder: str) -> DataFrame | None:
    """The table as last written in full; None if it never was."""
    for number in reversed(_versions(spark, folder)):
        path = f"{folder}/{_PREFIX}{number:06}"
        if path_exists(spark, f"{path}/_SUCCESS"):
            return spark.read.parquet(path)
    return None


def write_version(df: DataFrame, folder: str) -> DataFrame:
    """Write `df`, which may read the table itself, as the next version and return it as written."""
    spark = df.sparkSession
    path = f"{folder}/{_PREFIX}{max(_versions(spark, folder), default=0) + 1:06}"
    df.write.parquet(path)
    return spark.read.parquet(path)
