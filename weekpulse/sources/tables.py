"""Reading the source tables of the review site.

Every table lives as ``{folder}/{name}.parquet``; ``folder`` may be any Hadoop
file-system URI (``file:``, ``hdfs:``, ``s3a:``).  Reads stay lazy so that
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

BUSINESS = "business"
CHECKIN = "checkin"
REVIEW = "review"
REVIEWER = "reviewer"
TIP = "tip"
LANDING_LINES = "landing_lines"
LANDING_ARCHIVE = "landing_archive"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazily read one source table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Tables:
    """The source tables under one folder, read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)


def read_parts(spark: SparkSession, *paths: str) -> DataFrame:
    """Concatenate Parquet files or globs, matching columns by name and keeping every row.

    Files with different column sets merge into one schema, a column missing
    from a file reading as null.  A path that matches nothing is an error.
    """
    if not paths:
        raise ValueError("no paths given")
    return spark.read.option("mergeSchema", "true").parquet(*paths)
