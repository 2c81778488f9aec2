"""Rules that the raw datasets should keep, counted together instead of one scan per rule."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = {
    "business": ["name", "state", "categories"],
    "checkin": ["date", "business", "repeat"],
    "review": ["date", "stars", "business", "member", "repeat"],
    "tip": ["date", "business", "member", "repeat"],
    "reviewer": ["friends"],
}
ROWS = ""


def broken_rules(dataset: str, rows: DataFrame, broken: dict[str, Column]) -> DataFrame:
    """``dataset, rule, failed`` for rules that a row breaks by itself, and the number of rows, in one pass."""
    counts = [F.struct(F.lit(ROWS).alias("rule"), F.count(F.lit(1)).alias("failed"))]
    counts += [F.struct(F.lit(rule).alias("rule"), F.count_if(F.coalesce(c, F.lit(False))).alias("failed")) for rule, c in broken.items()]
    return rows.agg(F.array(*counts).alias("counts")).select(F.lit(dataset).alias("dataset"), F.inline("counts"))


def references(rule: str, rows: dict[str, DataFrame], key: str) -> DataFrame:
    """``dataset, rule, key, n``: how often each dataset names each ``key``, combined before anything is joined."""
    named = [r.select(F.lit(dataset).alias("dataset"), F.lit(rule).alias("rule"), F.col(key).alias("key")) for dataset, r in rows.items()]
    return reduce(DataFrame.unionByName, named).groupBy("dataset", "rule", "key").agg(F.count(F.lit(1)).alias("n"))


def unresolved(named: DataFrame, known: DataFrame) -> DataFrame:
    """``dataset, rule, failed``: the rows whose key is null or not among the distinct keys of ``known``."""
    return named.join(known.toDF("key"), "key", "left_anti").groupBy("dataset", "rule").agg(F.sum("n").alias("failed"))


def repeats(dataset: str, rows: DataFrame, *keys: str) -> DataFrame:
    """``dataset, rule, failed``: the rows beyond the first of each combination of ``keys``, nulls being equal."""
    copies = rows.groupBy(*keys).agg((F.count(F.lit(1)) - 1).alias("extra"))
    return copies.agg(F.sum("extra").alias("failed")).select(F.lit(dataset).alias("dataset"), F.lit("repeat").alias("rule"), "failed")


def quality_report(counted: list[DataFrame]) -> DataFrame:
    """``dataset, rule, rows, failed`` for every rule, whether or not it has a count."""
    found = reduce(DataFrame.unionByName, counted)
    spark = found.sparkSession
    rules = spark.createDataFrame([(d, r) for d, names in RULES.items() for r in names], "dataset string, rule string")
    totals = found.where(F.col("rule") == ROWS).select("dataset", F.col("failed").alias("rows"))
    failed = found.where(F.col("rule") != ROWS)
    joined = rules.join(totals, "dataset").join(failed, ["dataset", "rule"], "left")
    return joined.select("dataset", "rule", "rows", F.coalesce("failed", F.lit(0)).cast("long").alias("failed"))
