"""The business dimension: list columns, key check, enrichment, category tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekpulse.functions.text import as_list, split_list

# Columns of the business dimension that the weekly fact carries.
FACT_ATTRIBUTES = ["name", "state", "categories"]


class DuplicateKeyError(ValueError):
    """A dimension key that must be unique occurs on more than one row."""


def with_list_column(df: DataFrame, column: str) -> DataFrame:
    """Replace a comma-separated text column by its list, keeping every other column."""
    return df.withColumn(column, split_list(column))


def assert_unique(df: DataFrame, key: str) -> None:
    """Fail if ``key`` repeats in ``df``.

    Runs one aggregation over the key column only; at most a handful of
    offending keys travel to the driver for the message.
    """
    repeated = df.groupBy(key).count().where(F.col("count") > 1).limit(5).collect()
    if repeated:
        sample = ", ".join(repr(r[key]) for r in repeated)
        raise DuplicateKeyError(f"{key} is not unique; repeated values include {sample}")


def enrich(fact: DataFrame, business: DataFrame) -> DataFrame:
    """Left-join name, state and the categories list; facts without a business keep nulls.

    ``business`` holds ``categories`` as packed text or as an already split
    list.  Spark picks the join strategy: a broadcast when adaptive execution
    measures the dimension below the broadcast threshold, otherwise a
    sort-merge join that reuses the fact's partitioning on ``business_id``.
    """
    dim = business.select("business_id", "name", "state", as_list(business, "categories").alias("categories"))
    return fact.join(dim, "business_id", "left")


def active_ids(fact: DataFrame) -> DataFrame:
    return fact.select("business_id").distinct()


def category_bridge(fact: DataFrame, business: DataFrame) -> DataFrame:
    """Distinct ``(business_id, name, category)`` of businesses with activity.

    The dimension is semi-joined to the active ids first, so each business's
    list is exploded once rather than once per weekly row.  ``business_id`` is
    unique in the dimension, so removing repeats inside each list is enough.
    """
    active = business.join(active_ids(fact), "business_id", "left_semi")
    return active.select(
        "business_id",
        "name",
        F.explode(F.array_distinct(as_list(business, "categories"))).alias("category"),
    )


def category_catalog(bridge: DataFrame) -> DataFrame:
    """Distinct category tags of the bridge."""
    return bridge.select("category").distinct()
