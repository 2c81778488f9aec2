"""Serving tables in a relational database over JDBC.

The weekly fact, category catalog and bridge are copied into their own
tables, each replaced completely.  List columns are stored natively on
databases with array columns (PostgreSQL ``text[]``); for databases without
them, ``arrays="json"`` stores them as JSON text and turns them back into
lists on read.  Writes run one connection per partition; ``num_partitions``
caps the number of concurrent connections and ``batch_size`` sets rows per
insert batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from weekpulse.operators.lookups import TREND, prefix_total

FACT_TABLE = "weekly_fact"
CATALOG_TABLE = "business_categories"
BRIDGE_TABLE = "business_name_and_category"

NATIVE = "native"
JSON = "json"


def _array_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, ArrayType)]


def encode_arrays(df: DataFrame) -> DataFrame:
    """List columns as JSON text, for databases without arrays."""
    return df.select(*[F.to_json(c).alias(c) if c in _array_columns(df) else F.col(c) for c in df.columns])


def write_options(properties: dict[str, str], num_partitions: int | None, batch_size: int | None) -> dict[str, str]:
    options = dict(properties)
    if num_partitions:
        options["numPartitions"] = str(num_partitions)
    if batch_size:
        options["batchsize"] = str(batch_size)
    return options


def write_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    arrays: str = NATIVE,
    num_partitions: int | None = None,
    batch_size: int | None = None,
) -> None:
    """Replace ``table`` with the rows of ``df``."""
    if arrays == JSON:
        df = encode_arrays(df)
    df.write.jdbc(url, table, mode="overwrite", properties=write_options(properties, num_partitions, batch_size))


def read_table(
    spark: SparkSession, url: str, table: str, properties: dict[str, str], arrays: str = NATIVE, array_columns: tuple[str, ...] = ()
) -> DataFrame:
    """Read ``table``; with ``arrays="json"`` the named columns become lists again."""
    df = spark.read.jdbc(url, table, properties=dict(properties))
    if arrays == JSON:
        df = df.select(*[F.from_json(c, "array<string>").alias(c) if c in array_columns else F.col(c) for c in df.columns])
    return df


def publish_tables(
    spark: SparkSession,
    fact_path: str,
    catalog_path: str,
    bridge_path: str,
    url: str,
    properties: dict[str, str],
    fact_table: str = FACT_TABLE,
    arrays: str = NATIVE,
) -> DataFrame:
    """Copy the stored fact, catalog and bridge to the database; return the fact as read back."""
    write_table(spark.read.parquet(fact_path), url, fact_table, properties, arrays)
    write_table(spark.read.parquet(catalog_path), url, CATALOG_TABLE, properties, arrays)
    write_table(spark.read.parquet(bridge_path), url, BRIDGE_TABLE, properties, arrays)
    return read_table(spark, url, fact_table, properties, arrays, ("categories",))


# The drill-down query; the name and category are bound parameters.
DRILL_DOWN_SQL = """SELECT business_id, name, week, checkin_count, average_stars FROM {view}
WHERE name = :name AND array_contains(categories, :category)"""


def drill_down(fact: DataFrame, name: str, category: str) -> DataFrame:
    """``week, checkin_count, average_stars, checkin_count_trend`` of one name and category.

    The parameters are bound, never pasted into the text; against a JDBC
    source Spark sends the name equality to the database as a filter.
    """
    spark = fact.sparkSession
    view = f"serving_fact_{uuid.uuid4().hex}"
    fact.createOrReplaceTempView(view)
    selected = spark.sql(DRILL_DOWN_SQL.format(view=view), args={"name": name, "category": category})
    return prefix_total(selected, ["name"]).select("week", "checkin_count", "average_stars", TREND)


def jdbc_query(
    spark: SparkSession, url: str, properties: dict[str, str], name: str, category: str,
    fact_table: str = FACT_TABLE, arrays: str = NATIVE,
) -> DataFrame:
    """The drill-down answered from the serving fact table."""
    return drill_down(read_table(spark, url, fact_table, properties, arrays, ("categories",)), name, category)
