"""The stored tables that answer lookups.

:class:`LookupTables` keeps the weekly fact sorted by name over its files, and
the names of each category sorted by category.  A lookup reads the few files
whose range of names holds its own, and no raw events.  Events that arrive later
show once the tables are stored again.

:func:`read_fact` is one reader for the fact, from Parquet or from the serving database.

Dashboards look the fact up many times; ``persist=True`` keeps the read in
executor memory (spilling to disk) for repeated lookups instead of rereading
the store.  Lookups stay lazy, so a name filter is still pushed to Parquet or
to the database.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.sources import jdbc
from weekpulse.sources.commits import Commits

FACT_COLUMNS = ["business_id", "week", "checkin_count", "average_stars", "name", "state", "categories"]


@dataclass(frozen=True)
class LookupTables:
    """Tables for lookups under ``root``.

    Facts with different week keys (``basis``) are stored side by side.
    """

    root: str

    @property
    def _tables(self) -> Commits:
        return Commits(f"{self.root.rstrip('/')}/lookups")

    def holds(self, spark: SparkSession, dataset: str) -> bool:
        return dataset in self._tables.current(spark)

    def store(self, spark: SparkSession, fact: DataFrame | None = None, bridge: DataFrame | None = None, basis: str = "calendar") -> None:
        """Replace the fact, the names by category, or both together."""
        tables = {}
        if fact is not None:
            # The id splits a chain, or the rows without a name, over several files.
            tables[f"fact_{basis}"] = fact.select(*FACT_COLUMNS).repartitionByRange("name", "business_id").sortWithinPartitions("name", "business_id", "week")
        if bridge is not None:
            names = bridge.select("category", "name").distinct()
            tables["names"] = names.repartitionByRange("category", "name").sortWithinPartitions("category", "name")
        self._tables.replace(spark, tables)

    def fact(self, spark: SparkSession, basis: str = "calendar") -> DataFrame:
        return self._tables.read(spark, f"fact_{basis}")

    def names(self, spark: SparkSession, category: str) -> DataFrame:
        """The distinct business names in one category tag."""
        return self._tables.read(spark, "names").where(F.col("category") == F.lit(category)).select("name")


def read_fact(
    spark: SparkSession,
    parquet_path: str | None = None,
    url: str | None = None,
    properties: dict[str, str] | None = None,
    table: str = jdbc.FACT_TABLE,
    arrays: str = jdbc.NATIVE,
    persist: bool = False,
) -> DataFrame:
    """The weekly fact from ``parquet_path`` or, if given ``url``, from the database."""
    if (parquet_path is None) == (url is None):
        raise ValueError("give exactly one of parquet_path and url")
    if parquet_path is not None:
        fact = spark.read.parquet(parquet_path)
    else:
        fact = jdbc.read_table(spark, url, table, properties or {}, arrays, ("categories",))
    fact = fact.select(*FACT_COLUMNS)
    return fact.persist(StorageLevel.MEMORY_AND_DISK) if persist else fact
