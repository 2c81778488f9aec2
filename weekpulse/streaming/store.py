"""Keyed tables kept current by batches of changed rows.

A :class:`Changelog` stores each batch's rows in its own ``_batch=N``
partition.  Writing a batch replaces only that partition, so replaying a
micro-batch after a restart rewrites the same files instead of adding rows;
reading takes, for each key, the rows of the latest batch that wrote it.
Keys may own several rows (a business owns all of its weekly rows), and a
key rewritten by a later batch is replaced as a whole.

So that reading doesn't slow down with every batch, the batches are merged from
time to time into a snapshot of the current rows.  Readers then take the
snapshot and the batches after it.  The files of merged batches stay for readers
that still use them; whoever owns the table may remove them later.

:class:`FactStore` keeps the weekly fact current this way: it stores the
additive weekly totals next to the fact, and a new batch of events rewrites
only the businesses it touches, from the batch's first week on.  So a store that
grows in the order of time writes each week about once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekpulse.operators import dimensions as D
from weekpulse.operators import series as S
from weekpulse.sources.commits import Commits
from weekpulse.sources.zones import checkpoint_root, list_folders, path_exists

BATCH = "_batch"
# A table with this many batches after its snapshot gets a new one.
MERGE_BATCHES = 50


@dataclass(frozen=True)
class Changelog:
    path: str
    keys: tuple[str, ...]

    @property
    def schema_path(self) -> str:
        return f"{self.path.rstrip('/')}_schema"

    @property
    def snapshots(self) -> Commits:
        return Commits(f"{self.path.rstrip('/')}_snapshots")

    def write(self, rows: DataFrame, batch_id: int, merge_after: int | None = MERGE_BATCHES) -> None:
        """Store a batch, replacing an earlier delivery of it.

        When ``merge_after`` batches lie behind it, they are merged first; the
        new one stays apart, as it may be delivered again.
        """
        spark = rows.sparkSession
        # A batch without rows leaves no file to read the schema from, so an empty table keeps it.
        rows.limit(0).write.mode("ignore").parquet(self.schema_path)
        if merge_after and len([b for b in self.batches(spark) if b < batch_id]) >= merge_after:
            self.compact(spark, batch_id - 1)
        (
            rows.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH)
            .parquet(self.path)
        )

    def exists(self, spark: SparkSession) -> bool:
        return path_exists(spark, self.schema_path)

    def merged_upto(self, spark: SparkSession) -> int:
        """The last batch in the snapshot; -1 without one."""
        if "upto" not in self.snapshots.current(spark):
            return -1
        return self.snapshots.read(spark, "upto").first().upto

    def batches(self, spark: SparkSession) -> list[int]:
        """The batches with rows that are not in the snapshot, oldest first."""
        merged = self.merged_upto(spark)
        numbers = [int(n.removeprefix(f"{BATCH}=")) for n in list_folders(spark, self.path) if n.startswith(f"{BATCH}=")]
        return sorted(n for n in numbers if n > merged)

    def history(self, spark: SparkSession) -> DataFrame:
        """The snapshot's rows and all rows of later batches, with the batch that wrote them."""
        schema = spark.read.parquet(self.schema_path).schema.add(BATCH, "long")
        paths = [f"{self.path.rstrip('/')}/{BATCH}={n}" for n in self.batches(spark)]
        later = spark.read.schema(schema).option("basePath", self.path).parquet(*paths) if paths else spark.createDataFrame([], schema)
        if "rows" not in self.snapshots.current(spark):
            return later
        return self.snapshots.read(spark, "rows").select(*schema.names).unionByName(later)

    def _latest(self, history: DataFrame) -> DataFrame:
        if not self.keys:
            return history
        latest = history.groupBy(*self.keys).agg(F.max(BATCH).alias(BATCH))
        return history.join(latest, [*self.keys, BATCH], "left_semi")

    def read(self, spark: SparkSession) -> DataFrame:
        """Current rows: for each key, the rows written by its latest batch; without keys, all rows."""
        return self._latest(self.history(spark)).drop(BATCH)

    def read_keys(self, spark: SparkSession, keys: DataFrame, where: Column, before: int) -> DataFrame:
        """Current rows with the given keys (or a part of them), as of the batches before ``before`` (not one in the snapshot).

        ``where`` limits the rows by their keys.
        """
        history = self.history(spark).where(where & (F.col(BATCH) < before))
        return self._latest(history.join(keys, keys.columns, "left_semi")).drop(BATCH)

    def compact(self, spark: SparkSession, upto: int | None = None) -> None:
        """Merge the batches up to ``upto`` (all by default) into a new snapshot.

        Readers see the table as it was until the snapshot is complete, and the
        same rows from then on.  Batches must not be written meanwhile.
        """
        pending = [b for b in self.batches(spark) if upto is None or b <= upto]
        if not pending:
            return
        merged = self._latest(self.history(spark).where(F.col(BATCH) <= pending[-1]))
        last = spark.createDataFrame([(pending[-1] if upto is None else upto,)], "upto long").coalesce(1)
        self.snapshots.replace(spark, {"rows": merged, "upto": last})


TOTAL_COLUMNS = ["business_id", "week", "checkin_count", "reviews", "stars_sum", "stars_n"]
FACT_COLUMNS = ["business_id", "week", "checkin_count", "average_stars", "name", "state", "categories"]


@dataclass(frozen=True)
class FactStore:
    """The weekly fact and its weekly totals, both replaced per touched business from a batch's first week on."""

    root: str

    @property
    def totals(self) -> Changelog:
        return Changelog(f"{self.root.rstrip('/')}/totals", ("business_id", "week"))

    @property
    def fact(self) -> Changelog:
        return Changelog(f"{self.root.rstrip('/')}/fact", ("business_id", "week"))

    def merge_totals(
        self, spark: SparkSession, new_totals: DataFrame, business: DataFrame, batch_id: int, additive: bool = True
    ) -> None:
        """Merge weekly totals and rewrite the fact of the businesses they touch.

        With ``additive`` the totals of new events are added to the stored
        ones; otherwise each row replaces the stored totals of its week (the
        rows of a running streaming aggregation are already cumulative).  The
        totals are written first, then the touched businesses' series is rebuilt
        from them, from the batch's first week on, so a late review changes the
        ratings carried into the weeks after it.  Only batches before ``batch_id`` are read, so a
        replayed batch gives the same result.  A batch that is in the snapshot
        already has been merged and is left alone.
        """
        if batch_id <= self.fact.merged_upto(spark):
            return
        new_totals = new_totals.select(*TOTAL_COLUMNS)
        since = F.lit(new_totals.agg(F.min("week")).first()[0]).cast("int")
        if self.totals.exists(spark):
            touched = new_totals.select("business_id").distinct()
            stored = self.totals.read_keys(spark, touched, F.col("week") >= since, before=batch_id)
            if additive:
                combined = S.add_totals(stored, new_totals)
            else:
                combined = stored.join(new_totals, ["business_id", "week"], "left_anti").unionByName(new_totals)
            # Checkpointed, so the write below does not read the path it writes.
            checkpoint_root(spark)
            combined = combined.checkpoint()
        else:
            combined = new_totals
        if len([b for b in self.fact.batches(spark) if b < batch_id]) >= MERGE_BATCHES:
            self.compact(spark, batch_id - 1)
        self.totals.write(combined.select(*TOTAL_COLUMNS), batch_id, merge_after=None)
        written = self.totals.history(spark).where(F.col(BATCH) == batch_id).drop(BATCH)
        self.write_fact(written, business, batch_id, since)

    def write_fact(self, totals: DataFrame, business: DataFrame, batch_id: int, since: Column) -> None:
        """Store the series of ``totals``, which begin at week ``since`` with the ratings carried up to it."""
        earlier = None
        if self.fact.exists(spark := totals.sparkSession):
            # A week's latest batch counts; both are compared as one number.
            order = F.shiftleft(F.col("week").cast("long"), 43) + F.col(BATCH)
            rows = self.fact.history(spark).where((F.col("week") < since) & (F.col(BATCH) < batch_id))
            earlier = rows.groupBy("business_id").agg(F.max_by("average_stars", order).alias("average_stars"))
        series = S.series_from_totals(totals, earlier=earlier)
        self.fact.write(D.enrich(series, business).select(*FACT_COLUMNS), batch_id, merge_after=None)

    def compact(self, spark: SparkSession, upto: int | None = None) -> None:
        """Merge the batches up to ``upto`` (all by default) of both tables.

        A batch's fact is written last, so batches with a fact are complete.
        The fact is merged first: after a stop in between, its snapshot still
        tells which batches are done.
        """
        complete = [b for b in self.fact.batches(spark) if upto is None or b <= upto]
        upto = max(complete, default=self.fact.merged_upto(spark))
        self.fact.compact(spark, upto)
        self.totals.compact(spark, upto)

    def merge_events(
        self, spark: SparkSession, checkins: DataFrame, reviews: DataFrame, business: DataFrame, batch_id: int
    ) -> None:
        """Merge a batch of valid check-in and review events into the store."""
        self.merge_totals(spark, S.weekly_totals(checkins, reviews), business, batch_id)

    def read_fact(self, spark: SparkSession) -> DataFrame:
        """The current fact; a business's weeks all have its name, state and categories as last written."""
        rows = self.fact.history(spark)
        business = Window.partitionBy("business_id").orderBy(F.desc(BATCH))
        rows = rows.withColumns({c: F.first(c).over(business) for c in D.FACT_ATTRIBUTES})
        versions = Window.partitionBy("business_id", "week").orderBy(F.desc(BATCH))
        return rows.withColumn("_version", F.row_number().over(versions)).where("_version = 1").select(*FACT_COLUMNS)
