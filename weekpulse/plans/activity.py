"""The weekly activity fact and the queries that build it.

For each business and week: the number of check-ins, and the latest known
weekly mean star rating, with the business's name, state and category list.
The job writes the fact, a category catalog and a business-category bridge
to the aggregated zone; every write replaces the earlier table, so a rerun
after a stop yields the same three tables.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession

from weekpulse.functions.time import CALENDAR, ISO
from weekpulse.operators import dimensions as D
from weekpulse.operators import events as E
from weekpulse.operators import series as S
from weekpulse.plans import sql_parts as Q
from weekpulse.sources.tables import Tables
from weekpulse.sources.zones import BRIDGE, CATALOG, FACT, Zones, checkpoint_root, work_root

log = logging.getLogger(__name__)

FACT_COLUMNS = ["business_id", "week", "checkin_count", "average_stars", "name", "state", "categories"]
# Rejected check-in pieces and reviews of the last run, stored beside the fact.
REJECTED_REPORT = "rejected_counts"


def build_totals(tables: Tables, basis: str = CALENDAR) -> DataFrame:
    """Additive weekly totals of valid check-ins and reviews (one row per fact row)."""
    return S.weekly_totals(E.checkin_events(tables.checkin, basis), E.review_events(tables.review, basis))


def build_series(tables: Tables, basis: str = CALENDAR) -> DataFrame:
    """The merged weekly series, without business attributes, as a lazy plan."""
    return S.series_from_totals(build_totals(tables, basis))


def build_fact(tables: Tables, basis: str = CALENDAR) -> DataFrame:
    """The weekly fact as a lazy plan over the source tables."""
    return D.enrich(build_series(tables, basis), tables.business).select(*FACT_COLUMNS)


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder.

    Used where one result feeds several branches of a plan: each branch
    prunes different columns, which defeats shuffle reuse, so without the
    cut every branch would scan and aggregate the raw events again.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def build_bridge(tables: Tables) -> DataFrame:
    """The category bridge as a lazy plan; active ids come straight from the events, without weekly totals."""
    checkins, reviews = E.checkin_events(tables.checkin), E.review_events(tables.review)
    return D.category_bridge(checkins.select("business_id").unionByName(reviews.select("business_id")), tables.business)


@dataclass(frozen=True)
class ActivityOutputs:
    fact: str
    catalog: str
    bridge: str
    rejected_checkins: int
    rejected_reviews: int


def run_weekly_activity(spark: SparkSession, tables, out_root: str, basis: str = CALENDAR) -> ActivityOutputs:
    """Build and store the fact, catalog and bridge under ``out_root``.

    ``tables`` supplies ``business``, ``checkin`` and ``review`` frames (a
    :class:`Tables` or any object with those attributes).  Checks that
    ``business_id`` is unique before joining, and counts the check-in pieces
    and reviews left out for a missing or invalid time while the fact is
    written (no extra pass over the events).
    """
    zones = Zones(out_root)
    # ISO-keyed tables live beside the calendar-keyed ones instead of replacing them.
    suffix = "" if basis == CALENDAR else f"_{basis}"
    D.assert_unique(tables.business, "business_id")

    checkin_obs = Observation("rejected_checkins")
    review_obs = Observation("rejected_reviews")
    checkins = E.checkin_events(tables.checkin, basis, observation=checkin_obs)
    reviews = E.review_events(tables.review, basis, observation=review_obs)
    fact = D.enrich(S.weekly_series(checkins, reviews), tables.business).select(*FACT_COLUMNS)

    fact_path = zones.aggregated(FACT + suffix)
    # Sorting each file by name lets drill-down lookups skip row groups by their statistics.
    fact.sortWithinPartitions("name", "business_id", "week").write.mode("overwrite").parquet(fact_path)
    rejected_checkins = int(checkin_obs.get.get("rejected", 0) or 0)
    rejected_reviews = int(review_obs.get.get("rejected", 0) or 0)
    log.info("weekly fact written to %s; rejected %d check-in pieces and %d reviews",
             fact_path, rejected_checkins, rejected_reviews)
    report = spark.sql(
        "SELECT * FROM VALUES ('checkin', CAST(:checkins AS BIGINT)), ('review', CAST(:reviews AS BIGINT)) AS t(source, rejected)",
        args={"checkins": rejected_checkins, "reviews": rejected_reviews},
    )
    report.coalesce(1).write.mode("overwrite").parquet(zones.aggregated(REJECTED_REPORT + suffix))

    # The category tables start from the stored fact, so the fact's plan runs once.
    stored = spark.read.parquet(fact_path)
    bridge_path, catalog_path = _store_categories(D.category_bridge(stored, tables.business), zones, suffix)
    return ActivityOutputs(fact_path, catalog_path, bridge_path, rejected_checkins, rejected_reviews)


def _store_categories(bridge: DataFrame, zones: Zones, suffix: str = "") -> tuple[str, str]:
    """Write the bridge and the catalog of its categories; returns their paths."""
    bridge_path, catalog_path = zones.aggregated(BRIDGE + suffix), zones.aggregated(CATALOG + suffix)
    bridge.write.mode("overwrite").parquet(bridge_path)
    D.category_catalog(bridge.sparkSession.read.parquet(bridge_path)).write.mode("overwrite").parquet(catalog_path)
    return bridge_path, catalog_path


def run_categories(spark: SparkSession, tables, out_root: str) -> tuple[str, str]:
    """Store the bridge and the catalog alone, for users who do not need the fact; returns their paths."""
    D.assert_unique(tables.business, "business_id")
    return _store_categories(build_bridge(tables), Zones(out_root))


def _run(spark: SparkSession, folder: str, out_root: str | None, basis: str) -> ActivityOutputs:
    return run_weekly_activity(spark, Tables(spark, folder), out_root or work_root(spark), basis)


# ---------------------------------------------------------------------------
# Queries over a folder of source tables.
# ---------------------------------------------------------------------------


def checkin_events(spark: SparkSession, folder: str) -> DataFrame:
    """One row per valid check-in with its time and calendar week key."""
    return E.checkin_events(Tables(spark, folder).checkin)


CHECKIN_EVENTS_SQL = f"WITH {Q.event_ctes()} SELECT business_id, checkin_time, week FROM checkins"


def weekly_event_count(spark: SparkSession, folder: str) -> DataFrame:
    """Check-ins per business and week."""
    return S.weekly_event_count(E.checkin_events(Tables(spark, folder).checkin))


WEEKLY_EVENT_COUNT_SQL = f"""WITH {Q.event_ctes()}
SELECT business_id, week, count(*) AS checkin_count FROM checkins GROUP BY business_id, week"""


def weekly_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stars per business and week, rounded to one decimal."""
    return S.weekly_mean_rating(E.review_events(Tables(spark, folder).review))


WEEKLY_MEAN_RATING_SQL = f"""WITH {Q.event_ctes()}
SELECT business_id, week, round(avg(stars), 1) AS average_stars FROM reviews GROUP BY business_id, week"""


def merge_weekly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly counts and ratings merged, the latest rating carried forward."""
    return build_series(Tables(spark, folder))


MERGE_WEEKLY_SERIES_SQL = f"WITH {Q.series_ctes()} SELECT * FROM series"


def weekly_activity(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """The flagship job: store fact, catalog and bridge; return the stored fact."""
    return spark.read.parquet(_run(spark, folder, out_root, CALENDAR).fact)


WEEKLY_ACTIVITY_SQL = f"WITH {Q.fact_ctes()} SELECT * FROM fact"


def weekly_activity_iso(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """The fact, its catalog and bridge keyed by ISO week-based year and ISO week."""
    return spark.read.parquet(_run(spark, folder, out_root, ISO).fact)


WEEKLY_ACTIVITY_ISO_SQL = f"WITH {Q.fact_ctes('iso')} SELECT * FROM fact"


def category_catalog(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Distinct category tags of active businesses, stored and read back."""
    return spark.read.parquet(run_categories(spark, Tables(spark, folder), out_root or work_root(spark))[1])


CATEGORY_CATALOG_SQL = f"WITH {Q.bridge_ctes()} SELECT DISTINCT category FROM bridge"


def category_bridge(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Active businesses with each of their category tags, stored and read back."""
    return spark.read.parquet(run_categories(spark, Tables(spark, folder), out_root or work_root(spark))[0])


CATEGORY_BRIDGE_SQL = f"WITH {Q.bridge_ctes()} SELECT business_id, name, category FROM bridge"


def rejected_events(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Write the check-in pieces and reviews dropped for a bad time apart from the fact."""
    t = Tables(spark, folder)
    path = Zones(out_root or work_root(spark)).rejected("events")
    E.rejected_events(t.checkin, t.review).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


REJECTED_EVENTS_SQL = f"""WITH {Q.event_ctes()}
SELECT 'checkin' AS source, business_id, piece AS raw_value FROM parsed_pieces WHERE t IS NULL
UNION ALL
SELECT 'review' AS source, business_id, date AS raw_value FROM parsed_reviews WHERE t IS NULL"""


def rating_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """For each series row, the week its rating came from and how many rows it was carried."""
    return S.rating_staleness(build_totals(Tables(spark, folder)))


RATING_STALENESS_SQL = f"""WITH {Q.series_ctes()},
own AS (
    SELECT m.business_id, m.week, m.average_stars AS own,
           row_number() OVER (PARTITION BY m.business_id ORDER BY m.week) AS position
    FROM merged m
),
marked AS (
    SELECT *,
        last_value(CASE WHEN own IS NOT NULL THEN week END IGNORE NULLS) OVER w AS rating_week,
        last_value(CASE WHEN own IS NOT NULL THEN position END IGNORE NULLS) OVER w AS rated_position
    FROM own
    WINDOW w AS (PARTITION BY business_id ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT s.business_id, s.week, s.checkin_count, s.average_stars, m.rating_week,
       CAST(m.position - m.rated_position AS BIGINT) AS rows_carried
FROM series s JOIN marked m ON s.business_id = m.business_id AND s.week = m.week"""

