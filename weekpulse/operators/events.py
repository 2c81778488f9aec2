"""Single events from the raw activity tables.

Check-ins arrive packed: one row holds a business's check-in times as one
comma-separated text.  Reviews arrive one per row with a text date.  These
operators unpack and validate them; every later aggregate starts here.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from weekpulse.functions.text import as_list
from weekpulse.functions.time import CALENDAR, parse_time, week_key


def checkin_pieces(checkin: DataFrame) -> DataFrame:
    """One row per piece of each packed check-in text: ``business_id, piece``.

    Null texts give no piece; ``""`` gives one empty piece.  ``date`` may
    also arrive already split into a list.
    """
    return checkin.select("business_id", F.explode(as_list(checkin, "date")).alias("piece"))


def _count_rejected(df: DataFrame, observation: Observation | None, rejected: Column) -> DataFrame:
    """Count rows matching ``rejected`` into ``observation`` as the plan runs."""
    if observation is None:
        return df
    return df.observe(observation, F.sum(F.when(rejected, 1).otherwise(0)).alias("rejected"))


def checkin_events(checkin: DataFrame, basis: str = CALENDAR, observation: Observation | None = None) -> DataFrame:
    """Valid check-ins: ``business_id, checkin_time TIMESTAMP_NTZ, week INT``.

    Repeated times and repeated rows give one row each; invalid pieces give
    none.  With an ``observation``, the number of invalid pieces is recorded
    under ``rejected`` when an action runs the plan.
    """
    parsed = checkin_pieces(checkin).select("business_id", parse_time("piece").alias("checkin_time"))
    parsed = _count_rejected(parsed, observation, F.col("checkin_time").isNull())
    return (
        parsed.where(F.col("checkin_time").isNotNull())
        .withColumn("week", week_key("checkin_time", basis))
    )


def review_events(
    review: DataFrame, basis: str = CALENDAR, keep: tuple[str, ...] = (), observation: Observation | None = None
) -> DataFrame:
    """Reviews with a valid date: ``business_id, stars, review_time, week`` and the ``keep`` columns."""
    parsed = review.select("business_id", "stars", *keep, parse_time("date").alias("review_time"))
    parsed = _count_rejected(parsed, observation, F.col("review_time").isNull())
    return (
        parsed.where(F.col("review_time").isNotNull())
        .withColumn("week", week_key("review_time", basis))
    )


def rejected_events(checkin: DataFrame, review: DataFrame) -> DataFrame:
    """Check-in pieces and reviews left out of the weekly counts for a bad time.

    Columns ``source`` (``checkin`` or ``review``), ``business_id`` and
    ``raw_value`` (the piece, or the review's date text, null when null).
    """
    bad_pieces = (
        checkin_pieces(checkin)
        .where(parse_time("piece").isNull())
        .select(F.lit("checkin").alias("source"), "business_id", F.col("piece").alias("raw_value"))
    )
    bad_reviews = review.where(parse_time("date").isNull()).select(
        F.lit("review").alias("source"), "business_id", F.col("date").alias("raw_value")
    )
    return bad_pieces.unionByName(bad_reviews)
