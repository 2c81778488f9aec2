"""Queries that look ahead: what the coming weeks will bring."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekpulse.functions.text import split_pieces
from weekpulse.operators.events import checkin_events
from weekpulse.operators.forecast import week_start, weekly_forecast
from weekpulse.sources.tables import Tables

QUARTER_START = date(2022, 10, 3)


def checkin_forecast(spark: SparkSession, folder: str, start: date = QUARTER_START) -> DataFrame:
    """Each business's expected check-ins in the 13 weeks from ``start`` on, from those before."""
    checkin = Tables(spark, folder).checkin
    events = checkin_events(checkin.withColumn("date", split_pieces("date")))
    weekly = events.groupBy("business_id", week_start("checkin_time").alias("week_start")).agg(F.count(F.lit(1)).alias("events"))
    return weekly_forecast(weekly, start).withColumnRenamed("predicted", "predicted_checkins")
