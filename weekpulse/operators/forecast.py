"""Weekly forecasts per business that borrow from the whole where a business has few events.

A forecast is a level times two seasonal factors.  The level is the business's
weekly mean, in which a week counts half as much as one a year later.  The
factors compare the weeks around the same time in past years with the year around
them: once for all businesses together, and once for the business itself beside
them.  Each of the three is drawn towards what holds without it (the mean level
of all, no season, the common season), the more so the fewer events there are.

One aggregation gathers all sums, so every business is one row after it.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HALF_LIFE_WEEKS = 52
YEAR_WEEKS = 52
PAST_YEARS = 3
# How many weeks, or expected events, of its own outweigh what a business borrows.
LEVEL_WEEKS = 4
SEASON_EVENTS = 300
OWN_SEASON_EVENTS = 100


def week_start(day: str | Column) -> Column:
    """The Monday of the day's week."""
    return F.date_sub(F.next_day(day, "Mon"), 7)


def weekly_forecast(weekly: DataFrame, start: date, weeks: int = 13) -> DataFrame:
    """``business_id, week_start, predicted`` for each of ``weeks`` weeks from the Monday ``start`` on.

    ``weekly`` has ``business_id``, ``week_start`` (Mondays) and ``events``;
    weeks without a row had none.  Only weeks before ``start`` matter, and only
    businesses with events in them are forecast.  At most half a year can be
    forecast, as each week is compared with the whole year around its like a year ago.
    """
    if start.weekday() or not 1 <= weeks <= YEAR_WEEKS // 2:
        raise ValueError("start must be a Monday and weeks from 1 to 26")
    week = F.floor(F.datediff("week_start", F.lit(start)) / 7)
    past = weekly.select("business_id", week.alias("week"), F.col("events").cast("double").alias("events")).where("week < 0 AND events > 0")

    decay = 0.5 ** (1 / HALF_LIFE_WEEKS)
    around = lambda ahead, reach: sum((F.abs(F.col("week") - (ahead - YEAR_WEEKS * y)) <= reach).cast("int") for y in range(1, PAST_YEARS + 1))
    half_year = YEAR_WEEKS // 2
    seasons = []
    for ahead in range(weeks):
        seasons += [
            F.sum(F.col("events") * around(ahead, 1)).alias(f"near_{ahead}"),
            F.sum(F.col("events") * around(ahead, half_year) * (3 / (2 * half_year + 1))).alias(f"usual_{ahead}"),
        ]
    recent = F.sum(F.col("events") * F.pow(F.lit(decay), -1 - F.col("week"))).alias("recent")
    sums = past.groupBy("business_id").agg(F.min("week").alias("first"), recent, *seasons)

    # A series starts at its first event, so that event says nothing about how often the next ones come.
    oldest = F.pow(F.lit(decay), -1 - F.col("first"))
    own = sums.withColumns({"recent": F.greatest(F.col("recent") - oldest, F.lit(0.0)), "span": (1 - oldest * decay) / (1 - decay) - 1})
    totals = own.agg(F.sum("recent").alias("recent"), F.sum("span").alias("span"), *[F.sum(c).alias(c) for c in own.columns if c.startswith(("near_", "usual_"))]).first()
    mean = (totals.recent or 0) / totals.span if totals.span else 0.0
    level = (F.col("recent") + LEVEL_WEEKS * mean) / (F.col("span") + LEVEL_WEEKS)
    predicted = []
    for ahead in range(weeks):
        season = ((totals[f"near_{ahead}"] or 0) + SEASON_EVENTS) / ((totals[f"usual_{ahead}"] or 0) + SEASON_EVENTS)
        own_season = (F.col(f"near_{ahead}") + OWN_SEASON_EVENTS) / (F.col(f"usual_{ahead}") * season + OWN_SEASON_EVENTS)
        day = F.lit(start + timedelta(weeks=ahead))
        predicted.append(F.struct(day.alias("week_start"), (level * season * own_season).alias("predicted")))
    return own.select("business_id", F.inline(F.array(*predicted)))
