"""Time parsing and week arithmetic, all as built-in Spark expressions.

Week keys are integers ``100 * year + week``.  Two bases exist:

* ``"calendar"``: the calendar year of the day with its ISO week number.  This
  is the key the weekly fact has always used.  Around New Year it pairs a year
  with a week of the neighbouring ISO year: 2018-12-31 gives ``201801`` and
  2021-01-01 gives ``202153``.
* ``"iso"``: the ISO week-based year with the ISO week, so that every key is a
  real ISO week and key order follows time order.

Spark rejects week-based datetime patterns, so the chart dates and labels are
computed with day arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event times are text in the form yyyy-MM-dd HH:mm:ss, from year 1 on.  \z also rejects a final newline.
TIME_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z"

CALENDAR = "calendar"
ISO = "iso"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_time(col: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` text into TIMESTAMP_NTZ; anything else gives null.

    Impossible dates such as 2019-02-30 and hours past 23 are null as well.
    """
    s = _c(col)

    def part(start: int, length: int) -> Column:
        return F.substring(s, start, length).try_cast("int")

    return F.when(
        s.rlike(TIME_PATTERN),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def week_key(ts: str | Column, basis: str = CALENDAR) -> Column:
    """Integer week key of a timestamp or date, on the calendar or ISO basis."""
    t = _c(ts)
    if basis == CALENDAR:
        year = F.year(t)
    elif basis == ISO:
        year = F.extract(F.lit("YEAROFWEEK"), t)
    else:
        raise ValueError(f"unknown week basis {basis!r}; use 'calendar' or 'iso'")
    return (year * 100 + F.weekofyear(t)).cast("int")


def week_end(key: str | Column) -> Column:
    """Chart date of a calendar-basis key: the Sunday of week ``w`` of year ``y``.

    Week 1 starts on the first Monday of ``y`` and week ``w`` starts ``7(w-1)``
    days later, so 201801 gives 2018-01-07 and both 202053 and 202101 give
    2021-01-10.
    """
    k = _c(key)
    year = F.floor(k / 100).cast("int")
    week = (k % 100).cast("int")
    first_monday = F.next_day(F.date_sub(F.make_date(year, F.lit(1), F.lit(1)), 1), "Mon")
    return F.date_add(first_monday, week * 7 - 1)


def week_label(day: str | Column) -> Column:
    """Label ``YYYY-UU`` of a date, where ``UU`` counts weeks starting on Sunday.

    Days before the first Sunday of the year are week 00; 2021-01-10 gives 2021-02.
    """
    d = _c(day)
    sunday_week = F.floor((F.dayofyear(d) + 7 - F.dayofweek(d)) / 7).cast("int")
    return F.format_string("%04d-%02d", F.year(d), sunday_week)


def iso_week_end(key: str | Column) -> Column:
    """The Sunday that ends ISO week ``w`` of ISO year ``y`` for an ISO-basis key.

    ISO week 1 is the week holding 4 January, so it ends on the first Sunday on
    or after 4 January: 201901 gives 2019-01-06, 202053 gives 2021-01-03.
    """
    k = _c(key)
    year = F.floor(k / 100).cast("int")
    week = (k % 100).cast("int")
    first_sunday = F.next_day(F.make_date(year, F.lit(1), F.lit(3)), "Sun")
    return F.date_add(first_sunday, (week - 1) * 7)


def iso_week_label(key: str | Column) -> Column:
    """Label ``YYYY-WW`` of an ISO-basis key: 202053 gives 2020-53."""
    k = _c(key)
    return F.format_string("%04d-%02d", F.floor(k / 100).cast("int"), (k % 100).cast("int"))
