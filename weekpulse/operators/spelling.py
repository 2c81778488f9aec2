"""Spellings that differ only in case and spacing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def spelling_key(text: Column) -> Column:
    """What spellings of one thing have in common: lower case, single spaces, none at the ends.  Accents count."""
    return F.lower(F.trim(F.regexp_replace(text, "[ \t]+", " ")))


def spelling_variants(used: DataFrame) -> DataFrame:
    """``kind, spelling, standard, businesses`` of everything that is written in several ways.

    ``used`` has one row per ``kind``, ``spelling`` and business.  The standard
    is the spelling of most businesses, of equally common ones the first in
    character-code order.  Uses are counted before spellings are compared, so
    the comparison sees each spelling once.
    """
    counted = used.groupBy("kind", "spelling").agg(F.count(F.lit(1)).alias("businesses"))
    keyed = counted.withColumn("key", spelling_key(F.col("spelling"))).where("key <> ''")
    group = Window.partitionBy("kind", "key")
    common_first = group.orderBy(F.desc("businesses"), "spelling")
    judged = keyed.withColumns({"standard": F.first("spelling").over(common_first), "ways": F.count(F.lit(1)).over(group)})
    return judged.where("ways > 1").select("kind", "spelling", "standard", "businesses")
