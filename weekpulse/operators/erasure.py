"""Erasing members from the datasets that mention them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from weekpulse.functions.text import split_pieces

NOBODY = "None"


def without_members(rows: DataFrame, request: DataFrame) -> DataFrame:
    """The rows of members who are not in ``request`` (distinct ``user_id``); rows without an id stay."""
    return rows.join(request, "user_id", "left_anti")


def erased_mentions(reviewer: DataFrame, request: DataFrame) -> DataFrame:
    """``user_id, erased``: for each member whose friends list names erased members, those names.

    Only names travel to the join, so neither the request nor a list needs to
    fit into one task beside the other.
    """
    named = reviewer.select("user_id", F.explode(_pieces(reviewer)).alias("friend"))
    found = named.join(request.select(F.col("user_id").alias("friend")), "friend", "left_semi")
    return found.groupBy("user_id").agg(F.collect_set("friend").alias("erased"))


def _pieces(reviewer: DataFrame):
    return F.col("friends") if isinstance(reviewer.schema["friends"].dataType, ArrayType) else split_pieces("friends")


def without_mentions(reviewer: DataFrame, mentions: DataFrame) -> DataFrame:
    """``reviewer`` with the erased names taken out of the friends lists.

    The other pieces keep their order and repeats; a list without any left is
    ``None``, as for members without friends.  Lists that named nobody erased
    keep their text as it is.
    """
    left = F.filter(_pieces(reviewer), lambda p: ~F.array_contains("erased", p))
    left = F.when(F.size(left) > 0, left).otherwise(F.array(F.lit(NOBODY)))
    if not isinstance(reviewer.schema["friends"].dataType, ArrayType):
        left = F.array_join(left, ", ")
    friends = F.when(F.col("erased").isNull(), F.col("friends")).otherwise(left)
    return reviewer.join(mentions, "user_id", "left").withColumn("friends", friends).select(*reviewer.columns)
