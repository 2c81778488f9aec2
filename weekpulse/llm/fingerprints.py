"""Document fingerprints from closed syncmers.

A text's words are read in runs of five.  Each run holds four pairs of
neighbouring words; the run is kept as an anchor if the pair with the lowest
hash is its first or its last one.  That depends on the run alone, not on the
text around it, so a passage has the same anchors wherever it stands, and
they can be matched by position.

A fingerprint is the set of the lowest anchor codes of the whole text, as
text in hexadecimal digits.  The share of codes that two fingerprints have in
common estimates the likeness of their texts.

Everything here is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekpulse.llm.ranges import constants, count_below, let
from weekpulse.sources.tables import read_table

RUN_WORDS = 5
FINGERPRINT_CODES = 128


def syncmer_anchors(text: Column) -> Column:
    """``array<struct<position, code>>``: the anchors of a text, by the number of their first word.

    Case and the kind of white space do not matter.  A text of one to four
    words has one anchor, and so has a longer one of which no run was kept; an
    empty or null text has none.
    """
    words = F.filter(F.split(F.lower(F.translate(F.coalesce(text, F.lit("")), "\n\r\t", "   ")), " "), lambda w: w != "")

    def kept(pairs: Column) -> Column:
        at = lambda i, k: F.get(pairs, i + k)
        edge = lambda i: F.least(at(i, 0), at(i, 3)) <= F.least(at(i, 1), at(i, 2))
        starts = F.filter(F.sequence(F.lit(0), F.size(pairs) - (RUN_WORDS - 1)), edge)
        return F.transform(starts, lambda i: F.struct(i.alias("position"), F.xxhash64(at(i, 0), at(i, 2), at(i, 3)).alias("code")))

    def anchors(words: Column) -> Column:
        codes = F.transform(words, lambda w: F.xxhash64(w))
        pairs = let(codes, lambda c: F.zip_with(F.slice(c, 1, F.size(c) - 1), F.slice(c, 2, F.size(c)), lambda a, b: F.xxhash64(a, b)))
        short = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(words).alias("code")))
        any_kept = let(let(pairs, kept), lambda a: F.when(F.size(a) > 0, a).otherwise(short))
        return F.when(F.size(words) >= RUN_WORDS, any_kept).when(F.size(words) > 0, short).otherwise(F.slice(short, 1, 0))

    return let(words, anchors)


def fingerprint_codes(text: Column) -> Column:
    """The lowest distinct anchor codes of the whole text, ascending."""
    return F.slice(F.array_sort(F.array_distinct(F.transform(syncmer_anchors(text), lambda a: a["code"]))), 1, FINGERPRINT_CODES)


def fingerprint_text(codes: Column) -> Column:
    """Codes as text, 16 hexadecimal digits each; empty for a text without words."""
    return F.array_join(F.transform(codes, lambda c: F.lpad(F.hex(c), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of anchors that two texts have in common, from 0 to 1.

    Of the lowest codes of both fingerprints together, it is the share that
    lies in both.  Two texts without words are alike.
    """
    lowest = F.slice(F.array_sort(F.array_union(a, b)), 1, FINGERPRINT_CODES)
    both = F.size(F.array_intersect(lowest, F.array_intersect(a, b)))
    return F.when(F.size(lowest) == 0, 1.0).otherwise(both / F.size(lowest))


def with_next(docs: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``docs`` with ``next_<column>`` from the row with the next lower key; the lowest is followed by the highest.

    Rows are dealt into ranges of keys that are sorted on their own.  The
    highest row of each range is also sent to the range above, whose lowest
    row it follows.  So rows travel once, and no task sees all of them.
    Keys are whole numbers that must differ and not be null.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = [int(c) for c in sorted(set(docs.approxQuantile(key, [i / parts for i in range(1, parts)], 0.1 / parts)))]
    ranges = docs.select(F.col(key).alias("key"), count_below(F.col(key), cuts, "long", inclusive=True).alias("range"))
    highest = ranges.groupBy("range").agg(F.max("key").alias("key"))
    tops = sorted(r.key for r in highest.collect())
    if not tops:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    to = lambda part, guest: F.struct(part.cast("int").alias("part"), F.lit(guest).alias("guest"))
    own = F.col("__part")
    is_highest = F.get(constants(tops, "long"), own) == F.col(key)
    places = F.when(is_highest, F.array(to(own, False), to((own + 1) % len(tops), True))).otherwise(F.array(to(own, False)))
    dealt = docs.withColumn("__part", count_below(F.col(key), tops, "long")).withColumn("__to", F.explode(places))
    dealt = dealt.select(*docs.columns, F.col("__to.part").alias("__part"), F.col("__to.guest").alias("__guest")).repartitionById(len(tops), F.col("__part"))
    order = Window.partitionBy("__part").orderBy("__guest", F.desc(key))
    following = dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return following.where(~F.col("__guest")).drop("__part", "__guest")


def edited_text(text: Column, following: Column) -> Column:
    """``text`` with its second half replaced by as much of the start of ``following``, in code points."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(following, F.lit(1), half))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and of an edited version, with the likeness to that and to the next document."""
    docs = read_table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    coded = with_next(docs.withColumn("codes", fingerprint_codes(F.col("text"))), "doc_id", ["text", "codes"])
    edited = coded.withColumn("edited", edited_text(F.col("text"), F.col("next_text"))).withColumn("edited_codes", fingerprint_codes(F.col("edited")))
    return edited.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_text(F.col("codes")).alias("fingerprint"),
        fingerprint_text(F.col("edited_codes")).alias("edited_fingerprint"),
        likeness(F.col("codes"), F.col("edited_codes")).alias("near_edited"),
        likeness(F.col("codes"), F.col("next_codes")).alias("near_next"),
    )
