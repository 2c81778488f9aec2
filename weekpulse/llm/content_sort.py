"""Exact duplicates by sorting contents.

Texts are compared without white space.  Every text gets a sort key: its first
characters, a digest of the whole for texts that begin alike, and the row's
identifier, so that even a text with millions of copies can be divided.
Splitters taken from a sample deal the keys into ranges of about equal bytes,
and every range is sorted by itself, with Spark's external sort.  Equal texts
are neighbours now, and a full comparison of each text with the one before it
finds where the next group begins.

A group may run over the border of two ranges.  Only the first and the last
text of each range are compared across borders, so texts travel once.

Everything here is a column expression or a DataFrame operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekpulse.llm.ranges import count_below
from weekpulse.sources.tables import read_table
from weekpulse.sources.zones import stored

WHITE_SPACE = " \t\n\x0b\f\r"
HEAD_CHARS = 24
SAMPLED_PER_RANGE = 64


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for space in WHITE_SPACE:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text


def with_sort_key(docs: DataFrame) -> DataFrame:
    """Adds ``content``, its ``digest`` (SHA-256) and the sort ``key`` to ``id`` and ``text``."""
    content = docs.withColumn("content", without_white_space(F.col("text")))
    digests = content.withColumn("digest", F.sha2("content", 256))
    return digests.withColumn("key", F.concat_ws(" ", F.left("content", F.lit(HEAD_CHARS)), "digest", F.col("id").cast("string")))


def sampled_splitters(docs: DataFrame, ranges: int) -> list[str]:
    """At most ``ranges - 1`` sort keys that cut the texts into ranges of about equal bytes.

    They come from about 64 rows a range, chosen by a hash of the identifier.
    Each splitter is the key of a row, so no range above the first is empty.
    """
    share = min(1.0, SAMPLED_PER_RANGE * ranges / max(1, docs.count()))
    place = F.pmod(F.xxhash64("id", F.lit("splitters")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = with_sort_key(docs.where(place < share)).select("key", (F.octet_length("text") + 100).alias("bytes"))
    # The sample is bounded by the number of ranges, so one task may sort it.
    upto = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = F.floor((F.sum("bytes").over(upto) - F.col("bytes")) * ranges / F.sum("bytes").over(Window.partitionBy()))
    cuts = sample.select("key", cut.alias("cut")).groupBy("cut").agg(F.min("key").alias("key")).where("cut > 0 AND key IS NOT NULL")
    return sorted({r.key for r in cuts.collect()})


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id, keep_id, group_size, kept, text_sha256`` for every row of ``docs``.

    Rows belong together when their texts are equal without white space.  Of
    each group the row with the longest text stays, then the one with the
    smallest identifier; of rows repeated with their identifier one stays.
    Null and empty texts, and those of white space alone, are one group.
    Other columns of ``docs`` do not matter; no row gives an empty result.
    """
    docs = docs.select(F.col(id_column).alias("id"), F.coalesce(text_column, F.lit("")).alias("text"))
    splitters = sampled_splitters(docs, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    best = F.struct((-F.length("text")).alias("shortness"), "id", F.monotonically_increasing_id().alias("row")).alias("best")
    dealt = with_sort_key(docs).select("key", "content", "digest", best, count_below(F.col("key"), splitters, "string", inclusive=True).alias("range"))
    # Every range is a partition of its own, which the windows below keep.
    dealt = dealt.repartitionById(len(splitters) + 1, F.col("range"))

    order = Window.partitionBy("range").orderBy("key")
    at_edge = F.lag("key").over(order).isNull() | F.lead("key").over(order).isNull()
    compared = dealt.select(
        "range",
        "key",
        "digest",
        "best",
        F.when(F.lag("content").over(order) == F.col("content"), 0).otherwise(1).alias("starts"),
        F.when(at_edge, F.col("content")).alias("edge"),
    )
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run = Window.partitionBy("range", "run")
    runs = compared.withColumn("run", F.sum("starts").over(upto)).select(
        "range",
        "run",
        "digest",
        "best",
        "edge",
        F.min("best").over(run).alias("keep"),
        F.count(F.lit(1)).over(run).alias("size"),
    )
    runs = stored(runs, "content-runs")
    whole = stored(_over_borders(runs), "border-groups")
    joined = runs.join(whole, ["range", "run"], "left")
    keep = F.coalesce("whole_keep", "keep")
    return joined.select(
        F.col("best.id").alias("id"),
        keep["id"].alias("keep_id"),
        F.coalesce("whole_size", "size").alias("group_size"),
        (keep["row"] == F.col("best.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def _over_borders(runs: DataFrame) -> DataFrame:
    """``range, run, whole_keep, whole_size`` of the groups at the borders of ranges, put together over the borders.

    There are at most two such groups in a range, so one task may number them.
    """
    edges = runs.where("edge IS NOT NULL")
    last = Window.partitionBy("range").orderBy(F.desc("run"))
    ends = edges.withColumn("place", F.row_number().over(last)).where("place = 1").select((F.col("range") + 1).alias("range"), F.col("edge").alias("before"))
    starts = edges.where("run = 1").select("range", "edge").join(ends, "range").where(F.col("edge") == F.col("before"))
    continued = starts.select("range", F.lit(1).alias("run"), F.lit(0).alias("begins")).distinct()
    groups = edges.select("range", "run", "keep", "size").dropDuplicates(["range", "run"]).join(continued, ["range", "run"], "left")
    number = F.sum(F.coalesce("begins", F.lit(1))).over(Window.orderBy("range", "run").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    numbered = groups.withColumn("group", number)
    group = Window.partitionBy("group")
    return numbered.select("range", "run", F.min("keep").over(group).alias("whole_keep"), F.sum("size").over(group).alias("whole_size"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it."""
    return exact_duplicates(read_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")
