"""Mixing a corpus to target weights along a tree such as domain, language, source.

A token budget flows from the root to the leaves by weight.  A node that
cannot spend its share, because its documents run out, leaves the rest to its
siblings; only what all of them cannot spend goes back to the level above.

A leaf spends its budget in epochs.  Each epoch puts the leaf's documents in
an order of its own, from a seeded hash; whole epochs repeat every document,
and the last one is cut where the budget ends.  The cut is found from totals
per range of hashes, so no task holds or sorts a whole leaf.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekpulse.sources.tables import read_table
from weekpulse.sources.zones import stored

MAX_EPOCHS = 4
SEED = 17
# A leaf's documents fall into so many ranges of hashes; one of them is sorted.
HASH_RANGES = 4096

Path = tuple[str | None, ...]


def token_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for a null or empty text."""
    # White space goes, and of every token its first character stays.
    return F.coalesce(F.length(F.regexp_replace(text, r"\s++|(\S)\S*+", "$1")), F.lit(0)).cast("long")


def share_out(budget: float, weights: list[float], capacities: list[float]) -> list[float]:
    """Split ``budget`` by weight; whoever is full passes the rest to the others by their weights."""
    given = [0.0] * len(weights)
    open_ = [i for i, w in enumerate(weights) if w > 0 and capacities[i] > 0]
    while open_ and budget > 1e-9:
        unit = budget / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit >= capacities[i]]
        if not full:
            for i in open_:
                given[i] = weights[i] * unit
            break
        for i in full:
            given[i] = capacities[i]
            budget -= capacities[i]
        open_ = [i for i in open_ if i not in set(full)]
    return given


def leaf_budgets(tokens: dict[Path, int], budget: float, weight: Callable[[Path, int], float], max_epochs: int = MAX_EPOCHS) -> dict[Path, float]:
    """The budget of every leaf of the tree that the paths in ``tokens`` span.

    ``weight`` gives a node's weight among its siblings from its path and the
    tokens below it.  A leaf holds ``max_epochs`` times its tokens at most.
    """
    depth = len(next(iter(tokens), ()))
    totals: dict[Path, int] = {}
    for path, n in tokens.items():
        for level in range(depth + 1):
            totals[path[:level]] = totals.get(path[:level], 0) + n
    children: dict[Path, list[Path]] = {}
    for node in totals:
        if node:
            children.setdefault(node[:-1], []).append(node)
    given = {(): min(budget, totals.get((), 0) * max_epochs)}
    for level in range(depth):
        for node in [n for n in given if len(n) == level]:
            below = sorted(children[node], key=str)
            parts = share_out(given[node], [weight(c, totals[c]) for c in below], [totals[c] * max_epochs for c in below])
            given.update(zip(below, parts))
    return {path: given[path] for path in tokens}


def mix(
    docs: DataFrame,
    levels: dict[str, Column],
    weight: Callable[[Path, int], float],
    budget: float | None = None,
    key: str = "doc_id",
    text: str = "text",
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """The chosen rows of ``docs`` with ``copies``, how often each is to be read.

    ``levels`` names the tree's levels from the top and how to find them; null
    is a value like any other.  ``budget`` is in tokens, by default as many
    as ``docs`` has.  Rows without tokens are never chosen.  Rows with the
    same id are chosen together.  The tree itself, a row per leaf, is worked
    out on the driver.
    """
    spark = docs.sparkSession
    tokens = token_count(F.col(text))
    # Null fields are left out of the JSON text, so null and "null" differ.
    leaf = F.to_json(F.struct(*[column.cast("string").alias(name) for name, column in levels.items()]))
    sizes = stored(
        docs.select(F.col(key).cast("string").alias("id"), leaf.alias("leaf"), *[c.cast("string").alias(f"level{i}") for i, c in enumerate(levels.values())], tokens.alias("tokens"))
        .where("tokens > 0"),
        "mix-sizes",
    )
    names = [f"level{i}" for i in range(len(levels))]
    leaves = sizes.groupBy("leaf", *names).agg(F.sum("tokens").alias("tokens")).collect()
    held = {tuple(r[n] for n in names): r for r in leaves}
    total = {path: r["tokens"] for path, r in held.items()}
    budgets = leaf_budgets(total, sum(total.values()) if budget is None else budget, weight, max_epochs)
    plan = [
        (r["leaf"], min(int(budgets[path] // r["tokens"]), max_epochs), float(budgets[path] - budgets[path] // r["tokens"] * r["tokens"]))
        for path, r in held.items()
    ]
    plan = spark.createDataFrame(plan, "leaf string, epochs int, rest double")

    order = lambda id_, epochs: F.xxhash64(F.lit(seed), epochs, id_)
    bucket = F.shiftright("place", 52)
    placed = sizes.join(plan, "leaf").select("leaf", "rest", "tokens", order(F.col("id"), F.col("epochs")).alias("place")).withColumn("range", bucket)
    ranges = placed.groupBy("leaf", "rest", "range").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("range")) - F.col("tokens")
    ends = ranges.withColumn("before", before).where("before <= rest AND before + tokens > rest").select("leaf", "range", "before")
    running = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("place").rangeBetween(Window.unboundedPreceding, 0))
    last = placed.join(ends, ["leaf", "range"]).withColumn("upto", F.col("before") + running)
    # The first place that no longer fits; none if the whole epoch fits.
    cut = last.where("upto > rest").groupBy("leaf").agg(F.min("place").alias("cut"))
    chosen = plan.join(cut, "leaf", "left").toDF("__leaf", "__epochs", "__rest", "__cut")
    chosen = spark.createDataFrame(chosen.collect(), chosen.schema)

    found = docs.withColumns({"__leaf": leaf, "__tokens": tokens}).where("__tokens > 0").join(chosen, "__leaf")
    extra = (order(F.col(key).cast("string"), F.col("__epochs")) < F.col("__cut")).cast("int")
    copies = F.col("__epochs") + F.coalesce(extra, F.lit(0))
    return found.withColumn("copies", copies).where("copies > 0").drop("__leaf", "__tokens", "__epochs", "__rest", "__cut")


def text_form(text: Column) -> Column:
    """The kind of a document by its length: note, article or book."""
    n = token_count(text)
    return F.when(n < 200, "note").when(n < 2000, "article").otherwise("book")


FORM_WEIGHTS = {"note": 1.0, "article": 2.0, "book": 1.0}
# Below the first level, nodes weigh less than in proportion to their size, which favours rare languages and sources.
SIZE_EXPONENT = 0.7


def corpus_weight(path: Path, tokens: int) -> float:
    return FORM_WEIGHTS[path[0]] if len(path) == 1 else tokens**SIZE_EXPONENT


def corpus_levels(text: str = "text") -> dict[str, Column]:
    return {"form": text_form(F.col(text)), "lang": F.col("lang"), "source": F.col("source")}


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a training mix by form, language and source, and how often each is read."""
    docs = read_table(spark, folder, "documents").select("doc_id", "lang", "source", "text")
    mixed = mix(docs, corpus_levels(), corpus_weight)
    return mixed.select("doc_id", text_form(F.col("text")).alias("form"), "lang", "source", token_count(F.col("text")).alias("n_tokens"), "copies")
