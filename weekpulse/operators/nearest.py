"""The nearest places on the globe that have something in common.

Places are points on the unit sphere in space, where the straight distance grows
with the distance on the ground, and neither the poles nor the date line are
special.  For every tag, space is cut into cubes, and cubes with many places
into 64 smaller ones, until each holds a few places only.

All places search at once, from the largest cubes down.  A cube's count of
places and its farthest corner tell within what distance enough competitors lie
for sure; cubes that begin beyond it are given up.  Only the places in the small
cubes that are left are compared one by one, so a search costs about the same in
a city as in the country, however common a tag is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekpulse.sources.zones import stored

EARTH_KM = 6371.0
CUBE_PLACES = 16
# Every level halves the cubes' sides twice; the smallest cubes have sides of 12 m.
LEVELS = 10
SLACK = 1e-9
AXES = ("x", "y", "z")


def ground_distance(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance in km between points given in degrees (haversine)."""
    half = lambda a, b: F.pow(F.sin(F.radians(b - a) / 2), F.lit(2))
    h = half(lat_a, lat_b) + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half(lon_a, lon_b)
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def _side(level: Column | int) -> Column:
    return 2 * F.pow(F.lit(0.25), F.lit(level) if isinstance(level, int) else level)


def _corner(axis: str, level: int) -> Column:
    """The number of the cube that holds a point, along one axis."""
    return F.least(F.floor((F.col(axis) + 1) / _side(level)), F.lit(4**level - 1)).cast("long")


def _cube(level: int) -> Column:
    return F.struct(*[_corner(a, level).alias(a) for a in AXES])


def _span(nearest: bool) -> Column:
    """The distance from ``x, y, z`` to the nearest or the farthest point of a cube."""
    parts = []
    for a in AXES:
        low = F.col(f"cube.{a}") * _side(F.col("level")) - 1
        high = low + _side(F.col("level"))
        parts.append(F.greatest(low - F.col(a), F.col(a) - high, F.lit(0.0)) if nearest else F.greatest(F.abs(F.col(a) - low), F.abs(high - F.col(a))))
    return F.sqrt(reduce(lambda s, p: s + p * p, parts, F.lit(0.0)))


def nearest_sharing_tag(places: DataFrame, count: int = 5) -> DataFrame:
    """``id, rank, other_id, distance_km, shared_tags``: the nearest ``count`` places with a common tag.

    ``places`` has a unique ``id``, ``latitude`` and ``longitude`` in degrees
    and ``tags``, a list without repeats.  Equal distances are ranked by
    ``other_id``.  Places without tags find nothing and are not found.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    on_sphere = places.select(
        "id", "tags", "latitude", "longitude",
        (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"),
    )
    on_sphere = stored(on_sphere, "places")
    tagged = on_sphere.select("id", "latitude", "longitude", *AXES, F.explode("tags").alias("tag"))
    # Of places at one spot those with the lowest ids come first for everyone, so the others can't be among the nearest.
    spot = Window.partitionBy("tag", "latitude", "longitude").orderBy("id")
    left = stored(tagged.withColumn("n", F.row_number().over(spot)).where(F.col("n") <= count + 1).drop("n"), "competitors")

    found, level = [], 0
    search = tagged.select("id", "tag", *AXES, F.struct(*[F.lit(0).cast("long").alias(a) for a in AXES]).alias("cube"), F.lit(0).alias("level"), F.lit(True).alias("large"), F.lit(None).cast("double").alias("bound"))
    while True:
        # Competitors in small cubes stay there; those in large cubes go on to smaller ones.
        key = ["tag", "cube"]
        dealt = left.withColumn("cube", _cube(level))
        cubes = dealt.groupBy(*key).agg(F.count(F.lit(1)).alias("places"))
        cubes = stored(cubes.withColumn("large", (F.col("places") > CUBE_PLACES) & F.lit(level < LEVELS)), "cubes")
        settled = dealt.join(cubes.where("NOT large").select(*key), key).withColumn("level", F.lit(level))
        found.append(stored(settled.select("tag", "level", "cube", F.col("id").alias("other_id"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")), "settled"))
        left = stored(dealt.join(cubes.where("large").select(*key), key).select(*left.columns), "competitors")

        above = F.struct(*[F.shiftright(F.col(f"cube.{a}"), 2 if level else 0).alias(a) for a in AXES])
        inner = cubes.select("tag", above.alias("above"), F.col("cube").alias("inner"), "places", F.col("large").alias("inner_large"))
        opened = search.where("large").withColumnRenamed("cube", "above").drop("level", "large", "places").join(inner, ["tag", "above"])
        opened = opened.select("id", "tag", *AXES, F.col("inner").alias("cube"), F.lit(level).alias("level"), F.col("inner_large").alias("large"), "bound", "places")
        if level:
            opened = opened.unionByName(search.where("NOT large").select(*opened.columns))
        # What the larger cubes ruled out doesn't travel, and one shuffle serves the windows over places and over their tags.
        opened = opened.where(F.col("bound").isNull() | (_span(True) <= F.col("bound") + SLACK)).repartition("id")
        reach = opened.withColumns({"near": _span(True), "far": _span(False)})
        # Within the farthest corner of the cubes so far lie enough competitors, the searching place itself set aside.
        nearer = Window.partitionBy("id", "tag").orderBy("far", "near", "level", "cube").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        enough = F.when(F.sum("places").over(nearer) > count, F.col("far"))
        bounded = reach.withColumn("enough", enough).withColumn("bound", F.min("enough").over(Window.partitionBy("id")))
        search = stored(bounded.where(F.col("bound").isNull() | (F.col("near") <= F.col("bound") + SLACK)).select(*opened.columns), "search")
        if search.where("large").isEmpty():
            break
        level += 1

    others = reduce(DataFrame.unionByName, found)
    pairs = search.select("id", "tag", "level", "cube").join(others, ["tag", "level", "cube"]).where(F.col("id") != F.col("other_id"))
    pairs = pairs.select("id", "other_id", "lat", "lon").distinct().join(on_sphere.select("id", "latitude", "longitude"), "id")
    distance = ground_distance(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    order = Window.partitionBy("id").orderBy("distance_km", "other_id")
    ranked = pairs.withColumn("distance_km", distance).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    own = on_sphere.select("id", F.col("tags").alias("own_tags"))
    theirs = on_sphere.select(F.col("id").alias("other_id"), F.col("tags").alias("other_tags"))
    shared = F.size(F.array_intersect("own_tags", "other_tags")).cast("long")
    return ranked.join(own, "id").join(theirs, "other_id").select("id", "rank", "other_id", "distance_km", shared.alias("shared_tags"))
