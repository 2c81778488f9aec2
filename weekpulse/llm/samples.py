"""Folds and bounded samples of labelled rows for fitting models on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The fold of a row, from the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds))


def per_class(rows: DataFrame, key: str, label: str, most: int) -> DataFrame:
    """About ``most`` rows of each class (all of a smaller one), chosen by a hash of their id.

    The choice depends on ids and class sizes alone, so it is the same in
    every run.  Rows without a label are left out.
    """
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    if not counts:
        return rows
    share = F.coalesce(*[F.when(F.col(label) == value, F.lit(min(1.0, most / n))) for value, n in counts.items()])
    place = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(place < share)
