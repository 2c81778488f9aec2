"""Adding columns computed on Arrow batches to a DataFrame."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StringType, StructType

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_arrow_columns(
    df: DataFrame,
    source: str,
    added: str,
    compute: Callable[[pa.Array], Iterable[list[pa.Array]]],
    keep: list[str] | None = None,
) -> DataFrame:
    """``df`` with the columns of the DDL text ``added``, computed from column ``source``.

    ``compute`` takes the source values of one batch and yields the new
    columns for consecutive runs of its rows, so a batch of long texts can
    be worked off in slices.  ``keep`` names the columns of ``df`` that stay
    (all by default); one that shares its name with an added column gives
    way to it.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    schema = StructType([df.schema[c] for c in kept] + new.fields)
    types = [to_arrow_type(f.dataType) for f in new.fields]
    inputs = df.select(*[df[c] for c in kept])
    if source not in kept or df.schema[source].dataType != StringType():
        inputs = df.select(*[df[c] for c in kept], df[source].cast("string").alias("__source"))
    place = len(kept) if len(inputs.columns) > len(kept) else kept.index(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for columns in compute(batch.column(place)):
                stop = row + len(columns[0])
                columns = [c if c.type == t else c.cast(t) for c, t in zip(columns, types)]
                rest = batch.slice(row, stop - row).columns[: len(kept)]
                yield pa.RecordBatch.from_arrays(rest + columns, names=schema.names)
                row = stop

    return inputs.mapInArrow(run, schema)
