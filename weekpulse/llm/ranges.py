"""Looking values up in sorted lists of constants, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, also where ``body`` uses it for every element of an array."""
    return F.element_at(F.transform(F.array(value), body), 1)


def constants(values: list, kind: str) -> Column:
    """The values, of SQL type ``kind``, as one constant list: the plan has the same shape for any number of them.

    They must not hold line breaks.
    """
    return F.split(F.lit("\n".join(map(str, values))), "\n").cast(f"array<{kind}>")


def count_below(key: Column, values: list, kind: str, inclusive: bool = False) -> Column:
    """How many of the sorted ``values`` are below ``key``, or also equal to it, found by halving steps."""
    if not values:
        return F.lit(0)
    listed = constants(values, kind)
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(values).bit_length()))])
    passed = (lambda v, k: v <= k) if inclusive else (lambda v, k: v < k)
    step = lambda k: lambda at, step: F.when(passed(F.get(listed, at + step - 1), k), at + step).otherwise(at)
    return let(key, lambda k: F.aggregate(steps, F.lit(0), step(k)))
