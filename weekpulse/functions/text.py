"""Column functions for the comma-separated list columns of the raw datasets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Separator of the packed list columns (categories, check-in times, friends):
# a comma with any whitespace around it.
LIST_SEPARATOR = r"\s*,\s*"


def split_list(col: str | Column) -> Column:
    """Split comma-separated text into an array of strings.

    Spaces (not tabs) are trimmed from both ends, then the text is split at
    commas, dropping whitespace around each comma.  Empty pieces, repeats and
    case are kept: ``" a ,b,  c "`` gives ``[a, b, c]``, ``""`` gives ``[""]``,
    ``"a, b,"`` gives ``[a, b, ""]``.  Null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split(F.trim(c), LIST_SEPARATOR)


def split_pieces(col: str | Column) -> Column:
    """Split comma-separated text into an array of strings, without any whitespace around the pieces.

    Unlike :func:`split_list`, tabs and line breaks at the ends of the text go too.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.split(F.regexp_replace(c, r"^\s+|\s+$", ""), LIST_SEPARATOR)


def friend_ids(col: str | Column) -> Column:
    """The ids of a friends list: split pieces, without empty pieces and ``None``."""
    return F.filter(split_list(col), lambda p: (p != F.lit("")) & (p != F.lit("None")))


def as_list(df: DataFrame, column: str) -> Column:
    """``column`` as a list: split when it is still packed text, as is when already a list."""
    if isinstance(df.schema[column].dataType, ArrayType):
        return F.col(column)
    return split_list(column)
