"""Lenient value conversions for loosely typed feed fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code the flight API uses for "not known".
UNKNOWN_CODE = "N/A"
# Text the collector writes in place of a missing airline or airport.
UNKNOWN_TEXT = "Null"


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def as_double(c) -> Column:
    """Text or number to double; anything non-numeric gives NULL."""
    return _col(c).try_cast("double")


def as_long(c) -> Column:
    """Text or number to long, truncated toward zero; non-numeric gives NULL."""
    return _col(c).try_cast("double").try_cast("long")


def is_unknown_code(c) -> Column:
    """A code that names nothing: NULL, empty or ``N/A``."""
    c = _col(c)
    return c.isNull() | (c == "") | (c == UNKNOWN_CODE)


def null_if_sentinel(c, sentinel: str = "null") -> Column:
    """NULL where the value equals the textual unknown marker."""
    c = _col(c)
    return F.when(c != sentinel, c)
