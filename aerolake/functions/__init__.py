"""Column -> Column building blocks (all JVM-side, no Python UDFs)."""

from aerolake.functions.geo import EARTH_RADIUS_KM, great_circle_km
from aerolake.functions.clock import local_buckets, local_wall_clock, local_date
from aerolake.functions.values import as_double, as_long, is_unknown_code, null_if_sentinel

__all__ = [
    "EARTH_RADIUS_KM", "great_circle_km", "local_buckets", "local_wall_clock", "local_date",
    "as_double", "as_long", "is_unknown_code", "null_if_sentinel",
]
