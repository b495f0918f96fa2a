"""Great-circle distance as a plain Column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Earth radius used by the flight questions, in kilometres.
EARTH_RADIUS_KM = 6378.0


def great_circle_km(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM,
                    to_radians: bool = True) -> Column:
    """Haversine distance between two points given in degrees.

    ``2 R asin(sqrt(h))`` with ``h = sin²(Δlat/2) + cos(lat1) cos(lat2) sin²(Δlon/2)``.
    NULL when any coordinate is NULL.  Rounding can push ``h`` just above 1,
    which would make ``asin`` return NaN, so ``h`` is clamped; ``least`` is not
    used for that because it would turn a NULL ``h`` into 1.

    ``to_radians=False`` feeds the degree values to the trigonometric functions
    unchanged, which reproduces rankings computed with that historical mistake.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in (lat1, lon1, lat2, lon2)]
    if to_radians:
        cols = [F.radians(c) for c in cols]
    la1, lo1, la2, lo2 = cols
    h = (F.pow(F.sin((la2 - la1) / 2), 2)
         + F.cos(la1) * F.cos(la2) * F.pow(F.sin((lo2 - lo1) / 2), 2))
    h = F.when(h > 1, F.lit(1.0)).otherwise(h)
    return F.lit(2 * radius) * F.asin(F.sqrt(h))
