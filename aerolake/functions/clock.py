"""Epoch seconds to local wall-clock buckets, independent of the session zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_ZONE = "Europe/Paris"

# Epoch seconds beyond this magnitude cannot be a position time; they give NULL
# instead of an overflow.
_MAX_ABS_EPOCH = 1.0e11


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def local_wall_clock(epoch_seconds, zone: str = DEFAULT_ZONE) -> Column:
    """Wall-clock time (TIMESTAMP_NTZ) in ``zone`` of an epoch-seconds column.

    The epoch is first turned into a UTC wall-clock value without a zone and
    then converted, so the result never depends on ``spark.sql.session.timeZone``.
    """
    t = _col(epoch_seconds).cast("double")
    micros = F.when(F.abs(t) < _MAX_ABS_EPOCH, (t * 1_000_000).cast("long"))
    utc = F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc)


def local_date(epoch_seconds, zone: str = DEFAULT_ZONE) -> Column:
    """Calendar date in ``zone`` of an epoch-seconds column."""
    return F.to_date(local_wall_clock(epoch_seconds, zone))


def local_buckets(epoch_seconds, zone: str = DEFAULT_ZONE) -> dict:
    """The lake's time columns: ``day``, ``hour``, ``quarter`` and ``minute``.

    ``quarter`` is the minute rounded down to 0, 15, 30 or 45.  A NULL time
    gives four NULLs.
    """
    wall = local_wall_clock(epoch_seconds, zone)
    minute = F.minute(wall).cast("long")
    return {
        "day": F.to_date(wall),
        "hour": F.hour(wall).cast("long"),
        "quarter": minute - minute % 15,
        "minute": minute,
    }


def epoch_seconds(ts, ts_type) -> Column:
    """Epoch seconds of a timestamp column.

    A TIMESTAMP_NTZ value is read as UTC wall-clock time (how the topic stores
    broker times); a TIMESTAMP is an instant already.  Neither depends on the
    session zone.
    """
    from pyspark.sql import types as T
    c = _col(ts)
    if isinstance(ts_type, T.TimestampNTZType):
        epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
        return F.timestamp_diff("MICROSECOND", epoch, c) / 1_000_000
    return F.unix_micros(c) / 1_000_000
