"""Time keys of the lake. The session zone is pinned to UTC by every job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}$"
MINUTE_FORMAT = "yyyy-MM-dd'T'HH:mm"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nanos_to_timestamp(c: Column | str) -> Column:
    """Epoch nanoseconds to a timestamp, dividing by 1000 and rounding down.

    The division runs on decimals, not doubles, so ``00:59:59.999999999`` stays
    in hour 00.
    """
    micros = F.floor(_col(c).cast("decimal(20,0)") / F.lit(1000)).cast("long")
    return F.timestamp_micros(micros)


def hour_start(c: Column | str) -> Column:
    """Timestamp truncated to its UTC hour."""
    return F.date_trunc("hour", _col(c))


def utc_date(c: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.to_date(_col(c))


def time_keys(ts: str = "reading_time") -> dict[str, Column]:
    """``date``, ``hour_timestamp`` and ``hour_of_day`` derived from ``ts``."""
    return {
        "date": utc_date(ts),
        "hour_timestamp": hour_start(ts),
        "hour_of_day": F.hour(F.col(ts)),
    }


def parse_minute_timestamp(c: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm`` exactly; other shapes, seconds included, give null."""
    c = _col(c)
    return F.when(c.rlike(MINUTE_TEXT), F.try_to_timestamp(c, F.lit(MINUTE_FORMAT)))


def parse_instant(c: Column | str) -> Column:
    """ISO-8601 text with an offset (``2025-03-01T10:00:00.123456+00:00``) to a timestamp."""
    return _col(c).try_cast("timestamp")


def landing_key(prefix: str, ts: Column | str) -> Column:
    """``<prefix>dd-MM-yyyy/weather_HH-mm.json`` for a fetch time, in UTC."""
    ts = _col(ts)
    return F.concat(
        F.lit(prefix),
        F.date_format(ts, "dd-MM-yyyy"),
        F.lit("/weather_"),
        F.date_format(ts, "HH-mm"),
        F.lit(".json"),
    )
