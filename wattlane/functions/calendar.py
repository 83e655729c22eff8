"""Calendar expressions over zone-less timestamps.

All are built-in Spark expressions, so they stay inside whole-stage code
generation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlane.presets import HISTORY_ORIGIN


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def season(month) -> Column:
    """0 for December-February, 1 March-May, 2 June-August, 3 September-November."""
    return F.floor((_col(month) % 12) / 3).cast("int")


def day_of_year0(ts) -> Column:
    """Day of year counted from 0."""
    return (F.dayofyear(_col(ts)) - 1).cast("int")


def ntz(value: datetime) -> Column:
    """A zone-less timestamp literal, independent of the session and process time zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def wall_seconds(ts) -> Column:
    """Whole seconds from 1970-01-01 00:00 to a zone-less timestamp, counted on the wall clock.

    Built from the date and the clock fields, so no session time zone (and
    no daylight-saving gap) enters the arithmetic.
    """
    t = _col(ts)
    days = F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)


def hour_index(ts, origin: datetime = HISTORY_ORIGIN) -> Column:
    """Whole hours from ``origin`` to ``ts``, rounded down (negative before it)."""
    seconds = wall_seconds(ts) - wall_seconds(ntz(origin))
    return F.floor(seconds / F.lit(3600)).cast("bigint")


def truncate_ts(unit: str, ts) -> Column:
    """A zone-less timestamp truncated to the hour or the day, built from its own fields.

    ``date_trunc`` would pass through the session time zone; building the
    result from the date and the hour keeps wall-clock values exact.
    """
    t = _col(ts)
    unit = unit.upper()
    if unit == "DAY":
        return F.to_date(t).cast("timestamp_ntz")
    if unit == "HOUR":
        return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))
    raise ValueError(f"unsupported unit {unit!r}")


def calendar_columns(ts="ts") -> dict[str, Column]:
    """Hour, weekday (Monday 0), ISO week, 0-based day of year, month, year, season."""
    t = _col(ts)
    return {
        "hour": F.hour(t).cast("int"),
        "weekday": F.weekday(t).cast("int"),
        "weekofyear": F.weekofyear(t).cast("int"),
        "dayofyear": day_of_year0(t),
        "month": F.month(t).cast("int"),
        "year": F.year(t).cast("int"),
        "season": season(F.month(t)),
    }
