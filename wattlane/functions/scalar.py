"""Scalar expressions: safe logs, clipping and meter-code decoding."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattlane.presets import METER_NAMES


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log1p_safe(c) -> Column:
    """ln(1 + x), null when x is null or not above -1."""
    x = _col(c)
    return F.when(x > -1, F.log1p(x))


def clip_negative(c) -> Column:
    """Negative values become 0; null stays null (unlike ``greatest``)."""
    x = _col(c)
    return F.when(x < 0, F.lit(0.0)).otherwise(x)


def meter_name(c, names: dict[int, str] = METER_NAMES) -> Column:
    """Meter code to meter name; null for unknown codes."""
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in names.items()))
    return F.try_element_at(mapping, _col(c))
