"""Column expressions: calendar fields, hour indexes, logs, clipping, decoding."""

from wattlane.functions.calendar import (
    calendar_columns, day_of_year0, hour_index, ntz, season, truncate_ts,
)
from wattlane.functions.scalar import (
    clip_negative, log1p_safe, meter_name,
)
