"""Site weather: the deduplicated hourly view, the complete grid, sensor fixes
and clock alignment. Weather is a fixed-size table (sites x hours), so
per-site windows here stay small whatever the size of the readings."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane import presets as P
from wattlane.functions.calendar import ntz, truncate_ts

MEASURES = list(P.WEATHER_MEASURES)


def on_the_hour(ts: str = "timestamp"):
    return F.col(ts) == truncate_ts("HOUR", ts)


def weather_view(raw: DataFrame, measures=MEASURES) -> DataFrame:
    """On-the-hour reports, the first in arrival order per (site, hour).

    ``raw`` must carry ``_file`` and ``_pos`` (see ``read_table(with_order=True)``).
    The pick is a ``min_by`` aggregation, which combines map-side, so a
    report repeated many times does not concentrate in one task.
    """
    order = F.struct("_file", "_pos")
    payload = F.struct(*measures)
    picked = (raw.where(on_the_hour("timestamp"))
              .groupBy("site_id", "timestamp")
              .agg(F.min_by(payload, order).alias("_w")))
    return picked.select("site_id", F.col("timestamp").alias("ts"),
                         *[F.col(f"_w.{c}").alias(c) for c in measures])


def hour_grid(sites: DataFrame, start: datetime = P.GRID_START, end: datetime = P.GRID_END,
              ts: str = "ts") -> DataFrame:
    """Every hour from ``start`` to ``end`` (inclusive) for each site."""
    lo = ntz(start)
    hi = ntz(end)
    return sites.select("site_id", F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias(ts))


def densify_grid(view: DataFrame, start: datetime = P.GRID_START, end: datetime = P.GRID_END,
                 measures=MEASURES) -> DataFrame:
    """One row per (site, hour) of the range; hours without a report are null rows."""
    grid = hour_grid(view.select("site_id").distinct(), start, end)
    return grid.join(view, ["site_id", "ts"], "left").select("site_id", "ts", *measures)


def mark_absent_sensors(view: DataFrame, shifted=P.SHIFTED_MEASURES,
                        absent=P.ABSENT_SENSOR_SITES) -> DataFrame:
    """Shift cloud cover and precipitation by one, then zero never-reported sensors."""
    cols = {}
    for c in view.columns:
        e = F.col(c) + 1 if c in shifted else F.col(c)
        if c in absent:
            e = F.when(F.col("site_id").isin(*absent[c]), F.lit(0.0)).otherwise(e)
        cols[c] = e
    return view.select(*[cols[c].alias(c) for c in view.columns])


def align_clock(view: DataFrame, offsets: DataFrame, ts: str = "ts") -> DataFrame:
    """Shift each site's timestamps back by its offset in hours.

    ``offsets`` has one row per site; sites without one keep their clock.
    """
    joined = view.join(offsets.select("site_id", F.col("offset").alias("_off")), "site_id", "left")
    shifted = F.when(F.col("_off").isNull(), F.col(ts)).otherwise(
        F.timestamp_add("HOUR", -F.col("_off"), F.col(ts)))
    return joined.withColumn(ts, shifted).drop("_off").select(*view.columns)


def unpivot_measures(df: DataFrame, ids, measures=MEASURES, value: str = "value") -> DataFrame:
    """Wide measurements to long (ids..., measure, value), nulls kept."""
    return df.unpivot(list(ids), list(measures), "measure", value)
