"""Enrichment joins and building attributes.

Dimension tables (buildings, per-site offsets, aggregates) are joined without
broadcast hints: Spark broadcasts them when their measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (re-checked at run time by adaptive
execution) and falls back to a shuffled join beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane import presets as P
from wattlane.functions.scalar import log1p_safe
from wattlane.session import cut_lineage

# A fixed-size side (site weather, the repaired weather panel) is broadcast up to this size.
BROADCAST_LIMIT_BYTES = 256 << 20
_WIDTHS = {"string": 32, "boolean": 1, "date": 4, "int": 4, "tinyint": 1, "smallint": 2}


def bounded_side(small: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES, store: bool = True) -> DataFrame:
    """A join side that is broadcast when its measured size is under ``limit_bytes``.

    The side is stored once as a stage table (unless ``store`` is false,
    for a side that is already a stored table), its rows are counted and
    its size estimated from the column widths. Under the limit the join is
    hinted to broadcast it, so the large side is never shuffled for it;
    over the limit the hint is left out and Spark shuffles both sides.
    """
    side = cut_lineage(small) if store else small
    n = side.count()
    width = sum(_WIDTHS.get(f.dataType.simpleString(), 8) for f in side.schema.fields)
    return F.broadcast(side) if n * width <= limit_bytes else side


def fill_constant(buildings: DataFrame, year: int = P.DEFAULT_YEAR_BUILT) -> DataFrame:
    """Missing construction years become ``year``; other columns unchanged."""
    return buildings.withColumn("year_built", F.coalesce("year_built", F.lit(year)).cast("int"))


def join_buildings(readings: DataFrame, buildings: DataFrame) -> DataFrame:
    """Left join of readings to filled building attributes on building_id."""
    b = fill_constant(buildings)
    return readings.join(b, "building_id", "left").select(*readings.columns, *[c for c in b.columns if c != "building_id"])


def join_weather(rows: DataFrame, weather_view: DataFrame, measures=P.WEATHER_MEASURES,
                 ts: str = "timestamp") -> DataFrame:
    """Left join on site and the exact same hour; no clock shift, no nearest match.

    The weather view has one row per site and hour whatever the number of
    readings, so it is broadcast after a size check.
    """
    w = bounded_side(weather_view.withColumnRenamed("ts", ts))
    return rows.join(w, ["site_id", ts], "left").select(*rows.columns, *measures)


def building_age(buildings: DataFrame) -> DataFrame:
    """Age relative to the newest building (+1) and construction year minus 1900."""
    b = fill_constant(buildings)
    newest = b.agg(F.max("year_built")).first()[0]
    return b.select(
        "building_id", (F.lit(newest) - F.col("year_built") + 1).cast("int").alias("age"),
        (F.col("year_built") - 1900).cast("int").alias("year_built_1900"))


def target_stats(readings: DataFrame, value: str = "meter_reading", key: str = "building_id") -> DataFrame:
    """Mean, exact median, min, max and sample std of ln(1 + reading) per building."""
    y = readings.select(key, log1p_safe(value).alias("_y"))
    return y.groupBy(key).agg(F.avg("_y").alias("building_mean"), F.median("_y").alias("building_median"),
                              F.min("_y").alias("building_min"), F.max("_y").alias("building_max"),
                              F.stddev_samp("_y").alias("building_std"))


def target_encode(rows: DataFrame, stats: DataFrame, key: str = "building_id") -> DataFrame:
    """Attach fitted per-building statistics; unseen buildings get nulls."""
    return rows.join(stats, key, "left")


def stack_splits(history: DataFrame, requests: DataFrame, tag: str = "split") -> DataFrame:
    """Union by name, tagging rows 'train' and 'test'; absent columns are null."""
    return (history.withColumn(tag, F.lit("train"))
            .unionByName(requests.withColumn(tag, F.lit("test")), allowMissingColumns=True))
