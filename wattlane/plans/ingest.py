"""Ingest jobs: typed history and weather tables with their quarantine and reports,
and the partitioned stage store that later jobs reload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane.operators import weather as W
from wattlane.session import dataset_path
from wattlane.sinks import store
from wattlane.sources import ingest, tables

HISTORY_COLS = ["building_id", "meter", "ts", "meter_reading"]


def ingest_history(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Validate raw readings, quarantine invalid rows with a reason and store the typed history.

    The typed table is partitioned by meter and published as a new version
    of the store; rerunning on the same input publishes an identical copy,
    so a stopped run is resumed by running it again.
    """
    root = out or dataset_path(spark, data_dir, "history")
    valid, quarantine = ingest.validate_history(tables.readings(spark, data_dir))
    store.store_table(quarantine, f"{root}/quarantine")
    version = store.store_table(valid, f"{root}/typed", partition_by=["meter"])
    typed = store.read_table(spark, f"{root}/typed", schema=valid.schema, version=version)
    return typed.select("building_id", F.col("meter").cast("int"), "ts", "meter_reading")


def ingest_weather(spark, data_dir, out: str | None = None):
    """Keep on-the-hour weather reports, the first per site and hour, and store the typed table.

    Off-hour and repeated reports are counted per site in a report table
    stored beside it.
    """
    root = out or dataset_path(spark, data_dir, "weather")
    raw = tables.weather_raw(spark, data_dir, with_order=True)
    store.store_table(ingest.weather_report(raw), f"{root}/report")
    view = W.weather_view(raw)
    version = store.store_table(view, f"{root}/typed", partition_by=["site_id"])
    typed = store.read_table(spark, f"{root}/typed", schema=view.schema, version=version)
    return typed.select(F.col("site_id").cast("int"), "ts", *W.MEASURES)


def stage_store(spark, data_dir, out: str | None = None):
    """Store the ingested history partitioned by meter and reload it unchanged."""
    root = out or dataset_path(spark, data_dir, "stage")
    hist = ingest.validate_history(tables.readings(spark, data_dir))[0]
    version = store.store_table(hist, f"{root}/history", partition_by=["meter"])
    return store.read_table(spark, f"{root}/history", schema=hist.schema, version=version).select(
        "building_id", F.col("meter").cast("int"), "ts", "meter_reading")


# ---------------------------------------------------------------- reference SQL

INGEST_HISTORY_SQL = """
SELECT building_id, meter, "timestamp" AS ts, CASE WHEN isnan(meter_reading) THEN NULL ELSE meter_reading END AS meter_reading
FROM meter_readings
WHERE building_id IS NOT NULL AND meter IS NOT NULL AND "timestamp" IS NOT NULL AND meter IN (0, 1, 2, 3)"""
