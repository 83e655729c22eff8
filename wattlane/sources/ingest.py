"""Validation of delivered tables: typed rows in, valid rows and a quarantine out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattlane import presets as P
from wattlane.operators import weather as W


def validate_history(raw: DataFrame, meters=P.METERS) -> tuple[DataFrame, DataFrame]:
    """Split raw readings into valid rows (with ``ts``) and a quarantine with ``reason``.

    A row is valid when building_id, meter and timestamp are present and the
    meter code is known. Repeats and null readings are kept; NaN readings
    must already be null (see ``tables.read_table``).
    """
    reason = (F.when(F.col("building_id").isNull(), F.lit("missing building_id"))
              .when(F.col("meter").isNull(), F.lit("missing meter"))
              .when(F.col("timestamp").isNull(), F.lit("missing timestamp"))
              .when(~F.col("meter").isin(*meters), F.lit("unknown meter")))
    tagged = raw.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).select(
        "building_id", "meter", F.col("timestamp").alias("ts"), "meter_reading")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def weather_report(raw: DataFrame) -> DataFrame:
    """Per site: reports, off-hour reports and repeated on-the-hour reports."""
    on_hour = raw.where(W.on_the_hour("timestamp"))
    per_hour = on_hour.groupBy("site_id", "timestamp").agg(F.count(F.lit(1)).alias("_c"))
    repeats = per_hour.groupBy("site_id").agg(F.sum(F.col("_c") - 1).cast("bigint").alias("n_repeated"))
    totals = raw.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count_if(~W.on_the_hour("timestamp")).cast("bigint").alias("n_off_hour"))
    return totals.join(repeats, "site_id", "left").select(
        "site_id", "n_reports", "n_off_hour", F.coalesce("n_repeated", F.lit(0)).cast("bigint").alias("n_repeated"))
