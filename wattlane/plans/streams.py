"""Streaming jobs: each reads a delivered table as a file stream, keeps its state in
the session's checkpoint folder, writes a committed batch log and returns the
table resolved from that log.

A job picks up where its checkpoint left off: run again after a stop, it
processes only what arrived since, and a batch interrupted mid-write is
re-executed without being counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane import presets as P
from wattlane.operators import blend as B
from wattlane.plans import cleaning, forecasts
from wattlane.session import dataset_path
from wattlane.streaming import feeds, sinks


def _paths(spark: SparkSession, data_dir: str, job: str, out: str | None):
    root = out or dataset_path(spark, data_dir, "streams", job)
    return f"{root}/checkpoint", f"{root}/log"


def stream_daily_usage(spark: SparkSession, data_dir: str, out: str | None = None,
                       files_per_trigger: int | None = None, glob: str | None = None) -> DataFrame:
    """Daily usage per building and meter maintained from the reading feed, late rows included."""
    ckpt, log_root = _paths(spark, data_dir, "daily_usage", out)
    log = sinks.BatchLog(log_root, feeds.DAILY_SCHEMA)
    stream = feeds.daily_usage(feeds.table_stream(spark, data_dir, "meter_readings", files_per_trigger, glob))
    sinks.run_available(stream.writeStream.outputMode("update").foreachBatch(log.write), ckpt)
    return sinks.latest_by_key(log.read(spark), ["building_id", "meter", "day"])


def stream_weather_panel(spark, data_dir, out: str | None = None, files_per_trigger: int | None = None,
                         glob: str | None = None):
    """The de-duplicated hourly weather table maintained from the weather feed."""
    ckpt, log_root = _paths(spark, data_dir, "weather_panel", out)
    log = sinks.BatchLog(log_root, feeds.WEATHER_SCHEMA)
    stream = feeds.weather_panel(feeds.table_stream(spark, data_dir, "weather_hourly", files_per_trigger, glob))
    sinks.run_available(stream.writeStream.outputMode("append").foreachBatch(log.write), ckpt)
    return sinks.latest_by_key(log.read(spark), ["site_id", "ts"])


def stream_forecast_scoring(spark, data_dir, out: str | None = None, files_per_trigger: int | None = None,
                            glob: str | None = None):
    """Per-model forecast error kept up to date as true readings are published.

    The feed keeps the largest cleaned reading per key; each update is
    logged, the error is computed from the latest value per key joined to
    the static requests and forecasts.
    """
    ckpt, log_root = _paths(spark, data_dir, "forecast_scoring", out)
    log = sinks.BatchLog(log_root, feeds.ACTUALS_SCHEMA)
    known = feeds.table_stream(spark, data_dir, "known_readings", files_per_trigger, glob)
    stream = feeds.cleaned_actuals(known, P.BAD_ACTUALS_BUILDING, P.ACTUAL_YEARS)
    sinks.run_available(stream.writeStream.outputMode("update").foreachBatch(log.write), ckpt)
    actuals = log.read(spark).groupBy("building_id", "meter", "timestamp").agg(
        F.max("meter_reading").alias("meter_reading"))
    joined = B.join_actuals(actuals, forecasts.aligned(spark, data_dir), forecasts.MODELS)
    return B.error_metrics(joined, forecasts.MODELS)


def stream_outage_alerts(spark, data_dir, out: str | None = None, min_rows: int = 24,
                         files_per_trigger: int | None = None, glob: str | None = None):
    """Long zero-reading runs per series from the reading feed; closed runs are appended once."""
    ckpt, log_root = _paths(spark, data_dir, "outage_alerts", out)
    log = sinks.BatchLog(log_root, feeds.RUN_SCHEMA)
    stream = feeds.outage_runs(feeds.table_stream(spark, data_dir, "meter_readings", files_per_trigger, glob),
                               min_rows)
    sinks.run_available(stream.writeStream.outputMode("append").foreachBatch(log.write), ckpt)
    return feeds.resolve_runs(log.read(spark))



# ---------------------------------------------------------------- reference SQL

STREAM_DAILY_USAGE_SQL = """
SELECT building_id, meter, CAST("timestamp" AS DATE) AS day, count(*) AS n_rows,
       count(CASE WHEN isnan(meter_reading) THEN NULL ELSE meter_reading END) AS n_readings,
       sum(CASE WHEN isnan(meter_reading) THEN NULL ELSE meter_reading END) AS total_reading,
       max(CASE WHEN isnan(meter_reading) THEN NULL ELSE meter_reading END) AS max_reading
FROM meter_readings GROUP BY ALL"""

STREAM_OUTAGE_ALERTS_SQL = "WITH " + cleaning.ZERO_RUN_CTES + """
SELECT building_id, meter, run_start, run_end, n_rows FROM runs WHERE n_rows >= 24"""

STREAM_FORECAST_SCORING_SQL = forecasts.ERROR_METRICS_SQL
