"""Diagnostic jobs: unusual days in the cleaned history, and where the forecasts are biased."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane.operators import joins
from wattlane.operators import blend as B
from wattlane.plans import cleaning, forecasts
from wattlane.plans import weather as weather_jobs
from wattlane.session import cut_lineage
from wattlane.sources import tables

# Scale factor that turns a median absolute deviation into a standard deviation for normal data.
MAD_TO_SD = 1.4826


def daily_totals(kept: DataFrame) -> DataFrame:
    """Total non-null reading and row count per building, meter and calendar day."""
    return kept.groupBy("building_id", "meter", F.to_date("timestamp").alias("day")).agg(
        F.sum("meter_reading").alias("total_reading"), F.count(F.lit(1)).alias("n_rows"))


def robust_outliers(daily: DataFrame, keys, value: str, threshold: float) -> DataFrame:
    """Rows whose ``value`` is more than ``threshold`` robust standard deviations from its group's median.

    The median and the median absolute deviation are exact per group; a
    group whose deviation is 0 flags nothing.
    """
    keys = list(keys)
    daily = cut_lineage(daily)
    med = daily.groupBy(keys).agg(F.median(value).alias("series_median"))
    dev = daily.join(med, keys).withColumn("_dev", F.abs(F.col(value) - F.col("series_median")))
    mad = dev.groupBy(keys).agg(F.median("_dev").alias("series_mad"))
    scored = dev.join(mad, keys).withColumn(
        "robust_z", F.when(F.col("series_mad") > 0,
                           (F.col(value) - F.col("series_median")) / (F.lit(MAD_TO_SD) * F.col("series_mad"))))
    return scored.where(F.abs("robust_z") > threshold).drop("_dev")


def usage_anomalies(spark: SparkSession, data_dir: str, threshold: float = 5.0) -> DataFrame:
    """Cleaned days whose total reading is far from the series' own robust daily level."""
    daily = daily_totals(cleaning.cleaned_history(spark, data_dir)).where(F.col("total_reading").isNotNull())
    out = robust_outliers(daily, ["building_id", "meter"], "total_reading", threshold)
    return out.select("building_id", "meter", "day", "total_reading", "n_rows", "series_median", "series_mad",
                      "robust_z")


def forecast_residuals(spark, data_dir):
    """Per model, meter and hour of day: forecast bias and error against cleaned true readings."""
    j = forecasts.joined_actuals(spark, data_dir)
    long = j.select("meter", F.hour("timestamp").cast("int").alias("hour"), "row_id", "actual",
                    F.inline(F.array(*[F.struct(F.lit(m).alias("model"), F.col(B.pred_col(m)).alias("p"))
                                       for m in forecasts.MODELS])))
    used = long.where(F.col("row_id").isNotNull() & F.col("p").isNotNull() & F.col("actual").isNotNull())
    log_err = F.log1p("p") - F.log1p("actual")
    return used.groupBy("model", "meter", "hour").agg(
        F.count(F.lit(1)).alias("n_used"), F.avg(F.col("p") - F.col("actual")).alias("mean_error"),
        F.avg(log_err).alias("mean_log_error"), F.sqrt(F.avg(F.pow(log_err, 2))).alias("rmsle"))


def temperature_lag(spark, data_dir, max_lag: int = 12):
    """Per site and meter, the hour lag at which hourly cleaned usage follows air temperature most closely.

    Usage is the mean cleaned reading per (site, meter, hour). The weather
    view is shifted by every lag from ``-max_lag`` to ``max_lag`` hours (lag
    L pairs usage at hour t with the temperature at t - L) on its own
    fixed-size side, which is broadcast after a size check, and the
    correlation of each (site, meter, lag) is one grouped aggregate. The
    lag with the strongest correlation in absolute value wins; ties go to
    the smaller shift, then to the earlier lag.
    """
    kept = cleaning.cleaned_history(spark, data_dir).where(F.col("meter_reading").isNotNull())
    sites = tables.buildings(spark, data_dir).select("building_id", "site_id")
    usage = (kept.join(sites, "building_id").groupBy("site_id", "meter", "timestamp")
             .agg(F.avg("meter_reading").alias("usage")))
    view = weather_jobs.view(spark, data_dir).where(F.col("air_temperature").isNotNull())
    shifted = view.select("site_id", "ts", "air_temperature",
                          F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag"))
    shifted = joins.bounded_side(shifted.select(
        "site_id", F.timestamp_add("HOUR", F.col("lag"), F.col("ts")).alias("timestamp"), "lag", "air_temperature"))
    pairs = usage.join(shifted, ["site_id", "timestamp"])
    stats = pairs.groupBy("site_id", "meter", "lag").agg(
        F.count(F.lit(1)).alias("n_pairs"), F.covar_samp("usage", "air_temperature").alias("_cov"),
        F.stddev_samp("usage").alias("_su"), F.stddev_samp("air_temperature").alias("_st"))
    rho = F.when((F.col("_su") > 0) & (F.col("_st") > 0), F.col("_cov") / (F.col("_su") * F.col("_st")))
    stats = stats.withColumn("correlation", rho).where(F.col("correlation").isNotNull())
    rank = F.struct(F.abs("correlation").alias("a"), (-F.abs("lag")).alias("s"), (-F.col("lag")).alias("l"))
    best = stats.groupBy("site_id", "meter").agg(
        F.max_by(F.struct("lag", "correlation", "n_pairs"), rank).alias("_b"))
    return best.select("site_id", "meter", F.col("_b.lag").cast("int").alias("best_lag"),
                       F.col("_b.correlation").alias("correlation"), F.col("_b.n_pairs").alias("n_pairs"))


# ---------------------------------------------------------------- reference SQL

FORECAST_RESIDUALS_SQL = "WITH " + forecasts.JOINED_CTE + """,
lg AS (""" + "\n  UNION ALL ".join(
    f"SELECT meter, CAST(hour(\"timestamp\") AS INTEGER) AS hour, row_id, actual, '{m}' AS model, pred_{m} AS p FROM ja"
    for m in forecasts.MODELS) + """)
SELECT model, meter, hour, count(*) AS n_used, avg(p - actual) AS mean_error,
       avg(ln(1 + p) - ln(1 + actual)) AS mean_log_error, sqrt(avg((ln(1 + p) - ln(1 + actual)) ^ 2)) AS rmsle
FROM lg WHERE row_id IS NOT NULL AND p IS NOT NULL AND actual IS NOT NULL
GROUP BY ALL"""

USAGE_ANOMALIES_SQL = "WITH " + cleaning.ZERO_RUN_CTES + """,
kept AS (SELECT building_id, meter, "timestamp", meter_reading FROM flags
         WHERE NOT (forbidden_zero OR heating OR cooling OR bad_period OR spike)),
days AS (SELECT building_id, meter, CAST("timestamp" AS DATE) AS day, sum(meter_reading) AS total_reading,
                 count(*) AS n_rows FROM kept GROUP BY ALL HAVING sum(meter_reading) IS NOT NULL),
med AS (SELECT building_id, meter, quantile_cont(total_reading, 0.5) AS series_median FROM days GROUP BY ALL),
dev AS (SELECT d.*, m.series_median, abs(d.total_reading - m.series_median) AS dv FROM days d JOIN med m USING (building_id, meter)),
mad AS (SELECT building_id, meter, quantile_cont(dv, 0.5) AS series_mad FROM dev GROUP BY ALL),
scored AS (SELECT dev.building_id, dev.meter, day, total_reading, n_rows, series_median, series_mad,
             CASE WHEN series_mad > 0 THEN (total_reading - series_median) / (1.4826 * series_mad) END AS robust_z
      FROM dev JOIN mad USING (building_id, meter))
SELECT * FROM scored WHERE abs(robust_z) > 5.0"""

TEMPERATURE_LAG_SQL = "WITH " + cleaning.ZERO_RUN_CTES + ",\n" + weather_jobs.WEATHER_VIEW_CTE + """,
kept AS (SELECT building_id, meter, "timestamp", meter_reading FROM flags
         WHERE NOT (forbidden_zero OR heating OR cooling OR bad_period OR spike) AND meter_reading IS NOT NULL),
usage AS (SELECT b.site_id, k.meter, k."timestamp", avg(k.meter_reading) AS usage
          FROM kept k JOIN building_meta b USING (building_id) GROUP BY ALL),
shifted AS (SELECT site_id, ts + lag * INTERVAL 1 HOUR AS "timestamp", lag, air_temperature
            FROM wv, (SELECT unnest(range(-12, 13)) AS lag) l WHERE air_temperature IS NOT NULL),
st AS (SELECT u.site_id, u.meter, s.lag, count(*) AS n_pairs,
              covar_samp(u.usage, s.air_temperature) / (stddev_samp(u.usage) * stddev_samp(s.air_temperature)) AS c,
              stddev_samp(u.usage) AS su, stddev_samp(s.air_temperature) AS stt
       FROM usage u JOIN shifted s USING (site_id, "timestamp") GROUP BY ALL),
ok AS (SELECT * FROM st WHERE su > 0 AND stt > 0),
ranked AS (SELECT *, row_number() OVER (PARTITION BY site_id, meter ORDER BY abs(c) DESC, abs(lag), lag) AS k FROM ok)
SELECT site_id, meter, CAST(lag AS INTEGER) AS best_lag, c AS correlation, n_pairs FROM ranked WHERE k = 1"""
