"""Cleaning jobs: zero runs, the five bad-reading rules, their union and the
smallest end-to-end job, the mean daily reading after cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane.operators import profile, quality, series
from wattlane.plans import validation
from wattlane.sources import tables

KEY_COLS = ["building_id", "meter", "timestamp"]


def _flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    view = series.series_view(tables.readings(spark, data_dir), by_series=True)
    return quality.flag_bad_readings(view, tables.buildings(spark, data_dir))


def cleaned_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The series view without the rows any bad-reading rule flags."""
    return quality.remove_flagged(_flagged(spark, data_dir))


def zero_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every maximal run of zero readings per building and meter."""
    view = series.series_view(tables.readings(spark, data_dir), by_series=True)
    return quality.zero_runs(view).select(
        "building_id", "meter", "run_start", "run_end", "n_rows", "first_hour", "last_hour",
        "any_outside_summer")


def _flagged_keys(spark: SparkSession, data_dir: str, flag: str) -> DataFrame:
    return quality.flagged_keys(_flagged(spark, data_dir), flag)


def flag_forbidden_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of zero electricity readings."""
    return _flagged_keys(spark, data_dir, "forbidden_zero")


def flag_heating_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of long steam and hot-water zero runs reaching outside summer."""
    return _flagged_keys(spark, data_dir, "heating_outage")


def flag_cooling_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of long chilled-water zero runs, winter shutdowns exempt."""
    return _flagged_keys(spark, data_dir, "cooling_outage")


def flag_bad_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of site 0 electricity readings before the reliable period."""
    return _flagged_keys(spark, data_dir, "bad_period")


def flag_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of the known spiking building's absurd steam readings."""
    return _flagged_keys(spark, data_dir, "spike")


def bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct keys flagged by at least one rule."""
    return quality.flagged_keys(_flagged(spark, data_dir), "is_bad")


def remove_outliers(spark: SparkSession, data_dir: str, known_meters_only: bool = False) -> DataFrame:
    """The series view minus the bad rows.

    No rule covers an unknown meter code, so its readings all stay; with
    ``known_meters_only`` such codes stop the job with an error that names them.
    """
    if known_meters_only:
        validation.require_known_meters(tables.readings(spark, data_dir))
    return cleaned_history(spark, data_dir)


def outage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series, how many readings each rule removes."""
    return quality.outage_summary(_flagged(spark, data_dir))


def daily_clean_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean daily reading per site and meter after bad readings are removed.

    Readings are collapsed, cleaned, joined to their building's site and
    averaged per calendar day; days without a kept row inside each group's
    span appear with a null mean and a zero count.
    """
    kept = cleaned_history(spark, data_dir)
    sites = tables.buildings(spark, data_dir).select("building_id", "site_id")
    rows = kept.join(sites, "building_id").withColumn("day", F.to_date("timestamp"))
    daily = profile.resample(rows, ["site_id", "meter"], "day", "meter_reading", unit="day",
                             count_rows=True)
    return daily.select("site_id", "meter", "day", "mean_reading",
                        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def dedupe_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: rows, distinct hours, repeated hours and conflicting hours."""
    r = tables.readings(spark, data_dir)
    keys = ["building_id", "meter", "timestamp"]
    per_key = r.repartition(series.task_count(r), *keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), (F.min("meter_reading") < F.max("meter_reading")).alias("conflict"))
    return per_key.groupBy("building_id", "meter").agg(
        F.sum("n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("n") > 1).cast("bigint").alias("n_repeated_keys"),
        F.count_if("conflict").cast("bigint").alias("n_conflicting_keys"))


# ---------------------------------------------------------------- reference SQL

SERIES_VIEW_CTE = """
sv AS (
  SELECT building_id, meter, "timestamp", max(meter_reading) AS meter_reading
  FROM meter_readings GROUP BY building_id, meter, "timestamp"
)"""

ZERO_RUN_CTES = SERIES_VIEW_CTE + """,
z AS (
  SELECT sv.*, coalesce(meter_reading = 0, false) AS is_zero,
         CAST(floor((epoch("timestamp") - epoch(TIMESTAMP '2016-01-01 00:00:00')) / 3600) AS BIGINT) AS hour_index
  FROM sv
),
s AS (
  SELECT z.*, CASE WHEN is_zero AND NOT coalesce(lag(is_zero) OVER (PARTITION BY building_id, meter ORDER BY "timestamp"), false)
                   THEN 1 ELSE 0 END AS starts
  FROM z
),
r AS (
  SELECT s.*, sum(starts) OVER (PARTITION BY building_id, meter ORDER BY "timestamp"
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM s
),
runs AS (
  SELECT building_id, meter, run_id, min("timestamp") AS run_start, max("timestamp") AS run_end,
         count(*) AS n_rows, min(hour_index) AS first_hour, max(hour_index) AS last_hour,
         bool_or(hour_index < 3000 OR hour_index > 7500) AS any_outside_summer,
         bool_or(hour_index = 0) AND bool_or(hour_index = 500) AS has_start_pair,
         bool_or(hour_index = 8283) AND bool_or(hour_index = 8783) AS has_end_pair
  FROM r WHERE is_zero GROUP BY building_id, meter, run_id
),
pairs AS (
  SELECT building_id, meter, bool_or(has_start_pair) AND bool_or(has_end_pair) AS both_pairs
  FROM runs GROUP BY building_id, meter
),
zero_flags AS (
  SELECT r.building_id, r.meter, r."timestamp",
         r.meter IN (2, 3) AND runs.n_rows >= 24 AND runs.any_outside_summer AS heating,
         r.meter = 1 AND runs.n_rows >= 24
           AND NOT (pairs.both_pairs AND (runs.has_start_pair OR runs.has_end_pair)) AS cooling
  FROM r JOIN runs USING (building_id, meter, run_id) JOIN pairs USING (building_id, meter)
  WHERE r.is_zero
),
flags AS (
  SELECT sv.building_id, sv.meter, sv."timestamp", sv.meter_reading,
         coalesce(sv.meter = 0 AND sv.meter_reading = 0, false) AS forbidden_zero,
         coalesce(zf.heating, false) AS heating,
         coalesce(zf.cooling, false) AS cooling,
         coalesce(b.site_id = 0 AND sv.meter = 0 AND sv."timestamp" < TIMESTAMP '2016-05-21 00:00:00', false) AS bad_period,
         coalesce(sv.building_id = 1099 AND sv.meter = 2 AND sv.meter_reading > 30000, false) AS spike,
         (sv.meter_reading = 0) IS TRUE AS is_zero
  FROM sv LEFT JOIN zero_flags zf USING (building_id, meter, "timestamp")
          LEFT JOIN building_meta b USING (building_id)
),
bad AS (
  SELECT * FROM flags WHERE forbidden_zero OR heating OR cooling OR bad_period OR spike
)"""

ZERO_RUNS_SQL = "WITH " + ZERO_RUN_CTES + """
SELECT building_id, meter, run_start, run_end, n_rows, first_hour, last_hour, any_outside_summer FROM runs"""

FORBIDDEN_ZEROS_SQL = "WITH " + ZERO_RUN_CTES + """
SELECT building_id, meter, "timestamp" FROM flags WHERE forbidden_zero"""

HEATING_OUTAGES_SQL = "WITH " + ZERO_RUN_CTES + """
SELECT building_id, meter, "timestamp" FROM flags WHERE heating"""

COOLING_OUTAGES_SQL = "WITH " + ZERO_RUN_CTES + """
SELECT building_id, meter, "timestamp" FROM flags WHERE cooling"""

BAD_PERIOD_SQL = "WITH " + ZERO_RUN_CTES + """
SELECT building_id, meter, "timestamp" FROM flags WHERE bad_period"""

SPIKES_SQL = "WITH " + ZERO_RUN_CTES + """
SELECT building_id, meter, "timestamp" FROM flags WHERE spike"""

BAD_ROWS_SQL = "WITH " + ZERO_RUN_CTES + """
SELECT building_id, meter, "timestamp" FROM bad"""

CLEANED_HISTORY_SQL = "WITH " + ZERO_RUN_CTES + """
SELECT building_id, meter, "timestamp", meter_reading FROM flags
WHERE NOT (forbidden_zero OR heating OR cooling OR bad_period OR spike)"""

OUTAGE_SUMMARY_SQL = "WITH " + ZERO_RUN_CTES + """
SELECT building_id, meter, count(*) AS n_rows, count_if(is_zero) AS n_zero,
       count_if(forbidden_zero) AS n_forbidden_zero, count_if(heating) AS n_heating,
       count_if(cooling) AS n_cooling, count_if(bad_period) AS n_bad_period, count_if(spike) AS n_spike,
       count_if(forbidden_zero OR heating OR cooling OR bad_period OR spike) AS n_bad,
       count_if(forbidden_zero OR heating OR cooling OR bad_period OR spike) / count(*) AS share_bad
FROM flags GROUP BY building_id, meter"""

DAILY_CLEAN_USAGE_SQL = "WITH " + ZERO_RUN_CTES + """,
kept AS (
  SELECT f.*, b.site_id, CAST(f."timestamp" AS DATE) AS day FROM flags f JOIN building_meta b USING (building_id)
  WHERE NOT (forbidden_zero OR heating OR cooling OR bad_period OR spike)
),
agg AS (SELECT site_id, meter, day, avg(meter_reading) AS mean_reading, count(*) AS n_rows FROM kept GROUP BY ALL),
spans AS (SELECT site_id, meter, min(day) AS lo, max(day) AS hi FROM agg GROUP BY ALL),
grid AS (
  SELECT site_id, meter, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM spans
)
SELECT g.site_id, g.meter, g.day, a.mean_reading, coalesce(a.n_rows, 0) AS n_rows
FROM grid g LEFT JOIN agg a USING (site_id, meter, day)"""

DEDUPE_KEYS_SQL = """
WITH k AS (
  SELECT building_id, meter, "timestamp", count(*) AS n, count(DISTINCT meter_reading) AS nv
  FROM meter_readings GROUP BY ALL
)
SELECT building_id, meter, sum(n) AS n_rows, count(*) AS n_keys, count_if(n > 1) AS n_repeated_keys,
       count_if(nv > 1) AS n_conflicting_keys
FROM k GROUP BY ALL"""
