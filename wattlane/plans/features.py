"""Feature jobs: building enrichment, weather join, calendar fields, logs,
building age, categorical codes, target statistics and split stacking."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from wattlane import presets as P
from wattlane.functions.calendar import calendar_columns, hour_index
from wattlane.functions.scalar import log1p_safe, meter_name
from wattlane.operators import encode, joins
from wattlane.plans import weather as weather_jobs
from wattlane.sources import tables

MEASURES = list(P.WEATHER_MEASURES)


def join_buildings(spark: SparkSession, data_dir: str):
    """Each reading with its building's site, use, area and construction details."""
    return joins.join_buildings(tables.readings(spark, data_dir), tables.buildings(spark, data_dir))


def join_weather(spark, data_dir):
    """Each enriched reading with its site's weather at the exact same hour."""
    rows = join_buildings(spark, data_dir).select("building_id", "meter", "timestamp", "meter_reading", "site_id")
    return joins.join_weather(rows, weather_jobs.view(spark, data_dir))


def fill_constant(spark, data_dir):
    """Building table with missing construction years set to the default year."""
    return joins.fill_constant(tables.buildings(spark, data_dir))


def building_age(spark, data_dir):
    """Age relative to the newest building and construction year relative to 1900."""
    return joins.building_age(tables.buildings(spark, data_dir))


def calendar_features(spark, data_dir):
    """Calendar fields of each distinct reading timestamp."""
    ts = tables.readings(spark, data_dir).select(F.col("timestamp").alias("ts")).distinct()
    cal = calendar_columns("ts")
    return ts.select("ts", *[cal[c].alias(c) for c in ("hour", "weekday", "weekofyear", "dayofyear", "month",
                                                      "year", "season")])


def hours_since(spark, data_dir):
    """Whole hours since the start of the history year for each distinct timestamp."""
    ts = tables.readings(spark, data_dir).select(F.col("timestamp").alias("ts")).distinct()
    return ts.select("ts", hour_index("ts").alias("hour_index"))


def log_scale(spark, data_dir):
    """ln(1 + reading) and ln(1 + floor area) of each reading with a known building."""
    r = tables.readings(spark, data_dir)
    b = tables.buildings(spark, data_dir).select("building_id", "square_feet")
    return r.join(b, "building_id").select(
        "building_id", "meter", "timestamp", log1p_safe("meter_reading").alias("log_reading"),
        F.log1p(F.col("square_feet").cast("double")).alias("log_square_feet"))


def encode_sorted(spark, data_dir):
    """Building use codes in sorted order of the distinct texts; missing is 'nan'."""
    b = tables.buildings(spark, data_dir)
    return encode.encode_sorted(b, "primary_use", "use_code").select("building_id", "use_code")


def encode_first_seen(spark, data_dir):
    """Building use codes in order of first appearance by building id; missing is -1."""
    b = tables.buildings(spark, data_dir)
    return encode.encode_first_seen(b, "primary_use", "building_id", "use_code").select("building_id", "use_code")


def decode_labels(spark, data_dir):
    """Meter codes present in the history with their names."""
    m = tables.readings(spark, data_dir).select("meter").distinct()
    return m.select("meter", meter_name("meter").alias("meter_name"))


def target_stats(spark, data_dir):
    """Per-building statistics of the log reading over the raw history."""
    return joins.target_stats(tables.readings(spark, data_dir))


def target_encode(spark, data_dir):
    """Every forecast request with its building's history statistics."""
    req = tables.requests(spark, data_dir).select("row_id", "building_id")
    return joins.target_encode(req, target_stats(spark, data_dir)).select(
        "row_id", "building_mean", "building_median", "building_min", "building_max", "building_std")


def stack_splits(spark, data_dir):
    """History and requests in one tagged table."""
    out = joins.stack_splits(tables.readings(spark, data_dir), tables.requests(spark, data_dir))
    return out.select("row_id", "building_id", "meter", "timestamp", "meter_reading", "split")


def select_features(spark, data_dir):
    """Enriched readings without the raw timestamp and the mostly missing floor count."""
    return join_buildings(spark, data_dir).drop("timestamp", "floor_count")


# ---------------------------------------------------------------- reference SQL

FILLED_BUILDINGS_CTE = """
fb AS (SELECT building_id, site_id, primary_use, square_feet, CAST(coalesce(year_built, 1969) AS INTEGER) AS year_built,
              floor_count FROM building_meta)"""

JOIN_BUILDINGS_CTE = FILLED_BUILDINGS_CTE + """,
jb AS (
  SELECT r.building_id, r.meter, r."timestamp", CASE WHEN isnan(r.meter_reading) THEN NULL ELSE r.meter_reading END AS meter_reading,
         fb.site_id, fb.primary_use, fb.square_feet, fb.year_built, fb.floor_count
  FROM meter_readings r LEFT JOIN fb USING (building_id)
)"""

JOIN_BUILDINGS_SQL = "WITH " + JOIN_BUILDINGS_CTE + "\nSELECT * FROM jb"

JOIN_WEATHER_CTE = JOIN_BUILDINGS_CTE + ",\n" + weather_jobs.WEATHER_VIEW_CTE + f""",
jw AS (
  SELECT jb.building_id, jb.meter, jb."timestamp", jb.meter_reading, jb.site_id, {', '.join('wv.' + c for c in MEASURES)}
  FROM jb LEFT JOIN wv ON wv.site_id = jb.site_id AND wv.ts = jb."timestamp"
)"""

JOIN_WEATHER_SQL = "WITH " + JOIN_WEATHER_CTE + "\nSELECT * FROM jw"

FILL_CONSTANT_SQL = "WITH " + FILLED_BUILDINGS_CTE + "\nSELECT * FROM fb"

BUILDING_AGE_SQL = "WITH " + FILLED_BUILDINGS_CTE + """
SELECT building_id, CAST((SELECT max(year_built) FROM fb) - year_built + 1 AS INTEGER) AS age,
       CAST(year_built - 1900 AS INTEGER) AS year_built_1900 FROM fb"""

CALENDAR_FEATURES_SQL = """
SELECT ts, CAST(hour(ts) AS INTEGER) AS hour, CAST(isodow(ts) - 1 AS INTEGER) AS weekday,
       CAST(weekofyear(ts) AS INTEGER) AS weekofyear, CAST(dayofyear(ts) - 1 AS INTEGER) AS dayofyear,
       CAST(month(ts) AS INTEGER) AS month, CAST(year(ts) AS INTEGER) AS year,
       CAST(floor((month(ts) % 12) / 3) AS INTEGER) AS season
FROM (SELECT DISTINCT "timestamp" AS ts FROM meter_readings)"""

HOURS_SINCE_SQL = """
SELECT ts, CAST(floor((epoch(ts) - epoch(TIMESTAMP '2016-01-01 00:00:00')) / 3600) AS BIGINT) AS hour_index
FROM (SELECT DISTINCT "timestamp" AS ts FROM meter_readings)"""

LOG_SCALE_SQL = """
SELECT r.building_id, r.meter, r."timestamp",
       CASE WHEN r.meter_reading > -1 THEN ln(1 + r.meter_reading) END AS log_reading,
       ln(1 + b.square_feet) AS log_square_feet
FROM meter_readings r JOIN building_meta b USING (building_id)"""

ENCODE_SORTED_SQL = """
WITH v AS (SELECT coalesce(primary_use, 'nan') AS u, building_id FROM building_meta),
c AS (SELECT u, CAST(row_number() OVER (ORDER BY u) - 1 AS INTEGER) AS use_code FROM (SELECT DISTINCT u FROM v) d)
SELECT building_id, use_code FROM v JOIN c USING (u)"""

ENCODE_FIRST_SEEN_SQL = """
WITH f AS (SELECT primary_use, min(building_id) AS first FROM building_meta WHERE primary_use IS NOT NULL GROUP BY 1),
c AS (SELECT primary_use, CAST(row_number() OVER (ORDER BY first) - 1 AS INTEGER) AS use_code FROM f)
SELECT b.building_id, CAST(coalesce(c.use_code, -1) AS INTEGER) AS use_code FROM building_meta b LEFT JOIN c USING (primary_use)"""

DECODE_LABELS_SQL = """
SELECT meter, CASE meter WHEN 0 THEN 'electricity' WHEN 1 THEN 'chilledwater' WHEN 2 THEN 'steam'
                         WHEN 3 THEN 'hotwater' END AS meter_name
FROM (SELECT DISTINCT meter FROM meter_readings)"""

TARGET_STATS_CTE = """
ts_y AS (SELECT building_id, CASE WHEN meter_reading > -1 AND NOT isnan(meter_reading) THEN ln(1 + meter_reading) END AS y FROM meter_readings),
tstats AS (
  SELECT building_id, avg(y) AS building_mean, quantile_cont(y, 0.5) AS building_median, min(y) AS building_min,
         max(y) AS building_max, stddev_samp(y) AS building_std
  FROM ts_y GROUP BY building_id
)"""

TARGET_STATS_SQL = "WITH " + TARGET_STATS_CTE + "\nSELECT * FROM tstats"

TARGET_ENCODE_SQL = "WITH " + TARGET_STATS_CTE + """
SELECT r.row_id, s.building_mean, s.building_median, s.building_min, s.building_max, s.building_std
FROM forecast_requests r LEFT JOIN tstats s USING (building_id)"""

STACK_SPLITS_SQL = """
SELECT NULL::BIGINT AS row_id, building_id, meter, "timestamp",
       CASE WHEN isnan(meter_reading) THEN NULL ELSE meter_reading END AS meter_reading, 'train' AS split
FROM meter_readings
UNION ALL
SELECT row_id, building_id, meter, "timestamp", NULL::DOUBLE AS meter_reading, 'test' AS split FROM forecast_requests"""

SELECT_FEATURES_SQL = "WITH " + JOIN_BUILDINGS_CTE + """
SELECT building_id, meter, meter_reading, site_id, primary_use, square_feet, year_built FROM jb"""
