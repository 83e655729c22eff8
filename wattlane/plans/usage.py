"""Usage against its surroundings: weather at the readings' own time, floor area, comparable buildings and last year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane import presets as P
from wattlane.functions.calendar import ntz, truncate_ts, wall_seconds
from wattlane.operators import blend as B
from wattlane.operators import joins, quality, series, similar
from wattlane.operators import weather as W
from wattlane.plans import cleaning, forecasts
from wattlane.plans import weather as weather_jobs
from wattlane.session import cut_lineage, dataset_path
from wattlane.sinks import store
from wattlane.sources import tables

SERIES = ["building_id", "meter"]
MEASURES = list(P.WEATHER_MEASURES)
HISTORY_YEAR = 2016


def reliable_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null readings of the series view without forbidden zeros, the unreliable period and spikes.

    Long zero runs stay: a seasonal shutdown is how the building is used.
    """
    view = series.series_view(tables.readings(spark, data_dir), by_series=True)
    flagged = quality.flag_bad_readings(view, tables.buildings(spark, data_dir))
    wrong = F.col("forbidden_zero") | F.col("bad_period") | F.col("spike")
    return flagged.where(~wrong & F.col("meter_reading").isNotNull()).select(*SERIES, "timestamp", "meter_reading")


def _use() -> Column:
    """Building use without regard to case and surrounding spaces; blank counts as missing."""
    return F.nullif(F.lower(F.trim("primary_use")), F.lit(""))


def local_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Site weather on the buildings' clock, with the hours it was moved by, ready to be joined on (site_id, timestamp)."""
    view = weather_jobs.view(spark, data_dir)
    offsets = weather_jobs.clock_offset(spark, data_dir).select("site_id", "offset")
    return W.align_clock(view, offsets).withColumnRenamed("ts", "timestamp")


def local_weather_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned readings with their site's weather at the same local hour, and the site's clock offset.

    ``offset`` is 0 for a site whose weather could not be aligned, null for one without weather.
    """
    kept = cleaning.cleaned_history(spark, data_dir)
    offsets = weather_jobs.clock_offset(spark, data_dir).select("site_id", "offset")
    known = weather_jobs.view(spark, data_dir).select("site_id").distinct().join(offsets, "site_id", "left")
    sites = tables.buildings(spark, data_dir).select("building_id", "site_id").join(
        known.select("site_id", F.coalesce("offset", F.lit(0)).alias("offset")), "site_id", "left")
    weather = joins.bounded_side(local_weather(spark, data_dir))
    rows = kept.join(sites, "building_id", "left").join(weather, ["site_id", "timestamp"], "left")
    return rows.select(*SERIES, "timestamp", "meter_reading", "site_id", "offset", *MEASURES)


def weather_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly and daily mean of every weather measurement per site, before and from the start of the forecast period.

    Buckets without a report between a site's first and last one have null means and no reports.
    """
    split = F.when(F.col("ts") < ntz(P.FORECAST_START), F.lit("train")).otherwise(F.lit("test"))
    view = cut_lineage(weather_jobs.view(spark, data_dir).withColumn("split", split))
    parts = []
    for unit in ("hour", "day"):
        keys = ["site_id", "split", "unit", "bucket"]
        rows = view.withColumn("unit", F.lit(unit)).withColumn("bucket", truncate_ts(unit.upper(), "ts"))
        means = rows.groupBy(*keys).agg(F.count("*").alias("n_reports"), *[F.avg(c).alias(c) for c in MEASURES])
        step = F.expr(f"INTERVAL 1 {unit.upper()}")
        spans = means.groupBy(*keys[:3]).agg(F.explode(F.sequence(F.min("bucket"), F.max("bucket"), step)).alias("bucket"))
        parts.append(spans.join(means, keys, "left").fillna(0, ["n_reports"]))
    return parts[0].unionByName(parts[1]).select("site_id", "split", "unit", "bucket", "n_reports", *MEASURES)


def floor_area_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean floor area by split, site and floor count; a building weighs as much as it has readings or requests."""
    def counted(rows: DataFrame, split: str) -> DataFrame:
        return rows.groupBy("building_id").agg(F.count("*").alias("_n")).withColumn("split", F.lit(split))

    rows = counted(tables.readings(spark, data_dir), "train").unionByName(
        counted(tables.requests(spark, data_dir), "test"))
    known = tables.buildings(spark, data_dir).where(F.col("floor_count").isNotNull())
    return rows.join(known, "building_id").groupBy("split", "site_id", "floor_count").agg(
        F.sum("_n").alias("n_rows"), F.count("*").alias("n_buildings"),
        (F.sum(F.col("square_feet") * F.col("_n")) / F.sum("_n")).alias("mean_square_feet"))


def usage_intensity(spark: SparkSession, data_dir: str, year: int = HISTORY_YEAR) -> DataFrame:
    """Yearly usage per square foot of every building meter beside the median of buildings of the same use.

    A month counts with its mean reading times its hours, so missing hours do
    not lower it; a year needs all twelve months.
    """
    rows = reliable_history(spark, data_dir).where(F.year("timestamp") == year)
    hours = F.dayofmonth(F.last_day(F.min("timestamp"))) * 24
    months = rows.groupBy(*SERIES, F.month("timestamp").alias("month")).agg(
        (F.avg("meter_reading") * hours).alias("usage"))
    years = months.groupBy(*SERIES).agg(F.count("*").cast("int").alias("n_months"), F.sum("usage").alias("_sum"))
    known = tables.buildings(spark, data_dir).select("building_id", "square_feet", _use().alias("use"))
    own = years.join(known, "building_id").withColumn("annual_usage", F.when(F.col("n_months") == 12, F.col("_sum")))
    own = cut_lineage(own.withColumn("intensity", F.try_divide("annual_usage", "square_feet")))
    peers = own.where(F.col("use").isNotNull()).groupBy("meter", "use").agg(
        F.median("intensity").alias("peer_median"), F.count("intensity").alias("n_peers"))
    return own.join(peers, ["meter", "use"], "left").select(
        *SERIES, "n_months", "annual_usage", "intensity", "peer_median", F.coalesce("n_peers", F.lit(0)).alias("n_peers"))


def _with_pattern(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"month": F.month("timestamp"), "weekend": F.weekday("timestamp") >= 5,
                             "hour": F.hour("timestamp")})


def seasonal_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every request forecast from last year: by the series' own month, day type and hour, its year, or floor area.

    ``source`` says which of these there was: ``month``, ``year``, ``area`` (usage
    per square foot of all buildings, for series without history) or ``none``.
    The error on known readings is stored beside that of the models.
    """
    history = cut_lineage(_with_pattern(reliable_history(spark, data_dir)))
    area = tables.buildings(spark, data_dir).select("building_id", "square_feet")
    when = ["weekend", "hour"]
    by_month = history.groupBy(*SERIES, "month", *when).agg(F.median("meter_reading").alias("by_month"))
    by_year = history.groupBy(*SERIES, *when).agg(F.median("meter_reading").alias("by_year"))
    density = history.join(area, "building_id").groupBy("meter", "month", *when).agg(
        F.try_divide(F.sum("meter_reading"), F.sum("square_feet")).alias("by_area"))
    rows = (_with_pattern(tables.requests(spark, data_dir)).join(by_month, [*SERIES, "month", *when], "left")
            .join(by_year, [*SERIES, *when], "left").join(density, ["meter", "month", *when], "left")
            .join(area, "building_id", "left").withColumn("by_area", F.col("by_area") * F.col("square_feet")))
    source = F.lit("none")
    for name in ("area", "year", "month"):
        source = F.when(F.col(f"by_{name}").isNotNull(), F.lit(name)).otherwise(source)
    value = F.coalesce("by_month", "by_year", "by_area")
    out = cut_lineage(rows.select("row_id", F.when(value < 0, 0.0).otherwise(value).alias("meter_reading"),
                                  source.alias("source")))
    store.store_table(baseline_errors(spark, data_dir, out), f"{dataset_path(spark, data_dir, 'seasonal_baseline')}/errors")
    return out


def baseline_errors(spark: SparkSession, data_dir: str, baseline: DataFrame) -> DataFrame:
    """Error of ``baseline`` (row_id, meter_reading) and of the models against cleaned true readings."""
    own = baseline.select("row_id", F.lit("seasonal_baseline").alias("model"), "meter_reading")
    names = [*forecasts.MODELS, "seasonal_baseline"]
    aligned = B.align_predictions(tables.requests(spark, data_dir),
                                  tables.predictions(spark, data_dir).unionByName(own), names)
    return B.error_metrics(B.join_actuals(forecasts.clean_actuals(spark, data_dir), aligned, names), names)


def weather_adjusted_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage of the forecast period relative to last year's at the same hour of day and about the same temperature.

    Expected usage is the mean reading of the series in the same hour and
    5-degree band. ``usage_ratio`` below 1 means less usage than expected.
    """
    sites = tables.buildings(spark, data_dir).select("building_id", "site_id")
    weather = joins.bounded_side(local_weather(spark, data_dir).select("site_id", "timestamp", "air_temperature"))

    def placed(rows: DataFrame) -> DataFrame:
        rows = rows.join(sites, "building_id", "left").join(weather, ["site_id", "timestamp"], "left")
        return rows.withColumns({"band": F.floor(F.col("air_temperature") / 5), "hour": F.hour("timestamp")})

    cell = [*SERIES, "band", "hour"]
    expected = placed(reliable_history(spark, data_dir)).where(F.col("band").isNotNull()).groupBy(*cell).agg(
        F.avg("meter_reading").alias("expected"))
    known = tables.known_readings(spark, data_dir).where(F.col("meter_reading").isNotNull())
    rows = placed(forecasts.clean_actuals_of(known)).join(expected, cell, "left")
    compared = F.col("expected").isNotNull()
    out = rows.groupBy(*SERIES).agg(
        F.count("*").alias("n_actual"), F.count("expected").alias("n_compared"),
        F.sum(F.when(compared, F.col("meter_reading"))).alias("actual_total"), F.sum("expected").alias("expected_total"))
    return out.withColumn("usage_ratio", F.try_divide("actual_total", "expected_total"))


def peak_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site, meter and month: when forecast demand peaks, how high, and which building weighs most in it."""
    keys = ["building_id", "meter", "timestamp"]
    rows = (forecasts.override_with_actuals(spark, data_dir).join(tables.requests(spark, data_dir), "row_id")
            .groupBy(*keys).agg(F.max("meter_reading").alias("value"))
            .join(tables.buildings(spark, data_dir).select("building_id", "site_id"), "building_id"))
    largest = F.max(F.struct("value", (-F.col("building_id")).alias("id")))
    demand = rows.groupBy("site_id", "meter", "timestamp").agg(
        F.round(F.sum("value"), 4).alias("demand"), F.count("*").alias("n_buildings"), largest.alias("top"))
    peak = F.max_by(F.struct("timestamp", "demand", "n_buildings", "top"),
                    F.struct(F.col("demand"), (-wall_seconds("timestamp")).alias("early")))
    months = demand.groupBy("site_id", "meter", F.trunc("timestamp", "month").alias("month")).agg(
        peak.alias("peak"), F.avg("demand").alias("mean"))
    return months.select(
        "site_id", "meter", "month", F.col("peak.timestamp").alias("peak_ts"), F.col("peak.demand").alias("peak_demand"),
        F.try_divide("mean", "peak.demand").alias("load_factor"), F.col("peak.n_buildings").alias("n_buildings"),
        (-F.col("peak.top.id")).alias("top_building_id"), F.try_divide("peak.top.value", "peak.demand").alias("top_share"))


def building_similarity(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """For every building meter, the ``k`` buildings of the same use with the most similar daily load profile.

    A profile is the mean cleaned reading of each hour of day over the mean of
    those 24, so size doesn't matter; series without readings in all 24 hours or
    without usage have none. A new building's readings can be filled from these.
    """
    hours = cleaning.cleaned_history(spark, data_dir).where(F.col("meter_reading").isNotNull()).groupBy(
        *SERIES, F.hour("timestamp").alias("hour")).agg(F.avg("meter_reading").alias("mean"))
    days = hours.groupBy(*SERIES).agg(F.array_sort(F.collect_list(F.struct("hour", "mean"))).alias("hours"),
                                      F.avg("mean").alias("level")).where((F.size("hours") == 24) & (F.col("level") > 0))
    uses = tables.buildings(spark, data_dir).select("building_id", _use().alias("use")).where(F.col("use").isNotNull())
    shapes = days.join(uses, "building_id").select(
        F.struct("meter", "use").alias("peers"), F.col("building_id").alias("id"),
        F.transform("hours", lambda h: h["mean"] / F.col("level")).alias("shape"))
    found = similar.nearest_shapes(shapes.withColumn("peers", F.to_json("peers")), "peers", 24, k)
    return found.select(F.col("id").alias("building_id"), F.get_json_object("peers", "$.meter").cast("int").alias("meter"),
                        "rank", F.col("other_id").alias("similar_building_id"), "distance")


# ---------------------------------------------------------------- reference SQL

RELIABLE_CTE = cleaning.ZERO_RUN_CTES + """,
rel AS (SELECT building_id, meter, "timestamp", meter_reading FROM flags
        WHERE NOT (forbidden_zero OR bad_period OR spike) AND meter_reading IS NOT NULL)"""

ALIGNED_WEATHER_CTE = weather_jobs.CLOCK_OFFSET_CTE + f""",
aw AS (SELECT wv.site_id, CASE WHEN o."offset" IS NULL THEN wv.ts ELSE wv.ts - o."offset" * INTERVAL 1 HOUR END AS "timestamp",
              {', '.join('wv.' + c for c in MEASURES)}
       FROM wv LEFT JOIN offsets o USING (site_id))"""

LOCAL_WEATHER_HISTORY_SQL = "WITH " + cleaning.ZERO_RUN_CTES + "," + ALIGNED_WEATHER_CTE + f""",
so AS (SELECT s.site_id, coalesce(o."offset", 0) AS "offset" FROM (SELECT DISTINCT site_id FROM wv) s LEFT JOIN offsets o USING (site_id))
SELECT f.building_id, f.meter, f."timestamp", f.meter_reading, b.site_id, CAST(so."offset" AS INTEGER) AS "offset",
       {', '.join('aw.' + c for c in MEASURES)}
FROM flags f LEFT JOIN building_meta b USING (building_id) LEFT JOIN so ON so.site_id = b.site_id
LEFT JOIN aw ON aw.site_id = b.site_id AND aw."timestamp" = f."timestamp"
WHERE NOT (forbidden_zero OR heating OR cooling OR bad_period OR spike)"""

WEATHER_TREND_SQL = "WITH " + weather_jobs.WEATHER_VIEW_CTE + f""",
u AS (SELECT site_id, CASE WHEN ts < TIMESTAMP '2017-01-01' THEN 'train' ELSE 'test' END AS split, unit,
             date_trunc(unit, ts) AS bucket, {', '.join(MEASURES)} FROM wv, (VALUES ('hour'), ('day')) AS units(unit)),
m AS (SELECT site_id, split, unit, bucket, count(*) AS n, {', '.join(f'avg({c}) AS {c}' for c in MEASURES)} FROM u GROUP BY ALL),
g AS (SELECT site_id, split, unit, unnest(CASE WHEN unit = 'hour' THEN generate_series(min(bucket), max(bucket), INTERVAL 1 HOUR)
                                               ELSE generate_series(min(bucket), max(bucket), INTERVAL 1 DAY) END) AS bucket
      FROM m GROUP BY site_id, split, unit)
SELECT site_id, split, unit, bucket, coalesce(n, 0) AS n_reports, {', '.join(MEASURES)}
FROM g LEFT JOIN m USING (site_id, split, unit, bucket)"""

FLOOR_AREA_PROFILE_SQL = """
SELECT split, site_id, floor_count, count(*) AS n_rows, count(DISTINCT building_id) AS n_buildings, avg(square_feet) AS mean_square_feet
FROM (SELECT 'train' AS split, building_id FROM meter_readings UNION ALL SELECT 'test', building_id FROM forecast_requests) r
JOIN building_meta b USING (building_id) WHERE floor_count IS NOT NULL GROUP BY ALL"""

USAGE_INTENSITY_SQL = "WITH " + RELIABLE_CTE + """,
mo AS (SELECT building_id, meter, month("timestamp") AS mon,
              avg(meter_reading) * 24 * day(last_day(min("timestamp"))) AS usage
       FROM rel WHERE year("timestamp") = 2016 GROUP BY ALL),
ye AS (SELECT building_id, meter, CAST(count(*) AS INTEGER) AS n_months,
              CASE WHEN count(*) = 12 THEN sum(usage) END AS annual_usage FROM mo GROUP BY ALL),
own AS (SELECT ye.*, nullif(lower(trim(primary_use)), '') AS used, annual_usage / nullif(square_feet, 0) AS intensity
        FROM ye JOIN building_meta USING (building_id)),
pe AS (SELECT meter, used, quantile_cont(intensity, 0.5) AS peer_median, count(intensity) AS n_peers
       FROM own WHERE used IS NOT NULL GROUP BY ALL)
SELECT building_id, meter, n_months, annual_usage, intensity, peer_median, coalesce(n_peers, 0) AS n_peers
FROM own LEFT JOIN pe USING (meter, used)"""

SEASONAL_BASELINE_SQL = "WITH " + RELIABLE_CTE + """,
h AS (SELECT *, month("timestamp") AS mon, isodow("timestamp") > 5 AS we, hour("timestamp") AS hr FROM rel),
q AS (SELECT *, month("timestamp") AS mon, isodow("timestamp") > 5 AS we, hour("timestamp") AS hr FROM forecast_requests),
m AS (SELECT building_id, meter, mon, we, hr, quantile_cont(meter_reading, 0.5) AS v FROM h GROUP BY ALL),
y AS (SELECT building_id, meter, we, hr, quantile_cont(meter_reading, 0.5) AS v FROM h GROUP BY ALL),
a AS (SELECT meter, mon, we, hr, sum(meter_reading) / nullif(sum(square_feet), 0) AS v
      FROM h JOIN building_meta USING (building_id) GROUP BY ALL)
SELECT q.row_id, greatest(coalesce(m.v, y.v, a.v * b.square_feet), 0) AS meter_reading,
       CASE WHEN m.v IS NOT NULL THEN 'month' WHEN y.v IS NOT NULL THEN 'year'
            WHEN a.v * b.square_feet IS NOT NULL THEN 'area' ELSE 'none' END AS source
FROM q LEFT JOIN m USING (building_id, meter, mon, we, hr) LEFT JOIN y USING (building_id, meter, we, hr)
LEFT JOIN a USING (meter, mon, we, hr) LEFT JOIN building_meta b USING (building_id)"""

WEATHER_ADJUSTED_CHANGE_SQL = "WITH " + RELIABLE_CTE + "," + ALIGNED_WEATHER_CTE + """,
act AS (SELECT building_id, meter, "timestamp", greatest(max(meter_reading), 0) AS meter_reading FROM known_readings
        WHERE building_id <> 245 AND year("timestamp") IN (2017, 2018) AND meter_reading IS NOT NULL GROUP BY ALL),
both_ AS (SELECT 'h' AS side, * FROM rel UNION ALL SELECT 'a', * FROM act),
pl AS (SELECT p.*, floor(aw.air_temperature / 5) AS band, hour(p."timestamp") AS hr
       FROM both_ p LEFT JOIN building_meta b USING (building_id)
       LEFT JOIN aw ON aw.site_id = b.site_id AND aw."timestamp" = p."timestamp"),
ex AS (SELECT building_id, meter, band, hr, avg(meter_reading) AS expected FROM pl
       WHERE side = 'h' AND band IS NOT NULL GROUP BY ALL)
SELECT building_id, meter, count(*) AS n_actual, count(expected) AS n_compared,
       sum(meter_reading) FILTER (expected IS NOT NULL) AS actual_total, sum(expected) AS expected_total,
       sum(meter_reading) FILTER (expected IS NOT NULL) / nullif(sum(expected), 0) AS usage_ratio
FROM (SELECT * FROM pl WHERE side = 'a') x LEFT JOIN ex USING (building_id, meter, band, hr) GROUP BY ALL"""

PEAK_DEMAND_SQL = "WITH ov AS (" + forecasts.OVERRIDE_WITH_ACTUALS_SQL + """),
v AS (SELECT site_id, meter, "timestamp", building_id, max(ov.meter_reading) AS v
      FROM ov JOIN forecast_requests USING (row_id) JOIN building_meta USING (building_id) GROUP BY ALL),
d AS (SELECT site_id, meter, "timestamp", round(sum(v), 4) AS demand, count(*) AS n FROM v GROUP BY ALL),
t AS (SELECT site_id, meter, "timestamp", building_id, v,
             row_number() OVER (PARTITION BY site_id, meter, "timestamp" ORDER BY v DESC, building_id) AS k FROM v),
p AS (SELECT *, avg(demand) OVER (PARTITION BY site_id, meter, date_trunc('month', "timestamp")) AS mean,
             row_number() OVER (PARTITION BY site_id, meter, date_trunc('month', "timestamp") ORDER BY demand DESC, "timestamp") AS r
      FROM d)
SELECT p.site_id, p.meter, CAST(date_trunc('month', p."timestamp") AS DATE) AS month, p."timestamp" AS peak_ts,
       demand AS peak_demand, mean / nullif(demand, 0) AS load_factor, n AS n_buildings, building_id AS top_building_id,
       v / nullif(demand, 0) AS top_share
FROM p JOIN t USING (site_id, meter, "timestamp") WHERE r = 1 AND k = 1"""

BUILDING_SIMILARITY_SQL = "WITH " + cleaning.ZERO_RUN_CTES + """,
hourly AS (SELECT building_id, meter, hour("timestamp") AS hr, avg(meter_reading) AS m FROM flags
      WHERE NOT (forbidden_zero OR heating OR cooling OR bad_period OR spike) AND meter_reading IS NOT NULL GROUP BY ALL),
lev AS (SELECT building_id, meter, avg(m) AS mean FROM hourly GROUP BY ALL HAVING count(*) = 24 AND avg(m) > 0),
prof AS (SELECT building_id, meter, hr, m / mean AS x, nullif(lower(trim(primary_use)), '') AS used
      FROM hourly JOIN lev USING (building_id, meter) JOIN building_meta USING (building_id)),
dist AS (SELECT a.building_id, a.meter, b.building_id AS similar_building_id, round(sqrt(sum((a.x - b.x) ^ 2)), 6) AS distance
      FROM prof a JOIN prof b ON a.meter = b.meter AND a.used = b.used AND a.hr = b.hr AND a.building_id <> b.building_id GROUP BY ALL)
SELECT building_id, meter,
       CAST(row_number() OVER (PARTITION BY building_id, meter ORDER BY distance, similar_building_id) AS INTEGER) AS rank,
       similar_building_id, distance
FROM dist QUALIFY rank <= 5"""
