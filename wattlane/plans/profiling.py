"""Profiling jobs: the tables behind exploratory charts of readings, buildings
and weather, plus coverage reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlane import presets as P
from wattlane.functions.calendar import day_of_year0, truncate_ts
from wattlane.functions.scalar import log1p_safe
from wattlane.operators import encode, joins, profile, ranks, series
from wattlane.plans import cleaning, features, weather as weather_jobs
from wattlane.sources import tables

INPUT_TABLES = ("meter_readings", "building_meta", "weather_hourly", "forecast_requests",
                "submission_template", "known_readings", "model_predictions")


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and share of every column with nulls, for every input table."""
    parts = [profile.missing_profile(tables.read_table(spark, data_dir, t), t) for t in INPUT_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def resample_mean(spark, data_dir, unit: str = "day"):
    """Mean reading per site, meter and day (or hour), empty buckets as nulls."""
    rows = features.join_buildings(spark, data_dir).where(F.col("site_id").isNotNull())
    out = profile.resample(rows, ["site_id", "meter"], "bucket", "meter_reading", unit=unit,
                           bucket_expr=truncate_ts(unit.upper(), "timestamp"))
    return out.select("site_id", "meter", "bucket", "mean_reading")


def drilldown_mean(spark, data_dir, meter: int = 0, site_id: int = 0, primary_use: str = "School"):
    """Daily mean per building inside one segment, most frequent building first."""
    rows = features.join_buildings(spark, data_dir).where(
        (F.col("meter") == meter) & (F.col("site_id") == site_id) & (F.col("primary_use") == primary_use))
    daily = rows.groupBy("building_id", F.to_date("timestamp").alias("day")).agg(
        F.avg("meter_reading").alias("mean_reading"))
    freq = rows.groupBy("building_id").agg(F.count(F.lit(1)).alias("_n"))
    # One row per building of the segment: ranking them in one window partition is small.
    freq = freq.withColumn("building_rank", F.row_number().over(
        Window.orderBy(F.desc("_n"), "building_id")).cast("int"))
    return daily.join(freq, "building_id").select("building_id", "day", "mean_reading", "building_rank")


def exclusion_impact(spark, data_dir, meter: int = 2, excluded: int = P.SPIKE_BUILDING):
    """Hourly and daily mean steam reading with and without one building."""
    r = tables.readings(spark, data_dir).where(F.col("meter") == meter)
    outs = []
    for unit in ("hour", "day"):
        outs.append(r.groupBy(truncate_ts(unit.upper(), "timestamp").alias("bucket")).agg(
            F.avg("meter_reading").alias("mean_all"),
            F.avg(F.when(F.col("building_id") != excluded, F.col("meter_reading"))).alias("mean_without"))
            .select(F.lit(unit).alias("unit"), "bucket", "mean_all", "mean_without"))
    return outs[0].unionByName(outs[1])


def cyclic_profile(spark, data_dir):
    """Mean reading by hour of day, day of month and month, per meter, in one scan.

    Each reading is counted at its three positions; the partial aggregation
    collapses them before the shuffle.
    """
    r = tables.readings(spark, data_dir).where(F.col("meter_reading").isNotNull())
    t = F.col("timestamp")
    pos = F.array(*[F.struct(F.lit(name).alias("resolution"), fn(t).cast("int").alias("position"))
                    for name, fn in (("hour", F.hour), ("dayofmonth", F.dayofmonth), ("month", F.month))])
    long = r.select("meter", "meter_reading", F.inline(pos))
    return (long.groupBy("meter", "resolution", "position")
            .agg(F.avg("meter_reading").alias("mean_reading"), F.count(F.lit(1)).alias("n_readings")))


def group_mean(spark, data_dir):
    """Mean reading per (meter, building) and per (meter, use) for non-electric meters."""
    rows = features.join_buildings(spark, data_dir)
    by_b = rows.groupBy("meter", F.col("building_id").cast("string").alias("group_value")).agg(
        F.avg("meter_reading").alias("mean_reading"), F.count(F.lit(1)).alias("n_rows"))
    by_u = (rows.where((F.col("meter") != 0) & F.col("primary_use").isNotNull())
            .groupBy("meter", F.col("primary_use").alias("group_value"))
            .agg(F.avg("meter_reading").alias("mean_reading"), F.count(F.lit(1)).alias("n_rows")))
    return (by_b.select(F.lit("building").alias("grouping"), "meter", "group_value", "mean_reading", "n_rows")
            .unionByName(by_u.select(F.lit("primary_use").alias("grouping"), "meter", "group_value",
                                     "mean_reading", "n_rows")))


def distinct_count(spark, data_dir):
    """Distinct meters per building, and distinct reading values per meter and use."""
    rows = features.join_buildings(spark, data_dir)
    a = rows.groupBy(F.col("building_id").cast("string").alias("group_value")).agg(
        F.count_distinct("meter").alias("n_distinct"))
    b = (rows.where(F.col("primary_use").isNotNull())
         .groupBy(F.concat_ws("|", F.col("meter").cast("string"), F.col("primary_use")).alias("group_value"))
         .agg(F.count_distinct("meter_reading").alias("n_distinct")))
    return (a.select(F.lit("meters_per_building").alias("measure"), "group_value", "n_distinct")
            .unionByName(b.select(F.lit("values_per_use").alias("measure"), "group_value", "n_distinct")))


def category_share(spark, data_dir):
    """Share of buildings in each use category."""
    return profile.category_share(tables.buildings(spark, data_dir), "primary_use")


def category_response(spark, data_dir):
    """Per meter and cloud cover value (null included): share of readings and mean reading."""
    rows = features.join_weather(spark, data_dir)
    g = rows.groupBy("meter", "cloud_coverage").agg(F.count(F.lit(1)).alias("n_rows"),
                                                    F.avg("meter_reading").alias("mean_reading"))
    w = Window.partitionBy("meter")
    return g.select("meter", "cloud_coverage", "n_rows",
                    (F.col("n_rows") / F.sum("n_rows").over(w)).alias("share"), "mean_reading")


def box_stats(spark, data_dir):
    """Quartiles and whiskers of construction year per site."""
    b = tables.buildings(spark, data_dir).select("site_id", F.col("year_built").cast("double").alias("year_built"))
    return profile.box_stats(b, ["site_id"], "year_built")


def histogram(spark, data_dir):
    """Equal-width histogram of ln(1 + reading) with a data-driven bin count."""
    x = tables.readings(spark, data_dir).select(log1p_safe("meter_reading").alias("x"))
    return profile.histogram(x, "x")


def frequency_order(spark, data_dir):
    """Building uses by descending frequency, null included."""
    out = encode.frequency_order(tables.buildings(spark, data_dir), "primary_use")
    return out.select("primary_use", "n_rows", "rank")


def approx_reading_quantiles(spark, data_dir, accuracy: int = 10000):
    """Approximate reading quantiles per site and meter; rank error about 1/accuracy of the group."""
    rows = features.join_buildings(spark, data_dir).where(
        F.col("meter_reading").isNotNull() & F.col("site_id").isNotNull())
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    g = rows.groupBy("site_id", "meter").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.percentile_approx("meter_reading", probs, accuracy).alias("_q"))
    return g.select("site_id", "meter", "n_readings",
                    *[F.col("_q")[i].alias(f"q{int(round(p * 100)):02d}") for i, p in enumerate(probs)])


def spearman_by_group(spark, data_dir):
    """Rank correlation of air temperature and log reading per site and meter."""
    view = series.series_view(tables.readings(spark, data_dir))
    sites = tables.buildings(spark, data_dir).select("building_id", "site_id")
    w = joins.bounded_side(weather_jobs.view(spark, data_dir).select(
        "site_id", F.col("ts").alias("timestamp"), "air_temperature"))
    rows = view.join(sites, "building_id").join(w, ["site_id", "timestamp"], "left")
    bad = (F.col("site_id") == P.BAD_PERIOD_SITE) & (F.col("meter") == P.BAD_PERIOD_METER) & (
        day_of_year0("timestamp") < P.BAD_PERIOD_DOY)
    rows = rows.where(~bad).withColumn("y", log1p_safe("meter_reading"))
    return ranks.spearman(rows, ["site_id", "meter"], "air_temperature", "y")


def usage_by_temperature(spark, data_dir, band: int = 5):
    """Mean cleaned reading per meter and air temperature band."""
    kept = cleaning.cleaned_history(spark, data_dir)
    sites = tables.buildings(spark, data_dir).select("building_id", "site_id")
    w = joins.bounded_side(weather_jobs.view(spark, data_dir).select(
        "site_id", F.col("ts").alias("timestamp"), "air_temperature"))
    rows = kept.join(sites, "building_id").join(w, ["site_id", "timestamp"]).where(
        F.col("air_temperature").isNotNull() & F.col("meter_reading").isNotNull())
    return rows.groupBy("meter", (F.floor(F.col("air_temperature") / band) * band).cast("int").alias("band_low")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("meter_reading").alias("mean_reading"))


def series_coverage(spark, data_dir):
    """Per series in history or requests: span, missing hours, nulls and request count."""
    r = tables.readings(spark, data_dir)
    hist = r.groupBy("building_id", "meter").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("timestamp").alias("n_hours"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("meter_reading").isNull()).alias("n_null"))
    span = F.floor(F.timestamp_diff("SECOND", F.col("first_ts"), F.col("last_ts")) / 3600) + 1
    hist = hist.withColumn("n_missing_hours", (span - F.col("n_hours")).cast("bigint"))
    req = tables.requests(spark, data_dir).groupBy("building_id", "meter").agg(F.count(F.lit(1)).alias("n_requests"))
    out = hist.join(req, ["building_id", "meter"], "full")
    z = F.lit(0).cast("bigint")
    return out.select("building_id", "meter", F.coalesce("n_rows", z).alias("n_rows"),
                      F.coalesce("n_hours", z).alias("n_hours"), "first_ts", "last_ts",
                      F.coalesce("n_missing_hours", z).alias("n_missing_hours"),
                      F.coalesce("n_null", z).cast("bigint").alias("n_null"),
                      F.coalesce("n_requests", z).alias("n_requests"))


_INT_TYPES = [("tinyint", 1, -128, 127), ("smallint", 2, -32768, 32767),
              ("int", 4, -2147483648, 2147483647), ("bigint", 8, -9223372036854775808, 9223372036854775807)]
_FLOAT_MAX = 3.4028234663852886e38
# Storage width in bytes of each numeric type.
_WIDTHS = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8, "float": 4, "double": 8}


def _width(data_type) -> int:
    return _WIDTHS[data_type.simpleString()]


def narrow_types(spark, data_dir):
    """Narrowest numeric type per column from its observed range, and the bytes saved."""
    outs = []
    for name in ("building_meta", "weather_hourly"):
        df = tables.read_table(spark, data_dir, name)
        numeric = [f for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
        stats = df.agg(F.count(F.lit(1)).alias("_rows"),
                       *[F.min(f.name).cast("double").alias(f"{f.name}__lo") for f in numeric],
                       *[F.max(f.name).cast("double").alias(f"{f.name}__hi") for f in numeric])
        for f in numeric:
            lo, hi = F.col(f"{f.name}__lo"), F.col(f"{f.name}__hi")
            old = f.dataType.simpleString()
            old_w = _width(f.dataType)
            if isinstance(f.dataType, T.IntegralType):
                choice = F.lit(old)
                width = F.lit(old_w)
                for tname, w, tmin, tmax in reversed(_INT_TYPES):
                    if w > old_w:
                        continue
                    fits = (lo > F.lit(float(tmin))) & (hi < F.lit(float(tmax)))
                    choice = F.when(fits, F.lit(tname)).otherwise(choice)
                    width = F.when(fits, F.lit(w)).otherwise(width)
            else:
                fits = (lo > -_FLOAT_MAX) & (hi < _FLOAT_MAX)
                choice = F.when(fits, F.lit("float")).otherwise(F.lit(old))
                width = F.when(fits, F.lit(4)).otherwise(F.lit(old_w))
            choice = F.when(lo.isNull(), F.lit(old)).otherwise(choice)
            width = F.when(lo.isNull(), F.lit(old_w)).otherwise(width)
            outs.append(stats.select(F.lit(name).alias("table_name"), F.lit(f.name).alias("column_name"),
                                     F.lit(old).alias("old_type"), choice.alias("new_type"),
                                     (F.col("_rows") * (F.lit(old_w) - width)).cast("bigint").alias("bytes_saved")))
    out = outs[0]
    for o in outs[1:]:
        out = out.unionByName(o)
    return out


# ---------------------------------------------------------------- reference SQL

def _missing_sql() -> str:
    from wattlane.sources.tables import SCHEMAS
    parts = []
    for t in INPUT_TABLES:
        for f in SCHEMAS[t].fields:
            isnull = f"({f.name} IS NULL OR isnan({f.name}))" if isinstance(f.dataType, T.DoubleType) else f"{f.name} IS NULL"
            if f.name == "timestamp":
                isnull = '"timestamp" IS NULL'
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, count_if({isnull}) AS n_null, "
                         f"count(*) AS n_rows FROM {t}")
    return ("SELECT table_name, column_name, n_null, n_rows, round_even(100.0 * n_null / n_rows, 3) AS pct_null FROM (\n  "
            + "\n  UNION ALL ".join(parts) + "\n) q WHERE n_null > 0")


MISSING_PROFILE_SQL = _missing_sql()

RESAMPLE_MEAN_SQL = "WITH " + features.JOIN_BUILDINGS_CTE + """,
agg AS (SELECT site_id, meter, date_trunc('day', "timestamp") AS bucket, avg(meter_reading) AS mean_reading
        FROM jb WHERE site_id IS NOT NULL GROUP BY ALL),
spans AS (SELECT site_id, meter, min(bucket) AS lo, max(bucket) AS hi FROM agg GROUP BY ALL),
g AS (SELECT site_id, meter, unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS bucket FROM spans)
SELECT g.site_id, g.meter, CAST(g.bucket AS TIMESTAMP) AS bucket, a.mean_reading FROM g LEFT JOIN agg a USING (site_id, meter, bucket)"""

DRILLDOWN_MEAN_SQL = "WITH " + features.JOIN_BUILDINGS_CTE + """,
seg AS (SELECT * FROM jb WHERE meter = 0 AND site_id = 0 AND primary_use = 'School'),
fr AS (SELECT building_id, CAST(row_number() OVER (ORDER BY count(*) DESC, building_id) AS INTEGER) AS building_rank
       FROM seg GROUP BY building_id)
SELECT building_id, CAST("timestamp" AS DATE) AS day, avg(meter_reading) AS mean_reading, any_value(building_rank) AS building_rank
FROM seg JOIN fr USING (building_id) GROUP BY building_id, CAST("timestamp" AS DATE)"""

EXCLUSION_IMPACT_SQL = """
WITH r AS (SELECT building_id, "timestamp", CASE WHEN isnan(meter_reading) THEN NULL ELSE meter_reading END AS v
           FROM meter_readings WHERE meter = 2)
SELECT 'hour' AS unit, date_trunc('hour', "timestamp") AS bucket, avg(v) AS mean_all,
       avg(CASE WHEN building_id <> 1099 THEN v END) AS mean_without FROM r GROUP BY 2
UNION ALL
SELECT 'day' AS unit, date_trunc('day', "timestamp") AS bucket, avg(v), avg(CASE WHEN building_id <> 1099 THEN v END)
FROM r GROUP BY 2"""

CYCLIC_PROFILE_SQL = """
WITH r AS (SELECT * FROM meter_readings WHERE meter_reading IS NOT NULL AND NOT isnan(meter_reading))
SELECT meter, 'hour' AS resolution, CAST(hour("timestamp") AS INTEGER) AS position, avg(meter_reading) AS mean_reading,
       count(*) AS n_readings FROM r GROUP BY 1, 3
UNION ALL SELECT meter, 'dayofmonth', CAST(dayofmonth("timestamp") AS INTEGER), avg(meter_reading), count(*) FROM r GROUP BY 1, 3
UNION ALL SELECT meter, 'month', CAST(month("timestamp") AS INTEGER), avg(meter_reading), count(*) FROM r GROUP BY 1, 3"""

GROUP_MEAN_SQL = "WITH " + features.JOIN_BUILDINGS_CTE + """
SELECT 'building' AS grouping, meter, CAST(building_id AS VARCHAR) AS group_value, avg(meter_reading) AS mean_reading,
       count(*) AS n_rows FROM jb GROUP BY 2, 3
UNION ALL
SELECT 'primary_use', meter, primary_use, avg(meter_reading), count(*) FROM jb
WHERE meter <> 0 AND primary_use IS NOT NULL GROUP BY 2, 3"""

DISTINCT_COUNT_SQL = "WITH " + features.JOIN_BUILDINGS_CTE + """
SELECT 'meters_per_building' AS measure, CAST(building_id AS VARCHAR) AS group_value, count(DISTINCT meter) AS n_distinct
FROM jb GROUP BY 2
UNION ALL
SELECT 'values_per_use', CAST(meter AS VARCHAR) || '|' || primary_use, count(DISTINCT meter_reading)
FROM jb WHERE primary_use IS NOT NULL GROUP BY 2"""

CATEGORY_SHARE_SQL = """
SELECT primary_use, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM building_meta WHERE primary_use IS NOT NULL GROUP BY primary_use"""

CATEGORY_RESPONSE_SQL = "WITH " + features.JOIN_WEATHER_CTE + """
SELECT meter, cloud_coverage, count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY meter) AS share,
       avg(meter_reading) AS mean_reading
FROM jw GROUP BY meter, cloud_coverage"""

BOX_STATS_SQL = """
WITH v AS (SELECT site_id, CAST(year_built AS DOUBLE) AS y FROM building_meta WHERE year_built IS NOT NULL),
q AS (SELECT site_id, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3
      FROM v GROUP BY site_id),
w AS (SELECT site_id, min(CASE WHEN y >= q1 - 1.5 * (q3 - q1) THEN y END) AS whisker_low,
             max(CASE WHEN y <= q3 + 1.5 * (q3 - q1) THEN y END) AS whisker_high
      FROM v JOIN q USING (site_id) GROUP BY site_id)
SELECT site_id, q1, median, q3, whisker_low, whisker_high,
       (SELECT count(*) FROM v WHERE v.site_id = q.site_id AND (v.y < w.whisker_low OR v.y > w.whisker_high)) AS n_outliers
FROM q JOIN w USING (site_id)"""

HISTOGRAM_SQL = """
WITH x AS (SELECT ln(1 + meter_reading) AS x FROM meter_readings WHERE meter_reading > -1 AND NOT isnan(meter_reading)),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM x),
k AS (SELECT lo, hi, CASE WHEN 2 * (q3 - q1) * pow(n, -1.0 / 3) = 0 OR hi - lo = 0 THEN 1
                          ELSE greatest(1, least(50, CAST(ceil((hi - lo) / (2 * (q3 - q1) * pow(n, -1.0 / 3))) AS INTEGER))) END AS k
      FROM s),
b AS (SELECT CASE WHEN hi - lo = 0 THEN 0 ELSE least(CAST(floor((x - lo) * k / (hi - lo)) AS INTEGER), k - 1) END AS bin
      FROM x, k),
g AS (SELECT CAST(unnest(range(0, k)) AS INTEGER) AS bin, lo, hi, k FROM k)
SELECT g.bin, lo + g.bin * ((hi - lo) / k) AS lower, lo + (g.bin + 1) * ((hi - lo) / k) AS upper,
       (SELECT count(*) FROM b WHERE b.bin = g.bin) AS n_rows
FROM g"""

FREQUENCY_ORDER_SQL = """
SELECT primary_use, count(*) AS n_rows,
       CAST(row_number() OVER (ORDER BY count(*) DESC, primary_use ASC NULLS LAST) AS INTEGER) AS rank
FROM building_meta GROUP BY primary_use"""

SPEARMAN_BY_GROUP_SQL = "WITH " + cleaning.SERIES_VIEW_CTE + ",\n" + weather_jobs.WEATHER_VIEW_CTE + """,
rows AS (
  SELECT b.site_id, sv.meter, wv.air_temperature AS t, ln(1 + sv.meter_reading) AS y
  FROM sv JOIN building_meta b USING (building_id)
  LEFT JOIN wv ON wv.site_id = b.site_id AND wv.ts = sv."timestamp"
  WHERE NOT (b.site_id = 0 AND sv.meter = 0 AND dayofyear(sv."timestamp") - 1 < 140)
    AND wv.air_temperature IS NOT NULL AND sv.meter_reading > -1
),
rk AS (
  SELECT site_id, meter,
         rank() OVER (PARTITION BY site_id, meter ORDER BY t) + (count(*) OVER (PARTITION BY site_id, meter, t) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY site_id, meter ORDER BY y) + (count(*) OVER (PARTITION BY site_id, meter, y) - 1) / 2.0 AS ry
  FROM rows
)
SELECT site_id, meter, count(*) AS n_pairs,
       CASE WHEN count(*) >= 2 AND stddev_samp(rx) > 0 AND stddev_samp(ry) > 0
            THEN covar_samp(rx, ry) / (stddev_samp(rx) * stddev_samp(ry)) END AS spearman
FROM rk GROUP BY site_id, meter"""

USAGE_BY_TEMPERATURE_SQL = "WITH " + cleaning.ZERO_RUN_CTES + ",\n" + weather_jobs.WEATHER_VIEW_CTE + """
SELECT f.meter, CAST(5 * floor(wv.air_temperature / 5) AS INTEGER) AS band_low, count(*) AS n_rows,
       avg(f.meter_reading) AS mean_reading
FROM flags f JOIN building_meta b USING (building_id)
JOIN wv ON wv.site_id = b.site_id AND wv.ts = f."timestamp"
WHERE NOT (forbidden_zero OR heating OR cooling OR bad_period OR spike)
  AND wv.air_temperature IS NOT NULL AND f.meter_reading IS NOT NULL
GROUP BY 1, 2"""

SERIES_COVERAGE_SQL = """
WITH h AS (
  SELECT building_id, meter, count(*) AS n_rows, count(DISTINCT "timestamp") AS n_hours, min("timestamp") AS first_ts,
         max("timestamp") AS last_ts, count_if(meter_reading IS NULL OR isnan(meter_reading)) AS n_null
  FROM meter_readings GROUP BY ALL),
q AS (SELECT building_id, meter, count(*) AS n_requests FROM forecast_requests GROUP BY ALL)
SELECT coalesce(h.building_id, q.building_id) AS building_id, coalesce(h.meter, q.meter) AS meter,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_hours, 0) AS n_hours, first_ts, last_ts,
       coalesce(CAST(floor((epoch(last_ts) - epoch(first_ts)) / 3600) + 1 - n_hours AS BIGINT), 0) AS n_missing_hours,
       coalesce(n_null, 0) AS n_null, coalesce(n_requests, 0) AS n_requests
FROM h FULL OUTER JOIN q ON h.building_id = q.building_id AND h.meter = q.meter"""


def _narrow_sql() -> str:
    from wattlane.sources.tables import SCHEMAS
    parts = []
    for t in ("building_meta", "weather_hourly"):
        for f in SCHEMAS[t].fields:
            if not isinstance(f.dataType, T.NumericType):
                continue
            old, ow = f.dataType.simpleString(), _width(f.dataType)
            c = f"CAST({f.name} AS DOUBLE)"
            if isinstance(f.dataType, T.IntegralType):
                cases = " ".join(f"WHEN min({c}) > {tmin} AND max({c}) < {tmax} THEN '{n}'" for n, w, tmin, tmax in _INT_TYPES if w <= ow)
                widths = " ".join(f"WHEN min({c}) > {tmin} AND max({c}) < {tmax} THEN {w}" for n, w, tmin, tmax in _INT_TYPES if w <= ow)
            else:
                cases = f"WHEN min({c}) > -{_FLOAT_MAX!r} AND max({c}) < {_FLOAT_MAX!r} THEN 'float'"
                widths = f"WHEN min({c}) > -{_FLOAT_MAX!r} AND max({c}) < {_FLOAT_MAX!r} THEN 4"
            parts.append(f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{old}' AS old_type, "
                         f"CASE WHEN min({c}) IS NULL THEN '{old}' {cases} ELSE '{old}' END AS new_type, "
                         f"count(*) * ({ow} - CASE WHEN min({c}) IS NULL THEN {ow} {widths} ELSE {ow} END) AS bytes_saved FROM {t}")
    return "\nUNION ALL ".join(parts)


NARROW_TYPES_SQL = _narrow_sql()
