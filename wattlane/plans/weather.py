"""Weather jobs: the deduplicated view, the hourly grid, gap analysis and
filling, rolling and context statistics, temperature ranks and clock offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane import presets as P
from wattlane.functions.calendar import day_of_year0, ntz
from wattlane.operators import gaps, ranks, rolling
from wattlane.operators import weather as W
from wattlane.sources import tables

MEASURES = list(P.WEATHER_MEASURES)
CONTINUOUS = list(P.CONTINUOUS_MEASURES)
GROUP_FILLED = list(P.GROUP_FILLED_MEASURES)
WIDE_COLS = ["site_id", "ts"] + MEASURES


def view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather view: on-the-hour reports, first per site and hour."""
    return W.weather_view(tables.weather_raw(spark, data_dir, with_order=True))


def grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weather view on the complete hourly grid."""
    return W.densify_grid(view(spark, data_dir))


def densify_grid(spark, data_dir):
    """One row per site and hour of the grid range; missing hours are null rows."""
    return grid(spark, data_dir)


def mark_absent_sensors(spark, data_dir):
    """Cloud cover and precipitation shifted by one; never-reported sensors zeroed."""
    return W.mark_absent_sensors(view(spark, data_dir))


def _grid_long(spark, data_dir):
    return W.unpivot_measures(grid(spark, data_dir), ["site_id", "ts"])


def null_runs(spark, data_dir, threshold: int = 3):
    """Maximal runs of missing values per site and measurement, short or long."""
    runs = gaps.null_runs(_grid_long(spark, data_dir), ["site_id", "measure"], "ts", threshold=threshold)
    return runs.select("site_id", "measure", "run_start", "run_end", "n_rows", "is_long")


def gap_histogram(spark, data_dir, cap: int = 24):
    """Null runs counted by length (capped) per site and measurement."""
    runs = null_runs(spark, data_dir)
    return (runs.withColumn("run_length", F.least(F.col("n_rows"), F.lit(cap)).cast("int"))
            .groupBy("site_id", "measure", "run_length")
            .agg(F.count(F.lit(1)).alias("n_runs"), F.sum("n_rows").cast("bigint").alias("n_rows")))


def interpolate(spark, data_dir, mode: str = "both"):
    """Linear fill of each measurement by row position within each site."""
    return gaps.interpolate(grid(spark, data_dir), ["site_id"], "ts", MEASURES, mode).select(*WIDE_COLS)


def short_gaps_filled(g: DataFrame) -> DataFrame:
    return gaps.fill_short_gaps(g, ["site_id"], "ts", CONTINUOUS, max_len=2).select(*WIDE_COLS)


def fill_short_gaps(spark, data_dir):
    """Fill one- and two-hour gaps of the continuous measurements; longer gaps stay."""
    return short_gaps_filled(grid(spark, data_dir))


def fill_report(spark, data_dir):
    """Per measurement: nulls before and after short-gap filling, and whether long gaps remain."""
    g = grid(spark, data_dir)
    before = g.select([F.count_if(F.col(c).isNull()).alias(c) for c in MEASURES])
    after = short_gaps_filled(g).select([F.count_if(F.col(c).isNull()).alias(c) for c in MEASURES])
    b = W.unpivot_measures(before.withColumn("_k", F.lit(1)), ["_k"], value="nulls_before")
    a = W.unpivot_measures(after.withColumn("_k", F.lit(1)), ["_k"], value="nulls_after")
    long_gap = (null_runs(spark, data_dir).groupBy("measure")
                .agg(F.bool_or("is_long").alias("has_long_gap")))
    out = b.join(a, ["_k", "measure"]).join(long_gap, "measure", "left")
    pct = F.when(F.col("nulls_before") > 0, F.bround(
        100.0 * (F.col("nulls_before") - F.col("nulls_after")) / F.col("nulls_before"), 2))
    return out.select("measure", F.col("nulls_before").cast("bigint"), F.col("nulls_after").cast("bigint"),
                      pct.alias("pct_filled"), F.coalesce("has_long_gap", F.lit(False)).alias("has_long_gap"))


def group_means_filled(g: DataFrame) -> DataFrame:
    g = g.withColumns({"_doy": day_of_year0("ts"), "_hour": F.hour("ts")})
    return gaps.fill_group_means(g, [["site_id", "_doy", "_hour"], ["site_id", "_doy"]], GROUP_FILLED)


def fill_group_mean(spark, data_dir):
    """Cloud cover and wind direction filled with rounded seasonal means of the site."""
    return group_means_filled(grid(spark, data_dir)).select("site_id", "ts", *GROUP_FILLED)


def imputation_audit(spark, data_dir):
    """Observed grid values beside the interpolated fill, shown only where the value is missing."""
    g = grid(spark, data_dir)
    filled = gaps.interpolate(g, ["site_id"], "ts", MEASURES, "both")
    obs = W.unpivot_measures(g, ["site_id", "ts"], value="observed")
    fil = W.unpivot_measures(filled.select(*WIDE_COLS), ["site_id", "ts"], value="_f")
    out = obs.join(fil, ["site_id", "ts", "measure"])
    return out.select("site_id", "ts", "measure", "observed",
                      F.when(F.col("observed").isNull(), F.col("_f")).alias("filled"))


def rolling_stats(spark, data_dir, windows=(3, 72)):
    """Trailing mean, max, min and std over 3 and 72 reports per site and measurement."""
    marked = W.unpivot_measures(mark_absent_sensors(spark, data_dir), ["site_id", "ts"])
    out = rolling.rolling_stats(marked, ["site_id", "measure"], "ts", windows=windows)
    return out.select("site_id", "ts", "measure", "window", "mean_value", "max_value", "min_value", "std_value")


def context_means(spark, data_dir, span: int = 24):
    """Trailing and leading 24-row means per site and measurement on the grid."""
    out = rolling.context_means(_grid_long(spark, data_dir), ["site_id", "measure"], "ts", span=span)
    return out.select("site_id", "ts", "measure", "trailing_mean", "leading_mean")


def same_hour_means(spark, data_dir, span: int = 3):
    """Trailing and leading means over the same hour of neighbouring days."""
    long_df = _grid_long(spark, data_dir).withColumn("_hour", F.hour("ts"))
    out = rolling.context_means(long_df, ["site_id", "_hour", "measure"], "ts", span=span)
    return out.select("site_id", "ts", "measure", "trailing_mean", "leading_mean")


def average_rank(spark, data_dir):
    """Air temperature rank within each site and day, ties sharing their mean rank."""
    v = view(spark, data_dir).withColumn("_day", F.to_date("ts"))
    return ranks.average_rank(v, ["site_id", "_day"], "air_temperature", "temperature_rank").select(
        "site_id", "ts", "temperature_rank")


def clock_offset(spark, data_dir, target_hour: int = 14):
    """Each site's clock offset from the hour its temperature usually peaks."""
    r = average_rank(spark, data_dir).withColumn("_hour", F.hour("ts"))
    return ranks.peak_offset(r, "site_id", "_hour", "temperature_rank", target_hour)


def align_clock(spark, data_dir):
    """Weather timestamps shifted by each site's estimated offset."""
    return W.align_clock(view(spark, data_dir), clock_offset(spark, data_dir))


def weather_coverage(spark, data_dir):
    """Per site: reports, off-hour and repeated reports, distinct hours, span and missing grid hours."""
    raw = tables.weather_raw(spark, data_dir)
    hourly = raw.where(W.on_the_hour("timestamp"))
    per_hour = hourly.groupBy("site_id", "timestamp").agg(F.count(F.lit(1)).alias("_c"))
    lo = ntz(P.GRID_START)
    hi = ntz(P.GRID_END)
    grid_hours = int((P.GRID_END - P.GRID_START).total_seconds() // 3600) + 1
    hour_stats = per_hour.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_hours"), F.sum(F.col("_c") - 1).cast("bigint").alias("n_repeated"),
        F.count_if(F.col("timestamp").between(lo, hi)).alias("_in_grid"))
    all_stats = raw.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("n_reports"), F.count_if(~W.on_the_hour("timestamp")).cast("bigint").alias("n_off_hour"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    out = all_stats.join(hour_stats, "site_id", "left")
    return out.select(
        "site_id", "n_reports", "n_off_hour", F.coalesce("n_repeated", F.lit(0)).cast("bigint").alias("n_repeated"),
        F.coalesce("n_hours", F.lit(0)).cast("bigint").alias("n_hours"), "first_ts", "last_ts",
        (F.lit(grid_hours) - F.coalesce("_in_grid", F.lit(0))).cast("bigint").alias("n_missing_hours"))


# ---------------------------------------------------------------- reference SQL

def _clean(c: str) -> str:
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}"


WEATHER_VIEW_CTE = f"""
wraw AS (SELECT *, row_number() OVER () AS rn FROM weather_hourly),
wv AS (
  SELECT site_id, "timestamp" AS ts, {', '.join(_clean(c) for c in MEASURES)}
  FROM (SELECT *, row_number() OVER (PARTITION BY site_id, "timestamp" ORDER BY rn) AS k
        FROM wraw WHERE "timestamp" = date_trunc('hour', "timestamp")) q
  WHERE k = 1
)"""

GRID_CTE = WEATHER_VIEW_CTE + f""",
sites AS (SELECT DISTINCT site_id FROM wv),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2015-12-31 19:00:00', TIMESTAMP '2017-03-31 23:00:00',
                                        INTERVAL 1 HOUR)) AS ts),
grid AS (
  SELECT s.site_id, h.ts, {', '.join('wv.' + c for c in MEASURES)}
  FROM sites s CROSS JOIN hours h LEFT JOIN wv ON wv.site_id = s.site_id AND wv.ts = h.ts
)"""


def _long(src: str, ids: str, measures=MEASURES, value: str = "value") -> str:
    return "\n  UNION ALL ".join(f"SELECT {ids}, '{c}' AS measure, {c} AS {value} FROM {src}" for c in measures)


GRID_LONG_CTE = GRID_CTE + f""",
glong AS (
  {_long('grid', 'site_id, ts')}
)"""


def _interp_ctes(src: str, part: str, cols, mode: str, name: str) -> str:
    """CTEs ``{name}_n`` then ``{name}``: linear fill by row position within ``part``."""
    w = f"PARTITION BY {part} ORDER BY ts"
    nb = []
    for c in cols:
        nb.append(f"last_value({c} IGNORE NULLS) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pv_{c}")
        nb.append(f"max(CASE WHEN {c} IS NOT NULL THEN i END) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS pp_{c}")
        nb.append(f"first_value({c} IGNORE NULLS) OVER ({w} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS nv_{c}")
        nb.append(f"min(CASE WHEN {c} IS NOT NULL THEN i END) OVER ({w} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS np_{c}")
    fills = []
    for c in cols:
        lead = f"WHEN nv_{c} IS NOT NULL THEN nv_{c} " if mode == "both" else ""
        fills.append(f"CASE WHEN {c} IS NOT NULL THEN {c} "
                     f"WHEN pv_{c} IS NOT NULL AND nv_{c} IS NOT NULL THEN pv_{c} + (nv_{c} - pv_{c}) * (i - pp_{c}) / (np_{c} - pp_{c}) "
                     f"WHEN pv_{c} IS NOT NULL THEN pv_{c} {lead}END AS {c}_f")
    return f"""{name}_i AS (SELECT *, row_number() OVER ({w}) AS i, count(*) OVER (PARTITION BY {part}) AS n FROM {src}),
{name}_n AS (SELECT *, {', '.join(nb)} FROM {name}_i),
{name} AS (SELECT *, {', '.join(fills)} FROM {name}_n)"""


DENSIFY_GRID_SQL = "WITH " + GRID_CTE + "\nSELECT * FROM grid"

WEATHER_VIEW_SQL = "WITH " + WEATHER_VIEW_CTE + "\nSELECT * FROM wv"


def _absent_expr(c: str) -> str:
    e = f"{c} + 1" if c in P.SHIFTED_MEASURES else c
    if c in P.ABSENT_SENSOR_SITES:
        sites = ", ".join(str(s) for s in P.ABSENT_SENSOR_SITES[c])
        e = f"CASE WHEN site_id IN ({sites}) THEN 0.0 ELSE {e} END"
    return f"{e} AS {c}"


MARKED_CTE = WEATHER_VIEW_CTE + f""",
marked AS (SELECT site_id, ts, {', '.join(_absent_expr(c) for c in MEASURES)} FROM wv)"""

MARK_ABSENT_SENSORS_SQL = "WITH " + MARKED_CTE + "\nSELECT * FROM marked"

NULL_RUNS_CTE = GRID_LONG_CTE + """,
seen AS (SELECT *, count(value) OVER (PARTITION BY site_id, measure ORDER BY ts
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen FROM glong),
runs AS (
  SELECT site_id, measure, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n_rows, count(*) >= 3 AS is_long
  FROM seen WHERE value IS NULL GROUP BY site_id, measure, seen
)"""

NULL_RUNS_SQL = "WITH " + NULL_RUNS_CTE + "\nSELECT * FROM runs"

GAP_HISTOGRAM_SQL = "WITH " + NULL_RUNS_CTE + """
SELECT site_id, measure, CAST(least(n_rows, 24) AS INTEGER) AS run_length, count(*) AS n_runs, sum(n_rows) AS n_rows
FROM runs GROUP BY ALL"""

INTERPOLATE_SQL = "WITH " + GRID_CTE + ",\n" + _interp_ctes("grid", "site_id", MEASURES, "both", "ip") + f"""
SELECT site_id, ts, {', '.join(f'{c}_f AS {c}' for c in MEASURES)} FROM ip"""


def _short_fill(c: str) -> str:
    runlen = f"coalesce(np_{c}, n + 1) - coalesce(pp_{c}, 0) - 1"
    return f"CASE WHEN {c} IS NULL AND {runlen} <= 2 THEN {c}_f ELSE {c} END AS {c}"


SHORT_FILLED_CTE = GRID_CTE + ",\n" + _interp_ctes("grid", "site_id", CONTINUOUS, "forward", "sf") + f""",
short_filled AS (
  SELECT site_id, ts, {', '.join(_short_fill(c) if c in CONTINUOUS else c for c in MEASURES)} FROM sf
)"""

FILL_SHORT_GAPS_SQL = "WITH " + SHORT_FILLED_CTE + "\nSELECT * FROM short_filled"

def _fill_report_sql() -> str:
    before = " UNION ALL ".join(f"SELECT '{c}' AS measure, count_if({c} IS NULL) AS nulls_before FROM grid" for c in MEASURES)
    after = " UNION ALL ".join(f"SELECT '{c}' AS measure, count_if({c} IS NULL) AS nulls_after FROM short_filled" for c in MEASURES)
    return ("WITH " + SHORT_FILLED_CTE + f""",
glong AS (
  {_long('grid', 'site_id, ts')}
),
seen AS (SELECT *, count(value) OVER (PARTITION BY site_id, measure ORDER BY ts
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen FROM glong),
runs AS (SELECT site_id, measure, count(*) AS n_rows FROM seen WHERE value IS NULL GROUP BY site_id, measure, seen),
b AS ({before}),
a AS ({after}),
lg AS (SELECT measure, bool_or(n_rows >= 3) AS has_long_gap FROM runs GROUP BY measure)
SELECT b.measure, b.nulls_before, a.nulls_after,
       CASE WHEN b.nulls_before > 0 THEN round_even(100.0 * (b.nulls_before - a.nulls_after) / b.nulls_before, 2) END AS pct_filled,
       coalesce(lg.has_long_gap, false) AS has_long_gap
FROM b JOIN a USING (measure) LEFT JOIN lg USING (measure)""")


FILL_REPORT_SQL = _fill_report_sql()

FILL_GROUP_MEAN_SQL = "WITH " + GRID_CTE + """,
g1 AS (
  SELECT site_id, ts, dayofyear(ts) - 1 AS doy, hour(ts) AS hr,
         coalesce(cloud_coverage, round_even(avg(cloud_coverage) OVER (PARTITION BY site_id, dayofyear(ts) - 1, hour(ts)), 0)) AS cloud_coverage,
         coalesce(wind_direction, round_even(avg(wind_direction) OVER (PARTITION BY site_id, dayofyear(ts) - 1, hour(ts)), 0)) AS wind_direction
  FROM grid
)
SELECT site_id, ts,
       coalesce(cloud_coverage, round_even(avg(cloud_coverage) OVER (PARTITION BY site_id, doy), 0)) AS cloud_coverage,
       coalesce(wind_direction, round_even(avg(wind_direction) OVER (PARTITION BY site_id, doy), 0)) AS wind_direction
FROM g1"""

IMPUTATION_AUDIT_SQL = "WITH " + GRID_CTE + ",\n" + _interp_ctes("grid", "site_id", MEASURES, "both", "ip") + "\n" + \
    " UNION ALL ".join(f"SELECT site_id, ts, '{c}' AS measure, {c} AS observed, CASE WHEN {c} IS NULL THEN {c}_f END AS filled FROM ip"
                       for c in MEASURES)


def _rolling_sql() -> str:
    parts = []
    for n in (3, 72):
        fr = f"OVER (PARTITION BY site_id, measure ORDER BY ts ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW)"
        parts.append(f"SELECT site_id, ts, measure, {n} AS \"window\", avg(value) {fr} AS mean_value, max(value) {fr} AS max_value, "
                     f"min(value) {fr} AS min_value, stddev_samp(value) {fr} AS std_value FROM mlong")
    stats = ["mean_value", "max_value", "min_value", "std_value"]
    return ("WITH " + MARKED_CTE + f""",
mlong AS (
  {_long('marked', 'site_id, ts')}
),
rs AS ({' UNION ALL '.join(parts)}),
""" + _interp_ctes("rs", 'site_id, measure, "window"', stats, "both", "ri") + f"""
SELECT site_id, ts, measure, "window", {', '.join(f'{c}_f AS {c}' for c in stats)} FROM ri""")


ROLLING_STATS_SQL = _rolling_sql()


def _context_sql(part: str, span: int, extra: str = "") -> str:
    w = f"PARTITION BY {part} ORDER BY ts"
    return ("WITH " + GRID_LONG_CTE + f""",
src AS (SELECT *{extra} FROM glong),
cm AS (
  SELECT site_id, ts, measure{', hr' if extra else ''},
         avg(value) OVER ({w} ROWS BETWEEN {span - 1} PRECEDING AND CURRENT ROW) AS trailing_mean,
         avg(value) OVER ({w} ROWS BETWEEN CURRENT ROW AND {span - 1} FOLLOWING) AS leading_mean
  FROM src
),
""" + _interp_ctes("cm", part, ["trailing_mean", "leading_mean"], "both", "ci") + """
SELECT site_id, ts, measure, trailing_mean_f AS trailing_mean, leading_mean_f AS leading_mean FROM ci""")


CONTEXT_MEANS_SQL = _context_sql("site_id, measure", 24)
SAME_HOUR_MEANS_SQL = _context_sql("site_id, hr, measure", 3, ", hour(ts) AS hr")

AVERAGE_RANK_CTE = WEATHER_VIEW_CTE + """,
ar AS (
  SELECT site_id, ts,
         CASE WHEN air_temperature IS NOT NULL THEN
           CAST(rank() OVER (PARTITION BY site_id, CAST(ts AS DATE) ORDER BY air_temperature ASC NULLS LAST) AS DOUBLE)
           + (count(*) OVER (PARTITION BY site_id, CAST(ts AS DATE), air_temperature) - 1) / 2.0
         END AS temperature_rank
  FROM wv
)"""

AVERAGE_RANK_SQL = "WITH " + AVERAGE_RANK_CTE + "\nSELECT * FROM ar"

CLOCK_OFFSET_CTE = AVERAGE_RANK_CTE + """,
hm AS (SELECT site_id, CAST(hour(ts) AS INTEGER) AS hr, avg(temperature_rank) AS m FROM ar GROUP BY ALL HAVING avg(temperature_rank) IS NOT NULL),
pk AS (SELECT site_id, hr AS peak_hour FROM (
         SELECT *, row_number() OVER (PARTITION BY site_id ORDER BY m DESC, hr ASC) AS k FROM hm) q WHERE k = 1),
offsets AS (SELECT site_id, peak_hour, peak_hour - 14 AS "offset" FROM pk)"""

CLOCK_OFFSET_SQL = "WITH " + CLOCK_OFFSET_CTE + "\nSELECT * FROM offsets"

ALIGN_CLOCK_SQL = "WITH " + CLOCK_OFFSET_CTE + f"""
SELECT wv.site_id, CASE WHEN o."offset" IS NULL THEN wv.ts ELSE wv.ts - o."offset" * INTERVAL 1 HOUR END AS ts,
       {', '.join('wv.' + c for c in MEASURES)}
FROM wv LEFT JOIN offsets o USING (site_id)"""

WEATHER_COVERAGE_SQL = """
WITH raw AS (SELECT *, "timestamp" = date_trunc('hour', "timestamp") AS on_hour FROM weather_hourly),
ph AS (SELECT site_id, "timestamp", count(*) AS c FROM raw WHERE on_hour GROUP BY ALL),
hs AS (SELECT site_id, count(*) AS n_hours, sum(c - 1) AS n_repeated,
              count_if("timestamp" BETWEEN TIMESTAMP '2015-12-31 19:00:00' AND TIMESTAMP '2017-03-31 23:00:00') AS in_grid
       FROM ph GROUP BY site_id),
al AS (SELECT site_id, count(*) AS n_reports, count_if(NOT on_hour) AS n_off_hour,
              min("timestamp") AS first_ts, max("timestamp") AS last_ts FROM raw GROUP BY site_id)
SELECT al.site_id, n_reports, n_off_hour, coalesce(n_repeated, 0) AS n_repeated, coalesce(n_hours, 0) AS n_hours,
       first_ts, last_ts, 10949 - coalesce(in_grid, 0) AS n_missing_hours
FROM al LEFT JOIN hs USING (site_id)"""
