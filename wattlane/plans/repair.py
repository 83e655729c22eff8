"""End-to-end feature jobs: the repaired hourly weather panel and the model feature tables.

Weather is a fixed-size table (sites x hours), so everything built on it is
computed once on the small panel and only then joined to the readings,
which are the large side: rolling statistics and calendar fields are never
computed per reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlane import presets as P
from wattlane.functions.calendar import calendar_columns
from wattlane.functions.scalar import log1p_safe
from wattlane.operators import encode, gaps, impute, joins, quality, rolling, series
from wattlane.operators import weather as W
from wattlane.plans import weather as weather_jobs
from wattlane.session import dataset_path
from wattlane.sinks import store
from wattlane.sources import tables

MEASURES = list(P.WEATHER_MEASURES)
CONTINUOUS = list(P.CONTINUOUS_MEASURES)
GROUP_FILLED = list(P.GROUP_FILLED_MEASURES)
ROLL_STATS = {"mean": F.avg, "max": F.max, "min": F.min, "std": F.stddev_samp}
ROLL_WINDOWS = (3, 72)
CALENDAR = ("hour", "weekday", "weekofyear", "dayofyear", "month", "year", "season")


def rolling_columns(measures=MEASURES, windows=ROLL_WINDOWS) -> list[str]:
    return [f"{c}_{s}_lag{n}" for c in measures for n in windows for s in ROLL_STATS]


def with_rolling_stats(view: DataFrame, site: str = "site_id", ts: str = "ts", measures=MEASURES,
                       windows=ROLL_WINDOWS) -> DataFrame:
    """Add ``{col}_{stat}_lag{n}``: trailing statistics over n reports per site, gap-filled.

    The statistics are computed in long form, one window partition per
    (site, measurement), which spreads the sorted passes over sites times
    measurements tasks, and are then turned back into columns by one
    conditional aggregation per (site, hour).
    """
    long = view.unpivot([site, ts], list(measures), "measure", "value")
    stats = rolling.rolling_stats(long, [site, "measure"], ts, "value", windows, keep_value=True)
    m, w = F.col("measure"), F.col("window")
    cols = [F.max(F.when((m == c) & (w == windows[0]), F.col("value"))).alias(c) for c in measures]
    for c in measures:
        for n in windows:
            for st in ROLL_STATS:
                cols.append(F.max(F.when((m == c) & (w == n), F.col(f"{st}_value"))).alias(f"{c}_{st}_lag{n}"))
    return stats.groupBy(site, ts).agg(*cols)


def repaired_panel(view: DataFrame, impute_models: bool = True,
                   settings: impute.ImputerSettings = impute.ImputerSettings()) -> DataFrame:
    """The complete hourly weather panel per site, every cell filled where the site has data.

    Sensor fixes, rolling statistics on the reports as delivered, the full
    hourly grid, calendar fields, short-gap interpolation, the learned
    imputer for long gaps (optional), seasonal group means for cloud cover
    and wind direction, and a last interpolation in both mode.
    """
    marked = W.mark_absent_sensors(view)
    rolled = with_rolling_stats(marked)
    roll_cols = rolling_columns()
    grid = W.hour_grid(rolled.select("site_id").distinct()).join(rolled, ["site_id", "ts"], "left")
    cal = calendar_columns("ts")
    grid = grid.withColumns({c: cal[c] for c in CALENDAR})
    short = gaps.fill_short_gaps(grid, ["site_id"], "ts", CONTINUOUS, max_len=2)
    if impute_models:
        preds = impute.impute_long_gaps(short.select("site_id", "ts", *CONTINUOUS), CONTINUOUS,
                                        settings=settings)
        short = impute.fill_from_predictions(short, preds, CONTINUOUS)
    grouped = gaps.fill_group_means(short, [["site_id", "dayofyear", "hour"], ["site_id", "dayofyear"]],
                                    GROUP_FILLED)
    final = gaps.interpolate(grouped, ["site_id"], "ts", MEASURES + roll_cols, mode="both")
    return final.select("site_id", "ts", *CALENDAR, *MEASURES, *roll_cols)


def repair_weather(spark: SparkSession, data_dir: str, impute_models: bool = True) -> DataFrame:
    """The repaired hourly weather panel with calendar fields and 56 rolling statistics."""
    return repaired_panel(weather_jobs.view(spark, data_dir), impute_models)


def impute_long_gaps(spark, data_dir, settings: impute.ImputerSettings = impute.ImputerSettings()):
    """Model predictions for the weather cells that short-gap filling leaves missing."""
    short = weather_jobs.fill_short_gaps(spark, data_dir)
    return impute.impute_long_gaps(short.select("site_id", "ts", *CONTINUOUS), CONTINUOUS, settings=settings)


# ---------------------------------------------------------------- model features

TARGET_STATS = ["building_mean", "building_median", "building_min", "building_max", "building_std"]
BUILDING_FEATURES = ["site_id", "use_code", "log_square_feet", "year_built_1900", "age", "floor_count"]


def building_features(buildings: DataFrame) -> DataFrame:
    """Per building: site, sorted use code, log area, construction year from 1900, age, floors."""
    codes = encode.encode_sorted(buildings, "primary_use", "use_code").select("building_id", "use_code")
    age = joins.building_age(buildings)
    return (buildings.select("building_id", "site_id", "square_feet", "floor_count")
            .join(codes, "building_id").join(age, "building_id")
            .select("building_id", "site_id", "use_code",
                    F.log1p(F.col("square_feet").cast("double")).alias("log_square_feet"),
                    "year_built_1900", "age", "floor_count"))


def feature_rows(rows: DataFrame, buildings: DataFrame, panel: DataFrame, stats: DataFrame, tasks: int,
                 ts: str = "timestamp") -> DataFrame:
    """Readings or requests with building, target-statistic and weather-panel features.

    The panel joins on (site, exact hour); readings whose building is
    unknown keep their row with null building and weather features. Rows of
    one meter, site and hour share their weather. They are brought together, over
    ``tasks`` tasks, while they are still narrow, so that the 70 weather columns
    repeat from row to row and take little room once stored.
    """
    b = joins.bounded_side(building_features(buildings))
    s = joins.bounded_side(stats, store=False)
    p = joins.bounded_side(panel.withColumnRenamed("ts", ts), store=False)
    together = ["meter", "site_id", ts]
    narrow = rows.join(b, "building_id", "left").repartition(tasks, *together)
    wide = narrow.join(s, "building_id", "left").join(p, ["site_id", ts], "left")
    # Spark drops a sort below a join, so the rows of each task are put in order after it.
    return wide.sortWithinPartitions(*together)


def materialize(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as a stage table and read it back, cutting its lineage."""
    store.store_table(df, root)
    return store.read_table(df.sparkSession, root)


def build_tables(spark: SparkSession, data_dir: str, local_time: bool = False):
    """(history features, request features): cleaned history with its log target, and requests.

    The repaired panel and the per-building statistics feed both tables, so
    each is computed once and stored as a stage table first. With ``local_time``,
    weather is first moved to the clock of its site's buildings.
    """
    readings = tables.readings(spark, data_dir)
    buildings = tables.buildings(spark, data_dir)
    root = dataset_path(spark, data_dir, "stages")
    stats = materialize(joins.target_stats(readings), f"{root}/target_stats")
    reports = weather_jobs.align_clock(spark, data_dir) if local_time else weather_jobs.view(spark, data_dir)
    panel = materialize(repaired_panel(reports), f"{root}/{'local_weather_panel' if local_time else 'weather_panel'}")
    view = series.series_view(readings, by_series=True)
    kept = quality.remove_flagged(quality.flag_bad_readings(view, buildings))
    requests = tables.requests(spark, data_dir)
    hist = feature_rows(kept.withColumn("target", log1p_safe("meter_reading")), buildings, panel, stats,
                        series.task_count(readings))
    req = feature_rows(requests, buildings, panel, stats, series.task_count(requests))
    return hist, req


def build_features(spark, data_dir, out: str | None = None):
    """Store the history and request feature tables (partitioned by meter) and return the history one.

    Both tables drop the mostly missing floor count. The timestamp stays as
    a key for folds and joins; it is never a model input.
    """
    hist, req = build_tables(spark, data_dir)
    root = out or dataset_path(spark, data_dir, "features")
    drop = ["floor_count"]
    store.store_table(hist.drop(*drop), f"{root}/history", partition_by=["meter"])
    store.store_table(req.drop(*drop), f"{root}/requests", partition_by=["meter"])
    return store.read_table(spark, f"{root}/history")
