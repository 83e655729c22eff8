"""Jobs that set usage against weather, area and last year: reference SQL, small made-up tables, and their laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from wattlane.plans import cleaning, forecasts, usage, validation
from wattlane.sinks import store
from wattlane.session import dataset_path
from wattlane.sources import tables

JOBS = {
    "validate_inputs": (validation.validate_inputs, validation.VALIDATE_INPUTS_SQL),
    "local_weather_history": (usage.local_weather_history, usage.LOCAL_WEATHER_HISTORY_SQL),
    "weather_trend": (usage.weather_trend, usage.WEATHER_TREND_SQL),
    "floor_area_profile": (usage.floor_area_profile, usage.FLOOR_AREA_PROFILE_SQL),
    "usage_intensity": (usage.usage_intensity, usage.USAGE_INTENSITY_SQL),
    "seasonal_baseline": (usage.seasonal_baseline, usage.SEASONAL_BASELINE_SQL),
    "weather_adjusted_change": (usage.weather_adjusted_change, usage.WEATHER_ADJUSTED_CHANGE_SQL),
    "peak_demand_forecast": (usage.peak_demand_forecast, usage.PEAK_DEMAND_SQL),
    "forecast_intervals": (forecasts.forecast_intervals, forecasts.FORECAST_INTERVALS_SQL),
    "building_similarity": (usage.building_similarity, usage.BUILDING_SIMILARITY_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_matches_reference_sql(spark, data_dir, duck_con, name):
    job, sql = JOBS[name]
    assert_same(job(spark, data_dir), duck_con, sql)


def write_tables(spark, folder, **rows):
    """The given rows as input tables, and all other tables empty."""
    for name, schema in tables.SCHEMAS.items():
        spark.createDataFrame(rows.get(name, []), schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def hours(first, n):
    return [first + dt.timedelta(hours=i) for i in range(n)]


def test_floor_area_weighs_buildings_by_their_rows(spark, tmp_path):
    start = dt.datetime(2016, 3, 1)
    folder = write_tables(
        spark, tmp_path, building_meta=[(1, 5, "Office", 100, None, 2), (2, 5, None, 500, None, 2), (3, 5, "Office", 900, None, None)],
        meter_readings=[(1, 0, t, 1.0) for t in hours(start, 2)] + [(1, 0, start, None), (2, 0, start, 1.0), (3, 0, start, 1.0), (9, 0, start, 1.0)])
    assert [tuple(r) for r in usage.floor_area_profile(spark, folder).collect()] == [("train", 5, 2, 4, 2, 200.0)]


def test_unknown_meters_are_reported_and_stop_cleaning_on_request(spark, tmp_path, data_dir):
    start = dt.datetime(2016, 3, 1)
    folder = write_tables(spark, tmp_path, meter_readings=[(1, 0, start, 1.0), (1, 7, start, 1.0), (1, 7, start, 1.0), (2, 9, start, None)])
    found = {(r.table_name, r.check_name): (r.n_rows, r.n_violations) for r in validation.validate_inputs(spark, folder).collect()}
    assert len(found) == 10 and found["meter_readings", "unknown_meter"] == (4, 3)
    assert found["meter_readings", "unknown_building"] == (4, 4) and found["model_predictions", "not_requested"] == (0, 0)
    with pytest.raises(ValueError, match=r"7 \(2 rows\), 9 \(1 rows\)"):
        cleaning.remove_outliers(spark, folder, known_meters_only=True)
    assert cleaning.remove_outliers(spark, folder).count() == 3
    cleaning.remove_outliers(spark, data_dir, known_meters_only=True)


def test_readings_meet_the_weather_of_their_own_moment(spark, tmp_path):
    """Made-up weather that peaks at 19:00 UTC: a site five hours behind, whose 14:00 reading gets that report."""
    days = hours(dt.datetime(2016, 6, 1), 72)
    folder = write_tables(
        spark, tmp_path, building_meta=[(1, 3, "Office", 100, None, None), (2, 4, "Office", 100, None, None)],
        weather_hourly=[(3, t, 20.0 - abs(t.hour - 19), *[None] * 6) for t in days],
        meter_readings=[(b, 0, t, 5.0) for b in (1, 2) for t in days])
    rows = usage.local_weather_history(spark, folder).collect()
    assert len(rows) == 144 and {(r.building_id, r.offset) for r in rows} == {(1, 5), (2, None)}
    assert {r.air_temperature for r in rows if r.building_id == 1 and r.timestamp.hour == 14} == {20.0}


def test_change_doubles_with_the_readings(spark, data_dir, tmp_path):
    double = F.col("meter_reading") * 2
    for name in tables.SCHEMAS:
        rows = tables.read_table(spark, data_dir, name)
        (rows.withColumn("meter_reading", double) if name == "known_readings" else rows).write.parquet(f"{tmp_path}/{name}.parquet")
    once, twice = ({(r.building_id, r.meter): r.usage_ratio for r in usage.weather_adjusted_change(spark, d).collect()}
                   for d in (data_dir, str(tmp_path)))
    assert twice == {k: v if v is None else pytest.approx(2 * v) for k, v in once.items()}


def test_intervals_hold_nine_readings_in_ten(spark, data_dir):
    bounds = forecasts.forecast_intervals(spark, data_dir)
    actual = forecasts.joined_actuals(spark, data_dir).where("pred_boosted_trees is not null").select("row_id", "meter", "timestamp", "actual")
    inside = (F.col("actual") >= F.col("lower_bound") - 1e-4) & (F.col("actual") <= F.col("upper_bound") + 1e-4)
    groups = actual.join(bounds, "row_id").groupBy("meter", F.hour("timestamp")).agg(F.count("*").alias("n"), F.count_if(inside).alias("k"))
    rows = groups.collect()
    assert rows and all(r.k >= 0.9 * r.n - 2 for r in rows)


def test_baseline_error_is_stored_beside_the_models(spark, data_dir):
    usage.seasonal_baseline(spark, data_dir)
    errors = store.read_table(spark, f"{dataset_path(spark, data_dir, 'seasonal_baseline')}/errors").collect()
    assert {r.model for r in errors} == {*forecasts.MODELS, "seasonal_baseline"}
    assert all(r.rmsle > 0 for r in errors)
