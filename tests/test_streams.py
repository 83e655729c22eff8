"""Streaming jobs fed in arrival-order slices, stopped and resumed, compared with batch results."""

import os

import pyarrow.parquet as pq
import pytest

from tests.oracle import assert_same
from wattlane.plans import forecasts, streams, weather


def _slices(src: str, dst: str, prefix: str, n: int, first: int | None = None):
    """Copy ``src`` into ``n`` files of consecutive rows (arrival order); write the first ``first`` only."""
    table = pq.read_table(src)
    step = -(-table.num_rows // n)
    os.makedirs(dst, exist_ok=True)
    for i in range(n if first is None else first):
        pq.write_table(table.slice(i * step, step), os.path.join(dst, f"{prefix}-{i:03d}.parquet"))


DAILY_SQL = streams.STREAM_DAILY_USAGE_SQL


def test_daily_usage_resumes(spark, data_dir, duck_con, tmp_path):
    feed = str(tmp_path / "feed")
    src = os.path.join(data_dir, "meter_readings.parquet")
    _slices(src, feed, "meter_readings", 12, first=5)
    out = str(tmp_path / "job")
    streams.stream_daily_usage(spark, feed, out=out, files_per_trigger=2, glob="meter_readings-*.parquet")
    _slices(src, feed, "meter_readings", 12)
    got = streams.stream_daily_usage(spark, feed, out=out, files_per_trigger=2, glob="meter_readings-*.parquet")
    assert_same(got, duck_con, DAILY_SQL)
    again = streams.stream_daily_usage(spark, feed, out=out, files_per_trigger=2, glob="meter_readings-*.parquet")
    assert_same(again, duck_con, DAILY_SQL)


def test_daily_usage_query(spark, data_dir, duck_con, tmp_path):
    assert_same(streams.stream_daily_usage(spark, data_dir, out=str(tmp_path / "q")), duck_con, DAILY_SQL)


def test_daily_usage_of_a_table_folder_in_another_time_zone(spark, data_dir, duck_con, tmp_path):
    feed = tmp_path / "feed"
    _slices(os.path.join(data_dir, "meter_readings.parquet"), str(feed / "meter_readings.parquet"), "part", 4)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = streams.stream_daily_usage(spark, str(feed), out=str(tmp_path / "job"), files_per_trigger=1)
        assert_same(got, duck_con, DAILY_SQL)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_outage_alerts_match_batch_runs(spark, data_dir, duck_con, tmp_path):
    feed = str(tmp_path / "feed")
    src = os.path.join(data_dir, "meter_readings.parquet")
    _slices(src, feed, "meter_readings", 10, first=4)
    out = str(tmp_path / "job")
    streams.stream_outage_alerts(spark, feed, out=out, files_per_trigger=1, glob="meter_readings-*.parquet")
    _slices(src, feed, "meter_readings", 10)
    got = streams.stream_outage_alerts(spark, feed, out=out, files_per_trigger=1, glob="meter_readings-*.parquet")
    assert_same(got, duck_con, streams.STREAM_OUTAGE_ALERTS_SQL)


def test_weather_panel_keys(spark, data_dir, duck_con, tmp_path):
    feed = str(tmp_path / "feed")
    _slices(os.path.join(data_dir, "weather_hourly.parquet"), feed, "weather_hourly", 6)
    got = streams.stream_weather_panel(spark, feed, out=str(tmp_path / "job"), files_per_trigger=1,
                                       glob="weather_hourly-*.parquet")
    assert_same(got.select("site_id", "ts"), duck_con,
                "WITH " + weather.WEATHER_VIEW_CTE + "\nSELECT site_id, ts FROM wv")
    assert got.count() == got.select("site_id", "ts").distinct().count()


def test_forecast_scoring_equals_batch(spark, data_dir, duck_con, tmp_path):
    feed = str(tmp_path / "feed")
    _slices(os.path.join(data_dir, "known_readings.parquet"), feed, "known_readings", 5)
    for name in ("forecast_requests", "model_predictions"):
        os.symlink(os.path.join(data_dir, f"{name}.parquet"), os.path.join(feed, f"{name}.parquet"))
    got = streams.stream_forecast_scoring(spark, feed, out=str(tmp_path / "job"), files_per_trigger=1,
                                          glob="known_readings-*.parquet")
    assert_same(got, duck_con, forecasts.ERROR_METRICS_SQL)


@pytest.mark.parametrize("job", [streams.stream_weather_panel, streams.stream_forecast_scoring,
                                 streams.stream_outage_alerts])
def test_queries_run(spark, data_dir, tmp_path, job):
    assert job(spark, data_dir, out=str(tmp_path / "q")).count() >= 0
