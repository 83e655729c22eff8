"""Physical-plan checks: the properties that matter at scale, read from the executed plans."""

import re

import pytest
from pyspark.sql import functions as F

from wattlane.operators import ranks, series
from wattlane.plans import cleaning, features, forecasts, profiling, sequences, splits, weather
from wattlane.sources import tables


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("job", [cleaning.daily_clean_usage, cleaning.bad_rows, features.join_weather,
                                 weather.rolling_stats, forecasts.align_predictions, profiling.cyclic_profile,
                                 splits.contiguous_folds],
                         ids=lambda f: f.__name__)
def test_no_python_in_core_jobs(spark, data_dir, job):
    plan = _plan(job(spark, data_dir))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_slice_filters_reach_the_scan(spark, data_dir):
    df = splits.slice_series(spark, data_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(building_id), IsNotNull(meter), IsNotNull(timestamp), EqualTo(building_id,1099)" in plan


def test_weather_join_broadcasts_the_fixed_side(spark, data_dir):
    plan = _plan(features.join_weather(spark, data_dir))
    assert "SortMergeJoin" not in plan
    assert plan.count("BroadcastHashJoin") >= 2


def test_projection_is_pruned_at_the_scan(spark, data_dir):
    df = profiling.cyclic_profile(spark, data_dir)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<meter:int,timestamp:timestamp_ntz,meter_reading:double>" in plan


def test_quantiles_of_one_large_group_are_not_joined_by_the_group(spark):
    """Joined by the group, all its values would meet in one task."""
    values = spark.range(1000).select(F.lit(0).alias("g"), F.col("id").alias("v"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        for slice_rows in (100, 10_000):
            assert "SortMergeJoin" not in _plan(ranks.value_positions(values, ["g"], "v", slice_rows))
        quantiles = ranks.exact_quantiles(values, ["g"], "v", {"low": 0.25, "high": 0.5})
        assert "SortMergeJoin" not in _plan(quantiles)
        assert tuple(quantiles.first()) == (0, 1000, 249.75, 499.5)
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_forecasts_are_not_sorted_with_their_paths(spark, data_dir):
    sorts = [x for x in _plan(forecasts.prediction_ingest(spark, data_dir)).splitlines() if "Sort [row_id#" in x]
    assert any("_pos#" in x for x in sorts) and not any("_file#" in x for x in sorts)


# The step that deals out each job's rows: by hour, by series, or by the buckets of a fold order.
@pytest.mark.parametrize("job, step", [
    (splits.stratified_folds, "building_id, meter"),
    (cleaning.bad_rows, "building_id, meter"),
    (splits.contiguous_folds, "meter, timestamp, _bucket"),
    (cleaning.remove_outliers, "building_id, meter"),
    (cleaning.dedupe_keys, "building_id, meter, timestamp"),
    (splits.ordered_head, "building_id, meter, timestamp"),
    (sequences.pack_sequences, "building_id, meter, timestamp"),
    (cleaning.flag_spikes, "building_id, meter"),
    (sequences.unpack_sequences, "building_id, meter, timestamp"),
], ids=lambda x: getattr(x, "__name__", ""))
def test_tasks_grow_with_the_readings(spark, data_dir, monkeypatch, job, step):
    """Otherwise each task holds a larger part of a larger table in memory."""
    monkeypatch.setattr(series, "ROWS_PER_TASK", 5000)
    assert series.task_count(tables.readings(spark, data_dir)) > 8
    dealt = re.findall(r"Exchange hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM", _plan(job(spark, data_dir)))
    assert any(re.sub(r"#\d+L?", "", keys) == step and int(tasks) > 8 for keys, tasks in dealt)
