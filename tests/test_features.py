import itertools

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from wattlane.plans import features as Fp
from wattlane.plans import repair

CASES = [
    (Fp.join_buildings, Fp.JOIN_BUILDINGS_SQL),
    (Fp.join_weather, Fp.JOIN_WEATHER_SQL),
    (Fp.fill_constant, Fp.FILL_CONSTANT_SQL),
    (Fp.building_age, Fp.BUILDING_AGE_SQL),
    (Fp.calendar_features, Fp.CALENDAR_FEATURES_SQL),
    (Fp.hours_since, Fp.HOURS_SINCE_SQL),
    (Fp.log_scale, Fp.LOG_SCALE_SQL),
    (Fp.encode_sorted, Fp.ENCODE_SORTED_SQL),
    (Fp.encode_first_seen, Fp.ENCODE_FIRST_SEEN_SQL),
    (Fp.decode_labels, Fp.DECODE_LABELS_SQL),
    (Fp.target_stats, Fp.TARGET_STATS_SQL),
    (Fp.target_encode, Fp.TARGET_ENCODE_SQL),
    (Fp.stack_splits, Fp.STACK_SPLITS_SQL),
    (Fp.select_features, Fp.SELECT_FEATURES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, data_dir, duck_con, fn, sql):
    assert_same(fn(spark, data_dir), duck_con, sql)


def test_rows_that_share_their_weather_lie_together(spark):
    """Stored beside each other, their equal weather columns take little room."""
    hour = F.expr("timestamp_ntz'2016-01-01 00:00:00' + make_dt_interval(0, cast(id % 5 as int))")
    # 40 buildings at 2 sites, each with 5 hours in its own stretch of the table; building 40 is unknown.
    rows = spark.range(205).select(F.expr("id div 5").alias("building_id"), F.lit(0).alias("meter"), hour.alias("timestamp"))
    buildings = spark.range(40).select(
        F.col("id").alias("building_id"), (F.col("id") % 2).cast("int").alias("site_id"), F.lit("Office").alias("primary_use"),
        F.lit(100).alias("square_feet"), F.lit(2000).alias("year_built"), F.lit(1).alias("floor_count"))
    panel = spark.range(10).select(F.expr("cast(id div 5 as int)").alias("site_id"), hour.alias("ts"), F.col("id").alias("wind"))
    stats = buildings.select("building_id", F.lit(1.0).alias("building_mean"))
    got = repair.feature_rows(rows, buildings, panel, stats, 3).select(
        F.spark_partition_id().alias("task"), "site_id", F.hour("timestamp").alias("hour"), "wind", "building_id").collect()
    assert sorted((r.building_id, r.hour) for r in got) == [(b, h) for b in range(41) for h in range(5)]
    assert all(r.wind == (None if r.building_id == 40 else 5 * r.site_id + r.hour) for r in got)
    stretches = [k for k, _ in itertools.groupby((r.task, r.site_id, r.hour) for r in got)]
    assert len(stretches) == 15
