import pytest

from tests.oracle import assert_same
from wattlane.plans import weather as Wp

CASES = [
    (Wp.view, Wp.WEATHER_VIEW_SQL),
    (Wp.densify_grid, Wp.DENSIFY_GRID_SQL),
    (Wp.mark_absent_sensors, Wp.MARK_ABSENT_SENSORS_SQL),
    (Wp.null_runs, Wp.NULL_RUNS_SQL),
    (Wp.gap_histogram, Wp.GAP_HISTOGRAM_SQL),
    (Wp.interpolate, Wp.INTERPOLATE_SQL),
    (Wp.fill_short_gaps, Wp.FILL_SHORT_GAPS_SQL),
    (Wp.fill_report, Wp.FILL_REPORT_SQL),
    (Wp.fill_group_mean, Wp.FILL_GROUP_MEAN_SQL),
    (Wp.imputation_audit, Wp.IMPUTATION_AUDIT_SQL),
    (Wp.rolling_stats, Wp.ROLLING_STATS_SQL),
    (Wp.context_means, Wp.CONTEXT_MEANS_SQL),
    (Wp.same_hour_means, Wp.SAME_HOUR_MEANS_SQL),
    (Wp.average_rank, Wp.AVERAGE_RANK_SQL),
    (Wp.clock_offset, Wp.CLOCK_OFFSET_SQL),
    (Wp.align_clock, Wp.ALIGN_CLOCK_SQL),
    (Wp.weather_coverage, Wp.WEATHER_COVERAGE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, data_dir, duck_con, fn, sql):
    assert_same(fn(spark, data_dir), duck_con, sql)


def test_panel_rolling_columns_match_rolling_stats(spark, data_dir):
    from pyspark.sql import functions as F
    from wattlane.plans import repair
    marked = Wp.mark_absent_sensors(spark, data_dir)
    wide = repair.with_rolling_stats(marked)
    long = Wp.rolling_stats(spark, data_dir)
    for c, n, st in (("air_temperature", 72, "std"), ("wind_speed", 3, "max"), ("cloud_coverage", 72, "mean")):
        a = wide.select("site_id", "ts", F.col(f"{c}_{st}_lag{n}").alias("x"))
        b = long.where((F.col("measure") == c) & (F.col("window") == n)).select("site_id", "ts",
                                                                                F.col(f"{st}_value").alias("x"))
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert wide.count() == marked.count()
