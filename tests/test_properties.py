"""Results do not depend on how the data is partitioned."""

import pytest

from tests.oracle import _close, rows_of_spark
from wattlane.plans import cleaning, features, forecasts, profiling, splits, weather

JOBS = [cleaning.daily_clean_usage, cleaning.zero_runs, features.target_stats, weather.clock_offset,
        weather.fill_short_gaps, splits.contiguous_folds, profiling.spearman_by_group, forecasts.fit_blend]


@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_independent_of_partition_count(spark, data_dir, job):
    first = rows_of_spark(job(spark, data_dir), 6)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        second = rows_of_spark(job(spark, data_dir), 6)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(first) == len(second)
    assert all(_close(a, b) for a, b in zip(first, second))
