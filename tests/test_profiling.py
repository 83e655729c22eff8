import pytest

from tests.oracle import assert_same
from wattlane.plans import profiling as Pp

CASES = [
    (Pp.missing_profile, Pp.MISSING_PROFILE_SQL),
    (Pp.resample_mean, Pp.RESAMPLE_MEAN_SQL),
    (Pp.drilldown_mean, Pp.DRILLDOWN_MEAN_SQL),
    (Pp.exclusion_impact, Pp.EXCLUSION_IMPACT_SQL),
    (Pp.cyclic_profile, Pp.CYCLIC_PROFILE_SQL),
    (Pp.group_mean, Pp.GROUP_MEAN_SQL),
    (Pp.distinct_count, Pp.DISTINCT_COUNT_SQL),
    (Pp.category_share, Pp.CATEGORY_SHARE_SQL),
    (Pp.category_response, Pp.CATEGORY_RESPONSE_SQL),
    (Pp.box_stats, Pp.BOX_STATS_SQL),
    (Pp.histogram, Pp.HISTOGRAM_SQL),
    (Pp.frequency_order, Pp.FREQUENCY_ORDER_SQL),
    (Pp.spearman_by_group, Pp.SPEARMAN_BY_GROUP_SQL),
    (Pp.usage_by_temperature, Pp.USAGE_BY_TEMPERATURE_SQL),
    (Pp.series_coverage, Pp.SERIES_COVERAGE_SQL),
    (Pp.narrow_types, Pp.NARROW_TYPES_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, data_dir, duck_con, fn, sql):
    assert_same(fn(spark, data_dir), duck_con, sql)


def test_sliced_positions_equal_unsliced(spark, data_dir):
    from pyspark.sql import functions as F
    from wattlane.operators import ranks
    from wattlane.sources import tables
    y = tables.readings(spark, data_dir).select("meter", F.round("meter_reading", 1).alias("v"))
    whole = ranks.value_positions(y, ["meter"], "v")
    sliced = ranks.value_positions(y, ["meter"], "v", slice_rows=50)
    assert whole.count() == sliced.count()
    assert whole.exceptAll(sliced).count() == 0
    q = ranks.exact_quantiles(y, ["meter"], "v", {"m": 0.5}).collect()
    got = {r.meter: r.m for r in q}
    rows = y.where(F.col("v").isNotNull()).groupBy("meter").agg(F.median("v").alias("m")).collect()
    assert {r.meter: round(r.m, 9) for r in rows} == {k: round(v, 9) for k, v in got.items()}


def test_mixed_group_sizes_slice_only_large_groups(spark):
    from pyspark.sql import functions as F
    from wattlane.operators import ranks
    # Made-up values: one group with many distinct values, several groups with a handful.
    big = spark.range(3000).select(F.lit(0).alias("g"), (F.col("id") % 997).cast("double").alias("v"))
    small = spark.range(40).select((F.col("id") % 4 + 1).alias("g"), (F.col("id") % 3).cast("double").alias("v"))
    df = big.unionByName(small)
    whole = ranks.value_positions(df, ["g"], "v")
    sliced = ranks.value_positions(df, ["g"], "v", slice_rows=100)
    assert whole.exceptAll(sliced).count() == 0 and sliced.exceptAll(whole).count() == 0
