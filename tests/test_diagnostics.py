import statistics

import pytest

from tests.oracle import assert_same
from wattlane.plans import diagnostics as D


@pytest.mark.parametrize("fn,sql", [(D.usage_anomalies, D.USAGE_ANOMALIES_SQL),
                                    (D.forecast_residuals, D.FORECAST_RESIDUALS_SQL),
                                    (D.temperature_lag, D.TEMPERATURE_LAG_SQL)],
                         ids=["usage_anomalies", "forecast_residuals", "temperature_lag"])
def test_matches_reference_sql(spark, data_dir, duck_con, fn, sql):
    assert_same(fn(spark, data_dir), duck_con, sql)


def test_robust_outliers_brute_force(spark):
    # Made-up daily totals: one quiet series with a single jump, one constant series.
    rows = [(1, 0, d, 10.0 + (d % 3)) for d in range(30)] + [(1, 0, 30, 500.0)] + [(2, 0, d, 7.0) for d in range(10)]
    df = spark.createDataFrame(rows, "building_id bigint, meter int, day int, total_reading double")
    got = {(r.building_id, r.day): r.robust_z for r in
           D.robust_outliers(df, ["building_id", "meter"], "total_reading", 5.0).collect()}
    values = [v for b, _, _, v in rows if b == 1]
    med = statistics.median(values)
    mad = statistics.median(abs(v - med) for v in values)
    want = {(1, d): (v - med) / (1.4826 * mad) for b, _, d, v in rows
            if b == 1 and abs(v - med) / (1.4826 * mad) > 5.0}
    assert set(got) == set(want) == {(1, 30)}
    assert got[(1, 30)] == pytest.approx(want[(1, 30)])
