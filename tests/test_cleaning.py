import pytest

from tests.oracle import assert_same
from wattlane.plans import cleaning as C

CASES = [
    (C.zero_runs, C.ZERO_RUNS_SQL),
    (C.flag_forbidden_zeros, C.FORBIDDEN_ZEROS_SQL),
    (C.flag_heating_outages, C.HEATING_OUTAGES_SQL),
    (C.flag_cooling_outages, C.COOLING_OUTAGES_SQL),
    (C.flag_bad_period, C.BAD_PERIOD_SQL),
    (C.flag_spikes, C.SPIKES_SQL),
    (C.bad_rows, C.BAD_ROWS_SQL),
    (C.remove_outliers, C.CLEANED_HISTORY_SQL),
    (C.outage_summary, C.OUTAGE_SUMMARY_SQL),
    (C.daily_clean_usage, C.DAILY_CLEAN_USAGE_SQL),
    (C.dedupe_keys, C.DEDUPE_KEYS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, data_dir, duck_con, fn, sql):
    assert_same(fn(spark, data_dir), duck_con, sql)
