"""Series extracts and cross-validation splits of the cleaned history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattlane.operators import series, splits
from wattlane.plans import cleaning
from wattlane.sources import tables

KEYS = ["building_id", "meter", "timestamp"]


def slice_series(spark: SparkSession, data_dir: str, building_id: int = 1099, meter: int = 2,
                 lo: datetime = datetime(2016, 3, 1), hi: datetime = datetime(2016, 3, 31, 23)) -> DataFrame:
    """One building's meter series over a closed time range, repeats kept."""
    return series.slice_series(tables.readings(spark, data_dir), building_id, meter, lo, hi)


def sample_rows(spark, data_dir, n: int = 100_000, seed: int = 0):
    """An exact-size seeded sample of the series view, without replacement."""
    view = series.series_view(tables.readings(spark, data_dir))
    return series.sample_rows(view, KEYS, n, seed).select(*KEYS, "meter_reading")


def ordered_head(spark, data_dir, n: int = 100_000):
    """The first rows of the series view in key and time order, numbered from 1."""
    view = series.series_view(tables.readings(spark, data_dir))
    return series.ordered_head(view, KEYS, n)


def contiguous_folds(spark, data_dir, k: int = 5):
    """Cleaned history rows in five unshuffled contiguous folds per meter."""
    kept = cleaning.cleaned_history(spark, data_dir)
    return splits.contiguous_folds(kept, "meter", "timestamp", "building_id", k).select(*KEYS, "fold")


def stratified_folds(spark, data_dir, k: int = 4, seed: int = 666):
    """Cleaned history rows in four shuffled folds balanced within each building meter."""
    kept = cleaning.cleaned_history(spark, data_dir)
    return splits.stratified_folds(kept, ["meter", "building_id"], "timestamp", k, seed).select(*KEYS, "fold")


# ---------------------------------------------------------------- reference SQL

SLICE_SERIES_SQL = """
SELECT building_id, meter, "timestamp", CASE WHEN isnan(meter_reading) THEN NULL ELSE meter_reading END AS meter_reading
FROM meter_readings
WHERE building_id = 1099 AND meter = 2
  AND "timestamp" BETWEEN TIMESTAMP '2016-03-01 00:00:00' AND TIMESTAMP '2016-03-31 23:00:00'"""

ORDERED_HEAD_SQL = cleaning.SERIES_VIEW_CTE.join(["WITH ", ""]) + """
SELECT row_number() OVER (ORDER BY building_id, meter, "timestamp") AS pos, building_id, meter, "timestamp", meter_reading
FROM sv ORDER BY building_id, meter, "timestamp" LIMIT 100000"""

CONTIGUOUS_FOLDS_SQL = "WITH " + cleaning.ZERO_RUN_CTES + """,
kept AS (SELECT building_id, meter, "timestamp" FROM flags
         WHERE NOT (forbidden_zero OR heating OR cooling OR bad_period OR spike)),
pos AS (SELECT *, row_number() OVER (PARTITION BY meter ORDER BY "timestamp", building_id) - 1 AS p,
               count(*) OVER (PARTITION BY meter) AS n FROM kept),
qr AS (SELECT *, n // 5 AS q, n % 5 AS r FROM pos)
SELECT building_id, meter, "timestamp",
       CAST(CASE WHEN p < r * (q + 1) THEN p // (q + 1) ELSE r + (p - r * (q + 1)) // q END AS INTEGER) AS fold
FROM qr"""
