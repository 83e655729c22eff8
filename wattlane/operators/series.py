"""Keyed series basics: the collapsed series view, slices, heads and samples."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlane.functions.calendar import ntz
from wattlane.session import cut_lineage

SERIES_KEYS = ("building_id", "meter")
ROWS_PER_TASK = 500_000


def task_count(df: DataFrame) -> int:
    """How many tasks hold the rows of ``df`` at ``ROWS_PER_TASK`` each, at least one per core.

    Counting a stored table reads only the row counts in its files.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))


def series_view(readings: DataFrame, keys=SERIES_KEYS, ts: str = "timestamp",
                value: str = "meter_reading", by_series: bool = False) -> DataFrame:
    """Collapse repeated (keys, ts) rows to one holding the largest non-null value.

    Keys hardly ever repeat within one file, so collapsing them before the
    shuffle would hold a whole input split in memory. Rows are dealt by
    (keys, ts) instead, over as many tasks as the table needs, so that a task's
    memory stays the same however large the table is. After it each series
    holds at most one row per timestamp, which bounds every later per-series
    window by the length of the time span. With ``by_series``, the collapsed
    rows are then dealt by series over as many tasks, for such windows.
    """
    tasks = task_count(readings)
    view = readings.repartition(tasks, *keys, ts).groupBy(*keys, ts).agg(F.max(value).alias(value))
    return view.repartition(tasks, *keys) if by_series else view


def slice_series(readings: DataFrame, building_id, meter, lo: datetime, hi: datetime,
                 ts: str = "timestamp") -> DataFrame:
    """Rows of one building's meter with lo <= ts <= hi; columns unchanged.

    Plain predicates, so they reach the Parquet scan as pushed filters.
    """
    return readings.where(
        (F.col("building_id") == F.lit(building_id))
        & (F.col("meter") == F.lit(meter))
        & F.col(ts).between(ntz(lo), ntz(hi))
    )


def ordered_head(df: DataFrame, order_cols, n: int) -> DataFrame:
    """The first ``n`` rows in ``order_cols`` order, with their 1-based position.

    ``orderBy().limit()`` runs as a per-partition top-n followed by one merge,
    so at most ``n`` rows per partition move; the position is numbered on the
    at most ``n`` survivors.
    """
    head = df.orderBy(*order_cols).limit(n)
    w = Window.orderBy(*order_cols)
    return head.select(F.row_number().over(w).cast("bigint").alias("pos"), *df.columns)


def _uniform_hash(key_cols, seed: int):
    """A 63-bit non-negative hash of the key columns and the seed."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols]).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def sample_rows(df: DataFrame, key_cols, n: int, seed: int = 0) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct rows, fixed by the seed and the row keys.

    Each row gets a hash of its key and the seed; the sample is the ``n``
    rows with the smallest hashes. The number of rows tells about where the
    n-th smallest hash lies, so only rows below a limit slightly above it are
    stored, and only those close to it are ordered. The choice does not
    depend on partitioning or row order.
    """
    total = df.count()
    if total <= n:
        return df
    top, spread = 1 << 63, 8 * (int(n ** 0.5) + 1)
    hashed, h = df.withColumn("_h", _uniform_hash(key_cols, seed)), F.col("_h")
    while True:
        low, high = (max(-1, min(top * (n + step) // total, top - 1)) for step in (-spread, spread))
        few = cut_lineage(hashed.where(h <= high))
        sure, found = few.agg(F.count_if(h <= low), F.count(F.lit(1))).first()
        if sure <= n <= found:
            break
        spread *= 8
    edge = few.where(h > low).orderBy("_h", *key_cols).limit(n - sure)
    return few.where(h <= low).unionByName(edge).select(*df.columns)
