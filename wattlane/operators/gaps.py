"""Gaps in regular series: null runs, linear interpolation by row position,
short-gap filling and seasonal group-mean fills.

Positions count rows, not hours. Interpolation finds the neighbouring observed
rows with ``last(ignorenulls=True)`` over an ascending and a descending
running frame; both frames end at the current row, so each costs one sort and
a linear scan per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _neighbours(df: DataFrame, part, order: str, cols, with_size: bool = False):
    """Add, per column, the previous/next observed value and position (and the partition size)."""
    wf = Window.partitionBy(*part).orderBy(F.col(order).asc())
    wb = Window.partitionBy(*part).orderBy(F.col(order).desc())
    run_f = wf.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_b = wb.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = df.withColumn("_i", F.row_number().over(wf))
    if with_size:
        df = df.withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy(*part)))
    new = {}
    for c in cols:
        pos = F.when(F.col(c).isNotNull(), F.col("_i"))
        new[f"_pv_{c}"] = F.last(F.col(c), ignorenulls=True).over(run_f)
        new[f"_pp_{c}"] = F.last(pos, ignorenulls=True).over(run_f)
        new[f"_nv_{c}"] = F.last(F.col(c), ignorenulls=True).over(run_b)
        new[f"_np_{c}"] = F.last(pos, ignorenulls=True).over(run_b)
    return df.withColumns(new)


def _interp_expr(c: str, mode: str):
    v, pv, pp, nv, np_ = (F.col(c), F.col(f"_pv_{c}"), F.col(f"_pp_{c}"), F.col(f"_nv_{c}"),
                          F.col(f"_np_{c}"))
    between = pv + (nv - pv) * (F.col("_i") - pp) / (np_ - pp)
    filled = (F.when(v.isNotNull(), v)
              .when(pv.isNotNull() & nv.isNotNull(), between)
              .when(pv.isNotNull(), pv))
    if mode == "both":
        filled = filled.when(nv.isNotNull(), nv)
    elif mode != "forward":
        raise ValueError(f"unknown interpolation mode {mode!r}")
    return filled


def _run_length(c: str):
    """Length of the null run a null row belongs to."""
    prev_p = F.coalesce(F.col(f"_pp_{c}"), F.lit(0))
    next_p = F.coalesce(F.col(f"_np_{c}"), F.col("_n") + 1)
    return F.when(F.col(c).isNull(), next_p - prev_p - 1)


def _drop_helpers(df: DataFrame, cols) -> DataFrame:
    helpers = ["_i", "_n"] + [f"_{k}_{c}" for c in cols for k in ("pv", "pp", "nv", "np")]
    return df.drop(*[h for h in helpers if h in df.columns])


def interpolate(df: DataFrame, part, order: str, cols, mode: str = "both") -> DataFrame:
    """Linear fill by row position within each partition.

    Trailing nulls repeat the last observed value; leading nulls stay null in
    ``forward`` mode and take the first observed value in ``both`` mode. A
    partition without observed values stays null; observed values never change.
    """
    cols = list(cols)
    n = _neighbours(df, part, order, cols)
    n = n.withColumns({c: _interp_expr(c, mode) for c in cols})
    return _drop_helpers(n, cols)


def fill_short_gaps(df: DataFrame, part, order: str, cols, max_len: int = 2) -> DataFrame:
    """Fill null runs of at most ``max_len`` rows by forward interpolation.

    Longer runs stay null whole, for a model to fill; a short leading run
    stays null because forward interpolation has nothing before it.
    """
    cols = list(cols)
    n = _neighbours(df, part, order, cols, with_size=True)
    n = n.withColumns({c: F.when(F.col(c).isNull() & (_run_length(c) <= max_len),
                                 _interp_expr(c, "forward")).otherwise(F.col(c)) for c in cols})
    return _drop_helpers(n, cols)


def null_runs(long_df: DataFrame, part, order: str, value: str = "value", threshold: int = 3) -> DataFrame:
    """One row per maximal run of null ``value`` rows in each partition.

    Returns the partition keys, ``run_start``, ``run_end``, ``n_rows`` and
    ``is_long`` (``n_rows >= threshold``). A run is identified by the count of
    observed rows before it, so no per-run window is needed.
    """
    w = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tagged = long_df.withColumn("_seen", F.count(F.col(value)).over(w))
    return (tagged.where(F.col(value).isNull())
            .groupBy(*part, "_seen")
            .agg(F.min(order).alias("run_start"), F.max(order).alias("run_end"),
                 F.count(F.lit(1)).alias("n_rows"))
            .withColumn("is_long", F.col("n_rows") >= threshold)
            .drop("_seen"))


def fill_group_means(df: DataFrame, levels, cols) -> DataFrame:
    """Fill nulls with the half-to-even rounded mean of successively coarser groups.

    ``levels`` is a list of key lists, finest first; each level's mean is taken
    after the previous level's fills.
    """
    out = df
    for keys in levels:
        w = Window.partitionBy(*keys)
        out = out.withColumns({c: F.coalesce(F.col(c), F.bround(F.avg(c).over(w), 0)) for c in cols})
    return out
