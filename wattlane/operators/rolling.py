"""Trailing and leading window statistics over rows of a partition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlane.operators.gaps import interpolate

STATS = ("mean", "max", "min", "std")


def rolling_stats(long_df: DataFrame, part, order: str, value: str = "value",
                  windows=(3, 72), keep_value: bool = False) -> DataFrame:
    """Trailing mean, max, min and sample std over the current and ``n - 1`` previous rows.

    Input is long (part..., order, value); output has one row per input row
    and window size with ``mean_value``, ``max_value``, ``min_value`` and
    ``std_value``, each then filled per (part, window) by interpolation in
    ``both`` mode. All window sizes are computed side by side in one sorted
    pass per partition and interpolated in the same partitioning; rows are
    split by window size only at the end. ``keep_value`` carries the input
    value along.
    """
    base = Window.partitionBy(*part).orderBy(order)
    x = F.col(value)
    cols = {}
    for n in windows:
        fw = base.rowsBetween(1 - n, 0)
        cols.update({f"_mean{n}": F.avg(x).over(fw), f"_max{n}": F.max(x).over(fw),
                     f"_min{n}": F.min(x).over(fw), f"_std{n}": F.stddev_samp(x).over(fw)})
    carried = [x.alias(value)] if keep_value else []
    wide = long_df.select(*part, order, *carried, *[c.alias(k) for k, c in cols.items()])
    filled = interpolate(wide, list(part), order, list(cols), mode="both")
    per_window = F.array(*[F.struct(F.lit(n).cast("int").alias("window"),
                                    *[F.col(f"_{s}{n}").alias(f"{s}_value") for s in STATS])
                           for n in windows])
    return filled.select(*part, order, *([value] if keep_value else []), F.inline(per_window))


def context_means(long_df: DataFrame, part, order: str, value: str = "value", span: int = 24) -> DataFrame:
    """Trailing and leading means over ``span`` rows including the current one.

    Both are attached to their own row and then filled per partition by
    interpolation in ``both`` mode.
    """
    w = Window.partitionBy(*part).orderBy(order)
    out = long_df.select(*part, order,
                         F.avg(value).over(w.rowsBetween(1 - span, 0)).alias("trailing_mean"),
                         F.avg(value).over(w.rowsBetween(0, span - 1)).alias("leading_mean"))
    return interpolate(out, part, order, ["trailing_mean", "leading_mean"], mode="both")
