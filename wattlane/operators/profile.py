"""Profiling aggregates: resampled means, distributions, shares and counts.

Each returns the table behind a chart as a long DataFrame. Aggregates skip
null values; null group keys are kept or dropped explicitly per operator.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def resample(df: DataFrame, group_keys, bucket: str, value: str, unit: str = "day",
             count_rows: bool = False, bucket_expr: Column | None = None) -> DataFrame:
    """Mean of ``value`` per group and time bucket, empty buckets filled in.

    ``bucket`` names the bucket column; it is taken from ``df`` when present
    (a DATE or truncated timestamp), else built as ``bucket_expr``. Every
    bucket from a group's first to its last appears; buckets without rows get
    a null mean (and a null count, when ``count_rows``). Each aggregated
    bucket emits itself and the empty buckets up to the group's next one
    (found with ``lead`` over the small aggregated table), so the aggregate
    is computed once and no grid is joined back.
    """
    keys = list(group_keys)
    src = df if bucket_expr is None else df.withColumn(bucket, bucket_expr)
    aggs = [F.avg(value).alias("mean_reading")]
    if count_rows:
        aggs.append(F.count(F.lit(1)).alias("n_rows"))
    agg = src.groupBy(*keys, bucket).agg(*aggs)
    values = [a for a in ["mean_reading", "n_rows"] if a in agg.columns]
    types = {f.name: f.dataType for f in agg.schema.fields}
    step = F.expr(f"INTERVAL 1 {unit.upper()}")
    b = F.col(bucket)
    nxt = F.lead(bucket).over(Window.partitionBy(*keys).orderBy(bucket))
    agg = agg.withColumn("_next", nxt)
    between = F.filter(F.sequence(b, F.coalesce(F.col("_next"), b), step), lambda x: (x > b) & (x < F.col("_next")))
    own = F.array(F.struct(b.alias(bucket), *[F.col(v).alias(v) for v in values]))
    empty = F.transform(between, lambda x: F.struct(x.alias(bucket),
                                                    *[F.lit(None).cast(types[v]).alias(v) for v in values]))
    return agg.select(*keys, F.inline(F.concat(own, empty)))


def missing_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Null count and share per column (3 decimals, half to even); only columns with nulls."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in df.columns]
    wide = df.agg(*aggs)
    long = wide.unpivot(["_rows"], df.columns, "column_name", "n_null")
    return long.where(F.col("n_null") > 0).select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("n_null").cast("bigint"),
        F.col("_rows").cast("bigint").alias("n_rows"),
        F.bround(100.0 * F.col("n_null") / F.col("_rows"), 3).alias("pct_null"))


def category_share(df: DataFrame, col: str) -> DataFrame:
    """Rows and share per non-null value; shares sum to 1."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    # One row per distinct value: a single window partition over the grouped counts is small.
    total = Window.partitionBy()
    return counts.withColumn("share", F.col("n_rows") / F.sum("n_rows").over(total))


def box_stats(df: DataFrame, part, value: str) -> DataFrame:
    """Quartiles (linear interpolation), whiskers within 1.5 IQR and outlier counts per group."""
    from wattlane.operators.ranks import exact_quantiles
    part = list(part)
    q = exact_quantiles(df, part, value, {"q1": 0.25, "median": 0.5, "q3": 0.75}).drop("n")
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = df.where(F.col(value).isNotNull()).join(q, part)
    lo = F.col("q1") - 1.5 * F.col("iqr")
    hi = F.col("q3") + 1.5 * F.col("iqr")
    wh = j.groupBy(*part).agg(
        F.min(F.when(F.col(value) >= lo, F.col(value))).cast("double").alias("whisker_low"),
        F.max(F.when(F.col(value) <= hi, F.col(value))).cast("double").alias("whisker_high"))
    j2 = j.join(wh, part)
    outl = j2.groupBy(*part).agg(F.count_if((F.col(value) < F.col("whisker_low"))
                                            | (F.col(value) > F.col("whisker_high"))).alias("n_outliers"))
    return q.join(wh, part).join(outl, part).select(
        *part, F.col("q1").cast("double"), F.col("median").cast("double"), F.col("q3").cast("double"),
        "whisker_low", "whisker_high", F.col("n_outliers").cast("bigint"))


def histogram(df: DataFrame, value: str, max_bins: int = 50) -> DataFrame:
    """Equal-width histogram with a Freedman-Diaconis bin count (at most ``max_bins``).

    The bounds, quartiles and bin count are one small aggregate read on the
    driver; the rows are then binned by a plain expression and counted.
    """
    from wattlane.operators.ranks import exact_quantiles
    spark = df.sparkSession
    x = df.where(F.col(value).isNotNull()).select(value)
    q = exact_quantiles(x.withColumn("_g", F.lit(0)), ["_g"], value, {"_q1": 0.25, "_q3": 0.75}).first()
    bounds = x.agg(F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    schema = "bin int, lower double, upper double, n_rows bigint"
    if q is None or bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi, n = float(bounds["lo"]), float(bounds["hi"]), int(q["n"])
    h = 2 * (q["_q3"] - q["_q1"]) * n ** (-1.0 / 3)
    span = hi - lo
    k = 1 if h == 0 or span == 0 else max(1, min(max_bins, math.ceil(span / h)))
    width = span / k
    bins = F.lit(0) if span == 0 else F.least(F.floor((F.col(value) - F.lit(lo)) * F.lit(k) / F.lit(span)),
                                              F.lit(k - 1))
    counts = x.groupBy(bins.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("n_rows"))
    grid = spark.range(k).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
        (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
