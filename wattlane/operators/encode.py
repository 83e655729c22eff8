"""Categorical codes and category frequency order.

The distinct values of a category column are few; ranking them needs one
small window over the distinct set, never over the rows. The windows below
have no partition key on purpose: they order the distinct values only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def encode_sorted(df: DataFrame, col: str, out: str = "code", missing: str = "nan") -> DataFrame:
    """Codes 0..k-1 in binary order of the distinct text values; null is the text ``missing``."""
    text = F.coalesce(F.col(col).cast("string"), F.lit(missing))
    values = df.select(text.alias("_v")).distinct()
    codes = values.select("_v", (F.row_number().over(Window.orderBy("_v")) - 1).cast("int").alias(out))
    return df.withColumn("_v", text).join(codes, "_v", "left").drop("_v")


def encode_first_seen(df: DataFrame, col: str, order: str, out: str = "code") -> DataFrame:
    """Codes in order of first appearance (smallest ``order``); null gets -1."""
    first = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.min(order).alias("_first"))
    codes = first.select(col, (F.row_number().over(Window.orderBy("_first", col)) - 1).cast("int").alias(out))
    joined = df.join(codes, col, "left")
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(-1)).cast("int"))


def frequency_order(df: DataFrame, col: str) -> DataFrame:
    """Distinct values (null included) by descending count; ties by value, null last."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    w = Window.orderBy(F.desc("n_rows"), F.col(col).asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))
