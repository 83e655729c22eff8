"""Nearest neighbours among numeric shapes, exact, in blocks of bounded size.

Shapes are laid out in blocks of similar ones. Each block is first searched
for its own members' neighbours, which bounds how far away a closer one can
be; a shape then visits only those other blocks whose value ranges come that
near. A task holds two blocks at a time, and only the ``k`` closest leave it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattlane.operators import joins
from wattlane.session import cut_lineage

DIGITS = 6


def closest(queries: pd.DataFrame, members: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` members closest to every query (id, other_id, distance); equal distances by smaller id."""
    a, b = np.stack(queries["shape"]), np.stack(members["shape"])
    squares = np.zeros((len(a), len(b)))
    for i in range(a.shape[1]):
        squares += (a[:, i, None] - b[None, :, i]) ** 2
    distance = np.round(np.sqrt(squares), DIGITS)
    ids, others = queries["id"].to_numpy(), members["id"].to_numpy()
    distance[ids[:, None] == others[None, :]] = np.inf
    order = np.lexsort((np.broadcast_to(others, distance.shape), distance))[:, :k]
    found = pd.DataFrame({"id": np.repeat(ids, order.shape[1]), "other_id": others[order].ravel(),
                          "distance": np.take_along_axis(distance, order, axis=1).ravel()})
    return found[np.isfinite(found["distance"])]


def _distance_to_block(shape: str, low: str, high: str) -> Column:
    """Least distance from a shape to any point within a block's ranges."""
    outside = F.zip_with(F.zip_with(low, shape, lambda lo, x: F.greatest(lo - x, F.lit(0.0))),
                         F.zip_with(shape, high, lambda x, hi: F.greatest(x - hi, F.lit(0.0))), lambda a, b: a + b)
    return F.sqrt(F.aggregate(outside, F.lit(0.0), lambda total, d: total + d * d))


def nearest_shapes(shapes: DataFrame, group: str, size: int, k: int, block_rows: int = 1000) -> DataFrame:
    """For every row the ``k`` nearest rows of its group: (group, id, rank, other_id, distance).

    ``shapes`` holds ``group``, a unique ``id`` within it and ``shape``, an array
    of ``size`` doubles. Distances are Euclidean, rounded to six decimals; rows
    of a group with fewer than ``k`` others get all of them.
    """
    stored = cut_lineage(shapes.select(group, "id", "shape"))
    n_blocks = max(1, -(-stored.count() // block_rows))
    peak = F.array_position("shape", F.array_max("shape"))
    placed = cut_lineage(stored.repartitionByRange(n_blocks, group, peak, F.array_max("shape"), "id")
                         .withColumn("block", F.spark_partition_id()))
    kind = placed.schema[group].dataType.simpleString()
    found_schema = f"{group} {kind}, id bigint, other_id bigint, distance double"

    def within(key, rows):
        return closest(rows, rows, k).assign(**{group: key[0]})[[group, "id", "other_id", "distance"]]

    def between(key, queries, members):
        if queries.empty or members.empty:
            return pd.DataFrame({group: [], "id": [], "other_id": [], "distance": []})
        return closest(queries, members, k).assign(**{group: key[0]})[[group, "id", "other_id", "distance"]]

    own = cut_lineage(placed.groupBy(group, "block").applyInPandas(within, found_schema))
    reach = own.groupBy(group, "id").agg(F.when(F.count("*") >= k, F.max("distance")).alias("reach"))
    ranges = placed.groupBy(group, F.col("block").alias("other_block")).agg(
        F.array(*[F.min(F.get("shape", F.lit(i))) for i in range(size)]).alias("low"),
        F.array(*[F.max(F.get("shape", F.lit(i))) for i in range(size)]).alias("high"))
    near = F.col("reach").isNull() | (_distance_to_block("shape", "low", "high") <= F.col("reach") + 10.0 ** -DIGITS)
    visits = cut_lineage(placed.join(reach, [group, "id"], "left").join(joins.bounded_side(ranges), group)
                         .where((F.col("block") != F.col("other_block")) & near)
                         .select(group, "block", "other_block", "id", "shape"))
    pair = [group, "block", "other_block"]
    visited = visits.select(*pair).distinct().join(placed.withColumnRenamed("block", "other_block"), [group, "other_block"])
    members = visited.select(group, "other_block", "block", "id", "shape").toDF("_group", "_to", "_from", "id", "shape")
    others = visits.groupBy(*pair).cogroup(members.groupBy("_group", "_from", "_to")).applyInPandas(between, found_schema)
    order = Window.partitionBy(group, "id").orderBy("distance", "other_id")
    ranked = own.unionByName(others).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(group, "id", "rank", "other_id", "distance")
