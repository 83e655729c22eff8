"""Links between similar texts: exact Jaccard verification and connected groups."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlane.llm.words import shingle_sets, text_slices
from wattlane.session import cut_lineage

SHINGLE_WORDS = 5


def list_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """An Arrow list column over one flat array of 64-bit numbers."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))


def text_sets(texts: DataFrame) -> DataFrame:
    """``text_id`` and ``shingles``, the distinct five-word shingle hashes of ``text``."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column(1)):
                values, bounds = shingle_sets(part, SHINGLE_WORDS)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, len(bounds) - 1), list_array(values, bounds)],
                    ["text_id", "shingles"])

    return texts.select("text_id", "text").mapInArrow(sets, "text_id bigint, shingles array<bigint>")


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) whose shingle sets have at least this Jaccard similarity."""
    left = sets.select(F.col("text_id").alias("a"), F.col("shingles").alias("_left"))
    right = sets.select(F.col("text_id").alias("b"), F.col("shingles").alias("_right"))
    both = F.size(F.array_intersect("_left", "_right"))
    either = F.size("_left") + F.size("_right") - both
    # Percent in whole numbers, so that a similarity of exactly the threshold counts.
    return (pairs.join(left, "a").join(right, "b")
            .where((either > 0) & (both * 100 >= either * round(similarity * 100))).select("a", "b"))


def first_partners(members: DataFrame) -> DataFrame:
    """For each text of a bucket, pairs (a, b) with the bucket's first text and with the one before it.

    ``members`` has bucket and text_id. The pairs grow with the members, not with their square.
    """
    order = Window.partitionBy("bucket").orderBy("text_id")
    met = (members.withColumn("_first", F.first("text_id").over(order.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_before", F.lag("text_id").over(order)))
    return (met.select(F.explode(F.array("_first", "_before")).alias("a"), F.col("text_id").alias("b"))
            .where("a != b").distinct())


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable by links (a, b); only linked nodes appear.

    Each round gives every node the smallest root among its neighbours and then
    that root's own root, so the number of rounds grows with the logarithm of
    the longest chain.
    """
    edges = cut_lineage(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct())
    roots = cut_lineage(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("root")))
    while True:
        near = (edges.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("root").alias("near")))
        # A node's old root also learns of the smaller one, which joins whole trees at once.
        told = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("new"))
        told = cut_lineage(told)
        hooks = told.where("new < root").groupBy(F.col("root").alias("node")).agg(F.min("new").alias("hook"))
        own = told.join(hooks, "node", "left").select("node", "root", F.least("new", "hook").alias("new"))
        own = cut_lineage(own)
        jump = own.select(F.col("node").alias("new"), F.col("new").alias("further"))
        after = cut_lineage(own.join(jump, "new", "left").select(
            "node", F.col("root").alias("was"), F.least("new", "further").alias("root")))
        if after.where("root != was").isEmpty():
            return after.select("node", "root")
        roots = after.select("node", "root")


def groups_of(documents: DataFrame, links: DataFrame, name: str) -> DataFrame:
    """doc_id, text_id and ``name``: the smallest doc_id among all documents whose texts are linked.

    ``documents`` has doc_id and text_id; documents with the same text_id belong together.
    """
    first = documents.groupBy("text_id").agg(F.min("doc_id").alias("_first"))
    rooted = cut_lineage(first.join(connected(links).withColumnRenamed("node", "text_id"), "text_id", "left")
                         .withColumn("root", F.coalesce("root", "text_id")))
    least = rooted.groupBy("root").agg(F.min("_first").alias(name), F.count("*").alias("_texts")).where("_texts > 1")
    named = rooted.join(least.drop("_texts"), "root", "left").select("text_id", F.coalesce(name, "_first").alias(name))
    return documents.join(named, "text_id")
