"""Uniform random shuffle of a table into shards of exact, nearly equal row counts.

How many rows each source partition sends to each shard is drawn first: one row
of a communication matrix per partition, from the multivariate hypergeometric
law, so that every shard's total is exact and every assignment of rows is
equally likely. Each partition then permutes its rows and deals them out by its
row of the matrix, and each shard permutes what it has received.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlane.session import cut_lineage

SHARDS = 8
SEED = 20
_ROW_BITS = 33  # monotonically_increasing_id: partition above, row number below


def communication_matrix(sizes: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Rows sent by each source partition (line) to each shard (column).

    Shard totals differ by at most one row; lines add up to ``sizes``.
    """
    rng, total = np.random.default_rng(seed), int(sizes.sum())
    room = np.full(shards, total // shards) + (np.arange(shards) < total % shards)
    matrix = np.zeros((len(sizes), shards), np.int64)
    for line, size in zip(matrix, sizes.tolist()):
        rest = int(room.sum())
        # One shard at a time: the count is hypergeometric given what is left.
        for shard, places in enumerate(room.tolist()):
            rest -= places
            line[shard] = _draw(rng, places, rest, size)
            size -= line[shard]
        room -= line
    return matrix


def _draw(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """A hypergeometric count; numpy draws up to 10**9 rows, and the normal law serves beyond."""
    if sample == 0 or good == 0:
        return 0
    if bad == 0:
        return sample
    if good + bad < 10**9:
        return int(rng.hypergeometric(good, bad, sample))
    total = good + bad
    spread = sample * good / total * (bad / total) * (total - sample) / (total - 1)
    drawn = round(rng.normal(sample * good / total, spread ** 0.5))
    return int(min(max(drawn, 0, sample - bad), good, sample))


def shuffle_into_shards(table: DataFrame, shards: int = SHARDS, seed: int = SEED) -> DataFrame:
    """All rows of ``table`` with ``shard`` (from 0) and ``slot``, the place in the shard (gapless from 0).

    Shard sizes differ by at most one row. Every row counts, equal rows too;
    nulls and long texts need no care, as no value is looked at. An empty table
    gives an empty result. Columns of the input named like the new ones are
    replaced.
    """
    spark = table.sparkSession
    groups = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")) // shards)
    kept = [c for c in table.columns if c.lower() not in ("shard", "slot", "_row")]
    # Stored with row numbers: a task that runs again deals out the same rows in the same way.
    stored = cut_lineage(table.select(*kept, F.monotonically_increasing_id().alias("_row")))
    source = F.shiftright("_row", _ROW_BITS)
    sizes = dict(stored.groupBy(source.alias("source")).count().collect())
    sources = np.array(sorted(sizes), np.int64)
    counts = np.array([sizes[s] for s in sources.tolist()], np.int64)
    upto = np.cumsum(communication_matrix(counts, shards, seed), axis=1)

    @F.pandas_udf("int")
    def deal(rows: pd.Series) -> pd.Series:
        ids = rows.to_numpy()
        origin, place = ids >> _ROW_BITS, ids & ((1 << _ROW_BITS) - 1)
        shard = np.zeros(len(ids), np.int32)
        for one in np.unique(origin):
            line = int(np.searchsorted(sources, one))
            mine = origin == one
            order = np.random.default_rng([seed, int(one)]).permutation(counts[line])
            shard[mine] = np.searchsorted(upto[line], order[place[mine]], "right")
        return pd.Series(shard)

    # A shard's own permutation: rows ordered by a random number, in groups that
    # are its leading part, so that no task has to sort a whole shard.
    draw = F.xxhash64(F.lit(seed), "_row")
    dealt = stored.withColumn("shard", deal("_row")).withColumn("_draw", draw)
    dealt = dealt.withColumn("_group", F.pmod("_draw", F.lit(groups)).cast("int"))
    filled = cut_lineage(dealt.groupBy("shard", "_group").agg(F.count("*").alias("_n")))
    before = Window.partitionBy("shard").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    earlier = filled.select("shard", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    order = Window.partitionBy("shard", "_group").orderBy("_draw", "_row")
    return (dealt.join(earlier, ["shard", "_group"])
            .withColumn("slot", F.col("_earlier") + F.row_number().over(order) - 1)
            .select(*kept, "shard", "slot"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled into eight shards whose row counts differ by at most one."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return shuffle_into_shards(documents).select(
        "doc_id", (F.octet_length(data).cast("bigint") + 1).alias("size"), F.crc32(data).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
