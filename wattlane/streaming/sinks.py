"""A committed batch log: the exactly-once sink behind every streaming job.

Each micro-batch writes its rows to a fresh attempt folder and then appends
a commit marker (batch id, attempt). A batch that is executed again after a
failure finds its marker and writes nothing; an attempt without a marker is
never read. Readers therefore see every batch exactly once, without any
file being deleted or overwritten. Upserts are resolved on read: the row of
the latest batch wins for each key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())])


class BatchLog:
    """Append-only, exactly-once log of micro-batch outputs below ``root``."""

    def __init__(self, root: str, schema: T.StructType):
        self.root = root.rstrip("/")
        self.schema = schema

    def _commits(self, spark: SparkSession) -> DataFrame:
        try:
            return spark.read.schema(COMMITS_SCHEMA).parquet(f"{self.root}/commits")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return spark.createDataFrame([], COMMITS_SCHEMA)
            raise

    def write(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch callback: write the batch once, then commit it."""
        spark = batch.sparkSession
        if self._commits(spark).where(F.col("batch_id") == batch_id).limit(1).count():
            return
        attempt = uuid.uuid4().hex
        batch.select(*[f.name for f in self.schema.fields]).write.mode("errorifexists").parquet(
            f"{self.root}/data/batch_id={batch_id}/attempt={attempt}")
        marker = spark.createDataFrame([(int(batch_id), attempt)], COMMITS_SCHEMA)
        marker.coalesce(1).write.mode("append").parquet(f"{self.root}/commits")

    def read(self, spark: SparkSession) -> DataFrame:
        """All committed rows with their ``batch_id``."""
        commits = self._commits(spark)
        full = T.StructType([*self.schema.fields, *COMMITS_SCHEMA.fields])
        try:
            data = spark.read.schema(full).parquet(f"{self.root}/data")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return spark.createDataFrame([], full)
            raise
        first = commits.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
        return data.join(first, ["batch_id", "attempt"], "left_semi")


def latest_by_key(log_rows: DataFrame, keys, order: str = "batch_id") -> DataFrame:
    """One row per key: the one written by the latest batch (an upsert resolved on read)."""
    keys = list(keys)
    values = [c for c in log_rows.columns if c not in keys and c not in (order, "attempt")]
    picked = log_rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(order)).alias("_v"))
    return picked.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def run_available(stream_writer, checkpoint: str):
    """Start a query that processes everything available now, wait for it and return it."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
