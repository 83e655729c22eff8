"""Versioned stage tables: write a full copy, then publish it with a marker.

A store is a folder holding ``data/<version>/`` copies and a ``versions/``
table of one-row markers. A copy becomes visible only when its marker is
committed, after every data file is in place, so a reader never sees a
half-written copy and a failed or repeated run never mixes two copies.
Readers take the newest marker. Nothing is deleted: older copies stay
until an operator's retention policy removes them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _new_version() -> str:
    seconds, rest = divmod(time.time_ns(), 10**9)
    return f"{time.strftime('%Y%m%d%H%M%S', time.gmtime(seconds))}-{rest:09d}-{uuid.uuid4().hex[:8]}"


def store_table(df: DataFrame, root: str, partition_by=(), fmt: str = "parquet", options=None) -> str:
    """Write ``df`` as a new version below ``root`` and publish it; returns the version."""
    version = _new_version()
    writer = df.write.mode("errorifexists").format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(f"{root}/data/{version}")
    marker = df.sparkSession.createDataFrame([(version, list(partition_by), fmt)],
                                             "version string, partition_by array<string>, format string")
    marker.coalesce(1).write.mode("append").parquet(f"{root}/versions")
    return version


def current_version(spark: SparkSession, root: str):
    """The newest published version's marker row, or None."""
    try:
        markers = spark.read.parquet(f"{root}/versions")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return markers.orderBy(F.desc("version")).first()


def current_path(spark: SparkSession, root: str) -> str:
    """The folder of the newest published copy."""
    marker = current_version(spark, root)
    if marker is None:
        raise FileNotFoundError(f"no published copy below {root}")
    return f"{root}/data/{marker['version']}"


def read_table(spark: SparkSession, root: str, schema=None, options=None, version: str | None = None) -> DataFrame:
    """The newest published copy, or the given ``version``; partition columns are read from the folder names.

    Jobs that return what they have stored pass the version they wrote, so that
    another run's copy is never read instead. With ``schema``, a copy without
    rows reads as an empty table.
    """
    marker = current_version(spark, root) if version is None else (
        spark.read.parquet(f"{root}/versions").where(F.col("version") == version).first())
    if marker is None:
        raise FileNotFoundError(f"no published copy below {root}")
    reader = spark.read.format(marker["format"]).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{root}/data/{marker['version']}")
