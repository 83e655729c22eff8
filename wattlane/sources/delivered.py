"""Readers for tables delivered as headered CSV files.

Each table is read with its declared schema (no inference); timestamps are
parsed as zone-less values, and NaN (written as text) becomes NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wattlane.sources.tables import SCHEMAS, nan_to_null

DELIVERED_TABLES = ("meter_readings", "weather_hourly", "forecast_requests", "building_meta",
                    "submission_template")


def read_csv_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One delivered table, ``<folder>/<name>.csv`` (a file or a folder of parts).

    Columns are found by their names in the header, in any order; a missing one
    raises ValueError, further ones are left out.
    """
    path, declared = f"{folder.rstrip('/')}/{name}.csv", SCHEMAS[name]
    header = spark.read.option("header", True).csv(path).columns
    if missing := [c for c in declared.names if c not in header]:
        raise ValueError(f"{path} has no column {', '.join(missing)}")
    schema = T.StructType([declared[c] if c in declared.names else T.StructField(c, T.StringType()) for c in header])
    df = (spark.read.schema(schema).option("header", True).option("mode", "FAILFAST")
          .option("timestampNTZFormat", "yyyy-MM-dd[ ]['T']HH:mm:ss[.SSSSSS]").csv(path))
    return nan_to_null(df.select(*declared.names))


def read_csv_tables(spark: SparkSession, folder: str, names=DELIVERED_TABLES) -> dict[str, DataFrame]:
    """The delivered tables by name."""
    return {n: read_csv_table(spark, folder, n) for n in names}
