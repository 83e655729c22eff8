"""Declared schemas and typed readers for the input tables.

Every reader applies a declared schema (no inference) and turns NaN into SQL
NULL, so that averages and thresholds never see NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wattlane.presets import WEATHER_MEASURES

TS = T.TimestampNTZType()

METER_READINGS = T.StructType([
    T.StructField("building_id", T.LongType()),
    T.StructField("meter", T.IntegerType()),
    T.StructField("timestamp", TS),
    T.StructField("meter_reading", T.DoubleType()),
])

BUILDING_META = T.StructType([
    T.StructField("building_id", T.LongType()),
    T.StructField("site_id", T.IntegerType()),
    T.StructField("primary_use", T.StringType()),
    T.StructField("square_feet", T.LongType()),
    T.StructField("year_built", T.IntegerType()),
    T.StructField("floor_count", T.IntegerType()),
])

WEATHER_HOURLY = T.StructType(
    [T.StructField("site_id", T.IntegerType()), T.StructField("timestamp", TS)]
    + [T.StructField(c, T.DoubleType()) for c in WEATHER_MEASURES]
)

FORECAST_REQUESTS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("building_id", T.LongType()),
    T.StructField("meter", T.IntegerType()),
    T.StructField("timestamp", TS),
])

SUBMISSION_TEMPLATE = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("meter_reading", T.DoubleType()),
])

MODEL_PREDICTIONS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("meter_reading", T.DoubleType()),
])

KNOWN_READINGS = METER_READINGS

SCHEMAS = {
    "meter_readings": METER_READINGS,
    "building_meta": BUILDING_META,
    "weather_hourly": WEATHER_HOURLY,
    "forecast_requests": FORECAST_REQUESTS,
    "submission_template": SUBMISSION_TEMPLATE,
    "model_predictions": MODEL_PREDICTIONS,
    "known_readings": KNOWN_READINGS,
}

WEATHER_VIEW = T.StructType(
    [T.StructField("site_id", T.IntegerType()), T.StructField("ts", TS)]
    + [T.StructField(c, T.DoubleType()) for c in WEATHER_MEASURES]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating column."""
    cols = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(F.nanvl(F.col(field.name), F.lit(None).cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, data_dir: str, name: str, with_order: bool = False) -> DataFrame:
    """Read one input table with its declared schema; NaN becomes NULL.

    ``with_order`` adds ``_file`` and ``_pos``, the source file and row index,
    which together give the arrival order of the rows independently of how
    the scan is split into partitions.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    if with_order:
        df = df.select("*", F.col("_metadata.file_path").alias("_file"),
                       F.col("_metadata.row_index").alias("_pos"))
    return nan_to_null(df)


def readings(spark, data_dir):
    return read_table(spark, data_dir, "meter_readings")


def buildings(spark, data_dir):
    return read_table(spark, data_dir, "building_meta")


def weather_raw(spark, data_dir, with_order=False):
    return read_table(spark, data_dir, "weather_hourly", with_order=with_order)


def requests(spark, data_dir):
    return read_table(spark, data_dir, "forecast_requests")


def template(spark, data_dir):
    return read_table(spark, data_dir, "submission_template")


def predictions(spark, data_dir):
    return read_table(spark, data_dir, "model_predictions")


def known_readings(spark, data_dir):
    return read_table(spark, data_dir, "known_readings")
