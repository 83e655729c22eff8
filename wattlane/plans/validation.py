"""Checks that the delivered tables fit together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane import presets as P
from wattlane.sources import tables

METERS = list(P.METERS)


def _checked(rows: DataFrame, table: str, checks: dict) -> DataFrame:
    """One row per check: how many rows the table has and how many fail. ``rows`` is grouped, ``_n`` counts its rows."""
    totals = rows.agg(F.sum("_n").alias("n"), *[F.sum(F.when(bad, F.col("_n"))).alias(name) for name, bad in checks.items()])
    return totals.select(F.lit(table).alias("table_name"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("check_name"), F.coalesce("n", F.lit(0)).alias("n_rows"),
                 F.coalesce(name, F.lit(0)).alias("n_violations")) for name in checks])))


def _missing(rows: DataFrame, key: str, others: DataFrame, check: str, table: str) -> DataFrame:
    """Rows whose ``key`` does not occur among ``others``; both sides are reduced to one row per key first."""
    known = others.select(key).distinct().withColumn("_known", F.lit(True))
    counted = rows.groupBy(key).agg(F.count("*").alias("_n")).join(known, key, "left")
    return _checked(counted, table, {check: F.col("_known").isNull()})


def validate_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and check: rows, and rows that hold an unknown meter code or refer to something that does not exist.

    Every check has its row, also when nothing is wrong or a table is empty.
    """
    read = {name: tables.read_table(spark, data_dir, name) for name in tables.SCHEMAS}
    buildings = read["building_meta"].select("building_id").distinct().withColumn("_known", F.lit(True))
    parts = []
    for name in ("meter_readings", "known_readings", "forecast_requests"):
        series = read[name].groupBy("building_id", "meter").agg(F.count("*").alias("_n"))
        parts.append(_checked(series.join(buildings, "building_id", "left"), name, {
            "unknown_meter": ~F.col("meter").isin(METERS), "unknown_building": F.col("_known").isNull()}))
    parts += [
        _missing(read["building_meta"], "site_id", read["weather_hourly"], "no_weather", "building_meta"),
        _missing(read["forecast_requests"], "row_id", read["submission_template"], "not_in_template", "forecast_requests"),
        _missing(read["submission_template"], "row_id", read["forecast_requests"], "not_requested", "submission_template"),
        _missing(read["model_predictions"], "row_id", read["forecast_requests"], "not_requested", "model_predictions"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def require_known_meters(readings: DataFrame) -> None:
    """Raise a ValueError that names all meter codes of ``readings`` no cleaning rule knows."""
    unknown = readings.where(~F.col("meter").isin(METERS)).groupBy("meter").count().orderBy("meter").collect()
    if unknown:
        found = ", ".join(f"{row['meter']} ({row['count']} rows)" for row in unknown)
        raise ValueError(f"Unknown meter codes: {found}; known are {', '.join(map(str, METERS))}")


# ---------------------------------------------------------------- reference SQL

VALIDATE_INPUTS_SQL = "\nUNION ALL ".join(
    [f"""SELECT '{t}' AS table_name, '{check}' AS check_name, count(*) AS n_rows, count_if({bad}) AS n_violations FROM {t}"""
     for t in ("meter_readings", "known_readings", "forecast_requests")
     for check, bad in (("unknown_meter", "meter NOT IN (0, 1, 2, 3)"),
                        ("unknown_building", "building_id NOT IN (SELECT building_id FROM building_meta)"))]
    + [f"SELECT '{t}', '{check}', count(*), count_if({key} NOT IN (SELECT {key} FROM {other})) FROM {t}"
       for t, check, key, other in (("building_meta", "no_weather", "site_id", "weather_hourly"),
                                    ("forecast_requests", "not_in_template", "row_id", "submission_template"),
                                    ("submission_template", "not_requested", "row_id", "forecast_requests"),
                                    ("model_predictions", "not_requested", "row_id", "forecast_requests"))])
