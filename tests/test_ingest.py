import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from wattlane.plans import ingest as I
from wattlane.plans import weather as Wj
from wattlane.sinks import store
from wattlane.sources import delivered, ingest, tables


def test_history_matches_reference_sql(spark, data_dir, duck_con, tmp_path):
    assert_same(I.ingest_history(spark, data_dir, out=str(tmp_path / "h")), duck_con, I.INGEST_HISTORY_SQL)


def test_history_rerun_is_stable(spark, data_dir, tmp_path):
    root = str(tmp_path / "h")
    a = I.ingest_history(spark, data_dir, out=root)
    a_rows = a.collect()
    b = I.ingest_history(spark, data_dir, out=root)
    assert sorted(map(tuple, a_rows), key=repr) == sorted(map(tuple, b.collect()), key=repr)
    assert b.schema["meter"].dataType.simpleString() == "int"


def test_weather_matches_reference_sql(spark, data_dir, duck_con, tmp_path):
    assert_same(I.ingest_weather(spark, data_dir, out=str(tmp_path / "w")), duck_con, Wj.WEATHER_VIEW_SQL)


def test_stage_store_round_trip_and_pruning(spark, data_dir, duck_con, tmp_path):
    root = str(tmp_path / "s")
    first = I.stage_store(spark, data_dir, out=root)
    assert_same(first, duck_con, I.INGEST_HISTORY_SQL)
    again = I.stage_store(spark, data_dir, out=root)
    assert again.count() == first.count()
    plan = again.where(F.col("meter") == 1)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "meter" in plan


def test_quarantine_reasons(spark):
    # Made-up readings with missing keys and an unknown meter code.
    raw = spark.createDataFrame(
        [(1, 0, "2016-01-01 00:00:00", 1.0), (None, 0, "2016-01-01 00:00:00", 1.0),
         (1, None, "2016-01-01 00:00:00", 1.0), (1, 0, None, 1.0), (1, 7, "2016-01-01 00:00:00", None),
         (1, 0, "2016-01-01 00:00:00", 1.0)],
        "building_id bigint, meter int, ts string, meter_reading double")
    raw = raw.withColumn("timestamp", F.to_timestamp_ntz("ts")).drop("ts")
    valid, quarantine = ingest.validate_history(raw)
    assert valid.count() == 2
    assert sorted(r.reason for r in quarantine.collect()) == [
        "missing building_id", "missing meter", "missing timestamp", "unknown meter"]


def test_store_publishes_newest(spark, tmp_path):
    root = str(tmp_path / "v")
    store.store_table(spark.range(3), root)
    store.store_table(spark.range(5), root)
    assert store.read_table(spark, root).count() == 5
    with pytest.raises(FileNotFoundError):
        store.read_table(spark, str(tmp_path / "none"))


def test_empty_history_is_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], tables.SCHEMAS["meter_readings"]).write.parquet(str(tmp_path / "meter_readings.parquet"))
    assert I.ingest_history(spark, str(tmp_path), out=str(tmp_path / "h")).count() == 0


def test_csv_columns_are_found_by_name(spark, tmp_path):
    rows = "site_id,note,building_id,floor_count,primary_use,square_feet,year_built\n3,x,77,,Office,1000,1990\n"
    (tmp_path / "building_meta.csv").write_text(rows)
    got = delivered.read_csv_table(spark, str(tmp_path), "building_meta").first()
    assert (got.site_id, got.building_id, got.square_feet, got.year_built, got.floor_count) == (3, 77, 1000, 1990, None)
    (tmp_path / "submission_template.csv").write_text("row_id\n1\n")
    with pytest.raises(ValueError, match="meter_reading"):
        delivered.read_csv_table(spark, str(tmp_path), "submission_template")
