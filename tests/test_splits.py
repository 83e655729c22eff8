import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from wattlane.operators import sequences as S
from wattlane.plans import sequences as Sq
from wattlane.plans import splits as Pl


@pytest.mark.parametrize("fn,sql", [
    (Pl.slice_series, Pl.SLICE_SERIES_SQL),
    (Pl.ordered_head, Pl.ORDERED_HEAD_SQL),
    (Pl.contiguous_folds, Pl.CONTIGUOUS_FOLDS_SQL),
    (Sq.unpack_sequences, Sq.UNPACK_SEQUENCES_SQL),
], ids=["slice_series", "ordered_head", "contiguous_folds", "unpack_sequences"])
def test_matches_reference_sql(spark, data_dir, duck_con, fn, sql):
    assert_same(fn(spark, data_dir), duck_con, sql)


def test_stratified_balance_and_determinism(spark, data_dir):
    a = Pl.stratified_folds(spark, data_dir)
    counts = a.groupBy("meter", "building_id", "fold").count()
    spread = counts.groupBy("meter", "building_id").agg((F.max("count") - F.min("count")).alias("d"),
                                                        F.count("fold").alias("k"))
    assert spread.where((F.col("d") > 1)).count() == 0
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = Pl.stratified_folds(spark, data_dir)
        assert a.exceptAll(b).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_sample_rows_exact_and_stable(spark, data_dir):
    n = 1000
    a = Pl.sample_rows(spark, data_dir, n=n, seed=7)
    assert a.count() == n
    assert a.select("building_id", "meter", "timestamp").distinct().count() == n
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        assert a.exceptAll(Pl.sample_rows(spark, data_dir, n=n, seed=7)).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    from wattlane.operators import series
    from wattlane.sources import tables
    view = series.series_view(tables.readings(spark, data_dir))
    big = Pl.sample_rows(spark, data_dir, n=10 ** 9)
    assert big.count() == view.count()


def test_pack_example(spark):
    df = spark.createDataFrame([(1, 0, "2016-01-05 03:00:00", 3.0), (1, 0, "2016-01-05 09:00:00", 9.0)],
                               "building_id bigint, meter int, ts string, meter_reading double")
    df = df.withColumn("timestamp", F.to_timestamp_ntz("ts")).drop("ts")
    row = S.pack_sequences(df).first()
    assert (row.year, row.dayofyear) == (2016, 4)
    assert len(row.steps) == 24
    assert all(s.is_pad and s.hour is None and s.meter_reading == 0.0 for s in row.steps[:22])
    assert [(s.is_pad, s.hour, s.meter_reading) for s in row.steps[22:]] == [(False, 3, 3.0), (False, 9, 9.0)]


def test_repeated_holdout_share(spark, data_dir):
    h = Sq.repeated_holdout(spark, data_dir)
    n = Sq.pack_sequences(spark, data_dir).count()
    assert h.count() == 4 * n
    for r in h.groupBy("repeat").agg(F.avg(F.col("is_validation").cast("double")).alias("s")).collect():
        assert abs(r.s - 0.25) < 0.05


def test_score_sequences_constant_model(spark, data_dir):
    class Const:
        def predict(self, hours, meters):
            import numpy as np
            return np.full(hours.shape, 1.5)

    out = S.score_sequences(Sq.packed_requests(spark, data_dir), [Const(), Const()],
                            spark.read.parquet(os.path.join(data_dir, "submission_template.parquet")))
    vals = {round(r.meter_reading, 9) for r in out.collect()}
    import math
    assert vals == {round(math.exp(1.5) - 1, 9)}


def test_score_sequences_query(spark, data_dir, duck_con):
    out = Sq.score_sequences(spark, data_dir)
    n = duck_con.sql("SELECT count(*) FROM submission_template").fetchall()[0][0]
    rows = out.collect()
    assert len(rows) == n and all(r.meter_reading >= 0 for r in rows)


@pytest.mark.parametrize("n", [0, 1, 777, 9_999])
def test_sample_is_the_rows_with_the_smallest_hashes(spark, n):
    from wattlane.operators import series
    rows = spark.range(10_000).select("id", (F.col("id") % 7).alias("other"))
    got = [r.id for r in series.sample_rows(rows, ["id"], n, seed=3).collect()]
    ordered = rows.orderBy(series._uniform_hash(["id"], 3), "id").limit(n)
    assert sorted(got) == sorted(r.id for r in ordered.collect())


def test_sample_holds_when_one_key_repeats(spark):
    from wattlane.operators import series
    rows = spark.range(5000).select(F.when(F.col("id") < 4000, 1).otherwise(F.col("id")).alias("id"))
    for n in (10, 2500, 4900):
        assert series.sample_rows(rows, ["id"], n).count() == n
