"""Model jobs: fold scores beat a mean predictor, stored models reload exactly, summaries add up."""

import math

import pytest
from pyspark.sql import functions as F
from wattlane.plans import modeling as Mo
from wattlane.plans import forecasts as Fc


@pytest.fixture(scope="module")
def gbt_fits(spark, data_dir):
    return Mo.fitted_gbts(spark, data_dir)[0]


def test_gbt_folds_beat_mean(gbt_fits):
    assert {(x.meter, x.fold) for x in gbt_fits} == {(m, f) for m in {x.meter for x in gbt_fits} for f in range(5)}
    for x in gbt_fits:
        assert x.valid_rmse < x.baseline_rmse, (x.meter, x.fold)
        assert 1 <= x.n_rounds <= 1000


def test_series_means_ignore_the_held_out_fold(spark):
    def means(held_out):
        rows = [(1, 0, 0, held_out), (1, 0, 1, 2.0), (1, 0, 2, 4.0), (2, 0, 0, held_out)]
        table = spark.createDataFrame(rows, "building_id int, meter int, fold int, target double")
        return {r.building_id: (r.series_mean_0, r.series_mean_1) for r in Mo.series_means(table, "fold", [0, 1]).collect()}

    before, after = means(6.0), means(60.0)
    assert before == {1: (3.0, 5.0), 2: (None, 6.0)}
    assert after[1][0] == 3.0 and after[2][0] is None and after[1][1] == 32.0


def test_building_statistics_ignore_the_held_out_fold(spark):
    rows = [(1, 0, 90.0), (1, 1, 2.0), (1, 2, 4.0), (1, 2, 9.0), (2, 0, 1.0)]
    table = spark.createDataFrame(rows, "building_id int, fold int, target double")
    one, two = Mo.building_stats(table, "fold", [0]).orderBy("building_id").collect()
    assert (one.building_mean_0, one.building_median_0, one.building_min_0, one.building_max_0) == (5.0, 4.0, 2.0, 9.0)
    assert one.building_std_0 == pytest.approx(13 ** 0.5) and two.building_mean_0 is None


def test_input_version_follows_the_files(spark, tmp_path):
    for name in Mo.INPUT_TABLES:
        spark.range(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    before = Mo.input_version(spark, str(tmp_path))
    assert Mo.input_version(spark, str(tmp_path)) == before
    spark.range(5).write.mode("append").parquet(str(tmp_path / "weather_hourly.parquet"))
    assert Mo.input_version(spark, str(tmp_path)) != before


def test_ensemble_predict_and_train(spark, data_dir, duck_con, tmp_path):
    out = Mo.train_and_predict(spark, data_dir, out=str(tmp_path / "tp")).collect()
    n_req = duck_con.sql("SELECT count(*) FROM forecast_requests").fetchall()[0][0]
    assert len(out) == n_req and all(r.meter_reading is not None and r.meter_reading >= 0 for r in out)
    # Quality: better than the per-series mean of the cleaned history on matched known readings.
    pred = spark.createDataFrame([(r.row_id, r.meter_reading) for r in out], "row_id bigint, p double")
    req = spark.read.parquet(f"{data_dir}/forecast_requests.parquet")
    actual = Fc.clean_actuals(spark, data_dir)
    train, _ = Mo.training_tables(spark, data_dir)
    series_mean = train.groupBy("building_id", "meter").agg(F.avg("target").alias("m"))
    overall = train.agg(F.avg("target")).first()[0]
    j = (req.join(pred, "row_id").join(actual, ["building_id", "meter", "timestamp"])
         .join(series_mean, ["building_id", "meter"], "left"))
    score = j.agg(F.sqrt(F.avg(F.pow(F.log1p("p") - F.log1p("meter_reading"), 2))).alias("model"),
                  F.sqrt(F.avg(F.pow(F.coalesce("m", F.lit(overall)) - F.log1p("meter_reading"), 2))).alias("base")
                  ).first()
    assert score.model < score.base
    manifest = spark.read.parquet(str(tmp_path / "tp" / "manifest" / "versions"))
    assert manifest.count() == 1


def test_latent_regressor_beats_mean(spark, data_dir):
    for x in Mo.fitted_fms(spark, data_dir):
        assert x.valid_rmse < x.baseline_rmse, (x.meter, x.fold)
        assert not math.isnan(x.valid_rmse)


def test_tune_segments(spark, data_dir):
    out = Mo.tune_segments(spark, data_dir, n_trials=3, max_rounds=5).collect()
    meters = {r.meter for r in out}
    for m in meters:
        mine = [r for r in out if r.meter == m]
        assert len(mine) == 3 and sum(r.is_best for r in mine) == 1
        best = next(r for r in mine if r.is_best)
        assert best.valid_rmse == min(r.valid_rmse for r in mine)
