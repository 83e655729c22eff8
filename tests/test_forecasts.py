import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from wattlane.operators import blend as B
from wattlane.plans import forecasts as Fc
from wattlane.sinks import store
from wattlane.sources import tables

CASES = [
    (Fc.clean_actuals, Fc.CLEAN_ACTUALS_SQL),
    (Fc.clip_negative, Fc.CLIP_NEGATIVE_SQL),
    (Fc.prediction_ingest, Fc.PREDICTION_INGEST_SQL),
    (Fc.align_predictions, Fc.ALIGN_PREDICTIONS_SQL),
    (Fc.join_actuals, Fc.JOIN_ACTUALS_SQL),
    (Fc.error_metrics, Fc.ERROR_METRICS_SQL),
    (Fc.blend_predictions, Fc.BLEND_PREDICTIONS_SQL),
    (Fc.fill_template, Fc.FILL_TEMPLATE_SQL),
    (Fc.publish_forecast, Fc.PUBLISH_FORECAST_SQL),
    (Fc.prediction_export, Fc.PUBLISH_FORECAST_SQL),
    (Fc.override_with_actuals, Fc.OVERRIDE_WITH_ACTUALS_SQL),
    (Fc.experiment_log, Fc.EXPERIMENT_LOG_SQL),
    (Fc.forecast_accuracy_by_segment, Fc.FORECAST_ACCURACY_SQL),
    (Fc.prediction_density, Fc.PREDICTION_DENSITY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, data_dir, duck_con, fn, sql):
    assert_same(fn(spark, data_dir), duck_con, sql)


def test_generalized_mean_examples(spark):
    df = spark.createDataFrame([(1.0, 7.0)], "a double, b double")
    xs = [F.col("a"), F.col("b")]
    got = df.select(*[B.generalized_mean(xs, (0.5, 0.5), p).alias(f"p{i}")
                      for i, p in enumerate((1.0, 2.0, 0.0, -1.0))]).first()
    assert got[0] == pytest.approx(4.0)
    assert got[1] == pytest.approx(5.0)
    assert got[2] == pytest.approx(3.0)
    assert got[3] == pytest.approx(1.75)


def test_fit_blend_beats_single_models(spark, data_dir):
    fit = Fc.fit_blend(spark, data_dir).first()
    assert abs(fit.w_boosted_trees + fit.w_embedding_net + fit.w_sequence_net - 1) < 1e-9
    joined = Fc.joined_actuals(spark, data_dir)
    full = joined.where(F.col("row_id").isNotNull() & F.col("pred_boosted_trees").isNotNull()
                        & F.col("pred_embedding_net").isNotNull() & F.col("pred_sequence_net").isNotNull())
    assert full.count() == fit.n_rows
    for m in Fc.MODELS:
        single = full.select(F.sqrt(F.avg(F.pow(F.log1p(F.col(f"pred_{m}")) - F.log1p("actual"), 2)))).first()[0]
        assert fit.rmse <= single + 1e-12
    weights = [fit.w_boosted_trees, fit.w_embedding_net, fit.w_sequence_net]
    xs = [F.log1p(F.col(f"pred_{m}")) for m in Fc.MODELS]
    again = full.select(F.sqrt(F.avg(F.pow(B.generalized_mean(xs, weights, fit.p) - F.log1p("actual"), 2)))).first()[0]
    assert again == pytest.approx(fit.rmse, rel=1e-9)


def test_blend_and_publish(spark, data_dir, duck_con, tmp_path):
    out = Fc.blend_and_publish(spark, data_dir, out=str(tmp_path / "bp"))
    rows = out.collect()
    n_template = duck_con.sql("SELECT count(*) FROM submission_template").fetchall()[0][0]
    assert len(rows) == n_template
    assert len({r.row_id for r in rows}) == n_template
    assert all(r.meter_reading is not None and r.meter_reading >= 0 for r in rows)
    folder = store.current_path(spark, str(tmp_path / "bp" / "forecast"))
    parts = sorted(p for p in os.listdir(folder) if p.startswith("part-"))
    ids = [i for p in parts for i in pd.read_csv(os.path.join(folder, p))["row_id"]]
    assert len(ids) == n_template and ids == sorted(ids)
    params = store.read_table(spark, str(tmp_path / "bp" / "blend_params")).first()
    scores = store.read_table(spark, str(tmp_path / "bp" / "model_scores")).collect()
    assert params.rmse <= min(s.rmsle for s in scores) * 1.01 + 1e-12


def test_experiment_log_appends(spark, data_dir, tmp_path):
    log = str(tmp_path / "log")
    a = Fc.experiment_log(spark, data_dir, log_path=log).count()
    b = Fc.experiment_log(spark, data_dir, log_path=log).count()
    assert a == b == 3
    assert spark.read.parquet(log).count() == 6


def test_ingest_quarantine(spark):
    # Made-up forecast rows: an unknown model, an unknown row id and a repeated row.
    raw = spark.createDataFrame(
        [(1, "boosted_trees", 1.0, "f", 0), (1, "boosted_trees", 2.0, "f", 1), (2, "mystery", 3.0, "f", 2),
         (9, "sequence_net", 4.0, "f", 3), (2, "embedding_net", None, "f", 4)],
        "row_id bigint, model string, meter_reading double, _file string, _pos bigint")
    template = spark.createDataFrame([(1, 0.0), (2, 0.0)], "row_id bigint, meter_reading double")
    valid, quarantine = Fc.ingest_predictions(raw, template)
    assert sorted(tuple(r) for r in valid.collect()) == [(1, "boosted_trees", 1.0), (2, "embedding_net", None)]
    reasons = sorted(r.reason for r in quarantine.collect())
    assert reasons == ["repeated row", "unknown model", "unknown row_id"]
    cov = {r.model: r.n_missing for r in Fc.template_coverage(valid, template).collect()}
    assert cov == {"boosted_trees": 1, "embedding_net": 1, "sequence_net": 2}


def test_blend_is_fitted_without_the_site_it_is_scored_at(spark, data_dir):
    """Errors follow from the returned blend, and a site's own readings don't change its B."""
    sites = tables.buildings(spark, data_dir).select("building_id", "site_id")
    joined = Fc.joined_actuals(spark, data_dir).join(sites, "building_id").cache()
    candidates = B.blend_candidates(3)
    found = {r.site_id: r for r in Fc.blend_transfer(spark, data_dir).collect()}
    assert len(found) > 1 and len({r.n_fit + r.n_held for r in found.values()}) == 1
    for site, r in found.items():
        weights = [r[f"w_{m}"] for m in Fc.MODELS]
        assert -2 <= r.p <= 2 and min(weights) >= 0 and sum(weights) == pytest.approx(1)
        same = [B.BlendCandidate(r.p, tuple(weights))]
        assert B.fit_blend(joined.where(F.col("site_id") == site), Fc.MODELS, same).first().rmse == pytest.approx(r.error_blend)
        best = B.fit_blend(joined.where(F.col("site_id") != site), Fc.MODELS, candidates).first()
        assert (best.p, best.n_rows) == (r.p, r.n_fit)
    site = min(found)
    changed = joined.withColumn("actual", F.when(F.col("site_id") == site, F.col("actual") * 9 + 5).otherwise(F.col("actual")))
    again = {r.site_id: r for r in B.fit_without_each(changed, Fc.MODELS, candidates, "site_id").collect()}[site]
    assert again.p == found[site].p and again.error_blend != found[site].error_blend
    joined.unpersist()
