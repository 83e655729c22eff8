"""Modelling jobs: per-meter boosted trees over cross-validation folds, their
summaries and importances, tuning, a second model family, the model store and
the end-to-end train-and-predict job.

Training rows are the cleaned history with the features of
:mod:`wattlane.plans.repair`, written once as a stage table so that every
fit reads a plain Parquet table instead of re-running the feature plan.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlane.operators import blend as B
from wattlane.operators import models as M
from wattlane.operators import series, splits
from wattlane.plans import forecasts, repair
from wattlane.session import dataset_path, scratch_path
from wattlane.sinks import files, store
from wattlane.sources import tables

TARGET = "target"
ROW_KEYS = ["building_id", "meter", "timestamp"]
NUMERIC = ("log_square_feet", "year_built_1900", "age", *repair.TARGET_STATS, "series_mean", "hour", "weekday",
           "dayofyear", "month", "air_temperature", "dew_temperature", "precip_depth_1_hr", "sea_level_pressure",
           "wind_speed", *repair.rolling_columns())
CATEGORICAL = ("site_id", "use_code", "wind_direction", "cloud_coverage", "season")
# Categorical inputs that gap filling can leave between their reported steps are put back on them:
# wind direction is reported in steps of 10 degrees.
CATEGORY_STEPS = {"wind_direction": 10}
GBT_SPEC = M.FeatureSpec(NUMERIC, CATEGORICAL, by_fold=("series_mean",))
# Second model family: categoricals with learned vectors, scaled numerics.
FM_CATEGORICAL = ("building_id", "site_id", "use_code", "meter", "hour", "weekday", "month")
FM_NUMERIC = ("log_square_feet", "age", "air_temperature", "dew_temperature", "wind_speed")
GBT_FOLDS = 5
FM_FOLDS = 4
# Inputs learned from readings; tuned models get each without the fold that they hold out.
LEARNED = ("series_mean", *repair.TARGET_STATS)
FAMILIES = ("boosted_trees", "latent_factors")
INPUT_TABLES = ("meter_readings", "building_meta", "weather_hourly", "forecast_requests")
# Stage tables and fitted models of this application, by (application, data folder, input files, settings):
# the jobs below share one fit instead of refitting the same models.
_FITTED: dict = {}


def _memo(spark: SparkSession, data_dir: str, *parts):
    return (spark.sparkContext.applicationId, data_dir.rstrip("/"), input_version(spark, data_dir), *parts)


def input_version(spark: SparkSession, data_dir: str) -> tuple:
    """Number, size and latest change of the input tables' files; differs once a table is rewritten."""
    files_of_tables = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(
        [f"{data_dir}/{name}.parquet" for name in INPUT_TABLES])
    return tuple(files_of_tables.agg(F.count("*"), F.sum("length"), F.max("modificationTime")).first())


def series_means(rows: DataFrame, fold_col: str, folds) -> DataFrame:
    """Per series, ``series_mean_<fold>``: its mean target over the rows outside each fold."""
    return rows.groupBy("building_id", "meter").agg(
        *[F.avg(F.when(F.col(fold_col) != f, F.col(TARGET))).alias(f"series_mean_{f}") for f in folds])


def building_stats(rows: DataFrame, fold_col: str, folds) -> DataFrame:
    """Per building, ``<statistic>_<fold>``: statistics of its target over the rows outside each fold."""
    columns = []
    for f in folds:
        y = F.when(F.col(fold_col) != f, F.col(TARGET))
        stats = (F.avg(y), F.median(y), F.min(y), F.max(y), F.stddev_samp(y))
        columns += [c.alias(f"{name}_{f}") for name, c in zip(repair.TARGET_STATS, stats)]
    return rows.groupBy("building_id").agg(*columns)


def _prepare(df: DataFrame, keep, by_fold=GBT_SPEC.by_fold) -> DataFrame:
    def category(c: str):
        step = CATEGORY_STEPS.get(c, 1)
        x = F.bround(F.col(c).cast("double") / F.lit(step), 0) * F.lit(step)
        return x.cast("bigint").cast("string").alias(c)

    cats = [category(c) for c in CATEGORICAL]
    numeric = [c for c in NUMERIC if c not in by_fold]
    numeric += [f"{c}_{f}" for c in by_fold for f in range(GBT_FOLDS)]
    nums = [F.coalesce(F.col(c).cast("double"), F.lit(M.MISSING)).alias(c) for c in numeric]
    extra = [F.col(c).cast("string").alias(f"fm_{c}") for c in ("building_id", "meter")]
    return df.select(*keep, *nums, *cats, *extra)


def training_tables(spark: SparkSession, data_dir: str):
    """(training rows with contiguous and stratified folds, request rows), both stored as stage tables."""
    key = _memo(spark, data_dir, "tables")
    if key not in _FITTED:
        _FITTED[key] = _training_tables(spark, data_dir)
    return _FITTED[key]


def _training_tables(spark: SparkSession, data_dir: str):
    root = dataset_path(spark, data_dir, "model_inputs")
    hist, req = repair.build_tables(spark, data_dir)
    hist = hist.where(F.col(TARGET).isNotNull())
    hist = splits.contiguous_folds(hist, "meter", "timestamp", "building_id", GBT_FOLDS)
    hist = hist.withColumnRenamed("fold", "cfold")
    hist = splits.stratified_folds(hist, ["meter", "building_id"], "timestamp", FM_FOLDS, seed=666)
    hist = hist.withColumnRenamed("fold", "sfold")
    means = repair.materialize(series_means(hist, "cfold", range(GBT_FOLDS)), f"{root}/series_means")
    series_key = ["building_id", "meter"]
    train = _prepare(hist.join(means, series_key, "left"), [*ROW_KEYS, TARGET, "cfold", "sfold"])
    reqs = _prepare(req.join(means, series_key, "left"), ["row_id", *ROW_KEYS])
    return (repair.materialize(train, f"{root}/train"), repair.materialize(reqs, f"{root}/requests"))


def tuned_tables(spark: SparkSession, data_dir: str):
    """(training rows with contiguous folds, request rows) with weather in local time, both stored.

    Every input learned from readings has a column per held-out fold, made without that fold's rows.
    """
    root = dataset_path(spark, data_dir, "tuned_inputs")
    hist, req = repair.build_tables(spark, data_dir, local_time=True)
    folds = range(GBT_FOLDS)
    hist = splits.contiguous_folds(hist.where(F.col(TARGET).isNotNull()), "meter", "timestamp", "building_id", GBT_FOLDS)
    hist = repair.materialize(hist, f"{root}/history")
    means = repair.materialize(series_means(hist, "fold", folds), f"{root}/series_means")
    stats = repair.materialize(building_stats(hist, "fold", folds), f"{root}/building_stats")

    def learned(rows: DataFrame, keep) -> DataFrame:
        joined = rows.join(means, ["building_id", "meter"], "left").join(stats, "building_id", "left")
        return _prepare(joined, keep, LEARNED)

    return (repair.materialize(learned(hist, [*ROW_KEYS, TARGET, "fold"]), f"{root}/train"),
            repair.materialize(learned(req, ["row_id", *ROW_KEYS]), f"{root}/requests"))


def _fm_frame(df: DataFrame) -> DataFrame:
    """Rename the string copies of building and meter so the factorization machine indexes them."""
    return df.withColumn("building_id", F.col("fm_building_id")).withColumn("meter_code", F.col("fm_meter"))


def _segments(train: DataFrame) -> list[int]:
    return [r[0] for r in train.select("meter").distinct().orderBy("meter").collect()]


def fitted_gbts(spark, data_dir, settings: M.GbtSettings = M.GbtSettings()):
    """Boosted-tree fold fits per meter and the request rows, fitted once per application."""
    train, reqs = training_tables(spark, data_dir)
    key = _memo(spark, data_dir, "gbt", settings)
    if key not in _FITTED:
        _FITTED[key] = M.fit_fold_gbts(train.withColumnRenamed("cfold", "fold"), GBT_SPEC, TARGET,
                                       _segments(train), range(GBT_FOLDS), settings, parallelism=8)
    return _FITTED[key], reqs


def fit_segment_gbt(spark, data_dir, settings: M.GbtSettings = M.GbtSettings(), out: str | None = None):
    """One boosted-tree model of ln(1 + reading) per meter and contiguous fold; models are stored."""
    fits, _ = fitted_gbts(spark, data_dir, settings)
    root = out or scratch_path(spark, "models")
    manifest = spark.createDataFrame(M.save_models(fits, root, "boosted_trees"), M.MANIFEST_SCHEMA)
    store.store_table(manifest, f"{root}/manifest")
    return M.fits_table(spark, fits)


def cv_summary(spark, data_dir, settings: M.GbtSettings = M.GbtSettings()):
    """Cross-validated RMSE per meter and the unweighted mean over meters."""
    return M.cv_summary(fit_segment_gbt(spark, data_dir, settings))


def feature_importance(spark, data_dir, settings: M.GbtSettings = M.GbtSettings()):
    """Split count per feature in each meter's last fold model, ranked."""
    fits, _ = fitted_gbts(spark, data_dir, settings)
    root = scratch_path(spark, "importance")
    last = {}
    for x in fits:
        if x.meter not in last or x.fold > last[x.meter].fold:
            last[x.meter] = x
    parts = []
    for meter, x in sorted(last.items()):
        loc = f"{root}/meter={meter}"
        x.model.write().save(loc)
        parts.append(M.split_counts(x.model, M.feature_order(GBT_SPEC), loc)
                     .select(F.lit(meter).cast("int").alias("meter"), "feature", "split_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    w = Window.partitionBy("meter").orderBy(F.desc("split_count"), "feature")
    return out.withColumn("rank", F.row_number().over(w).cast("int"))


def select_important(spark, data_dir, min_splits: int = 3):
    """Per meter, the features its models split on more than ``min_splits`` times."""
    imp = feature_importance(spark, data_dir)
    return imp.where(F.col("split_count") > min_splits).select("meter", "feature")


def _scored_requests(fits, reqs) -> DataFrame:
    """row_id and predicted reading, at least 0, of the requests whose meter has models."""
    by_meter: dict = {}
    for x in sorted(fits, key=lambda f: (f.meter, f.fold)):
        by_meter.setdefault(x.meter, []).append(x.model)
    logp = M.ensemble_predict(reqs, by_meter, keep=("row_id",))
    return logp.select("row_id", F.greatest(F.expm1("log_pred"), F.lit(0.0)).alias("meter_reading"))


def ensemble_predict(spark, data_dir, settings: M.GbtSettings = M.GbtSettings()):
    """Requests scored by every fold model of their meter, averaged in log space, in the template."""
    fits, reqs = fitted_gbts(spark, data_dir, settings)
    scored = _scored_requests(fits, reqs).withColumnRenamed("meter_reading", "_p")
    out = tables.template(spark, data_dir).join(scored, "row_id", "left")
    return out.select("row_id", F.greatest(F.coalesce("_p", "meter_reading"), F.lit(0.0)).alias("meter_reading"))


def train_and_predict(spark, data_dir, settings: M.GbtSettings = M.GbtSettings(), out: str | None = None):
    """Clean, featurize, fit five contiguous folds per meter, store models and scores, forecast every request.

    Writes below ``out``: the model files and their manifest, the per-fold
    and cross-validated RMSE, and the forecast CSV ordered by row id. Returns
    one row per request; a request for a meter without history gets the mean
    of the whole cleaned history (in log space).
    """
    root = out or dataset_path(spark, data_dir, "train_and_predict")
    fits, reqs = fitted_gbts(spark, data_dir, settings)
    manifest = spark.createDataFrame(M.save_models(fits, f"{root}/models", "boosted_trees"), M.MANIFEST_SCHEMA)
    store.store_table(manifest, f"{root}/manifest")
    scores = M.fits_table(spark, fits)
    store.store_table(scores, f"{root}/fold_scores")
    store.store_table(M.cv_summary(scores), f"{root}/cv_summary")
    train, _ = training_tables(spark, data_dir)
    usual = math.expm1(train.agg(F.avg(TARGET)).first()[0] or 0.0)
    scored = _scored_requests(fits, reqs)
    forecast = tables.requests(spark, data_dir).select("row_id").join(scored, "row_id", "left").fillna(
        usual, ["meter_reading"])
    return files.write_forecast_csv(forecast, f"{root}/forecast")


def tune_segments(spark, data_dir, n_trials: int = 20, seed: int = 0, sample: int = 100_000,
                  max_rounds: int = 500):
    """Seeded search of boosted-tree settings per meter on a sample, scored on the first contiguous fold."""
    train, _ = training_tables(spark, data_dir)
    picked = series.sample_rows(train.select(*ROW_KEYS), ROW_KEYS, sample, seed)
    rows = train.join(picked, ROW_KEYS, "left_semi").drop("cfold", "sfold")
    rows = splits.contiguous_folds(rows, "meter", "timestamp", "building_id", GBT_FOLDS)
    # The sample has folds of its own, so its series means are made anew without the held-out one.
    means = series_means(rows, "fold", [0]).fillna(M.MISSING)
    rows = rows.drop(*[f"series_mean_{f}" for f in range(GBT_FOLDS)]).join(means, ["building_id", "meter"])
    trials = M.sample_settings(n_trials, seed, max_rounds)
    return M.tune(rows, GBT_SPEC.for_fold(0), TARGET, _segments(train), trials, hold_out=0)


def tuned_training(spark, data_dir, n_trials: int = 20, trial_rounds: int = 500, max_rounds: int = 1000,
                   min_splits: int = 0, out: str | None = None):
    """Per meter and fold, a model with the meter's own best settings and important features.

    Settings come from :func:`tune_segments` and features from
    :func:`select_important`, which here keeps every feature with more than
    ``min_splits`` splits: models that stop after a tree or two split only a few
    times on a series' level, their best input. Weather is in local time. Below
    ``out`` it stores the models, the mean error per meter and over meters, and a
    forecast of every request (the mean of the history for meters without any).
    """
    root = out or dataset_path(spark, data_dir, "tuned_training")
    trials = tune_segments(spark, data_dir, n_trials, max_rounds=trial_rounds)
    best = {r.meter: r.params for r in trials.where("is_best").collect()}
    important: dict = {}
    for r in select_important(spark, data_dir, min_splits).collect():
        important.setdefault(r.meter, set()).add(r.feature)
    train, reqs = tuned_tables(spark, data_dir)
    folds = {r.meter: sorted(r.folds) for r in train.groupBy("meter").agg(F.collect_set("fold").alias("folds")).collect()}
    fits, rows = [], []
    for meter in sorted(folds):
        params = best.get(meter, json.dumps(asdict(M.GbtSettings()), sort_keys=True))
        features = important.get(meter, set(M.feature_order(GBT_SPEC)))
        spec = M.FeatureSpec(tuple(c for c in NUMERIC if c in features), tuple(c for c in CATEGORICAL if c in features), LEARNED)
        settings = replace(M.GbtSettings(**json.loads(params)), max_rounds=max_rounds)
        own = M.fit_fold_gbts(train, spec, TARGET, [meter], folds[meter], settings, parallelism=8)
        fits += own
        rows += [(meter, x.fold, params, sorted(features), x.n_train, x.n_valid, x.valid_rmse) for x in own]
    manifest = M.save_models(fits, f"{root}/models", "tuned_trees")
    store.store_table(spark.createDataFrame(manifest, M.MANIFEST_SCHEMA), f"{root}/manifest")
    store.store_table(M.cv_summary(M.fits_table(spark, fits)), f"{root}/cv_summary")
    usual = math.expm1(train.agg(F.avg(TARGET)).first()[0] or 0.0)
    forecast = tables.requests(spark, data_dir).select("row_id").join(_scored_requests(fits, reqs), "row_id", "left")
    files.write_forecast_csv(forecast.fillna(usual, ["meter_reading"]), f"{root}/forecast")
    return spark.createDataFrame(rows, "meter int, fold int, params string, features array<string>, n_train bigint, "
                                       "n_valid bigint, valid_rmse double")


def fitted_fms(spark, data_dir, settings: M.FmSettings = M.FmSettings()):
    """Factorization-machine fold fits per meter, fitted once per application."""
    train, _ = training_tables(spark, data_dir)
    key = _memo(spark, data_dir, "fm", settings)
    if key not in _FITTED:
        data = _fm_frame(train).withColumnRenamed("sfold", "fold")
        cats = tuple("meter_code" if c == "meter" else c for c in FM_CATEGORICAL)
        _FITTED[key] = M.fit_fold_fms(data, cats, FM_NUMERIC, TARGET, _segments(train), range(FM_FOLDS),
                                      settings, parallelism=8)
    return _FITTED[key]


def fit_latent_regressor(spark, data_dir, settings: M.FmSettings = M.FmSettings(), out: str | None = None):
    """Factorization machines per meter and stratified fold; models are stored."""
    fits = fitted_fms(spark, data_dir, settings)
    root = out or scratch_path(spark, "models")
    manifest = spark.createDataFrame(M.save_models(fits, root, "latent_factors"), M.MANIFEST_SCHEMA)
    store.store_table(manifest, f"{root}/manifest")
    rows = [(x.meter, x.fold, x.n_train, x.n_valid, x.valid_rmse) for x in fits]
    return spark.createDataFrame(rows, "meter int, fold int, n_train bigint, n_valid bigint, valid_rmse double")


def model_store(spark, data_dir, out: str | None = None):
    """Fit both model families, store every model keyed by family, meter and fold; the manifest."""
    root = out or dataset_path(spark, data_dir, "model_store")
    gbts, _ = fitted_gbts(spark, data_dir)
    rows = M.save_models(gbts, root, "boosted_trees") + M.save_models(fitted_fms(spark, data_dir), root,
                                                                      "latent_factors")
    store.store_table(spark.createDataFrame(rows, M.MANIFEST_SCHEMA), f"{root}/manifest")
    return store.read_table(spark, f"{root}/manifest")



def store_families(spark: SparkSession, fits: dict, root: str) -> None:
    """Store every family's models with one manifest, their fold scores and their mean error per meter."""
    manifest, scores, means = [], None, None
    for family, of_family in fits.items():
        manifest += M.save_models(of_family, f"{root}/models", family)
        folds = M.fits_table(spark, of_family)
        mean = M.cv_summary(folds).withColumn("family", F.lit(family))
        folds = folds.withColumn("family", F.lit(family))
        scores = folds if scores is None else scores.unionByName(folds)
        means = mean if means is None else means.unionByName(mean)
    store.store_table(spark.createDataFrame(manifest, M.MANIFEST_SCHEMA), f"{root}/manifest")
    store.store_table(scores, f"{root}/fold_scores")
    store.store_table(means, f"{root}/cv_summary")


def forecast_from_raw(spark, data_dir, n_trials: int = 20, seed: int = 0, out: str | None = None):
    """From the delivered tables to the published forecast, in one job.

    Cleans the history, repairs the weather, trains boosted trees and
    factorization machines per meter, and blends their forecasts with the
    exponent and weights that fit the known readings best (equal weights where
    none are known). ``meter_reading`` is the known reading, else the blend, else
    the template's value, as ``source`` says. Below ``out`` it stores the models,
    their cross-validated errors, the error of each family and of the blend on
    known readings, the chosen blend, and the forecast file.
    """
    root = out or dataset_path(spark, data_dir, "forecast_from_raw")
    gbts, reqs = fitted_gbts(spark, data_dir)
    fits = dict(zip(FAMILIES, (gbts, fitted_fms(spark, data_dir))))
    store_families(spark, fits, root)
    inputs = dict(zip(FAMILIES, (reqs, _fm_frame(reqs))))
    scored = [_scored_requests(fits[m], inputs[m]).withColumn("model", F.lit(m)) for m in FAMILIES]
    requests, actuals = tables.requests(spark, data_dir), forecasts.clean_actuals(spark, data_dir)
    aligned = repair.materialize(B.align_predictions(requests, scored[0].unionByName(scored[1]), FAMILIES),
                                 f"{root}/family_forecasts")

    known = B.join_actuals(actuals, aligned, FAMILIES)
    chosen = repair.materialize(B.fit_blend(known, FAMILIES, B.blend_candidates(len(FAMILIES), n_trials, seed)),
                                f"{root}/blend_params").first()
    weights, p = [chosen[f"w_{m}"] for m in FAMILIES], chosen["p"]
    if p is None:
        weights, p = [1 / len(FAMILIES)] * len(FAMILIES), 1.0
    blended = B.blend(aligned, FAMILIES, weights, p).select("row_id", F.col("meter_reading").alias("forecast"))
    store.store_table(B.error_metrics(known.join(blended.withColumnRenamed("forecast", B.pred_col("blend")), "row_id", "left"),
                                      [*FAMILIES, "blend"]), f"{root}/errors")

    true_values = requests.join(actuals, ROW_KEYS).select("row_id", F.col("meter_reading").alias("_known"))
    rows = tables.template(spark, data_dir).join(blended, "row_id", "left").join(true_values, "row_id", "left")
    source = F.when(F.col("_known").isNotNull(), "known").when(F.col("forecast").isNotNull(), "blend").otherwise("template")
    final = repair.materialize(rows.select("row_id", "forecast", F.coalesce("_known", "forecast", "meter_reading").alias(
        "meter_reading"), source.alias("source")), f"{root}/rows")
    files.write_forecast_csv(final, f"{root}/forecast")
    return final
