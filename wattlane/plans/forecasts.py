"""Forecast jobs: true-reading cleanup, forecast ingest and alignment, scoring,
generalized-mean blending, template filling, overrides and publishing."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlane import presets as P
from wattlane.functions.scalar import clip_negative as clip
from wattlane.operators import blend as B
from wattlane.operators import ranks
from wattlane.session import named_path, scratch_path
from wattlane.sinks import files, store
from wattlane.sources import tables

MODELS = list(P.MODEL_NAMES)
KEYS = ["building_id", "meter", "timestamp"]
DEFAULT_WEIGHTS = (0.5, 0.3, 0.2)


def clean_actuals_of(known: DataFrame, bad_building: int = P.BAD_ACTUALS_BUILDING,
                     years=P.ACTUAL_YEARS) -> DataFrame:
    """Known readings without the bad building, inside the kept years, nulls and negatives at 0,
    one row per key holding the largest cleaned reading."""
    kept = known.where((F.col("building_id") != bad_building) & F.year("timestamp").isin(*years))
    cleaned = F.coalesce(clip("meter_reading"), F.lit(0.0))
    return kept.groupBy(*KEYS).agg(F.max(cleaned).alias("meter_reading"))


def clean_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published true readings prepared for scoring and overriding."""
    return clean_actuals_of(tables.known_readings(spark, data_dir))


def clip_negative(spark, data_dir):
    """Every forecast with negative values set to 0; nulls stay null."""
    p = tables.predictions(spark, data_dir)
    return p.select("row_id", "model", clip("meter_reading").alias("meter_reading"))


def ingest_predictions(raw: DataFrame, template: DataFrame, models=MODELS):
    """Split forecast rows into valid rows and a quarantine with a reason.

    ``raw`` carries ``_file`` and ``_pos`` (arrival order). A row is
    quarantined when its model is unknown, its row_id is not in the
    template, or it repeats an earlier (row_id, model) row. Returns
    ``(valid, quarantine)``; together they hold every input row once.
    """
    known_ids = template.select("row_id", F.lit(True).alias("_in_template"))
    # Paths are long and would be sorted with every row, so each file gets a number in their order.
    paths = raw.select("_file").distinct().withColumn("_file_no", F.row_number().over(Window.orderBy("_file")))
    numbered = raw.join(F.broadcast(paths), "_file", "left").drop("_file")
    j = numbered.join(known_ids, "row_id", "left")
    w = Window.partitionBy("row_id").orderBy("model", "_file_no", "_pos")
    j = j.withColumn("_repeat", F.coalesce(F.lag("model").over(w) == F.col("model"), F.lit(False)))
    reason = (F.when(~F.col("model").isin(*models) | F.col("model").isNull(), F.lit("unknown model"))
              .when(F.col("_in_template").isNull(), F.lit("unknown row_id"))
              .when(F.col("_repeat"), F.lit("repeated row")))
    tagged = j.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).select("row_id", "model", "meter_reading")
    quarantine = tagged.where(F.col("reason").isNotNull()).select("row_id", "model", "meter_reading", "reason")
    return valid, quarantine


def template_coverage(valid: DataFrame, template: DataFrame, models=MODELS) -> DataFrame:
    """Per model, how many template rows it has no forecast row for."""
    have = valid.groupBy("model").agg(F.count_distinct("row_id").alias("_have"))
    n = template.count()
    names = valid.sparkSession.createDataFrame([(m,) for m in models], "model string")
    return (names.join(have, "model", "left")
            .select("model", (F.lit(n) - F.coalesce("_have", F.lit(0))).cast("bigint").alias("n_missing")))


def prediction_ingest(spark, data_dir):
    """Forecast rows of known models and template row ids; the rest go to a quarantine.

    The quarantine and the per-model count of template rows without a
    forecast are written below the session's work folder.
    """
    raw = tables.read_table(spark, data_dir, "model_predictions", with_order=True)
    template = tables.template(spark, data_dir)
    valid, quarantine = ingest_predictions(raw, template)
    out = scratch_path(spark, "prediction_ingest")
    quarantine.write.parquet(f"{out}/quarantine")
    template_coverage(valid, template).write.parquet(f"{out}/coverage")
    return valid


def aligned(spark, data_dir):
    return B.align_predictions(tables.requests(spark, data_dir), tables.predictions(spark, data_dir), MODELS)


def align_predictions(spark, data_dir):
    """Each request with one clipped forecast column per model."""
    return aligned(spark, data_dir)


def joined_actuals(spark, data_dir):
    return B.join_actuals(clean_actuals(spark, data_dir), aligned(spark, data_dir), MODELS)


def join_actuals(spark, data_dir):
    """Each cleaned true reading with its request and the three forecasts."""
    return joined_actuals(spark, data_dir)


def error_metrics(spark, data_dir):
    """MSE, RMSE and RMSLE of each model against cleaned true readings."""
    return B.error_metrics(joined_actuals(spark, data_dir), MODELS)


def blend_predictions(spark, data_dir, weights=DEFAULT_WEIGHTS, p: float = 1.0):
    """Weighted generalized mean of the three clipped forecasts in log space."""
    return B.blend(aligned(spark, data_dir), MODELS, weights, p)


def fit_blend(spark, data_dir, n_trials: int = 20, seed: int = 0):
    """Exponent and weights of the generalized mean that best fit the known readings."""
    cands = B.blend_candidates(len(MODELS), n_trials, seed)
    return B.fit_blend(joined_actuals(spark, data_dir), MODELS, cands)


def blend_transfer(spark, data_dir, n_trials: int = 20, seed: int = 0):
    """Does a blend help at sites without known readings? Fit it without one site, then score it there, for each site.

    Errors are root mean squares on the log scale, for the blend and every single model.
    """
    sites = tables.buildings(spark, data_dir).select("building_id", "site_id")
    rows = joined_actuals(spark, data_dir).join(sites, "building_id")
    return B.fit_without_each(rows, MODELS, B.blend_candidates(len(MODELS), n_trials, seed), "site_id")


def fill_template(spark, data_dir, model: str = "sequence_net"):
    """One model's raw forecasts written into the template by row id."""
    p = tables.predictions(spark, data_dir).where(F.col("model") == model)
    return B.fill_template(tables.template(spark, data_dir), p)


def forecast_of(spark, data_dir, model: str) -> DataFrame:
    """One model's clipped forecasts in the template; template values where it is silent."""
    p = tables.predictions(spark, data_dir).where(F.col("model") == model)
    return B.fill_template(tables.template(spark, data_dir),
                           p.select("row_id", clip("meter_reading").alias("meter_reading")))


def publish_forecast(spark, data_dir, model: str = "boosted_trees", out: str | None = None):
    """One model's clipped forecasts in the template, written as a headered CSV ordered by row id."""
    target = out or named_path(spark, "forecasts", model)
    return files.write_forecast_csv(forecast_of(spark, data_dir, model), target)


def prediction_export(spark, data_dir, out: str | None = None):
    """The boosted-tree forecast file written as CSV and read back exactly."""
    target = out or named_path(spark, "exports", "boosted_trees")
    return files.write_forecast_csv(forecast_of(spark, data_dir, "boosted_trees"), target)


def override_with_actuals(spark, data_dir, model: str = "boosted_trees"):
    """One model's forecasts with cleaned true readings put in where they are known."""
    return B.override_with_actuals(forecast_of(spark, data_dir, model), tables.requests(spark, data_dir),
                                   clean_actuals(spark, data_dir))


def blend_and_publish(spark, data_dir, n_trials: int = 20, seed: int = 0, out: str | None = None):
    """Fit the blend on known readings, blend, fall back to the template, override and publish.

    Writes below ``out`` (default: the work folder): the per-model scores on
    the matched rows, the chosen exponent and weights, and the forecast file.
    """
    target = out or named_path(spark, "blend_and_publish")
    joined = joined_actuals(spark, data_dir).cache()
    try:
        store.store_table(B.error_metrics(joined, MODELS), f"{target}/model_scores")
        cands = B.blend_candidates(len(MODELS), n_trials, seed)
        fitted = B.fit_blend(joined, MODELS, cands)
        store.store_table(fitted, f"{target}/blend_params")
        best = store.read_table(spark, f"{target}/blend_params").first()
    finally:
        joined.unpersist()
    weights = [best[f"w_{m}"] for m in MODELS]
    blended = B.blend(aligned(spark, data_dir), MODELS, weights, best["p"])
    filled = B.fill_template(tables.template(spark, data_dir), blended.select("row_id", "meter_reading"))
    final = B.override_with_actuals(filled, tables.requests(spark, data_dir), clean_actuals(spark, data_dir))
    return files.write_forecast_csv(final, f"{target}/forecast")


def experiment_log(spark, data_dir, title: str = "blend inputs", detail: str = "",
                   log_path: str | None = None):
    """Append each model's RMSLE against the known readings to a run log; return this run's rows."""
    target = log_path or named_path(spark, "experiment_log")
    run = uuid.uuid4().hex
    rows = error_metrics(spark, data_dir).select(
        F.lit(title).alias("title"), F.lit(detail).alias("detail"), F.lit("known_readings").alias("dataset"),
        F.col("model").alias("model_name"), F.col("rmsle").alias("rmse"), F.lit(run).alias("run_id"),
        F.current_timestamp().alias("logged_at"))
    rows.write.mode("append").parquet(target)
    logged = spark.read.parquet(target).where(F.col("run_id") == run)
    return logged.select("title", "detail", "dataset", "model_name", "rmse")


def forecast_accuracy_by_segment(spark, data_dir):
    """RMSLE of each model per site and meter against cleaned true readings."""
    j = joined_actuals(spark, data_dir).join(
        tables.buildings(spark, data_dir).select("building_id", "site_id"), "building_id")
    long = j.select("site_id", "meter", "row_id", "actual",
                    F.inline(F.array(*[F.struct(F.lit(m).alias("model"), F.col(B.pred_col(m)).alias("p"))
                                       for m in MODELS])))
    used = long.where(F.col("row_id").isNotNull() & F.col("p").isNotNull() & F.col("actual").isNotNull())
    return used.groupBy("site_id", "meter", "model").agg(
        F.count(F.lit(1)).alias("n_used"),
        F.sqrt(F.avg(F.pow(F.log1p("p") - F.log1p("actual"), 2))).alias("rmsle"))


def prediction_density(spark, data_dir, n_bins: int = 50):
    """Density histograms of log forecasts per model and of the true readings, on common bins."""
    preds = tables.predictions(spark, data_dir).select(
        F.col("model").alias("series"), F.log1p(clip("meter_reading")).alias("x"))
    act = clean_actuals(spark, data_dir).select(F.lit("actual").alias("series"),
                                                F.log1p("meter_reading").alias("x"))
    xs = preds.unionByName(act).where(F.col("x").isNotNull())
    bounds = xs.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    if bounds["lo"] is None:
        return spark.createDataFrame([], "series string, bin int, lower double, upper double, "
                                         "n_rows bigint, density double")
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    width = (hi - lo) / n_bins
    counts = xs.groupBy("series", B.log_bins(xs, "x", lo, hi, n_bins).alias("bin")).agg(
        F.count(F.lit(1)).alias("n_rows"))
    totals = counts.groupBy("series").agg(F.sum("n_rows").alias("_total"))
    grid = totals.select("series", "_total", F.explode(F.sequence(F.lit(0), F.lit(n_bins - 1))).alias("bin"))
    out = grid.join(counts, ["series", "bin"], "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0)))
    dens = F.when(F.lit(width) > 0, F.col("n_rows") / (F.col("_total") * F.lit(width)))
    return out.select("series", F.col("bin").cast("int"),
                      (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                      (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                      F.col("n_rows").cast("bigint"), dens.alias("density"))


def forecast_intervals(spark, data_dir, model: str = "boosted_trees", low: float = 0.05, high: float = 0.95):
    """One model's forecast of every request, between bounds that true readings mostly stayed within.

    The bounds are the forecast's log shifted by exact quantiles of the log
    error on known readings of the same meter and hour of day; null without any.
    """
    p, hour = F.col(B.pred_col(model)), F.hour("timestamp").alias("hour")
    used = joined_actuals(spark, data_dir).where(F.col("row_id").isNotNull() & p.isNotNull() & F.col("actual").isNotNull())
    errors = used.select("meter", hour, (F.log1p("actual") - F.log1p(p)).alias("error"))
    bounds = ranks.exact_quantiles(errors, ["meter", "hour"], "error", {"low": low, "high": high})

    def bound(shift: str):
        return F.round(F.greatest(F.expm1(F.log1p("meter_reading") + F.col(shift)), F.lit(0.0)), 4)

    rows = aligned(spark, data_dir).select("row_id", "meter", hour, p.alias("meter_reading")).join(bounds, ["meter", "hour"], "left")
    known = F.col("meter_reading").isNotNull() & F.col("low").isNotNull()
    return rows.select("row_id", "meter_reading", F.when(known, bound("low")).alias("lower_bound"),
                       F.when(known, bound("high")).alias("upper_bound"))


# ---------------------------------------------------------------- reference SQL

CLEAN_ACTUALS_CTE = """
ca AS (
  SELECT building_id, meter, "timestamp",
         max(CASE WHEN meter_reading IS NULL OR isnan(meter_reading) OR meter_reading < 0 THEN 0.0
                  ELSE meter_reading END) AS meter_reading
  FROM known_readings
  WHERE building_id <> 245 AND year("timestamp") IN (2017, 2018)
  GROUP BY ALL
)"""

CLEAN_ACTUALS_SQL = "WITH " + CLEAN_ACTUALS_CTE + "\nSELECT * FROM ca"

CLIP_NEGATIVE_SQL = """
SELECT row_id, model, CASE WHEN meter_reading < 0 THEN 0.0 ELSE meter_reading END AS meter_reading
FROM model_predictions"""

PREDICTION_INGEST_SQL = """
SELECT p.row_id, p.model, CASE WHEN isnan(p.meter_reading) THEN NULL ELSE p.meter_reading END AS meter_reading
FROM model_predictions p SEMI JOIN submission_template t ON p.row_id = t.row_id
WHERE p.model IN ('boosted_trees', 'embedding_net', 'sequence_net')"""


def _clipped(m: str) -> str:
    return (f"max(CASE WHEN model = '{m}' THEN CASE WHEN meter_reading < 0 THEN 0.0 ELSE meter_reading END END)"
            f" AS pred_{m}")


ALIGNED_CTE = f"""
wide AS (SELECT row_id, {', '.join(_clipped(m) for m in MODELS)} FROM model_predictions GROUP BY row_id),
al AS (
  SELECT r.row_id, r.building_id, r.meter, r."timestamp", {', '.join(f'w.pred_{m}' for m in MODELS)}
  FROM forecast_requests r LEFT JOIN wide w USING (row_id)
)"""

ALIGN_PREDICTIONS_SQL = "WITH " + ALIGNED_CTE + "\nSELECT * FROM al"

JOINED_CTE = CLEAN_ACTUALS_CTE + "," + ALIGNED_CTE + f""",
ja AS (
  SELECT ca.building_id, ca.meter, ca."timestamp", ca.meter_reading AS actual, al.row_id,
         {', '.join(f'al.pred_{m}' for m in MODELS)}
  FROM ca LEFT JOIN al USING (building_id, meter, "timestamp")
)"""

JOIN_ACTUALS_SQL = "WITH " + JOINED_CTE + "\nSELECT * FROM ja"


def _metric_rows() -> str:
    parts = []
    for m in MODELS:
        used = f"row_id IS NOT NULL AND pred_{m} IS NOT NULL AND actual IS NOT NULL"
        parts.append(
            f"SELECT '{m}' AS model, count_if({used}) AS n_used, count_if(row_id IS NULL) AS n_unmatched, "
            f"avg(CASE WHEN {used} THEN (pred_{m} - actual) ^ 2 END) AS mse, "
            f"sqrt(avg(CASE WHEN {used} THEN (pred_{m} - actual) ^ 2 END)) AS rmse, "
            f"sqrt(avg(CASE WHEN {used} THEN (ln(1 + pred_{m}) - ln(1 + actual)) ^ 2 END)) AS rmsle FROM ja")
    return "\nUNION ALL ".join(parts)


ERROR_METRICS_SQL = "WITH " + JOINED_CTE + "\n" + _metric_rows()

EXPERIMENT_LOG_SQL = "WITH " + JOINED_CTE + ", em AS (" + _metric_rows() + """)
SELECT 'blend inputs' AS title, '' AS detail, 'known_readings' AS dataset, model AS model_name, rmsle AS rmse FROM em"""


def _blend_sql(weights=DEFAULT_WEIGHTS, p: float = 1.0) -> str:
    terms = " + ".join(f"{w} * pow(ln(1 + pred_{m}), {p})" for m, w in zip(MODELS, weights))
    return "WITH " + ALIGNED_CTE + f""",
b AS (SELECT row_id, pow({terms}, {1.0 / p}) AS blend_log FROM al)
SELECT row_id, blend_log, CASE WHEN blend_log IS NULL THEN NULL ELSE greatest(0.0, exp(blend_log) - 1) END AS meter_reading
FROM b"""


BLEND_PREDICTIONS_SQL = _blend_sql()

FILL_TEMPLATE_SQL = """
SELECT t.row_id, coalesce(p.meter_reading, t.meter_reading) AS meter_reading
FROM submission_template t
LEFT JOIN (SELECT row_id, meter_reading FROM model_predictions
           WHERE model = 'sequence_net' AND meter_reading IS NOT NULL AND NOT isnan(meter_reading)) p USING (row_id)"""

PUBLISHED_CTE = """
pub AS (
  SELECT t.row_id, coalesce(CASE WHEN p.meter_reading < 0 THEN 0.0 ELSE p.meter_reading END, t.meter_reading) AS meter_reading
  FROM submission_template t
  LEFT JOIN (SELECT row_id, meter_reading FROM model_predictions
             WHERE model = 'boosted_trees' AND meter_reading IS NOT NULL AND NOT isnan(meter_reading)) p USING (row_id)
)"""

PUBLISH_FORECAST_SQL = "WITH " + PUBLISHED_CTE + "\nSELECT * FROM pub"

OVERRIDE_WITH_ACTUALS_SQL = "WITH " + PUBLISHED_CTE + "," + CLEAN_ACTUALS_CTE + """
SELECT pub.row_id, coalesce(ca.meter_reading, pub.meter_reading) AS meter_reading
FROM pub LEFT JOIN forecast_requests r USING (row_id)
LEFT JOIN ca ON ca.building_id = r.building_id AND ca.meter = r.meter AND ca."timestamp" = r."timestamp\""""

FORECAST_ACCURACY_SQL = "WITH " + JOINED_CTE + """,
lg AS (""" + "\n  UNION ALL ".join(
    f"SELECT building_id, meter, row_id, actual, '{m}' AS model, pred_{m} AS p FROM ja" for m in MODELS) + """)
SELECT b.site_id, lg.meter, lg.model, count(*) AS n_used, sqrt(avg((ln(1 + p) - ln(1 + actual)) ^ 2)) AS rmsle
FROM lg JOIN building_meta b USING (building_id)
WHERE row_id IS NOT NULL AND p IS NOT NULL AND actual IS NOT NULL
GROUP BY ALL"""

PREDICTION_DENSITY_SQL = "WITH " + CLEAN_ACTUALS_CTE + """,
xs AS (
  SELECT model AS series, ln(1 + CASE WHEN meter_reading < 0 THEN 0.0 ELSE meter_reading END) AS x
  FROM model_predictions WHERE meter_reading IS NOT NULL AND NOT isnan(meter_reading)
  UNION ALL SELECT 'actual' AS series, ln(1 + meter_reading) AS x FROM ca
),
bd AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50 AS w FROM xs),
c AS (
  SELECT series, CAST(least(greatest(floor((x - lo) * 50 / (hi - lo)), 0), 49) AS INTEGER) AS bin, count(*) AS n
  FROM xs, bd GROUP BY ALL
),
t AS (SELECT series, sum(n) AS total FROM c GROUP BY series),
g AS (SELECT series, total, CAST(unnest(range(0, 50)) AS INTEGER) AS bin FROM t)
SELECT g.series, g.bin, bd.lo + g.bin * bd.w AS lower, bd.lo + (g.bin + 1) * bd.w AS upper,
       coalesce(c.n, 0) AS n_rows, coalesce(c.n, 0) / (g.total * bd.w) AS density
FROM g CROSS JOIN bd LEFT JOIN c USING (series, bin)"""

FORECAST_INTERVALS_SQL = "WITH " + JOINED_CTE + """,
er AS (SELECT meter, hour("timestamp") AS hr, quantile_cont(ln(1 + actual) - ln(1 + pred_boosted_trees), [0.05, 0.95]) AS q
       FROM ja WHERE row_id IS NOT NULL AND pred_boosted_trees IS NOT NULL GROUP BY ALL)
SELECT row_id, pred_boosted_trees AS meter_reading,
       CASE WHEN pred_boosted_trees IS NOT NULL AND q IS NOT NULL
            THEN round(greatest(exp(ln(1 + pred_boosted_trees) + q[1]) - 1, 0), 4) END AS lower_bound,
       CASE WHEN pred_boosted_trees IS NOT NULL AND q IS NOT NULL
            THEN round(greatest(exp(ln(1 + pred_boosted_trees) + q[2]) - 1, 0), 4) END AS upper_bound
FROM al LEFT JOIN er ON er.meter = al.meter AND er.hr = hour(al."timestamp")"""
