"""Forecast sets: alignment, scoring against true readings and generalized-mean blending.

Forecasts are long tables (row_id, model, value). Aligning them beside the
requests is a conditional aggregation keyed by row_id, so the forecast sets
and the requests meet in one shuffled join on row_id whatever their size.
Blend search evaluates every candidate (exponent, weights) inside one
aggregation over the scored rows: each candidate is a constant expression,
so the search is a single scan with map-side partial sums and no row is
repeated per candidate.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattlane.functions.scalar import clip_negative
from wattlane.session import cut_lineage


def pred_col(model: str) -> str:
    return f"pred_{model}"


def align_predictions(requests: DataFrame, predictions: DataFrame, models, value: str = "meter_reading",
                      keep=("building_id", "meter", "timestamp")) -> DataFrame:
    """One row per request with one clipped forecast column per model, null where it is missing.

    ``predictions`` is long (row_id, model, value) with unique (row_id, model).
    """
    wide = predictions.groupBy("row_id").agg(
        *[F.max(F.when(F.col("model") == m, clip_negative(value))).alias(pred_col(m)) for m in models])
    return (requests.select("row_id", *keep)
            .join(wide, "row_id", "left")
            .select("row_id", *keep, *[pred_col(m) for m in models]))


def join_actuals(actuals: DataFrame, aligned: DataFrame, models, value: str = "meter_reading") -> DataFrame:
    """Each true reading with its request's row_id and forecasts; nulls where no request matches."""
    keys = ["building_id", "meter", "timestamp"]
    a = actuals.select(*keys, F.col(value).alias("actual"))
    return a.join(aligned, keys, "left").select(*keys, "actual", "row_id", *[pred_col(m) for m in models])


def _log1p(c: Column) -> Column:
    return F.log1p(c)


def error_metrics(joined: DataFrame, models) -> DataFrame:
    """Per model: rows used, unmatched actuals, MSE, RMSE and RMSLE.

    A row is used for a model when it has a row_id, an actual and a
    non-null forecast of that model. All models are scored in one pass.
    """
    aggs = [F.count_if(F.col("row_id").isNull()).alias("_unmatched")]
    for i, m in enumerate(models):
        p, y = F.col(pred_col(m)), F.col("actual")
        used = F.col("row_id").isNotNull() & p.isNotNull() & y.isNotNull()
        aggs += [F.count_if(used).alias(f"_n{i}"),
                 F.avg(F.when(used, F.pow(p - y, 2))).alias(f"_mse{i}"),
                 F.avg(F.when(used, F.pow(_log1p(p) - _log1p(y), 2))).alias(f"_msle{i}")]
    one = joined.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(m).alias("model"), F.col(f"_n{i}").alias("n_used"),
                              F.col(f"_mse{i}").alias("mse"), F.col(f"_msle{i}").alias("msle"))
                     for i, m in enumerate(models)])
    return one.select(F.col("_unmatched").cast("bigint").alias("n_unmatched"), F.inline(rows)).select(
        "model", F.col("n_used").cast("bigint"), "n_unmatched", "mse", F.sqrt("mse").alias("rmse"),
        F.sqrt("msle").alias("rmsle"))


def generalized_mean(xs: list[Column], weights, p: float) -> Column:
    """(sum w_i x_i^p)^(1/p), or exp(sum w_i ln(1 + x_i)) - 1 when p is 0.

    Inputs are already on the log scale; models with zero weight are left
    out so that their values cannot turn the sum infinite or null.
    """
    if len(xs) != len(weights):
        raise ValueError("one weight per input is required")
    pairs = [(x, float(w)) for x, w in zip(xs, weights) if float(w) != 0.0]
    if not pairs:
        raise ValueError("at least one weight must be non-zero")
    if p == 0:
        total = sum((F.lit(w) * F.log1p(x) for x, w in pairs[1:]), F.lit(pairs[0][1]) * F.log1p(pairs[0][0]))
        return F.exp(total) - 1
    total = sum((F.lit(w) * F.pow(x, F.lit(float(p))) for x, w in pairs[1:]),
                F.lit(pairs[0][1]) * F.pow(pairs[0][0], F.lit(float(p))))
    return F.pow(total, F.lit(1.0 / p))


def blend(aligned: DataFrame, models, weights, p: float) -> DataFrame:
    """row_id, blend_log (on the log1p scale) and the clipped blended reading; null if any input is."""
    xs = [F.log1p(F.col(pred_col(m))) for m in models]
    any_null = F.lit(False)
    for m in models:
        any_null = any_null | F.col(pred_col(m)).isNull()
    b = F.when(~any_null, generalized_mean(xs, weights, p))
    out = aligned.select("row_id", b.alias("blend_log"))
    return out.withColumn("meter_reading", F.when(F.col("blend_log").isNotNull(),
                                                  F.greatest(F.lit(0.0), F.expm1("blend_log"))))


@dataclass(frozen=True)
class BlendCandidate:
    p: float
    weights: tuple


def blend_candidates(n_models: int, n_trials: int = 20, seed: int = 0,
                     p_range=(-2.0, 2.0)) -> list[BlendCandidate]:
    """Seeded random exponents and normalized weights, plus the one-hot weight vectors."""
    rng = random.Random(seed)
    out = []
    for _ in range(n_trials):
        p = rng.uniform(*p_range)
        raw = [rng.uniform(0.0, 1.0) for _ in range(n_models)]
        s = sum(raw) or 1.0
        out.append(BlendCandidate(p, tuple(w / s for w in raw)))
    for i in range(n_models):
        out.append(BlendCandidate(1.0, tuple(1.0 if j == i else 0.0 for j in range(n_models))))
    return out


def fit_blend(joined: DataFrame, models, candidates: list[BlendCandidate]) -> DataFrame:
    """The candidate with the lowest RMSE between its blend and ln(1 + actual).

    Uses rows with a row_id, an actual and every forecast. One aggregation
    computes every candidate's mean squared error; the winner is picked on
    the resulting one-row table (ties go to the earlier candidate).
    """
    cols = [F.col(pred_col(m)) for m in models]
    ok = F.col("row_id").isNotNull() & F.col("actual").isNotNull()
    for c in cols:
        ok = ok & c.isNotNull()
    rows = joined.where(ok)
    xs = [F.log1p(c) for c in cols]
    y = F.log1p(F.col("actual"))
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for k, cand in enumerate(candidates):
        aggs.append(F.avg(F.pow(generalized_mean(xs, cand.weights, cand.p) - y, 2)).alias(f"_c{k}"))
    scores = rows.agg(*aggs)
    entries = F.array(*[F.struct(F.col(f"_c{k}").alias("mse"), F.lit(k).alias("k"),
                                 F.lit(float(c.p)).alias("p"),
                                 *[F.lit(float(w)).alias(f"w{i}") for i, w in enumerate(c.weights)])
                        for k, c in enumerate(candidates)])
    # Candidates with a non-finite error (a zero input under a negative exponent) cannot win.
    finite = F.filter(entries, lambda e: e["mse"].isNotNull() & ~F.isnan(e["mse"])
                      & (e["mse"] < F.lit(float("inf"))))
    best = F.array_min(F.transform(finite, lambda e: F.struct(e["mse"].alias("mse"), e["k"].alias("k"))))
    picked = F.try_element_at(F.filter(entries, lambda e: e["k"] == best["k"]), F.lit(1))
    out = scores.select(picked.alias("_b"), "n_rows")
    return out.select(F.col("_b.p").alias("p"),
                      *[F.col(f"_b.w{i}").alias(f"w_{m}") for i, m in enumerate(models)],
                      F.sqrt("_b.mse").alias("rmse"), F.col("n_rows").cast("bigint"))


def fit_without_each(joined: DataFrame, models, candidates: list[BlendCandidate], group: str) -> DataFrame:
    """Per group, the candidate that fits all other groups best, and how it does on the group itself.

    Uses rows with a row_id, an actual and every forecast. Squared errors are
    summed once per group and candidate; leaving a group out adds up those of the
    others, so the rows are read once and a group never affects its own choice.
    With the single models among ``candidates``, no choice fits worse than these.
    """
    needed = ["row_id", "actual", *[pred_col(m) for m in models]]
    xs = [F.log1p(F.col(pred_col(m))) for m in models]
    y = F.log1p("actual")
    blends = [generalized_mean(xs, c.weights, c.p) for c in candidates]
    sums = cut_lineage(joined.dropna(subset=needed).groupBy(group).agg(
        F.count("*").alias("n_held"), F.array(*[F.sum(F.pow(b - y, 2)) for b in blends]).alias("errors"),
        *[F.sqrt(F.avg(F.pow(x - y, 2))).alias(f"error_{m}") for x, m in zip(xs, models)]))
    rows = sums.select(group, "n_held", F.posexplode("errors").alias("k", "error"))
    others = rows.toDF("_other", "_n", "k", "_error")
    fits = rows.join(others, "k").where(F.col(group) != F.col("_other")).groupBy(group, "k", "n_held", "error").agg(
        F.sum("_n").alias("n_fit"), F.sum("_error").alias("fit_error"))
    best = fits.groupBy(group).agg(F.min_by(F.struct("k", "n_fit", "error"), F.struct("fit_error", "k")).alias("best"))
    weights = [f"w_{m}" for m in models]
    settings = joined.sparkSession.createDataFrame(
        [(k, float(c.p), *map(float, c.weights)) for k, c in enumerate(candidates)],
        "k int, p double, " + ", ".join(f"{w} double" for w in weights))
    return (best.select(group, "best.*").join(sums, group).join(settings, "k")
            .select(group, "n_fit", "n_held", "p", *weights, F.sqrt(F.col("error") / F.col("n_held")).alias("error_blend"),
                    *[f"error_{m}" for m in models]))


def fill_template(template: DataFrame, values: DataFrame, value: str = "meter_reading") -> DataFrame:
    """Template rows with ``values``' non-null value by row_id, else the template value."""
    v = values.where(F.col(value).isNotNull()).select("row_id", F.col(value).alias("_v"))
    return (template.join(v, "row_id", "left")
            .select("row_id", F.coalesce("_v", F.col(value)).alias(value)))


def override_with_actuals(forecast: DataFrame, requests: DataFrame, actuals: DataFrame,
                          value: str = "meter_reading") -> DataFrame:
    """Forecasts replaced by the true reading of the request's (building, meter, hour) where known."""
    keys = ["building_id", "meter", "timestamp"]
    keyed = forecast.join(requests.select("row_id", *keys), "row_id", "left")
    a = actuals.select(*keys, F.col(value).alias("_a"))
    return keyed.join(a, keys, "left").select("row_id", F.coalesce("_a", F.col(value)).alias(value))


def log_bins(df: DataFrame, value: str, lo: float, hi: float, n_bins: int) -> Column:
    """Equal-width bin index over [lo, hi], last bin closed; all in bin 0 when lo == hi."""
    if hi <= lo:
        return F.lit(0)
    raw = F.floor((F.col(value) - F.lit(lo)) * F.lit(n_bins) / F.lit(hi - lo))
    return F.least(F.greatest(raw, F.lit(0)), F.lit(n_bins - 1)).cast("int")

