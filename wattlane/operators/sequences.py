"""Daily sequences: one fixed-length array of hourly steps per series-day.

A series-day holds at most one row per timestamp of that day, so the group
collected into one array is bounded by the day's length, never by the
series or the table. Short days are padded on the left, so a step's
position need not equal its hour; pad steps carry ``is_pad``.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY_KEYS = ("year", "dayofyear")


def day_keys(ts: str) -> list[Column]:
    return [F.year(ts).cast("int").alias("year"), (F.dayofyear(ts) - 1).cast("int").alias("dayofyear")]


def pack_sequences(view: DataFrame, keys=("building_id", "meter"), ts: str = "timestamp",
                   payload: dict | None = None, length: int = 24) -> DataFrame:
    """One row per (year, dayofyear, keys...) with ``steps``, exactly ``length`` structs.

    ``payload`` maps step field names to (value column, pad value); the
    default carries the reading, padded with 0. Steps are the day's rows in
    time order, right-aligned; a longer day keeps its last ``length`` rows.
    """
    payload = payload or {"meter_reading": (F.col("meter_reading"), F.lit(0.0))}
    real = F.struct(F.col(ts).alias("_t"), F.lit(False).alias("is_pad"), F.hour(ts).cast("int").alias("hour"),
                    *[v.alias(k) for k, (v, _) in payload.items()])
    pad = F.struct(F.lit(True).alias("is_pad"), F.lit(None).cast("int").alias("hour"),
                   *[p.alias(k) for k, (_, p) in payload.items()])
    grouped = view.groupBy(*day_keys(ts), *keys).agg(F.array_sort(F.collect_list(real)).alias("_a"))
    fields = ["is_pad", "hour", *payload]
    steps = F.transform("_a", lambda s: F.struct(*[s[f].alias(f) for f in fields]))
    padded = F.concat(F.array_repeat(pad, length), steps)
    return grouped.select(*DAY_KEYS, *keys, F.slice(padded, -length, length).alias("steps"))


def unpack_sequences(packed: DataFrame, keys=("building_id", "meter"), ts: str = "timestamp",
                     fields=("meter_reading",)) -> DataFrame:
    """One row per non-pad step, with its timestamp rebuilt from year, day of year and hour."""
    start = F.make_timestamp_ntz(F.col("year"), F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
    exploded = packed.select(*DAY_KEYS, *keys, F.posexplode("steps").alias("step", "s"))
    real = exploded.where(~F.col("s.is_pad"))
    t = F.timestamp_add("HOUR", F.col("s.hour"), F.timestamp_add("DAY", F.col("dayofyear"), start))
    return real.select(*keys, t.alias(ts), *[F.col(f"s.{f}").alias(f) for f in fields])


class HourProfileModel:
    """A sequence model predicting, for each step, a learned log reading of (meter, hour).

    ``table`` maps (meter, hour) to a value; unknown pairs use ``default``.
    Small and picklable, so it travels to the Python workers with the UDF.
    """

    def __init__(self, table: dict, default: float):
        self.table = dict(table)
        self.default = float(default)
        self._grid = None

    def _lookup(self):
        if self._grid is None:
            meters = sorted({m for m, _ in self.table}) or [0]
            grid = np.full((max(meters) + 1, 25), self.default)
            for (m, h), v in self.table.items():
                if m >= 0 and 0 <= h < 24:
                    grid[m, h] = v
            self._grid = grid
        return self._grid

    def predict(self, hours: np.ndarray, meters: np.ndarray) -> np.ndarray:
        """``hours``: (batch, steps) with -1 for pads; ``meters``: (batch,). Returns (batch, steps)."""
        grid = self._lookup()
        m = meters.astype(np.int64)
        known = (m >= 0) & (m < grid.shape[0])
        h = np.where(hours < 0, 24, hours).astype(np.int64)
        out = np.full(hours.shape, self.default)
        rows = np.nonzero(known)[0]
        out[rows] = grid[m[rows][:, None], h[rows]]
        return out


def fold_mean_udf(models: list, length: int = 24):
    """A batched Arrow UDF averaging the fold models' per-step log predictions."""
    from pyspark.ml.functions import predict_batch_udf

    def make_predict():
        def predict(hours: np.ndarray, meters: np.ndarray) -> np.ndarray:
            hours = hours.reshape(-1, length)
            return np.mean([mdl.predict(hours, meters) for mdl in models], axis=0)
        return predict

    return predict_batch_udf(make_predict, return_type=T.ArrayType(T.DoubleType()), batch_size=4096,
                             input_tensor_shapes=[[length], None])


def score_sequences(packed_requests: DataFrame, models: list, template: DataFrame,
                    keys=("building_id", "meter"), length: int = 24) -> DataFrame:
    """Per-step fold-mean log predictions, expm1, pads dropped, written into the template.

    ``packed_requests`` is packed with a ``row_id`` step field. Template rows
    without a prediction keep their value; negatives become 0.
    """
    hours = F.transform("steps", lambda s: F.coalesce(s["hour"], F.lit(-1)))
    scored = packed_requests.select(
        F.col("steps").alias("s"), fold_mean_udf(models, length)(hours, F.col("meter")).alias("p"))
    per_step = scored.select(F.inline(F.arrays_zip("s", "p")))
    preds = per_step.where(~F.col("s.is_pad")).select(F.col("s.row_id").alias("row_id"),
                                                       F.expm1("p").alias("_v"))
    out = template.join(preds, "row_id", "left")
    value = F.coalesce("_v", F.col("meter_reading"))
    return out.select("row_id", F.when(value < 0, F.lit(0.0)).otherwise(value).alias("meter_reading"))
