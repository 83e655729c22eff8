"""Daily sequence jobs: packing, unpacking, repeated holdouts and sequence scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane.operators import sequences as S
from wattlane.operators import series, splits
from wattlane.sources import tables

SEQ_KEYS = ["year", "dayofyear", "building_id", "meter"]


def packed_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.pack_sequences(series.series_view(tables.readings(spark, data_dir)))


def pack_sequences(spark, data_dir):
    """Each series-day of the history as one left-padded 24-step sequence of readings."""
    return packed_history(spark, data_dir)


def unpack_sequences(spark, data_dir):
    """Packed daily sequences flattened back to hourly rows without padding."""
    return S.unpack_sequences(packed_history(spark, data_dir))


def repeated_holdout(spark, data_dir, repeats: int = 4, share: float = 0.25, seed: int = 0):
    """Four independent 75/25 splits of whole daily sequences."""
    keys = packed_history(spark, data_dir).select(*SEQ_KEYS)
    return splits.repeated_holdout(keys, SEQ_KEYS, repeats, share, seed)


def fit_hour_profiles(packed: DataFrame, holdout: DataFrame) -> list:
    """One hour-profile sequence model per repeat, fitted on that repeat's training sequences.

    Each model's parameters are the mean ln(1 + reading) per (meter, hour)
    over the real steps of its training sequences: a grouped aggregate whose
    result has at most repeats x meters x 24 rows, the only part that
    reaches the driver.
    """
    train = holdout.where(~F.col("is_validation")).join(packed, SEQ_KEYS)
    steps = train.select("repeat", "meter", F.inline("steps")).where(
        ~F.col("is_pad") & F.col("meter_reading").isNotNull() & (F.col("meter_reading") > -1))
    y = F.log1p("meter_reading")
    prof = steps.groupBy("repeat", "meter", "hour").agg(F.avg(y).alias("m")).collect()
    overall = steps.groupBy("repeat").agg(F.avg(y).alias("m")).collect()
    models = []
    for rep in sorted(r["repeat"] for r in overall):
        table = {(r["meter"], r["hour"]): r["m"] for r in prof if r["repeat"] == rep}
        default = next(r["m"] for r in overall if r["repeat"] == rep)
        models.append(S.HourProfileModel(table, default))
    return models


def packed_requests(spark, data_dir) -> DataFrame:
    req = tables.requests(spark, data_dir)
    return S.pack_sequences(req, payload={"row_id": (F.col("row_id"), F.lit(None).cast("bigint"))})


def score_sequences(spark, data_dir, seed: int = 0):
    """Request days scored by hour-profile sequence models of each holdout repeat, into the template."""
    packed = packed_history(spark, data_dir)
    models = fit_hour_profiles(packed, splits.repeated_holdout(packed.select(*SEQ_KEYS), SEQ_KEYS, seed=seed))
    return S.score_sequences(packed_requests(spark, data_dir), models, tables.template(spark, data_dir))


# ---------------------------------------------------------------- reference SQL

UNPACK_SEQUENCES_SQL = """
SELECT building_id, meter, "timestamp", max(CASE WHEN isnan(meter_reading) THEN NULL ELSE meter_reading END) AS meter_reading
FROM meter_readings GROUP BY building_id, meter, "timestamp\""""
