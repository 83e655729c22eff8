"""Streaming reads of the delivered tables and the stateful logic of each feed."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from wattlane.functions.scalar import clip_negative
from wattlane.operators import weather as W
from wattlane.sources.tables import SCHEMAS, nan_to_null


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None,
                 glob: str | None = None) -> DataFrame:
    """A delivered table read as a file stream with its declared schema; NaN becomes NULL.

    Where ``<name>.parquet`` is a folder, its files are read. Otherwise
    ``data_dir`` is watched for files named ``glob`` (default
    ``<name>.parquet``). New files are picked up as they land.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    table = f"{data_dir.rstrip('/')}/{name}.parquet"
    if glob is None and _is_folder(spark, table):
        return nan_to_null(reader.parquet(table))
    return nan_to_null(reader.option("pathGlobFilter", glob or f"{name}.parquet").parquet(data_dir))


def _is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, in whatever store Spark finds it."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return store.exists(place) and store.getFileStatus(place).isDirectory()


def with_event_time(df: DataFrame, ts: str = "timestamp", out: str = "_event") -> DataFrame:
    """Add the event time of a zone-less timestamp: the instant whose UTC clock shows ``ts``.

    Watermarks and windows need an instant; reading the wall clock as UTC
    makes daily windows coincide with calendar days whatever the session's
    time zone.
    """
    tz = df.sparkSession.conf.get("spark.sql.session.timeZone")
    return df.withColumn(out, F.from_utc_timestamp(F.col(ts).cast("timestamp"), tz))


DAILY_SCHEMA = T.StructType([
    T.StructField("building_id", T.LongType()), T.StructField("meter", T.IntegerType()),
    T.StructField("day", T.DateType()), T.StructField("n_rows", T.LongType()),
    T.StructField("n_readings", T.LongType()), T.StructField("total_reading", T.DoubleType()),
    T.StructField("max_reading", T.DoubleType()),
])


def daily_usage(readings: DataFrame, lateness: str = "14 days") -> DataFrame:
    """Running daily totals per building and meter; rows up to ``lateness`` behind the feed still count.

    A day's state is kept until the watermark passes the day's end, so a row
    is accepted as long as it is no more than ``lateness`` older than the
    newest reading seen, and then dropped with its day's state.
    """
    day = F.window("_event", "1 day")
    agg = (with_event_time(readings).withWatermark("_event", lateness)
           .groupBy("building_id", "meter", day.alias("w"), F.to_date("timestamp").alias("day"))
           .agg(F.count(F.lit(1)).alias("n_rows"), F.count("meter_reading").alias("n_readings"),
                F.sum("meter_reading").alias("total_reading"), F.max("meter_reading").alias("max_reading")))
    return agg.select("building_id", "meter", "day", "n_rows", "n_readings", "total_reading", "max_reading")


WEATHER_SCHEMA = T.StructType(
    [T.StructField("site_id", T.IntegerType()), T.StructField("ts", T.TimestampNTZType())]
    + [T.StructField(c, T.DoubleType()) for c in W.MEASURES])


def weather_panel(weather: DataFrame) -> DataFrame:
    """On-the-hour reports, one per site and hour: the first one to arrive is kept whole.

    The key set is sites x hours and does not grow with the readings, so the
    de-duplication state stays bounded without a watermark.
    """
    hourly = weather.where(W.on_the_hour("timestamp")).dropDuplicates(["site_id", "timestamp"])
    return hourly.select("site_id", F.col("timestamp").alias("ts"), *W.MEASURES)


ACTUALS_SCHEMA = T.StructType([
    T.StructField("building_id", T.LongType()), T.StructField("meter", T.IntegerType()),
    T.StructField("timestamp", T.TimestampNTZType()), T.StructField("meter_reading", T.DoubleType()),
])


def cleaned_actuals(known: DataFrame, bad_building: int, years) -> DataFrame:
    """The largest cleaned true reading per key so far, updated as repeats arrive."""
    kept = known.where((F.col("building_id") != bad_building) & F.year("timestamp").isin(*years))
    cleaned = F.coalesce(clip_negative("meter_reading"), F.lit(0.0))
    return kept.groupBy("building_id", "meter", "timestamp").agg(F.max(cleaned).alias("meter_reading"))


RUN_SCHEMA = T.StructType([
    T.StructField("building_id", T.LongType()), T.StructField("meter", T.IntegerType()),
    T.StructField("kind", T.StringType()), T.StructField("run_start", T.TimestampNTZType()),
    T.StructField("run_end", T.TimestampNTZType()), T.StructField("n_rows", T.LongType()),
])
RUN_STATE = T.StructType([T.StructField("state", T.StringType())])


def _to_ts(micros: int) -> pd.Timestamp:
    return pd.Timestamp(int(micros), unit="us")


def _runs(rows, start_run, min_rows: int):
    """Walk (ts, value) rows in time order from an open run; return (closed runs, open run)."""
    closed, run = [], list(start_run) if start_run else None
    for ts, v in rows:
        if v == 0:
            run = [run[0], ts, run[2] + 1] if run else [ts, ts, 1]
        else:
            if run and run[2] >= min_rows:
                closed.append(run)
            run = None
    return closed, run


def outage_step(min_rows: int):
    """The per-series state function of the outage feed.

    State: readings newer than the watermark (one value per hour, the
    largest non-null) and the zero run still open at the watermark. Readings
    older than the watermark are final: they are walked in time order,
    closing runs that are reported once as ``closed``. The not yet final
    readings are walked too, as if final, and every long run there is
    reported as ``tail``, together with a ``mark`` row, so that the newest
    batch of a series always describes its whole unfinished end.
    """
    def step(key, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        building_id, meter = int(key[0]), int(key[1])
        saved = json.loads(state.get[0]) if state.exists else {"open": None, "pending": {}}
        pending = {int(k): v for k, v in saved["pending"].items()}
        for pdf in frames:
            stamps = pdf["timestamp"].astype("datetime64[us]").astype("int64")
            for k, val in zip(stamps, pdf["meter_reading"]):
                v = None if pd.isna(val) else float(val)
                old = pending.get(int(k), "absent")
                if old == "absent" or old is None:
                    pending[int(k)] = v
                elif v is not None:
                    pending[int(k)] = max(old, v)
        watermark = state.getCurrentWatermarkMs() * 1000
        final = sorted(k for k in pending if k < watermark)
        closed, open_run = _runs([(k, pending.pop(k)) for k in final], saved["open"], min_rows)
        tails, last = _runs(sorted(pending.items()), open_run, min_rows)
        if last and last[2] >= min_rows:
            tails.append(last)
        state.update((json.dumps({"open": open_run, "pending": {str(k): v for k, v in pending.items()}}),))
        if pending:
            state.setTimeoutTimestamp(min(pending) // 1000 + 1)
        rows = ([(building_id, meter, "closed", _to_ts(a), _to_ts(b), n) for a, b, n in closed]
                + [(building_id, meter, "tail", _to_ts(a), _to_ts(b), n) for a, b, n in tails]
                + [(building_id, meter, "mark", None, None, None)])
        yield pd.DataFrame(rows, columns=[f.name for f in RUN_SCHEMA.fields]).astype({"n_rows": "Int64"})

    return step


def outage_runs(readings: DataFrame, min_rows: int = 24, lateness: str = "14 days") -> DataFrame:
    """Stream of closed long zero runs, and of the current unfinished end of each touched series."""
    return (with_event_time(readings).withWatermark("_event", lateness)
            .select("building_id", "meter", "timestamp", "meter_reading", "_event")
            .groupBy("building_id", "meter")
            .applyInPandasWithState(outage_step(min_rows), RUN_SCHEMA, RUN_STATE, "append",
                                    GroupStateTimeout.EventTimeTimeout))


def resolve_runs(log_rows: DataFrame) -> DataFrame:
    """Closed runs plus the long runs of each series' latest unfinished end."""
    closed = log_rows.where(F.col("kind") == "closed")
    marks = log_rows.where(F.col("kind") == "mark").groupBy("building_id", "meter").agg(
        F.max("batch_id").alias("_latest"))
    tails = (log_rows.where(F.col("kind") == "tail").join(marks, ["building_id", "meter"])
             .where(F.col("batch_id") == F.col("_latest")))
    cols = ["building_id", "meter", "run_start", "run_end", "n_rows"]
    return closed.select(*cols).unionByName(tails.select(*cols))
