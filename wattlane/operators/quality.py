"""Bad-reading rules for hourly meter series.

All rules run on the series view (one row per building, meter and hour).
Runs are counted in rows, not hours: a missing hour does not end a zero run,
a null reading does. Every rule is a boolean column computed in one pass of
per-series windows; the union of the rules is the OR of the columns, which
equals the distinct union of the rows each rule flags.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlane import presets as P
from wattlane.functions.calendar import hour_index, ntz

FLAG_COLUMNS = ("forbidden_zero", "heating_outage", "cooling_outage", "bad_period", "spike")


@dataclass(frozen=True)
class SpikeRule:
    building_id: int = P.SPIKE_BUILDING
    meter: int = P.SPIKE_METER
    threshold: float = P.SPIKE_THRESHOLD


@dataclass(frozen=True)
class CleaningRules:
    """Parameters of the bad-reading rules; the defaults describe the data set."""
    forbidden_zero_meters: tuple = (0,)
    heating_meters: tuple = (2, 3)
    cooling_meters: tuple = (1,)
    min_rows: int = P.ZERO_RUN_MIN_ROWS
    summer_start: int = P.SUMMER_START
    summer_end: int = P.SUMMER_END
    winter_start_anchors: tuple = P.WINTER_START_ANCHORS
    winter_end_anchors: tuple = P.WINTER_END_ANCHORS
    origin: datetime = P.HISTORY_ORIGIN
    bad_period_site: int = P.BAD_PERIOD_SITE
    bad_period_meter: int = P.BAD_PERIOD_METER
    bad_period_cutoff: datetime = P.BAD_PERIOD_CUTOFF
    spikes: tuple = field(default_factory=lambda: (SpikeRule(),))


DEFAULT_RULES = CleaningRules()


def with_zero_runs(view: DataFrame, keys=("building_id", "meter"), ts: str = "timestamp",
                   value: str = "meter_reading", rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add zero-run columns to a series view.

    ``is_zero``; for zero rows, ``run_id`` and the run's facts: ``run_rows``,
    ``run_start``, ``run_end``, ``first_hour``, ``last_hour``,
    ``any_outside_summer`` and whether it holds each winter anchor pair.
    Windows are partitioned by the series keys only, so the three windows
    share one shuffle and differ only in their in-partition sort.
    """
    w = Window.partitionBy(*keys).orderBy(ts)
    df = view.withColumn("is_zero", F.coalesce(F.col(value) == 0, F.lit(False)))
    starts = F.col("is_zero") & ~F.coalesce(F.lag("is_zero").over(w), F.lit(False))
    df = df.withColumn("run_id", F.sum(starts.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    df = df.withColumn("run_id", F.when(F.col("is_zero"), F.col("run_id")))
    df = df.withColumn("hour_index", hour_index(ts, rules.origin))
    h = F.when(F.col("is_zero"), F.col("hour_index"))
    rw = Window.partitionBy(*keys, "run_id")
    a0, a1 = rules.winter_start_anchors
    b0, b1 = rules.winter_end_anchors
    run = {
        "run_rows": F.count(h).over(rw),
        "run_start": F.min(F.when(F.col("is_zero"), F.col(ts))).over(rw),
        "run_end": F.max(F.when(F.col("is_zero"), F.col(ts))).over(rw),
        "first_hour": F.min(h).over(rw),
        "last_hour": F.max(h).over(rw),
        "any_outside_summer": F.bool_or((h < rules.summer_start) | (h > rules.summer_end)).over(rw),
        "has_start_pair": F.bool_or(h == a0).over(rw) & F.bool_or(h == a1).over(rw),
        "has_end_pair": F.bool_or(h == b0).over(rw) & F.bool_or(h == b1).over(rw),
    }
    df = df.withColumns({k: F.when(F.col("is_zero"), v) for k, v in run.items()})
    return df


def zero_runs(view: DataFrame, keys=("building_id", "meter"), ts: str = "timestamp",
              value: str = "meter_reading", rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """One row per maximal zero run of each series, with its length and anchors."""
    w = Window.partitionBy(*keys).orderBy(ts)
    df = view.withColumn("is_zero", F.coalesce(F.col(value) == 0, F.lit(False)))
    starts = F.col("is_zero") & ~F.coalesce(F.lag("is_zero").over(w), F.lit(False))
    df = df.withColumn("run_id", F.sum(starts.cast("int")).over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    h = hour_index(ts, rules.origin)
    return (df.where("is_zero").withColumn("_h", h)
            .groupBy(*keys, "run_id")
            .agg(F.min(ts).alias("run_start"), F.max(ts).alias("run_end"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.min("_h").alias("first_hour"), F.max("_h").alias("last_hour"),
                 F.bool_or((F.col("_h") < rules.summer_start) | (F.col("_h") > rules.summer_end))
                 .alias("any_outside_summer"))
            .drop("run_id"))


def flag_bad_readings(view: DataFrame, buildings: DataFrame, ts: str = "timestamp",
                      value: str = "meter_reading", rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """The series view with one boolean column per rule and ``is_bad``, their OR.

    ``buildings`` supplies ``site_id`` through a left join on building_id, so a
    reading of an unknown building keeps its row and is never flagged by the
    site rule. Spark broadcasts the building table when its measured size is
    under the broadcast threshold and shuffles it otherwise.
    """
    keys = ("building_id", "meter")
    sites = buildings.select("building_id", "site_id")
    df = with_zero_runs(view.join(sites, "building_id", "left"), keys, ts, value, rules)
    sw = Window.partitionBy(*keys)
    both_pairs = F.bool_or(F.col("has_start_pair")).over(sw) & F.bool_or(F.col("has_end_pair")).over(sw)
    exempt = F.coalesce(both_pairs & (F.col("has_start_pair") | F.col("has_end_pair")), F.lit(False))
    long_run = F.coalesce(F.col("run_rows") >= rules.min_rows, F.lit(False))
    meter = F.col("meter")
    spike = F.lit(False)
    for rule in rules.spikes:
        spike = spike | F.coalesce((F.col("building_id") == rule.building_id) & (meter == rule.meter)
                                   & (F.col(value) > rule.threshold), F.lit(False))
    flags = {
        "forbidden_zero": meter.isin(*rules.forbidden_zero_meters) & F.col("is_zero"),
        "heating_outage": meter.isin(*rules.heating_meters) & F.col("is_zero") & long_run
        & F.coalesce(F.col("any_outside_summer"), F.lit(False)),
        "cooling_outage": meter.isin(*rules.cooling_meters) & F.col("is_zero") & long_run & ~exempt,
        "bad_period": F.coalesce((F.col("site_id") == rules.bad_period_site)
                                 & (meter == rules.bad_period_meter)
                                 & (F.col(ts) < ntz(rules.bad_period_cutoff)),
                                 F.lit(False)),
        "spike": spike,
    }
    df = df.withColumns(flags)
    is_bad = F.lit(False)
    for c in FLAG_COLUMNS:
        is_bad = is_bad | F.col(c)
    return df.withColumn("is_bad", is_bad)


def flagged_keys(flagged: DataFrame, flag: str, ts: str = "timestamp") -> DataFrame:
    """Keys of the rows where ``flag`` is true."""
    return flagged.where(F.col(flag)).select("building_id", "meter", ts)


def remove_flagged(flagged: DataFrame, ts: str = "timestamp", value: str = "meter_reading") -> DataFrame:
    """Rows no rule flags, with their reading; the set difference fused into a filter."""
    return flagged.where(~F.col("is_bad")).select("building_id", "meter", ts, value)


def outage_summary(flagged: DataFrame) -> DataFrame:
    """Per series: rows, zero rows, rows per rule, rows removed and their share."""
    def cnt(c):
        return F.count_if(F.col(c)).cast("bigint")

    return (flagged.groupBy("building_id", "meter")
            .agg(F.count(F.lit(1)).alias("n_rows"), cnt("is_zero").alias("n_zero"),
                 cnt("forbidden_zero").alias("n_forbidden_zero"), cnt("heating_outage").alias("n_heating"),
                 cnt("cooling_outage").alias("n_cooling"), cnt("bad_period").alias("n_bad_period"),
                 cnt("spike").alias("n_spike"), cnt("is_bad").alias("n_bad"))
            .withColumn("share_bad", F.col("n_bad") / F.col("n_rows")))
