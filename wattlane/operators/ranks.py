"""Average ranks (ties share their mean rank), rank correlation and clock offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattlane.session import cut_lineage


# A table with a row for each group, or a few, is broadcast up to this many values.
FEW = 1_000_000


def few(df: DataFrame, values: int) -> DataFrame:
    """``df``, to be broadcast in a join if it holds few ``values``.

    Without it, Spark may shuffle both sides by the group, and a group that
    holds a large share of the table would meet in one task.
    """
    return F.broadcast(df) if values <= FEW else df


def average_rank(df: DataFrame, part, value: str, out: str = "rank") -> DataFrame:
    """Ascending rank of ``value`` within ``part``; ties share their mean rank, nulls stay null.

    For small groups (a site-day); use :func:`average_rank_large` when one
    group can hold a large share of the table.
    """
    w = Window.partitionBy(*part).orderBy(F.col(value).asc_nulls_last())
    ties = Window.partitionBy(*part, value)
    r = F.rank().over(w) + (F.count(F.lit(1)).over(ties) - 1) / 2.0
    return df.withColumn(out, F.when(F.col(value).isNotNull(), r.cast("double")))


def average_rank_large(df: DataFrame, part, value: str, out: str = "rank",
                       slice_rows: int = 1_000_000, repeats: str | None = None) -> DataFrame:
    """Exact average ranks for groups of any size, without one task per group.

    Ranks come from :func:`value_positions` (distinct values with their
    start position) and are joined back on (group, value): a value spanning
    positions s .. s + c - 1 gets rank s + (c + 1) / 2. Nulls get a null rank.
    """
    part = list(part)
    pos = value_positions(df, part, value, slice_rows, repeats=repeats)
    ranked = pos.select(*part, value, (F.col("_start") + (F.col("_c") + 1) / 2.0).alias(out))
    return df.join(ranked, part + [value], "left")


def spearman(df: DataFrame, part, x: str, y: str) -> DataFrame:
    """Rank correlation of ``x`` and ``y`` per group over rows having both.

    Equal pairs are counted first and stored, so ``df`` is computed once and
    both rankings read the counted pairs. Returns the group keys, ``n_pairs``
    and ``spearman``; null when either column is constant or fewer than two
    pairs exist.
    """
    pairs = cut_lineage(df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(*part, x, y)
                        .agg(F.count(F.lit(1)).alias("_pairs")))
    ranked = average_rank_large(pairs, part, x, "_rx", repeats="_pairs")
    ranked = average_rank_large(ranked, part, y, "_ry", repeats="_pairs")
    agg = ranked.groupBy(*part).agg(
        F.sum("_pairs").alias("n_pairs"), (F.min("_rx") < F.max("_rx")).alias("_x_varies"),
        (F.min("_ry") < F.max("_ry")).alias("_y_varies"),
        *[F.sum(F.col("_pairs") * F.col(a) * F.col(b)).alias(out)
          for a, b, out in (("_rx", "_ry", "_xy"), ("_rx", "_rx", "_xx"), ("_ry", "_ry", "_yy"))])
    # Average ranks of n rows always have the mean (n + 1) / 2.
    middle = F.col("n_pairs") * F.pow((F.col("n_pairs") + 1) / 2, 2)
    rho = F.when(F.col("_x_varies") & F.col("_y_varies"),
                 (F.col("_xy") - middle) / F.sqrt((F.col("_xx") - middle) * (F.col("_yy") - middle)))
    return agg.select(*part, "n_pairs", rho.alias("spearman"))


def peak_offset(ranked: DataFrame, site: str, hour: str, rank: str, target_hour: int = 14) -> DataFrame:
    """Hour of the highest mean rank per site (earliest on ties) and its offset from ``target_hour``."""
    means = (ranked.groupBy(site, hour).agg(F.avg(rank).alias("_m"))
             .where(F.col("_m").isNotNull()))
    best = means.groupBy(site).agg(F.max_by(hour, F.struct(F.col("_m"), -F.col(hour))).alias("peak_hour"))
    return best.select(site, F.col("peak_hour").cast("int"),
                       (F.col("peak_hour") - target_hour).cast("int").alias("offset"))


def with_count_below(df: DataFrame, sorted_cuts: str, value: str, n_cuts: int, out: str) -> DataFrame:
    """Add ``out``: how many elements of the ascending array ``sorted_cuts`` are below ``value``.

    A binary search with one plain comparison per halving step, each step its
    own column so the expression stays small and inside generated code.
    """
    step = 1
    while step * 2 <= n_cuts:
        step *= 2
    df = df.withColumn(out, F.lit(0))
    while step >= 1:
        cand = F.col(out) + F.lit(step)
        hit = F.coalesce(F.try_element_at(F.col(sorted_cuts), cand) < F.col(value), F.lit(False))
        df = df.withColumn(out, F.when(hit, cand).otherwise(F.col(out)))
        step //= 2
    return df


def value_positions(df: DataFrame, part, value: str, slice_rows: int = 1_000_000,
                    max_slices: int = 4096, repeats: str | None = None) -> DataFrame:
    """Distinct values per group with their count ``_c``, 0-based start position ``_start``
    and the group's number of non-null values ``_n``. Each row counts once, or
    as often as its column ``repeats`` says.

    A group can hold a large share of the table, so it is never sorted in
    one task: a group with more than ``slice_rows`` distinct values is cut
    into slices at approximate quantiles (a mergeable aggregate computed for
    those groups only), positions are numbered inside each (group, slice) by
    a window, and slice offsets come from a running sum over the group's
    slice totals. Smaller groups are one slice each. The slice count is set
    so that a slice holds about ``slice_rows`` distinct values. Intermediate
    tables that feed several branches are stored once as stage tables.
    """
    part = list(part)
    counts = cut_lineage(df.where(F.col(value).isNotNull()).groupBy(*part, value)
                         .agg((F.sum(repeats) if repeats else F.count(F.lit(1))).alias("_c")))
    sizes = counts.groupBy(*part).agg(F.count(F.lit(1)).alias("_d"), F.sum("_c").alias("_n"))
    widest, groups = sizes.agg(F.coalesce(F.max("_d"), F.lit(0)), F.count(F.lit(1))).first()
    totals_of_groups = few(sizes.drop("_d"), groups)
    n_slices = min(max_slices, max(1, -(-widest // slice_rows)))
    if n_slices == 1:
        # Every group fits one window partition: positions need no slice offsets.
        whole = Window.partitionBy(*part).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
        return counts.join(totals_of_groups, part).select(
            *part, value, "_c", "_n", F.coalesce(F.sum("_c").over(whole), F.lit(0)).alias("_start"))
    probs = [i / n_slices for i in range(1, n_slices)]
    large = few(sizes.where(F.col("_d") > slice_rows).select(*part), groups)
    # Slices only need rough balance: a sketch with relative error 1/(8 n_slices) suffices.
    cuts = (counts.join(large, part, "left_semi").groupBy(*part)
            .agg(F.percentile_approx(value, probs, 8 * n_slices).alias("_cuts")))
    with_cuts = counts.join(totals_of_groups, part).join(few(cuts, groups * n_slices), part, "left")
    sliced = cut_lineage(with_count_below(with_cuts, "_cuts", value, n_slices - 1, "_s").drop("_cuts"))
    within = Window.partitionBy(*part, "_s").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = sliced.withColumn("_below_in", F.coalesce(F.sum("_c").over(within), F.lit(0)))
    totals = sliced.groupBy(*part, "_s").agg(F.sum("_c").alias("_t"))
    tw = Window.partitionBy(*part).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_off", F.coalesce(F.sum("_t").over(tw), F.lit(0)))
    return (ranked.join(few(totals.select(*part, "_s", "_off"), groups * n_slices), part + ["_s"])
            .select(*part, value, "_c", "_n", (F.col("_off") + F.col("_below_in")).alias("_start")))


def exact_quantiles(df: DataFrame, part, value: str, probs: dict[str, float]) -> DataFrame:
    """Exact quantiles per group by linear interpolation at position p(n - 1).

    ``probs`` maps output column names to probabilities. Order statistics are
    located among the distinct values' start positions (see
    :func:`value_positions`), so no group is sorted whole in one task.
    Returns the group keys, ``n`` and one column per probability.
    """
    part = list(part)
    pos = cut_lineage(value_positions(df, part, value))
    groups = cut_lineage(pos.select(*part, "_n").distinct())
    n_targets = groups.count() * len(probs)
    targets = []
    for name, p in probs.items():
        k = F.lit(p) * (F.col("_n") - 1)
        targets.append(groups.select(*part, F.lit(name).alias("_q"), F.floor(k).cast("bigint").alias("_k"),
                                     (k - F.floor(k)).alias("_frac"), "_n"))
    t = targets[0]
    for x in targets[1:]:
        t = t.unionByName(x)
    t = t.withColumn("_k2", F.least(F.col("_k") + 1, F.col("_n") - 1))
    p1 = pos.select(*part, F.col(value).alias("_v1"), F.col("_start").alias("_s1"), F.col("_c").alias("_c1"))
    lo = few(t, n_targets).join(p1, part).where((F.col("_s1") <= F.col("_k")) & (F.col("_k") < F.col("_s1") + F.col("_c1")))
    p2 = pos.select(*part, F.col(value).alias("_v2"), F.col("_start").alias("_s2"), F.col("_c").alias("_c2"))
    both = few(lo, n_targets).join(p2, part).where((F.col("_s2") <= F.col("_k2")) & (F.col("_k2") < F.col("_s2") + F.col("_c2")))
    q = both.select(*part, "_n", "_q", (F.col("_v1") + F.col("_frac") * (F.col("_v2") - F.col("_v1"))).alias("_val"))
    wide = q.groupBy(*part, "_n").pivot("_q", list(probs)).agg(F.first("_val"))
    return wide.withColumnRenamed("_n", "n")
