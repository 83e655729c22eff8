"""Periodic runs of words, as left by stuck generators and repeated page furniture, found and collapsed.

A run is a stretch of words that repeats itself at a fixed distance, its period:
at least three times over and at least 24 words long. Every word of a run occurs
in it three times or more, so a word that is rarer than that within its segment
of the text belongs to no run and splits the segment in two. The parts are
counted anew until none splits further. Ordinary prose is gone by then; what
survives is scanned for the distances at which it repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattlane.llm.words import column_slices, text_words

LEAST_WORDS = 24
LEAST_REPEATS = 3
FOUND = "runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def frequent_segments(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words in segments where every word occurs often enough for a run, and each one's segment.

    ``codes`` are word numbers, ``bounds`` those of the texts. Segments that lose
    a word are split there and counted again, the others are final.
    """
    at = np.arange(len(codes))
    segment = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    distinct = int(codes.max(initial=0)) + 1
    final, opened = [], 0
    while len(at):
        sizes = np.bincount(segment)
        at, segment = at[sizes[segment] >= LEAST_WORDS], segment[sizes[segment] >= LEAST_WORDS]
        _, which, counts = np.unique(segment * distinct + codes[at], return_inverse=True, return_counts=True)
        rare = counts[which] < LEAST_REPEATS
        splits = np.zeros(int(segment.max(initial=0)) + 1, bool)
        splits[segment[rare]] = True
        done = ~splits[segment]
        final.append((at[done], segment[done] + opened))
        opened += len(splits)
        at, segment = at[~done & ~rare], segment[~done & ~rare]
        if len(at):
            segment = np.concatenate([[0], np.cumsum((np.diff(at) > 1) | (np.diff(segment) > 0))])
    if not final:
        return at, segment
    at, segment = (np.concatenate(x) for x in zip(*final))
    order = np.argsort(at)
    return at[order], segment[order]


def scan_lags(codes: np.ndarray, longest: int) -> list[np.ndarray]:
    """Runs (start, length, period) of a sequence in which no negative code occurs twice.

    For windows of 8, 16, 32, ... words, each is compared with its next
    occurrence. Within a run, windows at least as long as the period recur
    exactly one period later, so a stretch of windows with the same distance is
    a run, and no run has another form. ``longest`` bounds the length of runs.
    """
    _, rank = np.unique(codes, return_inverse=True)
    size, found = 1, []
    while LEAST_REPEATS * (size // 2 + 1) <= longest or size <= 8:
        if size >= 8:
            order = np.argsort(rank, kind="stable")
            same = rank[order[1:]] == rank[order[:-1]]
            lag = np.zeros(len(rank), np.int64)
            lag[order[:-1][same]] = np.diff(order)[same]
            lag[(lag > size) | ((lag <= size // 2) & (size > 8))] = 0
            first = np.flatnonzero(np.diff(lag, prepend=0) != 0)
            period = lag[first]
            length = np.append(first[1:], len(lag)) - first - 1 + size + period
            runs = (period > 0) & (length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period))
            found.append(np.stack([first, length, period])[:, runs])
        if len(rank) <= size:
            break
        # A window of twice the size is known by the two windows it consists of.
        _, rank = np.unique(rank[:-size] * (int(rank.max()) + 1) + rank[size:], return_inverse=True)
        size *= 2
    return list(np.concatenate(found, axis=1)) if found else [np.zeros(0, np.int64)] * 3


def find_runs(codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs of several texts, by start and period."""
    at, segment = frequent_segments(codes, bounds)
    if not len(at):
        return (at,) * 3
    # One sequence of all segments, with a code of its own after each, which nothing matches.
    last = np.flatnonzero(np.diff(segment, append=-1))
    joined = np.insert(codes[at], last + 1, -1 - np.arange(len(last)))
    start, length, period = scan_lags(joined, int(np.diff(last, prepend=-1).max()))
    start = np.insert(at, last + 1, 0)[start]
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapse(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(names.index("text"))
        for first, size in column_slices(texts):
            words = text_words(texts.slice(first, size))
            start, length, period = find_runs(words.codes, words.bounds)
            edges = np.zeros(len(words.codes) + 1, np.int64)
            np.add.at(edges, start + period, 1)
            np.add.at(edges, start + length, -1)
            kept = np.cumsum(edges[:-1]) == 0
            bounds = np.concatenate([[0], np.cumsum(kept)])[words.bounds]
            left = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), words.distinct.take(pa.array(words.codes[kept])))
            text = np.searchsorted(words.bounds, start, "right") - 1
            runs = pa.StructArray.from_arrays(
                [pa.array(x) for x in (start - words.bounds[text], length, period)], ["start", "length", "period"])
            lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(size + 1)), pa.int32()), runs)
            own = batch.slice(first, size).columns
            yield pa.RecordBatch.from_arrays([*own, lists, pc.binary_join(left, " ")], names)


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``documents`` with the periodic runs of each whole text and the text without their repeats.

    ``runs`` lists start (a word's number, from 0), length and smallest period of
    every run that no neighbouring word extends, by start, then period.
    ``collapsed`` keeps a run's first period only, and joins the words that are
    left by single spaces. Words are runs of characters other than ASCII white
    space. A null or blank text has no runs and collapses to an empty one. Every
    row is judged on its own; columns named like the new ones are replaced.
    """
    rows = documents.drop("runs", "collapsed")
    schema = StructType(rows.schema.fields + StructType.fromDDL(FOUND).fields)
    return rows.mapInArrow(lambda batches: _collapse(batches, schema.names), schema)


def run_report(documents: DataFrame) -> DataFrame:
    """Per document: how many periodic runs its text has, the one that repeats most often, and digests.

    ``runs_sha256`` is taken over a line ``start,length,period`` for every run,
    ``collapsed_sha256`` over the text without repeats. ``exponent_milli`` is
    length by period in thousandths. Expects ``doc_id`` and ``text``.
    """
    found = collapse_runs(documents.select("doc_id", "text"))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    text = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("times"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length"))))
    return found.withColumn("_most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), (-F.col("_most.start")).alias("start"),
        F.col("_most.length").alias("length"), (-F.col("_most.period")).alias("period"),
        F.expr("1000 * _most.length div -_most.period").alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
