"""Secrets in texts: known formats, and random strings told apart by character Markov models.

Three formats are found by pattern. Other long strings are scored by two
first-order character models, one of random strings and one of ordinary
identifiers; those that the first explains better are secrets too. All work on
texts is built-in column functions.
"""

from __future__ import annotations

import json
import math
from collections import Counter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Kinds in their order of rank. A key-value pair counts if its value has 12 characters or more.
PATTERNS = {
    "assign": r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
}
LEAST_VALUE = 12
RANDOM = "random"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
TRAINING_ROWS = 2000  # documents that the character models are fitted on, at most
MARGIN = 0.5  # mean log-likelihood ratio per character from which a string counts as random
_CODES = 128
_SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def pattern_spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Leftmost, non-overlapping matches with their places in code points, from what lies between them."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as array<{_SPAN}>)").alias("spans"))

    def step(done: Column, item: Column) -> Column:
        first = done["at"] + F.char_length(item["gap"])
        end = first + F.char_length(item["value"])
        span = F.struct(first.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
                        item["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("value"))
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, step, lambda done: done["spans"])).otherwise(
        F.expr(f"cast(array() as array<{_SPAN}>)"))


class CharacterModels(NamedTuple):
    """Log-likelihood ratio (random over ordinary) of each pair of neighbouring ASCII characters."""

    ratios: list[float]

    def score(self, value: Column) -> Column:
        """Mean ratio per pair of neighbouring characters of an ASCII string."""
        table = F.from_json(F.lit(json.dumps(self.ratios)), "array<double>")
        codes = F.transform(F.split(value, ""), F.ascii)
        pairs = F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes) - 1),
                           lambda a, b: F.get(table, a * _CODES + b))
        return F.aggregate(pairs, F.lit(0.0), lambda a, b: a + b) / F.greatest(F.size(pairs), F.lit(1))


def fit_character_models(samples: DataFrame) -> CharacterModels:
    """Fit both models on labelled strings: columns ``value`` and ``secret`` (boolean).

    Only counts of character pairs reach the driver. Rare pairs lean on the
    frequency of the second character, and that on a uniform choice of 64
    characters, so the models also stand when one label is absent.
    """
    letters = F.split("value", "")
    pairs = samples.where(F.char_length("value") > 1).select("secret", F.explode(F.arrays_zip(
        F.slice(letters, F.lit(1), F.size(letters) - 1).alias("a"),
        F.slice(letters, F.lit(2), F.size(letters) - 1).alias("b"))).alias("pair"))
    counts = pairs.groupBy("secret", F.ascii("pair.a").alias("a"), F.ascii("pair.b").alias("b")).count()
    seen = {(r["secret"], r["a"], r["b"]): r["count"] for r in counts.where(f"a < {_CODES} and b < {_CODES}").collect()}
    after, single, every = Counter(), Counter(), Counter()
    for (secret, a, b), n in seen.items():
        after[secret, a] += n
        single[secret, b] += n
        every[secret] += n

    def log_chance(secret: bool, a: int, b: int) -> float:
        alone = (single[secret, b] + 0.5) / (every[secret] + 32)
        return math.log((seen.get((secret, a, b), 0) + 10 * alone) / (after[secret, a] + 10))

    return CharacterModels([round(log_chance(True, a, b) - log_chance(False, a, b), 4)
                            for a in range(_CODES) for b in range(_CODES)])


def base_spans(text: Column) -> Column:
    """Spans of the three known formats by start, then kind."""
    spans = {kind: pattern_spans(text, pattern, kind, rank) for rank, (kind, pattern) in enumerate(PATTERNS.items())}
    spans["assign"] = F.filter(spans["assign"], lambda span: F.char_length(
        F.regexp_extract(span["value"], PATTERNS["assign"], 2)) >= LEAST_VALUE)
    return F.array_sort(F.concat(*spans.values()))


def labelled_strings(documents: DataFrame) -> DataFrame:
    """Strings labelled by format: values of found secrets, and the words of 8 characters or more around them."""
    rows = (documents.select(F.coalesce("text", F.lit("")).alias("text")).orderBy(F.xxhash64("text"))
            .limit(TRAINING_ROWS).withColumn("found", base_spans(F.col("text"))))
    secret = rows.select(F.explode("found.value").alias("value")).select(
        F.regexp_extract("value", r"([A-Za-z0-9+/_=-]+)$", 1).alias("value"), F.lit(True).alias("secret"))
    words = F.regexp_extract_all("text", F.lit(r"(?<![A-Za-z0-9+/_=-])[A-Za-z][A-Za-z_-]{7,}(?![A-Za-z0-9+/_=-])"), F.lit(0))
    return secret.union(rows.select(F.explode(words), F.lit(False)))


def parts_outside(span: Column, known: Column) -> Column:
    """What remains of a span beside the ``known`` spans (by start), as spans; all of it where none overlaps."""
    def part(start: Column, end: Column) -> Column:
        value = F.substring(span["value"], start - span["start"] + 1, end - start)
        return F.array(F.struct(start.alias("start"), span["rank"].alias("rank"), end.alias("end"),
                                span["kind"].alias("kind"), value.alias("value")))

    def step(done: Column, other: Column) -> Column:
        before = F.when(other["start"] > done["at"], F.concat(done["parts"], part(done["at"], other["start"])))
        return F.struct(F.greatest(done["at"], other["end"]).alias("at"), before.otherwise(done["parts"]).alias("parts"))

    def rest(done: Column) -> Column:
        return F.when(done["at"] < span["end"], F.concat(done["parts"], part(done["at"], span["end"]))).otherwise(done["parts"])

    met = F.filter(known, lambda other: (other["end"] > span["start"]) & (other["start"] < span["end"]))
    start = F.struct(span["start"].alias("at"), F.expr(f"cast(array() as array<{_SPAN}>)").alias("parts"))
    return F.when(F.size(met) == 0, F.array(span)).otherwise(F.aggregate(met, start, step, rest))


def find_secrets(documents: DataFrame, models: CharacterModels) -> DataFrame:
    """``documents`` with ``base`` and ``secrets``: spans by start, those of known formats and all of them.

    A span has start, end (code points, end exclusive), kind and value. A null
    text counts as empty and has no spans. Of strings that overlap a known format,
    the parts outside it are judged on their own. Only strings with both letters
    and digits count as random; a part of 12 characters or more may have them in
    the rest of its string. Columns of these names are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    found = documents.withColumn("base", base_spans(text)).withColumn(
        "secrets", pattern_spans(text, CANDIDATE, RANDOM, len(PATTERNS)))

    def mixed(span: Column) -> Column:
        return span["value"].rlike("[0-9]") & span["value"].rlike("[A-Za-z]")

    def random(span: Column) -> Column:
        long = F.char_length(span["value"]) >= LEAST_VALUE
        return (long | mixed(span)) & (models.score(span["value"]) >= MARGIN)

    parts = F.flatten(F.transform(F.filter("secrets", mixed), lambda span: parts_outside(span, F.col("base"))))
    return found.withColumn("secrets", parts).withColumn(
        "secrets", F.array_sort(F.concat("base", F.filter("secrets", random))))


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced; overlapping spans give one mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, span: Column) -> Column:
        kept = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        out = F.when(span["start"] >= done["at"], F.concat(done["out"], kept, F.lit(mark))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"), out.alias("out"))

    def rest(done: Column) -> Column:
        return F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text)))

    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)


def span_list(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all secrets in every document, with counts and a checksum of those of known formats."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_secrets(documents, fit_character_models(labelled_strings(documents)))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in PATTERNS]
    return found.select("doc_id", *counts,
                        F.sha2(span_list(F.col("base")), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))
