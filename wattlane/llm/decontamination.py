"""Benchmark questions in documents, also with their numbers, names or units exchanged.

Texts become templates: numbers, names and units turn into typed placeholders.
Windows of template words are hashed and joined with those of the benchmark.
Where enough of an item is found in one place, the values behind the
placeholders must match consistently: one benchmark value may stand for one
other value only. Everything is built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlane.session import cut_lineage

WINDOW_WORDS = 8
LEAST_WINDOWS = 7  # as many as 14 words in a row have
LEAST_ORDINARY = 3  # short items with fewer words besides their values must be there with the same values
LEAST_SHARE = 0.25
LEAST_CONSISTENCY = 0.75
BROADCAST_WINDOWS = 1_000_000
UNITS = ("mm cm km kg mg ml kwh mph kph gb mb inch inches foot feet yard yards mile miles meter meters metre metres "
         "gram grams pound pounds ounce ounces liter liters litre litres gallon gallons second seconds minute minutes "
         "hour hours day days week weeks month months year years dollar dollars euro euros cent cents percent degree "
         "degrees").split()
_MARK = "¤"  # stands before placeholders, and in their place
_JOIN = "¦"  # within a value of several parts
# Every capitalised word may be a name: whether it starts a sentence depends on what stands before it.
_NAMES = r"(?<![\p{L}\p{N}])(\p{Lu}\p{Ll}[\p{L}\p{N}]*)[\s-]+(?=\p{Lu}\p{Ll})"
_DIGITS = r"(?<=\d)[.,](?=\d)"
_NAME = rf"(?=\p{{Lu}}\p{{Ll}})(?<![\p{{L}}\p{{N}}{_JOIN}])"
_UNIT = rf"(?<=\d)\x20?(?=(?i:{'|'.join(UNITS)})(?![\p{{L}}\p{{N}}]))"
_NUMBER = rf"(?=\d)(?<![\p{{L}}\p{{N}}{_JOIN}])"


def marked_text(text: Column) -> Column:
    """Lower-case words without punctuation, each value marked with its type.

    A number with its separators is one value, and so are neighbouring capitalised words.
    """
    text = F.regexp_replace(F.regexp_replace(text, _NAMES, f"$1{_JOIN}"), _DIGITS, _JOIN)
    for pattern, kind in ((_NAME, "p"), (_UNIT, "u"), (_NUMBER, "n")):
        text = F.regexp_replace(text, pattern, f" {_MARK}{kind}")
    return F.trim(F.regexp_replace(F.lower(text), rf"[^\p{{L}}\p{{N}}{_MARK}{_JOIN}]+", " "))


def template_words(marked: Column) -> Column:
    """Words of a marked text with placeholders for its values."""
    return F.split(F.regexp_replace(marked, rf"({_MARK}[pun])[^ ]*", "$1"), " ")


def plain_words(marked: Column) -> Column:
    """Words of a marked text with its values as they are."""
    return F.split(F.regexp_replace(F.regexp_replace(marked, f"{_MARK}[pun]", ""), _JOIN, " "), " ")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often inner functions refer to it."""
    return F.transform(F.array(value), use)[0]


def _runs(hashes: Column, size: int) -> Column:
    """Hashes of runs of ``size`` words, from two shorter ones each; the last ones run over the end."""
    if size == 1:
        return hashes
    half = 1 << (size - 1).bit_length() - 1
    return _once(_runs(hashes, half), lambda x: F.transform(x, lambda own, i: F.xxhash64(own, F.get(x, i + size - half))))


def word_windows(words: Column, sizes: list[int]) -> Column:
    """Hashes of all runs of so many words, as pairs (here, window) with the place of the first word from 1."""
    def windows(hashes: Column) -> Column:
        return F.concat(*[F.transform(
            F.slice(_runs(hashes, size), F.lit(1), F.greatest(F.size(hashes) - size + 1, F.lit(0))),
            lambda window, i: F.struct((i + 1).alias("here"), window.alias("window"))) for size in sizes])

    return _once(F.transform(words, lambda word: F.xxhash64(word)), windows)


def consistent_share(document: Column, item: Column, places: Column) -> Column:
    """Share of an item's different values that stand for one value only where windows match.

    ``places`` holds pairs (here, there): where a window starts in the document and in the item. 1 without values.
    The item's first and last word don't count, as a name there may go on in the document.
    """
    last = F.size(item) - 1
    item = F.transform(item, lambda word, i: F.when((i > 0) & (i < last), word).otherwise(""))

    def pairs(words: Column) -> Column:
        return F.flatten(F.transform(places, lambda p: F.zip_with(
            F.slice(words["item"], p["there"], F.lit(WINDOW_WORDS)),
            F.slice(words["document"], p["here"], F.lit(WINDOW_WORDS)),
            lambda there, here: F.struct(there.alias("there"), here.alias("here")))))

    def share(values: Column) -> Column:
        different = F.size(F.array_distinct(F.transform(values, lambda pair: pair["there"])))
        return F.when(F.size(values) == 0, 1.0).otherwise(different / F.size(values))

    found = _once(F.struct(document.alias("document"), item.alias("item")), pairs)
    return _once(F.array_distinct(F.filter(found, lambda pair: F.startswith(pair["there"], F.lit(_MARK)))), share)


def item_windows(items: DataFrame) -> DataFrame:
    """``items`` (with ``_item``, a marked text) once for each window, with its ``size``, its place ``there`` and ``_n``.

    Items of fewer than eight words have one window of all their words as they
    are (``exact``), and one with placeholders unless few other words are left.
    """
    template, plain = template_words(F.col("_item")), plain_words(F.col("_item"))
    ordinary = F.size(F.filter(template, lambda word: ~F.startswith(word, F.lit(_MARK))))
    exact = (F.when(F.size(template) >= WINDOW_WORDS, F.array(F.lit(False)))
             .when(ordinary >= LEAST_ORDINARY, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(True))))
    sized = items.withColumn("exact", F.explode(exact)).withColumn(
        "size", F.when(F.col("exact"), F.size(plain)).otherwise(F.least(F.size(template), F.lit(WINDOW_WORDS))))
    kinds = [(r["exact"], r["size"]) for r in sized.select("exact", "size").distinct().collect()]
    windows = F.lit(None)
    for exact, size in kinds:
        own = word_windows(plain if exact else template, [size])
        windows = F.when((F.col("exact") == exact) & (F.col("size") == size), own).otherwise(windows)
    windows = windows if kinds else word_windows(template, [WINDOW_WORDS])
    return (sized.withColumn("_windows", windows).withColumn("_n", F.size("_windows"))
            .select("*", F.explode("_windows").alias("_window")).drop("_windows")
            .select("*", F.col("_window.here").alias("there"), "_window.window").drop("_window"))


def occurrences(found: DataFrame, key: list[str]) -> DataFrame:
    """``found`` with ``_part``: which occurrence of the item in the text a match belongs to.

    Matches of one occurrence are about equally far from their places in the
    item; whole copies are at least its length apart. Every match is also in
    part -1, all of them together, for items that are spread over a text.
    """
    order = Window.partitionBy(*key).orderBy(F.col("here") - F.col("there"), "here")
    offset = F.col("here") - F.col("there")
    fresh = (offset - F.lag(offset).over(order) > F.col("_n") / 2).cast("int")
    parted = found.withColumn("_fresh", F.coalesce(fresh, F.lit(0))).withColumn("_part", F.sum("_fresh").over(order))
    return parted.withColumn("_part", F.explode(F.array("_part", F.lit(-1).cast("bigint")))).drop("_fresh")


def contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of doc_id and item_id where a document holds a benchmark item or a good part of it.

    ``share`` is the part of the item's windows found, ``consistency`` the part
    of its exchanged values that fit together, both in one occurrence of the
    item. At least a quarter of the item and seven windows, as in 14 words in a
    row, (or all of a shorter item) must be there. Null and empty texts and
    items match nothing; a repeated row counts once.
    """
    items = benchmark.select("item_id", marked_text(F.coalesce("text", F.lit(""))).alias("_item")).where("_item != ''")
    items = items.dropDuplicates(["item_id", "_item"])
    wanted = cut_lineage(item_windows(items).select(
        "window", "item_id", F.xxhash64("_item").alias("_item_key"), "there", "_n", "exact", "size"))
    sizes = {exact: [r["size"] for r in wanted.where(F.col("exact") == exact).select("size").distinct().collect()]
             for exact in (False, True)}
    # The benchmark is small as a rule; a large one is joined by shuffling.
    wanted = F.broadcast(wanted.drop("size")) if wanted.count() <= BROADCAST_WINDOWS else wanted.drop("size")

    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("_key", F.xxhash64("doc_id", "text"))
    windows = word_windows(template_words(F.col("_marked")), sizes[False] or [WINDOW_WORDS])
    if sizes[True]:
        windows = F.concat(windows, word_windows(plain_words(F.col("_marked")), sizes[True]))
    windows = (texts.select("_key", marked_text(F.col("text")).alias("_marked"))
               .select("_key", F.inline(windows)))
    key = ["_key", "item_id", "_item_key", "_n", "exact"]
    found = (occurrences(windows.join(wanted, "window").select(*key, "here", "there").distinct(), key).groupBy(*key, "_part")
             .agg(F.collect_set(F.struct("here", "there")).alias("_places"), F.count_distinct("there").alias("_found")))
    least = F.greatest(F.least(F.lit(LEAST_WINDOWS), "_n"), F.col("_n") * LEAST_SHARE)
    found = cut_lineage(found.where(F.col("_found") >= least))
    near = found if found.count() > BROADCAST_WINDOWS else F.broadcast(found)
    both = (texts.join(near, "_key").join(items.select("item_id", F.xxhash64("_item").alias("_item_key"), "_item"),
                                          ["item_id", "_item_key"]))
    fit = F.when(F.col("exact"), 1.0).otherwise(
        consistent_share(F.split(marked_text(F.col("text")), " "), F.split("_item", " "), F.col("_places")))
    return (both.select("doc_id", "item_id", (F.col("_found") / F.col("_n")).alias("share"), fit.alias("consistency"))
            .where(F.col("consistency") >= LEAST_CONSISTENCY)
            .groupBy("doc_id", "item_id").agg(F.max("share").alias("share"), F.max("consistency").alias("consistency")))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        spark.read.parquet(f"{data_dir}/benchmark.parquet"))
