"""MinHash fingerprints of documents, and near-duplicate search with them.

A fingerprint keeps 16 bits of the smallest value of each of 128 universal hash
functions over the text's five-word shingles. The share of equal places
estimates the Jaccard similarity of two shingle sets, with a standard error
below 0.045.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlane.llm.groups import groups_of, text_sets
from wattlane.llm.similarity import BROADCAST_ROWS, links_in_buckets, shared_buckets
from wattlane.llm.words import TextSlice, find_words, mix, shingle_hashes, text_slices
from wattlane.session import cut_lineage

PERMUTATIONS = 128
BAND_ROWS = 4
SHINGLE_WORDS = 5
_MULTIPLIERS = np.random.default_rng(9).integers(0, 2**63, PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD = "[^ \\t-\\r]"
_WIDTH = 2 * PERMUTATIONS  # bytes


def min_hashes(part: TextSlice) -> np.ndarray:
    """One row of 16-bit minima per text; texts without words share a row of zeros."""
    hashes, bounds = shingle_hashes(find_words(part), SHINGLE_WORDS)
    full = np.diff(bounds) > 0
    out = np.zeros((len(full), PERMUTATIONS), np.uint16)
    if full.any():
        least = np.empty((int(full.sum()), PERMUTATIONS), np.uint64)
        turned = np.empty_like(hashes)
        for i, multiplier in enumerate(_MULTIPLIERS):
            np.multiply(hashes, multiplier, out=turned)
            least[:, i] = np.minimum.reduceat(turned, bounds[:-1][full])
        out[full] = (mix(least) >> np.uint64(48)).astype(np.uint16)
    return out


def _packed(rows: np.ndarray) -> pa.Array:
    edges = np.arange(len(rows) + 1, dtype=np.int32) * _WIDTH
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(rows))])


def _unpacked(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, PERMUTATIONS)


def fingerprint_column(texts: pa.Array) -> pa.Array:
    """Fingerprints (256 bytes each) of a column of texts; null counts as empty."""
    parts = [min_hashes(part) for part in text_slices(texts)]
    return _packed(np.concatenate(parts) if parts else np.zeros((0, PERMUTATIONS), np.uint16))


def with_fingerprints(documents: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` with a binary column ``fingerprint``; equal texts have equal ones."""
    @F.arrow_udf("binary")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return fingerprint_column(texts)

    return documents.withColumn("fingerprint", fingerprint(F.col(text).cast("string")))


def text_key() -> Column:
    """Hash of ``text``; texts without words are told apart by doc_id too."""
    return F.when(F.col("text").rlike(_WORD), F.xxhash64("text")).otherwise(F.xxhash64("text", "doc_id"))


def near_duplicate_groups(documents: DataFrame, similarity: float = 0.75) -> DataFrame:
    """Group documents whose five-word shingle sets are about ``similarity`` alike or more.

    Fingerprints are cut into bands of four places. All texts that share a band
    are compared, unless they are linked already; links are kept when the exact
    Jaccard similarity reaches the threshold. Returns doc_id, ``text_id`` (see
    :func:`text_key`) and ``group_id``, the smallest doc_id of the group. Texts
    without words, and null texts, stay alone.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    keyed = texts.withColumn("text_id", text_key())
    distinct = keyed.where(F.col("text").rlike(_WORD)).dropDuplicates(["text_id"]).select("text_id", "text")
    bands = F.expr(f"transform(sequence(0, {PERMUTATIONS // BAND_ROWS - 1}), "
                   f"i -> xxhash64(i, substring(fingerprint, i * {2 * BAND_ROWS} + 1, {2 * BAND_ROWS})))")
    members = shared_buckets(with_fingerprints(distinct).select("text_id", F.explode(bands).alias("bucket")))
    sets = cut_lineage(text_sets(distinct.join(members.select("text_id").distinct(), "text_id")))
    return groups_of(keyed.select("doc_id", "text_id"), links_in_buckets(members, sets, similarity), "group_id")


def _with_next(documents: DataFrame) -> DataFrame:
    """Each document beside the next one in ascending doc_id; the first follows the last.

    Documents are cut into id ranges whose bounds are ids of documents. The
    first document of a range is also sent to the range before, so every
    successor is found within one range.
    """
    spark = documents.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key = F.coalesce("doc_id", F.lit(2**63 - 1))
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    least, middle = documents.agg(F.min(key), F.percentile_approx(key, shares, 10 * ranges)).first()
    bounds = np.array(sorted({least, *(middle or [])} - {None}), np.int64)

    @F.arrow_udf("array<int>")
    def ranges_of(keys: pa.Array) -> pa.Array:
        ids = keys.to_numpy(zero_copy_only=False)
        own = np.searchsorted(bounds, ids, "right") - 1
        return pa.array([[a, (a - 1) % len(bounds)] if first else [a]
                         for a, first in zip(own.tolist(), (bounds[own] == ids).tolist())], pa.list_(pa.int32()))

    dealt = (documents.withColumn("_key", key).withColumn("_ranges", ranges_of("_key"))
             .select("*", F.posexplode("_ranges").alias("_copy", "_range")).drop("_ranges"))
    order = Window.partitionBy("_range").orderBy("_copy", "_key", F.xxhash64("text"))
    return (dealt.withColumn("next_text", F.lead("text").over(order))
            .withColumn("next_fingerprint", F.lead("fingerprint").over(order))
            .where("_copy = 0").drop("_copy", "_key", "_range"))


def fingerprinted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document, the same text with its end replaced, and compare both and the next document.

    ``group_id`` is the smallest doc_id among the document's near duplicates.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    length = F.char_length("text").cast("bigint")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), (length - half).cast("int")), F.substring("next_text", F.lit(1), half))
    rows = _with_next(with_fingerprints(texts)).select(
        "doc_id", text_key().alias("text_id"), length.alias("n_chars"), edited.alias("edited"), "fingerprint", "next_fingerprint")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, text_id, n_chars, sha, text, own, following = batch.columns
            changed = fingerprint_column(text)
            a, b, c = _unpacked(own), _unpacked(changed), _unpacked(following)
            yield pa.RecordBatch.from_arrays(
                [doc_id, text_id, n_chars, sha, own, changed, pa.array((a == b).mean(axis=1)), pa.array((a == c).mean(axis=1))],
                names)

    names = ["doc_id", "text_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    schema = ("doc_id bigint, text_id bigint, n_chars bigint, edited_sha256 string, fingerprint binary, edited_fingerprint binary, "
              "near_edited double, near_next double")
    compared = rows.select("doc_id", "text_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "edited", "fingerprint",
                           "next_fingerprint").mapInArrow(compare, schema)
    text_of = {c: F.lower(F.hex(c)) for c in ("fingerprint", "edited_fingerprint")}
    # Most documents are alone in their group: only the others are looked up.
    grouped = cut_lineage(near_duplicate_groups(texts).where("group_id is distinct from doc_id")
                          .groupBy("text_id").agg(F.min("group_id").alias("group_id")))
    grouped = F.broadcast(grouped) if grouped.count() <= BROADCAST_ROWS else grouped
    found = compared.join(grouped, "text_id", "left").withColumn("group_id", F.coalesce("group_id", "doc_id"))
    return found.withColumns(text_of).drop("text_id")
