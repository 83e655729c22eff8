"""Removal of passages that repeat across documents, in runs of whole sentences.

From every sentence on, the shortest run of at least two sentences and 24 words
is hashed. The first occurrence of a run in the corpus stays; sentences covered
by any later one are cut out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane.llm.words import TextSlice, Words, find_words, range_hashes, text_slices
from wattlane.session import cut_lineage

LEAST_SENTENCES = 2
LEAST_WORDS = 24
LONG_SENTENCE = 40
BROADCAST_RUNS = 2_000_000
_ENDS = np.zeros(256, bool)
_ENDS[[ord(c) for c in ".!?"]] = True
_RUN_SCHEMA = "doc_id bigint, row_key bigint, run bigint, start int, end int"


def sentence_ends(part: TextSlice, words: Words) -> np.ndarray:
    """Marks each word that ends a sentence: by its last character, a line break after it or the text's end.

    Sentences of more than 40 words, as in texts without punctuation, are also
    cut after words picked by their hash, so that equal passages are cut alike.
    """
    lines = np.concatenate([[0], np.cumsum(part.data == 10)])
    after = np.append(words.starts[1:], len(part.data)) if len(words.starts) else words.starts
    ends = _ENDS[part.data[words.ends - 1]] | (lines[after] > lines[words.ends])
    ends[words.bounds[1:][np.diff(words.bounds) > 0] - 1] = True
    last = np.flatnonzero(ends)
    sizes = np.diff(np.concatenate([[-1], last]))
    return ends | (np.repeat(sizes > LONG_SENTENCE, sizes) & (words.hashes % np.uint64(8) == 0))


def sentence_runs(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash, first and last byte (within the text) of every run of a slice."""
    words = find_words(part)
    last = np.flatnonzero(sentence_ends(part, words))
    if not len(last):
        return tuple(np.zeros(0, t) for t in (np.int64, np.uint64, np.int64, np.int64))
    first = np.concatenate([[0], last[:-1] + 1])
    # The sentence that holds the run's 24th word, and at least the next one.
    until = np.maximum(np.searchsorted(last, first + LEAST_WORDS - 1), np.arange(len(last)) + LEAST_SENTENCES - 1)
    text = np.searchsorted(words.bounds, first, "right") - 1
    fits = until < len(last)
    fits[fits] = last[until[fits]] < words.bounds[text[fits] + 1]
    first, end, text = first[fits], last[until[fits]], text[fits]
    offset = part.bounds[text]
    return text, range_hashes(words.hashes, first, end + 1), words.starts[first] - offset, words.ends[end] - offset


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(2)):
            text, hashes, start, end = sentence_runs(part)
            rows = pa.array(text + part.first)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(hashes.view(np.int64)),
                 pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))],
                ["doc_id", "row_key", "run", "start", "end"])


def without_spans(text: str, spans: list[dict]) -> str:
    """``text`` without the given byte ranges and the white space after each."""
    data, out, at = text.encode(), [], 0
    for start, end in sorted((s["start"], s["end"]) for s in spans):
        if start > at:
            out.append(data[at:start])
        if end > at:
            at = end + len(data[end:]) - len(data[end:].lstrip(b" \t\r\n")) if data[end: end + 1].isspace() else end
    return b"".join([*out, data[at:]]).decode()


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut out of ``text``, and ``removed_chars``, how much went.

    The first occurrence is that of the smallest doc_id. Rows equal in doc_id
    and text count as one document and keep the same text. Texts without a
    repeated run stay as they are; null stays null. A copy of a whole document
    keeps at most its last, short sentences. Columns named like the new one are
    replaced.
    """
    texts = documents.withColumn("_key", F.xxhash64("doc_id", "text"))
    runs = cut_lineage(texts.select(F.col("doc_id").cast("bigint").alias("doc_id"), "_key", F.col("text").cast("string"))
                       .mapInArrow(_runs, _RUN_SCHEMA))
    place = F.struct("doc_id", "row_key", "start")
    # Partial aggregation keeps a passage that a large share of documents holds from landing in one task.
    repeated = cut_lineage(runs.groupBy("run").agg(F.min(place).alias("_first"), F.max(place).alias("_last"))
                           .where("_first != _last").drop("_last"))
    repeated = F.broadcast(repeated) if repeated.count() <= BROADCAST_RUNS else repeated
    later = runs.join(repeated, "run").where(place != F.col("_first"))
    spans = later.groupBy(F.col("row_key").alias("_key")).agg(F.collect_set(F.struct("start", "end")).alias("_spans"))

    @F.udf("string")
    def cut(text, spans):
        return None if text is None else without_spans(text, spans)

    touched = F.col("_spans").isNotNull()
    cleaned = texts.join(spans, "_key", "left").withColumn("_cut", cut(F.when(touched, F.col("text")), "_spans"))
    kept = F.when(touched, F.col("_cut")).otherwise(F.col("text"))
    lost = F.coalesce(F.char_length("text") - F.char_length(kept), F.lit(0))
    return cleaned.withColumn("removed_chars", lost).withColumn("text", kept).drop("_key", "_spans", "_cut")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without passages that an earlier document holds already."""
    return remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
