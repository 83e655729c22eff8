"""Ranked search for many queries at once over an inverted index, by block-max MaxScore.

The index is built in shards of whole documents. A posting list holds, per
document with the term, how often it occurs there. Lists are stored in blocks of
128 postings with narrow document gaps; each block states its last document, its
highest count and its shortest document, from which its highest score follows
for any corpus statistics.

A query's lists are read in order of the most they can add. Once the lists that
are left cannot lift a new document among the best ones, only documents already
found stay candidates. Those are checked against the bounds of the lists and then
of single blocks, and only blocks that still matter are unpacked. A task keeps the
best documents of each query over all its shards; these are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlane.llm.words import PUNCTUATION, TextWords, column_slices, text_slices, text_words
from wattlane.session import cut_lineage

BEST = 10
BLOCK = 128
SHARD_BYTES = 32 << 20
QUERIES_AT_ONCE = 10_000
MERGE_GROUPS = 64
NO_ID = -(1 << 63)
_INDEX = ("shard bigint, term string, n_docs bigint, n_words bigint, docs binary, counts binary, "
          "last_doc binary, most binary, shortest binary")
_NAMES = [column.split()[0] for column in _INDEX.split(", ")]
_LETTERS = np.where(PUNCTUATION, 32, np.arange(256)).astype(np.uint8)
_LETTERS[65:91] += 32


def text_terms(column: pa.Array) -> TextWords:
    """Terms of every text: runs of letters, digits and all characters beyond ASCII, with A-Z in lower case."""
    parts = list(text_slices(column))
    data = np.concatenate([np.zeros(0, np.uint8), *(_LETTERS[part.data] for part in parts)])
    offsets = np.cumsum(np.concatenate([np.zeros(1, np.int64), *(np.diff(part.bounds) for part in parts)]))
    return text_words(pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets), pa.py_buffer(data)))


def _narrow(values: np.ndarray) -> bytes:
    """Values in as few bytes each as the largest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0)))).tobytes()


def _pack_list(docs: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> tuple[bytes, ...]:
    """A posting list in blocks: document gaps, counts, and each block's last document, highest count and least length.

    The last block is filled up with postings of no occurrence in its last document.
    """
    fill = (0, -len(docs) % BLOCK)
    docs, lengths = (np.pad(x, fill, mode="edge").reshape(-1, BLOCK) for x in (docs, lengths))
    counts = np.pad(counts, fill).reshape(-1, BLOCK)
    return (_narrow(np.diff(docs, axis=1, prepend=docs[:, :1])), _narrow(counts), docs[:, -1].tobytes(),
            counts.max(axis=1).tobytes(), lengths.min(axis=1).tobytes())


def _index(batches: Iterator[pa.RecordBatch], wanted: pa.Array) -> Iterator[pa.RecordBatch]:
    shard = TaskContext.get().partitionId() << 32
    names = wanted.to_pylist()
    for batch in batches:
        for first, size in column_slices(batch.column(1), SHARD_BYTES):
            words = text_terms(batch.column(1).slice(first, size))
            lengths = np.diff(words.bounds)
            term = pc.index_in(words.distinct, value_set=wanted).fill_null(-1).to_numpy().astype(np.int64)[words.codes]
            places = term * size + np.repeat(np.arange(size), lengths)
            places, counts = np.unique(places[term >= 0], return_counts=True)
            term, doc = places // size, places % size
            cuts = np.flatnonzero(np.diff(term, prepend=-1, append=-1))
            doc_ids = batch.column(0).slice(first, size).to_numpy()
            # The row without a term holds the documents themselves.
            rows = [("", int((lengths > 0).sum()), int(lengths.sum()), doc_ids.tobytes(), lengths.tobytes(), b"", b"", b"")]
            rows += [(names[term[a]], int(b - a), int(counts[a:b].sum()), *_pack_list(doc[a:b], counts[a:b], lengths[doc[a:b]]))
                     for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist())]
            yield pa.RecordBatch.from_arrays([pa.array([shard] * len(rows)), *map(pa.array, zip(*rows))], _NAMES)
            shard += 1


def index_documents(documents: DataFrame, terms: list[str]) -> DataFrame:
    """Posting lists of the given terms over all documents, in shards of about 32 MB of text.

    Needs ``doc_id`` and ``text``. Documents count with all their terms, whether
    they are given or not. A row is one shard's list of one term.
    """
    rows = documents.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)), F.col("text").cast("string"))
    wanted = pa.array(sorted(terms), pa.large_string())
    return rows.mapInArrow(lambda batches: _index(batches, wanted), _INDEX)


class Corpus(NamedTuple):
    """What scores need to know of all documents: how many have terms, their terms in all, and each term's weight."""

    n_docs: int
    n_words: int
    weights: dict[str, int]

    def gains(self, weight: int, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What a term adds to the score of documents of these lengths that hold it so many times."""
        long = 10 + 90 * lengths * self.n_docs // self.n_words
        return weight * (1_000_000_000 * counts // (1000 * counts + 8 * long))


def corpus_statistics(index: DataFrame) -> Corpus:
    """Statistics over all shards; as many rows reach the driver as the index has terms."""
    rows = index.groupBy("term").agg(F.sum("n_docs").alias("docs"), F.sum("n_words").alias("words")).collect()
    n_docs, n_words = next(((r.docs, r.words) for r in rows if not r.term), (0, 0))
    weights = {r.term: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r.docs + 1))) for r in rows if r.term}
    return Corpus(n_docs, n_words, weights)


class PostingList:
    """One term's list in one shard, unpacked block by block."""

    def __init__(self, row: dict, corpus: Corpus, lengths: np.ndarray):
        self.weight, self.corpus, self.lengths, self.row = corpus.weights[row["term"]], corpus, lengths, row
        self.last = np.frombuffer(row["last_doc"], np.int64)
        self.bounds = corpus.gains(self.weight, *(np.frombuffer(row[x], np.int64) for x in ("most", "shortest")))
        self.bound = int(self.bounds.max())
        self.whole = None

    def _blocks(self, name: str) -> np.ndarray:
        data = self.row[name]
        return np.frombuffer(data, f"<u{len(data) // (len(self.last) * BLOCK)}").reshape(-1, BLOCK)

    def unpack(self, blocks: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Documents of the given blocks and what the term adds to each."""
        steps = np.cumsum(self._blocks("docs")[blocks], axis=1, dtype=np.int64)
        docs = (self.last[blocks][:, None] - steps[:, -1:] + steps).ravel()
        counts = self._blocks("counts")[blocks].ravel().astype(np.int64)
        docs, counts = docs[counts > 0], counts[counts > 0]
        return docs, self.corpus.gains(self.weight, counts, self.lengths[docs])

    def all(self) -> tuple[np.ndarray, np.ndarray]:
        if self.whole is None:
            self.whole = self.unpack(slice(None))
        return self.whole


def best_in_shard(lists: list[PostingList], n_docs: int, least: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that may be among the ``k`` best, and their scores; none below ``least`` is needed."""
    lists = sorted(lists, key=lambda x: -x.bound)
    rest = np.cumsum([0, *(x.bound for x in reversed(lists))])[::-1].tolist()
    total, found = np.zeros(n_docs, np.int64), None
    for i, own in enumerate(lists):
        if found is None and rest[i] >= least:
            docs, gains = own.all()
            total[docs] += gains
            if n_docs > k:
                least = max(least, int(np.partition(total, -k)[-k]))
            continue
        # From here on, no document that has not been found yet can be among the best.
        found = np.flatnonzero(total) if found is None else found
        found = found[total[found] + rest[i] >= least]
        if not len(found):
            break
        block = np.searchsorted(own.last, found)
        bounds = np.append(own.bounds, 0)[block]
        possible = total[found] + bounds + rest[i + 1] >= least
        found, block = found[possible], block[possible]
        docs, gains = own.unpack(np.unique(block[block < len(own.last)]))
        total[docs] += gains
        if len(found) > k:
            least = max(least, int(np.partition(total[found], -k)[-k]))
    found = np.flatnonzero(total) if found is None else found
    found = found[total[found] >= least]
    return found, total[found]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """Rows of one shard after the other, from rows ordered by shard."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return (list(own) for _, own in groupby(rows, key=lambda row: row["shard"]))


def _search(batches: Iterator[pa.RecordBatch], queries: dict, corpus: Corpus, k: int) -> Iterator[pa.RecordBatch]:
    best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in queries}
    for documents, *rows in _shards(batches):
        doc_ids, lengths = (np.frombuffer(documents[x], np.int64) for x in ("docs", "counts"))
        lists = {row["term"]: PostingList(row, corpus, lengths) for row in rows}
        for item, terms in queries.items():
            ids, scores = best[item]
            own = [lists[term] for term in terms if term in lists]
            found, total = best_in_shard(own, len(lengths), int(scores[-1]) if len(scores) == k else 1, k)
            ids, scores = np.append(ids, doc_ids[found]), np.append(scores, total)
            order = np.lexsort((ids, -scores))[:k]
            best[item] = ids[order], scores[order]
    items = [item for item, (ids, _) in best.items() for _ in ids]
    ids, scores = (np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*best.values()))
    yield pa.RecordBatch.from_arrays([pa.array(items, pa.int64()), pa.array(ids), pa.array(scores)], ["item_id", "doc_id", "score"])


def _ranked(found: DataFrame, k: int, *by: str) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(documents: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` documents that score highest for each query: (item_id, rank, doc_id, score), best first.

    ``documents`` needs ``doc_id`` and ``text``, ``queries`` ``item_id`` and
    ``text``; other columns are ignored. Only scores above 0 count, equal scores
    rank by ascending doc_id. Texts are searched whole. Null texts have no terms,
    and neither documents nor queries without terms are found. Rows of queries
    with the same id are one query of all their terms. Queries are searched for
    in blocks of about 10,000, each against all documents.
    """
    spark = documents.sparkSession
    queries = queries.select(F.col("item_id").cast("bigint").alias("item_id"), F.col("text").cast("string").alias("text"))
    blocks = -(-queries.count() // QUERIES_AT_ONCE)
    found = [spark.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")]
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        terms: dict = {}
        if rows.num_rows:
            words = text_terms(rows["text"].chunk(0))
            names = words.distinct.to_pylist()
            for i, item in enumerate(rows["item_id"].to_pylist()):
                own = words.codes[words.bounds[i]: words.bounds[i + 1]].tolist()
                terms.setdefault(item, set()).update(names[code] for code in own)
        if any(terms.values()):
            index = cut_lineage(index_documents(documents, list(set().union(*terms.values()))))
            found.append(_search_index(index, terms, k))
    merged = _ranked(reduce(DataFrame.union, found).withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(MERGE_GROUPS))),
                     k, "item_id", "_group")
    return _ranked(merged, k, "item_id").select(
        "item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def _search_index(index: DataFrame, queries: dict, k: int) -> DataFrame:
    corpus = corpus_statistics(index)
    return (index.repartition("shard").sortWithinPartitions("shard", "term")
            .mapInArrow(lambda batches: _search(batches, queries, corpus, k), "item_id bigint, doc_id bigint, score bigint"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
