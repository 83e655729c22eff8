"""Token sequences of one fixed length, packed from whole documents by best fit.

Documents become pieces of at most ``capacity`` tokens. The packing plan needs
only how many pieces have each length, so it is drawn up on the driver from at
most ``capacity`` counts, however large the corpus is:

* pieces longer than a third of a sequence are matched greedily, each with the
  longest partner that still fits, so at most two of them share a sequence;
* shorter pieces, longest first, fill the tightest gap that holds them.

Every piece then finds its place from its rank among the pieces of its length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattlane.llm.words import TextSlice, mix, powers, text_slices
from wattlane.session import cut_lineage

CAPACITY = 1024
END_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
CACHED_CHUNKS = 1_000_000
PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True
# Last bytes of characters that are surely not white space: printable ASCII, and
# two- or three-byte characters from blocks without white space, by first byte.
_PRINTED = np.zeros(256, bool)
_PRINTED[33:127] = True
_LEAD_2 = np.zeros(256, bool)
_LEAD_2[0xC3:0xE0] = True
_LEAD_3 = np.zeros(256, bool)
_LEAD_3[[0xE0, *range(0xE4, 0xED)]] = True


def chunk_starts(part: TextSlice) -> np.ndarray:
    """Where white space follows a printed character: no token crosses such a place."""
    data = part.data
    cut = np.zeros(len(data) + 1, bool)
    before = _PRINTED[data[:-1]]
    before[1:] |= _LEAD_2[data[:-2]] & (data[1:-1] >= 0x80)
    before[2:] |= _LEAD_3[data[:-3]] & (data[2:-1] >= 0x80)
    cut[1:-1] = _SPACE[data[1:]] & before
    cut[part.bounds[:-1]] = True
    cut[-1] = False
    return np.flatnonzero(cut)


class ChunkEncoder:
    """Token ids of many texts at once; each distinct chunk of text is tokenized once per process."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.forget()

    def forget(self) -> None:
        self.known: dict[int, int] = {}
        self.starts, self.sizes, self.ids = (np.zeros(0, t) for t in (np.int64, np.int64, np.uint32))

    def learn(self, keys: list[int], chunks: list[str]) -> None:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        starts = len(self.ids) + np.cumsum(sizes) - sizes
        self.known.update(zip(keys, range(len(self.known), len(self.known) + len(keys))))
        self.starts, self.sizes = np.append(self.starts, starts), np.append(self.sizes, sizes)
        self.ids = np.append(self.ids, np.fromiter((i for x in ids for i in x), np.uint32, sizes.sum()))

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """All token ids of a slice, and the bounds of each text's ids."""
        if len(part.data) < 4:
            texts = [part.data[a:b].tobytes().decode() for a, b in zip(part.bounds[:-1], part.bounds[1:])]
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            return (np.array([i for x in ids for i in x], np.uint32), np.cumsum([0, *map(len, ids)]))
        starts = chunk_starts(part)
        starts = starts[starts < len(part.data)]
        ends = np.append(starts[1:], len(part.data))
        up, down = powers(len(part.data) + 1)
        total = np.zeros(len(part.data) + 1, np.uint64)
        np.cumsum(mix(part.data.astype(np.uint64) + np.uint64(1)) * up[: len(part.data)], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(keys) > CACHED_CHUNKS:
            self.forget()
        names = keys.tolist()
        new = [i for i, k in enumerate(names) if k not in self.known]
        if new:
            raw = part.data.tobytes()
            spans = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self.learn([names[i] for i in new], [raw[a:b].decode() for a, b in spans])
        rows = np.fromiter(map(self.known.__getitem__, names), np.int64, len(names))[which]
        sizes = self.sizes[rows]
        upto = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[rows] - upto[:-1], sizes) + np.arange(upto[-1])]
        return ids, upto[np.searchsorted(starts, part.bounds)]


_encoders: dict[int, ChunkEncoder] = {}


def _pieces(batches: Iterator[pa.RecordBatch], tokenizer_json: str, capacity: int,
            end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = _encoders.setdefault(hash(tokenizer_json), None) or ChunkEncoder(tokenizer_json)
    _encoders[hash(tokenizer_json)] = encoder
    for batch in batches:
        for part in text_slices(batch.column(1)):
            ids, bounds = encoder.encode(part)
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            bounds = bounds + np.arange(len(bounds))
            totals = np.diff(bounds)
            counts = -(-totals // capacity)
            doc = np.repeat(np.arange(len(totals)), counts)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)
            head = totals - (counts - 1) * capacity
            start = np.where(piece > 0, head[doc] + (piece - 1) * capacity, 0)
            length = np.where(piece > 0, capacity, head[doc])
            edges = np.append(bounds[doc] + start, bounds[-1]) * 4
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(doc + part.first)), pa.array(piece, pa.int32()), pa.array(start),
                pa.array(length),
                pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(edges.astype(np.int32)),
                                                             pa.py_buffer(ids)]),
            ], ["doc_id", "piece", "start", "length", "ids"])


def tokenize_pieces(documents: DataFrame, tokenizer_path: str | None = None, capacity: int = CAPACITY,
                    end_id: int = END_ID) -> DataFrame:
    """Cut every document's token ids into pieces of at most ``capacity``.

    A document is its text's ids followed by ``end_id``; a null text counts as
    empty, so every row gives at least one piece. Only longer documents are
    cut, and only their first piece is shorter than ``capacity``. ``ids`` holds
    the piece's ids as little-endian 32-bit numbers. Other columns are dropped.

    ``tokenizer_path`` is a JSON file of the ``tokenizers`` library and
    defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        tokenizer_json = file.read()
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(lambda batches: _pieces(batches, tokenizer_json, capacity, end_id), PIECE_SCHEMA)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> np.ndarray:
    """Where the pieces of each length go, from how many there are.

    Returns rows (length, first rank, first sequence, pieces per sequence,
    offset) ordered by length and rank: from that rank on, pieces of that length
    fill consecutive sequences, so many each, starting at the offset. Every step
    uses up a length or a kind of gap, so the plan's size depends on
    ``capacity`` alone.
    """
    left = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    ranks, plan, opened = np.zeros(capacity + 1, np.int64), [], 0
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def place(length: int, first: int, sequences: int, each: int, offset: int) -> None:
        plan.append((length, ranks[length], first, each, offset))
        ranks[length] += sequences * each
        left[length] -= sequences * each

    third = capacity // 3
    for length in range(capacity, third, -1):
        while left[length]:
            fitting = np.flatnonzero(left[third + 1: min(capacity - length, length) + 1])
            if len(fitting) and fitting[-1] + third + 1 == length and left[length] == 1:
                fitting = fitting[:-1]
            partner = int(fitting[-1]) + third + 1 if len(fitting) else 0
            if partner == length:
                sequences = int(left[length]) // 2
                place(length, opened, sequences, 2, 0)
            else:
                sequences = int(min(left[length], left[partner]) if partner else left[length])
                place(length, opened, sequences, 1, 0)
                if partner:
                    place(partner, opened, sequences, 1, length)
            gaps[capacity - length - partner].append((opened, sequences))
            opened += sequences
    for length in range(third, 0, -1):
        while left[length]:
            gap = next((g for g in range(length, capacity + 1) if gaps[g]), None)
            if gap is None:
                sequences = -(-int(left[length]) // (capacity // length))
                gap, first = capacity, opened
                opened += sequences
            else:
                first, sequences = gaps[gap].pop()
            each = gap // length
            full = min(sequences, int(left[length]) // each)
            if full:
                place(length, first, full, each, capacity - gap)
                gaps[gap - each * length].append((first, full))
            if full < sequences and left[length]:
                rest = int(left[length])
                place(length, first + full, 1, rest, capacity - gap)
                gaps[gap - rest * length].append((first + full, 1))
                full += 1
            if full < sequences:
                gaps[gap].append((first + full, sequences - full))
    return np.array(sorted(plan), np.int64).reshape(-1, 5)


def _place_column(plan: np.ndarray, length: Column, rank: Column) -> Column:
    """Sequence and offset of the piece with this rank among the pieces of its length."""
    wide = int(plan[:, 1].max(initial=0)) + 1

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        size, at = length.to_numpy(), rank.to_numpy()
        order = np.searchsorted(plan[:, 0] * wide + plan[:, 1], size * wide + np.minimum(at, wide - 1), "right") - 1
        _, first_rank, first, each, offset = plan[order].T
        behind = at - first_rank
        return pd.DataFrame({"sequence_id": first + behind // each, "offset": offset + behind % each * size})

    return place(length, rank)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece (column ``length``, 1 to ``capacity``) a ``sequence_id`` and an ``offset``.

    Sequences are filled gaplessly from offset 0. Other columns pass through;
    equal rows are separate pieces. An empty input gives an empty result.
    """
    spark = pieces.sparkSession
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Stored once with a row number, so that ranks are the same in every later pass.
    stored = cut_lineage(pieces.withColumn("_row", F.monotonically_increasing_id()))
    stored = stored.withColumn("_group", F.pmod(F.xxhash64("_row"), F.lit(groups)).cast("int"))
    counts = cut_lineage(stored.groupBy("length", "_group").agg(F.count("*").alias("_n")))
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    plan = plan_sequences(totals, capacity)
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    order = Window.partitionBy("length", "_group").orderBy("_row")
    ranked = (stored.join(earlier, ["length", "_group"])
              .withColumn("_rank", F.col("_earlier") + F.row_number().over(order) - 1))
    placed = ranked.withColumn("_place", _place_column(plan, F.col("length"), F.col("_rank")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens, with a checksum of each piece's ids."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    pieces = tokenize_pieces(documents).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(pieces)
