"""Byte-pair encoding and decoding of a corpus through a table of its distinct words.

Texts are split into words, every distinct word of the corpus is encoded once,
and its ids return to the places where it occurs. Words travel per block of
texts, not per occurrence: a block numbers its distinct words, holds the numbers
in place of its texts, and sends the words out in one list per hash bucket.
A word always falls into the same bucket, where it is encoded for all blocks.
Decoding joins ids with the pieces of text they stand for.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from wattlane.llm.words import TextWords, column_slices, range_hashes, text_words

TOKENIZER_FILE = "word_bpe_49k.json"
BLOCK_BYTES = 12 << 20
DECODED_IDS = 1 << 20
ENCODED_WORDS = 10_000
BUCKETS_PER_PARTITION = 8
_TEXTS = "block bigint, doc_id array<bigint>, bounds array<int>, n_words int, codes binary"
_LISTS = "owner bigint, bucket int, n int, places binary, words string"


def _pack(numbers: np.ndarray) -> bytes:
    """Compressed 32-bit numbers: their lowest bytes first, then the second ones and so on."""
    return pa.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd"), np.uint8) if n else np.zeros(0, np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel()


def _buckets(words: pa.StringArray, buckets: int) -> np.ndarray:
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int32)[: len(words) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return (range_hashes(data.astype(np.uint64) + np.uint64(1), offsets[:-1], offsets[1:]) % np.uint64(buckets)).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, TextWords]]:
    """Number, document ids and words of every block of texts."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for first, size in column_slices(batch.column(1), BLOCK_BYTES):
            yield block, batch.column(0).slice(first, size), text_words(batch.column(1).slice(first, size))
            block += 1


def _numbered_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, doc_id, words in _blocks(batches):
        yield pa.RecordBatch.from_arrays([
            pa.array([block]), pa.ListArray.from_arrays(pa.array([0, len(doc_id)], pa.int32()), doc_id),
            pa.array([words.bounds.astype(np.int32)]), pa.array([len(words.distinct)], pa.int32()),
            pa.array([_pack(words.codes)])], ["block", "doc_id", "bounds", "n_words", "codes"])


def _word_lists(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    for block, _, words in _blocks(batches):
        bucket = _buckets(words.distinct, buckets)
        places = np.argsort(bucket, kind="stable")
        cuts = np.flatnonzero(np.diff(bucket[places], prepend=-1, append=-1))
        lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), words.distinct.take(pa.array(places)))
        yield pa.RecordBatch.from_arrays([
            pa.array([block] * (len(cuts) - 1), pa.int64()), pa.array(bucket[places[cuts[:-1]]], pa.int32()),
            pa.array(np.diff(cuts), pa.int32()),
            pa.array([_pack(np.diff(places[a:b], prepend=0)) for a, b in zip(cuts[:-1], cuts[1:])], pa.binary()),
            pc.binary_join(lists, " ")], ["owner", "bucket", "n", "places", "words"])


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str):
    from tokenizers import Tokenizer

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode_bucket(lists: pa.Table, tokenizer_json: str) -> pa.Table:
    """Ids for the words of a bucket's lists; each distinct word is encoded once."""
    words = pc.split_pattern(lists["words"].combine_chunks(), " ").flatten().dictionary_encode()
    ids = pa.concat_arrays([
        pa.array([e.ids for e in _tokenizer(tokenizer_json).encode_batch_fast(
            words.dictionary.slice(i, ENCODED_WORDS).to_pylist(), add_special_tokens=False)], pa.list_(pa.uint32()))
        for i in range(0, len(words.dictionary), ENCODED_WORDS)])
    bounds = np.concatenate([[0], np.cumsum(lists["n"].to_numpy())]).tolist()
    sizes, packed = [], []
    for a, b in zip(bounds[:-1], bounds[1:]):
        own = ids.take(words.indices[a:b])
        sizes.append(_pack(np.diff(own.offsets.to_numpy())))
        packed.append(_pack(own.flatten().to_numpy()))
    return pa.table({"owner": lists["owner"], "n": lists["n"], "places": lists["places"],
                     "sizes": pa.array(sizes, pa.binary()), "ids": pa.array(packed, pa.binary())})


def _place_ids(block: pa.Table, lists: pa.Table, pieces: pa.Array | None) -> pa.Table:
    """Ids of a block's documents from those of its distinct words, and their text if ``pieces`` are given."""
    row = block.to_batches()[0]
    doc_id, bounds = row.column("doc_id").flatten(), row.column("bounds").flatten().to_numpy()
    places, sizes, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, "<u4")]
    for own in lists.select(["n", "places", "sizes", "ids"]).to_pylist():
        places.append(np.cumsum(_unpack(own["places"], own["n"]), dtype=np.int64))
        sizes.append(_unpack(own["sizes"], own["n"]).astype(np.int64))
        ids.append(_unpack(own["ids"], int(sizes[-1].sum())))
    places, sizes, ids = np.concatenate(places), np.concatenate(sizes), np.concatenate(ids)
    offsets = np.concatenate([[0], np.cumsum(sizes * 4)]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(ids)])
    if len(places) != row.column("n_words")[0].as_py():
        raise ValueError("The documents came in another order when they were read again; store them first")
    at = np.empty(len(places), np.int64)
    at[places] = np.arange(len(places))
    found = words.take(pa.array(at[_unpack(row.column("codes")[0].as_py(), int(bounds[-1]))]))
    _, offsets, data = found.buffers()
    edges = np.frombuffer(offsets, np.int32)[bounds]
    ids = pa.Array.from_buffers(pa.binary(), len(doc_id), [None, pa.py_buffer(edges), data])
    return pa.table({"doc_id": doc_id, "ids": ids} | ({"decoded": _join_pieces(ids, pieces)} if pieces else {}))


def _join_pieces(ids: pa.Array, pieces: pa.Array) -> pa.Array:
    """Text of every list of ids: their pieces in order, with a space between them. Null stays null."""
    ends, texts = np.cumsum(pc.fill_null(pc.binary_length(ids), 0).to_numpy(), dtype=np.int64) // 4, []
    parts = np.flatnonzero(np.diff(ends // DECODED_IDS, prepend=-1)).tolist()
    for first, last in zip(parts, [*parts[1:], len(ids)]):
        own = ids.slice(first, last - first)
        numbers = np.frombuffer(b"".join(own.fill_null(b"").to_pylist()), "<u4")
        bounds = np.concatenate([[0], ends[first:last] - (ends[last - 1] - len(numbers))])
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pieces.take(pa.array(numbers))), " ")
        texts.append(pc.if_else(own.is_valid(), joined, None))
    return pa.concat_arrays(texts) if texts else pa.array([], pa.string())


def _tokenizer_json(path: str | None) -> str:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def encode(documents: DataFrame, tokenizer_path: str | None = None, decoded: bool = False) -> DataFrame:
    """Token ids of every whole text, as little-endian 32-bit numbers: one row (doc_id, ids) per row of ``documents``.

    A null text counts as empty and has no ids. Special tokens written out in a
    text are taken as such, none are added, nothing is cut or padded.

    With ``decoded``, the ids are decoded again on the spot, into a column of
    that name as of :func:`decode`.

    The documents are read twice, once for their words and once for the order
    of these, and must come in the same partitions and order both times, as
    stored tables do. A change between the two stops the job.

    ``tokenizer_path`` is a JSON file of the ``tokenizers`` library whose tokens
    never cross white space. It defaults to ``word_bpe_49k.json`` in the folder
    TOKENIZER_DIR.
    """
    tokenizer_json = _tokenizer_json(tokenizer_path)
    rows = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    buckets = BUCKETS_PER_PARTITION * int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A word is listed once per block at most, so no word is too frequent for one bucket.
    ids = (rows.mapInArrow(lambda batches: _word_lists(batches, buckets), _LISTS).groupBy("bucket")
           .applyInArrow(lambda lists: _encode_bucket(lists, tokenizer_json),
                         "owner bigint, n int, places binary, sizes binary, ids binary"))
    texts = rows.mapInArrow(_numbered_texts, _TEXTS)
    pieces = vocabulary(tokenizer_json) if decoded else None
    return (texts.groupBy("block").cogroup(ids.groupBy("owner"))
            .applyInArrow(lambda block, lists: _place_ids(block, lists, pieces),
                          "doc_id bigint, ids binary" + ", decoded string" * decoded))


def vocabulary(tokenizer_json: str) -> pa.Array:
    """The piece of text behind each id. Its size is the tokenizer's, whatever the corpus."""
    content = json.loads(tokenizer_json)
    pieces = {i: piece for piece, i in content["model"]["vocab"].items()}
    pieces |= {token["id"]: token["content"] for token in content["added_tokens"]}
    return pa.array([pieces.get(i) for i in range(max(pieces) + 1)], pa.string())


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """``encoded`` with the text of its ``ids`` (as of :func:`encode`) in a column ``decoded``.

    The table of pieces is sent to every task and joined with the ids there.
    Pieces have a space between them, as for tokenizers without a decoder.
    No ids give an empty text, null stays null. A column ``decoded`` is replaced.
    """
    pieces = vocabulary(_tokenizer_json(tokenizer_path))
    rows = encoded.drop("decoded")
    schema = StructType(rows.schema.fields + [StructField("decoded", StringType())])
    column = rows.columns.index("ids")

    def join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, _join_pieces(batch.column(column), pieces)], schema.names)

    return rows.mapInArrow(join_pieces, schema)


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents encoded and decoded again: number of tokens, and digests of the ids and of the decoded text."""
    encoded = encode(spark.read.parquet(f"{data_dir}/documents.parquet"), decoded=True)
    return encoded.select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
