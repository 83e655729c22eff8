"""Exact set-similarity join of documents on their five-word shingles.

Two documents are linked when at least 75 % of their united shingles are common
to both. Three steps find every link without comparing all pairs:

1. A text with a partner shares at least three quarters of its shingles with
   other texts. Counting how many of each text's shingles occur elsewhere
   leaves few texts to compare, whatever single passages they have in common.
2. Partitioned signatures: in a band of set sizes, similar sets differ in at most
   K shingles. The shingle domain is cut into more than K parts, so at least one
   part of the two sets is equal; the hash of each part is a signature, and
   similar sets meet in its bucket.
3. Sets that meet are compared exactly. Each is first compared with its
   bucket's first set and its neighbour. Where a bucket's sets are still in
   different groups, those outside the largest group are queries against all
   sets of the bucket, in blocks, with short parity bits ahead of the sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattlane.llm.groups import SHINGLE_WORDS, connected, first_partners, groups_of, similar_pairs, text_sets
from wattlane.llm.words import mix, shingle_sets, text_slices
from wattlane.session import cut_lineage

SIMILARITY = 0.75
BROADCAST_ROWS = 2_000_000
BLOCK_SETS = 2048
FIRST_BUCKETS = 16
_SINGLE_PARTS_BELOW = 64
_CHUNK_ROWS = 60_000
_PACKED_SCHEMA = "bucket int, base bigint, hashes binary, places binary, text_ids binary, sizes binary"
_COUNT_SCHEMA = "base bigint, places binary, counts binary, text_ids binary, sizes binary"


def _pack(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Deal a batch's shingle hashes out to buckets: one row per bucket holds them all as packed numbers."""
    for batch in batches:
        for start in range(0, batch.num_rows, _CHUNK_ROWS):
            chunk = batch.slice(start, _CHUNK_ROWS)
            parts = [shingle_sets(part, SHINGLE_WORDS) for part in text_slices(chunk.column(2))]
            hashes = np.concatenate([values for values, _ in parts])
            sizes = np.concatenate([np.diff(bounds) for _, bounds in parts])
            places = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)
            bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.uint16)
            order = np.argsort(bucket, kind="stable")
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            # Five low bytes tell the hashes of one bucket apart.
            low = np.ascontiguousarray(hashes[order].view(np.uint8).reshape(-1, 8)[:, :5])
            places, base = places[order], chunk.column(0)[0].as_py()
            cuts = list(zip(edges[:-1].tolist(), edges[1:].tolist()))
            home = int(mix(np.array([base], np.uint64))[0] % np.uint64(buckets))
            own = [i == home for i in range(buckets)]
            ids = chunk.column(1).to_numpy(zero_copy_only=False).astype(np.int64).tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array(range(buckets), pa.int32()), pa.array([base] * buckets, pa.int64()),
                pa.array([low[a:b].tobytes() for a, b in cuts], pa.binary()),
                pa.array([places[a:b].tobytes() for a, b in cuts], pa.binary()),
                pa.array([ids if x else None for x in own], pa.binary()),
                pa.array([sizes.astype(np.int64).tobytes() if x else None for x in own], pa.binary()),
            ], ["bucket", "base", "hashes", "places", "text_ids", "sizes"])


def _count_shared(table: pa.Table) -> pa.Table:
    """How many of each row's shingles in this bucket occur in another row too: one packed list per batch of rows."""
    hashes, rows = [], []
    lines = sorted(table.to_pylist(), key=lambda line: line["base"])
    for line in lines:
        places = np.frombuffer(line["places"], np.uint16)
        wide = np.zeros((len(places), 8), np.uint8)
        wide[:, :5] = np.frombuffer(line["hashes"], np.uint8).reshape(-1, 5)
        hashes.append(wide.view(np.uint64).ravel())
        rows.append(line["base"] + places.astype(np.int64))
    hashes, rows = np.concatenate(hashes), np.concatenate(rows)
    order = np.argsort(hashes)
    same = np.zeros(len(hashes) + 1, bool)
    same[1:-1] = hashes[order][1:] == hashes[order][:-1]
    found, counts = np.unique(rows[order[same[1:] | same[:-1]]], return_counts=True)
    bases = [line["base"] for line in lines]
    cuts = np.append(np.searchsorted(found, bases), len(found)).tolist()
    return pa.table({
        "base": pa.array(bases, pa.int64()),
        "places": pa.array([(found[a:b] - base).astype(np.uint16).tobytes() for a, b, base in zip(cuts, cuts[1:], bases)], pa.binary()),
        "counts": pa.array([counts[a:b].astype(np.uint32).tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
        **{name: pa.array([line[name] for line in lines], pa.binary()) for name in ("text_ids", "sizes")}})


def _add_counts(table: pa.Table) -> pa.Table:
    """Add up what all buckets have counted for one batch of rows."""
    lines = table.to_pylist()
    ids, sizes = next([np.frombuffer(line[c], np.int64) for c in ("text_ids", "sizes")] for line in lines if line["text_ids"] is not None)
    shared = np.zeros(len(ids), np.int64)
    for line in lines:
        shared[np.frombuffer(line["places"], np.uint16)] += np.frombuffer(line["counts"], np.uint32)
    return pa.table({"text_id": ids, "n_shingles": sizes, "n_shared": shared})


def shared_shingles(texts: DataFrame) -> DataFrame:
    """text_id, n_shingles and n_shared (shingles that another row has too) for every row of ``texts``."""
    buckets = 4 * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = min(buckets, 60_000)
    packed = texts.select(F.monotonically_increasing_id().alias("row"), "text_id", "text").mapInArrow(
        lambda batches: _pack(batches, buckets), _PACKED_SCHEMA)
    counted = packed.groupBy("bucket").applyInArrow(_count_shared, _COUNT_SCHEMA)
    return counted.groupBy("base").applyInArrow(_add_counts, "text_id bigint, n_shingles bigint, n_shared bigint")


def size_bands(largest: int) -> np.ndarray:
    """Lower ends of the size bands, each a third above the one before."""
    ends = [1]
    while ends[-1] <= largest:
        ends.append(max(ends[-1] + 1, ends[-1] * 4 // 3))
    return np.array(ends, np.int64)


def band_parts(low: int, high: int) -> tuple[int, int]:
    """For pairs whose larger set has ``low`` to ``high - 1`` shingles: most differences K, and number of parts.

    Similar sets of a and b shingles differ in at most (a + b) / 7. The number
    of parts is chosen so that even the smallest set leaves more than K parts
    filled, which makes sure that the equal part isn't an empty one.
    """
    most = 2 * (high - 1) // 7
    smallest, parts = -(-3 * low // 4), most + 1
    while parts * (1 - np.exp(-smallest / parts)) < 1.06 * most + 3 and parts < 2 * smallest:
        parts += 1 + parts // 50
    return most, parts


def part_signatures(values: np.ndarray, band: int, most: int, parts: int) -> np.ndarray:
    """Signatures of one set (ascending hashes) in one band.

    Small sets, and sets that fill no more than K parts, use every shingle as a
    part of its own.
    """
    salt = mix(np.array([band + 1], np.uint64))[0]
    single = mix(values ^ salt)
    if parts <= _SINGLE_PARTS_BELOW // 2:
        return single
    part = (values >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
    first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    signatures = mix(np.add.reduceat(single, first) + part[first])
    return signatures if len(first) > most else np.concatenate([signatures, single])


def signatures(sets: DataFrame) -> DataFrame:
    """``bucket`` (signature) and ``text_id`` of all sets; similar sets share at least one bucket."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands, plans = size_bands(1 << 10), {}
        for batch in batches:
            lists, ids = batch.column(1), batch.column(0).to_numpy()
            bounds = lists.offsets.to_numpy().astype(np.int64)
            values = lists.values.to_numpy().view(np.uint64)
            found, owners, held = [], [], 0
            for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
                size = b - a
                if size * 4 // 3 >= bands[-1]:
                    bands = size_bands(size * 2)
                own, last = np.searchsorted(bands, [size, size * 4 // 3], "right") - 1
                for band in range(own, last + 1):
                    if band not in plans:
                        plans[band] = band_parts(int(bands[band]), int(bands[band + 1]))
                    found.append(part_signatures(values[a:b], band, *plans[band]))
                    owners.append((ids[i], len(found[-1])))
                    held += len(found[-1])
                if held > 1_000_000:
                    yield _signed(found, owners)
                    found, owners, held = [], [], 0
            if found:
                yield _signed(found, owners)

    return sets.select("text_id", "shingles").mapInArrow(sign, "bucket bigint, text_id bigint")


def _signed(found: list[np.ndarray], owners: list[tuple[int, int]]) -> pa.RecordBatch:
    ids, counts = np.array(owners, np.int64).T
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(ids, counts))],
                                      ["bucket", "text_id"])


def _parity(values: np.ndarray) -> bytes:
    """One bit per cell of the hash domain: whether the set has an odd number of shingles there.

    Every bit in which two sets differ stands for at least one shingle that only one of them has.
    """
    cells = 2 << max(int(len(values) - 1).bit_length(), 6)
    counts = np.bincount((values & np.uint64(cells - 1)).astype(np.int64), minlength=cells)
    return np.packbits((counts & 1).astype(np.uint8), bitorder="little").tobytes()


def parities(sets: DataFrame) -> DataFrame:
    """``text_id``, ``size`` and ``parity`` (a thirtieth of the set's own bytes) of every set."""
    def shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            bounds, values = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
            short = [_parity(values[a:b]) for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(bounds), pa.int32()), pa.array(short, pa.binary())],
                ["text_id", "size", "parity"])

    return sets.select("text_id", "shingles").mapInArrow(shorten, "text_id bigint, size int, parity binary")


def _parity_rows(parts: list[bytes]) -> np.ndarray:
    """Parity bits as columns of 64-bit words, longer ones folded to the length of the shortest."""
    length = min(map(len, parts))
    rows = [np.bitwise_xor.reduce(np.frombuffer(x, np.uint64).reshape(-1, length // 8), axis=0) for x in parts]
    return np.ascontiguousarray(np.stack(rows, axis=1))


def _met_before(left: np.ndarray, right: np.ndarray, bucket: int) -> np.ndarray:
    """Which pairs share a bucket with a smaller number, as far as their first buckets tell."""
    met = np.zeros(len(left), bool)
    for column in left.T:
        met |= ((right == column[:, None]) & (column < bucket)[:, None]).any(axis=1)
    return met


def _near_pairs(ids: np.ndarray, roots: np.ndarray, sizes: np.ndarray, firsts: np.ndarray, bucket: int, words: np.ndarray,
                asked: int, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of the first ``asked`` sets with later ones of other groups that may be similar by their parities.

    A pair that meets in several buckets is reported by the first of them.
    """
    found = []
    step = max(1, 200_000 // len(ids))
    for start in range(0, asked, step):
        stop = min(start + step, asked)
        apart = np.zeros((stop - start, len(ids) - start), np.int32)
        for line in words:
            apart += np.bitwise_count(line[start:stop, None] ^ line[None, start:])
        # Sets of a and b shingles and similarity s differ in at most (a + b)(1 - s) / (1 + s).
        both = sizes[start:stop, None] + sizes[None, start:]
        near = apart * (1 + similarity) <= both * (1 - similarity) + 1e-6
        i, j = np.nonzero(near & (roots[start:stop, None] != roots[None, start:]))
        fresh = ~_met_before(firsts[start + i], firsts[start + j], bucket)
        i, j = i[fresh], j[fresh]
        found.append((ids[start + i], ids[start + j]))
    return tuple(np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in (0, 1))


def links_between_groups(split: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links between texts of one bucket that still belong to different groups.

    ``split`` has bucket, text_id and root (group). In every bucket, texts
    outside its largest group are queries against all of its texts. Short
    parities rule out nearly all pairs that aren't similar; the others are
    compared exactly. Large buckets are dealt out in blocks of bounded size.
    """
    groups = split.groupBy("bucket", "root").count()
    plan = groups.groupBy("bucket").agg(
        F.max_by("root", F.struct("count", "root")).alias("_main"),
        F.ceil(F.sum("count") / BLOCK_SETS).cast("int").alias("_chunks"),
        F.ceil((F.sum("count") - F.max("count")) / BLOCK_SETS).cast("int").alias("_blocks"))
    block, chunk = (F.pmod(F.xxhash64("text_id"), F.col(x)).cast("int") for x in ("_blocks", "_chunks"))
    asked = F.col("root") != F.col("_main")

    def place(block, chunk, query):
        return F.struct(block.alias("block"), chunk.alias("chunk"), query.alias("query"))

    as_query = F.transform(F.sequence(F.lit(0), F.col("_chunks") - 1), lambda c: place(block, c, F.lit(True)))
    as_other = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1), lambda b: place(b, chunk, F.lit(False)))
    places = (F.when(F.col("_chunks") == 1, F.array(place(F.lit(0), F.lit(0), asked)))
              .when(asked, F.concat(as_query, as_other)).otherwise(as_other))
    dealt = split.join(plan, "bucket").select("bucket", "text_id", "root", F.explode(places).alias("_p"))
    # A text's first buckets tell where two texts have met already; missing ones are filled up with the last.
    firsts = split.groupBy("text_id").agg(F.slice(F.sort_array(F.collect_list("bucket")), 1, FIRST_BUCKETS).alias("firsts"))
    filled = F.concat("firsts", F.array_repeat(F.element_at("firsts", -1), F.lit(FIRST_BUCKETS) - F.size("firsts")))
    short = cut_lineage(parities(sets.join(split.select("text_id").distinct(), "text_id"))
                        .join(firsts.select("text_id", filled.alias("firsts")), "text_id"))
    member = F.struct("_p.query", "text_id", "root", "size", "parity", "firsts")
    blocks = dealt.join(short, "text_id").groupBy("bucket", "_p.block", "_p.chunk").agg(F.collect_list(member).alias("members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, lists = batch.column(0).to_pylist(), batch.column(1)
            bounds = lists.offsets.to_numpy().tolist()
            query, ids, roots, sizes = (lists.values.field(i).to_numpy(zero_copy_only=False) for i in range(4))
            firsts = lists.values.field(5).flatten().to_numpy().reshape(-1, FIRST_BUCKETS)
            parity, found = lists.values.field(4), []
            for bucket, a, b in zip(buckets, bounds[:-1], bounds[1:]):
                order = a + np.argsort(~query[a:b], kind="stable")
                words = _parity_rows(parity.take(pa.array(order)).to_pylist())
                found.append(_near_pairs(ids[order], roots[order], sizes[order], firsts[order], bucket, words,
                                         int(query[a:b].sum()), similarity))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([f[k] for f in found])) for k in (0, 1)], ["a", "b"])

    near = blocks.select("bucket", "members").mapInArrow(compare, "a bigint, b bigint")
    near = near.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return similar_pairs(cut_lineage(near), sets, similarity)


def shared_buckets(members: DataFrame) -> DataFrame:
    """``members`` (bucket, text_id) of buckets with several texts, and their number ``_n``.

    Texts with a passage in common meet in one bucket for each of its parts. Of
    buckets with the same texts only one stays.
    """
    members = cut_lineage(members)
    other = F.shiftrightunsigned(F.xxhash64(F.lit(1), "text_id"), 32)
    met = members.groupBy("bucket").agg(
        F.count("*").alias("_n"), F.bit_xor(F.xxhash64("text_id")).alias("_texts"), F.sum(other).alias("_others")).where("_n > 1")
    kept = met.groupBy("_n", "_texts", "_others").agg(F.min("bucket").alias("bucket"))
    return cut_lineage(members.join(kept.select("bucket", "_n"), "bucket"))


def similar_links(sets: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Enough links (a, b) between similar sets to join every group of linked texts."""
    return links_in_buckets(shared_buckets(signatures(sets)), sets, similarity)


def links_in_buckets(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Enough links between similar texts of shared buckets to join every group of them."""
    links = cut_lineage(similar_pairs(first_partners(members), sets, similarity))
    roots = connected(links).withColumnRenamed("node", "text_id")
    # Buckets of up to three sets are fully compared by now.
    placed = (members.where("_n > 3").join(roots, "text_id", "left")
              .select("bucket", "text_id", F.coalesce("root", "text_id").alias("root")))
    split = placed.groupBy("bucket").agg(F.min("root").alias("_a"), F.max("root").alias("_b")).where("_a < _b")
    split = cut_lineage(placed.join(split.select("bucket"), "bucket"))
    return links.union(links_between_groups(split, sets, similarity))


def similar_documents(documents: DataFrame) -> DataFrame:
    """doc_id, ``n_shingles`` and ``component_id``, the smallest doc_id reachable by links.

    Every row of ``documents`` gives one. Texts without words, null ones too,
    have no shingles and are linked with nothing; equal texts with words are
    linked. Texts are told apart by a 64-bit hash.
    """
    texts = documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    texts = texts.withColumn("text_id", F.xxhash64("text"))
    counted = cut_lineage(shared_shingles(texts).groupBy("text_id").agg(
        F.max("n_shingles").alias("n_shingles"), F.max("n_shared").alias("n_shared")))
    near = counted.where("n_shingles > 0 and 4 * (n_shingles - n_shared) <= n_shingles").select("text_id")
    near = F.broadcast(near) if near.count() <= BROADCAST_ROWS else near
    sets = cut_lineage(text_sets(texts.join(near, "text_id").dropDuplicates(["text_id"])))
    worded = texts.select("doc_id", "text_id").join(counted.select("text_id", "n_shingles"), "text_id")
    alone = worded.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    grouped = groups_of(worded.where("n_shingles > 0"), similar_links(sets), "component_id")
    return grouped.select("doc_id", "n_shingles", "component_id").union(alone)


def linked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component of every document in the similarity join of all documents."""
    return similar_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
