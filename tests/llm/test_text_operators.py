"""Text operators against brute force, round trips and held-out labels, on small made-up rows."""

import hashlib
import io
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wattlane.llm import (
    decontamination, fingerprints, packing, repeats, secrets, sharding, similarity, toxicity, warc,
)

WORDS = [a + b + c for a in ("ka", "lo", "mi", "tu") for b in ("ren", "sol", "vag") for c in ("", "da", "ne", "po", "ri")]


def prose(seed, n):
    rng = random.Random(seed)
    words = [rng.choice(WORDS) for _ in range(n)]
    return " ".join(w + ("." if i % 9 == 8 else "") for i, w in enumerate(words))


def odd_rows():
    """Copies, near copies, nulls, empty, blank, short and long texts, a repeated row."""
    base = prose(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    rows = [(1, base), (2, base), (3, near), (4, None), (5, ""), (6, " \n\t"), (7, "one two"), (8, "One  two"),
            (9, prose(2, 6000)), (10, prose(3, 80)), (11, "é ü 漢字 ☃ don't"), (11, "é ü 漢字 ☃ don't"), (12, base[:400])]
    return rows + [(20 + i, near + f" tail{i}") for i in range(12)]


@pytest.fixture(scope="module")
def documents(spark):
    # ``shard``, ``text_id`` and ``row`` clash with names that the operators use inside.
    return spark.createDataFrame([(*r, 0, 0, 0) for r in odd_rows()],
                                 "doc_id bigint, text string, shard int, text_id int, row int").repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id bigint, text string")


def shingles(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components(rows):
    sets, root = [shingles(t) for _, t in rows], {i: i for i, _ in rows}
    for _ in rows:
        for a, (i, _) in enumerate(rows):
            for b, (j, _) in enumerate(rows):
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[i] = root[j] = min(root[i], root[j])
    return root


def test_packing_keeps_every_token_in_place(documents, empty):
    from tokenizers import Tokenizer
    import os
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    rows = packing.pack_pieces(packing.tokenize_pieces(documents)).toPandas().sort_values(["sequence_id", "offset"])
    for _, own in rows.groupby("sequence_id"):
        assert list(own.offset) == list(np.cumsum(own.length) - own.length) and own.length.sum() <= 1024
    texts = dict(odd_rows())
    for doc_id, own in rows[rows.doc_id != 11].sort_values("piece").groupby("doc_id"):
        ids = np.concatenate([np.frombuffer(x, "<u4") for x in own.ids])
        assert list(ids) == tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids + [2]
        assert all(own.length.iloc[1:] == 1024)
    assert packing.pack_pieces(packing.tokenize_pieces(empty)).count() == 0


def test_plan_uses_few_sequences():
    counts = {int(n): int(c) for n, c in zip(*np.unique(np.random.default_rng(1).integers(1, 1025, 5000), return_counts=True))}
    plan = packing.plan_sequences(counts)
    last = max(first + -(-1 // each) for _, _, first, each, _ in plan.tolist())
    assert last < 1.06 * sum(n * c for n, c in counts.items()) / 1024 + 2


def test_similar_documents_equal_brute_force(documents, empty):
    rows = odd_rows()
    got = similarity.similar_documents(documents).toPandas()
    root = components(rows)
    assert len(got) == len(rows)
    assert all(root[r.doc_id] == r.component_id and len(shingles(dict(rows)[r.doc_id])) == r.n_shingles for r in got.itertuples())
    groups = fingerprints.near_duplicate_groups(documents).toPandas()
    assert all(root[r.doc_id] == r.group_id for r in groups.itertuples())
    assert similarity.similar_documents(empty).count() == 0


def test_fingerprints_estimate_similarity(documents):
    got = {r.doc_id: np.frombuffer(r.fingerprint, np.uint16) for r in fingerprints.with_fingerprints(documents).collect()}
    texts = dict(odd_rows())
    assert (got[1] == got[2]).all() and (got[4] == got[5]).all()
    for a, b in ((1, 3), (1, 12), (1, 10)):
        x, y = shingles(texts[a]), shingles(texts[b])
        assert abs((got[a] == got[b]).mean() - len(x & y) / len(x | y)) < 0.2


def test_shards_hold_every_row_once(documents, empty):
    rows = sharding.shuffle_into_shards(documents, 4).toPandas()
    assert sorted(map(str, zip(rows.doc_id, rows.text))) == sorted(map(str, odd_rows()))
    sizes = [sorted(own.slot) for _, own in rows.groupby("shard")]
    assert all(x == list(range(len(x))) for x in sizes) and max(map(len, sizes)) - min(map(len, sizes)) <= 1
    assert sharding.shuffle_into_shards(empty).count() == 0


def test_communication_matrix_is_exact():
    matrix = sharding.communication_matrix(np.array([5, 0, 17, 1000]), 8, seed=3)
    assert list(matrix.sum(axis=1)) == [5, 0, 17, 1000] and matrix.min() >= 0 and np.ptp(matrix.sum(axis=0)) <= 1


def test_archives_round_trip(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same"), (3, None, None), (4, "a\nb", ""), (5, "u", "é" * 99999),
                                   (None, "u", "x")], "page_id bigint, url string, html string")
    got = warc.read_archives(warc.write_archives(warc.with_originals(pages), str(tmp_path))).toPandas()
    by = {None if r.page_id != r.page_id else int(r.page_id): r for r in got.itertuples()}
    assert len(got) == 6 and by[1].record_type == "revisit" and by[1].refers_to == 2 and by[3].refers_to == 4
    assert by[5].payload == ("é" * 99999).encode() and by[1].payload_bytes == 4 and by[1].payload_digest == warc.digest(b"same")


def test_damaged_archive_is_refused():
    data = warc.page_record(1, "u", b"payload", None) + warc.page_record(2, "u", b"more", None)
    assert len(list(warc.read_records(io.BytesIO(data)))) == 2
    with pytest.raises(ValueError, match="ends within"):
        list(warc.read_records(io.BytesIO(data[:-9])))


def test_secrets_and_redaction(spark):
    # Made-up credentials.
    mixed = "Zk9qT2xVb7Rw4LpX8sNd3GhJ6mQc"
    texts = [f'é token = "{"ab12" * 10}" and AKIA{"Q7" * 8} end', f"see {mixed} here", "password: short", None, "",
             "an ordinary_identifier_of_some_length stands here"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    samples = [(hashlib.sha256(bytes([i])).hexdigest(), True) for i in range(200)]
    samples += [("".join(random.Random(i).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=30)), True)
                for i in range(300)]
    samples += [(f"{a}_{b}", False) for a in WORDS for b in ("ordinary", "identifier", "length", "some_of")]
    models = secrets.fit_character_models(spark.createDataFrame(samples, "value string, secret boolean"))
    found = secrets.find_secrets(docs, models).withColumn("clean", secrets.redact(F.col("text"), F.col("secrets")))
    got = {r.doc_id: r for r in found.select("doc_id", "clean", secrets.span_list(F.col("secrets")).alias("s")).collect()}
    assert got[0].s == "assign:2:51,hex:11:51,access:57:77" and got[0].clean == 'é [secret]" and [secret] end'
    assert got[1].clean == "see [secret] here" and [got[i].s for i in (2, 3, 4, 5)] == [""] * 4


def test_benchmark_items_with_other_values(spark):
    item = ("If Alice walks 12 km to the market and then 5 km to the river before she returns home for lunch, "
            "how far has Alice gone")
    other = item.replace("Alice", "Boris").replace("12", "31").replace("5 km", "8 km")
    mixed = item.replace("Alice", "Boris", 1)
    docs = [(1, "intro words. " + item + " outro"), (2, prose(1, 40) + " " + other), (3, prose(4, 300)), (4, None), (5, ""),
            (1, "intro words. " + item + " outro"), (6, mixed.replace("12", "7"))]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id int, text string")
    got = decontamination.contaminated(spark.createDataFrame(docs, "doc_id int, text string"), benchmark).toPandas()
    assert {(r.doc_id, r.item_id) for r in got.itertuples()} >= {(1, 7), (2, 7)} and not set(got.doc_id) & {3, 4, 5}
    assert got[got.doc_id == 2].consistency.item() == 1 and len(got[got.doc_id == 1]) == 1


def test_repeated_passages_are_cut_once(spark, empty):
    passage = "Here the shared passage begins with a sentence of some words. " + prose(5, 45).capitalize() + ". "
    rows = [(i, f"Own start {i}. {passage}Own end {prose(50 + i, 9)}") for i in range(1, 5)] + [(5, prose(6, 90)), (6, None), (7, "")]
    got = {r.doc_id: r.text for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got[1] == rows[0][1] and got[5] == rows[4][1] and got[6] is None and got[7] == ""
    assert all("shared passage" not in got[i] and got[i].startswith(f"Own start {i}. Own end") for i in (2, 3, 4))
    assert repeats.remove_repeats(empty).count() == 0


def test_severity_on_held_out_documents(spark):
    rng = random.Random(3)
    rows = [(i, prose(i, 60) + (" grobian" * rng.randint(1, 6) + " flegel!" if i % 4 == 0 else "")) for i in range(400)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id int, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)] + [(None, 1), (5, None)], "doc_id int, toxic int")
    got = toxicity.with_severity(docs, toxicity.fit_severity(docs, labels)).toPandas().set_index("doc_id").severity
    assert all((got[i] >= toxicity.TOXIC_FROM) == (i % 4 == 0) for i in range(200, 400)) and got[900] == got[901] < 0.5
    few, many = ([i for i in range(0, 400, 4) if rows[i][1].count("grobian") == n] for n in (1, 6))
    assert got[few].mean() < got[many].mean()


ITEM = ("If Alice walks 12 km to the market and then 5 km to the river before she returns home for lunch, "
        "how far has Alice gone")


def found_items(spark, texts, *items):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    return {(r.doc_id, r.item_id) for r in decontamination.contaminated(docs, benchmark).collect()}


def test_excerpts_and_short_items_in_longer_texts(spark):
    words = prose(3, 30).replace(".", "").split()
    changed = [w if i not in (9, 19) else "changed" for i, w in enumerate(words)]
    texts = [f"{prose(4, 20)} {' '.join(part)} {prose(5, 20)}" for part in (words[1:15], words[2:16], changed, words[3:12])]
    assert found_items(spark, texts, " ".join(words)) == {(0, 0), (1, 0), (2, 0)}
    texts = ["He asked: what is the capital of Peru? Nobody knew.", "Then Visit Rome again.", "Then Visit Oslo again."]
    assert found_items(spark, texts, "What is the capital of Peru?", "Rome") == {(0, 0), (1, 1)}


def test_items_that_occur_twice_with_different_values(spark):
    other = ITEM.replace("Alice", "Boris").replace("12", "31").replace("5 km", "8 km")
    assert found_items(spark, [f"{ITEM}. {other}. {prose(1, 30)}", prose(2, 90)], ITEM) == {(0, 0)}


def test_values_of_several_parts_are_one_placeholder(spark):
    item = "a train from Paris needs 2 hours for 90 km and then Paris sends 3 more trains for 4 days to Rome at noon"
    other = item.replace("Paris", "New York").replace("2 h", "1.5 h").replace("90", "1,250").replace("Rome", "Los Angeles")
    assert found_items(spark, [f"{prose(6, 20)} {other} {prose(7, 20)}"], item) == {(0, 0)}


def test_random_rest_of_a_string_with_a_known_format(spark):
    # A made-up access token: a number, a hyphen and random characters.
    token = "1234567890123456789-Zk9qT2xVb7Rw4LpX8sNd3GhJ6mQcYt5BvKf1WzHe"
    samples = [("".join(random.Random(i).choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789", k=30)), True)
               for i in range(300)] + [(f"{a}_{b}", False) for a in WORDS for b in ("ordinary", "identifier", "length")]
    models = secrets.fit_character_models(spark.createDataFrame(samples, "value string, secret boolean"))
    docs = spark.createDataFrame([(f"use {token} here",), ("see 1234567890123456789_ordinary_identifier",)], "text string")
    found = secrets.find_secrets(docs, models).select(secrets.redact(F.col("text"), F.col("secrets")).alias("clean"))
    clean = [r.clean for r in found.collect()]
    assert "Zk9q" not in clean[0] and "WzHe" not in clean[0] and clean[0].endswith("] here")
    assert clean[1] == "see [secret]_ordinary_identifier"


def test_one_row_of_each_similar_group_stays(spark):
    import corpus_pipeline
    text = prose(8, 90)
    rows = [(1, text), (1, text), (None, text), (None, prose(9, 90)), (None, prose(9, 90)), (2, prose(10, 90)), (3, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    got = [tuple(r) for r in corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()]
    assert sorted(got, key=str) == sorted([(1, text), (None, prose(9, 90)), (2, prose(10, 90)), (3, None)], key=str)


def test_fingerprint_query_groups_all_near_copies_of_a_band(spark, tmp_path):
    # Texts of several groups share a long passage, and so bands; near copies are rarely neighbours there.
    passage = prose(11, 120)
    rows = [(100 * copy + group, f"{passage} {prose(20 + group, 80)} copy{copy}") for group in range(12) for copy in range(1, 4)]
    spark.createDataFrame([*rows, (None, "")], "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = fingerprints.fingerprinted_documents(spark, str(tmp_path)).select("doc_id", "group_id").collect()
    root = components(rows)
    assert len(got) == len(rows) + 1 and all(r.group_id == root.get(r.doc_id) for r in got)


def test_pairs_that_meet_in_several_buckets_are_compared_once():
    ids, roots, sizes = np.array([1, 2, 3]), np.array([1, 2, 3]), np.array([50, 50, 50])
    words = np.zeros((2, 3), np.uint64)
    firsts = np.array([[3, 5, 5], [3, 5, 7], [5, 7, 7]])
    found = {bucket: {tuple(sorted(pair)) for pair in zip(*(x.tolist() for x in similarity._near_pairs(
        ids[own], roots[own], sizes[own], firsts[own], bucket, words[:, own], len(own), 0.75)))}
        for bucket, own in ((3, [0, 1]), (5, [0, 1, 2]), (7, [1, 2]))}
    assert found == {3: {(1, 2)}, 5: {(1, 3), (2, 3)}, 7: set()}


def test_buckets_with_the_same_texts_are_kept_once(spark):
    rows = [(5, 1), (5, 2), (6, 1), (6, 2), (7, 1), (7, 3), (8, 1), (8, 2), (8, 3), (9, 3)]
    members = similarity.shared_buckets(spark.createDataFrame(rows, "bucket bigint, text_id bigint"))
    got = sorted((r.bucket, r.text_id, r._n) for r in members.select("bucket", "text_id", "_n").collect())
    assert got == [(5, 1, 2), (5, 2, 2), (7, 1, 2), (7, 3, 2), (8, 1, 3), (8, 2, 3), (8, 3, 3)]


def test_fingerprints_stay_in_place_when_groups_are_looked_up(spark, tmp_path):
    rows = [(1, prose(12, 90)), (2, prose(12, 90)), (3, prose(13, 90))]
    spark.createDataFrame(rows, "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = fingerprints.fingerprinted_documents(spark, str(tmp_path))
        assert "hashpartitioning(text_id" not in got._jdf.queryExecution().executedPlan().toString()
        assert {r.doc_id: r.group_id for r in got.collect()} == {1: 1, 2: 1, 3: 3}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
