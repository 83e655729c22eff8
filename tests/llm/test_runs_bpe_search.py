"""Periodic runs, byte-pair encoding and ranked search against brute force, on small made-up rows."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from wattlane.llm import bpe, periods, search

SPACES = " \t\n\x0b\x0c\r"


def words_of(text):
    return [w for w in re.split("[\x20\x09-\x0D]+", text or "") if w]


def runs_of(words):
    """All runs by trying every period at every place."""
    found, n = set(), len(words)
    for q in range(1, n // 3 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            length = j - i + q
            if j > i and length >= max(24, 3 * q) and not any(
                    q % p == 0 and words[i:i + length - p] == words[i + p:i + length] for p in range(1, q)):
                found.add((i, length, q))
            i = j + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def repeating_texts():
    """Made-up texts with repeats of many periods beside each other, in few and in many different words."""
    rng, texts = random.Random(5), [None, "", " \n", "a", "a " * 23, "a " * 24, "A a " * 30, "x\x1cy " * 40]
    for case in range(60):
        names = [f"w{i}" for i in range(rng.choice([2, 3, 40, 400]))]
        words = []
        for _ in range(rng.randint(1, 6)):
            period = [rng.choice(names) for _ in range(rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 33, 70]))]
            words += (period * 9)[: rng.randint(1, 5 * len(period) + 24)] + [rng.choice(names) for _ in range(rng.randint(0, 9))]
        texts.append(rng.choice(SPACES).join(words))
    return texts


def test_runs_equal_brute_force(spark):
    texts = repeating_texts()
    frame = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string")
    rows = {r.doc_id: r for r in periods.collapse_runs(frame.repartition(3)).collect()}
    assert len(rows) == len(texts)
    several = 0
    for i, text in enumerate(texts):
        words = words_of(text)
        runs = runs_of(words)
        assert [tuple(r) for r in rows[i].runs] == runs, i
        gone = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert rows[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in gone)
        several += len(runs) > 1
    assert several > 10
    report = {r.doc_id: r for r in periods.run_report(frame).collect()}
    for i, text in enumerate(texts):
        runs = runs_of(words_of(text))
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert report[i].runs_sha256 == hashlib.sha256(lines.encode()).hexdigest()
        most = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
        assert (report[i].start, report[i].length, report[i].period) == most
        assert report[i].exponent_milli == (1000 * most[1] // most[2] if runs else None)
    assert periods.collapse_runs(frame.limit(0)).columns == ["doc_id", "text", "runs", "collapsed"]
    assert periods.run_report(frame.limit(0)).count() == 0


def test_long_texts_with_frequent_words():
    """A text of a few words only, none of them rare, and one whose rare words come to light one after the other."""
    rng = np.random.default_rng(3)
    codes = rng.integers(0, 5, 200_000)
    codes[50_000:90_000] = np.tile(rng.integers(0, 5, 10_000), 4)
    start, length, period = periods.find_runs(codes, np.array([0, len(codes)]))
    long = length > 1000
    assert period[long].tolist() == [10_000] and start[long][0] <= 50_000 and (start + length)[long][0] >= 90_000
    codes = np.repeat(np.arange(3000), 3)
    assert len(periods.find_runs(codes, np.array([0, len(codes)]))[0]) == 0


def test_encoding_equals_the_tokenizer(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE))
    texts = [None, "", " \n\t", "Hello, World! it's 1999", "café café ́x ≠ ≠", " ", "a b c  ",
             "<|endoftext|> x<|startoftext|>y <| endoftext|>", "İSTANBUL ΑΣ ΑΣ.", "漢字 ☃ \U0001f600 \x1c\x00",
             "word " * 5000, "one\r\ntwo", "one\r\ntwo"] + [f"w{i} w{i % 7} Word{i % 11}." for i in range(300)]
    frame = spark.createDataFrame([(i % 305, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, word int")
    rows = bpe.decode(bpe.encode(frame.repartition(4))).collect()
    expected = []
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        expected.append((i % 305, np.array(ids, "<u4").tobytes(), tokenizer.decode(ids, skip_special_tokens=False)))
    assert sorted((r.doc_id, bytes(r.ids), r.decoded) for r in rows) == sorted(expected)
    again = bpe.encode(frame.repartition(4), decoded=True).collect()
    assert sorted((r.doc_id, bytes(r.ids), r.decoded) for r in again) == sorted(expected)
    assert bpe.encode(frame.limit(0), decoded=True).count() == 0
    assert bpe.decode(bpe.encode(frame.where("text is null"))).collect()[0].decoded == ""
    assert bpe.decode(spark.createDataFrame([(None,)], "ids binary")).collect()[0].decoded is None


def terms_of(text):
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def best_documents(counted, query, k=10):
    """The best of all documents, each scored in full."""
    full = [t for _, t in counted if t]
    n_docs, n_words = len(full), sum(sum(t.values()) for t in full)
    out, wanted = [], {t: sum(t in own for own in full) for t in set(terms_of(query))}
    for doc_id, own in counted:
        m = 10 + 90 * sum(own.values()) * n_docs // n_words
        score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) * (10**9 * own[t] // (1000 * own[t] + 8 * m))
                    for t, df in wanted.items() if own[t])
        if score:
            out.append((-score, doc_id))
    return [(rank + 1, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(out)[:k])]


@pytest.mark.parametrize("shard_bytes,block", [(32 << 20, 128), (3000, 4)])
def test_search_equals_brute_force(spark, monkeypatch, shard_bytes, block):
    monkeypatch.setattr(search, "SHARD_BYTES", shard_bytes)
    monkeypatch.setattr(search, "BLOCK", block)
    rng = random.Random(11)
    names = [f"w{i}" for i in range(200)] + ["été", "漢字"]
    pick = lambda: names[min(int(rng.expovariate(0.03)), len(names) - 1)]
    texts = [(i, rng.choice([" ", "-", "\n"]).join(pick() for _ in range(rng.choice([3, 30, 300])))) for i in range(400)]
    texts += [(400 + i, texts[7][1]) for i in range(30)] + [(500, None), (501, ""), (502, "?!"), (503, "Only W0 w0")]
    queries = [(i, " ".join(pick() for _ in range(rng.choice([1, 4, 40])))) for i in range(40)]
    queries += [(40, None), (41, "nowhere"), (42, texts[7][1]), (43, "W0 ?")]
    frame = spark.createDataFrame([(*t, 0) for t in texts], "doc_id bigint, text string, score int").repartition(3)
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    rows = search.search(frame, asked).collect()
    counted = [(i, Counter(terms_of(t))) for i, t in texts]
    for item, query in queries:
        assert sorted((r["rank"], r.doc_id, r.score) for r in rows if r.item_id == item) == best_documents(counted, query), item
    assert search.search(frame.limit(0), asked).count() == 0 and search.search(frame, asked.limit(0)).count() == 0


def test_search_in_several_blocks_of_queries(spark, monkeypatch):
    frame = spark.createDataFrame([(1, "red fox"), (2, "red hen"), (None, "blue hen")], "doc_id bigint, text string")
    asked = spark.createDataFrame([(i, t) for i, t in enumerate(["fox", "hen", "blue", "hen red"])], "item_id bigint, text string")
    once = sorted(search.search(frame, asked).collect(), key=str)
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", 1)
    assert sorted(search.search(frame, asked).collect(), key=str) == once
    assert {r.doc_id for r in once if r.item_id == 2} == {None}
