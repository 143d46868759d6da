"""Importance resampling and exact ranks against plain versions; all rows are made up for the tests."""

import hashlib
import math
import random
import re
import zlib

import numpy as np

from riskframe.llm import sample_sort
from riskframe.llm.importance import resample, running_crc
from riskframe.llm.sample_sort import ranked


def buckets(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain_sample(rows, target, percent, seed):
    """{row: (features, weight, score, rank)}, counting everything in Python."""
    corpus, wanted = [0] * 10000, [0] * 10000
    for counts, texts in ((corpus, [t for _, t in rows]), (wanted, target)):
        for text in texts:
            for bucket in buckets(text)[1]:
                counts[bucket] += 1
    gains = [math.floor(1000 * math.log((t + 1) * (sum(corpus) + 10000) / ((s + 1) * (sum(wanted) + 10000)))) for s, t in zip(corpus, wanted)]
    out, long = {}, []
    for key, text in rows:
        words, features = buckets(text)
        weight = sum(gains[b] for b in features) // len(features) if features else 0
        part = (int(hashlib.sha256(f"{seed}:{key}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        out[key] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log(part))), None]
        long += [key] if len(words) >= 20 else []
    for rank, key in enumerate(sorted(long, key=lambda k: (-out[k][2], k))[: len(long) * percent // 100], 1):
        out[key][3] = rank
    return out


def test_sample_equals_plain_version(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(200)], k=rng.choice([3, 19, 20, 80]))) for _ in range(300)]
    texts += [None, "", "É ß Z-z_9", "x" * 500 + " " + "y" * 49, "w1 W2 " * 30, "same words " * 15, "same words " * 15]
    rows, target = list(enumerate(texts)), ["w1 w2 w3 w4", None, "w1 w2"]
    docs = spark.createDataFrame([(k, t, 1) for k, t in rows], "doc_id long, text string, rank int")
    got = {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), 40, 3).collect()}
    assert got == plain_sample(rows, target, 40, 3)


def test_repeated_null_and_missing_rows(spark):
    long = " ".join(map(str, range(30)))
    docs = spark.createDataFrame([(1, long)] * 10 + [(None, long)], "doc_id long, text string")
    got = resample(docs, docs.limit(0), 50).collect()
    assert sorted(r.rank for r in got if r.rank) == [1, 2, 3, 4, 5] and [r.score for r in got if r.doc_id is None] == [None]
    assert resample(docs.limit(0), docs).collect() == []


def test_checksums_go_on_from_earlier_ones():
    parts = [b"a", b"bc" * 40, b"", "é".encode() * 3]
    data, ends = np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts])
    before = np.array([zlib.crc32(b"head")] * 4, np.uint32)
    assert running_crc(before, data, ends - [len(p) for p in parts], ends).tolist() == [zlib.crc32(b"head" + p) for p in parts]


def test_ranks_with_one_score_for_most_rows(spark, monkeypatch):
    monkeypatch.setattr(sample_sort, "RUN_ROWS", 100)
    rng = random.Random(4)
    rows = [(i // 2, rng.choice([5, 5, 5, rng.randrange(1000)])) for i in range(3000)]
    table = spark.createDataFrame(rows, "id long, score long").repartition(7)
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    got = ranked(table, "score", "id").collect()
    assert [tuple(r)[:2] for r in sorted(got, key=lambda r: r.rank)] == want and sorted(r.rank for r in got) == list(range(1, 3001))
    first = [r for r in ranked(table, "score", "id", 1234).collect() if r.rank]
    assert [tuple(r)[:2] for r in sorted(first, key=lambda r: r.rank)] == want[:1234]
