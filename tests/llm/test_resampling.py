"""Importance resampling against a direct calculation on made-up texts."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np

from adpulse.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def ngrams(text, longest):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_checksums_of_spans():
    rng = random.Random(3)
    data = rng.randbytes(6000)
    cuts = sorted(rng.sample(range(len(data)), 120))
    for spans in (list(zip(cuts[::2], cuts[1::2])), [(0, 64), (64, 65), (65, 193), (200, 5999)]):
        found = resampling.span_crcs(np.frombuffer(data, np.uint8), *map(np.array, zip(*spans)))
        assert found.tolist() == [zlib.crc32(data[a:b]) for a, b in spans]


def test_draw_equals_direct_calculation(spark, odd, texts):
    rng = random.Random(8)
    vocabulary = [f"w{i}" for i in range(60)] + ["É", "日本", "x" * 150]
    rows = [(100 + i, " ".join(rng.choices(vocabulary, k=rng.randrange(60)))) for i in range(200)]
    docs = odd.select("doc_id", "text").unionByName(spark.createDataFrame(rows, "doc_id bigint, text string"))
    docs = docs.selectExpr("*", "'clash' weight", "1 rank")
    wanted = spark.createDataFrame([("w1 w2 W3, w1 w2",), (None,), ("日本 w5",)], "text string")
    found = {r["doc_id"]: tuple(r) for r in resampling.resample(docs, wanted, percent=15, longest=2, buckets=500, min_words=5, seed=7).collect()}

    bucket = lambda gram: zlib.crc32(gram.encode()) % 500
    corpus = texts | dict(rows)
    s = Counter(bucket(g) for text in corpus.values() for g in ngrams(text, 2)[1])
    t = Counter(bucket(g) for r in wanted.collect() for g in ngrams(r["text"], 2)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    expected = []
    for doc, text in corpus.items():
        words, grams = ngrams(text, 2)
        weight = sum(gain[bucket(g)] for g in grams) // len(grams) if grams else 0
        chance = (int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected.append((doc, len(words), len(grams), weight, weight + math.floor(-1000 * math.log(-math.log(chance)))))
    order = sorted((r for r in expected if r[1] >= 5), key=lambda r: (-r[4], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(order[: 15 * len(order) // 100])}
    assert found == {r[0]: (*r, ranks.get(r[0])) for r in expected}


def test_ties_and_empty_tables(spark, odd):
    rows = spark.createDataFrame([(3, 5, True), (1, 5, True), (2, 9, True), (4, 99, False)], "id bigint, score bigint, eligible boolean")
    assert {r["id"]: r["rank"] for r in resampling.draw(rows, 67, "id").collect()} == {2: 1, 1: 2, 3: None, 4: None}
    assert {r["rank"] for r in resampling.draw(rows, 1, "id").collect()} == {None}
    assert resampling.resample(odd.limit(0), odd).count() == 0
    assert resampling.resample(odd, odd.limit(0)).count() == odd.count()
