"""Periodic runs against a direct search of every lag, on made-up words."""

import random

import numpy as np

from adpulse.llm import periodic


def every_run(words, least=12):
    smallest = {}
    for lag in range(1, len(words) // 2 + 1):
        start = None
        for i in range(len(words) - lag + 1):
            same = i + lag < len(words) and words[i] == words[i + lag]
            if same and start is None:
                start = i
            if not same and start is not None:
                if i - start + lag >= max(least, 2 * lag):
                    smallest.setdefault((start, i - start + lag), lag)
                start = None
    return sorted((s, n, q) for (s, n), q in smallest.items())


def made_up(rng):
    words = [rng.randrange(rng.choice([1, 2, 3, 10, 50])) for _ in range(rng.choice([0, 1, 11, 12, 30, 100, 250]))]
    for _ in range(rng.randrange(4) if len(words) > 4 else 0):
        a = rng.randrange(len(words))
        p = 1 + rng.randrange(max(1, (len(words) - a) // 2))
        for i in range(a, min(len(words), a + rng.randrange(2, 6) * p)):
            words[i] = words[a + (i - a) % p]
    return words


def test_runs_equal_a_search_of_every_lag():
    rng = random.Random(5)
    for _ in range(60):
        texts = [made_up(rng) for _ in range(rng.randrange(1, 8))]
        bounds = np.cumsum([0, *map(len, texts)])
        found = periodic.periodic_runs(np.array(sum(texts, []), dtype=np.int64), bounds, 12)
        wanted = [(s + at, n, q) for text, at in zip(texts, bounds.tolist()) for s, n, q in every_run(text)]
        assert sorted(map(tuple, found.tolist())) == sorted(wanted)


def test_long_periodic_text_is_one_run():
    words = np.arange(200_000, dtype=np.int64) % 7
    assert periodic.periodic_runs(words, np.array([0, len(words)]), 12).tolist() == [[0, 200_000, 7]]


def test_collapse(spark, odd, texts):
    found = {r["doc_id"]: r for r in periodic.collapse_runs(odd).collect()}
    assert len(found) == len(texts)
    for doc, text in texts.items():
        words = text.encode().split()
        runs = every_run(words) if len(words) < 1000 else []
        dropped = {i for s, n, q in runs for i in range(s + q, s + n)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
        assert sorted(map(tuple, found[doc]["runs"])) == runs and found[doc]["collapsed"] == kept
    repeated = next(r for r in found.values() if r["runs"])
    assert repeated["collapsed"] == "the same words over and over"
    assert periodic.collapse_runs(odd.limit(0)).count() == 0


def test_longest_run_takes_the_first_of_equals(spark):
    rows = [(0, [(5, 12, 2), (9, 14, 3), (30, 14, 1)]), (1, [])]
    runs = spark.createDataFrame(rows, f"id int, runs array<{periodic.RUN}>")
    assert [r["top"] and tuple(r["top"]) for r in runs.select(periodic.longest_run(runs["runs"]).alias("top")).collect()] == [(9, 14, 3), None]
