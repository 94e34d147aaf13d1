"""Deduplication of documents and embeddings against brute force on small made-up rows."""

import random

import numpy as np
import pytest
import xxhash

from adpulse.llm import simhash
from adpulse.llm.components import connected_components
from adpulse.llm.embeddings import near_vectors
from adpulse.llm.repeats import remove_repeats, remove_spans, repeated_spans
from adpulse.llm.simhash import fingerprint, link_fingerprints, near_duplicates


def roots(nodes, links):
    """The smallest member of each node's component."""
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_components_of_a_path_a_star_and_a_loop(spark):
    path = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 130)]
    links = [*path, *star, (200, 200), (41, 42), (42, 41)]
    random.Random(1).shuffle(links)
    found = dict(map(tuple, connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()))
    nodes = {n for link in links for n in link}
    expected = roots(sorted(nodes), links)
    assert all(found.get(n, n) == expected[n] for n in nodes)


def test_fingerprint_is_the_majority_of_shingle_hashes():
    words = "Some words, and MORE words.".lower().encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint("Some words,\tand\nMORE words.", 3) == expected
    assert fingerprint(None, 3) == fingerprint(" \n", 3) == 0


def test_fingerprint_links_are_complete(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(40)}
    for base in sorted(prints)[:20]:
        for flips in (1, 2, 3, 4, 5):
            prints.add(base ^ sum(1 << b for b in rng.sample(range(64), flips)))
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    rows = spark.createDataFrame([(p,) for p in signed], "fingerprint bigint")
    found = {tuple(r) for r in link_fingerprints(rows, 3).collect()}
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert found == expected and expected


def test_fingerprint_links_are_never_broadcast(spark, capsys):
    """Each fingerprint has many keys, so even a few of them make a large table."""
    link_fingerprints(spark.range(4).toDF("fingerprint"), 3).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_fingerprint_classes_are_never_broadcast(spark, monkeypatch, capsys):
    """There are nearly as many classes as documents, too many for the memory of Spark's driver."""
    joined = []

    def watched(links):
        joined.append(links)
        return connected_components(links)

    monkeypatch.setattr(simhash, "connected_components", watched)
    joined.append(near_duplicates(spark.createDataFrame([(1, "a b c d"), (2, "e f g h")], "doc_id bigint, text string")))
    assert len(joined) == 2
    for frame in joined:
        frame.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_duplicates_of_odd_texts(odd):
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(odd).collect()}
    assert len(found) == odd.count()
    assert found[0] == found[1] == found[2] == 0 and found[7] == 6 and found[9] == 9
    assert near_duplicates(odd.limit(0)).count() == 0


def covered(texts, length):
    """For each text, which bytes lie in a string that starts at two places or more."""
    data = {k: t.encode() for k, t in texts.items()}
    seen = {}
    for b in data.values():
        for i in range(len(b) - length + 1):
            seen[b[i : i + length]] = seen.get(b[i : i + length], 0) + 1
    marks = {k: np.zeros(len(b), bool) for k, b in data.items()}
    for k, b in data.items():
        for i in range(len(b) - length + 1):
            if seen[b[i : i + length]] > 1:
                marks[k][i : i + length] = True
    return data, marks


@pytest.mark.parametrize("length,gram", [(400, 200), (30, 12)])
def test_repeated_passages_match_brute_force(odd, texts, length, gram):
    data, marks = covered(texts, length)
    cut = remove_spans(odd, repeated_spans(odd, length, gram)).collect()
    assert len(cut) == len(texts)
    for row in cut:
        own = data[row["doc_id"]]
        assert bytes(row["kept"]) == np.frombuffer(own, np.uint8)[~marks[row["doc_id"]]].tobytes()
        assert sum(s["end"] - s["start"] for s in row["spans"] or []) == marks[row["doc_id"]].sum()
    assert repeated_spans(odd.limit(0)).count() == 0


def test_repeats_among_rows_with_clashing_names_and_ids(spark):
    # Made-up texts: id 1 stands for two of them, and one row has no id.
    shared = " ".join(f"shared{i}" for i in range(20))
    rows = [(1, f"one {shared}"), (1, "another text"), (2, f"{shared} two"), (None, f"drei {shared}"), (3, None)]
    docs = spark.createDataFrame([(i, t, 0, 0, "kept") for i, t in rows], "doc_id bigint, text string, word int, mask int, kept string")
    cut = remove_repeats(docs, length=60, gram=20).collect()
    assert sorted((r["text"] or "", bytes(r["kept"])) for r in cut) == sorted(
        [(f"one {shared}", b"one"), ("another text", b"another text"), (f"{shared} two", b" two"), (f"drei {shared}", b"drei"), ("", b"")]
    )
    assert {"word", "mask"} <= set(cut[0].asDict())


def test_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 8))
    near = np.concatenate([base + rng.normal(size=base.shape) * s for s in (0, 0.02, 0.05, 0.08, 0.1)])
    rows = [(i, [float(x) for x in v], i % 2) for i, v in enumerate(near)]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [None] * 8, [1.0, 2.0], [2.0, 4.0]]
    rows += [(100 + i, v, 0) for i, v in enumerate(odd)] + [(110, rows[0][1], None)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), n_pivots=5, block=7)
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in found.collect()}
    unit = near / np.linalg.norm(near, axis=1, keepdims=True)
    cosine = unit @ unit.T
    links = [(a, b) for a in range(60) for b in range(60) if a != b and a % 2 == b % 2 and cosine[a, b] >= 0.98]
    links += [(105, 106), (106, 105)]
    expected = roots([r[0] for r in rows], links)
    assert found == {i: (sum(a == i for a, _ in links), expected[i]) for i in expected}
