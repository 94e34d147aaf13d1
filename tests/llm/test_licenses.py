"""Licence search against a brute-force scan of made-up documents."""

import random
import re

from adpulse.llm.licenses import LOOKUPS, TEMPLATES, WORD, find_notices

CASES = [
    (0, "Released under the MIT License."),
    (1, "mit license; MIT-License: the GNU General Public\nLicense"),
    (2, "An MIT student's license"),
    (3, "Licensed under CC BY-NC 4.0."),
    (4, None),
    (5, ""),
]


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def scan(texts):
    """All places of each document, tried one by one at every word."""
    words = {k: re.findall(WORD, lower(t)) for k, t in texts.items()}
    n_docs = {}
    for found in words.values():
        for w in set(found):
            n_docs[w] = n_docs.get(w, 0) + 1
    places = {k: [] for k in texts}
    for k, found in words.items():
        for t in TEMPLATES:
            own = sorted(set(t.positions) & set(found), key=lambda w: (n_docs[w], w))[:LOOKUPS]
            for at in range(len(found)):
                start = at - t.inset
                there = lambda p: found[start + p] if 0 <= start + p < len(found) else None
                agree = sum(there(t.positions[w]) == w for w in own)
                if found[at : at + len(t.key)] == t.key and agree >= 2:
                    score = sum(there(i) == w for i, w in enumerate(t.words)) / len(t.words)
                    places[k].append((at, t.label, t.base, round(score, 9)))
    return {k: sorted(v) for k, v in places.items()}


def mixed_texts():
    """Licence paragraphs, whole, cut or with words changed, between other words."""
    rng = random.Random(5)
    filler = ["code", "the", "software", "License", "MIT", "public", "GNU", "granted", "Key", "é"]
    for i in range(10, 130):
        parts = []
        for template in rng.sample(TEMPLATES, rng.randint(1, 3)):
            words = template.text.split()
            for _ in range(rng.choice([0, 0, 1, 5])):
                words[rng.randrange(len(words))] = rng.choice(filler)
            parts += rng.choices(filler, k=rng.randint(0, 6)) + words[rng.choice([0, 0, 3]) :]
        yield i, " ".join(parts)


def test_places_of_notices(spark):
    found = {r["doc_id"]: r for r in find_notices(spark.createDataFrame(CASES, "doc_id bigint, text string")).collect()}
    places = {k: sorted((n["place"], n["label"]) for n in r["notices"]) for k, r in found.items()}
    assert places == {0: [(3, "mit")], 1: [(0, "mit"), (2, "mit"), (6, "gpl")], 2: [], 3: [(2, "cc-by-nc")], 4: [], 5: []}
    assert found[0]["notices"][0]["score"] == 1 and found[4]["n_words"] == 0


def test_notices_equal_a_scan_of_every_place(spark):
    texts = dict([*CASES, *mixed_texts()])
    found = find_notices(spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")).collect()
    got = {r["doc_id"]: sorted((n["place"], n["label"], n["base"], round(n["score"], 9)) for n in r["notices"]) for r in found}
    assert got == scan(texts)
    assert {t.label for t in TEMPLATES} == {n[1] for places in got.values() for n in places}


def test_whole_paragraphs_score_fully(spark):
    rows = [(i, f"Files: {t.text}") for i, t in enumerate(TEMPLATES)]
    for r in find_notices(spark.createDataFrame(rows, "doc_id bigint, text string")).collect():
        assert (TEMPLATES[r["doc_id"]].label, 1.0) in {(n["label"], n["score"]) for n in r["notices"]}


def test_odd_texts_and_clashing_columns(odd):
    rows = odd.withColumnsRenamed({"spans": "notices", "score": "n_words"})
    assert find_notices(rows).count() == odd.count() and find_notices(odd.limit(0)).count() == 0
