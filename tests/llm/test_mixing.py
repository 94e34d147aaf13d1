"""Sequences made by least squares: nothing lost, nothing doubled, next to no padding."""

import os
import struct
import zlib
from collections import defaultdict

import numpy as np

from adpulse.llm import mixing
from adpulse.llm.packing import WordBpe, read_tokenizer


def test_combinations_fill_the_window():
    lengths = np.array([3, 4, 6, 12])
    found = {tuple(m) for m in mixing.combinations(lengths, 12).tolist()}
    every = {(a, i, b, j) for a in lengths for b in lengths for i in range(1, 5) for j in range(1, 5) if a < b and a * i + b * j == 12}
    assert found == every | {(3, 4, 0, 0), (4, 3, 0, 0), (6, 2, 0, 0), (12, 1, 0, 0)}


def test_least_squares_uses_matching_lengths():
    counts = np.zeros(13, dtype=np.int64)
    counts[[5, 7, 4]] = 1000, 1000, 300
    mixes = mixing.combinations(np.flatnonzero(counts), 12)
    needed = np.zeros(13)
    for (a, i, b, j), x in zip(mixes.tolist(), mixing.repeat_counts(mixes, counts)):
        assert x >= 0
        needed[a] += i * x
        needed[b] += j * x
    assert np.abs(needed - counts).max() < 1


def check_layout(counts, capacity):
    layout = mixing.plan_layout(counts, capacity)
    length = np.repeat(list(counts), list(counts.values())).astype(np.int64)
    number = np.concatenate([np.arange(n) for n in counts.values()])
    tail, low, high, sequence, offset = layout.places(length, number)
    parts = defaultdict(list)
    for t, a, b in sorted(zip(tail.tolist(), low.tolist(), high.tolist())):
        assert a == (parts[t][-1] if parts[t] else 0) < b
        parts[t].append(b)
    assert [parts[t][-1] for t in range(len(length))] == length.tolist()
    ends = defaultdict(int)
    for s, o, n in sorted(zip(sequence.tolist(), offset.tolist(), (high - low).tolist())):
        assert ends[s] == o
        ends[s] += n
    assert all(end == capacity or end.bit_count() == 1 for end in ends.values())
    assert sum(end < capacity for end in ends.values()) < capacity.bit_length()
    return sum(len(p) > 1 for p in parts.values())


def test_layouts_place_every_token_once():
    rng = np.random.default_rng(1)
    for capacity, most in ((16, 5), (64, 40), (2048, 3)):
        counts = {length: int(n) for length, n in enumerate(rng.integers(0, most, capacity)) if length and n}
        check_layout(counts, capacity)
    assert check_layout({1500: 50}, 2048) > 0  # nothing completes them, so some are cut
    assert check_layout({500: 300, 548: 100}, 2048) == 0
    check_layout({1: 1}, 2048)


def test_pieces_hold_the_documents(spark, odd, texts):
    packed = mixing.mix_sequences(odd.unionByName(odd.where("doc_id = 3")), read_tokenizer(os.environ["TOKENIZER_DIR"]), capacity=256).collect()
    bpe = WordBpe.load(read_tokenizer())
    pieces = defaultdict(list)
    for r in packed:
        pieces[r["doc_id"]].append(r)
    assert len(pieces.pop(3)) == 2  # the repeated row
    for doc, rows in pieces.items():
        ids, at = bpe.encode(texts[doc]) + struct.pack("<I", 1), 0
        for r in sorted(rows, key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids) // 4
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[4 * r["start"] : 4 * at])
        assert at == len(ids) // 4
    assert mixing.mix_sequences(odd.limit(0), read_tokenizer()).count() == 0
