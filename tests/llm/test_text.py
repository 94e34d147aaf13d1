"""Scans, rules, tokens and packing on small made-up texts, odd ones included."""

import os
import random
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from adpulse.llm import packing, preferences, quality, secrets, tokens, toxicity

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_quality_measures(odd, texts):
    for row in quality.judge(odd).collect():
        text = texts[row["doc_id"]]
        words = WORD.findall(text)
        grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(grams)
        repeated = {i + k for i, g in enumerate(grams) if counts[g] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(repeated))
        assert row["n_dup_lines"] == len(lines) - len(set(lines))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
    assert quality.judge(odd.limit(0)).count() == 0


#: Invented credentials.
KEY, LONG_SECRET = "AKIA" + "Q7" * 8, "Ab1" * 13 + "Z"
SECRETS = [
    (0, f"é id {KEY} and {LONG_SECRET} here"),  # the bare string counts beside the id
    (1, f"only {LONG_SECRET} here"),
    (2, f"{KEY} " + "far " * 200 + LONG_SECRET),
    (3, 'PassWord: "hunter22222" then token=ab and password: token: abcdefgh12'),
    (4, "0123456789abcdef" * 2 + " " + "f" * 31),
    (5, None),
    (6, ""),
]


def test_secrets_and_their_parts(spark):
    docs = spark.createDataFrame(SECRETS, "doc_id bigint, text string")
    spans = secrets.find_secrets(docs)
    found = sorted((r["doc_id"], r["kind"], r["start"], r["end"]) for r in spans.collect())
    assert found == [
        (0, "access", 5, 25),
        (0, "secret", 30, 70),
        (2, "access", 0, 20),
        (3, "assign", 0, 22),
        (4, "hex", 0, 32),
    ]
    clean = {r["doc_id"]: r["text"] for r in secrets.redact(docs, spans).collect()}
    assert clean[0] == "é id [secret] and [secret] here" and clean[1] == SECRETS[1][1]
    assert clean[3].startswith('PassWord: "[secret]" then') and clean[5] is None
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_preference_pairs(spark):
    # Invented chat turns; the third pair has equal conversations, the fourth odd values.
    shared = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hi")]
    chosen = [*shared, (1, 2, "assistant", "Hello!"), (2, 0, "user", "a"), (3, 0, "user", "same"), (4, None, None, None), (5, 0, "user", "alone")]
    rejected = [*shared, (1, 2, "assistant", "Go away"), (1, 3, "user", "Oh"), (2, 0, "user", "b"), (3, 0, "user", "same"), (4, 0, "user", None)]
    schema = "conv_id bigint, turn bigint, role string, text string"
    pairs = preferences.preference_pairs(spark.createDataFrame(chosen, schema), spark.createDataFrame(rejected, schema))
    found = {r["pair_id"]: r for r in pairs.collect()}
    assert set(found) == {1, 2, 3, 4}
    one = found[1]
    assert (one["prompt_turns"], one["prompt"]) == (2, "<|system|>\nBe brief.<|end|>\n<|user|>\nHi<|end|>\n")
    learned = lambda text, mask: [text[s["start"] : s["end"]] for s in mask]
    assert learned(one["chosen"], one["chosen_mask"]) == ["Hello!<|end|>"]
    assert learned(one["rejected"], one["rejected_mask"]) == ["Go away<|end|>"]
    assert found[2]["prompt"] == "" and found[3]["chosen"] == found[3]["rejected"] == ""


def test_tokens_match_and_decode(odd, texts):
    ranks = tokens.read_ranks()
    bpe = tokens.ByteBpe.load(ranks)
    encoded = tokens.encode_documents(odd, ranks, offsets=True)
    for row in encoded.collect():
        text = texts[row["doc_id"]]
        assert row["ids"] == bpe.exact.encode_ordinary(text)
        assert row["offsets"] == bpe.exact.decode_with_offsets(row["ids"])[1]
    decoded = tokens.decode_documents(encoded, ranks).collect()
    assert {r["doc_id"]: bytes(r["data"]).decode() for r in decoded} == texts


def test_frequent_pieces_stay_remembered():
    computed = []
    memory = tokens.Remembered(lambda piece: computed.append(piece) or piece.encode(), limit=8)
    for i in range(50):
        assert memory["often"] == b"often" and memory[f"rare{i}"] == f"rare{i}".encode()
    assert computed.count("often") == 1 and len(memory) + len(memory.earlier) <= 8


def test_repeated_bytes_merge_in_the_right_order():
    bpe = tokens.ByteBpe.load(tokens.read_ranks())
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choice("abé -=\n\t's1日🙂\x1c\x85") for _ in range(rng.randint(0, 14)))
        assert bpe.encode(text).tolist() == bpe.exact.encode_ordinary(text)


def test_packing_is_gapless_and_full(odd, texts):
    definition = packing.read_tokenizer()
    pieces = packing.token_pieces(odd, definition, capacity=64, keep_ids=True)
    packed = packing.pack(pieces, capacity=64).toPandas()
    tokenizer = packing.WordBpe.load(definition).tokenizer
    for doc, own in packed.sort_values("piece").groupby("doc_id"):
        ids = [i for part in own["ids"] for i in part]
        assert ids == [*tokenizer.encode(texts[doc], add_special_tokens=False).ids, 0]
    for _, row in packed.sort_values("offset").groupby("sequence_id"):
        assert list(row["offset"]) == [0, *row["length"].cumsum()[:-1]] and row["length"].sum() <= 64


def test_fullest_combination():
    chosen = packing.fullest({7: 3, 5: 2, 3: 1}, 20)
    assert sum(length * n for length, n in chosen.items()) == 20
    plan = packing.plan_sequences({2048: 10**9, 1: 3, 1000: 10**6}, 2048)
    assert len(plan) < 10


def test_toxicity_on_held_out_documents(spark, data_dir):
    found = toxicity.toxic_documents(spark, os.path.join(data_dir, "sf0.1"))
    labels = spark.read.parquet(os.path.join(data_dir, "sf0.1", "labels.parquet"))
    judged = found.where("held_out").join(labels, "doc_id")
    rates = judged.groupBy("toxic").agg(F.avg("predicted").alias("rate")).collect()
    rates = {r["toxic"]: r["rate"] for r in rates}
    # About 3,000 documents to learn from; many of the toxic words are in few of them.
    assert rates[1] > 0.75 and rates[0] < 0.01, rates


def test_toxicity_of_odd_texts(odd):
    scored = toxicity.score(odd, [(-1, -1.0)])
    assert all(0 < r["score"] < 1 for r in scored.collect())
    assert toxicity.train(odd.limit(0).selectExpr("doc_id id", "text", "1 label")) == []


def test_held_out_ids_follow_their_checksum(spark):
    rows = spark.range(50).select("id", toxicity.held_out("id").alias("out")).collect()
    assert all(r["out"] == (zlib.crc32(str(r["id"]).encode()) % 4 == 2) for r in rows)
