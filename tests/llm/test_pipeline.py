"""The corpus pipeline on small made-up documents: every stage and the whole run."""

import random

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES

RNG = random.Random(11)
VOCABULARY = ["".join(RNG.choices("abcdefghijklmnop", k=RNG.randrange(3, 9))) for _ in range(900)]


def prose(words):
    return " ".join(RNG.choices(VOCABULARY, k=words))


PASSAGE = prose(55)  # over 50 words, under 400 bytes
KEY = "AKIA" + "Q7" * 8  # an invented credential
TEXTS = {
    0: prose(80),
    1: f"{prose(40)} {PASSAGE} {prose(30)}",
    2: f"{prose(30)} {PASSAGE} {prose(60)}",
    3: f"{prose(30)} {KEY} {prose(30)}",
    5: None,
    6: "",
    7: prose(3000),
}
TEXTS[4] = TEXTS[0]  # an exact copy
#: Labelled texts; the toxic ones hold an invented insult.
TOXIC = {i: f"{prose(12)} you grobnar {prose(12)}" for i in range(1000, 1200)}
CLEAN = {i: prose(26) for i in range(1200, 1400)}


def table(spark, texts):
    rows = [(i, text, "en", "made-up", len(text or "")) for i, text in texts.items()]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, TEXTS)


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """A folder with the documents and labels for some of them."""
    folder = str(tmp_path_factory.mktemp("tables"))
    table(spark, TEXTS | TOXIC | CLEAN).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in TOXIC)) for i in TOXIC | CLEAN]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def texts(df):
    return {r["doc_id"]: r["text"] for r in df.collect()}


def test_stages(spark, docs, root):
    stage = dict(STAGES)
    assert texts(stage["toxicity"](spark, table(spark, TEXTS | TOXIC | CLEAN), root)) == TEXTS | CLEAN
    once = texts(stage["near duplicates"](spark, docs, root))
    assert set(once) == {0, 1, 2, 3, 5, 7}  # 4 copies 0, and 6 is as empty as 5
    cut = texts(stage["repeated passages"](spark, docs.where("doc_id <> 4"), root))
    assert PASSAGE[20:-20] not in cut[1] + cut[2]
    assert all(cut[i] == TEXTS[i] for i in (0, 3, 7)) and cut[6] == ""
    masked = texts(stage["secrets"](spark, docs, root))
    assert masked == TEXTS | {3: TEXTS[3].replace(KEY, "[secret]")}
    packed = stage["packing"](spark, docs, root).collect()
    assert {r["doc_id"] for r in packed} == set(TEXTS) and sum(r["doc_id"] == 7 for r in packed) > 1
    for name, run in STAGES[:-1]:
        assert run(spark, docs, root).columns == docs.columns, name
        assert run(spark, docs.limit(0), root).count() == 0, name


def test_whole_run(spark, root):
    packed = corpus_pipeline.run(spark, root).collect()
    assert {r["doc_id"] for r in packed} == {0, 1, 2, 3, 5, 7, *CLEAN}
    assert {"sequence_id", "offset", "length"} <= set(packed[0].asDict())
