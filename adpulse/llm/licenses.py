"""Finding licences in documents by a positional index of their rarest words.

The index lists, for each word of the licence texts, the templates that hold it and its
position there, rarest words of the corpus first.  Each document is looked up by its own
rarest licence words: a word at place ``i`` of the document and ``p`` of a template puts
the template's start at ``i - p``.  A start counts where two such words agree on it and
the template's mandatory key phrase stands in its place word for word.
"""

from __future__ import annotations

import json
import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.license_texts import BASE_MENTIONS, MENTIONS, PARAGRAPHS
from adpulse.llm.storage import read_documents

#: Runs of ASCII letters, digits and characters beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: How many of its rarest words of a template a document is looked up by.
LOOKUPS = 4


@dataclass(frozen=True)
class Template:
    """``phrase`` must stand word for word within ``text``.

    A ``mention`` is looked up by the words of its phrase alone, so every place of the
    phrase is found; other templates by all words of the text.
    """

    label: str
    phrase: str
    text: str
    mention: bool = False
    base: bool = False

    @cached_property
    def words(self) -> list[str]:
        return re.findall(WORD, self.text.lower())

    @cached_property
    def key(self) -> list[str]:
        return re.findall(WORD, self.phrase.lower())

    @cached_property
    def inset(self) -> int:
        """Where the phrase starts in the text."""
        return next(i for i in range(len(self.words)) if self.words[i : i + len(self.key)] == self.key)

    @cached_property
    def positions(self) -> dict[str, int]:
        """Positions in the text of the words that it may be looked up by; repeated words are left out."""
        first, last = (self.inset, self.inset + len(self.key)) if self.mention else (0, len(self.words))
        span = self.words[first:last]
        return {w: i for i, w in enumerate(span, first) if span.count(w) == 1}


TEMPLATES = (
    *(Template(*entry, mention=True, base=True) for entry in BASE_MENTIONS),
    *(Template(*entry, mention=True) for entry in MENTIONS),
    *(Template(*entry) for entry in PARAGRAPHS),
)

_INDEX = """array<struct<label: string, base: boolean, inset: int, phrase: array<string>, text: array<string>,
                         postings: array<struct<word: string, position: int>>>>"""
_FOUND = "array<struct<place: long, label: string, base: boolean, score: double>>"


def _tokens(docs: DataFrame, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.withColumn("__words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0)))


def document_frequencies(docs: DataFrame, vocabulary: list[str], text_col: str = "text") -> DataFrame:
    """(word, n_docs) over all documents, for the words of a bounded vocabulary."""
    present = F.array_distinct(F.filter(F.transform("__words", F.lower), lambda w: w.isin(vocabulary)))
    return _tokens(docs, text_col).select(F.explode(present).alias("word")).groupBy("word").agg(F.count("*").alias("n_docs"))


def positional_index(templates: tuple[Template, ...], n_docs: dict[str, int]) -> Column:
    """The templates with their postings, those of the rarest words first, as one constant."""
    entries = [
        {
            "label": t.label,
            "base": t.base,
            "inset": t.inset,
            "phrase": t.key,
            "text": t.words,
            "postings": [
                {"word": w, "position": t.positions[w]} for w in sorted(t.positions, key=lambda w: (n_docs.get(w, 0), w))
            ],
        }
        for t in templates
    ]
    return F.from_json(F.lit(json.dumps(entries)), _INDEX)


def _places(template: Column, words: Column, hits: Column, present: Column) -> Column:
    """Where ``template`` stands in a document, with the share of its text that stands there."""
    own = F.slice(F.filter(template["postings"], lambda p: F.array_contains(present, p["word"])), 1, LOOKUPS)

    def starts(posting: Column) -> Column:
        return F.transform(F.filter(hits, lambda h: h["word"] == posting["word"]), lambda h: h["place"] - posting["position"])

    def stands(start: Column) -> Column:
        agree = F.size(F.filter(own, lambda p: F.get(words, start + p["position"]) == p["word"])) >= F.least(F.lit(2), F.size(template["postings"]))
        first = start + template["inset"]
        phrase = F.when(first >= 0, F.slice(words, F.greatest(first, F.lit(0)) + 1, F.size(template["phrase"])) == template["phrase"])
        return agree & F.coalesce(phrase, F.lit(False))

    def row(start: Column) -> Column:
        same = F.filter(template["text"], lambda w, i: F.get(words, start + i) == w)
        return F.struct(
            (start + template["inset"]).cast("long").alias("place"),
            template["label"].alias("label"),
            template["base"].alias("base"),
            (F.size(same) / F.size(template["text"])).alias("score"),
        )

    return F.transform(F.filter(F.array_distinct(F.flatten(F.transform(own, starts))), stands), row)


def find_notices(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, text_col: str = "text") -> DataFrame:
    """Add ``n_words`` and ``notices`` to every document.

    ``notices`` lists (place, label, base, score) for each place where a key phrase
    starts, counted in words from 0; the score is the share of the template's text
    that stands around it word for word.  Null and empty texts have no words.
    Columns of ``docs`` with these names are replaced.
    """
    vocabulary = sorted({w for t in templates for w in t.positions} | {w for t in templates for w in t.key})
    # One row for each vocabulary word at most.
    seen = {r["word"]: r["n_docs"] for r in document_frequencies(docs, vocabulary, text_col).collect()}
    # No template stands in a document that lacks the rarest word of every key phrase.
    needed = sorted({min(t.key, key=lambda w: (seen.get(w, 0), w)) for t in templates})
    words = F.col("__words")
    plain = F.when(
        F.exists(words, lambda w: F.lower(w).isin(needed)), F.transform(words, lambda w: F.translate(w, UPPER, LOWER))
    )
    hits = F.filter(
        F.transform("__plain", lambda w, i: F.when(w.isin(vocabulary), F.struct(w.alias("word"), i.alias("place")))),
        lambda h: h.isNotNull(),
    )
    looked_up = (
        _tokens(docs, text_col)
        .withColumn("n_words", F.size(words).cast("long"))
        .withColumn("__plain", plain)
        .withColumn("__hits", hits)
        .withColumn("__present", F.array_distinct(F.col("__hits")["word"]))
    )
    index = positional_index(templates, seen)
    found = F.flatten(F.transform(index, lambda t: _places(t, F.col("__plain"), F.col("__hits"), F.col("__present"))))
    notices = F.when(F.col("__plain").isNotNull(), found).otherwise(F.array().cast(_FOUND))
    return looked_up.withColumn("notices", notices).drop("__words", "__plain", "__hits", "__present")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """Licence labels, their places and a score for every document."""
    found = find_notices(read_documents(spark, root).select("doc_id", "text"))
    base = F.filter("notices", lambda n: n["base"])
    labels = lambda rows: F.array_join(F.array_sort(F.array_distinct(rows["label"])), ",")
    return found.withColumn("__base", base).select(
        "doc_id",
        "n_words",
        F.size("__base").cast("long").alias("n_base"),
        F.array_min(F.col("__base")["place"]).alias("first_word"),
        F.array_max(F.col("__base")["place"]).alias("last_word"),
        labels(F.col("__base")).alias("base_labels"),
        labels(F.col("notices")).alias("labels"),
        F.coalesce(F.array_max(F.col("notices")["score"]), F.lit(0.0)).alias("score"),
    )
