"""Finding credentials in documents, alone and in parts.

Some patterns are telling by themselves: a password assignment, an access key id,
a long hexadecimal key.  Others, such as a bare 40-character string, a login name
or an address, mean little alone.  These weak parts are reported only where an
interval join finds a complementary part of the same credential nearby.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.storage import read_documents, stored


@dataclass(frozen=True)
class Pattern:
    """Leftmost non-overlapping matches; group ``value`` ends the match and must be long enough.

    ``needs`` names the kinds that complete a weak part; a pattern without it is
    reported on its own.
    """

    kind: str
    regex: str
    value: int = 0
    min_length: int = 1
    needs: tuple[str, ...] = ()


STRONG = (
    Pattern(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value=2,
        min_length=8,
    ),
    # A greedy run that is too short holds no longer run, so the length stands in the pattern.
    Pattern("access", r"AKIA[A-Z0-9]{12,}"),
    Pattern("hex", r"[0-9a-f]{32,}"),
)
WEAK = (
    Pattern("secret", r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])", needs=("access",)),
    Pattern("login", r"""(?i:user(?:name)?|login)["']?\x20*[:=]\x20*["']?([A-Za-z0-9_.@-]+)""", 1, needs=("assign",)),
    Pattern("endpoint", r"""(?:https?|jdbc:[a-z]+|postgres|mysql|redis|s3)://[^\s"'<>]+""", needs=("assign", "access")),
)
#: How far, in characters, the parts of one credential may stand apart.
SCOPE = 300


def _matches(text: Column, pattern: Pattern, wanted: Column) -> Column:
    """For each match: the characters before it since the last one, its length and its value's length."""
    regex = F.lit(pattern.regex)
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern.regex, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(0)), F.length).alias("size"),
        F.transform(F.regexp_extract_all(text, regex, F.lit(pattern.value)), F.length).alias("value"),
    )
    return F.when(wanted & text.rlike(pattern.regex), F.struct(F.lit(pattern.kind).alias("kind"), parts.alias("parts")))


def find_secrets(
    docs: DataFrame,
    strong: tuple[Pattern, ...] = STRONG,
    weak: tuple[Pattern, ...] = WEAK,
    scope: int = SCOPE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per reported span: id, kind, start, end, value_start, strong.

    Positions count code points from 0, ends are exclusive, and [value_start, end)
    is the secret itself.  Null and empty texts and rows without an
    id have no spans; repeated rows repeat theirs.  Only documents with a strong match are searched for weak ones.
    """
    text = F.col("text")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    texts = texts.where("id is not null").withColumn("row", F.monotonically_increasing_id())
    certain = texts.withColumn("strong", F.array(*[_matches(text, p, F.lit(True)) for p in strong]))
    has_strong = F.exists("strong", lambda k: k.isNotNull())
    every = certain.where(has_strong).select(
        "id", "row", F.explode(F.concat("strong", *[F.array(_matches(text, p, F.lit(True))) for p in weak])).alias("k")
    )
    rows = every.where("k is not null").select("id", "row", "k.kind", F.posexplode("k.parts").alias("at", "part"))
    upto = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (
        rows.select("id", "row", "kind", "at", "part.*")
        .where("size is not null")  # what follows the last match
        .withColumn("end", F.sum(F.col("gap") + F.col("size")).over(upto))
        .select(
            "id", "kind", (F.col("end") - F.col("size")).alias("start"), "end", (F.col("end") - F.col("value")).alias("value_start")
        )
    )
    shortest = F.create_map(*[F.lit(x) for p in (*strong, *weak) for x in (p.kind, p.min_length)])
    spans = stored(placed.where(F.col("end") - F.col("value_start") >= shortest[F.col("kind")]), "secret_spans")
    alone = spans.where(F.col("kind").isin([p.kind for p in strong])).withColumn("strong", F.lit(True))
    if not weak:
        return alone.withColumnRenamed("id", id_col)
    parts = spans.where(F.col("kind").isin([p.kind for p in weak]))
    return alone.unionByName(_linked(parts, alone, weak, scope)).withColumnRenamed("id", id_col)


def _linked(parts: DataFrame, anchors: DataFrame, weak: tuple[Pattern, ...], scope: int) -> DataFrame:
    """The weak parts that start within ``scope`` characters of a complementary part.

    Stretches of ``scope`` characters are the equality key of the interval join,
    and a semi-join keeps each part once, however many partners it has.
    """
    stretch = lambda place: F.floor(place / scope)
    near = anchors.select(
        F.col("id").alias("id_"),
        F.col("kind").alias("kind_"),
        (F.col("start") - scope).alias("from"),
        (F.col("end") + scope).alias("to"),
    ).withColumn("stretch_", F.explode(F.sequence(stretch(F.col("from")), stretch(F.col("to")))))
    completes = F.lit(False)
    for p in weak:
        completes |= (F.col("kind") == p.kind) & F.col("kind_").isin(list(p.needs))
    close = F.col("start").between(F.col("from"), F.col("to"))
    same = (F.col("id") == F.col("id_")) & (stretch(F.col("start")) == F.col("stretch_"))
    return parts.join(near, same & close & completes, "left_semi").withColumn("strong", F.lit(False))


def redact(
    docs: DataFrame, spans: DataFrame, mark: str = "[secret]", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Replace the secret part of every span by ``mark``; overlapping spans give one mark."""
    done = Window.partitionBy("id").orderBy("a", "b").rowsBetween(Window.unboundedPreceding, -1)
    parts = spans.select(F.col(id_col).alias("id"), F.col("value_start").alias("a"), F.col("end").alias("b"))
    parts = parts.withColumn("from", F.coalesce(F.max("b").over(done), F.lit(0)))
    clear = F.when(F.col("a") >= F.col("from"), F.struct("from", F.col("a").alias("to")))  # text before a new mark
    marked = parts.groupBy(F.col("id").alias("__id")).agg(F.sort_array(F.collect_list(clear)).alias("__clear"), F.max("b").alias("__end"))
    text = F.col(text_col)
    cut = lambda start, end: F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))
    pieces = F.concat(F.transform("__clear", lambda c: cut(c["from"], c["to"])), F.array(cut(F.col("__end"), F.length(text))))
    clean = F.when(F.col("__end").isNull(), text).otherwise(F.array_join(pieces, mark))
    joined = docs.join(marked, docs[id_col] == marked["__id"], "left")
    return joined.withColumn(text_col, clean).drop("__id", "__clear", "__end")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document."""
    docs = read_documents(spark, root).select("doc_id", "text")
    kinds = [p.kind for p in (*STRONG, *WEAK)]
    order = F.array_position(F.lit(kinds), F.col("kind"))
    span = F.struct("start", order.alias("order"), "end", F.concat_ws(":", "kind", "start", "end").alias("text"))
    joined = lambda only: F.array_join(F.sort_array(F.collect_list(F.when(only, span)))["text"], ",")
    counts = [F.count_if(F.col("kind") == p.kind).alias(f"n_{p.kind}") for p in STRONG]
    found = find_secrets(docs).groupBy("doc_id").agg(
        *counts, F.sha2(joined(F.col("strong")), 256).alias("base_sha256"), joined(F.lit(True)).alias("spans")
    )
    return docs.select("doc_id").join(found, "doc_id", "left").fillna(0).fillna(
        {"base_sha256": hashlib.sha256(b"").hexdigest(), "spans": ""}
    )
