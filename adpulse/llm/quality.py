"""Rule-based quality filtering of documents.

A threshold table names measures of a text and the range each must stay in.  The
table is compiled into one projection, so all documents are judged in a single
scan without a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.storage import read_documents

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = """
the of and to in is it that was for on are as with be at by this have from
der die das und in zu den von mit ist des auf für im ein eine sich nicht dem als auch
le la les de des et à en un une du est que qui dans pour au pas sur par
el la los las de y en que un una es se del por con para no su lo al
""".split()


@dataclass(frozen=True)
class Rule:
    """A document passes when ``low <= measure <= high``; None leaves a side open."""

    measure: str
    low: float | None = None
    high: float | None = None


#: Too short, or mostly repeated three-word passages.
BASE_RULES = (Rule("n_words", low=50), Rule("repeat_word_ratio", high=0.5))
RULES = (
    Rule("mean_word_length", low=2, high=20),
    Rule("symbol_ratio", high=0.3),
    Rule("stop_word_ratio", low=0.02),
    Rule("duplicate_line_ratio", high=0.5),
)


def _repeated_words(grams: Column, mask: Column) -> Column:
    """Words covered by three-word windows whose hash occurs more than once.

    The window's place replaces the low bits of its hash, so that sorting brings
    equal windows together and still tells where they are.
    """
    packed = F.array_sort(F.transform(grams, lambda h, i: h.bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long"))))

    def places(ordered: Column) -> Column:
        same = lambda a, b: F.coalesce(a.bitwiseXOR(b) <= mask, F.lit(False)) & (a.bitwiseXOR(b) >= 0)
        return F.transform(
            ordered,
            lambda v, i: F.when(
                same(v, F.get(ordered, i + 1)) | same(v, F.get(ordered, i - 1)), v.bitwiseAND(mask)
            ),
        )

    # A one-element array gives the sorted array a name inside the expression.
    found = F.transform(F.array(packed), places)[0]
    ordered = F.array_sort(F.filter(found, lambda p: p.isNotNull()))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).cast("long").alias("last"))
    step = lambda a, p: F.struct((a["n"] + F.least(F.lit(3), p - a["last"])).alias("n"), p.alias("last"))
    return F.aggregate(ordered, start, step, lambda a: a["n"])


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the measures of each text as columns; a null text has no words.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (lines with a word),
    ``n_dup_lines``, ``n_stop_words``, ``n_repeat_words`` and their ratios.
    Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    split = docs.withColumn("__words", F.regexp_extract_all(text, F.lit(WORD), F.lit(0))).withColumn(
        "__lines", F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    )
    words = F.col("__words")
    later = lambda i, k: F.get(words, i + k)
    counted = split.withColumns(
        {
            "n_words": F.size(words).cast("long"),
            "word_chars": F.length(F.array_join(words, "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
            "n_lines": F.size("__lines").cast("long"),
            "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
            "n_stop_words": F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long"),
            "__grams": F.transform(
                F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                lambda w, i: F.xxhash64(w, later(i, 1), later(i, 2)),
            ),
        }
    )
    grams = F.col("__grams")
    mask = F.expr("shiftleft(1L, length(bin(size(__grams)))) - 1")
    repeated = F.when(F.size(F.array_distinct(grams)) == F.size(grams), F.lit(0)).otherwise(_repeated_words(grams, mask))
    counted = counted.withColumn("n_repeat_words", repeated.cast("long")).drop("__words", "__lines", "__grams")
    per_word = lambda c: F.try_divide(F.col(c).cast("double"), F.col("n_words"))
    return counted.withColumns(
        {
            "mean_word_length": per_word("word_chars"),
            "symbol_ratio": per_word("n_symbols"),
            "stop_word_ratio": per_word("n_stop_words"),
            "repeat_word_ratio": per_word("n_repeat_words"),
            "duplicate_line_ratio": F.try_divide(F.col("n_dup_lines").cast("double"), F.col("n_lines")),
        }
    )


def passes(rules: tuple[Rule, ...]) -> Column:
    """One condition for a whole threshold table; a measure without a value passes."""
    verdict = F.lit(True)
    for rule in rules:
        value = F.col(rule.measure)
        if rule.low is not None:
            verdict &= F.coalesce(value >= rule.low, F.lit(True))
        if rule.high is not None:
            verdict &= F.coalesce(value <= rule.high, F.lit(True))
    return verdict


def judge(
    docs: DataFrame, base: tuple[Rule, ...] = BASE_RULES, rules: tuple[Rule, ...] = RULES, text_col: str = "text"
) -> DataFrame:
    """Add the measures, ``base_failed`` and ``kept`` to every document."""
    measured = measure(docs, text_col).withColumn("base_failed", ~passes(base))
    return measured.withColumn("kept", ~F.col("base_failed") & passes(rules))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of every document."""
    judged = judge(read_documents(spark, root).select("doc_id", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"
    )
