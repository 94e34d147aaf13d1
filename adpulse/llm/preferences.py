"""Preference pairs for training on chosen and rejected conversations.

Both conversations of a pair usually open with the same turns.  That common
prefix is rendered once, as the prompt; the turns after it become two completions,
each with the character ranges that a model should learn to write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _turns(rows: DataFrame, name: str, id_col: str) -> DataFrame:
    """One row per conversation with its turns in order."""
    turn = F.struct(
        "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    ordered = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"], t["text"]))
    return rows.groupBy(F.col(id_col).alias("pair_id")).agg(ordered.alias(name))


def _render(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"), turn["text"], F.lit("<|end|>\n"))


def _learned(turns: Column, role: str) -> Column:
    """Ranges [start, end) of the rendered turns that ``role`` wrote, the end mark included."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start: long, end: long>>").alias("spans"))

    def step(done: Column, turn: Column) -> Column:
        end = done["at"] + F.length(_render(turn))
        body = done["at"] + F.length(turn["role"]) + 5
        own = F.array(F.struct(body.alias("start"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == role, F.concat(done["spans"], own)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, start, step, lambda done: done["spans"])


def preference_pairs(
    chosen: DataFrame, rejected: DataFrame, id_col: str = "conv_id", learned_role: str = "assistant"
) -> DataFrame:
    """One row per pair: the shared prompt and two completions with their masks.

    Both tables hold turns (id, turn, role, text); a pair is an id found in both.
    Turns are ordered by number, then role and text, so repeated numbers have a
    fixed order.  A missing role or text counts as empty, null ids form no pair, and
    two equal conversations give a prompt with empty completions.  Other columns
    are ignored.

    Returns pair_id, prompt_turns, prompt, chosen, rejected, and chosen_mask and
    rejected_mask: the character ranges of the completion that ``learned_role``
    wrote and that count in training.
    """
    pairs = _turns(chosen, "a", id_col).join(_turns(rejected, "b", id_col), "pair_id")
    same = lambda i: F.get("a", i) == F.get("b", i)
    shorter = F.least(F.size("a"), F.size("b"))
    differing = F.filter(F.sequence(F.lit(0), shorter - 1), lambda i: ~same(i))
    split = pairs.withColumn("prompt_turns", F.coalesce(F.get(differing, F.lit(0)), shorter))
    after = lambda side: F.slice(side, F.col("prompt_turns") + 1, F.greatest(F.size(side) - F.col("prompt_turns"), F.lit(0)))
    parts = split.select(
        "pair_id", "prompt_turns", F.slice("a", F.lit(1), F.col("prompt_turns")).alias("p"), after("a").alias("a"), after("b").alias("b")
    )
    text = lambda side: F.array_join(F.transform(side, _render), "")
    return parts.select(
        "pair_id",
        F.col("prompt_turns").cast("long").alias("prompt_turns"),
        text("p").alias("prompt"),
        text("a").alias("chosen"),
        text("b").alias("rejected"),
        _learned(F.col("a"), learned_role).alias("chosen_mask"),
        _learned(F.col("b"), learned_role).alias("rejected_mask"),
    )
