"""Preference pairs for training: one prompt, a chosen and a rejected completion.

The turns that both conversations start with are the prompt and are rendered
once. What follows in each is its completion, with the stretches that the
model is trained on: the assistant's words and the mark that ends its turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts before the role, between role and words, and after the words of a turn.
OPENING, MIDDLE, CLOSING = "<|im_start|>", "\n", "<|im_end|>\n"


def conversations_as_turns(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id and ``turns``, an array of (role, text) in order.

    Repeated rows count once; turns of equal number are ordered by role and
    text; a null number comes first. Other columns are not read.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")).alias("t"))
    ordered = F.sort_array(F.collect_set("t"))
    return rows.groupBy("id").agg(F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns")).withColumnRenamed("id", id_col)


def _head(turn: Column) -> Column:
    return F.concat(F.lit(OPENING), F.coalesce(turn["role"], F.lit("")), F.lit(MIDDLE))


def _body(turn: Column) -> Column:
    return F.concat(F.coalesce(turn["text"], F.lit("")), F.lit(CLOSING))


def _rendered(turns: Column) -> Column:
    return F.concat_ws("", F.transform(turns, lambda t: F.concat(_head(t), _body(t))))


def _trained(turns: Column, role: str) -> Column:
    """Start and end, in characters, of each stretch that the model learns in the rendered turns."""
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        start = done["at"] + F.length(_head(turn))
        end = start + F.length(_body(turn))
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(turn["role"] == role, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, empty, add, lambda done: done["spans"])


def format_preferences(pairs: DataFrame, id_col: str = "conv_id", chosen_col: str = "chosen", rejected_col: str = "rejected", role: str = "assistant") -> DataFrame:
    """Render pairs of conversations (arrays of (role, text)) as prompt and two masked completions.

    Returns the id, ``prompt_turns`` (length of the longest common turn
    prefix), ``prompt``, and for each side its text (``chosen``,
    ``rejected``) and ``chosen_trained`` / ``rejected_trained``, the character
    spans of that text to compute the loss on. One row per input row. A null
    conversation has no turns; null roles and texts are rendered empty and
    equal each other; two equal conversations are all prompt, with empty
    completions. Other columns are not read.
    """
    none = F.array().cast("array<struct<role:string,text:string>>")
    sides = pairs.select(F.col(id_col).alias("id"), F.coalesce(chosen_col, none).alias("c"), F.coalesce(rejected_col, none).alias("r"))
    shorter = F.least(F.size("c"), F.size("r"))
    equal = F.zip_with(F.slice("c", 1, shorter), F.slice("r", 1, shorter), lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]))
    differs_at = F.array_position(equal, False)
    split = sides.withColumn("n", F.when(differs_at > 0, differs_at - 1).otherwise(shorter).cast("int"))
    rest = lambda side: F.slice(side, F.col("n") + 1, F.size(side))
    return split.select(
        F.col("id").alias(id_col),
        F.col("n").alias("prompt_turns"),
        _rendered(F.slice("c", 1, F.col("n"))).alias("prompt"),
        _rendered(rest("c")).alias("chosen"),
        _trained(rest("c"), role).alias("chosen_trained"),
        _rendered(rest("r")).alias("rejected"),
        _trained(rest("r"), role).alias("rejected_trained"),
    )
