"""Training texts from dialogues, one from the view of each participant.

For every participant the dialogue is written with that speaker as the assistant and
the others as named users.  The assistant's words, with their end marks, are the
spans to learn from.  All work is in DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidecast.llm.columns import let

END = "<|end|>\n"


def _defused(text: Column) -> Column:
    """Text in which no mark begins: those written in it are broken."""
    return F.replace(text, F.lit("<|"), F.lit("<\\|"))


def _name(role: Column) -> Column:
    """A speaker's name on one line, without marks and without an end of the header."""
    return F.regexp_replace(F.replace(_defused(role), F.lit("|>"), F.lit("|\\>")), r"\s+", " ")


def _message(turn: Column, assistant: Column) -> Column:
    """Header, words and end mark of one turn.  Marks written in words or names are defused."""
    header = F.when(turn["role"] == "system", F.lit("<|system|>\n")).when(turn["role"] == assistant, F.lit("<|assistant|>\n")).otherwise(
        F.concat(F.lit("<|user name="), _name(turn["role"]), F.lit("|>\n")))
    return F.struct(header.alias("header"), F.concat(_defused(turn["text"]), F.lit(END)).alias("body"),
                    F.coalesce((turn["role"] == assistant) & (turn["role"] != "system"), F.lit(False)).alias("learn"))


def _spans(messages: Column) -> Column:
    """Where the assistant's words stand, in code points of the joined text."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:long,end:long>>").alias("spans"))

    def add(state: Column, message: Column) -> Column:
        begin = state["at"] + F.length(message["header"])
        end = begin + F.length(message["body"])
        span = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct(end.alias("at"), F.when(message["learn"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(messages, start, add, lambda state: state["spans"])


def rotate_perspectives(turns: DataFrame, part_turns: int | None = None) -> DataFrame:
    """One row per dialogue and participant: conv_id, part, speaker, n_turns, text, learn_spans.

    Turns (conv_id, turn, role, text) are put in order of their number, then role and
    text; an exact repeat counts once, but turns without a number all count.  ``system``
    is an instruction, not a participant; a dialogue with nothing else gives one row
    without speaker or spans.  A missing role is named ``unknown``, a missing text is
    empty, and a row without a dialogue id is a dialogue of its own.

    A dialogue is one text, however long.  Where texts must stay short, ``part_turns``
    cuts dialogues into parts of so many turn numbers.  Then every participant has a view
    of every part, also of those without own words, and each part begins with the
    instructions of the parts before it, which ``n_turns`` leaves out."""
    def part_of(turn: Column) -> Column:
        return F.lit(0).cast("long") if part_turns is None else F.coalesce(F.floor(turn / part_turns), F.lit(0))

    own = F.when(F.col("conv_id").isNull(), F.xxhash64("turn", "role", "text"))
    turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    spoken = turns.select("conv_id", own.alias("own"), part_of(F.col("turn")).alias("part"), turn.alias("turn"))
    said = F.collect_list("turn")
    once = F.sort_array(F.concat(F.filter(said, lambda t: t["turn"].isNull()), F.array_distinct(F.filter(said, lambda t: t["turn"].isNotNull()))))
    if part_turns is None:
        dialogues = spoken.groupBy("conv_id", "own", "part").agg(once.alias("turns")).withColumns(
            {"roles": F.lit(None).cast("array<string>"), "before": F.slice("turns", 1, 0)})
    else:
        # What the parts of a long dialogue must know of the others joins their turns as one more row each.
        instruction = F.when(F.col("turn.role") == "system", F.col("turn"))
        long = spoken.where("conv_id is not null").groupBy("conv_id").agg(
            F.collect_set("part").alias("parts"), F.collect_set("turn.role").alias("roles"), F.sort_array(F.collect_set(instruction)).alias("instructions")
        ).where(F.size("parts") > 1).select("conv_id", F.explode("parts").alias("part"), "roles", "instructions")
        shared = long.select("conv_id", "part", "roles", F.filter("instructions", lambda t: part_of(t["turn"]) < F.col("part")).alias("before"))
        dialogues = spoken.unionByName(shared, allowMissingColumns=True).groupBy("conv_id", "own", "part").agg(
            once.alias("turns"), F.first("roles", True).alias("roles"), F.first("before", True).alias("before"))
    speakers = F.array_sort(F.array_remove(F.array_distinct(F.coalesce("roles", "turns.role")), "system"))
    views = dialogues.select("conv_id", "part", F.size("turns").cast("long").alias("n_turns"), F.when(
        F.col("before").isNull(), F.col("turns")).otherwise(F.concat("before", "turns")).alias("turns"), F.explode_outer(speakers).alias("speaker"))
    rendered = let(F.transform("turns", lambda t: _message(t, F.col("speaker"))), lambda messages: F.struct(
        F.array_join(F.transform(messages, lambda m: F.concat(m["header"], m["body"])), "").alias("text"), _spans(messages).alias("spans")))
    return views.select("conv_id", "part", "speaker", "n_turns", rendered.alias("view")).select(
        "conv_id", "part", "speaker", "n_turns", F.col("view.text").alias("text"), F.col("view.spans").alias("learn_spans"))
