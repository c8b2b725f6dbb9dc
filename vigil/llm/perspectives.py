"""Training dialogues from every speaker's point of view.

For each participant the whole dialogue is rendered with that speaker as the assistant
and all others as named users; the mask marks what the assistant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TURNS = 64
START, END = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS, system_role: str = "system") -> DataFrame:
    """One row per conversation, participant and part of ``part_turns`` turn numbers.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``.  Result:
    ``conv_id``, ``perspective`` (the speaker rendered as assistant), ``part``, ``messages``
    (role, name and content of each turn), ``text`` (the rendered part) and ``mask`` (start
    and length, in characters of ``text``, of what the assistant is trained on).  The parts of
    a perspective in order, the null part last, give its dialogue; they keep a conversation of
    any length from meeting in one task.

    Every speaker but ``system_role`` is a participant.  A null speaker is shown as a user
    without a name and has no perspective of its own.  A null text is empty.  Turns without
    a number form the null part.  Turns with equal numbers are ordered by speaker and text,
    and a numbered turn delivered twice with equal values counts once; without a number nothing
    tells a second delivery from a repeated remark, so all are kept.  Conversations without
    a participant, and empty tables, give no rows.  Other columns are ignored.
    """
    said = turns.select("conv_id", "turn", "role", F.coalesce("text", F.lit("")).alias("text"))
    said = said.where("turn is not null").distinct().union(said.where("turn is null"))
    speakers = (
        turns.where(F.col("role").isNotNull() & (F.col("role") != system_role))
        .select("conv_id", F.col("role").alias("perspective")).distinct()
    )
    own = F.col("role").eqNullSafe(F.col("perspective"))
    role = F.when(own, "assistant").when(F.col("role") == system_role, "system").otherwise("user")
    name = F.when(role == "user", F.col("role"))
    turn = F.struct(
        "turn", F.col("role").alias("speaker"), "text",
        role.alias("role"), name.alias("name"), own.alias("own"),
        F.concat(F.lit(START), role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("\n")).alias("head"),
        F.concat("text", F.lit(END)).alias("body"),
    )
    return (
        said.join(speakers, "conv_id")
        .groupBy("conv_id", "perspective", F.floor(F.col("turn") / part_turns).alias("part"))
        .agg(F.sort_array(F.collect_list(turn)).alias("_turns"))
        .select(
            "conv_id", "perspective", "part",
            F.transform("_turns", lambda t: F.struct(t["role"].alias("role"), t["name"].alias("name"), t["text"].alias("content"))).alias("messages"),
            F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["body"], F.lit("\n"))), "").alias("text"),
            _own_spans(F.col("_turns")).alias("mask"),
        )
    )


def _own_spans(turns: Column) -> Column:
    """Start and length of each own body in the rendered text of ``turns``."""
    none = F.array().cast("array<struct<start:int,length:int>>")

    def step(state: Column, t: Column) -> Column:
        start = state["at"] + F.length(t["head"])
        length = F.length(t["body"])
        span = F.struct(start.alias("start"), length.alias("length"))
        return F.struct(
            (start + length + 1).alias("at"),
            F.when(t["own"], F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    return F.aggregate(turns, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])
