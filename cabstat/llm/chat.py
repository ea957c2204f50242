"""Training dialogues from the point of view of each participant.

A conversation of several speakers gives one dialogue per speaker: that speaker's turns
are the assistant's, and are trained on; everyone else's are a named user's, and are
masked. Instructions of the system stay what they are, in every dialogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYSTEM = "system"
UNNAMED = "unknown"
TURNS_PER_PART = 256


def _plain(text: Column) -> Column:
    """Text that cannot be read as one of the format's own marks."""
    return F.replace(F.coalesce(text.cast("string"), F.lit("")), F.lit("<|"), F.lit("< |"))


def perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Dialogues for every participant of every conversation in ``turns``.

    ``turns`` has (conv_id, turn, role, text), the role naming the speaker. Returns
    (conv_id, speaker, part, text, trained): ``text`` is the rendered dialogue and
    ``trained`` lists the [start, end) character ranges that are the speaker's own words,
    each with the mark that ends the turn.

    Conversations longer than ``turns_per_part`` turn numbers come in parts, so no row
    grows without bound and a very long conversation is spread over many tasks; ``part``
    counts them, and a part in which the speaker is silent has no trained range. A later part begins
    with the last quarter of the turn numbers before it, so that its first words have their context;
    these turns are not trained on again. System turns that open the conversation, before anyone else
    speaks, open every later part too. Turns are ordered
    by number, then speaker, then text; a turn given twice counts once; a null turn number
    comes last, in a part of its own (null) without earlier turns. A null text is empty. A null role speaks as
    ``unknown``, and neither it nor the system gets a dialogue. A null conv_id is left out.
    """
    said = (
        turns.select(
            "conv_id", F.col("turn").cast("long").alias("turn"),
            _plain(F.coalesce(F.col("role").cast("string"), F.lit(UNNAMED))).alias("name"), _plain(F.col("text")).alias("said"),
        )
        .where("conv_id is not null").distinct()
        .withColumn("part", F.floor(F.col("turn") / turns_per_part))
    )
    speakers = said.where(~F.col("name").isin(SYSTEM, UNNAMED)).select("conv_id", F.col("name").alias("speaker")).distinct()
    repeated = turns_per_part // 4
    said = said.withColumn("again", F.lit(False))
    context = said.where(F.pmod("turn", F.lit(turns_per_part)) >= turns_per_part - repeated).withColumns(
        {"part": F.col("part") + 1, "again": F.lit(True)}
    )
    entry = F.struct(F.col("turn").isNull().alias("unnumbered"), "turn", "name", "said", "again")
    parts = (
        said.unionByName(context).groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(entry)).alias("turns"), F.every("again").alias("only_context"))
        .where("not only_context")
    )
    first_said = said.where(F.col("name") != SYSTEM).groupBy("conv_id").agg(F.min(entry).alias("first_said"))
    openings = (
        said.where(F.col("name") == SYSTEM).join(first_said, "conv_id").where(entry < F.col("first_said"))
        .groupBy("conv_id").agg(F.sort_array(F.collect_list(entry)).alias("opening"))
    )
    speakers = speakers.join(openings, "conv_id", "left")

    def earlier(turn: Column) -> Column:
        return F.coalesce(turn["turn"] < F.col("part") * turns_per_part - repeated, turn["turn"].isNotNull())

    opened = F.when(F.col("opening").isNull(), F.col("turns")).otherwise(F.concat(F.filter("opening", earlier), "turns"))

    def rendered(turn: Column) -> Column:
        own = turn["name"] == F.col("speaker")
        head = (
            F.when(own, F.lit("<|im_start|>assistant\n"))
            .when(turn["name"] == SYSTEM, F.lit("<|im_start|>system\n"))
            .otherwise(F.concat(F.lit("<|im_start|>user name="), turn["name"], F.lit("\n")))
        )
        return F.struct(head.alias("head"), F.concat(turn["said"], F.lit("<|im_end|>\n")).alias("body"), (own & ~turn["again"]).alias("own"))

    def measured(state: Column, turn: Column) -> Column:
        start = state["at"] + F.length(turn["head"])
        end = start + F.length(turn["body"])
        span = F.array(F.struct(start.alias("start"), (end - 1).alias("end")))
        return F.struct(end.alias("at"), F.when(turn["own"], F.concat(state["trained"], span)).otherwise(state["trained"]).alias("trained"))

    nothing = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<start:int,end:int>>)").alias("trained"))
    return (
        parts.join(speakers, "conv_id")
        .select("conv_id", "speaker", "part", F.transform(opened, rendered).alias("turns"))
        .select(
            "conv_id", "speaker", "part",
            F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"])), "").alias("text"),
            F.aggregate("turns", nothing, measured, lambda state: state["trained"]).alias("trained"),
        )
    )
