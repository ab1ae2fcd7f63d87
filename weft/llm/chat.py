"""Chat transcripts seen from every participant's place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.llm.rows import numbered
from weft.llm.storage import stored

PART_TURNS = 64


def escaped(text: Column | str) -> Column:
    """``text`` without anything that reads as a marker: ``<|`` and ``|>`` get a
    backslash between their characters, and one more where some are there, so
    that taking one away restores the text."""
    return F.regexp_replace(F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|"), r"\|(\\*)>", r"|\\$1>")


def _in_pieces(turns: DataFrame, size: int) -> DataFrame:
    """``turns`` with ``piece``, which cuts every part after each ``size`` turns."""
    def same_part(other: DataFrame) -> Column:
        return turns["conv_id"].eqNullSafe(other["conv"]) & (turns["part"] == other["of_part"])
    part = F.col("conv_id").alias("conv"), F.col("part").alias("of_part")
    large = stored(turns.groupBy(*part).count().where(F.col("count") > size).drop("count"), "large-parts")
    if large.isEmpty():
        return turns.withColumn("piece", F.lit(0).cast("bigint"))
    # Equal turns may be many as well; the row's place lets them spread over ranges.
    rows = turns.join(large, same_part(large), "left_semi").withColumn("row", F.monotonically_increasing_id())
    rows = numbered(rows, "conv_id", "part", "turn", "role", "text", "row")
    first = stored(rows.groupBy(*part).agg(F.min("number").alias("first")), "first-turns")
    rows = rows.join(first, rows["conv_id"].eqNullSafe(first["conv"]) & (rows["part"] == first["of_part"]))
    pieces = rows.select(*turns.columns, F.floor((F.col("number") - F.col("first")) / size).alias("piece"))
    return turns.join(large, same_part(large), "left_anti").withColumn("piece", F.lit(0).cast("bigint")).unionByName(pieces)


def perspectives(turns: DataFrame, context_roles: tuple[str, ...] = ("system",),
                 part_turns: int = PART_TURNS) -> DataFrame:
    """Render each conversation once for every participant.

    ``turns`` has ``conv_id, turn, role, text``.  In ``speaker``'s rendering
    that participant's turns are ``<|assistant|>``, everybody else's are
    ``<|user name=...|>`` and turns of ``context_roles`` keep their role; no
    rendering is made for those.  ``mask`` lists the ``start, end`` characters
    of ``text`` to train on: what the speaker says, with its end marker.

    Markers inside a text or a name are escaped (:func:`escaped`), so no turn can
    pass for two.

    A rendering comes in parts of ``part_turns`` turn numbers (``part`` 0, 1,
    ...), which joined in order are the whole, so that a conversation of any
    length is spread over tasks.  Where turns share numbers, a part can have
    more than ``part_turns`` turns; it then comes in pieces of that many
    (``piece`` 0, 1, ..., otherwise 0).  Turns with equal numbers are ordered by role
    and text and all kept.  A null role is the participant ``unknown``, a null
    text is empty, a null turn number counts as 0, and turns without a
    conversation id are one conversation.
    """
    turns = turns.select(
        "conv_id", F.coalesce("turn", F.lit(0)).alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    context = F.col("role").isin(*context_roles)
    speakers = turns.where(~context).select(F.col("conv_id").alias("conv"), F.col("role").alias("speaker")).distinct()
    parts = (_in_pieces(turns.withColumn("part", F.floor(F.col("turn") / part_turns)), part_turns)
             .groupBy("conv_id", "part", "piece")
             .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))

    def header(t: Column) -> Column:
        return (F.when(t["role"] == F.col("speaker"), "<|assistant|>\n")
                .when(t["role"].isin(*context_roles), F.concat(F.lit("<|"), t["role"], F.lit("|>\n")))
                .otherwise(F.concat(F.lit("<|user name="), escaped(t["role"]), F.lit("|>\n"))))

    def body(t: Column) -> Column:
        return F.concat(escaped(t["text"]), F.lit("<|end|>\n"))

    seen = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("conv")))
    cut = seen.select("conv_id", "speaker", "part", "piece", F.transform("turns", lambda t: F.struct(
        header(t).alias("header"), body(t).alias("body"), (t["role"] == F.col("speaker")).alias("own"))).alias("cut"))
    sizes = cut.withColumn("ends", F.transform("cut", lambda t: F.length(t["header"]) + F.length(t["body"])))
    spans = F.transform("cut", lambda t, i: F.struct(
        t["own"].alias("own"), F.length(t["body"]).alias("size"),
        F.aggregate(F.slice("ends", 1, i + 1), F.lit(0), lambda a, b: a + b).alias("end")))
    return sizes.select(
        "conv_id", "speaker", "part", "piece",
        F.array_join(F.transform("cut", lambda t: F.concat(t["header"], t["body"])), "").alias("text"),
        F.transform(F.filter(spans, lambda s: s["own"]), lambda s: F.struct(
            (s["end"] - s["size"]).alias("start"), s["end"].alias("end"))).alias("mask"))
