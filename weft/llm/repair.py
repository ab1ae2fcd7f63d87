"""Repair of conversations whose turns are out of order, empty or cut off.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn.  Rows may be kept, given another role, deleted, and empty
turns inserted, each at a cost; the cheapest way to a sound conversation is
found by weighted interval parsing (CYK).

The grammar is in Chomsky normal form.  Its symbols stand for "the rows of this
span lead from state p to state q", where the state is what the conversation
needs next, and every rule splits a span in two: ``(p, q) -> (p, r) (r, q)``.  A cell
holds the cheapest edits and, among equally cheap ones, the first in ASCII
order.  Such a choice stays the best one whatever is put before or behind it:
edits of the same rows at the same cost are never the beginning of each other.
Single rows are closed over insertions on both sides.  Spans then grow from the
bottom up by length.  Since each symbol can be split at any row, one split for
each span is enough, and a span of ``n`` rows takes ``n`` steps instead of ``n`` cubed.
Parts of very long conversations are parsed in different tasks and joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.llm.rows import numbered
from weft.llm.storage import stored

PART_ROWS = 1024
SPACE, WORD = r"[\x20\x09-\x0D]", r"[^\x20\x09-\x0D]"
BLANK, DUPLICATE, TRUNCATED, SOUND = "B", "D", "T", "-"
DELETE, REROLE, INSERT, CUT = 2, 1, 5, 5
# What each role's initial leads to: the states are start, after system, after
# user and after assistant; a conversation may end in the first and the last.
START, SYSTEM, USER, ASSISTANT = range(4)
LEADS = {"s": [(START, SYSTEM)], "u": [(START, USER), (SYSTEM, USER), (ASSISTANT, USER)], "a": [(USER, ASSISTANT)]}
ENDS = (START, ASSISTANT)

Cells = dict[tuple[int, int], tuple[int, str]]


def _better(cells: Cells, key: tuple[int, int], found: tuple[int, str]) -> None:
    if key not in cells or found < cells[key]:
        cells[key] = found


def joined(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans as those of one span."""
    out: Cells = {}
    for (p, r), (cost, edits) in left.items():
        for (r2, q), (more, behind) in right.items():
            if r == r2:
                _better(out, (p, q), (cost + more, edits + behind))
    return out


def _insertions() -> Cells:
    """The cheapest insertions that lead from each state to each other."""
    cells: Cells = {(p, p): (0, "") for p in range(4)}
    step = cells | {move: (INSERT, "I") for role in "ua" for move in LEADS[role]}
    for _ in range(3):
        cells = joined(cells, step)
    return cells


INSERTED = _insertions()


@lru_cache(maxsize=1 << 16)
def row_cells(role: str, fault: str) -> Cells:
    """The cells of one row, from its role's initial and its fault."""
    cells: Cells = {(p, p): (DELETE, "D") for p in range(4)}
    if fault not in (BLANK, DUPLICATE):
        cut = CUT if fault == TRUNCATED else 0
        for move in LEADS.get(role, []):
            _better(cells, move, (cut, "K"))
        for move in LEADS["u"] + LEADS["a"]:
            _better(cells, move, (REROLE + cut, "R"))
    return joined(joined(INSERTED, cells), INSERTED)


@lru_cache(maxsize=1 << 14)
def span_cells(codes: str) -> Cells:
    """The cells of a span of rows, two characters each, from the bottom up."""
    spans = [row_cells(codes[i], codes[i + 1]) for i in range(0, len(codes), 2)]
    while len(spans) > 1:
        spans = [joined(*spans[i:i + 2]) if i + 1 < len(spans) else spans[i] for i in range(0, len(spans), 2)]
    return spans[0] if spans else INSERTED


def cheapest(cells: Cells) -> tuple[int, str]:
    """Cost and edits of the best way from the start to a state that may end."""
    return min(cells[START, q] for q in ENDS if (START, q) in cells)


def _parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for f in frames:
        found = [[(p, q, cost, edits) for (p, q), (cost, edits) in span_cells(codes).items()] for codes in f["codes"]]
        yield pd.DataFrame({"conv": f["conv"], "part": f["part"], "cells": found})


def _join_parts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for f in frames:
        out = []
        for parts in f["parts"]:
            cells = INSERTED
            for part in parts:
                cells = joined(cells, {(c["p"], c["q"]): (c["cost"], c["edits"]) for c in part["cells"]})
            out.append([(p, q, cost, edits) for (p, q), (cost, edits) in cells.items()])
        yield pd.DataFrame({"conv": f["conv"], "part": f["part"], "cells": out})


def _repaired(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Apply the edits to conversations that arrive row by row, each led by a row
    with its edits.  Only the open conversation's edits and digest are held."""
    open_, out = None, []

    def put(role: str, text: str) -> None:
        open_["digest"].update(("\n" if open_["any"] else "").encode() + f"{role}:{text}".encode("utf-8", "surrogatepass"))
        open_["any"], open_["last"] = True, role[:1]

    def insert() -> None:
        while open_["edits"][open_["at"]:open_["at"] + 1] == "I":
            open_["at"] += 1
            put("assistant" if open_["last"] == "u" else "user", "")

    def close() -> None:
        insert()
        out.append((open_["conv"], open_["cost"], open_["edits"], open_["digest"].hexdigest()))

    for f in frames:
        for conv, number, role, text, cost, edits in f.itertuples(index=False, name=None):
            if number < 0:
                if open_:
                    close()
                open_ = {"conv": conv, "cost": cost, "edits": edits, "at": 0, "digest": hashlib.sha256(), "any": False, "last": ""}
                continue
            insert()
            edit = open_["edits"][open_["at"]]
            open_["at"] += 1
            if edit == "K":
                put(role, text)
            elif edit == "R":
                put("assistant" if open_["last"] == "u" else "user", text)
        if out:
            yield pd.DataFrame(out, columns=["conv", "cost", "audit", "repaired_sha256"])
            out = []
    if open_:
        close()
        yield pd.DataFrame(out, columns=["conv", "cost", "audit", "repaired_sha256"])


def repaired(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns (conv_id, turn, role, text)``:
    ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256``.

    Rows are taken by turn, null turns first, and equal turns by role and text.
    ``gaps`` counts the turns missing between the first and the last.  A row's
    first fault counts: no visible character (``blank``), role and text seen
    earlier (``duplicate``), or no ``.``, ``!`` or ``?`` as its last visible character
    (``truncated``).  ``illegal`` counts neighbours whose roles may not follow each
    other.  ``audit`` lists the edits in order: K keep, R new role, D delete, I
    insert; ``repaired_sha256`` is the digest of the repaired ``role:text`` lines.

    A null role or text is one space, and rows with a null ``conv_id`` are one
    conversation.  No conversation is held in one task as a whole: long ones
    are parsed in parts, and only their digest passes over all rows in order.
    """
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in ("role", "text"))
    # A key that is never null and keeps the null conversation apart.
    key = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    rows = turns.select(key.alias("conv"), "conv_id", "turn", role.alias("role"), text.alias("text"))
    rows = numbered(rows, "conv", "turn", "role", "text")
    said = rows.select("conv", "conv_id", "turn", "number", "role", F.md5("text").alias("digest"),
                       F.col("text").rlike(WORD).alias("visible"), F.col("text").rlike(rf"[.!?]{SPACE}*\z").alias("ended"))
    first = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy("number")) == 1
    fault = F.when(~F.col("visible"), BLANK).when(~first, DUPLICATE).when(~F.col("ended"), TRUNCATED).otherwise(SOUND)
    # Roles without an initial count as one that may stand nowhere.
    initial = F.when(F.col("role") == "", "?").otherwise(F.substring("role", 1, 1))
    part = F.floor(F.col("number") / PART_ROWS).cast("bigint")
    marked = stored(said.select("conv", "conv_id", "turn", "number", part.alias("part"), initial.alias("initial"), fault.alias("fault")), "faults")

    coded = (marked.groupBy("conv", "part").agg(F.sort_array(F.collect_list(F.struct(
        "number", F.concat("initial", "fault").alias("code")))).alias("rows"))
        .select("conv", "part", F.array_join(F.transform("rows", lambda r: r["code"]), "").alias("codes")))
    cells = "conv string, part bigint, cells array<struct<p:int,q:int,cost:bigint,edits:string>>"
    parsed = stored(coded.mapInPandas(_parse, cells), "cells")
    while not parsed.groupBy("conv").count().where("count > 1").isEmpty():
        groups = parsed.groupBy("conv", F.floor(F.col("part") / 16).cast("bigint").alias("part")).agg(
            F.sort_array(F.collect_list(F.struct(F.col("part").alias("at"), "cells"))).alias("parts"))
        parsed = stored(groups.mapInPandas(_join_parts, cells), "cells")
    ends = F.array_min(F.transform(F.filter("cells", lambda c: (c["p"] == START) & c["q"].isin(*ENDS)),
                                   lambda c: F.struct(c["cost"].alias("cost"), c["edits"].alias("edits"))))
    edits = parsed.select("conv", F.lit(-1).cast("bigint").alias("number"), F.lit("").alias("role"), F.lit("").alias("text"),
                          ends["cost"].alias("cost"), ends["edits"].alias("edits"))
    texts = rows.select("conv", "number", "role", "text", F.lit(0).cast("bigint").alias("cost"), F.lit("").alias("edits"))
    done = (edits.unionByName(texts).repartition("conv").sortWithinPartitions("conv", "number")
            .mapInPandas(_repaired, "conv string, cost bigint, audit string, repaired_sha256 string"))

    before = F.lag("initial").over(Window.partitionBy("conv").orderBy("number"))
    counted = marked.select("*", (~F.concat(before, F.col("initial")).isin("su", "ua", "au")).alias("illegal")).groupBy("conv").agg(
        F.first("conv_id").alias("conv_id"),
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"),
        *[F.count_if(F.col("fault") == f).alias(n) for f, n in ((BLANK, "blank"), (DUPLICATE, "duplicate"), (TRUNCATED, "truncated"))],
        F.count_if("illegal").alias("illegal"))
    return counted.join(done, "conv").drop("conv")
