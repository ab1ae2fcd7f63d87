"""Conversation repair against a search through all edits of short made-up ones."""

import hashlib
import itertools
import random
import re

from weft.llm.repair import cheapest, repaired, span_cells

ORDER = re.compile("(s?(ua)+)?")


def brute(rows):
    """Cheapest edits and repaired rows of ``(role, text, fault)`` rows, trying all with up to four insertions."""
    best = None
    n = len(rows)
    choices = [[("D", None)] if f in "BD" else [("D", None), ("K", r), ("R", "user"), ("R", "assistant")] for r, _, f in rows]
    for picked in itertools.product(*choices):
        for many in range(5):
            for places in itertools.combinations_with_replacement(range(n + 1), many):
                for roles in itertools.product(("user", "assistant"), repeat=many):
                    edits, out, cost = "", [], 0
                    for i in range(n + 1):
                        for place, role in zip(places, roles):
                            if place == i:
                                edits, cost = edits + "I", cost + 5
                                out.append((role, ""))
                        if i < n:
                            edit, role = picked[i]
                            edits += edit
                            cost += {"D": 2, "K": 0, "R": 1}[edit] + 5 * (edit != "D" and rows[i][2] == "T")
                            if edit != "D":
                                out.append((role, rows[i][1]))
                    if ORDER.fullmatch("".join(r[:1] or "?" for r, _ in out)) and (best is None or (cost, edits) < best[:2]):
                        best = cost, edits, "\n".join(f"{r}:{t}" for r, t in out)
    return best


def faults(rows):
    out, seen = [], set()
    for role, text in rows:
        visible = text.strip(" \t\n\x0b\x0c\r")
        fault = "B" if not visible else "D" if (role, text) in seen else "-" if visible[-1] in ".!?" else "T"
        seen.add((role, text))
        out.append((role, text, fault))
    return out


def test_repairs_equal_a_full_search(spark):
    # made-up chat turns
    rng = random.Random(3)
    texts = ["hi.", "yes!", "cut off", " \t", "", "why? ", "a\nb."]
    made = [[(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(texts)) for _ in range(rng.randrange(1, 5))]
            for _ in range(40)]
    rows = [(c, t, r, x) for c, turns in enumerate(made) for t, (r, x) in enumerate(turns)]
    got = {r.conv_id: r for r in repaired(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()}
    assert len(got) == len(made)
    for c, turns in enumerate(made):
        rows = faults(turns)
        cost, edits, text = brute(rows)
        assert (got[c].cost, got[c].audit) == (cost, edits), turns
        assert got[c].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (got[c].blank, got[c].duplicate, got[c].truncated) == tuple(sum(f == x for *_, f in rows) for x in "BDT")
        assert got[c].illegal == sum(a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in zip(turns, turns[1:]))


def test_nulls_gaps_and_a_long_conversation(spark):
    # made-up chat turns; conversation 1 is longer than several parts
    long = [(1, t, ("user", "assistant")[t % 2], f"turn {t}.") for t in range(5001) if t != 7]
    odd = [(2, None, "user", "first."), (2, 4, None, "none."), (2, 9, "assistant", None), (2, 9, "assistant", "end."),
           (None, None, None, None)]
    turns = spark.createDataFrame([(*r, "extra") for r in long + odd], "conv_id bigint, turn bigint, role string, text string, conv string")
    got = {r.conv_id: r for r in repaired(turns).collect()}
    assert set(got) == {1, 2, None}
    assert (got[1].gaps, got[1].illegal, got[1].cost) == (1, 1, 4)
    assert got[1].audit == cheapest(span_cells("".join(f"{r[2][0]}-" for r in long)))[1]
    assert (got[2].gaps, got[2].blank, got[2].cost, got[2].audit) == (4, 1, 4, "KDDK")
    assert (got[None].gaps, got[None].blank, got[None].audit, got[None].cost) == (0, 1, "D", 2)
    assert repaired(turns.where("false")).count() == 0
