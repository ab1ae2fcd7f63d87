"""Shared passages made of stock clauses, against a comparison of all texts."""

import random

from weft.llm import passages


def test_stock_clauses_side_by_side(spark):
    # made-up texts that each hold two of 40 clauses of 30 words, one after the other
    rng = random.Random(8)

    def words(n):
        return [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    clauses = [words(30) for _ in range(40)]
    first, repeats, swapped, rows = {}, set(), set(), []
    for i in range(1200):
        pair = tuple(rng.sample(range(40), 2))
        rows.append((i, " ".join(words(40) + clauses[pair[0]] + clauses[pair[1]] + words(40))))
        if pair in first:
            repeats.add((i, first[pair]))
        if pair[::-1] in first:  # the same clauses in the other order are nearly the same shingles
            swapped.add(i)
        first.setdefault(pair, i)
    found = passages.near_repeats(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    got = {(r.doc_id, r.source_doc_id) for r in found if r.last_word - r.first_word >= 49}
    assert len(repeats) > 300 and len(repeats & got) >= 0.99 * len(repeats)
    assert {i for i, _ in got} <= {i for i, _ in repeats} | swapped
