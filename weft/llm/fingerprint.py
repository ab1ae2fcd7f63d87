"""Threshold-scaled document fingerprints.

A fingerprint keeps every five-word shingle hash below a fixed fraction of
the hash range, so fingerprints of texts of any length can be merged and
compared: what both keep below the lower threshold is a uniform sample of the
union.  The lowest ``FLOOR`` hashes are kept as well, which makes the
fingerprints of short texts exact.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.textops import shingle_sets, slices

FRACTION = 1 / 16
FLOOR = 32
_TOP = (1 << 64) - 1


def sketch(shingle_set: np.ndarray, fraction: float = FRACTION, floor: int = FLOOR) -> tuple[int, np.ndarray]:
    """The hashes kept of a sorted set, and the threshold up to which they are complete."""
    below = int(np.searchsorted(shingle_set, np.uint64(int(fraction * _TOP))))
    if max(below, floor) >= len(shingle_set):
        return _TOP, shingle_set
    if below >= floor:
        return int(fraction * _TOP), shingle_set[:below]
    return int(shingle_set[floor - 1]), shingle_set[:floor]


def merge(a: tuple[int, np.ndarray], b: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
    """Fingerprint of the union of both shingle sets."""
    limit = min(a[0], b[0])
    kept = np.union1d(a[1], b[1])
    return limit, kept[kept <= np.uint64(limit)]


def _shared(a: tuple[int, np.ndarray], b: tuple[int, np.ndarray]) -> tuple[int, int, int]:
    limit = np.uint64(min(a[0], b[0]))
    x, y = a[1][a[1] <= limit], b[1][b[1] <= limit]
    return len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)


def likeness(a: tuple[int, np.ndarray], b: tuple[int, np.ndarray]) -> float:
    """Estimated Jaccard similarity; 1 for two texts without words."""
    both, x, y = _shared(a, b)
    return both / (x + y - both) if x + y else float(len(a[1]) == len(b[1]))


def containment(a: tuple[int, np.ndarray], b: tuple[int, np.ndarray]) -> float:
    """Estimated share of ``a``'s shingles that ``b`` has; 1 when ``a`` has none."""
    both, x, _ = _shared(a, b)
    return both / x if x else float(not len(a[1]))


def to_text(s: tuple[int, np.ndarray]) -> str:
    """Hexadecimal threshold and hashes, 16 digits each."""
    return f"{s[0]:016x}" + s[1].astype(">u8").tobytes().hex()


def from_text(text: str) -> tuple[int, np.ndarray]:
    raw = bytes.fromhex(text)
    return int.from_bytes(raw[:8], "big"), np.frombuffer(raw, ">u8", offset=8).astype(np.uint64)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` of every row; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            yield pa.record_batch({"doc_id": b["doc_id"], "fingerprint": pa.array(
                [to_text(sketch(s)) for s in shingle_sets(b["text"])], pa.string())})
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, fingerprint string")


def compare_with_edits(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprint every text and its edited text, and compare them.

    The edited text replaces the last ``n_chars // 2`` code points by as many
    from the start of the next document by ``doc_id`` (null ids first, equal
    ids by text; after the last document comes the first).  A null text is
    empty; every input row gives one result row, an empty table none.

    The ids are cut into ``ranges`` (three for each shuffle partition, unless
    given).  Each range is sorted and read as a stream, and the first document
    of a range also goes to the range before it, so texts are shuffled once
    and no task needs more than one document and its successor at a time.
    """
    spark = docs.sparkSession
    ranges = ranges or 3 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    place = F.coalesce("doc_id", F.lit(-(1 << 63)))
    cuts = docs.agg(F.percentile_approx(place, [i / ranges for i in range(1, ranges + 1)], 10 * ranges)).first()[0]
    cuts = np.unique(np.array(cuts or [], np.int64))

    @F.pandas_udf("int")
    def range_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, place.to_numpy(), "left").astype(np.int32))

    firsts = sorted(tuple(r) for r in docs.select(place.alias("place")).groupBy(range_of("place").alias("range"))
                    .agg(F.min("place")).collect())
    before = spark.createDataFrame(
        [(first, firsts[i - 1][0]) for i, (_, first) in enumerate(firsts)], "place bigint, before int")
    placed = docs.withColumn("place", place).withColumn("range", range_of("place"))
    copies = F.array(F.struct(F.col("range"), F.lit(False).alias("guest")),
                     F.struct(F.col("before").alias("range"), F.lit(True).alias("guest")))
    return (placed.join(F.broadcast(before), "place", "left")
            .select("doc_id", "text", "place", F.explode(F.filter(copies, lambda c: c["range"].isNotNull())).alias("to"))
            .select("doc_id", "text", "place", "to.range", "to.guest")
            .repartition("range").sortWithinPartitions("range", "guest", "place", "text")
            .select("doc_id", "text", "guest").mapInArrow(_compare, COMPARED))


COMPARED = ("doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
            "edited_fingerprint string, near_edited double, near_next double")


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each row with its successor; guests only lend their text."""
    rows: list[tuple[int | None, str, bool]] = []
    for b in slices(batches):
        rows = rows[-1:] + list(zip(*(c.to_pylist() for c in b.columns), strict=True))
        texts = [t for _, t, _ in rows]
        changed = [t[:len(t) - len(t) // 2] + after[:len(t) // 2] for t, after in zip(texts, texts[1:], strict=False)]
        own = [sketch(s) for s in shingle_sets(pa.array(texts, pa.large_string()))]
        new = [sketch(s) for s in shingle_sets(pa.array(changed, pa.large_string()))]
        out = [(rows[i][0], len(texts[i]), hashlib.sha256(changed[i].encode()).hexdigest(), to_text(own[i]),
                to_text(new[i]), likeness(own[i], new[i]), likeness(own[i], own[i + 1]))
               for i in range(len(changed)) if not rows[i][2]]
        if out:
            yield pa.record_batch([pa.array(c) for c in zip(*out, strict=True)],
                                  schema=pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()),
                                                    ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
                                                    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()),
                                                    ("near_next", pa.float64())]))
