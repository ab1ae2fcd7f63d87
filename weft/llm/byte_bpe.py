"""Byte-level BPE encoding through one global table of distinct words, and decoding.

Texts are cut at blanks that stand alone between two visible characters; no
match of the split pattern crosses such a cut, so every part can be encoded
by itself.  A part keeps its leading blank.  Encoding then has four steps:

1. documents are dealt into blocks, and each block lists its distinct parts;
2. the lists are shuffled by a hash of the part, so all blocks' copies of a
   part meet, and each is encoded once;
3. the ids alone go back to the blocks, which list their parts again in the
   same order;
4. each block puts its documents' ids together in text order.

Only distinct parts and ids travel besides the texts themselves, each once.
"""

from __future__ import annotations

import base64
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.llm.textops import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_BYTES = 14 << 20
# Runs of white space (as Unicode has it) that are too long for the split pattern's look-ahead.
LONG_RUN = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ids of a rank file (base64 token, blank, id on each line)."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}


def cut(text: str) -> list[str]:
    """Parts that the split pattern treats independently; joined, they are the text."""
    parts = text.split(" ")
    if all(p and not p[0].isspace() and not p[-1].isspace() for p in parts):
        return [parts[0], *[" " + p for p in parts[1:]]]
    out: list[str] = []
    for i, p in enumerate(parts):
        if i and (not p or p[0].isspace() or not out[-1] or out[-1][-1].isspace()):
            out[-1] += " " + p
        else:
            out.append(" " + p if i else p)
    return [p for p in out if p]


class Encoder:
    """Ids of texts by a table of ranks, as the split pattern has them.

    The pattern takes a run of white space as one match, but for its last
    character where something follows.  Long runs are encoded that way without
    the pattern, which fails on a million blanks.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self._split = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._whole: tiktoken.Encoding | None = None
        self._ranks = ranks

    def __call__(self, text: str) -> list[int]:
        if len(text) < 100_000:
            return self._split.encode_ordinary(text)
        if self._whole is None:
            self._whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=self._ranks, special_tokens={})
        ids, done = [], 0
        for run in LONG_RUN.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self._split.encode_ordinary(text[done:run.start()]) + self._whole.encode_ordinary(text[run.start():end])
            done = end
        return ids + self._split.encode_ordinary(text[done:])


def _pack(items: list[bytes]) -> bytes:
    sizes = np.fromiter(map(len, items), np.uint32, len(items))
    return zlib.compress(len(items).to_bytes(4, "little") + sizes.tobytes() + b"".join(items), 1)


def _unpack(packed: bytes) -> list[bytes]:
    raw = zlib.decompress(packed)
    n = int.from_bytes(raw[:4], "little")
    ends = (4 + 4 * n + np.cumsum(np.frombuffer(raw, np.uint32, n, 4), dtype=np.int64)).tolist()
    return [raw[a:b] for a, b in zip([4 + 4 * n, *ends], ends, strict=False)]


def encode(docs: DataFrame, ranks: dict[bytes, int], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, ids`` of every row: token ids as little-endian unsigned 32-bit
    integers, without special tokens.  A null text is empty and has no ids.

    ``block_bytes`` is the text that one task holds at a time, on average.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    shared = spark.sparkContext.broadcast(ranks)

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, b.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
                out.write_batch(b)
            raw = sink.getvalue().to_pybytes()
            yield pa.record_batch([pa.array([zlib.crc32(raw) % blocks], pa.int32()), pa.array([raw], pa.binary())],
                                  names=["block", "docs"])

    def opened(table: pa.Table) -> Iterator[pa.Table]:
        for raw in table["docs"]:
            yield pa.ipc.open_stream(raw.as_buffer()).read_all()

    # Documents travel in compressed bundles, stored once for both of their readers.
    texts = docs.mapInArrow(bundled, "block int, docs binary").repartition(int(blocks), "block")

    def listed(texts: pa.Table) -> dict[int, list[str]]:
        """The distinct parts of a block, in order, by the task that encodes them."""
        distinct: set[str] = set()
        for part in opened(texts):
            for text in part["text"].to_pylist():
                distinct.update(cut(text))
        heaps: dict[int, list[str]] = {}
        while distinct:
            part = distinct.pop()
            heaps.setdefault(zlib.crc32(part.encode()) % blocks, []).append(part)
        for heap in heaps.values():
            heap.sort()
        return heaps

    def wanted(table: pa.Table) -> pa.Table:
        asked = listed(table)
        return pa.table({"heap": pa.array(asked, pa.int32()),
                         "block": pa.array([table["block"][0].as_py()] * len(asked), pa.int32()),
                         "parts": pa.array([_pack([p.encode() for p in heap]) for heap in asked.values()], pa.binary())})

    def encoded(table: pa.Table) -> pa.Table:
        ids_of = Encoder(shared.value)
        known: dict[bytes, bytes] = {}
        ids = []
        for packed in table["parts"]:
            parts = _unpack(packed.as_py())
            for part in parts:
                if part not in known:
                    known[part] = np.array(ids_of(part.decode()), "<u4").tobytes()
            ids.append(_pack([known[part] for part in parts]))
        return pa.table({"block": table["block"], "heap": table["heap"], "ids": pa.array(ids, pa.binary())})

    def assembled(texts: pa.Table, tables: pa.Table) -> pa.Table:
        known: dict[str, bytes] = {}
        asked = listed(texts)
        for heap, ids in zip(tables["heap"].to_pylist(), tables["ids"], strict=True):
            known.update(zip(asked.pop(heap), _unpack(ids.as_py()), strict=True))
        return pa.concat_tables([pa.table({"doc_id": part["doc_id"], "ids": pa.array(
            [b"".join([known[p] for p in cut(t)]) for t in part["text"].to_pylist()], pa.binary())}) for part in opened(texts)]
            or [pa.table({"doc_id": pa.array([], pa.int64()), "ids": pa.array([], pa.binary())})])

    table = (texts.groupBy("block").applyInArrow(wanted, "heap int, block int, parts binary")
             .repartition(int(blocks), "heap").groupBy("heap")
             .applyInArrow(encoded, "block int, heap int, ids binary"))
    return texts.groupBy("block").cogroup(table.groupBy("block")).applyInArrow(assembled, "doc_id bigint, ids binary")


def decode(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, ids, bytes``: the bytes of each row's ids, looked up in the
    token table (as many entries as the vocabulary, sent to every task)."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = {rank: raw for raw, rank in shared.value.items()}
        for b in batches:
            for at in range(0, b.num_rows, 500):
                part = b.slice(at, 500)
                texts = [b"".join([token[i] for i in np.frombuffer(ids.as_py() or b"", "<u4").tolist()])
                         for ids in part["ids"]]
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": part["ids"], "bytes": pa.array(texts, pa.binary())})
    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, bytes binary")
