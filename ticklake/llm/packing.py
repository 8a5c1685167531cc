"""Packing tokenised documents into training sequences of one length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ticklake.llm.capacity import CapacityTree
from ticklake.llm.token_ids import token_ids

PACKED = ("input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<bigint>, "
          "pieces array<int>")
# Tokens that one round of packing holds in memory.
ROUND = 1 << 23
# Bytes of text that are encoded at a time; a longer text is taken alone.
SLICE = 12 << 20


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Indices of ``sizes`` by bin: from large to small, each goes to the fullest bin that has room for it."""
    room, by_room, bins = CapacityTree(capacity), {}, []
    for n in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        left = room.tightest(sizes[n])
        if left is None:
            left, one = capacity, len(bins)
            bins.append([])
        else:
            one = by_room[left].pop()
            room.add(left, -1)
        bins[one].append(n)
        by_room.setdefault(left - sizes[n], []).append(one)
        room.add(left - sizes[n])
    return bins


def pack(ids: list[np.ndarray], docs: list[int | None], length: int, kind: type, pad: int) -> dict[str, list]:
    """One round: cut documents into pieces of up to ``length`` tokens and pack those into rows of ``length``."""
    pieces = [(doc, k, one[a:a + length]) for doc, one in zip(docs, ids, strict=True)
              for k, a in enumerate(range(0, len(one), length))]
    out: dict[str, list] = {c.split()[0]: [] for c in PACKED.split(", ")}
    count = np.arange(length, dtype=np.uint32 if length > 1 << 16 else np.uint16)
    for members in best_fit([len(p[2]) for p in pieces], length):
        row, place, ends = np.full(length, pad, kind), np.zeros(length, count.dtype), [0]
        for n in members:
            a, b = ends[-1], ends[-1] + len(pieces[n][2])
            row[a:b], place[a:b] = pieces[n][2], count[:b - a]
            ends.append(b)
        out["input_ids"].append(row.tobytes())
        out["position_ids"].append(place.tobytes())
        out["cu_seqlens"].append(ends)
        out["doc_ids"].append([pieces[n][0] for n in members])
        out["pieces"].append([pieces[n][1] for n in members])
    return out


def pack_documents(docs: DataFrame, tokenizer: str, length: int = 2048, pad: int = 0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """Rows of a packed token matrix, each ``length`` tokens long.

    ``input_ids`` and ``position_ids`` hold one matrix row as little-endian
    unsigned integers: two bytes each, or four for ids of a vocabulary and
    positions of a length beyond 65,536.  Positions start again at 0 with each
    segment.  ``cu_seqlens`` holds the segments' cumulative lengths from 0; what
    follows the last one is padding.  ``doc_ids`` and ``pieces`` tell which part
    of which document each segment is: a longer document is cut into parts of
    ``length`` tokens, and its parts in order are exactly its tokens.

    Every task packs its own rows, a bounded number of tokens at a time, so
    nothing is shuffled.  NULL and empty texts have no tokens and no segment.
    Repeated rows are packed each time; a NULL id stays NULL in ``doc_ids``.
    """
    schema = pa.schema([("input_ids", pa.binary()), ("position_ids", pa.binary()), ("cu_seqlens", pa.list_(pa.int32())),
                        ("doc_ids", pa.list_(pa.int64())), ("pieces", pa.list_(pa.int32()))])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(tokenizer)
        ids, owners, held = [], [], 0

        def packed() -> Iterator[pa.RecordBatch]:
            rows = pa.table(pack(ids, owners, length, encode.kind, pad), schema=schema)
            yield from rows.to_batches(max_chunksize=2000)
        for batch in batches:
            slices = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(), dtype=np.int64) // SLICE
            borders = [0, *(np.flatnonzero(np.diff(slices)) + 1).tolist(), batch.num_rows]
            for a, b in zip(borders, borders[1:]):
                part = batch.slice(a, b - a)
                new = encode(part.column(1))
                ids += new
                owners += part.column(0).to_pylist()
                held += sum(map(len, new))
                if held >= ROUND:
                    yield from packed()
                    ids, owners, held = [], [], 0
        yield from packed()
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInArrow(work, PACKED)
