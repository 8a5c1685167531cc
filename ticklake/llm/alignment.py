"""Which tokens of two tokenizers cover the same bytes, and how common each pairing is in a corpus."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from ticklake.llm.bpe import BytePairEncoder
from ticklake.session import materialize

# Bytes of text that a task aligns at a time.
SLICE = 2 << 20
PER_DOCUMENT = "doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string"
ALIGNED = f"{PER_DOCUMENT}, block bigint, pairs array<bigint>, times array<bigint>"


class ByteTokens(BytePairEncoder):
    """Byte-level BPE that takes the strings of special tokens for plain text."""

    def __init__(self, path: str):
        super().__init__(path)
        self._tokenizer.encode_special_tokens = True
        self._special = None
        byte = {char: value for value, char in self._bytes.items()}
        pieces = {i: bytes(map(byte.__getitem__, token)) for token, i in self._vocab.items()}
        self.pieces = pa.array([pieces.get(i, b"") for i in range(max(pieces) + 1)], pa.binary())

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text with a space in front."""
        return self.ids([" " + text for text in texts])


class PieceTokens:
    """A sentencepiece model, which puts a space in front by itself."""

    def __init__(self, path: str):
        self._model = model = SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        self.pieces = pa.array([bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                                else model.id_to_piece(i).replace("▁", " ").encode() for i in ids], pa.binary())

    def encode(self, texts: list[str]) -> list[list[int]]:
        """Token ids of each text."""
        return self._model.encode(texts, num_threads=1)


@cache
def tokenizer(path: str) -> ByteTokens | PieceTokens:
    """The process's tokenizer for a file, by the file's kind."""
    return ByteTokens(path) if path.endswith(".json") else PieceTokens(path)


def id_lists(tokens: list) -> pa.ListArray:
    """Token ids of several texts as one Arrow column."""
    offsets = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *tokens]).astype(np.int32))


def spelt(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """The bytes that each text's tokens spell."""
    return pc.binary_join(pa.ListArray.from_arrays(ids.offsets, pieces.take(ids.values)), b"")


def token_ends(ids: pa.ListArray, pieces: pa.Array, name: str) -> pa.Table:
    """Per token: the text's place, the byte at which the token ends there, and the token's own place."""
    doc = pc.list_parent_indices(ids)
    total = np.cumsum(pc.binary_length(pieces).take(ids.values).to_numpy(), dtype=np.int64)
    before = np.concatenate([[0], total])[ids.offsets.to_numpy()[:-1]]
    return pa.table({"doc": doc, "end": total - before[doc.to_numpy()], name: np.arange(len(total))})


def align(texts: list[str], a: ByteTokens | PieceTokens, b: ByteTokens | PieceTokens) -> pa.Table:
    """Align the tokens of each text by the bytes at which they end.

    Sorted by those ends, each stretch between two neighbouring ends lies in
    one token of either tokenizer, so it is one link.  A group closes where both
    have an end.  Texts that a tokenizer cannot spell back count as empty.
    """
    line = pa.array([b" " + text.encode() if text else b"" for text in texts], pa.binary())
    tokens = [[ids if text else [] for ids, text in zip(side.encode(texts), texts)] for side in (a, b)]
    ids_a, ids_b = map(id_lists, tokens)
    same = pc.and_(pc.equal(spelt(ids_a, a.pieces), line), pc.equal(spelt(ids_b, b.pieces), line))
    if not pc.all(same).as_py():
        ids_a, ids_b = (id_lists([x if ok else [] for x, ok in zip(ids, same.to_pylist())]) for ids in tokens)
    ends = token_ends(ids_a, a.pieces, "a").join(token_ends(ids_b, b.pieces, "b"), ["doc", "end"],
                                                 join_type="full outer", use_threads=False)
    ends = ends.take(np.argsort(ends["doc"].to_numpy().astype(np.int64) << 40 | ends["end"].to_numpy()))
    closed = ends.filter(pc.and_(pc.is_valid(ends["a"]), pc.is_valid(ends["b"])))
    groups = np.bincount(closed["doc"].to_numpy(), minlength=len(texts))

    sides = []
    for ids, name in ((ids_a, "a"), (ids_b, "b")):
        borders = np.concatenate([[0], closed[name].to_numpy() + 1]).astype(np.int32)
        sides.append(pc.binary_join(pa.ListArray.from_arrays(borders, ids.values.cast(pa.string())), ","))
    spans = pc.binary_join_element_wise(*sides, "|")
    borders = np.concatenate([[0], np.cumsum(groups)]).astype(np.int32)
    written = pc.binary_join(pa.ListArray.from_arrays(borders, spans), ";").to_pylist()

    # The token of a stretch is the one that ends at or after it.
    pair = [ids.values.take(pc.fill_null_backward(ends[name]).combine_chunks()).to_numpy().astype(np.int64)
            for ids, name in ((ids_a, "a"), (ids_b, "b"))]
    links = pa.table({"doc": ends["doc"], "pair": pair[0] << 32 | pair[1]})
    counted = links.group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc")
    borders = np.concatenate([[0], np.cumsum(np.bincount(counted["doc"].to_numpy(), minlength=len(texts)))])
    lists = [pa.ListArray.from_arrays(borders.astype(np.int32), counted[c].combine_chunks()) for c in ("pair", "count_all")]
    return pa.table({
        "n_a": pc.list_value_length(ids_a).cast("int64"), "n_b": pc.list_value_length(ids_b).cast("int64"),
        "n_groups": groups, "n_links": np.bincount(ends["doc"].to_numpy(), minlength=len(texts)),
        "groups_sha256": [hashlib.sha256(w.encode()).hexdigest() if w else "" for w in written],
        "pairs": lists[0], "times": lists[1]})


def aligned_rows(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """Each text's alignment with its id, its distinct links and how often it holds them.

    ``block`` names the texts that one task took together.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = tokenizer(path_a), tokenizer(path_b)
        for number, batch in enumerate(batches):
            block = TaskContext.get().partitionId() << 32 | number
            size = np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64) // SLICE
            borders = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), batch.num_rows]
            for start, stop in zip(borders, borders[1:]):
                part = batch.slice(start, stop - start)
                found = align(part["text"].to_pylist(), a, b)
                found = found.append_column("doc_id", part["doc_id"]).append_column(
                    "block", pa.array(np.full(part.num_rows, block)))
                yield from found.select([c.split()[0] for c in ALIGNED.split(", ")]).to_batches()
    return docs.mapInArrow(work, ALIGNED)


def counts_by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each block a link occurs."""
    for batch in batches:
        lists = batch["pairs"]
        links = pa.table({"block": batch["block"].take(pc.list_parent_indices(lists)), "pair": lists.flatten()})
        found = links.group_by(["block", "pair"], use_threads=False).aggregate([([], "count_all")])
        yield from found.rename_columns(["block", "pair", "docs"]).to_batches()


def total_links(texts: pa.Table, known: pa.Table) -> pa.Table:
    """Sum the corpus-wide counts of each text's links; ``known`` holds those of the block."""
    texts = texts.combine_chunks()
    lists, times = texts["pairs"].combine_chunks(), texts["times"].combine_chunks().flatten()
    links = pa.table({"doc": pc.list_parent_indices(lists), "pair": lists.flatten(), "times": times})
    links = links.join(known.select(["pair", "docs", "best"]), "pair", join_type="inner", use_threads=False)
    sums = {"count_sum": np.zeros(texts.num_rows, np.int64), "n_best": np.zeros(texts.num_rows, np.int64)}
    for name, factor in (("count_sum", "docs"), ("n_best", "best")):
        np.add.at(sums[name], links["doc"].to_numpy(), pc.multiply(links["times"], links[factor]).to_numpy())
    out = texts.select([c.split()[0] for c in PER_DOCUMENT.split(", ")])
    return out.append_column("n_best", pa.array(sums["n_best"])).append_column("count_sum", pa.array(sums["count_sum"]))


def align_tokenizers(docs: DataFrame, path_a: str, path_b: str, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers in every text and rate each link by how common it is.

    ``path_a`` and ``path_b`` are files that every executor can read: byte-level
    BPE (.json) or sentencepiece (.model).  One row per input row: token
    counts ``n_a`` and ``n_b``, ``n_groups`` (shortest stretches that both cut
    out), ``n_links`` (pairs of tokens that overlap), ``n_best`` (links to the
    most common partner of their A token), ``count_sum`` (texts that hold each
    link, summed over links) and ``groups_sha256``, a digest of the groups.

    Each block of texts asks once for the count of a pair, so a pair that all
    texts hold costs one row a block.  NULL, empty and unspellable texts have
    zeros and an empty digest; repeated rows and rows without id count like others.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = materialize(aligned_rows(rows, path_a, path_b), "aligned")
    partial = rows.select("block", "pairs").mapInArrow(counts_by_block, "block bigint, pair bigint, docs bigint")
    held = materialize(partial.groupBy("block", "pair").agg(F.sum("docs").alias("docs")), "pairs-by-block")
    counts = held.groupBy("pair").agg(F.sum("docs").alias("docs"))
    top = F.max("docs").over(Window.partitionBy(F.shiftright("pair", 32)))
    counts = counts.withColumn("best", (F.col("docs") == top).cast("bigint"))
    known = held.select("block", "pair").join(counts, "pair")
    return rows.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        total_links, f"{PER_DOCUMENT}, n_best bigint, count_sum bigint")
