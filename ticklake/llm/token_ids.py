"""Token ids of many texts at once by byte-level BPE, on arrays instead of word by word."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ticklake.llm.bpe import SPACE

# What the split pattern takes as one piece, white space apart; NUL parts pieces and is none of them.
PIECE = f"'(?:s|t|re|ve|m|ll|d)| ?\\p{{L}}+| ?\\p{{N}}+| ?[^{SPACE}\\p{{L}}\\p{{N}}\\x00]+|[{SPACE}]+"
# White space before text: its last character is not part of the piece before.
LAST_SPACE = f"([{SPACE}])([{SPACE}][^{SPACE}])"
# Pieces of more bytes are left to the tokenizer library.
WIDEST = 40
NEVER = np.iinfo(np.int32).max


def gather(values: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``chosen`` lists, one after the other, of lists stored as ``values`` and ``sizes``; and their sizes."""
    starts, taken = np.cumsum(sizes) - sizes, sizes[chosen]
    places = np.repeat((starts[chosen] - (np.cumsum(taken) - taken)).astype(np.int32), taken)
    places += np.arange(len(places), dtype=np.int32)
    return values[places], taken


def parts_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Texts cut at NUL: the distinct parts, the number of parts of each text, and which they are."""
    lists = pc.split_pattern(texts, "\0")
    coded = lists.flatten().dictionary_encode()
    return coded.dictionary, pc.list_value_length(lists).to_numpy(), coded.indices.to_numpy()


class TokenIds:
    """Encodes texts as the ``tokenizers`` file at ``path`` of the byte-level BPE kind does by default."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self.kind = np.uint32 if self._tokenizer.get_vocab_size() > 1 << 16 else np.uint16
        # The model spells each byte as one printable character.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        spelt = {**{b: chr(b) for b in plain}, **{b: chr(256 + n) for n, b in enumerate(rest)}}
        self._byte_ids = np.array([vocab[spelt[b]] for b in range(256)], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in json.loads(self._tokenizer.to_str())["model"]["merges"]]
        pairs = np.array([vocab[a] << 32 | vocab[b] for a, b in merges], np.int64)
        self._made = np.array([vocab[a + b] for a, b in merges], np.int64)
        self._order = np.argsort(pairs).astype(np.int32)
        self._pairs = pairs[self._order]
        self._byte_ranks = self._ranks(self._byte_ids[:, None], self._byte_ids[None, :])

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """When each pair of tokens is merged: its place among the merges, or ``NEVER``."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._order[at], NEVER)

    def _merge(self, raw: np.ndarray):
        """Yields (rows, their token ids) of pieces of one length, given as rows of bytes.

        Each round merges the first pair of lowest rank in every row, so the
        rows that are left stay equally long.
        """
        rows, ids, ranks = np.arange(len(raw)), self._byte_ids[raw], self._byte_ranks[raw[:, :-1], raw[:, 1:]]
        while ids.shape[1] > 1 and len(rows):
            at = ranks.argmin(1)
            low = ranks[np.arange(len(rows)), at]
            more = low < NEVER
            if not more.all():
                yield rows[~more], ids[~more]
                rows, ids, ranks, at, low = rows[more], ids[more], ranks[more], at[more], low[more]
            one, width = np.arange(len(rows)), ids.shape[1]
            ids[one, at] = self._made[low]
            stays = np.arange(width) != at[:, None] + 1
            ids, ranks = ids[stays].reshape(len(one), width - 1), ranks[stays[:, 1:]].reshape(len(one), width - 2)
            for pair in (at - 1, at):  # the new token's pairs with its neighbours
                has = (pair >= 0) & (pair < width - 2)
                row, left = one[has], pair[has]
                ranks[row, left] = self._ranks(ids[row, left], ids[row, left + 1])
        yield rows, ids

    def _piece_ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces, one after the other, and how many each has."""
        sizes = pc.binary_length(pieces).to_numpy()
        data = np.frombuffer(pc.binary_join(pa.ListArray.from_arrays([0, len(pieces)], pieces), "")[0].as_buffer(), np.uint8)
        starts, counts, found = np.cumsum(sizes, dtype=np.int64) - sizes, np.zeros(len(sizes), np.int64), []
        for width in np.unique(sizes[(sizes > 0) & (sizes <= WIDEST)]):
            same = np.flatnonzero(sizes == width)
            for rows, ids in self._merge(data[starts[same][:, None] + np.arange(width)]):
                counts[same[rows]] = ids.shape[1]
                found.append((same[rows], ids))
        long = np.flatnonzero(sizes > WIDEST)
        for row, text in zip(long, pieces.take(pa.array(long)).to_pylist()):
            ids = np.array([self._tokenizer.encode(text, add_special_tokens=False).ids], np.int64)
            counts[row] = ids.shape[1]
            found.append((np.array([row]), ids))
        firsts, out = np.cumsum(counts) - counts, np.empty(counts.sum(), self.kind)
        for rows, ids in found:
            out[firsts[rows][:, None] + np.arange(ids.shape[1])] = ids
        return out, counts

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Token ids of each text; special strings count as their tokens.

        Texts are cut before single spaces, where a piece always begins, so
        that the split pattern and the merges see each different word once.
        """
        odd = pc.match_substring(texts, "\0")
        for special in self._special:
            odd = pc.or_(odd, pc.match_substring(texts, special))
        runs = pc.match_substring_regex(texts, f"[{SPACE}][{SPACE}]")
        cut = pc.if_else(odd, "", pc.if_else(runs, texts, pc.replace_substring(texts, " ", "\0 ")))
        words, n_words, word = parts_of(cut)
        split = pc.replace_substring_regex(pc.replace_substring_regex(words, LAST_SPACE, "\\1\0\\2"), PIECE, "\\0\0")
        pieces, n_pieces, piece = parts_of(split)
        ids, sizes = gather(*self._piece_ids(pieces), piece)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(n_pieces)])]
        ids, sizes = gather(ids, np.diff(ends), word)
        ends = np.concatenate([[0], np.cumsum(sizes)])[np.cumsum(n_words)]
        out = np.split(ids, ends)[:-1]
        for row in np.flatnonzero(odd.to_numpy(zero_copy_only=False)):
            out[row] = np.array(self._tokenizer.encode(texts[row].as_py(), add_special_tokens=False).ids, self.kind)
        return out


@cache
def token_ids(path: str) -> TokenIds:
    """The process's encoder for a file, made once and shared by its tasks."""
    return TokenIds(path)
