"""Byte-level BPE with exact token counts at every prefix of a text.

Tokens never cross from text into white space that follows it, nor from letters
into closing punctuation, so a text falls into short units that are encoded on
their own and remembered.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from functools import cache

import numpy as np
from tokenizers import Tokenizer

# White space as the tokenizer's split pattern knows it (Python's \s also holds separators that it does not).
SPACE = "".join(map(chr, [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                            0x205F, 0x3000]))
CLOSING = ",.!?;:$%&#*"
UNIT = re.compile(f" ?[^\\W_]+(?=[{CLOSING}]*(?:[{SPACE}]|$))|[{CLOSING}]+(?=[{SPACE}]|$)"
                  f"|[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
LEADING = re.compile(f"[{SPACE}]*")
# Units that a process remembers from one batch of texts to the next.
REMEMBERED = 300_000


class BytePairEncoder:
    """Encodes texts with a ``tokenizers`` file of the byte-level BPE kind, special strings as its default."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._split = self._tokenizer.pre_tokenizer.pre_tokenize_str
        self._vocab = self._tokenizer.get_vocab(with_added_tokens=False)
        # Length of the longest token that ends in a pair of characters.
        self._reach: dict[str, int] = defaultdict(lambda: 1)
        for token in self._vocab:
            self._reach[token[-2:]] = max(self._reach[token[-2:]], len(token))
        special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("(" + "|".join(map(re.escape, special)) + ")") if special else None
        self.wide = self._tokenizer.get_vocab_size() > 1 << 16
        # The model spells each byte as one printable character.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        rest = [b for b in range(256) if b not in plain]
        self._bytes = {**{b: chr(b) for b in plain}, **{b: chr(256 + n) for n, b in enumerate(rest)}}
        self._follows: dict[tuple[str, str], bool] = {}
        self._state: tuple[str, list[str], list[int], list[int]] = ("", [""], [0], [0])
        self._steps: dict[str, bytes] = {}
        self._ids: dict[str, bytes] = {}

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether BPE leaves the token ``right`` as it is after the token ``left``."""
        if len(self._follows) > 2 * REMEMBERED:
            self._follows.clear()
        known = [t.value for t in self._model.tokenize(left + right)] == ([left, right] if left else [right])
        self._follows[left, right] = known
        return known

    def _prefixes(self, piece: str) -> list[int]:
        """Tokens of each prefix of a piece, given as bytes spelt in characters.

        The last token of a prefix is the only one that may follow the last
        token of the prefix before it, so each count is an earlier count plus
        one.  What the previous call found for a common beginning is used again,
        which pays off when pieces come in alphabetical order.
        """
        before, last, starts, count = self._state
        same = 0
        for x, y in zip(before, piece):
            if x != y:
                break
            same += 1
        last, starts, count = last[:same + 1], starts[:same + 1], count[:same + 1]
        vocab, follows = self._vocab, self._follows
        for end in range(same + 1, len(piece) + 1):
            # Most often the last token grows by a character or the character is a token of its own.
            longest = max(0, end - self._reach[piece[end - 2:end]])
            for start in (starts[-1], end - 1, *range(longest, end - 1)):
                token = piece[start:end]
                if token in vocab:
                    pair = last[start], token
                    if follows[pair] if pair in follows else self._may_follow(*pair):
                        break
            last.append(token)
            starts.append(start)
            count.append(count[start] + 1)
        self._state = piece, last, starts, count
        return count

    def _characters(self, text: str) -> list[int]:
        """Tokens of ``text`` cut after each of its characters, taken as one piece."""
        raw = text.encode()
        count = self._prefixes("".join(map(self._bytes.__getitem__, raw)))
        if len(raw) == len(text):
            return count[1:]
        return [count[i] for i in range(1, len(raw) + 1) if i == len(raw) or raw[i] & 0xC0 != 0x80]

    def _section(self, text: str) -> list[int]:
        """Tokens of each prefix of white space and text without white space after it."""
        if text[1:].isalpha() and (text[0] == " " or text[0].isalpha()):
            return self._characters(text)
        out, base = [], 0
        for _, (a, b) in self._split(text):
            part = text[a:b]
            if part[0] == "'" and part[1:].isalpha():  # a contraction is one piece only when it is whole
                counts = [len(self._encode(part[:n])) for n in range(1, len(part) + 1)]
            else:
                counts = self._characters(part)
            out += [base + c for c in counts]
            base += counts[-1]
        space = LEADING.match(text).end()
        if space > 1:  # cut within white space, all of it is one piece
            out[:space] = self._characters(text[:space])
        return out

    def _unit_steps(self, unit: str) -> bytes:
        """By how much each character of a unit changes the number of tokens so far, as signed bytes."""
        counts, base, before = [], 0, ""
        for n, part in enumerate(self._special.split(unit) if self._special else [unit]):
            if n % 2:  # a special string is ordinary text until it is complete
                start = base - len(self._encode(before))
                counts += [start + len(self._encode(before + part[:k])) for k in range(1, len(part))] + [base + 1]
                base += 1
            elif part:
                counts += [base + c for c in self._section(part)]
                base = counts[-1]
            before = part
        return bytes([(b - a) & 255 for a, b in zip([0, *counts], counts)])

    def _joined(self, texts: list[str], known: dict[str, bytes], work) -> list[bytes]:
        """``work`` of each text's units, joined; done once for each new unit of the batch, in alphabetical order."""
        units = [UNIT.findall(text) for text in texts]
        needed = set().union(*units)
        if len(known) > REMEMBERED:
            for old in known.keys() - needed:
                del known[old]
        for unit in sorted(needed - known.keys()):
            known[unit] = work(unit)
        return [b"".join(map(known.__getitem__, text)) for text in units]

    def steps(self, texts: list[str]) -> list[bytes]:
        """Per text, signed bytes, one per character: their sum up to a character is that prefix's token count."""
        return self._joined(texts, self._steps, self._unit_steps)

    def _unit_ids(self, unit: str) -> bytes:
        if unit[1:].isalpha() and (unit[0] == " " or unit[0].isalpha()):
            ids = [t.id for t in self._model.tokenize("".join(map(self._bytes.__getitem__, unit.encode())))]
        else:
            ids = self._encode(unit)
        return array("I" if self.wide else "H", ids).tobytes()

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        kind = np.uint32 if self.wide else np.uint16
        return [np.frombuffer(ids, kind) for ids in self._joined(texts, self._ids, self._unit_ids)]


@cache
def encoder(path: str) -> BytePairEncoder:
    """The process's encoder for a file, made once and shared by its tasks."""
    return BytePairEncoder(path)
