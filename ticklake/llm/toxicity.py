"""Toxic-text classifier: a subsequence string-kernel support vector machine.

A text is a bag of strings (its words), and it is toxic if one of them is.  Two
strings are alike in so far as they share subsequences of four characters, where
gaps cost a constant factor per character spanned; an insult with characters
put in or left out therefore stays close to the insult.  The kernel machine is
fitted on Nystroem features, that is on the kernel values against landmark
strings.  Its decision is linear in the kernel, so the landmarks fold into one
weight per subsequence and scoring costs the same however many there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LENGTH, SPAN, DECAY = 4, 6, 0.7
_SPACE, _DROP = 0, 255
# Offsets of the second to fourth character of a subsequence, nearest last character first.
_OFFSETS = sorted(combinations(range(1, SPAN), LENGTH - 1), key=lambda o: o[-1])
# Characters of one call of the vectorised scorer.
CHUNK = 1 << 17
# One toxic string in this many counts as fully dense.
DENSE = 50


def _alphabet() -> np.ndarray:
    """Code of each character: 1-26 letters, 27-31 others by hash; digits as the letters they stand for."""
    codes = np.full(1025, _DROP, np.uint8)
    for point in range(1024):
        char = chr(point).lower()[0]
        char = dict(zip("01345789@", "oieastbga", strict=True)).get(char, char)
        if char.isspace():
            codes[point] = _SPACE
        elif "a" <= char <= "z":
            codes[point] = ord(char) - 96
        elif char.isalpha():
            codes[point] = 27 + ord(char) % 5
    codes[1024] = 27
    return codes


ALPHABET = _alphabet()


def encode(text: str) -> np.ndarray:
    """Codes of a text's strings, each between two zeros.

    Case and punctuation are dropped, also inside words, and letters that stand
    alone one after the other ("i d i o t") form one string.
    """
    points = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = ALPHABET[np.minimum(points, 1024)]
    codes = np.concatenate([[_SPACE], codes[codes != _DROP], [_SPACE]]).astype(np.uint8)
    gaps = np.flatnonzero(codes == _SPACE)
    size = np.diff(gaps) - 1
    gone = np.zeros(len(codes), bool)
    gone[gaps[1:][size == 0]] = True
    alone = gaps[np.concatenate([[True], size > 0])]
    size = size[size > 0]
    gone[alone[1:-1][(size[:-1] == 1) & (size[1:] == 1)]] = True
    return codes[~gone]


def _subsequences(codes: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """(last offset, places where one may start, subsequence numbers from every place), by last offset.

    Subsequences stay within a string; the marks at its two ends count as its
    first and last character.
    """
    n = len(codes)
    wide = np.concatenate([codes, np.zeros(SPAN, np.uint8)]).astype(np.int32)
    one, two, three = wide[:n] << 15, wide << 10, wide << 5
    inside = np.ones(n, bool)
    inside[-1] = False
    for last in range(1, SPAN):
        if last > 1:
            inside &= wide[last - 1:last - 1 + n] != _SPACE
        if last >= LENGTH - 1:
            yield last, inside, [one | two[i:i + n] | three[j:j + n] | wide[k:k + n]
                                 for i, j, k in _OFFSETS if k == last]


def _lengths(size: np.ndarray) -> np.ndarray:
    """Norm of strings of so many characters: the kernel is divided by it."""
    total = np.zeros(len(size))
    for offsets in _OFFSETS:
        total += np.maximum(size + 2 - offsets[-1], 0) * DECAY ** (2 * (offsets[-1] - LENGTH + 1))
    return np.sqrt(np.maximum(total, 1))


@dataclass
class ToxicityModel:
    """Weight of each subsequence, offset of the machine, and what each kind of evidence adds to the log odds."""

    weights: np.ndarray
    bias: float
    odds: tuple[float, float, float] = (1.0, 0.0, 0.0)

    def strings(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and decision value of each string of ``codes``."""
        value = np.zeros(len(codes), np.float32)
        for last, inside, numbers in _subsequences(codes):
            value += sum(self.weights[n] for n in numbers) * inside * np.float32(DECAY ** (last - LENGTH + 1))
        starts = np.flatnonzero(codes == _SPACE)
        size = np.diff(starts) - 1
        if not len(size):
            return starts[:0], np.zeros(0)
        return starts[:-1], np.add.reduceat(value, starts[:-1]) / _lengths(size) + self.bias

    def values(self, strings: list[bytes]) -> np.ndarray:
        """Decision value of each of a list of encoded strings."""
        parts = [strings[i:i + 10_000] for i in range(0, len(strings), 10_000)]
        return np.concatenate([self.strings(np.frombuffer(b"\0" + b"\0".join(p) + b"\0", np.uint8))[1] for p in parts])

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Per text: the highest decision value (-3 without strings), how dense its toxic strings are, and 1."""
        best, hits, seen = np.full(len(texts), -3.0), np.zeros(len(texts)), np.zeros(len(texts))
        held, owner, size = [], [], 0

        def flush() -> None:
            if held:
                first = np.cumsum([0, *map(len, held)])
                starts, value = self.strings(np.concatenate(held))
                of = np.array(owner)[np.searchsorted(first, starts, "right") - 1]
                np.maximum.at(best, of, value)
                hits[:] += np.bincount(of, value > 0, len(texts))
                seen[:] += np.bincount(of, minlength=len(texts))
        for n, text in enumerate(texts):
            for a in range(0, len(text or ""), CHUNK):  # parts overlap, so that no string is cut in both
                held.append(encode(text[max(0, a - 64):a + CHUNK]))
                owner.append(n)
                size += len(held[-1])
                if size > CHUNK:
                    flush()
                    held, owner, size = [], [], 0
        flush()
        return np.column_stack([best, np.minimum(1, DENSE * hits / (seen + DENSE / 2)), np.ones(len(texts))])

    def probability(self, texts: list[str | None]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.evidence(texts) @ np.array(self.odds), -30, 30)))


def _occurrences(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """String, number and weight of each subsequence, in order of the strings."""
    codes = np.frombuffer(b"\0" + b"\0".join(strings) + b"\0", np.uint8)
    owner = np.cumsum(codes == _SPACE) - 1
    who, number, value = [], [], []
    for last, inside, numbers in _subsequences(codes):
        at = np.flatnonzero(inside)
        for one in numbers:
            who.append(owner[at])
            number.append(one[at])
            value.append(np.full(len(at), DECAY ** (last - LENGTH + 1), np.float32))
    who, number, value = map(np.concatenate, (who, number, value))
    order = np.argsort(who, kind="stable")
    norm = _lengths(np.array([*map(len, strings)])).astype(np.float32)
    return who[order], number[order], (value / norm[who])[order]


def _kernel(strings: list[bytes], landmarks: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Kernel of strings against landmarks; the landmarks' subsequences and their values there."""
    who, number, value = _occurrences(landmarks)
    known, column = np.unique(number, return_inverse=True)
    against = np.bincount(column * len(landmarks) + who, value, len(known) * len(landmarks))
    against = against.reshape(len(known), len(landmarks)).astype(np.float32)
    who, number, value = _occurrences(strings)
    place = np.minimum(np.searchsorted(known, number), len(known) - 1)
    hit = known[place] == number
    who, place, value = who[hit], place[hit], value[hit]
    out = np.zeros((len(strings), len(landmarks)), np.float32)
    for first in range(0, len(strings), 100):  # few at a time: each subsequence takes a row of all landmarks
        a, b = np.searchsorted(who, [first, first + 100])
        if a < b:
            rows, starts = np.unique(who[a:b], return_index=True)
            out[rows] = np.add.reduceat(against[place[a:b]] * value[a:b, None], starts)
    return out, known, against


def _machine(x: np.ndarray, y: np.ndarray, weight: np.ndarray, cost: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by accelerated gradient descent; last: the offset."""
    x = np.hstack([x, np.ones((len(x), 1))]).astype(np.float32)
    weight, y = (weight / weight.sum()).astype(np.float32), y.astype(np.float32)
    rate = np.float32(1) / np.float32(2 * np.linalg.eigvalsh((x * weight[:, None]).T @ x)[-1] + cost)
    w = before = np.zeros(x.shape[1], np.float32)
    for n in range(steps):
        ahead = w + np.float32(n / (n + 3)) * (w - before)
        slack = np.maximum(np.float32(0), 1 - y * (x @ ahead))
        before, w = w, ahead - rate * (cost * ahead - 2 * x.T @ (weight * slack * y))
    return w


def fit(texts: list[str], toxic: list[int], landmarks: int = 300, rounds: int = 4, seed: int = 7) -> ToxicityModel:
    """Fit the machine on labelled texts.

    The label is the text's, not a string's.  First, strings of toxic texts that
    no other text has stand for toxic ones; then, in each round, every toxic
    text is represented by its most toxic strings under the last machine.  A
    third of the texts is left out of this and fits the probability instead.
    With only one label in the texts, every score is that label's share.
    """
    share = (sum(toxic) + 1) / (len(toxic) + 2)
    empty = ToxicityModel(np.zeros(32 ** LENGTH, np.float32), 0.0, (0.0, 0.0, float(np.log(share / (1 - share)))))
    bags, toxic, texts = _distinct(texts, toxic)
    held = np.random.default_rng(seed).random(len(texts)) < 1 / 3
    learn = np.flatnonzero(~held)
    bad = Counter(s for n in learn if toxic[n] for s in bags[n])
    good = Counter(s for n in learn if not toxic[n] for s in bags[n])
    only = {s: c for s, c in bad.items() if s not in good}
    if not only or not good:
        return empty
    witness = {s: c for s, c in only.items() if c > 2} or only
    rng = np.random.default_rng(seed)
    names, known_good = sorted(only), sorted(good)
    common = [s for s, _ in good.most_common(3000)]
    hard = [known_good[i] for i in rng.permutation(len(known_good))[:6000]]
    for _ in range(rounds):
        chosen = sorted(witness, key=lambda s: (-witness[s], s))[:3000]
        clean = list(dict.fromkeys(hard + common))
        marks = chosen[: landmarks // 2]
        marks += clean[: landmarks - len(marks)]
        between, known, against = _kernel(marks, marks)
        values, vectors = np.linalg.eigh(between.astype(np.float64))
        sound = values > 1e-6 * values[-1]
        basis = vectors[:, sound] / np.sqrt(values[sound])
        features = _kernel([*chosen, *clean], marks)[0] @ basis
        weight = np.concatenate([np.array([witness[s] for s in chosen], float) / sum(witness[s] for s in chosen),
                                 np.full(len(clean), 1 / len(clean))])
        w = _machine(features, np.repeat([1.0, -1.0], [len(chosen), len(clean)]), weight)
        weights = np.zeros(32 ** LENGTH, np.float32)
        weights[known] = against @ (basis @ w[:-1])
        model = ToxicityModel(weights, float(w[-1]))
        score = dict(zip(names, model.values(names), strict=True))
        witness = Counter()
        for n in learn[toxic[learn]]:
            own = sorted((s for s in bags[n] if s in score), key=lambda s: (-score[s], s))
            witness.update(own[:1] + [s for s in own[1:8] if score[s] > 0])
        hard = [known_good[i] for i in np.argsort(-model.values(known_good), kind="stable")[:6000]]
    check = np.flatnonzero(held) if 0 < toxic[held].sum() < held.sum() else np.arange(len(texts))
    model.odds = _logistic(model.evidence([texts[n] for n in check]), toxic[check])
    return model


def _logistic(x: np.ndarray, label: np.ndarray, steps: int = 50) -> tuple[float, float, float]:
    """Weights of the columns of ``x`` in the log odds of a label, slightly regularised; evidence never counts against."""
    w, keep = np.array([1.0, 1.0, 0.0]), np.diag([1e-2, 1e-2, 1e-4]) * len(x) ** 0.5
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-6)[:, None]).T @ x + keep, x.T @ (p - label) + keep @ w)
        w = w - step * min(1, 4 / max(1e-9, np.abs(step).max()))
        w[:2] = np.maximum(w[:2], 1e-3)
    return tuple(map(float, w))


def _distinct(texts: list[str], toxic: list[int]) -> tuple[list[tuple[bytes, ...]], np.ndarray, list[str]]:
    """Strings, labels and texts without near copies: of texts with the same four lowest string hashes one is left.

    Otherwise a copied text would lend its rare words the weight of common ones.
    """
    first: dict[tuple, int] = {}
    pool: dict[bytes, bytes] = {}  # texts share most of their strings; each is held once
    bags = [tuple({pool.setdefault(s[:40], s[:40]) for s in encode(t).tobytes().split(b"\0") if len(s) > 2}) for t in texts]
    for n, bag in enumerate(bags):
        first.setdefault((toxic[n], *sorted(map(crc32, bag))[:4]), n)
    keep = sorted(first.values())
    return [bags[n] for n in keep], np.array([toxic[n] for n in keep], bool), [texts[n] for n in keep]


def training_rows(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", each: int = 2500, longest: int = 20_000) -> DataFrame:
    """(text, label) of a sample of labelled documents: at most ``each`` per label, of ``longest`` characters at most.

    The sample is drawn by a hash of the id, so it is the same on every run.
    Rows without id, text or label are passed over; of several labels of an id
    the highest counts.
    """
    rows = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
    rows = rows.groupBy(id_col).agg(F.max(F.col(label_col).cast("int")).alias("label"))
    parts = [rows.where(F.col("label") == v).orderBy(F.xxhash64(id_col), id_col).limit(each) for v in (0, 1)]
    chosen = parts[0].unionByName(parts[1]).withColumnRenamed(id_col, "id")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.length("text") <= longest)
    return texts.join(F.broadcast(chosen), "id").select("text", "label")  # 2 * each rows of two numbers


def train(docs: DataFrame, labels: DataFrame, **options) -> ToxicityModel:
    """Fit on the bounded sample of :func:`training_rows`."""
    rows = training_rows(docs, labels, **options).toPandas().sort_values(["text", "label"])
    return fit(rows["text"].tolist(), rows["label"].astype(int).tolist())


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic, from its whole length; NULL and empty texts have no string and score low."""
    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(model.probability(list(batch)))
    return score(text)


def drop_toxic(docs: DataFrame, labels: DataFrame, text_col: str = "text", threshold: float = 0.3,
               **options) -> DataFrame:
    """``docs`` without the texts that score ``threshold`` or more; columns unchanged."""
    model = train(docs, labels, text_col=text_col, **options)
    return docs.where(toxicity(F.col(text_col), model) < threshold)
