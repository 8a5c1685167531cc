"""Groups of near-equal lines against a comparison of all pairs; all lines are made up."""

import random
from itertools import combinations

import pytest
import xxhash
from corpora import words

from ticklake.llm import line_dedup
from ticklake.llm.components import connected_components


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("heads", [1, 3])
def test_crowds_of_near_lines_connect_as_all_pairs_do(spark, monkeypatch, heads):
    monkeypatch.setattr(line_dedup, "HEADS", heads)
    rng, lines = random.Random(5), [" ".join(words(900 + i, 12)) for i in range(20)]
    for seed in (1, 2):
        line = words(seed, 60)
        for _ in range(25):  # each line changes one word of an earlier one, so the ends of a chain differ
            line = line.copy()
            line[rng.randrange(60)] = f"v{rng.randrange(400)}"
            lines.append(" ".join(line))
        lines.append(" ".join(reversed(line)))  # the same words, so the same fingerprint, but no similar line
    texts = spark.createDataFrame(list(enumerate(lines)), "line_hash bigint, plain string")
    marks = line_dedup.line_fingerprints(texts)
    links = line_dedup.line_links(marks, texts)
    got = {r["node"]: r["root"] for r in connected_components(links).collect()}

    root = list(range(len(lines)))
    fps = {r["line_hash"]: r["fp"] for r in marks.collect()}
    for a, b in combinations(range(len(lines)), 2):
        if ((fps[a] ^ fps[b]) & (1 << 64) - 1).bit_count() <= line_dedup.DISTANCE:
            longest = max(len(lines[a]), len(lines[b]))
            if _edits(lines[a], lines[b]) <= int((1 - line_dedup.SIMILARITY) * longest):
                root = [root[a] if r == root[b] else r for r in root]
    assert len(set(root)) < len(lines) - 20
    for a, b in combinations(range(len(lines)), 2):
        assert (got.get(a, a) == got.get(b, b)) == (root[a] == root[b]), (a, b)


def _signed(bits):
    return bits - (1 << 64) if bits >> 63 else bits


def test_fingerprints_hold_the_majority_of_word_hashes_at_every_length(spark):
    lines = [" ".join(words(i, n)) for i, n in enumerate((3, 4, 127, 128, 255, 300, 32767, 32768))] + ["of " * 126 + "of"]
    texts = spark.createDataFrame(list(enumerate(lines)) * 2, "line_hash bigint, plain string")
    got = {r["line_hash"]: r["fp"] for r in line_dedup.line_fingerprints(texts).collect()}
    for i, line in enumerate(lines):
        hashes = [xxhash.xxh64_intdigest(w, 42) for w in line.split(" ")]
        assert got[i] == _signed(sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))), i


@pytest.mark.parametrize("agree", [2, 3])
def test_blocks_keep_near_lines_together_and_leave_out_chance_meetings(spark, agree):
    rng = random.Random(7)
    fps = [rng.getrandbits(64) for _ in range(200)]
    near = [fp ^ sum(1 << k for k in rng.sample(range(64), 3)) for fp in fps]
    apart = [rng.getrandbits(64) for _ in range(50)]
    # Each of these shares its lower 40 bits with one of the former, but differs in all others.
    chance = [fp ^ ((1 << 24) - 1 << 40) for fp in apart]
    marks = spark.createDataFrame([(i, _signed(fp)) for i, fp in enumerate(fps + near + apart + chance)],
                                  "line_hash bigint, fp bigint")
    blocks = {}
    for r in line_dedup.shared_blocks(marks, agree).collect():
        blocks.setdefault(r["key"], set()).add(r["line_hash"])
    assert all(any({i, i + 200} <= b for b in blocks.values()) for i in range(200))
    assert not any(line >= 400 for b in blocks.values() for line in b)


def test_lines_that_meet_under_many_keys_are_returned_once_a_first_block(spark):
    rng = random.Random(11)
    rows = [(3 * i + k, _signed(fp)) for i, fp in enumerate(rng.getrandbits(64) for _ in range(50)) for k in range(3)]
    got = line_dedup.shared_blocks(spark.createDataFrame(rows, "line_hash bigint, fp bigint")).collect()
    assert sorted(r["line_hash"] for r in got) == sorted([*range(150)] * 4) and len({r["key"] for r in got}) == 200


def test_lines_that_only_share_a_frequent_word_are_not_compared(spark, monkeypatch):
    rng = random.Random(3)
    # One word holds the majority, so all fingerprints are equal; each length is over 1.25 times the one before.
    lines = [" ".join(["the"] * (n + 1) + words(rng.random(), n)) for n in (4, 8, 16, 32, 62)]
    lines += [lines[-1].replace("the", "teh", 1), lines[-1] + " end"]
    texts = spark.createDataFrame(list(enumerate(lines)), "line_hash bigint, plain string")
    compared, alike = [], line_dedup.alike

    def counted(pairs, texts):
        compared.extend((r["a"], r["b"]) for r in pairs.collect())
        assert {r["line_hash"] for r in texts.collect()} == {4, 5, 6}
        return alike(pairs, texts)
    monkeypatch.setattr(line_dedup, "alike", counted)
    links = line_dedup.line_links(line_dedup.line_fingerprints(texts), texts)
    assert {r["root"] for r in connected_components(links).collect()} <= {4, 5, 6} and links.count() >= 2
    assert set(compared) <= {(4, 5), (4, 6), (5, 6)}


def test_edits_by_pieces_are_never_fewer_than_the_edit_distance(spark):
    rng, rows = random.Random(9), [("", ""), ("", "a b"), ("a b", "")]
    for n in (5, 40, 90):
        line = words(n, n)
        changed = line.copy()
        changed.insert(rng.randrange(n), "new")
        rows += [(" ".join(line), " ".join(changed)), (" ".join(line), " ".join(words(n + 1, n + 3)))]
    pairs = spark.createDataFrame(rows, "a string, b string")
    got = pairs.select("a", "b", line_dedup._piece_edits("a", "b").alias("edits")).collect()
    assert all(r["edits"] >= _edits(r["a"], r["b"]) for r in got)
    assert all(r["edits"] <= 4 * (len(r["a"]) // line_dedup.PIECE + 1) * 2 for r in got if " new" in r["b"])
