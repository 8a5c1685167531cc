import hashlib
from collections import defaultdict
from uuid import uuid4

import pytest
import xxhash
from corpora import documents, odd_rows, words

from ticklake.llm import digests, simhash
from ticklake.llm.components import connected_components
from ticklake.session import scratch_dir


def plain_fingerprint(text):
    w = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    grams = [b" ".join(w[i:i + 3]) for i in range(max(1, len(w) - 2))] if w else []
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(marks, distance):
    """Smallest id reachable from each of {id: fingerprint}."""
    out = {}
    for start in sorted(marks):
        open_ = [start] if start not in out else []
        while open_:
            one = open_.pop()
            out[one] = start
            open_ += [o for o in marks if o not in out and (marks[o] ^ marks[one]).bit_count() <= distance]
    return out


def near_copies():
    rows = []
    for family in range(6):
        base = words(family, 500)
        for copy in range(12):
            text = list(base)
            for k in range(copy % 4):
                text[(37 * copy + 101 * k) % 500] = f"new{copy}{k}"
            rows.append((100 * family + copy, " ".join(text)))
    return rows


def test_fingerprints_and_groups_equal_brute_force(spark):
    rows = near_copies() + [(900, "Ab cD"), (901, "ab cd"), (902, "é É x y"), (903, ""), (904, None)]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    marks = {i: plain_fingerprint(t) for i, t in rows}
    assert {i: r["fp"] % (1 << 64) for i, r in got.items()} == marks
    expected = plain_groups(marks, 3)
    assert len(set(expected.values())) < len(rows) - 20
    assert {i: r["component_id"] for i, r in got.items()} == expected


def test_crowded_blocks_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(simhash, "PART", 5)
    rows = near_copies()
    got = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    assert got == plain_groups({i: plain_fingerprint(t) for i, t in rows}, 3)


def test_one_row_stays_of_each_group_of_odd_rows(spark):
    docs = documents(spark, odd_rows())
    groups = {r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len(groups)
    assert simhash.one_per_group(docs.where("false")).count() == 0


def test_components_of_long_paths(spark):
    links = [(i, i + 1) for i in range(200) if i % 50 != 49] + [(7, 7), (None, 3)]
    got = defaultdict(set)
    for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect():
        got[r["root"]].add(r["node"])
    assert sorted(map(sorted, got.values())) == [list(range(a, a + 50)) for a in (0, 50, 100, 150)]


@pytest.fixture
def index(spark):
    name = f"digests_{uuid4().hex[:8]}"
    yield digests.create_index(spark, name, scratch_dir(spark, "index"), 4)
    spark.sql(f"DROP TABLE {name}")


def test_exact_copies_of_odd_rows(spark, index):
    rows = digests.digests_of(documents(spark, odd_rows()))
    digests.append_new(index, rows)
    got = sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["kept"], r["digest"].hex())
                  for r in digests.mark_copies(index, rows).collect()), key=repr)
    groups = defaultdict(list)
    for i, t in odd_rows():
        groups[t or ""].append(i)
    keep = {t: max((i for i in ids if i is not None), default=None) for t, ids in groups.items()}
    expected = [(i, keep[t or ""], len(groups[t or ""]), i == keep[t or ""],
                 hashlib.sha256((t or "").encode()).hexdigest()) for i, t in odd_rows()]
    assert got == sorted(expected, key=repr)


def test_index_takes_each_text_once_over_several_batches(spark, index):
    first = digests.digests_of(documents(spark, [(1, "a"), (2, "b")]))
    second = digests.digests_of(documents(spark, [(3, "b"), (4, "c"), (5, "c")]))
    for rows in (first, second, second):
        digests.append_new(index, rows)
    assert sorted(r["keep_id"] for r in spark.table(index).collect()) == [1, 2, 5]
    got = {r["doc_id"]: (r["keep_id"], r["kept"]) for r in digests.mark_copies(index, second).collect()}
    assert got == {3: (2, False), 4: (5, False), 5: (5, True)}
