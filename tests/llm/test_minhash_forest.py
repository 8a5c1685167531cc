import random

import pytest
from corpora import documents, odd_rows, words

from ticklake.llm import minhash_forest


def plain_set(text):
    found = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    return {tuple(found[i:i + 3]) for i in range(max(1, len(found) - 2))} if found else set()


def plain_components(rows, percent=85):
    """Smallest id reachable from each of ``rows(id, text)``, by comparing all pairs."""
    sets = {i: plain_set(t) for i, t in rows}
    out = {}
    for start in sorted(sets):
        open_ = [start] if start not in out else []
        while open_:
            one = open_.pop()
            out[one] = start
            open_ += [o for o in sets if o not in out and sets[o]
                      and 100 * len(sets[o] & sets[one]) >= percent * len(sets[o] | sets[one])]
    return out


def drifting_copies():
    """Chains of texts in which each differs a little from the one before, and the ends from each other a lot."""
    rng, rows = random.Random(4), []
    for family in range(8):
        text = words(family, 150, 5000)
        for step in range(15):
            for _ in range(rng.choice([1, 2, 3, 4, 5])):
                text[rng.randrange(150)] = f"new{rng.random()}"
            rows.append((100 * family + step, " ".join(text)))
    return rows


@pytest.mark.parametrize("small", [False, True])
def test_groups_equal_comparing_all_pairs(spark, monkeypatch, small):
    if small:  # crowded regions and groups are split
        for name, value in (("CROWD", 4), ("PART", 5), ("PART_SHINGLES", 600)):
            monkeypatch.setattr(minhash_forest, name, value)
    rows = drifting_copies() + [(900, "Ab cD"), (901, "ab cd"), (902, "x y"), (903, ""), (904, None), (905, " \n")]
    got = minhash_forest.near_duplicates(documents(spark, rows)).collect()
    expected = plain_components(rows)
    assert {r["doc_id"]: r["component_id"] for r in got} == expected
    assert 10 < len(set(expected.values())) < 80
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(plain_set(t)) for i, t in rows}
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got)


def test_odd_rows(spark):
    docs = documents(spark, odd_rows())
    got = minhash_forest.near_duplicates(docs).collect()
    assert len(got) == len(odd_rows())
    assert {r["component_id"] for r in got if r["doc_id"] in (4, 5, 9)} == {4}
    assert [r["component_id"] for r in got if r["doc_id"] is None and r["n_shingles"]] == [4]
    assert minhash_forest.near_duplicates(docs.where("false")).count() == 0
