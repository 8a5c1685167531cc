import random

import pytest
from corpora import documents, odd_rows

from ticklake.llm import variants


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def vocabulary():
    """Made-up words with many neighbours, some at the border between two groups of lengths."""
    rng = random.Random(5)
    short = {"".join(rng.choices("abé", k=rng.randint(6, 9))) for _ in range(250)}
    stem = "abcdefghijklmno"
    return sorted(short | {stem, stem + "p", stem + "pq", stem[1:] + "pq", stem + "px", "z" * 200, "z" * 201})


def expected_rows(counts):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 5 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, n, len(near[w]), form[w], counts.get(form[w]), root(w)) for w, n in counts.items()}


@pytest.mark.parametrize("letters", [variants.PART_LETTERS, 60])
def test_equals_comparing_all_pairs_of_words(spark, monkeypatch, letters):
    monkeypatch.setattr(variants, "PART_LETTERS", letters)
    rng = random.Random(6)
    counts = {w: rng.choice([5, 6, 30, 160, 900]) for w in vocabulary()}
    rows = [(w,) for w, n in counts.items() for _ in range(n)] + [("abcdef",)] * 4 + [("short",)] * 9 + [(None,)]
    got = variants.group_variants(spark.createDataFrame(rows, "word string").repartition(3))
    got = {tuple(r) for r in got.select("word", "n", "n_near", "form", "form_n", "root").collect()}
    expected = expected_rows(counts)
    assert got == expected
    assert any(form and root != form for *_, form, _, root in expected)


def test_words_of_odd_texts(spark):
    rows = [(1, "Été ÉTÉ Don't x2y"), (2, None), (3, ""), (None, "Übung")]
    got = [tuple(r) for r in variants.words_of(documents(spark, rows)).collect()]
    assert sorted(got, key=repr) == sorted([(1, "Été"), (1, "ÉtÉ"), (1, "don"), (1, "t"), (1, "x"), (1, "y"),
                                            (None, "Übung")], key=repr)
    words = variants.words_of(documents(spark, odd_rows()))
    assert variants.group_variants(words).count() == 0
    assert variants.group_variants(words.where("false")).count() == 0
