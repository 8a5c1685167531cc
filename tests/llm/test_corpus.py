from corpora import documents, odd_rows, words
from pyspark.sql import functions as F

from ticklake.llm import decontamination, line_dedup, mixing

ITEM = ("Anna has 12 apples and gives 5 apples to her friend Bert, then buys 12 km of rope for the long way home "
        "across the wide green hills")


def leaks(spark, rows, items):
    got = decontamination.find_leaks(documents(spark, rows), spark.createDataFrame(items, "item_id bigint, text string"))
    return {(r["doc_id"], r["item_id"]): (round(r["coverage"], 3), r["changed"]) for r in got.collect()}


def test_leaks_with_other_values_are_found_only_if_consistent(spark):
    around = lambda text: " ".join(words(5, 33)) + ". " + text + ". " + " ".join(words(6, 21))
    rows = [(1, around(ITEM)), (2, around(ITEM.replace("12", "31").replace("Bert", "Carl"))),
            (3, around(ITEM.replace("12", "31", 1))), (4, around(" ".join(ITEM.split()[:9]))), (5, around("no leak"))]
    got = leaks(spark, rows + odd_rows()[:6], [(7, ITEM), (8, None), (9, "")])
    assert set(got) == {(1, 7), (2, 7)}
    assert got[1, 7] == (1.0, False) and got[2, 7][1]


def test_short_items_and_every_offset_are_found(spark):
    items = [(1, "alpha beta gamma"), (2, "one two three four five six"), (3, " ".join(f"k{i}x" for i in range(9)))]
    rows = [(10 * n + i, " ".join(words(n, n)) + " " + text + " " + " ".join(words(3, 8)))
            for n in range(1, 8) for i, text in items]
    assert set(leaks(spark, rows, items)) == {(10 * n + i, i) for n in range(1, 8) for i, _ in items}
    assert leaks(spark, rows, []) == {} == leaks(spark, [], items)


def test_documents_without_leaks_stay_as_they_are(spark):
    docs = documents(spark, odd_rows() + [(70, ITEM)])
    benchmark = spark.createDataFrame([(7, ITEM)], "item_id bigint, text string")
    kept = decontamination.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == len(odd_rows())


def test_rates_meet_the_targets(spark):
    rows = spark.createDataFrame([(i, float(10 + i % 7), [p, 1 - p]) for i in range(400)
                                  for p in [0.9 if i % 3 else 0.2]], "doc_id bigint, tokens double, domains array<double>")
    total = rows.agg(F.sum("tokens")).first()[0]
    for targets in ([0.3, 0.6], [0.8, 0.3]):
        got = mixing.fit_rates(rows, targets, steps=200)
        assert got.agg(F.min("rate")).first()[0] >= 0
        for k, t in enumerate(targets):
            assert abs(got.agg(F.sum(F.col("tokens") * F.col("rate") * F.get("domains", F.lit(k)))).first()[0] / total - t) < 2e-3


def test_mixture_keeps_every_row_and_raises_the_scarce_domain(spark):
    rows = [(i, " ".join(words(i, 50)) if i % 2 else "!! $$ " * 40) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(0, 200, 3)] + [(None, 1)], "doc_id bigint, quality int")
    docs = documents(spark, rows + odd_rows())
    rates = mixing.mix(docs, labels, {0: 0.2, 1: 0.8})
    assert rates.count() == docs.count() and rates.agg(F.min("rate")).first()[0] >= 1
    out = mixing.repeat_rows(docs, rates)
    assert out.columns == docs.columns and out.distinct().count() == docs.distinct().count()
    assert mixing.mix(docs.where("false"), labels.where("false"), {0: 0.5, 1: 0.5}).count() == 0


def test_repeated_lines_exact_and_nearly(spark):
    long = " ".join(words(1, 300))
    near = long.replace(words(1, 300)[150], "changed", 1)
    rows = [(1, f"{long}\nonly here one two"), (2, f"x y\n{near}"), (3, f"{long.upper()}!\nother line of words"),
            (4, "some quite different line\nx y"), (5, None), (6, "")]
    got = {r["doc_id"]: r["removed"] for r in line_dedup.drop_repeated_lines(documents(spark, rows)).collect()}
    assert got[1] == got[4] == got[5] == got[6] == [] and got[3] == [0]
    assert got[2] in ([], [1])  # near lines meet only if their SimHashes do
    assert line_dedup.drop_repeated_lines(documents(spark, odd_rows())).count() == len({i for i, _ in odd_rows()})


def test_targets_out_of_reach_end_early_with_the_closest_rates(spark):
    rows = spark.createDataFrame([(i, 10.0, [0.2, 0.8] if i % 2 else [0.9, 0.1]) for i in range(100)],
                                 "doc_id bigint, tokens double, domains array<double>")
    # At rates of 1 or more the first domain keeps 0.55 of the tokens; the closest rates lift only the second kind.
    got = {r["doc_id"] % 2: r["rate"] for r in mixing.fit_rates(rows, [0.55, 0.85], floor=1.0).collect()}
    best = 1 + (0.8 * 0.4) / (0.2 ** 2 + 0.8 ** 2) / 0.5
    assert got[0] == 1.0 and abs(got[1] - best) < 0.01
