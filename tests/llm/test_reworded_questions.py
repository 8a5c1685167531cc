"""Questions asked again with other names and numbers; all questions are made up."""

import random

import pytest
from corpora import words
from test_corpus import leaks

QUESTIONS = [
    "{a} has {x} apples. She buys {y} more. {a} then gives {x} apples to her friend {b}. How many are left for {a} now?",
    "{a} walks {x} km to school. {b} walks {y} km with {a} and then takes the bus. Who of them walks further in a week?",
    "On the market {a} sells {x} jars of honey, and {b} sells {y} jars. {b} pays for the stall. What does each of them earn?",
]


def ask(question, names, numbers):
    return question.format(a=names[0], b=names[1], x=numbers[0], y=numbers[1])


def test_other_names_are_found_wherever_they_stand(spark):
    rng, names = random.Random(3), ["Carla", "David", "Emil", "Frida", "Gustav", "Hanna"]
    items = [(i, ask(q, ("Anna", "Bert"), (12, 5))) for i, q in enumerate(QUESTIONS)]
    rows, expected = [], set()
    for n in range(20):
        for i, q in enumerate(QUESTIONS):
            text = ask(q, rng.sample(names, 2), rng.sample(range(20, 99), 2))
            rows.append((10 * n + i, " ".join(words(n, n)) + ". " + text + " Then more. " + " ".join(words(i, 30))))
            expected.add((10 * n + i, i))
    got = leaks(spark, rows, items)
    assert set(got) == expected and all(changed for _, changed in got.values())


@pytest.mark.parametrize("change, found", [(str.lower, True), (str, True), (lambda t: t.replace("12", "31", 1), False)])
def test_copies_in_lower_case_and_torn_values(spark, change, found):
    question = ask("Anna has {x} big red apples, {x} old green pears and {x} ripe plums in {x} baskets", ("", ""), (12, 5))
    assert bool(leaks(spark, [(1, change(question))], [(1, question)])) == found


def test_tables_of_numbers_match_only_with_their_numbers(spark):
    numbers = lambda seed: " ".join(str(random.Random(seed + i).randrange(1000)) for i in range(40))
    got = leaks(spark, [(n, numbers(100 * n)) for n in range(6)], [(1, numbers(300))])
    assert set(got) == {(3, 1)}
