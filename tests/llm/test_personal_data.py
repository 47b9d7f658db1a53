"""Personal data. All addresses, numbers and texts are made up for the test."""

import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm.personal_data import KINDS, LABELS, Field, examples, features, find_personal_data, likelihood, patterned, train

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, text):
    digits = [int(c) for c in re.findall("[0-9]", text)]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def plain(text):
    return [(i, *m.span()) for i, (kind, pattern) in enumerate(PLAIN.items()) for m in re.finditer(pattern, text) if passes(kind, m.group())]


@pytest.fixture(scope="module")
def field():
    return train(examples())


def test_patterns_match_plain_expressions():
    rng = random.Random(4)
    parts = ["a", "b.c", "@", "@x.y", "_", "-", ".", " ", "  ", "+", "+1", "(", ")", "255", "256", "00017", "1.2.3.4", "4", "é", "\n", "4000 0000 0000 0002", "4000000000000002"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 14)))
        assert patterned(text) == plain(text), text


def test_long_runs_take_little_time():
    for part in ("a", "1", "1.", "@", "a@", "+1 ", "1 ", "@a.b"):
        patterned(part * 300_000)


def random_field(rng, words):
    rows = {f: i for i, f in enumerate(sorted({f for of in features(words) for f in of}))}
    return Field(rows, *(rng.normal(size=size) for size in ((len(rows), len(LABELS)), (len(LABELS),) * 2, len(LABELS))))


def test_viterbi_finds_the_best_of_all_labellings():
    rng = np.random.default_rng(1)
    words = ["1.2", "a@b", "(555)", "77"]
    own = random_field(rng, words)
    many = [words[:n] for n in (2, 0, 4, 1, 3, 4)]

    def score(words, labels):
        return own.starts[labels[0]] + sum(own.scores(words)[i, k] for i, k in enumerate(labels)) + sum(own.follows[a, b] for a, b in zip(labels, labels[1:]))

    for words, got in zip(many, own.label(many)):
        if words:
            assert tuple(got) == max(itertools.product(range(len(LABELS)), repeat=len(words)), key=lambda labels: score(words, labels))
        else:
            assert len(got) == 0
    assert own.label([]) == [] and len(own.label([[]])[0]) == 0


def test_slopes_match_small_steps():
    rng = np.random.default_rng(2)
    words, labels = ["1.2", "a@b", "77"], [0, 3, 4]
    own = random_field(rng, words)
    rows = [np.array([own.rows[f] for f in of]) for of in features(words)]
    value, by_word, follows, starts = likelihood(own, rows, labels)
    assert value < 0
    for table, slope, at in ((own.follows, follows, (3, 4)), (own.follows, follows, (0, 1)), (own.starts, starts, (2,))):
        table[at] += 1e-5
        assert abs((likelihood(own, rows, labels)[0] - value) / 1e-5 - slope[at]) < 1e-3
        table[at] -= 1e-5


def test_unseen_data_is_found_and_other_numbers_are_left(field):
    rng = random.Random(9)

    def filled(form):
        return re.sub("[0a]", lambda m: str(rng.randint(1, 9)) if m.group() == "0" else rng.choice("bcdfgh"), form)

    forms = {"phone": ["(000) 000-0000", "000-000-0000", "+0 (000) 000-0000"], "card": ["0000000000000000", "0000 0000 0000 0000"],
             "ip": ["10.10.0.00", "100.10.00.0", "1.00.100.00:0000"], "email": ["aaaa.00@aaaaa.aaa", "aaé@aaaa.aaa", "aaaaaa@aaaaaa"]}
    right = total = 0
    for kind, own in forms.items():
        for form in own * 40:
            text = filled(form)
            words = text.split()
            labels = field.label([words])[0]
            right += list(labels) == [1 + 2 * KINDS.index(kind) + (i > 0) for i in range(len(words))]
            total += 1
    assert right / total > 0.9
    others = ["0.0", "0000", "0.0.", "00:00", "0000-10-00", "$0,000.00", "aaa00", "00%", "0a0a00aa0a00a0aa00a0a0aa", "000", "0"]
    wrong = sum(field.label([[filled(form)]])[0].any() for form in others * 40)
    assert wrong / (40 * len(others)) < 0.03


def test_texts(spark, field):
    cases = {
        None: ([], []),
        "": ([], []),
        "no numbers here. None": ([], []),
        "é𝄞 call +1 (482) 555-7163!! or (482) 555-7163%%%": ([("phone", 8, 25)], [("phone", 31, 45)]),
        "4000000000000002 x 4000000000000003": ([("card", 0, 16)], [("card", 19, 35)]),
        "a.1@b.example 1.2.3.4, Version 2.0.": ([("email", 0, 13), ("ip", 14, 21)], []),
        "word " * 400_000 + "1.2.3.4": ([("ip", 2_000_000, 2_000_007)], []),
        "1" * 1_000_000: ([], []),
    }
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(cases)] * 2, "text string, patterned int")
    got = rows.withColumn("found", find_personal_data(F.col("text"), field)).collect()
    assert len(got) == 2 * len(cases)
    for r in got:
        assert tuple([tuple(x) for x in own] for own in r.found) == cases[r.text], r.text and r.text[:60]
    assert rows.limit(0).select(find_personal_data(F.col("text"), field)).count() == 0
