"""Periodic runs against a search that tries every period at every place. All texts are made up for the test."""

import random

from pyspark.sql import functions as F

from candlewick.llm.periodic_runs import find_runs, runs_of


def plain(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            begin = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i - begin + q >= max(6, 4 * q):
                found.setdefault((begin, i - begin + q), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def texts():
    rng = random.Random(5)
    for _ in range(250):
        words = [rng.choice("abcdefghijkl"[:rng.choice((1, 2, 3, 12))]) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(0, 3)):
            root = [rng.choice("abcxyz") for _ in range(rng.choice((1, 2, 3, 7, 8, 9, 10, 15, 16, 17, 18, 31, 33, 64, 70)))]
            at = rng.randint(0, len(words))
            words[at:at] = (root * 7)[:int(len(root) * rng.uniform(3, 6))]
        yield words
    yield [str(i % 1000) for i in range(4500)]
    yield ["a"] * 30_000
    yield []


def test_runs_match_the_plain_search():
    made = [[w.encode() for w in words] for words in texts()]
    assert runs_of(made[:-2]) == [plain(words) for words in made[:-2]]
    assert runs_of(made[-2:]) == [[(0, 30_000, 1)], []]
    assert runs_of([]) == []


def test_texts_and_what_is_left(spark):
    cases = {
        None: ([], ""),
        "": ([], ""),
        " \t\n": ([], ""),
        "one  two\x0bthree four": ([], "one two three four"),
        "x a b a b a b a b a y": ([(1, 9, 2)], "x a b y"),
        "la la la la la": ([], "la la la la la"),
        "é\n" * 6: ([(0, 6, 1)], "é"),
        "word " * 1_500_000: ([(0, 1_500_000, 1)], "word"),
    }
    rows = spark.createDataFrame([(t, i) for i, t in enumerate(cases)] * 2, "text string, runs int")
    got = rows.withColumn("found", find_runs(F.col("text"))).collect()
    assert len(got) == 2 * len(cases)
    for r in got:
        assert ([tuple(x) for x in r.found.runs], r.found.collapsed) == cases[r.text]
    assert rows.limit(0).select(find_runs(F.col("text"))).count() == 0
