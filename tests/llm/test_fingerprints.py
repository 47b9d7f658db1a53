import random

from pyspark.sql import functions as F

from candlewick.llm.fingerprints import changed_paragraphs, changes, compare_versions, difference, paragraph_digests, sketch


def test_small_tables_recover_few_changes_and_larger_ones_the_rest():
    rng = random.Random(2)
    both, old, new = ([{rng.getrandbits(64) for _ in range(n * times // 2)} for n in (0, 1, 3, 10, 100, 5000)] for times in (9, 2, 1))
    old, new = [a | b for a, b in zip(both, old)], [a | b for a, b in zip(both, new)]
    rows, digests, signs = changes(old, new)
    expected = {(i, d, 1 if d in a else -1) for i, (a, b) in enumerate(zip(old, new)) for d in a ^ b}
    assert len(rows) == len(expected) and {*zip(rows.tolist(), digests.tolist(), signs.tolist())} == expected
    whole = difference(sketch(old), sketch(new))[3]
    assert whole[0] and whole[1] and not whole[-1]
    assert [len(x) for x in changes([], [])] == [0, 0, 0]


def test_versions_of_texts(spark):
    base = [f"Paragraph {i} of this text" for i in range(400)]
    cases = {
        "same": ("\n".join(base), "\n".join(base), 1.0, 0, 0),
        "one changed": ("\n".join(base), "\n".join(["new", *base[1:]]), 399 / 401, 1, 1),
        "other": ("\n".join(base), "Something else. Entirely", 0.0, 400, 2),
        "null": (None, "", 1.0, 0, 0),
        "from nothing": (None, "a\n\nb\na", 0.0, 0, 2),
        "long": ("word " * 300_000, "word " * 300_000 + "\nend", 0.5, 0, 1),
    }
    rows = spark.createDataFrame([(k, a, b) for k, (a, b, *_) in cases.items()] * 2, "name string, a string, b string")
    got = rows.withColumn("v", compare_versions(F.col("a"), F.col("b"), F.col("a"))).withColumn("c", changed_paragraphs(F.col("a"), F.col("b"))).collect()
    assert len(got) == 2 * len(cases)
    for r in got:
        a, b, likeness, removed, added = cases[r.name]
        assert (r.v.others[0].likeness, len(r.c.removed), len(r.c.added)) == (likeness, removed, added)
        assert r.v.others[1] == (r.v.fingerprint, 1.0)
        assert (r.v.fingerprint == r.v.others[0].fingerprint) == (paragraph_digests(a) == paragraph_digests(b))


def test_half_edited_texts_without_full_stops_stay_alike():
    rng = random.Random(3)
    for end in ("!! ", "%%% ", "? ", " ", ""):
        first, second, other = ("".join("".join(rng.choices("abcdefgé", k=6)) + (end if i % 9 == 8 else end and " ") for i in range(150)) for _ in range(3))
        old, new = paragraph_digests(first + second), paragraph_digests(first + other)
        assert len(old & new) / len(old | new) > 0.2


def test_empty_table(spark):
    assert spark.createDataFrame([], "a string").select(compare_versions(F.col("a"), F.col("a")), changed_paragraphs(F.col("a"), F.col("a"))).count() == 0
