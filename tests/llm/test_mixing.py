import re
from collections import defaultdict

import pytest

from candlewick.llm.mixing import plan_mix, source_targets, take_mix, word_count

SCHEMA = "doc_id long, text string, source string, size string"


def water_filled(sizes, weights, share, most):
    """Share by weight, hand out again what is above a source's limit, until nothing is."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, rest = {}, set(names), share * sum(sizes.values())
    while free:
        level = rest / sum(weight[s] for s in free)
        full = {s for s in free if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in free}
        target |= {s: most * sizes[s] for s in full}
        rest -= sum(target[s] for s in full)
        free -= full
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 100, "c": 100}, {"a": 5, "B": 1000, None: 70, "é": 0, "z": 3, "zz": 900}, {"one": 7}, {"none": 0},
    {"a": 10_000, **{f"s{i}": i * i for i in range(30)}}])
def test_targets_match_repeated_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(table, (3, 1, 2), 1.5, 2.0).collect()}
    assert got == pytest.approx(water_filled(sizes, (3, 1, 2), 1.5, 2.0))


def test_words_are_counted_between_six_space_characters(spark):
    texts = [None, "", " \t\n", "one", " a b c  d\x0be\x1cf ", "é\r\nü" * 20_000]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select("text", word_count("text").alias("n")).collect()
    assert [r.n for r in rows] == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]


def test_taken_words_come_near_the_targets(spark):
    docs = [(i, "word " * (i % 50), None if i % 3 == 0 else f"s{i % 7}", "clash") for i in range(12_000)] + [(None, None, "s1", "")] * 2
    planned = plan_mix(spark.createDataFrame(docs, SCHEMA), (3, 1, 2), 1.5, 2.0)
    rows = planned.collect()
    assert planned.columns == ["doc_id", "text", "source", "size", "mix"] and len(rows) == len(docs)
    taken, target, own = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert 0 <= r.mix.copies <= 2 and r.mix.size == len((r.text or "").split())
        taken[r.source] += r.mix.size * r.mix.copies
        own[r.source] += r.mix.size
        target[r.source] = r.mix.target
    assert target == pytest.approx(water_filled(own, (3, 1, 2), 1.5, 2.0))
    for source, words in taken.items():
        assert words == pytest.approx(target[source], rel=0.08)
    copies = lambda found: sorted((r.doc_id or -1, r.mix.copies) for r in found)
    assert copies(rows) == copies(plan_mix(spark.createDataFrame(docs, SCHEMA).repartition(7), (3, 1, 2), 1.5, 2.0).collect())
    mixed = take_mix(planned)
    assert mixed.columns == ["doc_id", "text", "source", "size"]
    assert mixed.count() == sum(r.mix.copies for r in rows)


def test_empty_table(spark):
    assert take_mix(plan_mix(spark.createDataFrame([], SCHEMA), (1,))).count() == 0
