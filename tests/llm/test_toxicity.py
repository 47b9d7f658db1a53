"""A made-up corpus in which a few invented words mark a category."""

import random

from pyspark.sql import functions as F

from candlewick.llm import toxicity
from candlewick.llm.toxicity import score_toxicity, train_chain

SCHEMA = "doc_id long, text string, junk int, toxic int, scores string"


def rows(count, first=0):
    rng = random.Random(first)
    words = ["".join(rng.choice("abcdefgé") for _ in range(rng.randint(2, 8))) for _ in range(800)]
    for i in range(first, first + count):
        junk = rng.random() < 0.3
        toxic = rng.random() < (0.5 if junk else 0.1)
        text = [rng.choice(words) for _ in range(rng.choice([5, 80, 900]))]
        text += junk * ["zzclick"] + toxic * [f"grumpf{rng.choice(words)}", "Blarg!"]
        rng.shuffle(text)
        yield i, " ".join(text), int(junk), int(toxic), "clash"


def test_held_out_rows_are_judged_rightly(spark):
    labelled = [*rows(900), (None, None, 0, 0, None), (5000, "unlabelled", None, 1, None)]
    chain = train_chain(spark.createDataFrame(labelled, SCHEMA), ["junk", "toxic"])
    assert [len(link.earlier) for link in chain] == [0, 1]
    held_out = spark.createDataFrame([*rows(300, first=10_000), (None, None, 0, 0, None), (None, "", 0, 0, None)], SCHEMA)
    scored = score_toxicity(held_out, chain)
    assert scored.columns == held_out.columns and scored.count() == 302
    for category in ("junk", "toxic"):
        assert scored.where(F.col(category).cast("boolean") == F.col(f"scores.{category}")).count() >= 0.97 * 302


def test_thousands_of_labelled_rows_are_all_used(spark, monkeypatch):
    used, fit = [], toxicity.fit_link
    monkeypatch.setattr(toxicity, "fit_link", lambda category, terms, *rest: used.append(len(terms)) or fit(category, terms, *rest))
    labelled = spark.range(7000).selectExpr("id as doc_id", "concat('word', id % 50) as text", "int(id % 50 = 7) as toxic")
    train_chain(labelled, ["toxic"])
    assert max(used) == 7000


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    chain = train_chain(empty, ["toxic"])
    assert score_toxicity(empty, chain).count() == 0
    assert not score_toxicity(spark.createDataFrame([(1, "any text", 0, 0, "")], SCHEMA), chain).first().scores.toxic
