"""The outcome of each stage of the corpus pipeline. All texts and labels are made up for the test."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

CLASHING = {"scores": "s", "mix": "m", "place": "p", "shard": "h", "Slot": "l", "row": "r", "copy": "c"}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 9))) for _ in range(3000)]

    def text(n=60):
        return " ".join(rng.choices(words, k=n))

    rows = {i: text() for i in range(400)}
    rows |= {i: f"{text(20)} vile {text(20)} wretched {text(10)}" for i in range(400, 500)}
    item = text(30)
    rows |= {500: rows[0], 501: f"{rows[1]} end", 502: f"{text(30)} {item} {text(30)}", 503: None, 504: "", 505: text(40_000)}
    folder = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, 1, int(400 <= i < 500)) for i in range(500) if i % 2]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = [(i, t, "en", ["a", "b", None][i % 3], len(t or ""), *CLASHING.values()) for i, t in rows.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"{c} string" for c in CLASHING)
    spark.createDataFrame(docs, schema).write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def applied(spark, corpus, stage):
    docs = spark.read.parquet(f"{corpus[0]}/documents.parquet")
    result = stage(spark, docs, corpus[0])
    found = result.collect()
    assert result.columns[:len(docs.columns)] == docs.columns
    assert all(r[column] == value for r in found for column, value in CLASHING.items())
    assert all(r.text == corpus[1][r.doc_id] for r in found)
    return found


def test_toxic_documents_go(spark, corpus):
    kept = {r.doc_id for r in applied(spark, corpus, pipeline.drop_toxic)}
    assert len(kept & set(range(400, 500))) <= 5 and len(kept & set(range(400))) >= 395


def test_one_of_near_duplicates_stays(spark, corpus):
    found = Counter(r.doc_id for r in applied(spark, corpus, pipeline.drop_near_duplicates))
    assert set(corpus[1]) - set(found) == {500, 501, 504} and set(found.values()) == {1}


def test_benchmark_copies_go(spark, corpus):
    assert set(corpus[1]) - {r.doc_id for r in applied(spark, corpus, pipeline.drop_benchmark_copies)} == {502}


def test_sources_are_mixed(spark, corpus):
    taken = Counter(r.doc_id for r in applied(spark, corpus, pipeline.mix_sources))
    assert max(taken.values()) == 2 and {i % 3 for i in taken} == {0, 1, 2}


def test_shards_have_slots_without_gaps(spark, corpus):
    shards = {}
    for r in applied(spark, corpus, pipeline.assign_shards):
        shards.setdefault(r.shard_2, []).append(r.slot_2)
    assert sum(map(len, shards.values())) == len(corpus[1]) and set(shards) <= set(range(8))
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())


def test_the_whole_pipeline(spark, corpus):
    found = pipeline.run(spark, corpus[0]).collect()
    kept = {r.doc_id for r in found}
    assert not kept & {500, 501, 502, 504} and len(kept & set(range(400, 500))) <= 5
    assert all(r[column] == value for r in found for column, value in CLASHING.items())
