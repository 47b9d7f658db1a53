"""Groups of near-duplicates against a comparison of all pairs. All texts are made up."""

import random

import numpy as np

from candlewick.llm.near_duplicates import (
    GRAM_GROUPS, band_keys, inverse_frequencies, near_duplicates, one_of_each, rarest_grams, weighted_grams, weighted_jaccard)

SCHEMA = "doc_id long, text string, node string, row_key int"


def corpus():
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(900)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    texts = [None, "", "", "!!", "??", "one two", "One, two!", "one three", "word " * 100_000]
    for size in (40, 1, 90, 3, 2, 2, 2, 2):
        base = prose(rng.choice([60, 200, 500]))
        for _ in range(size):
            own = list(base)
            for _ in range(rng.randint(0, max(1, len(own) // 40))):
                own[rng.randrange(len(own))] = rng.choice(words)
            texts.append(" ".join(own))
    chain = prose(300)
    for _ in range(12):
        chain = chain[12:] + prose(12)
        texts.append(" ".join(chain))
    return texts + [" ".join(prose(80)) for _ in range(100)]


def test_groups_equal_those_of_all_pairs(spark):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, texts[20], "", 1), (3, "!!", "clash", 1)], SCHEMA)
    idf = inverse_frequencies(docs)
    grams = [weighted_grams(t, idf) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and ((texts[i] or "") == (texts[j] or "") or weighted_jaccard(grams[i], grams[j]) >= 0.8):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates(docs).collect()
    assert len(rows) == len(texts) + 2
    assert {r.doc_id: r.class_id for r in rows if r.doc_id is not None} == dict(enumerate(group))
    assert [r.class_id for r in rows if r.doc_id is None] == [group[20]]
    kept = one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


def test_bands_agree_as_often_as_the_similarity_says():
    rng = np.random.default_rng(1)
    agree = want = 0
    for _ in range(300):
        grams = np.unique(rng.integers(0, 1 << 63, 200, np.uint64))
        weights = rng.uniform(1, 9, len(grams)).astype(np.float32)
        a, b = (grams[:-20], weights[:-20]), (grams[20:], weights[20:])
        want += weighted_jaccard(a, b) ** 4 / 300
        agree += (band_keys(*a) == band_keys(*b)).mean() / 300
    assert abs(agree - want) < 0.03


def test_rarest_sequences_rule_out_no_text_that_is_alike():
    rng = np.random.default_rng(2)
    alike = ruled_out = 0
    frequencies = np.empty(GRAM_GROUPS, np.int64)
    for _ in range(2000):
        grams = np.unique(rng.integers(0, 1 << 63, 60, np.uint64))
        weights = rng.uniform(1, 9, len(grams)).astype(np.float32)
        cut, end = rng.integers(0, 10, 2)
        frequencies[:] = 1
        frequencies[grams[cut:len(grams) - end] % np.uint64(GRAM_GROUPS)] = rng.integers(1, 9, len(grams) - cut - end)
        a, b = (grams[cut:], weights[cut:]), (grams[:len(grams) - end], weights[:len(grams) - end])
        (keys_a, left_a, all_a), (keys_b, left_b, all_b) = (rarest_grams(*t, frequencies, 0.8) for t in (a, b))
        _, in_a, in_b = np.intersect1d(keys_a, keys_b, return_indices=True)
        candidate = (np.minimum(left_a[in_a], left_b[in_b]) >= 0.8 / 1.8 * (all_a + all_b) * (1 - 1e-6)).any()
        if weighted_jaccard(a, b) >= 0.8:
            alike += 1
            assert candidate
        ruled_out += not candidate
    assert alike > 500 and ruled_out > 100


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    assert one_of_each(spark.createDataFrame([], SCHEMA)).count() == 0
