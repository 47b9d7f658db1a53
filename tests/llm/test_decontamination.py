"""Copies of test items planted in made-up texts."""

import random

import numpy as np

from candlewick.llm.decontamination import alignment_score, find_copies, without_copies

DOCS, ITEMS = "doc_id long, text string, item_id string, copy int", "item_id long, text string"


def plain_score(a, b):
    best, rows = 0, [[0] * (len(a) + 1) for _ in range(len(b) + 1)]
    for i, y in enumerate(b, 1):
        for j, x in enumerate(a, 1):
            rows[i][j] = max(0, rows[i - 1][j - 1] + (1 if x == y else -1), rows[i - 1][j] - 1, rows[i][j - 1] - 1)
            best = max(best, rows[i][j])
    return best


def test_alignment_equals_the_plain_table():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ([rng.randrange(4) for _ in range(rng.randint(1, 25))] for _ in range(2))
        assert alignment_score(np.array(a, np.uint64), np.array(b, np.uint64)) == plain_score(a, b)


def test_exact_and_edited_copies_are_found_and_clean_texts_stay(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghiké") for _ in range(rng.randint(2, 8))) for _ in range(2000)]
    prose = lambda n: [rng.choice(words) for _ in range(n)]
    items = [prose(rng.randint(15, 50)) for _ in range(40)]
    common = prose(12)
    items[0] = common + prose(20)
    docs, want = [], set()
    for i in range(400):
        text = prose(rng.choice([0, 3, 100, 600]))
        if i % 2:
            text += common
        if i % 4 == 0:
            item = rng.randrange(40)
            copy = list(items[item])
            for _ in range(rng.randint(0, len(copy) // 10)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            at = rng.randint(0, len(text))
            text[at:at] = copy
            want.add((i, item))
        joined = " ".join(text)
        docs.append((i, joined.upper() if i % 8 == 0 else joined.replace(" ", ", ", 5), "clash", 1))
    docs += [(None, " ".join(items[5] * 3), None, None), (None, "clean", None, None), (7, None, None, None), docs[4], docs[4]]
    docs_df = spark.createDataFrame(docs, DOCS)
    items_df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(90, "too short"), (91, None), (3, " ".join(items[3]))], ITEMS)
    found = find_copies(docs_df, items_df).collect()
    assert {(r.doc_id, r.item_id) for r in found} == want | {(None, 5)} and len(found) == len(want) + 1
    kept = without_copies(docs_df, items_df)
    assert kept.columns == docs_df.columns
    dirty = {i for i, _ in want}
    left = [(r.doc_id, r.text) for r in kept.collect()]
    assert sorted(left, key=str) == sorted([d[:2] for d in docs if d[0] not in dirty and not (d[0] is None and d[1] != "clean")], key=str)


def test_copies_are_found_wherever_their_edits_are(spark):
    """Made-up items, edited at equal distances so that no long run of words is left."""
    items = [[f"w{i}x{k}" for k in range(n)] for i, n in enumerate((5, 16, 24, 37, 60))]
    replace = lambda item, n: ["new" if k % n == n - 1 else w for k, w in enumerate(item)]
    drop = lambda item, n: [w for k, w in enumerate(item) if k % n != n - 1]
    add = lambda item, n: [x for k, w in enumerate(item) for x in ([w, "new"] if k % n == n - 1 else [w])]
    docs = [["some", "words"] * 9 + edit(item, n) + ["and", "more"] * 9
            for item in items for edit in (replace, drop, add) for n in (2, 3, 4, 5, 6)]
    score = lambda text, item: plain_score(text, item) / len(item)
    want = {(d, i): score(text, item) for d, text in enumerate(docs) for i, item in enumerate(items) if score(text, item) >= 0.5}
    found = find_copies(spark.createDataFrame([(d, " ".join(t), "", 1) for d, t in enumerate(docs)], DOCS),
                        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], ITEMS)).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in found} == want
    assert {d % 15 for d, i in want if i == 4} >= {2, 4, 11}


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b c d e f", "", 1)], DOCS), spark.createDataFrame([(1, "a b c d e f")], ITEMS)
    assert find_copies(docs, items).count() == 1
    assert find_copies(docs.limit(0), items).count() == 0
    assert find_copies(docs, items.limit(0)).count() == 0
