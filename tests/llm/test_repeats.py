"""Repeated passages against a search over every byte position. All texts are made up."""

import hashlib
import random

import pytest

from candlewick.llm.repeats import remove_repeats

SCHEMA = "doc_id long, text string, core string"


def plain(texts, length):
    places = {}
    data = [(t or "").encode() for t in texts]
    for i, text in enumerate(data):
        for p in range(len(text) - length + 1):
            places.setdefault(text[p:p + length], []).append((i, p))
    gone = [bytearray(len(t)) for t in data]
    for found in places.values():
        if len(found) > 1:
            for i, p in found:
                gone[i][p:p + length] = b"\1" * length
    return [(len(t), sum(g), sum(1 for k in range(len(g)) if g[k] and not (k and g[k - 1])),
             hashlib.sha256(bytes(b for b, x in zip(t, g) if not x)).hexdigest()) for t, g in zip(data, gone)]


def corpus(seed):
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 9))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage, base = prose(60), prose(200)
    texts = [None, "", "short", "x" * 700, "ab" * 300, base, base, passage]
    for _ in range(25):
        texts.append(prose(rng.randint(0, 60)) + passage[rng.randint(0, 80):rng.randint(150, 400)] + prose(20))
        edited = base.split()
        for _ in range(rng.randint(1, 6)):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        texts.append(" ".join(edited))
    return texts


@pytest.mark.parametrize("length", [60, 200])
def test_every_repeated_byte_is_removed(spark, length):
    texts = corpus(length)
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
            for r in remove_repeats(docs, length).collect()}
    assert [rows[i] for i in range(len(texts))] == plain(texts, length)


def test_repeated_rows_null_ids_and_shared_ids(spark):
    a, b = "".join(map(str, range(200))), "".join(chr(97 + i * i % 26) + str(i) for i in range(150))
    docs = spark.createDataFrame([(1, a, ""), (1, a, ""), (None, b, ""), (1, b + "end", ""), (2, a[::-1], "")], SCHEMA)
    rows = sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in remove_repeats(docs).collect())
    assert rows == [(0, len(b), len(b)), (1, len(a), len(a)), (1, len(a), len(a)), (1, len(b) + 3, len(b)), (2, len(a), 0)]


def test_empty_table_and_short_length(spark):
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        remove_repeats(spark.createDataFrame([], SCHEMA), 20)
