"""Phrases against counting all of them in Python. All texts are made up for the test."""

import random
import re
from collections import Counter, defaultdict

import candlewick.llm.phrases as phrases


def plain(rows, most):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    result = set()
    for lang, count in counts.items():
        covered = {part for gram, a in count.items() if len(gram) > 2 and a >= 30
                   for size in range(2, len(gram)) for i in range(len(gram) - size + 1)
                   if 100 * a >= 80 * count[part := gram[i:i + size]]}
        found = []
        for gram, a in count.items():
            if len(gram) > 1 and a >= 30 and gram not in covered:
                score, k = min((2_000_000 * a // (count[gram[:k]] + count[gram[k:]]), k) for k in range(1, len(gram)))
                found.append((-score, -a, " ".join(gram).encode(), count[gram[:k]], count[gram[k:]]))
        result |= {(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:most], 1)}
    return result


def corpus():
    rng = random.Random(7)
    rows = [(None, None), ("en", None), ("en", ""), ("de", " .,\n\t"), ("xx", "too few")]
    for lang in ("en", "de", None, "und", "é"):
        names = ["".join(rng.choices("abÄé\x00𝄞", k=rng.randint(1, 3))) for _ in range(60)]
        fixed = [[rng.choice(names) + "x" for _ in range(rng.randint(2, 6))] for _ in range(25)]
        for _ in range(150):
            words = []
            for _ in range(rng.randint(0, 60)):
                words += rng.choice(fixed) if rng.random() < 0.4 else [rng.choice(names)]
            rows.append((lang, "".join(w + rng.choice([" ", " ", " ", "  ", "\t", " ", " ", ". ", "\n"]) for w in words)))
    rows += [("en", "Same line, same Line\x0bsame\xa0line same line. ")] * 40
    rows.append(("en", "la la la la " * 100_000))
    return rows


def test_matches_plain_counts_at_every_step_size(spark, monkeypatch):
    rows = corpus()
    docs = spark.createDataFrame([(*r, "other") for r in rows], "lang string, text string, n string")
    for most, opened, together in ((10_000, 4, 2_000_000), (20, 1, 500), (5, 4, 3000)):
        monkeypatch.setattr(phrases, "OPENED", opened)
        monkeypatch.setattr(phrases, "SPLIT_BYTES", together)
        monkeypatch.setattr(phrases, "TOGETHER", together)
        got = [tuple(r) for r in phrases.find_phrases(docs, most).collect()]
        assert len(got) == len(set(got))
        assert set(got) == plain(rows, most)


def test_empty_table(spark):
    assert phrases.find_phrases(spark.createDataFrame([], "lang string, text string"), 10).collect() == []
