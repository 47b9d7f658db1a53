"""Columns that the corpus jobs derive from their operators, against plain Python. All texts,
credentials and sources are made up for the test."""

import hashlib
import os
import random
import re
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from candlewick.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text):
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Rows of (doc_id, text, source), and the folder of their table."""
    rng = random.Random(5)
    words = ["night", "rain", "é", "𝄞 clef", "a b", "x\ty", "\r\n", "token", "= 'AbC/123+xyz_99'", "API_KEY: zzzzzzzzzzzz",
             "Secret=short", "password\":\"" + "p" * 12, "AKIA" + "Q7" * 7, "AKIA" + "Q" * 13, "AKIAAKIA" + "Z" * 20,
             "deadbeef" * 2, "0" * 15, "token=" + "0123456789abcdef" * 2, "passwd : passwd=" + "k" * 14, "toKen=ſecret=aaaaaaaaaaaaa"]
    prose = ["".join(rng.choice(words) + rng.choice([" ", "  ", "\n", ","]) for _ in range(rng.randint(0, 40))) for _ in range(120)]
    texts = [None, "", " \t", "end", prose[0], prose[0], *prose, "long " * 30000]
    sources = ["b.org", "a.org", None, "é.org", "\U0001F600", "￮", "none.org"]
    rows = [(7 * i - 20, text, sources[min(rng.randrange(12), 5)]) for i, text in enumerate(texts)]
    rows.append((10**12, None, "none.org"))
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5).write.parquet(f"{folder}/documents.parquet")
    return rows, folder


def by_id(frame):
    rows = frame.collect()
    found = {r.doc_id: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_repeated_passage_columns(spark, corpus):
    rows, folder = corpus
    data = {doc_id: (text or "").encode() for doc_id, text, _ in rows}
    count = Counter(t[i:i + 200] for t in data.values() for i in range(len(t) - 199))
    got = by_id(jobs.repeated_passages(spark, folder))
    assert got.keys() == data.keys()
    for doc_id, text in data.items():
        gone, until = bytearray(len(text)), 0
        for i in range(len(text) - 199):
            if count[text[i:i + 200]] > 1:
                begin, until = max(i, until), i + 200
                gone[begin:until] = b"\1" * (until - begin)
        runs = len(re.findall(b"\1+", gone))
        assert tuple(got[doc_id]) == (doc_id, len(text), sum(gone), runs, sha(bytes(b for b, g in zip(text, gone) if not g)))


def test_source_mix_columns(spark, corpus):
    rows, folder = corpus
    sizes = {doc_id: len(WORD.findall(text or "")) for doc_id, text, _ in rows}
    whole, longest = Counter(), Counter()
    for doc_id, _, source in rows:
        whole[source] += sizes[doc_id]
        longest[source] = max(longest[source], sizes[doc_id])
    names = sorted(whole, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    # Share out what is left by weight, again and again, until no source is above its limit.
    target, open_names = {}, set(names)
    while open_names:
        left = 1.5 * sum(whole.values()) - sum(target.values())
        part = {s: left * weight[s] / sum(weight[o] for o in open_names) for s in open_names}
        above = {s for s in open_names if part[s] >= 2 * whole[s]}
        target |= {s: 2.0 * whole[s] for s in above} if above else part
        open_names -= above or open_names

    got, taken = by_id(jobs.mixed_sources(spark, folder)), Counter()
    assert got.keys() == sizes.keys()
    for doc_id, _, source in rows:
        r = got[doc_id]
        assert (r["size"], r.source_size) == (sizes[doc_id], whole[source])
        assert r.target == pytest.approx(target[source])
        assert r.taken == 0 or r.taken % r["size"] == 0 and r.taken <= 2 * r["size"]
        taken[source] += r.taken
    for source in names:
        assert abs(taken[source] - target[source]) <= max(0.35 * target[source], longest[source])
    assert {i: tuple(r) for i, r in got.items()} == {i: tuple(r) for i, r in by_id(jobs.mixed_sources(spark, folder)).items()}


def test_shard_columns(spark, corpus):
    rows, folder = corpus
    got, slots = by_id(jobs.document_shards(spark, folder)), defaultdict(list)
    assert got.keys() == {r[0] for r in rows}
    for doc_id, text, _ in rows:
        r, data = got[doc_id], (text or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(data) + 1, zlib.crc32(data), "key")
        assert 0 <= r.shard < 8 and r.grown_shard in (r.shard, 8)
        slots[r.shard].append(r.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def plain_secrets(text):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
    kinds = [("assign", assign, 2, 12), ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16)]
    found = [(m.start(), order, m.end(), kind) for order, (kind, pattern, group, least) in enumerate(kinds)
             for m in pattern.finditer(text) if len(m[group]) >= least]
    return [f"{kind}:{start}:{end}" for start, _, end, kind in sorted(found)]


def test_secret_columns(spark, corpus):
    rows, folder = corpus
    got = by_id(jobs.document_secrets(spark, folder))
    assert got.keys() == {r[0] for r in rows}
    for doc_id, text, _ in rows:
        r, base = got[doc_id], plain_secrets(text or "")
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(k) for s in base) for k in ("assign", "access", "hex"))
        assert r.base_sha256 == sha(",".join(base))
        assert [s for s in r.spans.split(",") if s and not s.startswith("live")] == base


def test_token_columns(spark, corpus):
    rows, folder = corpus
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER))
    got, start = by_id(jobs.document_tokens(spark, folder)), 0
    assert got.keys() == {r[0] for r in rows}
    for doc_id, text, _ in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert tuple(got[doc_id]) == (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        start += len(ids)


def test_personal_data_columns(spark, tmp_path):
    texts = [None, "", "1.2.3.4 a@b.cc +1 (482) 555-7163, 5.6.7.8 x 4000000000000002, 4000000000000003"]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in jobs.personal_data(spark, str(tmp_path)).collect()}
    base = "email:8:14,ip:0:7,ip:34:41,card:44:60,phone:15:32"
    nothing = (0, 0, 0, 0, sha(""), "")
    assert got == {0: nothing, 1: nothing, 2: (1, 2, 1, 1, sha(base), base.replace(",phone", ",card:62:78,phone"))}
