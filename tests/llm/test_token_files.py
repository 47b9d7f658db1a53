import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from candlewick.llm.token_files import read_token_files, write_token_files

SCHEMA = "doc_id long, text string, start string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts():
    rng = random.Random(5)
    parts = [" ", "  ", "\n", "\t", " ", "\x1c", " ", "word", "Été", "𝄞", "'s", "'", "don't", "12", "<|endoftext|>", "!?", "中文", "\0"]
    made = ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randint(0, 25))) for _ in range(500)]
    return [None, "", " ", "a" * 3000, "long text " * 200_000, *made]


def test_files_hold_what_the_tokenizer_gives(spark, tokenizer, scratch_dir):
    rows = [(3 * i - 40, t, "clash") for i, t in enumerate(texts())] + [(None, "null id", ""), (5, "b", ""), (5, "a", "")]
    random.Random(1).shuffle(rows)
    parts = write_token_files(spark.createDataFrame(rows, SCHEMA), f"{scratch_dir}/tokens", tokenizer, 2)
    plain = Tokenizer.from_file(tokenizer)
    want, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((doc_id, start, ids))
        start += len(ids)
    got = sorted(read_token_files(parts).collect(), key=lambda r: r.start)
    assert [(r.doc_id, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in got] == want
    listed = sorted(parts.collect(), key=lambda r: r.part)
    assert [r.base for r in listed] == [sum(r.tokens for r in listed[:i]) for i in range(len(listed))]
    assert sum(os.path.getsize(f"{r.folder}/part-{r.part:06d}.ids") for r in listed) == 2 * start


def test_empty_table_and_unmapped_folder(spark, tokenizer, scratch_dir):
    empty = spark.createDataFrame([], SCHEMA)
    assert read_token_files(write_token_files(empty, f"{scratch_dir}/none", tokenizer, 2)).count() == 0
    with pytest.raises(ValueError):
        write_token_files(empty, "hdfs://somewhere/tokens", tokenizer, 2)
