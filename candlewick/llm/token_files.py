"""Token ids of a corpus in flat binary files that training jobs map into memory.

A folder holds numbered parts of three files each, all little-endian:

- ``part-N.ids``: the token ids one after another, as unsigned 16-bit integers if the vocabulary
  allows it, else 32-bit;
- ``part-N.offsets``: unsigned 64-bit integers, where each document begins in the part, and its end;
- ``part-N.docs``: the documents' ids as signed 64-bit integers, the smallest one for null.

Parts follow each other in ascending order of doc_id. The table of parts gives each one's base, the
number of ids in all parts before it.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import accumulate
from urllib.parse import unquote, urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from tokenizers import Tokenizer

from candlewick.llm.stored import stored

NULL_ID = -(1 << 63)
# Words that a worker process remembers with their ids, and characters tokenized at once.
MAX_WORDS = 1_400_000
GROUP = 1 << 20
# Ids that are read back at once.
READ_IDS = 1 << 20

_PARTS = "part int, documents long, tokens long"


class WordTokenizer:
    """Tokenizes as the byte-level tokenizer in ``path`` does, but each distinct word only once.

    Such a tokenizer always splits before a single space between two other characters, so the words
    of a text can be tokenized alone.
    """

    _cut = re.compile(r"(?<=\S) (?=\S)")
    _beside = re.compile(r" \s"), re.compile(r"[^\S ] ")

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_file(path)
        self._known: dict[str, bytes] = {}
        self._line_end = self._tokenizer.encode("\n", add_special_tokens=False).ids[-1]
        self.type = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")

    def _words(self, text: str) -> list[str]:
        # Most texts have no other white space beside their spaces, and a plain split is faster.
        if text[:1] == " " or text[-1:] == " " or any(p.search(text) for p in self._beside):
            return self._cut.split(text)
        return text.split(" ")

    def _encode_new(self, words: list[str]) -> dict[str, bytes]:
        """Words of one piece are tokenized a thousand at a time, on lines of their own, which is faster
        than one by one. If a group does not come apart into as many lines, its words go one by one."""
        lines = [w for w in words if [w] == w.split()]
        found, groups = {}, [lines[i:i + 1000] for i in range(0, len(lines), 1000)]
        for group, own in zip(groups, self._tokenizer.encode_batch_fast([" " + "\n ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(own.ids, self.type)
            ends = np.flatnonzero(ids == self._line_end)
            if len(ends) == len(group) - 1:
                data, size = ids.tobytes(), self.type.itemsize
                found |= {w: data[a * size:b * size] for w, a, b in zip(group, [0, *(ends + 1).tolist()], [*ends.tolist(), len(ids)])}
        rest = [w for w in words if w not in found]
        others = self._tokenizer.encode_batch_fast([w[1:] if w[0] == " " else " " + w for w in rest], add_special_tokens=False)
        return found | {w: np.array(x.ids, self.type).tobytes() for w, x in zip(rest, others)}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, in the bytes of ``type``."""
        # Words stand without the space before them. The first of a text has none, and is marked by one.
        words = [self._words(text) for text in texts]
        for own in words:
            own[0] = " " + own[0]
        if len(self._known) > MAX_WORDS:
            self._known.clear()
        known = self._known
        new = list(set().union(*words).difference(known))
        known.update(self._encode_new(new))
        encoded = [b"".join(map(known.__getitem__, own)) for own in words]
        for word in new:
            if len(word) > 64:
                del known[word]
        return encoded


_tokenizer = lru_cache(maxsize=1)(WordTokenizer)


def _local(folder: str) -> str:
    place = urlparse(folder)
    if place.scheme not in ("", "file"):
        raise ValueError(f"memory-mapped files need a mounted folder that all executors share, not {folder}")
    return unquote(place.path)


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(NULL_ID if doc_id is None else doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size > GROUP:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _write_part(batches: Iterator[pa.RecordBatch], folder: str, tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    words, number = _tokenizer(tokenizer), TaskContext.get().partitionId()
    end, documents, at = np.array([end_id], words.type).tobytes(), 0, 0
    # A task that is run again writes files of its own; the last to finish gives them their names.
    drafts = {kind: f"{folder}/{uuid.uuid4().hex}.{kind}" for kind in ("ids", "offsets", "docs")}
    with open(drafts["ids"], "wb") as ids, open(drafts["offsets"], "wb") as offsets, open(drafts["docs"], "wb") as docs:
        for doc_ids, texts in _groups(batches):
            encoded = [x + end for x in words.encode(texts)]
            begins = [*accumulate((len(x) // words.type.itemsize for x in encoded), initial=at)]
            ids.writelines(encoded)
            offsets.write(np.array(begins[:-1], "<u8").tobytes())
            docs.write(np.array(doc_ids, "<i8").tobytes())
            documents, at = documents + len(texts), begins[-1]
        offsets.write(np.array([at], "<u8").tobytes())
    for kind, draft in drafts.items():
        os.replace(draft, f"{folder}/part-{number:06d}.{kind}")
    yield pa.RecordBatch.from_arrays(
        [pa.array([number], pa.int32()), pa.array([documents]), pa.array([at])], ["part", "documents", "tokens"])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Tokenize the whole ``text`` of every row of ``docs``, add ``end_id`` to each, and write the ids to
    the new folder ``folder`` in ascending order of doc_id.

    ``folder`` must be a mounted path that the driver and all executors share, and ``tokenizer`` the
    path of a byte-level tokenizer file that all of them have. Returns the table of parts: folder,
    part, documents, tokens and base, as long as the number of parts.

    A null text is empty and gives the end id alone. Null ids come first; rows with equal ids are
    ordered by text. Other columns are ignored. An empty table gives parts without documents, or none.
    """
    spark, path = docs.sparkSession, _local(folder)
    words = WordTokenizer(tokenizer)
    if not 0 <= end_id <= np.iinfo(words.type).max:
        raise ValueError(f"end_id {end_id} does not fit in {words.type}")
    os.makedirs(path)
    written = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .mapInArrow(partial(_write_part, folder=path, tokenizer=tokenizer, end_id=end_id), _PARTS))
    parts = sorted(tuple(r) for r in stored(written, "token-parts").collect())
    bases = accumulate((tokens for *_, tokens in parts), initial=0)
    return spark.createDataFrame([(path, words.type.itemsize, *part, base) for part, base in zip(parts, bases)],
                                 f"folder string, id_bytes int, {_PARTS}, base long")


def _read_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in (row for batch in batches for row in batch.to_pylist() if row["documents"]):
        name = f"{part['folder']}/part-{part['part']:06d}"
        ids = np.memmap(f"{name}.ids", f"<u{part['id_bytes']}", "r")
        offsets, docs = np.memmap(f"{name}.offsets", "<u8", "r").astype(np.int64), np.memmap(f"{name}.docs", "<i8", "r")
        first = 0
        while first < len(docs):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + READ_IDS)) - 1)
            last = min(last, len(docs))
            begins = offsets[first:last + 1]
            data = ids[begins[0]:begins[-1]].astype("<u4").tobytes()
            cuts = (begins - begins[0]) * 4
            own = np.array(docs[first:last])
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, mask=own == NULL_ID), pa.array(begins[:-1] + part["base"]),
                 pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())], ["doc_id", "start", "ids"])
            first = last


def read_token_files(parts: DataFrame) -> DataFrame:
    """Read documents back from the files that a table of parts lists: doc_id, start (the number of ids
    in all documents before it) and ids (unsigned 32-bit little-endian integers)."""
    return parts.repartition(max(1, parts.count())).mapInArrow(_read_part, "doc_id long, start long, ids binary")
