"""Removal of long passages that occur more than once in a corpus.

A suffix array would order every byte position of the corpus. Bucket-pointer refinement builds it
from buckets of equal q-grams, which it splits by the buckets of later offsets until only equal
strings share one. Only strings of one length matter here, so the same refinement runs on far fewer
positions:

1. The bucket of a string of 2n bytes comes from the buckets of its two halves. Buckets are named by
   a 64-bit hash, so each task names them alone and equal strings still meet in a shuffle.
2. Every window of ``length`` bytes belongs to the q-gram with the smallest bucket name in it. Equal
   windows choose the same q-gram at the same offset. Neighbouring windows mostly share theirs, so
   about one position in eighty is shuffled. A q-gram that occurs once ends the search there.
3. Buckets that hold different surroundings are split by the names of longer strings: first for
   blocks of sixteen neighbouring windows, then for single windows.

No bucket is ever gathered in one task: a bucket is counted with partial aggregation, and its rows
learn the outcome by a join, which Spark splits where a key is hot.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from candlewick.llm.stored import stored

SEED_BYTES = 32
BLOCK = 16
# Long texts are handled in pieces of so many windows, which bounds a task's memory.
PIECE = 1 << 18

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_PLACE = np.uint64((1 << 20) - 1)

_RUN = "core long, cover long, doc_id long, crc long, first int, last int, anchor int"


def _join_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    name = left * _A
    name += right
    name ^= name >> np.uint64(29)
    name *= _B
    name ^= name >> np.uint64(32)
    return name


def bucket_names(data: np.ndarray, *lengths: int) -> list[np.ndarray]:
    """For each of the ascending ``lengths`` (8 at least), the bucket name of the string of that
    length at every position of ``data``, a byte array no shorter than the largest length."""
    size, names = 8, np.ndarray((len(data) - 7,), "<u8", buffer=data, strides=(1,)).copy()
    found = []
    for length in lengths:
        while size * 2 <= length:
            names = _join_names(names[:-size], names[size:])
            size *= 2
        rest = length - size
        found.append(_join_names(names[:len(names) - rest], names[rest:]) if rest else names)
    return found


def _window_runs(data: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """The runs of neighbouring windows that share a q-gram: core, cover, first and last window
    start, and the q-gram's position."""
    seeds, windows = bucket_names(data, SEED_BYTES, length)
    least = seeds & ~_PLACE | np.arange(len(seeds), dtype=np.uint64)
    width, step = length - SEED_BYTES + 1, 1
    while step * 2 <= width:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    if step < width:
        least = np.minimum(least[:len(least) - (width - step)], least[width - step:])
    chosen = (least & _PLACE).astype(np.int64)
    first = np.concatenate(([0], np.flatnonzero(np.diff(chosen)) + 1))
    last = np.concatenate((first[1:], [len(chosen)])) - 1
    anchor = chosen[first]
    shape = (last - first).astype(np.uint64) << np.uint64(32) | (anchor - first).astype(np.uint64)
    return seeds[anchor], _join_names(_join_names(windows[first], windows[last]), shape), first, last, anchor


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text or b"" for text in batch.column("text").cast(pa.binary()).to_pylist()]


def _batch(names: list[str], columns: list) -> pa.RecordBatch:
    signed = [c.view(np.int64) if isinstance(c, np.ndarray) and c.dtype == np.uint64 else c for c in columns]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in signed], names)


def _find_runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, rows, crcs = [], [], []
        for row, text in enumerate(_texts(batch)):
            data = np.frombuffer(text, np.uint8)
            crc = zlib.crc32(text)
            for start in range(0, len(data) - length + 1, PIECE):
                core, cover, *places = _window_runs(data[start:start + PIECE + length - 1], length)
                found.append((core, cover, *((p + start).astype(np.int32) for p in places)))
                rows.append(np.full(len(core), row))
                crcs.append(np.full(len(core), crc))
        if found:
            core, cover, first, last, anchor = map(np.concatenate, zip(*found))
            ids = batch.column("doc_id").take(pa.array(np.concatenate(rows)))
            yield _batch(["core", "cover", "doc_id", "crc", "first", "last", "anchor"],
                         [core, cover, ids, np.concatenate(crcs), first, last, anchor])


def _repeated(rows: DataFrame, name: str) -> DataFrame:
    """The rows whose ``core`` occurs again. ``mixed``: whether its rows have different covers; if
    not, all that a row covers occurs again."""
    cores = stored(rows.groupBy("core")
                   .agg(F.count("*").alias("n"), (F.min("cover") != F.max("cover")).alias("mixed"))
                   .where("n > 1").drop("n"), name)
    return rows.join(cores, "core")


def _surroundings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, runs = [], []
        for row, (text, own) in enumerate(zip(_texts(batch), batch.column("runs").to_pylist())):
            for run in own:
                rows.append(row)
                runs.append(run | {"around": text[run["first"]:run["last"] + length]})
        if runs:
            columns = [pa.array([r[c] for r in runs], kind) for c, kind in (
                ("core", pa.int64()), ("single", pa.bool_()), ("first", pa.int32()), ("last", pa.int32()),
                ("anchor", pa.int32()), ("around", pa.binary()))]
            take = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(take), batch.column("crc").take(take), *columns],
                ["doc_id", "crc", "core", "single", "first", "last", "anchor", "around"])


def _split(batches: Iterator[pa.RecordBatch], length: int, size: int) -> Iterator[pa.RecordBatch]:
    """Blocks of ``size`` windows. Windows are told apart by how far before the q-gram they start,
    and blocks are aligned to that distance, so that they match between occurrences. The core of a
    block is what all its windows contain."""
    for batch in batches:
        if not batch.num_rows:
            continue
        around = batch.column("around")
        ends = np.cumsum([len(x) for x in around.to_pylist()])
        data = np.frombuffer(b"".join(around.to_pylist()), np.uint8)
        first, last, anchor, bucket = (batch.column(c).to_numpy().astype(np.int64) for c in ("first", "last", "anchor", "core"))
        begins = np.concatenate(([0], ends[:-1])) - first
        cores, windows = bucket_names(data, length - size + 1, length) if size > 1 else bucket_names(data, length) * 2
        low, high = (anchor - last) // size, (anchor - first) // size
        many = high - low + 1
        row = np.repeat(np.arange(len(many)), many)
        block = np.arange(len(row)) - np.repeat(np.cumsum(many) - many, many) + low[row]
        start = np.maximum(anchor[row] - block * size - size + 1, first[row])
        end = np.minimum(anchor[row] - block * size, last[row])
        at = begins[row]
        key = _join_names(bucket[row].view(np.uint64), block.astype(np.uint64))
        core = _join_names(cores[at + anchor[row] - block * size], key)
        shape = (end - start).astype(np.uint64) << np.uint64(32) | (anchor[row] - start).astype(np.uint64)
        cover = _join_names(_join_names(windows[at + start], windows[at + end]), shape)
        take = pa.array(row)
        yield _batch(["core", "cover", "doc_id", "crc", "run", "single", "first", "last"],
                     [core, cover, batch.column("doc_id").take(take), batch.column("crc").take(take),
                      batch.column("run").take(take), batch.column("single").take(take),
                      start.astype(np.int32), end.astype(np.int32)])


def _strip(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, removed, spans, sizes = [], [], [], []
        for text, firsts, lasts in zip(_texts(batch), batch.column("firsts"), batch.column("lasts")):
            sizes.append(len(text))
            if not firsts.is_valid:
                kept.append(text)
                removed.append(0)
                spans.append(0)
                continue
            change = np.zeros(len(text) + 1, np.int32)
            np.add.at(change, firsts.values.to_numpy(), 1)
            np.add.at(change, lasts.values.to_numpy() + length, -1)
            gone = np.cumsum(change[:-1]) > 0
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            removed.append(int(gone.sum()))
            spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def repeated_windows(docs: DataFrame, length: int = 200) -> DataFrame:
    """Runs of byte positions at which a string of ``length`` bytes starts that also starts somewhere
    else in the corpus: doc_id, crc (of the text, which tells documents with one id apart), first, last.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    hits = stored(_repeated(docs.mapInArrow(partial(_find_runs, length=length), _RUN), "seed-buckets"), "seed-hits")

    place = F.struct("doc_id", "crc", "first", "last", "anchor")
    runs = stored(hits.where("mixed").groupBy("core", "cover")
                  .agg(F.count("*").alias("n"), F.min(place).alias("at")), "mixed-runs")
    per_doc = (runs.select("at.doc_id", "at.crc", F.struct(
        "core", (F.col("n") == 1).alias("single"), "at.first", "at.last", "at.anchor").alias("run"))
        .groupBy("doc_id", "crc").agg(F.collect_list("run").alias("runs")))
    texts = docs.withColumn("crc", F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")))
    around = stored(
        texts.alias("t").join(per_doc.hint("shuffle_hash").alias("r"), _same_document("t", "r"))
        .select("t.doc_id", "t.crc", "text", "runs")
        .mapInArrow(partial(_surroundings, length=length),
                    "doc_id long, crc long, core long, single boolean, first int, last int, anchor int, around binary")
        .withColumn("run", F.xxhash64("doc_id", "crc", "first", "anchor")), "run-texts")

    part = "core long, cover long, doc_id long, crc long, run long, single boolean, first int, last int"
    blocks = stored(_repeated(around.mapInArrow(partial(_split, length=length, size=BLOCK), part), "block-buckets"),
                    "block-hits")
    opened = (blocks.where("mixed").select("run", "single", "first", "last")
              .join(around.withColumnRenamed("first", "begin").drop("last", "single"), "run")
              .withColumn("around", F.expr(f"substring(around, first - begin + 1, last - first + {length})")))
    windows = _repeated(opened.select("doc_id", "crc", "core", "run", "single", "first", "last", "anchor", "around")
                        .mapInArrow(partial(_split, length=length, size=1), part), "window-buckets")

    columns = ["doc_id", "crc", "first", "last"]
    whole = hits.where("mixed").join(runs.where("n > 1").select("core", "cover"), ["core", "cover"], "left_semi")
    return (hits.where("not mixed").select(columns)
            .unionByName(whole.select(columns))
            .unionByName(blocks.where("single and not mixed").select(columns))
            .unionByName(windows.where("single").select(columns)))


def _same_document(left: str, right: str):
    return (F.col(f"{left}.doc_id").eqNullSafe(F.col(f"{right}.doc_id"))
            & (F.col(f"{left}.crc") == F.col(f"{right}.crc")))


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that also starts elsewhere in
    ``docs``, in the same text or another. Overlapping occurrences count, and all strings are judged
    on the input.

    Returns one row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans (maximal removed runs)
    and kept (the remaining bytes, which may cut through a character).

    A null text is empty. Texts shorter than ``length`` stay whole. Repeated rows lose all of their
    text if it is long enough, as each occurs elsewhere. Rows with a null doc_id are handled like
    others. Other columns are ignored, and an empty table gives an empty result. Names of strings are
    64-bit hashes, compared only below the same q-gram.
    """
    if length <= SEED_BYTES + BLOCK:
        raise ValueError(f"length must be more than {SEED_BYTES + BLOCK} bytes")
    found = (stored(repeated_windows(docs, length), "repeats").groupBy("doc_id", "crc")
             .agg(F.collect_list("first").alias("firsts"), F.collect_list("last").alias("lasts")))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                        F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("crc"))
    return (texts.alias("t").join(found.hint("shuffle_hash").alias("f"), _same_document("t", "f"), "left")
            .select("t.doc_id", "text", "firsts", "lasts")
            .mapInArrow(partial(_strip, length=length),
                        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))
