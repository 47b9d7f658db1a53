"""Phrases whose words stand together far more often than their parts do apart.

Phrases are grown from word pairs, best first. A phrase occurs at most as often as any pair in it, so the
counts of a pair and of its words bound the score of every phrase that begins or ends with the pair. Only
pairs whose bound reaches the score that is still open are grown; if they don't settle the best phrases of
each language, the next step opens more of them.

Words travel as 64-bit hashes and are looked up at the end. Two frequent words of one language share a
hash with a chance of one in a million at some six million words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window, functions as F

from candlewick.llm.stored import stored

LEAST_COUNT = 30
# A phrase goes if a longer one that holds it occurs at least this many percent as often.
COVERED_PERCENT = 80
SCALE = 2_000_000
# Pairs of each language, for each phrase that is asked for, that the first step grows, and how many times more each next step does.
OPENED, MORE = 4, 8
# Texts are split up to about so many bytes at once, and counted up to so many words.
SPLIT_BYTES, TOGETHER = 2 << 20, 1_000_000
# Bits of the filter that tells tasks which pairs to grow. Pairs that share a bit are grown too, which costs time only.
FILTER_BITS = 1 << 26

# No UTF-8 text holds this byte, so it can stand for the end of a piece.
_END = b"\xff"
_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + _ENDS, bytes(range(97, 123)) + _END * len(_ENDS))

PAIRS = "lang string, first long, second long, word string, n long"
LONGER = "lang string, first long, second long, third long, fourth long, n long"


class _Numbers(dict):
    """Numbers words in the order in which they turn up."""

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes], np.ndarray]]:
    """For each language of some texts, the numbers of their words in order, with 0 after each piece; and by
    number the words and their hashes."""
    waiting: dict[str, list[bytes]] = {}
    found: dict[str, list[np.ndarray]] = {}
    numbers, size, held = _Numbers({_END: 0}), 0, 0

    def split() -> int:
        size = 0
        for lang, texts in waiting.items():
            words = _END.join([*texts, b""]).translate(_PLAIN).replace(_END, b" \xff ").split()
            found.setdefault(lang, []).append(np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)))
            size += len(words)
        waiting.clear()
        return size

    def together() -> Iterator[tuple[str, np.ndarray, list[bytes], np.ndarray]]:
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, numbers), np.uint64, len(numbers)).view(np.int64)
        for lang, own in found.items():
            yield lang, np.concatenate(own), [*numbers], hashes

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            data = text.as_buffer()
            if data is None or not data.size:
                continue
            waiting.setdefault(lang, []).append(data.to_pybytes())
            held += data.size
            if held >= SPLIT_BYTES:
                size, held = size + split(), 0
                if size >= TOGETHER:
                    yield from together()
                    numbers, size = _Numbers({_END: 0}), 0
                    found.clear()
    split()
    yield from together()


def _rows(schema: list[str], lang: str, columns: dict[str, pa.Array | np.ndarray], step: int = 50_000) -> Iterator[pa.RecordBatch]:
    count = len(columns["n"])
    kinds = {"lang": pa.string(), "word": pa.string()}
    for at in range(0, count, step):
        size = min(step, count - at)
        own = {k: pa.array(v[at:at + size]) for k, v in columns.items()} | {"lang": pa.repeat(lang, size)}
        yield pa.RecordBatch.from_arrays([own.get(k, pa.nulls(size, kinds.get(k, pa.int64()))) for k in schema], schema)


def _names(schema: str) -> list[str]:
    return [column.split()[0] for column in schema.split(", ")]


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word and each pair occurs, and a row without a word for the number of all words."""
    names = _names(PAIRS)
    for lang, words, texts, own in _numbered(batches):
        counts = np.bincount(words)
        counts[0] = 0
        yield from _rows(names, lang, {"n": np.array([counts.sum()])})
        here = np.flatnonzero(counts)
        yield from _rows(names, lang, {"first": own[here], "word": pa.array([texts[i].decode() for i in here.tolist()], pa.string()), "n": counts[here]})
        inside = (words[:-1] > 0) & (words[1:] > 0)
        pairs, counts = np.unique((words[:-1] << 32 | words[1:])[inside], return_counts=True)
        yield from _rows(names, lang, {"first": own[pairs >> 32], "second": own[pairs & 0xFFFFFFFF], "n": counts})


def _place(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """The bit of a pair in the filter."""
    mixed = (first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ second.view(np.uint64)) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed >> np.uint64(32)).astype(np.int64) % FILTER_BITS


def _count_longer(opened: Callable[[], np.ndarray]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the phrases of three words with an opened pair, and those of four words with two."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = opened()
        for lang, words, _, own in _numbered(batches):
            hashed = own[words]
            place = _place(hashed[:-1], hashed[1:])
            inside = (words[:-1] > 0) & (words[1:] > 0)
            grown = (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(np.int8) * inside
            pairs = words[:-1] << 32 | words[1:]
            for size in (3, 4):
                last = len(pairs) - size + 2
                if last < 1:
                    continue
                parts = range(size - 1)
                at = np.flatnonzero((sum(grown[i:last + i] for i in parts) >= size - 2) & np.all([inside[i:last + i] for i in parts], axis=0))
                front, back = pairs[at], pairs[at + 2] if size == 4 else words[at + 2]
                order = np.lexsort((back, front))
                front, back = front[order], back[order]
                starts = np.flatnonzero(np.r_[True, (front[1:] != front[:-1]) | (back[1:] != back[:-1])][:len(front)])
                front, back, counts = front[starts], back[starts], np.diff(np.r_[starts, len(front)])
                columns = {"first": own[front >> 32], "second": own[front & 0xFFFFFFFF], "n": counts}
                columns |= {"third": own[back >> 32], "fourth": own[back & 0xFFFFFFFF]} if size == 4 else {"third": own[back]}
                yield from _rows(_names(LONGER), lang, columns)
    return count


def _share(part: Column, whole: Column) -> Column:
    """SCALE times a part of a whole, rounded down. Decimals, because the product may pass 64 bits."""
    return F.call_function("div", part.cast("decimal(20,0)") * SCALE, whole.cast("decimal(20,0)"))


def _filter(pairs: DataFrame) -> np.ndarray:
    """The bits of all ``pairs``. However many they are, the driver gets no more than FILTER_BITS."""
    place = F.pandas_udf(lambda a, b: pd.Series(_place(a.to_numpy(), b.to_numpy()) + 1), "long")("first", "second")
    blocks = (pairs.select(place.alias("place")).groupBy(F.bitmap_bucket_number("place").alias("block"))
              .agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")).collect())
    bits = np.zeros(FILTER_BITS >> 3, np.uint8)
    for row in blocks:
        own = np.frombuffer(row.bits, np.uint8)
        bits[(row.block - 1) * len(own):row.block * len(own)] = own
    return bits


def _scored(grams: DataFrame) -> DataFrame:
    """The lowest-scoring cut of each phrase whose parts have all been counted: lang, gram, a, l, r, score."""
    size = F.size("gram")
    cuts = (grams.where(size > 1).withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
            .select("lang", "gram", F.col("n").alias("a"), "k", F.slice("gram", 1, F.col("k")).alias("start"),
                    F.slice("gram", F.col("k") + 1, size - F.col("k")).alias("rest")))
    cuts = (cuts.join(grams.select("lang", F.col("gram").alias("start"), F.col("n").alias("l")), ["lang", "start"])
            .join(grams.select("lang", F.col("gram").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    lowest = F.min(F.struct(_share(F.col("a"), F.col("l") + F.col("r")).alias("score"), "k", "l", "r"))
    return (cuts.groupBy("lang", "gram", "a").agg(lowest.alias("cut"), F.count("*").alias("cuts"))
            .where(F.col("cuts") == F.size("gram") - 1).select("lang", "gram", "a", "cut.l", "cut.r", "cut.score"))


def _uncovered(phrases: DataFrame, grams: DataFrame) -> DataFrame:
    """The phrases that no longer one covers. If a phrase with more words in front and behind does, so does one with a single word more."""
    size = F.size("gram")
    inner = F.array(F.slice("gram", F.lit(1), size - 1), F.slice("gram", F.lit(2), size - 1))
    longer = (grams.where(size > 2).select("lang", F.explode(inner).alias("gram"), "n")
              .groupBy("lang", "gram").agg(F.max("n").alias("longer")))
    covered = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * COVERED_PERCENT
    return phrases.join(longer, ["lang", "gram"], "left").where(~F.coalesce(covered, F.lit(False))).drop("longer")


def find_phrases(docs: DataFrame, most: int) -> DataFrame:
    """The ``most`` best phrases of two to four words in each language of ``docs`` (columns lang and text).

    A to Z count as small letters. Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into
    words at spaces and tabs; phrases lie within pieces and occur at least LEAST_COUNT times. Cut in two, a
    phrase that occurs a times, its parts l and r times, scores 2,000,000 a / (l + r), rounded down, where
    the cut with the lowest score counts, of equal ones the first. A phrase goes if it lies within a longer
    one that occurs at least 80 % as often.

    Returns lang, rank (from 1), phrase, a, l, r, n (all words of the language) and score, ordered by
    score, a and phrase. A null lang is ``und``, a null or empty text has no words. Repeated rows count as
    often as they occur. Languages without such phrases, and empty tables, have no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = stored(texts.mapInArrow(_count_pairs, PAIRS).groupBy("lang", "first", "second", "word").agg(F.sum("n").alias("n"))
                     .where(F.col("n") >= LEAST_COUNT), "phrase-pairs")
    totals = counted.where("first is null").select("lang", "n")
    words = counted.where("word is not null").select("lang", F.col("first").alias("hash"), "word", "n")
    pairs = counted.where("second is not null").select("lang", "first", "second", F.col("n").alias("a"))
    short = (words.select("lang", F.array("hash").alias("gram"), "n")
             .unionByName(pairs.select("lang", F.array("first", "second").alias("gram"), F.col("a").alias("n"))))

    bounded = (pairs.join(words.select("lang", F.col("hash").alias("first"), F.col("n").alias("l")), ["lang", "first"])
               .join(words.select("lang", F.col("hash").alias("second"), F.col("n").alias("r")), ["lang", "second"])
               .select("lang", "first", "second", _share(F.col("a"), F.col("l") + F.col("r")).alias("score"),
                       _share(F.col("a"), F.least("l", "r") + F.col("a")).alias("bound")))
    bounded = stored(bounded, "phrase-bounds")
    opened = OPENED * most
    while True:
        best = bounded.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score")))).where(F.col("place") <= opened)
        open_from = stored(best.groupBy("lang").agg(F.when(F.count("*") == opened, F.min("score")).otherwise(0).alias("open_from")), "phrase-thresholds")
        bits = texts.sparkSession.sparkContext.broadcast(_filter(bounded.join(open_from, "lang").where("bound >= open_from")))
        longer = stored(texts.mapInArrow(_count_longer(lambda: bits.value), LONGER).groupBy("lang", "first", "second", "third", "fourth")
                        .agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT), "longer-phrases")
        grams = short.unionByName(longer.select("lang", F.array_compact(F.array("first", "second", "third", "fourth")).alias("gram"), "n"))
        settled = stored(_uncovered(_scored(grams).join(open_from, "lang").where("score >= open_from"), grams), "settled-phrases")
        enough = settled.groupBy("lang").agg(F.count("*").alias("found"))
        if open_from.join(enough, "lang", "left").where(f"open_from > 0 and coalesce(found, 0) < {most}").isEmpty():
            break
        opened *= MORE

    order = [F.desc("score"), F.desc("a")]
    with_ties = settled.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("place") <= most)
    spelled = (with_ties.select("lang", "gram", F.posexplode("gram").alias("at", "hash")).join(words.drop("n"), ["lang", "hash"])
               .groupBy("lang", "gram").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words"))
               .select("lang", "gram", F.array_join("words.word", " ").alias("phrase")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))
    return (with_ties.join(spelled, ["lang", "gram"]).withColumn("rank", rank.cast("long")).where(F.col("rank") <= most)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))
