"""Groups of texts that are equal or nearly so.

Texts are compared by the weighted Jaccard similarity of their sequences of five words. A sequence
weighs its count times its inverse document frequency, the mean over its words: counting the sequences
themselves would shuffle nearly a row for each word of the corpus. Improved consistent weighted
sampling draws 64 sequences from each text, such that two texts draw the same one with a probability
equal to their similarity. Texts that agree in all four draws of one of 16 bands share a bucket and are
candidates: 99.98 % of the pairs at a similarity of 0.8, and more above.

A bucket can hold a great part of all texts. So its members are first compared with one of them alone,
which already joins a group of copies. The texts of buckets with members still apart are then put into
finer buckets, by their rarest sequences: two texts that are alike enough must share one of those that
make up a fifth of their weight (at a similarity of 0.8), and what is left of both from the first shared
one on bounds their similarity. So a text with more edits of its own than that is compared with no other.
The finer buckets are compared with one member, then with 64 others, and so on until each pair in a bucket
is compared, ruled out by its bound or known to be in one group. Members with the fewest edits of their own
come first, as they are like most others. Equal texts count as one throughout.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window, functions as F

from candlewick.llm.components import merge_components
from candlewick.llm.stored import stored
from candlewick.llm.words import gram_hashes, word_hashes

GRAM, BANDS, ROWS = 5, 16, 4
# Document frequencies are counted for so many groups of words; frequent words dominate theirs.
WORD_GROUPS = 1 << 16
GROWTH = 64
# Tasks that share the work of a bucket.
SPREAD = 16
# Sequences are counted in so many groups, to tell rare ones from frequent ones.
GRAM_GROUPS = 1 << 20
# Sequences that are sampled at once, which bounds a task's memory.
PIECE = 4096

ROUNDING = 1e-6

_random = np.random.default_rng(20)
_MULTIPLIERS = (_random.integers(0, 1 << 63, (BANDS * ROWS, 1), np.uint64) << np.uint64(1)) | np.uint64(1)
_RATES = _random.gamma(2, 1, 1 << 14).astype(np.float32)
_LOG_COSTS = np.log(_random.gamma(2, 1, 1 << 14)).astype(np.float32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def weighted_grams(text: str | None, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences of five words as hashes in ascending order, and their weights. A shorter
    text is one sequence."""
    words = word_hashes(text)[0]
    size = min(GRAM, len(words))
    if not size:
        return words, np.empty(0, np.float32)
    sums = np.concatenate(([0], np.cumsum(idf[words % np.uint64(WORD_GROUPS)], dtype=float)))
    grams, first, count = np.unique(gram_hashes(words, size), return_index=True, return_counts=True)
    return grams, (count * (sums[first + size] - sums[first]) / size).astype(np.float32)


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    _, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = float(np.minimum(a[1][in_a], b[1][in_b]).sum(dtype=float))
    either = float(a[1].sum(dtype=float) + b[1].sum(dtype=float)) - shared
    return shared / either if either else 0.0


def band_keys(grams: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """A key for each band from the samples of a text: the sequence with the least cost in each draw,
    and the level of its weight."""
    least, drawn = np.full(len(_MULTIPLIERS), np.inf, np.float32), np.zeros(len(_MULTIPLIERS), np.uint64)
    for at in range(0, len(grams), PIECE):
        own, logs = grams[at:at + PIECE], np.log(weights[at:at + PIECE])
        bits = own * _MULTIPLIERS
        rate = _RATES[bits >> np.uint64(50)]
        shift = (bits >> np.uint64(20) & np.uint64(0xFFFF)).astype(np.float32) * np.float32(2 ** -16)
        level = np.floor(logs / rate + shift)
        cost = _LOG_COSTS[bits >> np.uint64(36) & np.uint64(0x3FFF)] - rate * (level - shift + 1)
        best = cost.argmin(axis=1)
        rows = np.arange(len(best))
        better = cost[rows, best] < least
        least = np.where(better, cost[rows, best], least)
        drawn = np.where(better, own[best] + level[rows, best].astype(np.int64).view(np.uint64) * _MIX, drawn)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in drawn.reshape(BANDS, ROWS).T:
        keys = (keys ^ row) * _MIX
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def _count_words(texts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts, rows = np.zeros(WORD_GROUPS, np.int64), 0
    for frame in texts:
        rows += len(frame)
        for text in frame["text"]:
            counts[np.unique(word_hashes(text)[0] % np.uint64(WORD_GROUPS))] += 1
    seen = np.flatnonzero(counts)
    yield pd.DataFrame({"word": [-1, *seen], "n": [rows, *counts[seen]]})


def inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """1 + ln(documents / documents with the word) for each group of words."""
    counted = stored(docs.select("text").mapInPandas(_count_words, "word int, n long").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    counts = dict(map(tuple, counted.collect()))
    rows, have = counts.pop(-1, 0), np.ones(WORD_GROUPS)
    have[[*counts]] = [*counts.values()]
    return (1 + np.log(max(rows, 1) / have)).astype(np.float32)


def gram_frequencies(texts: DataFrame, idf: Broadcast) -> np.ndarray:
    """In how many of ``texts`` each group of sequences occurs."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(GRAM_GROUPS, np.int64)
        for frame in frames:
            for text in frame["text"]:
                np.add.at(counts, weighted_grams(text, idf.value)[0] % np.uint64(GRAM_GROUPS), 1)
        seen = np.flatnonzero(counts)
        yield pd.DataFrame({"gram": seen, "n": counts[seen]})

    counted = stored(texts.select("text").mapInPandas(count, "gram int, n long").groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts")
    counts, frequencies = counted.toArrow(), np.zeros(GRAM_GROUPS, np.int64)
    frequencies[counts["gram"].to_numpy()] = counts["n"].to_numpy()
    return frequencies


def rarest_grams(grams: np.ndarray, weights: np.ndarray, frequencies: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, float]:
    """The rarest sequences of a text, one of which each text that is ``similarity`` alike has among its
    own; the weight of the text from each of them on; and its whole weight."""
    order = np.lexsort((grams, frequencies[grams % np.uint64(GRAM_GROUPS)]))
    before = np.concatenate(([0.0], np.cumsum(weights[order], dtype=float)))
    left = before[-1] - before[:-1]
    few = left >= similarity * before[-1] * (1 - ROUNDING)
    return grams[order][few], left[few], before[-1]


def near_duplicates(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Group the rows of ``docs`` whose whole texts are equal or linked by texts that are at least
    ``similarity`` alike.

    Returns one row per row of ``docs``: doc_id, text_key (a hash of the text), class_id (the smallest
    doc_id of the group) and class_size (its rows).

    Case and punctuation make no difference to the similarity. A null text is empty. Texts without
    words are only like equal ones, and texts under five words only like those with the same words.
    Rows with a null doc_id are grouped too; a group of such rows alone has a null class_id. An empty
    table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("node", F.xxhash64("text"))
    idf = docs.sparkSession.sparkContext.broadcast(inverse_frequencies(docs))

    def sample(texts: pd.Series) -> pd.Series:
        grams = (weighted_grams(text, idf.value) for text in texts)
        return pd.Series([band_keys(*g) if len(g[0]) else np.empty(0, np.int64) for g in grams], dtype=object)

    sampled = stored(docs.select("doc_id", "node", F.pandas_udf(sample, "array<long>")("text").alias("bands")), "band-keys")
    nodes = sampled.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands"))
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = stored(buckets.groupBy("bucket").count().where("count > 1").select("bucket"), "shared-buckets")
    in_bands = stored(buckets.join(shared, "bucket").withColumns({"weight": F.lit(1.0), "left": F.lit(1.0)}), "bucket-members")
    members = stored(in_bands.select("node").distinct().withColumn("component", F.col("node")), "components")
    first = nodes.select("node", "doc_id").join(members.select("node"), "node", "left_semi")
    texts = stored(docs.alias("d").join(first.alias("f"), (F.col("d.node") == F.col("f.node")) & F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")))
                   .select("d.node", "text").dropDuplicates(["node"]), "candidate-texts")

    def alike(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = (None, None)
        for frame in frames:
            keep = []
            for hub, hub_text, text in frame[["b", "b_text", "a_text"]].itertuples(index=False):
                if known[0] != hub:
                    known = hub, weighted_grams(hub_text, idf.value)
                keep.append(weighted_jaccard(weighted_grams(text, idf.value), known[1]) >= similarity)
            yield frame.loc[keep, ["a", "b"]]

    # What two texts must share, as a part of the sum of their weights.
    part = similarity / (1 + similarity) * (1 - ROUNDING)

    def still_apart(rows: DataFrame) -> DataFrame:
        """The members of buckets that hold several components, without those too unlike all others."""
        found = rows.join(members, "node")
        apart = (found.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("weight").alias("least"))
                 .where("low != high").select("bucket", "least"))
        return stored(found.join(stored(apart, "open-buckets"), "bucket")
                      .where(F.col("left") >= part * (F.col("weight") + F.col("least"))).drop("least"), "open-members")

    def compare(current: DataFrame, hubs: int) -> tuple[DataFrame, DataFrame]:
        """Compare each bucket with so many of its members. Returns the components and the other members."""
        spread = min(hubs, SPREAD)
        rank = F.row_number().over(Window.partitionBy("bucket").orderBy(F.desc(F.col("left") / F.col("weight")), "node"))
        chosen = stored(current.withColumn("rank", rank).where(F.col("rank") <= hubs).select(
            "bucket", *(F.col(c).alias(f"hub_{c}") for c in ("node", "component", "weight", "left"))), "hubs")
        met = (current.withColumn("share", F.pmod("node", F.lit(spread)))
               .join(chosen.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(spread - 1).cast("long")))), ["bucket", "share"])
               .where((F.col("component") != F.col("hub_component"))
                      & (F.least("left", "hub_left") >= part * (F.col("weight") + F.col("hub_weight")))))
        pairs = stored(met.select(F.greatest("node", "hub_node").alias("a"), F.least("node", "hub_node").alias("b")).distinct(), "candidate-pairs")
        links = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("a_text")), "a")
                 .join(texts.select(F.col("node").alias("b"), F.col("text").alias("b_text")), "b")
                 .mapInPandas(alike, "a long, b long"))
        others = current.drop("component").join(chosen.select("bucket", F.col("hub_node").alias("node")), ["bucket", "node"], "left_anti")
        return merge_components(members, stored(links, "near-links")), stored(others, "bucket-members")

    members, others = compare(still_apart(in_bands), hubs=1)
    unsure = stored(texts.join(still_apart(others).select("node").distinct(), "node", "left_semi"), "unsure-texts")
    frequencies = docs.sparkSession.sparkContext.broadcast(gram_frequencies(unsure, idf))

    def rare_buckets(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for node, text in frame[["node", "text"]].itertuples(index=False):
                grams, left, weight = rarest_grams(*weighted_grams(text, idf.value), frequencies.value, similarity)
                yield pd.DataFrame({"node": node, "bucket": grams.view(np.int64), "weight": weight, "left": left})

    by_gram = stored(unsure.mapInPandas(rare_buckets, "node long, bucket long, weight double, left double"), "rare-sequences")
    hubs, current = 1, still_apart(by_gram)
    while not current.isEmpty():
        members, others = compare(current, hubs)
        hubs, current = hubs * GROWTH, still_apart(others)

    grouped = stored(sampled.groupBy("node").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("rows"))
                     .join(members, "node", "left").withColumn("component", F.coalesce("component", "node")), "text-groups")
    classes = stored(grouped.groupBy("component").agg(F.min("doc_id").alias("class_id"), F.sum("rows").alias("class_size")), "classes")
    by_node = stored(grouped.select("node", "component").join(classes, "component"), "text-classes")
    return (sampled.select("doc_id", "node").join(by_node, "node")
            .select("doc_id", F.col("node").alias("text_key"), "class_id", "class_size", "component"))


def one_of_each(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The rows of ``docs``, with all their columns, without near-duplicates: of each group the row with
    the smallest doc_id stays, and of repeated rows one."""
    first = stored(near_duplicates(docs, similarity).groupBy("component")
                   .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("first"))
                   .select(F.xxhash64("first.doc_id", "first.text_key").alias("row_key")), "kept-rows")
    key = F.xxhash64(F.col("doc_id").cast("long"), F.xxhash64(F.coalesce("text", F.lit(""))))
    rows = docs.select(key.alias("row_key"), F.struct("*").alias("row")).join(first, "row_key", "left_semi")
    again = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return rows.withColumn("again", again).where("again = 1").select("row.*")
