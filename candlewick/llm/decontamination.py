"""Finding copies of benchmark items in training texts, edited ones included.

An edit lowers the alignment score of a copy and breaks at most one run of its words. So a copy that
scores high enough keeps a known number of the item's word pairs within a known length, wherever its edits
are. Passages with that many pairs are aligned with the item word by word (Smith-Waterman), and the score
says how much of the item the passage holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from candlewick.llm.stored import stored
from candlewick.llm.words import gram_hashes, word_hashes
from candlewick.operators.joins import join_small

# Items of fewer words are no passages.
LEAST_WORDS = 5
# Word pairs of items that are sent to every executor at once; more items are searched in turns.
MAX_PAIRS = 2_000_000

_PASSAGES = "doc_id long, text_key long, item long, passage string"


class Lookup:
    """Finds which hashes belong to a fixed set. A table of bits rules out nearly all others first."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.unique(hashes)
        self._maybe = np.zeros(1 << 22, bool)
        self._maybe[self.hashes & np.uint64((1 << 22) - 1)] = True

    def __call__(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``hashes`` that hold a member, and which member each is."""
        at = np.flatnonzero(self._maybe[hashes & np.uint64((1 << 22) - 1)])
        which = np.searchsorted(self.hashes, hashes[at]).clip(max=len(self.hashes) - 1)
        known = self.hashes[which] == hashes[at]
        return at[known], which[known]


class Search(NamedTuple):
    """Items to look for. Numbers of items are places in ``items``, ``pairs``, ``sizes``, ``least`` and ``reach``."""

    items: list[int]
    pairs: list[np.ndarray]
    sizes: np.ndarray
    # So many pairs of the item are in any copy, and the last begins at most so many words after the first.
    least: np.ndarray
    reach: np.ndarray
    # The rarer pairs, the items that have each (from ``first`` on, ``count`` of them), and how many of them are in any copy.
    rare: Lookup
    owners: np.ndarray
    first: np.ndarray
    count: np.ndarray
    least_rare: np.ndarray


def _count_pairs(frames: Iterator[pd.DataFrame], lookup: Broadcast) -> Iterator[pd.DataFrame]:
    counts = np.zeros(len(lookup.value.hashes), np.int64)
    for frame in frames:
        for text in frame["text"]:
            np.add.at(counts, lookup.value(gram_hashes(word_hashes(text)[0], 2))[1], 1)
    seen = np.flatnonzero(counts)
    yield pd.DataFrame({"pair": seen, "n": counts[seen]})


def _crowded(places: np.ndarray, least: np.ndarray, reach: np.ndarray) -> np.ndarray:
    """Which of the ascending ``places`` start a stretch of length ``reach`` that holds ``least`` of them."""
    ahead = np.arange(len(places)) + least - 1
    return np.flatnonzero((ahead < len(places)) & (places[np.minimum(ahead, len(places) - 1)] - places <= reach))


def _likely_items(pairs: np.ndarray, search: Search) -> np.ndarray:
    """Numbers of the items of which a text with these word pairs has enough rare ones close together."""
    at, which = search.rare(pairs)
    count = search.count[which]
    own = search.owners[np.repeat(search.first[which] - np.cumsum(count) + count, count) + np.arange(count.sum())]
    # Each item has its own range of places, too far from the next for a stretch to cover both.
    places = own * (len(pairs) + search.reach.max() + 1) + np.repeat(at, count)
    order = np.argsort(places)
    own = own[order]
    return np.unique(own[_crowded(places[order], search.least_rare[own], search.reach[own])])


def _find_passages(frames: Iterator[pd.DataFrame], search: Broadcast) -> Iterator[pd.DataFrame]:
    """Passages with enough word pairs of an item, joined where they overlap."""
    search = search.value
    for frame in frames:
        rows = []
        for doc_id, text_key, text in frame[["doc_id", "text_key", "text"]].itertuples(index=False):
            words, begins, ends = word_hashes(text)
            pairs = gram_hashes(words, 2)
            likely = _likely_items(pairs, search)
            data = text.lower().encode() if len(likely) else b""
            for item in likely:
                at, reach = np.flatnonzero(np.isin(pairs, search.pairs[item])), search.reach[item]
                starts = at[_crowded(at, search.least[item], reach)]
                stops = at[np.searchsorted(at, starts + reach, "right") - 1] + 2
                apart = np.flatnonzero(starts[1:] >= stops[:-1]) + 1
                spare = search.sizes[item] // 4 + LEAST_WORDS
                for own in np.split(np.arange(len(starts)), apart) if len(starts) else []:
                    low, high = max(0, starts[own[0]] - spare), min(len(words), stops[own[-1]] + spare)
                    rows.append((doc_id, text_key, search.items[item], data[begins[low]:ends[high - 1]].decode()))
        yield pd.DataFrame(rows, columns=["doc_id", "text_key", "item", "passage"])


def alignment_score(passage: np.ndarray, item: np.ndarray) -> int:
    """Smith-Waterman over words: 1 for an equal word, -1 for another or a missing or added one."""
    places = np.arange(len(passage) + 1)
    above, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        row = np.zeros_like(above)
        row[1:] = np.maximum(np.maximum(above[:-1] + np.where(passage == word, 1, -1), above[1:] - 1), 0)
        # A run of added words costs 1 each, so the best start of such a run is a running maximum.
        above = np.maximum.accumulate(row + places) - places
        best = max(best, int(above.max()))
    return best


def _similarity(passages: pd.Series, items: pd.Series) -> pd.Series:
    known = {text: word_hashes(text)[0] for text in items.unique()}
    return pd.Series([alignment_score(word_hashes(p)[0], known[t]) / len(known[t]) for p, t in zip(passages, items)], dtype=float)


def _plan_search(items: list[tuple[int, np.ndarray]], lookup: Lookup, counts: np.ndarray, similarity: float) -> Search:
    """``items`` are numbers and word pairs; ``counts`` says how often the corpus has each pair of ``lookup``."""
    sizes = np.array([len(own) + 1 for _, own in items])
    # With m equal words and e edits the score is m - e, and the m words are in at most e + 1 runs.
    least = np.array([max(1, ceil(similarity * size - 1e-9) - 1) for size in sizes])
    reach = np.maximum(((2 - similarity) * sizes + 1e-9).astype(np.int64) - 2, 0)
    # Common pairs are in many items. A copy may owe half of its pairs to the commonest ones, not more.
    common = least // 2
    rare = []
    for (_, own), skip in zip(items, common):
        which = lookup(own)[1]
        rare.append(np.unique(which[np.argsort(-counts[which], kind="stable")[skip:]]))
    which, owners = np.concatenate(rare), np.repeat(np.arange(len(items)), [len(r) for r in rare])
    order = np.argsort(which, kind="stable")
    kept, first, count = np.unique(which[order], return_index=True, return_counts=True)
    return Search([number for number, _ in items], [own for _, own in items], sizes, least, reach,
                  Lookup(lookup.hashes[kept]), owners[order], first, count, least - common)


def _search(docs: DataFrame, items: list[tuple[int, str]], similarity: float) -> DataFrame:
    """Candidate passages for items that fit in memory, given as number and text."""
    context = docs.sparkSession.sparkContext
    pairs = [(number, gram_hashes(word_hashes(text)[0], 2)) for number, text in items]
    lookup = Lookup(np.concatenate([own for _, own in pairs]))
    counted = docs.select("text").mapInPandas(partial(_count_pairs, lookup=context.broadcast(lookup)), "pair long, n long")
    counts = np.zeros(len(lookup.hashes), np.int64)
    for pair, n in stored(counted.groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts").collect():
        counts[pair] = n
    search = context.broadcast(_plan_search(pairs, lookup, counts, similarity))
    return docs.mapInPandas(partial(_find_passages, search=search), _PASSAGES)


def find_copies(docs: DataFrame, items: DataFrame, similarity: float = 0.5) -> DataFrame:
    """Find the rows of ``docs`` that hold a copy of one of ``items`` (item_id, text).

    Returns a row for each document and item: doc_id, text_key (a hash of the text, which tells
    documents with one id apart), item_id, similarity (the alignment score of the best passage per word
    of the item, 1 for an exact copy) and passage, in lower case. Copies below ``similarity`` are left out.

    Case and punctuation make no difference. Null texts are empty. Items of fewer than five words are no
    passages and are ignored. Repeated rows give one result; items with one text each give their own.
    Empty tables give an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("text_key", F.xxhash64("text"))
    size = F.regexp_count("text", F.lit(r"\S+"))
    named = stored(items.select("item_id", "text").distinct()
                   .withColumn("item", F.xxhash64("item_id", "text")).withColumn("size", size), "benchmark-items")
    turns = (named.agg(F.sum("size")).first()[0] or 0) // MAX_PAIRS + 1
    found = docs.sparkSession.createDataFrame([], _PASSAGES)
    for turn in range(turns):
        own = named.where(F.pmod("item", F.lit(turns)) == turn).select("item", "text").collect()
        own = [(number, text) for number, text in own if len(word_hashes(text)[0]) >= LEAST_WORDS]
        if own:
            found = found.unionByName(_search(docs, own, similarity))
    best = F.struct("similarity", "passage")
    return (join_small(stored(found, "candidate-passages"), named.select("item", "item_id", F.col("text").alias("item_text")), "item")
            .withColumn("similarity", F.pandas_udf(_similarity, "double")("passage", "item_text"))
            .where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "text_key", "item_id").agg(F.max(best).alias("best"))
            .select("doc_id", "text_key", "item_id", "best.similarity", "best.passage"))


def without_copies(docs: DataFrame, items: DataFrame, similarity: float = 0.5) -> DataFrame:
    """The rows of ``docs``, with all their columns, that hold no copy of an item (see ``find_copies``)."""
    copies = stored(find_copies(docs, items, similarity).select(F.struct("doc_id", "text_key").alias("copy")).distinct(), "copies")
    return join_small(docs, copies, docs["doc_id"].eqNullSafe(copies["copy"]["doc_id"])
                      & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == copies["copy"]["text_key"]), "left_anti")
