"""Mixing the sources of a corpus to target weights by repeating and leaving out documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from candlewick.llm.stored import stored
from candlewick.operators.joins import join_small


def word_count(text: Column) -> Column:
    """Number of runs of characters other than space, tab, line feed, vertical tab, form feed and
    carriage return; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table of source and source_size.

    The sources, by code point with null last, have the ``weights`` in turn. They share ``share``
    times the whole size by weight, but none gets more than ``most`` times its own. What a source
    cannot take goes to the others by weight. So each gets the smaller of its limit and
    ``level * weight``. Take the sources by rising limit per weight: if all before a source are at
    their limits, the rest divided by the weights left is a level, and the true level is the largest
    of these. The table has one row per source, so one task can order it.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    turn = F.array(*[F.lit(float(w)) for w in weights])
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    after = by_limit.rowsBetween(0, Window.unboundedFollowing)
    return (sizes
            .withColumn("weight", turn[(F.row_number().over(by_name) - 1) % len(weights)])
            .withColumn("limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("rest", F.sum("source_size").over(everything) * F.lit(float(share))
                        - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
            .withColumn("level", F.col("rest") / F.sum("weight").over(after))
            .withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")))


def plan_mix(docs: DataFrame, weights: Sequence[float], share: float = 1.0, most: float = 2.0, seed: int = 0) -> DataFrame:
    """Say how often the mix takes each row of ``docs``.

    Adds a struct column ``mix``, replacing one of that name: size (words), source_size, target (of
    the source, see ``source_targets``) and copies. The rate of a source is its target divided by its
    size. Each document is taken floor(rate) times, and once more if a number drawn from its id, text
    and ``seed`` is below the fraction. Reruns therefore agree, and repeated rows get equal counts.

    A null source is a source of its own. A null text has no words and is taken like the others of its
    source; a source without words is left out. An empty table gives an empty result.
    """
    docs = docs.drop("mix")
    sizes = docs.select("source", word_count(F.col("text")).alias("size")).groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, most), "source-targets").select(
        F.struct("source", "source_size", "target").alias("mix"))
    rate = F.when(F.col("mix.source_size") > 0, F.col("mix.target") / F.col("mix.source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    return (join_small(docs, targets, docs["source"].eqNullSafe(F.col("mix.source")))
            .withColumn("mix", F.struct(
                word_count(F.col("text")).alias("size"), "mix.source_size", "mix.target",
                (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).alias("copies"))))


def take_mix(planned: DataFrame) -> DataFrame:
    """The rows of a planned mix, each as often as ``mix.copies`` says."""
    return (planned.where("mix.copies > 0")
            .withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).drop("mix"))
