"""A training corpus from raw documents, stage by stage.

``run(spark, data_dir)`` applies the stages to the documents in ``data_dir``. Each stage takes the rows
that the one before kept, and its result is written to shared storage before the next begins.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from candlewick.llm.decontamination import without_copies
from candlewick.llm.jobs import toxicity_models
from candlewick.llm.mixing import plan_mix, take_mix
from candlewick.llm.near_duplicates import one_of_each
from candlewick.llm.shards import even_tree, place_rows
from candlewick.llm.stored import stored
from candlewick.llm.toxicity import score_toxicity


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, or if ``docs`` has such a column, the name with the first free number after it."""
    taken = {column.lower() for column in docs.columns}
    return next(tried for tried in chain([name], (f"{name}_{i}" for i in count(2))) if tried.lower() not in taken)


def beside(docs: DataFrame, added: str, work: Callable[[DataFrame], DataFrame]) -> tuple[DataFrame, list[Column]]:
    """Apply ``work``, which adds a column named ``added``, and give the columns of ``docs`` in its result. A
    column of ``docs`` with that name is kept under another one meanwhile."""
    aside = unused_name(docs, added)
    names = {column: aside if column.lower() == added.lower() else column for column in docs.columns}
    result = work(docs.select(*[F.col(f"`{column}`").alias(name) for column, name in names.items()]))
    return result, [result[f"`{name}`"].alias(column) for column, name in names.items()]


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents that the toxicity chain lets through."""
    models = toxicity_models(spark, docs, data_dir)
    scored, columns = beside(docs, "scores", lambda docs: score_toxicity(docs, models))
    return scored.where("not scores.toxic").select(*columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return one_of_each(docs, similarity=0.8)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents without a copy of a benchmark item."""
    return without_copies(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target weights."""
    mixed, columns = beside(docs, "mix", lambda docs: take_mix(plan_mix(docs, weights=(3, 1, 2), share=1.5, most=2.0)))
    return mixed.select(*columns)


def assign_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give each document its shard and its slot there, in columns named shard and slot, or shard_2 and slot_2
    where the documents have such columns."""
    placed, columns = beside(docs, "place", lambda docs: place_rows(docs, even_tree(regions=2, racks=2, shards=2)))
    return placed.select(*columns, *[F.col(f"place.{name}").alias(unused_name(docs, name)) for name in ("shard", "slot")])


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark copies", drop_benchmark_copies),
    ("source mix", mix_sources),
    ("shards", assign_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
