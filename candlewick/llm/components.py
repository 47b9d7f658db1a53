"""Connected components of a graph whose nodes are random numbers, such as hashes."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from candlewick.llm.stored import stored


def _renamed(rows: DataFrame, column: str, names: DataFrame) -> DataFrame:
    """Replace ``column`` by its new name, where it has one."""
    other = names.select(F.col("node").alias(column), F.col("name").alias("_name"))
    return rows.join(other, column, "left").withColumn(column, F.coalesce("_name", column)).drop("_name")


def merge_components(members: DataFrame, links: DataFrame) -> DataFrame:
    """Join components by new links.

    ``members`` (node, component) holds each node once, and ``links`` (a, b) pairs of nodes. In each
    turn every linked component takes the smallest name among itself and its neighbours, and the links
    between those names remain. As names are random, this removes a fair share of them each time.
    """
    own = members.select("node", F.col("component").alias("name"))
    links = stored(_renamed(_renamed(links, "a", own), "b", own).where("a != b").distinct(), "component-links")
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        names = stored(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("name")).where("name < node"), "component-names")
        members = stored(_renamed(members, "component", names), "components")
        links = stored(_renamed(_renamed(links, "a", names), "b", names).where("a != b").distinct(), "component-links")
    return members
