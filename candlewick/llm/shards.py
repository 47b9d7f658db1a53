"""Placing rows in shards by weighted hash draws down a tree of regions, racks and shards."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, functions as F

from candlewick.llm.stored import stored
from candlewick.operators.joins import join_small

# Rows of a shard are numbered in so many parts, each by its own task.
PARTS = 4096


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(regions: int, racks: int, shards: int) -> list[Shard]:
    """Shards of equal weight: ``shards`` in each of ``racks`` in each of ``regions``."""
    return [Shard(n, f"region{n // (racks * shards)}", f"rack{n // shards % racks}")
            for n in range(regions * racks * shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own. All other weights stay as they are, so
    rows move only into the new shard. In an old region it would also draw rows to its neighbours."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(number, f"region-of-{number}", "rack0", weight)]


def _draw(key: Column, children: dict[str, float]) -> Column:
    """The child with the smallest -ln(u) / weight, u a number in (0, 1) hashed from key and child.
    Each child wins in proportion to its weight, and a changed weight moves rows only to or from it."""
    if len(children) == 1:
        return F.lit(next(iter(children)))

    def cost(child: str, weight: float) -> Column:
        u = (F.shiftrightunsigned(F.xxhash64(F.lit(child), key), 11) + 0.5) / float(1 << 53)
        return F.struct((-F.log(u) / weight).alias("cost"), F.lit(child).alias("child"))

    return F.array_min(F.array(*[cost(c, w) for c, w in children.items()]))["child"]


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The number of the shard that ``key`` belongs to: a draw among regions, then among the racks of
    that region, then among the shards of that rack."""
    if any(s.weight <= 0 for s in tree) or len({s.number for s in tree}) < len(tree):
        raise ValueError("shards need positive weights and different numbers")

    def descend(path: str, shards: list[Shard], levels: tuple[str, ...]) -> Column:
        below = defaultdict(list)
        for shard in shards:
            below[f"{path}/{getattr(shard, levels[0])}"].append(shard)
        chosen = _draw(key, {child: sum(s.weight for s in own) for child, own in below.items()})
        ends = {child: F.lit(own[0].number) if len(levels) == 1 else descend(child, own, levels[1:])
                for child, own in below.items()}
        *rest, last = ends.items()
        return reduce(lambda otherwise, end: F.when(chosen == end[0], end[1]).otherwise(otherwise), rest, last[1])

    return descend("", tree, ("region", "rack", "number"))


def place_rows(docs: DataFrame, tree: list[Shard]) -> DataFrame:
    """Add a struct column ``place``, replacing one of that name: the row's shard, and its slot there.

    doc_id and the tree alone decide the shard. Slots count from 0 in each shard without gaps, in an
    order hashed from the whole row. They are numbered in parts: each part starts where the counts of
    the earlier ones end, so no task sorts a whole shard. Rows with equal ids share a shard, as do rows
    with a null id; repeated rows get one slot each. An empty table gives an empty result.
    """
    row = F.xxhash64("doc_id", *[c for c, kind in docs.dtypes if c not in ("doc_id", "place") and "map<" not in kind])
    docs = docs.withColumn("place", F.struct(shard_of(F.col("doc_id"), tree).alias("shard"),
                                             F.pmod(row, F.lit(PARTS)).alias("part"), row.alias("row")))
    of, earlier = ["place.shard", "place.part"], Window.partitionBy("shard").orderBy("part")
    starts = stored(docs.groupBy(*of).count().select(F.struct(
        "shard", "part", (F.sum("count").over(earlier) - F.col("count")).alias("begin")).alias("start")), "shard-parts")
    start = starts["start"]
    within = Window.partitionBy(docs["place.shard"], docs["place.part"]).orderBy(docs["place.row"])
    slot = start["begin"] + F.row_number().over(within) - 1
    return (join_small(docs, starts, (docs["place.shard"] == start["shard"]) & (docs["place.part"] == start["part"]))
            .withColumn("place", F.struct(docs["place.shard"].alias("shard"), slot.alias("slot"))).drop(start))
