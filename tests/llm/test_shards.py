from collections import Counter, defaultdict

import pytest

from candlewick.llm.shards import Shard, even_tree, place_rows, shard_of, with_new_region

SCHEMA = "doc_id long, text string, part string, start int, place int"


def test_slots_are_gapless_and_repeated_rows_are_placed(spark):
    rows = [(i, f"t{i}", "clash", i, 0) for i in range(5000)] + [(7, "t7", "clash", 7, 0)] * 3 + [(None, None, None, None, None)] * 5
    placed = place_rows(spark.createDataFrame(rows, SCHEMA), even_tree(2, 2, 2))
    assert placed.columns == ["doc_id", "text", "part", "start", "place"]
    found = placed.collect()
    assert Counter((r.doc_id, r.text, r.part, r.start) for r in found) == Counter(r[:4] for r in rows)
    slots, shards = defaultdict(list), defaultdict(set)
    for r in found:
        slots[r.place.shard].append(r.place.slot)
        shards[r.doc_id].add(r.place.shard)
    assert set(slots) == set(range(8)) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())


def test_weights_are_met_and_a_new_shard_takes_rows_only_into_itself(spark):
    tree = [Shard(0, "a", "x", 1), Shard(1, "a", "x", 2), Shard(2, "a", "y", 1), Shard(3, "b", "x", 4)]
    ids = spark.range(40_000)
    rows = ids.select(shard_of(ids.id, tree).alias("old"), shard_of(ids.id, with_new_region(tree, 2)).alias("new")).collect()
    share = Counter(r.old for r in rows)
    assert [share[n] / len(rows) for n in range(4)] == pytest.approx([1 / 8, 2 / 8, 1 / 8, 4 / 8], abs=0.01)
    moved = Counter(r.new for r in rows if r.new != r.old)
    assert set(moved) == {4} and moved[4] / len(rows) == pytest.approx(0.2, abs=0.01)


def test_a_heavier_shard_moves_rows_only_into_its_region(spark):
    ids = spark.range(20_000)
    tree = even_tree(2, 2, 2)
    heavier = [Shard(s.number, s.region, s.rack, 3.0 if s.number == 0 else 1.0) for s in tree]
    rows = ids.select(shard_of(ids.id, tree).alias("old"), shard_of(ids.id, heavier).alias("new")).collect()
    assert {r.new for r in rows if r.new != r.old} <= {0, 1, 2, 3}


def test_empty_table_and_wrong_trees(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert place_rows(empty, even_tree(1, 1, 1)).count() == 0
    with pytest.raises(ValueError):
        place_rows(empty, [Shard(0, "a", "x"), Shard(0, "b", "x")])
