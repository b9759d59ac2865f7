from collections import Counter

import pytest

from plantmart.llm.sharding import assign_shards, fill_table


def test_slots_are_even_and_mostly_stable():
    shards = [f"s{i}" for i in range(10)]
    before, after = fill_table(shards, 5003), fill_table(shards[:-1], 5003)
    counts = Counter(before).values()
    assert max(counts) - min(counts) <= 1
    assert sum(a != b for a, b in zip(before, after)) < 0.25 * 5003
    for wrong in ([], ["a", "a"]):
        with pytest.raises(ValueError):
            fill_table(wrong)
    with pytest.raises(ValueError):
        fill_table(["a"], 100)


def test_rows_follow_their_keys(spark):
    rows = [(i, None if i % 3 else "x") for i in range(2000)] + [(None, "x"), (None, "x"), (5, "y")]
    df = spark.createDataFrame(rows, "doc_id bigint, value string")
    placed = assign_shards(df, ["a", "b", "c", "d"], ["doc_id"], size=101)
    found = placed.collect()
    assert placed.columns == ["doc_id", "value", "shard"] and len(found) == len(rows)
    assert len({(r.doc_id, r.shard) for r in found}) == 2001
    assert min(Counter(r.shard for r in found).values()) > 400
    assert assign_shards(df.limit(0), ["a"], ["doc_id"]).count() == 0
