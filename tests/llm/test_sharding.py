import numpy as np
import pytest

from blazeline.llm import sharding


@pytest.mark.parametrize("rows", [0, 1, 2, 3, 17, 1000])
def test_permutation_covers_the_range_once(rows):
    placed = sharding.permute(np.arange(rows), rows, 5)
    assert sorted(placed) == list(range(rows))


def test_rows_are_dealt_evenly_with_gapless_slots(spark):
    rows = [(i % 90, None if i % 7 == 0 else "x" * (i % 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "shard_key long, text string")
    got = sharding.shard_rows(df, shards=7).collect()
    assert sorted((r.shard_key, r.text or "") for r in got) == sorted((a, b or "") for a, b in rows)
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_result_does_not_depend_on_partitioning(spark):
    df = spark.range(500)
    one = {r.id: (r.shard, r.slot) for r in sharding.shard_rows(df.coalesce(1)).collect()}
    many = {r.id: (r.shard, r.slot) for r in sharding.shard_rows(df.repartition(9)).collect()}
    assert one == many


def test_empty_table(spark):
    assert sharding.shard_rows(spark.range(0)).count() == 0
