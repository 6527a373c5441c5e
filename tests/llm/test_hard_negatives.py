"""Hard negatives against a plain search over all pairs of small tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from countmix.llm.hard_negatives import embedding_negatives, mine_hard_negatives, packed_products

SCHEMA = "id long, label int, values array<long>, score string"


def plain_negatives(rows, anchors, positives=5, negatives=3):
    """Expected (anchor, positive, rank, negative, positive score, negative score)."""
    found = []
    for a in anchors:
        scored = sorted((-sum(x * y for x, y in zip(a[2], r[2])), r[0], r[1]) for r in rows if r is not a)
        for score, positive, _ in [s for s in scored if s[2] == a[1]][:positives]:
            fits = [s for s in scored if s[2] != a[1] and -50 * score <= -100 * s[0] <= -95 * score]
            for rank, (other, negative, _) in enumerate(fits[:negatives], 1):
                found.append((a[0], positive, rank, negative, -score, -other))
    return sorted(found)


@pytest.mark.parametrize("largest", [1, 3, 200, 10**6, 10**12])
def test_packed_products_equal_plain_ones(largest):
    draw = np.random.default_rng(largest)
    left = draw.integers(-largest, largest + 1, (7, 5))
    right = draw.integers(-largest, largest + 1, (67, 5))
    plain = left.astype(object) @ right.T.astype(object)
    wrapped = (plain + 2**63) % 2**64 - 2**63
    assert (packed_products(left, right).astype(object) == wrapped).all()


def test_equals_a_search_over_all_pairs(spark):
    draw = random.Random(3)
    # Few distinct values make many ties.
    rows = [(i, draw.randrange(3), [draw.randint(-1, 4) for _ in range(6)]) for i in range(300)]
    table = spark.createDataFrame([(*r, "own") for r in rows], SCHEMA)
    odd = [(None, 1, [1] * 6, ""), (900, None, [9] * 6, ""), (901, 1, None, ""), (902, 1, [5, 5], "")]
    table = table.union(table).union(spark.createDataFrame(odd, SCHEMA))
    got = mine_hard_negatives(table.where("id % 10 = 0"), table, anchor_rows=16, shard_rows=64)
    assert sorted(map(tuple, got.collect())) == plain_negatives(rows, rows[::10])


def test_empty_and_lone_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(none, none).count() == 0
    one = spark.createDataFrame([(1, 1, [1, 2], "")], SCHEMA)
    assert mine_hard_negatives(one, one).count() == 0


def test_embeddings_are_stepped_and_relabelled(spark, scratch):
    draw = random.Random(5)
    rows = [(i, [draw.gauss(0.2, 0.5) for _ in range(4)], draw.randrange(10)) for i in range(400)]
    odd = [(500, [1.0, None, 0.0, 0.0], 1), (550, [1.0, math.nan, 0.0, 0.0], 1), (600, None, 1)]
    odd += [(650, [math.inf, 0.0, 0.0, 0.0], 1), (700, [1.0] * 4, None)]
    schema = "vec_id long, embedding array<float>, label int"
    spark.createDataFrame(rows + odd, schema).write.parquet(f"{scratch}/embeddings.parquet")
    want = [
        (i, (label + 1) % 10 if i % 7 == 0 else label, [math.floor(256 * float(np.float32(x))) for x in v])
        for i, v, label in rows
    ]
    got = embedding_negatives(spark, scratch)
    assert got.columns == [
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    ]
    assert sorted(map(tuple, got.collect())) == plain_negatives(want, want[::50])
