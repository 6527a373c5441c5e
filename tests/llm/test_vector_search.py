"""Exact search for the best inner products, against a full sort."""

import numpy as np
import pytest

from countmix.llm.vector_search import top_matches

SCHEMA = "id long, values array<long>"


def brute_force(queries, vectors, k):
    found = []
    for query_id, query in queries:
        scores = [
            (-int(np.dot(query, v)), i) for i, v in vectors if i != query_id and len(v) == len(query)
        ]
        found += [(query_id, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])]
    return found


@pytest.mark.parametrize("scale", [3, 2**29])
def test_matches_a_full_sort_with_many_ties(spark, scale):
    draw = np.random.default_rng(scale)
    vectors = [(i, (draw.integers(-2, 3, 4) * scale).tolist()) for i in range(300)]
    vectors += [(1000, [1, 2]), (1001, [3, 4]), (1002, [])]
    table = spark.createDataFrame(vectors, SCHEMA)
    queries = vectors[:300:20] + vectors[-3:]
    got = top_matches(
        spark.createDataFrame(queries, SCHEMA), table, k=7, query_rows=8, shard_rows=32, fan_in=3
    )
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(queries, vectors, 7))


def test_different_vectors_of_one_id_are_all_found(spark):
    table = spark.createDataFrame([(1, [1]), (1, [7]), (2, [5])], SCHEMA)
    got = top_matches(table.where("id = 2"), table)
    assert sorted(map(tuple, got.collect())) == [(2, 1, 1, 35), (2, 2, 1, 5)]
    got = top_matches(table.where("values[0] = 7"), table)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 2, 35), (1, 2, 1, 7)]


def test_null_and_repeated_rows_and_empty_tables(spark):
    table = spark.createDataFrame([(1, [1]), (1, [1]), (2, [5]), (None, [9]), (3, None)], SCHEMA)
    assert sorted(map(tuple, top_matches(table, table).collect())) == [(1, 1, 2, 5), (2, 1, 1, 5)]
    assert top_matches(table.limit(0), table).count() == 0
    assert top_matches(table, table.limit(0)).count() == 0
