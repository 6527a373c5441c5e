"""Exact search for the vectors with the highest inner product, in tiles of queries and shards."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

STRIPE = 256


def top_matches(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 20,
    query_rows: int = 4096,
    shard_rows: int = 8192,
    fan_in: int = 16,
) -> DataFrame:
    """The `k` vectors with the highest integer inner product for each query.

    Both tables hold an id and `values`, an array of long. Returns query_id, rank (from 1), vec_id
    and score, ties going to the smaller id. A query never finds its own row. Vectors meet only
    others of their length, so an odd one has fewer matches or none. Different vectors of one id all
    take part, each as a row of its own; exact copies of a row count once. Null ids and null vectors take no part. Scores beyond 64 bits wrap.

    Queries are dealt into blocks of about `query_rows` and vectors into shards of about
    `shard_rows`. Each pair of them is one tile, a matrix product in one task, which keeps the `k`
    best of each of its queries. These lists are merged `fan_in` shards at a time.
    """
    queries, blocks = _dealt(queries, "block", query_rows)
    vectors, shards = _dealt(vectors, "shard", shard_rows)
    tile = ["block", "shard", "length"]
    asked = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    held = vectors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    held = held.toDF(*held.columns)  # both may come from one table
    best = (
        asked.groupBy(*tile)
        .cogroup(held.groupBy(*tile))
        .applyInArrow(
            lambda left, right: _best_of_tile(left, right, k),
            "query_row long, query_id long, vec_id long, score long, shard int",
        )
    )
    while shards > 1:
        shards = -(-shards // fan_in)
        best = _ranked(best.withColumn("shard", F.floor(F.col("shard") / fan_in).cast("int")), k)
    return _ranked(best.withColumn("shard", F.lit(0)), k).select("query_id", "rank", "vec_id", "score")


def _ranked(best: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_row", "query_id", "shard").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _dealt(vectors: DataFrame, part: str, rows: int) -> tuple[DataFrame, int]:
    """Distinct rows, each with a hash as its name, dealt evenly into parts of about `rows`."""
    parts = max(1, -(-vectors.count() // rows))
    return (
        vectors.where("id is not null and values is not null")
        .select("id", "values", F.xxhash64("id", "values").alias("row"))
        .dropDuplicates(["row", "id"])
        .withColumn(part, F.pmod("row", F.lit(parts)).cast("int"))
        .withColumn("length", F.size("values")),
        parts,
    )


def _best_of_tile(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The `k` best vectors of one shard for each query of one block."""
    vectors = vectors.sort_by("id")
    query_ids, vec_ids = queries["id"].to_numpy(), vectors["id"].to_numpy()
    query_rows, vec_rows = queries["row"].to_numpy(), vectors["row"].to_numpy()
    found = [np.zeros((4, 0), np.int64)]
    if len(query_ids) and len(vec_ids):
        left, right = _matrix(queries), _matrix(vectors)
        largest = float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0))
        if largest * left.shape[1] < 2**53:  # every sum is exact in floating point
            left, right = left.astype(np.float64), right.astype(np.float64)
        for begin in range(0, len(query_ids), STRIPE):
            ids, rows = query_ids[begin : begin + STRIPE], query_rows[begin : begin + STRIPE]
            scores = left[begin : begin + STRIPE] @ right.T
            row, column = _best_of_rows(scores, rows[:, None] == vec_rows, k)
            score = scores[row, column].astype(np.int64)
            found.append(np.stack([rows[row], ids[row], vec_ids[column], score]))
    query_row, query_id, vec_id, score = np.concatenate(found, 1)
    shard = queries["shard"][0].as_py() if len(query_ids) else 0
    return pa.table(
        {
            "query_row": query_row,
            "query_id": query_id,
            "vec_id": vec_id,
            "score": score,
            "shard": np.full(len(score), shard, np.int32),
        }
    )


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["values"].combine_chunks()
    return values.flatten().to_numpy().reshape(table.num_rows, -1)


def _best_of_rows(scores: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each row's `k` highest scores, the leftmost of equal ones, without its own."""
    if scores.shape[1] > k + 1:
        # One more than asked for, as one of them may be the query itself.
        bar = np.partition(scores, -k - 1, axis=1)[:, -k - 1, None]
        level = scores == bar
        chosen = (scores > bar) | (level & (np.cumsum(level, 1) <= k + 1))
    else:
        chosen = np.ones(scores.shape, bool)
    return np.nonzero(chosen & ~own)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, in 1/64 steps."""
    table = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = table.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").cast("long").alias("id"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("values"),
    )
    return top_matches(vectors.where("id % 20 = 0"), vectors)
