"""Hard negatives for contrastive training: near misses of each anchor's own matches.

Inner products are found exactly by Kronecker packing. The components of several vectors are biased
to be non-negative and laid side by side into fields of one wide number; multiplying that number by a
component of the anchor multiplies all fields at once, and their sums never run into each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

STRIPE = 256
EXACT_BITS = 53  # whole numbers of so many bits are exact in floating point
WIDE_FIELDS = 32  # vectors packed into one number when a field alone is wider than that
LOWEST = np.iinfo(np.int64).min

#: Per cent of a positive's score that a negative's may have.
NEGATIVE_SHARES = (50, 95)


def mine_hard_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    shares: tuple[int, int] = NEGATIVE_SHARES,
    anchor_rows: int = 4096,
    shard_rows: int = 8192,
) -> DataFrame:
    """The best `negatives` of another label for each of an anchor's `positives` of its own label.

    Both tables hold `id`, `label` and `values`, an array of long; `anchors` are rows of `vectors`.
    The score of two rows is their inner product; higher scores come first, then smaller ids. A
    negative scores from `shares[0]` to `shares[1]` per cent of the positive. Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows with a null id, label or array take no part. Exact copies of a row count once; different
    rows of one id are rows of their own. Rows meet only others of their length. A positive without
    a fitting negative gives no row. Scores beyond 64 bits wrap. Other columns are left aside.

    Anchors are dealt into blocks and all rows into shards. Each block and shard form a tile, done by
    one task, which keeps only the best of each anchor; a window then merges the tiles' lists.
    """
    asked, blocks = _dealt(anchors, "block", anchor_rows)
    held, shards = _dealt(vectors, "shard", shard_rows)
    held = held.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    held = held.toDF(*held.columns)  # both may come from one table

    def tiles(rows: DataFrame):
        shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
        return rows.withColumn("shard", shard).groupBy("block", "shard", "length").cogroup(
            held.groupBy("block", "shard", "length")
        )

    found = _first(
        tiles(asked).applyInArrow(
            lambda left, right: _positives_of_tile(left, right, positives),
            "row long, positive_row long, positive_id long, positive_score long",
        ),
        ["row"],
        ["positive_score", "positive_id", "positive_row"],
        positives,
    )
    lists = found.groupBy("row").agg(
        F.collect_list(F.struct("positive_row", "positive_id", "positive_score")).alias("positives")
    )
    matches = _first(
        tiles(asked.dropDuplicates(["row"]).join(lists, "row")).applyInArrow(
            lambda left, right: _negatives_of_tile(left, right, negatives, shares),
            "row long, anchor_id long, positive_row long, positive_id long, positive_score long,"
            " negative_row long, negative_id long, negative_score long",
        ),
        ["row", "positive_row"],
        ["negative_score", "negative_id", "negative_row"],
        negatives,
    )
    return matches.select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def _dealt(vectors: DataFrame, part: str, rows: int) -> tuple[DataFrame, int]:
    """Rows with a hash as their name, dealt by it into parts of about `rows`; copies stay together."""
    vectors = vectors.where("id is not null and label is not null and values is not null")
    parts = max(1, -(-vectors.count() // rows))
    return (
        vectors.select(
            F.col("id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), "values"
        )
        .withColumn("row", F.xxhash64("id", "label", "values"))
        .withColumn(part, F.pmod("row", F.lit(parts)).cast("int"))
        .withColumn("length", F.size("values")),
        parts,
    )


def _first(rows: DataFrame, owner: list[str], order: list[str], k: int) -> DataFrame:
    """The first `k` rows of each owner by a score, highest first, then by ids; `rank` from 1."""
    score, *ids = order
    place = F.row_number().over(Window.partitionBy(*owner).orderBy(F.desc(score), *ids))
    return rows.withColumn("rank", place).where(F.col("rank") <= k)


def packed_products(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of all rows of two integer matrices, several of them to a multiplication.

    With biases a and b, the sum of (x - a)(y - b) fills one field. The plain product follows from
    it by adding a times the sum of y and b times the sum of x, and taking off a b for each component.
    """
    rows, length = anchors.shape
    count = len(vectors)
    if not rows or not count or not length:
        return np.zeros((rows, count), np.int64)
    low, base = int(anchors.min()), int(vectors.min())
    most = length * (int(anchors.max()) - low) * (int(vectors.max()) - base)
    width = max(1, most.bit_length())
    exact = width <= EXACT_BITS
    fields = EXACT_BITS // width if exact else WIDE_FIELDS
    number = np.int64 if exact else object
    biased = np.zeros((-(-count // fields) * fields, length), number)
    biased[:count] = vectors.astype(number) - base
    shifts = np.array([1 << width * field for field in range(fields)], number)
    packed = (biased.reshape(-1, fields, length) * shifts[:, None]).sum(1)
    left = anchors.astype(number) - low
    if exact:
        products = (left.astype(np.float64) @ packed.T.astype(np.float64)).astype(np.int64)
        sums = (products[:, :, None] // shifts) & ((1 << width) - 1)
    else:
        sums = (left @ packed.T)[:, :, None] // shifts % (1 << width) % (1 << 64)
        sums = sums.astype(np.uint64).view(np.int64)
    sums = sums.reshape(rows, -1)[:, :count]
    wrapped = [np.int64((x + (1 << 63)) % (1 << 64) - (1 << 63)) for x in (low, base, low * base * length)]
    with np.errstate(over="ignore"):
        return (
            sums
            + wrapped[0] * vectors.sum(1)
            + wrapped[1] * anchors.sum(1)[:, None]
            - wrapped[2]
        )


def best_places(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's `k` highest allowed scores, the leftmost of equal ones."""
    if scores.shape[1] > k:
        held = np.where(allowed, scores, LOWEST)
        bar = np.partition(held, -k, axis=1)[:, -k, None]
        above = allowed & (scores > bar)
        level = allowed & (scores == bar)
        allowed = above | (level & (np.cumsum(level, 1) <= k - above.sum(1, keepdims=True)))
    return np.nonzero(allowed)


def _matrix(table: pa.Table) -> np.ndarray:
    values = table["values"].combine_chunks()
    return values.flatten().to_numpy().reshape(table.num_rows, -1)


def _distinct(table: pa.Table) -> pa.Table:
    """The table's rows by id, copies left out."""
    table = table.sort_by([("id", "ascending"), ("row", "ascending")])
    names = table["row"].to_numpy()
    return table.filter(pa.array(np.append(True, names[1:] != names[:-1])[: len(names)]))


def _table(columns: dict[str, list[np.ndarray]]) -> pa.Table:
    none = np.zeros(0, np.int64)
    return pa.table({name: np.concatenate([none, *parts]) for name, parts in columns.items()})


def _stripes(anchors: pa.Table, vectors: pa.Table):
    """Scores of the anchors, some rows at a time: their places, and a score for each vector."""
    if anchors.num_rows and vectors.num_rows:
        left, right = _matrix(anchors), _matrix(vectors)
        for begin in range(0, len(left), STRIPE):
            yield slice(begin, begin + STRIPE), packed_products(left[begin : begin + STRIPE], right)


def _positives_of_tile(anchors: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    anchors, vectors = _distinct(anchors), _distinct(vectors)
    rows, labels = anchors["row"].to_numpy(), anchors["label"].to_numpy()
    names, ids, kinds = (vectors[c].to_numpy() for c in ("row", "id", "label"))
    found = {name: [] for name in ("row", "positive_row", "positive_id", "positive_score")}
    for part, scores in _stripes(anchors, vectors):
        own = rows[part][:, None] == names
        row, column = best_places(scores, (labels[part][:, None] == kinds) & ~own, k)
        for name, values in zip(found, (rows[part][row], names[column], ids[column], scores[row, column])):
            found[name].append(values)
    return _table(found)


def share_bounds(score: np.ndarray, shares: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest whole score from `shares[0]` to `shares[1]` per cent of another."""

    def floor(value: np.ndarray, share: int) -> np.ndarray:
        return value // 100 * share + value % 100 * share // 100

    return -floor(-score, shares[0]), floor(score, shares[1])


def _negatives_of_tile(
    anchors: pa.Table, vectors: pa.Table, k: int, shares: tuple[int, int]
) -> pa.Table:
    vectors = _distinct(vectors)
    rows, labels, owners = (anchors[c].to_numpy() for c in ("row", "label", "id"))
    names, ids, kinds = (vectors[c].to_numpy() for c in ("row", "id", "label"))
    lists = anchors["positives"].combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False) if len(lists) else np.zeros(0, int)
    starts = np.cumsum(sizes) - sizes
    flat = lists.flatten()
    given = ("positive_row", "positive_id", "positive_score")
    matches = [flat.field(name).to_numpy() for name in given] if len(flat) else []
    columns = ("row", "anchor_id", *given, "negative_row", "negative_id", "negative_score")
    found = {name: [] for name in columns}
    for part, scores in _stripes(anchors, vectors):
        others = labels[part][:, None] != kinds
        for place in range(sizes[part].max(initial=0)):
            asked = np.flatnonzero(sizes[part] > place)
            positive = starts[part][asked] + place
            least, most = share_bounds(matches[2][positive], shares)
            held = scores[asked]
            fits = others[asked] & (held >= least[:, None]) & (held <= most[:, None])
            row, column = best_places(held, fits, k)
            values = [rows[part][asked[row]], owners[part][asked[row]]]
            values += [match[positive[row]] for match in matches]
            values += [names[column], ids[column], held[row, column]]
            for name, value in zip(found, values):
                found[name].append(value)
    return _table(found)


def stepped(vector: str, steps: int) -> Column:
    """Each component in whole steps of 1 / `steps`, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def embedding_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding, in 1/256 steps.

    Every seventh row takes the next label, so that some neighbours of an anchor are of another one.
    """
    table = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table.where(F.col("embedding").isNotNull() & finite).select(
        F.col("vec_id").alias("id"), moved.alias("label"), stepped("embedding", 256).alias("values")
    )
    return mine_hard_negatives(vectors.where("id % 50 = 0"), vectors)
