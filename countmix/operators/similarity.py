"""Which pitchers shift between fastball and offspeed with the count in a like manner.

Both operators take the qualified cells, whose ``ff_p_diff`` is the pitcher's departure from their own
adjusted rate in a count, and weigh counts by their league frequency ``freq``.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countmix.functions import MAX_BALLS, MAX_STRIKES, RANK_DECIMALS
from countmix.session import written_table

COUNTS = [f"{balls}-{strikes}" for balls in range(MAX_BALLS + 1) for strikes in range(MAX_STRIKES + 1)]

#: Pitchers of one side of a tile, and rows of it that are compared at a time.
BLOCK_PITCHERS = 4096
STRIPE = 256

#: Centers are means of departures in whole units of 1e-12, so that no order of adding changes them.
UNITS = 1e12


def _profiles(cells: DataFrame, missing: Column) -> DataFrame:
    """One row per pitcher: ``profile``, the departure in each of the :data:`COUNTS`."""
    by_count = [F.max(F.when(F.col("count") == c, F.col("ff_p_diff"))) for c in COUNTS]
    return cells.groupBy("pitcher").agg(
        F.array(*[F.coalesce(value, missing) for value in by_count]).alias("profile")
    )


def _weights(league: DataFrame) -> np.ndarray:
    """League frequency of each of the :data:`COUNTS`; 0 for one that nobody reached."""
    freq = {row["count"]: row["freq"] for row in league.select("count", "freq").collect()}
    return np.array([freq.get(count, 0.0) for count in COUNTS])


def similar_pitchers(cells: DataFrame, league: DataFrame, directory: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` nearest other pitchers of every qualified one, named or not.

    The distance of two pitchers is the mean absolute difference of their departures over the counts
    both were seen in, weighted by league frequency; without such a count they are no neighbours. Ties,
    at 12 decimals, go to the smaller id.

    Pitchers are dealt into blocks. Each two blocks form a tile for one task, which keeps only the
    nearest ``k`` of each of its pitchers, so no table of all pairs ever exists.
    """
    weights = _weights(league)
    profiles = written_table(_profiles(cells, F.lit(None)).where("pitcher is not null"), "profiles")
    blocks = max(1, -(-profiles.count() // BLOCK_PITCHERS))
    dealt = profiles.withColumn("_block", F.pmod(F.xxhash64("pitcher"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    left = dealt.withColumnRenamed("_block", "left").withColumn("right", every)
    right = dealt.withColumnRenamed("_block", "right").withColumn("left", every)
    right = right.toDF(*right.columns)
    near = (
        left.groupBy("left", "right")
        .cogroup(right.groupBy("left", "right"))
        .applyInArrow(
            lambda one, other: _nearest(one, other, weights, k),
            "pitcher long, neighbour long, distance double, place double",
        )
    )
    order = Window.partitionBy("pitcher").orderBy("place", "neighbour")
    names = directory.select(F.col("id").alias("neighbour"), F.col("name").alias("neighbour_name"))
    return (
        near.withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
        .join(names, "neighbour", "left")
        .select("pitcher", "position", "neighbour", "neighbour_name", "distance")
    )


def _matrix(table: pa.Table) -> np.ndarray:
    """Profiles as rows; a count that a pitcher was never seen in is NaN."""
    values = table["profile"].combine_chunks().flatten()
    return values.to_numpy(zero_copy_only=False).astype(np.float64).reshape(table.num_rows, -1)


def _nearest(one: pa.Table, other: pa.Table, weights: np.ndarray, k: int) -> pa.Table:
    """For each pitcher of one block, the ``k`` nearest of the other."""
    other = other.sort_by("pitcher")
    ids, others = one["pitcher"].to_numpy(), other["pitcher"].to_numpy()
    found = [np.zeros((0, 2))]
    names = [np.zeros((0, 2), np.int64)]
    if len(ids) and len(others):
        left, right = _matrix(one), _matrix(other)
        for begin in range(0, len(ids), STRIPE):
            stripe = left[begin : begin + STRIPE]
            total = np.zeros((len(stripe), len(others)))
            weight = np.zeros_like(total)
            for count, freq in enumerate(weights):
                gap = np.abs(stripe[:, count, None] - right[:, count])
                shared = ~np.isnan(gap)
                total += np.where(shared, freq * gap, 0)
                weight += freq * shared
            with np.errstate(invalid="ignore", divide="ignore"):
                distance = total / weight
            own = ids[begin : begin + STRIPE, None] == others
            place = np.where(own | ~(weight > 0), np.inf, np.round(distance, RANK_DECIMALS))
            # Sorting is stable, so that equal places keep the order of the ids.
            order = np.argsort(place, axis=1, kind="stable")[:, :k]
            row, column = np.repeat(np.arange(len(stripe)), order.shape[1]), order.ravel()
            kept = np.isfinite(place[row, column])
            row, column = row[kept], column[kept]
            names.append(np.stack([ids[begin + row], others[column]], 1))
            found.append(np.stack([distance[row, column], place[row, column]], 1))
    pitchers, distances = np.concatenate(names), np.concatenate(found)
    return pa.table(
        {
            "pitcher": pitchers[:, 0],
            "neighbour": pitchers[:, 1],
            "distance": distances[:, 0],
            "place": distances[:, 1],
        }
    )


def pitcher_archetypes(
    cells: DataFrame, league: DataFrame, k: int = 4
) -> tuple[DataFrame, DataFrame]:
    """Sort the qualified pitchers into ``k`` groups around their mean profiles.

    A profile holds the departure in every count, 0 where the pitcher was never seen. Two are as far
    apart as the square root of their squared differences, weighted by league frequency. There are fewer
    groups if there are fewer distinct profiles, and none is empty.

    Returns the pitchers (``pitcher, archetype, members, distance``; larger groups come first) and the
    centers (``archetype, count, center, members``).

    The first centers are pitchers as far from each other as can be. Then every pitcher joins the nearest
    center and the centers move to their groups' means, until they come back to where they have been. Only
    the centers, ``k`` rows, ever reach the Spark driver. The same input always gives the same groups.
    """
    spark = cells.sparkSession
    weights = _weights(league)
    whole = _profiles(cells, F.lit(0.0)).select(
        "pitcher", F.transform("profile", lambda x: F.round(x * UNITS).cast("long")).alias("profile")
    )
    profiles = written_table(whole, "profiles")
    centers = _first_centers(profiles, weights, k)
    seen: set[tuple] = set()
    while centers and tuple(centers) not in seen:
        seen.add(tuple(centers))
        centers = _moved(profiles, weights, centers)
    # Without any pitcher there is no center either; any column will do then.
    nearest = _to_nearest(centers or [(0,) * len(weights)], weights)
    grouped = written_table(profiles.select("pitcher", nearest.alias("to")), "groups")
    sizes = dict(grouped.groupBy("to.center").count().collect())
    order = sorted(sizes, key=lambda i: (-sizes[i], i))
    groups = spark.createDataFrame(
        [(i, place + 1, sizes[i]) for place, i in enumerate(order)],
        "center int, archetype int, members long",
    )
    rows = [
        (place + 1, count, value / UNITS, sizes[i])
        for place, i in enumerate(order)
        for count, value, freq in zip(COUNTS, centers[i], weights)
        if freq > 0
    ]
    pitchers = grouped.select("pitcher", F.col("to.center").alias("center"), F.sqrt("to.square").alias("distance"))
    return (
        pitchers.join(F.broadcast(groups), "center").select("pitcher", "archetype", "members", "distance"),
        spark.createDataFrame(rows, "archetype int, count string, center double, members long"),
    )


def _to_nearest(centers: list[tuple], weights: np.ndarray) -> Column:
    """Struct of the squared distance to the nearest center and that center's index."""
    wide = F.array(*[F.lit(float(w)) for w in weights])

    def square(center: tuple) -> Column:
        gaps = F.zip_with("profile", F.array(*[F.lit(float(x)) for x in center]), lambda x, y: (x - y) / UNITS)
        return F.aggregate(F.zip_with(gaps, wide, lambda gap, w: w * gap * gap), F.lit(0.0), lambda a, b: a + b)

    nearest = [F.struct(square(c).alias("square"), F.lit(i).alias("center")) for i, c in enumerate(centers)]
    return F.array_min(F.array(*nearest))


def _farthest(profiles: DataFrame, weights: np.ndarray, centers: list[tuple]) -> tuple[float, tuple]:
    """The profile farthest from its nearest center, and its squared distance."""
    far = F.struct(_to_nearest(centers, weights)["square"].alias("square"), (-F.col("pitcher")).alias("p"))
    row = profiles.agg(F.max(F.struct(far.alias("far"), "profile")).alias("found")).first()["found"]
    return (row["far"]["square"], tuple(row["profile"])) if row else (0.0, ())


def _first_centers(profiles: DataFrame, weights: np.ndarray, k: int) -> list[tuple]:
    """Up to ``k`` distinct profiles, each the farthest from those before; the first from the origin."""
    _, profile = _farthest(profiles, weights, [(0,) * len(weights)])
    centers = [profile] if profile else []
    while centers and len(centers) < k:
        square, profile = _farthest(profiles, weights, centers)
        if square == 0:
            break
        centers.append(profile)
    return centers


def _moved(profiles: DataFrame, weights: np.ndarray, centers: list[tuple]) -> list[tuple]:
    """The means of the groups around ``centers``; an empty group restarts at the farthest profile."""
    rows = (
        profiles.select("profile", _to_nearest(centers, weights)["center"].alias("center"))
        .groupBy("center")
        .agg(F.count("*"), *[F.sum(F.col("profile")[i].cast("decimal(38, 0)")) for i in range(len(weights))])
        .collect()
    )
    means = {center: tuple(round(total / size) for total in sums) for center, size, *sums in rows}
    moved = [means[i] for i in range(len(centers)) if i in means]
    while len(moved) < len(centers):
        moved.append(_farthest(profiles, weights, moved)[1])
    return moved
