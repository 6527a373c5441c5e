"""Global ranks and positions without funnelling all rows through one task.

A plain ``rank().over(Window.orderBy(...))`` moves every row into a single partition. Instead,
rows are first collapsed into their distinct sort keys (so a value shared by millions of rows is
one row), keys are spread over order-preserving buckets, bucket sizes are summed (at most
``buckets`` rows reach the one small global step), and each key's place is the rows in earlier
buckets plus the rows before it inside its own bucket (a window partitioned by bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countmix.functions import RANK_DECIMALS
from countmix.session import written_table

#: Buckets for scores known to lie in [0, 1].
SCORE_BUCKETS = 4096

#: Leading characters of a name that form its bucket.
NAME_PREFIX = 2


def _over(groups: list[str], order: str = "") -> str:
    """SQL text of a window over ``groups``; with ``order``, over the rows before this one."""
    parts = f"PARTITION BY {', '.join(f'`{group}`' for group in groups)}" if groups else ""
    before = f"ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING" if order else ""
    return f"OVER ({parts} {before})"


def _places(
    keys: DataFrame,
    bucket: str,
    descending: bool,
    order: str,
    bounded_buckets: bool,
    groups: list[str] | None = None,
) -> DataFrame:
    """For distinct key rows carrying weight ``_n``: ``_before`` (weight of keys strictly before,
    in the given order, within the same ``groups``) and ``_total`` (all weight of the group).
    ``bucket`` and ``order`` are SQL text. ``bounded_buckets`` says the bucket expression (times the
    groups) has a fixed number of values, so the bucket table may be broadcast."""
    groups = groups or []
    keyed = keys.selectExpr("*", f"{bucket} AS _bucket")
    sizes = keyed.groupBy(*groups, "_bucket").agg(F.expr("sum(_n) AS _bucket_n"))
    bucket_order = "_bucket DESC" if descending else "_bucket"
    offsets = sizes.selectExpr(
        *[f"`{group}`" for group in groups],
        "_bucket",
        f"coalesce(sum(_bucket_n) {_over(groups, bucket_order)}, 0) AS _offset",
        f"sum(_bucket_n) {_over(groups)} AS _total",
    )
    inside = _over([*groups, "_bucket"], order)
    placed = keyed.selectExpr("*", f"coalesce(sum(_n) {inside}, 0) AS _inside")
    if bounded_buckets:
        offsets = F.broadcast(offsets)
    return placed.join(offsets, on=[*groups, "_bucket"], how="inner").selectExpr(
        *[f"`{c}`" for c in keys.columns if c != "_n"], "_offset + _inside AS _before", "_total"
    )


def rank_by_score(
    df: DataFrame,
    score: str,
    rank_col: str = "rank",
    total_col: str | None = "outof",
    groups: list[str] | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1 + rows whose score, rounded to 12 decimals, is strictly greater.

    Equal rounded scores share a rank and leave a gap after them. ``total_col`` (if given) is the
    number of rows with a score. With ``groups``, ranks and totals are computed within each group
    (the groups must be few, e.g. a handful of dates or splits). Scores must lie in [0, 1]; rows
    with a NULL score get NULLs.
    """
    groups = groups or []
    with_key = df.selectExpr("*", f"round(`{score}`, {RANK_DECIMALS}) AS _key")
    keys = with_key.where("_key IS NOT NULL").groupBy(*groups, "_key").agg(F.expr("count(1) AS _n"))
    places = _places(
        keys,
        f"least(greatest(floor(_key * {SCORE_BUCKETS}), 0), {SCORE_BUCKETS - 1})",
        descending=True,
        order="_key DESC",
        bounded_buckets=True,
        groups=groups,
    )
    cols = [*[f"`{group}`" for group in groups], "_key", f"CAST(_before + 1 AS INT) AS `{rank_col}`"]
    if total_col:
        cols.append(f"CAST(_total AS BIGINT) AS `{total_col}`")
    return with_key.join(places.selectExpr(*cols), on=[*groups, "_key"], how="left").drop("_key")


def position_by_name(
    df: DataFrame, name: str, tie: str, position_col: str = "position"
) -> DataFrame:
    """Add ``position_col``: 1-based place ordered by ``name`` (binary order), then ``tie``.

    ``(name, tie)`` must be unique and ``name`` non-null.
    """
    keys = df.select(name, tie).withColumn("_n", F.lit(1).cast("bigint"))
    bucket = f"substring(`{name}`, 1, {NAME_PREFIX})"
    places = _places(keys, bucket, descending=False, order=f"`{name}`, `{tie}`", bounded_buckets=False)
    return df.join(
        places.select(name, tie, (F.col("_before") + 1).cast("int").alias(position_col)),
        on=[name, tie],
        how="inner",
    )


def position_in_order(df: DataFrame, order: list[Column], position_col: str = "position") -> DataFrame:
    """Add ``position_col``: 1-based place in any order that Spark can sort by.

    The rows are sorted over all tasks and written once. Spark's monotonic id numbers the rows of each
    sorted part, and a table with one row per part tells how many rows the earlier parts hold.
    """
    placed = written_table(df.orderBy(*order).withColumn("_id", F.monotonically_increasing_id()), "sorted")
    placed = placed.withColumn("_part", F.shiftright("_id", 33))
    parts = placed.groupBy("_part").agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_rows").over(earlier), F.lit(0))
    parts = parts.select("_part", "_first", before.alias("_before"))
    place = F.col("_before") + F.col("_id") - F.col("_first") + 1
    return placed.join(parts, "_part").select(*df.columns, place.cast("int").alias(position_col))
