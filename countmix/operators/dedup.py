"""Duplicate removal for the scraped pitch log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countmix.session import written_table


def dedup_pitches(pitches: DataFrame, key: str = "pitch_id", order: str = "loaded_at") -> DataFrame:
    """One row per ``key``: the copy with the earliest ``order`` value.

    Exact copies and later re-loads of a pitch collapse into its first load. The filter on
    ``row_number() == 1`` lets Spark apply a partial per-group limit before the shuffle, so even a
    key with a huge number of copies sends only one row per map task across the network.
    Columns the caller never selects are pruned below the window.
    """
    first = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last())
    return (
        pitches.withColumn("_copy_rank", F.row_number().over(first))
        .where(F.col("_copy_rank") == 1)
        .drop("_copy_rank")
    )


def without_known_loads(incoming: DataFrame, known: DataFrame, keys: list[str]) -> DataFrame:
    """The pitches of ``incoming`` that ``known`` lacks or holds only from a later load.

    ``keys`` identify a pitch in both tables. A pitch without a load time is only new if it is
    lacking.
    """
    loads = known.select(*[F.col(key).alias(f"_known_{key}") for key in keys], F.col("loaded_at").alias("_known_at"))
    same = [F.col(key) == F.col(f"_known_{key}") for key in keys]
    not_later = F.coalesce(F.col("_known_at") <= F.col("loaded_at"), F.col("loaded_at").isNull())
    return incoming.join(loads, [*same, not_later], "left_anti")


def new_loads(incoming: DataFrame, known: DataFrame | None) -> DataFrame:
    """One row per pitch of ``incoming``, its earliest load, if ``known`` has neither that load nor an
    earlier one.

    Only pitch ids are shuffled to find those that occur more than once, here or in ``known``. The
    whole rows of all other pitches stay where they are.
    """
    ids = incoming.select("pitch_id", F.lit(1).alias("_new"))
    if known is not None:
        ids = ids.union(known.select("pitch_id", F.lit(0)))
    repeated = _repeated(ids, F.sum("_new") > 0)
    first = dedup_pitches(_of(incoming, repeated, "left_semi"))
    if known is not None:
        first = without_known_loads(first, _of(known, repeated, "left_semi"), ["pitch_id"])
    return _of(incoming, repeated, "left_anti").unionByName(first)


def earliest_loads(table: DataFrame) -> DataFrame:
    """What :func:`dedup_pitches` returns, for a table in which few pitches have several loads."""
    repeated = _repeated(table)
    if repeated.isEmpty():
        return table
    return _of(table, repeated, "left_anti").unionByName(dedup_pitches(_of(table, repeated, "left_semi")))


def _repeated(ids: DataFrame, wanted: Column | None = None) -> DataFrame:
    """The pitch ids on several rows, written so that Spark knows how few they are."""
    several = F.count(F.lit(1)) > 1
    counted = ids.groupBy("pitch_id").agg((several if wanted is None else several & wanted).alias("_wanted"))
    return written_table(counted.where("_wanted").select(F.col("pitch_id").alias("_repeated")), "repeated")


def _of(pitches: DataFrame, repeated: DataFrame, how: str) -> DataFrame:
    return pitches.join(repeated, F.col("pitch_id").eqNullSafe(F.col("_repeated")), how)
