"""Reports that follow pitchers from game to game: their game log, and when they changed habits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countmix.functions import flag_count, share
from countmix.operators.analysis import game_date
from countmix.operators.lookups import name_of, unique_lookup

#: Gains this close to the highest count as equal to it.
GAIN_TOLERANCE = 1e-6


def pitcher_game_log(
    pitches: DataFrame, ends: DataFrame, classes: DataFrame, directory: DataFrame
) -> DataFrame:
    """One row per game and pitcher: what they threw, how their at-bats ended, how rested they were.

    ``pitches`` holds one row per pitch and ``ends`` one per at-bat (see :func:`at_bat_ends`), which
    counts for the pitcher who ended it. ``fastball_speed`` leaves out missing speeds and those of 0.
    ``days_rest`` counts from the latest earlier date, so that two games on one date share it, and
    ``pitches_7_days`` covers the game's date and the six days before. Both are NULL without a date.
    """
    speed = F.when((F.col("fastball") == "F") & (F.col("start_speed") > 0), F.nanvl("start_speed", F.lit(None)))
    thrown = (
        pitches.join(unique_lookup(classes, "pitch_type", ["fastball"]), "pitch_type", "left")
        .groupBy("gid", "pitcher")
        .agg(F.count("*").alias("pitches"), F.avg(speed).alias("fastball_speed"))
    )
    ended = ends.groupBy("gid", "pitcher").agg(
        F.count("*").alias("batters"),
        flag_count(F.col("simple_event") == "Hit").alias("hits"),
        flag_count(F.col("simple_event") == "BB").alias("walks"),
        flag_count(F.col("simple_event") == "K").alias("strikeouts"),
    )
    games = thrown.join(ended, ["gid", "pitcher"], "left").withColumn("game_date", game_date())
    games = games.withColumn("_day", F.unix_date("game_date"))
    by_day = Window.partitionBy("pitcher").orderBy("_day")
    day_before = F.max("_day").over(by_day.rangeBetween(Window.unboundedPreceding, -1))
    week = F.sum("pitches").over(by_day.rangeBetween(-6, 0))
    rested = games.select(
        "*",
        (F.col("_day") - day_before).alias("days_rest"),
        F.when(F.col("_day").isNotNull(), week).alias("pitches_7_days"),
    )
    return name_of(rested, directory, "pitcher", "pitcher_name").select(
        "gid", "pitcher", "pitcher_name", "game_date", "pitches",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ["batters", "hits", "walks", "strikeouts"]],
        "fastball_speed", "days_rest", "pitches_7_days",
    )


def _log_likelihood(n: Column, fast: Column) -> Column:
    """Log-likelihood of ``fast`` fastballs among ``n`` pitches under their own share."""

    def term(part: Column) -> Column:
        return F.when(part > 0, part * F.log(part / n)).otherwise(0.0)

    return term(fast) + term(n - fast)


def fastball_change_dates(eligible: DataFrame, directory: DataFrame, threshold: int = 1500) -> DataFrame:
    """The date that best splits each qualified pitcher's season by fastball share.

    ``gain`` is how much likelier the pitches are with one share before the date and another from it
    on. Of dates that gain equally, the earliest is taken. A pitcher who threw on fewer than two known
    dates has no split. Pitches are tallied by pitcher and date first, so no pitcher is a hot group.
    """
    days = eligible.groupBy("pitcher", game_date().alias("_date")).agg(
        F.count("*").alias("_n"), flag_count(F.col("fastball") == "F").alias("_fast")
    )
    season = Window.partitionBy("pitcher")
    earlier = season.orderBy("_date").rowsBetween(Window.unboundedPreceding, -1)
    # Undated pitches count toward qualification only.
    dated = F.col("_date").isNotNull()
    days = days.withColumn("_thrown", F.sum("_n").over(season)).where(F.col("_thrown") > threshold)
    days = days.withColumns({c: F.when(dated, F.col(c)).otherwise(0) for c in ["_n", "_fast"]})
    n, fast = F.sum("_n").over(season), F.sum("_fast").over(season)
    n_before, fast_before = F.sum("_n").over(earlier), F.sum("_fast").over(earlier)
    splits = days.select(
        "pitcher", "_date", n.alias("_all"), fast.alias("_all_fast"),
        n_before.alias("_before"), fast_before.alias("_before_fast"),
    )
    after, after_fast = F.col("_all") - F.col("_before"), F.col("_all_fast") - F.col("_before_fast")
    gain = (
        _log_likelihood(F.col("_before"), F.col("_before_fast"))
        + _log_likelihood(after, after_fast)
        - _log_likelihood(F.col("_all"), F.col("_all_fast"))
    )
    splits = splits.select(
        "pitcher",
        F.when(
            dated & (F.col("_before") > 0),
            F.struct(
                F.col("_date").alias("change_date"),
                gain.alias("gain"),
                share(F.col("_before_fast"), F.col("_before")).alias("share_before"),
                share(after_fast, after).alias("share_after"),
            ),
        ).alias("_split"),
    ).withColumn("_best", F.max("_split.gain").over(season))
    near_best = F.col("_split.gain") >= F.col("_best") - GAIN_TOLERANCE
    found = splits.groupBy("pitcher").agg(F.min(F.when(near_best, F.col("_split"))).alias("_split"))
    return name_of(found.select("pitcher", "_split.*"), directory, "pitcher", "pitcher_name").select(
        "pitcher", "pitcher_name", "change_date", "gain", "share_before", "share_after"
    )
