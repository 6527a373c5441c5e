"""Forecast the next pitch from what a batter can know before it is thrown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countmix.functions import flag_count, share
from countmix.operators.analysis import game_date
from countmix.operators.sequences import previous_class
from countmix.session import written_table

#: What a pitch is thrown in, besides its count: the class of the pitcher's previous pitch in the
#: at-bat, and whether batter and pitcher use the same hand.
SITUATION = ["count", "previous", "hands"]


def _log_odds(fast: Column, n: Column) -> Column:
    """Log-odds of a fastball, with half a pitch of either class added."""
    return F.log((fast + 0.5) / (n - fast + 0.5))


def _chance(log_odds: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-log_odds))


def _odds(chance: Column) -> Column:
    return F.log(chance / (F.lit(1.0) - chance))


def next_pitch_forecast(
    eligible: DataFrame, split_date: str = "2016-09-01", prior_strength: float = 120.0
) -> DataFrame:
    """Probability of a fastball for every scorable pitch dated on or after ``split_date``, learned from
    those before it.

    The estimate narrows in three steps: the pitcher's share, the pitcher in this count, the pitcher in
    this count after the same class of pitch and against the same hand. Each step starts from the one
    before, moved by what the league does there, as if ``prior_strength`` pitches had shown it. Rare
    situations so lean on the league, and frequent ones on the pitcher.

    ``baseline`` is the pitcher's plain share before the date, or the league's for a pitcher without
    pitches then. Pitches without a valid game date take no part.
    """
    split = F.lit(split_date).cast("date")
    pitches = previous_class(eligible).select(
        "pitch_id", "pitcher", "count", "previous", "fastball",
        F.coalesce(F.col("hand_match").cast("string"), F.lit("unknown")).alias("hands"),
        (game_date() >= split).alias("_later"),
    )
    # Situations that only occur later are kept, without any pitches learned from.
    pitches = written_table(pitches.where("_later is not null"), "dated_pitches")
    learned = pitches.groupBy("pitcher", *SITUATION).agg(
        flag_count(~F.col("_later")).alias("n"),
        flag_count(~F.col("_later") & (F.col("fastball") == "F")).alias("fast"),
    )

    def total(column: str, *keys: str) -> Column:
        return F.sum(column).over(Window.partitionBy(*keys))

    # A row for each of the few situations there are.
    league = learned.groupBy(*SITUATION).agg(F.sum("n").alias("n"), F.sum("fast").alias("fast"))
    in_count = _log_odds(total("fast", "count"), total("n", "count"))
    league = league.select(
        *SITUATION,
        total("n").alias("_league_n"),
        total("fast").alias("_league_fast"),
        (in_count - _log_odds(total("fast"), total("n"))).alias("_count_shift"),
        (_log_odds(F.col("fast"), F.col("n")) - in_count).alias("_situation_shift"),
    )

    def narrowed(prior: Column, fast: Column, n: Column) -> Column:
        return (fast + prior * prior_strength) / (n + prior_strength)

    model = learned.join(F.broadcast(league), SITUATION).select(
        "*",
        total("n", "pitcher").alias("_own_n"),
        total("fast", "pitcher").alias("_own_fast"),
        total("n", "pitcher", "count").alias("_cell_n"),
        total("fast", "pitcher", "count").alias("_cell_fast"),
    )
    overall = _chance(_log_odds(F.col("_league_fast"), F.col("_league_n")))
    model = model.withColumn("_own", narrowed(overall, F.col("_own_fast"), F.col("_own_n")))
    prior = _chance(_odds(F.col("_own")) + F.col("_count_shift"))
    model = model.withColumn("_cell", narrowed(prior, F.col("_cell_fast"), F.col("_cell_n")))
    prior = _chance(_odds(F.col("_cell")) + F.col("_situation_shift"))
    model = model.select(
        "pitcher", *SITUATION,
        narrowed(prior, F.col("fast"), F.col("n")).alias("probability"),
        F.coalesce(
            share(F.col("_own_fast"), F.col("_own_n")), share(F.col("_league_fast"), F.col("_league_n"))
        ).alias("baseline"),
    )
    return pitches.where("_later").join(model, ["pitcher", *SITUATION]).select(
        "pitch_id", "pitcher", "probability", (F.col("fastball") == "F").alias("fastball"), "baseline"
    )
