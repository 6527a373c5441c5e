"""At-bat level reports.

All but :func:`at_bat_ends` consume :func:`countmix.operators.states.count_states` output, which is
already hash-partitioned by the at-bat key, so per-at-bat aggregates need no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countmix.functions import share
from countmix.operators.lookups import unique_lookup
from countmix.operators.states import AT_BAT, PITCH_ORDER

#: Outcome classes with which the batter reaches base.
ON_BASE = ["Hit", "BB", "HBP"]


def at_bat_ends(pitches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per at-bat with the ``pitcher``, ``batter`` and outcome class of its final pitch.

    ``pitches`` holds one row per pitch. Only each task's last pitch of an at-bat is exchanged.
    """
    end = F.max_by(F.struct("pitcher", "batter", "event"), F.struct(*PITCH_ORDER))
    ends = pitches.groupBy(*AT_BAT).agg(end.alias("_end")).select(*AT_BAT, "_end.*")
    return ends.join(unique_lookup(outcomes, "event", ["simple_event"]), "event", "left").select(
        *AT_BAT, "pitcher", "batter", "simple_event"
    )


def at_bat_summary(states: DataFrame) -> DataFrame:
    """One row per at-bat: pitch count, first and last pitcher, distinct pitchers, the final
    pitch's outcome, the count before it and whether that matches the stored final count."""
    order = F.struct("pitch_seq", "pitch_id")
    summary = states.groupBy(*AT_BAT).agg(
        F.count(F.lit(1)).alias("n_pitches"),
        F.min_by("pitcher", order).alias("first_pitcher"),
        F.max_by("pitcher", order).alias("last_pitcher"),
        F.size(F.collect_set("pitcher")).cast("bigint").alias("n_pitchers"),
        F.max_by("event", order).alias("event"),
        F.max_by("simple_event", order).alias("simple_event"),
        F.max_by("count", order).alias("last_count"),
        F.max_by("final_count", order).alias("final_count"),
    )
    return summary.withColumn(
        "consistent", F.coalesce(F.col("last_count") == F.col("final_count"), F.lit(False))
    )


def pitcher_change_at_bats(states: DataFrame) -> DataFrame:
    """Pitches thrown by a different pitcher than the previous pitch of the same at-bat, with the
    count the new pitcher inherited."""
    return states.where(
        F.col("prev_pitcher").isNotNull() & (F.col("prev_pitcher") != F.col("pitcher"))
    ).select(
        *AT_BAT,
        "pitch_seq",
        F.col("prev_pitcher").alias("from_pitcher"),
        F.col("pitcher").alias("to_pitcher"),
        F.col("count").alias("inherited_count"),
    )


def count_transitions(states: DataFrame) -> DataFrame:
    """How often each count leads to each next state (the outcome class on final pitches)."""
    pairs = states.groupBy("count", "next_count").agg(F.count(F.lit(1)).alias("n"))
    return pairs.select(
        "count", "next_count", "n",
        share(F.col("n"), F.sum("n").over(Window.partitionBy("count"))).alias("share"),
    )


def outcome_by_count(states: DataFrame) -> DataFrame:
    """Outcome classes of at-bats by the count before their final pitch."""
    finals = states.where(F.col("last")).groupBy("count", "simple_event").agg(
        F.count(F.lit(1)).alias("n")
    )
    return finals.select(
        "count", "simple_event", "n",
        share(F.col("n"), F.sum("n").over(Window.partitionBy("count"))).alias("share"),
    )
