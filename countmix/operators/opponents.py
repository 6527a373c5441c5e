"""What pitchers and batters do to each other: adjusted rates, and what repeated meetings change."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countmix.functions import flag_count, share
from countmix.operators.atbats import ON_BASE
from countmix.operators.states import AT_BAT
from countmix.session import checkpointed, written_table

#: How far an effect may be from its exact value.
EFFECT_TOLERANCE = 1e-7


def opponent_adjusted_rates(ends: DataFrame, shrinkage: float = 100.0) -> DataFrame:
    """How often each pitcher's and each batter's at-bats reach base, adjusted for the opponents.

    Every pitcher and every batter has an effect on the mean result. The effects minimize the squared
    error over all at-bats plus ``shrinkage`` (above 0) times the sum of squared effects. At-bats
    without an outcome class are left out.

    At-bats are tallied into matchups once. With the batters' effects put in terms of the pitchers',
    a linear system in the pitchers' effects remains, which is solved by conjugate gradients: a step
    sends one number per pitcher through the matchups and back. All eigenvalues of the system are at
    least ``shrinkage``, so the length of the residual bounds the error of every effect.
    """
    if shrinkage <= 0:
        raise ValueError("shrinkage must be above 0, or the effects are not unique")
    on_base = flag_count(F.col("simple_event").isin(ON_BASE))
    matchups = written_table(
        ends.where("simple_event is not null")
        .groupBy("pitcher", "batter")
        .agg(F.count("*").alias("n"), on_base.alias("reached")),
        "matchups",
    )
    mean = matchups.agg(share(F.sum("reached"), F.sum("n"))).first()[0] or 0.0
    surplus = F.col("reached") - F.col("n") * mean
    pitchers = _pitcher_effects(matchups.withColumn("surplus", surplus), shrinkage)
    batters = _given_opponents(
        matchups.withColumn("surplus", surplus).join(pitchers, "pitcher"), "batter", shrinkage
    )
    roles = []
    for role, effects in (("pitcher", pitchers), ("batter", batters)):
        own = matchups.groupBy(role).agg(F.sum("n").alias("at_bats"), F.sum("reached").alias("_reached"))
        roles.append(
            own.join(effects, role).select(
                F.lit(role).alias("role"),
                F.col(role).alias("player"),
                "at_bats",
                share(F.col("_reached"), F.col("at_bats")).alias("raw_rate"),
                (F.col("effect") + mean).alias("adjusted_rate"),
            )
        )
    return roles[0].unionByName(roles[1])


def _given_opponents(matchups: DataFrame, role: str, shrinkage: float) -> DataFrame:
    """Best ``effect`` of each player in ``role``, given the ``effect`` of their opponents."""
    left = F.sum(F.col("surplus") - F.col("n") * F.col("effect"))
    return matchups.groupBy(role).agg((left / (F.sum("n") + shrinkage)).alias("effect"))


def _pitcher_effects(matchups: DataFrame, shrinkage: float) -> DataFrame:
    """Solve for the pitchers' effects: ``pitcher, effect``."""
    nobody = matchups.withColumn("effect", F.lit(0.0))
    batters = _given_opponents(nobody, "batter", shrinkage)
    left = F.sum(F.col("surplus") - F.col("n") * F.col("effect"))
    state = checkpointed(
        matchups.join(batters, "batter")
        .groupBy("pitcher")
        .agg((F.sum("n") + shrinkage).alias("scale"), left.alias("residual"))
        .select(
            "pitcher", "scale", "residual", F.lit(0.0).alias("effect"),
            (F.col("residual") / F.col("scale")).alias("direction"),
        )
    )
    residual, direction, image = F.col("residual"), F.col("direction"), F.col("image")
    length = math.sqrt(state.agg(F.sum(residual * residual)).first()[0] or 0.0)
    while length > EFFECT_TOLERANCE * shrinkage:
        answered = (
            matchups.join(state.select("pitcher", "direction"), "pitcher")
            .groupBy("batter")
            .agg((F.sum(F.col("n") * direction) / (F.sum("n") + shrinkage)).alias("answer"))
        )
        back = (
            matchups.join(answered, "batter")
            .groupBy("pitcher")
            .agg(F.sum(F.col("n") * F.col("answer")).alias("back"))
        )
        moved = checkpointed(
            state.join(back, "pitcher").select(
                *state.columns, (F.col("scale") * direction - F.col("back")).alias("image")
            )
        )
        sums = moved.agg(
            F.sum(residual * residual / F.col("scale")).alias("now"),
            F.sum(direction * image).alias("bend"),
        ).first()
        step = sums.now / sums.bend
        stepped = moved.select(
            "pitcher", "scale", "direction",
            (residual - step * image).alias("residual"),
            (F.col("effect") + step * direction).alias("effect"),
        )
        after = stepped.agg(
            F.sum(residual * residual / F.col("scale")).alias("next"),
            F.sum(residual * residual).alias("squares"),
        ).first()
        length = math.sqrt(after.squares)
        turned = residual / F.col("scale") + (after.next / sums.now) * direction
        state = stepped.withColumn("direction", turned)
    return state.select("pitcher", "effect")


def familiarity_effect(ends: DataFrame, eligible: DataFrame) -> DataFrame:
    """Outcomes and fastball use by how often pitcher and batter have met this season.

    An at-bat's ``meeting`` is its place among those of the same pitcher and batter. The expected
    values say what the same pitchers do over all meetings: they allow for good pitchers being met
    more often. Pitches of a pitcher relieved within the at-bat count toward that pitcher's usual
    fastball share only. Rows are tallied by pitcher before anything is compared.
    """
    met = Window.partitionBy("pitcher", "batter").orderBy(*AT_BAT)
    meetings = written_table(
        ends.select(*AT_BAT, "pitcher", "simple_event", F.row_number().over(met).cast("bigint").alias("meeting")),
        "meetings",
    )
    tallies = meetings.groupBy("pitcher", "meeting").agg(
        F.count("*").alias("_at_bats"),
        F.count("simple_event").alias("_known"),
        flag_count(F.col("simple_event").isin(ON_BASE)).alias("_reached"),
    )
    own = Window.partitionBy("pitcher")
    usual = share(F.sum("_reached").over(own), F.sum("_known").over(own))
    results = tallies.withColumn("_usual", usual).groupBy("meeting").agg(
        F.sum("_at_bats").alias("at_bats"),
        share(F.sum("_reached"), F.sum("_known")).alias("on_base"),
        share(F.sum(F.col("_usual") * F.col("_known")), F.sum("_known")).alias("expected_on_base"),
    )
    thrown = (
        eligible.join(meetings.select(*AT_BAT, "pitcher", "meeting"), [*AT_BAT, "pitcher"], "left")
        .groupBy("pitcher", "count", "meeting")
        .agg(F.count("*").alias("_n"), flag_count(F.col("fastball") == "F").alias("_fast"))
    )
    cell = Window.partitionBy("pitcher", "count")
    usual = share(F.sum("_fast").over(cell), F.sum("_n").over(cell))
    pitches = thrown.withColumn("_usual", usual).where("meeting is not null").groupBy("meeting").agg(
        F.sum("_n").alias("pitches"),
        share(F.sum("_fast"), F.sum("_n")).alias("fastball_share"),
        share(F.sum(F.col("_usual") * F.col("_n")), F.sum("_n")).alias("expected_fastball_share"),
    )
    return results.join(pitches, "meeting", "left").select(
        "meeting", "at_bats", "on_base", "expected_on_base",
        F.coalesce("pitches", F.lit(0)).alias("pitches"), "fastball_share", "expected_fastball_share",
    )
