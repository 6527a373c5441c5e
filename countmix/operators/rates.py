"""Per-cell fastball rates, pitcher profiles and league count weights.

A *cell* is one (pitcher, count) pair. The scorable pitches are aggregated once into cells
(partial aggregation map-side, so a pitcher throwing a tenth of all pitches is no hot spot);
everything per pitcher or per count is then computed over cells, at most 12 rows per pitcher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countmix.functions import flag_count, share, share_sql

CELL_KEY = ["pitcher", "count", "balls", "strikes"]

#: Fastball families whose share of a pitcher's pitches is flagged: (flag, simplified type).
REPERTOIRE_TYPES = [
    ("sinker", "SI"),
    ("twoseam", "FT"),
    ("sinkfast", "FS"),
    ("cutter", "FC"),
    ("fourseam", "FF"),
]


def cell_tallies(eligible: DataFrame, groups: list[str] | None = None) -> DataFrame:
    """Cells with ``num_count`` (pitches), ``n_fast`` (fastballs) and one tally per flagged type; with
    ``groups``, those of each group apart."""
    types = [f"count_if(simple_pitch_type = '{code}') AS n_{flag}" for flag, code in REPERTOIRE_TYPES]
    sums = ["count(1) AS num_count", "count_if(fastball = 'F') AS n_fast", *types]
    return eligible.groupBy(*CELL_KEY, *(groups or [])).agg(*[F.expr(text) for text in sums])


def total_tallies(group_tallies: DataFrame) -> DataFrame:
    """Cell tallies over all groups, from those of each group apart."""
    sums = ["num_count", "n_fast", *[f"n_{flag}" for flag, _ in REPERTOIRE_TYPES]]
    return group_tallies.groupBy(*CELL_KEY).agg(*[F.sum(column).alias(column) for column in sums])


def count_rates(tallies: DataFrame) -> DataFrame:
    """``ff_p`` (fastball share) and ``num_count`` per observed cell; unseen counts give no row."""
    return tallies.select(
        *CELL_KEY, share(F.col("n_fast"), F.col("num_count")).alias("ff_p"), "num_count"
    )


def pitcher_repertoire(tallies: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Per pitcher: repertoire flags (type share strictly above ``min_share``), ``diffs`` (number
    of flags set), ``num_total`` (scorable pitches) and ``ff_p_total`` (overall fastball share)."""
    per_pitcher = tallies.groupBy("pitcher").agg(
        F.sum("num_count").alias("num_total"),
        F.sum("n_fast").alias("_fast"),
        *[F.sum(f"n_{flag}").alias(f"_{flag}") for flag, _ in REPERTOIRE_TYPES],
    )
    flags = [
        (share(F.col(f"_{flag}"), F.col("num_total")) > F.lit(min_share)).alias(flag)
        for flag, _ in REPERTOIRE_TYPES
    ]
    out = per_pitcher.select("pitcher", *flags, "num_total", "_fast")
    diffs = sum(F.col(flag).cast("int") for flag, _ in REPERTOIRE_TYPES)
    return out.select(
        "pitcher",
        *[flag for flag, _ in REPERTOIRE_TYPES],
        diffs.cast("int").alias("diffs"),
        F.col("num_total").cast("bigint").alias("num_total"),
        share(F.col("_fast"), F.col("num_total")).alias("ff_p_total"),
    )


def league_count_frequency(tallies: DataFrame) -> DataFrame:
    """Each count's ``total`` scorable pitches over all pitchers and its share ``freq``.

    At most 12 rows reach the final single-partition step, whatever the data size.
    """
    totals = tallies.groupBy("count").agg(F.expr("CAST(sum(num_count) AS BIGINT) AS total"))
    return totals.selectExpr("`count`", "total", f"{share_sql('total', 'sum(total) OVER ()')} AS freq")


def frequent_pitch_types(pitches: DataFrame, min_n: int = 150) -> DataFrame:
    """Raw codes each pitcher threw more than ``min_n`` times, before any scorability filter."""
    return (
        pitches.where(F.col("pitch_type").isNotNull())
        .groupBy("pitcher", "pitch_type")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > min_n)
    )


def pitch_mix_by_count(eligible: DataFrame) -> DataFrame:
    """Share of each simplified type among a pitcher's scorable pitches in each count."""
    mix = eligible.groupBy("pitcher", "count", "simple_pitch_type").agg(
        F.count(F.lit(1)).alias("n")
    )
    cell = Window.partitionBy("pitcher", "count")
    return mix.select(
        "pitcher", "count", "simple_pitch_type", "n",
        share(F.col("n"), F.sum("n").over(cell)).alias("share"),
    )


def league_rate_by_count(eligible: DataFrame) -> DataFrame:
    """League fastball share per (count, pitcher's throwing hand), NULL hand as its own group."""
    return eligible.groupBy("count", "p_throws").agg(
        F.count(F.lit(1)).alias("n"),
        share(flag_count(F.col("fastball") == "F"), F.count(F.lit(1))).alias("ff_rate"),
    )
