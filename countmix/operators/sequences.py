"""How far fastball use depends on the pitch thrown just before, scored the way counts are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countmix.functions import flag_count, share
from countmix.operators.lookups import name_of
from countmix.operators.scores import grouped_published_scores
from countmix.operators.states import PITCH_ORDER, in_long_games, in_pieces
from countmix.session import checkpointed

FIRST = "first"


def previous_class(
    eligible: DataFrame,
    order: list[str] | None = None,
    piece: list[Column] | None = None,
    long_games: DataFrame | None = None,
) -> DataFrame:
    """Add ``previous``: the ``fastball`` class of the same pitcher's previous row in the same at-bat,
    or ``'first'``.

    Only scorable pitches should be given, so that others are passed over. As for the counts, an at-bat
    is spread over tasks in pieces; the first row of a piece takes the class from the last piece before
    it in which the pitcher threw. With ``long_games`` (see :func:`~countmix.operators.states.find_long_games`),
    only those games are searched for earlier pieces.
    """
    order = order or PITCH_ORDER
    keys = ["_at_bat", "_pitcher", "_piece"]
    # A struct compares as equal where the pitcher is NULL.
    keyed = in_pieces(eligible, order, piece).withColumn("_pitcher", F.struct("pitcher"))
    in_piece = Window.partitionBy(*keys).orderBy(*order)
    rows = keyed.select("*", F.lag("fastball", 1).over(in_piece).alias("_here"))
    by_piece = Window.partitionBy("_at_bat", "_pitcher").orderBy("_piece")
    final = keyed.groupBy(*keys).agg(F.max_by("fastball", F.struct(*order)).alias("_final"))
    final = in_long_games(final, long_games)
    before = final.select(*keys, F.lag("_final", 1).over(by_piece).alias("_before")).where(
        "_before is not null"
    )
    previous = F.coalesce("_here", "_before", F.lit(FIRST))
    return rows.join(before, keys, "left").select(*eligible.columns, previous.alias("previous"))


def sequence_predictivity(
    eligible: DataFrame,
    ranking: DataFrame,
    directory: DataFrame,
    threshold: int = 1500,
    long_games: DataFrame | None = None,
) -> DataFrame:
    """Per qualified pitcher: ``sequence_score``, the published score with the previous pitch's class in
    place of the count; ``count_score``, the published score itself; and the fastball share after a
    fastball and after an offspeed pitch, NULL if there was none."""
    fast = flag_count(F.col("fastball") == "F")
    # Read three times below: at most three rows per pitcher.
    tallies = checkpointed(
        previous_class(eligible, long_games=long_games)
        .groupBy("pitcher", F.col("previous").alias("count"))
        .agg(F.count("*").alias("num_count"), fast.alias("n_fast"))
    )
    scores = grouped_published_scores(tallies, []).where(F.col("num_total") > threshold)

    def after(previous: str) -> Column:
        return F.max(F.when(F.col("count") == previous, share(F.col("n_fast"), F.col("num_count"))))

    shares = tallies.groupBy("pitcher").agg(
        after("F").alias("after_fastball"), after("O").alias("after_offspeed")
    )
    scored = (
        scores.select("pitcher", F.col("mixingscore").alias("sequence_score"))
        .join(ranking.select("pitcher", F.col("mixingscore").alias("count_score")), "pitcher", "left")
        .join(shares, "pitcher", "left")
    )
    return name_of(scored, directory, "pitcher", "pitcher_name").select(
        "pitcher", "pitcher_name", "sequence_score", "count_score", "after_fastball", "after_offspeed"
    )
