"""Standardize each pitcher's per-count fastball shares against the league and score the spread.

For qualified pitchers (more than ``threshold`` scorable pitches), with league weights ``freq``:

* ``ff_p_total_adj = sum(ff_p * freq)`` over the counts the pitcher was seen in (no
  renormalization, so a pitcher who never reached a count can score above zero);
* ``ff_p_diff = ff_p - ff_p_total_adj`` and the weighted terms of the three scores;
* ``mean_abs_diff`` (own-volume weighted), ``sq_diff`` (squared) and the published
  ``mean_abs_diff_2`` (league weighted, no divisor).

League weights always come from all pitchers, qualified or not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countmix.functions import ordered_sum, ordered_sum_sql, rank_key, share, share_sql
from countmix.operators.lookups import name_of
from countmix.operators.ranking import rank_by_score
from countmix.operators.rates import REPERTOIRE_TYPES

SCORE_METRICS = ["sq_diff", "mean_abs_diff", "mean_abs_diff_2"]

DEVIATION_COLUMNS = [
    "pitcher", "pitcher_name", "count", "balls", "strikes", "num_count", "ff_p", "ff_p_total",
    "freq", "ff_p_total_adj", "ff_p_diff", "weighted_diff", "weighted_diff_2", "sq_diff",
]


def qualified_cells(
    tallies: DataFrame,
    league: DataFrame,
    threshold: int = 1500,
    min_share: float = 0.1,
) -> DataFrame:
    """Cells of qualified pitchers with every deviation term, plus ``diffs`` and ``num_total``.

    The per-pitcher window sees at most 12 cells per pitcher; the league table has at most 12 rows
    by construction, so it is broadcast.
    """
    by_pitcher = "OVER (PARTITION BY pitcher)"
    # Whole-pitcher frame in count order: the weighted sum is added in the same order every run.
    in_order = (
        "OVER (PARTITION BY pitcher ORDER BY `count` ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    ff_p = share_sql("n_fast", "num_count")
    num_total = f"sum(num_count) {by_pitcher}"
    flags = [
        f"CAST({share_sql(f'sum(n_{flag}) {by_pitcher}', num_total)} > {float(min_share)!r}D AS INT)"
        for flag, _ in REPERTOIRE_TYPES
    ]
    with_league = tallies.join(F.broadcast(league.select("count", "freq")), on="count", how="left")
    cells = with_league.selectExpr(
        "*",
        f"{ff_p} AS ff_p",
        f"CAST({num_total} AS BIGINT) AS num_total",
        f"{share_sql(f'sum(n_fast) {by_pitcher}', num_total)} AS ff_p_total",
        f"sum({ff_p} * freq) {in_order} AS ff_p_total_adj",
        f"{' + '.join(flags)} AS diffs",
    ).where(F.col("num_total") > F.lit(threshold))
    diff = "(ff_p - ff_p_total_adj)"
    return cells.selectExpr(
        "*",
        f"{diff} AS ff_p_diff",
        f"abs({diff}) * num_count AS weighted_diff",
        f"abs({diff}) * freq AS weighted_diff_2",
        f"{diff} * {diff} * num_count AS sq_diff",
    )


def count_deviations(cells: DataFrame, directory: DataFrame) -> DataFrame:
    """The qualified cells with ``pitcher_name`` and the deviation table's columns."""
    return name_of(cells, directory, "pitcher", "pitcher_name").select(*DEVIATION_COLUMNS)


def predictivity_scores(cells: DataFrame, directory: DataFrame | None) -> DataFrame:
    """One row per qualified pitcher with the three scores, ``ff_p_total`` and ``diffs``.

    Aggregating needs only the pitcher's own cells; the name is joined to the (much smaller)
    per-pitcher result. Without ``directory`` every ``pitcher_name`` is NULL.
    """
    pitches = "sum(num_count)"
    terms = [
        f"{share_sql(ordered_sum_sql('weighted_diff', '`count`'), pitches)} AS mean_abs_diff",
        f"{share_sql(ordered_sum_sql('sq_diff', '`count`'), pitches)} AS sq_diff",
        f"{ordered_sum_sql('weighted_diff_2', '`count`')} AS mean_abs_diff_2",
        "max(ff_p_total) AS ff_p_total",
        "max(diffs) AS diffs",
    ]
    scores = cells.groupBy("pitcher").agg(*[F.expr(term) for term in terms])
    if directory is None:
        named = scores.withColumn("pitcher_name", F.lit(None).cast("string"))
    else:
        named = name_of(scores, directory, "pitcher", "pitcher_name")
    return named.select(
        "pitcher", "pitcher_name", "mean_abs_diff", "sq_diff", "mean_abs_diff_2", "ff_p_total",
        "diffs",
    )


def score_ranking(scores: DataFrame) -> DataFrame:
    """``pitcher, mixingscore, rank, outof`` for every qualified pitcher, named or not."""
    ranked = rank_by_score(
        scores.selectExpr("pitcher", "mean_abs_diff_2 AS mixingscore"),
        "mixingscore",
        rank_col="rank",
        total_col="outof",
    )
    return ranked.select("pitcher", "mixingscore", "rank", "outof")


def leaderboard(scores: DataFrame, k: int = 10, highest: bool = True) -> DataFrame:
    """The ``k`` highest (or lowest) pitchers on each score, ties broken by pitcher id.

    Each board is a distributed top-k (partial top-k per task, then a merge of at most
    ``k`` rows per task); only the final ``3 * k`` rows are numbered in one place.
    """
    boards = []
    for metric in SCORE_METRICS:
        key = rank_key(F.col(metric))
        ordered = key.desc() if highest else key.asc()
        top = scores.orderBy(ordered, F.col("pitcher").asc()).limit(k)
        numbered = top.select(
            F.lit(metric).alias("metric"),
            F.row_number()
            .over(Window.orderBy(ordered, F.col("pitcher").asc()))
            .cast("int")
            .alias("position"),
            "pitcher",
            "pitcher_name",
            F.col(metric).alias("value"),
        )
        boards.append(numbered)
    out = boards[0]
    for b in boards[1:]:
        out = out.unionByName(b)
    return out


def count_vs_overall(cells: DataFrame, directory: DataFrame, count: str = "3-0") -> DataFrame:
    """Qualified pitchers' fastball share in one count against their unadjusted overall share."""
    one = cells.where(F.col("count") == F.lit(count))
    return name_of(one, directory, "pitcher", "pitcher_name").select(
        "pitcher", "pitcher_name", "count", "ff_p_total", "ff_p",
        (F.col("ff_p") - F.col("ff_p_total")).alias("gap"), "num_count",
    )


def grouped_published_scores(
    tallies: DataFrame, groups: list[str], weight_cols: tuple[str, str] = ("num_count", "n_fast")
) -> DataFrame:
    """Published score per (``groups``, pitcher), each group scored on its own.

    ``tallies`` holds ``groups``, ``pitcher``, ``count`` and the cell's pitches and fastballs
    (columns ``weight_cols``; they may be fractional weights). League weights come from each
    group's own cells; no qualification is applied here. Returns ``groups``, ``pitcher``,
    ``mixingscore`` and ``num_total`` (the pitcher's pitches in the group).

    The league table has at most 12 rows per group and is broadcast, so ``groups`` must have a
    bounded number of values (halves, hands, months, bootstrap replicates), never one per row.
    """
    n_col, f_col = weight_cols
    league = tallies.groupBy(*groups, "count").agg(F.sum(n_col).alias("_league_n"))
    league = league.select(
        *groups,
        "count",
        share(F.col("_league_n"), F.sum("_league_n").over(Window.partitionBy(*groups))).alias(
            "freq"
        ),
    )
    by_pitcher = (
        Window.partitionBy(*groups, "pitcher")
        .orderBy("count")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    cells = (
        tallies.join(F.broadcast(league), on=[*groups, "count"], how="inner")
        .withColumn("_ff_p", share(F.col(f_col), F.col(n_col)))
        .withColumn("_adj", F.sum(F.col("_ff_p") * F.col("freq")).over(by_pitcher))
    )
    return cells.groupBy(*groups, "pitcher").agg(
        ordered_sum(F.abs(F.col("_ff_p") - F.col("_adj")) * F.col("freq"), F.col("count")).alias(
            "mixingscore"
        ),
        F.sum(n_col).alias("num_total"),
    )
