"""Analyses of the published score: reliability, splits, sensitivity, uncertainty and a model.

Every analysis works on cell tallies (at most 12 rows per pitcher and group), never on
per-pitcher collections of pitches, so none of them has a hot group however unevenly the
pitches are spread over pitchers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countmix.functions import flag_count, ordered_sum, rank_key, share
from countmix.operators.ranking import rank_by_score
from countmix.operators.scores import grouped_published_scores
from countmix.session import checkpointed, written_table

# -- score relationships -------------------------------------------------------------------

SCORE_PAIRS = [
    ("mean_abs_diff", "mean_abs_diff_2"),
    ("mean_abs_diff", "sq_diff"),
    ("mean_abs_diff_2", "sq_diff"),
]


def score_agreement(scores: DataFrame) -> DataFrame:
    """Sample Pearson correlation of each pair of scores over qualified pitchers; NULL with fewer
    than two pitchers or a constant score."""
    aggs = [F.count(F.lit(1)).alias("pitchers")]
    for a, b in SCORE_PAIRS:
        aggs += [
            F.corr(a, b).alias(f"r_{a}_{b}"),
            F.stddev_samp(a).alias(f"sa_{a}_{b}"),
            F.stddev_samp(b).alias(f"sb_{a}_{b}"),
        ]
    one = scores.agg(*aggs)
    rows = []
    for a, b in SCORE_PAIRS:
        ok = (F.col("pitchers") >= 2) & (F.col(f"sa_{a}_{b}") > 0) & (F.col(f"sb_{a}_{b}") > 0)
        rows.append(
            F.struct(
                F.lit(a).alias("a"),
                F.lit(b).alias("b"),
                F.col("pitchers").cast("bigint").alias("pitchers"),
                F.when(ok, F.col(f"r_{a}_{b}")).cast("double").alias("pearson"),
            )
        )
    return one.select(F.inline(F.array(*rows)))


def score_by_repertoire(scores: DataFrame) -> DataFrame:
    """Published score and fastball share summarized by number of fastball types thrown."""
    return scores.groupBy("diffs").agg(
        F.count(F.lit(1)).alias("pitchers"),
        F.avg("mean_abs_diff_2").alias("mean_score"),
        F.avg("ff_p_total").alias("mean_ff_p_total"),
        F.min("mean_abs_diff_2").alias("min_score"),
        F.max("mean_abs_diff_2").alias("max_score"),
    )


def own_count_mix(cells: DataFrame) -> DataFrame:
    """A qualified pitcher's own share of pitches per count beside the league share."""
    own = share(F.col("num_count"), F.sum("num_count").over(Window.partitionBy("pitcher")))
    return cells.select(
        "pitcher", "count", own.alias("own_share"), "freq"
    ).withColumn("excess", F.col("own_share") - F.col("freq"))


def export_gaps(ranking: DataFrame, directory: DataFrame) -> DataFrame:
    """Qualified pitchers the name-keyed export drops (``unnamed``) or must disambiguate
    (``collision``: another qualified pitcher has the same name)."""
    named = ranking.select("pitcher", "rank").join(
        directory.select(F.col("id").alias("pitcher"), F.col("name").alias("pitcher_name")),
        on="pitcher",
        how="left",
    )
    holders = named.where(F.col("pitcher_name").isNotNull()).groupBy("pitcher_name").agg(
        F.count(F.lit(1)).alias("_holders")
    )
    flagged = named.join(holders, on="pitcher_name", how="left").select(
        "pitcher", "pitcher_name", "rank",
        F.when(F.col("pitcher_name").isNull(), F.lit("unnamed"))
        .when(F.col("_holders") > 1, F.lit("collision"))
        .alias("issue"),
    )
    return flagged.where(F.col("issue").isNotNull())


# -- split and sensitivity analyses -------------------------------------------------------


def half_of_at_bats() -> Column:
    """``'odd'`` or ``'even'``, by the at-bat's number."""
    return F.when(F.col("ab_num") % 2 == 1, F.lit("odd")).otherwise(F.lit("even"))


def split_half_scores(tallies: DataFrame, qualified: DataFrame) -> DataFrame:
    """Published score on odd and on even at-bat numbers, each half weighted by its own league
    mix, for pitchers qualified on the whole data (no threshold within a half). ``tallies`` are the cell
    tallies of each ``half`` apart (see :func:`half_of_at_bats`)."""
    scored = grouped_published_scores(tallies, ["half"])
    wide = scored.groupBy("pitcher").agg(
        F.max(F.when(F.col("half") == "odd", F.col("mixingscore"))).alias("score_odd"),
        F.max(F.when(F.col("half") == "even", F.col("mixingscore"))).alias("score_even"),
    )
    return qualified.select("pitcher").join(wide, on="pitcher", how="left").select(
        "pitcher", "score_odd", "score_even"
    )


def platoon_scores(eligible: DataFrame, threshold: int = 1500) -> DataFrame:
    """Published score within same-hand and within opposite-hand matchups, each split with its
    own league mix and its own qualification."""
    tallies = (
        eligible.where(F.col("hand_match").isNotNull())
        .groupBy("hand_match", "pitcher", "count")
        .agg(
            F.count(F.lit(1)).alias("num_count"),
            flag_count(F.col("fastball") == "F").alias("n_fast"),
        )
    )
    scored = grouped_published_scores(tallies, ["hand_match"])
    return scored.where(F.col("num_total") > threshold).select(
        "hand_match", "pitcher", "mixingscore", F.col("num_total").cast("bigint").alias("num_total")
    )


def threshold_sensitivity(
    spark: SparkSession, tallies: DataFrame, thresholds: list[int] | None = None
) -> DataFrame:
    """Qualified count and leader for each threshold. League weights always cover all pitchers, so
    a pitcher's score does not depend on the threshold; each pitcher row fans out to the (few)
    thresholds it passes and the result is one aggregate."""
    thresholds = thresholds or [500, 1000, 1500, 2000, 3000]
    one_group = tallies.select(
        F.lit(0).alias("_all"), "pitcher", "count", "num_count", "n_fast"
    )
    scored = grouped_published_scores(one_group, ["_all"])
    passed = scored.select(
        "pitcher", "mixingscore",
        F.explode(
            F.filter(
                F.array(*[F.lit(int(t)).cast("bigint") for t in thresholds]),
                lambda t: F.col("num_total") > t,
            )
        ).alias("threshold"),
    )
    # The leader has the highest rounded score, and the lowest id among equal scores.
    leader_key = F.struct(rank_key(F.col("mixingscore")), -F.col("pitcher"))
    per_threshold = passed.groupBy("threshold").agg(
        F.count(F.lit(1)).alias("qualified"),
        F.max_by("pitcher", leader_key).alias("leader"),
        F.max_by("mixingscore", leader_key).alias("leader_score"),
    )
    grid = spark.createDataFrame([(int(t),) for t in thresholds], "threshold bigint")
    return grid.join(per_threshold, on="threshold", how="left").select(
        "threshold",
        F.coalesce(F.col("qualified"), F.lit(0)).cast("bigint").alias("qualified"),
        "leader",
        "leader_score",
    )


def month_ends(year: int = 2016, first: int = 3, last: int = 10) -> list[str]:
    """Last day of each month ``first``..``last`` of ``year`` as ISO dates."""
    import calendar

    return [f"{year}-{m:02d}-{calendar.monthrange(year, m)[1]:02d}" for m in range(first, last + 1)]


def observed_month_ends(pitches: DataFrame) -> list[str]:
    """Last day of every month that has games in ``pitches``, as ISO dates in order.

    For scoring another season with :func:`season_to_date_scores`. One date per month reaches the
    Spark driver (a season spans a handful of months).
    """
    months = (
        pitches.select(F.last_day(game_date()).alias("_end"))
        .where(F.col("_end").isNotNull())
        .distinct()
        .orderBy("_end")
    )
    return [r["_end"].isoformat() for r in months.collect()]


def game_date(gid: str = "gid"):
    """The game's date, written in its id as ``gid_YYYY_MM_DD_...``; NULL if that is no date."""
    return F.try_to_date(F.substring(F.col(gid), 5, 10), "yyyy_MM_dd")


def season_to_date_scores(
    spark: SparkSession,
    eligible: DataFrame,
    as_of: list[str] | None = None,
    threshold: int = 1500,
) -> DataFrame:
    """Published scores and ranks as they stood on each as-of date, from games on or before it.

    Pitches are tallied once per (period, pitcher, count), a period being the span up to each
    as-of date; each period's tallies then count toward its own and every later date, so the
    pitch-level data is aggregated once however many dates are asked for. The tallies, at most 12 rows
    per pitcher and date, are checkpointed, since league weights, scores and ranks all read them.
    """
    dates = sorted(as_of or month_ends())
    idx = F.lit(None).cast("int")
    for i in reversed(range(len(dates))):
        idx = F.when(F.col("_date") <= F.lit(dates[i]).cast("date"), F.lit(i)).otherwise(idx)
    periods = (
        eligible.withColumn("_date", game_date())
        .withColumn("_period", idx)
        .where(F.col("_period").isNotNull())
        .groupBy("_period", "pitcher", "count")
        .agg(
            F.count(F.lit(1)).alias("num_count"),
            flag_count(F.col("fastball") == "F").alias("n_fast"),
        )
    )
    cumulative = checkpointed(
        periods.withColumn(
            "_as_of_idx", F.explode(F.sequence(F.col("_period"), F.lit(len(dates) - 1)))
        )
        .groupBy("_as_of_idx", "pitcher", "count")
        .agg(F.sum("num_count").alias("num_count"), F.sum("n_fast").alias("n_fast"))
    )
    scored = grouped_published_scores(cumulative, ["_as_of_idx"]).where(
        F.col("num_total") > threshold
    )
    ranked = rank_by_score(scored, "mixingscore", groups=["_as_of_idx"])
    date_col = F.element_at(
        F.array(*[F.lit(d).cast("date") for d in dates]), F.col("_as_of_idx") + 1
    )
    return ranked.select(
        date_col.alias("as_of"), "pitcher", "mixingscore", "rank", "outof"
    )


# -- approximate summaries -----------------------------------------------------------------


def approx_batters_faced(pitches: DataFrame, lg_config_k: int = 14, exact_below: int = 100) -> DataFrame:
    """Distinct batters per pitcher from mergeable HLL sketches: about 1% relative error, and
    constant memory per pitcher however many pitches it has.

    Numbers below ``exact_below`` are exact: pitchers whose estimate is under twice that many are
    counted again, which takes few pitches.
    """
    estimates = pitches.groupBy("pitcher").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col("batter"), lg_config_k))
        .cast("bigint")
        .alias("_estimate")
    )
    few = estimates.where(F.col("_estimate") < 2 * exact_below).select("pitcher")
    exact = pitches.join(few, "pitcher", "left_semi").groupBy("pitcher").agg(
        F.count_distinct("batter").alias("_exact")
    )
    return estimates.join(exact, "pitcher", "left").select(
        "pitcher", F.coalesce("_exact", "_estimate").alias("batters")
    )


DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_score_quantiles(ranking: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate deciles of the published score (a streaming quantile sketch, merged across
    tasks); each value is a score some qualified pitcher has."""
    q = ranking.agg(
        F.percentile_approx("mixingscore", F.array(*[F.lit(p) for p in DECILES]), accuracy).alias(
            "_q"
        ),
        F.count(F.lit(1)).alias("_n"),
    ).where(F.col("_n") > 0)
    return q.select(
        F.inline(
            F.arrays_zip(
                F.array(*[F.lit(p).cast("double") for p in DECILES]).alias("p"),
                F.col("_q").alias("value"),
            )
        )
    ).select(F.col("p").cast("double").alias("p"), F.col("value").cast("double").alias("value"))


# -- uncertainty ---------------------------------------------------------------------------

RESAMPLED = "rep int, pitcher bigint, count string, num_count double, n_fast double"


#: At-bat patterns that are drawn at once.
PATTERNS_DRAWN = 2048


def _resample(replicates: int, seed: int):
    """Tallies that each replicate draws from at-bat patterns, summed by pitcher and count.

    ``m`` alike at-bats that each count a Poisson(1) number of times count a Poisson(m) number of
    times together, so the work follows the distinct patterns and not the at-bats.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PATTERNS_DRAWN):
                yield _drawn_tallies(batch.slice(start, PATTERNS_DRAWN), replicates, seed)

    return run


def _drawn_tallies(patterns: pa.RecordBatch, replicates: int, seed: int) -> pa.RecordBatch:
    hashes = patterns["pattern_hash"].to_numpy() & 0x7FFFFFFFFFFFFFFF
    times = np.stack(
        [
            np.random.default_rng([seed, key]).poisson(at_bats, replicates)
            for key, at_bats in zip(hashes, patterns["at_bats"].to_numpy())
        ]
    ).astype(float)
    pattern = pc.list_parent_indices(patterns["pattern"]).to_numpy()
    cells = pc.list_flatten(patterns["pattern"])
    pitcher, count, n, fast = (pc.struct_field(cells, name) for name in ("pitcher", "count", "n", "f"))
    labels = [column.dictionary_encode("encode").indices.to_numpy() for column in (pitcher, count)]
    cell = labels[0].astype(np.int64) * (labels[1].max() + 1) + labels[1]
    order = np.argsort(cell, kind="stable")
    first = np.flatnonzero(np.diff(cell[order], prepend=-1))
    times = times[pattern[order]]
    thrown, fastballs = (
        np.add.reduceat(times * column.to_numpy()[order, None], first) for column in (n, fast)
    )
    drawn_cell, rep = np.nonzero(thrown)
    source = order[first][drawn_cell]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(rep, pa.int32()), pitcher.take(pa.array(source)), count.take(pa.array(source)),
            pa.array(thrown[drawn_cell, rep]), pa.array(fastballs[drawn_cell, rep]),
        ],
        names=["rep", "pitcher", "count", "num_count", "n_fast"],
    )


def bootstrap_score_intervals(
    eligible: DataFrame,
    qualified: DataFrame,
    replicates: int = 200,
    seed: int = 7,
    level: float = 0.95,
) -> DataFrame:
    """Percentile intervals of each qualified pitcher's published score by resampling at-bats.

    The Poisson bootstrap counts each at-bat an independent Poisson(1) number of times in every
    replicate. At-bats with the same pitchers, counts and fastballs are drawn together, with a seed
    that comes from their pattern, so that runs agree. League weights are recomputed within every
    replicate.
    """
    ab_cells = eligible.groupBy("gid", "ab_num", "pitcher", "count").agg(
        F.count(F.lit(1)).alias("n"), flag_count(F.col("fastball") == "F").alias("f")
    )
    # An at-bat has at most twelve counts for each of its pitchers.
    cells = F.array_sort(F.collect_list(F.struct("pitcher", "count", "n", "f")))
    patterns = (
        ab_cells.groupBy("gid", "ab_num")
        .agg(cells.alias("pattern"))
        .groupBy("pattern")
        .agg(F.count(F.lit(1)).alias("at_bats"))
        .withColumn("pattern_hash", F.xxhash64("pattern"))
    )
    # Neighbouring patterns share their pitcher, so a task sums most of what it draws itself; the hash
    # lets a pitcher with very many at-bats spread over several tasks.
    pitcher_first = [F.col("pattern")[0]["pitcher"], F.col("pattern_hash")]
    weighted = written_table(
        patterns.repartitionByRange(*pitcher_first)
        .sortWithinPartitions(*pitcher_first)
        .mapInArrow(_resample(replicates, seed), RESAMPLED)
        .groupBy("rep", "pitcher", "count")
        .agg(F.sum("num_count").alias("num_count"), F.sum("n_fast").alias("n_fast")),
        "resampled_tallies",
    )
    scored = grouped_published_scores(weighted, ["rep"])
    tail = (1.0 - level) / 2.0
    per_pitcher = scored.join(qualified.select("pitcher"), "pitcher", "left_semi").groupBy(
        "pitcher"
    ).agg(
        F.percentile_approx("mixingscore", F.array(F.lit(tail), F.lit(0.5), F.lit(1 - tail)), 10_000)
        .alias("_q"),
        F.stddev_samp("mixingscore").alias("std_error"),
        F.count(F.lit(1)).alias("replicates"),
    )
    return qualified.select("pitcher", "mixingscore").join(per_pitcher, "pitcher", "left").select(
        "pitcher",
        "mixingscore",
        F.col("_q")[0].alias("lower"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("upper"),
        "std_error",
        F.col("replicates").cast("bigint").alias("replicates"),
    )


SHUFFLE_SCHEMA = T.StructType(
    [
        T.StructField("pitcher", T.LongType()),
        T.StructField("mixingscore", T.DoubleType()),
        T.StructField("null_mean", T.DoubleType()),
        T.StructField("null_sd", T.DoubleType()),
        T.StructField("p_value", T.DoubleType()),
        T.StructField("permutations", T.LongType()),
    ]
)


#: Largest population that numpy draws from at once.
DIRECT_DRAW = 10**9 - 1


def draw_marked(rng: np.random.Generator, marked: np.ndarray, total: np.ndarray, taken: int):
    """How many of ``taken`` items drawn from ``total`` are among the ``marked`` ones.

    Works for populations of any size. Lay the items out in random order and look at the marked one
    in the middle: its place follows from a beta and a binomial draw, and settles half of the marked
    ones as lying before or after the last item taken. Repeating this leaves a population that is
    small enough to draw from directly.
    """
    marked, total = marked.copy(), total.copy()
    taken = np.full(len(marked), taken, np.int64)
    found = np.zeros(len(marked), np.int64)
    while True:
        # Without marked items, or with all or none taken, the answer is known.
        open_rows = np.flatnonzero(
            (total > DIRECT_DRAW) & (marked > 0) & (taken > 0) & (taken < total)
        )
        if not len(open_rows):
            break
        k, n, t = marked[open_rows], total[open_rows], taken[open_rows]
        middle = (k + 1) // 2
        place = middle + rng.binomial(n - k, rng.beta(middle, k + 1 - middle))
        before = place <= t
        found[open_rows] += np.where(before, middle, 0)
        marked[open_rows] = np.where(before, k - middle, middle - 1)
        total[open_rows] = np.where(before, n - place, place - 1)
        taken[open_rows] = np.where(before, t - place, t)
    known = (marked == 0) | (taken == 0) | (taken == total)
    found[known] += np.where(taken == total, marked, 0)[known]
    rest = ~known
    found[rest] += rng.hypergeometric(marked[rest], (total - marked)[rest], taken[rest])
    return found


def _shuffle_batches(permutations: int, seed: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                n = np.asarray(row.n, dtype=np.int64)
                freq = np.asarray(row.freq, dtype=np.float64)
                fast = int(np.asarray(row.f, dtype=np.int64).sum())
                rng = np.random.default_rng([seed, int(row.pitcher) & 0x7FFFFFFF])
                draws = np.empty((permutations, len(n)), np.int64)
                left = np.full(permutations, fast, np.int64)
                pitches = np.full(permutations, n.sum(), np.int64)
                for cell, volume in enumerate(n):
                    draws[:, cell] = draw_marked(rng, left, pitches, volume)
                    left -= draws[:, cell]
                    pitches -= volume
                rates = draws / n
                adjusted = rates @ freq
                null = np.abs(rates - adjusted[:, None]) @ freq
                observed = float(row.mixingscore)
                exceed = int(np.sum(null >= observed - 1e-12))
                out.append(
                    (
                        int(row.pitcher),
                        observed,
                        float(null.mean()),
                        float(null.std(ddof=1)) if permutations > 1 else float("nan"),
                        (1 + exceed) / (permutations + 1),
                        permutations,
                    )
                )
            yield pd.DataFrame(out, columns=[f.name for f in SHUFFLE_SCHEMA.fields])

    return run


def count_shuffle_test(cells: DataFrame, permutations: int = 999, seed: int = 11) -> DataFrame:
    """Permutation test of each qualified pitcher's score: shuffle the count labels among the
    pitcher's own pitches and rescore.

    Shuffling labels keeps every count's volume and the pitcher's fastball total, so the
    fastballs per count follow a multivariate hypergeometric law; drawing from it per pitcher
    (12 numbers per permutation) is exact and never touches individual pitches. League weights
    are unchanged by the shuffle. ``p_value = (1 + #null >= observed) / (permutations + 1)``.
    """
    per_pitcher = cells.groupBy("pitcher").agg(
        ordered_sum(F.col("weighted_diff_2"), F.col("count")).alias("mixingscore"),
        F.array_sort(F.collect_list(F.struct("count", "num_count", "n_fast", "freq"))).alias(
            "_cells"
        ),
    ).select(
        "pitcher",
        "mixingscore",
        F.col("_cells.num_count").alias("n"),
        F.col("_cells.n_fast").alias("f"),
        F.col("_cells.freq").alias("freq"),
    )
    return per_pitcher.mapInPandas(_shuffle_batches(permutations, seed), SHUFFLE_SCHEMA)


# -- model ---------------------------------------------------------------------------------


def _logit(p):
    eps = 1e-6
    q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
    return F.log(q / (F.lit(1.0) - q))


def fastball_count_model(tallies: DataFrame, grid: DataFrame, prior_strength: float = 20.0) -> DataFrame:
    """Each pitcher's fastball probability in each of the 12 counts.

    Prior: the pitcher's overall fastball log-odds plus the league's log-odds shift for the count.
    Estimate: the cell's fastballs and pitches shrunk toward the prior with ``prior_strength``
    pseudo-pitches, so thin cells lean on the pitcher and the league while busy cells follow their
    own rate; counts a pitcher was never seen in get the prior alone.
    Returns ``pitcher, count, balls, strikes, num_count, n_fast, observed, prior, predicted``.
    """
    league = tallies.groupBy("count").agg(
        F.sum("num_count").alias("_ln"), F.sum("n_fast").alias("_lf")
    )
    overall = F.sum("_lf").over(Window.partitionBy()) / F.sum("_ln").over(Window.partitionBy())
    shift = league.select(
        "count", (_logit(F.col("_lf") / F.col("_ln")) - _logit(overall)).alias("_shift")
    )
    pitchers = tallies.groupBy("pitcher").agg(
        (F.sum("n_fast") / F.sum("num_count")).alias("_rate")
    )
    counts = grid.select("count", "balls", "strikes")
    labels = F.array(*[F.lit(r) for r in _grid_labels()])
    every = pitchers.select("pitcher", "_rate", F.explode(labels).alias("count"))
    prior = F.lit(1.0) / (F.lit(1.0) + F.exp(-(_logit(F.col("_rate")) + F.coalesce("_shift", F.lit(0.0)))))
    joined = (
        every.join(F.broadcast(counts), "count", "inner")
        .join(F.broadcast(shift), "count", "left")
        .join(tallies.select("pitcher", "count", "num_count", "n_fast"), ["pitcher", "count"], "left")
        .withColumn("num_count", F.coalesce("num_count", F.lit(0)).cast("bigint"))
        .withColumn("n_fast", F.coalesce("n_fast", F.lit(0)).cast("bigint"))
        .withColumn("prior", prior)
    )
    k = F.lit(float(prior_strength))
    return joined.select(
        "pitcher", "count", "balls", "strikes", "num_count", "n_fast",
        share(F.col("n_fast"), F.col("num_count")).alias("observed"),
        "prior",
        ((F.col("n_fast") + k * F.col("prior")) / (F.col("num_count") + k)).alias("predicted"),
    )


def _grid_labels() -> list[str]:
    return [f"{b}-{s}" for b in range(4) for s in range(3)]


def split_at_bat_tallies(eligible: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cell tallies ``pitcher, count, num_count, n_fast`` of odd- and of even-numbered at-bats.

    One aggregation over the scorable pitches keyed by (pitcher, count, half), partial
    map-side, so the pitch level is read once and both halves are at most 12 rows per pitcher.
    Whole at-bats fall in one half, so a half never sees part of another half's at-bat.
    """
    halves = eligible.groupBy(
        "pitcher", "count", (F.col("ab_num") % 2 == 1).alias("_odd")
    ).agg(
        F.count(F.lit(1)).alias("num_count"),
        flag_count(F.col("fastball") == "F").alias("n_fast"),
    )
    cols = ["pitcher", "count", "num_count", "n_fast"]
    return halves.where(F.col("_odd")).select(*cols), halves.where(~F.col("_odd")).select(*cols)


def model_holdout(eligible: DataFrame, grid: DataFrame, prior_strength: float = 20.0) -> DataFrame:
    """Held-out check of :func:`fastball_count_model`: trained on odd-numbered at-bats, scored on
    even-numbered ones against the pitcher's flat training rate.

    One row: ``model_log_loss``, ``flat_log_loss``, ``improvement`` (flat minus model, positive
    when the count helps predict the pitch), ``pitches`` (held-out pitches of pitchers seen in
    training) and ``pitchers``.
    """
    train, test = split_at_bat_tallies(eligible)
    loss = model_log_loss(fastball_count_model(train, grid, prior_strength), test)
    return loss.select(
        "model_log_loss",
        "flat_log_loss",
        (F.col("flat_log_loss") - F.col("model_log_loss")).alias("improvement"),
        F.col("pitches").cast("bigint").alias("pitches"),
        F.col("pitchers").cast("bigint").alias("pitchers"),
    )


def model_log_loss(predictions: DataFrame, held_out: DataFrame) -> DataFrame:
    """Mean log loss per pitch of ``predicted`` and, as a baseline, of the pitcher's flat overall
    rate from the same training tallies, on held-out cell tallies
    ``pitcher, count, num_count, n_fast``; pitchers absent from training are left out."""
    eps = 1e-9
    flat = predictions.groupBy("pitcher").agg(
        (F.sum("n_fast") / F.sum("num_count")).alias("_flat")
    )
    test = held_out.join(
        predictions.select("pitcher", "count", "predicted"), ["pitcher", "count"], "inner"
    ).join(flat, "pitcher", "inner")

    def loss(p):
        q = F.least(F.greatest(p, F.lit(eps)), F.lit(1 - eps))
        misses = F.col("num_count") - F.col("n_fast")
        return -(F.col("n_fast") * F.log(q) + misses * F.log(F.lit(1.0) - q))

    return test.agg(
        (F.sum(loss(F.col("predicted"))) / F.sum("num_count")).alias("model_log_loss"),
        (F.sum(loss(F.col("_flat"))) / F.sum("num_count")).alias("flat_log_loss"),
        F.sum("num_count").alias("pitches"),
        F.count_distinct("pitcher").alias("pitchers"),
    )
