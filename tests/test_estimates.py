"""Reports without an exact answer, checked by brute force, exact counterparts or held-out loss."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from countmix.functions import flag_count
from countmix.operators import analysis as an
from countmix.plans import reports
from countmix.plans.season import Season


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return Season(spark, os.path.join(data_root, "odd"))


def test_batters_faced_sketch_is_close_and_exact_when_small(spark, odd):
    est = {r.pitcher: r.batters for r in an.approx_batters_faced(odd.pitches).collect()}
    exact = odd.pitches.where(F.col("batter").isNotNull()).groupBy("pitcher").agg(
        F.countDistinct("batter").alias("n")
    )
    for r in exact.collect():
        if r.n < 100:
            assert est[r.pitcher] == r.n
        else:
            assert abs(est[r.pitcher] - r.n) <= 0.05 * r.n


def test_score_deciles_sit_near_their_ranks(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    scores = sorted(r.mixingscore for r in reports.score_ranking(spark, base).collect())
    n = len(scores)
    got = {r.p: r.value for r in reports.approx_score_quantiles(spark, base).collect()}
    assert sorted(got) == pytest.approx([round(0.1 * i, 1) for i in range(1, 10)])
    for p, value in got.items():
        target = math.ceil(p * n)
        positions = [i + 1 for i, s in enumerate(scores) if s == value]
        assert positions and min(abs(pos - target) for pos in positions) <= max(1, 0.01 * n)


def test_count_model_beats_flat_rate_on_held_out_at_bats(spark, odd):
    halves = odd.eligible.withColumn("_odd", F.col("ab_num") % 2 == 1)

    def tallies(df):
        return df.groupBy("pitcher", "count").agg(
            F.count(F.lit(1)).alias("num_count"),
            flag_count(F.col("fastball") == "F").alias("n_fast"),
        )

    train = tallies(halves.where(F.col("_odd")))
    test = tallies(halves.where(~F.col("_odd")))
    model = an.fastball_count_model(train, odd.grid)
    loss = an.model_log_loss(model, test).first()
    assert loss.pitches > 1000
    assert loss.model_log_loss < loss.flat_log_loss


def test_holdout_report_matches_separate_half_tallies(spark, odd):
    got = an.model_holdout(odd.eligible, odd.grid).first()
    halves = odd.eligible.withColumn("_odd", F.col("ab_num") % 2 == 1)

    def tallies(df):
        return df.groupBy("pitcher", "count").agg(
            F.count(F.lit(1)).alias("num_count"),
            flag_count(F.col("fastball") == "F").alias("n_fast"),
        )

    train = tallies(halves.where(F.col("_odd")))
    test = tallies(halves.where(~F.col("_odd")))
    want = an.model_log_loss(an.fastball_count_model(train, odd.grid), test).first()
    trained = {r.pitcher for r in train.select("pitcher").distinct().collect()}
    tested = {r.pitcher for r in test.select("pitcher").distinct().collect()}
    assert got.pitchers == len(trained & tested)
    assert got.pitches == want.pitches
    assert got.model_log_loss == pytest.approx(want.model_log_loss, rel=1e-12)
    assert got.flat_log_loss == pytest.approx(want.flat_log_loss, rel=1e-12)
    assert got.improvement == pytest.approx(want.flat_log_loss - want.model_log_loss, abs=1e-12)
    assert got.improvement > 0


def test_permutation_null_matches_brute_force_shuffles(spark, odd):
    ours = {r.pitcher: r for r in an.count_shuffle_test(odd.cells, permutations=400).collect()}
    pitcher = max(ours, key=lambda p: ours[p].mixingscore)
    pitches = odd.eligible.where(F.col("pitcher") == pitcher).select("count", "fastball").toPandas()
    freq = {r["count"]: r.freq for r in odd.league.collect()}
    counts = pitches["count"].to_numpy()
    fast = (pitches["fastball"] == "F").to_numpy()
    rng = np.random.default_rng(1)
    labels = sorted(set(counts))
    weights = np.array([freq[c] for c in labels])
    null = []
    for _ in range(300):
        shuffled = rng.permutation(counts)
        rates = np.array([fast[shuffled == c].mean() for c in labels])
        adj = rates @ weights
        null.append(np.abs(rates - adj) @ weights)
    null = np.array(null)
    se = null.std() / math.sqrt(len(null)) + ours[pitcher].null_sd / math.sqrt(400)
    assert abs(null.mean() - ours[pitcher].null_mean) < 4 * se
    assert 0 < ours[pitcher].p_value <= 1


def test_bootstrap_intervals_are_reproducible_and_ordered(spark, odd):
    first = {r.pitcher: r for r in an.bootstrap_score_intervals(odd.eligible, odd.ranking, 60).collect()}
    again = {r.pitcher: r for r in an.bootstrap_score_intervals(odd.eligible, odd.ranking, 60).collect()}
    assert first == again and first
    for r in first.values():
        assert r.replicates == 60 and r.std_error > 0
        assert r.lower <= r.median <= r.upper
        assert r.lower - 4 * r.std_error <= r.mixingscore <= r.upper + 4 * r.std_error


def test_bootstrap_draws_are_summed_by_pitcher_and_count():
    cells = [
        [{"pitcher": 7, "count": "0-0", "n": 1, "f": alike % 2}, {"pitcher": None, "count": c, "n": 2, "f": 1}]
        for alike, c in enumerate(["0-0", "0-1", None] * 50)
    ]
    patterns = pa.record_batch(
        {"pattern": cells, "at_bats": [3] * len(cells), "pattern_hash": list(range(-75, 75))}
    )
    (drawn,) = an._resample(20, 1)(iter([patterns]))
    got = {(r["rep"], r["pitcher"], r["count"]): (r["num_count"], r["n_fast"]) for r in drawn.to_pylist()}
    want = {}
    for row in patterns.to_pylist():
        seed = [1, row["pattern_hash"] & 0x7FFFFFFFFFFFFFFF]
        for rep, times in enumerate(np.random.default_rng(seed).poisson(3, 20)):
            for cell in row["pattern"]:
                key = (rep, cell["pitcher"], cell["count"])
                n, f = want.get(key, (0, 0))
                want[key] = (n + times * cell["n"], f + times * cell["f"])
    assert got == want and drawn.num_rows == 4 * 20


def test_observed_month_ends_cover_every_game_month(spark, odd):
    ends = an.observed_month_ends(odd.pitches)
    dates = [r.d for r in odd.pitches.select(an.game_date().alias("d")).distinct().collect() if r.d]
    months = sorted({(d.year, d.month) for d in dates})
    assert [e[:7] for e in ends] == [f"{y}-{m:02d}" for y, m in months]
    scores = an.season_to_date_scores(spark, odd.eligible, as_of=ends, threshold=60)
    assert {r.as_of.isoformat() for r in scores.select("as_of").distinct().collect()} <= set(ends)


def test_marked_draws_of_any_size_have_the_right_mean_and_spread():
    rng = np.random.default_rng(1)
    for total, marked, taken in ((40, 15, 12), (4 * 10**9, 10**9, 3 * 10**9), (10**12, 7, 10**11)):
        full = np.full(20_000, total)
        draws = an.draw_marked(rng, np.full(20_000, marked), full, taken)
        share = marked / total
        spread = (taken * share * (1 - share) * (total - taken) / (total - 1)) ** 0.5
        assert abs(draws.mean() - taken * share) < 5 * spread / 20_000**0.5
        assert abs(draws.std() / spread - 1) < 0.05
        assert draws.min() >= max(0, taken + marked - total) and draws.max() <= min(taken, marked)


def test_shuffle_test_takes_pitchers_of_any_volume(spark):
    cells = spark.createDataFrame(
        [(1, c, n * 10**9, n * 10**9 // 2, 0.5, 0.01) for c, n in (("0-0", 2), ("0-1", 1))],
        "pitcher bigint, count string, num_count bigint, n_fast bigint, freq double,"
        " weighted_diff_2 double",
    )
    first, again = (an.count_shuffle_test(cells, permutations=50).collect() for _ in range(2))
    assert first == again and 0 < first[0].p_value < 0.05
