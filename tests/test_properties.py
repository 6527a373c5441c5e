"""Properties: the count rebuild against a brute-force replay of random at-bats, and laws the
scores obey on any season."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countmix.operators.scores import qualified_cells
from countmix.operators.states import count_states
from countmix.plans.season import Season
from countmix.sources.tables import PITCH_SCHEMA

WHEN = dt.datetime(2016, 4, 1, 12, 0, 0)
OUTCOMES = [("Walk", "BB"), ("Single", "Hit"), ("Strikeout", "K")]

# Made-up pitches: a few games and at-bats, order keys with ties, every pitch type and NULLs.
pitch = st.tuples(
    st.sampled_from(["gid_2016_04_01_a", "gid_2016_04_02_b"]),
    st.integers(1, 3),
    st.integers(1, 6),
    st.sampled_from(["B", "S", "X", None]),
    st.sampled_from(["Walk", "Single", "Strikeout", "Unknown", None]),
    st.integers(1, 2),
)


def _replay(rows):
    """Expected (count, next_count, last) per pitch id, walking each at-bat in order."""
    classes = dict(OUTCOMES)
    by_ab = {}
    for r in rows:
        by_ab.setdefault((r[1], r[2]), []).append(r)
    out = {}
    for ab in by_ab.values():
        ab.sort(key=lambda r: (r[3], r[0]))
        balls = strikes = 0
        for i, r in enumerate(ab):
            before = f"{min(balls, 3)}-{min(strikes, 2)}"
            balls += r[8] == "B"
            strikes += r[8] == "S"
            last = i == len(ab) - 1
            after = classes.get(r[6]) if last else f"{min(balls, 3)}-{min(strikes, 2)}"
            out[r[0]] = (before, after, last)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(pitch, min_size=1, max_size=25))
def test_count_rebuild_matches_replay(spark, pitches):
    rows = [
        (i + 1, gid, ab, seq, pitcher, 9000, event, "FF", ptype, 0, 0, "R", "R", 90.0, "made up",
         WHEN, WHEN)
        for i, (gid, ab, seq, ptype, event, pitcher) in enumerate(pitches)
    ]
    df = spark.createDataFrame(rows, PITCH_SCHEMA)
    outcomes = spark.createDataFrame(OUTCOMES, "event string, simple_event string")
    got = {
        r.pitch_id: (r["count"], r.next_count, r.last)
        for r in count_states(df, outcomes).collect()
    }
    assert got == _replay(rows)


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return Season(spark, os.path.join(data_root, "odd"), threshold=60)


def test_league_weights_sum_to_one_and_scores_lie_in_unit_interval(odd):
    assert odd.league.agg(F.sum("freq")).first()[0] == pytest.approx(1.0)
    for r in odd.scores.collect():
        for value in (r.mean_abs_diff, r.sq_diff, r.mean_abs_diff_2):
            assert 0.0 <= value <= 1.0


def test_constant_rate_in_every_count_scores_zero(spark, odd):
    # Weights are not renormalized, so this holds for pitchers seen in every league count.
    flat = odd.tallies.withColumn("n_fast", F.col("num_count"))
    cells = qualified_cells(flat, odd.league, threshold=60)
    n_counts = odd.league.count()
    totals = (
        cells.groupBy("pitcher")
        .agg(F.sum("weighted_diff_2").alias("s"), F.count(F.lit(1)).alias("cells"))
        .where(F.col("cells") == n_counts)
        .collect()
    )
    assert totals and all(abs(r.s) < 1e-12 for r in totals)
