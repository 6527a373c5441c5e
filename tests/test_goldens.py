"""Hand-sized goldens: count rebuilding on one at-bat, and scoring on 23 pitches."""

from __future__ import annotations

from fractions import Fraction as Fr

import pytest
from pyspark.sql import functions as F

from countmix.operators.scores import leaderboard
from countmix.plans.season import Season
from tests.builders import pitch_rows, write_base

SCORING_AT_BATS = {
    1: "S/P07 X/P17; S/P07 X/P17; B/P07 X/P07; B/P17 X/P07",
    2: "S/P07 X/P07; S/P16 X/P16; X/P07",
    3: "B/P14 X/P07; S/P07 X/P04; S/P04 X/P07",
    4: "B/P03 X/P07; S/P03 X/P03",
}
# Invented names; pitcher 3 is missing from the player list.
PLAYERS = [
    (1, "Ann", "Able", "P", "R", "R"),
    (2, "Bo", "Baker", "P", "R", "R"),
    (4, "Cy", "Cole", "P", "R", "R"),
]


def test_count_states_golden(spark, scratch):
    pitches = pitch_rows({7: "B/P14 S/P07 S/P17 S/P04 B/P17 B/P07 B/P07"}, event="E31")
    base = write_base(spark, scratch, pitches, PLAYERS)
    rows = Season(spark, base).states.orderBy("pitch_seq").collect()
    assert [r["count"] for r in rows] == ["0-0", "1-0", "1-1", "1-2", "1-2", "2-2", "3-2"]
    assert [r.next_balls for r in rows] == [1, 1, 1, 1, 2, 3, 3]
    assert [r.next_strikes for r in rows] == [0, 1, 2, 2, 2, 2, 2]
    assert [r.next_count for r in rows] == ["1-0", "1-1", "1-2", "1-2", "2-2", "3-2", "BB"]
    assert [r["last"] for r in rows] == [False] * 6 + [True]


@pytest.fixture()
def scored(spark, scratch):
    base = write_base(spark, scratch, pitch_rows(SCORING_AT_BATS), PLAYERS)
    return Season(spark, base, threshold=4)


def test_scoring_golden(scored):
    scores = {r.pitcher: r for r in scored.scores.collect()}
    assert set(scores) == {1, 2, 3}
    expected = {
        1: (Fr(5, 8), Fr(61, 176), Fr(1125, 7744), Fr(343, 968), 1),
        2: (Fr(1), Fr(2, 11), Fr(4, 121), Fr(18, 121), 2),
        3: (Fr(3, 5), Fr(17, 110), Fr(97, 2420), Fr(18, 121), 1),
    }
    for pitcher, (total, mad, sq, mad2, diffs) in expected.items():
        row = scores[pitcher]
        assert row.ff_p_total == pytest.approx(float(total), rel=1e-12)
        assert row.mean_abs_diff == pytest.approx(float(mad), rel=1e-12)
        assert row.sq_diff == pytest.approx(float(sq), rel=1e-12)
        assert row.mean_abs_diff_2 == pytest.approx(float(mad2), rel=1e-12)
        assert row.diffs == diffs
    adj = {r.pitcher: r.ff_p_total_adj for r in scored.deviations.collect()}
    assert adj[1] == pytest.approx(49 / 88)
    assert adj[2] == pytest.approx(9 / 11)
    assert adj[3] == pytest.approx(13 / 22)
    assert scores[3].pitcher_name is None


def test_league_frequencies_count_unqualified_pitchers(scored):
    freq = {r["count"]: r.freq for r in scored.league.collect()}
    assert freq == pytest.approx({"0-0": 11 / 22, "0-1": 7 / 22, "1-0": 4 / 22})


def test_ties_share_rank_after_rounding(scored):
    ranks = {r.pitcher: (r.rank, r.outof) for r in scored.ranking.collect()}
    assert ranks == {1: (1, 3), 2: (2, 3), 3: (2, 3)}


def test_export_leaves_out_unnamed_but_counts_them(scored):
    docs = {r.doc_key: r for r in scored.documents.collect()}
    assert set(docs) == {"Ann Able", "Bo Baker"}
    assert docs["Bo Baker"].outof == 3
    padding = [c for c in docs["Ann Able"].allCounts if c.pitches is None]
    assert len(docs["Ann Able"].allCounts) == 12
    assert len(padding) == 9
    assert all(c.width == 100 and c.height == 100 and c.num is None for c in padding)
    assert len([c for c in docs["Bo Baker"].allCounts if c.pitches is None]) == 10


def test_top_k_of_fewer_pitchers_does_not_pad(scored):
    board = leaderboard(scored.scores, 10, highest=True)
    counts = {r.metric: r["count"] for r in board.groupBy("metric").count().collect()}
    assert counts == {"sq_diff": 3, "mean_abs_diff": 3, "mean_abs_diff_2": 3}
    top = board.where(F.col("metric") == "mean_abs_diff_2").orderBy("position").collect()
    assert [r.pitcher for r in top] == [1, 2, 3]
