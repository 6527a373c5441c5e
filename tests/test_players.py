"""Adjusted rates, meetings, game logs, change dates, forecasts and careers on small made-up tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from countmix.operators import forecast, games, opponents
from countmix.plans import jobs, reports

ENDS = "gid string, ab_num int, pitcher bigint, batter bigint, simple_event string"
ELIGIBLE = (
    "pitch_id bigint, gid string, ab_num int, pitch_seq bigint, pitcher bigint, count string,"
    " hand_match boolean, fastball string, type string, b int, event string"
)


def made_up_ends(size, seed=3):
    """At-bats in which one pitcher has a third of all, and ids are both pitchers and batters."""
    draw = random.Random(seed)
    results = ["Hit", "BB", "HBP", "Out", "K", "Out", None]
    return [
        (f"g{i % 50:02d}", i, draw.choice([1, 1, 1, 2, 3, 4, 5, 6, 7]), draw.randrange(1, 25), draw.choice(results))
        for i in range(size)
    ]


@pytest.mark.parametrize("shrinkage", [100.0, 0.5])
def test_adjusted_rates_equal_the_exact_solution(spark, shrinkage):
    rows = made_up_ends(3000)
    known = [(p, b, float(e in ("Hit", "BB", "HBP"))) for _, _, p, b, e in rows if e]
    players = sorted({("pitcher", p) for p, _, _ in known} | {("batter", b) for _, b, _ in known})
    place = {player: i for i, player in enumerate(players)}
    used = np.zeros((len(known), len(players)))
    for i, (p, b, _) in enumerate(known):
        used[i, place["pitcher", p]] = used[i, place["batter", b]] = 1
    result = np.array([r for _, _, r in known])
    mean = result.mean()
    exact = np.linalg.solve(used.T @ used + shrinkage * np.eye(len(players)), used.T @ (result - mean))
    got = opponents.opponent_adjusted_rates(spark.createDataFrame(rows, ENDS), shrinkage).collect()
    assert sorted((r.role, r.player) for r in got) == players
    for r in got:
        i = place[r.role, r.player]
        assert abs(r.adjusted_rate - mean - exact[i]) < 1e-6
        assert r.at_bats == used[:, i].sum() and abs(r.raw_rate - result[used[:, i] > 0].mean()) < 1e-12


def test_adjusted_rates_without_outcomes_or_shrinkage(spark):
    nothing = spark.createDataFrame([("g", 1, 1, 2, None)], ENDS)
    assert opponents.opponent_adjusted_rates(nothing).count() == 0
    everyone = spark.createDataFrame([("g", 1, 1, 2, "Hit"), ("g", 2, 1, 3, "BB")], ENDS)
    assert {r.adjusted_rate for r in opponents.opponent_adjusted_rates(everyone).collect()} == {1.0}
    with pytest.raises(ValueError):
        opponents.opponent_adjusted_rates(everyone, 0)


def test_a_relieved_pitchers_pitches_belong_to_no_meeting(spark):
    ends = spark.createDataFrame([("g1", 1, 1, 9, "Hit"), ("g1", 2, 1, 9, None), ("g2", 1, 1, 9, "K")], ENDS)
    rows = [
        (1, "g1", 1, 1, 2, "0-0", True, "O", "B", 0, None),
        (2, "g1", 1, 2, 1, "1-0", True, "F", "X", 0, None),
        (3, "g2", 1, 1, 1, "1-0", True, "O", "S", 0, None),
    ]
    got = opponents.familiarity_effect(ends, spark.createDataFrame(rows, ELIGIBLE)).orderBy("meeting").collect()
    assert [tuple(r) for r in got] == [
        (1, 1, 1.0, 0.5, 1, 1.0, 0.5),
        (2, 1, None, None, 0, None, None),
        (3, 1, 0.0, 0.5, 1, 0.0, 0.5),
    ]


def test_game_log_of_double_headers_and_games_without_date(spark):
    ids = ["gid_2016_04_01_a_1", "gid_2016_04_01_a_2", "gid_2016_04_07_a_1", "gid_2016_04_08_a_1", "gid_2016_13_40_a"]
    pitches = [(g, 1, "FF", speed) for g in ids for speed in (90.0, 0.0, None)] + [(ids[0], 1, None, 50.0)]
    log = games.pitcher_game_log(
        spark.createDataFrame(pitches, "gid string, pitcher bigint, pitch_type string, start_speed double"),
        spark.createDataFrame([(ids[0], 1, 1, 5, "BB"), (ids[0], 2, 1, 5, None)], ENDS),
        spark.createDataFrame([("FF", "F")], "pitch_type string, fastball string"),
        spark.createDataFrame([], "id bigint, name string"),
    )
    got = {r.gid: r for r in log.collect()}
    assert [got[g].days_rest for g in ids] == [None, None, 6, 1, None]
    assert [got[g].pitches_7_days for g in ids] == [7, 7, 10, 6, None]
    assert {r.fastball_speed for r in got.values()} == {90.0} and got[ids[4]].game_date is None
    assert (got[ids[0]].batters, got[ids[0]].walks, got[ids[1]].batters) == (2, 1, 0)


def test_change_date_ties_take_the_earliest_and_one_date_has_no_split(spark):
    # Pitcher 1 swaps habits on the second and back on the third date, which gains the same both times.
    thrown = {(1, "04_01"): "FFFO", (1, "04_02"): "FFOO", (1, "04_03"): "FFFO", (2, "04_01"): "FO", (2, "99_99"): "FO"}
    rows = [(p, f"gid_2016_{day}_x", c) for (p, day), classes in thrown.items() for c in classes]
    eligible = spark.createDataFrame(rows, "pitcher bigint, gid string, fastball string")
    directory = spark.createDataFrame([(1, "One")], "id bigint, name string")
    got = games.fastball_change_dates(eligible, directory, threshold=3).orderBy("pitcher").collect()
    assert got[0].change_date == dt.date(2016, 4, 2) and got[0].pitcher_name == "One"
    assert (got[0].share_before, got[0].share_after) == (0.75, 0.625) and got[0].gain > 0
    assert tuple(got[1]) == (2, None, None, None, None, None)


def made_up_pitches(size=4000, seed=5):
    """Pitchers who repeat themselves within an at-bat, some of whom throw only after the split."""
    draw = random.Random(seed)
    rows, last = [], "F"
    for i in range(size):
        seq = i % 4
        last = draw.choice("FFO") if seq == 0 else draw.choice([last] * 4 + ["F", "O"])
        pitcher = (i // 4) % 5 + (100 if i > 0.9 * size else 0)
        month = 8 if i < size * 0.7 else 9
        gid = f"gid_2016_{month:02d}_01_x" if i % 97 else "gid_none"
        rows.append((i, gid, i // 4, seq, pitcher, f"{seq}-0", draw.choice([True, False]), last, "B", 3, "out"))
    return rows


def test_forecast_uses_only_what_is_known_before_the_pitch(spark):
    rows = made_up_pitches()
    got = {r.pitch_id: r for r in forecast.next_pitch_forecast(spark.createDataFrame(rows, ELIGIBLE)).collect()}
    assert got.keys() == {r[0] for r in rows if r[1] == "gid_2016_09_01_x"}
    learned = [r for r in rows if r[1] == "gid_2016_08_01_x"]
    league = sum(r[7] == "F" for r in learned) / len(learned)
    for pitcher in {r.pitcher for r in got.values()}:
        own = [r[7] == "F" for r in learned if r[4] == pitcher]
        want = sum(own) / len(own) if own else league
        assert all(abs(r.baseline - want) < 1e-12 for r in got.values() if r.pitcher == pitcher)

    def loss(field):
        return -sum(math.log(r[field] if r.fastball else 1 - r[field]) for r in got.values())

    assert loss("probability") < loss("baseline")
    # The last pitches of all at-bats after the split become another class, with another outcome.
    other = {"F": "O", "O": "F"}
    changed = [
        (*r[:7], other[r[7]], "S", 0, "hit") if r[3] == 3 and "_09_" in r[1] else r for r in rows
    ]
    again = forecast.next_pitch_forecast(spark.createDataFrame(changed, ELIGIBLE)).collect()
    assert {r.pitch_id: r.probability for r in again} == {i: r.probability for i, r in got.items()}


def test_forecast_with_nothing_to_learn_from(spark):
    late = [r for r in made_up_pitches(400) if "_09_" in r[1]]
    got = forecast.next_pitch_forecast(spark.createDataFrame(late, ELIGIBLE)).collect()
    assert len(got) == len(late) and {(r.probability, r.baseline) for r in got} == {(0.5, None)}


def export(cells_of):
    """Text of an export with made-up scores, which careers pass over."""
    return json.dumps(
        {
            name: {
                "mixingscore": 0.9, "num": 1, "outof": 1,
                "allCounts": [
                    {"xpos": 150 + 100 * int(c[2]), "ypos": 450 - 100 * int(c[0]), "num": share, "pitches": n}
                    for c, (share, n) in cells.items()
                ],
            }
            for name, cells in cells_of.items()
        }
    )


def test_careers_pool_seasons_whose_files_agree(spark, scratch):
    ann, bo = {"0-0": (0.5, 100), "1-2": (0.25, 300)}, {"0-0": (0.4, 10), "3-2": ("NA", 5), "0-1": (0.3, 0)}
    files = [
        ("a", 2010, export({"Ann": ann, "Bo": bo, "Cy": ann})),
        ("b", 2010, export({"Ann": ann, "Cy": bo})),
        ("c", 2011, export({"Ann": {"0-0": (0.2, 200)}, "ann": bo, "Élu \"x\"": ann})),
        ("d", 2011, export({"Ann": ann})[:-9]),
    ]
    table = spark.createDataFrame(files, "file_name string, season bigint, content string")
    got = jobs.career_export_job(table, scratch).toPandas()
    careers = {
        "Ann": {"0-0": (0.3, 300), "1-2": (0.25, 300)}, "Bo": {"0-0": (0.4, 10)}, "ann": {"0-0": (0.4, 10)},
        "Élu \"x\"": ann,
    }
    with open(os.path.join(scratch, "allPitchers.json"), encoding="utf-8") as file:
        assert list(json.load(file)) == sorted(careers)
    total = sum(n for cells in careers.values() for _, n in cells.values())
    freq = {c: sum(cells[c][1] for cells in careers.values() if c in cells) / total for c in ("0-0", "1-2")}
    scores = {}
    for name, cells in careers.items():
        adjusted = sum((1 - share) * freq[c] for c, (share, _) in cells.items())
        scores[name] = sum(abs(1 - share - adjusted) * freq[c] for c, (share, _) in cells.items())
    assert len(got) == 12 * len(careers)
    for name, cells in careers.items():
        mine = got[got.doc_key == name].sort_values("cell")
        assert list(mine.pitches.dropna()) == [cells[c][1] for c in sorted(cells)]
        assert np.allclose(mine.num.dropna(), [cells[c][0] for c in sorted(cells)])
        assert np.allclose(mine.mixingscore, scores[name])
        above = sum(round(s, 12) > round(scores[name], 12) for s in scores.values())
        assert set(mine["rank"]) == {above + 1} and set(mine.outof) == {len(careers)}
    left_out = spark.read.parquet(f"{scratch}/left_out").collect()
    assert [tuple(r) for r in left_out] == [(2010, "Cy")]
    assert [r.file_name for r in spark.read.parquet(f"{scratch}/unreadable").collect()] == ["d"]
    nothing = jobs.career_export_job(table.where("season = 0"), scratch)
    assert nothing.count() == 0
    with open(os.path.join(scratch, "allPitchers.json"), encoding="utf-8") as file:
        assert json.load(file) == {}


def test_game_log_holds_every_pitch_once(spark, data_root):
    base = os.path.join(data_root, "odd")
    thrown = reports.pitcher_game_log(spark, base).agg(F.sum("pitches")).first()[0]
    assert thrown == spark.read.parquet(f"{base}/pitches.parquet").select("pitch_id").distinct().count()
