"""Archetypes, neighbours and pitch sequences on small tables, against plain versions."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F

from countmix.operators import similarity
from countmix.operators.sequences import previous_class
from countmix.operators.states import count_states, find_long_games
from countmix.plans import reports

CELL = "pitcher bigint, count string, ff_p_diff double"


def made_up_cells(spark, pitchers, seed=1, chance=0.8):
    draw = random.Random(seed)
    freq = {count: (i + 1) / 78 for i, count in enumerate(similarity.COUNTS)}
    rows = [
        (p, c, round(draw.uniform(-0.4, 0.4), 1))
        for p in range(pitchers) for c in similarity.COUNTS if draw.random() < chance
    ]
    league = spark.createDataFrame(list(freq.items()), "count string, freq double")
    return rows, freq, spark.createDataFrame(rows, CELL), league


def test_neighbours_across_blocks_equal_a_plain_search(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK_PITCHERS", 7)
    rows, freq, cells, league = made_up_cells(spark, 40, chance=0.2)
    profile = {}
    for pitcher, count, diff in rows:
        profile.setdefault(pitcher, {})[count] = diff
    want = {}
    for a, mine in profile.items():
        near = []
        for b, theirs in profile.items():
            both = mine.keys() & theirs.keys()
            if a != b and both:
                gap = sum(freq[c] * abs(mine[c] - theirs[c]) for c in sorted(both))
                near.append((round(gap / sum(freq[c] for c in sorted(both)), 12), b))
        want[a] = [(place + 1, b, d) for place, (d, b) in enumerate(sorted(near)[:5])]
    directory = spark.createDataFrame([(1, "One")], "id bigint, name string")
    got = {}
    for r in similarity.similar_pitchers(cells, league, directory).orderBy("pitcher", "position").collect():
        got.setdefault(r.pitcher, []).append((r.position, r.neighbour, round(r.distance, 12)))
        assert r.neighbour_name == ("One" if r.neighbour == 1 else None)
    assert got == {a: near for a, near in want.items() if near}


def check_groups(pitchers, centers, rows, freq, groups):
    """Nobody is nearer to another center, centers are means, and larger groups come first."""
    counts = list(freq)
    profiles = {}
    for pitcher, count, diff in rows:
        profiles.setdefault(pitcher, np.zeros(len(counts)))[counts.index(count)] = diff
    found = {r.pitcher: r for r in pitchers.collect()}
    assert found.keys() == profiles.keys()
    members = {}
    for pitcher, r in found.items():
        members.setdefault(r.archetype, []).append(profiles[pitcher])
    assert sorted(members) == list(range(1, groups + 1))
    sizes = [len(members[g]) for g in sorted(members)]
    assert sizes == sorted(sizes, reverse=True)
    means = {g: np.mean(m, axis=0) for g, m in members.items()}
    weight = np.array(list(freq.values()))
    for pitcher, r in found.items():
        distance = {g: np.sqrt((weight * (profiles[pitcher] - m) ** 2).sum()) for g, m in means.items()}
        assert abs(r.distance - distance[r.archetype]) < 1e-9 and r.members == len(members[r.archetype])
        assert distance[r.archetype] <= min(distance.values()) + 1e-6
    for r in centers.collect():
        assert abs(r.center - means[r.archetype][counts.index(r["count"])]) < 1e-9


def test_archetypes_are_stable_groups(spark):
    rows, freq, cells, league = made_up_cells(spark, 90)
    pitchers, centers = similarity.pitcher_archetypes(cells, league)
    check_groups(pitchers, centers, rows, freq, 4)
    again, _ = similarity.pitcher_archetypes(cells.repartition(7, F.rand(3)), league)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, pitchers.collect()))


def test_few_distinct_profiles_make_few_archetypes(spark):
    _, freq, _, league = made_up_cells(spark, 1)
    rows = [(p, "0-0", 0.1 * (p % 2)) for p in range(9)]
    check_groups(*similarity.pitcher_archetypes(spark.createDataFrame(rows, CELL), league), rows, freq, 2)
    none, centers = similarity.pitcher_archetypes(spark.createDataFrame([], CELL), league)
    assert none.count() == 0 and centers.count() == 0


def test_registered_archetypes_name_every_qualified_pitcher(spark, data_root):
    base = os.path.join(data_root, "odd")
    got = reports.pitcher_archetypes(spark, base).toPandas()
    assert sorted(got.pitcher) == sorted(r.pitcher for r in reports.score_ranking(spark, base).collect())
    names = {r.id: r.name for r in reports.player_directory(spark, base).collect()}
    assert all(names.get(r.pitcher) == r.pitcher_name for r in got.itertuples())


def test_previous_class_across_pieces_of_a_long_at_bat(spark):
    draw = random.Random(7)
    rows = [
        (i, draw.choice(["g", None]), draw.choice([1, None]), i * 3, draw.choice([5, 6, None]), draw.choice("FO"))
        for i in range(300)
    ]
    table = spark.createDataFrame(
        rows, "pitch_id bigint, gid string, ab_num int, pitch_seq bigint, pitcher bigint, fastball string"
    )
    got = previous_class(table.repartition(5), piece=[F.floor(F.col("pitch_seq") / 10)])
    last, want = {}, {}
    for pitch_id, gid, ab_num, _, pitcher, fastball in rows:
        want[pitch_id] = last.get((gid, ab_num, pitcher), "first")
        last[gid, ab_num, pitcher] = fastball
    assert {r.pitch_id: r.previous for r in got.collect()} == want and got.count() == len(rows)


def test_only_long_games_are_searched_for_earlier_pieces(spark):
    draw = random.Random(11)
    spans = {"long": range(40), None: [None, *range(40)], "early": range(10), "late": range(30, 40)}
    rows = [
        (i, gid, draw.choice([1, 2, None]), draw.choice(spans[gid]), draw.choice([5, 6, None]),
         draw.choice("FO"), draw.choice(["B", "S", None]))
        for i, gid in enumerate(draw.choices([*spans], k=300))
    ]
    columns = "pitch_id bigint, gid string, ab_num int, pitch_seq bigint, pitcher bigint, fastball string, type string"
    table = spark.createDataFrame(rows, columns).selectExpr(
        "*", "'Out' AS event", "3 AS b", "2 AS s", "'R' AS b_hand", "'R' AS p_throws"
    ).repartition(5)
    piece = [F.floor(F.col("pitch_seq") / 10)]
    games = find_long_games(table, piece=piece)
    assert {r[0] for r in games.collect()} == {"long", None}

    def in_order(found):
        return sorted(map(str, found.collect()))

    listed = count_states(table, None, piece=piece, long_games=games)
    assert in_order(listed) == in_order(count_states(table, None, piece=piece))
    classes = previous_class(table, piece=piece, long_games=games)
    assert in_order(classes) == in_order(previous_class(table, piece=piece))
    # The pitches of other games are dropped before they are added up, not after.
    plan = listed.select("count")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Aggregate [_at_bat") < plan.index("LeftSemi")
