"""Edge cases of the count rebuild, lookups, thresholds, labels, exports and ranking."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from countmix.functions import viewer_fill
from countmix.operators.chart import heatmap_labels, heatmap_tiles
from countmix.operators.lookups import LookupShapeError, positional_lookup
from countmix.operators.ranking import position_by_name, rank_by_score
from countmix.operators.rates import frequent_pitch_types
from countmix.plans import jobs
from countmix.plans.season import Season
from countmix.sources.csv_lines import load_pitch_files, parse_pitch_lines, read_text_lines
from countmix.sources.documents_json import read_document_object, write_document_object
from countmix.sources.tables import PITCH_SCHEMA, MissingColumnError
from tests.builders import outcome_rows, pitch_code_rows, pitch_rows, write_base

PLAYERS = [(1, "Ann", "Able", "P", "R", "R"), (2, "Bo", "Baker", "P", "R", "R")]


def _states(spark, scratch, pitches, players=PLAYERS, **kw):
    base = write_base(spark, scratch, pitches, players, **kw)
    return Season(spark, base, threshold=0)


def test_result_does_not_depend_on_row_order(spark, scratch):
    rows = pitch_rows({1: "B/P07 S/P17 X/P07; S/P07 B/P03 X/P17", 2: "B/P07 B/P07 X/P17"})
    random.Random(5).shuffle(rows)
    s = _states(spark, scratch, rows)
    a = sorted(s.states.select("pitch_id", "count").collect())
    shuffled = Season(spark, scratch, threshold=0, pitches=s.raw_pitches.repartition(7))
    b = sorted(shuffled.states.select("pitch_id", "count").collect())
    assert a == b


def test_null_type_does_not_advance_and_unmapped_code_advances_then_drops(spark, scratch):
    # '-' stands for a NULL type or code; P99 is not in the lookup.
    s = _states(spark, scratch, pitch_rows({1: "-/P07 B/P99 B/- S/P07 X/P07"}))
    rows = s.states.orderBy("pitch_seq").collect()
    assert [r["count"] for r in rows] == ["0-0", "0-0", "1-0", "2-0", "2-1"]
    kept = sorted(r.pitch_id for r in s.eligible.collect())
    assert kept == [rows[0].pitch_id, rows[3].pitch_id, rows[4].pitch_id]


def test_pitcher_change_inherits_count_and_games_are_separate(spark, scratch):
    rows = pitch_rows({1: "B/P07 B/P07"}, gid="gid_2016_04_01_a") + pitch_rows(
        {2: "S/P07 X/P07"}, gid="gid_2016_04_02_b"
    )
    # Second game's at-bat 1 reuses the same at-bat number as the first game's.
    rows = [r[:2] + (1,) + r[3:] if r[1].endswith("_b") else r for r in rows]
    rows = [(i + 100,) + r[1:] for i, r in enumerate(rows)]
    # Mid at-bat change: pitcher 2 takes over the first game's at-bat after two balls.
    rows.append((500, "gid_2016_04_01_a", 1, 3, 2, 9001, "E20", "P07", "S", 3, 2, "R", "R", 90.0,
                 "made up", rows[0][15], rows[0][16]))
    s = _states(spark, scratch, rows)
    got = {r.pitch_id: r["count"] for r in s.states.collect()}
    assert got[500] == "2-0"
    second_game = sorted(
        (r.pitch_seq, r["count"]) for r in s.states.where(F.col("gid").endswith("_b")).collect()
    )
    assert second_game == [(1, "0-0"), (2, "0-1")]


def test_duplicate_player_id_does_not_repeat_pitches(spark, scratch):
    players = PLAYERS + [(1, "ANN", "Able", "P", "R", "R")]
    s = _states(spark, scratch, pitch_rows({1: "B/P07 X/P07"}), players)
    assert s.rates.agg(F.sum("num_count")).first()[0] == 2
    assert {r.name for r in s.directory.collect()} == {"ANN Able", "Bo Baker"}


def test_repeated_lookup_keys_do_not_repeat_pitches(spark, scratch):
    outcomes = outcome_rows() + [("E20", "Out")]
    codes = pitch_code_rows() + [("P07", "FF", "F")]
    s = _states(
        spark, scratch, pitch_rows({1: "B/P07 S/P07 X/P07"}), outcomes=outcomes, codes=codes
    )
    assert s.states.count() == 3
    assert [r["count"] for r in s.states.orderBy("pitch_seq").collect()] == ["0-0", "1-0", "1-1"]
    assert s.eligible.count() == 3
    assert s.rates.agg(F.sum("num_count")).first()[0] == 3


def test_positional_lookup_rejects_wrong_lengths(spark):
    values = spark.createDataFrame([(f"P{i:02d}",) for i in range(17)], "pitch_type string")
    with pytest.raises(LookupShapeError):
        positional_lookup(spark, values, "pitch_type", {"a": ["x"] * 18})
    with pytest.raises(LookupShapeError):
        positional_lookup(spark, values, "pitch_type", {"a": ["x"] * 17, "b": ["y"] * 9})


def test_positional_lookup_orders_by_binary_or_given_collation(spark):
    values = spark.createDataFrame([("b",), ("A",), ("a",), ("B",), ("a",), (None,)], "k string")
    labels = {"label": ["1", "2", "3", "4"]}
    binary = positional_lookup(spark, values, "k", labels).orderBy("position").collect()
    assert [(r.k, r.label) for r in binary] == [("A", "1"), ("B", "2"), ("a", "3"), ("b", "4")]
    unicode = positional_lookup(spark, values, "k", labels, collation="UNICODE")
    rows = unicode.orderBy("position").collect()
    assert [(r.k, r.label) for r in rows] == [("a", "1"), ("A", "2"), ("b", "3"), ("B", "4")]
    assert dict(unicode.dtypes)["k"] == "string"


def test_thresholds_are_strict(spark, scratch):
    # 9 fastballs and one cutter: the cutter share is exactly 0.1, so no cutter flag.
    s = _states(spark, scratch, pitch_rows({1: " ".join(["B/P07"] * 9 + ["B/P06"])}))
    rep = s.tallies.groupBy("pitcher").agg(F.sum("n_cutter").alias("c"), F.sum("num_count").alias("n"))
    assert rep.first().c / rep.first().n == 0.1
    from countmix.operators.rates import pitcher_repertoire

    assert pitcher_repertoire(s.tallies).first().cutter is False
    assert Season(spark, scratch, threshold=10).scores.count() == 0
    assert Season(spark, scratch, threshold=9).scores.count() == 1


def test_frequent_types_drop_exact_threshold(spark):
    rows = [(1, "FF")] * 150 + [(1, "SL")] * 151 + [(1, None)] * 200
    df = spark.createDataFrame(rows, "pitcher bigint, pitch_type string")
    assert [(r.pitch_type, r.n) for r in frequent_pitch_types(df).collect()] == [("SL", 151)]


def test_custom_lookup_can_flag_split_fastballs(spark, scratch):
    codes = [c if c[0] != "P16" else ("P16", "FS", "F") for c in pitch_code_rows()]
    s = _states(spark, scratch, pitch_rows({1: "B/P16 B/P16 B/P07"}), codes=codes)
    from countmix.operators.rates import pitcher_repertoire

    assert pitcher_repertoire(s.tallies).first().sinkfast is True


def test_label_rounding_and_fill_colours(spark):
    cells = spark.createDataFrame(
        [(1, "0-0", 0, 0, 7 / 8, 8)], "pitcher bigint, count string, balls int, strikes int, ff_p double, num_count bigint"
    )
    share = heatmap_labels(cells).where(F.col("kind") == "share").first()
    assert share.txt == "12%"
    docs = spark.createDataFrame(
        [("A", [(150, 450, 100, 100, 0.125, 8)])],
        "doc_key string, allCounts array<struct<xpos:int,ypos:int,width:int,height:int,num:double,pitches:bigint>>",
    )
    assert heatmap_tiles(docs).first().share_text == "13%"
    shares = spark.createDataFrame([(v,) for v in (0.0, 0.25, 0.5, 0.75, 1.0)], "v double")
    fills = [r.f for r in shares.select(viewer_fill(F.col("v")).alias("f")).collect()]
    assert fills == ["#ffff00", "#ffd200", "#ffa500", "#ff5300", "#ff0000"]


def test_shared_names_get_distinct_document_keys(spark, scratch):
    players = [(1, "Ann", "Able", "P", "R", "R"), (2, "Ann", "Able", "P", "R", "R")]
    s = _states(spark, scratch, pitch_rows({1: "B/P07 X/P17", 2: "S/P17 X/P07"}), players)
    keys = sorted(r.doc_key for r in s.documents.collect())
    assert keys == ["Ann Able (1)", "Ann Able (2)"]


def test_no_qualified_pitcher_gives_empty_tables_and_empty_object(spark, scratch):
    base = write_base(spark, scratch, pitch_rows({1: "B/P07 X/P17"}), PLAYERS)
    s = Season(spark, base)
    assert s.scores.count() == 0 and s.ranking.count() == 0
    assert s.scores.columns == [
        "pitcher", "pitcher_name", "mean_abs_diff", "sq_diff", "mean_abs_diff_2", "ff_p_total", "diffs"
    ]
    path = f"{scratch}/export"
    write_document_object(s.documents, path)
    text = "".join(
        r.value for r in spark.read.text(path, wholetext=True).collect()
    ).replace("\n", "")
    assert text == "{}"
    assert read_document_object(spark, path).count() == 0


def test_json_export_round_trip(spark, scratch):
    s = _states(spark, scratch, pitch_rows({1: "B/P07 X/P17; S/P07 X/P07", 2: "S/P17 X/P07"}))
    path = f"{scratch}/export"
    write_document_object(s.documents, path)
    back = read_document_object(spark, path).orderBy("position").collect()
    docs = s.documents.orderBy("position").collect()
    assert [(r.position, r.doc_key, r.mixingscore, r.num, r.outof) for r in back] == [
        (r.position, r.doc_key, r.mixingscore, r.num, r.outof) for r in docs
    ]
    assert [r.allCounts for r in back] == [r.allCounts for r in docs]
    with open(path) as file:
        text = file.read()
    assert '"pitches":null' in text
    assert list(json.loads(text)) == [r.doc_key for r in docs]


def test_export_written_by_another_tool_is_read(spark, scratch):
    s = _states(spark, scratch, pitch_rows({1: "B/P07 X/P17; S/P07 X/P07", 2: "S/P17 X/P07"}))
    ours = f"{scratch}/export.json"
    write_document_object(s.documents, ours)
    expected = read_document_object(spark, ours).orderBy("position").collect()
    assert expected
    with open(ours) as file:
        members = json.load(file)
    for name, layout in (("line", {}), ("indented", {"indent": 2, "ensure_ascii": True})):
        with open(f"{scratch}/{name}.json", "w") as file:
            json.dump(members, file, **layout)
        back = read_document_object(spark, f"{scratch}/{name}.json")
        assert back.orderBy("position").collect() == expected


def test_distributed_rank_matches_window_rank(spark):
    rng = random.Random(3)
    values = [(i, rng.choice([0.5, 0.25, 0.125]) if i % 3 == 0 else rng.random()) for i in range(400)]
    values += [(1000, 1.0), (1001, 0.0), (1002, None)]
    df = spark.createDataFrame(values, "pitcher bigint, score double")
    ours = {r.pitcher: (r["rank"], r.outof) for r in rank_by_score(df, "score").collect()}
    brute = df.where("score is not null").select(
        "pitcher", F.rank().over(Window.orderBy(F.round("score", 12).desc())).alias("r")
    )
    for r in brute.collect():
        assert ours[r.pitcher] == (r.r, 402)
    assert ours[1002] == (None, None)


def test_name_positions_match_sorted_order(spark):
    names = [(i, rng) for i, rng in enumerate(["b", "B", "a", "Ánn", "ann", "a", "Zed"])]
    df = spark.createDataFrame(names, "pitcher bigint, pitcher_name string")
    got = [r.pitcher for r in position_by_name(df, "pitcher_name", "pitcher").orderBy("position").collect()]
    expected = [p for p, _ in sorted(names, key=lambda t: (t[1].encode(), t[0]))]
    assert got == expected


def test_csv_lines_bind_by_name_and_quarantine(spark, scratch):
    # Invented file contents: a reordered header with a byte-order mark, quoted and NA fields.
    lines = [
        ("a.csv", 1, "﻿gid,ab_num,pitcher,batter,event,pitch_type,type,b,s,b_hand,p_throws,start_speed"),
        ("a.csv", 2, 'g1,1,7,8,"Walk","",B,0,0,R,L,\r'),
        ("a.csv", 3, "g1,1,7,8,Walk,,B,0,0,R,L,NA"),
        ("a.csv", 4, "g1,1,7,8,Walk,NA,B,0,0,R,L,91.5"),
        ("a.csv", 5, "g1,x,7,8,Walk,FF,B,0,0,R,L,91.5"),
        ("a.csv", 6, "g1,1,7,8,Walk,FF,B,0,0,R,L,91.5,extra"),
        ("b.csv", 1, "pitch_type,gid,ab_num,pitcher,batter,event,type,b,s,b_hand,p_throws,start_speed"),
        ("b.csv", 2, '"FF",g2,3,7,8,Single,S,1,1,R,L,95'),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    rows = {(r.file_name, r.line_no): r for r in parse_pitch_lines(df).collect()}
    assert rows[("a.csv", 2)].pitch_type == "" and rows[("a.csv", 2)].start_speed is None
    assert rows[("a.csv", 3)].pitch_type == "" and rows[("a.csv", 3)].reason is None
    assert rows[("a.csv", 4)].pitch_type is None and rows[("a.csv", 4)].start_speed == 91.5
    assert rows[("a.csv", 5)].reason == "ab_num is not an integer"
    assert rows[("a.csv", 6)].reason == "field count differs from header"
    assert rows[("b.csv", 2)].pitch_type == "FF" and rows[("b.csv", 2)].gid == "g2"
    assert rows[("b.csv", 2)].ab_num == 3
    state = f"{scratch}/load"
    assert load_pitch_files(df, state).count() == 4
    assert load_pitch_files(df, state).count() == 4
    broken = spark.createDataFrame(
        [("c.csv", 1, "gid,ab_num,pitcher"), ("c.csv", 2, "g,1,2")],
        "file_name string, line_no bigint, line string",
    )
    with pytest.raises(MissingColumnError):
        load_pitch_files(broken, state)


def test_upsert_merge_keeps_first_load_and_ignores_replays(spark, scratch):
    rows = pitch_rows({1: "B/P07 X/P17"})
    later = [(r[0],) + r[1:16] + (r[16].replace(day=r[16].day + 3),) for r in rows]
    target = f"{scratch}/target"
    first = spark.createDataFrame(rows, PITCH_SCHEMA)
    again = spark.createDataFrame(later, PITCH_SCHEMA)
    jobs.merge_pitch_batch(spark, first, target, "1")
    jobs.merge_pitch_batch(spark, again, target, "2")
    jobs.merge_pitch_batch(spark, again, target, "2")
    out = jobs.read_merged_pitches(spark, target).collect()
    assert sorted((r.pitch_id, r.loaded_at) for r in out) == sorted((r[0], r[16]) for r in rows)


def test_merges_in_any_order_keep_the_earliest_load(spark, scratch):
    rows = pitch_rows({1: "B/P07 S/P07 X/P17"})
    # Made-up later loads of the same pitches, with another description.
    loads = [[(*r[:14], f"load {d}", r[15], r[16] + dt.timedelta(days=d)) for r in rows] for d in range(3)]
    for name, order in {"a": (2, 0, 1, 2), "b": (1, 2, 1, 0)}.items():
        for day in order:
            batch = spark.createDataFrame(loads[day], PITCH_SCHEMA)
            jobs.merge_pitch_batch(spark, batch, f"{scratch}/{name}", str(day))
        merged = jobs.read_merged_pitches(spark, f"{scratch}/{name}").collect()
        assert sorted(map(tuple, merged)) == loads[0]


def test_private_characters_and_line_separators_in_csv_lines(spark):
    header = "gid,ab_num,pitcher,batter,event,pitch_type,type,b,s,b_hand,p_throws,start_speed"
    fields = ["\uE000", '"\uE000f,\u2028"', '"a\u2028"', "\uE000m"]
    lines = [("f", 1, header)] + [("f", i, f"{f},1,7,8,E,P,B,1,0,R,L,9") for i, f in enumerate(fields, 2)]
    parsed = parse_pitch_lines(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    assert [r.gid for r in parsed.orderBy("line_no").collect()] == [f.strip('"') for f in fields]


def test_partial_replay_and_mixed_batch_names_lose_nothing(spark, scratch):
    rows = pitch_rows({1: "B/P07 S/P07 X/P17"})
    batch = spark.createDataFrame(rows, PITCH_SCHEMA)
    target = f"{scratch}/target"
    for part, name in ((batch, "1"), (batch.limit(1), "1"), (batch.limit(2), "late"), (batch, "007")):
        jobs.merge_pitch_batch(spark, part, target, name)
        assert jobs.read_merged_pitches(spark, target).count() == len(rows)


def test_pitches_without_an_at_bat_number_are_kept(spark, scratch):
    rows = pitch_rows({1: "B/P07 S/P07 X/P17"})
    rows += [(r[0] + 100, None, None, *r[3:]) for r in rows]
    states = _states(spark, scratch, rows).states
    assert states.count() == 6
    counts = states.where("gid is null").orderBy("pitch_seq").select("count").collect()
    assert [r["count"] for r in counts] == ["0-0", "1-0", "1-1"]


def test_clean_log_and_its_report_are_written(spark, scratch):
    rows = pitch_rows({1: "B/P07 X/P17"})
    base = write_base(spark, scratch, rows + rows[:1], PLAYERS)
    clean = jobs.pitch_log_dedup(spark, base, f"{scratch}/out")
    assert sorted(r.pitch_id for r in clean.collect()) == sorted(r[0] for r in rows)
    assert spark.read.parquet(f"{scratch}/out/pitches").count() == 2
    assert tuple(spark.read.parquet(f"{scratch}/out/report").first()) == (3, 2, 1)


def test_damaged_and_odd_csv_lines(spark, scratch):
    header = "gid,ab_num,pitcher,batter,event,pitch_type,type,b,s,b_hand,p_throws,start_speed"
    good = "g1,1,7,8,E1,P07,B,1,0,R,L,"
    lines = [header, good + "95.5", good + "95d", good + "NaN", good + " ", good, good + "1e2"]
    lines += ['"a,""b""",1,7,8,E1,P07,B,1,0,R,L,9', '"' * 20_001 + "," * 11, '"",' * 10_000, good + '"9']
    table = spark.createDataFrame(
        [("007", i + 1, line) for i, line in enumerate(lines)],
        "file_name string, line_no bigint, line string",
    )
    loaded = load_pitch_files(table, f"{scratch}/state").orderBy("line_no").collect()
    assert [(r.file_name, r.line_no, r.start_speed) for r in loaded] == [
        ("007", 2, 95.5), ("007", 6, None), ("007", 7, 100.0), ("007", 8, 9.0)
    ]
    assert loaded[3].gid == 'a,"b"'
    bad = spark.read.parquet(f"{scratch}/state/quarantine")
    assert {r.line_no for r in bad.collect()} == {3, 4, 5, 9, 10, 11}


def test_at_bat_split_into_many_pieces_matches_brute_force(spark, scratch):
    rng = random.Random(9)
    spec = " ".join(rng.choice(["B", "S", "X", "-"]) + "/P07" for _ in range(60))
    rows = pitch_rows({1: spec}, event="E31")
    rows = [r[:3] + (r[3] * 7,) + r[4:] for r in rows]  # spread pitch_seq over many small pieces
    rows[40] = rows[40][:4] + (2,) + rows[40][5:]  # a pitcher change midway
    s = _states(spark, scratch, rows)
    from countmix.operators.states import count_states

    pieces = count_states(s.pitches, s.outcomes, piece=[F.floor(F.col("pitch_seq") / 20)])
    got = {r.pitch_id: (r["count"], r.next_count, r["last"], r.prev_pitcher) for r in pieces.collect()}
    balls = strikes = 0
    prev = None
    for i, r in enumerate(sorted(rows, key=lambda r: r[3])):
        before = f"{balls}-{strikes}"
        balls = min(balls + (r[8] == "B"), 3)
        strikes = min(strikes + (r[8] == "S"), 2)
        last = i == len(rows) - 1
        after = "BB" if last else f"{balls}-{strikes}"
        assert got[r[0]] == (before, after, last, prev)
        prev = r[4]


def test_text_files_read_as_numbered_lines_across_many_splits(spark, scratch):
    # Made-up pitch files; one starts with a byte-order mark and uses CRLF line ends.
    files = {
        "a.csv": ["﻿gid,ab_num,pitcher", *[f"g{i},{i % 7},{100 + i}" for i in range(400)]],
        "b.csv": ['pitcher,gid,ab_num', *[f'"{200 + i}",h{i},{i % 5}' for i in range(250)]],
        "c.csv": ["gid,ab_num,pitcher"],
    }
    for name, lines in files.items():
        end = "\r\n" if name == "a.csv" else "\n"
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(end.join(lines) + end)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        got = read_text_lines(spark, scratch).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    have = {(os.path.basename(r.file_name), r.line_no): r.line for r in got}
    want = {
        (name, i + 1): line for name, lines in files.items() for i, line in enumerate(lines)
    }
    # Spark's text reader drops a byte-order mark at the start of a file.
    want[("a.csv", 1)] = want[("a.csv", 1)].lstrip("\ufeff")
    assert have == want
