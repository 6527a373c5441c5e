"""Loads of nightly files, player files and export archives against plain replays of the same text."""

from __future__ import annotations

import json
import math
import os
import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F
from countmix.plans import jobs, reports
from countmix.sources import documents_json
from countmix.sources.csv_lines import CSV_COLUMNS, parse_pitch_lines
from countmix.sources.nightly import NIGHTLY_COLUMNS, load_nightly_files, resend_changes
from countmix.sources.player_files import load_player_files
from countmix.sources.tables import MissingColumnError, read_nightly_files, read_pitch_codes
from tests.test_raw_files import _replay

LINE = "file_name string, line_no bigint, line string"
HEADER = ",".join(name for name, _ in CSV_COLUMNS)


def split_line(line):
    """Fields of a line, or None if a quote is left open."""
    if line.count('"') % 2:
        return None
    fields, quoted = [""], False
    for c in line.removesuffix("\r"):
        quoted ^= c == '"'
        if c == "," and not quoted:
            fields.append("")
        else:
            fields[-1] += c
    return [f[1:-1].replace('""', '"') if len(f) > 1 and f[0] == f[-1] == '"' else f for f in fields]


def plain_rows(lines, numbers):
    """{(key, line number): record} of the good lines of files given as {key: [line, ...]}."""
    good = {}
    for key, texts in lines.items():
        header = split_line(texts[0].removeprefix("﻿"))
        for line_no, text in enumerate(texts[1:], 2):
            fields = split_line(text)
            if fields is None or len(fields) != len(header):
                continue
            record = {n: None if f == "NA" else f for n, f in zip(header, fields)}
            try:
                for name, kind in numbers.items():
                    record[name] = kind(record[name]) if record.get(name) else None
            except ValueError:
                continue
            good[key, line_no] = record
    return good


def files_of(path, *key):
    table = pd.read_parquet(path).sort_values("line_no")
    return {name: list(group["line"]) for name, group in table.groupby(list(key))}


NUMBERS = {name: int for name in ("ab_num", "pitcher", "batter", "b", "s")} | {"start_speed": float}


@pytest.fixture(scope="module")
def latest(data_root):
    """Good lines of each nightly file's highest revision."""
    files = files_of(os.path.join(data_root, "odd", "nightly_files.parquet"), "file_name", "revision")
    highest = {name: max(r for n, r in files if n == name) for name, _ in files}
    return plain_rows({key: lines for key, lines in files.items() if key[1] == highest[key[0]]}, NUMBERS)


def test_nightly_table_is_that_of_the_latest_deliveries_in_any_order(spark, data_root, scratch, latest):
    want = {
        (name, line_no, revision, *[r[c] for c, _ in CSV_COLUMNS])
        for ((name, revision), line_no), r in latest.items()
    }
    lines = read_nightly_files(spark, os.path.join(data_root, "odd"))
    sent = [tuple(r) for r in lines.select("file_name", "revision").distinct().collect()]
    groups = {"late": F.col("revision") > 1, "again": F.col("revision") != 2, "all": F.lit(True)}
    for chosen in groups.values():
        table = load_nightly_files(lines.where(chosen), f"{scratch}/state")
    got = [tuple(r) for r in table.collect()]
    assert table.columns == NIGHTLY_COLUMNS and len(got) == len(want) and set(got) == want
    assert spark.read.parquet(f"{scratch}/state/deliveries").count() == len(sent)
    bad = spark.read.parquet(f"{scratch}/state/quarantine")
    assert bad.count() == parse_pitch_lines(lines, ["file_name", "revision"]).where("reason is not null").count()


def test_a_delivery_without_good_lines_empties_its_file(spark, scratch):
    good = "g1,1,7,8,Walk,FF,B,0,0,R,L,91.5"
    rows = [("a", 1, 1, HEADER), ("a", 1, 2, good), ("b", 1, 1, HEADER), ("b", 1, 2, good), ("a", 2, 1, HEADER)]
    lines = spark.createDataFrame(rows, "file_name string, revision bigint, line_no bigint, line string")
    state = f"{scratch}/state"
    assert load_nightly_files(lines.where("revision = 1"), state).count() == 2
    assert [r.file_name for r in load_nightly_files(lines, state).collect()] == ["b"]
    headless = spark.createDataFrame([("b", 2, 1, "gid,b,s"), ("b", 2, 2, "x,1,1")], lines.schema)
    with pytest.raises(MissingColumnError):
        load_nightly_files(headless, state)
    assert [r.file_name for r in load_nightly_files(lines, state).collect()] == ["b"]
    assert load_nightly_files(lines.limit(0), f"{scratch}/none").count() == 0


def test_resend_changes_equal_a_plain_comparison(spark, data_root, scratch):
    path = os.path.join(data_root, "odd")
    files = files_of(os.path.join(path, "nightly_files.parquet"), "file_name", "revision")
    played = {}
    for (key, _), r in plain_rows(files, NUMBERS).items():
        at_bats = played.setdefault(key, {})
        at_bats.setdefault((r["gid"], r["ab_num"]), []).append((r["pitcher"], r["type"], r["pitch_type"]))
    want = set()
    for name, revision in files:
        lower = [r for n, r in files if n == name and r < revision]
        if lower:
            before, after = played.get((name, max(lower)), {}), played.get((name, revision), {})
            for at_bat in before.keys() | after.keys():
                a, b = before.get(at_bat, []), after.get(at_bat, [])
                if a != b:
                    change = "added" if not a else "dropped" if not b else "changed"
                    want.add((name, revision, *at_bat, change, tuple(p[2] for p in a), tuple(p[2] for p in b)))
    load_nightly_files(read_nightly_files(spark, path), scratch)
    got = [tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in resend_changes(spark, scratch).collect()]
    assert len(want) > 100 and len(got) == len(want) and set(got) == want


def test_player_directory_equals_a_plain_one(spark, data_root, scratch):
    files = files_of(os.path.join(data_root, "odd", "player_files.parquet"), "file_name")
    names, sizes = {}, {}
    for (_, _), r in plain_rows({(k,): v for (k,), v in files.items()}, {"MLBID": int}).items():
        parts = [p for p in (r["FIRSTNAME"], r["LASTNAME"]) if p is not None]
        if r["MLBID"] is not None:
            names.setdefault(r["MLBID"], []).extend([" ".join(parts)] if parts else [])
            sizes[r["MLBID"]] = sizes.get(r["MLBID"], 0) + 1
    want = {(i, min(found, key=str.encode, default=None), sizes[i]) for i, found in names.items()}
    got = reports.player_files_load(spark, os.path.join(data_root, "odd"))
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want) > 50


def test_odd_player_lines(spark, scratch):
    rows = [
        ("a", 1, "﻿MLBID,LASTNAME,FIRSTNAME"), ("a", 2, '7,"Ro, Jr.","Ka ""Zo"""\r'), ("a", 3, "7,Ro ,Ka"),
        ("a", 4, 'x,Ro,Ka'), ("a", 5, "NA,Ro,Ka"), ("a", 6, "8,NA,NA"), ("a", 7, "9,Ro"), ("a", 8, '9,f," "'),
        ("b", 1, "FIRSTNAME,MLBID,LASTNAME"), ("b", 2, "Al,7,"),
    ]
    lines = spark.createDataFrame(rows, LINE)
    got = {r.id: (r.name, r.n_lines) for r in load_player_files(lines, scratch).collect()}
    assert got == {7: ("Al ", 3), 8: (None, 1), 9: ("  f", 1)}
    assert {(r.line_no, r.reason) for r in spark.read.parquet(f"{scratch}/quarantine").collect()} == {
        (4, "MLBID is not an integer"), (7, "field count differs from header")
    }
    with pytest.raises(MissingColumnError):
        load_player_files(spark.createDataFrame([("c", 1, "MLBID,LASTNAME")], LINE), scratch)
    assert spark.read.parquet(f"{scratch}/players").count() == 3


def plain_archive(path):
    """{(file, season): documents} of the readable export files."""
    found = {}
    for r in pd.read_parquet(path).itertuples():
        try:
            found[r.file_name, r.season] = json.loads(r.content)
        except ValueError:
            pass
    return found


def test_persistence_equals_a_plain_version(spark, data_root):
    path = os.path.join(data_root, "odd", "export_files.parquet")
    seasons = {}
    for (_, season), docs in plain_archive(path).items():
        for key, doc in docs.items():
            seasons.setdefault(season, {}).setdefault(key, set()).add(doc["mixingscore"])
    scores = {
        s: {k: min(v) for k, v in names.items() if len(v) == 1 and not v & {None, "NA"}}
        for s, names in seasons.items()
    }
    want = {}
    for season in scores.keys() & {s - 1 for s in scores}:
        both = sorted(scores[season].keys() & scores[season + 1].keys())
        pairs = pd.DataFrame([(scores[season][k], scores[season + 1][k]) for k in both])
        want[season] = (len(both), pairs[0].corr(pairs[1]), (pairs[1] - pairs[0]).mean())
    got = {r.season: tuple(r)[1:] for r in reports.score_persistence(spark, os.path.join(data_root, "odd")).collect()}
    assert got.keys() == want.keys() and all(got[s] == pytest.approx(want[s]) for s in want)


def test_season_job_equals_a_replay(spark, data_root, latest):
    base = os.path.join(data_root, "odd")
    rows = [{"file_name": name, "line_no": line, **r} for ((name, _), line), r in latest.items()]
    classes = read_pitch_codes(spark, base).toPandas()
    want = _replay(pd.DataFrame(rows), classes, 400)
    names = {r.id: r.name for r in reports.player_files_load(spark, base).collect()}
    got = reports.season_files_job(spark, base, threshold=400).toPandas()
    assert got.columns.tolist()[:3] == ["doc_key", "cell", "position"] and (got.groupby("doc_key").size() == 12).all()
    expected = {names[p]: r for p, r in want.iterrows() if names.get(p) is not None}
    documents = got.drop_duplicates("doc_key").set_index("doc_key")
    assert len(documents) == len(expected) > 3
    for key, row in documents.iterrows():
        id_of = re.search(r" \((\d+)\)$", key)
        expect = want.loc[int(id_of[1])] if id_of else expected[key]
        assert math.isclose(row["mixingscore"], expect["mixingscore"], rel_tol=1e-9)
        assert (row["rank"], row["outof"]) == (expect["rank"], expect["outof"])
    assert sorted(documents["position"]) == list(range(1, len(documents) + 1))


def test_export_order_and_a_stop_midway(spark, scratch, monkeypatch):
    names = ["b", "Á", "a b", "A", "á", "a", "B", "ab", "ß", "sa", "st"]
    random.Random(1).shuffle(names)
    ranking = spark.createDataFrame([(i,) for i in range(len(names))], "pitcher bigint").repartition(5)
    directory = spark.createDataFrame(list(enumerate(names)), "id bigint, name string")
    roster = jobs.pitcher_roster(ranking, directory, "UNICODE").orderBy("position").collect()
    assert [r.pitcher_name for r in roster] == ["a", "A", "á", "Á", "a b", "ab", "b", "B", "sa", "ß", "st"]
    assert [r.position for r in roster] == list(range(1, 12))

    docs = roster_documents(spark, ["x", "y"])
    documents_json.write_document_object(docs, f"{scratch}/all.json")

    def stop(*_):
        raise OSError("stopped")

    monkeypatch.setattr(documents_json, "_replace_file", stop)
    with pytest.raises(OSError):
        documents_json.write_document_object(docs.limit(1), f"{scratch}/all.json")
    monkeypatch.undo()
    with open(f"{scratch}/all.json", encoding="utf-8") as file:
        assert list(json.load(file)) == ["x", "y"]
    documents_json.write_document_object(docs.limit(0), f"{scratch}/all.json")
    with open(f"{scratch}/all.json", encoding="utf-8") as file:
        assert json.load(file) == {}


def roster_documents(spark, names):
    rows = [(i, name, 0.5, i, 2, []) for i, name in enumerate(names, 1)]
    schema = "position int, doc_key string, mixingscore double, num int, outof bigint, allCounts array<int>"
    return spark.createDataFrame(rows, schema)
