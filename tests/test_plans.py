"""Plan shape: the scoring path stays JVM-side, prunes columns and reads the raw log once."""

from __future__ import annotations

import os

import pytest

from countmix.operators.analysis import half_of_at_bats
from countmix.operators.lookups import SIMPLE_PITCH_TYPES, name_of
from countmix.operators.rates import cell_tallies
from countmix.plans import reports
from countmix.plans.season import Season
from tests.builders import pitch_rows, write_base


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_has_no_python_and_no_cartesian(spark, data_root):
    season = Season(spark, os.path.join(data_root, "sf0.001"))
    text = _plan(cell_tallies(season.eligible)) + _plan(season.ranking) + _plan(season.documents)
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_raw_log_is_read_and_deduplicated_once(spark, data_root):
    season = Season(spark, os.path.join(data_root, "sf0.001"))
    clean = season.pitches.drop("des", "tfs", "start_speed")
    scans = [line for line in _plan(clean).splitlines() if "pitches.parquet" in line]
    assert len(scans) == 1
    assert not {"des:", "start_speed:"} & set(scans[0].split("ReadSchema")[-1].split(","))
    # All later steps read the written clean log, never the raw one.
    assert "pitches.parquet" not in _plan(cell_tallies(season.eligible))
    assert not {"des", "tfs", "start_speed"} & set(season.clean_log.columns)


def test_dropped_codes_still_advance_the_count(spark, scratch):
    unknown = f"P{SIMPLE_PITCH_TYPES.index('UN') + 1:02d}"
    base = write_base(spark, scratch, pitch_rows({1: f"B/{unknown} B/P07 X/P07"}))
    counts = Season(spark, base).eligible.orderBy("pitch_seq").select("count").collect()
    assert [r["count"] for r in counts] == ["1-0", "2-0"]


def test_hot_pitcher_is_split_in_the_name_join(spark, scratch):
    rows = pitch_rows({1: "; ".join(["B/P07 X/P07"] * 3000), 2: "X/P07"})
    players = [(i, "Ann", f"Able{i}", "P", "R", "R") for i in range(1, 3)]
    base = write_base(spark, scratch, rows, players)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        season = Season(spark, base)
        # Dealt over many tasks first, so that the pitcher's part is written in several pieces.
        pitches = season.clean_log.select("pitch_id", "pitcher").repartition(16)
        named = name_of(pitches, season.written_directory, "pitcher", "pitcher_name")
        assert len(named.collect()) == len(rows)
        assert "skew=true" in _plan(named)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_tallies_plan_skips_the_unused_outcome_lookup(spark, data_root):
    season = Season(spark, os.path.join(data_root, "sf0.001"))
    text = _plan(cell_tallies(season.eligible))
    assert "outcome_codes.parquet" not in text
    scans = [line for line in text.splitlines() if "clean_log" in line]
    assert scans and all("event" not in s.split("ReadSchema")[-1] for s in scans)


@pytest.mark.parametrize(
    "report", [reports.sequence_predictivity, reports.season_to_date_scores, reports.split_half_scores]
)
def test_scores_of_other_tallies_read_the_pitches_once(spark, data_root, report):
    # What is left to do when the report is read starts from the tallies, not from the pitches.
    assert "clean_log" not in _plan(report(spark, os.path.join(data_root, "sf0.001")))


def test_tallies_of_groups_add_up_to_those_of_the_season(spark, scratch):
    rows = pitch_rows({1: "B/P07 S/P17 X/P07; S/P07 B/P03 X/P17; X/P07", 2: "B/P07 B/P07 X/P17"})
    rows.append((99, None, None, 1, None, *rows[0][5:]))  # a pitch without game, at-bat or pitcher
    base = write_base(spark, scratch, rows)
    grouped = Season(spark, base, groups={"half": half_of_at_bats()})
    whole = Season(spark, base).tallies
    assert {r.half for r in grouped.group_tallies.collect()} == {"odd", "even"}
    assert sorted(map(str, grouped.tallies.select(whole.columns).collect())) == sorted(map(str, whole.collect()))
