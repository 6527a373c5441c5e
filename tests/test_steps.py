"""Intermediate tables and old stream versions go once nothing needs them."""

from __future__ import annotations

import glob
import os

import pytest

from countmix.operators.dedup import dedup_pitches
from countmix.operators.rates import league_count_frequency
from countmix.operators.scores import predictivity_scores, score_ranking
from countmix.plans import jobs
from countmix.plans.jobs import document_export_job
from countmix.session import SCAN_SIZE, SMALL_SCAN, shared_root, steps_removed, written_table
from tests.builders import  pitch_rows, write_base


def _tables(spark):
    root = shared_root(spark).removeprefix("file:")
    return set(glob.glob(f"{root}/countmix/*/*"))


def test_steps_go_with_their_block_and_results_with_the_one_around(spark):
    before = _tables(spark)
    with steps_removed():
        with steps_removed():
            step = written_table(spark.range(3), "step")
            result = written_table(step, "result", outlive=True)
            assert len(_tables(spark) - before) == 2
        assert len(_tables(spark) - before) == 1 and result.count() == 3
    assert _tables(spark) == before
    with steps_removed():
        kept = written_table(spark.range(3), "result", outlive=True)
    assert kept.count() == 3 and len(_tables(spark) - before) == 1
    assert written_table(spark.range(2), "step").count() == 2


def test_steps_of_failed_work_go_too(spark):
    before = _tables(spark)
    with pytest.raises(ZeroDivisionError), steps_removed():
        written_table(spark.range(3), "step")
        1 / 0
    assert _tables(spark) == before


def test_an_export_leaves_only_its_own_folder(spark, scratch, data_root):
    before = _tables(spark)
    cells = document_export_job(spark, f"{data_root}/sf0.001", scratch)
    assert _tables(spark) == before
    assert cells.count() > 0 and os.path.exists(f"{scratch}/allPitchers.json")


def test_the_log_is_deduplicated_from_small_parts(spark, scratch, monkeypatch):
    base = write_base(spark, scratch, pitch_rows({1: "B/P07 X/P17"}), [])
    sizes = []

    def noted(scan):
        # Runs when the write starts, inside the block that sets the size.
        sizes.append(spark.conf.get(SCAN_SIZE))
        return dedup_pitches(scan)

    monkeypatch.setattr(jobs, "dedup_pitches", noted)
    before = spark.conf.get(SCAN_SIZE)
    assert jobs.pitch_log_dedup(spark, base, f"{scratch}/out").count() == 2
    assert sizes == [SMALL_SCAN] and spark.conf.get(SCAN_SIZE) == before
