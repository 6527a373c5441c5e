"""Every report with reference SQL agrees with it on DuckDB over the same tables.

The odd tables carry nulls, repeated rows, re-loaded pitches and repeated keys; sf0.01 is a
plain season slice.
"""

from __future__ import annotations

import os

import pytest

from countmix.plans import reports
from countmix.plans.reference_sql import REFERENCE_SQL
from tests.compare import compare, duckdb_result

ODD_NAMES = sorted(REFERENCE_SQL)
CORE_NAMES = [
    "count_states", "count_rates", "count_deviations", "predictivity_scores", "score_ranking",
    "pitcher_roster", "pitcher_json_export", "season_to_date_scores", "pitch_log_quality",
    "pitcher_game_log", "familiarity_effect", "fastball_change_dates",
]


@pytest.mark.parametrize("name", ODD_NAMES)
def test_matches_reference_on_odd_tables(spark, data_root, name):
    base = os.path.join(data_root, "odd")
    problems = compare(getattr(reports, name)(spark, base), duckdb_result(base, REFERENCE_SQL[name]))
    assert not problems, "\n".join(problems)


@pytest.mark.parametrize("name", CORE_NAMES)
def test_matches_reference_at_sf001(spark, data_root, name):
    base = os.path.join(data_root, "sf0.01")
    problems = compare(getattr(reports, name)(spark, base), duckdb_result(base, REFERENCE_SQL[name]))
    assert not problems, "\n".join(problems)
