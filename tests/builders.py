"""Build small raw tables for tests and write them as a base folder the readers accept.

All rows here are invented for the tests. Lookup keys ``E01``-``E31`` and ``P01``-``P18`` are
placeholders that sort into the positions of the published label lists.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from countmix.operators.lookups import FASTBALL_CLASSES, OUTCOME_CLASSES, SIMPLE_PITCH_TYPES
from countmix.sources.tables import PITCH_SCHEMA

START = dt.datetime(2016, 4, 1, 12, 0, 0)


def outcome_rows():
    return [(f"E{i + 1:02d}", OUTCOME_CLASSES[i]) for i in range(31)]


def pitch_code_rows():
    return [(f"P{i + 1:02d}", SIMPLE_PITCH_TYPES[i], FASTBALL_CLASSES[i]) for i in range(18)]


def at_bats(spec: str):
    """``"S/P07 X/P17; B/P07 X/P07"`` -> list of at-bats, each a list of (type, code)."""
    out = []
    for ab in spec.split(";"):
        out.append([tuple(p.split("/")) for p in ab.split()])
    return out


def pitch_rows(by_pitcher: dict[int, str], event: str = "E20", gid: str = "gid_2016_04_01_a"):
    """Pitch tuples in ``PITCH_SCHEMA`` order, one at-bat number per at-bat."""
    rows = []
    ab_num = 0
    pid = 0
    for pitcher, spec in by_pitcher.items():
        for ab in at_bats(spec):
            ab_num += 1
            for seq, (ptype, code) in enumerate(ab, start=1):
                pid += 1
                when = START + dt.timedelta(minutes=pid)
                rows.append(
                    (pid, gid, ab_num, seq, pitcher, 9000 + ab_num, event,
                     None if code == "-" else code, None if ptype == "-" else ptype,
                     3, 2, "R", "R", 90.0, "made up", when, when)
                )
    return rows


def write_base(
    spark: SparkSession,
    folder: str,
    pitches: list[tuple],
    players: list[tuple] | None = None,
    outcomes: list[tuple] | None = None,
    codes: list[tuple] | None = None,
) -> str:
    """Write the five raw tables under ``folder`` and return it."""
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(pitches, PITCH_SCHEMA).write.mode("overwrite").parquet(
        f"{folder}/pitches.parquet"
    )
    spark.createDataFrame(
        players or [],
        "MLBID bigint, FIRSTNAME string, LASTNAME string, POS string, BATS string, THROWS string",
    ).write.mode("overwrite").parquet(f"{folder}/players.parquet")
    spark.createDataFrame(outcomes or outcome_rows(), "event string, simple_event string").write.mode(
        "overwrite"
    ).parquet(f"{folder}/outcome_codes.parquet")
    spark.createDataFrame(
        codes or pitch_code_rows(), "pitch_type string, simple_pitch_type string, fastball string"
    ).write.mode("overwrite").parquet(f"{folder}/pitch_codes.parquet")
    return folder
