"""Scores straight from the raw CSV files against a pandas replay of the same method.

The replay reads the parsed good lines, rebuilds counts in (file, line) order per at-bat, keeps
scorable codes and scores qualified pitchers, so it checks the line-order count rebuild and the
whole scoring path on raw files. A low threshold makes pitchers qualify on the small tables.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from countmix.functions import RANK_DECIMALS
from countmix.plans import reports
from countmix.sources.csv_lines import parse_pitch_lines, read_text_lines
from countmix.sources.tables import read_pitch_files

THRESHOLD = 60


def _replay(good: pd.DataFrame, classes: pd.DataFrame, threshold: int) -> pd.DataFrame:
    good = good.sort_values(["gid", "ab_num", "file_name", "line_no"])
    at_bat = good.groupby(["gid", "ab_num"], sort=False, dropna=False)
    ball = (good["type"] == "B").astype(int)
    strike = (good["type"] == "S").astype(int)
    good = good.assign(
        balls=np.minimum(ball.groupby([good["gid"], good["ab_num"]], dropna=False).cumsum() - ball, 3),
        strikes=np.minimum(strike.groupby([good["gid"], good["ab_num"]], dropna=False).cumsum() - strike, 2),
    )
    assert at_bat.ngroups > 0
    good["count"] = good["balls"].astype(str) + "-" + good["strikes"].astype(str)
    eligible = good.merge(classes, on="pitch_type", how="inner")
    eligible = eligible[~eligible["simple_pitch_type"].isin(["UN", "PO"])]
    cells = (
        eligible.assign(fast=(eligible["fastball"] == "F").astype(int))
        .groupby(["pitcher", "count"], dropna=False)
        .agg(n=("fast", "size"), f=("fast", "sum"))
        .reset_index()
    )
    league = cells.groupby("count")["n"].sum()
    cells["freq"] = cells["count"].map(league / league.sum())
    cells["ff_p"] = cells["f"] / cells["n"]
    total = cells.groupby("pitcher", dropna=False)["n"].transform("sum")
    cells = cells[total > threshold].copy()
    cells["adj"] = (cells["ff_p"] * cells["freq"]).groupby(cells["pitcher"]).transform("sum")
    d = cells["ff_p"] - cells["adj"]
    cells = cells.assign(wd=d.abs() * cells["n"], wd2=d.abs() * cells["freq"], sq=d * d * cells["n"])
    per = cells.groupby("pitcher").agg(
        n=("n", "sum"), wd=("wd", "sum"), wd2=("wd2", "sum"), sq=("sq", "sum")
    )
    out = pd.DataFrame(
        {
            "mean_abs_diff": per["wd"] / per["n"],
            "sq_diff": per["sq"] / per["n"],
            "mixingscore": per["wd2"],
        }
    )
    key = out["mixingscore"].round(RANK_DECIMALS)
    out["rank"] = [int((key > k).sum()) + 1 for k in key]
    out["outof"] = len(out)
    return out


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_csv_scores_match_pandas_replay(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    good = reports.pitch_csv_scan(spark, base).toPandas()
    classes = pd.read_parquet(os.path.join(base, "pitch_codes.parquet"))
    want = _replay(good, classes, THRESHOLD)
    got = reports.csv_predictivity_scores(spark, base, threshold=THRESHOLD).toPandas()
    got = got.set_index("pitcher")
    assert len(want) > 0
    assert sorted(got.index) == sorted(want.index)
    names = {r.id: r.name for r in reports.player_directory(spark, base).collect()}
    for pitcher, row in want.iterrows():
        have = got.loc[pitcher]
        for col in ["mean_abs_diff", "sq_diff", "mixingscore"]:
            assert have[col] == pytest.approx(row[col], rel=1e-9, abs=1e-12)
        assert (have["rank"], have["outof"]) == (row["rank"], row["outof"])
        assert have["pitcher_name"] == names.get(pitcher)


def test_files_on_disk_parse_like_the_line_table(spark, data_root, scratch):
    base = os.path.join(data_root, "odd")
    table = pd.read_parquet(os.path.join(base, "pitch_files.parquet"))
    for name, lines in table.sort_values("line_no").groupby("file_name"):
        with open(os.path.join(scratch, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("\n".join(lines["line"]) + "\n")
    from_disk = parse_pitch_lines(read_text_lines(spark, scratch)).withColumn(
        "file_name", F.element_at(F.split("file_name", "/"), -1)
    )
    from_table = parse_pitch_lines(read_pitch_files(spark, base))
    cols = [c for c in from_table.columns if c != "line"]
    a, b = from_disk.select(*cols), from_table.select(*cols)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
