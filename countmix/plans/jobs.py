"""Whole jobs: raw tables in, written tables out, rerunnable.

Every job writes with ``mode("overwrite")`` to the folder it is given, so a rerun replaces its
tables. Where later steps reuse a big intermediate, the job writes it first and reads it back:
the written table cuts the lineage, so a lost executor costs one stage, not the whole plan. A job
removes its intermediate tables when it ends; what it returns is read from its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countmix.functions import ordered_sum, share
from countmix.operators.atbats import at_bat_ends
from countmix.operators.career import career_cells, career_documents, season_cells
from countmix.operators.chart import heatmap_corners, heatmap_labels, heatmap_tiles
from countmix.operators.dedup import dedup_pitches, earliest_loads, new_loads
from countmix.operators.documents import (
    count_grid,
    offspeed_grid,
    pitcher_documents,
    pitcher_roster,
)
from countmix.operators.games import pitcher_game_log
from countmix.operators.lookups import name_of, player_directory_with_conflicts
from countmix.operators.ranking import rank_by_score
from countmix.operators.scores import DEVIATION_COLUMNS, leaderboard, score_ranking
from countmix.operators.states import LINE_ORDER
from countmix.plans.season import Season
from countmix.session import small_scans, steps_removed, written_table
from countmix.sources.documents_json import (
    document_cells,
    read_document_object,
    write_document_lines,
    write_document_object,
)
from countmix.sources.export_archive import load_export_archive
from countmix.sources.nightly import load_nightly_files
from countmix.sources.player_files import load_player_files
from countmix.sources.tables import PITCH_SCHEMA, read_parquet_if_present, read_pitches, read_players


class ExportCheckError(RuntimeError):
    """The written export does not hold exactly one member per roster pitcher."""


def _scores_from_cells(cells: DataFrame) -> DataFrame:
    """Score table from a written cell table that carries names, ``diffs`` and all terms."""
    scores = cells.groupBy("pitcher").agg(
        F.max("pitcher_name").alias("pitcher_name"),
        share(ordered_sum(F.col("weighted_diff"), F.col("count")), F.sum("num_count")).alias(
            "mean_abs_diff"
        ),
        share(ordered_sum(F.col("sq_diff"), F.col("count")), F.sum("num_count")).alias("sq_diff"),
        ordered_sum(F.col("weighted_diff_2"), F.col("count")).alias("mean_abs_diff_2"),
        F.max("ff_p_total").alias("ff_p_total"),
        F.max("diffs").alias("diffs"),
    )
    return scores


CELL_TABLE_COLUMNS = DEVIATION_COLUMNS + ["diffs", "num_total"]
SCORE_TABLE_COLUMNS = [
    "pitcher", "pitcher_name", "mean_abs_diff", "sq_diff", "mixingscore", "ff_p_total", "diffs",
    "rank", "outof",
]


def write_cell_table(season: Season, out_dir: str) -> DataFrame:
    """Write the qualified cells (deviation columns plus ``diffs`` and ``num_total``) to
    ``<out_dir>/cells`` and return the written table."""
    spark = season.spark
    named = name_of(season.cells, season.directory, "pitcher", "pitcher_name")
    named.select(*CELL_TABLE_COLUMNS).write.mode("overwrite").parquet(f"{out_dir}/cells")
    return spark.read.parquet(f"{out_dir}/cells")


@steps_removed()
def season_score_job(
    spark: SparkSession,
    base_dir: str,
    out_dir: str,
    threshold: int = 1500,
    min_share: float = 0.1,
    k: int = 10,
) -> DataFrame:
    """Raw pitch log, lookups and player list in; cell, score and leaderboard tables out.

    Inputs are read with declared schemas bound by name (a missing required column fails the
    job), repeated pitches are dropped by pitch id, then ``<out_dir>/cells``, ``/scores``,
    ``/leaderboard_top`` and ``/leaderboard_bottom`` are (over)written. Returns the score table.
    """
    season = Season(spark, base_dir, threshold=threshold, min_share=min_share)
    cells = write_cell_table(season, out_dir)
    scores = _scores_from_cells(cells)
    ranked = scores.join(score_ranking(scores).select("pitcher", "rank", "outof"), "pitcher")
    ranked.select(
        *[
            F.col("mean_abs_diff_2").alias("mixingscore") if c == "mixingscore" else F.col(c)
            for c in SCORE_TABLE_COLUMNS
        ]
    ).write.mode("overwrite").parquet(f"{out_dir}/scores")
    written = spark.read.parquet(f"{out_dir}/scores")
    board_input = written.withColumnRenamed("mixingscore", "mean_abs_diff_2")
    leaderboard(board_input, k, highest=True).write.mode("overwrite").parquet(
        f"{out_dir}/leaderboard_top"
    )
    leaderboard(board_input, k, highest=False).write.mode("overwrite").parquet(
        f"{out_dir}/leaderboard_bottom"
    )
    return written.select(*SCORE_TABLE_COLUMNS)


def _documents_from_cells(season: Season, cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Roster and documents built from a written cell table."""
    scores = _scores_from_cells(cells)
    ranking = score_ranking(scores)
    grid_cells = offspeed_grid(cells, ranking, count_grid(season.spark))
    # Written once, as the documents and the check of the export both read it.
    roster = written_table(pitcher_roster(ranking, season.directory, season.collation), "roster")
    return roster, pitcher_documents(roster, grid_cells)


@steps_removed()
def document_export_job(
    spark: SparkSession, base_dir: str, out_dir: str, one_per_line: bool = False
) -> DataFrame:
    """From scored cells to the name-keyed JSON file the viewer loads.

    Writes ``<out_dir>/cells`` and the export ``<out_dir>/allPitchers.json`` (replacing any older
    one; JSON Lines with ``one_per_line``), then reads the export back and checks it holds exactly
    one member per roster pitcher. Returns one row per (document, cell).
    """
    season = Season(spark, base_dir)
    cells = write_cell_table(season, out_dir)
    roster, docs = _documents_from_cells(season, cells)
    path = f"{out_dir}/allPitchers.json"
    if one_per_line:
        write_document_lines(docs, path)
        back = spark.read.schema(
            "doc_key string, mixingscore double, num int, outof bigint, "
            "allCounts array<struct<xpos:int,ypos:int,width:int,height:int,num:double,pitches:bigint>>"
        ).json(path)
    else:
        write_document_object(docs, path)
        back = read_document_object(spark, path)
    expected = roster.count()
    found = back.select("doc_key").distinct().count()
    if found != expected:
        raise ExportCheckError(f"{path} holds {found} documents for {expected} roster pitchers")
    return document_cells(back)


@steps_removed()
def season_files_job(
    pitch_lines: DataFrame,
    player_lines: DataFrame,
    base_dir: str,
    out_dir: str,
    threshold: int = 1500,
) -> DataFrame:
    """From raw files to the score file that the viewer loads.

    Loads nightly pitch files and player files (see :func:`load_nightly_files` and
    :func:`load_player_files`), then writes ``<out_dir>/cells``, ``/scores`` (with ranks) and
    ``/allPitchers.json``. A pitch's place in its at-bat is its line's place. Members of the JSON object
    are in the root order of CLDR; the file only replaces an older one once it is complete. A rerun loads
    what is new and rebuilds the tables. Returns one row per document and cell, read from the file, with
    the member's ``position``.
    """
    spark = pitch_lines.sparkSession
    season = Season(
        spark,
        base_dir,
        threshold=threshold,
        pitches=load_nightly_files(pitch_lines, f"{out_dir}/nightly"),
        order=LINE_ORDER,
        dedup=False,
        directory=load_player_files(player_lines, f"{out_dir}/player_list").select("id", "name"),
        outcomes=False,
        collation="UNICODE",
    )
    cells = write_cell_table(season, out_dir)
    scores = _scores_from_cells(cells).withColumnRenamed("mean_abs_diff_2", "mixingscore")
    rank_by_score(scores, "mixingscore").select(*SCORE_TABLE_COLUMNS).write.mode("overwrite").parquet(
        f"{out_dir}/scores"
    )
    _, documents = _documents_from_cells(season, cells)
    path = f"{out_dir}/allPitchers.json"
    write_document_object(documents, path)
    return document_cells(read_document_object(spark, path), keep=["position"])


@steps_removed()
def career_export_job(files: DataFrame, out_dir: str) -> DataFrame:
    """Pool the chart exports of earlier seasons into one career score file that the viewer loads.

    Loads ``files`` (see :func:`load_export_archive`, which lists the unreadable ones) and writes
    ``<out_dir>/left_out``, the names left out of a season because its files disagree on them, and
    ``<out_dir>/allPitchers.json``, which only replaces an older file once it is complete. Returns one
    row per document and cell, read from the file.
    """
    spark = files.sparkSession
    seasons = written_table(season_cells(load_export_archive(files, out_dir)), "season_cells")
    seasons.where("not agreed").select("season", "doc_key").write.mode("overwrite").parquet(
        f"{out_dir}/left_out"
    )
    careers = written_table(career_cells(seasons), "career_cells")
    path = f"{out_dir}/allPitchers.json"
    write_document_object(career_documents(careers), path)
    return document_cells(read_document_object(spark, path))


@steps_removed()
def game_log_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write every pitcher's game log to ``<out_dir>/game_log``, replacing the old one; return it."""
    season = Season(spark, base_dir)
    pitches = written_table(
        season.pitches.select(
            "pitch_id", "gid", "ab_num", "pitch_seq", "pitcher", "batter", "event", "pitch_type", "start_speed"
        ),
        "pitches_with_speed",
    )
    ends = at_bat_ends(pitches, season.outcomes)
    log = pitcher_game_log(pitches, ends, season.classes, season.directory)
    log.write.mode("overwrite").parquet(f"{out_dir}/game_log")
    return spark.read.schema(log.schema).parquet(f"{out_dir}/game_log")


@steps_removed()
def chart_data_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Heatmap corners and labels and viewer tiles for every qualified pitcher, written as
    ``<out_dir>/heatmap_corners``, ``/heatmap_labels`` and ``/heatmap_tiles``. Returns the
    corner table with ``pitcher_name``."""
    season = Season(spark, base_dir)
    cells = write_cell_table(season, out_dir)
    corners = heatmap_corners(cells).join(
        cells.select("pitcher", "pitcher_name").distinct(), "pitcher", "left"
    ).select("pitcher", "pitcher_name", "count", "point_ind", "x", "y", "offspeed")
    corners.write.mode("overwrite").parquet(f"{out_dir}/heatmap_corners")
    heatmap_labels(cells).write.mode("overwrite").parquet(f"{out_dir}/heatmap_labels")
    _, docs = _documents_from_cells(season, cells)
    heatmap_tiles(docs).write.mode("overwrite").parquet(f"{out_dir}/heatmap_tiles")
    return spark.read.parquet(f"{out_dir}/heatmap_corners")


def player_directory_load(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the one-row-per-id directory to ``<out_dir>/players`` and the ids whose spellings
    conflict to ``<out_dir>/player_conflicts`` for review. Returns the directory."""
    table = player_directory_with_conflicts(read_players(spark, base_dir))
    table.write.mode("overwrite").parquet(f"{out_dir}/players")
    written = spark.read.parquet(f"{out_dir}/players")
    conflicts = written.where(F.col("conflict")).join(
        read_players(spark, base_dir).withColumnRenamed("MLBID", "id"), "id", "inner"
    )
    conflicts.write.mode("overwrite").parquet(f"{out_dir}/player_conflicts")
    return written.select("id", "name", "n_rows", "conflict")


def export_documents(season: Season, path: str) -> DataFrame:
    """Write the season's documents as one JSON object at ``path``; return them read back."""
    write_document_object(season.documents, path)
    return read_document_object(season.spark, path)


# -- incremental merge ---------------------------------------------------------------------

PITCH_COLUMNS = PITCH_SCHEMA.fieldNames()


MERGED_SCHEMA = T.StructType([*PITCH_SCHEMA.fields, T.StructField("batch", T.StringType())])


@steps_removed()
def merge_pitch_batch(spark: SparkSession, batch: DataFrame, target_dir: str, batch_id: str) -> None:
    """Merge one batch of scraped pitches into the clean table at ``target_dir`` by pitch id.

    A pitch is added if the table lacks it or holds only later loads of it. Nothing is ever
    overwritten: :func:`read_merged_pitches` shows each pitch's earliest load, so batches may come in
    any order, and replaying one, or a part of it, under the same id or another adds nothing.
    """
    target = read_parquet_if_present(spark, target_dir, MERGED_SCHEMA)
    (
        new_loads(batch.select(*PITCH_COLUMNS), target)
        .withColumn("batch", F.lit(batch_id))
        .write.mode("append")
        .partitionBy("batch")
        .parquet(target_dir)
    )


def read_merged_pitches(spark: SparkSession, target_dir: str) -> DataFrame:
    """The clean table: one row per pitch id with the values of its earliest load."""
    merged = read_parquet_if_present(spark, target_dir, MERGED_SCHEMA)
    if merged is None:
        merged = spark.createDataFrame([], MERGED_SCHEMA)
    return earliest_loads(merged.select(*PITCH_COLUMNS))


def pitch_log_dedup(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Write the log with one row per pitch to ``<out_dir>/pitches`` and a one-row report of
    ``rows``, ``pitches`` and dropped ``copies`` to ``<out_dir>/report``. Returns the clean log."""
    raw = read_pitches(spark, base_dir)
    with small_scans(spark):
        dedup_pitches(raw).write.mode("overwrite").parquet(f"{out_dir}/pitches")
    clean = spark.read.schema(PITCH_SCHEMA).parquet(f"{out_dir}/pitches")
    kept = clean.agg(F.count("*").alias("pitches"))
    report = raw.agg(F.count("*").alias("rows")).crossJoin(kept)  # one row each
    report.withColumn("copies", F.col("rows") - F.col("pitches")).write.mode("overwrite").parquet(
        f"{out_dir}/report"
    )
    return clean
