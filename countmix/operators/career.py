"""Pool the chart exports of several seasons into careers, and score these as if they were a season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countmix.functions import ordered_sum, share
from countmix.operators.documents import count_grid, offspeed_grid, pitcher_documents
from countmix.operators.ranking import position_in_order, rank_by_score
from countmix.operators.scores import grouped_published_scores


def season_cells(cells: DataFrame) -> DataFrame:
    """Each name's cells in each season, and whether the season's files agree on them.

    ``cells`` are those of the archive (see :func:`archive_cells`). Those outside the twelve counts,
    without an offspeed share or without pitches are left out. Returns ``season, doc_key, agreed`` and
    ``cells``, an array of ``count, offspeed, pitches``.
    """
    counts = count_grid(cells.sparkSession).select("count")
    known = cells.where("offspeed is not null and pitches > 0").join(F.broadcast(counts), "count", "left_semi")
    cell = F.struct("count", "offspeed", "pitches")
    files = known.groupBy("season", "doc_key", "file_name").agg(
        F.sort_array(F.collect_set(cell)).alias("cells")
    )
    return files.groupBy("season", "doc_key").agg(
        (F.min("cells") == F.max("cells")).alias("agreed"), F.min("cells").alias("cells")
    )


def career_cells(seasons: DataFrame) -> DataFrame:
    """``doc_key, count, pitches, offspeed`` over all seasons whose files agree; ``offspeed`` is the mean
    weighted by pitches."""
    cells = seasons.where("agreed").select("season", "doc_key", F.explode("cells").alias("cell"))
    offspeed = ordered_sum(F.col("cell.offspeed") * F.col("cell.pitches"), F.col("season"))
    return cells.groupBy("doc_key", F.col("cell.count").alias("count")).agg(
        F.sum("cell.pitches").alias("pitches"),
        share(offspeed, F.sum("cell.pitches")).alias("offspeed"),
    )


def career_documents(careers: DataFrame) -> DataFrame:
    """Chart documents of all names in binary order, scored and ranked against each other.

    The archive knows pitchers by name only, so a name's place serves as the pitcher's id.
    """
    names = careers.select(F.col("doc_key").alias("pitcher_name")).distinct()
    roster = position_in_order(names, [F.col("pitcher_name")]).withColumn("pitcher", F.col("position"))
    cells = careers.withColumnRenamed("doc_key", "pitcher_name").join(roster, "pitcher_name").select(
        "pitcher", "pitcher_name", "count",
        (1 - F.col("offspeed")).alias("ff_p"),
        F.col("pitches").alias("num_count"),
        ((1 - F.col("offspeed")) * F.col("pitches")).alias("n_fast"),
    )
    ranking = rank_by_score(grouped_published_scores(cells, []), "mixingscore")
    return pitcher_documents(roster, offspeed_grid(cells, ranking, count_grid(careers.sparkSession)))
