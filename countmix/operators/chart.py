"""Chart-ready tables for every qualified pitcher at once: heatmap polygons and labels, viewer
tiles and headlines. Drawing itself is left to the plotting tool or browser."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countmix.functions import viewer_fill


def heatmap_corners(cells: DataFrame) -> DataFrame:
    """Four polygon corners per qualified cell, ``point_ind`` 1-4 at ``(s, b+1)``, ``(s, b)``,
    ``(s+1, b)``, ``(s+1, b+1)`` for ``b`` balls and ``s`` strikes; ``offspeed = 1 - ff_p``."""
    corners = cells.select(
        "pitcher", "count", "balls", "strikes",
        (F.lit(1.0) - F.col("ff_p")).alias("offspeed"),
        F.explode(F.sequence(F.lit(1), F.lit(4))).alias("point_ind"),
    )
    x = F.when(F.col("point_ind") <= 2, F.col("strikes")).otherwise(F.col("strikes") + 1)
    y = F.when(F.col("point_ind").isin(2, 3), F.col("balls")).otherwise(F.col("balls") + 1)
    return corners.select(
        "pitcher", "count",
        F.col("point_ind").cast("int").alias("point_ind"),
        x.cast("int").alias("x"),
        y.cast("int").alias("y"),
        "offspeed",
    )


def heatmap_labels(cells: DataFrame) -> DataFrame:
    """Two labels per qualified cell: the offspeed percent (``100 - 100 * ff_p`` rounded half to
    even) at ``(s + 0.5, b + 0.65)`` and the volume at ``(s + 0.5, b + 0.35)``."""
    x = F.col("strikes").cast("double") + F.lit(0.5)
    pct = F.bround(F.lit(100.0) - F.col("ff_p") * F.lit(100.0), 0).cast("bigint")
    share_label = F.struct(
        F.lit("share").alias("kind"),
        x.alias("x"),
        (F.col("balls").cast("double") + F.lit(0.65)).alias("y"),
        F.concat(pct.cast("string"), F.lit("%")).alias("txt"),
    )
    volume_label = F.struct(
        F.lit("volume").alias("kind"),
        x.alias("x"),
        (F.col("balls").cast("double") + F.lit(0.35)).alias("y"),
        F.format_string("(%d pitches)", F.col("num_count")).alias("txt"),
    )
    return cells.select(
        "pitcher", "count", F.inline(F.array(share_label, volume_label))
    ).select("pitcher", "count", "kind", "x", "y", "txt")


def heatmap_tiles(documents: DataFrame) -> DataFrame:
    """Viewer tiles from documents: one per observed cell, with rectangle corner, fill colour and
    the two labels the viewer prints (shares rounded half up)."""
    cells = documents.select(
        "doc_key", F.posexplode("allCounts").alias("_idx", "_cell")
    ).where(F.col("_cell.pitches").isNotNull())
    v = F.col("_cell.num")
    return cells.select(
        "doc_key",
        (F.col("_idx") + 1).cast("int").alias("count_index"),
        (F.col("_cell.xpos") - F.col("_cell.width") / 2).cast("int").alias("x"),
        (F.col("_cell.ypos") - F.col("_cell.height") / 2).cast("int").alias("y"),
        viewer_fill(v).alias("fill"),
        F.concat(F.round(v * F.lit(100.0), 0).cast("bigint").cast("string"), F.lit("%")).alias(
            "share_text"
        ),
        F.format_string("(%d pitches)", F.col("_cell.pitches")).alias("volume_text"),
    )


def pitcher_headlines(documents: DataFrame) -> DataFrame:
    """Viewer headline per document: title, score to three decimals (half up) and rank text."""
    return documents.select(
        "doc_key",
        F.col("doc_key").alias("title"),
        F.concat(
            F.lit("Pitcher Count Predictivity Score: "),
            F.format_string("%.3f", F.round(F.col("mixingscore"), 3)),
        ).alias("score_text"),
        F.format_string("Rank %d/%d", F.col("num"), F.col("outof")).alias("rank_text"),
    )
