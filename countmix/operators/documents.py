"""Chart documents: per-pitcher offspeed grids, the named roster and nested JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countmix.functions import MAX_BALLS, MAX_STRIKES, count_label
from countmix.operators.ranking import position_by_name, position_in_order

#: Cells per document: every count a pitcher can be in.
CELLS_PER_DOCUMENT = (MAX_BALLS + 1) * (MAX_STRIKES + 1)
#: Tile size in the viewer, in pixels.
TILE_SIZE = 100

CELL_TYPE = T.StructType(
    [
        T.StructField("xpos", T.IntegerType()),
        T.StructField("ypos", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("num", T.DoubleType()),
        T.StructField("pitches", T.LongType()),
    ]
)
DOCUMENT_TYPE = T.StructType(
    [
        T.StructField("mixingscore", T.DoubleType()),
        T.StructField("num", T.IntegerType()),
        T.StructField("outof", T.LongType()),
        T.StructField("allCounts", T.ArrayType(CELL_TYPE)),
    ]
)


def count_grid(spark: SparkSession) -> DataFrame:
    """The 12 counts with their viewer position: ``xpos = 150 + 100 * strikes`` and
    ``ypos = 450 - 100 * balls``."""
    strikes_per_ball = MAX_STRIKES + 1
    ids = spark.range(CELLS_PER_DOCUMENT)
    balls = (F.col("id") / strikes_per_ball).cast("int")
    strikes = (F.col("id") % strikes_per_ball).cast("int")
    return ids.select(
        count_label(balls, strikes).alias("count"),
        balls.alias("balls"),
        strikes.alias("strikes"),
        (F.lit(150) + F.lit(TILE_SIZE) * strikes).cast("int").alias("xpos"),
        (F.lit(450) - F.lit(TILE_SIZE) * balls).cast("int").alias("ypos"),
    )


def offspeed_grid(deviations: DataFrame, ranking: DataFrame, grid: DataFrame) -> DataFrame:
    """Every qualified cell with its offspeed share, volume, the pitcher's score and rank, and
    chart position. ``deviations`` carries ``pitcher_name``."""
    return (
        deviations.select(
            "pitcher", "pitcher_name", "count",
            (F.lit(1.0) - F.col("ff_p")).alias("offspeed"),
            F.col("num_count").alias("pitches"),
        )
        .join(ranking.select("pitcher", "mixingscore", "rank", "outof"), on="pitcher", how="left")
        .join(F.broadcast(grid.select("count", "xpos", "ypos")), on="count", how="left")
        .select(
            "pitcher", "pitcher_name", "count", "offspeed", "pitches", "mixingscore", "rank",
            "outof", "xpos", "ypos",
        )
    )


def offspeed_profile_wide(grid_cells: DataFrame) -> DataFrame:
    """One row per qualified pitcher with the offspeed share of each count as ``c_B_S``."""
    labels = [f"{b}-{s}" for b in range(MAX_BALLS + 1) for s in range(MAX_STRIKES + 1)]
    wide = grid_cells.groupBy("pitcher").agg(
        F.max("pitcher_name").alias("pitcher_name"),
        *[
            F.max(F.when(F.col("count") == label, F.col("offspeed"))).alias(
                "c_" + label.replace("-", "_")
            )
            for label in labels
        ],
    )
    return wide


def pitcher_roster(
    ranking: DataFrame, directory: DataFrame, collation: str | None = None
) -> DataFrame:
    """Qualified pitchers with a name, numbered by name, then pitcher id.

    Names are in binary order (``A B a b``), or in that of a Spark ``collation``; ``UNICODE`` is the
    root order of CLDR (``a A b B``).

    Unnamed pitchers are left out but keep their rank and their place in ``outof``.
    """
    named = ranking.select("pitcher").join(
        directory.select(F.col("id").alias("pitcher"), F.col("name").alias("pitcher_name")),
        on="pitcher",
        how="inner",
    ).where(F.col("pitcher_name").isNotNull())
    if collation is None:
        placed = position_by_name(named, "pitcher_name", "pitcher")
    else:
        placed = position_in_order(named, [F.collate("pitcher_name", collation), F.col("pitcher")])
    return placed.select("position", "pitcher", "pitcher_name")


def document_keys(roster: DataFrame) -> DataFrame:
    """``doc_key`` per roster pitcher: the name, or ``name (id)`` when the name is shared."""
    per_name = roster.groupBy("pitcher_name").agg(F.count(F.lit(1)).alias("_holders"))
    return roster.join(per_name, on="pitcher_name", how="inner").select(
        "position", "pitcher", "pitcher_name",
        F.when(F.col("_holders") > 1, F.format_string("%s (%d)", "pitcher_name", "pitcher"))
        .otherwise(F.col("pitcher_name"))
        .alias("doc_key"),
    )


def pitcher_documents(roster: DataFrame, grid_cells: DataFrame) -> DataFrame:
    """One nested document per roster pitcher, ``allCounts`` always 12 entries long.

    Observed cells come first in ascending binary order of the count label, then padding entries
    in which only ``width`` and ``height`` are set. Each pitcher's group holds at most 12 cells.
    """
    cell = F.struct(
        F.col("xpos").cast("int").alias("xpos"),
        F.col("ypos").cast("int").alias("ypos"),
        F.lit(TILE_SIZE).alias("width"),
        F.lit(TILE_SIZE).alias("height"),
        F.col("offspeed").cast("double").alias("num"),
        F.col("pitches").cast("bigint").alias("pitches"),
    )
    padding = F.struct(
        F.lit(None).cast("int").alias("xpos"),
        F.lit(None).cast("int").alias("ypos"),
        F.lit(TILE_SIZE).alias("width"),
        F.lit(TILE_SIZE).alias("height"),
        F.lit(None).cast("double").alias("num"),
        F.lit(None).cast("bigint").alias("pitches"),
    )
    per_pitcher = grid_cells.groupBy("pitcher").agg(
        F.sort_array(F.collect_list(F.struct(F.col("count").alias("k"), cell.alias("c")))).alias(
            "_cells"
        ),
        F.max("mixingscore").alias("mixingscore"),
        F.max("rank").alias("num"),
        F.max("outof").alias("outof"),
    )
    observed = F.transform(F.col("_cells"), lambda x: x["c"])
    all_counts = F.transform(
        F.sequence(F.lit(1), F.lit(CELLS_PER_DOCUMENT)),
        lambda i: F.coalesce(F.try_element_at(observed, i), padding),
    )
    docs = per_pitcher.select(
        "pitcher",
        "mixingscore",
        F.col("num").cast("int").alias("num"),
        F.col("outof").cast("bigint").alias("outof"),
        all_counts.alias("allCounts"),
    )
    return document_keys(roster).join(docs, on="pitcher", how="inner").select(
        "position", "pitcher", "doc_key", "mixingscore", "num", "outof", "allCounts"
    )
