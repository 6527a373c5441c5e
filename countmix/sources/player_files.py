"""The raw player list as CSV files, loaded into a directory with one name per player."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countmix.operators.lookups import candidate_name
from countmix.session import written_table
from countmix.sources.csv_lines import (
    PLAYER_CSV_COLUMNS, bad_rows, file_headers, good_rows, parse_lines, require_columns,
)
from countmix.sources.tables import PLAYER_REQUIRED


def load_player_files(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write ``<out_dir>/players``, one row per id over all files, and return it.

    ``name`` is the smallest "FIRSTNAME LASTNAME" of the id's good lines, as in the player directory,
    and ``n_lines`` their number; good lines without an id are left out. Bad lines go to
    ``<out_dir>/quarantine`` with their reason. Both tables replace older ones. A header without
    MLBID, FIRSTNAME or LASTNAME fails the load before anything is written there.
    """
    require_columns(file_headers(lines), PLAYER_REQUIRED)
    parsed = written_table(parse_lines(lines, PLAYER_CSV_COLUMNS), "parsed_lines")
    directory = (
        good_rows(parsed)
        .where(F.col("MLBID").isNotNull())
        .groupBy(F.col("MLBID").alias("id"))
        .agg(F.min(candidate_name()).alias("name"), F.count("*").alias("n_lines"))
    )
    bad_rows(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    directory.write.mode("overwrite").parquet(f"{out_dir}/players")
    return lines.sparkSession.read.schema(directory.schema).parquet(f"{out_dir}/players")
