"""The season's pitch table, kept current from nightly CSV files that may be sent again.

A file is known by its name; each time it is sent it has a higher ``revision``. The table shows, for
every file, exactly the good lines of its highest revision so far.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countmix.session import written_table
from countmix.sources.csv_lines import (
    CSV_COLUMNS, DELIVERY_KEY, bad_rows, file_headers, good_rows, parse_pitch_lines, require_columns,
)
from countmix.sources.tables import read_parquet_if_present

NIGHTLY_COLUMNS = [*DELIVERY_KEY[:1], "line_no", "revision", *[name for name, _ in CSV_COLUMNS]]

_KEY_FIELDS = [T.StructField("file_name", T.StringType()), T.StructField("revision", T.LongType())]
_LOAD = T.StructField("load", T.StringType())
DELIVERIES_SCHEMA = T.StructType([*_KEY_FIELDS, _LOAD])
PITCHES_SCHEMA = T.StructType(
    [*_KEY_FIELDS, T.StructField("line_no", T.LongType())]
    + [T.StructField(name, kind) for name, kind in CSV_COLUMNS]
    + [_LOAD]
)


def load_nightly_files(lines: DataFrame, state_dir: str) -> DataFrame:
    """Load deliveries (``file_name, revision, line_no, line``) and return the season's pitch table.

    Deliveries may come in any order and grouping, and again; each must come whole. The result is
    always that of the highest revisions alone, even where one has fewer good lines or none.

    * ``<state_dir>/deliveries`` records what is loaded; a delivery listed there is skipped.
    * A header that lacks a required column fails the load, and the table stays as it was.
    * Good lines go to ``<state_dir>/pitches`` and bad ones, with a reason, to
      ``<state_dir>/quarantine``, both below a folder of this load's own.
    * The deliveries are recorded last, in one file. Rows of a load that stopped before belong to no
      recorded delivery, so nobody reads them, and the next run loads these files again.

    A file that is replaced needs no rewriting: readers pass over the rows of lower revisions.
    """
    spark = lines.sparkSession
    done = read_parquet_if_present(spark, f"{state_dir}/deliveries", DELIVERIES_SCHEMA)
    if done is not None:
        lines = lines.join(done.select(*DELIVERY_KEY), DELIVERY_KEY, "left_anti")
    deliveries = written_table(lines.select(*DELIVERY_KEY).distinct(), "deliveries")
    if not deliveries.isEmpty():
        require_columns(file_headers(lines, DELIVERY_KEY))
        load = uuid.uuid4().hex
        parsed = written_table(parse_pitch_lines(lines, DELIVERY_KEY), "parsed_lines")
        good_rows(parsed).write.parquet(f"{state_dir}/pitches/load={load}")
        bad_rows(parsed, DELIVERY_KEY).write.parquet(f"{state_dir}/quarantine/load={load}")
        recorded = deliveries.withColumn("load", F.lit(load))
        recorded.coalesce(1).write.mode("append").parquet(f"{state_dir}/deliveries")
    return read_nightly_pitches(spark, state_dir)


def read_nightly_pitches(spark: SparkSession, state_dir: str) -> DataFrame:
    """The season's pitch table: each file's good lines in its highest loaded revision."""
    deliveries = read_parquet_if_present(spark, f"{state_dir}/deliveries", DELIVERIES_SCHEMA)
    pitches = read_parquet_if_present(spark, f"{state_dir}/pitches", PITCHES_SCHEMA)
    if deliveries is None or pitches is None:
        return spark.createDataFrame([], PITCHES_SCHEMA).select(*NIGHTLY_COLUMNS)
    latest = Window.partitionBy("file_name").orderBy(F.desc("revision"), "load")
    current = deliveries.withColumn("_place", F.row_number().over(latest)).where("_place = 1")
    return pitches.join(current.drop("_place"), [*DELIVERY_KEY, "load"]).select(*NIGHTLY_COLUMNS)


def resend_changes(spark: SparkSession, state_dir: str) -> DataFrame:
    """At-bats that a resent file added, dropped or recorded differently than its delivery before.

    Every loaded delivery is compared with the next lower loaded revision of its file. An at-bat is
    unchanged if both hold the same sequence of pitcher, type and pitch code. Returns one row per
    delivery and other at-bat: ``file_name, revision, gid, ab_num``, ``change`` (``added``,
    ``dropped`` or ``changed``) and its pitch codes before and after, an empty list where it is absent.
    """
    deliveries = read_parquet_if_present(spark, f"{state_dir}/deliveries", DELIVERIES_SCHEMA)
    pitches = read_parquet_if_present(spark, f"{state_dir}/pitches", PITCHES_SCHEMA)
    if deliveries is None or pitches is None:
        deliveries = spark.createDataFrame([], DELIVERIES_SCHEMA)
        pitches = spark.createDataFrame([], PITCHES_SCHEMA)
    order = Window.partitionBy("file_name").orderBy("revision")
    loaded = deliveries.groupBy(*DELIVERY_KEY).agg(F.min("load").alias("load"))
    known = loaded.select(
        "*",
        F.lag("revision").over(order).alias("_before"),
        F.lead("revision").over(order).alias("_after"),
    ).where("_before is not null or _after is not null")
    # Each delivery stands once as the later one of a comparison and once as the earlier one.
    sides = F.array(
        F.struct(F.when(F.col("_before").isNotNull(), F.col("revision")).alias("to"), F.lit(True).alias("later")),
        F.struct(F.col("_after").alias("to"), F.lit(False).alias("later")),
    )
    pitch = F.struct("line_no", "pitcher", "type", "pitch_type")
    rows = pitches.join(known, [*DELIVERY_KEY, "load"]).select(
        "file_name", "gid", "ab_num", pitch.alias("pitch"), F.explode(sides).alias("side")
    )

    def sequence(later: bool) -> Column:
        return F.array_sort(F.collect_list(F.when(F.col("side.later") == later, F.col("pitch"))))

    at_bats = (
        rows.where("side.to is not null")
        .groupBy("file_name", F.col("side.to").alias("revision"), "gid", "ab_num")
        .agg(sequence(False).alias("before"), sequence(True).alias("after"))
    )

    def played(side: str) -> Column:
        return F.transform(side, lambda p: F.struct(p["pitcher"], p["type"], p["pitch_type"]))

    change = (
        F.when(F.size("before") == 0, "added").when(F.size("after") == 0, "dropped").otherwise("changed")
    )
    return at_bats.where(~played("before").eqNullSafe(played("after"))).select(
        "file_name", "revision", "gid", "ab_num", change.alias("change"),
        F.transform("before", lambda p: p["pitch_type"]).alias("codes_before"),
        F.transform("after", lambda p: p["pitch_type"]).alias("codes_after"),
    )
