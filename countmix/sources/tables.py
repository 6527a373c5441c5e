"""Declared schemas and readers for the raw tables.

Columns bind by name, never by position; a table that lacks a required column fails before any
job starts. Extra columns in the files are ignored, so column pruning reaches the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PITCH_SCHEMA = T.StructType(
    [
        T.StructField("pitch_id", T.LongType()),
        T.StructField("gid", T.StringType()),
        T.StructField("ab_num", T.IntegerType()),
        T.StructField("pitch_seq", T.LongType()),
        T.StructField("pitcher", T.LongType()),
        T.StructField("batter", T.LongType()),
        T.StructField("event", T.StringType()),
        T.StructField("pitch_type", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("b", T.IntegerType()),
        T.StructField("s", T.IntegerType()),
        T.StructField("b_hand", T.StringType()),
        T.StructField("p_throws", T.StringType()),
        T.StructField("start_speed", T.DoubleType()),
        T.StructField("des", T.StringType()),
        T.StructField("tfs", T.TimestampType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

#: Columns the scoring path cannot run without.
PITCH_REQUIRED = [
    "pitch_id", "gid", "ab_num", "pitch_seq", "pitcher", "batter", "event",
    "pitch_type", "type", "b", "s", "b_hand", "p_throws", "loaded_at",
]

PLAYER_SCHEMA = T.StructType(
    [
        T.StructField("MLBID", T.LongType()),
        T.StructField("FIRSTNAME", T.StringType()),
        T.StructField("LASTNAME", T.StringType()),
        T.StructField("POS", T.StringType()),
        T.StructField("BATS", T.StringType()),
        T.StructField("THROWS", T.StringType()),
    ]
)
PLAYER_REQUIRED = ["MLBID", "FIRSTNAME", "LASTNAME"]

OUTCOME_SCHEMA = T.StructType(
    [T.StructField("event", T.StringType()), T.StructField("simple_event", T.StringType())]
)
PITCH_CLASS_SCHEMA = T.StructType(
    [
        T.StructField("pitch_type", T.StringType()),
        T.StructField("simple_pitch_type", T.StringType()),
        T.StructField("fastball", T.StringType()),
    ]
)
PITCH_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


NIGHTLY_FILE_SCHEMA = T.StructType(
    [*PITCH_FILE_SCHEMA.fields, T.StructField("revision", T.LongType())]
)
EXPORT_FILE_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("season", T.LongType()),
        T.StructField("content", T.StringType()),
    ]
)


class MissingColumnError(ValueError):
    """A source lacks a column the job needs."""


def read_declared(
    spark: SparkSession, path: str, schema: T.StructType, required: list[str] | None = None
) -> DataFrame:
    """Read a Parquet table, binding the declared columns by name and casting them.

    Declared columns absent from the files are added as typed NULLs unless listed in
    ``required``, in which case :class:`MissingColumnError` is raised.
    """
    raw = spark.read.parquet(path)
    present = set(raw.columns)
    required = list(schema.fieldNames()) if required is None else required
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnError(f"{path} lacks required column(s): {', '.join(missing)}")
    return raw.select(
        [
            (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_pitches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, table_path(base_dir, "pitches"), PITCH_SCHEMA, PITCH_REQUIRED)


def read_players(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, table_path(base_dir, "players"), PLAYER_SCHEMA, PLAYER_REQUIRED)


def read_outcome_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, table_path(base_dir, "outcome_codes"), OUTCOME_SCHEMA)


def read_pitch_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, table_path(base_dir, "pitch_codes"), PITCH_CLASS_SCHEMA)


def read_pitch_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, table_path(base_dir, "pitch_files"), PITCH_FILE_SCHEMA)


def read_nightly_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, table_path(base_dir, "nightly_files"), NIGHTLY_FILE_SCHEMA)


def read_player_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, table_path(base_dir, "player_files"), PITCH_FILE_SCHEMA)


def read_export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_declared(spark, table_path(base_dir, "export_files"), EXPORT_FILE_SCHEMA)


def read_parquet_if_present(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None
) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet.

    With ``schema``, partition columns keep their declared type; without, Spark guesses it, and a
    file named ``007`` becomes the number 7. Any other failure to read the table is raised.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
