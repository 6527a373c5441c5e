"""Lookup tables: outcome classes, pitch classes and the player directory.

Two ways to get a lookup: pass the explicit code tables, or build one positionally from the data
(the i-th distinct raw value, in binary order, takes the i-th label). The positional builders fail
on any length mismatch instead of recycling labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Outcome class of each distinct raw at-bat outcome, in binary order of the raw values (31 labels).
OUTCOME_CLASSES = [
    "Out", "Out", "Out", "Out", "HBP", "Hit", "Out", "Hit", "Out", "Out",
    "Out", "Out", "Out", "Out", "Out", "HBP", "Hit", "BB", "Out", "Out",
    "Out", "Out", "Out", "Out", "Out", "Hit", "K", "K", "Hit", "Out", "BB",
]

# Simplified type of each distinct raw pitch code, in binary order of the codes (18 labels).
SIMPLE_PITCH_TYPES = [
    "UN", "UN", "CH", "CU", "CH", "FC", "FF", "PO", "SI",
    "FT", "UN", "CU", "KN", "PO", "UN", "SI", "SL", "UN",
]

# Fastball class of each distinct raw pitch code, in the same order: F fastball, O offspeed,
# UN unknown (18 labels).
FASTBALL_CLASSES = [
    "UN", "UN", "O", "O", "O", "F", "F", "O", "F",
    "F", "UN", "O", "O", "O", "UN", "F", "O", "UN",
]


def unique_lookup(table: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``key`` and ``columns`` with one row per non-null key (the smallest value of each column).

    Joining a lookup then never repeats the rows it is joined to, even if a key is listed twice,
    and since Spark knows the result is unique on ``key`` it drops a left join whose columns a
    plan never uses.
    """
    return (
        table.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(*[F.min(c).alias(c) for c in columns])
    )


class LookupShapeError(ValueError):
    """The data's distinct values and the label lists do not line up one to one."""


def positional_lookup(
    spark: SparkSession,
    values: DataFrame,
    key: str,
    labels: dict[str, list[str]],
    collation: str | None = None,
) -> DataFrame:
    """Pair the sorted distinct non-null ``key`` values with the label lists by position.

    Returns ``key``, one column per label list, and ``position`` (1-based). Raises
    :class:`LookupShapeError` when the lists differ in length or the number of distinct values
    differs from it. Only ``len(labels) + 1`` values ever reach the Spark driver.

    Values are distinct as binary strings and sorted in binary order (``A B a b``) unless
    ``collation`` names a Spark collation to sort by instead (``UNICODE`` gives ``a A b B``), for
    label lists written against another text order.
    """
    lengths = {name: len(v) for name, v in labels.items()}
    if len(set(lengths.values())) != 1:
        raise LookupShapeError(f"label lists differ in length: {lengths}")
    n = next(iter(lengths.values()))
    distinct = (
        values.select(F.col(key))
        .where(F.col(key).isNotNull())
        .distinct()
        .orderBy(F.collate(F.col(key), collation) if collation else F.col(key))
        .limit(n + 1)
    )
    found = [row[0] for row in distinct.collect()]
    if len(found) != n:
        more = "more than " if len(found) > n else ""
        raise LookupShapeError(f"{key}: {more}{len(found)} distinct values for {n} labels")
    names = list(labels)
    rows = [
        (value, *[labels[name][i] for name in names], i + 1) for i, value in enumerate(found)
    ]
    schema = T.StructType(
        [T.StructField(key, T.StringType(), False)]
        + [T.StructField(name, T.StringType(), False) for name in names]
        + [T.StructField("position", T.IntegerType(), False)]
    )
    return spark.createDataFrame(rows, schema)


def outcome_lookup(
    spark: SparkSession,
    pitches: DataFrame,
    classes: list[str] | None = None,
    collation: str | None = None,
) -> DataFrame:
    """``event, simple_event, position`` from the distinct outcomes of ``pitches``."""
    return positional_lookup(
        spark, pitches, "event", {"simple_event": classes or OUTCOME_CLASSES}, collation
    )


def pitch_class_lookup(
    spark: SparkSession,
    pitches: DataFrame,
    simple_types: list[str] | None = None,
    fastball: list[str] | None = None,
    collation: str | None = None,
) -> DataFrame:
    """``pitch_type, simple_pitch_type, fastball, position``; the empty code is a valid value."""
    return positional_lookup(
        spark,
        pitches,
        "pitch_type",
        {
            "simple_pitch_type": simple_types or SIMPLE_PITCH_TYPES,
            "fastball": fastball or FASTBALL_CLASSES,
        },
        collation,
    )


def candidate_name(first: str = "FIRSTNAME", last: str = "LASTNAME"):
    """First name, a space, last name, as stored; a NULL part drops out with its space."""
    return F.when(F.col(first).isNull() & F.col(last).isNull(), F.lit(None)).otherwise(
        F.concat_ws(" ", F.col(first), F.col(last))
    )


def player_directory(players: DataFrame) -> DataFrame:
    """One row per non-null player id: ``id`` and ``name``, the smallest candidate name.

    Ids listed twice with variant spellings still give one row, so joining the directory never
    repeats pitches. The aggregate combines map-side, so a heavily repeated id is no hot spot.
    """
    return (
        players.where(F.col("MLBID").isNotNull())
        .select(F.col("MLBID").cast("bigint").alias("id"), candidate_name().alias("name"))
        .groupBy("id")
        .agg(F.min("name").alias("name"))
    )


def player_directory_with_conflicts(players: DataFrame) -> DataFrame:
    """Directory plus ``n_rows`` per id and ``conflict``: its non-null names are not all equal."""
    return (
        players.where(F.col("MLBID").isNotNull())
        .select(F.col("MLBID").cast("bigint").alias("id"), candidate_name().alias("name"))
        .groupBy("id")
        .agg(
            F.min("name").alias("name"),
            F.count(F.lit(1)).alias("n_rows"),
            (F.min("name") != F.max("name")).alias("_differs"),
        )
        .select("id", "name", "n_rows", F.coalesce("_differs", F.lit(False)).alias("conflict"))
    )


def name_of(df: DataFrame, directory: DataFrame, id_col: str, name_col: str) -> DataFrame:
    """Left-join ``directory`` to add the name of ``id_col`` as ``name_col``.

    The directory has one row per id, so no row of ``df`` is dropped or repeated. Spark's adaptive
    execution broadcasts the directory when its runtime size is small and shuffles otherwise.
    """
    names = directory.select(F.col("id").alias(id_col), F.col("name").alias(name_col))
    return df.join(names, on=id_col, how="left")
