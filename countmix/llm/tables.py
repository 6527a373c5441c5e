"""Intermediate tables and fixed-size sets for operators that take several steps."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countmix.session import written_table

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete a step's shuffle files when the step ends, not when memory is collected.

    For steps whose result is written or counted and whose DataFrames are not used again.
    """
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


def written(frame: DataFrame, outlive: bool = False) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back.

    This cuts its lineage, so that a lost executor never repeats the work behind it, and tells Spark
    its size. A `steps_removed` block around the call removes the table, unless it is to `outlive` it.
    """
    return written_table(frame, "steps", outlive)


def bit_set(names: DataFrame, column: str, bits: int) -> np.ndarray:
    """Set of the lowest `bits` bits of a column of hashes, as 64-bit words.

    Spark sends at most 2**bits / 64 rows to the driver, however many names there are.
    """
    place = F.col(column).bitwiseAND((1 << bits) - 1)
    within = F.col(column).bitwiseAND(63).cast("int")
    words = (
        names.select(
            F.shiftright(place, 6).alias("word"),
            F.call_function("shiftleft", F.lit(1).cast("long"), within).alias("bit"),
        )
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    taken = np.zeros(1 << (bits - 6), np.int64)
    taken[words["word"].to_numpy()] = words["bits"].to_numpy()
    return taken


def in_bit_set(names: np.ndarray, taken: np.ndarray, bits: int) -> np.ndarray:
    """Whether each name's place in the set is taken; true for every name that was put in."""
    place = (names & np.uint64((1 << bits) - 1)).astype(np.int64)
    return (taken[place >> 6] >> (place & 63)) & 1 == 1
