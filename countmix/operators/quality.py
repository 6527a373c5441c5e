"""Data-quality report on the raw pitch log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countmix.functions import flag_count
from countmix.operators.dedup import dedup_pitches

QUALITY_CHECKS = [
    "rows", "distinct_pitches", "copies", "null_type", "null_event", "null_pitch_type",
    "null_tfs", "unmapped_event", "unmapped_pitch_type", "duplicate_seq", "late_rows",
]

#: A pitch loaded more than this long after it was thrown is late.
LATE_AFTER = "INTERVAL 24 HOURS"


def pitch_log_quality(raw: DataFrame, outcomes: DataFrame, classes: DataFrame) -> DataFrame:
    """One row per check (``check, n``): copies, NULLs, codes the lookups do not know, pitches
    sharing an order key within an at-bat, and late loads. Counts other than ``rows`` are over
    distinct pitches."""
    copies = (
        raw.groupBy("pitch_id")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(
            F.sum("_n").alias("rows"),
            F.count(F.lit(1)).alias("distinct_pitches"),
            F.sum(F.col("_n") - 1).alias("copies"),
        )
    )
    pitches = (
        dedup_pitches(raw)
        .join(
            outcomes.select("event").distinct().withColumn("_known_event", F.lit(True)),
            "event",
            "left",
        )
        .join(
            classes.select("pitch_type").distinct().withColumn("_known_code", F.lit(True)),
            "pitch_type",
            "left",
        )
    )
    seq_groups = (
        pitches.groupBy("gid", "ab_num", "pitch_seq")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.sum(F.when(F.col("_n") > 1, F.col("_n"))).alias("duplicate_seq"))
    )
    per_pitch = pitches.agg(
        flag_count(F.col("type").isNull()).alias("null_type"),
        flag_count(F.col("event").isNull()).alias("null_event"),
        flag_count(F.col("pitch_type").isNull()).alias("null_pitch_type"),
        flag_count(F.col("tfs").isNull()).alias("null_tfs"),
        flag_count(F.col("event").isNotNull() & F.col("_known_event").isNull()).alias(
            "unmapped_event"
        ),
        flag_count(F.col("pitch_type").isNotNull() & F.col("_known_code").isNull()).alias(
            "unmapped_pitch_type"
        ),
        flag_count(F.col("loaded_at") > F.col("tfs") + F.expr(LATE_AFTER)).alias("late_rows"),
    )
    parts = [_long(copies), _long(per_pitch), _long(seq_groups)]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out


def _long(one_row: DataFrame) -> DataFrame:
    """Turn a one-row aggregate into ``check, n`` rows (NULL sums become 0)."""
    cols = one_row.columns
    pairs = ", ".join(f"'{c}', coalesce(cast({c} as bigint), 0)" for c in cols)
    return one_row.select(F.expr(f"stack({len(cols)}, {pairs}) as (check, n)"))
