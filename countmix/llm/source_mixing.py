"""Mix sources to target weights by capped water-filling, and choose the documents that fill them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countmix.llm.words import WORD_PATTERN

ADDED = ("size", "source_size", "target", "taken")


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    max_epochs: float = 2.0,
    seed: int = 17,
    buckets: int = 1024,
) -> DataFrame:
    """Say how many words of each document a mix of the sources takes, repeats counted.

    The sources share `share` times all words in proportion to their weights, which repeat along
    the sources in code point order; a null source is one of its own, and last. No source is read
    more than `max_epochs` times: what it can't take is shared again among the others. If all
    sources are at that limit, the mix is smaller than asked.

    A source read 1.4 times takes each document once, and 0.4 of its words again: whole documents in
    an order drawn from `seed`, and part of the one where the target is met. Reruns agree, also on
    repeated rows. Empty and null texts have size 0 and are never taken.

    Returns the columns of `docs` and size, source_size, target (of the source) and taken; columns
    of these names are replaced. A source's documents are laid out in `buckets` by the drawn order,
    so that its running total is not the work of one task.
    """
    sized = docs.drop(*ADDED).withColumns(
        {
            "size": F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long"),
            "_draw": F.xxhash64(F.lit(seed), "doc_id", "text"),
        }
    )
    sized = sized.withColumn("_bucket", F.pmod("_draw", F.lit(buckets)))
    fill = (
        sized.groupBy("source", "_bucket")
        .agg(F.sum("size").alias("_bucket_size"))
        .withColumn(
            "_before",
            F.sum("_bucket_size").over(Window.partitionBy("source").orderBy("_bucket"))
            - F.col("_bucket_size"),
        )
    )
    per_source = fill.groupBy("source").agg(F.sum("_bucket_size").alias("source_size"))
    targets = water_fill(per_source, weights, share, max_epochs)
    plan = fill.join(
        targets.withColumnRenamed("source", "_of"), F.col("source").eqNullSafe(F.col("_of"))
    ).select(
        F.col("source").alias("_of"),
        F.col("_bucket").alias("_in"),
        "_before",
        "source_size",
        "target",
    )
    earlier = Window.partitionBy("source", "_bucket").orderBy("_draw", "size", "doc_id")
    position = F.col("_before") + F.col("_running") - F.col("size")
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    again = F.round("target").cast("long") - whole * F.col("source_size")
    return (
        sized.withColumn(
            "_running", F.sum("size").over(earlier.rowsBetween(Window.unboundedPreceding, 0))
        )
        .join(plan, F.col("source").eqNullSafe(F.col("_of")) & (F.col("_bucket") == F.col("_in")))
        .withColumn(
            "taken",
            whole * F.col("size")
            + F.greatest(F.lit(0), F.least(F.col("size"), again - position)).cast("long"),
        )
        .select(*[f"`{name}`" for name in docs.drop(*ADDED).columns], *ADDED)
    )


def water_fill(
    sources: DataFrame, weights: Sequence[float], share: float, max_epochs: float
) -> DataFrame:
    """Target of each source, from one row per source with its source_size.

    Filling raises one water level: a source takes its weight times the level until it is full.
    Sources fill up in order of limit over weight. Ahead of each one, the level that shares what is
    left among the rest follows from running sums; the highest of these is the final level.
    """
    listed = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy("_full_at", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    place = (F.row_number().over(listed) - 1) % len(weights) + 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place)
    limit = F.col("source_size") * F.lit(float(max_epochs))
    full_before = F.sum("_limit").over(filling) - F.col("_limit")
    weight_left = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    return (
        sources.withColumns({"_weight": weight, "_limit": limit})
        .withColumn("_full_at", F.col("_limit") / F.col("_weight"))
        .withColumn("_all", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_level", (F.col("_all") - full_before) / weight_left)
        .withColumn("_level", F.max("_level").over(everything))
        .select(
            "source",
            "source_size",
            F.least("_limit", F.col("_weight") * F.col("_level")).alias("target"),
        )
    )


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, the last time perhaps in part.

    A part is the document's first words, joined by one space. Drops the columns that
    `mix_sources` added.
    """
    copies = F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("long") - 1)
    left = F.col("taken") - F.col("_copy") * F.col("size")
    part = F.array_join(
        F.slice(F.regexp_extract_all("text", F.lit(WORD_PATTERN), F.lit(0)), 1, left.cast("int")), " "
    )
    return (
        mixed.where("taken > 0")
        .withColumn("_copy", F.explode(copies))
        .withColumn("text", F.when(left < F.col("size"), part).otherwise(F.col("text")))
        .drop("_copy", *ADDED)
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a 150 % mix of all documents takes from each, sources weighing 5, 2, 1 in turn."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs).select("doc_id", *ADDED)
