"""Document fingerprints by winnowing, written in DataFrame functions only.

Every four words in a row have a hash, and of every eight hashes in a row the least is kept, the
rightmost of equal ones. Two texts that share a run of eleven words or more therefore share a kept
hash, and each hash comes with its place in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SEPARATORS = r"[\x20\x09-\x0D]+"
POSITION_BITS = 23
HASH_BITS = 40


def winnow(texts: DataFrame, column: str, out: str) -> DataFrame:
    """Add the array `out` of the prints that winnowing keeps of `column`.

    A print is a number: the 40-bit hash of four words, then the place of the first of them, counted
    back from 2**23 - 1 (a text of more words starts over). A text of fewer than four words has one
    print, of all its words; null, empty and blank texts have the print of no word.

    Hashes of two and four words, and least ones of two, four and eight hashes, are each made by
    joining an array with itself, moved on by half that number.
    """
    top = (1 << POSITION_BITS) - 1
    placed = F.transform(
        "_grams",
        lambda gram, i: F.shiftleft(gram.bitwiseAND((1 << HASH_BITS) - 1), POSITION_BITS).bitwiseOR(
            F.lit(top).cast("long") - i.bitwiseAND(top)
        ),
    )
    trimmed = F.trim(F.coalesce(column, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    steps = texts.withColumn("_words", F.split(trimmed, SEPARATORS))
    steps = steps.withColumn("_pairs", _joined("_words", 1, lambda a, b: F.xxhash64(a, b)))
    steps = steps.withColumn(
        "_grams",
        F.when(F.size("_words") < 4, F.array(F.xxhash64("_words"))).otherwise(
            _joined("_pairs", 2, lambda a, b: F.xxhash64(a, b))
        ),
    )
    steps = steps.withColumn("_least1", placed)
    for span in (1, 2, 4):
        least = _joined(f"_least{span}", span, lambda a, b: F.least(a, b))
        steps = steps.withColumn(f"_least{2 * span}", least)
    kept = F.when(F.size("_least1") < 8, F.array(F.array_min("_least1"))).otherwise(
        F.array_distinct("_least8")
    )
    return steps.withColumn(out, kept).drop(
        "_words", "_pairs", "_grams", "_least1", "_least2", "_least4", "_least8"
    )


def _joined(column: str, distance: int, join) -> Column:
    """Join each element of an array with the one `distance` places on."""
    size = F.greatest(F.size(column) - distance, F.lit(0))
    return F.zip_with(F.slice(column, 1, size), F.slice(column, distance + 1, size), join)


def hashes(prints: str) -> Column:
    """The distinct hashes of a fingerprint, without their places."""
    return F.array_distinct(F.transform(prints, lambda p: F.shiftright(p, POSITION_BITS)))


def likeness(left: str, right: str) -> Column:
    """Share of two texts' distinct hashes that both have, from 0 to 1."""
    common = F.size(F.array_intersect(left, right))
    return common / (F.size(left) + F.size(right) - common)


def written(prints: str) -> Column:
    """A fingerprint as text: its prints in the order of the text."""
    return F.array_join(F.col(prints).cast("array<string>"), " ")


def in_id_ranges(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Deal documents into ranges of ids, so that each can be put in order by itself.

    Adds the columns id_range and is_guest. The first document of each range, in descending order,
    is also a guest in the range before it (that of the highest range in the lowest one), so that
    every document has its successor in its own range. By default there are four ranges for each
    shuffle partition.
    """
    ranges = ranges or 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    bounds = docs.agg(F.percentile_approx("doc_id", shares, F.lit(100 * ranges))).first()[0] or []
    edges = F.array(*[F.lit(bound) for bound in sorted(set(bounds))]).cast("array<long>")
    dealt = docs.withColumns(
        {
            "id_range": F.size(F.filter(edges, lambda edge: edge < F.col("doc_id"))),
            "is_guest": F.lit(False),
        }
    )
    heads = dealt.groupBy(F.col("id_range").alias("from_range")).agg(F.max("doc_id").alias("head"))
    # After a range comes the one below it, and after the lowest the highest.
    above = F.lead("from_range").over(Window.orderBy("from_range"))
    lowest = F.min("from_range").over(Window.partitionBy())
    hosts = heads.withColumn("host", F.coalesce(above, lowest))
    guests = (
        dealt.join(F.broadcast(hosts), F.col("doc_id") == F.col("head"))  # one row for each range
        .withColumns({"id_range": F.col("host"), "is_guest": F.lit(True)})
        .select(dealt.columns)
    )
    return dealt.unionByName(guests)


def beside_next(dealt: DataFrame, columns: list[str]) -> DataFrame:
    """Put the next document's `columns` beside each document's, as the struct `next`."""
    order = Window.partitionBy("id_range").orderBy("is_guest", F.desc("doc_id"))
    return (
        dealt.withColumn("next", F.lead(F.struct(*columns)).over(order))
        .where("not is_guest")
        .drop("id_range", "is_guest")
    )


def edited_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint every document, and a copy whose last third comes from the next document.

    The next one has the next smaller doc_id, and after the last comes the first. near_edited tells
    how much of a fingerprint outlives the edit, near_next how alike two neighbours look.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select(
        "doc_id", F.coalesce("text", F.lit("")).alias("text")
    )
    printed = winnow(in_id_ranges(docs), "text", "prints")
    edited = beside_next(printed, ["text", "prints"]).select(
        "doc_id",
        F.char_length("text").cast("long").alias("n_chars"),
        F.expr(
            "concat(left(text, char_length(text) - int(char_length(text) div 3)),"
            " left(next.text, int(char_length(text) div 3)))"
        ).alias("edited"),
        "prints",
        F.col("next.prints").alias("next_prints"),
    )
    compared = winnow(edited, "edited", "edited_prints").withColumns(
        {
            "hashes": hashes("prints"),
            "edited_hashes": hashes("edited_prints"),
            "next_hashes": hashes("next_prints"),
        }
    )
    return compared.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        written("prints").alias("fingerprint"),
        written("edited_prints").alias("edited_fingerprint"),
        likeness("hashes", "edited_hashes").alias("near_edited"),
        likeness("hashes", "next_hashes").alias("near_next"),
    )
