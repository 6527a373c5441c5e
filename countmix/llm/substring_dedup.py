"""Remove passages that an earlier document already has, found by recompression.

Recompression shortens every text in rounds. The first names runs of one repeated word; each round
then names pairs of neighbours, where a coin thrown on a symbol's name says whether it may open or
close a pair. A name is a hash of what it stands for, so the same words get the same names in every
document and on every executor, without a dictionary. Only the symbols near the ends of a repeated
passage can differ between its copies; the interior ones are equal.

Every window of `width` words is filed under one interior symbol, its *anchor*, which is the same
wherever the window occurs. An anchor that only one document holds rules out all its windows. The
windows that remain are compared by their own fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countmix.llm.tables import bit_set, in_bit_set, shuffles_removed, written
from countmix.llm.words import Words, mix, slices, split_words

ADDED = ("n_words", "n_removed", "kept_words")
ROUNDS = 2
FILTER_BITS = 27
LAST = (1 << 63) - 1
NOWHERE_BEFORE = -1
NOWHERE_AFTER = LAST


def remove_repeats(docs: DataFrame, width: int = 13, filter_bits: int = FILTER_BITS) -> DataFrame:
    """Drop every word covered by a window of `width` words that starts in an earlier document too.

    Earlier means a smaller doc_id; windows are judged on the texts as given. Returns the columns
    of `docs`, where a text that lost words holds the kept ones joined by one space, and three more
    that replace any of the same name: `n_words`, `n_removed` and `kept_words`, the kept words of
    any text joined by one space.

    A null text counts as empty and stays null. A text of fewer than `width` words stays whole. A
    row without doc_id comes after all others. Rows that share an id are one document and never
    remove words from each other.

    Two bit sets of 2**filter_bits bits go to the driver and every executor, one of shared anchors
    and one of shared windows. Their size is fixed; a set that fills up lets more windows through
    to the exact comparison, with the same result.
    """
    spark = docs.sparkSession
    source = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"),
        F.xxhash64("text").alias("version"),
        "text",
    )
    with shuffles_removed(spark):
        anchors = source.select("doc", "text").mapInArrow(_anchors(width), "name long, doc long")
        shared = spark.sparkContext.broadcast(bit_set(_shared(anchors), "name", filter_bits))
        likely = source.select("doc", "text").mapInArrow(
            _likely_windows(width, filter_bits, shared), "name long, doc long"
        )
        # Written and read again, so that both sides of the join below are shuffled for it, and
        # Spark can split a passage that very many documents hold.
        firsts = written(_shared(likely))
        repeated = spark.sparkContext.broadcast(bit_set(firsts, "name", filter_bits))
    places = (
        source.mapInArrow(
            _repeated_windows(width, filter_bits, repeated),
            "name long, doc long, version long, place int",
        )
        .join(firsts, "name")
        .where("doc > first_doc")
        .groupBy("doc", "version")
        .agg(F.collect_set("place").alias("places"))  # copies of a row have the same
    )
    kept = docs.drop(*ADDED)
    fields = kept.schema.fields + [
        T.StructField("n_words", T.LongType()),
        T.StructField("n_removed", T.LongType()),
        T.StructField("kept_words", T.StringType()),
    ]
    row = F.struct(*[F.col(f"`{name}`") for name in kept.columns]).alias("row")
    cut = (
        kept.select(
            row,
            F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"),
            F.xxhash64("text").alias("version"),
        )
        .join(places, ["doc", "version"], "left")
        .select("row.*", "places")
        .mapInArrow(_cut(width), T.StructType(fields))
    )
    return cut.withColumn(
        "text", F.when(F.col("n_removed") > 0, F.col("kept_words")).otherwise(F.col("text"))
    )


def repeat_removal_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words, removed words and a digest of the kept text for every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256")
    )


def _shared(names: DataFrame) -> DataFrame:
    """Names that occur in several documents, with the first of these."""
    documents = names.groupBy("name").agg(F.min("doc").alias("first_doc"), F.max("doc").alias("last"))
    return documents.where("first_doc < last").drop("last")


def _by_slice(rows):
    """A mapInArrow function that calls `rows` on each part of a batch and its words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_pydict(rows(part, split_words(part["text"])))

    return run


def _anchors(width: int):
    """One row for each anchor of a document; neighbouring windows share most of them."""

    def rows(part: pa.RecordBatch, words: Words) -> dict:
        starts, _, anchors = window_anchors(words.hashes, words.first, width)
        document = words.documents()[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (document[1:] != document[:-1])
        return {
            "name": anchors[new].view(np.int64),
            "doc": part["doc"].to_numpy()[document[new]],
        }

    return _by_slice(rows)


def _likely_windows(width: int, filter_bits: int, shared):
    """Fingerprints of the windows whose anchor several documents hold."""

    def rows(part: pa.RecordBatch, words: Words) -> dict:
        starts, prints, anchors = window_anchors(words.hashes, words.first, width)
        likely = in_bit_set(anchors, shared.value, filter_bits)
        return {
            "name": prints[likely].view(np.int64),
            "doc": part["doc"].to_numpy()[words.documents()[starts[likely]]],
        }

    return _by_slice(rows)


def _repeated_windows(width: int, filter_bits: int, repeated):
    """Fingerprints and places of the windows that several documents hold."""

    def rows(part: pa.RecordBatch, words: Words) -> dict:
        starts = window_starts(words.first, width)
        prints = window_prints(words.hashes, width)[starts]
        found = in_bit_set(prints, repeated.value, filter_bits)
        document = words.documents()[starts[found]]
        return {
            "name": prints[found].view(np.int64),
            "doc": part["doc"].to_numpy()[document],
            "version": part["version"].to_numpy()[document],
            "place": (starts[found] - words.first[document]).astype(np.int32),
        }

    return _by_slice(rows)


def _cut(width: int):
    """Leave out the words that the windows at `places` cover, and count them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part["text"])
                places = part["places"]
                document = np.repeat(
                    np.arange(part.num_rows), places.value_lengths().fill_null(0).to_numpy()
                )
                begins = words.first[document] + places.flatten().to_numpy()
                change = np.bincount(begins, minlength=len(words.starts) + 1)
                change = change - np.bincount(begins + width, minlength=len(change))[: len(change)]
                removed = np.cumsum(change)[: len(words.starts)] > 0
                until = np.concatenate([[0], np.cumsum(removed)])[words.first]
                yield pa.RecordBatch.from_arrays(
                    [c for c, name in zip(part.columns, part.schema.names) if name != "places"]
                    + [
                        pa.array(np.diff(words.first)),
                        pa.array(np.diff(until)),
                        words.joined(~removed),
                    ],
                    [name for name in part.schema.names if name != "places"]
                    + ["n_words", "n_removed", "kept_words"],
                )

    return run


def recompress(
    names: np.ndarray, document: np.ndarray, rounds: int = ROUNDS
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield, for each round, the symbols' names and the words that each symbol depends on.

    The last two arrays hold the first and last word that settle a symbol: wherever these words
    occur in a row, the symbol occurs. A symbol at the edge of a document that could have joined a
    neighbour depends on what is outside of it, so no window holds it. Runs are named before the
    first round of pairs: later ones would make each symbol depend on both neighbours again.
    """
    symbols = _name_runs(names, document)
    for level in range(rounds):
        symbols = _name_pairs(*symbols, level)
        yield symbols[0], symbols[2], symbols[3]


def _neighbours(document, low, high):
    """Dependency bounds of each symbol's neighbours; beyond a document's edge there are none."""
    before = np.concatenate([[NOWHERE_BEFORE], low[:-1]])
    after = np.concatenate([high[1:], [NOWHERE_AFTER]])
    edge = np.flatnonzero(document[1:] != document[:-1]) + 1
    before[edge] = NOWHERE_BEFORE
    after[edge - 1] = NOWHERE_AFTER
    return before, after


def _name_runs(names, document):
    """Give each run of equal words one name; every symbol depends on the words next to it."""
    same = (names[1:] == names[:-1]) & (document[1:] == document[:-1])
    heads = np.flatnonzero(np.concatenate([[True], ~same]))
    lengths = np.diff(heads, append=len(names))
    low, high = heads, heads + lengths - 1
    named = np.where(lengths > 1, mix(names[heads] + lengths.astype(np.uint64)), names[heads])
    return named, document[heads], *_neighbours(document[heads], high, low)


def _name_pairs(names, document, low, high, level):
    """Name each opening symbol together with a closing one that follows it."""
    opens = (names >> np.uint64(7 + level)) & np.uint64(1) == 0
    pairs = np.flatnonzero(opens[:-1] & ~opens[1:] & (document[1:] == document[:-1]))
    before, after = _neighbours(document, low, high)
    paired_low, paired_high = low[pairs], high[pairs + 1]
    low, high = np.where(opens, low, before), np.where(opens, after, high)
    low[pairs], high[pairs] = paired_low, paired_high
    names = names.copy()
    names[pairs] = mix(names[pairs] * np.uint64(5) + mix(names[pairs + 1] + np.uint64(level)))
    keep = np.ones(len(names), bool)
    keep[pairs + 1] = False
    return names[keep], document[keep], low[keep], high[keep]


def _widest_first(names, document, rounds):
    """Symbols that a window may hold: neighbours of the last round as one, then single ones."""
    levels = list(recompress(names, document, rounds))
    symbols, low, high = levels[-1]
    levels.append((mix(symbols[:-1] * np.uint64(9) + symbols[1:]), low[:-1], high[1:]))
    for symbols, low, high in reversed(levels):
        inside = (low >= 0) & (high < NOWHERE_AFTER)
        yield symbols[inside], low[inside], high[inside]


def window_starts(first: np.ndarray, width: int) -> np.ndarray:
    """First words of all windows that lie within one document."""
    counts = np.maximum(np.diff(first) - width + 1, 0)
    skipped = np.diff(first) - counts
    return np.arange(counts.sum()) + np.repeat(np.cumsum(skipped) - skipped, counts)


def window_prints(names: np.ndarray, width: int) -> np.ndarray:
    """Fingerprint of the `width` words from each position on, built from halves."""
    span, prints, tail = 1, names, None
    while True:
        if width & span:
            joined = prints if tail is None else _follow(prints, tail, span)
            tail = joined
        if span * 2 > width:
            return mix(tail)
        prints = _follow(prints, prints, span)
        span *= 2


def _follow(prints: np.ndarray, after: np.ndarray, span: int) -> np.ndarray:
    """Fingerprints of `span` words joined with the fingerprints of what follows them."""
    size = max(0, min(len(prints), len(after) - span))
    return mix(prints[:size] + np.uint64(span)) * np.uint64(0x9E3779B97F4A7C15) + after[span : span + size]


def window_anchors(
    names: np.ndarray, first: np.ndarray, width: int, rounds: int = ROUNDS
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, fingerprint and anchor name of every window of `width` words.

    The anchor is the least name among the symbols of the highest round that lie within the window.
    A window without any, such as one word repeated, is its own anchor.
    """
    document = np.repeat(np.arange(len(first) - 1), np.diff(first))
    starts = window_starts(first, width)
    prints = window_prints(names, width)[starts]
    anchors = prints.copy()
    open_windows = np.arange(len(starts))
    for symbols, low, high in _widest_first(names, document, rounds):
        # Wider symbols come first, as they recur less by chance.
        rank = np.uint64(15) - np.minimum(high - low, 15).astype(np.uint64)
        symbols = (symbols >> np.uint64(4)) | (rank << np.uint64(60))
        begin = np.cumsum(np.bincount(low + 1, minlength=len(names)))[starts[open_windows]]
        ending = np.cumsum(np.bincount(high, minlength=len(names)))
        end = ending[starts[open_windows] + width - 1]
        held = begin < end
        found, at, end = open_windows[held], begin[held], end[held]
        open_windows = open_windows[~held]
        if len(found):
            least = symbols[at]
            for step in range(1, int((end - at).max())):
                more = np.minimum(at + step, end - 1)
                np.minimum(least, symbols[more], out=least)
            anchors[found] = least
    return starts, prints, anchors
