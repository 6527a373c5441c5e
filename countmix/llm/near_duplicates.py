"""Find near-duplicate documents with dart hashing and exact checks.

A document is a set of shingles, runs of five words. Each shingle owns a region of a board at which
darts arrive in a fixed random order, the same in every document that has the shingle. Of each
`coordinates` kinds of dart the earliest one is kept. Two documents keep the same dart of a kind
with a chance equal to their similarity, and only about as many darts as kinds are ever thrown,
however long the text is.

Documents that agree in a band of darts share a bucket. There, everyone is compared with one leader
from the middle of the group. Where that leaves several classes, documents are compared if they share
one of their rarest shingles, as two that are similar enough must. The size of a group of copies
therefore adds rows, not pairs of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countmix.llm.substring_dedup import window_prints, window_starts
from countmix.llm.tables import bit_set, in_bit_set, shuffles_removed, written
from countmix.llm.words import Words, mix, slices, split_words

SHINGLE = 5
BANDS, ROWS = 32, 6
FILTER_BITS = 27
SIZE_BAND = 1.04
_SLACK = 1e-6  # for rounded products of sizes
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(words: Words, counted: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each document: their hashes, and the documents' places.

    A text of fewer words has one shingle, of all its words; a text without words has none. With
    `counted`, the second, third and later occurrence of a shingle are shingles of their own.
    """
    starts = window_starts(words.first, SHINGLE)
    hashes = [window_prints(words.hashes, SHINGLE)[starts]] if len(starts) else []
    places = [words.documents()[starts]] if len(starts) else []
    sizes = np.diff(words.first)
    for size in range(1, SHINGLE):
        short = np.flatnonzero(sizes == size)
        if len(short):
            hashes.append(window_prints(words.hashes, size)[words.first[short]])
            places.append(short)
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes, places = np.concatenate(hashes), np.concatenate(places)
    order = np.lexsort((hashes, places))
    hashes, places = hashes[order], places[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (places[1:] != places[:-1])
    if counted:
        runs = np.flatnonzero(new)
        nth = np.arange(len(hashes)) - np.repeat(runs, np.diff(runs, append=len(hashes)))
        return mix(hashes + nth.astype(np.uint64) * _STEP), places
    return hashes[new], places[new]


def dart_signatures(hashes: np.ndarray, places: np.ndarray, rows: int, kinds: int) -> np.ndarray:
    """The earliest dart of each kind in the regions of each document's shingles.

    `places` is sorted. A document without shingles has zeros.
    """
    kept = np.zeros((rows, kinds), np.uint64)
    wanted = kinds * math.log(kinds) + 2 * kinds  # enough to meet every kind, most of the time
    while len(hashes):
        sizes = np.bincount(places, minlength=rows)
        until = wanted / np.maximum(sizes, 1)[places]
        dart, place, time = hashes, places, np.zeros(len(hashes))
        darts, owners, times = [], [], []
        while len(dart):
            dart = mix(dart + _STEP)
            time = time - np.log(((dart >> np.uint64(11)).astype(np.float64) + 0.5) / 2**53)
            early = time <= until
            dart, place, time, until = dart[early], place[early], time[early], until[early]
            darts.append(dart)
            owners.append(place)
            times.append(time)
        darts, times = np.concatenate(darts), np.concatenate(times)
        names = mix(darts ^ _STEP)
        cells = np.concatenate(owners) * kinds + (names % np.uint64(kinds)).astype(np.int64)
        earliest = np.full(rows * kinds, np.inf)
        np.minimum.at(earliest, cells, times)
        first = times == earliest[cells]
        kept.reshape(-1)[cells[first]] = names[first]
        # Documents that missed a kind throw again, for longer.
        missed = np.isinf(earliest.reshape(rows, kinds)).any(1)[places]
        hashes, places = hashes[missed], places[missed]
        wanted *= 2
    return kept


def near_duplicate_classes(
    docs: DataFrame, similarity: float = 0.8, counted: bool = False
) -> DataFrame:
    """Add `class_id` to documents: the smallest doc_id among the copies and near copies of each.

    Two texts are linked if the share of their distinct shingles that both have is `similarity` or
    more; a class holds all documents that links connect. Equal texts are always of one class, empty
    and null ones too. A pair of exactly 0.8 is missed in one case of ten thousand, a more similar
    one less often. `counted` weighs shingles by how often they occur.

    A document without id takes no part in naming a class; class_id is null where none has an id.
    """
    return _rooted(docs, similarity, counted).drop("_root")


def _rooted(docs: DataFrame, similarity: float, counted: bool = False) -> DataFrame:
    """Documents with their `class_id`, and `_root`, which tells classes apart whatever their ids."""
    spark = docs.sparkSession
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("version"),
        "text",
    )
    with shuffles_removed(spark):
        versions = written(
            texts.mapInArrow(
                _bands(counted), "doc long, version long, size int, bands array<long>"
            )
            .groupBy("version")
            .agg(
                F.min("doc").alias("doc"), F.min("size").alias("size"), F.min("bands").alias("bands")
            )
        )
        buckets = written(_shared_buckets(versions))
        members = buckets.select("version").distinct()
        chosen = spark.sparkContext.broadcast(bit_set(members, "version", FILTER_BITS))
        sets = written(
            texts.select("version", "text")
            .mapInArrow(_shingle_sets(counted, chosen), "version long, shingles array<long>")
            .groupBy("version")
            .agg(F.min("shingles").alias("shingles"))
        )
        classes = written(
            versions.select("version", "doc")
            .join(_classes(buckets, sets, similarity), "version", "left")
            .withColumn("root", F.coalesce("root", "version"))
        )
        names = classes.groupBy("root").agg(F.min("doc").alias("class_id"))
        named = written(
            classes.join(names, "root").select("version", "class_id", F.col("root").alias("_root"))
        )
    key = F.xxhash64(F.coalesce("text", F.lit("")))
    named = named.withColumnRenamed("version", "_text_version")
    return (
        docs.drop("class_id").join(named, key == F.col("_text_version")).drop("_text_version")
    )


def keep_one_of_each(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Keep the first document of each class of near duplicates, with the columns of `docs`.

    Every class keeps one, also where ids are missing or different texts share one.
    """
    classes = _rooted(docs, similarity)
    first = classes.where(F.col("doc_id").eqNullSafe(F.col("class_id")))
    return first.dropDuplicates(["_root"]).select(docs.columns)


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near duplicates of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_classes(docs).select("doc_id", "class_id")


def _bands(counted: bool):
    """For each text, a name for each band of its signature; none if it has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                hashes, places = shingles(split_words(part["text"]), counted)
                kept = dart_signatures(hashes, places, part.num_rows, BANDS * ROWS)
                names = np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP
                for row in range(ROWS):
                    names = mix(names + kept[:, row * BANDS : (row + 1) * BANDS])
                sizes = np.bincount(places, minlength=part.num_rows).astype(np.int32)
                until = np.concatenate([[0], np.cumsum((sizes > 0) * BANDS)]).astype(np.int32)
                bands = pa.ListArray.from_arrays(until, names[sizes > 0].ravel().view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part["doc"], part["version"], pa.array(sizes), bands],
                    ["doc", "version", "size", "bands"],
                )

    return run


def _shingle_sets(counted: bool, chosen):
    """The shingles of the texts that share a bucket with another."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            version = batch["version"].to_numpy().view(np.uint64)
            batch = batch.filter(pa.array(in_bit_set(version, chosen.value, FILTER_BITS)))
            for part in slices(batch, "text"):
                hashes, places = shingles(split_words(part["text"]), counted)
                until = np.searchsorted(places, np.arange(part.num_rows + 1)).astype(np.int32)
                sets = pa.ListArray.from_arrays(until, hashes.view(np.int64))
                yield pa.RecordBatch.from_arrays([part["version"], sets], ["version", "shingles"])

    return run


def _shared_buckets(versions: DataFrame) -> DataFrame:
    """Bucket, version, its size and `met`, where a bucket holds several versions.

    `met` counts whom a version meets in all its buckets. It is largest in the middle of a group.
    """
    buckets = versions.select(F.explode("bands").alias("bucket"), "version", "size")
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    met = F.sum("members").over(Window.partitionBy("version"))
    return buckets.join(shared, "bucket").select("bucket", "version", "size", met.alias("met"))


def _classes(buckets: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The class of each version in a bucket, as `version` and `root`, its least member.

    Everyone in a bucket is compared with its leader. Versions in buckets that still hold several
    classes then share new buckets, one for each of their rare shingles: again everyone is compared
    with the leader first, and then with all members of other classes.
    """
    classes = written(buckets.select("version", F.col("version").alias("root")).distinct())
    classes = _merged(classes, _led_pairs(buckets, classes, similarity), sets, similarity)
    mixed = _leaders(buckets.join(classes, "version")).select("bucket")
    unsettled = buckets.join(mixed, "bucket").select("version", "size", "met").distinct()
    rare = written(_rare_shingles(unsettled.join(classes, "version"), sets, similarity))
    classes = _merged(classes, _led_pairs(rare, classes, similarity), sets, similarity)
    return _merged(classes, _other_pairs(rare, classes, similarity), sets, similarity)


def _leaders(members: DataFrame) -> DataFrame:
    """The leader of each bucket that holds several classes: the member that meets most others."""
    return (
        members.groupBy("bucket")
        .agg(
            F.max(F.struct("met", "version", "size", "root")).alias("first"),
            F.min("root").alias("least"),
            F.max("root").alias("most"),
        )
        .where("least < most")
        .select(
            "bucket",
            F.col("first.version").alias("leader"),
            F.col("first.size").alias("leader_size"),
            F.col("first.root").alias("led"),
        )
    )


def _pair(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("one"), F.greatest(one, other).alias("other")]


def _led_pairs(buckets: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Each member of a bucket with the leader, if that is of another class."""
    members = buckets.join(classes, "version")
    # The larger of two sets that share so much can't be much larger.
    alike_in_size = F.least("size", "leader_size") >= similarity * F.greatest("size", "leader_size")
    led = members.join(_leaders(members), "bucket").where((F.col("root") != F.col("led")) & alike_in_size)
    return led.select(_pair("version", "leader")).distinct()


def _rare_shingles(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The rare shingles of each version as buckets, with `most`, the largest set to meet there.

    All shingles have one order: first those that a single class has, then from rare to frequent. If
    the first one that two sets share has `place` others before it in one set, they share at most the
    rest of that set. This must be enough for the size of both, so later shingles need no bucket.
    """
    held = members.join(sets, "version").withColumn("bucket", F.explode("shingles")).drop("shingles")
    holders = (
        held.groupBy("bucket")
        .agg(F.count("*").alias("holders"), F.min("root").alias("least"), F.max("root").alias("most"))
        .where("least < most")
        .select("bucket", "holders")
    )
    own = Window.partitionBy("version")
    after = F.row_number().over(own.orderBy(F.desc("holders"), F.desc("bucket")))
    most = F.col("after") * (1 + similarity) / similarity - F.col("size") + _SLACK
    # One leader for all shingles of a group would again miss those whom it missed before.
    met = F.col("met") * F.pmod(F.xxhash64("bucket", "version"), F.lit(1000))
    return (
        held.join(holders, "bucket")
        .withColumn("after", after)
        .select("bucket", "version", "size", met.alias("met"), most.alias("most"))
        .where(F.col("most") >= similarity * F.col("size"))
    )


def _other_pairs(rare: DataFrame, classes: DataFrame, similarity: float) -> DataFrame:
    """Versions of different classes that share a rare shingle and may be similar enough.

    Sizes are part of the key, in bands, and so is being of another class than the leader: two
    members of the leader's class, often the most of a bucket, never meet.
    """

    def band(size: Column) -> Column:
        return F.floor(F.log(size) / math.log(SIZE_BAND))

    members = rare.join(classes, "version")
    members = members.join(_leaders(members), "bucket").select(
        "bucket", "version", "size", "most", "root", (F.col("root") != F.col("led")).alias("apart")
    )
    smaller = members.where("most >= size").withColumn("band", band(F.col("size")))
    smaller = smaller.withColumnsRenamed({c: f"small_{c}" for c in ["version", "size", "most", "root"]})
    bands = F.sequence(
        band(similarity * F.col("size") - _SLACK), band(F.least(F.col("size"), F.col("most")))
    )
    meets = F.when(F.col("apart"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))
    larger = members.withColumn("band", F.explode(bands)).withColumn("apart", F.explode(meets))
    fits = "root != small_root and small_size <= size and small_size <= most and size <= small_most"
    pairs = larger.join(smaller, ["bucket", "band", "apart"]).where(fits)
    return pairs.select(_pair("version", "small_version")).distinct()


def _merged(classes: DataFrame, pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The classes after linking those pairs whose sets are similar enough."""
    both = F.size(F.array_intersect("shingles", "other_shingles"))
    either = F.size("shingles") + F.size("other_shingles") - both
    links = written(
        pairs.join(sets.toDF("one", "shingles"), "one")
        .join(sets.toDF("other", "other_shingles"), "other")
        .where(both >= similarity * either)
        .select("one", "other")
    )
    if links.isEmpty():
        return classes
    known = classes.where("root < version").select("root", "version").toDF("one", "other")
    linked = _connected(links.unionByName(known)).withColumnRenamed("root", "least")
    return written(
        classes.join(linked, "version", "left").select(
            "version", F.coalesce("least", "root").alias("root")
        )
    )


def _connected(links: DataFrame) -> DataFrame:
    """The least version that links connect each linked version with, as `root`."""
    both_ways = written(
        links.select(F.col("one").alias("version"), "other")
        .union(links.select("other", "one"))
        .distinct()
    )
    roots = written(
        both_ways.groupBy("version").agg(F.min("other").alias("least")).select(
            "version", F.least("version", "least").alias("root")
        )
    )
    while True:
        near = (
            both_ways.join(roots.toDF("other", "root"), "other")
            .groupBy("version")
            .agg(F.min("root").alias("near"))
        )
        closer = roots.join(near, "version").select(
            "version", F.least("root", "near").alias("closer"), "root"
        )
        # A root may itself have found a lesser one.
        jumps = closer.select(F.col("version").alias("closer"), F.col("closer").alias("beyond"))
        moved = written(
            closer.join(jumps, "closer").select(
                "version", F.least("closer", "beyond").alias("root"), F.col("root").alias("before")
            )
        )
        roots = moved.select("version", "root")
        if moved.where("root < before").isEmpty():
            return roots
