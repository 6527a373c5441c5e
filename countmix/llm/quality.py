"""Text quality by regularised quadratic discriminant analysis of document statistics.

Each document becomes a few statistics of its whole text, such as its share of symbols or of repeated
words, on a log scale that brings them closer to a normal distribution. Good and poor texts get a
normal density each, whose covariance is shrunk towards its diagonal. The score follows from the difference of the two
log-densities, found from Mahalanobis distances with the Cholesky factors kept in the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countmix.llm.tables import written
from countmix.llm.words import slices, split_words, text_bytes

#: Kinds of bytes that are counted: capital, small and other letters, digits, marks that prose uses,
#: other symbols, blanks and line breaks.
CAPITAL, SMALL, OTHER, DIGIT, MARK, SYMBOL, BLANK, BREAK = range(8)
_KINDS = np.full(256, OTHER, np.int64)
_KINDS[:128] = SYMBOL
_KINDS[65:91], _KINDS[97:123], _KINDS[48:58] = CAPITAL, SMALL, DIGIT
_KINDS[list(b".,;:?'\"-()")] = MARK
_KINDS[list(b" \t\r\x0b\x0c")] = BLANK
_KINDS[10] = BREAK

#: What is counted in each text, and out of what: words, or the bytes that many words take.
TRAITS = {
    "letters": "words",
    "capitals": "bytes",
    "digits": "bytes",
    "marks": "bytes",
    "symbols": "bytes",
    "breaks": "words",
    "repeated words": "words",
    "commonest word": "words",
    "repeated pairs": "words",
    "single marks": "words",
    "words that end in a symbol": "words",
    "short words": "words",
    "long words": "words",
}
LONG_WORD_BYTES = 14
SHORT_WORD_BYTES = 3

#: Every text is judged as if it had so many more words of the usual kind, so that short ones aren't
#: judged by chance, and each share as if it were larger by `LEAST_SHARE`.
USUAL_WORDS = 20
USUAL_BYTES = 6 * USUAL_WORDS
LEAST_SHARE = 0.01

#: Log-density differences, in nats, are bent so that scores never reach 0 or 1.
FURTHEST = 20.0


@dataclass
class QualityModel:
    """Usual share of each trait in good texts; mean, inverse Cholesky factor and log-determinant of
    poor (0) and good (1) ones, and the log-ratio of their numbers."""

    usual: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    log_determinants: np.ndarray
    log_odds: float

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Chance from 0 to 1 that a text is good, from its counted traits."""
        statistics = log_shares(counts, self.usual)
        standard = np.einsum("cij,ncj->nci", self.factors, statistics[:, None] - self.means)
        density = -0.5 * ((standard**2).sum(2) + self.log_determinants)
        gap = density[:, 1] - density[:, 0] + self.log_odds
        return 1 / (1 + np.exp(-gap / (1 + np.abs(gap) / FURTHEST)))


def count_traits(texts: pa.Array) -> np.ndarray:
    """Each text's bytes and words, then how often it has each of the `TRAITS`; one row a text.

    A null text counts as empty.
    """
    words = split_words(texts)
    rows = len(texts)
    number = np.diff(words.first)
    owner = words.documents()
    kinds = np.repeat(np.arange(rows) * 8, _byte_sizes(texts)) + _KINDS[words.data]
    kinds = np.bincount(kinds, minlength=rows * 8).reshape(rows, 8)
    sizes = words.ends - words.starts

    def count(which: np.ndarray) -> np.ndarray:
        return np.bincount(owner[which], minlength=rows)

    distinct, most = _repeats(owner, words.hashes, rows)
    same = owner[1:] == owner[:-1]
    pairs = words.hashes[:-1][same] * np.uint64(3) + words.hashes[1:][same]
    distinct_pairs, _ = _repeats(owner[1:][same], pairs, rows)
    ends = _KINDS[words.data[words.ends - 1]]
    single = (sizes == 1) & ((ends == SYMBOL) | (ends == MARK))
    traits = [
        kinds[:, [CAPITAL, SMALL, OTHER]].sum(1),
        *kinds[:, [CAPITAL, DIGIT, MARK, SYMBOL, BREAK]].T,
        number - distinct,
        most,
        np.maximum(number - 1, 0) - distinct_pairs,
        count(single),
        count((ends == SYMBOL) & ~single),
        count(sizes <= SHORT_WORD_BYTES),
        count(sizes >= LONG_WORD_BYTES),
    ]
    return np.stack([kinds.sum(1), number, *traits], 1).astype(np.float64)


def log_shares(counts: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """Logarithm of each trait's share in a text, drawn to the usual one as far as the text is short."""
    of_words = np.array([whole == "words" for whole in TRAITS.values()])
    whole = np.where(of_words, counts[:, 1:2], counts[:, :1])
    more = np.where(of_words, USUAL_WORDS, USUAL_BYTES)
    return np.log((counts[:, 2:] + more * usual) / (whole + more) + LEAST_SHARE)


def _byte_sizes(texts: pa.Array) -> np.ndarray:
    return np.diff(text_bytes(texts)[1])


def _repeats(owner: np.ndarray, hashes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's number of distinct hashes, and the occurrences of its commonest."""
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    first = np.ones(len(owner), bool)
    first[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    starts = np.flatnonzero(first)
    most = np.zeros(rows, np.int64)
    np.maximum.at(most, owner[starts], np.diff(starts, append=len(owner)))
    return np.bincount(owner[starts], minlength=rows), most


def with_traits(docs: DataFrame) -> DataFrame:
    """Replace the `text` of documents by `traits`, an array of its counts.

    A column of that name is replaced; all others are kept.
    """
    kept = [c for c in docs.columns if c not in ("text", "traits")]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts = count_traits(part["text"])
                ends = pa.array(np.arange(len(counts) + 1, dtype=np.int32) * counts.shape[1])
                traits = pa.ListArray.from_arrays(ends, pa.array(counts.ravel()))
                columns = [*(part[name] for name in kept), traits]
                yield pa.RecordBatch.from_arrays(columns, [*kept, "traits"])

    schema = T.StructType([docs.schema[c] for c in kept])
    schema.add("traits", T.ArrayType(T.DoubleType()))
    return docs.select(*kept, "text").mapInArrow(measure, schema)


def fit_quality(measured: DataFrame, shrinkage: float = 0.1) -> QualityModel:
    """Fit both densities to all rows of `measured`: `traits` and `quality`, 0 or 1.

    Spark sums the traits, then the statistics and their products for each class, so that the driver
    receives a fixed number of values, however many documents are labelled. `shrinkage` is the weight
    of the diagonal in each covariance. A little of the pooled variance is added, which keeps a class
    regular that has few documents; one that has none takes the density of all.
    """
    size = len(TRAITS)
    rows = measured.where("quality in (0, 1)").select(F.col("quality").cast("int"), "traits")
    totals = rows.where("quality = 1").select(F.posexplode("traits").alias("place", "value"))
    sums = dict(totals.groupBy("place").agg(F.sum("value")).collect())
    whole = {"bytes": max(sums.get(0, 0), 1), "words": max(sums.get(1, 0), 1)}
    usual = np.array([sums.get(i + 2, 0) / whole[kind] for i, kind in enumerate(TRAITS.values())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((2, size + 1, size + 1))
        for batch in batches:
            counts = batch["traits"].flatten().to_numpy().reshape(-1, size + 2)
            statistics = np.insert(log_shares(counts, usual), 0, 1, axis=1)
            label = batch["quality"].to_numpy()
            for kind in (0, 1):
                products[kind] += statistics[label == kind].T @ statistics[label == kind]
        places = pa.array(np.arange(products.size))
        yield pa.RecordBatch.from_arrays([places, pa.array(products.ravel())], ["place", "value"])

    moments = rows.mapInArrow(add, "place long, value double").groupBy("place").agg(F.sum("value"))
    products = np.zeros(2 * (size + 1) ** 2)
    for place, value in moments.collect():
        products[place] = value
    return _model(usual, products.reshape(2, size + 1, size + 1), shrinkage)


def _model(usual: np.ndarray, sums: np.ndarray, shrinkage: float) -> QualityModel:
    """Densities from each class's sums of products, whose first row holds the plain sums."""

    def moments(total: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        mean = total[0, 1:] / max(total[0, 0], 1)
        return mean, total[1:, 1:] / max(total[0, 0], 1) - np.outer(mean, mean)

    pooled_mean, pooled = moments(sums.sum(0))
    floor = np.diag(0.01 * np.diag(pooled) + 1e-4)
    means, factors, log_determinants = [], [], []
    for total in sums:
        mean, spread = moments(total) if total[0, 0] else (pooled_mean, pooled)
        spread = (1 - shrinkage) * spread + shrinkage * np.diag(np.diag(spread)) + floor
        lower = np.linalg.cholesky(spread)
        means.append(mean)
        factors.append(np.linalg.inv(lower))
        log_determinants.append(2 * np.log(np.diag(lower)).sum())
    odds = np.log((sums[1, 0, 0] + 1) / (sums[0, 0, 0] + 1))
    factors, means = np.stack(factors), np.stack(means)
    return QualityModel(usual, means, factors, np.array(log_determinants), float(odds))


def score_quality(measured: DataFrame, model: QualityModel) -> DataFrame:
    """Replace `traits` by `score` (0 to 1, higher for better texts) and `predicted` (1 from 0.5 on).

    Columns of these names are replaced.
    """
    shared = measured.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(traits: pd.Series) -> pd.Series:
        counts = np.array(traits.tolist(), np.float64).reshape(-1, len(TRAITS) + 2)
        return pd.Series(shared.value.score(counts))

    scored = measured.drop("score", "predicted").withColumn("score", score("traits"))
    return scored.drop("traits").withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def with_labels(measured: DataFrame, labels: DataFrame) -> DataFrame:
    """Measured documents that `labels` (`doc_id`, `quality`) covers; an id labelled more than once
    has its lower label, and a null label is none."""
    known = labels.where("doc_id is not null and quality is not null")
    known = known.groupBy("doc_id").agg(F.min("quality").alias("quality"))
    return measured.select("doc_id", "traits").join(known, "doc_id")


def is_held_out() -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast(T.StringType())) % 3 == 1


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~is_held_out())
    measured = written(with_traits(docs))
    return score_quality(measured, fit_quality(with_labels(measured, labels))).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
