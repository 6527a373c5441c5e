"""Score texts by how well each word follows from the words on both sides of it.

The model is a small network. It adds up learned vectors of the two words before and the two words
after a gap, bends the sum, and gives every word a chance to fill the gap. A text's score is the sum
of the log chances of its own words, its pseudo-likelihood: copied lists, shuffled words and noise
score low, as their words don't predict each other.

The network knows words by hashes, 4096 names for all. A name has two halves, predicted one after the
other, so that the chances of all names add up to one at the cost of two sums over 64. The chance of a
word is that of its name times the word's own share of all occurrences of the name. Shares of frequent
words are at hand in every task; Spark joins those of the others, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countmix.llm.tables import shuffles_removed, written
from countmix.llm.words import Words, slices, split_words

HALF = 64
NAMES = HALF * HALF
BESIDE = (-2, -1, 1, 2)
WIDTH = 16
BATCH = 4096
PIECES = 64  # of the weights, each averaged by itself
BRANCHES = 64
COMMON = 2**20  # a word is frequent if it makes up this fraction of all words, so at most as many are
LOG_STEPS = 2**32  # logs are summed as whole steps, so that their order does not matter
ADDED = ("n_words", "log_likelihood", "mean_log_likelihood")


@dataclass
class GapModel:
    """Weights of the network, and the log chance of each name and half name on its own.

    vectors: one table for each place beside the gap, whose last row stands for a text's end.
    """

    first: np.ndarray
    second: np.ndarray
    vectors: np.ndarray
    to_first: np.ndarray
    to_second: np.ndarray

    @classmethod
    def untrained(cls, counts: np.ndarray, seed: int = 7) -> GapModel:
        """A model that knows how often each name occurs, but nothing of what goes together."""
        draw = np.random.default_rng(seed)
        counts = counts.reshape(HALF, HALF) + 0.5
        shape = (len(BESIDE), NAMES + 1, WIDTH)
        return cls(
            np.log(counts.sum(1) / counts.sum()).astype(np.float32),
            np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32),
            draw.normal(0, 0.1, shape).astype(np.float32),
            draw.normal(0, 0.1, (WIDTH, HALF)).astype(np.float32),
            draw.normal(0, 0.1, (WIDTH, HALF)).astype(np.float32),
        )

    def weights(self) -> np.ndarray:
        """All that is learned, as one row of numbers."""
        return np.concatenate([w.ravel() for w in (self.vectors, self.to_first, self.to_second)])

    def with_weights(self, weights: np.ndarray) -> GapModel:
        """This model with other weights, which are copied."""
        shapes = self.vectors.shape, self.to_first.shape, self.to_second.shape
        ends = np.cumsum([np.prod(shape) for shape in shapes])[:-1]
        parts = zip(np.split(weights, ends), shapes)
        return GapModel(self.first, self.second, *(w.reshape(shape).copy() for w, shape in parts))

    def _forward(self, beside: np.ndarray, names: np.ndarray):
        """Hidden layer, chances of either half, and log chance of each name."""
        hidden = self.vectors[0].take(beside[0], 0)
        for table, near in zip(self.vectors[1:], beside[1:]):
            hidden += table.take(near, 0)
        hidden = np.tanh(hidden)
        high, low = names // HALF, names % HALF
        rows = np.arange(len(names))
        total = np.zeros(len(names), np.float32)
        halves = []
        for weights, alone, wanted in (
            (self.to_first, self.first, high),
            (self.to_second, self.second.take(high, 0), low),
        ):
            scores = hidden @ weights
            scores += alone
            # The hidden layer lies within -1 and 1, so only large weights can leave exp's range.
            if np.abs(weights).sum(0).max() > 60:
                scores -= scores.max(1, keepdims=True)
            total += scores[rows, wanted]
            np.exp(scores, out=scores)
            sums = scores @ np.ones((HALF, 1), np.float32)
            total -= np.log(sums[:, 0])
            halves.append((scores, sums, wanted))
        return hidden, halves, total

    def learn(self, beside: np.ndarray, names: np.ndarray, rate: float) -> None:
        """One step down the gradient for a batch of gaps."""
        hidden, halves, _ = self._forward(beside, names)
        rows = np.arange(len(names))
        back = np.zeros_like(hidden)
        for weights, (scores, sums, wanted) in zip((self.to_first, self.to_second), halves):
            scores /= sums
            scores[rows, wanted] -= 1
            back += scores @ weights.T
            weights -= rate / np.sqrt(len(names)) * (hidden.T @ scores)
        back *= rate * (1 - hidden**2)
        for table, near in zip(self.vectors, beside):
            order = np.argsort(near)
            near = near[order]
            heads = np.flatnonzero(np.concatenate([[True], near[1:] != near[:-1]]))
            sums = np.add.reduceat(back[order], heads)
            # Names seen often in a batch take the mean of many steps, rare ones whole steps.
            table[near[heads]] -= sums / np.sqrt(np.diff(heads, append=len(near)))[:, None]

    def log_chances(self, beside: np.ndarray, names: np.ndarray) -> np.ndarray:
        parts = [
            self._forward(beside[:, i : i + BATCH], names[i : i + BATCH])[2]
            for i in range(0, len(names), BATCH)
        ]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)


@dataclass
class LikelihoodModel:
    """The network, and how often the words of its texts occur.

    names: occurrences of each name; common, seen: hashes of the frequent words in ascending order,
    and their occurrences; others: a table of all other words that occur more than once, with the
    columns `word` and `seen`.
    """

    network: GapModel
    names: np.ndarray
    common: np.ndarray
    seen: np.ndarray
    others: DataFrame


def name_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(20)).astype(np.int64) % NAMES


def gaps(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Names of the words beside each word, and of the word itself."""
    names = name_of(words.hashes)
    beside = np.full((len(BESIDE), len(names)), NAMES)
    document = words.documents()
    for row, step in enumerate(BESIDE):
        here = slice(max(0, -step), len(names) - max(0, step))
        there = slice(max(0, step), len(names) + min(0, step))
        same = document[here] == document[there]
        beside[row, here] = np.where(same, names[there], NAMES)
    return beside, names


def train(docs: DataFrame, rate: float = 0.2, common: int = COMMON) -> LikelihoodModel:
    """Train a model on all texts: count their words, then learn from the gaps of each.

    Every task starts from the same weights and learns from every word of its own part of the texts;
    the tasks' weights are then averaged, each counting by its number of words.
    The driver receives one count for each name, those of at most `common` frequent words, and one set
    of weights.
    """
    spark = docs.sparkSession
    texts = docs.select("text")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found, seen = np.unique(split_words(part["text"]).hashes, return_counts=True)
                yield pa.RecordBatch.from_pydict({"word": found.view(np.int64), "seen": seen})

    with shuffles_removed(spark):
        found = texts.mapInArrow(count, "word long, seen long")
        words = written(found.groupBy("word").agg(F.sum("seen").alias("seen")))
        name = F.shiftrightunsigned("word", 20) % NAMES
        named = words.groupBy(name.alias("name")).agg(F.sum("seen").alias("seen")).toArrow()
        counts = np.zeros(NAMES)
        counts[named["name"].to_numpy()] = named["seen"].to_numpy()
        frequent = F.col("seen") >= float(counts.sum() / common)
        table = words.where(frequent).toArrow()
        hashes = table["word"].to_numpy().view(np.uint64)
        order = np.argsort(hashes)
        start = GapModel.untrained(counts)
        model = LikelihoodModel(
            start,
            counts,
            hashes[order],
            table["seen"].to_numpy()[order],
            words.where(~frequent & (F.col("seen") > 1)),
        )
        shared = spark.sparkContext.broadcast(start)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            network, learned = shared.value.with_weights(shared.value.weights()), 0
            for batch in batches:
                for part in slices(batch, "text"):
                    beside, names = gaps(split_words(part["text"]))
                    for i in range(0, len(names), BATCH):
                        network.learn(beside[:, i : i + BATCH], names[i : i + BATCH], rate)
                    learned += len(names)
            if learned:
                pieces = np.array_split(network.weights(), PIECES)
                yield pa.RecordBatch.from_pydict(
                    {
                        "piece": np.arange(PIECES, dtype=np.int32),
                        "learned": np.full(PIECES, float(learned)),
                        "weights": [piece.tobytes() for piece in pieces],
                    }
                )

        schema = "piece int, learned double, weights binary"
        averaged = texts.mapInArrow(learn, schema).withColumn(
            "branch", F.pmod(F.xxhash64("weights"), F.lit(BRANCHES))
        )
        for keys in (["piece", "branch"], ["piece"]):
            averaged = averaged.groupBy(*keys).applyInArrow(_average, schema)
        pieces = sorted((row["piece"], row["weights"]) for row in averaged.collect())
    if pieces:
        weights = np.frombuffer(b"".join(w for _, w in pieces), np.float32)
        model.network = start.with_weights(weights)
    return model


def _average(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean of the tasks' weights, one set held at a time."""
    learned, total, piece = 0.0, 0.0, 0
    for part in parts:
        for row in part.to_pylist():
            piece = row["piece"]
            learned += row["learned"]
            total = total + np.frombuffer(row["weights"], np.float32) * row["learned"]
    mean = (total / learned).astype(np.float32).tobytes()
    yield pa.RecordBatch.from_arrays(
        [pa.array([piece], pa.int32()), pa.array([learned]), pa.array([mean])],
        ["piece", "learned", "weights"],
    )


def score_likelihood(docs: DataFrame, model: LikelihoodModel) -> DataFrame:
    """Add n_words, log_likelihood (a sum) and mean_log_likelihood to documents.

    Every word of the whole text counts. All words that the model has not seen count together as one
    more occurrence of their name. A null or empty text has a sum of 0 and no mean. Columns of these
    names are replaced.
    """
    spark = docs.sparkSession
    names, seen = np.log(model.names + 1), np.log(model.seen)
    shared = spark.sparkContext.broadcast((model.network, names, model.common, seen))
    given = docs.drop(*ADDED).withColumn("_row", F.monotonically_increasing_id())
    fields = [
        T.StructField("n_words", T.LongType()),
        T.StructField("_sum", T.DoubleType()),
        T.StructField("_others", T.ArrayType(T.LongType())),
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, of_name, common, of_word = shared.value
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part["text"])
                beside, names = gaps(words)
                chances = network.log_chances(beside, names) - of_name[names]
                place = np.searchsorted(common, words.hashes)
                known = np.append(common, np.uint64(0))[place] == words.hashes
                known &= place < len(common)
                chances[known] += of_word[place[known]]
                until = np.concatenate([[0], np.cumsum(chances)])[words.first]
                others = np.concatenate([[0], np.cumsum(~known)])[words.first].astype(np.int32)
                hashes = pa.array(words.hashes[~known].view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    part.columns
                    + [
                        pa.array(np.diff(words.first)),
                        pa.array(np.diff(until)),
                        pa.ListArray.from_arrays(others, hashes),
                    ],
                    part.schema.names + [field.name for field in fields],
                )

    with shuffles_removed(spark):
        scored = written(given.mapInArrow(run, T.StructType(given.schema.fields + fields)))
    # A word that occurs once, or never, adds the log of one: it needs no row to join.
    shares = (
        scored.select("_row", F.explode("_others").alias("word"))
        .join(model.others.hint("shuffle_hash"), "word")
        .groupBy("_row")
        .agg(F.sum(F.round(F.log("seen") * LOG_STEPS).cast("long")).alias("_steps"))
    )
    total = F.col("_sum") + F.coalesce(F.col("_steps") / LOG_STEPS, F.lit(0.0))
    return (
        scored.join(shares, "_row", "left")
        .withColumn("log_likelihood", total)
        .withColumn("mean_log_likelihood", F.expr("log_likelihood / nullif(n_words, 0)"))
        .drop("_row", "_sum", "_others", "_steps")
    )


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model trained on all of them."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return score_likelihood(docs, train(docs)).drop("text")
