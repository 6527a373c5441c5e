"""Score texts for toxicity with a weighted finite-state grammar of clauses.

A list of terms marks insults and threats. Each clause that holds one is rewritten as a string of
word classes (insult, threat, target, negation, speech, other), and a chain of patterns over these
classes reads it: someone's words reported, an insult denied, an insult aimed at someone, or a plain
one. Each reading multiplies the weight of its terms, so that a score rests on clauses, not on single
words. Which terms insult, and how much their weights tell, is learned from labelled texts.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Words that mark the parts of a clause in English, German, French and Spanish.
INSULTS = """idiot moron stupid scum trash loser clown pathetic worthless disgusting dumbass bastard
    blöd dumm abschaum stupide crétin ordure estúpido imbécil basura""".split()
THREATS = """kill hurt beat destroy töten umbringen schlagen tuer frapper détruire matar golpear
    destruir""".split()
TARGETS = """you your he she they him her them du dich ihr euch er sie tu toi vous il elle ils tú
    usted ustedes él ella ellos""".split()
NEGATIONS = "not no never isn't aren't nicht kein keine nie ne pas jamais nunca jamás".split()
SPEECH = """said says called wrote claimed sagte schrieb nannte dit écrit appelé dijo escribió
    llamó""".split()

CLAUSE_END = re.compile(r"[.!?;:\n]+")
WORD = re.compile(r"[^\W_]+(?:['’][^\W_]+)*")
#: Readings of a clause in the order in which they are tried; I insult, H threat, Y target,
#: N negation, S speech, o any other word.
READINGS = {
    "reported": re.compile(r"S[oYN]{0,8}[IH]"),
    "denied": re.compile(r"No{0,3}[IH]"),
    "aimed": re.compile(r"Yo{0,4}[IH]|[IH]o{0,2}Y"),
    "plain": re.compile(r"[IH]"),
}
#: What a term counts under each reading. These are given, not learned: few labelled texts aim, deny or
#: report an insult, and learning from them can turn the order around.
FACTORS = {"reported": 0.25, "denied": 0.25, "aimed": 1.5, "plain": 1.0}
STEMS = range(4, 9)


@dataclass
class ToxicityModel:
    """Weights of the terms, and of a constant and the features that the grammar gives.

    terms: a whole word, or a stem with a final `*`, and its weight. Without training, the listed
    words count and any of them makes a text toxic.
    """

    terms: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS + THREATS, 3.0))
    weights: np.ndarray = field(default_factory=lambda: np.array([-2.0, 2.0, 0.0, 0.5]))

    def __post_init__(self):
        self._finder = ahocorasick.Automaton()
        for term in self.terms:
            self._finder.add_word(term.rstrip("*"), len(term.rstrip("*")))
        self._finder.make_automaton()
        self._classes = {w: c for c, words in zip("SNY", (SPEECH, NEGATIONS, TARGETS)) for w in words}

    def _hits(self, text: str) -> Iterator[int]:
        """Where words begin like a term; the word's weight then tells whether it is one."""
        for last, size in self._finder.iter(text):
            start = last - size + 1
            if start == 0 or not text[start - 1].isalnum():
                yield start

    def _weight(self, word: str) -> float:
        if word in self.terms:
            return self.terms[word]
        stems = (self.terms.get(word[:size] + "*") for size in reversed(STEMS) if size <= len(word))
        return next((weight for weight in stems if weight is not None), 0.0)

    def readings(self, text: str) -> tuple[dict[str, float], float]:
        """Sum of the terms' weights under each reading, and the most that a single match counts."""
        text = text.lower()
        sums = dict.fromkeys(READINGS, 0.0)
        highest, done = 0.0, 0
        for start in self._hits(text):
            if start < done:
                continue
            ends = [m.end() for m in CLAUSE_END.finditer(text, done, start)]
            begin = ends[-1] if ends else done
            end = CLAUSE_END.search(text, start)
            done = end.end() if end else len(text)
            words = WORD.findall(text, begin, done)
            weights = [self._weight(word) for word in words]
            classes = "".join(
                ("H" if word in THREATS else "I") if weight else self._classes.get(word, "o")
                for word, weight in zip(words, weights)
            )
            for reading, pattern in READINGS.items():
                for match in pattern.finditer(classes):
                    weight = sum(weights[match.start() : match.end()])
                    sums[reading] += weight
                    highest = max(highest, FACTORS[reading] * weight)
                classes = pattern.sub(lambda m: "_" * len(m[0]), classes)
        return sums, highest

    def features(self, text: str) -> list[float]:
        """What all matches count, as a sum and for each hundred words, and the most that one does."""
        sums, highest = self.readings(text)
        total = sum(FACTORS[reading] * weight for reading, weight in sums.items())
        size = max(1.0, len(text) / 600)  # about a hundred words
        return [math.log1p(total), math.log1p(total / size), highest]

    def score(self, texts: list[str]) -> np.ndarray:
        """Chance that each text is toxic."""
        rows = np.array([[1.0, *self.features(text)] for text in texts]).reshape(len(texts), -1)
        return 1 / (1 + np.exp(-np.clip(rows @ self.weights, -30, 30))) if texts else np.zeros(0)


def learn_terms(texts: list[str], toxic: np.ndarray) -> dict[str, float]:
    """Words and stems that set toxic texts apart, weighted by the log of how much more often.

    Near copies of a text would make any of its words look telling, so one of each is counted.
    """
    counts, seen = {True: Counter(), False: Counter()}, set()
    sizes = Counter()
    for text, label in zip(texts, toxic):
        words = WORD.findall(text.lower())
        runs = (zlib.crc32(" ".join(words[i : i + 4]).encode()) for i in range(max(1, len(words) - 3)))
        if (key := min(runs)) in seen:
            continue
        seen.add(key)
        sizes[bool(label)] += 1
        distinct = set(words)
        stems = {w[:n] + "*" for w in distinct for n in STEMS if n < len(w)}
        counts[bool(label)].update(distinct | stems)
    share = sizes[True] / max(1, sum(sizes.values()))
    terms = {}
    for term, hits in counts[True].items():
        total = hits + counts[False][term]
        surprise = (hits - total * share) / math.sqrt(total * share * (1 - share) + 1e-9)
        ratio = (hits + 0.5) / (sizes[True] + 1) * (sizes[False] + 1) / (counts[False][term] + 0.5)
        if hits >= max(5, 0.01 * sizes[True]) and surprise > 6 and ratio > 4:
            terms[term] = math.log(ratio)
    return terms


def fit(texts: list[str], toxic: np.ndarray, rounds: int = 50) -> ToxicityModel:
    """Learn the terms from all labelled texts, and how much each reading counts.

    For the latter, either half of the texts is read with terms learned from the other half, as
    terms always look telling in the texts that they come from.
    """
    toxic = np.asarray(toxic, bool)
    if toxic.all() or not toxic.any():
        return ToxicityModel()
    listed = dict.fromkeys(INSULTS + THREATS, 1.0)
    rows = np.ones((len(texts), len(ToxicityModel().weights)))
    for half, other in ((0, 1), (1, 0)):
        reader = ToxicityModel(terms={**listed, **learn_terms(texts[other::2], toxic[other::2])})
        for i in range(half, len(texts), 2):
            rows[i, 1:] = reader.features(texts[i])
    labels = toxic.astype(float)
    model = ToxicityModel(terms={**listed, **learn_terms(texts, toxic)})
    weights, ridge = np.zeros(rows.shape[1]), np.eye(rows.shape[1])
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (labels - chance) - ridge @ weights
        bend = (rows * (chance * (1 - chance))[:, None]).T @ rows + ridge
        weights = weights + np.linalg.solve(bend, slope)
    model.weights = weights
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 from 0.5 on) to documents, by their whole text.

    A null text scores like an empty one. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in texts:
            yield pd.Series(shared.value.score(part.fillna("").tolist()))

    scored = docs.drop("score", "predicted").withColumn("score", score("text"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> ToxicityModel:
    """Fit a model on at most `sample_rows` labelled documents, drawn by a hash of their id.

    An id that several documents share stands for its least text, so that the driver receives one row
    for each label, however often an id is repeated.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .select("doc_id", "toxic")
        .orderBy(F.xxhash64("doc_id"), "toxic")
        .limit(sample_rows)
    )
    rows = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .toPandas()
        .sort_values(["doc_id", "text"])
        .sample(frac=1, random_state=5)
    )
    return fit(rows["text"].tolist(), rows["toxic"].to_numpy() == 1)


def is_held_out() -> Column:
    """Whether a document is kept from training, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast(T.StringType())) % 5 == 0


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").where(~is_held_out())
    model = train_toxicity(docs, labels)
    return score_toxicity(docs, model).select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )
