"""Toxicity scores of made-up texts with known insults."""

import random

import numpy as np
from pyspark.sql import functions as F

from countmix.llm import toxicity
from countmix.llm.toxicity import ToxicityModel, fit, score_toxicity, train_toxicity
from tests.llm.rows import ODD_TEXTS, documents, prose


def made_up_texts(seed, count):
    """Texts with labels: toxic ones hold words with the stem `grobb`, unknown to the word lists."""
    draw = random.Random(seed)
    texts, toxic = [], []
    for i in range(count):
        words = prose(seed * 10_000 + i, draw.randint(8, 80)).split()
        toxic.append(draw.random() < 0.3)
        if toxic[-1]:
            for _ in range(draw.randint(1, 4)):
                words.insert(draw.randrange(len(words)), "Grobb" + draw.choice(["el", "a", "ix"]))
        texts.append(" ".join(words) + ".")
    return texts, np.array(toxic)


def test_learned_words_tell_held_out_texts_apart():
    model = fit(*made_up_texts(1, 400))
    texts, toxic = made_up_texts(2, 300)
    scores = model.score(texts)
    assert ((scores >= 0.5) == toxic).mean() > 0.97
    assert scores[toxic].min() > np.median(scores[~toxic])


def test_clauses_are_read_by_their_parts():
    model = ToxicityModel()
    readings = {
        "You are an idiot": "aimed",
        "What an idiot": "plain",
        "They are not an idiot": "denied",
        "She said you are an idiot": "reported",
    }
    for text, reading in readings.items():
        sums, _ = model.readings(f"All is well. {text}. Good day")
        assert [name for name, value in sums.items() if value] == [reading], text
    assert not any(model.features("Idiotic stupidity, trashcan"))


def test_a_trained_model_weighs_clauses():
    texts, toxic = made_up_texts(1, 400)
    model = fit(texts, toxic)
    aimed, plain, denied, reported = model.score(
        ["They are an idiot", "What an idiot", "They are not an idiot", "She said they are an idiot"]
    )
    assert aimed >= plain > denied + 0.1 and plain > reported + 0.1
    assert model.score(["You grobbel", "You are not grobbel"]).tolist() == sorted(
        model.score(["You grobbel", "You are not grobbel"]), reverse=True
    )


def test_repeated_ids_add_no_rows_to_the_sample(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit", lambda texts, toxic: (texts, toxic.tolist()))
    docs = documents(spark, [f"text {i:03}" for i in range(500)]).withColumn(
        "doc_id", F.when(F.col("doc_id") < 400, 0).otherwise(F.col("doc_id"))
    )
    labels = spark.createDataFrame([(0, 1), (450, 0)], "doc_id long, toxic int")
    texts, toxic = train_toxicity(docs, labels)
    assert sorted(zip(texts, toxic)) == [("text 000", True), ("text 450", False)]


def test_odd_rows_and_labels_of_one_kind(spark):
    texts = ODD_TEXTS + ["you idiot " * 30_000]
    docs = documents(spark, texts).withColumn("score", F.lit("x"))
    labels = spark.createDataFrame([(1, 0), (None, 1), (2, None)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    rows = score_toxicity(docs.union(docs), model).collect()
    assert len(rows) == 2 * len(texts)
    assert all(0 <= r.score <= 1 and r.predicted == (r.doc_id == len(texts) - 1) for r in rows)
    assert score_toxicity(docs.limit(0), train_toxicity(docs, labels.limit(0))).count() == 0
