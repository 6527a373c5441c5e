"""Pseudo-likelihood scores: proper chances, and held-out texts told from shuffled ones."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from countmix.llm.text_likelihood import NAMES, GapModel, gaps, score_likelihood, train
from countmix.llm.words import split_words
from tests.llm.rows import ODD_TEXTS, documents


def phrases(seed, count):
    """Texts in which each word largely settles the next."""
    draw = random.Random(seed)
    return " ".join(draw.choice(["red apple falls down", "old ship sails away", "we sing at night"])
                    for _ in range(count))


def shuffled(text):
    words = text.split()
    random.Random(3).shuffle(words)
    return " ".join(words)


def test_chances_of_all_words_add_up_to_one():
    model = GapModel.untrained(np.arange(NAMES))
    beside = np.repeat([[5], [NAMES], [77], [8]], NAMES, 1)
    assert abs(np.exp(model.log_chances(beside, np.arange(NAMES))).sum() - 1) < 1e-3


def test_words_beyond_a_text_do_not_count():
    both, one = (gaps(split_words(pa.array(texts))) for texts in (["a b c", "d e"], ["a b c"]))
    assert (both[0][:, :3] == one[0]).all() and (both[1][:3] == one[1]).all()


def test_held_out_text_scores_above_its_shuffled_words(spark):
    model = train(documents(spark, [phrases(i, 400) for i in range(60)]), rate=0.2)
    text = phrases(1000, 200)
    rows = score_likelihood(documents(spark, [text, shuffled(text)]), model).orderBy("doc_id").collect()
    assert rows[0].mean_log_likelihood > rows[1].mean_log_likelihood + 0.3
    assert rows[0].n_words == len(text.split())


def test_every_word_of_a_text_is_learned(spark):
    docs = documents(spark, ["red apple falls down " * 100_000])
    row = score_likelihood(docs, train(docs)).first()
    assert row.mean_log_likelihood > -0.2  # -1.4 for four words that nothing predicts


def test_words_of_one_name_have_chances_of_their_own(spark):
    words = [f"w{i}" for i in range(300)]
    names = gaps(split_words(pa.array(words)))[1].tolist()
    often, seldom = next(
        (words[names.index(name)], words[i]) for i, name in enumerate(names) if names.index(name) < i
    )
    docs = documents(spark, [often] * 12 + [seldom] * 3 + ["filler"] * 20)
    asked = documents(spark, [often, seldom, "filler filler", f"{seldom} {often}"])
    found = []
    for common in (2**20, 3, 1):  # all words at hand, some joined, all joined
        rows = score_likelihood(asked, train(docs, common=common)).orderBy("doc_id").collect()
        assert abs(rows[0].log_likelihood - rows[1].log_likelihood - np.log(12 / 3)) < 1e-4
        found.append([row.log_likelihood for row in rows])
    assert np.allclose(found[0], found[1], atol=1e-4) and np.allclose(found[0], found[2], atol=1e-4)


def test_odd_rows_and_empty_tables(spark):
    docs = documents(spark, ODD_TEXTS + ["word " * 200_000]).withColumn("n_words", F.lit("x"))
    rows = score_likelihood(docs, train(docs)).orderBy("doc_id").collect()
    assert [r.n_words for r in rows] == [0, 0, 0, 1, 3, 3, 4, 200_000]
    assert rows[0].log_likelihood == 0 and rows[0].mean_log_likelihood is None
    assert rows[4].log_likelihood == rows[5].log_likelihood < 0
    assert score_likelihood(docs.limit(0), train(docs.limit(0))).count() == 0
