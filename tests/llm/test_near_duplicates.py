"""Near-duplicate classes, against all pairs of shingle sets."""

import random

import numpy as np
from pyspark.sql import functions as F

from countmix.llm import near_duplicates
from countmix.llm.near_duplicates import dart_signatures, keep_one_of_each, near_duplicate_classes
from tests.llm.rows import ODD_TEXTS, documents, prose


def shingle_set(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts, similarity=0.8):
    names = list(range(len(texts)))
    sets = [shingle_set(text) for text in texts]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if (texts[i] or "") == (texts[j] or "") or a and len(a & b) >= similarity * len(a | b):
                low, high = sorted((names[i], names[j]))
                names = [low if name == high else name for name in names]
    return names


def test_classes_match_all_pairs(spark):
    draw = random.Random(4)
    texts = list(ODD_TEXTS)
    for family in range(12):
        base = prose(family, 150).split()
        for _ in range(draw.randint(1, 9)):
            words = list(base)
            for _ in range(draw.choice([0, 1, 2, 6, 20])):
                words[draw.randrange(150)] = prose(draw.random(), 1)
            texts.append(" ".join(words))
    rows = near_duplicate_classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(brute_force(texts)))


def test_large_group_of_near_copies(spark):
    base = prose(5, 300).split()
    texts = [" ".join(base[:i] + ["new"] + base[i + 1 :]) for i in range(300)] + [prose(6, 40)]
    docs = documents(spark, texts)
    assert {r.class_id for r in near_duplicate_classes(docs).collect()} == {0, 300}
    kept = keep_one_of_each(docs)
    assert {r.doc_id for r in kept.collect()} == {0, 300} and kept.columns == docs.columns


def test_variants_too_different_to_link_are_not_all_compared(spark, monkeypatch):
    draw = random.Random(8)
    base = prose(7, 150).split()
    texts = []
    for _ in range(400):
        words = list(base)
        for _ in range(draw.choice([1, 2, 4, 5, 6])):
            words[draw.randrange(150)] = prose(draw.random(), 1)
        texts.append(" ".join(words))
    compared = []
    merged = near_duplicates._merged

    def counted(classes, pairs, *others):
        compared.append(pairs.count())
        return merged(classes, pairs, *others)

    monkeypatch.setattr(near_duplicates, "_merged", counted)
    rows = near_duplicate_classes(documents(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in rows} == dict(enumerate(brute_force(texts)))
    assert len({r.class_id for r in rows}) > 50 and sum(compared) < 20 * len(texts)


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = documents(spark, ["same text", "same text"]).withColumn("version", F.lit(1))
    docs = docs.union(docs).union(docs.limit(1).withColumn("doc_id", F.lit(None).cast("long")))
    rows = near_duplicate_classes(docs).collect()
    assert len(rows) == 5 and {r.class_id for r in rows} == {0}
    assert keep_one_of_each(docs).count() == 1
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_different_texts_without_id_or_of_one_id_are_kept(spark):
    texts = [prose(seed, 30) for seed in range(5)]
    docs = documents(spark, texts + texts[:2])
    for same in (None, 7):
        kept = keep_one_of_each(docs.withColumn("doc_id", F.lit(same).cast("long")))
        assert sorted(row.text for row in kept.collect()) == sorted(texts)


def test_share_of_equal_darts_is_the_similarity():
    draw = np.random.default_rng(0)
    equal = []
    for _ in range(100):
        names = draw.integers(0, 2**62, 300).astype(np.uint64)
        both = np.concatenate([np.sort(names[:250]), np.sort(names[50:])])
        kept = dart_signatures(both, np.repeat([0, 1], 250), 2, 128)
        assert kept.all()
        equal.append((kept[0] == kept[1]).mean())
    assert abs(np.mean(equal) - 200 / 300) < 0.02
