"""Winnowed fingerprints, against a plain version, and the order of documents."""

import random

from pyspark.sql import functions as F

from countmix.llm.fingerprints import POSITION_BITS, beside_next, hashes, in_id_ranges, winnow
from tests.llm.rows import ODD_TEXTS, documents, prose

TOP = (1 << POSITION_BITS) - 1


def places(prints):
    return [TOP - (p & TOP) for p in prints]


def test_keeps_the_rightmost_least_hash_of_every_window(spark):
    draw = random.Random(1)
    texts = [" ".join(draw.choice("a b c d".split()) for _ in range(n)) for n in range(60)]
    rows = winnow(documents(spark, texts), "text", "prints").collect()
    # The hash at each place, from texts of four words.
    grams = sorted({" ".join(t.split()[i : i + 4]) for t in texts for i in range(len(t.split()) - 3)})
    found = winnow(documents(spark, grams), "text", "prints").collect()
    value = {r.text: r.prints[0] >> POSITION_BITS for r in found}
    for row in rows[4:]:
        words = row.text.split()
        row_hashes = [value[" ".join(words[i : i + 4])] for i in range(len(words) - 3)]
        expected = []
        for begin in range(max(1, len(row_hashes) - 7)):
            window = row_hashes[begin : begin + 8]
            at = begin + max(i for i, h in enumerate(window) if h == min(window))
            if at not in expected:
                expected.append(at)
        assert places(row.prints) == expected
        assert [p >> POSITION_BITS for p in row.prints] == [row_hashes[i] for i in expected]


def test_shared_run_of_eleven_words_shares_a_hash(spark):
    run = prose(0, 11)
    texts = [f"{prose(2 * i + 1, i)} {run} {prose(2 * i + 2, 30 - i)}" for i in range(30)]
    rows = winnow(documents(spark, texts), "text", "prints").select(hashes("prints")).collect()
    assert set.intersection(*(set(row[0]) for row in rows))


def test_odd_texts(spark):
    docs = documents(spark, ODD_TEXTS + [prose(1, 100_000)])
    prints = [r.prints for r in winnow(docs, "text", "prints").orderBy("doc_id").collect()]
    assert prints[0] == prints[1] == prints[2] and prints[4] == prints[5] != prints[0]
    assert len(prints[7]) > 20_000
    assert winnow(docs.limit(0), "text", "prints").count() == 0


def test_every_document_meets_the_next_one(spark):
    ids = random.Random(2).sample(range(-500, 10_000), 300)
    docs = spark.createDataFrame([(i,) for i in ids], "doc_id long").repartition(7)
    for ranges in (1, 5, 64):
        rows = beside_next(in_id_ranges(docs, ranges), ["doc_id"]).collect()
        order = sorted(ids, reverse=True)
        assert {r.doc_id: r.next.doc_id for r in rows} == dict(zip(order, order[1:] + order[:1]))
    one = beside_next(in_id_ranges(docs.limit(1)), ["doc_id"]).first()
    assert one.next.doc_id == one.doc_id
    assert beside_next(in_id_ranges(docs.where(F.lit(False))), ["doc_id"]).count() == 0
