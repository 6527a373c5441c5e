"""Quality scores on made-up prose and junk, judged on documents that training never saw."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from countmix.llm.quality import (
    TRAITS, count_traits, document_quality, fit_quality, score_quality, with_traits,
)
from tests.llm.rows import ODD_TEXTS, documents, prose


def junk(seed, words):
    """Made-up text of poor quality: symbols after every word, or one word over and over."""
    draw = random.Random(seed)
    if seed % 2:
        return " ".join(word + draw.choice(["###", "%%%", "&&&"]) for word in prose(seed, words).split())
    return (prose(seed, 1) + " ") * words


def test_traits_equal_a_plain_count():
    text = "Ab ab ab, | x## 12\nü ab ab longerthanothers"
    counts = count_traits(pa.array([None, text, ""]))
    assert not counts[[0, 2]].any()
    traits = dict(zip(["bytes", "words", *TRAITS], counts[1]))
    assert traits == {
        "bytes": len(text.encode()), "words": 10, "letters": 29, "capitals": 1, "digits": 2,
        "marks": 1, "symbols": 3, "breaks": 1, "repeated words": 2, "commonest word": 3,
        "repeated pairs": 0, "single marks": 1, "words that end in a symbol": 1, "short words": 9,
        "long words": 1,
    }


def test_separates_unseen_documents(spark, scratch):
    size = 600
    texts = [junk(i, 5 + i % 90) if i % 5 == 0 else prose(i, 3 + i % 200) for i in range(size)]
    rows = documents(spark, texts + ODD_TEXTS).withColumn("score", F.lit("own"))
    rows.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, int(i % 5 != 0), 0) for i in range(size)] + [(3, None, 0), (4, 1, 0), (None, 1, 0)]
    schema = "doc_id long, quality int, toxic int"
    spark.createDataFrame(labels, schema).write.parquet(f"{scratch}/labels.parquet")
    got = document_quality(spark, scratch).collect()
    assert len(got) == size + len(ODD_TEXTS)
    assert all(0 < r.score < 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got)
    unseen = [r for r in got if r.held_out and r.doc_id < size]
    right = np.mean([r.predicted == (r.doc_id % 5 != 0) for r in unseen])
    assert len(unseen) > 100 and right > 0.95


def test_keeps_other_columns_and_fits_any_table(spark):
    docs = documents(spark, ODD_TEXTS).withColumn("traits", F.lit("own")).withColumn("size", F.lit(7))
    measured = with_traits(docs)
    for labelled in (measured.limit(0), measured):  # no label at all, then one class only
        model = fit_quality(labelled.withColumn("quality", F.lit(1)))
        rows = score_quality(measured, model).collect()
        assert len(rows) == len(ODD_TEXTS)
        assert {r.size for r in rows} == {7} and all(0 <= r.score <= 1 for r in rows)
        assert len({r.score for r in rows if not (ODD_TEXTS[r.doc_id] or "").strip()}) <= 2
    assert with_traits(docs.limit(0)).count() == 0
