"""Target weights of sources, and the documents that fill them."""

import pytest
from pyspark.sql import functions as F

from countmix.llm.source_mixing import mix_sources, repeat_documents
from tests.llm.rows import ODD_TEXTS, documents, prose


def fill_in_rounds(sizes, weights, total, limit):
    """Clamp what is over its limit and share the rest again, until nothing is."""
    full = {}
    while True:
        open_weight = sum(w for s, w in weights.items() if s not in full)
        left = total - sum(full.values())
        over = [
            s for s, w in weights.items()
            if s not in full and left * w / open_weight > sizes[s] * limit
        ]
        if not over:
            return {s: full.get(s, left * w / (open_weight or 1)) for s, w in weights.items()}
        full.update({s: sizes[s] * limit for s in over})


def test_targets_are_met_and_no_document_is_over_used(spark):
    sources = [["b", "a", None, "c", "é", "Z"][i * i % 6] for i in range(240)]
    docs = documents(spark, [prose(i, 5 + i % 37) for i in range(240)], sources)
    rows = mix_sources(docs).collect()
    order = sorted({s for s in sources if s}, key=lambda s: [ord(c) for c in s]) + [None]
    order = [s for s in order if s in sources]
    sizes = {s: sum(r.size for r in rows if r.source == s) for s in order}
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    targets = fill_in_rounds(sizes, weights, 1.5 * sum(sizes.values()), 2)
    for source in order:
        own = [r for r in rows if r.source == source]
        assert own[0].target == pytest.approx(targets[source])
        assert sum(r.taken for r in own) == pytest.approx(targets[source], abs=1)
        assert all(0 <= r.taken <= 2 * r.size and r.source_size == sizes[source] for r in own)
    assert sorted(rows) == sorted(mix_sources(docs.repartition(7)).collect())


def test_documents_are_repeated_as_often_as_taken(spark):
    docs = documents(spark, [prose(i, 10) for i in range(30)], ["a", "b", "c"] * 10)
    mixed = mix_sources(docs)
    words = F.size(F.split("text", " "))
    got = dict(repeat_documents(mixed).groupBy("doc_id").agg(F.sum(words)).collect())
    assert got == {r.doc_id: r.taken for r in mixed.collect() if r.taken}
    assert repeat_documents(mixed).columns == docs.columns


def test_odd_rows_and_clashing_columns(spark):
    docs = documents(spark, ODD_TEXTS).withColumn("target", F.lit("x"))
    docs = docs.union(docs)
    rows = mix_sources(docs).collect()
    assert len(rows) == 14 and all(r.taken == 0 for r in rows if not (r.text or "").strip())
    assert mix_sources(docs.limit(0)).count() == 0
    blank = mix_sources(documents(spark, ["", None])).collect()
    assert [r.taken for r in blank] == [0, 0]
