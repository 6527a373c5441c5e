"""Every table of results derived from whole documents, column by column, on small tables."""

from __future__ import annotations

import os
import random
import re
import zlib
from hashlib import sha256

import pytest
import sentencepiece

from countmix.llm import (
    fingerprints, piece_encoding, source_mixing, substring_dedup, toxicity, vector_search,
)
from tests.llm.rows import ODD_TEXTS, documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def digest(text):
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def corpus():
    """Texts by id; a passage of 20 words comes back in several, at odd places."""
    passage = prose(900, 20)
    texts = [prose(i, 15 + i) for i in range(30)]
    texts += [passage, f"{prose(50, 9)}\t{passage}\n{prose(51, 9)}", passage + " " + passage, texts[3]]
    return texts + ODD_TEXTS


@pytest.fixture(scope="module")
def folder(spark, corpus, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("run"))
    sources = [["b", "a", None, "c"][i % 4] for i in range(len(corpus))]
    documents(spark, corpus, sources).write.parquet(f"{path}/documents.parquet")
    return path


def test_repeat_removal(spark, corpus, folder):
    words = [WORD.findall(text or "") for text in corpus]
    first = {}
    for i, found in enumerate(words):
        for at in range(len(found) - 12):
            first.setdefault(tuple(found[at : at + 13]), i)
    want = set()
    for i, found in enumerate(words):
        gone = {
            at + j for at in range(len(found) - 12) for j in range(13)
            if first[tuple(found[at : at + 13])] < i
        }
        kept = " ".join(word for at, word in enumerate(found) if at not in gone)
        want.add((i, len(found), len(gone), digest(kept)))
    assert {tuple(r) for r in substring_dedup.repeat_removal_digest(spark, folder).collect()} == want
    assert sum(removed for _, _, removed, _ in want) > 60


def test_copies_of_a_row_share_their_places(spark):
    docs = documents(spark, [prose(1, 40), prose(1, 40)])
    copies = docs.where("doc_id = 0").union(docs.where("doc_id = 1").selectExpr("null", "text", "lang", "source", "n_chars"))
    for _ in range(9):
        copies = copies.union(copies)
    rows = substring_dedup.remove_repeats(copies.coalesce(4)).groupBy("doc_id", "n_removed").count()
    assert {tuple(r) for r in rows.collect()} == {(0, 0, 512), (None, 40, 512)}


def test_piece_encoding(spark, corpus, folder):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    want = set()
    for i, text in enumerate(corpus):
        ids = library.encode(text or "")
        want.add((i, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids))))
    assert {tuple(r) for r in piece_encoding.encoding_digest(spark, folder).collect()} == want


def test_source_mix(spark, corpus, folder):
    rows = source_mixing.source_mix(spark, folder).collect()
    sizes = {i: len(WORD.findall(text or "")) for i, text in enumerate(corpus)}
    assert {r.doc_id: r["size"] for r in rows} == sizes
    totals, targets, taken = {}, {}, {}
    for r in rows:
        source = ["b", "a", None, "c"][r.doc_id % 4]
        totals[source] = totals.get(source, 0) + r["size"]
        taken[source] = taken.get(source, 0) + r.taken
        targets.setdefault(source, set()).add((r.source_size, r.target))
        assert 0 <= r.taken <= 2 * r["size"]
    left, weights, want = 1.5 * sum(totals.values()), {"a": 5, "b": 2, "c": 1, None: 5}, {}
    while full := [s for s in weights if left * weights[s] / sum(weights.values()) > 2 * totals[s]]:
        for source in full:
            want[source] = 2 * totals[source]
            weights.pop(source)
        left = 1.5 * sum(totals.values()) - sum(want.values())
    want |= {s: left * weight / sum(weights.values()) for s, weight in weights.items()}
    for source, target in want.items():
        assert list(targets[source]) == [(totals[source], pytest.approx(target))]
        assert abs(taken[source] - target) <= 1


def test_edited_fingerprints(spark, corpus, folder):
    rows = {r.doc_id: r for r in fingerprints.edited_fingerprints(spark, folder).collect()}
    assert len(rows) == len(corpus)
    texts = [text or "" for text in corpus]
    by_text = {}
    for i, text in enumerate(texts):
        after = texts[i - 1]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + after[:cut]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), digest(edited))
        assert 0 <= rows[i].near_edited <= 1 and 0 <= rows[i].near_next <= 1
        by_text.setdefault(text, set()).add(rows[i].fingerprint)
        by_text.setdefault(edited, set()).add(rows[i].edited_fingerprint)
    assert all(len(prints) == 1 for prints in by_text.values())


def test_nearest_embeddings(spark, scratch):
    draw = random.Random(2)
    rows = [(i, [draw.choice([-0.5, -0.01, 0.0, 0.3, 0.99]) for _ in range(4)]) for i in range(90)]
    odd = [(100, None), (120, [1.0, None, 1.0, 1.0]), (140, [float("nan")] * 4), (160, [float("inf")] * 4)]
    spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").write.parquet(f"{scratch}/embeddings.parquet")
    steps = {i: [int(64 * x // 1) for x in vector] for i, vector in rows}
    want = set()
    for query in range(0, 90, 20):
        scores = sorted((-sum(x * y for x, y in zip(steps[query], steps[i])), i) for i in steps if i != query)
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:20], 1)}
    got = vector_search.nearest_embeddings(spark, scratch).select("query_id", "rank", "vec_id", "score")
    assert {tuple(r) for r in got.collect()} == want


def test_document_toxicity(spark, corpus, folder):
    labels = [(i, int(i % 7 == 0)) for i in range(len(corpus))]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    rows = toxicity.document_toxicity(spark, folder).collect()
    assert {r.doc_id: r.held_out for r in rows} == {
        i: zlib.crc32(str(i).encode()) % 5 == 0 for i in range(len(corpus))
    }
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
