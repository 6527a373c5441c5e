"""Piece encoding, against the sentencepiece library."""

import os
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F

from countmix.llm.piece_encoding import PieceEncoder, encode_documents
from tests.llm.rows import ODD_TEXTS, documents, prose


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_same_ids_and_texts_as_the_library(model_file):
    library = sentencepiece.SentencePieceProcessor(model_file=model_file)
    with open(model_file, "rb") as file:
        encoder = PieceEncoder(file.read())
    draw = random.Random(2)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(300, 32000)]
    texts = ["", " ", "\n", "▁a▁▁b", "<s> </s> <0x41>", "\x00", "🏳️‍🌈 é", "x" * 3000]
    texts += ["".join(draw.choices("ab ehntrios▁\n1.,éß漢", k=40)) for _ in range(2000)]
    texts += ["".join(draw.choices(pieces, k=draw.randint(1, 12))) for _ in range(5000)]
    for text in texts:
        ids = library.encode(text)
        assert list(encoder.encode(text)) == ids, text
        assert encoder.decode(ids) == library.decode(ids)


def test_round_trip_in_documents(spark, model_file):
    texts = ODD_TEXTS + [prose(1, 50_000)]
    docs = documents(spark, texts).withColumn("ids", F.lit("x"))
    rows = encode_documents(docs.union(docs), model_file).collect()
    assert len(rows) == 2 * len(texts)
    assert all(r.decoded == (r.text or "") for r in rows)
    assert all((r.ids == []) == (not r.text) for r in rows)
    assert encode_documents(docs.limit(0), model_file).count() == 0
