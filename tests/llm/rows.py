"""Small tables of documents that the tests build."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None, schema=SCHEMA):
    """One document for each text, with ids from 0."""
    sources = sources or ["web"] * len(texts)
    rows = [(i, t, "en", s, len(t or "")) for i, (t, s) in enumerate(zip(texts, sources))]
    return spark.createDataFrame(rows, schema)


def prose(seed, words):
    """Made-up words; texts of different seeds have next to no word in common."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=7)) for _ in range(words))


ODD_TEXTS = [None, "", "   \n\t ", "one", "same words here", "same words here", "é 漢字 \x0b𠮷 end"]
