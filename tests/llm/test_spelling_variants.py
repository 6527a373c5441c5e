"""Spelling variants against a plain comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

from countmix.llm import spelling_variants as variants
from tests.llm.rows import documents


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_variants(counts):
    """Expected {word: (form, root, n, n_near, form_n)}."""
    found, forms = {}, {}
    for word, n in counts.items():
        near = sorted((-counts[other], other) for other in counts if one_edit(word, other))
        if near and -near[0][0] >= 5 * n:
            forms[word] = near[0][1]
        found[word] = (n, len(near))
    result = {}
    for word, (n, n_near) in found.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        result[word] = (form, root, n, n_near, counts.get(form))
    return result


def as_dict(frame):
    rows = frame.collect()
    assert len({r.word for r in rows}) == len(rows)
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows}


def made_up_words(draw, count):
    words = {"".join(draw.choices("abé", k=draw.randint(1, 9))) for _ in range(count)}
    return {word: 5 ** draw.randint(0, 6) + draw.randint(0, 2) for word in words}


def test_equals_a_comparison_of_all_pairs(spark):
    counts = made_up_words(random.Random(1), 1500)
    counts |= {"漢字漢字漢字": 7, "漢字漢字漢": 99, "𠮷𠮷𠮷": 2, "𠮷𠮷": 80}
    words = spark.createDataFrame([*counts.items(), (None, 3)], "word string, n long")
    assert as_dict(variants.spelling_variants(words)) == plain_variants(counts)


def test_large_groups_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(variants, "BLOCK_WORDS", 7)
    counts = made_up_words(random.Random(2), 600)
    words = spark.createDataFrame([*counts.items()], "word string, n long")
    assert as_dict(variants.spelling_variants(words)) == plain_variants(counts)


def test_words_of_documents(spark, scratch, monkeypatch):
    monkeypatch.setattr(variants, "PIECE_CHARS", 50)
    draw = random.Random(4)
    common = ["Wortlaut", "ÀÉÎõüß", "straße×", "WORTLAUT", "wortlauf", "kurz", "abcdefg"]
    texts = [" ".join(draw.choices(common, k=40)) + "-x_y1\n" for _ in range(400)]
    texts += [None, "", "  ", "längeres" * 30]
    frame = documents(spark, texts)
    frame.write.parquet(f"{scratch}/documents.parquet")
    counts = Counter()
    for doc_id, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(c.lower() if c.isascii() else c for c in run)
            check = zlib.crc32(f"{doc_id}:{run}".encode())
            if check % 199 == 0:
                run = run[: check % len(run)] + run[check % len(run) + 1 :]
            counts[run] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 6 and n >= 5}
    got = variants.document_spellings(spark, scratch)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert as_dict(got) == plain_variants(counts)
    assert len(counts) > 5


def test_no_words(spark):
    none = variants.corpus_words(documents(spark, [None, "", "12 34"]))
    assert none.count() == 0
    assert variants.spelling_variants(none).count() == 0
