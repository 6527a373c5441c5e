"""Removal of repeated passages, against a plain search for every window."""

import random
import re

import numpy as np
import pytest

from countmix.llm.substring_dedup import remove_repeats, window_anchors, window_prints
from countmix.llm.words import mix
from tests.llm.rows import ODD_TEXTS, documents, prose


def brute_force(rows, width):
    """Kept words of each (doc_id, text), judging every window on the texts as given."""
    split = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in rows]
    first = {}
    for i, words in split:
        for at in range(len(words) - width + 1):
            window = tuple(words[at : at + width])
            first[window] = min(first.get(window, i), i)
    kept = {}
    for i, words in split:
        gone = set()
        for at in range(len(words) - width + 1):
            if first[tuple(words[at : at + width])] < i:
                gone.update(range(at, at + width))
        kept[i] = " ".join(word for at, word in enumerate(words) if at not in gone)
    return kept


def few_words(draw, size):
    return " ".join(draw.choice("a b c".split()) for _ in range(size))


@pytest.mark.parametrize("width", [1, 5, 13])
def test_matches_a_search_for_every_window(spark, width):
    draw = random.Random(width)
    shared = [prose(900 + i, 20) for i in range(3)]
    texts = ODD_TEXTS + [
        " ".join([prose(i, draw.randint(0, 30)), draw.choice(shared), few_words(draw, 40)])
        for i in range(25)
    ]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in remove_repeats(docs, width).collect()}
    expected = brute_force(list(enumerate(texts)), width)
    assert {i: r.kept_words for i, r in got.items()} == expected
    assert got[0].text is None and got[2].text == texts[2]
    for i, row in got.items():
        words = len((texts[i] or "").split())
        assert row.n_words - row.n_removed == len(expected[i].split())
        assert row.n_words == words


def test_repeated_ids_null_ids_and_clashing_columns(spark):
    passage = prose(1, 15)
    docs = spark.createDataFrame(
        [(None, passage, "x"), (4, passage, "y"), (4, passage, "y"), (4, passage + " end", "z")],
        "doc_id long, text string, kept_words string",
    )
    rows = remove_repeats(docs).collect()
    assert {(r.doc_id, r.n_removed) for r in rows} == {(None, 15), (4, 0)} and len(rows) == 4


def test_full_filters_change_nothing(spark):
    texts = [prose(i, 60) + " " + prose(77, 14) for i in range(12)]
    docs = documents(spark, texts)
    small = remove_repeats(docs, filter_bits=6).select("doc_id", "kept_words").collect()
    assert dict(small) == brute_force(list(enumerate(texts)), 13)


def test_empty_table_and_very_long_text(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
    text = prose(3, 150_000)
    rows = remove_repeats(documents(spark, [text, text + " tail"])).orderBy("doc_id").collect()
    assert rows[0].text == text and rows[1].kept_words == "tail"


def test_equal_windows_have_equal_anchors():
    draw = np.random.default_rng(5)
    passage = draw.integers(0, 40, 13)
    seen = set()
    for _ in range(300):
        words = np.concatenate([draw.integers(0, 40, draw.integers(0, 9)), passage,
                                draw.integers(0, 40, draw.integers(0, 9))])
        names = mix(words.astype(np.uint64))
        starts, prints, anchors = window_anchors(names, np.array([0, len(names)]), 13)
        wanted = window_prints(mix(passage.astype(np.uint64)), 13)[0]
        seen.update(anchors[prints == wanted].tolist())
    assert len(seen) == 1
