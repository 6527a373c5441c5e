"""Greedy word pieces, against a search for the longest piece at each place."""

import os

import tokenizers

from countmix.llm.token_counts import count_tokens, read_pieces
from tests.llm.rows import ODD_TEXTS, documents, prose


def longest_first(word, first, inner):
    pieces, at = 0, 0
    while at < len(word):
        known = inner if at else first
        end = next((e for e in range(len(word), at, -1) if word[at:e] in known), None)
        if end is None:
            return None
        at, pieces = end, pieces + 1
    return pieces


def expected(text, first, inner):
    counts = [longest_first(word, first, inner) for word in (text or "").split()]
    return len(counts), sum(c or 1 for c in counts), sum(c is None for c in counts)


def test_overlapping_pieces_need_popping(spark):
    first = ["a", "abcdx", "b", "é"]
    inner = ["b", "c", "cdy", "dz", "d", "bc", "x", "é"]
    words = ["abcdz", "abcdy", "abcdx", "abcd", "abcdxabc", "a", "zz", "aq", "éé", "bcdyx" * 200]
    texts = ODD_TEXTS[:6] + words + [" ".join(words * 3)]
    rows = count_tokens(documents(spark, texts), first, inner).collect()
    got = {r.doc_id: (r.n_words, r.n_tokens, r.n_unknown) for r in rows}
    assert got == {i: expected(t, set(first), set(inner)) for i, t in enumerate(texts)}


def test_agrees_with_a_word_piece_library(spark):
    first, inner = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    names = ["[UNK]", *dict.fromkeys(first), *("##" + piece for piece in inner)]
    library = tokenizers.models.WordPiece(
        {name: i for i, name in enumerate(names)}, unk_token="[UNK]", max_input_chars_per_word=10**6
    )
    tokenizer = tokenizers.Tokenizer(library)
    tokenizer.pre_tokenizer = tokenizers.pre_tokenizers.WhitespaceSplit()
    texts = [prose(i, 50) + " The quick, brown fox's 123rd jump! naïve 漢字" for i in range(20)]
    rows = count_tokens(documents(spark, texts), first, inner).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {
        i: len(tokenizer.encode(text).ids) for i, text in enumerate(texts)
    }


def test_empty_table_and_clashing_columns(spark):
    docs = documents(spark, ["a b"]).withColumnRenamed("lang", "n_tokens")
    assert count_tokens(docs, ["a"], []).first().n_tokens == 2
    assert count_tokens(docs.limit(0), ["a"], []).count() == 0
