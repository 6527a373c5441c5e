"""Count the word pieces of whole texts without making them.

Greedy tokenizing takes the longest piece of the vocabulary that starts a word, then the longest
inner piece at each place after it. A trie of all pieces, with a failure link for each node, finds
the same cuts in one pass: where a letter leads nowhere, the pieces that are settled by then are
popped and the rest is taken up at the node that the link names. Only how many were popped matters
here, so links are resolved beforehand into one table of next nodes and one of counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from countmix.llm.words import slices, split_words

ADDED = ("n_words", "n_tokens", "n_unknown")
FIRST, INNER, STUCK = 0, 1, 2
LONG_WORD = 256


class PieceCounter:
    """Tables of the automaton for the pieces that start words and those that follow.

    next, popped: by node and byte, the next node and the pieces popped on the way; ending: pieces
    popped at a word's end, or -1 where the word has no cut.
    """

    def __init__(self, first: tuple[str, ...], inner: tuple[str, ...]):
        children: list[dict[int, int]] = [{}, {}, {}]
        whole = [False, False, False]
        for root, pieces in ((FIRST, first), (INNER, inner)):
            for piece in pieces:
                node = root
                for byte in piece.encode():
                    if byte not in children[node]:
                        children[node][byte] = len(children)
                        children.append({})
                        whole.append(False)
                    node = children[node][byte]
                whole[node] = True
        self.next = np.full((len(children), 256), STUCK, np.int32)
        self.popped = np.zeros((len(children), 256), np.uint8)
        self.ending = np.full(len(children), -1, np.int64)
        self.ending[[FIRST, INNER]] = 0
        # Where a node fails to, and the pieces popped then. The links of a node lead to shorter
        # strings, whose rows are complete when its own is made.
        fails = {FIRST: (STUCK, 0), INNER: (STUCK, 0)}
        level = [FIRST, INNER]
        while level:
            below = []
            for node in level:
                fail, pops = fails.pop(node)
                if fail != STUCK:
                    self.next[node] = self.next[fail]
                    self.popped[node] = self.popped[fail] + np.uint8(pops)
                    if self.ending[fail] >= 0:
                        self.ending[node] = self.ending[fail] + pops
                for byte, child in children[node].items():
                    if whole[child]:
                        fails[child] = (INNER, 1)
                    else:
                        fails[child] = (int(self.next[node, byte]), int(self.popped[node, byte]))
                    below.append(child)
                for byte, child in children[node].items():
                    self.next[node, byte] = child
                    self.popped[node, byte] = 0
            level = below

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of each word, given as ranges of UTF-8 bytes; -1 for a word that can't be cut."""
        sizes = ends - starts
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        long = int(np.searchsorted(-sizes, -LONG_WORD))
        node = np.zeros(len(starts), np.int64)
        total = np.zeros(len(starts), np.int64)
        for i in range(long):
            node[i], total[i] = self._walk(data[starts[i] : starts[i] + sizes[i]].tobytes())
        reach = np.searchsorted(-sizes, -np.arange(LONG_WORD))
        for step in range(int(sizes[long]) if long < len(sizes) else 0):
            active = slice(long, int(reach[step]))
            byte = data[starts[active] + step]
            total[active] += self.popped[node[active], byte]
            node[active] = self.next[node[active], byte]
        counts = np.empty(len(starts), np.int64)
        counts[order] = np.where(self.ending[node] < 0, -1, total + self.ending[node])
        return counts

    def _walk(self, word: bytes) -> tuple[int, int]:
        node, total = FIRST, 0
        for byte in word:
            total += int(self.popped[node, byte])
            node = int(self.next[node, byte])
            if node == STUCK:
                break
        return node, total


@lru_cache(maxsize=1)
def _counter(first: tuple[str, ...], inner: tuple[str, ...]) -> PieceCounter:
    """The tables, made once in each Python worker."""
    return PieceCounter(first, inner)


def count_tokens(docs: DataFrame, first: list[str], inner: list[str]) -> DataFrame:
    """Add n_words, n_tokens and n_unknown to documents, for greedy longest-match word pieces.

    `first` holds the pieces that may start a word, `inner` those that may follow. Words are split
    at white space. A word that can't be cut into pieces is one unknown token, whatever its length.
    A null or empty text has none. Columns named like the added ones are replaced.
    """
    pieces = docs.sparkSession.sparkContext.broadcast((tuple(first), tuple(inner)))
    given = docs.drop(*ADDED)
    fields = given.schema.fields + [T.StructField(name, T.LongType()) for name in ADDED]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(*pieces.value)
        for batch in batches:
            for part in slices(batch, "text"):
                words = split_words(part["text"])
                _, at, which = np.unique(words.hashes, return_index=True, return_inverse=True)
                counts = counter.count(words.data, words.starts[at], words.ends[at])[which]
                until = np.concatenate([[0], np.cumsum(np.abs(counts))])[words.first]
                unknown = np.concatenate([[0], np.cumsum(counts < 0)])[words.first]
                added = [np.diff(words.first), np.diff(until), np.diff(unknown)]
                yield pa.RecordBatch.from_arrays(
                    part.columns + [pa.array(x, pa.int64()) for x in added],
                    part.schema.names + list(ADDED),
                )

    return given.mapInArrow(run, T.StructType(fields))


def read_pieces(model_file: str) -> tuple[list[str], list[str]]:
    """Pieces of a sentencepiece model that start a word, and those that follow."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    pieces = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i))
    ]
    mark = "▁"
    first = [piece[1:] for piece in pieces if piece[0] == mark and piece.strip(mark)]
    return first, [piece for piece in pieces if mark not in piece]


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words, word pieces and unknown words of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(
        docs, *read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    ).drop("text")
