"""Encode whole texts as the pieces of a merge-type sentencepiece model, and decode them.

Such a model merges neighbouring symbols, the best-ranked merge first, until none is left. The same
result follows from a table over a word's prefixes. The pieces of every prefix end in one certain
piece: of the pieces that match at the prefix's end, the one that goes with the last piece of what
comes before it. Two pieces go together if merging would not have joined anything across their
border. Read backwards from the last prefix, the table gives the pieces.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countmix.llm.words import slices

SPACE = "▁"
KEPT_WORDS = 150_000


class PieceEncoder:
    """Tables of one model. The model must rank merges by piece and leave texts as they are."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces, self.bytes, self.ranks = [], [0] * 256, {}
        self.output = []
        for i in range(library.get_piece_size()):
            piece = library.id_to_piece(i)  # spaces are marked there; here they stay spaces
            if library.is_byte(i):
                self.bytes[int(piece[1:-1], 16)] = i
                self.output.append(bytes([int(piece[1:-1], 16)]))
            elif library.is_control(i) or library.is_unknown(i) or library.is_unused(i):
                self.output.append(b"")
            else:
                piece = piece.replace(SPACE, " ")
                self.ranks[piece] = (-library.get_score(i), i)
                self.output.append(piece.encode())
        self.goes_with: dict[int, bool] = {}
        self.left_edge: dict[int, list[str]] = {}
        self.right_edge: dict[int, list[str]] = {}
        self.sizes: dict[int, int] = {}
        self.matches = ahocorasick.Automaton()
        for piece, (_, i) in self.ranks.items():
            symbols, self.left_edge[i], self.right_edge[i] = self._merge(piece)
            if len(symbols) == 1:
                self.matches.add_word(piece, (len(piece) - 1, i))
            self.sizes[i] = len(piece)
        self.matches.make_automaton()
        self.word = self._word_pattern()
        self.known: dict[str, bytes] = {}
        self.known_before: dict[str, bytes] = {}

    def _merge(self, text: str) -> tuple[list[str], list[str], list[str]]:
        """Merge a short text step by step: its pieces, and all symbols seen at either edge."""
        symbols = list(text)
        left, right = [symbols[0]], [symbols[-1]]
        while len(symbols) > 1:
            rank, at = min(
                (self.ranks.get(a + b, (float("inf"),))[0], i)
                for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
            )
            if rank == float("inf"):
                break
            symbols[at : at + 2] = [symbols[at] + symbols[at + 1]]
            if at == 0:
                left.append(symbols[0])
            if at == len(symbols) - 1:
                right.append(symbols[-1])
        return symbols, left, right

    def _together(self, before: int, after: int) -> bool:
        """Whether merging leaves the border between two pieces alone.

        Both pieces grow at the border in known steps. A merge across it happens if its rank is
        better than that of the next step on either side; of equal ranks the left one goes first.
        """
        a, b = self.right_edge[before], self.left_edge[after]
        i = j = 0
        never = (float("inf"), -1)
        while True:
            across = self.ranks.get(a[i] + b[j], never)[0]
            grow_a = self.ranks[a[i + 1]][0] if i + 1 < len(a) else never[0]
            grow_b = self.ranks[b[j + 1]][0] if j + 1 < len(b) else never[0]
            if across < grow_a and across <= grow_b and across != never[0]:
                return False
            if grow_a == grow_b == never[0]:
                return True
            if grow_a <= grow_b:
                i += 1
            else:
                j += 1

    def _word_pattern(self) -> re.Pattern:
        """Cut texts where no piece reaches across, so that words can be looked up.

        That is before spaces, around lone characters, which no longer piece holds, and before
        marks, which follow nothing but spaces and other marks in any piece.
        """
        if any(" " in piece.lstrip(" ") for piece in self.ranks):
            return re.compile(r"(?s).+")
        joined = {c for piece in self.ranks if len(piece) > 1 for c in piece} - {" "}
        pairs = {pair for piece in self.ranks for pair in zip(piece, piece[1:])}
        marks, before = {c for c in joined if not (c.isalpha() or c.isdecimal())}, None
        while marks != before:
            before = marks
            marks = marks - {b for a, b in pairs if a != " " and a not in marks}
        letter, mark = (re.escape("".join(sorted(x))) for x in (joined - marks, marks))
        return re.compile(rf"(?s) *[{letter}]+| *[{mark}]+[{letter}]*| +|.")

    def encode_word(self, word: str) -> list[int]:
        """Pieces of a text, from the table of last pieces of its prefixes."""
        last = [-1] * (len(word) + 1)  # the final entry, which -1 also reaches, is the empty prefix
        goes_with, sizes = self.goes_with, self.sizes
        for end, (back, piece) in self.matches.iter(word):
            if last[end] < 0:
                # Nothing stands before the text, nor does a character without a piece bind.
                before = last[end - back - 1]
                if before < 0:
                    last[end] = piece
                    continue
                pair = before << 32 | piece
                fits = goes_with.get(pair)
                if fits is None:
                    if len(goes_with) >= KEPT_WORDS:
                        goes_with.clear()
                    fits = goes_with[pair] = self._together(before, piece)
                if fits:
                    last[end] = piece
        ids, end = [], len(word) - 1
        while end >= 0:
            piece = last[end]
            if piece >= 0:
                ids.append(piece)
                end -= sizes[piece]
            else:
                ids.extend(self.bytes[b] for b in reversed(word[end].encode()))
                end -= 1
        return ids[::-1]

    def _look_up(self, word: str) -> bytes:
        """Ids of a word that is not among the latest ones, as bytes; two sets of words are kept."""
        pieces = self.known_before.get(word)
        if pieces is None:
            pieces = array("i", self.encode_word(word)).tobytes()
        if len(word) < 40:
            if len(self.known) >= KEPT_WORDS:
                self.known_before = dict(self.known)
                self.known.clear()
            self.known[word] = pieces
        return pieces

    def encode(self, text: str) -> array:
        ids = []
        if text:
            known = self.known
            for word in self.word.findall(" " + text.replace(SPACE, " ")):
                pieces = known.get(word)
                if pieces is None:
                    pieces = self._look_up(word)
                ids.append(pieces)
        return array("i", b"".join(ids))

    def decode(self, ids: Iterable[int]) -> str:
        """Text of the pieces, without the space that encoding puts in front."""
        text = b"".join([self.output[i] for i in ids]).decode("utf-8", "replace")
        return text[1:] if text[:1] == " " else text


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """The tables, made once in each Python worker."""
    return PieceEncoder(model)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """Add to documents the `ids` of their pieces and the text `decoded` from these.

    A null or empty text has no ids, and no ids give an empty text. White space of any kind comes
    back as it was, but the mark that stands for a space in pieces comes back as a space. Columns
    named like the added ones are replaced.
    """
    with open(model_file, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    given = docs.drop("ids", "decoded")
    fields = [
        T.StructField("ids", T.ArrayType(T.IntegerType())),
        T.StructField("decoded", T.StringType()),
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            for part in slices(batch, "text"):
                encoded = [encoder.encode(text or "") for text in part["text"].to_pylist()]
                until = np.cumsum([0, *map(len, encoded)]).astype(np.int32)
                ids = pa.ListArray.from_arrays(until, np.frombuffer(b"".join(encoded), np.int32))
                decoded = pa.array([encoder.decode(x) for x in encoded], pa.string())
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, ids, decoded], [*part.schema.names, "ids", "decoded"]
                )

    return given.mapInArrow(run, T.StructType(given.schema.fields + fields))


def ids_digest(ids: str) -> Column:
    """Digest of ids written in decimal and joined by commas."""
    return F.sha2(F.concat_ws(",", F.col(ids).cast("array<string>")), 256)


def encoding_digest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of pieces, and digests of the ids and of the decoded text, for every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_documents(docs, model_file).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_digest("ids").alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
