"""Groups the spellings of a corpus: rare words that are one edit away from a much commoner one.

Words are compared in dense tiles. The words of a tile stand in two matrices of code points, one
aligned to the left and one to the right, so that whole columns give the common prefix and suffix of
every pair. Two words are one edit apart exactly if these reach the longer one's length less one.
Only words that share two thirds of their letters meet in a tile.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countmix.llm.tables import written

LETTERS = "A-Za-zÀ-ÿ"
_RUN, _BREAK = re.compile(f"[{LETTERS}]+"), re.compile(f"[^{LETTERS}]")
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
PIECE_CHARS = 1 << 20
FLUSH_WORDS = 1 << 17

#: Words of one tile's side at most, small groups of a task sharing a tile up to `SHARED_ROWS`.
BLOCK_WORDS = 2048
SHARED_ROWS = 96
TASK_ROWS = 1 << 15


def _runs(text: str) -> Iterator[list[str]]:
    """Runs of letters with A to Z in lower case, for a long text in several lists."""
    begin = 0
    while begin < len(text):
        end = _BREAK.search(text, begin + PIECE_CHARS)
        end = end.start() if end else len(text)
        yield _RUN.findall(text[begin:end].encode().translate(_LOWER).decode())
        begin = end


def corpus_words(docs: DataFrame, least_length: int = 6, slip_every: int = 199) -> DataFrame:
    """`word` and its occurrences `n` over the whole texts of `docs` (`doc_id`, `text`).

    A word is a longest run of the letters A to Z and U+00C0 to U+00FF, with A to Z in lower case. To
    give the corpus slips of the pen whose true spelling is known, one letter is left out of a word
    in about one of `slip_every` documents that have it, chosen by a checksum of id and word. Words
    of fewer than `least_length` letters don't count. A null text has no words, a null id reads as
    an empty one; a repeated row counts as often as it occurs.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[str] = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                name, here = doc_id.as_py(), Counter()
                for runs in _runs(text.as_py() or ""):
                    here.update(runs)
                start = zlib.crc32(f"{'' if name is None else name}:".encode())
                for word, n in here.items():
                    if len(word) >= least_length:
                        check = zlib.crc32(word.encode(), start)
                        if check % slip_every == 0:
                            at = check % len(word)
                            word = word[:at] + word[at + 1 :]
                            if len(word) < least_length:
                                continue
                        found[word] += n
                if len(found) > FLUSH_WORDS:
                    yield _counts(found)
                    found.clear()
        yield _counts(found)

    words = docs.select("doc_id", "text").mapInArrow(count, "word string, n long")
    return words.groupBy("word").agg(F.sum("n").alias("n"))


def _counts(found: Counter[str]) -> pa.RecordBatch:
    words, counts = pa.array(found.keys(), pa.string()), pa.array(found.values(), pa.int64())
    return pa.RecordBatch.from_arrays([words, counts], ["word", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """For each word (`word`, `n`; distinct) that has near words: how many, and the commonest.

    Near words differ by one inserted, deleted or replaced code point, U+0000 aside. Returns word, n_near, best and
    best_n; of equally common ones the first in code-point order is the best. Words without a near
    word are not returned.

    For a pair whose shorter word has m letters, the edit falls into the first, the middle or the last
    third of it, and the other two thirds are equal. So each word joins three groups for m, its
    length, and three for the length below. A group of more than `BLOCK_WORDS` words is cut into
    blocks, and each two of them meet in a task, so that no group is ever one task's work alone.
    """
    length = F.length("word")
    third = F.floor(F.col("m") / 3).cast("int")
    front = F.substring("word", F.lit(1), F.col("a"))
    shared = [
        F.substring("word", F.lit(1), F.col("b")),
        F.concat(front, F.lit(" "), F.expr("right(word, m - b)")),
        F.expr("right(word, m - a)"),
    ]
    keyed = (
        words.select("word", "n", F.explode(F.array(length, length - 1)).alias("m"))
        .where("m > 0")
        .withColumn("a", third)
        .withColumn("b", F.col("m") - third)
        .select("word", "n", "m", F.posexplode(F.array(*shared)).alias("kind", "part"))
        .withColumn("part", F.xxhash64("part"))
    )
    group = ["m", "kind", "part"]
    large = (
        keyed.groupBy(*group)
        .agg(F.count("*").alias("size"))
        .where(F.col("size") > BLOCK_WORDS)
        .select(*group, F.ceil(F.col("size") / BLOCK_WORDS).cast("int").alias("blocks"))
    )
    meetings = (
        keyed.join(large, group, "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
    )
    tasks = max(1, 6 * words.count() // TASK_ROWS)
    found = (
        meetings.withColumn("task", F.pmod(F.xxhash64(*group, "low", "high"), F.lit(tasks)))
        .select("task", *group, "low", "high", "block", "word", "n")
        .groupBy("task")
        .applyInArrow(_compare_groups, "word string, n_near long, best string, best_n long")
    )
    return (
        found.groupBy("word")
        .agg(
            F.sum("n_near").alias("n_near"),
            F.min(F.struct((-F.col("best_n")).alias("k"), "best")).alias("first"),
        )
        .select("word", "n_near", "first.best", (-F.col("first.k")).alias("best_n"))
    )


def _compare_groups(rows: pa.Table) -> pa.Table:
    """Compare the words of some groups, small ones of a kind together in one tile."""
    keys = ["m", "kind", "part", "low", "high"]
    rows = rows.sort_by([(key, "ascending") for key in keys])
    columns = np.stack([rows[key].to_numpy() for key in keys])
    words = np.array(rows["word"].to_pylist(), object)
    counts, blocks = rows["n"].to_numpy(), rows["block"].to_numpy()
    starts = np.append(True, (columns[:, 1:] != columns[:, :-1]).any(0)).nonzero()[0]
    sort, shared = columns[:2, starts], columns[4, starts] == 0
    # A tile ends where the next group is of another sort, or part of a group cut into blocks.
    ends = np.append((sort[:, 1:] != sort[:, :-1]).any(0) | ~(shared[1:] & shared[:-1]), True)
    found: list[tuple[np.ndarray, ...]] = []
    begin = 0
    for first, end, full in zip(starts, np.append(starts[1:], len(words)), ends):
        if full or end - begin >= SHARED_ROWS:
            if end - begin > 1:
                m, kind, _, low, high = columns[:, first]
                apart = blocks[begin:end] if low != high else None
                found.append(_compare(words[begin:end], counts[begin:end], int(m), int(kind), apart))
            begin = end
    names = ("word", "n_near", "best", "best_n")
    types = (pa.string(), pa.int64(), pa.string(), pa.int64())
    return pa.table(
        {
            name: pa.array(np.concatenate([part[i] for part in found]) if found else [], kind)
            for i, (name, kind) in enumerate(zip(names, types))
        }
    )


def _common(points: np.ndarray) -> np.ndarray:
    """How many leading columns each two rows share; zeros, the padding, are never shared."""
    against = np.where(points == 0, np.uint32(0xFFFFFFFF), points)
    shared = np.zeros((len(points), len(points)), np.int16)
    alive = np.ones(shared.shape, bool)
    for column, other in zip(points.T, against.T):
        alive &= column[:, None] == other
        if not alive.any():
            break
        shared += alive
    return shared


def one_edit_apart(words: np.ndarray, m: int, kind: int) -> np.ndarray:
    """Which pairs of words, the shorter of m letters, are one edit apart, found in this kind of group.

    Each such pair counts in one kind only: 0 if two thirds at the front are equal, else 1 if the
    first and the last third are, else 2.
    """
    sizes = np.array([len(word) for word in words])
    width = int(sizes.max())
    left = np.array(words, f"<U{width}").view(np.uint32).reshape(len(words), width)
    right = np.array([word[::-1] for word in words], f"<U{width}").view(np.uint32)
    prefix, suffix = _common(left), _common(right.reshape(len(words), width))
    longer = np.maximum(sizes[:, None], sizes)
    near = (prefix + suffix >= longer - 1) & (np.minimum(sizes[:, None], sizes) == m)
    np.fill_diagonal(near, False)
    a, b = m // 3, m - m // 3
    if kind == 0:
        return near & (prefix >= b)
    if kind == 1:
        return near & (prefix < b) & (prefix >= a) & (suffix >= m - b)
    return near & (prefix < a) & (suffix >= m - a)


def _compare(
    words: np.ndarray, counts: np.ndarray, m: int, kind: int, blocks: np.ndarray | None
) -> tuple[np.ndarray, ...]:
    """Near words within a tile: word, their number, the commonest and its count."""
    order = np.lexsort((words.astype(str), -counts))
    words, counts = words[order], counts[order]
    near = one_edit_apart(words, m, kind)
    if blocks is not None:  # pairs within a block meet elsewhere
        near &= blocks[order][:, None] != blocks[order]
    some = np.flatnonzero(near.any(1))
    best = near[some].argmax(1)
    return words[some], near[some].sum(1), words[best], counts[best]


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Assign each word (`word`, `n`; distinct) to the commoner spelling that it is a variant of.

    Returns word, form, root, n, n_near and form_n. `form` is the word's commonest near word, if that
    is at least `times` as common as the word itself, else null; `root` is reached from the word by
    following forms to the last. A null word takes no part.
    """
    words = written(words.where("word is not null"))
    closest = near_words(words)
    commoner = F.col("best_n") >= times * F.col("n")
    forms = written(
        words.join(closest, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(commoner, F.col("best")).alias("form"),
            F.when(commoner, F.col("best_n")).alias("form_n"),
        )
    )
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    # Each form is `times` as common as the one before, which bounds the steps; a join doubles them.
    span = forms.agg(F.max("n") / F.min("n")).first()[0] or 1
    steps = math.floor(math.log(span, times)) + 1 if span > 1 else 1
    for _ in range(max(0, steps - 1).bit_length()):
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = written(
            links.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
        )
    return forms.join(links, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def document_spellings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents that occur five times or more."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return spelling_variants(corpus_words(docs).where("n >= 5"))
