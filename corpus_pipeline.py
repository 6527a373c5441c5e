"""Prepare a corpus for training: drop toxic texts and near copies, cut repeated passages, mix the
sources and encode what is left.

Each stage takes (spark, docs, base_dir) and returns a DataFrame; `run` writes each result to the
shared folder and hands it to the next stage.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countmix.llm.near_duplicates import keep_one_of_each
from countmix.llm.piece_encoding import encode_documents
from countmix.llm.source_mixing import mix_sources, repeat_documents
from countmix.llm.substring_dedup import remove_repeats
from countmix.llm.tables import written
from countmix.llm.toxicity import score_toxicity, train_toxicity
from countmix.session import steps_removed


#: Columns that stages work on. All others pass through under names that no stage uses.
SHARED_COLUMNS = ("doc_id", "text", "source")


def _apart(docs: DataFrame, stage: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a stage and return the columns of `docs`, whose own `score` or `size` stay as they are."""
    hidden = {name: f"_own_{i}" for i, name in enumerate(docs.columns) if name not in SHARED_COLUMNS}
    result = stage(docs.withColumnsRenamed(hidden))
    return result.select([hidden.get(name, name) for name in docs.columns]).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave out documents whose text is more likely toxic than not, as learned from `labels`."""
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    model = train_toxicity(docs, labels)
    return _apart(docs, lambda own: score_toxicity(own, model).where("predicted = 0"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return _apart(docs, keep_one_of_each)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that an earlier document has; none is dropped whole."""
    return _measured(_apart(docs, lambda own: remove_repeats(own, width=50)))


def mix_by_source(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or thin out documents so that the sources have their target shares of all words."""
    return _measured(_apart(docs, lambda own: repeat_documents(mix_sources(own))))


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the ids of each text's pieces, and check that they give the text back."""
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_documents(docs, model_file)
    same = F.col("decoded") == F.translate(F.coalesce("text", F.lit("")), "▁", " ")
    return encoded.withColumn("decodes", same).drop("decoded")


def _measured(docs: DataFrame) -> DataFrame:
    """Bring n_chars, where there is one, in line with a changed text."""
    if "n_chars" not in docs.columns:
        return docs
    kind = docs.schema["n_chars"].dataType
    return docs.withColumn("n_chars", F.char_length("text").cast(kind))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_by_source),
    ("encoding", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents in a folder.

    What each stage returns stays in the shared folder; the tables it made on the way are removed.
    """
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        with steps_removed():
            docs = written(stage(spark, docs, base_dir), outlive=True)
    return docs
