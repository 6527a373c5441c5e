"""The name-keyed JSON export that the viewer loads, written as one file and read from any.

The file is one JSON object ``{"<doc_key>": {mixingscore, num, outof, allCounts}, ...}`` whose
members appear in roster order, one on each line:

    {
    "Ann Able":{...}
    ,"Bo Baker":{...}
    }

Spark encodes the members in parallel; the driver only passes their bytes on into the file, a buffer
at a time. Files in this layout are read line by line in parallel, and any other JSON object of the
same documents as a whole. NULL fields are written as JSON ``null``. A one-document-per-line (JSON
Lines) layout is offered too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countmix.operators.documents import DOCUMENT_TYPE
from countmix.session import step_dir
from countmix.sources.csv_lines import read_text_lines

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def write_document_object(docs: DataFrame, path: str) -> None:
    """Write ``docs`` (``position, doc_key, mixingscore, num, outof, allCounts``) to the file
    ``path`` as one JSON object. No documents give an empty object.

    The object is written beside ``path`` and takes its name once it is complete, so an older file
    stays whole and readable until then.
    """
    spark = docs.sparkSession
    doc = F.struct("mixingscore", "num", "outof", "allCounts")
    encoded = F.to_json(F.create_map(F.col("doc_key"), doc), _JSON_OPTIONS)
    comma = F.when(F.col("position") == 1, F.lit("")).otherwise(F.lit(","))
    parts = step_dir(spark, "document_parts")
    (
        docs.withColumn("_encoded", encoded)
        .withColumn("value", F.concat(comma, F.expr("substring(_encoded, 2, length(_encoded) - 2)")))
        .orderBy("position")
        .select("value")
        .write.text(parts)
    )
    unfinished = f"{path}.{uuid.uuid4().hex}"
    _join_files(spark, parts, unfinished, before=b"{\n", after=b"}\n")
    _replace_file(spark, unfinished, path)


def _replace_file(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file to another's name, taking that one's place in a single step."""
    fs = spark.sparkContext._jvm.org.apache.hadoop.fs
    rename = getattr(fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = fs.Path(target).getFileSystem(conf).makeQualified(fs.Path(target))
    fs.FileContext.getFileContext(path.toUri(), conf).rename(fs.Path(source), path, options)


def _join_files(spark: SparkSession, parts: str, path: str, before: bytes, after: bytes) -> None:
    """Copy the part files of a folder into one file, in order of their names."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    source, target = hadoop.fs.Path(parts), hadoop.fs.Path(path)
    files = source.getFileSystem(conf)
    names = sorted(status.getPath().getName() for status in files.listStatus(source))
    out = target.getFileSystem(conf).create(target, True)
    try:
        out.write(bytearray(before))
        for name in names:
            if name.startswith("part-"):
                part = files.open(hadoop.fs.Path(source, name))
                try:
                    hadoop.io.IOUtils.copyBytes(part, out, conf, False)
                finally:
                    part.close()
        out.write(bytearray(after))
    finally:
        out.close()


def read_document_object(spark: SparkSession, path: str) -> DataFrame:
    """Members of an exported object with their 1-based ``position`` in file order:
    ``position, doc_key, mixingscore, num, outof, allCounts``.

    A file that isn't laid out one member to a line is parsed as a whole by one task, as the viewer
    does. If it repeats a name, each of its documents is returned.
    """
    lines = read_text_lines(spark, path).select("line_no", F.trim("line").alias("line"))
    member = F.regexp_replace("line", "^,", "")
    is_frame = F.col("line").isin("{", "}")
    is_member = member.startswith('"') & member.endswith("}")
    other = lines.where(~(is_frame | is_member)).limit(1)
    documents = T.MapType(T.StringType(), DOCUMENT_TYPE)
    if other.isEmpty():
        objects = lines.where(~is_frame).select(
            (F.col("line_no") - 2).alias("_before"),
            F.concat(F.lit("{"), member, F.lit("}")).alias("_text"),
        )
    else:
        objects = spark.read.text(path, wholetext=True).select(
            F.lit(0).alias("_before"), F.col("value").alias("_text")
        )
    return objects.select(
        "_before",
        F.posexplode(F.map_entries(F.from_json("_text", documents))).alias("_at", "_member"),
    ).select(
        (F.col("_before") + F.col("_at") + 1).cast("int").alias("position"),
        F.col("_member.key").alias("doc_key"),
        "_member.value.*",
    )


def write_document_lines(docs: DataFrame, path: str) -> None:
    """One document per line: ``{doc_key, mixingscore, num, outof, allCounts}``."""
    (
        docs.select("doc_key", "mixingscore", "num", "outof", "allCounts")
        .write.mode("overwrite")
        .options(**_JSON_OPTIONS)
        .json(path)
    )


def read_document_lines(spark: SparkSession, path: str) -> DataFrame:
    schema = T.StructType([T.StructField("doc_key", T.StringType())] + DOCUMENT_TYPE.fields)
    return spark.read.schema(schema).json(path)


def document_cells(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per (document, cell 1-12) with the cell's fields and the document's score.

    ``keep`` names further columns of ``documents`` to put at the end."""
    keep = keep or []
    return documents.select(
        "doc_key", *keep, "mixingscore", F.col("num").alias("_rank"), "outof",
        F.posexplode("allCounts").alias("_idx", "_cell"),
    ).select(
        "doc_key",
        (F.col("_idx") + 1).cast("int").alias("cell"),
        "_cell.xpos", "_cell.ypos", "_cell.width", "_cell.height", "_cell.num", "_cell.pitches",
        "mixingscore",
        F.col("_rank").alias("rank"),
        "outof",
        *keep,
    )
