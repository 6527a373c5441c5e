"""Raw CSV files, held as one row per text line (``file_name, line_no, line``).

A table of files is parsed against a given list of columns: those of the pitch log or those of the
player list. Each file's first line is its header; columns bind by header name, so files may order
them differently. Parsing is all JVM-side string functions: a leading byte-order mark and one trailing
carriage return are stripped, fields split on commas outside double quotes, surrounding quotes are
removed (``""`` inside quotes is one quote). Text: an empty field and ``""`` both give ``''`` and
``NA`` gives NULL. Numbers: empty or ``NA`` give NULL. A data line is *bad* when its field count
differs from its header's, or an integer or number column holds something else; bad lines go to a
quarantine table with the reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countmix.session import written_table
from countmix.sources.tables import MissingColumnError, read_parquet_if_present

#: Columns of a raw pitch file, with the type each is read as.
CSV_COLUMNS = [
    ("gid", T.StringType()),
    ("ab_num", T.IntegerType()),
    ("pitcher", T.LongType()),
    ("batter", T.LongType()),
    ("event", T.StringType()),
    ("pitch_type", T.StringType()),
    ("type", T.StringType()),
    ("b", T.IntegerType()),
    ("s", T.IntegerType()),
    ("b_hand", T.StringType()),
    ("p_throws", T.StringType()),
    ("start_speed", T.DoubleType()),
]
GOOD_COLUMNS = ["file_name", "line_no"] + [name for name, _ in CSV_COLUMNS]

#: Columns of a raw player file; the first three are required.
PLAYER_CSV_COLUMNS = [
    ("MLBID", T.LongType()),
    ("FIRSTNAME", T.StringType()),
    ("LASTNAME", T.StringType()),
    ("POS", T.StringType()),
    ("BATS", T.StringType()),
    ("THROWS", T.StringType()),
]

#: What tells one file from another; files that are sent again also need their revision.
FILE_KEY = ["file_name"]
DELIVERY_KEY = ["file_name", "revision"]

#: While a line is split, a private-use character and a letter stand for each comma between fields
#: (``FIELD_MARK``), and for that character itself if the line has it (``MARK_ITSELF``).
MARK = "\uE000"
FIELD_MARK, MARK_ITSELF = MARK + "f", MARK + "m"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
NA = "NA"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw text files under ``path`` as ``file_name`` (the file's full path), ``line_no`` (from 1,
    in file order) and ``line`` (without its line break; a byte-order mark opening a file is
    dropped by Spark's text reader).

    Files are read split by split, so a large file is spread over many tasks. Spark's monotonic id,
    taken straight off the scan, numbers a split's lines consecutively; a small table with one row
    per split (its first id and line count) gives each split the number of lines in the file's
    earlier splits, found by a window over splits only. No line is ever grouped by file.
    """
    scanned = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.col("value").alias("line"),
    )
    splits = scanned.groupBy("file_name", "_block").agg(
        F.min("_id").alias("_first_id"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = (
        Window.partitionBy("file_name")
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = splits.select(
        "file_name",
        "_block",
        "_first_id",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"),
    )
    return scanned.join(offsets, ["file_name", "_block"], "inner").select(
        "file_name",
        (F.col("_before") + F.col("_id") - F.col("_first_id") + 1).cast("bigint").alias("line_no"),
        "line",
    )


def _fields(text: Column) -> Column:
    """Split a line into unquoted field strings.

    Cut at its quotes, a line alternates between text outside and inside of them, so only commas in
    the first, third, fifth piece and so on part fields. Time and memory grow with the line alone.
    """
    marked = F.transform(
        F.split(F.replace(text, F.lit(MARK), F.lit(MARK_ITSELF)), '"', -1),
        lambda piece, i: F.when(i % 2 == 0, F.replace(piece, F.lit(","), F.lit(FIELD_MARK))).otherwise(
            piece
        ),
    )

    def unquoted(field: Column) -> Column:
        quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
        inside = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
        return F.replace(F.when(quoted, inside).otherwise(field), F.lit(MARK_ITSELF), F.lit(MARK))

    fields = F.transform(F.split(F.array_join(marked, '"'), FIELD_MARK, -1), unquoted)
    return F.when(F.contains(text, F.lit('"')), fields).otherwise(F.split(text, ",", -1))


def _clean(text: Column) -> Column:
    """Drop a leading byte-order mark and one trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(text, r"^\uFEFF", ""), r"\r\z", "")


def file_headers(lines: DataFrame, file_key: list[str] = FILE_KEY) -> DataFrame:
    """The file's key and ``header`` (array of column names) from each file's first line."""
    return lines.where(F.col("line_no") == 1).select(
        *file_key, F.transform(_fields(_clean(F.col("line"))), lambda c: F.trim(c)).alias("header")
    )


def missing_columns(headers: DataFrame, required: list[str] | None = None) -> DataFrame:
    """Files whose header lacks a required column: ``file_name, missing`` (array)."""
    required = required or [name for name, _ in CSV_COLUMNS]
    missing = F.filter(
        F.array(*[F.lit(c) for c in required]), lambda c: ~F.array_contains(F.col("header"), c)
    )
    return headers.select("file_name", missing.alias("missing")).where(F.size("missing") > 0)


def require_columns(headers: DataFrame, required: list[str] | None = None, show: int = 20) -> None:
    """Raise :class:`MissingColumnError` if any file's header lacks a required column (at most
    ``show`` offending files are fetched for the message)."""
    bad = missing_columns(headers, required).limit(show).collect()
    if bad:
        detail = "; ".join(f"{r.file_name}: {', '.join(r.missing)}" for r in bad)
        raise MissingColumnError(f"file header lacks required columns: {detail}")


def parse_pitch_lines(lines: DataFrame, file_key: list[str] = FILE_KEY) -> DataFrame:
    """:func:`parse_lines` with the columns of the pitch log."""
    return parse_lines(lines, CSV_COLUMNS, file_key)


def parse_lines(
    lines: DataFrame, columns: list[tuple[str, T.DataType]], file_key: list[str] = FILE_KEY
) -> DataFrame:
    """Every data line with its typed columns and ``reason`` (NULL for good lines).

    Output: the file's key, ``line_no, line, reason`` and the given columns. A column that a header
    lacks is NULL.

    The work is staged as successive projections (fields in the given order, typed values, the reason),
    so that every expression is evaluated once per line and the generated code stays small enough to
    be compiled.
    """
    place = [*file_key, "line_no", "line"]
    names = F.array(*[F.lit(name) for name, _ in columns])
    # Written first, so that Spark knows how small it is and leaves the lines where they are.
    headers = written_table(
        file_headers(lines, file_key).select(
            *file_key,
            F.size("header").alias("_width"),
            F.transform(names, lambda c: F.array_position("header", c).cast("int")).alias("_places"),
        ),
        "file_headers",
    )
    data = lines.where(F.col("line_no") > 1).join(headers, on=file_key, how="left")
    parsed = data.select(*place, "_width", "_places", _fields(_clean(F.col("line"))).alias("_fields"))
    open_quote = F.length(F.replace("line", F.lit('"'), F.lit('""'))) - F.length("line")
    found = parsed.select(
        *place,
        (F.col("_width").eqNullSafe(F.size("_fields")) & (open_quote % 2 == 0)).alias("_whole"),
        F.transform(
            "_places", lambda p: F.nullif(F.when(p > 0, F.try_element_at("_fields", p)), F.lit(NA))
        ).alias("_texts"),
    )
    values, flags = [], [(~F.col("_whole"), "field count differs from header")]
    for i, (name, dtype) in enumerate(columns):
        text = F.col("_texts")[i]
        if isinstance(dtype, T.StringType):
            values.append(text.alias(name))
            continue
        value = text.try_cast(dtype)
        if isinstance(dtype, T.DoubleType):  # casting alone would take "95d" and "NaN" for numbers
            value = F.when(text.rlike(NUMBER), value)
        values.append(value.alias(name))
        kind = "a number" if isinstance(dtype, T.DoubleType) else "an integer"
        wrong = F.col(name).isNull() & (F.col("_texts")[i] != "")
        flags.append((wrong, f"{name} is not {kind}"))
    reason = F.coalesce(*[F.when(bad, F.lit(why)) for bad, why in flags])
    checked = found.select(*place, "_whole", "_texts", *values).select("*", reason.alias("reason"))
    return checked.select(
        *place,
        "reason",
        *[F.when(F.col("reason").isNull(), F.col(name)).alias(name) for name, _ in columns],
    )


def good_rows(parsed: DataFrame) -> DataFrame:
    """Good lines with their typed columns, without the text and reason."""
    return parsed.where(F.col("reason").isNull()).drop("line", "reason")


def bad_rows(parsed: DataFrame, file_key: list[str] = FILE_KEY) -> DataFrame:
    """Bad lines with their text and the reason."""
    return parsed.where(F.col("reason").isNotNull()).select(*file_key, "line_no", "line", "reason")


def scan_pitch_files(lines: DataFrame, out_dir: str) -> DataFrame:
    """Parse ``lines``, write ``<out_dir>/pitches`` (good typed rows) and ``<out_dir>/quarantine``
    (bad lines with their reason), and return the written pitch table."""
    spark = lines.sparkSession
    parsed = written_table(parse_pitch_lines(lines), "parsed_lines")
    good_rows(parsed).write.mode("overwrite").parquet(f"{out_dir}/pitches")
    bad_rows(parsed).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/pitches")


def load_pitch_files(lines: DataFrame, state_dir: str) -> DataFrame:
    """Load newly arrived files into ``<state_dir>/pitches``; safe to rerun after any stop.

    * Files already recorded in ``<state_dir>/loaded_files`` are skipped, so a file seen again
      under the same name adds nothing.
    * A new file whose header lacks a required column fails the run before anything is written.
    * Good lines land in the pitch table and bad lines in ``<state_dir>/quarantine``, both
      partitioned by file and written with dynamic partition overwrite: redoing a file after a
      stop replaces its partition instead of appending twice.
    * Only after both tables are written are the files recorded as loaded.

    Returns the whole loaded pitch table.
    """
    spark = lines.sparkSession
    manifest_path = f"{state_dir}/loaded_files"
    pitches_path = f"{state_dir}/pitches"
    incoming = lines
    done = read_parquet_if_present(spark, manifest_path)
    if done is not None:
        incoming = lines.join(done.select("file_name"), on="file_name", how="left_anti")
    require_columns(file_headers(incoming))
    parsed = written_table(parse_pitch_lines(incoming), "parsed_lines")
    for rows, path in ((good_rows(parsed), pitches_path), (bad_rows(parsed), f"{state_dir}/quarantine")):
        (
            rows.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("file_name")
            .parquet(path)
        )
    incoming.select("file_name").distinct().write.mode("append").parquet(manifest_path)
    schema = T.StructType(
        [T.StructField("line_no", T.LongType())]
        + [T.StructField(n, t) for n, t in CSV_COLUMNS]
        + [T.StructField("file_name", T.StringType())]
    )
    loaded = read_parquet_if_present(spark, pitches_path, schema)
    if loaded is None:
        loaded = spark.createDataFrame([], schema)
    return loaded.select(*GOOD_COLUMNS)
