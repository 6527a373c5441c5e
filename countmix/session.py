"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: Settings a scoring session wants; callers may override any of them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

SCAN_SIZE = "spark.sql.files.maxPartitionBytes"
DEFAULT_SCAN = f"{128 << 20}b"
SMALL_SCAN = f"{32 << 20}b"

#: Folders made within each open `steps_removed` block, innermost last.
_STEPS: ContextVar[tuple[list[tuple[SparkSession, str]], ...]] = ContextVar("steps", default=())


def build_session(
    app_name: str = "countmix",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the package's defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as named by ``spark.checkpoint.dir``.

    Jobs write their tables, checkpoints and streaming progress below it, so that lost executors
    never take results with them. On a cluster the setting must be given; only a local-mode
    session without one gets a fresh local folder (the executors share the machine there).
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="countmix-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the shared checkpoint folder (eager, cuts the lineage)."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of job ``name``."""
    return f"{shared_root(spark)}/countmix/{name}/{uuid.uuid4().hex}"


@contextmanager
def steps_removed() -> Iterator[None]:
    """Remove the intermediate tables that are written within, when the block ends or fails.

    For work whose result is written or counted inside the block: DataFrames that read these tables
    can't be used after it. Works as a decorator too.
    """
    made: list[tuple[SparkSession, str]] = []
    token = _STEPS.set((*_STEPS.get(), made))
    try:
        yield
    finally:
        _STEPS.reset(token)
        for spark, path in made:
            remove_folder(spark, path)


@contextmanager
def small_scans(spark: SparkSession) -> Iterator[None]:
    """Read files in parts of 32 MB instead of Spark's 128 MB, unless the session sets its own size.

    For jobs that run inside the block and sort what a task reads before it is shuffled: the memory of
    a task follows the size of its part.
    """
    before = spark.conf.get(SCAN_SIZE)
    if before == DEFAULT_SCAN:
        spark.conf.set(SCAN_SIZE, SMALL_SCAN)
    try:
        yield
    finally:
        spark.conf.set(SCAN_SIZE, before)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made itself, through the file system that holds it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def step_dir(spark: SparkSession, name: str, outlive: bool = False) -> str:
    """A fresh folder that :func:`steps_removed` removes; with `outlive`, only the block around the
    innermost one does, if there is one."""
    path = fresh_dir(spark, name)
    blocks = _STEPS.get()[:-1] if outlive else _STEPS.get()
    if blocks:
        blocks[-1].append((spark, path))
    return path


def written_table(df: DataFrame, name: str, outlive: bool = False) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder for job ``name`` and read it back.

    Later steps then read only the columns they need, know the table's size, and never send Spark
    back to the work behind it. See :func:`step_dir` for when the table is removed.
    """
    path = step_dir(df.sparkSession, name, outlive)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
