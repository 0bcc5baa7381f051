"""Session settings and the shared folder that jobs write intermediate tables to."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Tables written by `materialize`, for each block of `temporary_tables` that is open.
_blocks: ContextVar[tuple[list, ...]] = ContextVar("blocks", default=())


def build_session(master: str = "local[*]", partitions: int = 8, app: str = "domus") -> SparkSession:
    """A session with the settings the library expects: UTC, adaptive execution, no UI."""
    return (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session.

    Only a local session may fall back to a fresh folder of its own; on a
    cluster the folder must be configured, since a machine-local path is not
    visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="domus-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run's tables."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"domus-{purpose}-{uuid.uuid4().hex[:12]}")


def materialize(df: DataFrame, purpose: str, outlast: bool = False) -> DataFrame:
    """Write `df` once as Parquet under the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several outputs. Like a reliable
    checkpoint it cuts the lineage, so a lost executor does not send the raw
    scan and its shuffle back to work, but the plan runs once (a checkpoint
    of an unpersisted Dataset runs it twice) and later reads are columnar and
    pruned. Within `temporary_tables` the table lasts to the end of the block,
    or with `outlast` to that of the block around it.
    """
    path = run_folder(df.sparkSession, purpose)
    blocks = _blocks.get()[:-1] if outlast else _blocks.get()
    for block in blocks[-1:]:
        block.append((df.sparkSession, path))
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Remove the tables that `materialize` writes in this block when it ends.

    For steps that write their result: what they return must not read these tables.
    """
    written: list[tuple[SparkSession, str]] = []
    token = _blocks.set((*_blocks.get(), written))
    try:
        yield
    finally:
        _blocks.reset(token)
        for spark, path in written:
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
