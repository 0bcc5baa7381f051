"""Layered table storage: raw, silver, gold and side tables as Parquet folders.

Paths go through Hadoop's FileSystem, so the same code runs on a local disk,
HDFS or an object store. Tables that belong together, such as those of gold, are
published as one versioned folder plus a pointer file, so they are replaced
together and readers never see keys from two different builds.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from domus.session import run_folder

POINTER = "_CURRENT"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def write_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file next to its final name, then rename it into place."""
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(tmp, p, options)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    reader = spark.sparkContext._jvm.java.io.BufferedReader(
        spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
    line = reader.readLine()
    reader.close()
    return line


class Warehouse:
    """A root folder holding one table per (layer, name)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse under the session's shared checkpoint folder."""
        return cls(spark, run_folder(spark, purpose))

    def path(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def exists(self, layer: str, name: str) -> bool:
        return path_exists(self.spark, self.path(layer, name))

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, name))

    def write(self, df: DataFrame, layer: str, name: str, mode: str = "overwrite") -> DataFrame:
        """Write a table and return it read back from storage."""
        df.write.mode(mode).parquet(self.path(layer, name))
        return self.read(layer, name)

    def create_if_absent(self, layer: str, name: str, schema) -> None:
        """Create an empty table with `schema` unless one exists; existing rows are kept."""
        if not self.exists(layer, name):
            self.spark.createDataFrame([], schema).write.mode("ignore").parquet(self.path(layer, name))

    def publish(self, layer: str, frames: dict[str, DataFrame | Callable[[dict], DataFrame]]) -> dict:
        """Write all tables into a new version folder of the layer, then switch the layer's pointer to it.

        A table may be given as a function of the tables written before it.
        """
        version, written = f"v{uuid.uuid4().hex[:12]}", {}
        for name, frame in frames.items():
            df = frame(written) if callable(frame) else frame
            df.write.mode("overwrite").parquet(self.path(layer, f"{version}/{name}"))
            written[name] = self.read(layer, f"{version}/{name}")
        write_text_atomically(self.spark, self.path(layer, POINTER), version)
        return written

    def is_published(self, layer: str) -> bool:
        return self.exists(layer, POINTER)

    def read_published(self, layer: str, names: list[str]) -> dict:
        """The published tables of a layer, all of one version."""
        version = read_text(self.spark, self.path(layer, POINTER))
        if version is None:
            raise FileNotFoundError(f"nothing is published in {layer} under {self.root}")
        return {name: self.read(layer, f"{version}/{name}") for name in names}
