"""A keyed table kept current by micro-batches, as an append-only log of upserts.

Each micro-batch writes the rows it changed into its own folder named after
the batch id, with overwrite. A replayed batch after a restart writes the same
folder again, so a batch lands exactly once. Reading the table keeps, for each
key, the row of the newest batch that wrote it (merge on read). The read is a
grouped aggregation with map-side partial merge, so a hot key never gathers
its rows into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from domus.plans.warehouse import path_exists

BATCH_COLUMN = "batch_id"


class UpsertLog:
    def __init__(self, spark: SparkSession, root: str, keys: list, schema):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema

    def batch_path(self, batch_id: int) -> str:
        return f"{self.root}/{BATCH_COLUMN}={batch_id:012d}"

    def commit(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch's changed rows; the micro-batch is computed once."""
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(self.batch_path(batch_id))

    def history(self) -> DataFrame:
        """Every committed row with the id of the batch that wrote it."""
        if not path_exists(self.spark, self.root):
            return self.spark.createDataFrame([], self.schema).withColumn(BATCH_COLUMN, F.lit(None).cast("long"))
        stored = T.StructType(self.schema.fields + [T.StructField(BATCH_COLUMN, T.LongType())])
        return self.spark.read.schema(stored).parquet(self.root)

    def current(self) -> DataFrame:
        """One row per key: the values written by the newest batch."""
        values = [c for c in self.schema.fieldNames() if c not in self.keys]
        newest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_row")
        return (self.history().groupBy(*self.keys).agg(newest)
                .select(*self.keys, *[F.col(f"_row.{c}").alias(c) for c in values])
                .select(*self.schema.fieldNames()))
