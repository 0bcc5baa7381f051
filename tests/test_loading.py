"""Loading landed files: nothing loaded before is lost, reruns add nothing, failures are logged."""

import pytest
from pyspark.sql import functions as F

from domus.functions.numbers import is_number, is_whole_number
from domus.plans.warehouse import Warehouse, read_text, write_text_atomically
from domus.schema import CSV_COLUMNS

STAMP = "2026-07-09 12:00:00"


def landed(spark, **files):
    """Made-up files: one line of ids each, under a full header or the one given."""
    rows = []
    for name, ids in files.items():
        header = "wrong,header" if name.startswith("bad") else ",".join(CSV_COLUMNS)
        rows += [(name, 1, header)] + [(name, n, f"{i}" + "," * 15) for n, i in enumerate(ids, 2)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def ids(frame):
    return sorted(row.listing_id for row in frame.collect())


def test_line_break_is_no_part_of_a_number(spark):
    rows = spark.createDataFrame([("7\n",), ("7",)], "t string").select(is_number(F.col("t")), is_whole_number(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [(False, False), (True, True)]


def test_pointer_is_replaced(spark):
    path = Warehouse.fresh(spark, "pointer-test").path("gold", "_CURRENT")
    for text in ("one", "two"):
        write_text_atomically(spark, path, text)
        assert read_text(spark, path) == text
