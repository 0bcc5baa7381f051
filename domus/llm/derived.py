"""New columns that numpy and Arrow code derives from a column of texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from domus.llm.strings import slices


def add_columns(texts: DataFrame, column: str, added: str, derive: Callable[[pa.Array], Sequence[pa.Array]]) -> DataFrame:
    """Add the columns that `derive` returns for the texts in `column`, given a few at a time.

    `added` names the new columns with their types. Columns of these names are
    replaced; all others stay as they are.
    """
    new = StructType.fromDDL(added)
    own = [c for c in texts.columns if c not in new.names]
    schema = StructType([*[texts.schema[c] for c in own], *new])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, column):
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in own], *derive(part.column(column))], names=schema.names)

    return texts.mapInArrow(run, schema)
