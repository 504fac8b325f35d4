"""Apply a numpy function to a text column, batch by batch, keeping the other columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Rows of a batch that are worked on together, in bytes of text; one longer text is a part of its own.
PART_BYTES = 4 << 20


def parts(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """The batch cut into runs of rows holding about ``PART_BYTES`` of text each."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    first, total = 0, 0
    for i, size in enumerate(sizes):
        if total and total + size > PART_BYTES:
            yield batch.slice(first, i - first)
            first, total = i, 0
        total += int(size)
    if first < batch.num_rows:
        yield batch.slice(first)


def append_columns(docs: DataFrame, text: str, added: str,
                   kernel: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``docs`` with the columns of DDL ``added``, which ``kernel`` computes from the text column.

    An input column that has the name of an added one is replaced. No shuffle.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in docs.columns if c not in new.names]
    schema = StructType([docs.schema[c] for c in kept] + new.fields)
    docs = docs if text in kept else docs.withColumnRenamed(text, f"{text}__read")
    source = text if text in kept else f"{text}__read"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch, source):
                columns = [part.column(c) for c in kept] + kernel(part.column(source))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return docs.mapInArrow(run, schema)
