"""Intermediate tables in the shared folder, which cut lineage and survive lost executors."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from regiscope.session import new_run_dir

#: Bytes of text that a task turns into arrays at a time; one longer text is taken alone.
CHUNK_BYTES = 2 << 20


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_chunks(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``CHUNK_BYTES`` of ``column``."""
    for batch in batches:
        lengths = pc.binary_length(batch.column(column)).to_pylist()
        start = held = 0
        for row, length in enumerate(lengths):
            if held and held + (length or 0) > CHUNK_BYTES:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += length or 0
        if start < len(lengths):
            yield batch.slice(start)
