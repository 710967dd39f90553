"""Run a function over the texts of a DataFrame in Arrow slices, keeping the other columns."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from pomona.llm.words import SLICE_BYTES, text_slices
from pomona.session import ship_package


def give_back_memory() -> None:
    """Return freed memory to the system; workers outlive their tasks, and allocators keep what they once had."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim is not None:
        trim(0)


def with_text_columns(
    docs: DataFrame,
    text: str,
    fields: str,
    prepare: Callable[[], Callable[..., list[pa.Array]]],
    slice_bytes: int = SLICE_BYTES,
    also: tuple[str, ...] = (),
) -> DataFrame:
    """``docs`` with new columns computed from the whole text of each row.

    ``prepare`` runs once per task and returns the function that maps a slice of
    texts to one array for each field of ``fields`` (a DDL schema).  A new column
    replaces a column of the same name; rows, nulls and order are kept.  Columns
    named in ``also`` are handed to the function after the texts, and then dropped.
    """
    ship_package(docs.sparkSession)
    new = StructType.fromDDL(fields)
    taken = {name.lower() for name in (*new.names, *also)}
    kept = [f for f in docs.schema if f.name.lower() not in taken]
    names = [f.name for f in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for batch in batches:
            texts = batch.column(len(names))
            for row, part in text_slices(texts, slice_bytes):
                columns = [c.slice(row, len(part)) for c in batch.columns]
                added = compute(part, *columns[len(names) + 1 :])
                yield pa.RecordBatch.from_arrays(columns[: len(names)] + added, names + new.names)
            give_back_memory()

    source = docs.select(*[docs[f"`{n}`"] for n in names], docs[text].alias("__text"), *also)
    return source.mapInArrow(run, StructType(kept + list(new)))
