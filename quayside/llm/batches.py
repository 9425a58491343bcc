"""Run a Python function over the id and text of every row, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Texts handed to a function at once: bounds a worker's memory.
SLICE_BYTES, SLICE_ROWS = 4 << 20, 1_000


def text_slices(batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds at most ``SLICE_ROWS`` rows and
    ``SLICE_BYTES`` of text, or a single longer one."""
    for batch in batches:
        start, held = 0, 0
        sizes = pc.binary_length(batch.column(text)).fill_null(0).to_pylist()
        for i, size in enumerate(sizes):
            if i - start == SLICE_ROWS or held and held + size > SLICE_BYTES:
                yield batch.slice(start, i - start)
                start, held = i, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def map_texts(rows: DataFrame, make: Callable[[], Callable[[dict], dict]], schema: StructType) -> DataFrame:
    """Apply a batch function to all ``rows``, which have a column ``text``.

    ``make()`` runs once per task and returns the function, so that models
    and automata are built once.  The function gets the batch as a dict of
    column lists and returns a dict of equally long columns for ``schema``.
    """
    def run(batches):
        apply, out = make(), to_arrow_schema(schema)
        for batch in text_slices(batches):
            columns = apply(batch.to_pydict())
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[f.name], type=f.type) for f in out], schema=out)

    return rows.mapInArrow(run, schema)


def keep_texts(docs: DataFrame, make: Callable[[], Callable[[str | None], bool]], text_col: str = "text") -> DataFrame:
    """Rows of ``docs``, with all their columns, whose text passes a test.
    ``make()`` runs once per task and returns the test."""
    def passes(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        test = make()
        for texts in batches:
            yield pd.Series([bool(test(t)) for t in texts], dtype=bool)

    return docs.where(F.pandas_udf(passes, "boolean")(F.col(text_col).cast("string")))


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, under fixed names, so that other columns of
    the input can neither clash nor be read."""
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
