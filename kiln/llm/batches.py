"""Running a Python function over the rows of a DataFrame in bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kiln.session import small_batches, spread

#: Bytes of text that a function gets at once; a longer text comes alone.
PIECE_CHARS = 1_000_000


def pieces(batch: pa.RecordBatch, limit: int = PIECE_CHARS) -> Iterator[tuple[list, list]]:
    """Keys and texts of a batch, cut where the texts' bytes add up to ``limit``.  Only the
    piece at hand is turned into Python strings."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = int(ends[start - 1]) if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        part = batch.slice(start, stop - start)
        yield part.column(0).to_pylist(), part.column(1).to_pylist()
        start = stop


def map_texts(
    docs: DataFrame, key: str, text: str, schema: str, start: Callable[[], Callable[[list, list], dict]], limit: int = PIECE_CHARS
) -> DataFrame:
    """Apply a function to ``(keys, texts)`` in pieces and return its columns.

    ``start`` runs once a task and returns the function, which maps two lists to a dict of
    equally long columns as ``schema`` names them."""
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(found: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in found:
            for keys, texts in pieces(batch, limit):
                made = work(keys, texts)
                yield pa.RecordBatch.from_arrays([pa.array(made[f.name], f.type) for f in arrow], schema=arrow)

    small_batches(docs.sparkSession)
    return spread(docs.select(key, text)).mapInArrow(run, schema)
