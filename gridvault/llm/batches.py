"""Python functions over whole texts, in Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from gridvault.llm.staging import find_library

#: Text bytes given to one call; a single longer text makes a call of its own.
CALL_BYTES = 8_000_000


def slices(batch: pa.RecordBatch, column: str, most: int = CALL_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the texts of each part hold about ``most`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for i, j in zip(cuts, cuts[1:], strict=False):
        if j > i:
            yield batch.slice(i, j - i)


def map_texts(docs: DataFrame, columns: Callable[[], Callable[[list[str | None]], Sequence]], schema: str,
              with_text: bool = False) -> DataFrame:
    """Return ``doc_id`` as it is, and the columns of ``schema`` computed from ``text``; last ``text`` itself if ``with_text``.

    ``columns()`` is called once in each task and returns the function from a list of texts to the arrays.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of = columns()
        for batch in batches:
            for part in slices(batch, "text"):
                arrays = [x if isinstance(x, pa.Array) else pa.array(x) for x in of(part.column("text").to_pylist())]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *arrays, *[part.column("text")] * with_text], names)

    find_library(docs.sparkSession)
    schema += ", text string" * with_text
    names = ["doc_id", *(c.split()[0] for c in schema.split(", "))]
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {schema}")
