"""Runs NumPy code over Arrow batches of a text column, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2_000_000


class Texts:
    """UTF-8 bytes of several texts in one buffer: text i is data[offsets[i]:offsets[i + 1]]. Null texts are empty."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        self.offsets = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + len(column) + 1]
        first, last = int(self.offsets[0]), int(self.offsets[-1])
        self.offsets = self.offsets - first
        self.data = np.frombuffer(data, dtype=np.uint8)[first:last] if data is not None else np.empty(0, np.uint8)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def sums(self, per_byte: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array within each text."""
        total = np.zeros(len(per_byte) + 1, dtype=np.int64)
        np.cumsum(per_byte, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cut a text column into runs (start, count) of at most limit bytes; one longer text gets a run of its own."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    total, start = np.cumsum(lengths, dtype=np.int64), 0
    while start < len(column):
        base = total[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(total, base + limit, side="right")))
        yield start, stop - start
        start = stop


def text_udf(make: Callable[[], Callable[[pa.Array], pa.Array]], returns: str) -> Callable:
    """An Arrow UDF over one column of texts or bytes.

    make runs once per task and returns the function, which gets runs of values of bounded size.
    """

    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = make()
        for column in columns:
            for part in slices(column):
                yield function(column.slice(*part))

    return F.arrow_udf(run, returns)


def map_texts(df: DataFrame, id_col: str, text_col: str, make: Callable[[], Callable], schema: str) -> DataFrame:
    """Apply a function of (ids, texts) to every slice of (id, text) rows.

    make runs once per task and returns the function, which returns Arrow arrays in the order of schema.
    Only the two named columns are read, so other columns cannot clash with the result's.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            for start, count in slices(batch.column("text")):
                arrays = function(*(batch.column(name).slice(start, count) for name in ("id", "text")))
                yield pa.RecordBatch.from_arrays([a if isinstance(a, pa.Array) else pa.array(a) for a in arrays], names=names)

    names = [field.strip().split()[0] for field in schema.split(",")]
    return df.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)
