"""Texts of Arrow batches as numpy byte arrays, and columns computed from them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def row_chunks(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[pa.Array]:
    """Consecutive rows of a text column without NULLs, about ``max_bytes`` at a time.

    This keeps working arrays small; a longer text is a chunk of its own.
    """
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False), dtype=np.int64)])
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
        yield column.slice(first, last - first)
        first = last


def text_chunks(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The UTF-8 bytes of ``row_chunks`` and the offsets of the rows in them; NULL counts as the empty text."""
    for part in row_chunks(pc.fill_null(column, "").cast(pa.large_string()), max_bytes):
        _, offsets, data = part.buffers()
        ends = np.frombuffer(offsets, np.int64)[part.offset : part.offset + len(part) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
        yield data[ends[0] : ends[-1]], ends - ends[0]


def with_arrow_columns(
    frame: DataFrame,
    added: str,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterator[list]],
    without: tuple[str, ...] = (),
    max_bytes: int = 8 << 20,
) -> DataFrame:
    """``frame`` with columns that ``compute`` works out batch by batch.

    ``added`` is the DDL of the new columns; columns of the frame with these
    names are replaced, unless ``compute`` reads them. ``compute`` takes all
    batches of a partition, each of about ``max_bytes``, and yields one list
    of arrays for each. It can read the columns in ``without``, which are not
    returned.
    """
    new = StructType.fromDDL(added)
    dropped = {name.lower() for name in [*new.names, *without]}
    kept = [i for i, name in enumerate(frame.columns) if name.lower() not in dropped]
    schema = StructType([*[frame.schema.fields[i] for i in kept], *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []

        def feed() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = max(1, batch.num_rows * max_bytes // max(1, batch.nbytes))
                for first in range(0, batch.num_rows, rows):
                    waiting.append(batch.slice(first, rows))
                    yield waiting[-1]

        for arrays in compute(feed()):
            batch = waiting.pop(0)
            yield pa.RecordBatch.from_arrays([*[batch.column(i) for i in kept], *arrays], schema.names)

    return frame.mapInArrow(run, schema)
