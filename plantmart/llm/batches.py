"""Column-wise Python work on Arrow batches, with every other column passed through untouched."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Rows, and bytes of text, that are Python objects at a time; a longer text is taken alone.
ROWS, BYTES = 1000, 1 << 24


def parts(batch: pa.RecordBatch, column: str, rows: int = ROWS, size: int = BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in pieces of at most ``rows`` rows and, where rows are not longer themselves, ``size`` bytes of ``column``."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(ends):
        full = np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right")
        end = min(at + rows, max(int(full), at + 1))
        yield batch.slice(at, end - at)
        at = end


def add_columns(df: DataFrame, column: str, start: Callable[[], Callable[[list], Sequence[Sequence]]],
                fields: str, keep: bool = True) -> DataFrame:
    """``df`` with the columns ``fields`` (a DDL string) computed from ``column``.

    ``start`` runs once per task and returns the function that turns some
    values into one sequence per new column; what it sets up is shared by the
    task's batches.  New names must not repeat existing ones.  Without ``keep``,
    ``column`` itself is left out.
    """
    new = StructType.fromDDL(fields)
    types = to_arrow_schema(new).types
    kept = [f for f in df.schema.fields if keep or f.name != column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = start()
        for batch in (part for whole in batches for part in parts(whole, column)):
            values = work(batch.column(column).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(f.name) for f in kept), *(pa.array(v, t) for v, t in zip(values, types, strict=True))],
                [*(f.name for f in kept), *new.names])

    return df.mapInArrow(run, StructType(kept + new.fields))
