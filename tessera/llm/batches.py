"""Running per-text code over Arrow batches in tasks, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Text handed to one call at most, unless a single text is longer.
SLICE_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose ``column`` holds at most ``max_bytes`` together, or one row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        start = 0
        while start < batch.num_rows:
            room = ends[start] - sizes[start] + max_bytes
            stop = max(start + 1, int(np.searchsorted(ends, room, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def map_texts(
    df: DataFrame,
    column: str,
    keep: Sequence[str],
    added: Sequence[T.StructField],
    make: Callable[[], Callable[[pa.Array], Sequence[pa.Array]]],
) -> DataFrame:
    """Columns ``keep`` of ``df`` plus the ``added`` ones, computed from ``column`` in tasks.

    ``make`` runs once per task and returns a function from an array of texts (NULL read as
    empty) to one array per added column. Only the named columns leave the JVM. An added
    column replaces a kept one of the same name.
    """
    names = [f.name for f in added]
    keep = [c for c in keep if c not in names]
    fields = {f.name: f for f in df.schema.fields}
    schema = T.StructType([fields[c] for c in keep] + list(added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = make()
        for part in slices(batches, "_input"):
            made = work(pc.fill_null(part.column("_input"), ""))
            yield pa.RecordBatch.from_arrays([part.column(c) for c in keep] + list(made), keep + names)

    return df.select(*keep, df[column].alias("_input")).mapInArrow(run, schema)
