"""Arrow helpers shared by the text operators: whole texts in, new columns out,
with memory bounded by bytes rather than by rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# Text bytes worked on at a time in one task; a longer text is taken alone.
SLICE_BYTES = 3 << 20


def text_slices(batch: pa.RecordBatch, column: str, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """batch in pieces of at most ``most`` bytes of ``column``, one row at least."""
    if not batch.num_rows:
        return
    ends = np.cumsum(pc.binary_length(batch[column]).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def with_arrow_columns(df: DataFrame, schema: str, column: str,
                       start: Callable[[], Callable[[pa.Array], list]],
                       keep: list[str] | None = None) -> DataFrame:
    """df with columns computed from the texts of one column.

    ``start`` is called once per task and returns a function from an array of
    texts (nulls read as empty) to the arrays of the new columns, which
    ``schema`` names. ``keep`` names the columns of df to pass on, all by
    default; one with the name of a new column is replaced.
    """
    new = StructType.fromDDL(schema)
    passed = [c for c in (df.columns if keep is None else keep) if c not in new.names]
    read = df.select(*[f"`{c}`" for c in passed], df[column].alias("_text"))
    out = StructType([read.schema[c] for c in passed] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for part in text_slices(batch, "_text"):
                made = compute(part["_text"].fill_null(""))
                arrays = [part[c] for c in passed] + [pa.array(x) for x in made]
                yield pa.RecordBatch.from_arrays(arrays, names=out.names)

    return read.mapInArrow(run, out)


def kept_in_worker(shared: Broadcast, make: Callable[[dict], Any]) -> Any:
    """What ``make`` builds from a broadcast dict, once per Python worker: later
    tasks of the worker find it with the broadcast value, caches included."""
    values = shared.value
    if "_made" not in values:
        values["_made"] = make(dict(values))
    return values["_made"]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every range, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


def split_words(texts: pa.Array, separator: str = " ") -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between separators: row bounds, a code per word, the distinct words."""
    lists = pc.split_pattern(texts, separator)
    bounds = lists.offsets.to_numpy().astype(np.int64)
    coded = lists.values.slice(bounds[0], bounds[-1] - bounds[0]).dictionary_encode()
    return bounds - bounds[0], coded.indices.to_numpy(), coded.dictionary


def row_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values per row, for rows given by their bounds; 0 for an empty row."""
    sums = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return sums[bounds[1:]] - sums[bounds[:-1]]
