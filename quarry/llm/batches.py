"""Add columns that NumPy or plain Python computes from a text or list column, batch by batch."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

SLICE_UNITS = 2 << 20
# Python and the JVM each hold a few batches for every task.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20

# From the values of some rows (a list with None for null, or an Arrow array) to one sequence per new column.
Compute = Callable[[list | pa.Array], Sequence]


def slices(batch: pa.RecordBatch, column: str, units: int = SLICE_UNITS) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``units`` bytes or elements, so that
    memory follows one slice, or one long row, and not the whole batch."""
    values = batch[column]
    is_text = pa.types.is_string(values.type) or pa.types.is_large_string(values.type)
    length = pc.binary_length if is_text else pc.list_value_length
    sizes = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    group = (np.cumsum(sizes) - sizes) // units
    starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist()] if len(group) else []
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)


def add_columns(df: DataFrame, value: Column | str, fields: str, make: Callable[[], Compute], as_arrow: bool = False, without: Sequence[str] = ()) -> DataFrame:
    """Add the columns ``fields`` (a DDL schema), computed from ``value``.

    ``make`` runs once in each task and returns the function that computes the columns, from an Arrow
    array if ``as_arrow`` is set. Columns of ``df`` pass through whatever their names, but for those
    ``without``; a new column replaces one of the same name. A value named by its column, or by its path in
    a struct, goes to Python once and not beside its row.
    """
    added = T.StructType.fromDDL(fields)
    types = [to_arrow_type(field.dataType) for field in added]
    gone = {name.lower() for name in (*added.names, *without)}
    kept = [c for c in df.columns if c.lower() not in gone]
    path = value.split(".") if isinstance(value, str) else []
    in_row = bool(path) and path[0] in kept
    record = F.struct(*[F.col(f"`{c}`") for c in kept]) if kept else F.struct(F.lit(0).alias("none"))
    apart = [] if in_row else [(F.col(value) if path else value).alias("value")]
    rows = df.select(record.alias("record"), *apart)
    schema = T.StructType().add("record", rows.schema["record"].dataType).add("added", added)
    df.sparkSession.conf.set(BATCH_SETTING, BATCH_BYTES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in batches:
            if in_row:
                batch = pa.RecordBatch.from_arrays([batch["record"], pc.struct_field(batch["record"], path)], ["record", "value"])
            for part in slices(batch, "value"):
                columns = compute(part["value"] if as_arrow else part["value"].to_pylist())
                arrays = [c if isinstance(c, pa.Array) else pa.array(c, kind) for c, kind in zip(columns, types)]
                new = pa.StructArray.from_arrays(arrays, added.names)
                yield pa.RecordBatch.from_arrays([part["record"], new], ["record", "added"])
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(run, schema).select(*[F.col(f"record.`{c}`") for c in kept], "added.*")


def list_array(lists: Sequence[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list for each NumPy array."""
    ends = np.cumsum([0, *map(len, lists)])
    values = np.concatenate(lists) if lists else np.empty(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))
