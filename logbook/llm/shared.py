"""Helpers shared by the operators: tables that cut lineage, and batches that end at group borders."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

from logbook.plans.workspace import new_run_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet in the shared folder and read back.

    Later passes read the files instead of repeating the work, and a lost executor costs only the
    tasks it ran.  The schema is carried over, so an empty table stays readable.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], rows: int = 500_000) -> Iterator[pa.Table]:
    """Tables of about ``rows`` rows that never split a group.

    The incoming batches must be sorted by ``keys`` (whole numbers without nulls), with every group
    in one partition.  Memory is bounded by ``rows`` plus the largest group.
    """
    held: list[pa.RecordBatch] = []
    count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        count += batch.num_rows
        if count < rows:
            continue
        table = pa.Table.from_batches(held)
        ids = np.stack([table.column(k).to_numpy() for k in keys])
        borders = np.flatnonzero((ids[:, 1:] != ids[:, :-1]).any(axis=0))
        if not len(borders):
            continue
        cut = int(borders[-1]) + 1
        yield table.slice(0, cut)
        held = table.slice(cut).combine_chunks().to_batches()
        count = table.num_rows - cut
    if held:
        yield pa.Table.from_batches(held)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose ``column`` holds about ``size`` bytes, for very long texts."""
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        parts = np.cumsum(lengths.astype(np.int64)) // size
        starts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]
        for a, b in zip(starts, starts[1:], strict=False):
            yield batch.slice(a, b - a)
