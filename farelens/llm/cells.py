"""Counter tables of fixed size that Spark tasks fill and that broadcast well.

A table has ``2^bits`` counters.  Tasks count into their own copy and send it in
compressed blocks; blocks are added up where they meet, one at a time, so neither a task
nor the driver ever holds more than a few tables, however many tasks there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 16


def blocks_of(table: np.ndarray) -> pa.RecordBatch:
    """The blocks of a task's table that hold anything."""
    parts = table.reshape(-1, min(BLOCK, len(table)))
    used = np.flatnonzero(parts.any(1))
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array([_packed(parts[i]) for i in used], pa.binary())], ["block", "cells"])


def _packed(part: np.ndarray) -> bytes:
    return pa.compress(np.ascontiguousarray(part), codec="zstd", asbytes=True)


def merged_table(blocks: DataFrame, bits: int, kind: type, merge: Callable = np.add) -> np.ndarray:
    """One table from the blocks (``block``, ``cells``) of all tasks."""
    size = min(BLOCK, 1 << bits) * np.dtype(kind).itemsize

    def unpacked(cells: bytes | pa.Buffer) -> np.ndarray:
        return np.frombuffer(pa.decompress(cells, size, codec="zstd"), kind)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                new = unpacked(cells.as_buffer())
                totals[block] = merge(totals[block], new) if block in totals else new.copy()
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int32()), pa.array([_packed(x) for x in totals.values()], pa.binary())], ["block", "cells"])

    table = np.zeros(1 << bits, kind)
    parts = table.reshape(-1, min(BLOCK, len(table)))
    # The merged blocks are no more than the table itself, and one job fetches them from all partitions.
    for row in blocks.repartition("block").mapInArrow(add, "block int, cells binary").collect():
        parts[row.block] = unpacked(bytes(row.cells))
    return table


def membership(keys: DataFrame, bits: int = 24) -> Callable[[Column], Column]:
    """A test whether a 64-bit hash may be among ``keys``, a single column of such hashes.

    It is never wrong about hashes that are, and tells nearly all others apart
    while the keys are fewer than the table's ``2^bits`` places.  Use it to thin out rows
    before an exact join.
    """

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << bits, np.bool_)
        for batch in batches:
            table[batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - bits)] = True
        yield blocks_of(table)

    table = merged_table(keys.mapInArrow(mark, "block int, cells binary"), bits, np.bool_, np.logical_or)
    shared = keys.sparkSession.sparkContext.broadcast(np.packbits(table, bitorder="little"))

    @F.pandas_udf("boolean")
    def may_hold(hashes: pd.Series) -> pd.Series:
        at = hashes.to_numpy(np.int64).view(np.uint64) >> np.uint64(64 - bits)
        return pd.Series((shared.value[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool))

    return may_hold
