"""Helpers that several training-data operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringtide.session import run_dir

# Largest lookup table, in bytes of its values, that is copied to every task.
BROADCAST_BYTES = 32 << 20


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared work folder and read back.

    Later steps read the files instead of repeating the work, a lost executor
    takes nothing with it, and Spark knows the table's true size when it plans
    joins.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(table: DataFrame, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Mark ``table`` for a broadcast join if its values fit in ``limit`` bytes.

    Beyond the limit the table is returned as it is, and Spark joins by shuffling.
    Pass a stored table: it is read once for its size and once for the join.
    """
    size = table.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(table) if size <= limit else table


def text_slices(batch: pa.RecordBatch, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``text`` takes about ``size`` bytes, so that memory stays bounded."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
    cuts = np.flatnonzero(np.diff(ends // size)) + 1
    for first, last in zip([0, *cuts], [*cuts, batch.num_rows]):
        if last > first:
            yield batch.slice(first, last - first)


def whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Cut a stream of frames, sorted by ``keys``, so that no group spans two frames.

    Each frame yielded holds many complete groups, which spares a call per group.
    """
    held: list[pd.DataFrame] = []
    for frame in frames:
        if frame.empty:
            continue
        last = np.ones(len(frame), dtype=bool)
        for key in keys:
            last &= (frame[key] == frame[key].iloc[-1]).to_numpy()
        cut = int(np.argmax(last))
        if held and cut == 0 and all(frame[k].iloc[0] == held[-1][k].iloc[-1] for k in keys):
            held.append(frame)
            continue
        held.append(frame.iloc[:cut])
        whole = pd.concat(held, ignore_index=True)
        if not whole.empty:
            yield whole
        held = [frame.iloc[cut:]]
    if held:
        yield pd.concat(held, ignore_index=True)


def group_slices(frame: pd.DataFrame, keys: list[str]) -> Iterator[slice]:
    """The row ranges of the groups in a frame sorted by ``keys``."""
    changed = np.zeros(len(frame), dtype=bool)
    changed[0] = True
    for key in keys:
        values = frame[key].to_numpy()
        changed[1:] |= values[1:] != values[:-1]
    starts = np.flatnonzero(changed)
    for start, end in zip(starts, np.append(starts[1:], len(frame))):
        yield slice(int(start), int(end))
