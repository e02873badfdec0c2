"""Ring-position (token) functions for text keys.

Two hashes place keys and virtual nodes on the ring:

* ``murmur_token``: MurmurHash64A of the UTF-8 bytes with seed ``0x1234ABCD``,
  read as a signed 64-bit integer. Spark's own ``hash``/``xxhash64`` are other
  functions, and 64-bit multiplication wraps, so this one runs as an
  Arrow-batched pandas UDF on NumPy ``uint64`` arrays (vectorised per block
  column, not per row).
* ``md5_token``: the first four bytes of the MD5 digest, little-endian, as an
  unsigned number in ``[0, 2**32 - 1]``; built-in expressions only.

A null key gives a null token.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

# MurmurHash64A constants: seed used by the ring, multiplier and shift.
MURMUR_SEED = 0x1234ABCD
MURMUR_M = 0xC6A4A7935BD1E995
MURMUR_R = 47

# Value range of each token kind, as (smallest, largest).
MURMUR_RANGE = (-(2**63), 2**63 - 1)
MD5_RANGE = (0, 2**32 - 1)

_M = np.uint64(MURMUR_M)
_R = np.uint64(MURMUR_R)
_BYTE_SHIFTS = (np.arange(8, dtype=np.uint64) * np.uint64(8)).astype(np.uint64)


def murmur64a(keys: list[bytes]) -> np.ndarray:
    """MurmurHash64A (seed ``MURMUR_SEED``) of each byte string, as signed int64.

    Rows are processed together: each 8-byte block position is one vectorised
    step over the rows that are long enough, after sorting rows by length.
    """
    n = len(keys)
    if n == 0:
        return np.zeros(0, dtype=np.int64)
    lengths = np.fromiter((len(k) for k in keys), dtype=np.int64, count=n)
    order = np.argsort(-lengths, kind="stable")
    lengths_sorted = lengths[order]
    data = np.frombuffer(b"".join(keys[i] for i in order) + b"\0" * 8, dtype=np.uint8)
    starts = np.zeros(n, dtype=np.int64)
    np.cumsum(lengths_sorted[:-1], out=starts[1:])
    nblocks = lengths_sorted // 8

    with np.errstate(over="ignore"):
        h = np.uint64(MURMUR_SEED) ^ (lengths_sorted.astype(np.uint64) * _M)
        max_blocks = int(nblocks[0])
        active = n
        for j in range(max_blocks):
            while active > 0 and nblocks[active - 1] <= j:
                active -= 1
            idx = starts[:active, None] + (8 * j + np.arange(8))
            k = (data[idx].astype(np.uint64) << _BYTE_SHIFTS).sum(axis=1, dtype=np.uint64)
            k = k * _M
            k ^= k >> _R
            k = k * _M
            h[:active] ^= k
            h[:active] = h[:active] * _M

        rem = lengths_sorted & 7
        tail_rows = np.nonzero(rem)[0]
        if tail_rows.size:
            base = starts[tail_rows] + nblocks[tail_rows] * 8
            pos = np.arange(8)
            idx = base[:, None] + pos
            tail = data[idx].astype(np.uint64)
            tail[pos[None, :] >= rem[tail_rows, None]] = 0
            t = (tail << _BYTE_SHIFTS).sum(axis=1, dtype=np.uint64)
            h[tail_rows] ^= t
            h[tail_rows] = h[tail_rows] * _M

        h ^= h >> _R
        h = h * _M
        h ^= h >> _R

    out = np.empty(n, dtype=np.uint64)
    out[order] = h
    return out.view(np.int64)


@F.pandas_udf(LongType())
def _murmur_udf(keys: pd.Series) -> pd.Series:
    mask = keys.isna().to_numpy()
    encoded = [b"" if m else k for k, m in zip(keys.tolist(), mask)]
    hashed = pd.Series(murmur64a(encoded), index=keys.index, dtype="Int64")
    hashed[mask] = pd.NA
    return hashed


def murmur_token(key: Column) -> Column:
    """Signed 64-bit MurmurHash64A token of a binary column, or of a string column's UTF-8 bytes."""
    return _murmur_udf(key.cast("binary"))


def md5_token(key: Column) -> Column:
    """Unsigned 32-bit token: first four MD5 digest bytes read little-endian."""
    hex_digest = F.md5(key.cast("binary"))
    little_endian = F.concat(
        F.substring(hex_digest, 7, 2),
        F.substring(hex_digest, 5, 2),
        F.substring(hex_digest, 3, 2),
        F.substring(hex_digest, 1, 2),
    )
    return F.conv(little_endian, 16, 10).cast("bigint")


# Ship this module's code with the UDF, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HASHES = {
    "murmur": (murmur_token, MURMUR_RANGE),
    "md5": (md5_token, MD5_RANGE),
}
