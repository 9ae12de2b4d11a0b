"""Numpy arrays as binary columns, grouped by bucket.

Corpus operators exchange billions of small values (hashes, positions, counts).
As rows each would cost tens of bytes and much of the shuffle's time; here a task
sends each bucket one row that holds its values as arrays.  Bytes of equal
significance lie together, so the shuffle's compression removes the leading zeros
of ids and positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession


def bucket_count(spark: SparkSession, per_partition: int = 4) -> int:
    """Buckets for a packed exchange: a few for each shuffle partition, as a prime number, so
    that ids with a common step are dealt evenly."""
    n = per_partition * int(spark.conf.get("spark.sql.shuffle.partitions")) | 1
    while any(n % k == 0 for k in range(3, int(n ** 0.5) + 1, 2)):
        n += 2
    return n


def pack(values: np.ndarray) -> bytes:
    size = values.dtype.itemsize
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, size).T.tobytes()


def unpack(data: bytes, dtype) -> np.ndarray:
    size = np.dtype(dtype).itemsize
    planes = np.frombuffer(data, dtype=np.uint8).reshape(size, -1)
    return np.ascontiguousarray(planes.T).view(dtype).reshape(-1)


def by_bucket(bucket: np.ndarray, **arrays: np.ndarray) -> Iterator[tuple[int, dict]]:
    """The entries of equally long arrays, bucket by bucket, in their order."""
    order = np.argsort(bucket, kind="stable")
    sorted_ = bucket[order]
    cuts = np.flatnonzero(np.diff(sorted_)) + 1
    for part in np.split(order, cuts) if len(order) else ():
        yield int(bucket[part[0]]), {k: a[part] for k, a in arrays.items()}


def packed_rows(rows: list[tuple[int, dict]], names: list[str]) -> pa.RecordBatch:
    """A batch with the column ``bucket`` and one binary column for each name."""
    return pa.record_batch(
        [pa.array([b for b, _ in rows], pa.int32()),
         *(pa.array([pack(a[n]) for _, a in rows], pa.binary()) for n in names)],
        names=["bucket", *names])


def unpacked(table: pa.Table, **types) -> dict[str, np.ndarray]:
    """The arrays of all rows of a table, end to end."""
    return {name: np.concatenate([unpack(x.as_py(), kind) for x in table[name]]
                                 or [np.zeros(0, dtype=kind)]) for name, kind in types.items()}
