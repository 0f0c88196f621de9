"""Exchange of many small keyed facts between blocks of texts, packed into few rows.

Texts are dealt to blocks of a few MB by a hash of their key. A block states keys
(hashes of passages, say) to the tasks that own these keys and gets answers back.
Keys for the same owner travel as one row of packed numbers instead of one row each,
and a block states each key once, however many of its texts hold it, so a key that is
found everywhere costs its owner one entry per block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20


def block_count(docs: DataFrame, text: str) -> int:
    """Blocks of about ``BLOCK_BYTES`` of text, at least one per shuffle partition."""
    least = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    return max(least, size // BLOCK_BYTES)


def split_by_owner(keys: np.ndarray, owners: int) -> Iterator[tuple[int, np.ndarray]]:
    """(owner, positions in ``keys``) for each owner that has any of the keys."""
    owner = ((keys >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)
    order = np.argsort(owner, kind="stable")
    owner = owner[order]
    cuts = np.flatnonzero(np.diff(owner)) + 1
    for part in np.split(order, cuts) if len(order) else ():
        yield int(((keys[part[0]] >> np.uint64(32)) * np.uint64(owners)) >> np.uint64(32)), part


def pack(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values).tobytes()


def unpack(column: pa.ChunkedArray, dtype) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), dtype) for chunk in column.chunks for x in chunk]


def pack_planes(values: np.ndarray) -> bytes:
    """Like ``pack``, first bytes first, then second bytes and so on: bytes that are always 0 take no room once compressed."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def unpack_planes(column: pa.ChunkedArray, dtype) -> list[np.ndarray]:
    size = np.dtype(dtype).itemsize
    return [np.ascontiguousarray(part.reshape(size, -1).T).view(dtype).ravel() for part in unpack(column, np.uint8)]
