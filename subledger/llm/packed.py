"""Tables that tasks exchange in bulk: a row for each receiver, with the values as arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import types as T

LONGS, INTS = pa.list_(pa.int64()), pa.list_(pa.int32())
#: The type of columns whose arrays of whole numbers are squeezed.
SQUEEZED = pa.binary()


def spark_schema(schema: pa.Schema) -> T.StructType:
    from pyspark.sql.pandas.types import from_arrow_schema

    return from_arrow_schema(schema)


def signed(x: np.ndarray) -> np.ndarray:
    """Unsigned hashes as Spark's longs."""
    return x.view(np.int64)


def part_of(key: np.ndarray, parts: int) -> np.ndarray:
    """The part that deals with each hashed key."""
    return ((key >> np.uint64(20)) % np.uint64(parts)).astype(np.int64)


def squeeze(values: np.ndarray) -> bytes:
    """Whole numbers in little space, least if they ascend: then only the steps between them are kept."""
    values = values.astype(np.uint64)
    steps = bool((values[1:] >= values[:-1]).all())
    if steps:
        values = np.diff(values, prepend=np.uint64(0))
    # All lowest bytes come first, then all second ones, up to the highest that any value needs.
    width = (int(values.max(initial=0)).bit_length() + 7) // 8
    data = values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()
    return len(values).to_bytes(4, "little") + bytes([width, steps]) + pa.compress(data, "zstd", asbytes=True)


def unsqueeze(data: bytes) -> np.ndarray:
    """The numbers that were squeezed, as unsigned ones."""
    size, width, steps = int.from_bytes(data[:4], "little"), data[4], data[5]
    values = np.zeros((size, 8), np.uint8)
    values[:, :width] = np.frombuffer(pa.decompress(data[6:], size * width, "zstd", asbytes=True), np.uint8).reshape(width, size).T
    values = values.view("<u8").ravel()
    return np.cumsum(values, dtype=np.uint64) if steps else values


def lengths(table: pa.Table, column: str) -> np.ndarray:
    """How many values each row of an array column has."""
    if table[column].type == SQUEEZED:
        return np.array([int.from_bytes(x.as_py()[:4], "little") for x in table[column]], np.int64)
    return np.array([len(x) for x in table[column]], np.int64)


def arrays(values: np.ndarray, ends: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An array column of this ``kind``; its rows have the values between one of the ``ends`` and the next."""
    if kind == SQUEEZED:
        return pa.array([squeeze(values[a:b]) for a, b in zip(ends, ends[1:])], kind)
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values))


def flat(table: pa.Table, column: str, kind: type) -> np.ndarray:
    """All values of an array column, one row after another."""
    if table[column].type == SQUEEZED:
        values = [unsqueeze(x.as_py()) for x in table[column] if x.is_valid]
    else:
        values = [np.asarray(x.values) for x in table[column] if x.values is not None]
    return np.concatenate(values).astype(kind) if values else np.empty(0, kind)


def order_of(part: np.ndarray) -> np.ndarray:
    """The order that puts values of one part together. Small numbers are sorted several times as fast in a narrow type."""
    return np.argsort(part.astype(np.min_scalar_type(part.max(initial=0))), kind="stable")


def rows(columns: dict[str, np.ndarray], by: np.ndarray, fixed: dict[str, int], name: str, schema: pa.Schema) -> pa.Table:
    """One row for each value of ``by``, called ``name``, with the columns' values as arrays."""
    order = order_of(by)
    group, first = np.unique(by[order], return_index=True)
    ends = np.r_[first, len(by)] if len(by) else np.array([0])
    made = {name: group} | {k: np.full(len(group), v) for k, v in fixed.items()}
    made |= {k: arrays(v[order], ends, schema.field(k).type) for k, v in columns.items()}
    return pa.table([pa.array(made[f.name]).cast(f.type) for f in schema], schema=schema)
