"""Arrow record batches from Python rows, typed by a Spark schema string."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa

_KINDS = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_(),
          "string": pa.string(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64()),
          "array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string())}


def to_batch(rows: Iterable[tuple], schema: str) -> pa.RecordBatch:
    """A batch of ``rows`` with the columns of ``schema`` ("a int, b long")."""
    names, kinds = zip(*(c.split(" ") for c in schema.split(", ")))
    columns = list(zip(*rows)) or [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, _KINDS[k]) for c, k in zip(columns, kinds)], names=names)
