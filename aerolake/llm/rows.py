"""Carrying whole input rows through an operator, and reading rows inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def packed(df: DataFrame, without: Iterable[str] = ()) -> Column:
    """The columns of a table as one struct, so that none clashes with an operator's own; null if there are none."""
    kept = [df[f"`{c}`"] for c in df.columns if c not in without]
    return (F.struct(*kept) if kept else F.lit(None).cast("int")).alias("row")


def unpacked(df: DataFrame) -> DataFrame:
    """The struct's columns again, followed by the operator's results, which replace namesakes."""
    results = [c for c in df.columns if c != "row"]
    carried = df.schema["row"].dataType
    names = carried.names if isinstance(carried, StructType) else []
    return df.select(*[F.col(f"row.`{c}`") for c in names if c not in results], *results)


def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of Arrow batches as tuples, converted a thousand at a time to bound memory."""
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            yield from zip(*(c.to_pylist() for c in batch.slice(at, 1000).columns))


def batched(columns: Iterable[dict[str, np.ndarray]], least: int = 100_000) -> Iterator[pa.RecordBatch]:
    """Join short column arrays, one dict for each text, into batches of at least so many rows."""
    held: list[dict[str, np.ndarray]] = []
    size = 0
    for part in columns:
        held.append(part)
        size += len(next(iter(part.values())))
        if size >= least:
            yield _joined(held)
            held, size = [], 0
    if size:
        yield _joined(held)


def _joined(parts: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
    whole = {name: np.concatenate([p[name] for p in parts]) for name in parts[0]}
    return pa.RecordBatch.from_pydict({name: pa.array(x.view(np.int64) if x.dtype == np.uint64 else x)
                                       for name, x in whole.items()})
