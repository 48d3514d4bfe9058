"""Embedding vectors as whole numbers, so that sums and distances are exact on any number of machines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Components are held within these bounds, so that distances fit into 64 bits.
LARGEST = 1 << 26


def integer_vectors(table: DataFrame, scale: int, dimensions: int, *columns: str) -> DataFrame:
    """``columns`` and components: floor(scale * x) of each component, packed as 32-bit integers.

    Vectors that are null, have another number of components, or hold a null or
    non-finite one are dropped.
    """
    names = [*columns, "components"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(vectors), dimensions), False))
            values = batch.column("embedding").flatten().cast(pa.float64()).fill_null(np.nan)
            values = values.to_numpy(zero_copy_only=False).reshape(-1, dimensions)
            finite = np.isfinite(values).all(axis=1)
            batch = batch.filter(pa.array(finite))
            whole = np.clip(np.floor(scale * values[finite]), -LARGEST, LARGEST).astype(np.int32)
            packed = pa.array([row.tobytes() for row in whole], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), packed], names)

    fields = [f"{c} {table.schema[c].dataType.simpleString()}" for c in columns]
    return table.select(*columns, F.col("embedding").cast("array<double>").alias("embedding")).mapInArrow(
        run, ", ".join([*fields, "components binary"]))


def unpack(components: pa.Array, dimensions: int) -> np.ndarray:
    """The packed vectors as rows of 64-bit integers."""
    return np.frombuffer(b"".join(components.to_pylist()), np.int32).reshape(-1, dimensions).astype(np.int64)


def floor_means(totals: DataFrame, groups: int, dimensions: int, old: np.ndarray) -> np.ndarray:
    """Each group's componentwise floor(sum / count); a group without vectors keeps its ``old`` row.

    ``totals`` has the columns group, position and total, where position
    ``dimensions`` holds the count.  At most groups * (dimensions + 1) rows
    reach the driver.
    """
    sums = [[0] * (dimensions + 1) for _ in range(groups)]
    for row in totals.groupBy("group", "position").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        sums[row["group"]][row["position"]] = int(row["total"])
    return np.array([[s // count for s in means] if count else kept.tolist()
                     for (*means, count), kept in zip(sums, old, strict=True)], np.int64).reshape(old.shape)


def total_rows(sums: np.ndarray) -> pa.RecordBatch:
    """A batch's sums (groups by positions) in the columns that ``floor_means`` takes."""
    group, position = (a.ravel().astype(np.int32) for a in np.indices(sums.shape))
    return pa.RecordBatch.from_arrays([pa.array(group), pa.array(position), pa.array(sums.ravel())],
                                      ["group", "position", "total"])


TOTAL_COLUMNS = "group int, position int, total long"
