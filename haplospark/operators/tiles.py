"""Marker lines turned into haplotype rows, a tile of packed bytes at a time.

A phased file has one line per marker; a model needs one row per haplotype.
Tasks encode their lines, cut them into tiles of markers by haplotypes, and send
each tile as one row with a byte per call.  All tiles of one block of haplotypes
meet in one task.  A gene with many features has lower blocks, so that a task holds
about ``BLOCK_CALLS`` calls, however many markers and haplotypes there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_HAPLOTYPES = 1024
TILE_MARKERS = 512
BLOCK_CALLS = 1 << 24
MISSING = -1


def encode_line(body: str | None, ref: str, alt: str, width: int) -> np.ndarray:
    """A line's calls of haplotypes ``0..width-1``: 0 for ``ref``, 1 for ``alt``, MISSING for anything else.

    A missing line, and what a short line lacks, is MISSING.
    """
    out = np.full(width, MISSING, np.int8)
    codes = {alt: 1, ref: 0}
    tokens = body.split(" ")[2:width + 2] if body else []
    out[:len(tokens)] = [codes.get(t, MISSING) for t in tokens]
    return out


def block_height(n_features: int) -> int:
    """Haplotypes of one block."""
    return max(1, min(TILE_HAPLOTYPES, BLOCK_CALLS // max(n_features, 1)))


def _tiles(lines: DataFrame, width: int, height: int) -> DataFrame:
    """``gene, block, markers, calls``: feature numbers and their calls for a block of ``height`` haplotypes."""

    def tiles(gene: str, markers: list[int], calls: list[np.ndarray]) -> pa.RecordBatch:
        starts = range(0, width, height)
        table = np.array(calls)
        return pa.RecordBatch.from_arrays(
            [pa.array([gene] * len(starts), pa.string()), pa.array(range(len(starts)), pa.int32()),
             pa.array([np.array(markers, np.int32).tobytes()] * len(starts), pa.binary()),
             pa.array([table[:, s:s + height].tobytes() for s in starts], pa.binary())],
            ["gene", "block", "markers", "calls"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, tuple[list, list]] = {}
        # a few lines at a time become Python strings
        for batch in (b.slice(start, TILE_MARKERS) for b in batches for start in range(0, len(b), TILE_MARKERS)):
            for gene, marker, ref, alt, body in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                markers, calls = waiting.setdefault(gene, ([], []))
                markers.append(marker)
                calls.append(encode_line(body, ref, alt, width))
                if len(markers) == TILE_MARKERS:
                    yield tiles(gene, *waiting.pop(gene))
        for gene, held in waiting.items():
            yield tiles(gene, *held)

    return (lines.select("gene", "feature_idx", "ref", "alt", "body")
            .mapInArrow(run, "gene string, block int, markers binary, calls binary"))


def haplotype_vectors(lines: DataFrame, width: int, n_features: int | None = None) -> DataFrame:
    """``gene, hap, x``: the 0/1 vector of each haplotype ``0..width-1``, NULL where a call is missing.

    ``lines`` has one row for each feature of a gene: ``gene, feature_idx, ref, alt``
    and ``body``, the marker's line or NULL.  No gene has more than ``n_features``;
    without it, ``lines`` are counted first.
    """
    if n_features is None:
        n_features = lines.groupBy("gene").count().agg(F.max("count").alias("n")).first()["n"] or 0
    height = block_height(n_features)

    def turn(table: pa.Table) -> pa.Table:
        gene, block = table["gene"][0].as_py(), table["block"][0].as_py()
        haps = np.arange(block * height, min((block + 1) * height, width))
        markers = [np.frombuffer(m, np.int32) for m in table["markers"].to_pylist()]
        x = np.full((len(haps), sum(map(len, markers))), MISSING, np.int8)
        for numbers, calls in zip(markers, table["calls"].to_pylist(), strict=True):
            x[:, numbers] = np.frombuffer(calls, np.int8).reshape(len(numbers), len(haps)).T
        offsets = np.arange(len(haps) + 1, dtype=np.int32) * x.shape[1]
        vectors = pa.ListArray.from_arrays(pa.array(offsets), pa.array(x.ravel(), mask=x.ravel() == MISSING))
        return pa.table({"gene": [gene] * len(haps), "hap": haps, "x": vectors})

    return _tiles(lines, width, height).groupBy("gene", "block").applyInArrow(turn, "gene string, hap long, x array<tinyint>")
