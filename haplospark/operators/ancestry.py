"""Genetic principal components of a reference panel, and where the persons of two cohorts lie on them.

The components come from the product of persons by persons, which tasks add up over
their markers in blocks.  Its leading eigenvectors are found by block Krylov iteration:
Spark multiplies the staged blocks with a narrow matrix, and only matrices of persons by
a few dozen columns reach Spark's driver.  A second pass over the markers gives the scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.functions.columns import id_field
from haplospark.operators.relatedness import first_lines, genotypes
from haplospark.session import stage

BLOCK_PERSONS = 256
BLOCK_MARKERS = 512
# Pairs of blocks whose sums a task holds at a time (half a megabyte each).
HELD_PAIRS = 256
# Columns that each step of the iteration adds.
STEP_COLUMNS = 64
# An eigenvector is settled when its residual is this small beside the gap to the next eigenvalue.
SETTLED = 1e-6
BLOCKS = "i int, j int, sums binary"


def shared_dosages(target_heads: DataFrame, panel_heads: DataFrame, target_persons: int, panel_persons: int) -> DataFrame:
    """``panel, target``: for each SNP marker of both cohorts, a byte per person with the copies of ALT, or -1."""
    pairs = (first_lines(target_heads.filter("tag = 'M'")).withColumnRenamed("body", "target")
             .join(first_lines(panel_heads.filter("tag = 'M'")).withColumnRenamed("body", "panel"), "marker")
             .select(id_field("marker", 3).alias("ref"), id_field("marker", 4).alias("alt"), "panel", "target"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [[genotypes(r[side], r["ref"], r["alt"], persons).astype(np.int8).tobytes() for r in batch.to_pylist()]
                      for side, persons in (("panel", panel_persons), ("target", target_persons))]
            yield pa.RecordBatch.from_arrays([pa.array(p, pa.binary()) for p in packed], ["panel", "target"])

    return pairs.mapInArrow(pack, "panel binary, target binary")


def standardised(panel: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dosages (markers by persons) less the panel's mean, over its expected deviation; 0 where missing.

    Markers that do not vary in the panel are dropped.
    """
    known = panel >= 0
    n = known.sum(axis=1)
    mean = np.where(known, panel, 0).sum(axis=1) / np.maximum(n, 1)
    keep = (n > 0) & (mean > 0) & (mean < 2)
    mean = mean[keep, None]
    deviation = np.sqrt(mean * (1 - mean / 2))
    panel, target = panel[keep], target[keep]
    return np.where(panel >= 0, (panel - mean) / deviation, 0.0), np.where(target >= 0, (target - mean) / deviation, 0.0)


def _marker_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_MARKERS):
            rows = batch.slice(start, BLOCK_MARKERS)
            yield standardised(*(np.array([np.frombuffer(b, np.int8) for b in rows[side].to_pylist()])
                                 for side in ("panel", "target")))


def _batch(held: dict[tuple[int, int], np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([k[0] for k in held], pa.int32()), pa.array([k[1] for k in held], pa.int32()),
         pa.array([np.ascontiguousarray(v, np.float64).tobytes() for v in held.values()], pa.binary())], ["i", "j", "sums"])


def _added_up(parts: DataFrame) -> DataFrame:
    """One row per ``i, j`` with the sum of its arrays; a task holds one sum at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, total = None, None
        for batch in batches:
            for i, j, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if (i, j) == key:
                    total += np.frombuffer(packed)
                    continue
                if key:
                    yield _batch({key: total})
                key, total = (i, j), np.frombuffer(packed).copy()
        if key:
            yield _batch({key: total})

    return parts.repartition("i", "j").sortWithinPartitions("i", "j").mapInArrow(run, BLOCKS)


def person_products(dosages: DataFrame, persons: int) -> DataFrame:
    """``i, j, sums``: the panel's values times themselves, for blocks of persons from ``i`` and, not before it, ``j``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], np.ndarray] = {}
        for values, _ in _marker_blocks(batches):
            for i in range(0, persons, BLOCK_PERSONS):
                for j in range(i, persons, BLOCK_PERSONS):
                    found = values[:, i:i + BLOCK_PERSONS].T @ values[:, j:j + BLOCK_PERSONS]
                    held[i, j] = held[i, j] + found if (i, j) in held else found
                    if len(held) == HELD_PAIRS:
                        yield _batch(held)
                        held.clear()
        yield _batch(held)

    return _added_up(dosages.mapInArrow(run, BLOCKS))


def _multiplier(products: DataFrame, persons: int) -> Callable[[np.ndarray], np.ndarray]:
    """The product of the whole matrix, of which ``products`` holds the upper blocks, with a narrow one."""

    def times(narrow: np.ndarray) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, j, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    block = np.frombuffer(packed).reshape(min(BLOCK_PERSONS, persons - i), -1)
                    yield _batch({(i, 0): block @ narrow[j:j + BLOCK_PERSONS]})
                    if i != j:
                        yield _batch({(j, 0): block.T @ narrow[i:i + BLOCK_PERSONS]})

        out = np.zeros((persons, narrow.shape[1]))
        for row in _added_up(products.mapInArrow(run, BLOCKS)).toLocalIterator():
            block = np.frombuffer(row["sums"]).reshape(-1, narrow.shape[1])
            out[row["i"]:row["i"] + len(block)] = block
        return out

    return times


def leading_eigenvectors(times: Callable[[np.ndarray], np.ndarray], size: int, k: int,
                         seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest eigenvalues of a symmetric matrix without negative ones, and their vectors as columns.

    The basis grows by ``STEP_COLUMNS`` products a step until the vectors are settled, or it
    spans all there is; then they are exact.  Vanishing eigenvalues are left out.
    """
    fresh = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, min(STEP_COLUMNS, size))))[0]
    basis, images = np.zeros((size, 0)), np.zeros((size, 0))
    while True:
        image = times(fresh)
        basis, images = np.hstack([basis, fresh]), np.hstack([images, image])
        small = basis.T @ images
        values, turns = np.linalg.eigh((small + small.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        top = turns[:, :k]
        vectors = basis @ top
        residuals = np.linalg.norm(images @ top - vectors * values[:k], axis=0)
        gaps = np.abs(np.diff(values[:k + 1]))
        nearest = np.minimum(gaps, np.r_[np.inf, gaps[:-1]]) if len(gaps) == k else np.zeros(len(residuals))
        if basis.shape[1] == size or (residuals <= SETTLED * nearest).all():
            break
        for _ in range(2):  # once more, for what rounding leaves
            image = image - basis @ (basis.T @ image)
        left, lengths, _ = np.linalg.svd(image, full_matrices=False)
        fresh = left[:, lengths > 1e-10 * max(values[0], 1e-300)][:, :size - basis.shape[1]]
        if not fresh.shape[1]:
            break
        fresh = np.linalg.qr(fresh - basis @ (basis.T @ fresh))[0]
    found = values[:k] > 1e-10 * max(values[0], 1e-300)
    return values[:k][found], vectors[:, found]


def ancestry_scores(target_heads: DataFrame, panel_heads: DataFrame, target_persons: int, panel_persons: int,
                    k: int = 10) -> DataFrame:
    """``cohort, person, component, score, share`` for the persons of 'panel' and 'target'.

    Components are the panel's, numbered from 1, strongest first; ``share`` is a
    component's part of the panel's sum of squares.  Panel person 0 never scores below 0.
    A panel with fewer than ``k`` components gives those it has.
    """
    dosages = stage(shared_dosages(target_heads, panel_heads, target_persons, panel_persons))
    products = stage(person_products(dosages, panel_persons))

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"squares": [
                float(np.trace(np.frombuffer(b).reshape(int(np.sqrt(len(b) // 8)), -1))) for b in batch["sums"].to_pylist()]})

    squares = products.filter("i = j").mapInArrow(trace, "squares double").agg(F.sum("squares")).first()[0]
    schema = "cohort string, person long, component int, score double, share double"
    if not squares:
        return dosages.sparkSession.createDataFrame([], schema)
    values, vectors = leading_eigenvectors(_multiplier(products, panel_persons), panel_persons, k)
    # A marker's weights are its values times these; all markers together then have length one.
    weights = np.where(vectors[0] < 0, -1, 1) * vectors / np.sqrt(values)
    shares = values / squares

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((panel_persons, len(values))), np.zeros((target_persons, len(values)))]
        for panel, target in _marker_blocks(batches):
            markers = panel @ weights
            totals[0] += panel.T @ markers
            totals[1] += target.T @ markers
        for cohort, total in enumerate(totals):
            for start in range(0, len(total), BLOCK_PERSONS):
                yield _batch({(cohort, start): total[start:start + BLOCK_PERSONS]})

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cohort, start, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                scores = np.frombuffer(packed).reshape(-1, len(values))
                person, component = (x.ravel() for x in np.indices(scores.shape))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([("panel", "target")[cohort]] * scores.size), pa.array(person + start, pa.int64()),
                     pa.array(component + 1, pa.int32()), pa.array(scores.ravel()), pa.array(shares[component])],
                    ["cohort", "person", "component", "score", "share"])

    return _added_up(dosages.mapInArrow(score, BLOCKS)).mapInArrow(rows, schema)
