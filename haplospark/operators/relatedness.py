"""Genetic agreement between the persons of two cohorts, from products of genotype blocks.

Two persons agree at a marker if they carry the same number of ALT alleles.  For a
block of target persons, a block of panel persons and a few hundred markers, the
number of agreements is a sum of matrix products over the three possible genotypes.
Tasks add these up over their own markers, Spark brings the sums of each pair of
blocks together, and only the best panel person of each target person leaves it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.functions.columns import id_field, is_four_field_id
from haplospark.operators.tiles import encode_line
from haplospark.sources.phased import marker_lines

BLOCK_PERSONS = 256
BLOCK_MARKERS = 512
# Pairs of blocks whose sums a task holds at a time (half a megabyte each).
HELD_PAIRS = 256


def first_lines(heads: DataFrame) -> DataFrame:
    """``marker, body``: the lowest-ord line of every SNP marker."""
    return (marker_lines(heads).filter(is_four_field_id("marker")).groupBy("marker")
            .agg(F.min_by("body", "ord").alias("body")))


def genotypes(body: str, ref: str, alt: str, persons: int) -> np.ndarray:
    """Copies of ``alt`` per person; -1 unless both calls are ``ref`` or ``alt``."""
    calls = encode_line(body, ref, alt, 2 * persons).reshape(-1, 2)
    return np.where((calls < 0).any(axis=1), -1, calls.sum(axis=1))


def _agreements(target: np.ndarray, panel: np.ndarray) -> np.ndarray:
    """For each pair of persons: markers where both have a genotype, and those where it is equal."""
    known = (target >= 0).astype(np.float32).T @ (panel >= 0).astype(np.float32)
    same = sum((target == g).astype(np.float32).T @ (panel == g).astype(np.float32) for g in range(3))
    return np.stack([known, same]).astype(np.int64)


def closest_persons(target_heads: DataFrame, panel_heads: DataFrame, target_persons: int, panel_persons: int) -> DataFrame:
    """``target_person, panel_person, n_markers, n_same, share``: the panel person with the highest share of
    equal genotypes among the markers that both cohorts have; ties go to the lowest panel person.

    Persons without a common genotype with anyone are left out.
    """
    pairs = (first_lines(target_heads).withColumnRenamed("body", "target")
             .join(first_lines(panel_heads).withColumnRenamed("body", "panel"), "marker")
             .select(id_field("marker", 3).alias("ref"), id_field("marker", 4).alias("alt"), "target", "panel"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], np.ndarray] = {}

        def sums() -> pa.RecordBatch:
            keys = list(held)
            out = pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in keys], pa.int32()), pa.array([k[1] for k in keys], pa.int32()),
                 pa.array([held[k].astype(np.int32).tobytes() for k in keys], pa.binary())], ["target", "panel", "sums"])
            held.clear()
            return out

        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_MARKERS):
                rows = batch.slice(start, BLOCK_MARKERS).to_pylist()
                target = np.array([genotypes(r["target"], r["ref"], r["alt"], target_persons) for r in rows])
                panel = np.array([genotypes(r["panel"], r["ref"], r["alt"], panel_persons) for r in rows])
                for i in range(0, target_persons, BLOCK_PERSONS):
                    for j in range(0, panel_persons, BLOCK_PERSONS):
                        found = _agreements(target[:, i:i + BLOCK_PERSONS], panel[:, j:j + BLOCK_PERSONS])
                        held[i, j] = held[i, j] + found if (i, j) in held else found
                        if len(held) == HELD_PAIRS:
                            yield sums()
        yield sums()

    def best(table: pa.Table) -> pa.Table:
        i, j = table["target"][0].as_py(), table["panel"][0].as_py()
        width = min(BLOCK_PERSONS, panel_persons - j)
        total = np.zeros((2, min(BLOCK_PERSONS, target_persons - i), width), np.int64)
        for packed in table["sums"]:
            total += np.frombuffer(packed.as_py(), np.int32).reshape(total.shape)
        known, same = total
        share = np.where(known > 0, same / np.maximum(known, 1), -1.0)
        panel = share.argmax(axis=1)
        target = np.flatnonzero(share.max(axis=1) >= 0)
        panel = panel[target]
        return pa.table({"target_person": target + i, "panel_person": panel + j, "n_markers": known[target, panel],
                         "n_same": same[target, panel], "share": share[target, panel]})

    columns = ["panel_person", "n_markers", "n_same", "share"]
    rank = F.struct((-F.col("share")).alias("worse"), "panel_person")
    return (pairs.mapInArrow(count, "target int, panel int, sums binary").groupBy("target", "panel")
            .applyInArrow(best, "target_person long, panel_person long, n_markers long, n_same long, share double")
            .groupBy("target_person").agg(F.min_by(F.struct(*columns), rank).alias("best"))
            .select("target_person", "best.*"))
