"""Vectors compressed to short codes: one codebook entry for each part of a vector.

Codebooks are learned by Lloyd's rounds over cover trees.  Every task builds trees
over its own vectors once, one for each part.  A tree's node covers all its points
within a radius, and points are stored in tree order as running sums, so the sum
over any subtree is one subtraction.  In each round a node whose centre is closer to
one entry than to all others by more than twice the radius gives its whole subtree
to that entry.  Only other nodes are opened, down to single points.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.llm.orchard_clusters import centroid_digest, squared_distance
from haplospark.llm.texts import broadcast_if_under
from haplospark.llm.vectors import TOTAL_COLUMNS, floor_means, integer_vectors, total_rows, unpack
from haplospark.session import stage

PARTS = 8
ENTRIES = 16
ROUNDS = 6
SCALE = 4096
DIMENSIONS = 64
TREE_VECTORS = 4096
LEAF_POINTS = 8


@dataclass
class CoverTree:
    """Nodes by level; node i has the points ``begin[i]`` to ``end[i]`` in tree order."""
    order: np.ndarray    # which point stands where
    begin: np.ndarray
    end: np.ndarray
    radius: np.ndarray   # of the node's points around the first of them
    child: np.ndarray    # first of its children; 0 for a leaf
    children: np.ndarray
    sums: np.ndarray     # of all points before each place

    def points(self, places: np.ndarray) -> np.ndarray:
        return self.sums[places + 1] - self.sums[places]


def _centres(points: np.ndarray, group: np.ndarray, radius: np.ndarray) -> np.ndarray:
    """A centre for each point, within ``radius`` of it and of the same group.

    In each round, the first point of a group that has no centre becomes one.
    ``group`` is sorted.
    """
    centre = np.full(len(points), -1)
    left = np.arange(len(points))
    while len(left):
        new = np.append(True, group[left[1:]] != group[left[:-1]])
        chosen = left[np.flatnonzero(new)[np.cumsum(new) - 1]]
        covered = (squared_distance(points[left], points[chosen]) <= radius[left] ** 2) | (left == chosen)
        centre[left[covered]] = chosen[covered]
        left = left[~covered]
    return centre


def build_tree(points: np.ndarray) -> CoverTree:
    """A cover tree whose radii halve from level to level."""
    n = len(points)
    order = np.arange(n)
    begin, end = np.array([0]), np.array([n])
    reach = np.sqrt(squared_distance(points, points[0]).max())
    levels, known = [], 0
    while len(begin):
        size = end - begin
        item = np.repeat(np.arange(len(begin)), size)
        place = np.arange(len(item)) - np.repeat(np.cumsum(size) - size, size) + begin[item]
        away = squared_distance(points[order[place]], points[order[begin[item]]])
        radius = np.sqrt(np.maximum.reduceat(away, np.cumsum(size) - size))
        open_ = (size > LEAF_POINTS) & (radius > 0)
        reach /= 2
        mine = open_[item]
        place, item = place[mine], item[mine]
        centre = _centres(points[order[place]], item, np.minimum(reach, radius[item] / 2))
        # Points of one centre next to each other, the centre first.
        sort = np.lexsort((np.arange(len(centre)) != centre, centre, item))
        order[place] = order[place[sort]]
        centre, item = centre[sort], item[sort]
        starts = np.flatnonzero(np.append(True, centre[1:] != centre[:-1])) if len(centre) else centre
        children = np.bincount(item[starts], minlength=len(begin))
        known += len(begin)
        levels.append((begin, end, radius, np.where(open_, known + np.cumsum(children) - children, 0), children))
        begin = place[starts]
        end = begin + np.diff(np.append(starts, len(centre)))
    columns = [np.concatenate(c) for c in zip(*levels, strict=True)]
    return CoverTree(order, *columns, np.vstack([np.zeros((1, points.shape[1]), np.int64), np.cumsum(points[order], axis=0)]))


def assign_tree(tree: CoverTree, entries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """begin, end and nearest entry of ranges of points, which together are all of them; ties take the first entry."""
    nodes = np.arange(min(1, len(tree.begin)))
    while len(nodes):
        begin, end, radius = tree.begin[nodes], tree.end[nodes], tree.radius[nodes]
        away = np.sqrt(squared_distance(tree.points(begin)[:, None], entries[None]))
        nearest = away.argmin(axis=1)
        least = away[np.arange(len(nodes)), nearest]
        away[np.arange(len(nodes)), nearest] = np.inf
        second = away.min(axis=1)
        # The margin covers rounding of the square roots.
        sure = second - least > 2 * radius + 1e-9 * (1 + least)
        yield begin[sure], end[sure], nearest[sure]
        rest = nodes[~sure]
        leaves, inner = rest[tree.children[rest] == 0], rest[tree.children[rest] > 0]
        size = tree.end[leaves] - tree.begin[leaves]
        place = np.arange(size.sum()) + np.repeat(tree.begin[leaves] - np.cumsum(size) + size, size)
        exact = squared_distance(tree.points(place)[:, None], entries[None]).argmin(axis=1)
        yield place, place + 1, exact
        count = tree.children[inner]
        nodes = np.arange(count.sum()) + np.repeat(tree.child[inner] - np.cumsum(count) + count, count)


_TREE_FIELDS = {"order": np.int64, "begin": np.int64, "end": np.int64, "radius": np.float64, "child": np.int64,
                "children": np.int64, "sums": np.int64}
_TREES = pa.list_(pa.struct([(name, pa.binary()) for name in _TREE_FIELDS]))


def _load_tree(packed: dict[str, bytes], width: int) -> CoverTree:
    fields = {name: np.frombuffer(packed[name], kind) for name, kind in _TREE_FIELDS.items()}
    return CoverTree(**fields | {"sums": fields["sums"].reshape(-1, width)})


def cover_trees(vectors: DataFrame, parts: int, width: int) -> DataFrame:
    """One row for up to TREE_VECTORS vectors: their ids and labels, and a tree for each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TREE_VECTORS):
                some = batch.slice(start, TREE_VECTORS)
                points = unpack(some.column("components"), parts * width)
                trees = [build_tree(np.ascontiguousarray(part)) for part in np.split(points, parts, axis=1)]
                packed = [{name: getattr(t, name).astype(kind).tobytes() for name, kind in _TREE_FIELDS.items()} for t in trees]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([some.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                     pa.array([some.column("label").to_pylist()], pa.list_(pa.int64())), pa.array([packed], _TREES)],
                    ["vec_ids", "labels", "trees"])

    fields = ", ".join(f"{name}: binary" for name in _TREE_FIELDS)
    return vectors.mapInArrow(run, f"vec_ids array<long>, labels array<long>, trees array<struct<{fields}>>")


def encode_vectors(table: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE,
                   dimensions: int = DIMENSIONS) -> tuple[DataFrame, np.ndarray]:
    """vec_id, label, code and error of each vector, and the codebooks (parts, entries, components).

    Components become floor(scale * x); see ``integer_vectors`` for the vectors that are
    dropped.  Vectors are cut into ``parts`` of equal width.  A codebook starts as the
    parts of the vectors with the smallest ids.  Each round moves an entry to the
    componentwise floor(sum / count) of its parts, or leaves it if it has none.
    ``code`` has a byte for each part, its nearest entry; ``error`` is the sum of their
    squared distances.  Repeated rows count as often as they occur.  With fewer vectors
    than entries the codebooks are shorter; without any, the result is empty.
    """
    if dimensions % parts or entries > 256:
        raise ValueError("parts must have equal widths, and a codebook at most 256 entries")
    width = dimensions // parts
    vectors = stage(integer_vectors(table.select(F.col("vec_id").cast("long").alias("vec_id"),
                                                 F.col("label").cast("long").alias("label"), "embedding"),
                                    scale, dimensions, "vec_id", "label"))
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "components").limit(entries).select("components").toArrow()
    books = unpack(first.column("components"), dimensions).reshape(-1, parts, width).transpose(1, 0, 2)
    size = books.shape[1]
    trees = stage(cover_trees(vectors, parts, width))

    def moved(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.zeros((parts, size, width + 1), np.int64)
            for row in batch.column("trees").to_pylist():
                for total, packed, book in zip(sums, row, books, strict=True):
                    tree = _load_tree(packed, width)
                    for begin, end, entry in assign_tree(tree, book):
                        np.add.at(total, entry, np.column_stack([tree.sums[end] - tree.sums[begin], end - begin]))
            yield total_rows(sums.reshape(parts * size, width + 1))

    for _ in range(rounds if size else 0):
        books = floor_means(trees.mapInArrow(moved, TOTAL_COLUMNS), parts * size, width,
                            books.reshape(parts * size, width)).reshape(parts, size, width)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, row in zip(*(batch.column(c).to_pylist() for c in batch.schema.names), strict=True):
                codes, error = np.zeros((len(ids), parts), np.uint8), np.zeros(len(ids), np.int64)
                for part, (packed, book) in enumerate(zip(row, books, strict=True)):
                    tree = _load_tree(packed, width)
                    for begin, end, entry in assign_tree(tree, book):
                        length = end - begin
                        place = np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)
                        codes[tree.order[place], part] = np.repeat(entry, length)
                    error[tree.order] += squared_distance(np.diff(tree.sums, axis=0), book[codes[tree.order, part]])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(labels, pa.int64()), pa.array(map(bytes, codes), pa.binary()),
                     pa.array(error)], ["vec_id", "label", "code", "error"])

    return trees.mapInArrow(coded, "vec_id long, label long, code binary, error long"), books


def with_label_error(coded: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, code (hexadecimal), error, label_error (summed over the label's vectors, nulls together), codebooks_sha256."""
    coded = stage(coded)
    errors = stage(coded.groupBy("label").agg(F.sum("error").alias("label_error")))
    return (coded.alias("c").join(broadcast_if_under(errors).alias("e"), F.expr("c.label <=> e.label"))
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
                    F.lit(centroid_digest(books)).alias("codebooks_sha256")))
