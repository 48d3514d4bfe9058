"""Multi-class gradient-boosted trees with a softmax objective, many models per Spark job.

Training rows are ``gene, hap, label_id, weight, fold, x`` where ``x`` is an
``array<tinyint>`` of 0/1 features with NULL for missing.  Each round grows
one tree per class, level by level (Friedman 2001; Chen and Guestrin 2016):

* With ``p = softmax(margin)``, every row has ``g = w (p_k - [y = k])`` and
  ``h = max(2 w p_k (1 - p_k), 1e-16)``.
* Features are binary, so each has a single candidate split; missing values
  go to the side with the larger gain, or to the side with more weight when
  the node saw none.

A search or a training run over all genes means many models on few rows: most
panels have thousands of haplotypes however many markers and target samples there
are.  So Spark spreads the models, one task for each :class:`Fit`, and a task
runs all rounds of its model.  What a task holds is bounded: with more than
``max_rows`` labelled haplotypes the rows stay spread over the cluster, and
``partitioned_boosting`` grows the same trees from gradient sums.

Row and column samples come from hashes of (seed, round, hap) and (seed, round,
class), so they do not depend on partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from haplospark.session import stage

EPS_HESS = 1e-16
GAIN_DIGITS = 10
# Labelled haplotypes that one task holds at most, with two bits for each of their calls.
MAX_TASK_ROWS = 20_000
# Cells of one dense work matrix: 4M float64 cells, 32 MB.
CHUNK_CELLS = 1 << 22
# Cells of the matrices for one block of features, which should stay in a core's cache.
BLOCK_CELLS = 1 << 19
# Nodes that are searched for a split together.
BLOCK_NODES = 256
# Missing calls are summed one by one where at most one call in this many is missing.
SPARSE = 32
ALL_ROWS = -1
# Rounds of one job where fits may stop early.
JOB_ROUNDS = 30


@dataclass(frozen=True)
class BoosterParams:
    """Settings of one boosted model (the booster's usual names and meanings)."""
    max_depth: int = 6
    min_child_weight: float = 1.0
    subsample: float = 1.0
    eta: float = 0.3
    gamma: float = 0.0
    colsample_bytree: float = 1.0
    max_delta_step: float = 0.0
    reg_lambda: float = 1.0
    rounds: int = 10
    seed: int = 1


@dataclass(frozen=True)
class Fit:
    """One model: settings to fit on the rows of ``gene`` outside ``fold`` (``ALL_ROWS``: on all)."""
    gene: str
    n_classes: int
    params: BoosterParams
    fold: int = ALL_ROWS


# A round's trees share one node numbering: node k is the root of class k's tree,
# and leaves have feature_idx -1.  ``loss`` is the model's log loss after the
# round, over the fold it holds out (else over all rows).
NODE_SCHEMA = ("class int, node int, feature_idx int, left int, right int, missing_left boolean, "
               "value double, gain double")
TREE_SCHEMA = f"gene string, fit int, fold int, round int, loss double, {NODE_SCHEMA}"


def softmax(m: np.ndarray) -> np.ndarray:
    z = m - m.max(axis=-1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=-1, keepdims=True)


def _mix64(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on uint64 values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def uniform_hash(seed: int, rnd: int, keys: np.ndarray) -> np.ndarray:
    """Deterministic uniforms in [0, 1) from (seed, round, key), independent of partitioning."""
    with np.errstate(over="ignore"):
        base = _mix64(np.uint64(seed & 0xFFFFFFFF) * np.uint64(0x9E3779B97F4A7C15)
                      + np.uint64(rnd & 0xFFFFFFFF))
        h = _mix64(keys.astype(np.uint64) ^ base)
    return (h >> np.uint64(11)).astype(np.float64) / float(1 << 53)


def column_sample(seed: int, rnd: int, k: int, n_features: int, rate: float) -> np.ndarray:
    """Boolean mask of the features one class tree may split on."""
    if rate >= 1.0 or n_features == 0:
        return np.ones(n_features, dtype=bool)
    n_keep = max(1, int(rate * n_features))
    order = np.arange(n_features, dtype=np.int32)
    np.random.default_rng([seed & 0xFFFFFFFF, rnd, k]).shuffle(order)
    keep = np.zeros(n_features, dtype=bool)
    keep[order[:n_keep]] = True
    return keep


def leaf_weight(G: np.ndarray, H: np.ndarray, p: BoosterParams) -> np.ndarray:
    v = -G / (H + p.reg_lambda)
    return np.clip(v, -p.max_delta_step, p.max_delta_step) if p.max_delta_step > 0 else v


def node_score(G: np.ndarray, H: np.ndarray, p: BoosterParams) -> np.ndarray:
    """Loss reduction of a leaf: G^2 / (H + lambda), or its clipped form when max_delta_step > 0."""
    v = leaf_weight(G, H, p)
    return -(2.0 * G * v + (H + p.reg_lambda) * v * v)


def pack_calls(X: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where calls (int8, -1 where missing) are 1 and where they are missing, a bit for each, along the last axis."""
    return np.packbits(X == 1, axis=-1), np.packbits(X < 0, axis=-1)


class Indicators:
    """A 0/1 matrix with gaps (given as int8, -1 where missing; held as two bits a call), to sum over rows.

    Only blocks of features are turned into floating-point matrices, so a panel
    with very many SNPs takes a fraction of a byte for each call.
    """

    def __init__(self, X: np.ndarray) -> None:
        self._hold(*pack_calls(X), X.shape[1])

    @classmethod
    def packed(cls, ones: np.ndarray, gaps: np.ndarray, n_features: int) -> "Indicators":
        """From the two matrices of :func:`pack_calls`."""
        out = cls.__new__(cls)
        out._hold(ones, gaps, n_features)
        return out

    def _hold(self, ones: np.ndarray, gaps: np.ndarray, n_features: int) -> None:
        self.ones, self.gaps, self.n_features = ones, gaps, n_features
        # Few missing calls are listed by feature; many are summed like the others.
        missing = sum(int(np.bitwise_count(row).sum()) for row in gaps)
        self.sparse = missing * SPARSE <= len(gaps) * n_features
        if self.sparse:
            everyone = np.arange(len(gaps))
            self.gap_row = np.zeros(missing, np.int32)
            counts = np.zeros(n_features + 1, np.int64)
            at = 0
            for block in self._blocks(len(gaps)):
                feature, row = np.nonzero(self._bits(gaps, everyone, block).T)
                self.gap_row[at:at + len(row)] = row
                counts[block.start + 1:block.stop + 1] = np.bincount(feature, minlength=block.stop - block.start)
                at += len(row)
            self.gap_start = np.cumsum(counts)

    def _blocks(self, height: int) -> Iterator[slice]:
        """Blocks of features, which begin at whole bytes."""
        width = max(1, BLOCK_CELLS // max(height, 1) // 8) * 8
        for start in range(0, self.n_features, width):
            yield slice(start, min(start + width, self.n_features))

    @staticmethod
    def _bits(plane: np.ndarray, rows: np.ndarray, block: slice) -> np.ndarray:
        return np.unpackbits(plane[rows, block.start // 8:-(-block.stop // 8)], axis=1, count=block.stop - block.start)

    def calls(self, row: np.ndarray, feature: np.ndarray) -> np.ndarray:
        """Single calls: 0, 1 or -1 where missing."""
        byte, shift = feature // 8, 7 - feature % 8
        return (self.ones[row, byte] >> shift & 1) - (self.gaps[row, byte] >> shift & 1)

    def sums(self, values: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """By block of features, per column of ``values`` and feature: the sum where it is 1 and where it is missing."""
        rows = np.flatnonzero(values.any(axis=1))
        used = np.ascontiguousarray(values[rows].T)
        for block in self._blocks(max(len(rows), len(used))):
            yield block, used @ self._bits(self.ones, rows, block).astype(np.float64), self._missing(values, block) \
                if self.sparse else used @ self._bits(self.gaps, rows, block).astype(np.float64)

    def _missing(self, values: np.ndarray, block: slice) -> np.ndarray:
        out = np.zeros((block.stop - block.start, values.shape[1]))
        first = self.gap_start[block.start:block.stop + 1]
        counts = np.diff(first)
        # the first missing call of every feature, then the second ones: whole rows are added at a time
        for i in range(int(counts.max(initial=0))):
            some = np.flatnonzero(counts > i)
            out[some] += values[self.gap_row[first[some] + i]]
        return out.T


def best_splits(G, H, g1, h1, gm, hm, allowed, p: BoosterParams):
    """Feature, gain and side of missing values of each node's best split; ties take the first feature.

    Scores are worked out only where both sides can reach the least weight.
    """
    h0 = H[:, None] - h1 - hm
    shape, least = h1.shape, p.min_child_weight
    cell = np.flatnonzero(allowed & (h1 + hm >= least) & (h0 + hm >= least))
    node = cell // max(shape[1], 1)
    h0, g1, h1, gm, hm = (a.ravel()[cell] for a in (h0, g1, h1, gm, hm))
    g0 = G[node] - g1 - gm
    parent = node_score(G, H, p)[node]

    def gain(gl, hl, gr, hr):
        return np.where((hl >= least) & (hr >= least), node_score(gl, hl, p) + node_score(gr, hr, p) - parent, -np.inf)

    left, right = gain(g0 + gm, h0 + hm, g1, h1), gain(g0, h0, g1 + gm, h1 + hm)
    side = np.where(hm <= 0, h0 >= h1, left >= right)
    gains, missing_left = np.full(shape, -np.inf), np.ones(shape, dtype=bool)
    found = np.where(side, left, right)
    gains.ravel()[cell], missing_left.ravel()[cell] = np.round(found, GAIN_DIGITS), side
    best = gains.argmax(axis=1)
    nodes = np.arange(len(best))
    exact = np.full(len(best), -np.inf)
    at = np.searchsorted(cell, nodes * shape[1] + best)
    hit = gains[nodes, best] > -np.inf
    exact[hit] = found[at[hit]]
    return best, exact, missing_left[nodes, best]


def grow_round(features: Indicators, g: np.ndarray, h: np.ndarray,
               allowed: np.ndarray, p: BoosterParams) -> tuple[list[tuple], np.ndarray]:
    """One tree per class: their nodes, level by level, and what they add to every row's margins.

    ``allowed`` marks each class's sampled features.  Rows with ``g = h = 0``
    do not shape the trees but are scored by them.
    """
    n, n_classes = g.shape
    row, cls = (a.ravel() for a in np.indices((n, n_classes)))
    gv, hv = g.ravel(), h.ravel()
    at = cls.copy()                       # open node, counted within its level, of each (row, class)
    node_class = np.arange(n_classes)
    step = np.zeros((n, n_classes))
    levels, first = [], 0
    for depth in range(p.max_depth + 1):
        m = len(node_class)
        G, H = np.bincount(at, gv, m), np.bincount(at, hv, m)
        feature, gain, missing_left = np.full(m, -1), np.zeros(m), np.ones(m, dtype=bool)
        # a node that two children cannot share needs no histogram
        able = np.nonzero(H >= 2 * p.min_child_weight - 1e-9)[0] if depth < p.max_depth and features.n_features else []
        place = np.full(m, -1)
        place[able] = np.arange(len(able))
        block = max(1, min(BLOCK_NODES, CHUNK_CELLS // (2 * n)))
        for start in range(0, len(able), block):
            ids = able[start:start + block]
            mine = np.nonzero((place[at] >= start) & (place[at] < start + block))[0]
            values = np.zeros((n, 2 * len(ids)))
            values[row[mine], place[at[mine]] - start] = gv[mine]
            values[row[mine], place[at[mine]] - start + len(ids)] = hv[mine]
            f, best, ml = np.zeros(len(ids), np.int64), np.full(len(ids), -np.inf), np.ones(len(ids), dtype=bool)
            for some, one, gap in features.sums(values):
                found = best_splits(G[ids], H[ids], one[:len(ids)], one[len(ids):], gap[:len(ids)],
                                    gap[len(ids):], allowed[node_class[ids], some], p)
                better = np.round(found[1], GAIN_DIGITS) > np.round(best, GAIN_DIGITS)
                f[better], best[better], ml[better] = found[0][better] + some.start, found[1][better], found[2][better]
            good = best > max(p.gamma, 0.0)
            feature[ids[good]], gain[ids[good]], missing_left[ids[good]] = f[good], best[good], ml[good]
        split = feature >= 0
        child = np.where(split, 2 * (np.cumsum(split) - 1), -1)
        value = np.where(split, 0.0, p.eta * leaf_weight(G, H, p))
        below = first + m
        levels.append((node_class, first + np.arange(m), feature, np.where(split, below + child, -1),
                       np.where(split, below + child + 1, -1), missing_left, value, gain))
        ends = ~split[at]
        step[row[ends], cls[ends]] = value[at[ends]]
        if not split.any():
            break
        row, cls, at, gv, hv = (a[~ends] for a in (row, cls, at, gv, hv))
        x = features.calls(row, feature[at])
        at = child[at] + ~np.where(x < 0, missing_left[at], x == 0)
        node_class, first = np.repeat(node_class[split], 2), below
    return [np.concatenate(c) for c in zip(*levels)], step


def boost(features: Indicators, y: np.ndarray, w: np.ndarray, hap: np.ndarray, fold: np.ndarray,
          fit: Fit, margins: np.ndarray | None = None, rounds: range | None = None) -> Iterator[tuple]:
    """Run the given rounds of a fit (default: all); yields each round's number, log loss and node columns.

    ``margins`` holds what the rounds before them add up to, and is brought up to date.
    """
    p, n_classes = fit.params, fit.n_classes
    truth = np.eye(n_classes)[y]
    everywhere = fit.fold == ALL_ROWS
    trained, judged = w * (everywhere | (fold != fit.fold)), w * (everywhere | (fold == fit.fold))
    margins = np.zeros((len(y), n_classes)) if margins is None else margins
    prob = softmax(margins)
    for rnd in range(p.rounds) if rounds is None else rounds:
        used = (trained * (uniform_hash(p.seed, rnd, hap) < p.subsample))[:, None]
        hess = np.where(used > 0, np.maximum(2.0 * used * prob * (1.0 - prob), EPS_HESS), 0.0)
        allowed = np.array([column_sample(p.seed, rnd, k, features.n_features, p.colsample_bytree)
                            for k in range(n_classes)])
        nodes, step = grow_round(features, used * (prob - truth), hess, allowed, p)
        margins += step
        prob = softmax(margins)
        miss = -np.log(np.maximum(prob[np.arange(len(y)), y], 1e-15))
        yield rnd, float((miss * judged).sum() / judged.sum()) if judged.any() else math.nan, nodes


def feature_vectors(xs: pa.ChunkedArray | pa.Array, n: int) -> np.ndarray:
    """The ``n`` feature vectors that are not null as one int8 matrix, -1 where missing."""
    out, at = None, 0
    for chunk in xs.chunks if isinstance(xs, pa.ChunkedArray) else [xs]:
        rows = len(chunk) - chunk.null_count
        if rows:
            flat = chunk.flatten().fill_null(-1).to_numpy(zero_copy_only=False)
            if out is None:
                out = np.empty((n, len(flat) // rows), np.int8)
            out[at:at + rows] = flat.reshape(rows, -1) if len(flat) else 0
            at += rows
    return np.zeros((n, 0), np.int8) if out is None else out


def out_of_patience(curve: list[float], patience: int | None) -> bool:
    """Whether ``patience`` rounds have passed since the first lowest loss."""
    return patience is not None and len(curve) - 1 - int(np.argmin(curve)) >= patience


def fit_trees(rows: DataFrame, fits: list[Fit], weighted: bool = False, with_trees: bool = True,
              max_rows: int = MAX_TASK_ROWS, together: int = 1, patience: int | None = None) -> DataFrame:
    """Run every fit; returns the staged node table (``TREE_SCHEMA``).

    With ``together`` above 1, that many consecutive fits (one trial's folds, alike
    but for the fold) all stop once their mean loss has not fallen for ``patience``
    rounds.

    ``fit`` numbers the fits in the given order.  ``weighted`` uses the rows'
    class weights.  Without ``with_trees`` only the roots come back, which carry
    the losses.  Fits of genes with at most ``max_rows`` rows run in a task each,
    the others over partitioned rows.
    """
    from haplospark.operators.partitioned_boosting import fit_partitioned  # builds on this module

    weight = F.col("weight") if weighted else F.lit(1.0)
    rows = rows.withColumn("weight", weight.cast("double"))
    sizes = {r["gene"]: r["n"] for r in rows.groupBy("gene").agg(F.count(F.lit(1)).alias("n")).collect()}
    large = {i: f for i, f in enumerate(fits) if sizes.get(f.gene, 0) > max_rows}
    tables = fit_partitioned(rows, large, with_trees, together, patience) if large else []
    active = {i: f for i, f in enumerate(fits) if i not in large}
    rows = packed_rows(rows.filter(F.col("gene").isin(sorted({f.gene for f in active.values()}))))
    if patience is None:
        out = _grow(rows, active, range(max([f.params.rounds for f in active.values()], default=0)), with_trees)
    else:
        # read by every job
        out = _grow_patiently(stage(rows), active, with_trees, together, patience)
    for table in tables:
        out = out.unionByName(table)
    return out


def packed_rows(rows: DataFrame) -> DataFrame:
    """The training rows with two bits for each call: ``n_features, ones, gaps`` instead of ``x``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, planes = [], []
            for x in batch.column("x"):
                sizes.append(len(x.values))
                planes.append([plane.tobytes() for plane in pack_calls(x.values.fill_null(-1).to_numpy(zero_copy_only=False))])
            ones, gaps = zip(*planes, strict=True) if planes else ((), ())
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sizes, pa.int32()), pa.array(ones, pa.binary()), pa.array(gaps, pa.binary())],
                [*batch.schema.names[:-1], "n_features", "ones", "gaps"])

    return (rows.select(F.col("gene").cast("string"), F.col("hap").cast("long"), F.col("label_id").cast("int"), "weight",
                        F.col("fold").cast("int"), "x")
            .mapInArrow(run, "gene string, hap long, label_id int, weight double, fold int, n_features int, ones binary, gaps binary"))


def _grow_patiently(rows: DataFrame, active: dict[int, Fit], with_trees: bool, together: int, patience: int) -> DataFrame:
    """Node table of fits that stop with their team.

    Each fit has a task of its own, so a team's mean loss is known between jobs
    only; rounds that were grown after the team's last one are left out.
    """
    spark = rows.sparkSession
    curves: dict[int, list[float]] = {i // together: [] for i in active}
    parts, known, first = [], None, 0
    while active or not parts:
        grown = _grow(rows, active, range(first, first + JOB_ROUNDS), with_trees, known, True)
        # one row for each fit and round
        roots = grown.filter(F.col("node") == 0).select("fit", "round", "loss").collect()
        losses: dict[tuple[int, int], list[float]] = {}
        for r in roots:
            losses.setdefault((r["fit"] // together, r["round"]), []).append(r["loss"])
        ended = set()
        for team, rnd in sorted(losses):
            if team not in ended:
                curves[team].append(float(np.nanmean(losses[team, rnd])))
                if out_of_patience(curves[team], patience):
                    ended.add(team)
        last = spark.createDataFrame([(i, len(curves[i // together])) for i in active], "fit int, _rounds int")
        parts.append(grown.join(F.broadcast(last), "fit").filter(F.col("round") < F.col("_rounds")).select(*TREE_COLUMNS))
        first += JOB_ROUNDS
        active = {i: f for i, f in active.items() if i // together not in ended and f.params.rounds > first}
        known = grown.filter(F.col("margins").isNotNull()).select("fit", "margins")
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _plane(packed: pa.ChunkedArray, order: np.ndarray, n_features: int) -> np.ndarray:
    """One matrix of the rows' packed bits, in the given order."""
    out = np.empty((len(order), -(-n_features // 8)), np.uint8)
    place = np.argsort(order)
    for at, row in zip(place, packed, strict=True):
        out[at] = np.frombuffer(row.as_buffer(), np.uint8) if n_features else 0
    return out


def _grow(rows: DataFrame, fits: dict[int, Fit], rounds: range, with_trees: bool, known: DataFrame | None = None,
          with_margins: bool = False) -> DataFrame:
    """Staged node table of some rounds of the numbered fits, each in a task of its own.

    ``rows`` are packed (:func:`packed_rows`).
    ``known`` holds each fit's packed ``margins`` after the rounds before; with
    ``with_margins``, its last root has those after this job.
    """
    numbers = list(fits)
    plan = rows.sparkSession.createDataFrame([(f.gene, task) for task, f in enumerate(fits.values())], "gene string, task int")
    given = rows.join(F.broadcast(plan), "gene").select("task", "hap", "label_id", "weight", "fold", "n_features", "ones", "gaps",
                                                        F.lit(None).cast("binary").alias("margins"))
    if known is not None:
        task = F.array_position(F.array(*map(F.lit, numbers)), F.col("fit")).cast("int") - 1
        given = given.unionByName(known.select(task.alias("task"), "margins").filter("task >= 0"), allowMissingColumns=True)

    def run(table: pa.Table) -> pa.Table:
        number = numbers[table["task"][0].as_py()]
        fit = fits[number]
        stored = table["margins"].drop_null()
        columns = table.select(["hap", "label_id", "weight", "fold"]).filter(pc.is_null(table["margins"]))
        order = np.argsort(columns["hap"].to_numpy(), kind="stable")
        hap, y, w, fold = (c.to_numpy()[order] for c in columns.columns)
        n_features = pc.max(table["n_features"]).as_py() or 0
        features = Indicators.packed(*(_plane(table[c].drop_null(), order, n_features) for c in ("ones", "gaps")), n_features)
        margins = np.zeros((len(hap), fit.n_classes))
        if len(stored):
            margins[:] = np.frombuffer(stored[0].as_py()).reshape(margins.shape)
        parts = []
        mine = range(rounds.start, min(rounds.stop, fit.params.rounds))
        for rnd, loss, nodes in boost(features, y, w, hap, fold, fit, margins, mine):
            # copies, so that the other nodes can go
            nodes = nodes if with_trees else [c[:1].copy() for c in nodes]
            same = np.ones(len(nodes[0]))
            parts.append([same * number, same * fit.fold, same * rnd, same * loss, *nodes])
        columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0)] * 12
        kinds = [pa.int32(), pa.int32(), pa.int32(), pa.float64()] + [pa.int32()] * 5 + [pa.bool_(), pa.float64(), pa.float64()]
        arrays = [pa.array(c).cast(kind) for c, kind in zip(columns, kinds)]
        out = pa.table([pa.array([fit.gene] * len(columns[0]), pa.string()), *arrays], names=TREE_COLUMNS)
        if with_margins:
            packed = [None] * len(out)
            if parts:
                packed[len(out) - len(parts[-1][0])] = margins.tobytes()
            out = out.append_column("margins", pa.array(packed, pa.binary()))
        return out

    # one partition for each task, which adaptive execution leaves as they are
    return stage(given.repartitionById(max(len(fits), 1), F.col("task"))
                 .groupBy("task").applyInArrow(run, TREE_SCHEMA + (", margins binary" if with_margins else "")))


TREE_COLUMNS = [c.split()[0] for c in TREE_SCHEMA.split(", ")]


@dataclass
class BoostedModel:
    """A fitted ensemble as flat node arrays; ``left`` and ``right`` point into them."""
    n_classes: int
    roots: np.ndarray       # rounds x classes
    feature: np.ndarray
    left: np.ndarray
    right: np.ndarray
    missing_left: np.ndarray
    value: np.ndarray

    @staticmethod
    def from_nodes(nodes: pa.Table, n_classes: int) -> "BoostedModel":
        """From one model's rows of the node table."""
        t = nodes.sort_by([("round", "ascending"), ("node", "ascending")])
        feature, left, right, missing_left, value, node = (
            t[c].to_numpy() for c in ("feature_idx", "left", "right", "missing_left", "value", "node"))
        starts = np.nonzero(node == 0)[0]
        shift = np.arange(len(node)) - node
        return BoostedModel(n_classes, starts[:, None] + np.arange(n_classes), feature.astype(np.int64),
                            left + shift, right + shift, missing_left.astype(bool), value)

    def leaves(self, X: np.ndarray, roots: np.ndarray) -> np.ndarray:
        """The leaf that each row of ``X`` (int8, -1 for missing) reaches in each tree of ``roots``."""
        node = np.tile(roots.ravel(), (len(X), 1))
        row, tree = np.nonzero(self.feature[node] >= 0)
        while len(row):
            at = node[row, tree]
            x = X[row, self.feature[at]]
            at = np.where(np.where(x < 0, self.missing_left[at], x == 0), self.left[at], self.right[at])
            node[row, tree] = at
            inner = self.feature[at] >= 0
            row, tree = row[inner], tree[inner]
        return node

    def margins(self, X: np.ndarray) -> np.ndarray:
        """Summed leaf values per row and class."""
        out = np.zeros((len(X), self.n_classes))
        rounds = max(1, BLOCK_CELLS // max(len(X) * self.n_classes, 1))
        for start in range(0, len(self.roots), rounds):
            roots = self.roots[start:start + rounds]
            values = self.value[self.leaves(X, roots)].reshape(len(X), len(roots), self.n_classes)
            for i in range(len(roots)):  # one by one, so that the sums do not depend on the number of rows
                out += values[:, i]
        return out


def fitted_models(trees: DataFrame, n_classes: dict, key: str = "gene") -> dict:
    """``{key: BoostedModel}`` of a node table; what reaches the driver is the models, not the rows."""
    nodes = trees.select(key, "round", "node", "feature_idx", "left", "right", "missing_left", "value").toArrow()
    return {k: BoostedModel.from_nodes(nodes.filter(pc.equal(nodes[key], k)), n)
            for k, n in n_classes.items()}


def fit(data: DataFrame, params: BoosterParams, n_classes: int, weighted: bool = False) -> BoostedModel:
    """Fit one model on all rows of ``data`` (``hap, label_id, weight, x``)."""
    rows = data.withColumn("gene", F.lit("")).withColumn("fold", F.lit(ALL_ROWS))
    return fitted_models(fit_trees(rows, [Fit("", n_classes, params)], weighted), {"": n_classes})[""]


def predict_fn(models, key_col: str):
    """``mapInArrow`` function adding ``probs`` (softmax of summed leaf values) to each row.

    ``models`` is a broadcast variable of models by key.  Rows are grouped by key,
    each group is scored as one matrix, and the probabilities go into one flat
    buffer whose offsets follow each row's class count.
    """

    def fn(batches):
        for batch in batches:
            keys = batch.column(key_col).dictionary_encode()
            codes = keys.indices.to_numpy(zero_copy_only=False)
            groups = [(models.value[key], np.nonzero(codes == i)[0]) for i, key in enumerate(keys.dictionary.to_pylist())]
            offsets = np.zeros(batch.num_rows + 1, dtype=np.int64)
            for model, idx in groups:
                offsets[idx + 1] = model.n_classes
            offsets = np.cumsum(offsets)
            flat = np.zeros(offsets[-1])
            for model, idx in groups:
                X = feature_vectors(batch.column("x").take(pa.array(idx)), len(idx))
                flat[offsets[idx][:, None] + np.arange(model.n_classes)] = softmax(model.margins(X))
            probs = pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(flat)).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, probs], names=batch.schema.names + ["probs"])

    return fn


def predict_probabilities(rows: DataFrame, models_by_key: dict, key_col: str = "gene") -> DataFrame:
    """Adds ``probs array<double>``: K class probabilities per row, missing features allowed.

    ``models_by_key`` maps the value of ``key_col`` to its model.  The models go
    out once per executor as a broadcast variable (their size is bounded by the
    rows they were fitted on, not by those scored); rows are scored where they
    are and never shuffle.
    """
    schema = StructType(rows.schema.fields + [StructField("probs", ArrayType(DoubleType()))])
    shared = rows.sparkSession.sparkContext.broadcast(models_by_key)
    return rows.mapInArrow(predict_fn(shared, key_col), schema)


# Rows, and their calls, that are scored together with a copy of their model.
SCORED_ROWS = 50_000
SCORED_CALLS = 1 << 24


def scoring_groups(rows: DataFrame, key: str) -> DataFrame:
    """``key, _groups``: how many groups the rows of each model are dealt into."""
    n, calls = F.count(F.lit(1)), F.sum(F.size("x").cast("long"))
    return rows.groupBy(key).agg(F.ceil(F.greatest(n / SCORED_ROWS, calls / SCORED_CALLS)).cast("int").alias("_groups"))


def score_with_models(rows: DataFrame, trees: DataFrame, key: str = "gene") -> DataFrame:
    """Adds ``probs array<double>`` from the model in ``trees`` (a node table) that has the row's ``key``.

    Rows are dealt into groups of about SCORED_ROWS, or fewer if they have many
    features (SCORED_CALLS in all), by a hash of ``hap``, and each
    group meets its own model's nodes in a task.  So a task reads one model at a
    time, however many there are, and none passes through the driver.  Rows without
    a model are dropped.  ``rows`` is counted first; pass a staged or small table.
    """
    # one row per model
    groups = F.broadcast(stage(scoring_groups(rows, key)))
    dealt = rows.join(groups, key).withColumn("_group", F.pmod(F.xxhash64("hap"), F.col("_groups")).cast("int"))
    nodes = (trees.select(key, "class", "round", "node", "feature_idx", "left", "right", "missing_left", "value")
             .join(groups, key).withColumn("_group", F.explode(F.sequence(F.lit(0), F.col("_groups") - 1))))
    schema = StructType(rows.schema.fields + [StructField("probs", ArrayType(DoubleType()))])

    def score(mine: pa.Table, model: pa.Table) -> pa.Table:
        mine = mine.select(rows_columns)
        if not len(model):
            mine = mine.slice(0, 0)
        probs = np.zeros((0, 1))
        if len(mine):
            booster = BoostedModel.from_nodes(model, pc.max(model["class"]).as_py() + 1)
            probs = softmax(booster.margins(feature_vectors(mine["x"], len(mine))))
        offsets = np.arange(len(mine) + 1) * probs.shape[1]
        lists = pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(probs.ravel())).cast(pa.list_(pa.float64()))
        return mine.append_column("probs", lists)

    rows_columns = rows.columns
    return (dealt.groupBy(key, "_group").cogroup(nodes.groupBy(key, "_group")).applyInArrow(score, schema))
