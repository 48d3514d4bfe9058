"""Boosting of models whose training rows stay spread over the cluster.

The trees are those of ``boosting``, grown level by level for all models at once.
In one job per level every task walks its rows down the trees so far and adds up
their gradients per model, open node and block of features; Spark brings the
sums of a block together, where its best split is found.  What reaches the driver
is one row for each open node and block.  No task holds more than its own rows.

Rows carry each model's margins up to the last stored round; tasks add the few
rounds since then.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.operators.boosting import (
    ALL_ROWS,
    CHUNK_CELLS,
    EPS_HESS,
    GAIN_DIGITS,
    TREE_SCHEMA,
    BoostedModel,
    Fit,
    best_splits,
    column_sample,
    feature_vectors,
    leaf_weight,
    out_of_patience,
    softmax,
    uniform_hash,
)
from haplospark.session import stage

BLOCK_FEATURES = 512
STORED_ROUNDS = 10
_SUMS = "fit int, node int, block int, sums binary"
_SPLITS = "fit int, node int, block int, feature int, gain double, missing_left boolean, g double, h double"
LOSS = -1  # node number of the row with a model's summed loss
NO_FEATURES = -1  # block number of the row with a node's totals alone


def _joined(rounds: list[list[np.ndarray]], n_classes: int) -> BoostedModel:
    """A model of several rounds' node columns."""
    starts = np.cumsum([0, *(len(nodes[0]) for nodes in rounds)])
    shift = np.repeat(starts[:-1], np.diff(starts))
    feature, left, right, missing_left, value = (np.concatenate([nodes[i] for nodes in rounds]) for i in range(2, 7))
    return BoostedModel(n_classes, starts[:-1, None] + np.arange(n_classes), feature, left + shift, right + shift,
                        missing_left, value)


@dataclass
class Growing:
    """A model in progress.  Nodes are lists of columns in the order of the node table."""
    number: int
    fit: Fit
    place: slice                       # of its margins in a row's
    recent: list = field(default_factory=list)   # rounds that the stored margins lack
    levels: list = field(default_factory=list)   # of the round being grown
    open: np.ndarray | None = None     # classes of the open nodes, which are the current tree's last
    curve: list = field(default_factory=list)
    round: int = 0

    def tree(self) -> tuple[BoostedModel, int]:
        """The current round's trees with their open nodes as leaves, and the number of the first open node."""
        m = len(self.open)
        first = sum(len(level[0]) for level in self.levels)
        leaf = np.full(m, -1)
        nodes = [*self.levels, [self.open, first + np.arange(m), leaf, leaf, leaf, np.ones(m, bool), np.zeros(m), np.zeros(m)]]
        return _joined([[np.concatenate(c) for c in zip(*nodes, strict=True)]], self.fit.n_classes), first


def _by_gene(batches: Iterator[pa.RecordBatch], models: list[Growing], size: dict[str, int]):
    """Each batch's rows of one gene: its models, the batch, which rows, features and stored margins."""
    of_gene = defaultdict(list)
    for m in models:
        of_gene[m.fit.gene].append(m)
    for batch in batches:
        genes = batch.column("gene").dictionary_encode()
        codes = genes.indices.to_numpy(zero_copy_only=False)
        for i, gene in enumerate(genes.dictionary.to_pylist()):
            if gene in of_gene:
                rows = batch.take(pa.array(np.flatnonzero(codes == i)))
                stored = np.frombuffer(b"".join(rows.column("margins").to_pylist()))
                stored = stored.reshape(rows.num_rows, -1) if len(stored) else np.zeros((rows.num_rows, size[gene]))
                yield of_gene[gene], rows, feature_vectors(rows.column("x"), rows.num_rows), stored


def _margins(model: Growing, X: np.ndarray, stored: np.ndarray) -> np.ndarray:
    known = stored[:, model.place]
    return known + _joined(model.recent, model.fit.n_classes).margins(X) if model.recent else known


def _level_sums(rows: DataFrame, models: list[Growing], size: dict[str, int]) -> DataFrame:
    """Summed gradients of every open node, by block of features; with a round's first level, the last one's loss."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict = {}

        def add(key: tuple[int, int, int], values: np.ndarray) -> None:
            sums[key] = sums[key] + values if key in sums else values

        for members, batch, X, stored in _by_gene(batches, models, size):
            hap, y, w, fold = (batch.column(c).to_numpy() for c in ("hap", "label_id", "weight", "fold"))
            one, gap = (X == 1).T.astype(np.float64), (X < 0).T.astype(np.float64)
            for m in members:
                p, n = m.fit.params, len(y)
                prob = softmax(_margins(m, X, stored))
                everywhere = m.fit.fold == ALL_ROWS
                if not m.levels:
                    judged = w * (everywhere | (fold == m.fit.fold))
                    miss = -np.log(np.maximum(prob[np.arange(n), y], 1e-15))
                    add((m.number, LOSS, NO_FEATURES), np.array([(miss * judged).sum(), judged.sum()]))
                if m.open is None:
                    continue
                used = (w * (everywhere | (fold != m.fit.fold)) * (uniform_hash(p.seed, m.round, hap) < p.subsample))[:, None]
                g = used * (prob - np.eye(m.fit.n_classes)[y])
                h = np.where(used > 0, np.maximum(2.0 * used * prob * (1.0 - prob), EPS_HESS), 0.0)
                tree, first = m.tree()
                at = tree.leaves(X, tree.roots) - first
                with_features = len(m.levels) < p.max_depth and X.shape[1] > 0
                block = max(1, CHUNK_CELLS // (2 * max(n, X.shape[1])))
                for start in range(0, len(m.open), block):
                    row, cls = np.nonzero((at >= start) & (at < start + block))
                    width = min(block, len(m.open) - start)
                    values = np.zeros((n, 2 * width))
                    node = at[row, cls] - start
                    values[row, node], values[row, node + width] = g[row, cls], h[row, cls]
                    total = values.sum(axis=0)
                    parts = [(one @ values), (gap @ values)] if with_features else []
                    for i in range(width):
                        ends = total[[i, i + width]]
                        if not with_features:
                            add((m.number, start + i, NO_FEATURES), ends)
                        for b in range(0, X.shape[1] if with_features else 0, BLOCK_FEATURES):
                            add((m.number, start + i, b // BLOCK_FEATURES), np.concatenate(
                                [part[b:b + BLOCK_FEATURES, j] for part in parts for j in (i, i + width)] + [ends]))
        if sums:
            fit, node, block = (pa.array(c, pa.int32()) for c in zip(*sums, strict=True))
            yield pa.RecordBatch.from_arrays([fit, node, block, pa.array([v.tobytes() for v in sums.values()], pa.binary())],
                                             ["fit", "node", "block", "sums"])

    return rows.mapInArrow(run, _SUMS)


def _block_splits(sums: DataFrame, models: list[Growing], n_features: dict[str, int]) -> DataFrame:
    """The best split of each node within each block of features, from the sums of all tasks."""
    known = {m.number: (m.fit, m.round, m.open) for m in models}

    def best(table: pa.Table) -> pa.Table:
        number, node, block = (table[c][0].as_py() for c in ("fit", "node", "block"))
        total = np.sum([np.frombuffer(v) for v in sorted(table["sums"].to_pylist())], axis=0)
        feature, gain, missing_left = NO_FEATURES, 0.0, True
        if block != NO_FEATURES:
            fit, rnd, classes = known[number]
            p, start = fit.params, block * BLOCK_FEATURES
            allowed = column_sample(p.seed, rnd, int(classes[node]), n_features[fit.gene], p.colsample_bytree)
            g1, h1, gm, hm = total[:-2].reshape(4, 1, -1)
            found, gains, sides = best_splits(total[-2:-1], total[-1:], g1, h1, gm, hm,
                                              allowed[None, start:start + BLOCK_FEATURES], p)
            feature, gain, missing_left = start + int(found[0]), float(gains[0]), bool(sides[0])
        return pa.table([[number], [node], [block], [feature], [gain], [missing_left], [total[-2]], [total[-1]]],
                        schema=pa.schema([("fit", pa.int32()), ("node", pa.int32()), ("block", pa.int32()),
                                          ("feature", pa.int32()), ("gain", pa.float64()), ("missing_left", pa.bool_()),
                                          ("g", pa.float64()), ("h", pa.float64())]))

    return sums.groupBy("fit", "node", "block").applyInArrow(best, _SPLITS)


def _next_level(m: Growing, found: dict[int, tuple]) -> None:
    """Close the open nodes of ``m`` with their splits or leaf values, and open their children."""
    p, size = m.fit.params, len(m.open)
    G, H = np.zeros(size), np.zeros(size)
    feature, gain, missing_left = np.full(size, -1), np.zeros(size), np.ones(size, bool)
    for node, (f, best, side, g, h) in found.items():
        G[node], H[node] = g, h
        if f >= 0 and best > max(p.gamma, 0.0) and h >= 2 * p.min_child_weight - 1e-9:
            feature[node], gain[node], missing_left[node] = f, best, side
    split = feature >= 0
    first = sum(len(level[0]) for level in m.levels)
    child = np.where(split, first + size + 2 * (np.cumsum(split) - 1), -1)
    m.levels.append([m.open, first + np.arange(size), feature, child, np.where(split, child + 1, -1), missing_left,
                     np.where(split, 0.0, p.eta * leaf_weight(G, H, p)), gain])
    m.open = np.repeat(m.open[split], 2)


def _sum_level(rows: DataFrame, models: list[Growing], size: dict[str, int], n_features: dict[str, int]) -> None:
    """Run one level of all models; notes the last round's loss where a new round begins."""
    found: dict = defaultdict(dict)
    for r in _block_splits(_level_sums(rows, models, size), models, n_features).collect():
        rank = (round(r["gain"], GAIN_DIGITS), -r["block"])
        if r["node"] not in found[r["fit"]] or rank > found[r["fit"]][r["node"]][0]:
            found[r["fit"]][r["node"]] = (rank, (r["feature"], r["gain"], r["missing_left"], r["g"], r["h"]))
    for m in models:
        mine = {node: split for node, (_, split) in found[m.number].items()}
        loss = mine.pop(LOSS, None)
        if loss and m.round > len(m.curve):
            m.curve.append(loss[3] / loss[4] if loss[4] else math.nan)
        if m.open is not None:
            _next_level(m, mine)


def _with_margins(rows: DataFrame, models: list[Growing], size: dict[str, int]) -> DataFrame:
    """The rows, staged, with the margins of all rounds so far."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for members, batch, X, stored in _by_gene(batches, models, size):
            stored = stored.copy()
            for m in members:
                stored[:, m.place] = _margins(m, X, stored)
            packed = pa.array([row.tobytes() for row in stored], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("margins"), "margins", packed)

    out = stage(rows.mapInArrow(run, rows.schema))
    for m in models:
        m.recent = []
    return out


def fit_partitioned(rows: DataFrame, fits: dict[int, Fit], with_trees: bool = True, together: int = 1,
                    patience: int | None = None) -> list[DataFrame]:
    """Node tables (``TREE_SCHEMA``) of the numbered fits, on all rows of their genes.

    ``rows`` has gene, hap, label_id, weight, fold and x.  Fits whose numbers agree
    after division by ``together`` stop together, once their mean loss has not
    fallen for ``patience`` rounds.  ``loss`` covers every row that a fit holds out
    (or all rows, if it holds out none).
    """
    spark = rows.sparkSession
    size: dict[str, int] = defaultdict(int)
    models = []
    for number, fit in fits.items():
        models.append(Growing(number, fit, slice(size[fit.gene], size[fit.gene] + fit.n_classes)))
        size[fit.gene] += fit.n_classes
    rows = stage(rows.filter(F.col("gene").isin(*size)).select(
        "gene", "hap", "label_id", "weight", "fold", "x", F.lit("").cast("binary").alias("margins")))
    n_features = {r["gene"]: r["n"] for r in rows.groupBy("gene").agg(F.max(F.size("x")).alias("n")).collect()}
    tables, waiting = [], []

    def end_round(m: Growing) -> None:
        nodes = [np.concatenate(c) for c in zip(*m.levels, strict=True)]
        m.recent.append(nodes)
        waiting.append((m, m.round, nodes if with_trees else [c[:1] for c in nodes]))
        m.levels, m.open, m.round = [], None, m.round + 1

    def store() -> None:
        """Nodes of the rounds whose loss is known."""
        ready = [w for w in waiting if w[1] < len(w[0].curve)]
        waiting[:] = [w for w in waiting if w[1] >= len(w[0].curve)]
        values = [(m.fit.gene, m.number, m.fit.fold, rnd, m.curve[rnd], *(v.item() for v in node))
                  for m, rnd, nodes in ready for node in zip(*nodes, strict=True)]
        if values:
            tables.append(stage(spark.createDataFrame(values, TREE_SCHEMA)))

    active = [m for m in models if m.fit.params.rounds > 0]
    while active:
        for m in active:
            m.open = np.arange(m.fit.n_classes) if m.round < m.fit.params.rounds else None
        growing = active
        while growing:
            _sum_level(rows, growing, size, n_features)
            growing = [m for m in growing if m.open is not None and len(m.open)]
        done = {m.number for m in active if m.round == m.fit.params.rounds}
        if patience is not None:
            teams = defaultdict(list)
            for m in active:
                teams[m.number // together].append(m)
            for team in teams.values():
                curve = np.nanmean([m.curve for m in team], axis=0).tolist() if team[0].curve else []
                if curve and out_of_patience(curve, patience):
                    done |= {m.number for m in team}
        for m in active:
            if m.number in done:
                m.levels = []
            else:
                end_round(m)
        active = [m for m in active if m.number not in done]
        if active and max(len(m.recent) for m in active) >= STORED_ROUNDS:
            store()
            rows = _with_margins(rows, active, size)
    store()
    return tables
