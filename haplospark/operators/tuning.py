"""Cross-validation, Bayesian settings search and the final refit.

* Folds: haplotypes are ranked by a seeded hash and dealt round-robin, so fold
  sizes differ by at most one and do not depend on partitioning.  The global
  rank is computed per range partition plus per-partition offsets; no single
  task sees all rows.
* Cross-validation: the trials of a batch run at once, each fold in a task of its own.
  A trial's curve, the mean held-out log loss over its folds, ends after ``patience``
  rounds without a lower value; its target is minus the lowest one.
* Search: the first trials are seeded uniform draws inside the bounds; the
  rest maximise an upper confidence bound of a Gaussian process (Matérn 5/2)
  fitted to the scores so far (Snoek, Larochelle and Adams 2012).  Several are
  proposed at a time, so that the cluster works on all of them at once; each
  takes the trials proposed just before it as if they had scored the average.
  Only the at most a few dozen (settings, score) pairs live on the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haplospark.operators.boosting import MAX_TASK_ROWS, BoosterParams, Fit, fit_trees
from haplospark.operators.trials import PARAM_COLUMNS, SEARCH_BOUNDS
from haplospark.session import stage

PATIENCE = 10


def global_rank(df: DataFrame, order: list, n_parts: int | None = None) -> DataFrame:
    """Adds ``rank`` (0-based, consecutive) in ``order`` without a single-partition window.

    The sorted rows are staged once, so the partition sizes and the rows they
    are joined to come from the same range bounds; pass a narrow table.
    """
    spark = df.sparkSession
    n = n_parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) if isinstance(c, str) else c for c in order]
    # After the sort, monotonically_increasing_id() is (partition id << 33) plus
    # the row's position in the partition, so the local rank needs no shuffle.
    s = (stage(df.repartitionByRange(n, *keys).sortWithinPartitions(*keys))
         .withColumn("_pid", F.spark_partition_id())
         .withColumn("_local", F.monotonically_increasing_id() - F.shiftleft(F.col("_pid").cast("long"), 33)))
    counts = s.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # one row per partition: cumulative offsets over a table of n rows
    offsets = counts.withColumn("_off", F.sum("_n").over(Window.orderBy("_pid")) - F.col("_n"))
    return (s.join(F.broadcast(offsets.select("_pid", "_off")), "_pid", "inner")
            .withColumn("rank", (F.col("_off") + F.col("_local")).cast("long"))
            .drop("_pid", "_local", "_off"))


def assign_folds(rows: DataFrame, nfolds: int = 5, seed: int = 1, key: str = "hap") -> DataFrame:
    """Adds ``fold`` in ``0..nfolds-1`` by ``key``, which is unique and not null.

    Sizes differ by at most one.  Only keys and their seeded hashes are ranked,
    so the folds depend on neither the other columns nor their partitioning.
    """
    keys = rows.select(key, F.xxhash64(F.lit(seed), F.col(key)).alias("_h"))
    folds = global_rank(keys, ["_h", key]).select(key, (F.col("rank") % nfolds).cast("int").alias("fold"))
    return rows.join(stage(folds), key)


def cv_params(trial: dict, seed: int) -> BoosterParams:
    """Cross-validation settings of a trial: rounds = ceil(n_estimators), depth and
    max_delta_step truncated, subsample clamped to [0, 1], lambda 1."""
    return BoosterParams(
        max_depth=int(trial["max_depth"]), min_child_weight=float(trial["min_child_weight"]),
        subsample=min(max(float(trial["subsample"]), 0.0), 1.0), eta=float(trial["eta"]),
        gamma=float(trial["gamma"]), colsample_bytree=float(trial["colsample_bytree"]),
        max_delta_step=float(int(trial["max_delta_step"])), reg_lambda=1.0,
        rounds=int(math.ceil(trial["n_estimators"])), seed=seed)


def refit_params(trial: dict, nfolds: int, seed: int) -> BoosterParams:
    """Final-fit settings: rounds = ceil(n_estimators * (1 + 1/nfolds)), depth = ceil(max_depth)."""
    return BoosterParams(
        max_depth=int(math.ceil(trial["max_depth"])), min_child_weight=float(trial["min_child_weight"]),
        subsample=min(max(float(trial["subsample"]), 0.0), 1.0), eta=float(trial["eta"]),
        gamma=float(trial["gamma"]), colsample_bytree=float(trial["colsample_bytree"]),
        max_delta_step=float(trial["max_delta_step"]), reg_lambda=1.0,
        rounds=int(math.ceil(trial["n_estimators"] * (1 + 1 / nfolds))), seed=seed)


@dataclass
class CVScore:
    target: float          # minus the lowest mean held-out log loss
    best_round: int        # 1-based round of that minimum
    curve: list            # mean held-out loss per round


def cross_validate_many(folded: DataFrame, gene: str, trials: list[dict], nfolds: int, n_classes: int,
                        seed: int = 1, weighted: bool = False, patience: int = PATIENCE,
                        max_rows: int = MAX_TASK_ROWS) -> list[CVScore]:
    """Score several trials at once; ``folded`` holds the gene's training rows with their ``fold``.

    Losses cover every held-out row, also of genes with more than ``max_rows`` rows,
    whose models are fitted over partitioned rows.
    """
    fits = [Fit(gene, n_classes, cv_params(t, seed), fold) for t in trials for fold in range(nfolds)]
    losses = (fit_trees(folded, fits, weighted, with_trees=False, max_rows=max_rows, together=nfolds,
                        patience=patience)
              .filter((F.col("node") == 0) & ~F.isnan("loss"))
              .groupBy(F.floor(F.col("fit") / nfolds).alias("trial"), "round").agg(F.avg("loss").alias("loss"))
              .orderBy("trial", "round").collect())
    scores = []
    for i in range(len(trials)):
        curve = [r["loss"] for r in losses if r["trial"] == i]
        best = int(np.argmin(curve)) if curve else -1
        scores.append(CVScore(-curve[best] if curve else math.nan, best + 1, curve))
    return scores


def _matern52(a: np.ndarray, b: np.ndarray, length: float) -> np.ndarray:
    d = np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(-1)) / length
    s5 = math.sqrt(5.0)
    return (1 + s5 * d + 5.0 / 3.0 * d ** 2) * np.exp(-s5 * d)


def _normalise(points: np.ndarray, bounds: dict) -> np.ndarray:
    lo = np.array([bounds[c][0] for c in PARAM_COLUMNS])
    hi = np.array([bounds[c][1] for c in PARAM_COLUMNS])
    return (points - lo) / np.where(hi > lo, hi - lo, 1.0)


def random_trials(n: int, bounds: dict, seed: int, start: int = 0) -> list[dict]:
    """The ``start..start+n-1``-th seeded uniform draws inside the bounds."""
    out = []
    for t in range(start, start + n):
        rng = np.random.default_rng([seed & 0xFFFFFFFF, 0, t])
        out.append({c: float(rng.uniform(*bounds[c])) for c in PARAM_COLUMNS})
    return out


def propose_trial(history: list[dict], bounds: dict, seed: int, trial: int,
                  kappa: float = 2.576, n_candidates: int = 4000, length: float = 0.3) -> dict:
    """Next settings by the upper confidence bound of a GP fitted to ``history`` (scored trials)."""
    scored = [h for h in history if h.get("target") is not None and not math.isnan(h["target"])]
    rng = np.random.default_rng([seed & 0xFFFFFFFF, 1, trial])
    lo = np.array([bounds[c][0] for c in PARAM_COLUMNS])
    hi = np.array([bounds[c][1] for c in PARAM_COLUMNS])
    cand = lo + rng.random((n_candidates, len(PARAM_COLUMNS))) * (hi - lo)
    if len(scored) < 2:
        pick = cand[0]
    else:
        X = _normalise(np.array([[h[c] for c in PARAM_COLUMNS] for h in scored]), bounds)
        y = np.array([h["target"] for h in scored])
        mu_y, sd_y = y.mean(), y.std() or 1.0
        yn = (y - mu_y) / sd_y
        K = _matern52(X, X, length) + 1e-6 * np.eye(len(X))
        L = np.linalg.cholesky(K)
        alpha = np.linalg.solve(L.T, np.linalg.solve(L, yn))
        C = _normalise(cand, bounds)
        Ks = _matern52(C, X, length)
        # einsum keeps away from threaded linear algebra, which can hang once this process has started a JVM.
        mu = np.einsum("ij,j->i", Ks, alpha)
        v = np.einsum("ij,kj->ik", np.linalg.inv(L), Ks)
        var = np.maximum(1.0 - (v ** 2).sum(0), 1e-12)
        pick = cand[int(np.argmax(mu + kappa * np.sqrt(var)))]
    return {c: float(x) for c, x in zip(PARAM_COLUMNS, pick)}


def propose_trials(history: list[dict], bounds: dict, seed: int, first: int, n: int) -> list[dict]:
    """Settings of trials ``first`` to ``first + n - 1``, from the scores in ``history`` alone.

    Trials that are still without a score count with the average one, which keeps
    the next proposal away from them.
    """
    scores = [h["target"] for h in history if h.get("target") is not None and not math.isnan(h["target"])]
    provisional = float(np.mean(scores)) if scores else None
    proposed: list[dict] = []
    for trial in range(first, first + n):
        d = propose_trial(history + proposed, bounds, seed, trial)
        proposed.append(d | {"trial": trial, "target": provisional})
    return proposed


@dataclass
class SearchSettings:
    """``at_once`` guided trials are proposed together and scored in one job."""
    init: int = 15
    iters: int = 15
    nfolds: int = 5
    seed: int = 1
    weighted: bool = False
    bounds: dict | None = None
    patience: int = PATIENCE
    at_once: int = 5


def bayesian_search(folded: DataFrame, gene: str, n_classes: int, settings: SearchSettings | None = None,
                    done: list[dict] | None = None, on_trial=None) -> list[dict]:
    """Run (or continue) a search; returns every trial as ``trial, target, <8 settings>``.

    ``done`` holds already scored trials of the same run (by ``trial``
    number); only missing trial numbers are evaluated, in order, so a resumed
    run ends with the trials an uninterrupted run would have produced.
    ``on_trial`` is called with each batch of new trials (e.g. to store them).
    """
    s = settings or SearchSettings()
    bounds = s.bounds or SEARCH_BOUNDS
    have = {int(t["trial"]): t for t in (done or [])}
    total = s.init + s.iters

    def score(batch: list[dict]):
        res = cross_validate_many(folded, gene, batch, s.nfolds, n_classes, s.seed, s.weighted, s.patience)
        new = []
        for t, r in zip(batch, res):
            row = dict(t)
            row["target"] = None if math.isnan(r.target) else round(r.target, 6)
            new.append(row)
        if on_trial:
            on_trial(new)
        return new

    missing_init = [t for t in range(min(s.init, total)) if t not in have]
    if missing_init:
        batch = []
        for t in missing_init:
            d = random_trials(1, bounds, s.seed, start=t)[0]
            d["trial"] = t
            batch.append(d)
        for row in score(batch):
            have[row["trial"]] = row
    for first in range(s.init, total, s.at_once):
        # Proposed from earlier batches only, so a stopped batch is proposed alike when it is resumed.
        prior = [have[i] for i in sorted(have) if i < first]
        batch = propose_trials(prior, bounds, s.seed, first, min(s.at_once, total - first))
        missing = [d for d in batch if d["trial"] not in have]
        for row in score(missing) if missing else []:
            have[row["trial"]] = row
    return [have[t] for t in sorted(have)]
