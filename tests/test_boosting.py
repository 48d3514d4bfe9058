"""The Spark booster against hand-worked values and a single-machine brute-force version."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from haplospark.operators import boosting, partitioned_boosting
from haplospark.operators.boosting import (BoosterParams, Fit, fit, fit_trees, fitted_models, out_of_patience, predict_probabilities, score_with_models,
                                           softmax)
from haplospark.operators.trials import SEARCH_BOUNDS
from haplospark.operators.tuning import (SearchSettings, assign_folds, bayesian_search, cross_validate_many, cv_params,
                                         propose_trial, propose_trials, random_trials, refit_params)
from haplospark.plans.models import hard_calls
from haplospark.queries.models import log_loss_table

SCHEMA = "hap long, label_id int, weight double, x array<tinyint>"


def brute_force_fit(X, y, w, k, p: BoosterParams, gains: dict | None = None):
    """Level-wise softmax boosting over binary features with missing values, in plain NumPy.

    Exhaustive: every node tries every feature and both missing directions.
    When ``gains`` is given, each split adds its gain to ``gains[feature]``.
    """
    n, nf = X.shape
    margins = np.zeros((n, k))
    for _ in range(p.rounds):
        prob = softmax(margins)
        onehot = np.eye(k)[y]
        g = w[:, None] * (prob - onehot)
        h = np.maximum(2 * w[:, None] * prob * (1 - prob), 1e-16)
        add = np.zeros((n, k))
        for c in range(k):
            def score(G, H):
                v = -G / (H + p.reg_lambda)
                if p.max_delta_step > 0:
                    v = max(-p.max_delta_step, min(p.max_delta_step, v))
                return -(2 * G * v + (H + p.reg_lambda) * v * v)

            def leaf(G, H):
                v = -G / (H + p.reg_lambda)
                if p.max_delta_step > 0:
                    v = max(-p.max_delta_step, min(p.max_delta_step, v))
                return p.eta * v

            frontier = [(np.ones(n, dtype=bool), 0)]
            while frontier:
                nxt = []
                for rows, depth in frontier:
                    G, H = g[rows, c].sum(), h[rows, c].sum()
                    best = None
                    if depth < p.max_depth:
                        for f in range(nf):
                            one = rows & (X[:, f] == 1)
                            miss = rows & (X[:, f] < 0)
                            zero = rows & (X[:, f] == 0)
                            g1, h1 = g[one, c].sum(), h[one, c].sum()
                            gm, hm = g[miss, c].sum(), h[miss, c].sum()
                            g0, h0 = g[zero, c].sum(), h[zero, c].sum()
                            options = []
                            for ml in (True, False):
                                gl, hl = (g0 + gm, h0 + hm) if ml else (g0, h0)
                                gr, hr = (g1, h1) if ml else (g1 + gm, h1 + hm)
                                if hl >= p.min_child_weight and hr >= p.min_child_weight:
                                    gain = score(gl, hl) + score(gr, hr) - score(G, H)
                                else:
                                    gain = None
                                options.append((ml, gain))
                            if hm <= 0:
                                ml = h0 >= h1
                                gain = options[0][1] if ml else options[1][1]
                            else:
                                ga = options[0][1] if options[0][1] is not None else -math.inf
                                gb = options[1][1] if options[1][1] is not None else -math.inf
                                ml = ga >= gb
                                gain = options[0][1] if ml else options[1][1]
                            if gain is None:
                                continue
                            key = (round(gain, 10), -f)
                            if best is None or key > best[0]:
                                best = (key, f, ml, gain)
                    if best is None or best[3] <= p.gamma or best[3] <= 0:
                        add[rows, c] = leaf(G, H)
                        continue
                    _, f, ml, split_gain = best
                    if gains is not None:
                        gains[f] = gains.get(f, 0.0) + split_gain
                    go_left = np.where(X[:, f] < 0, ml, X[:, f] == 0)
                    nxt += [(rows & go_left, depth + 1), (rows & ~go_left, depth + 1)]
                frontier = nxt
        margins += add
    return margins


def make_data(seed=7, n=120, nf=6, k=3):
    rng = np.random.default_rng(seed)
    y = rng.integers(0, k, n)
    X = (rng.random((n, nf)) < 0.3 + 0.4 * (y[:, None] == (np.arange(nf)[None, :] % k))).astype(np.int8)
    X[rng.random((n, nf)) < 0.05] = -1
    w = np.where(y == 0, 0.5, 1.0)
    return X, y, w


def to_df(spark, X, y, w, parts=3):
    rows = [(i, int(y[i]), float(w[i]), [None if v < 0 else int(v) for v in X[i]]) for i in range(len(y))]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def keyed(df, gene="g"):
    """Training rows of one gene that belong to no fold."""
    return df.withColumn("gene", F.lit(gene)).withColumn("fold", F.lit(-1))


def test_one_round_matches_hand_worked_values(spark):
    df = spark.createDataFrame([(0, 0, 1.0, [0]), (1, 0, 1.0, [0]), (2, 1, 1.0, [1]), (3, 1, 1.0, [1])], SCHEMA)
    m = fit(df, BoosterParams(max_depth=1, eta=0.3, min_child_weight=1, rounds=1), 2)
    P = softmax(m.margins(np.array([[0], [0], [1], [1]], dtype=np.int8)))
    p_true = P[np.arange(4), [0, 0, 1, 1]]
    assert np.allclose(p_true, 0.574443, atol=1e-6)
    assert abs(-np.log(p_true).mean() - 0.554355) < 1e-6


@pytest.mark.parametrize("weighted", [False, True])
def test_spark_fit_equals_brute_force(spark, weighted):
    X, y, w = make_data()
    p = BoosterParams(max_depth=3, eta=0.3, min_child_weight=1.0, gamma=0.0, max_delta_step=0.7, rounds=3)
    model = fit(to_df(spark, X, y, w), p, 3, weighted=weighted)
    expected = brute_force_fit(X, y, w if weighted else np.ones_like(w), 3, p)
    assert np.allclose(model.margins(X), expected, atol=1e-9)


def test_split_gains_equal_brute_force(spark):
    X, y, w = make_data(seed=11)
    p = BoosterParams(max_depth=3, eta=0.3, min_child_weight=1.0, gamma=0.0, rounds=2)
    expected = {}
    brute_force_fit(X, y, np.ones_like(w), 3, p, expected)
    got = {}
    for r in fit_trees(keyed(to_df(spark, X, y, w)), [Fit("g", 3, p)]).collect():
        if r["feature_idx"] >= 0:
            assert r["gain"] > 0
            got[r["feature_idx"]] = got.get(r["feature_idx"], 0.0) + r["gain"]
        else:
            assert r["gain"] == 0.0
    assert got.keys() == expected.keys()
    assert all(abs(got[f] - expected[f]) < 1e-9 for f in got)


def test_fit_does_not_depend_on_partitioning(spark):
    X, y, w = make_data(seed=3)
    p = BoosterParams(max_depth=2, rounds=2, subsample=0.8, colsample_bytree=0.7, seed=5)
    a, b = fit(to_df(spark, X, y, w, parts=1), p, 3), fit(to_df(spark, X, y, w, parts=5), p, 3)
    assert np.array_equal(a.feature, b.feature) and np.array_equal(a.value, b.value)


def test_predictions_tolerate_missing_features(spark):
    X, y, w = make_data(seed=11)
    model = fit(to_df(spark, X, y, w), BoosterParams(max_depth=2, rounds=2), 3)
    # made-up target rows: one fully missing, one partly missing
    rows = spark.createDataFrame([("g", 0, [None] * 6), ("g", 1, [1, None, 0, None, 1, 0])],
                                 "gene string, hap long, x array<tinyint>")
    out = predict_probabilities(rows, {"g": model}, "gene").collect()
    for r in out:
        assert len(r["probs"]) == 3
        assert abs(sum(r["probs"]) - 1) < 1e-9


def test_hard_call_ties_go_to_first_allele(spark):
    df = spark.createDataFrame([("g", [0.2, 0.4, 0.4])], "gene string, probs array<double>")
    out = hard_calls(df, {"g": ["a0", "a1", "a2"]}).collect()[0]
    assert out["hard_call"] == "a1"


def test_folds_balanced_repeatable_and_partition_free(spark):
    base = spark.range(103).withColumnRenamed("id", "hap")
    a = {r["hap"]: r["fold"] for r in assign_folds(base.repartition(1), 5, 1).collect()}
    b = {r["hap"]: r["fold"] for r in assign_folds(base.repartition(7), 5, 1).collect()}
    assert a == b
    sizes = np.bincount(list(a.values()), minlength=5)
    assert sizes.max() - sizes.min() <= 1 and sizes.sum() == 103
    c = {r["hap"]: r["fold"] for r in assign_folds(base, 5, 2).collect()}
    assert c != a


def test_round_and_depth_rules():
    t = {"max_depth": 10.2, "min_child_weight": 1.0, "subsample": 1.3, "eta": 0.1, "gamma": 0.0,
         "colsample_bytree": 0.9, "max_delta_step": 3.7, "n_estimators": 100.4}
    cv = cv_params(t, 1)
    assert (cv.rounds, cv.max_depth, cv.max_delta_step, cv.subsample) == (101, 10, 3.0, 1.0)
    rf = refit_params(t, 5, 1)
    assert (rf.rounds, rf.max_depth, rf.max_delta_step) == (121, 11, 3.7)
    assert refit_params(dict(t, n_estimators=50.0), 10, 1).rounds == 56


def test_cross_validation_models_hold_out_their_fold(spark):
    X, y, w = make_data(seed=5, n=90)
    df = assign_folds(to_df(spark, X, y, w), 3, 1)
    p = BoosterParams(max_depth=2, rounds=2)
    trees = fit_trees(df.withColumn("gene", F.lit("g")), [Fit("g", 3, p, f) for f in range(3)])
    models = fitted_models(trees, {f: 3 for f in range(3)}, key="fold")
    folds = {r["hap"]: r["fold"] for r in df.select("hap", "fold").collect()}
    for f, m in models.items():
        train = np.array([folds[i] != f for i in range(len(y))])
        expected = brute_force_fit(X[train], y[train], np.ones(train.sum()), 3, p)
        assert np.allclose(m.margins(X[train]), expected, atol=1e-9)
        held = softmax(m.margins(X[~train]))[np.arange((~train).sum()), y[~train]]
        loss = trees.filter((F.col("fold") == f) & (F.col("round") == 1)).first()["loss"]
        assert abs(loss + np.log(held).mean()) < 1e-9


def test_predictions_for_interleaved_genes_with_different_class_counts(spark):
    X2, y2, w2 = make_data(seed=21, k=2)
    X3, y3, w3 = make_data(seed=22, k=3)
    p = BoosterParams(max_depth=2, rounds=2)
    m2 = fit(to_df(spark, X2, y2, w2), p, 2)
    m3 = fit(to_df(spark, X3, y3, w3), p, 3)
    rows = []
    for i in range(40):
        gene, X = ("g2", X2) if i % 3 else ("g3", X3)
        rows.append((i, gene, [None if v < 0 else int(v) for v in X[i]]))
    df = spark.createDataFrame(rows, "hap long, gene string, x array<tinyint>").repartition(3)
    got = {r["hap"]: r["probs"] for r in predict_probabilities(df, {"g2": m2, "g3": m3}, "gene").collect()}
    for i in range(40):
        model, X = (m2, X2) if i % 3 else (m3, X3)
        expected = softmax(model.margins(X[i:i + 1]))[0]
        assert len(got[i]) == model.n_classes
        assert np.allclose(got[i], expected, atol=1e-12)


def test_groups_of_rows_meet_their_own_model(spark, monkeypatch):
    """Two models with different numbers of classes, rows in several groups, and rows without a model."""
    monkeypatch.setattr(boosting, "SCORED_ROWS", 15)
    data = {"g2": make_data(seed=21, k=2), "g3": make_data(seed=22, k=3)}
    tables = {gene: keyed(to_df(spark, *d), gene) for gene, d in data.items()}
    trees = fit_trees(tables["g2"].union(tables["g3"]), [Fit("g2", 2, BoosterParams(max_depth=2, rounds=2)),
                                                         Fit("g3", 3, BoosterParams(max_depth=3, rounds=3))])
    rows = tables["g2"].union(tables["g3"]).union(tables["g3"].limit(5).withColumn("gene", F.lit("other")))
    got = score_with_models(rows.select("gene", "hap", "x"), trees).collect()
    assert len(got) == sum(len(d[1]) for d in data.values())
    models = fitted_models(trees, {"g2": 2, "g3": 3})
    for r in got:
        assert np.allclose(r["probs"], softmax(models[r["gene"]].margins(data[r["gene"]][0][r["hap"]][None]))[0], atol=1e-12)


def test_log_loss_of_hand_worked_rows(spark):
    """Minus the logarithms of 0.5, 0.25 and 0.125 are 1, 2 and 3 times log 2."""
    rows = [("g", 0, 1.0, [0.5, 0.5]), ("g", 1, 1.0, [0.75, 0.25]), ("g", 1, 2.0, [0.875, 0.125]), ("h", 0, 0.5, [1.0, 0.0])]
    table = log_loss_table(spark.createDataFrame(rows, "gene string, label_id int, weight double, probs array<double>"))
    found = {r["gene"]: (r["n"], r["log_loss"], r["weighted_log_loss"]) for r in table.collect()}
    assert found["g"] == pytest.approx((3, 2 * math.log(2), 9 / 4 * math.log(2))) and found["h"] == (1, 0.0, 0.0)


def test_models_fitted_together_equal_single_fits(spark):
    p = BoosterParams(max_depth=2, rounds=2, subsample=0.9, seed=3)
    data = {f"g{seed}": make_data(seed=seed) for seed in (31, 32, 33)}
    rows = [keyed(to_df(spark, *d), gene) for gene, d in data.items()]
    trees = fit_trees(rows[0].union(rows[1]).union(rows[2]), [Fit(gene, 3, p) for gene in data])
    together = fitted_models(trees, {gene: 3 for gene in data})
    for gene, (X, y, w) in data.items():
        assert np.array_equal(together[gene].margins(X), fit(to_df(spark, X, y, w), p, 3).margins(X))


def test_histograms_in_blocks_give_the_same_trees(spark):
    X, y, w = make_data(seed=41)
    spec = Fit("g", 3, BoosterParams(max_depth=4, rounds=3, max_delta_step=0.5))
    args = (boosting.Indicators(X), y, w, np.arange(len(y)), np.zeros(len(y)), spec)
    whole = [loss for _, loss, _ in boosting.boost(*args)]
    cells, boosting.CHUNK_CELLS = boosting.CHUNK_CELLS, 1   # one node at a time
    try:
        blocks = [loss for _, loss, _ in boosting.boost(*args)]
    finally:
        boosting.CHUNK_CELLS = cells
    assert np.allclose(whole, blocks, atol=1e-12)


def node_rows(trees):
    """The node table in order, with its numbers rounded: sums of parts differ in their last digits."""
    return [tuple(round(v, 9) if isinstance(v, float) else v for v in r)
            for r in trees.orderBy("fit", "round", "node").collect()]


@pytest.mark.parametrize("weighted", [False, True])
def test_partitioned_rows_give_the_same_trees(spark, monkeypatch, weighted):
    """Two genes, folds, samples of rows and columns, several blocks of features and stored margins."""
    monkeypatch.setattr(partitioned_boosting, "BLOCK_FEATURES", 4)
    monkeypatch.setattr(partitioned_boosting, "STORED_ROUNDS", 2)
    tables = [keyed(to_df(spark, *make_data(seed=51 + i, n=150, k=2 + i)), f"g{i}") for i in range(2)]
    rows = tables[0].union(tables[1]).withColumn("fold", (F.col("hap") % 3).cast("int")).repartition(4)
    p = BoosterParams(max_depth=3, rounds=3, subsample=0.8, colsample_bytree=0.7, max_delta_step=0.6, seed=9)
    fits = [Fit("g0", 2, p), Fit("g1", 3, p, 0), Fit("g1", 3, p, 1)]
    whole = node_rows(fit_trees(rows, fits, weighted))
    assert node_rows(fit_trees(rows, fits, weighted, max_rows=100)) == whole
    assert len({r[3] for r in whole}) == 3 and any(r[6] >= 4 for r in whole)


def test_partitioned_trees_equal_brute_force(spark):
    X, y, w = make_data(seed=52)
    p = BoosterParams(max_depth=3, rounds=2, eta=0.4)
    trees = fit_trees(keyed(to_df(spark, X, y, w)), [Fit("g", 3, p)], max_rows=10)
    expected = brute_force_fit(X, y, np.ones_like(w), 3, p)
    assert np.allclose(fitted_models(trees, {"g": 3})["g"].margins(X), expected, atol=1e-9)


def test_held_out_loss_covers_all_rows_of_a_large_table(spark):
    X, y, w = make_data(seed=53, n=240)
    trial = {"max_depth": 2, "min_child_weight": 1, "subsample": 1, "eta": 0.9, "gamma": 0, "colsample_bytree": 1,
             "max_delta_step": 0, "n_estimators": 14}
    df = assign_folds(keyed(to_df(spark, X, y, w)).drop("fold"), 2, 1).cache()
    small = cross_validate_many(df, "g", [trial], 2, 3, patience=3)[0]
    large = cross_validate_many(df, "g", [trial], 2, 3, patience=3, max_rows=50)[0]
    assert large.best_round == small.best_round and len(small.curve) < 14
    assert np.allclose(large.curve, small.curve, atol=1e-9)


def test_early_stopping_ends_the_curve():
    assert out_of_patience([5, 4, 3, 3.5, 3.2, 3.1], 3)
    assert not out_of_patience([5, 4, 3, 3.5, 3.2], 3) and not out_of_patience([5, 4, 3, 3.5, 2, 3.1], 3)
    assert not out_of_patience([1, 2, 3, 4, 5], None)


def test_cross_validation_stops_on_labels_that_no_feature_explains(spark):
    X, _, w = make_data(seed=61, n=90)
    y = np.random.default_rng(1).integers(0, 3, 90)
    df = assign_folds(keyed(to_df(spark, X, y, w)).drop("fold"), 3, 1)
    trial = {"max_depth": 8, "min_child_weight": 1, "subsample": 1, "eta": 0.3, "gamma": 0, "colsample_bytree": 1,
             "max_delta_step": 0, "n_estimators": 60}
    score = cross_validate_many(df, "g", [trial], 3, 3)[0]
    assert len(score.curve) == score.best_round + 10 < 60
    assert score.target == -min(score.curve)


def test_resumed_search_ends_like_an_uninterrupted_one(spark):
    X, y, w = make_data(seed=71, n=90)
    df = assign_folds(keyed(to_df(spark, X, y, w)).drop("fold"), 3, 1).cache()
    bounds = SEARCH_BOUNDS | {"max_depth": (1.0, 3.0), "n_estimators": (2.0, 5.0)}
    settings = SearchSettings(init=2, iters=5, nfolds=3, at_once=2, bounds=bounds)
    whole = bayesian_search(df, "g", 3, settings)
    added = []
    assert bayesian_search(df, "g", 3, settings, done=[whole[0], whole[2], whole[5]], on_trial=added.extend) == whole
    assert [t["trial"] for t in added] == [1, 3, 4, 6]


def test_trials_proposed_together_keep_apart():
    bounds = {c: (0.0, 1.0) for c in SEARCH_BOUNDS}
    history = [t | {"trial": i, "target": -sum((v - 0.5) ** 2 for v in t.values())}
               for i, t in enumerate(random_trials(12, bounds, 3))]
    batch = propose_trials(history, bounds, 3, 12, 4)
    assert [t["trial"] for t in batch] == [12, 13, 14, 15]
    assert batch[0].items() >= propose_trial(history, bounds, 3, 12).items()
    points = np.array([[t[c] for c in SEARCH_BOUNDS] for t in batch])
    assert min(np.linalg.norm(a - b) for i, a in enumerate(points) for b in points[:i]) > 0.2


def test_global_rank_matches_a_sort_across_partitions(spark):
    from pyspark.sql import functions as F

    from haplospark.operators.tuning import global_rank

    df = spark.range(0, 500, 1, 7).select((F.col("id") * 7919 % 503).alias("k"), "id")
    ranked = global_rank(df, ["k", "id"], n_parts=5).collect()
    expected = sorted((r["k"], r["id"]) for r in df.collect())
    got = sorted((r["rank"], (r["k"], r["id"])) for r in ranked)
    assert [g[0] for g in got] == list(range(500))
    assert [g[1] for g in got] == expected


def test_features_are_searched_in_blocks(monkeypatch):
    """Trees do not depend on the blocks, and a wide matrix takes a few bytes for each call."""
    rng = np.random.default_rng(8)
    y = rng.integers(0, 4, 500)
    spec = Fit("g", 4, BoosterParams(max_depth=4, rounds=2))

    def run(n_features, missing):
        X = (rng.random((500, n_features)) < 0.2 + 0.2 * y[:, None]).astype(np.int8)
        X[rng.random(X.shape) < missing] = -1
        args = y, np.ones(500), np.arange(500), np.zeros(500), spec
        return X, lambda: [np.stack(nodes).tolist() for _, _, nodes in boosting.boost(boosting.Indicators(X), *args)]

    for missing in (0, 0.01, 0.3):
        _, fitted = run(40, missing)
        with monkeypatch.context() as m:
            whole = fitted()
            m.setattr(boosting, "BLOCK_CELLS", 3500)
            assert np.allclose(np.concatenate(whole, axis=1), np.concatenate(fitted(), axis=1))
    X, fitted = run(60_000, 0.003)
    tracemalloc.start()
    fitted()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 4 * X.size


def test_folds_of_a_trial_run_in_tasks_of_their_own(spark):
    X, y, w = make_data(seed=51)
    rows = keyed(to_df(spark, X, y, w)).withColumn("fold", (F.col("hap") % 3).cast("int"))
    fits = [Fit("g", 3, BoosterParams(max_depth=2, rounds=4), fold) for fold in range(3)]
    trees = fit_trees(rows, fits, with_trees=False, together=3, patience=2)
    tasks = trees.select("fit", F.spark_partition_id().alias("task")).distinct().collect()
    assert len(tasks) == len({r["task"] for r in tasks}) == 3


def test_fits_that_stop_early_do_not_depend_on_the_rounds_of_a_job(spark, monkeypatch):
    X, y, w = make_data(seed=52)
    rows = keyed(to_df(spark, X, y, w)).withColumn("fold", (F.col("hap") % 2).cast("int"))
    fits = [Fit("g", 3, BoosterParams(max_depth=depth, rounds=rounds, subsample=0.8, colsample_bytree=0.7), fold)
            for depth, rounds in ((3, 40), (2, 5)) for fold in range(2)]

    def grown():
        return sorted(map(repr, fit_trees(rows, fits, together=2, patience=3).collect()))

    whole = grown()
    monkeypatch.setattr(boosting, "JOB_ROUNDS", 2)
    assert grown() == whole
    last = {r["fit"]: r["n"] for r in fit_trees(rows, fits, together=2, patience=3)
            .groupBy("fit").agg((F.max("round") + 1).alias("n")).collect()}
    assert last[0] == last[1] < 40
    assert last[2] == last[3] <= 5


def test_a_fit_takes_less_than_a_byte_for_each_call():
    """Made-up calls of 400 haplotypes, few or many of them missing."""
    rng = np.random.default_rng(3)
    y = rng.integers(0, 3, 400)
    for missing in (0.002, 0.2):
        X = (rng.random((400, 200_000), np.float32) < 0.3).astype(np.int8)
        X[rng.random(X.shape, np.float32) < missing] = -1
        planes = boosting.pack_calls(X)
        tracemalloc.start()
        features = boosting.Indicators.packed(*planes, X.shape[1])
        for _ in boosting.boost(features, y, np.ones(400), np.arange(400), np.zeros(400),
                                Fit("g", 3, BoosterParams(max_depth=2, rounds=1))):
            pass
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak + sum(p.nbytes for p in planes) < 0.8 * X.size


def test_rows_with_many_features_are_scored_in_smaller_groups(spark, monkeypatch):
    X, y, w = make_data(seed=61)
    rows = keyed(to_df(spark, X, y, w))
    trees = fit_trees(rows, [Fit("g", 3, BoosterParams(max_depth=2, rounds=2))])
    whole = {r["hap"]: r["probs"] for r in score_with_models(rows, trees).collect()}
    monkeypatch.setattr(boosting, "SCORED_CALLS", 60)
    assert boosting.scoring_groups(rows, "gene").first()["_groups"] == 12  # 120 rows of 6 calls
    assert {r["hap"]: r["probs"] for r in score_with_models(rows, trees).collect()} == whole
