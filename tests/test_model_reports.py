"""Model reports: confusion agrees with accuracy, importance sums the stored gains, holdout imputes whole persons."""

from __future__ import annotations

import os
import tempfile
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from haplospark.operators.boosting import BoosterParams, fitted_models, softmax
from haplospark.plans import models as pm
from haplospark.queries import labels, models
from haplospark.queries.matrix import hla_a_training_set
from tests.conftest import scale_dir


def test_confusion_counts_agree_with_accuracy_and_labels(spark):
    d = scale_dir("sf0.01")
    conf = models.allele_confusion(spark, d).collect()
    acc = {r["allele"]: (r["n"], r["accuracy"]) for r in models.cross_validated_accuracy(spark, d).collect()}
    kept = defaultdict(int)
    for r in labels.labelled_haplotypes(spark, d).collect():
        kept[r["allele"]] += 1
    per_true, correct, share = defaultdict(int), defaultdict(int), defaultdict(float)
    for r in conf:
        per_true[r["true_allele"]] += r["n"]
        share[r["true_allele"]] += r["share"]
        if r["true_allele"] == r["called_allele"]:
            correct[r["true_allele"]] += r["n"]
    # every held-out haplotype is counted once, under its own label
    assert dict(per_true) == dict(kept)
    assert set(acc) == set(per_true)
    for allele, (n, accuracy) in acc.items():
        assert per_true[allele] == n
        assert abs(correct[allele] / n - accuracy) < 1e-12
        assert abs(share[allele] - 1.0) < 1e-9


def test_importance_sums_the_stored_model_gains(spark):
    d = scale_dir("sf0.01")
    path = tempfile.mkdtemp(prefix="imp-model-")
    trees = models.train_final_model(spark, d, model_dir=path).collect()
    # without a stored trial the defaults apply: 100 rounds, times 1 + 1/5 for the final fit
    assert {r["round"] for r in trees} == set(range(120))
    imp = models.feature_importance(spark, d, path).collect()
    expected_gain, expected_n = defaultdict(float), defaultdict(int)
    for r in trees:
        if r["feature_idx"] >= 0:
            expected_gain[r["feature_idx"]] += r["gain"]
            expected_n[r["feature_idx"]] += 1
    features = {r["feature_idx"] for r in imp}
    assert len(features) == len(imp)
    assert set(expected_n) <= features
    for r in imp:
        assert r["n_splits"] == expected_n.get(r["feature_idx"], 0)
        assert abs(r["total_gain"] - expected_gain.get(r["feature_idx"], 0.0)) < 1e-9
    assert abs(sum(r["share"] for r in imp) - 1.0) < 1e-9


def test_holdout_imputes_whole_persons_through_the_target_path(spark):
    d = scale_dir("sf0.01")
    ts = hla_a_training_set(spark, d)
    res = pm.holdout_evaluation(ts, {"HLA_A": BoosterParams(max_depth=3, rounds=3)})
    calls = res.calls.collect()
    kept_persons = ts.haplotypes.filter(F.col("gene") == "HLA_A").select("person").distinct().count()
    by_person = defaultdict(dict)
    for r in calls:
        by_person[r["person"]][r["hap"]] = r
    # whole persons, one fold of five (fold sizes differ by at most one)
    assert all(set(h) == {2 * p, 2 * p + 1} for p, h in by_person.items())
    assert kept_persons // 5 <= len(by_person) <= -(-kept_persons // 5)
    # aligning panel lines by marker id reproduces the training vectors exactly
    matrix = {r["hap"]: r["x"] for r in ts.matrix.filter(F.col("gene") == "HLA_A").collect()}
    model = fitted_models(res.genes.trees, {"HLA_A": len(res.genes.alleles["HLA_A"])})["HLA_A"]
    for r in calls:
        x = np.array([[-1 if v is None else v for v in matrix[r["hap"]]]], dtype=np.int8)
        assert np.allclose(r["probs"], softmax(model.margins(x))[0], atol=1e-12)
    # the report, recomputed here
    rep = res.report.collect()[0]
    assert rep["n_haplotypes"] == len(calls) and rep["n_persons"] == len(by_person)
    right = sum(r["hard_call"] == r["true_allele"] for r in calls)
    assert abs(rep["haplotype_accuracy"] - right / len(calls)) < 1e-12
    # the model beats always calling the most common held-out allele
    majority = max(Counter(r["true_allele"] for r in calls).values()) / len(calls)
    assert rep["haplotype_accuracy"] > majority
    conc = []
    for p, h in by_person.items():
        a, b = h[2 * p], h[2 * p + 1]
        same = max((a["true_allele"] == a["hard_call"]) + (b["true_allele"] == b["hard_call"]),
                   (a["true_allele"] == b["hard_call"]) + (b["true_allele"] == a["hard_call"]))
        conc.append(same / 2)
    assert abs(rep["genotype_concordance"] - sum(conc) / len(conc)) < 1e-12


def test_prepare_pools_two_field_labels_then_drops_rare_ones(spark):
    from collections import Counter

    from haplospark.queries.labels import min_allele_count_haplotypes

    d = scale_dir("sf0.01")
    min_ac = 5
    ts = hla_a_training_set(spark, d, two_fields=True, min_ac=min_ac)
    kept = {r["hap"]: r["allele"] for r in min_allele_count_haplotypes(spark, d, min_ac).collect()}
    rows = ts.matrix.filter(F.col("gene") == "HLA_A").collect()
    # the same haplotypes and two-field labels as the rare-allele filter on its own
    assert {r["hap"]: r["allele"] for r in rows} == kept
    counts = Counter(kept.values())
    assert min(counts.values()) >= min_ac
    vocab = sorted(ts.vocabulary.filter(F.col("gene") == "HLA_A").collect(), key=lambda r: r["label_id"])
    # codes follow byte order; weights are the rarest count over each count
    assert [r["allele"] for r in vocab] == sorted(counts, key=lambda a: a.encode())
    rarest = min(counts.values())
    for r in vocab:
        assert r["n"] == counts[r["allele"]] and abs(r["weight"] - rarest / counts[r["allele"]]) < 1e-12
    n_features = ts.features.filter(F.col("gene") == "HLA_A").count()
    assert all(len(r["x"]) == n_features for r in rows)
    assert all(r["label_id"] == [v["allele"] for v in vocab].index(r["allele"]) for r in rows)


def test_loci_are_held_out_on_one_person_split(spark):
    from haplospark.plans.prepare import PrepareOptions, prepare
    from haplospark.queries.common import table
    from haplospark.sources.phased import panel_haplotypes

    d = scale_dir("sf0.001")
    ts = prepare(table(spark, d, "panel_phased"), table(spark, d, "panel_bim"), table(spark, d, "sample_bim"),
                 table(spark, d, "loci"), PrepareOptions(genes=["HLA_A", "HLA_B"]))
    folds = pm.person_folds(panel_haplotypes(ts.lines), 5, 1)
    held = {r["person"] for r in folds.filter(F.col("fold") == 0).collect()}
    all_persons = {r["person"] for r in folds.collect()}
    assert len(all_persons) // 5 <= len(held) <= -(-len(all_persons) // 5)
    params = BoosterParams(max_depth=2, rounds=2)
    calls = pm.holdout_evaluation(ts, {"HLA_A": params, "HLA_B": params}, folds=folds).calls.collect()
    for gene in ("HLA_A", "HLA_B"):
        kept = {r["person"] for r in ts.haplotypes.filter(F.col("gene") == gene).collect()}
        assert {r["person"] for r in calls if r["gene"] == gene} == held & kept


def test_best_stored_trial_of_every_gene(spark):
    d = scale_dir("sf0.01")
    best = {}
    for r in models.table(spark, d, "tuning_trials").collect():
        if r["target"] is not None:
            rank = (-r["target"], r["run_id"], r["trial"])
            best[r["gene"]] = min(best.get(r["gene"], rank), rank)
    got = {g: (-t["target"], t["run_id"], t["trial"]) for g, t in models.stored_best_trials(spark, d).items()}
    assert got and got == best


def test_phases_reuse_what_the_one_before_stored(spark):
    d = scale_dir("sf0.001")
    root = tempfile.mkdtemp(prefix="phases-")
    rows = models.run_phases_all_genes(spark, d, root).collect()
    alleles = pm.load_models(spark, root).alleles
    assert {r["gene"] for r in rows} == set(alleles)
    assert len({(r["gene"], r["hap"]) for r in rows}) == len(rows)
    for r in rows:
        assert r["hard_call"] in alleles[r["gene"]] and r["n_alleles"] == len(alleles[r["gene"]])
        assert 1 / r["n_alleles"] - 1e-9 <= r["probability"] <= 1
    files = os.listdir(f"{root}/results")
    assert len(files) == 2 * len(alleles)
    # dosages of a person add up to two copies, with the same stored models
    totals = defaultdict(float)
    for r in models.impute_allele_dosages(spark, d, root).collect():
        totals[r["gene"], r["person"]] += r["dosage"]
    assert len(totals) == len(rows) // 2 and all(abs(t - 2) < 1e-5 for t in totals.values())


def test_threshold_curve_falls(spark):
    curve = sorted(models.call_threshold_curve(spark, scale_dir("sf0.001")).collect())
    assert [r["threshold_pct"] for r in curve] == list(range(0, 100, 5))
    assert curve[0]["n_called"] == curve[0]["n_haps"]
    for a, b in zip(curve, curve[1:]):
        assert a["n_called"] >= b["n_called"] and a["n_correct"] >= b["n_correct"]
