"""Training-set preparation, tuning, training and imputation jobs.

The phases hand over through storage: preparation writes the matched variants and
training sets, training reads those and writes the models, and imputation reads
the models.  Every job of a later phase takes ``model_dir``, a folder that an
earlier :func:`train_final_model` or :func:`train_all_genes` filled; without it, it
runs the earlier phases first.  Keyword options go to ``PrepareOptions`` (window,
``min_ac``, ``two_fields``).
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haplospark.functions.columns import two_field_label
from haplospark.operators import tuning
from haplospark.operators.boosting import score_with_models
from haplospark.operators.trials import PARAM_COLUMNS, best_trials, dedupe_trials
from haplospark.plans import models as pm
from haplospark.plans.prepare import PrepareOptions, TrainingSet, prepare, read_training_set, write_training_set
from haplospark.plans.trial_store import TRIAL_SCHEMA, read_trials, upsert_trials
from haplospark.queries.common import CHROM, GENE, table, target_file
from haplospark.queries.matrix import hla_a_training_set
from haplospark.session import stage, work_dir
from haplospark.sources import phased
from haplospark.sources.sinks import VARIANT_COLUMNS, tab_separated, write_gene_files

log = logging.getLogger(__name__)

NFOLDS = 5
SEED = 1
# Stopped searches that are finished side by side.
RUNS_AT_ONCE = 4

# Settings used when no stored trial exists for a gene: the booster's usual
# defaults with 100 rounds.
DEFAULT_TRIAL = {"trial": -1, "target": None, "max_depth": 6.0, "min_child_weight": 1.0, "subsample": 1.0,
                 "eta": 0.3, "gamma": 0.0, "colsample_bytree": 1.0, "max_delta_step": 0.0,
                 "n_estimators": 100.0}


def stored_best_trials(spark: SparkSession, data_dir: str) -> dict:
    """``{gene: best stored trial}`` for every gene with a scored trial, in one Spark job.

    Highest target, then lowest run, then lowest trial; one row per gene reaches
    the driver.
    """
    best = best_trials(table(spark, data_dir, "tuning_trials"))
    rank = F.struct((-F.col("target")).alias("t"), F.col("run_id"), F.col("trial"))
    top = best.groupBy("gene").agg(F.min_by(F.struct(*best.columns), rank).alias("b")).select("b.*")
    return {r["gene"]: r.asDict() for r in top.collect()}


def training_sets(spark: SparkSession, data_dir: str, genes: list[str] | None = None, **options) -> TrainingSet:
    """The preparation plan of the given genes (default: every locus)."""
    if genes and len(genes) == 1:
        return hla_a_training_set(spark, data_dir, gene=genes[0], **options)
    return prepare(table(spark, data_dir, "panel_phased"), table(spark, data_dir, "panel_bim"),
                   table(spark, data_dir, "sample_bim"), table(spark, data_dir, "loci"),
                   PrepareOptions(genes=genes, **options))


def _stored_training_sets(spark, data_dir, path, genes=None, **options) -> str:
    """Write each gene's matched variant list and training set below ``path``."""
    ts = training_sets(spark, data_dir, genes, **options)
    lines = ts.concordant.select("gene", F.col("ord").alias("position"), tab_separated(*VARIANT_COLUMNS).alias("line"))
    write_gene_files(lines, path, "model_snps_used_{gene}.bim", [r["gene"] for r in ts.windows.select("gene").collect()])
    write_training_set(ts, path)
    return path


def prepare_training_set(spark: SparkSession, data_dir: str, out_dir: str | None = None, gene: str = GENE,
                         **options) -> DataFrame:
    """One gene's training set: writes matched variants, features, vocabulary and the 0/1 matrix."""
    path = _stored_training_sets(spark, data_dir, out_dir or work_dir(spark, "training-set"), [gene], **options)
    return read_training_set(spark, path)[0].select("gene", "hap", "allele", "label_id", "weight", "x")


def prepare_all_genes(spark: SparkSession, data_dir: str, out_dir: str | None = None, **options) -> DataFrame:
    """Matched variants and training sets of every locus, prepared in one pass over the panel."""
    path = _stored_training_sets(spark, data_dir, out_dir or work_dir(spark, "training-sets"), **options)
    return read_training_set(spark, path)[0].select("gene", "hap", "allele", "label_id", "weight", "x")


def assign_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation folds (5, seed 1) of the kept HLA_A haplotypes."""
    ts = hla_a_training_set(spark, data_dir)
    return tuning.assign_folds(ts.haplotypes.select("hap"), NFOLDS, SEED).select("hap", "fold")


def _refit_params(spark, data_dir, genes, nfolds=NFOLDS, seed=SEED) -> dict:
    """``{gene: settings}`` of the final fit, from each gene's best stored trial."""
    trials = stored_best_trials(spark, data_dir)
    return {g: tuning.refit_params(trials.get(g, DEFAULT_TRIAL), nfolds, seed) for g in genes}


def _trained(spark, data_dir, path, genes=None, weighted=False, nfolds=NFOLDS, seed=SEED, **options) -> str:
    """Prepare, then train from the stored training sets; returns the folder of the models."""
    matrix, features, vocabulary = read_training_set(
        spark, _stored_training_sets(spark, data_dir, f"{path}/training", genes, **options))
    params = _refit_params(spark, data_dir, [r["gene"] for r in vocabulary.select("gene").distinct().collect()],
                           nfolds, seed)
    pm.train_models(matrix, features, vocabulary, params, path, weighted)
    return path


def train_final_model(spark: SparkSession, data_dir: str, model_dir: str | None = None, gene: str = GENE,
                      weighted: bool = False, **options) -> DataFrame:
    """Refit one gene with its best stored trial's settings; store model, features and vocabulary."""
    path = _trained(spark, data_dir, model_dir or work_dir(spark, "models"), [gene], weighted, **options)
    return spark.read.parquet(f"{path}/trees")


def train_all_genes(spark: SparkSession, data_dir: str, model_dir: str, weighted: bool = False, **options) -> DataFrame:
    """As :func:`train_final_model`, for every locus at once."""
    return spark.read.parquet(f"{_trained(spark, data_dir, model_dir, None, weighted, **options)}/trees")


def fit_boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Softmax boosted trees fitted on the HLA_A training set: the node table."""
    return train_final_model(spark, data_dir)


def multiclass_log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean -log p(true allele) of the fitted HLA_A model on its haplotypes, plain and class-weighted."""
    path = _trained(spark, data_dir, work_dir(spark, "models"), [GENE])
    matrix = read_training_set(spark, f"{path}/training")[0]
    return log_loss_table(score_with_models(matrix, pm.load_models(spark, path).trees))


def log_loss_table(probs: DataFrame) -> DataFrame:
    """Per gene: haplotypes, mean log loss and class-weighted mean log loss."""
    nll = -F.log(F.greatest(F.element_at("probs", F.col("label_id") + 1), F.lit(1e-15)))
    return probs.groupBy("gene").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(nll).alias("log_loss"),
        (F.sum(nll * F.col("weight")) / F.sum("weight")).alias("weighted_log_loss"))


def _folded(spark, data_dir, gene=GENE, nfolds=NFOLDS, seed=SEED) -> tuple[DataFrame, int]:
    """One gene's training rows with their folds, staged, and its number of classes."""
    ts = training_sets(spark, data_dir, [gene])
    classes = pm.trainable_genes(ts.features, ts.vocabulary)
    if gene not in classes:
        raise ValueError(f"{gene}: fewer than two allele classes or no polymorphic matched SNP")
    return stage(tuning.assign_folds(ts.matrix, nfolds, seed)), classes[gene]


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-fold score of the best stored HLA_A settings: mean held-out loss per round and the target.

    Rounds end with the settings' number or after ten without a lower loss.
    """
    folded, n_classes = _folded(spark, data_dir)
    trial = stored_best_trials(spark, data_dir).get(GENE, DEFAULT_TRIAL)
    score = tuning.cross_validate_many(folded, GENE, [trial], NFOLDS, n_classes, SEED)[0]
    rows = [(i + 1, float(v), float(score.target), score.best_round) for i, v in enumerate(score.curve)]
    return spark.createDataFrame(rows, "round int, mean_test_loss double, target double, best_round int")


def _trials_df(spark, trials: list[dict], run_id: int, gene: str) -> DataFrame:
    rows = [(run_id, gene, int(t["trial"]), t.get("target")) + tuple(float(t[c]) for c in PARAM_COLUMNS)
            for t in trials]
    return spark.createDataFrame(rows, TRIAL_SCHEMA)


def bayesian_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded settings search for HLA_A, 15 random and 15 guided trials of 5 folds; returns every trial."""
    folded, n_classes = _folded(spark, data_dir)
    trials = tuning.bayesian_search(folded, GENE, n_classes)
    return _trials_df(spark, trials, 0, GENE).drop("run_id", "gene")


def tune_hyperparameters(spark: SparkSession, data_dir: str, store: str | None = None, run_id: int = 1,
                         gene: str = GENE, settings: tuning.SearchSettings | None = None) -> DataFrame:
    """Search one gene's settings and store each batch of trials in the trial store as it finishes.

    Trials of the run that the store already holds are kept, and only missing
    ones are scored.
    """
    settings = settings or tuning.SearchSettings()
    path = store or work_dir(spark, "trial-store")
    done = [r.asDict() for r in read_trials(spark, path).filter(F.col("run_id") == run_id).collect()]
    folded, n_classes = _folded(spark, data_dir, gene, settings.nfolds, settings.seed)
    tuning.bayesian_search(folded, gene, n_classes, settings, done,
                           lambda new: upsert_trials(spark, path, _trials_df(spark, new, run_id, gene)))
    return read_trials(spark, path).filter(F.col("run_id") == run_id)


def resume_tuning(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Finish every stopped run of the stored trials; returns the whole store.

    Missing initial trials are the run's seeded draws; missing guided trials are
    proposed from the scores before them, as an uninterrupted run would.  All are
    scored in full, like :func:`tune_hyperparameters` does.  A batch has fewer trials
    than a cluster has cores, so a few runs are finished at a time.
    """
    path = store or work_dir(spark, "trial-store")
    stored = upsert_trials(spark, path, dedupe_trials(table(spark, data_dir, "tuning_trials")))
    full = tuning.SearchSettings().init + tuning.SearchSettings().iters
    stopped = stored.groupBy("run_id", "gene").count().filter(F.col("count") < full).orderBy("run_id").collect()
    with ThreadPoolExecutor(RUNS_AT_ONCE) as pool:
        list(pool.map(lambda run: tune_hyperparameters(spark, data_dir, path, run["run_id"], run["gene"]), stopped))
    return read_trials(spark, path)


def _imputed(spark, data_dir, model_dir=None, genes=None, **options) -> tuple[DataFrame, pm.GeneModels]:
    """Staged calls of every target haplotype from stored models, trained first without ``model_dir``."""
    path = model_dir or _trained(spark, data_dir, work_dir(spark, "models"), genes, **options)
    models = pm.load_models(spark, path)
    return stage(pm.impute(target_file(spark, data_dir), models, CHROM)), models


def predict_probabilities_query(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """K allele probabilities per target haplotype from the stored HLA_A model."""
    return _imputed(spark, data_dir, model_dir, [GENE])[0].select("hap", "sample_id", "chromosome", "probs")


def probability_table(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """One probability column per HLA_A allele, in vocabulary order, per target haplotype."""
    calls, models = _imputed(spark, data_dir, model_dir, [GENE])
    cols = [F.col("probs")[i].alias(a) for i, a in enumerate(models.alleles[GENE])]
    return calls.select("hap", "sample_id", "chromosome", *cols)


def hard_calls(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Most probable HLA_A allele per target haplotype (ties to the first allele)."""
    return _imputed(spark, data_dir, model_dir, [GENE])[0].select("hap", "sample_id", "chromosome", "hard_call")


def export_imputation_files(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            model_dir: str | None = None) -> DataFrame:
    """Write the HLA_A probability and hard-call files; returns the hard-call file as read back."""
    calls, models = _imputed(spark, data_dir, model_dir, [GENE])
    _, path = pm.write_results(calls, models.alleles, out_dir or work_dir(spark, "imputation"))[GENE]
    return spark.read.option("sep", "\t").option("header", "true").csv(path)


def impute_hla_alleles(spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None,
                       gene: str = GENE, **options) -> DataFrame:
    """Impute one gene for every target haplotype and write both result files."""
    calls, models = _imputed(spark, data_dir, model_dir, [gene], **options)
    pm.write_results(calls, models.alleles, out_dir or work_dir(spark, "imputation"))
    return calls.select("hap", "sample_id", "chromosome", "hard_call", "probs")


def impute_all_genes(spark: SparkSession, data_dir: str, out_dir: str | None = None, model_dir: str | None = None,
                     **options) -> DataFrame:
    """Impute every locus from its stored model and write each gene's result files.

    Loci without two allele classes or without a polymorphic matched SNP are
    skipped and logged.
    """
    calls, models = _imputed(spark, data_dir, model_dir, **options)
    pm.write_results(calls, models.alleles, out_dir or work_dir(spark, "imputation"))
    return calls.select("gene", "hap", "sample_id", "chromosome", "hard_call", "probs")


def run_phases_all_genes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prepare, train and impute every locus with two-field labels, 20 haplotypes a label and weighted loss.

    Matched variants, training sets, models and result files are stored per gene.
    """
    path = out_dir or work_dir(spark, "phases")
    calls = impute_all_genes(spark, data_dir, f"{path}/results",
                             _trained(spark, data_dir, path, weighted=True, two_fields=True, min_ac=20))
    n_features = (spark.read.parquet(f"{path}/features").groupBy("gene")
                  .agg(F.count(F.lit(1)).alias("n_features")))
    return calls.join(F.broadcast(n_features), "gene").select(
        "gene", "hap", "sample_id", "chromosome", "hard_call", F.array_max("probs").alias("probability"),
        F.size("probs").cast("long").alias("n_alleles"), "n_features")


def impute_allele_dosages(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Expected copies (0 to 2) of every two-field allele of every locus per target person."""
    calls, models = _imputed(spark, data_dir, model_dir)
    names = spark.createDataFrame([(g, i, a) for g, alleles in models.alleles.items() for i, a in enumerate(alleles)],
                                  "gene string, label_id int, allele string")
    names = names.withColumn("allele", F.coalesce(two_field_label("allele"), "allele"))
    first = F.when(F.col("hap") % 2 == 0, F.col("sample_id"))
    return (calls.select("gene", "hap", "sample_id", F.posexplode("probs").alias("label_id", "p"))
            .join(F.broadcast(names), ["gene", "label_id"])
            .groupBy("gene", F.floor(F.col("hap") / 2).alias("person"), "allele")
            .agg(F.max(first).alias("sample_id"), F.sum("p").alias("dosage"))
            .select("gene", "person", "sample_id", "allele", "dosage"))


def _held_out_calls(spark, data_dir) -> DataFrame:
    """Each kept HLA_A haplotype's call by the model that did not see it, over 5 folds."""
    ts = training_sets(spark, data_dir, [GENE])
    params = _refit_params(spark, data_dir, [GENE])[GENE]
    return stage(pm.held_out_calls(ts.matrix, GENE, pm.vocabularies(ts.vocabulary)[GENE], params, NFOLDS, SEED))


def cross_validated_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per HLA_A allele: share of held-out haplotypes called correctly by the fold that held them out."""
    right = (F.col("hard_call") == F.col("allele")).cast("double")
    return _held_out_calls(spark, data_dir).groupBy("allele").agg(F.count(F.lit(1)).alias("n"),
                                                                  F.avg(right).alias("accuracy"))


def allele_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of (true allele, called allele) over held-out HLA_A haplotypes under cross-validation.

    Off-diagonal rows show which alleles the model mistakes for which.
    """
    pairs = _held_out_calls(spark, data_dir).groupBy(
        F.col("allele").alias("true_allele"), F.col("hard_call").alias("called_allele")).agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("true_allele"))
    return pairs.withColumn("share", F.col("n") / total)


def call_threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out HLA_A calls that remain, and that are right, at probability thresholds of 0 to 95 %."""
    calls = _held_out_calls(spark, data_dir).select(
        F.array_max("probs").alias("p"), (F.col("hard_call") == F.col("allele")).alias("right"))
    steps = F.explode(F.sequence(F.lit(0), F.lit(95), F.lit(5))).alias("threshold_pct")
    called = F.col("p") >= F.col("threshold_pct") / 100
    return (calls.select("p", "right", steps).groupBy("threshold_pct")
            .agg(F.count(F.lit(1)).alias("n_haps"), F.count_if(called).alias("n_called"),
                 F.count_if(called & F.col("right")).alias("n_correct"))
            .withColumn("call_rate", F.col("n_called") / F.col("n_haps"))
            .withColumn("accuracy", F.try_divide("n_correct", "n_called")))


def feature_importance(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Per HLA_A SNP feature of the final model: splits on it, their total gain and its share.

    Every feature is listed, unused ones with zero.
    """
    path = model_dir or _trained(spark, data_dir, work_dir(spark, "models"), [GENE])
    nodes = spark.read.parquet(f"{path}/trees").filter((F.col("gene") == GENE) & (F.col("feature_idx") >= 0))
    per = nodes.groupBy("feature_idx").agg(F.count(F.lit(1)).alias("n_splits"), F.sum("gain").alias("total_gain"))
    feats = spark.read.parquet(f"{path}/features").filter(F.col("gene") == GENE).select("feature_idx", "marker")
    out = feats.join(per, "feature_idx", "left").select(
        "feature_idx", "marker", F.coalesce("n_splits", F.lit(0)).cast("long").alias("n_splits"),
        F.coalesce("total_gain", F.lit(0.0)).alias("total_gain"))
    # One row per feature: the global share window covers the model's feature list only.
    return out.withColumn("share", F.coalesce(F.try_divide("total_gain", F.sum("total_gain").over(Window.partitionBy())),
                                              F.lit(0.0)))


def impute_accuracy_vs_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out HLA_A accuracy of the whole imputation path against known labels.

    A seeded fifth of the complete panel persons is held out; the model is fit
    on the others with the best stored settings, and the held-out haplotypes are
    aligned by marker id, scored and called as a target cohort would be.  Returns
    one row: held-out haplotypes and the share called right, held-out persons
    and their mean genotype concordance.
    """
    ts = training_sets(spark, data_dir, [GENE])
    return pm.holdout_evaluation(ts, _refit_params(spark, data_dir, [GENE]), NFOLDS, SEED).report


def impute_accuracy_all_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`impute_accuracy_vs_truth`, one row per locus, all held out on one split of the panel's persons."""
    ts = training_sets(spark, data_dir)
    folds = pm.person_folds(phased.panel_haplotypes(ts.lines, CHROM), NFOLDS, SEED)
    params = _refit_params(spark, data_dir, [r["gene"] for r in ts.windows.select("gene").collect()])
    return pm.holdout_evaluation(ts, params, NFOLDS, SEED, folds=folds).report
