"""The hyper-parameter trial store: one row per (run_id, trial).

A trial records the cross-validated target (minus the log loss, higher is
better) and the eight booster settings it was scored with.  Restarted runs
append their batches again, so readers de-duplicate on the key first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PARAM_COLUMNS = ("max_depth", "min_child_weight", "subsample", "eta", "gamma",
                 "colsample_bytree", "max_delta_step", "n_estimators")
TRIAL_COLUMNS = ("run_id", "gene", "trial", "target") + PARAM_COLUMNS

# Search bounds of the eight booster settings (lower, upper).
SEARCH_BOUNDS = {
    "max_depth": (10.0, 100.0),
    "min_child_weight": (1.0, 20.0),
    "subsample": (0.5, 0.95),
    "eta": (0.01, 0.3),
    "gamma": (0.0, 1.0),
    "colsample_bytree": (0.5, 0.95),
    "max_delta_step": (0.0, 10.0),
    "n_estimators": (50.0, 300.0),
}

TRIALS_PER_RUN = 30


def dedupe_trials(trials: DataFrame) -> DataFrame:
    """One row per ``(run_id, trial)``; repeated batches are identical copies."""
    return trials.select(*TRIAL_COLUMNS).dropDuplicates(["run_id", "trial"])


def best_trials(trials: DataFrame) -> DataFrame:
    """Per run, the scored trial with the highest target; ties go to the lowest trial."""
    scored = dedupe_trials(trials).filter(F.col("target").isNotNull())
    best = scored.groupBy("run_id").agg(
        F.min_by(F.struct(*TRIAL_COLUMNS), F.struct((-F.col("target")).alias("t"), F.col("trial"))).alias("b"))
    return best.select(*[F.col(f"b.{c}").alias(c) for c in TRIAL_COLUMNS])


def refit_settings(best: DataFrame, nfolds: int = 5) -> DataFrame:
    """Final-fit settings: rounds = ceil(n_estimators * (1 + 1/nfolds)) in doubles,
    depth = ceil(max_depth); the other settings as stored."""
    factor = 1.0 + 1.0 / nfolds
    return best.select(
        "run_id", "gene", "trial",
        F.ceil(F.col("n_estimators") * F.lit(factor)).cast("int").alias("rounds"),
        F.ceil("max_depth").cast("int").alias("depth"),
        "min_child_weight", "subsample", "eta", "gamma", "colsample_bytree", "max_delta_step")


def cv_settings(trials: DataFrame) -> DataFrame:
    """Cross-validation settings implied by each stored trial."""
    d = dedupe_trials(trials)
    return d.select(
        "run_id", "trial",
        F.ceil("n_estimators").cast("int").alias("cv_rounds"),
        F.col("max_depth").cast("int").alias("cv_depth"),
        F.col("max_delta_step").cast("int").alias("cv_max_delta_step"),
        F.least(F.greatest(F.col("subsample"), F.lit(0.0)), F.lit(1.0)).alias("subsample"),
        "colsample_bytree", "eta", "gamma", "min_child_weight",
        F.lit(1.0).alias("lambda"), F.lit(0.0).alias("alpha"))


def tuning_history_summary(trials: DataFrame, trials_per_run: int = TRIALS_PER_RUN) -> DataFrame:
    """Per gene: runs, distinct trials, failed trials, complete runs and the best target."""
    d = dedupe_trials(trials)
    per_run = d.groupBy("gene", "run_id").agg(
        F.count(F.lit(1)).alias("n_trials"),
        F.count_if(F.col("target").isNull()).alias("n_failed"),
        F.max("target").alias("best"))
    return per_run.groupBy("gene").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("n_trials").cast("long").alias("trials"),
        F.sum("n_failed").cast("long").alias("failed"),
        F.count_if(F.col("n_trials") == trials_per_run).alias("complete_runs"),
        F.max("best").alias("best_target"))
