"""Queries over the stored tuning trials."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from haplospark.operators import trials as tr
from haplospark.plans.trial_store import upsert_trials
from haplospark.queries.common import table
from haplospark.session import work_dir


def best_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best scored trial of every tuning run."""
    return tr.best_trials(table(spark, data_dir, "tuning_trials"))


def refit_settings(spark: SparkSession, data_dir: str, nfolds: int = 5) -> DataFrame:
    """Final-fit settings derived from each run's best trial."""
    return tr.refit_settings(tr.best_trials(table(spark, data_dir, "tuning_trials")), nfolds)


def cv_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation settings implied by each stored trial."""
    return tr.cv_settings(table(spark, data_dir, "tuning_trials"))


def dedupe_tuning_trials(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Merge the appended trial batches into a trial store keyed by (run_id, trial)."""
    path = store or work_dir(spark, "trial-store")
    return upsert_trials(spark, path, table(spark, data_dir, "tuning_trials"))


def tuning_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene: runs, trials, failed trials, complete runs and the best target."""
    return tr.tuning_history_summary(table(spark, data_dir, "tuning_trials"))


# Reference SQL (DuckDB) of the trial queries, over tables registered as views.
_DISTINCT = "d AS (SELECT DISTINCT * FROM tuning_trials)"
_BEST = _DISTINCT + """,
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY target DESC, trial) AS rn
                     FROM d WHERE target IS NOT NULL) WHERE rn = 1)"""

BEST_TRIAL_SQL = f"""WITH {_BEST}
SELECT run_id, gene, trial, target, max_depth, min_child_weight, subsample, eta, gamma,
       colsample_bytree, max_delta_step, n_estimators FROM b"""

REFIT_SETTINGS_SQL = f"""WITH {_BEST}
SELECT run_id, gene, trial, CAST(ceil(n_estimators * (1.0 + 1.0 / 5)) AS INTEGER) AS rounds,
       CAST(ceil(max_depth) AS INTEGER) AS depth, min_child_weight, subsample, eta, gamma,
       colsample_bytree, max_delta_step FROM b"""

CV_SETTINGS_SQL = f"""WITH {_DISTINCT}
SELECT run_id, trial, CAST(ceil(n_estimators) AS INTEGER) AS cv_rounds, CAST(trunc(max_depth) AS INTEGER) AS cv_depth,
       CAST(trunc(max_delta_step) AS INTEGER) AS cv_max_delta_step, least(greatest(subsample, 0.0), 1.0) AS subsample,
       colsample_bytree, eta, gamma, min_child_weight, 1.0 AS lambda, 0.0 AS alpha FROM d"""

DEDUPE_TUNING_TRIALS_SQL = f"""WITH {_DISTINCT}
SELECT run_id, gene, trial, target, max_depth, min_child_weight, subsample, eta, gamma,
       colsample_bytree, max_delta_step, n_estimators FROM d"""

TUNING_HISTORY_SUMMARY_SQL = f"""WITH {_DISTINCT},
r AS (SELECT gene, run_id, count(*) AS n, count(*) FILTER (WHERE target IS NULL) AS failed, max(target) AS best
      FROM d GROUP BY gene, run_id)
SELECT gene, count(*) AS runs, sum(n) AS trials, sum(failed) AS failed,
       count(*) FILTER (WHERE n = 30) AS complete_runs, max(best) AS best_target FROM r GROUP BY gene"""
