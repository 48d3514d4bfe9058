"""HLA alleles that are associated with a trait on their own account, by stepwise logistic regression.

Alleles of neighbouring genes travel together, so one cause makes many of them look
associated.  Each step adds the allele that explains most of what the alleles chosen before
leave open.  Persons with the same copies of the chosen alleles are alike to the model: Spark
counts them, and a task fits each candidate to these counts.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.functions.columns import ALLELE_PRESENT
from haplospark.session import stage
from haplospark.sources.phased import marker_lines, with_tokens

MAX_P = 0.01
# Statistics this close to the highest count as equal to it.
TIE = 1e-6


def person_traits(traits: DataFrame) -> DataFrame:
    """``person, is_case`` from ``hap, is_case``, for persons whose two haplotypes agree."""
    return (traits.groupBy(F.floor(F.col("hap") / 2).alias("person"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("is_case").alias("is_case"), F.max("is_case").alias("other"))
            .filter("n = 2 AND is_case = other").select("person", "is_case"))


def allele_copies(heads: DataFrame) -> DataFrame:
    """``allele, person, copies`` for each person who carries it; a repeated allele line counts where ord is lowest."""
    firsts = (marker_lines(heads).filter(F.col("marker").startswith("HLA")).groupBy(F.col("marker").alias("allele"))
              .agg(F.min_by("body", "ord").alias("body")))
    return (with_tokens(firsts).select("allele", F.posexplode("tokens").alias("hap", "token")).filter(F.col("token") == ALLELE_PRESENT)
            .groupBy("allele", F.floor(F.col("hap") / 2).alias("person")).agg(F.count(F.lit(1)).cast("int").alias("copies")))


def highest_log_likelihood(x: np.ndarray, cases: np.ndarray, controls: np.ndarray) -> float:
    """Of a logistic regression on counts; its limit where a coefficient grows without bound."""

    def log_likelihood(beta: np.ndarray) -> float:
        odds = x @ beta
        return -float(cases @ np.logaddexp(0, -odds) + controls @ np.logaddexp(0, odds))

    beta = np.zeros(x.shape[1])
    best = log_likelihood(beta)
    for _ in range(200):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -500, 500)))
        curvature = (x.T * ((cases + controls) * p * (1 - p))) @ x
        step = np.linalg.lstsq(curvature, x.T @ (cases * (1 - p) - controls * p), rcond=None)[0]
        found = log_likelihood(beta + step)
        while found < best and np.abs(step).max() > 1e-12:
            step = step / 2
            found = log_likelihood(beta + step)
        if found - best < 1e-10:
            return max(found, best)
        beta, best = beta + step, found
    return best


def _design(profiles: list[str]) -> np.ndarray:
    """An intercept and the copies of each chosen allele, one digit each."""
    return np.array([[1, *map(int, p)] for p in profiles], float)


def _likelihoods(counts: DataFrame, totals: pd.DataFrame) -> DataFrame:
    """``allele, fit``: the highest log-likelihood with each candidate beside the chosen alleles.

    ``totals`` counts all persons by profile, ``counts`` the carriers of each candidate.
    """
    place = {p: i for i, p in enumerate(totals["profile"])}
    chosen = _design(list(place))
    everyone = totals[["cases", "controls"]].to_numpy(float)

    def fit(carriers: pd.DataFrame) -> pd.DataFrame:
        at = carriers["profile"].map(place).to_numpy()
        theirs = carriers[["cases", "controls"]].to_numpy(float)
        others = everyone.copy()
        np.subtract.at(others, at, theirs)
        x = np.hstack([np.vstack([chosen, chosen[at]]), np.r_[np.zeros(len(chosen)), carriers["copies"]][:, None]])
        return pd.DataFrame({"allele": [carriers["allele"].iloc[0]],
                             "fit": [highest_log_likelihood(x, *np.vstack([others, theirs]).T)]})

    return counts.groupBy("allele").applyInPandas(fit, "allele string, fit double")


def independent_signals(heads: DataFrame, traits: DataFrame, max_p: float = MAX_P) -> DataFrame:
    """``step, allele, chi2, p_value, selected``: one row per step; the last is the first allele that fails.

    ``heads`` holds one chromosome's lines, ``traits`` has ``hap, is_case``.  ``chi2`` is twice the
    rise in log-likelihood; ties go to the first allele in byte order.  The counts by profile, at
    most one for each way to carry the chosen alleles, are sent to the tasks.
    """
    persons = stage(person_traits(traits).withColumn("profile", F.lit("")))
    copies = stage(allele_copies(heads))
    left = stage(marker_lines(heads).filter(F.col("marker").startswith("HLA")).select(F.col("marker").alias("allele")).distinct())
    tally = (F.count_if("is_case").alias("cases"), F.count_if(~F.col("is_case")).alias("controls"))
    steps = []
    while True:
        totals = persons.groupBy("profile").agg(*tally).toPandas()
        before = highest_log_likelihood(_design(list(totals["profile"])), *totals[["cases", "controls"]].to_numpy(float).T) \
            if len(totals) else 0.0
        counts = copies.join(left, "allele", "left_semi").join(persons, "person").groupBy("allele", "profile", "copies").agg(*tally)
        # An allele that none of these persons carries explains nothing.
        rises = stage(left.join(_likelihoods(counts, totals), "allele", "left")
                      .select("allele", F.greatest(F.lit(0.0), 2 * (F.coalesce("fit", F.lit(before)) - before)).alias("chi2")))
        highest = rises.agg(F.max("chi2")).first()[0]
        if highest is None:
            break
        allele, chi2 = rises.filter(F.col("chi2") >= highest - TIE).orderBy("allele").first()
        p_value = math.erfc(math.sqrt(chi2 / 2))
        steps.append((len(steps) + 1, allele, chi2, p_value, p_value < max_p))
        if p_value >= max_p:
            break
        left = left.filter(F.col("allele") != allele)
        own = copies.filter(F.col("allele") == allele).select("person", "copies")
        persons = stage(persons.join(own, "person", "left").select(
            "person", "is_case", F.concat("profile", F.coalesce("copies", F.lit(0)).cast("string")).alias("profile")))
    return heads.sparkSession.createDataFrame(steps, "step int, allele string, chi2 double, p_value double, selected boolean")
