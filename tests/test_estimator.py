"""The booster as a pyspark.ml estimator: same trees as the direct fit, same probabilities, usable in a Pipeline."""

from __future__ import annotations

import numpy as np
from pyspark.ml import Pipeline

from haplospark.operators.boosting import BoosterParams, fit, softmax
from haplospark.operators.estimator import BoostedTreesClassifier
from tests.test_boosting import make_data, to_df


def test_estimator_fits_the_same_trees_and_scores_rows(spark):
    X, y, w = make_data(seed=5)
    df = to_df(spark, X, y, w)
    est = BoostedTreesClassifier(maxDepth=2, maxIter=3, stepSize=0.3, weightCol="weight")
    model = est.fit(df)
    direct = fit(df, BoosterParams(max_depth=2, rounds=3, eta=0.3), 3, weighted=True)
    assert np.array_equal(model.booster.feature, direct.feature)
    assert np.array_equal(model.booster.value, direct.value)
    out = {r["hap"]: r for r in model.transform(df).collect()}
    P = softmax(direct.margins(X))
    for i in range(len(y)):
        assert np.allclose(out[i]["probs"], P[i], atol=1e-12)
        assert out[i]["prediction"] == int(np.argmax(P[i]))


def test_estimator_runs_in_a_pipeline_with_renamed_columns(spark):
    X, y, w = make_data(seed=9)
    df = to_df(spark, X, y, w).withColumnRenamed("x", "snps").withColumnRenamed("label_id", "allele_code")
    est = BoostedTreesClassifier(featuresCol="snps", labelCol="allele_code", probabilityCol="p",
                                 predictionCol="call", maxDepth=2, maxIter=2)
    out = Pipeline(stages=[est]).fit(df).transform(df)
    assert {"snps", "allele_code", "p", "call"} <= set(out.columns) and "x" not in out.columns
    rows = out.collect()
    assert len(rows) == len(y)
    assert all(len(r["p"]) == 3 and abs(sum(r["p"]) - 1.0) < 1e-9 for r in rows)
