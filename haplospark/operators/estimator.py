"""The softmax booster as a ``pyspark.ml`` estimator, for use in ML pipelines.

``BoostedTreesClassifier.fit`` trains on a DataFrame with an id column, an
``array<tinyint>`` feature column (0/1, NULL for missing) and an integer
label column ``0..K-1`` (optionally a weight column) with the Spark jobs of
:mod:`haplospark.operators.boosting`.  ``BoostedTreesModel.transform`` adds
the class probabilities and the most probable class (first on ties) without
shuffling the rows.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (HasFeaturesCol, HasLabelCol, HasMaxIter, HasPredictionCol,
                                     HasProbabilityCol, HasSeed, HasStepSize, HasWeightCol)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haplospark.operators.boosting import BoostedModel, BoosterParams, fit, predict_probabilities


class _BoosterParams(HasFeaturesCol, HasLabelCol, HasWeightCol, HasPredictionCol, HasProbabilityCol,
                     HasMaxIter, HasStepSize, HasSeed):
    idCol = Param(Params._dummy(), "idCol", "row id column; row sampling hashes it", TypeConverters.toString)
    maxDepth = Param(Params._dummy(), "maxDepth", "maximum tree depth", TypeConverters.toInt)
    minChildWeight = Param(Params._dummy(), "minChildWeight", "minimum hessian sum in a child",
                           TypeConverters.toFloat)
    subsample = Param(Params._dummy(), "subsample", "share of rows sampled per round", TypeConverters.toFloat)
    gamma = Param(Params._dummy(), "gamma", "minimum gain of a split", TypeConverters.toFloat)
    colsampleBytree = Param(Params._dummy(), "colsampleBytree", "share of features sampled per tree",
                            TypeConverters.toFloat)
    maxDeltaStep = Param(Params._dummy(), "maxDeltaStep", "cap on a leaf step (0: none)", TypeConverters.toFloat)
    regLambda = Param(Params._dummy(), "regLambda", "L2 penalty on leaf values", TypeConverters.toFloat)
    numClasses = Param(Params._dummy(), "numClasses", "number of classes (default: 1 + largest label)",
                       TypeConverters.toInt)

    def __init__(self) -> None:
        super().__init__()
        d = BoosterParams()
        self._setDefault(featuresCol="x", labelCol="label_id", predictionCol="prediction",
                         probabilityCol="probs", idCol="hap", maxIter=d.rounds, stepSize=d.eta,
                         seed=d.seed, maxDepth=d.max_depth, minChildWeight=d.min_child_weight,
                         subsample=d.subsample, gamma=d.gamma, colsampleBytree=d.colsample_bytree,
                         maxDeltaStep=d.max_delta_step, regLambda=d.reg_lambda)

    def booster_params(self) -> BoosterParams:
        g = self.getOrDefault
        return BoosterParams(max_depth=g(self.maxDepth), min_child_weight=g(self.minChildWeight),
                             subsample=g(self.subsample), eta=g(self.stepSize), gamma=g(self.gamma),
                             colsample_bytree=g(self.colsampleBytree), max_delta_step=g(self.maxDeltaStep),
                             reg_lambda=g(self.regLambda), rounds=g(self.maxIter), seed=g(self.seed))


class BoostedTreesClassifier(Estimator, _BoosterParams):
    """Multi-class softmax gradient-boosted trees over binary features with missing values."""

    def __init__(self, **params) -> None:
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> "BoostedTreesModel":
        g = self.getOrDefault
        weighted = self.isDefined(self.weightCol) and bool(g(self.weightCol))
        weight = F.col(g(self.weightCol)) if weighted else F.lit(1.0)
        rows = dataset.select(F.col(g(self.idCol)).cast("long").alias("hap"),
                              F.col(g(self.labelCol)).cast("int").alias("label_id"),
                              weight.cast("double").alias("weight"),
                              F.col(g(self.featuresCol)).cast("array<tinyint>").alias("x"))
        n_classes = g(self.numClasses) if self.isSet(self.numClasses) \
            else int(rows.agg(F.max("label_id")).first()[0]) + 1
        booster = fit(rows, self.booster_params(), n_classes, weighted)
        model = BoostedTreesModel(booster)
        return self._copyValues(model)


class BoostedTreesModel(Model, _BoosterParams):
    """A fitted ensemble; ``transform`` adds probabilities and the predicted class."""

    def __init__(self, booster: BoostedModel | None = None) -> None:
        super().__init__()
        self.booster = booster

    @property
    def numClasses(self) -> int:
        return self.booster.n_classes

    def _transform(self, dataset: DataFrame) -> DataFrame:
        g = self.getOrDefault
        features, probs, pred = g(self.featuresCol), g(self.probabilityCol), g(self.predictionCol)
        key = "__booster_key"
        rows = dataset.withColumn(key, F.lit("m"))
        if features != "x":
            rows = rows.withColumn("x", F.col(features).cast("array<tinyint>"))
        scored = predict_probabilities(rows, {"m": self.booster}, key).drop(key)
        if features != "x":
            scored = scored.drop("x")
        if probs != "probs":
            scored = scored.withColumnRenamed("probs", probs)
        best = (F.array_position(F.col(probs), F.array_max(F.col(probs))) - 1).cast("int")
        return scored.withColumn(pred, best)
