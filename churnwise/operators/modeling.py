"""Model preparation, candidate estimators and evaluation for pyspark.ml pipelines.

``ChurnPreprocessor`` fits exact statistics with DataFrame aggregates and
applies them as column expressions (no Python per row):

* numeric inputs: missing (NULL or NaN) filled with the exact median, then
  scaled to zero mean and unit population standard deviation (a zero
  deviation scales by 1);
* categorical inputs: NULL filled with the most frequent value (smallest
  text on ties), then one indicator per category seen when fitting, in
  ascending text order; unseen values give all zeros.

The candidate wrappers compute balanced class weights on whatever rows they
are fitted on (each cross-validation fold included) and return plain MLlib
models, so a fitted ``PipelineModel`` saves and loads with MLlib's own
writers.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import SparkContext, StorageLevel, keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    LogisticRegression,
    MultilayerPerceptronClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwise.operators import boosting, forests
from churnwise.operators.quantiles import quantiles
from churnwise.operators.sampling import balanced_weights, with_balanced_weights
from churnwise.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

# The deepest tree MLlib grows; an unlimited depth is capped here.
MAX_TREE_DEPTH = 30


def _missing(c: str) -> Column:
    x = F.col(c)
    return x.isNull() | F.isnan(x.cast("double"))


def long_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(feature, value) rows of the non-missing numeric values."""
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    v = F.col("value")
    return df.select(F.inline(pairs)).where(v.isNotNull() & ~F.isnan(v))


def median_fill_values(df: DataFrame, columns: Sequence[str], approx_accuracy: int | None = None) -> dict:
    """Exact (or approximate) median of each column's non-missing values; None without values.

    The exact medians come from distributed order statistics, so no task
    holds a column's distinct values.
    """
    long = long_numeric(df, columns)
    if approx_accuracy is None:
        found = quantiles(long, ["feature"], "value", [0.5]).select(
            "feature", F.element_at("quantiles", 1).alias("m")
        )
    else:
        found = long.groupBy("feature").agg(F.percentile_approx("value", 0.5, approx_accuracy).alias("m"))
    medians = {r.feature: float(r.m) for r in found.collect()}
    return {c: medians.get(c) for c in columns}


def mode_fill_values(df: DataFrame, columns: Sequence[str]) -> dict:
    """Most frequent non-null value of each column; the smallest text wins ties."""
    if not columns:
        return {}
    row = df.agg(*[F.mode(F.col(c), True).alias(f"m{i}") for i, c in enumerate(columns)]).first()
    return {c: row[f"m{i}"] for i, c in enumerate(columns)}


def filled_numeric(c: str, fill: float | None) -> Column:
    x = F.col(c).cast("double")
    return F.when(_missing(c), F.lit(fill).cast("double")).otherwise(x)


def filled_categorical(c: str, fill: str | None) -> Column:
    return F.coalesce(F.col(c), F.lit(fill).cast("string"))


class _PreprocessorParams(Params):
    numericCols = Param(Params._dummy(), "numericCols", "numeric inputs", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical inputs", TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "vector output column", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(
            numericCols=list(NUMERIC_FEATURES), categoricalCols=list(CATEGORICAL_FEATURES), outputCol="features"
        )


class ChurnPreprocessor(Estimator, _PreprocessorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Median fill + standard scaling for numerics, mode fill + one-hot for categoricals."""

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "ChurnPreprocessorModel":
        numeric = self.getOrDefault(self.numericCols)
        categorical = self.getOrDefault(self.categoricalCols)
        # Two passes over the fitting rows (fill values, then moments of the
        # filled columns), so the rows are kept for the length of the fit.
        owned = not dataset.is_cached
        if owned:
            dataset = dataset.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            medians = median_fill_values(dataset, numeric)
            modes = mode_fill_values(dataset, categorical)
            aggs = []
            for i, c in enumerate(numeric):
                v = filled_numeric(c, medians[c])
                aggs += [F.avg(v).alias(f"mean{i}"), F.stddev_pop(v).alias(f"sd{i}")]
            for i, c in enumerate(categorical):
                aggs.append(F.sort_array(F.collect_set(filled_categorical(c, modes[c]))).alias(f"cats{i}"))
            row = dataset.agg(*aggs).first()
        finally:
            if owned:
                dataset.unpersist()
        means = [row[f"mean{i}"] for i in range(len(numeric))]
        sds = [row[f"sd{i}"] for i in range(len(numeric))]
        stats = {
            "medians": [medians[c] for c in numeric],
            "means": means,
            "scales": [1.0 if (s is None or s == 0.0) else s for s in sds],
            "modes": [modes[c] for c in categorical],
            "categories": [list(row[f"cats{i}"]) for i in range(len(categorical))],
        }
        return ChurnPreprocessorModel(
            numericCols=numeric,
            categoricalCols=categorical,
            outputCol=self.getOrDefault(self.outputCol),
            stats=json.dumps(stats),
        )


class ChurnPreprocessorModel(Model, _PreprocessorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted statistics, applied as built-in column expressions."""

    stats = Param(Params._dummy(), "stats", "fitted statistics as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, numericCols=None, categoricalCols=None, outputCol=None, stats=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def fitted(self) -> dict:
        return json.loads(self.getOrDefault(self.stats))

    def scaled_columns(self) -> list[Column]:
        s = self.fitted()
        out = []
        for c, med, mean, scale in zip(self.getOrDefault(self.numericCols), s["medians"], s["means"], s["scales"]):
            out.append(((filled_numeric(c, med) - F.lit(mean)) / F.lit(scale)).alias(c))
        return out

    def onehot_columns(self) -> list[Column]:
        s = self.fitted()
        out = []
        for c, mode, cats in zip(self.getOrDefault(self.categoricalCols), s["modes"], s["categories"]):
            v = filled_categorical(c, mode)
            out.append(F.array(*[F.coalesce((v == F.lit(k)).cast("int"), F.lit(0)) for k in cats]).alias(f"{c}_onehot"))
        return out

    def feature_array(self) -> Column:
        """Scaled numerics, then each categorical block's indicators, as array<double>."""
        scaled = F.array(*[c.cast("double") for c in self.scaled_columns()])
        return F.concat(scaled, *[arr.cast("array<double>") for arr in self.onehot_columns()])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOrDefault(self.outputCol), array_to_vector(self.feature_array()))


ROWS_PER_PARTITION = 50_000


def _labelled(dataset: DataFrame, label: str) -> DataFrame:
    """Rows with a known label, the only ones a classifier can learn from, in a layout of their own.

    Fits sample and sum by partition. The rows are therefore dealt out by their
    content into a number of partitions that depends on their count, and
    sorted, so equal rows give equal models however they were stored.
    """
    rows = dataset.where(F.col(label).isNotNull()).withColumn("_place", F.xxhash64(*dataset.columns))
    parts = 1 + rows.count() // ROWS_PER_PARTITION
    return rows.repartition(parts, "_place").sortWithinPartitions("_place").drop("_place")


class _CandidateParams(Params):
    labelCol = Param(Params._dummy(), "labelCol", "label column", TypeConverters.toString)
    featuresCol = Param(Params._dummy(), "featuresCol", "features column", TypeConverters.toString)
    seed = Param(Params._dummy(), "seed", "random seed", TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(labelCol="churned", featuresCol="features", seed=42)


class BalancedLogisticRegression(Estimator, _CandidateParams, DefaultParamsReadable, DefaultParamsWritable):
    """L2 logistic regression minimising sum(w_i * logloss_i) + |b|^2 / (2 C), balanced weights.

    MLlib averages the weighted loss, so ``regParam = 1 / (C * sum(w))``;
    the weights (and their sum, which equals the row count) are recomputed
    on every fit, so each fold gets its own.
    """

    C = Param(Params._dummy(), "C", "inverse regularisation strength", TypeConverters.toFloat)
    maxIter = Param(Params._dummy(), "maxIter", "maximum iterations", TypeConverters.toInt)
    tol = Param(Params._dummy(), "tol", "convergence tolerance", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, C=1.0, maxIter=1000, tol=1e-10, labelCol="churned", featuresCol="features", seed=42):
        super().__init__()
        self._setDefault(C=1.0, maxIter=1000, tol=1e-10)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame):
        label = self.getOrDefault(self.labelCol)
        weighted, total = with_balanced_weights(_labelled(dataset, label), label, "_weight")
        lr = LogisticRegression(
            featuresCol=self.getOrDefault(self.featuresCol),
            labelCol=label,
            weightCol="_weight",
            regParam=1.0 / (self.getOrDefault(self.C) * max(total, 1.0)),
            elasticNetParam=0.0,
            standardization=False,
            fitIntercept=True,
            maxIter=self.getOrDefault(self.maxIter),
            tol=self.getOrDefault(self.tol),
        )
        return lr.fit(weighted.withColumn(label, F.col(label).cast("double")))


class BalancedRandomForest(Estimator, _CandidateParams, DefaultParamsReadable, DefaultParamsWritable):
    """Random forest with balanced class weights and a square-root share of inputs per split."""

    numTrees = Param(Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "depth; 0 means unlimited", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, numTrees=100, maxDepth=0, labelCol="churned", featuresCol="features", seed=42):
        super().__init__()
        self._setDefault(numTrees=100, maxDepth=0)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame):
        label = self.getOrDefault(self.labelCol)
        weighted, _ = with_balanced_weights(_labelled(dataset, label), label, "_weight")
        depth = self.getOrDefault(self.maxDepth)
        rf = RandomForestClassifier(
            featuresCol=self.getOrDefault(self.featuresCol),
            labelCol=label,
            weightCol="_weight",
            numTrees=self.getOrDefault(self.numTrees),
            maxDepth=MAX_TREE_DEPTH if depth <= 0 else min(depth, MAX_TREE_DEPTH),
            featureSubsetStrategy="sqrt",
            # Without it, every level sends all trees grown so far to the tasks.
            cacheNodeIds=True,
            seed=self.getOrDefault(self.seed),
        )
        return rf.fit(weighted.withColumn(label, F.col(label).cast("double")))


def forest_scores(train: DataFrame, valid: DataFrame, sizes: Sequence[tuple[int, int]], label: str = "churned", seed: int = 42) -> DataFrame:
    """``point``, label and ``churn_probability`` of the labelled ``valid`` rows for each forest size.

    A size is a number of trees and a depth, 0 for unlimited; the forests are those of
    ``BalancedRandomForest`` on ``train``, but no model is kept, so deep ones take no more memory.
    """
    x, y = vector_to_array(F.col("features")).alias("x"), F.col(label).cast("int").alias("y")
    both = train.select(x, y, F.lit(False).alias("held_out")).union(valid.select(x, y, F.lit(True)))
    depths = [(trees, MAX_TREE_DEPTH if depth <= 0 else min(depth, MAX_TREE_DEPTH)) for trees, depth in sizes]
    scored = forests.held_out_scores(_labelled(both, "y"), depths, balanced_weights(train.where(F.col(label).isNotNull()), label), seed)
    return scored.select("point", F.col("y").alias(label), F.col("score").alias("churn_probability"))


class BoostedTrees(Estimator, _CandidateParams, DefaultParamsReadable, DefaultParamsWritable):
    """Gradient-boosted trees with log loss, unweighted; split points from value histograms."""

    maxDepth = Param(Params._dummy(), "maxDepth", "tree depth", TypeConverters.toInt)
    stepSize = Param(Params._dummy(), "stepSize", "learning rate", TypeConverters.toFloat)
    maxIter = Param(Params._dummy(), "maxIter", "boosting rounds", TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "histogram bins", TypeConverters.toInt)

    @keyword_only
    def __init__(
        self, *, maxDepth=3, stepSize=0.1, maxIter=100, maxBins=256, labelCol="churned", featuresCol="features", seed=42
    ):
        super().__init__()
        self._setDefault(maxDepth=3, stepSize=0.1, maxIter=100, maxBins=256)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> "BoostedTreesModel":
        label, features = self.getOrDefault(self.labelCol), self.getOrDefault(self.featuresCol)
        rows = _labelled(dataset, label).select(
            vector_to_array(F.col(features)).alias("x"), F.col(label).cast("double").alias("y")
        )
        trees = boosting.boost(
            rows,
            max_bins=self.getOrDefault(self.maxBins),
            depth=self.getOrDefault(self.maxDepth),
            rounds=self.getOrDefault(self.maxIter),
            rate=self.getOrDefault(self.stepSize),
        )
        return BoostedTreesModel(trees=json.dumps(trees), featuresCol=features)


class BoostedTreesModel(Model, _CandidateParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted trees; adds the columns that MLlib's classifiers add."""

    trees = Param(Params._dummy(), "trees", "fitted trees as JSON", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, trees=None, featuresCol="features"):
        super().__init__()
        self._set(**self._input_kwargs)

    def fitted(self) -> list[dict]:
        return json.loads(self.getOrDefault(self.trees))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        trees = self.fitted()

        @F.pandas_udf("double")
        def margin(x: pd.Series) -> pd.Series:
            return pd.Series(boosting.margins(trees, np.stack(x.to_numpy())) if len(x) else [], dtype="float64")

        other = 1 / (1 + F.exp(2 * F.col("_margin")))
        return (
            dataset.withColumn("_margin", margin(vector_to_array(F.col(self.getOrDefault(self.featuresCol)))))
            .withColumn("rawPrediction", array_to_vector(F.array(-F.col("_margin"), F.col("_margin"))))
            .withColumn("probability", array_to_vector(F.array(other, 1 - other)))
            .withColumn("prediction", (F.col("_margin") > 0).cast("double"))
            .drop("_margin")
        )


def first_trees(model: BoostedTreesModel | RandomForestClassificationModel, trees: int):
    """The model of the first ``trees`` trees of a boosted model or a forest."""
    if isinstance(model, BoostedTreesModel):
        return model.copy({model.trees: json.dumps(model.fitted()[:trees])})
    kept = [tree._java_obj for tree in model.trees[:trees]]
    jvm = SparkContext._active_spark_context._jvm.org.apache.spark.ml.classification
    array = JavaWrapper._new_java_array(kept, jvm.DecisionTreeClassificationModel)
    java = jvm.RandomForestClassificationModel(f"{model.uid}_{trees}", array, model.numFeatures, model.numClasses)
    return type(model)(java).setFeaturesCol(model.getFeaturesCol())


class FeedForwardNetwork(Estimator, _CandidateParams, DefaultParamsReadable, DefaultParamsWritable):
    """Network input -> 64 -> 32 -> 2 sized from the fitted feature vector (sigmoid hidden units)."""

    hidden = Param(Params._dummy(), "hidden", "hidden layer widths", TypeConverters.toListInt)
    maxIter = Param(Params._dummy(), "maxIter", "training iterations (epochs)", TypeConverters.toInt)
    blockSize = Param(Params._dummy(), "blockSize", "rows per block", TypeConverters.toInt)

    @keyword_only
    def __init__(self, *, hidden=None, maxIter=25, blockSize=64, labelCol="churned", featuresCol="features", seed=42):
        super().__init__()
        self._setDefault(hidden=[64, 32], maxIter=25, blockSize=64)
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame):
        label = self.getOrDefault(self.labelCol)
        features = self.getOrDefault(self.featuresCol)
        width = dataset.select(F.size(vector_to_array(F.col(features))).alias("n")).first()["n"]
        mlp = MultilayerPerceptronClassifier(
            featuresCol=features,
            labelCol=label,
            layers=[width, *self.getOrDefault(self.hidden), 2],
            maxIter=self.getOrDefault(self.maxIter),
            blockSize=self.getOrDefault(self.blockSize),
            seed=self.getOrDefault(self.seed),
        )
        return mlp.fit(_labelled(dataset, label).withColumn(label, F.col(label).cast("double")))


def positive_score(scored: DataFrame) -> Column:
    """Class-1 probability; else the sigmoid of the margin; else the hard prediction."""
    cols = scored.columns
    if "probability" in cols:
        return vector_to_array(F.col("probability"))[1]
    if "rawPrediction" in cols:
        margin = vector_to_array(F.col("rawPrediction"))
        return 1.0 / (1.0 + F.exp(-(margin[F.size(margin) - 1])))
    return F.col("prediction").cast("double")
