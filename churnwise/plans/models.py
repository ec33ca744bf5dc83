"""Model-preparation and model-fitting queries over the churn feature table."""

from __future__ import annotations

import functools
import itertools
import math
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType
from pyspark.util import inheritable_thread_target

from churnwise.operators import modeling, sampling
from churnwise.operators.quantiles import quantiles
from churnwise.operators.evaluation import THRESHOLD, roc_auc
from churnwise.plans.features import MODEL_FRAME_SQL, model_frame
from churnwise.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES

APPROX_ACCURACY = 10000

# Default search grids per candidate, in candidate order: parameter names
# with their values, earlier parameters varying slowest.
DEFAULT_GRIDS = {
    "logistic_regression": [("C", ["0.1", "1", "10"])],
    "random_forest": [("trees", ["100", "250"]), ("depth", ["4", "8", "unlimited"])],
    "boosted_trees": [("depth", ["3", "5"]), ("rate", ["0.03", "0.1"]), ("rounds", ["100", "250"])],
}
DEFAULT_CANDIDATES = tuple(DEFAULT_GRIDS)
SEARCH_PARALLELISM = 24
# Grid parameters that give an ensemble's number of trees.
TREE_COUNTS = ("trees", "rounds")


# -- preparation ---------------------------------------------------------------


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    return sampling.stratified_split(model_frame(spark, root)).select("customer_id", "churned", "is_test")


def _split(spark: SparkSession, root: str) -> DataFrame:
    return sampling.stratified_split(model_frame(spark, root))


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    train = _split(spark, root).where(~F.col("is_test")).drop("is_test")
    return sampling.stratified_folds(train).select("customer_id", "churned", "fold")


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact median fill value per numeric input, fitted on all model rows."""
    return _median_rows(model_frame(spark, root), None)


def approx_median_impute(spark: SparkSession, root: str) -> DataFrame:
    """Median fill values within a 1e-4 relative rank error, for very large data."""
    return _median_rows(model_frame(spark, root), APPROX_ACCURACY)


def _median_rows(frame: DataFrame, accuracy: int | None) -> DataFrame:
    """One (feature, fill_value) row per numeric input, NULL when it has no value."""
    long = modeling.long_numeric(frame, NUMERIC_FEATURES)
    if accuracy is None:
        found = quantiles(long, ["feature"], "value", [0.5]).select(
            "feature", F.element_at("quantiles", 1).alias("fill_value")
        )
    else:
        found = long.groupBy("feature").agg(F.percentile_approx("value", 0.5, accuracy).cast("double").alias("fill_value"))
    names = frame.sparkSession.createDataFrame([(i, c) for i, c in enumerate(NUMERIC_FEATURES)], "ordinal int, feature string")
    return names.join(found, "feature", "left").orderBy("ordinal").select("feature", "fill_value")


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    frame = model_frame(spark, root)
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("feature"), F.col(f"m{i}").alias("fill_value"))
            for i, c in enumerate(CATEGORICAL_FEATURES)
        ]
    )
    return frame.agg(*[F.mode(F.col(c), True).alias(f"m{i}") for i, c in enumerate(CATEGORICAL_FEATURES)]).select(
        F.inline(rows)
    )


def _fitted_preprocessor(frame: DataFrame) -> modeling.ChurnPreprocessorModel:
    return modeling.ChurnPreprocessor().fit(frame)


def standardize(spark: SparkSession, root: str) -> DataFrame:
    frame = model_frame(spark, root)
    model = _fitted_preprocessor(frame)
    return frame.select("customer_id", *model.scaled_columns())


def one_hot(spark: SparkSession, root: str) -> DataFrame:
    frame = model_frame(spark, root)
    model = _fitted_preprocessor(frame)
    return frame.select("customer_id", *model.onehot_columns())


def preprocess(spark: SparkSession, root: str) -> DataFrame:
    frame = model_frame(spark, root)
    model = _fitted_preprocessor(frame)
    return frame.select("customer_id", "churned", model.feature_array().alias("features"))


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    return sampling.class_weights(model_frame(spark, root))


# -- fitting ---------------------------------------------------------------------


def _prepared(spark: SparkSession, root: str) -> DataFrame:
    """Model rows with the holdout mark and the ``features`` vector (preprocessing fitted on all rows)."""
    frame = _split(spark, root)
    return _fitted_preprocessor(frame).transform(frame).checkpoint()


def train_logistic(spark: SparkSession, root: str, C: float = 1.0) -> DataFrame:
    """Coefficients of the balanced L2 logistic regression on all preprocessed rows."""
    rows = _prepared(spark, root)
    model = modeling.BalancedLogisticRegression(C=C).fit(rows)
    coefficients = [float(x) for x in model.coefficients.toArray()]
    terms = [("intercept", float(model.intercept))] + [(f"features[{i}]", v) for i, v in enumerate(coefficients)]
    return spark.createDataFrame(terms, "term string, coefficient double")


def _holdout_scores(spark: SparkSession, root: str, estimator) -> DataFrame:
    rows = _prepared(spark, root)
    model = estimator.fit(rows.where(~F.col("is_test")))
    scored = model.transform(rows.where(F.col("is_test")))
    return scored.select("customer_id", "churned", modeling.positive_score(scored).alias("churn_probability"))


def train_forest(spark: SparkSession, root: str) -> DataFrame:
    return _holdout_scores(spark, root, modeling.BalancedRandomForest(numTrees=250, maxDepth=8))


def train_boosted(spark: SparkSession, root: str) -> DataFrame:
    return _holdout_scores(spark, root, modeling.BoostedTrees(maxDepth=3, stepSize=0.1, maxIter=100))


def train_mlp(spark: SparkSession, root: str) -> DataFrame:
    return _holdout_scores(spark, root, modeling.FeedForwardNetwork(maxIter=25, blockSize=64))


# -- search ------------------------------------------------------------------------


def _depth(params: dict) -> int:
    """A forest's depth, 0 if unlimited."""
    return 0 if params["depth"] in ("unlimited", "none") else int(params["depth"])


def candidate_estimator(name: str, params: dict):
    """The estimator of a named candidate for one grid point given as text values."""
    if name == "logistic_regression":
        return modeling.BalancedLogisticRegression(C=float(params["C"]))
    if name == "random_forest":
        return modeling.BalancedRandomForest(numTrees=int(params["trees"]), maxDepth=_depth(params))
    if name == "boosted_trees":
        return modeling.BoostedTrees(
            maxDepth=int(params["depth"]), stepSize=float(params["rate"]), maxIter=int(params["rounds"])
        )
    if name == "mlp":
        return modeling.FeedForwardNetwork()
    raise ValueError(f"unknown candidate {name!r}; known: {sorted(DEFAULT_GRIDS) + ['mlp']}")


def fit_cost(name: str, point: dict) -> float:
    """A rough relative cost of one fit, used to start the longest fits first."""
    if name == "boosted_trees":
        return float(point.get("rounds", 100)) * float(point.get("depth", 3))
    if name == "random_forest":
        depth = point.get("depth", "unlimited")
        return float(point.get("trees", 100)) * (12.0 if depth in ("unlimited", "none") else float(depth)) / 4
    return 50.0


def grid_points(name: str, grids: dict | None = None) -> list[dict]:
    grid = (grids or DEFAULT_GRIDS).get(name, [])
    names = [n for n, _ in grid]
    return [dict(zip(names, values)) for values in itertools.product(*[v for _, v in grid])] or [{}]


def _fold_frames(folds: DataFrame, n_folds: int) -> list[tuple[DataFrame, DataFrame]]:
    """Per fold: training and validation rows, prepared as fitted on the fold's training part."""

    def prepare(k):
        train = folds.where(F.col("fold") != k)
        fitted = modeling.ChurnPreprocessor().fit(train)
        return fitted.transform(train).cache(), fitted.transform(folds.where(F.col("fold") == k)).cache()

    with ThreadPoolExecutor(max_workers=n_folds) as pool:
        return list(pool.map(inheritable_thread_target(prepare), range(n_folds)))


def grid_scores(
    folds: DataFrame,
    candidates=DEFAULT_CANDIDATES,
    grids: dict | None = None,
    n_folds: int = sampling.FOLDS,
    parallelism: int = SEARCH_PARALLELISM,
) -> dict:
    """Per candidate: its grid points, their mean validation ROC AUCs and the index of the best (first on ties).

    Preprocessing is fitted on each fold's training part and shared by all
    grid points of that fold. Points that differ in their number of trees alone
    share one fit, as the first trees of an ensemble are an ensemble themselves.
    All forests of a fold are scored while their trees grow. Each other fit is a sequence of small Spark jobs, so the fits run together from a
    thread pool. One grouped aggregate measures the points of a fit.
    """
    frames = _fold_frames(folds, n_folds)
    points = {name: grid_points(name, grids) for name in candidates}
    fits: dict[tuple, list[int]] = {}
    for name in candidates:
        for i, point in enumerate(points[name]):
            shared = tuple((k, v) for k, v in point.items() if k not in TREE_COUNTS and name != "random_forest")
            fits.setdefault((name, shared), []).append(i)

    def run(task):
        (name, _), members, k = task
        train, valid = frames[k]
        if name == "random_forest":
            sizes = [(int(points[name][i]["trees"]), _depth(points[name][i])) for i in members]
            measured = roc_auc(modeling.forest_scores(train, valid, sizes), by=["point"]).collect()
            return {(name, members[r.point], k): r.roc_auc for r in measured}
        trees = {i: int(next((v for k, v in points[name][i].items() if k in TREE_COUNTS), 0)) for i in members}
        most = max(members, key=trees.get)
        model = candidate_estimator(name, points[name][most]).fit(train)
        scored = []
        for i in members:
            part = model if i == most else modeling.first_trees(model, trees[i])
            out = part.transform(valid)
            probability = modeling.positive_score(out).alias("churn_probability")
            scored.append(out.select(F.lit(i).alias("point"), "churned", probability))
        measured = roc_auc(functools.reduce(DataFrame.union, scored), by=["point"]).collect()
        return {(name, r.point, k): r.roc_auc for r in measured}

    tasks = [(fit, members, k) for fit, members in fits.items() for k in range(n_folds)]
    # Longest fits first, so the slowest one does not start last.
    tasks.sort(key=lambda task: -max(fit_cost(task[0][0], points[task[0][0]][i]) for i in task[1]))
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        aucs = {key: auc for found in pool.map(inheritable_thread_target(run), tasks) for key, auc in found.items()}
    for train, valid in frames:
        train.unpersist()
        valid.unpersist()

    results = {}
    for name in candidates:
        measured = [[aucs.get((name, i, k)) for k in range(n_folds)] for i in range(len(points[name]))]
        means = [math.nan if None in own else sum(own) / n_folds for own in measured]
        best = max(range(len(means)), key=lambda i: (-math.inf if math.isnan(means[i]) else means[i], -i))
        results[name] = {"points": points[name], "means": means, "best": best}
    return results


def search_candidates(
    folds: DataFrame,
    candidates=DEFAULT_CANDIDATES,
    grids: dict | None = None,
    n_folds: int = sampling.FOLDS,
    parallelism: int = SEARCH_PARALLELISM,
) -> dict:
    """The results of ``grid_scores``, each with its best point's pipeline fitted on all rows as ``model``."""
    results = grid_scores(folds, candidates, grids, n_folds, parallelism)
    preprocessor = modeling.ChurnPreprocessor().fit(folds)
    prepared = preprocessor.transform(folds).cache()

    def refit(name):
        r = results[name]
        model = candidate_estimator(name, r["points"][r["best"]]).fit(prepared)
        return PipelineModel(stages=[preprocessor, model])

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(candidates)))) as pool:
        for name, model in zip(candidates, pool.map(inheritable_thread_target(refit), list(candidates))):
            results[name]["model"] = model
    prepared.unpersist()
    return results


def grid_search(spark: SparkSession, root: str, candidates=DEFAULT_CANDIDATES, grids: dict | None = None) -> DataFrame:
    """Mean three-fold ROC AUC of every grid point of each candidate, the chosen point marked and refitted on all rows."""
    train = _split(spark, root).where(~F.col("is_test")).drop("is_test")
    folds = sampling.stratified_folds(train).checkpoint()
    results = search_candidates(folds, candidates, grids)
    rows = []
    for name in candidates:
        r = results[name]
        for i, (p, m) in enumerate(zip(r["points"], r["means"])):
            rows.append((name, i, p, float(m), i == r["best"]))
    schema = (
        f"model_name string, grid_index int, params {MapType(StringType(), StringType()).simpleString()}, "
        "mean_roc_auc double, chosen boolean"
    )
    return spark.createDataFrame(rows, schema)


# -- scoring -----------------------------------------------------------------------


def score(model: PipelineModel, rows: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Adds ``churn_probability`` and its thresholded ``churn_prediction`` to every input row."""
    scored = model.transform(rows)
    prob = modeling.positive_score(scored)
    return scored.select(
        *rows.columns,
        prob.alias("churn_probability"),
        (prob >= F.lit(float(threshold))).cast("int").alias("churn_prediction"),
    )


def batch_score(spark: SparkSession, root: str) -> DataFrame:
    """Model rows scored by a logistic pipeline (preprocessing included) fitted on the training split."""
    frame = _split(spark, root).checkpoint()
    model = Pipeline(stages=[modeling.ChurnPreprocessor(), modeling.BalancedLogisticRegression(C=1.0)]).fit(
        frame.where(~F.col("is_test"))
    )
    return score(model, frame.drop("is_test")).select("customer_id", "churned", "churn_probability", "churn_prediction")



# ---------------------------------------------------------------------------
# The same results in SQL, over the model rows of the feature statement.


def _missing_sql(c: str) -> str:
    return f"({c} IS NULL OR NOT (isfinite(CAST({c} AS DOUBLE)) OR isinf(CAST({c} AS DOUBLE))))"


_MF_SQL = f"WITH mf AS ({MODEL_FRAME_SQL})"

_MEDIANS_SQL = ", ".join(
    f"CAST(quantile_cont(CAST({c} AS DOUBLE), 0.5) FILTER (WHERE NOT {_missing_sql(c)}) AS DOUBLE) AS med_{c}"
    for c in NUMERIC_FEATURES
)

IMPUTE_MEDIAN_SQL = (
    _MF_SQL
    + f", med AS (SELECT {_MEDIANS_SQL} FROM mf)\n"
    + " UNION ALL ".join(f"SELECT '{c}' AS feature, med_{c} AS fill_value FROM med" for c in NUMERIC_FEATURES)
)

_MODES_SQL = ", ".join(
    f"(SELECT {c} FROM mf WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} ASC LIMIT 1) AS mode_{c}"
    for c in CATEGORICAL_FEATURES
)

IMPUTE_MODE_SQL = (
    _MF_SQL
    + f", modes AS (SELECT {_MODES_SQL})\n"
    + " UNION ALL ".join(f"SELECT '{c}' AS feature, mode_{c} AS fill_value FROM modes" for c in CATEGORICAL_FEATURES)
)

CLASS_WEIGHTS_SQL = (
    _MF_SQL
    + """
SELECT churned, count(*) AS rows,
    (SELECT count(*) FROM mf) / ((SELECT count(*) FROM (SELECT DISTINCT churned FROM mf)) * count(*)) AS weight
FROM mf GROUP BY churned
"""
)

_FILLED_SQL = (
    _MF_SQL
    + f""",
med AS (SELECT {_MEDIANS_SQL} FROM mf),
modes AS (SELECT {_MODES_SQL}),
filled AS (
    SELECT customer_id, churned,
        {", ".join(f"CASE WHEN {_missing_sql(c)} THEN med_{c} ELSE CAST({c} AS DOUBLE) END AS {c}" for c in NUMERIC_FEATURES)},
        {", ".join(f"coalesce({c}, mode_{c}) AS {c}" for c in CATEGORICAL_FEATURES)}
    FROM mf, med, modes),
st AS (
    SELECT {", ".join(f"avg({c}) AS mean_{c}, stddev_pop({c}) AS sd_{c}" for c in NUMERIC_FEATURES)},
        {", ".join(f"list_sort(list(DISTINCT {c})) AS cats_{c}" for c in CATEGORICAL_FEATURES)}
    FROM filled),
enc AS (
    SELECT customer_id, churned,
        {", ".join(
            f"({c} - mean_{c}) / CASE WHEN sd_{c} IS NULL OR sd_{c} = 0 THEN 1.0 ELSE sd_{c} END AS {c}"
            for c in NUMERIC_FEATURES)},
        {", ".join(
            f"list_transform(cats_{c}, lambda k: CASE WHEN {c} = k THEN 1 ELSE 0 END) AS {c}_onehot"
            for c in CATEGORICAL_FEATURES)}
    FROM filled, st)
"""
)

STANDARDIZE_SQL = _FILLED_SQL + "SELECT customer_id, " + ", ".join(NUMERIC_FEATURES) + " FROM enc"
ONE_HOT_SQL = _FILLED_SQL + "SELECT customer_id, " + ", ".join(f"{c}_onehot" for c in CATEGORICAL_FEATURES) + " FROM enc"
PREPROCESS_SQL = (
    _FILLED_SQL
    + "SELECT customer_id, churned, list_concat(["
    + ", ".join(NUMERIC_FEATURES)
    + "], "
    + ", ".join(f"CAST({c}_onehot AS DOUBLE[])" for c in CATEGORICAL_FEATURES)
    + ") AS features FROM enc"
)
