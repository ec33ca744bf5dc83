"""Which inputs raise or lower each customer's predicted churn risk."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.operators import modeling
from churnwise.plans.features import model_frame
from churnwise.session import checkpoint_root


def churn_reasons(spark: SparkSession, root: str) -> DataFrame:
    """Churn probability of every model row, the effect of each input, and the input that raises the risk most.

    The model is the balanced logistic regression on all rows. An input's
    effect is its part of the log odds, compared with the average row; all
    indicators of a category count together.
    """
    checkpoint_root(spark)
    frame = model_frame(spark, root)
    preprocessor = modeling.ChurnPreprocessor().fit(frame)
    rows = preprocessor.transform(frame).select("customer_id", "churned", "features").checkpoint()
    model = modeling.BalancedLogisticRegression(C=1.0).fit(rows)

    entries = vector_to_array("features")
    inputs = list(preprocessor.getOrDefault(preprocessor.numericCols))
    for name, categories in zip(preprocessor.getOrDefault(preprocessor.categoricalCols), preprocessor.fitted()["categories"], strict=True):
        inputs += [name] * len(categories)
    means = rows.agg(*[F.avg(entries[i]) for i in range(len(inputs))]).first()
    effects: dict = {}
    for i, name in enumerate(inputs):
        part = float(model.coefficients[i]) * (entries[i] - F.lit(means[i]))
        effects[name] = effects[name] + part if name in effects else part
    average = model.intercept + sum(float(c) * m for c, m in zip(model.coefficients, means, strict=True))
    named = rows.select("customer_id", *[effect.alias(f"{name}_effect") for name, effect in effects.items()])
    greatest = F.array_max(F.array(*[F.struct(F.col(f"{name}_effect").alias("effect"), F.lit(name).alias("name")) for name in effects]))
    odds = F.lit(average) + sum(F.col(f"{name}_effect") for name in effects)
    return named.select(
        "customer_id",
        (1 / (1 + F.exp(-odds))).alias("churn_probability"),
        *named.columns[1:],
        F.when(greatest["effect"] > 0, greatest["name"]).alias("main_reason"),
    )
