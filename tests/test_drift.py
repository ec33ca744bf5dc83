import math

import numpy as np
import pytest
from churnwise.operators.quantiles import quantiles


def test_quantiles_are_exact_beyond_the_sketches(spark):
    dice = np.random.default_rng(11)
    columns = {
        "ties": dice.integers(0, 40, 60_000).astype(float),
        "spread": np.exp(dice.normal(0, 9, 60_000)),
        "mostly zero": np.where(dice.random(60_000) < 0.97, 0.0, dice.random(60_000)),
        "hundreds": dice.normal(0, 9, 403),
        "thousands": dice.normal(0, 9, 5_001),
        "few": np.array([7.0, 9.0]),
        "one": np.array([7.0]),
        "none": np.array([None]),
    }
    rows = [(name, None if x is None else float(x)) for name, values in columns.items() for x in values]
    table = spark.createDataFrame(rows, "feature string, x double")
    probs = [i / 10 for i in range(11)] + [0.999]
    for by, features in (([], ["feature"]), (["feature"], [])):
        found = {row.feature: row for row in quantiles(table, features, "x", probs, by).collect()}
        assert set(found) == set(columns) - {"none"}
        for name, row in found.items():
            assert row.rows == len(columns[name])
            assert row.quantiles == pytest.approx(np.quantile(columns[name], probs).tolist(), rel=1e-12, abs=1e-12)
