"""Exact quantiles of large groups in two passes.

The first pass brackets each quantile with approximate ones, from sketches
that stay small. The second pass counts the values between the brackets and
keeps only those inside them, about a thousandth of all; running counts over
these give the exact order statistics. No task holds a group's values.

A quantile q of m values is interpolated linearly between the order statistics
at floor(q(m-1)) and ceil(q(m-1)): lower + (upper - lower) * t.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnwise.functions.columns import join_null_safe

#: The sketches' rank error is 1 / ACCURACY of a group; brackets reach MARGIN to either side.
ACCURACY = 10_000
MARGIN = 4 / ACCURACY


def join_per_feature(values: DataFrame, small: DataFrame, keys: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Left join of ``values`` with one row of ``small`` for each feature and ``by`` group.

    Without groups, ``small`` has one row for each named feature, so it is
    broadcast and no value moves. The number of groups has no bound, so with
    them Spark chooses the join by the measured size.
    """
    return join_null_safe(values, small if by else F.broadcast(small), keys, "left")


def quantiles(values: DataFrame, features: Sequence[str], value: str, probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """(by..., features..., quantiles array<double>, rows) for the non-null values of each group.

    ``features`` name a feature of a fixed list, ``by`` further groups.
    ``quantiles`` follows ``probs``. Groups without values give no row.
    """
    keys = [*by, *features]
    present = values.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    order = sorted(probs)
    sketched = F.percentile_approx("_v", [min(max(p + side, 0.0), 1.0) for p in order for side in (-MARGIN, MARGIN)], ACCURACY)
    groups = present.groupBy(*keys).agg(F.count("*").alias("rows"), sketched.alias("_found"))
    # A bracket spans two ranks at least; in a group too small for that, all values are inside.
    spans = F.col("rows") * MARGIN >= 2
    low = [F.when(spans & F.lit(p > MARGIN), F.col("_found")[2 * i]).otherwise(-math.inf) for i, p in enumerate(order)]
    high = [F.when(spans & F.lit(p < 1 - MARGIN), F.col("_found")[2 * i + 1]).otherwise(math.inf) for i, p in enumerate(order)]
    brackets = groups.select(*keys, F.array(*low).alias("_low"), F.array(*high).alias("_high"))

    # Values that share a place lie between the same brackets, or in the bracket behind them.
    place = sum((F.col("_high")[i] < F.col("_v")).cast("int") for i in range(len(order)))
    inside = F.col("_v") >= F.get("_low", F.col("_place"))
    placed = join_per_feature(present, brackets, keys, by).withColumn("_place", place)
    counts = placed.groupBy(*keys, "_place", F.when(inside, F.col("_v")).alias("_v")).agg(F.count("*").alias("_n"))
    so_far = Window.partitionBy(*keys).orderBy("_place", F.asc_nulls_first("_v")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.withColumn("_end", F.sum("_n").over(so_far)).withColumn("rows", F.sum("_n").over(Window.partitionBy(*keys)))

    def statistic(rank):
        return F.max(F.when((rank >= F.col("_end") - F.col("_n")) & (rank < F.col("_end")), F.col("_v")))

    positions = [F.lit(float(p)) * (F.col("rows") - 1) for p in probs]
    found = [F.struct(statistic(F.floor(at)).alias("low"), statistic(F.ceil(at)).alias("high")) for at in positions]
    located = ranked.groupBy(*keys, "rows").agg(F.array(*found).alias("_found"))
    shares = F.array(*[at - F.floor(at) for at in positions])
    missed = F.raise_error(F.lit("a bracket missed its quantile")).cast("double")

    def interpolate(x, share):
        step = F.when(x["low"] == x["high"], x["low"]).otherwise(x["low"] + (x["high"] - x["low"]) * share)
        return F.coalesce(step, missed)

    between = F.zip_with("_found", shares, interpolate)
    return located.select(*keys, between.alias("quantiles"), "rows")
