"""Column-expression helpers used across the operators.

All helpers return built-in Spark expressions, so they stay inside
whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


#: ISO text that keeps every digit of a timestamp.
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, dtype: DataType | None = None) -> Column:
    """NULL, or NaN for floating columns: what "missing" means in checks and metrics."""
    c = col(c)
    if dtype is None or isinstance(dtype, (DoubleType, FloatType)):
        if dtype is None:
            return c.isNull()
        return c.isNull() | F.isnan(c)
    return c.isNull()


def is_present_number(c: str | Column) -> Column:
    """True for a non-null, non-NaN numeric value."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c.cast("double"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as double, 0.0 when the denominator is 0 or NULL."""
    return F.coalesce(F.try_divide(numerator.cast("double"), denominator.cast("double")), F.lit(0.0))


def guarded_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / max(denominator, 1) as double."""
    return numerator.cast("double") / F.greatest(denominator, F.lit(1)).cast("double")


def at_least(score: str | Column, threshold: float = 0.5) -> Column:
    """1 when score >= threshold, 0 below, NULL for a NULL score."""
    s = col(score)
    return F.when(s.isNull(), F.lit(None)).otherwise((s >= F.lit(float(threshold))).cast("int"))


def timestamp_ntz(value: str | dt.datetime | dt.date) -> Column:
    """A wall-clock timestamp literal without zone."""
    if isinstance(value, dt.datetime):
        text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        text = value.strftime("%Y-%m-%d 00:00:00")
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def date_lit(value: str | dt.datetime | dt.date) -> Column:
    return timestamp_ntz(value).cast("date")


def sorted_struct_json(columns: list[str]) -> Column:
    """A row as JSON text with keys in sorted order and NULLs kept as JSON null."""
    return F.to_json(
        F.struct(*[F.col(c) for c in sorted(columns)]),
        {"ignoreNullFields": "false", "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT},
    )


def join_null_safe(left, right, keys, how: str = "inner"):
    """Equi-join on ``keys`` where NULL matches NULL; the key columns come from ``left``.

    Spark still plans ``<=>`` keys as an equi-join (hash or sort-merge), so
    this costs the same as a plain join.
    """
    lhs, rhs = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    joined = lhs.join(rhs, cond, how)
    rest = [c for c in right.columns if c not in set(keys)]
    return joined.select(*[F.col(f"_l.{c}") for c in left.columns], *[F.col(f"_r.{c}") for c in rest])


def utc_instant(c: str | Column) -> Column:
    """A zone-less wall time as the instant it names in UTC, whatever the session time zone.

    Event-time watermarks and windows need instants; building them from the
    wall-time fields keeps windows on the hour in every session zone.
    """
    t = col(c)
    return F.make_timestamp(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.extract(F.lit("SECOND"), t), F.lit("UTC")
    )
