"""Aggregate expressions for Pearson correlation with an explicit degeneracy rule.

Spark's ``corr`` raises on a constant series under ANSI mode, and rounding noise can
leave a standard deviation of 1e-16 where the exact value is zero. The coefficient
here is ``covar_pop / (stddev_pop(x) * stddev_pop(y))`` over rows where both sides
are present, and it is NULL when fewer than two pairs exist or when either standard
deviation is at most ``rel_tol`` times that side's largest absolute value. All parts
are mergeable built-in aggregates, so Spark aggregates partially before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_REL_TOL = 1e-12


def pearson_columns(x: Column | str, y: Column | str, rel_tol: float = DEFAULT_REL_TOL) -> tuple[Column, Column]:
    """Return ``(n, correlation)`` aggregate columns for use inside ``agg``."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xs = F.when(both, xc)
    ys = F.when(both, yc)
    n = F.count(xs)
    sx = F.stddev_pop(xs)
    sy = F.stddev_pop(ys)
    mx = F.max(F.abs(xs))
    my = F.max(F.abs(ys))
    coef = F.try_divide(F.covar_pop(xs, ys), sx * sy)
    defined = (n >= 2) & (sx > F.lit(rel_tol) * mx) & (sy > F.lit(rel_tol) * my)
    corr = F.when(defined, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), coef)))
    return n.cast("long").alias("n"), corr.cast("double").alias("correlation")
