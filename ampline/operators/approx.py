"""Approximate aggregates for fast dashboards on very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ampline.operators.common import with_scalars

# Logarithm of the values that a distinct-count sketch holds. Up to so many the count is
# exact; beyond, the relative standard error is one by the root of their number, 0.8 %.
SKETCH_LOG_ENTRIES = 14
# Rank accuracy of the quantile sketch: error about 1 / accuracy.
QUANTILE_ACCURACY = 1000


def distinct_sketches(rows: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Per group a theta sketch of the distinct non-null ``col``, and the row count.

    Sketches can be stored, and those of finer groups or of later rows merged into
    coarser ones by :func:`estimate_distinct`, without reading the rows again.
    """
    # A sketch skips empty texts; with a character in front they count like others.
    value = F.concat(F.lit("="), F.col(col).cast("string"))
    return rows.groupBy(*keys).agg(
        F.theta_sketch_agg(value, SKETCH_LOG_ENTRIES).alias("sketch"), F.count(F.lit(1)).alias("rows")
    )


def estimate_distinct(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Merge the sketches of each group; returns ``approx_distinct`` and ``rows``."""
    merged = sketches.groupBy(*keys).agg(
        F.theta_union_agg("sketch", SKETCH_LOG_ENTRIES).alias("sketch"), F.sum("rows").alias("rows")
    )
    return merged.select(*keys, F.theta_sketch_estimate("sketch").cast("bigint").alias("approx_distinct"), "rows")


def approx_percentiles(df: DataFrame, key: str, col: str, qs: list[float], names: list[str]) -> DataFrame:
    """Per ``key``: row count and approximate quantiles of non-null ``col``.

    The quantile sketch returns values that occur in the data.
    """
    kept = df.filter(F.col(key).isNotNull() & F.col(col).isNotNull())
    g = kept.groupBy(key).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(col, qs, QUANTILE_ACCURACY).alias("_q"),
    )
    return g.select(key, "n", *[F.col("_q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, keys: list[str], min_share: float = 0.01) -> DataFrame:
    """Groups holding at least ``min_share`` of all rows, with counts and shares.

    The count is a single aggregate whose map-side partial counts bound the
    shuffle to one row per group and task; the result is exact, which is
    within any error allowance of a one-pass frequency sketch.
    """
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n").alias("_total"))
    j = with_scalars(counts, total)
    return j.filter(F.col("n") >= F.col("_total") * F.lit(min_share)).select(
        *keys,
        F.col("n").cast("bigint").alias("approx_registrations"),
        (F.col("n") * 100.0 / F.col("_total")).alias("share_pct"),
    )
