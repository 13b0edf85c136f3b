"""Dashboard figures and ranked lists over the Gold tables.

Everything is computed on Spark; only the final, bounded rows would ever be
collected by a dashboard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ampline.operators.common import top_k, with_scalars


def headline_kpis(region: DataFrame, yoy: DataFrame) -> DataFrame:
    """One row: total EVs (all years), BEV share, peak growth and the
    unweighted mean of yearly average ranges (growth years only)."""
    total = region.agg(F.sum("total_evs").cast("bigint").alias("total_evs"))
    yearly = yoy.agg(
        (F.sum("bev_count").cast("double") / F.sum("registrations").cast("double") * 100).alias(
            "bev_share_pct"
        ),
        F.max("yoy_growth_pct").alias("peak_yoy_growth_pct"),
        F.avg("avg_range").alias("avg_range"),
    )
    return with_scalars(total, yearly).select(
        "total_evs", "bev_share_pct", "peak_yoy_growth_pct", "avg_range"
    )


def by_make(make_model: DataFrame) -> DataFrame:
    """Registrations per non-null make, summed over its models and types."""
    return (
        make_model.filter(F.col("make").isNotNull())
        .groupBy("make")
        .agg(F.sum("total_registrations").cast("bigint").alias("total_registrations"))
    )


def growth_series(yoy: DataFrame) -> DataFrame:
    """Chart series in ascending model year."""
    return yoy.select(
        "model_year", "registrations", "bev_count", "phev_count", "yoy_growth_pct", "avg_range"
    ).orderBy("model_year")


def top_regions(region: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` cities with the most EVs; ties by state, county, city."""
    order = [F.desc("total_evs")] + [F.asc_nulls_last(c) for c in ("state", "county", "city")]
    return top_k(region, order, k).select(
        "rank", "state", "county", "city", "total_evs", "bev_count", "phev_count",
        "bev_percentage", "cafv_eligible_pct",
    )


def top_models(make_model: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` make, model and type groups with the most registrations."""
    order = [F.desc("total_registrations")] + [
        F.asc_nulls_last(c) for c in ("make", "model", "ev_type_short")
    ]
    return top_k(make_model, order, k).select(
        "rank", "make", "model", "ev_type_short", "total_registrations", "market_share_pct", "avg_range"
    )


def top_makes(makes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` makes with the most registrations; ties by make."""
    order = [F.desc("total_registrations"), F.asc_nulls_last("make")]
    return top_k(makes, order, k).select("rank", "make", "total_registrations")


def coverage_ranking(cov: DataFrame) -> DataFrame:
    """Cities with at least one station, ranked by EVs per station.

    The numbering window is global, but it runs on the coverage table (one
    row per city), never on registrations.
    """
    order = [F.desc("evs_per_station")] + [
        F.asc_nulls_last(c) for c in ("state", "county", "city")
    ]
    covered = cov.filter(F.col("charging_stations") > 0)
    ranked = covered.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank", "city", "state", "total_evs", "charging_stations", "evs_per_station", "coverage_status"
    )


def recent_results(
    results: DataFrame, k: int = 30, layer: str | None = None, table_like: str | None = None
) -> DataFrame:
    """Latest ``k`` check results, optionally for one layer or a table pattern."""
    df = results
    if layer is not None:
        df = df.filter(F.col("layer") == F.lit(layer))
    if table_like is not None:
        df = df.filter(F.col("table_name").like(table_like))
    order = [F.desc_nulls_last("checked_at"), F.asc_nulls_last("dq_id")]
    cols = [c for c in results.columns]
    return top_k(df, order, k).select("rank", *cols)


def sample_rows(df: DataFrame, keys: list[str], fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Reproducible Bernoulli sample: each row is kept when a seeded hash of
    its key falls below ``fraction``.

    Unlike ``DataFrame.sample``, the choice does not depend on partitioning
    or row order, so rerunning on a recomputed table keeps the same rows.
    """
    h = F.xxhash64(*[F.col(k) for k in keys], F.lit(seed))
    u = F.shiftrightunsigned(h, 11).cast("double") / float(1 << 53)
    return df.filter(u < F.lit(fraction))
