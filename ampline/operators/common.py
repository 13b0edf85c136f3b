"""Small plan helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_ONE = "_one_row_key"


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    ``one_row`` must be a global aggregate (exactly one row), so broadcasting
    it is bounded by construction; the attach is an equi-join on a constant
    key rather than a cartesian product.
    """
    return df.withColumn(_ONE, F.lit(1)).join(
        F.broadcast(one_row.withColumn(_ONE, F.lit(1))), _ONE
    ).drop(_ONE)


def top_k(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """First ``k`` rows by ``order`` with a 1-based ``rank`` column.

    The global limit runs first (each task keeps its own top k, then one task
    merges them), and the numbering window only sees those ``k`` rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
