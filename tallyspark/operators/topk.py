"""Ranking helpers.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: every task keeps its own
top k and only those rows reach the final merge, so a top-k report never sorts or
shuffles the whole input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ranked(measure: str, key: str) -> list[Column]:
    """Ranking order used by every report: measure descending, then key descending, NULL key last."""
    return [F.col(measure).desc(), F.col(key).desc_nulls_last()]


def top_k(df: DataFrame, k: int | None, *order: Column) -> DataFrame:
    """The first ``k`` rows of ``df`` in ``order`` (all rows, globally sorted, when k is None)."""
    out = df.orderBy(*order)
    return out if k is None else out.limit(k)


def top_by_count(df: DataFrame, measure: str, key: str, k: int | None) -> DataFrame:
    """Rows ranked by ``measure`` descending, then ``key`` descending (NULL key last)."""
    return top_k(df, k, *ranked(measure, key))
