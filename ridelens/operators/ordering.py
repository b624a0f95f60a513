"""Sorting by declared category orders and top-k selection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelens.functions.columns import level_position


def order_by_levels(df: DataFrame, column: str, levels: Sequence[str], *then) -> DataFrame:
    """Sort by a declared category order; values outside it come after the
    listed ones, by text, NULL last."""
    return df.orderBy(level_position(column, levels), F.asc_nulls_last(column), *then)


def top_k(df: DataFrame, by: str, k: int | None = None, tie_break: Sequence = ()) -> DataFrame:
    """Sort by a metric, largest first, breaking ties by `tie_break`
    (columns ascending, NULL last, unless given as Column orderings), and
    keep the first k rows when k is given. Spark runs sort-plus-limit as a
    per-partition top-k followed by a merge of k rows per partition."""
    keys = [F.desc_nulls_last(by)] + [
        F.asc_nulls_last(t) if isinstance(t, str) else t for t in tie_break
    ]
    out = df.orderBy(*keys)
    return out.limit(k) if k is not None else out
