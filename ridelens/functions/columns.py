"""Small helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value) -> Column:
    """A column name or a Column, as a Column."""
    return value if isinstance(value, Column) else F.col(value)


def literal_lookup(mapping: dict, key) -> Column:
    """Look a key up in a constant map; unknown and NULL keys give NULL."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), as_column(key))


def level_position(column, levels) -> Column:
    """1-based position of a value in a declared category order; values
    outside the list sort after it."""
    pos = F.array_position(F.array(*[F.lit(v) for v in levels]), as_column(column))
    return F.when(pos > 0, pos).otherwise(F.lit(len(levels) + 1))
