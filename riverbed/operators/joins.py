"""Joins with explicit missing-side markers and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 200_000
FILL = "null"  # text written where a join side is missing


def broadcast_if_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast ``dim`` only after checking it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Larger inputs are left
    to the planner, which shuffles both sides.
    """
    small = dim.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(dim) if small else dim


def one_per_key(dim: DataFrame, key: str, value: str, order: str | None = None) -> DataFrame:
    """Reduce a lookup table to one value per key so lookups never multiply facts.

    With ``order`` the value of the row with the largest ``order`` wins,
    otherwise the smallest value.
    """
    pick = F.max_by(value, order) if order else F.min(value)
    return dim.groupBy(key).agg(pick.alias(value))


def fill_join(left: DataFrame, right: DataFrame, on, how: str) -> DataFrame:
    """Outer join that adds ``_l`` and ``_r`` flags telling which sides are present.

    A missing side is told apart from a present side whose values are null.
    """
    joined = left.withColumn("_l", F.lit(True)).join(right.withColumn("_r", F.lit(True)), on, how)
    return joined.withColumn("_l", F.coalesce(F.col("_l"), F.lit(False))).withColumn("_r", F.coalesce(F.col("_r"), F.lit(False)))


def text_or_fill(present: Column, value: Column) -> Column:
    """``value`` where its side is present, else the text ``'null'``."""
    return F.when(present, value).otherwise(F.lit(FILL))
