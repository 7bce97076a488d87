"""Grouped aggregates beyond the single built-in calls."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def group_argmax(df: DataFrame, keys: Sequence[str], label: str, score: str,
                 count_as: str = "n", label_as: str | None = None, score_as: str | None = None) -> DataFrame:
    """Per group: row count, the largest non-null score and the smallest label holding it.

    One aggregation pass with partial aggregation.  The winner is chosen by the
    order (score descending, label ascending); rows with a null score count
    towards the group but cannot win, and a group without scores gets nulls.
    The score is negated as a decimal, so the smallest 64-bit value cannot
    overflow.
    """
    order = F.when(F.col(score).isNotNull(),
                   F.struct((-F.col(score).cast("decimal(20,0)")).alias("s"), F.col(label).alias("l")))
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_as),
        F.min_by(label, order).alias(label_as or label),
        F.max(score).alias(score_as or score))
