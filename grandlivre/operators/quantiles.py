"""Exact medians for arbitrarily large groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from grandlivre.operators.joins import broadcast_if_small, keyed_join
from grandlivre.operators.ordering import running_sums


def exact_medians(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Compute each group's ``median``, ignoring nulls and averaging the middle two for even counts.

    The built-in median holds all of a group's values in one task. This implementation counts the
    occurrences of each distinct value and locates the midpoint with a running sum of those counts.
    """
    value_counts = (
        df.filter(col(value_column).isNotNull()).groupBy(*keys, value_column).count()
    )
    ranked = running_sums(value_counts, keys, [value_column], _rank=col("count"))
    sizes = broadcast_if_small(ranked.groupBy(*keys).agg(F.sum("count").alias("_size")))
    midpoint_offset = col("_rank") * 2 - col("_size")
    lower = F.min(when(midpoint_offset >= 0, col(value_column)))
    upper = F.min(when(midpoint_offset > 0, col(value_column)))
    return (
        keyed_join(ranked, sizes, keys)
        .groupBy(*keys)
        .agg(((lower + upper) / 2).alias("median"))
    )
