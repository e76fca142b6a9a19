"""Top-k per group without sending a whole group to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, groups: list[str], order: list[Column], k: int, spread_by: str, fanout: int = 64
) -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` and add ``rank`` (1-based).

    A group can be huge (a label's distinct bigrams), so rows are first spread
    over ``fanout`` sub-groups by a hash of ``spread_by``; each sub-group keeps
    its own top ``k`` in parallel, and only those ``fanout * k`` rows per group
    meet for the final ranking. ``order`` must be a total order for the result
    to be exact, which it is when it ends with a unique column.
    """
    spread = (F.abs(F.xxhash64(F.col(spread_by))) % fanout).alias("_spread")
    local = Window.partitionBy(*groups, "_spread").orderBy(*order)
    partial = df.select("*", spread).withColumn("_r", F.row_number().over(local)).filter(F.col("_r") <= k)
    final = Window.partitionBy(*groups).orderBy(*order)
    ranked = partial.withColumn("rank", F.row_number().over(final).cast("int"))
    return ranked.filter(F.col("rank") <= k).drop("_spread", "_r")
