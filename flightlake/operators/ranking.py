"""Ranking and top-k that stay balanced when one group is huge.

``rank() OVER (PARTITION BY g ORDER BY m DESC)`` sorts every row of a group in
one task, so a group holding a third of the rows becomes a straggler. The rank
of a row only depends on how many rows of its group have a strictly larger
measure, so we rank a histogram instead: one row per (group, measure value)
with its multiplicity. The histogram is built with a partial aggregate (map
side combine), is at most as large as the number of distinct measure values per
group, and is joined back to the rows on (group, measure). The join's small
side is chosen at run time by adaptive execution.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rank_within(df: DataFrame, groups: Sequence[str], measure: str,
                rank_col: str = "rank") -> DataFrame:
    """Add SQL ``rank()`` by ``measure`` descending, NULLs last, within ``groups``.

    A NULL group value is a group of its own. Equal measures share a rank and the
    next rank skips (1, 1, 3); NULL measures share the rank after every number.
    """
    groups = list(groups)
    key_names = [f"_rk_g{i}" for i in range(len(groups))]
    hist = (df.groupBy(*[F.col(g).alias(k) for g, k in zip(groups, key_names)],
                       F.col(measure).alias("_rk_m"))
            .agg(F.count(F.lit(1)).alias("_rk_n")))
    by_measure = F.col("_rk_m").desc_nulls_last()
    # With no groups the histogram (one row per distinct measure) is ranked in one task.
    order = (Window.partitionBy(*key_names).orderBy(by_measure) if key_names
             else Window.orderBy(by_measure))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn(
        rank_col, (F.lit(1) + F.coalesce(F.sum("_rk_n").over(before), F.lit(0))).cast("long"))
    cond = [F.col(g).eqNullSafe(F.col(k)) for g, k in zip(groups, key_names)]
    cond.append(F.col(measure).eqNullSafe(F.col("_rk_m")))
    return df.join(hist.drop("_rk_n"), cond, "inner").drop(*key_names, "_rk_m")


def keep_top(df: DataFrame, groups: Sequence[str], measure: str, k: int = 1) -> DataFrame:
    """Rows ranked at most ``k`` within their group, ties at the cut included.

    Written as ``rank() <= k`` over a window, which Spark plans with a partial
    WindowGroupLimit before the shuffle: every task forwards only its own top
    rows of each group, so a huge group reaches the final task already cut
    down to its ties, and the input is read once.
    """
    order = F.col(measure).desc_nulls_last()
    w = (Window.partitionBy(*groups).orderBy(order) if groups else Window.orderBy(order))
    return df.withColumn("_rk_rank", F.rank().over(w)).where(F.col("_rk_rank") <= k).drop("_rk_rank")
