"""Top-k selection, overall and within groups.

Ties at the cut are settled by the group keys in ascending order (NULL first)
so results are reproducible.  The overall form plans as a bounded
``TakeOrderedAndProject``; the per-group form as a window whose row-number
filter Spark turns into a partial per-task limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _order(metric: str, keys: list[str]):
    return [F.col(metric).desc_nulls_last()] + [F.col(k).asc_nulls_first() for k in keys]


def top_k(df: DataFrame, metric: str, keys: list[str], k: int) -> DataFrame:
    return df.orderBy(*_order(metric, keys)).limit(k)


def top_k_per_group(df: DataFrame, groups: list[str], metric: str, keys: list[str],
                    k: int) -> DataFrame:
    w = Window.partitionBy(*groups).orderBy(*_order(metric, keys))
    return (df.withColumn("_pos", F.row_number().over(w))
            .where(F.col("_pos") <= k).drop("_pos"))
