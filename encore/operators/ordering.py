"""Numbering rows of a whole table in order, without bringing them into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import fresh_path, materialize_into


def with_position(df: DataFrame, name: str, *order: Column | str) -> DataFrame:
    """``df`` with ``name``: each row's position, from 1, in the given order.

    Rows are sorted over all tasks and stored.  A row's position is its place in
    its task's part plus the sizes of the parts before.
    """
    place = F.monotonically_increasing_id()
    ordered = df.orderBy(*order).withColumns({"_part": F.shiftright(place, 33), "_place": place.bitwiseAND(F.lit((1 << 33) - 1))})
    ordered = materialize_into(ordered, fresh_path(df.sparkSession, "ordered"))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))  # one row per task
    before = F.coalesce(F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (ordered.join(sizes.select("_part", before.alias("_before")), "_part")
            .withColumn(name, F.col("_before") + F.col("_place") + 1).drop("_part", "_place", "_before"))
