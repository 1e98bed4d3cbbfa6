"""Connected components of a link table, as repeated joins and aggregations.

Alternates two steps until nothing changes: every node passes the smallest
label among its neighbours to its larger neighbours, then to its smaller
ones.  Each keeps the components and shortens paths, so the links end as one
star per component after about log(n) repetitions.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.rows import stored


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a``, ``b``, both bigint).

    ``root`` is the smallest node of the component.  Links may repeat, point
    either way or join a node to itself; NULL ends are ignored.  An empty
    table gives an empty table.
    """
    edges = stored(_ordered(links.where("a is not null and b is not null")), "links")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _pull(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = stored(_ordered(larger), "links")
        downward = larger.select(F.col("b").alias("a"), F.col("a").alias("b"))  # a is the larger end
        pulled = _pull(downward)
        smaller = (pulled.select(F.col("b").alias("a"), F.col("low").alias("b"))
                   .unionByName(pulled.select("a", F.col("low").alias("b"))))
        edges = stored(_ordered(smaller), "links")
        previous, state = state, _state(edges)
        if state == previous:
            break
    return (edges.select(F.col("b").alias("node"), F.col("a").alias("root"))
            .unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()))


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links as (smaller, larger) end, without loops."""
    return (links.where("a <> b")
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())


def _pull(links: DataFrame) -> DataFrame:
    """Links with ``low``: the smallest of ``a`` and its neighbours."""
    low = stored(links.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "lows")
    return links.join(low, "a")


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` nodes over the links ``a[i] - b[i]``."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new
