"""Near-duplicate embeddings by refining a neighbour graph (NN-descent).

The graph starts from vectors that lie around each other when sorted by the
signs of random projections; those without any near neighbour there need no
further search.  Each repetition joins every vector's neighbours with each
other, since a neighbour's neighbour is often a neighbour, and keeps the best.
Equal vectors take part once.  Close copies of a vector would still fill its
list and hide links with other groups, so each vector keeps two lists: its
nearest within the group it is linked with so far, and its nearest outside.
Groups with a link between them become one, and the search goes on until no
such link appears.  Links are then counted over whole groups.  Recall is
audited against brute force for a set of queries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.components import components
from encore.llm.rows import stored

#: Sort orders at the start, and sign bits in each.
ORDERS, SIGNS = 10, 32
#: Vectors compared as one block, in the search and when links are counted.
BLOCK, COUNTED = 256, 1024
_PAIR = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("cosine", pa.float64()), ("apart", pa.bool_())])
PAIR = "a bigint, b bigint, cosine double, apart boolean"


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of vectors of equal length as a matrix."""
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1)


def _pairs(a: np.ndarray, b: np.ndarray, cosine: np.ndarray, apart: bool = True) -> pa.RecordBatch:
    """Pairs of vectors; ``apart``: they are in different groups so far."""
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(cosine), pa.array(np.full(len(a), apart))], schema=_PAIR)


def _groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Runs of equal ``key`` in a stream of rows sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for s, e in zip(cuts, cuts[1:]):
            if held and (s or held[-1].column(key)[-1].as_py() != keys[0]):
                yield pa.concat_batches(held)
                held = []
            if e > s:
                held.append(batch.slice(s, e - s))
    if held:
        yield pa.concat_batches(held)


def _side_by_side(threshold: float, keep: int):
    """Compare each vector with those around it in sorted order, block by block.

    Only neighbours within twice the angle of a link are kept: whatever links
    two linked vectors' surroundings lies there.  Rows without a cosine join
    vectors that are linked, directly or over others of the same two blocks.
    """
    near = 2 * threshold ** 2 - 1 if threshold > 0 else -1.0

    def compare(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids, vectors = block.column("id").to_numpy(), _matrix(block.column("vector"))
        cosines = vectors @ vectors.T
        np.fill_diagonal(cosines, -2)
        beside = (cosines >= near).any(1)
        if beside.any():
            ids, cosines = ids[beside], cosines[np.ix_(beside, beside)]
            roots = _linked_places(cosines >= threshold)
            joined = np.flatnonzero(roots != np.arange(len(roots)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[joined]), pa.array(ids[roots[joined]]), pa.nulls(len(joined), pa.float64()),
                                              pa.array(np.zeros(len(joined), bool))], schema=_PAIR)
            yield from _nearest(ids, roots, cosines, keep, near)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            shelves = batch.column("shelf").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(shelves)) + 1).tolist(), len(shelves)]
            for s, e in zip(cuts, cuts[1:]):
                if e == s:
                    continue
                part = batch.slice(s, e - s)
                if last and last.column("shelf")[0].as_py() == shelves[s]:
                    part = pa.concat_batches([last, part])
                for first in range(0, max(1, len(part) - BLOCK), BLOCK):
                    yield from compare(part.slice(first, 2 * BLOCK))
                last = part.slice(max(0, len(part) - BLOCK))
    return run


def _linked_places(linked: np.ndarray) -> np.ndarray:
    """For each row of a link matrix the first row it is linked with, over others too."""
    roots = np.arange(len(linked))
    while True:
        low = np.minimum(roots, np.where(linked, roots, len(linked)).min(1, initial=len(linked)))
        low = low[low]
        if (low == roots).all():
            return roots
        roots = low


def _nearest(ids: np.ndarray, roots: np.ndarray, cosines: np.ndarray, keep: int, least: float = -1.5) -> Iterator[pa.RecordBatch]:
    """The best few neighbours of each vector, in its group and outside."""
    outside = roots[:, None] != roots
    n = min(keep, len(ids) - 1)
    for apart in (False, True):
        own = np.where(outside == apart, cosines, -2)
        best = np.argpartition(-own, n - 1, axis=1)[:, :n]
        found = np.take_along_axis(own, best, 1)
        member, place = np.nonzero(found >= least)
        yield _pairs(ids[member], ids[best[member, place]], found[member, place], apart)


def _join_neighbours(keep: int):
    """Compare the members of each list; the best few of each member, in its group and outside, are new candidates."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, "list"):
            ids, roots, vectors = group.column("id").to_numpy(), group.column("root").to_numpy(), _matrix(group.column("vector"))
            if len(ids) < 2:
                continue
            cosines = vectors @ vectors.T
            np.fill_diagonal(cosines, -2)
            yield from _nearest(ids, roots, cosines, keep)
    return run


def _best(pairs: DataFrame, neighbours: int) -> DataFrame:
    """The nearest neighbours of each vector in its group, and as many outside, among candidate pairs taken both ways."""
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "cosine", "apart")).where("a <> b")
    both = both.groupBy("a", "b", "apart").agg(F.max("cosine").alias("cosine"))
    order = Window.partitionBy("a", "apart").orderBy(F.desc("cosine"), "b")
    return (both.withColumn("place", F.row_number().over(order)).where(F.col("place") <= neighbours)
            .select("a", "b", "cosine", "apart"))


def _with_roots(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs with the groups of both ends, ``root_a`` and ``root_b``."""
    for end in ("a", "b"):
        pairs = pairs.join(groups.select(F.col("id").alias(end), F.col("root").alias(f"root_{end}")), end)
    return pairs


def _regrouped(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs with ``apart`` as the groups are now."""
    return _with_roots(pairs, groups).select("a", "b", "cosine", (F.col("root_a") != F.col("root_b")).alias("apart"))


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """Groups (``id``, ``root``) after those with a link between them became one."""
    ends = _with_roots(links.select("a", "b"), groups).select(F.col("root_a").alias("a"), F.col("root_b").alias("b"))
    roots = stored(components(ends).select(F.col("node").alias("root"), F.col("root").alias("new")), "roots")
    return stored(groups.join(roots, "root", "left").select("id", F.coalesce("new", "root").alias("root")), "groups")


def _lists(graph: DataFrame) -> DataFrame:
    """``list, id``: each vector with its neighbours, taken both ways.

    A vector that is near to very many has a long list, which is dealt into
    lists of about ``BLOCK`` members.
    """
    lists = stored(graph.select(F.col("a").alias("list"), F.col("b").alias("id")).unionByName(
        graph.select(F.col("b").alias("list"), F.col("a").alias("id"))).unionByName(
        graph.select(F.col("a").alias("list"), F.col("a").alias("id"))).distinct(), "lists")
    long = lists.groupBy("list").count().where(F.col("count") > 2 * BLOCK).select("list", F.ceil(F.col("count") / BLOCK).alias("parts"))
    part = F.pmod(F.xxhash64("id"), F.col("parts"))
    return lists.join(long, "list", "left").select(F.when(F.col("parts").isNull(), F.col("list")).otherwise(F.xxhash64("list", part)).alias("list"), "id")


def _count_in_blocks(threshold: float):
    """Links between the two blocks of vectors that meet in each task group; a vector with copies counts for each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, "meeting"):
            ids, vectors = group.column("id").to_numpy(), _matrix(group.column("vector"))
            first = group.column("first").to_numpy(zero_copy_only=False)
            second = group.column("second").to_numpy(zero_copy_only=False)
            linked = (vectors[first] @ vectors[second].T >= threshold) & (ids[first][:, None] != ids[second])
            yield pa.RecordBatch.from_arrays([pa.array(ids[first]), pa.array(linked @ group.column("copies").to_numpy()[second])], ["id", "links"])
    return run


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, neighbours: int = 10, repetitions: int = 2,
                    id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """One row per row of ``vectors``: how many others it is linked with, and its group.

    Columns: ``vec_id``, ``n_links``, ``component_id`` (smallest ID reachable
    over links, its own included) and ``kept`` (whether it is that row).  Two
    vectors of one label and length are linked if their cosine, in double
    precision, is at least ``threshold``.  Rows with a NULL label or ID, and
    vectors that are NULL, zero or hold NULL or non-finite numbers, link with
    nothing.  Repeated IDs are separate vectors.  An empty table gives an empty
    result.  The search takes ``repetitions`` turns at least, and more while
    they find links between groups.
    """
    rows = vectors.select(
        F.col(id_column).cast("bigint").alias("vec_id"), F.col(label_column).alias("label"),
        F.col(vector_column).cast("array<double>").alias("vector"))
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull() & (F.size("vector") > 0)
              & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    largest = F.when(usable, F.array_max(F.transform("vector", F.abs)))
    scaled = F.transform("vector", lambda x: x / F.col("largest"))
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda a, x: a + x * x))
    rows = rows.withColumn("largest", largest).withColumn("scaled", scaled).withColumn("norm", norm).select(
        "vec_id", F.col("largest").isNotNull().alias("usable"), F.xxhash64("label").alias("label"), F.size("vector").alias("size"),
        F.transform("scaled", lambda x: x / F.col("norm")).alias("vector"))
    rows = stored(rows.withColumn("id", F.when(F.col("usable"), F.xxhash64("label", "size", "vector"))), "unit-vectors")
    good = stored(rows.where("usable").groupBy("id", "label", "size", "vector").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("vec_id")), "distinct-vectors")

    groups = good.select("id", F.col("id").alias("root"))
    pairs = stored(_first_graph(good, threshold, neighbours // 2), "pairs")
    groups = _merged(groups, pairs.where("cosine is null"))
    graph = stored(_best(_regrouped(pairs.where("cosine is not null"), groups), neighbours), "graph")
    turns, found = 0, True
    while found or turns < repetitions:
        members = good.select("id", "vector").join(groups, "id")
        fresh = (_lists(graph).join(members, "id").repartition("list").sortWithinPartitions("list")
                 .mapInArrow(_join_neighbours(neighbours // 2), PAIR))
        graph = stored(_best(graph.unionByName(fresh), neighbours), "graph")
        links = graph.where("apart").where(F.col("cosine") >= threshold)
        turns, found = turns + 1, not links.isEmpty()
        if found:
            groups = _merged(groups, links)
            graph = stored(_regrouped(graph, groups), "graph")

    members = stored(good.join(groups, "id").select("id", "vec_id", "root", "copies", "vector"), "members")
    counts = _enlarged(members, threshold)
    names = members.groupBy("root").agg(F.min("vec_id").alias("component_id"))
    found = stored(members.select("id", "root", "copies").join(names, "root").join(counts, "id", "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"), "links")
    linked = rows.where("usable").select("id", "vec_id").join(found, "id").select("vec_id", "n_links", "component_id")
    alone = rows.where("not usable").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _first_graph(good: DataFrame, threshold: float, keep: int) -> DataFrame:
    """Candidate pairs: near vectors around each other in each sort order."""
    def signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                planes = np.random.default_rng(size).standard_normal((size, ORDERS * SIGNS))
                bits = (_matrix(part.column("vector")) @ planes > 0).reshape(len(part), ORDERS, SIGNS)
                places = bits @ (1 << np.arange(SIGNS, dtype=np.int64)[::-1])
                for turn in range(ORDERS):
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id"), pa.array(part.column("shelf").to_numpy() + turn), pa.array(places[:, turn]), part.column("vector")],
                        ["id", "shelf", "place", "vector"])

    order = ["shelf", "place", "id"]
    placed = good.select("id", "size", F.xxhash64("label", "size").alias("shelf"), "vector").mapInArrow(
        signs, "id bigint, shelf bigint, place bigint, vector array<double>")
    return (placed.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(_side_by_side(threshold, keep), PAIR))


def _enlarged(members: DataFrame, threshold: float) -> DataFrame:
    """``id, links``: links of each vector within its group, counted block by block.

    A group is dealt into blocks; each pair of blocks meets once per direction,
    so a large group is spread over many tasks and no list of pairs is made.
    """
    sizes = stored(members.groupBy("root").count().where("count > 1"), "group-sizes")
    blocks = F.ceil(F.col("count") / COUNTED).cast("int")
    dealt = members.join(sizes, "root").select("id", "vector", "copies", "root", blocks.alias("blocks"), F.pmod(F.xxhash64("id"), blocks).cast("int").alias("own"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    as_first = dealt.select("*", others).select("id", "vector", "copies", F.xxhash64("root", "own", "other").alias("meeting"),
                                                F.lit(True).alias("first"), (F.col("own") == F.col("other")).alias("second"))
    as_second = dealt.select("*", others).where("own <> other").select(
        "id", "vector", "copies", F.xxhash64("root", "other", "own").alias("meeting"), F.lit(False).alias("first"), F.lit(True).alias("second"))
    return (as_first.unionByName(as_second).repartition("meeting").sortWithinPartitions("meeting")
            .mapInArrow(_count_in_blocks(threshold), "id bigint, links bigint").groupBy("id").agg(F.sum("links").alias("links")))


def audit_recall(vectors: DataFrame, found: DataFrame, threshold: float = 0.98, every: int = 100) -> float:
    """Share of true links that ``found`` (of :func:`near_duplicates`) has, for IDs divisible by ``every``.

    Each query is compared with all rows of its label; 1.0 if there are no true links.
    """
    unit = vectors.where("label is not null").select("vec_id", "label", F.col("embedding").cast("array<double>").alias("v"))
    queries = unit.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query"), "label", F.col("v").alias("q"))

    def dot(a: str, b: str):
        return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)

    true = (unit.join(queries, "label").where("vec_id <> query").where(dot("v", "q") >= threshold * F.sqrt(dot("v", "v") * dot("q", "q")))
            .groupBy(F.col("query").alias("vec_id")).count())
    row = true.join(found, "vec_id").agg(F.sum("count"), F.sum(F.least("n_links", "count"))).first()
    return row[1] / row[0] if row[0] else 1.0
