"""A prefix tree over conversations, built as a burst trie.

Conversations that start with the same turns share nodes.  Equal conversations
are first merged, so that each container holds distinct ones only.  A container
with too many turns bursts: its shared beginning becomes a head of the tree, and
its conversations move to one new container per next turn.  What is left is
small enough for one task each, which sorts a container and sweeps it into
nodes while keeping only the current branch in memory.  Counts that cover whole
subtrees are then passed up through the heads.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.rows import stored

#: Bytes that identify a turn within a path.
TURN = 16
#: Turns in a container above which it bursts.
CONTAINER = 1000
NODE = ("conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, "
        "n_leaves bigint, saved_tokens bigint, ends_sha256 string")
_TOP = NODE + ", above binary"
_TYPES = [pa.int64()] * 7 + [pa.string(), pa.binary()]
_NAMES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256", "above"]
_NOBODY = hashlib.sha256(b"").hexdigest()


def _start(path: Column | str, turns: Column) -> Column:
    """The first ``turns`` turns of a path."""
    return F.substring(path, F.lit(1), (turns * TURN).cast("int"))


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path`` (its turns' digests end to end), ``words`` per turn, ``block``.

    Blocks ascend with the IDs, so members of a node can be listed in order
    without bringing them together first.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(F.col("turn"), F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
                    F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("bigint").alias("words"))
    rows = turns.select(F.col("conv_id").cast("bigint").alias("conv_id"), turn.alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")), allowMissingColumns=True)
    told = F.array_sort(F.collect_list("t"))  # NULL turns first; NULL structs are left out
    return (rows.where("conv_id is not null").repartitionByRange("conv_id").groupBy("conv_id").agg(told.alias("t"))
            .select("conv_id", F.unhex(F.array_join("t.id", "")).alias("path"), F.col("t.words").alias("words"),
                    F.spark_partition_id().alias("block")))


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal paths, ordered by block, as one row each with a digest of all their IDs."""
    path = row = digest = None

    def closed() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{"path": path, **row, "ends": digest.hexdigest()}], schema)

    schema = pa.schema([("path", pa.binary()), ("words", pa.list_(pa.int64())), ("n", pa.int64()),
                        ("conv_id", pa.int64()), ("ends", pa.string())])
    for batch in batches:
        done = []
        for r in batch.to_pylist():
            if row is not None and r["path"] == path:
                digest.update(b"," + r["ids"].encode())
                row["n"] += r["n"]
                continue
            if row is not None:
                done.append(closed())
            path, digest = r["path"], hashlib.sha256(r["ids"].encode())
            row = {"words": r["words"], "n": r["n"], "conv_id": r["conv_id"]}
        if done:
            yield pa.Table.from_batches(done).combine_chunks().to_batches()[0]
    if row is not None:
        yield closed()


def distinct_paths(paths: DataFrame) -> DataFrame:
    """Equal conversations merged: ``path, words, n, conv_id`` (smallest) and ``ends``, the digest of all their IDs."""
    in_blocks = paths.groupBy("path", "block").agg(
        F.first("words").alias("words"), F.count("*").alias("n"), F.min("conv_id").alias("conv_id"),
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return (in_blocks.repartition("path").sortWithinPartitions("path", "block")
            .mapInArrow(_merged, "path binary, words array<bigint>, n bigint, conv_id bigint, ends string"))


def _shared(a: bytes, b: bytes) -> int:
    """Number of turns at the start of both paths."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * TURN] == b[:middle * TURN] else (low, middle - 1)
    return low


def _with_reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        reach = [_shared(a, b) for a, b in zip(batch.column("least").to_pylist(), batch.column("greatest").to_pylist())]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("top", "least", "members", "first_id")),
                                          pa.array(reach, pa.int64())], ["top", "least", "members", "first_id", "reach"])


def _burst(rows: DataFrame, limit: int) -> tuple[DataFrame, DataFrame, DataFrame] | None:
    """Containers of ``rows`` that stay, heads for those that burst, and what the latter held, dealt anew; None if none bursts."""
    turns = (F.octet_length("path") / TURN).cast("bigint")
    groups = (rows.groupBy("top").agg(F.sum(turns - F.col("depth") + 1).alias("size"), F.count("*").alias("paths"),
                                      F.sum("n").alias("members"), F.min("conv_id").alias("first_id"),
                                      F.min("path").alias("least"), F.max("path").alias("greatest"))
              .where((F.col("size") > limit) & (F.col("paths") > 1)).select("top", "least", "greatest", "members", "first_id"))
    groups = stored(groups.mapInArrow(_with_reach, "top binary, least binary, members bigint, first_id bigint, reach bigint"), "trie-groups")
    if groups.isEmpty():
        return None
    spread = stored(rows.join(groups, "top", "left"), "trie-burst")
    # The turns that all paths of a container share become a chain of nodes.
    first = F.greatest("depth", F.lit(1))
    heads = spread.where(F.col("path") == F.col("least")).select(
        _start("path", F.col("reach")).alias("path"), "top", "depth", "parent", F.col("first_id").alias("conv_id"),
        F.col("members").alias("n"), F.slice("words", first.cast("int"), (F.col("reach") - first + 1).cast("int")).alias("words"),
        F.when(turns == F.col("reach"), F.col("ends")).otherwise(_NOBODY).alias("ends"))
    deeper = spread.where(turns > F.col("reach")).select(
        _start("path", F.col("reach") + 1).alias("top"), (F.col("reach") + 1).alias("depth"), F.col("first_id").alias("parent"),
        "path", "words", "n", "conv_id", "ends")
    return spread.where("reach is null").select(*rows.columns), heads, deeper


def _above(top: bytes) -> bytes | None:
    return top[:-TURN] if top else None


def _swept(top: bytes, depth: int, parent: int | None, rows: list[dict]) -> list[tuple]:
    """All nodes of one container from its paths in order; the first node is its top."""
    nodes: list[list] = []  # depth, node above, members, smallest member, children, leaves, saved tokens, words, digest
    branch: list[int] = []
    previous = b""
    for r in rows:
        del branch[max(0, _shared(previous, r["path"]) - depth + 1):]
        previous = r["path"]
        for at in range(depth + len(branch), len(previous) // TURN + 1):
            nodes.append([at, branch[-1] if branch else -1, 0, r["conv_id"], 0, 0, 0, r["words"][at - 1] if at else 0, _NOBODY])
            branch.append(len(nodes) - 1)
        end = nodes[branch[-1]]
        end[2], end[3], end[8] = r["n"], min(end[3], r["conv_id"]), r["ends"]
    for node in reversed(nodes):  # every node comes behind the one above it
        node[5] = node[5] or 1
        node[6] += (node[2] - 1) * node[7]
        if node[1] >= 0:
            up = nodes[node[1]]
            up[2] += node[2]
            up[3] = min(up[3], node[3])
            up[4] += 1
            up[5] += node[5]
            up[6] += node[6]
    return [(first, at, nodes[up][3] if up >= 0 else parent, members, children, leaves, saved, ends, _above(top) if up < 0 else None)
            for at, up, members, first, children, leaves, saved, _, ends in nodes]


def _batch(nodes: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*nodes), _TYPES)], _NAMES)


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of containers that arrive one after the other, each with its paths in order."""
    held: list[dict] = []
    for batch in batches:
        nodes = []
        for r in batch.to_pylist():
            if held and held[0]["top"] != r["top"]:
                nodes += _swept(held[0]["top"], held[0]["depth"], held[0]["parent"], held)
                held = []
            held.append(r)
        if nodes:
            yield _batch(nodes)
    if held:
        yield _batch(_swept(held[0]["top"], held[0]["depth"], held[0]["parent"], held))


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of heads, from the totals of what lies below them."""
    for batch in batches:
        nodes = []
        for r in batch.to_pylist():
            children, saved, ends = r["children"], r["saved"], r["ends"]
            reach = len(r["path"]) // TURN
            words = ([] if r["depth"] else [0]) + r["words"]
            for at in range(reach, r["depth"] - 1, -1):
                saved += (r["n"] - 1) * words[at - r["depth"]]
                top = at == r["depth"]
                nodes.append((r["conv_id"], at, r["parent"] if top else r["conv_id"], r["n"], children, r["leaves"], saved, ends,
                              _above(r["top"]) if top else None))
                children, ends = 1, _NOBODY
        if nodes:
            yield _batch(nodes)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, container_turns: int = CONTAINER) -> DataFrame:
    """One row per distinct beginning of a conversation, from the empty one down to whole conversations.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` may list
    further ``conv_id`` without turns.  Turns are ordered by ``turn``, NULL
    first, equal ones by content; NULL roles and texts are empty, rows with a
    NULL ``conv_id`` are left out.  A node is named by its smallest member
    ``conv_id`` and ``depth``; members are all conversations that start with
    its turns.  ``saved_tokens`` counts, over a node's subtree, the words that
    sharing each node saves; ``ends_sha256`` digests the IDs of members that end
    there.  An empty table gives no node.

    A conversation is held as one row of 24 bytes per turn.
    """
    rows = stored(distinct_paths(stored(conversation_paths(turns, conversations), "trie-paths"))
                  .withColumns({"top": F.lit(b""), "depth": F.lit(0).cast("bigint"), "parent": F.lit(None).cast("bigint")}), "trie-rows")
    containers, rounds = None, []
    while burst := _burst(rows, container_turns):
        stay, heads, rows = burst
        rounds.append(heads)
        containers = stay if containers is None else containers.unionByName(stay)
    containers = rows if containers is None else containers.unionByName(rows)
    columns = ["top", "depth", "parent", "path", "words", "n", "conv_id", "ends"]
    nodes = stored(containers.select(*columns).repartition("top").sortWithinPartitions("top", "path").mapInArrow(_sweep, _TOP), "trie-nodes")

    tops = nodes.where("above is not null")
    for heads in reversed(rounds):
        below = tops.groupBy(F.col("above").alias("path")).agg(
            F.count("*").alias("children"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved"))
        chains = stored(heads.join(below, "path").mapInArrow(_chains, _TOP), "trie-heads")
        nodes = nodes.unionByName(chains)
        tops = tops.unionByName(chains.where("above is not null"))
    return nodes.drop("above")
