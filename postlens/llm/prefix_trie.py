"""The tree of shared conversation beginnings, built as a burst trie.

Every distinct conversation is a path of turn ids. Paths lie in containers under the heads of the trie. A
container that holds too many turns is burst: one of its paths becomes a chain of heads, and the next turn id,
with which the others leave it, sends each of them to a smaller container. What a head needs to know of all its
members is counted as it arises, so that no container has to see another one. The containers that remain are bounded; each
is sorted and swept once, which yields its nodes, and its share in the counts of the heads above it.

Copies of one conversation are counted before paths travel, so a conversation that fills a third of the table
is one path. Only its identifiers are read one after the other, for the digest over them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.session import scratch_root

#: Bytes of a turn id in a path.
ID = 16
NO_MEMBERS = hashlib.sha256(b"").hexdigest()
NODE = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
    "saved_tokens long, ends_sha256 string"
)


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest of the identifiers of each path, which arrive side by side and in ascending order."""
    path, digest, done = None, None, []

    def ended():
        return pa.RecordBatch.from_pylist(done, pa.schema([("name", pa.binary()), ("ends_sha256", pa.string())]))

    for batch in batches:
        for name, ids in groupby(zip(batch.column("name").to_pylist(), batch.column("conv_id").to_pylist()), itemgetter(0)):
            listed = ",".join(str(i) for _, i in ids).encode()
            if name == path:
                digest.update(b"," + listed)
                continue
            if digest:
                done.append({"name": path, "ends_sha256": digest.hexdigest()})
            path, digest = name, hashlib.sha256(listed)
        yield ended()
        done = []
    if digest:
        done.append({"name": path, "ends_sha256": digest.hexdigest()})
        yield ended()


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Distinct conversations: ``path`` (turn ids side by side), ``sizes`` (bytes of each text), ``copies``, ``conv_id`` (the smallest) and ``ends_sha256``."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = F.struct(
        F.col("turn").isNotNull().alias("numbered"), "turn",
        # The length of the role keeps role and text apart.
        F.md5(F.concat_ws(":", F.octet_length(role), role, text).cast("binary")).alias("id"), F.octet_length(text).cast("long").alias("size"),
    )
    ordered = turns.where("conv_id IS NOT NULL").groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    if conversations is not None:
        known = conversations.select("conv_id").where("conv_id IS NOT NULL").distinct()
        ordered = known.join(ordered, "conv_id", "left")
    path = F.unhex(F.array_join(F.coalesce("turns.id", F.array().cast("array<string>")), ""))
    sizes = F.coalesce("turns.size", F.array().cast("array<bigint>"))
    paths = ordered.select("conv_id", path.alias("path"), sizes.alias("sizes")).withColumn("name", F.unhex(F.sha2("path", 256))).checkpoint()
    # A path's copies are merged where they are read, so only one of them leaves each task.
    merged = paths.groupBy("name").agg(
        F.count("*").alias("copies"), F.min("conv_id").alias("conv_id"), F.first("path").alias("path"), F.first("sizes").alias("sizes")
    )
    members = paths.select("name", "conv_id").repartition("name").sortWithinPartitions("name", "conv_id")
    return merged.join(members.mapInArrow(_members, "name binary, ends_sha256 string"), "name").drop("name")


def _shared(a: bytes, b: bytes) -> int:
    """How many turn ids two paths have in common at their start."""
    low, high = 0, min(len(a), len(b)) // ID
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low * ID : middle * ID] == b[low * ID : middle * ID] else (low, middle - 1)
    return low


HEADS = "array<struct<depth: int, conv_id: bigint, n: bigint>>"


def _chain(forks: list) -> list[tuple[int, int, int]]:
    """``HEADS`` of a guide from what leaves it at each depth: whoever leaves further on is a member, too."""
    heads, conv, n = [], None, 0
    for depth, first, copies in sorted(forks, reverse=True):
        conv, n = first if conv is None else min(conv, first), n + copies
        heads.append((depth, conv, n))
    return heads[::-1]


def _burst(paths: DataFrame, capacity: int) -> DataFrame:
    """Give every path its ``container``, the ``heads`` above it and the depth from which it ``owns`` them.

    A container bursts along a guide, one of its paths: the guide's nodes become heads, and the turn id with which
    a path leaves the guide names its new container. What leaves at one point lies on one side of the guide in the
    order of paths, so with guides drawn by a hash containers shrink as fast as the parts of a quicksort, however
    long a beginning they share. ``heads`` lists the last node of every stretch of heads that have the same
    members, with their smallest ``conv_id`` and their number. Only the container of the guide owns the new heads,
    so that what belongs to a head itself is counted once.
    """
    shared, chain = F.udf(_shared, "int", useArrow=False), F.udf(_chain, HEADS, useArrow=False)
    rows = paths.select("*", F.lit("").alias("container"), F.expr(f"CAST(array() AS {HEADS})").alias("heads"), F.lit(0).alias("owns"))
    settled, limit = [], -1
    while True:
        full = rows.groupBy("container").agg(
            F.sum(F.size("sizes")).alias("turns"), F.count("*").alias("paths"), F.min_by("path", F.xxhash64("path", F.lit(len(settled)))).alias("guide")
        ).where((F.col("turns") > limit) & ((F.col("paths") > 1) | F.lit(limit < 0))).checkpoint()
        if full.isEmpty():
            return reduce(DataFrame.unionByName, settled, rows)
        if limit < 0:
            limit = max(capacity, full.first()["turns"] // 1000)
        # No more than 1,000 containers can hold over a thousandth of all turns, so what describes them can go to every task.
        settled.append(rows.join(F.broadcast(full.select("container")), "container", "left_anti"))
        left = rows.join(F.broadcast(full.select("container", "guide")), "container").withColumn("depth", shared("path", "guide"))
        forks = left.groupBy("container", "depth").agg(F.min("conv_id").alias("conv_id"), F.sum("copies").alias("n"))
        chains = forks.groupBy("container").agg(chain(F.collect_list(F.struct("depth", "conv_id", "n"))).alias("chain"))
        rows = left.join(F.broadcast(chains), "container").select(
            *paths.columns,
            F.sha2(F.expr(f"substring(path, 1, {ID} * (depth + 1))"), 256).alias("container"),
            F.concat("heads", F.filter("chain", lambda head: head["depth"] <= F.col("depth"))).alias("heads"),
            F.when(F.col("path") == F.col("guide"), F.col("owns")).otherwise(F.col("depth") + 1).alias("owns"),
        ).checkpoint()


def _sweep(rows: list[dict]) -> Iterator[tuple]:
    """The nodes of one container, and what it adds to the heads above it, as values of ``NODE``."""
    rows.sort(key=itemgetter("path"))
    heads, owns, sizes = rows[0]["heads"], rows[0]["owns"], rows[0]["sizes"]
    top = heads[-1]["depth"]
    # Open nodes by depth below the last head, each: smallest conversation, members, children, leaves, saved, digest, number.
    nodes, parents, open_nodes, before, before_sizes = [], [], [], b"", []

    def close(depth: int, sizes: list[int]) -> None:
        while len(open_nodes) > depth:
            at = open_nodes.pop()
            node = nodes[at]
            node[3] = node[3] or 1
            node[4] += (node[1] - 1) * sizes[top + len(open_nodes)]
            if open_nodes:
                above = nodes[open_nodes[-1]]
                above[0], above[1], above[2], above[3], above[4] = min(above[0], node[0]), above[1] + node[1], above[2] + 1, above[3] + node[3], above[4] + node[4]

    for row in rows:
        path, sizes = row["path"], row["sizes"]
        close(max(0, _shared(before, path) - top) if before else 0, before_sizes)
        for depth in range(top + len(open_nodes), len(sizes)):
            parents.append(open_nodes[-1] if open_nodes else -1)
            open_nodes.append(len(nodes))
            nodes.append([row["conv_id"], 0, 0, 0, 0, NO_MEMBERS, depth + 1])
        if open_nodes:
            own = nodes[open_nodes[-1]]
            own[0], own[1], own[5] = min(own[0], row["conv_id"]), row["copies"], row["ends_sha256"]
        before, before_sizes = path, sizes
    close(0, before_sizes)
    for (conv, n, children, leaves, saved, ends, depth), parent in zip(nodes, parents):
        yield conv, depth, nodes[parent][0] if parent >= 0 else heads[-1]["conv_id"], n, children, leaves, saved, ends

    # A container lies behind one next turn, so it has one topmost node, or none if its only path ends at the head:
    # then the head is a leaf if it has no other members.
    children, leaves, saved = (1, nodes[0][3], nodes[0][4]) if nodes else (0, int(heads[-1]["n"] == rows[0]["copies"]), 0)
    chain = len(heads) - 1
    for depth in range(top, -1, -1):
        while chain and heads[chain - 1]["depth"] >= depth:
            chain -= 1
        if depth >= owns and depth:
            saved += (heads[chain]["n"] - 1) * sizes[depth - 1]
        above = chain - 1 if chain and heads[chain - 1]["depth"] == depth - 1 else chain
        ends = rows[0]["ends_sha256"] if depth == top and not nodes else None
        yield heads[chain]["conv_id"], depth, heads[above]["conv_id"] if depth else None, heads[chain]["n"], children, leaves, saved, ends
        children = int(depth >= owns)


def _nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sweep the containers of a task, whose paths arrive side by side."""
    names = [field.split()[0] for field in NODE.split(", ")]
    types = [pa.string() if name == "ends_sha256" else pa.int64() for name in names]

    def swept(rows: list[dict]) -> pa.RecordBatch:
        found = [node for _, own in groupby(rows, itemgetter("container")) for node in _sweep(list(own))]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            # Whole containers are handed on together, as soon as they hold enough.
            if len(held) >= 1000 and row["container"] != held[-1]["container"]:
                yield swept(held)
                held = []
            held.append(row)
    if held:
        yield swept(held)


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None, capacity: int = 50_000) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``), one row per node.

    A node at depth ``d`` stands for the first ``d`` turns (role and text) of its members; the root has none.
    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the node one turn shorter (null for the root),
    ``n_convs`` the members, ``n_children`` and ``n_leaves`` the nodes one turn longer and the childless nodes
    from here on. ``saved_tokens`` is what sharing saves: for each node from here on, the bytes of its last text
    times its members but one. ``ends_sha256`` is the digest of the identifiers that end here, ascending.

    Turns are taken in the order of ``turn``, null first; turns with equal numbers in the order of a digest. Null
    roles and texts count as empty, rows without a ``conv_id`` are left out. ``conversations`` may name more
    conversations (``conv_id``), which end at the root if they have no turns. Without conversations there are no
    nodes. A container is burst beyond ``capacity`` turns, or a thousandth of all turns if that is more. One
    conversation is one row of 24 bytes a turn.
    """
    scratch_root(turns.sparkSession)
    placed = _burst(conversation_paths(turns, conversations).checkpoint(), capacity)
    swept = placed.repartition("container").sortWithinPartitions("container").select(
        "container", "path", "sizes", "copies", "conv_id", "ends_sha256", "heads", "owns"
    ).mapInArrow(_nodes, NODE)
    # Only heads come in several parts: (depth, conv_id) names a node, as a conversation passes each depth once.
    parts = swept.groupBy("depth", "conv_id").agg(
        F.first("parent_conv_id").alias("parent_conv_id"), F.first("n_convs").alias("n_convs"), F.sum("n_children").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"), F.max("ends_sha256").alias("ends_sha256"),
    )
    return parts.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(NO_MEMBERS)).alias("ends_sha256"),
    )
