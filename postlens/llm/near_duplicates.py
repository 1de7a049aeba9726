"""Near duplicates: an exact Jaccard join on word shingles that makes use of how sets relate.

1. Every text becomes a set of shingle fingerprints. Texts with equal sets are one set from here on.
2. Shingles get one global order, rare ones first, from counts over the whole corpus. Sets that are similar
   enough must share some of their first few shingles, so an index of these finds every possible partner.
3. Index lists are cut by set length, and parts that hold no possible partners are skipped, as are sets that
   are left in too few lists: one rare shingle in common is chance, a partner shares several. What is left
   of a list names its smallest set as pivot, and sets that share a pivot meet in one group. A pair that
   shares a list shares its pivot, so none is missed, and a pair with many common shingles meets a few times
   at most.
4. Before any text travels, small parity bitmaps of the sets rule out most chance meetings: where two bitmaps
   differ in more bits than partners may differ in shingles, the sets are no partners.
5. In a group, sets are described by how they differ from the pivot. The overlap of two sets follows from
   the pivot's own overlaps and the few shingles in which both differ from it. The group is sorted by size
   and cut into blocks; blocks whose positions rule out the needed overlap are skipped.
6. Groups report which sets hang together, not every pair, and connected components join their reports.

A group too large for one task is dealt out as pairs of parts, so every two of its sets still meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.counters import chunks, total
from postlens.llm.words import shingle_sets
from postlens.operators.clusters import connected_components
from postlens.session import scratch_dir

#: Counters of the corpus-wide shingle counts. More of them tell frequent and rare shingles apart in larger corpora.
COUNTERS = 1 << 20
#: Sets, and shingles in them, that one task compares with each other.
PART_SETS, PART_SHINGLES = 1500, 1_500_000
BLOCK = 256
CLASS_BIT = 56
#: Index lists that partners share at least, where their sets are large enough.
SHARED_LISTS = 4


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for batch in batches:
        yield batch, list(shingle_sets(batch.column("text").to_pylist(), size))


def _key(items: np.ndarray, percent: int) -> int:
    """Fingerprint of a set, led by its length class: partners are in the same class or one beside it."""
    width = 1.001 * max(100 / percent, 1.15)
    length = min(126, int(np.log(max(1, len(items))) / np.log(width)))
    return length << CLASS_BIT | int((items * np.uint64(0x9FB21C651E98DF25) ^ (items >> np.uint64(29))).sum()) >> (64 - CLASS_BIT)


def _check(items: np.ndarray) -> np.int64:
    return np.bitwise_xor.reduce(items * np.uint64(0xD6E8FEB86659FD93), initial=np.uint64(0)).astype(np.int64)


def parity_bits(items: np.ndarray) -> bytes:
    """A bit for each slot that holds an odd number of the set's shingles, with about as many slots as shingles."""
    slots = max(64, 1 << (len(items) - 1).bit_length())
    held = np.bincount((items & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
    return np.packbits((held & 1).astype(np.uint8)).tobytes()


def possible_partners(sizes: list[int], bits: list[bytes], percent: int) -> np.ndarray:
    """Which sets may have a partner among the others. Every shingle that two sets don't share flips one bit at most."""
    n, width = np.array(sizes), min(map(len, bits)) // 8
    # Longer bitmaps are folded: slots that fall together add up their parities.
    grid = np.stack([np.bitwise_xor.reduce(np.frombuffer(b, np.uint64).reshape(-1, width), axis=0) for b in bits])
    found = np.zeros(len(n), bool)
    for k in range(len(n)):
        if not found[k]:
            apart = np.bitwise_count(grid ^ grid[k]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * apart <= (100 - percent) * (n + n[k])
            if near.sum() > 1:
                found |= near
    return found


def _describe(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One pass over all texts: ``id, n, a, b, bits`` for each, and the pass's shingle counts in chunks."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, ids = np.zeros(COUNTERS, np.int64), None
        for batch, sets in _sets(batches, size):
            ids = batch.column("id")
            if sets:
                counts += np.bincount((np.concatenate(sets) & np.uint64(COUNTERS - 1)).astype(np.int64), minlength=COUNTERS)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array([_key(s, percent) for s in sets], pa.int64()),
                 pa.array([_check(s) for s in sets], pa.int64()), pa.array([parity_bits(s) for s in sets], pa.binary()),
                 pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())],
                names=["id", "n", "a", "b", "bits", "chunk", "counts"])
        if ids is not None:
            chunk, part = chunks(counts)
            none = pa.nulls(len(chunk), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.nulls(len(chunk), ids.type), none, none, none, pa.nulls(len(chunk), pa.binary()), chunk, part],
                names=["id", "n", "a", "b", "bits", "chunk", "counts"])

    schema = T.StructType([docs.schema["id"], *[T.StructField(c, T.LongType()) for c in "nab"], T.StructField("bits", T.BinaryType()), T.StructField("chunk", T.IntegerType()), T.StructField("counts", T.BinaryType())])
    schema["id"].nullable = True
    return docs.mapInArrow(describe, schema)


def _index(docs: DataFrame, counts: np.ndarray, size: int, percent: int) -> DataFrame:
    """``shingle, a, need``: the first shingles of every set in the global order, and how many a partner shares of them."""
    rank = np.minimum(counts, (1 << 20) - 1).astype(np.uint64) << np.uint64(43)
    shared = docs.sparkSession.sparkContext.broadcast(rank)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, sets in _sets(batches, size):
            firsts, keys, needs = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int8)]
            for s in sets:
                if len(s):
                    ordered = shared.value[(s & np.uint64(COUNTERS - 1)).astype(np.int64)] | (s >> np.uint64(21))
                    common = -(-percent * len(s) // 100)
                    most = len(s) - common + min(SHARED_LISTS, common)
                    firsts.append(np.partition(ordered, most - 1)[:most])
                    keys.append(np.full(most, _key(s, percent)))
                    # The smallest possible partner may itself be too small to share as many.
                    needs.append(np.full(most, min(SHARED_LISTS, -(-percent * common // 100)), np.int8))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(firsts).astype(np.int64)), pa.array(np.concatenate(keys)), pa.array(np.concatenate(needs))], names=["shingle", "a", "need"])

    return docs.mapInArrow(index, "shingle long, a long, need byte")


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of the first set that links lead to, comparing every two sets."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(s) for s in sets])[order]
    m = len(sets)
    every, code = np.unique(np.concatenate([sets[k] for k in order]), return_inverse=True)
    owner = np.repeat(np.arange(m), sizes)
    pivot = sets[order[m // 2]]
    in_pivot = np.zeros(len(every), bool)
    in_pivot[np.searchsorted(every, pivot)] = True
    held = np.bincount(code, minlength=len(every))
    # Only shingles in which at least two sets differ from the pivot can change the overlap of a pair.
    differs = np.where(in_pivot, m - held, held)
    missing = len(pivot) - np.bincount(owner[in_pivot[code]], minlength=m)
    common = np.zeros((m, m), np.float32)
    columns = np.flatnonzero(differs > 1)
    place = np.full(len(every), -1)
    lowest = np.array([-(-percent * n // 100) for n in sizes])
    for k in range(0, len(columns), 4096):
        some = columns[k : k + 4096]
        place[:] = -1
        place[some] = np.arange(len(some))
        mine = place[code] >= 0
        grid = np.zeros((m, len(some)), np.float32)
        grid[:, in_pivot[some]] = 1
        rows, cols = owner[mine], place[code[mine]]
        grid[rows, cols] = np.where(in_pivot[some][cols], 0, 1)
        for top in range(0, m, BLOCK):
            # Sets behind this position are too large for any set of the block.
            last = np.searchsorted(lowest, sizes[min(top + BLOCK, m) - 1], "right")
            common[top : top + BLOCK, top:last] += grid[top : top + BLOCK] @ grid[top:last].T
    first = np.arange(m)
    linked = np.zeros((m, m), bool)
    for top in range(0, m, BLOCK):
        last = np.searchsorted(lowest, sizes[min(top + BLOCK, m) - 1], "right")
        block = slice(top, min(top + BLOCK, m))
        overlap = len(pivot) - missing[block, None] - missing[None, top:last] + common[block, top:last].astype(np.int64)
        linked[block, top:last] = 100 * overlap >= percent * (sizes[block, None] + sizes[None, top:last] - overlap)
    linked |= linked.T
    seen = np.zeros(m, bool)
    for k in range(m):
        if seen[k]:
            continue
        reached = np.zeros(m, bool)
        reached[k] = True
        frontier = reached
        while frontier.any():
            frontier = linked[frontier].any(axis=0) & ~reached
            reached |= frontier
        seen |= reached
        first[reached] = k
    out = np.empty(m, int)
    out[order] = order[first]
    return out


def _links(rows: DataFrame, size: int, percent: int) -> DataFrame:
    """``src, dst`` for sets of one group that hang together, as a star per component."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, ids, sets = None, [], []

        def close(kind: pa.DataType) -> Iterator[pa.RecordBatch]:
            if len(sets) < 2:
                return
            if len(sets) == 2:
                x, y = sets
                common = len(np.intersect1d(x, y, assume_unique=True)) if 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) else 0
                first = [0, 0 if 100 * common >= percent * (len(x) + len(y) - common) else 1]
            else:
                first = linked_groups(sets, percent)
            pairs = [(ids[f], ids[k]) for k, f in enumerate(first) if f != k]
            if pairs:
                yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], kind) for k in (0, 1)], names=["src", "dst"])

        kind = pa.null()
        for batch, own in _sets(batches, size):
            kind = batch.column("id").type
            for *key, one, a, items in zip(*[batch.column(c).to_pylist() for c in ("pivot", "i", "j", "id", "a")], own):
                if key != group:
                    yield from close(kind)
                    group, ids, sets = key, [], []
                # A repeated identifier brings its other texts along.
                if _key(items, percent) == a:
                    ids.append(one)
                    sets.append(items)
        yield from close(kind)

    keys = ["pivot", "i", "j"]
    kind = rows.schema["id"].dataType
    schema = T.StructType([T.StructField("src", kind), T.StructField("dst", kind)])
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(link, schema)


#: Keys, of nine bytes each, that may be sent to every task.
BROADCAST_KEYS = 1_000_000


def _lists(kept: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Index rows by list and length class, and the classes of each list in which possible partners meet."""
    length = F.shiftright("a", CLASS_BIT)
    # A set waits in the part of its own length class and looks into the next one.
    parts = kept.select("*", F.explode(F.array(length, length + 1)).alias("part"))
    lists = parts.groupBy("shingle", "part").agg(F.min("a").alias("least"), F.max("a").alias("most"))
    return parts, lists.where((F.col("least") != F.col("most")) & (F.shiftright("most", CLASS_BIT) == F.col("part")))


def _meetings(index: DataFrame) -> DataFrame:
    """``a, pivot``: in which groups each set meets its possible partners."""
    # The index is the largest table here, so it is shuffled only once.
    alike = Window.partitionBy("shingle")
    shared = index.select("*", F.min("a").over(alike).alias("least"), F.max("a").over(alike).alias("most")).where("least != most")
    kept = shared.select("shingle", "a", "need").distinct().checkpoint()
    for _ in range(2):
        parts, useful = _lists(kept)
        left = parts.join(useful.select("shingle", "part"), ["shingle", "part"]).select("shingle", "a", "need").distinct()
        enough = left.groupBy("a").agg(F.count("*").alias("n"), F.max("need").alias("least_n")).where("n >= least_n")
        kept = left.join(enough.select("a"), "a", "left_semi").checkpoint()
    parts, useful = _lists(kept)
    return parts.join(useful, ["shingle", "part"]).select("a", F.xxhash64("least", "part").alias("pivot")).distinct()


def _parts(members: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, pivot, parts``: into how many parts each group is dealt. Only large groups need more than one."""
    load = members.join(sets, "a").groupBy("pivot").agg(
        F.greatest(F.ceil(F.count("*") / PART_SETS), F.ceil(F.sum("n") / PART_SHINGLES)).cast("int").alias("parts")
    )
    return members.join(load.where("parts > 1"), "pivot", "left").select("a", "pivot", F.coalesce("parts", F.lit(1)).alias("parts"))


def _dealt(rows: DataFrame) -> DataFrame:
    """Repeat each set for all pairs ``i, j`` of parts that its own part belongs to."""
    own = F.pmod(F.xxhash64("a"), F.col("parts")).cast("int").alias("own")
    spread = rows.select("*", own, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("with"))
    return spread.select("*", F.least("own", "with").alias("i"), F.greatest("own", "with").alias("j")).drop("own", "with", "parts")


def _promising(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """``a, pivot`` of those members whose bitmaps leave a partner possible in their group."""

    def batch_of(kept: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([k[c] for k in kept], pa.int64()) for c in (0, 1)], names=["a", "pivot"])

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(*[b.column(c).to_pylist() for c in ("pivot", "i", "j", "a", "n", "bits")]))
        kept = []
        for (pivot, *_), group in groupby(rows, itemgetter(0, 1, 2)):
            _, _, _, a, n, bits = zip(*group)
            kept += [(one, pivot) for one, possible in zip(a, possible_partners(n, bits, percent)) if possible]
            if len(kept) >= 10_000:
                yield batch_of(kept)
                kept = []
        yield batch_of(kept)

    keys = ["pivot", "i", "j"]
    rows = _dealt(_parts(members, sets).join(sets.select("a", "n", "bits"), "a"))
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(promising, "a long, pivot long").distinct()


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """``<id_col>, n_shingles, component_id`` for every document.

    Words are cut at ASCII white space after folding A-Z. Two documents link when their distinct shingles
    have a Jaccard similarity of at least ``percent`` in a hundred; ``component_id`` is the smallest identifier
    that links lead to. A text of fewer words than a shingle has one shingle, all of it. Null, empty and
    blank texts have none and stay alone. Rows that repeat an identifier each carry their own text's answer;
    give identifiers that are not null.
    """
    spark = docs.sparkSession
    index_path = scratch_dir(spark, "shingle_index")
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    described = _describe(texts, shingle_words, percent).checkpoint()
    rows = described.where("chunk IS NULL").drop("chunk", "counts")
    sets = rows.where("n > 0").groupBy("a", "b", "n").agg(F.min("id").alias("set_id"), F.first("bits").alias("bits"))
    counts = total(described.where("chunk IS NOT NULL"), COUNTERS)
    # Read twice, and the texts need to be cut into shingles only once for it.
    _index(texts, counts, shingle_words, percent).write.parquet(index_path)
    meetings = _meetings(spark.read.parquet(index_path)).checkpoint()
    members = _promising(meetings, sets, percent).checkpoint()
    meets = _parts(members, sets).groupBy("a").agg(F.collect_list(F.struct("pivot", "parts")).alias("meets"))
    wanted = sets.join(meets, "a").select(F.col("set_id").alias("id"), "a", "meets")
    spread = _dealt(texts.join(wanted, "id").select("id", "text", "a", F.inline("meets")))
    edges = _links(spread, shingle_words, percent).distinct().checkpoint()
    nodes = edges.select(F.col("src").alias("node")).union(edges.select("dst")).distinct()
    labels = connected_components(nodes, edges, jumps=2)
    joined = sets.join(labels, F.col("set_id") == F.col("node"), "left").select("a", "b", "n", F.coalesce("label", "set_id").alias("component"))
    return rows.join(joined, ["a", "b", "n"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest identifier; all columns as they were.

    Rows are judged one by one, also where several share an identifier or have none. Rows without words all stay.
    """
    key = F.xxhash64(id_col, text_col)
    groups = near_duplicate_groups(docs.select(key.alias("key"), F.col(text_col).alias("text")), "key", "text", **options)
    members = groups.where("n_shingles > 0").groupBy("component_id", "key").agg(F.count("*").alias("n")).checkpoint()
    named = members.join(docs.select(key.alias("key"), F.col(id_col).alias("id")).distinct(), "key")
    first = named.groupBy("component_id").agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "key")).alias("first"))
    judged = members.join(first.select("component_id", F.col("first.key").alias("first")), "component_id")
    stays = F.col("key") == F.col("first")
    # Equal rows share a key. Where one of them stays, the others still have to go.
    judged = judged.where(~stays | (F.col("n") > 1)).select(F.col("key").alias("judged_key"), stays.alias("one_stays")).checkpoint()
    # While the keys that go are few enough for every task, whole documents need not be shuffled to find them.
    listed = F.broadcast(judged) if judged.count() <= BROADCAST_KEYS else judged
    rest = docs.join(listed, key == F.col("judged_key"), "left_anti")
    repeated = judged.where("one_stays")
    if repeated.isEmpty():
        return rest
    return rest.unionByName(docs.join(repeated, key == F.col("judged_key"), "left_semi").dropDuplicates([id_col, text_col]))
