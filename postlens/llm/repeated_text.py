"""Remove long strings that occur more than once anywhere in a corpus, to the byte.

1. Each window of ``length`` bytes picks an anchor: the 32-byte gram in it with the smallest fingerprint. Equal
   windows pick equal anchors, so only anchors that occur again can mark repeated windows. Neighbouring
   windows mostly share their anchor and travel together as one stretch.
2. Stretches that are equal as a whole are repeated as a whole; one pass over their fingerprints settles these.
3. Where stretches share an anchor but differ, the bytes decide. They are cut into pieces of a few windows
   that have most of their bytes in common; pieces that agree in these meet in one task, which sorts their suffixes
   (``suffix_array``). Equal windows are neighbours in that order, and a full comparison confirms them. What all
   pieces of a group share is compared once and sorted as a short mark.
4. Every document loses the union of its repeated windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.suffix_array import suffix_array
from postlens.llm.words import mix
from postlens.session import scratch_dir, scratch_root

GRAM, PIECE = 32, 64
#: Bytes whose suffixes are sorted together, unless one group alone has more.
SORTED_BYTES = 1 << 17
#: Bytes of a mark: enough for four to the power of eleven different ones.
MARK = 12
#: Windows of a text whose anchors are searched together; longer texts take several turns.
TOGETHER = 1 << 22
#: A gram is common if its anchors make up more than one in ``SHARE`` of all, so fewer than ``SHARE`` grams are.
SHARE = 1000


def as_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _digest(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "little", signed=True)


def gram_prints(data: np.ndarray) -> np.ndarray:
    """Fingerprint of the 32-byte gram at every place, by doubling: 2 bytes, 4, 8, 16, 32."""
    prints, size, factor = mix(data.astype(np.uint64) + np.uint64(1)), 1, 0x9E3779B97F4A7C15
    while size < GRAM:
        prints = prints[:-size] * np.uint64(factor) + prints[size:]
        size, factor = 2 * size, factor * factor % (1 << 64)
    return mix(prints)


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``gram, anchor, first, last``: for each anchor its fingerprint, its place, and the starts of the windows that pick it."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4
    if len(data) - length >= TOGETHER:
        turns = range(0, len(data) - length + 1, TOGETHER)
        gram, *places = zip(*[anchors(data[t : t + TOGETHER + length - 1], length) for t in turns])
        return np.concatenate(gram), *[np.concatenate([p + t for p, t in zip(column, turns)]) for column in places]
    prints = gram_prints(np.frombuffer(data, np.uint8))
    low = np.uint64((1 << (TOGETHER + length).bit_length()) - 1)
    # The place in the low bits makes the minimum tell where it lies, and the leftmost of equal grams win.
    least, span, size = (prints & ~low) | np.arange(len(prints), dtype=np.uint64), length - GRAM + 1, 1
    while 2 * size <= span:
        least, size = np.minimum(least[:-size], least[size:]), 2 * size
    least = np.minimum(least[: len(data) - length + 1], least[span - size :])
    place = (least & low).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    last = np.concatenate([first[1:], [len(place)]]) - 1
    return prints[place[first]].astype(np.int64), place[first], first, last


def _stretches(texts: DataFrame, length: int) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns, rows, prints = [[np.zeros(0, np.int64)] for _ in range(4)], [], []
            for k, text in enumerate(batch.column("text").to_pylist()):
                data = as_bytes(text)
                found = anchors(data, length)
                for column, values in zip(columns, found):
                    column.append(values)
                rows.append(np.full(len(found[0]), k))
                prints += [_digest(data[first : last + length]) for first, last in zip(found[2].tolist(), found[3].tolist())]
            own = pa.array(np.concatenate([np.zeros(0, int), *rows]))
            gram, anchor, first, last = (np.concatenate(c) for c in columns)
            # Places travel as one number: this is by far the largest table that is shuffled.
            places = anchor << 32 | (anchor - first) << 16 | (last - first)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(own), pa.array(gram), pa.array(prints, pa.int64()), pa.array(places)], names=["key", "gram", "stretch", "places"])

    return texts.select("key", "text").mapInArrow(find, "key long, gram long, stretch long, places long")


def _of_repeated_grams(stretches: DataFrame) -> DataFrame:
    """The stretches whose anchor occurs again; ``differ`` tells whether all stretches of the anchor are equal."""
    grams = stretches.groupBy("gram").agg(F.min("stretch").alias("least"), F.max("stretch").alias("most"), F.count("*").alias("n")).where("n > 1")
    grams = grams.select("gram", (F.col("least") != F.col("most")).alias("differ"), "n").checkpoint()
    common = F.col("n") > stretches.count() / SHARE
    # The few common grams go to all tasks, so that none of them crowds one.
    often = F.broadcast(grams.where(common).drop("n"))
    seldom = stretches.join(often, "gram", "left_anti").join(grams.where(~common).drop("n"), "gram")
    return stretches.join(often, "gram").unionByName(seldom)


def _places(column: str = "places") -> list[Column]:
    anchor = F.shiftright(column, 32)
    first = anchor - F.shiftright(column, 16).bitwiseAND(0xFFFF)
    return [anchor.cast("int").alias("anchor"), first.cast("int").alias("first"), (first + F.col(column).bitwiseAND(0xFFFF)).cast("int").alias("last")]


def _pieces(rows: DataFrame, length: int) -> DataFrame:
    """Cut stretches into pieces of up to 64 windows, and key each by the bytes that all its windows share."""

    size = min(PIECE, length // 3)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
                data = as_bytes(text)
                for w in wanted:
                    # Pieces are counted from the anchor, so that equal windows fall into equal pieces.
                    for piece in range((w["anchor"] - w["last"]) // size, (w["anchor"] - w["first"]) // size + 1):
                        right = w["anchor"] - piece * size
                        start, end = max(w["first"], right - size + 1), min(w["last"], right)
                        core = data[right : right - size + 1 + length]
                        out.append((_digest(core), w["gram"], w["stretch"], start - w["first"], right - start, data[start : end + length]))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in out], kind) for k, kind in enumerate(
                (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary()))], names=["core", "gram", "stretch", "offset", "core_at", "bytes"])

    return rows.mapInArrow(cut, "core long, gram long, stretch long, offset int, core_at int, bytes binary")


def shortened(pieces: list[tuple[bytes, int]], core: int) -> list[bytes]:
    """Pieces with a short mark in place of the ``core`` bytes from the given place on, one mark for each different core.

    All windows of a piece hold its core whole, and equal windows hold it in the same place, so equal windows stay
    equal and others differ. Marks are made of bytes that UTF-8 never has.
    """
    marks: dict[bytes, bytes] = {}
    short = []
    for data, at in pieces:
        if (mark := marks.get(own := data[at : at + core])) is None:
            number = len(marks)
            mark = marks[own] = bytes([0xFF, *(0xF8 + (number >> 2 * k & 3) for k in range(MARK - 1))])
        short.append(data[:at] + mark + data[at + core :])
    return short


def repeated_starts(pieces: list[bytes], length: int) -> list[list[int]]:
    """For each piece the starts of its windows that also start elsewhere in these pieces."""
    data = b"".join(pieces)
    order = np.array(suffix_array(data))
    ends = np.cumsum([len(p) for p in pieces])
    owner = np.searchsorted(ends, order, "right")
    order, owner = order[keep := order + length <= ends[owner]], owner[keep]
    # Equal windows are neighbours now; the last eight bytes tell most others apart.
    eights = np.lib.stride_tricks.sliding_window_view(np.frombuffer(data, np.uint8), 8).copy().view(np.uint64)[:, 0]
    same = np.arange(len(order) - 1)
    for k in [length - 8, *range(0, length - 8, 8)]:
        same = same[eights[order[same] + k] == eights[order[same + 1] + k]]
    found: list[list[int]] = [[] for _ in pieces]
    for k in np.union1d(same, same + 1).tolist():
        found[owner[k]].append(int(order[k] - ends[owner[k]]) + len(pieces[owner[k]]))
    return found


def _settle(pieces: DataFrame, length: int) -> DataFrame:
    """``gram, stretch, starts``: repeated windows of the stretches that differ from others of their anchor."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        core, group, ready, size, out = None, {}, [], 0, []
        inner = length - min(PIECE, length // 3) + 1

        def flush() -> pa.RecordBatch:
            rows, out[:] = [*out], []
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(
                (pa.int64(), pa.int64(), pa.list_(pa.int32())))], names=["gram", "stretch", "starts"])

        def settle_ready() -> None:
            pieces = shortened([(data, at) for data, (at, _) in ready], inner)
            for (_, (_, owners)), starts in zip(ready, repeated_starts(pieces, length - inner + MARK) if ready else []):
                if starts and len(owners) == 1:
                    out.append((*owners[0][:2], [owners[0][2] + s for s in starts]))
            ready.clear()

        def close() -> int:
            # A piece that several stretches have is repeated as a whole, and still has to meet the others.
            for data, (_, owners) in group.items():
                if len(owners) > 1:
                    out.extend((gram, stretch, list(range(offset, offset + len(data) - length + 1))) for gram, stretch, offset in owners)
            if len(group) < 2:
                return 0
            ready.extend(group.items())
            return sum(map(len, group))

        for batch in batches:
            for key, gram, stretch, offset, at, data in zip(*[batch.column(c).to_pylist() for c in ("core", "gram", "stretch", "offset", "core_at", "bytes")]):
                if key != core:
                    size += close()
                    core, group = key, {}
                    if size >= SORTED_BYTES:
                        settle_ready()
                        size = 0
                group.setdefault(data, (at, []))[1].append((gram, stretch, offset))
            yield flush()
        close()
        settle_ready()
        yield flush()

    return pieces.repartition("core").sortWithinPartitions("core").mapInArrow(settle, "gram long, stretch long, starts array<int>")


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """``<id_col>, n_bytes, spans, kept`` for every document: what is removed, and the bytes that stay.

    A byte goes if a string of ``length`` bytes that covers it also starts anywhere else, in another document or in
    the same one; strings are judged on the texts as given. ``spans`` holds the removed runs as ``start, end`` in
    bytes. ``kept`` is binary, as a cut can fall inside a character. Null counts as empty; texts shorter than
    ``length`` stay whole. Repeated rows are repeated texts, also under one identifier.
    """
    spark = docs.sparkSession
    scratch_root(spark)

    def stored(rows: DataFrame, name: str) -> DataFrame:
        path = scratch_dir(spark, f"repeated_text/{name}")
        rows.write.parquet(path)
        return spark.read.parquet(path)

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).select("id", F.xxhash64("id", "text").alias("key"), "text")
    stretches = stored(_stretches(texts, length), "stretches")
    shared = stored(_of_repeated_grams(stretches), "shared")
    one = F.min(F.struct("key", "places")).alias("one")
    distinct = stored(shared.groupBy("gram", "stretch").agg(one, F.count("*").alias("n"), F.first("differ").alias("differ")), "distinct")
    wanted = distinct.where("differ").select("gram", "stretch", "one.*").groupBy("key").agg(
        F.collect_list(F.struct("gram", "stretch", *_places())).alias("wanted"))
    # With the same columns as in the last join, whole texts are shuffled once for both.
    sources = texts.join(wanted, "key").select("id", "text", "wanted")
    settled = _settle(_pieces(sources, length), length).groupBy("gram", "stretch").agg(F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts"))
    whole = distinct.where("n > 1").select("gram", "stretch", F.lit(None).cast("array<int>").alias("starts"))
    partly = settled.join(whole, ["gram", "stretch"], "left_anti")
    ranges = shared.join(whole.unionByName(partly), ["gram", "stretch"]).groupBy("key").agg(
        F.collect_list(F.struct(*_places(), "starts")).alias("ranges"))

    def remove(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, ranges in zip(texts, found):
            data = as_bytes(text)
            edges = np.zeros(len(data) + 1, np.int64)
            for r in ranges if ranges is not None else []:
                if r["starts"] is None:
                    edges[r["first"]] += 1
                    edges[r["last"] + length] -= 1
                else:
                    starts = r["first"] + np.asarray(r["starts"], int)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + length, -1)
            gone = np.cumsum(edges[:-1]) > 0
            turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            spans = [{"start": int(s), "end": int(e)} for s, e in zip(turns[::2], turns[1::2])]
            rows.append((len(data), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
        return pd.DataFrame(rows, columns=["n_bytes", "spans", "kept"])

    joined = texts.join(ranges, "key", "left")
    result = F.pandas_udf(remove, "n_bytes long, spans array<struct<start:int,end:int>>, kept binary")("text", "ranges")
    return joined.select("id", result.alias("r")).select(F.col("id").alias(id_col), "r.*")
