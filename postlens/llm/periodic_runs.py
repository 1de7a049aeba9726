"""Stretches of text in which the same words come round again and again.

Squares are caught online, by the size of their period. The words of a text come in order; whenever a block
of ``2^k`` words is complete, a catcher for it starts. While the next block is appended, each new word asks
whether the words from there on repeat the catcher's block. An answer "yes" at a distance ``q`` gives a square
with period ``q``, which suffix comparisons then extend to both sides, to the whole run. All catchers of one
size advance together, so numpy does the work of many words in one step.

A run of three periods holds, before its last period, at least ``2q`` words that repeat ``q`` words later, and
so a whole aligned block of at most ``q`` words: none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.llm.words import mix

#: Words that are searched together, unless one text alone has more.
TOGETHER = 1 << 18

def _catches(prints: np.ndarray, size: int, smallest: bool) -> Iterator[tuple[int, int]]:
    """``place, distance`` of the blocks of ``size`` words that recur ``size`` to ``2 * size - 1`` words further on.

    The ``smallest`` catchers also take the distances below their size. Of adjoining blocks that recur at the
    same distance only the first is given, as they belong to the same stretch.
    """
    appended = np.pad(prints, (0, -len(prints) % size)).reshape(-1, size)
    for shift in (0, size) if smallest else (size,):
        suffixes = appended[1:] if shift else appended
        hit = suffixes == appended[: len(suffixes), :1]
        if not shift:
            hit[:, 0] = False
        hit[1:] &= ~hit[:-1]
        block, step = np.nonzero(hit)
        yield from zip((block * size).tolist(), (step + shift).tolist())


def _agreeing(one: np.ndarray, other: np.ndarray) -> int:
    """How many leading values two views of equal length share, read in growing pieces."""
    done, piece = 0, 64
    while done < len(one):
        same = one[done : done + piece] == other[done : done + piece]
        if not same.all():
            return done + int(same.argmin())
        done, piece = done + len(same), 2 * piece
    return done


def find_runs(words: np.ndarray, min_words: int, min_periods: int) -> list[tuple[int, int, int]]:
    """``start, length, period`` of every run in ``words`` (whole numbers), by start and period."""
    size = 1
    while 6 * size <= min_words + 1:
        size *= 2
    smallest, found = size, {}
    # The run last found at each word: it explains what recurs at multiples of its period.
    run_end, run_period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    prints, covered = mix(words.astype(np.uint64)), 1
    while min_periods * size <= len(words) or size == smallest:
        while covered < size:
            prints = mix(prints[:-covered] * np.uint64(0x9E3779B97F4A7C15) + prints[covered:])
            covered *= 2
        for place, period in _catches(prints, size, size == smallest):
            if run_end[place] >= place + period + size and period % run_period[place] == 0:
                continue
            ahead = _agreeing(words[place : len(words) - period], words[place + period :])
            behind = _agreeing(words[:place][::-1], words[period : place + period][::-1])
            start, end = place - behind, place + ahead + period
            if end - start >= max(min_words, min_periods * period):
                found[start, end] = min(period, found.get((start, end), period))
                run_end[start:end], run_period[start:end] = end, found[start, end]
        size *= 2
    return sorted((start, end - start, period) for (start, end), period in found.items())


def _search(texts: list[list[bytes]], min_words: int, min_periods: int) -> Iterator[tuple[list[dict], bytes]]:
    """Runs and remaining text of each text, given as words. All are searched as one row of words, with a word of its own after each text."""
    names: dict[bytes | int, int] = {}
    row = np.fromiter((names.setdefault(w, len(names)) for k, words in enumerate(texts) for w in (*words, k)), np.int64)
    runs, at, first = find_runs(row, min_words, min_periods), 0, 0
    for words in texts:
        own, dropped = [], np.zeros(len(words), bool)
        while at < len(runs) and runs[at][0] < first + len(words):
            start, length, period = runs[at][0] - first, *runs[at][1:]
            own.append({"start": start, "length": length, "period": period})
            dropped[start + period : start + length] = True
            at += 1
        yield own, b" ".join(words if not own else [words[k] for k in np.flatnonzero(~dropped)])
        first += len(words) + 1


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 24, min_periods: int = 3) -> DataFrame:
    """Every row's periodic runs and what remains without their repetitions: ``<id_col>, n_words, runs, collapsed``.

    Words lie between ASCII white space and are compared as they are. A run is a stretch with smallest period
    ``q`` (words ``q`` apart are equal) that no neighbouring word continues, of at least ``min_words`` words and
    ``min_periods`` periods (3 or more). ``runs`` lists ``start`` (word number from 0), ``length`` and ``period``
    by start and period. ``collapsed`` holds, joined by one space, the words that no run contains after its first
    period. A null text counts as empty: no words, no runs, an empty rest. Rows are answered one by one, so
    identifiers may be null or repeat, and an empty table gives none.
    """
    if min_periods < 3 or min_words < 3:
        raise ValueError("runs of fewer than three periods or three words are not searched")
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")]))
    schema = T.StructType([
        rows.schema["id"], T.StructField("n_words", T.LongType()), T.StructField("runs", found), T.StructField("collapsed", T.StringType())
    ])
    arrow_runs = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, first, held = [], 0, 0
            for k, text in enumerate(batch.column("text").cast(pa.binary())):
                texts.append(text.as_py().split())
                held += len(texts[-1])
                if held >= TOGETHER or k == batch.num_rows - 1:
                    runs, rests = zip(*_search(texts, min_words, min_periods))
                    yield pa.RecordBatch.from_arrays([
                        batch.column("id").slice(first, len(texts)), pa.array(map(len, texts), pa.int64()),
                        pa.array(runs, arrow_runs), pa.array(rests, pa.binary()).cast(pa.string()),
                    ], names=schema.names)
                    texts, first, held = [], k + 1, 0

    return rows.mapInArrow(search, schema).withColumnRenamed("id", id_col)


def run_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row the number of runs, the run with most periods, and digests of all runs and of the collapsed text.

    ``start, length, period, exponent_milli`` describe the run of greatest length by period (the first one of
    several, the smallest period of those that start together); they are null where there is no run.
    """
    # Up to 2^26 words the quotients of two runs are equal as doubles only if they are equal.
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length")
    )))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    rows = collapse_runs(docs, id_col, text_col).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
    return rows.select(
        id_col, "n_runs", (-F.col("best.start")).alias("start"), "best.length", (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256",
    )
