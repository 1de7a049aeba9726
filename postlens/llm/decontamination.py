"""Benchmark decontamination: find test passages in documents with Wu-Manber multi-pattern search.

A test item is cut into windows of consecutive words (a shorter item is one window). The search moves a
window over the document's words. The last two words under it look up how far it may jump without missing
any test window; only where that distance is zero does the bucket of windows ending in these two words
give candidates, narrowed by their first word, and a word-by-word comparison confirms them.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.words import alphanumeric_words
from postlens.session import scratch_root

WINDOW_WORDS = 10
#: Words of test items that one search holds in memory; a larger benchmark is searched in several passes.
PASS_WORDS = 2_000_000
HITS = "n_words long, starts array<int>, ends array<int>, items array<string>"


class WindowSearch:
    """Wu-Manber tables for windows of one length."""

    def __init__(self, length: int, windows: dict[tuple[bytes, ...], set[str]]):
        self.length, self.block = length, min(2, length)
        self.far = length - self.block + 1
        self.shift: dict[tuple[bytes, ...], int] = {}
        self.buckets: dict[tuple[bytes, ...], dict[bytes, list]] = defaultdict(lambda: defaultdict(list))
        for window, items in windows.items():
            for end in range(self.block, length + 1):
                key = window[end - self.block : end]
                self.shift[key] = min(self.shift.get(key, self.far), length - end)
            self.buckets[window[-self.block :]][window[0]].append((window, items))

    def find(self, words: tuple[bytes, ...]) -> Iterator[tuple[int, set[str]]]:
        """Every place where a window starts, with the items it belongs to."""
        end, n, block, shift, far = self.length, len(words), self.block, self.shift.get, self.far
        while end <= n:
            jump = shift(key := words[end - block : end], far)
            if jump:
                end += jump
                continue
            start = end - self.length
            for window, items in self.buckets[key].get(words[start], ()):
                if words[start:end] == window:
                    yield start, items
            end += 1


def build_searches(items: list[tuple[str, str]], window: int = WINDOW_WORDS) -> list[WindowSearch]:
    """Searches over ``(item id, text)`` pairs, one for each window length that occurs."""
    by_length: dict[int, dict] = defaultdict(lambda: defaultdict(set))
    for item, text in items:
        words = tuple(alphanumeric_words(text))
        length = min(window, len(words))
        for start in range(len(words) - length + 1 if length else 0):
            by_length[length][words[start : start + length]].add(item)
    return [WindowSearch(length, windows) for length, windows in sorted(by_length.items())]


def _find_all(text: str | None, searches: list[WindowSearch]) -> tuple[int, list[int], list[int], list[str]]:
    """Word count, the merged spans of words that a window covers, and the items found."""
    words = tuple(alphanumeric_words(text))
    found, items = [], set()
    for search in searches:
        for start, of in search.find(words):
            found.append((start, start + search.length))
            items |= of
    starts, ends = [], []
    for start, end in sorted(found):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    return len(words), starts, ends, sorted(items)


def _passes(benchmark: DataFrame, item_col: str, text_col: str, pass_words: int) -> Iterator[list[tuple[str, str]]]:
    part, size = [], 0
    rows = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("null")), F.coalesce(text_col, F.lit("")))
    for item, text in rows.toLocalIterator():
        if part and size >= pass_words:
            yield part
            part, size = [], 0
        part.append((item, text))
        size += text.count(" ") + 1
    yield part


def _search(docs: DataFrame, text_col: str, items: list[tuple[str, str]], window: int) -> Column:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        searches = build_searches(shared.value, window)
        for texts in batches:
            yield pd.DataFrame([_find_all(text, searches) for text in texts], columns=["n_words", "starts", "ends", "items"])

    return F.pandas_udf(search, HITS)(F.col(text_col))


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW_WORDS, pass_words: int = PASS_WORDS,
) -> DataFrame:
    """For every document ``<id_col>, n_words``, the word spans that test items cover and the items' ids.

    ``spans`` holds ``(first word, word after the last)`` pairs, merged where they touch; ``items`` is sorted
    as strings. Null and empty texts have no words and no hits, on either side. An item repeated under one id
    counts once. A benchmark of more than ``pass_words`` words is searched pass by pass, and the spans of
    one row are then joined by a number that it is given, so that equal rows stay apart.
    """
    passes = list(_passes(benchmark, item_col, item_text_col, pass_words))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.monotonically_increasing_id().alias("row"))
    if len(passes) > 1:
        # Written once, so that every pass sees the same number for a row.
        scratch_root(docs.sparkSession)
        rows = rows.checkpoint()
    found = [rows.select("id", "row", _search(docs, "text", items, window).alias("hit")) for items in passes]
    spans = F.arrays_zip(F.col("hit.starts").alias("start"), F.col("hit.ends").alias("end"))
    if len(found) == 1:
        return found[0].select(F.col("id").alias(id_col), "hit.n_words", spans.alias("spans"), "hit.items")
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    joined = every.select("id", "row", "hit.n_words", spans.alias("spans"), "hit.items").groupBy("id", "row").agg(
        F.max("n_words").alias("n_words"),
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
    )
    merge = F.expr(
        "aggregate(spans, cast(array() as array<struct<start:int,end:int>>), (a, x) -> "
        "if(size(a) > 0 and x.start <= element_at(a, -1).end, "
        "concat(slice(a, 1, size(a) - 1), array(named_struct('start', element_at(a, -1).start, 'end', greatest(element_at(a, -1).end, x.end)))), "
        "concat(a, array(named_struct('start', x.start, 'end', x.end)))))"
    )
    return joined.select(F.col("id").alias(id_col), "n_words", merge.alias("spans"), "items")


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
    item_text_col: str = "text", window: int = WINDOW_WORDS, pass_words: int = PASS_WORDS,
) -> DataFrame:
    """``docs`` without the documents that hold a window of any test item; all columns as they were."""
    for items in _passes(benchmark, item_col, item_text_col, pass_words):
        docs = docs.where(F.size(_search(docs, text_col, items, window)["starts"]) == 0)
    return docs


def items_digest(items: Column) -> Column:
    """SHA-256 of the comma-joined ids."""
    return F.sha2(F.array_join(items, ","), 256)

