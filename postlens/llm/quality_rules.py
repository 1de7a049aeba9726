"""Readable rules that tell good texts from bad ones by counts anyone can check.

A decision list is learnt by sequential covering. Each rule is a conjunction of thresholds on a text's
statistics. It grows on two thirds of the labelled rows, one threshold at a time, until it covers bad texts
only; it is pruned on the last third, where thresholds that do not pay go again. What a rule covers is set
aside, and the next rule is learnt from the rest. The list becomes one Spark conditional expression, so
applying it needs no Python. Only the statistics of labelled texts reach the driver, never the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.session import scratch_root

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_recent_words", "n_lines", "n_capitals", "n_digits"]
SYMBOLS = b"#*$%&|<>"
CAPITALS, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
#: Bytes that continue a character in UTF-8.
CONTINUED = bytes(range(0x80, 0xC0))

#: What rules may ask about, as a share of one count in another.
SHARES = {
    "chars_per_word": ("word_chars", "n_words"),
    "symbols_per_char": ("n_symbols", "word_chars"),
    "capitals_per_char": ("n_capitals", "word_chars"),
    "digits_per_char": ("n_digits", "word_chars"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "recent_word_share": ("n_recent_words", "n_words"),
}


def _repeats(words: list[bytes], size: int = 3, recent: int = 50) -> tuple[int, int]:
    """How many words lie in a window of ``size`` words that occurs again, and how many occur among the ``recent`` words before them."""
    names: dict[bytes, int] = {}
    row = np.fromiter((names.setdefault(w, len(names)) for w in words), np.int64, len(words))
    places = np.argsort(row, kind="stable")
    n_recent = int(((np.diff(places) <= recent) & (np.diff(row[places]) == 0)).sum())
    if len(words) <= size:
        return 0, n_recent
    windows, times = row, np.zeros(0)
    for k in range(1, size):
        _, windows, times = np.unique(windows[:-1] * len(names) + row[k:], return_inverse=True, return_counts=True)
    again, covered = times[windows] > 1, np.zeros(len(words), bool)
    for k in range(size):
        covered[k : len(again) + k] |= again
    return int(covered.sum()), n_recent


def _counts(text: bytes) -> tuple[int, ...]:
    """The numbers named in ``COUNTS``."""
    words = text.split()
    chars = b"".join(words)
    lines = [line for line in text.split(b"\n") if line.split()]
    size = lambda left_out: len(chars) - len(chars.translate(None, left_out))
    return (
        len(words), len(chars) - size(CONTINUED), size(SYMBOLS), len(lines) - len(set(lines)), *_repeats(words),
        len(lines), size(CAPITALS), size(DIGITS),
    )


def text_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``<id_col>`` and the ``COUNTS`` of every whole text.

    Words lie between ASCII white space. ``word_chars`` counts the characters in words, ``n_symbols`` those of
    ``#*$%&|<>``, ``n_lines`` the lines with a word, ``n_dup_lines`` those equal to an earlier one, and
    ``n_repeat_words`` the words in three-word windows that occur twice or more, and ``n_recent_words`` those that
    also occur among the 50 words before them, a measure that does not grow with the text. Null counts as empty, and an
    empty text gives zeros. Each row is answered by itself; an empty table gives none.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = T.StructType([rows.schema["id"], *[T.StructField(c, T.LongType()) for c in COUNTS]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                counts = zip(*(_counts(text.as_py()) for text in batch.column("text").cast(pa.binary())))
                yield pa.RecordBatch.from_arrays([batch.column("id"), *[pa.array(c, pa.int64()) for c in counts]], names=schema.names)

    return rows.mapInArrow(count, schema).withColumnRenamed("id", id_col)


def shares() -> list[Column]:
    """The ``SHARES`` over the columns of ``text_statistics``; nothing out of nothing is 0."""
    return [F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)).alias(name) for name, (a, b) in SHARES.items()]


@dataclass(frozen=True)
class Threshold:
    share: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.share} {'>' if self.above else '<='} {self.value:.6g}"

    def covers(self, rows: pd.DataFrame) -> np.ndarray:
        return (rows[self.share].to_numpy() > self.value) == self.above

    def column(self) -> Column:
        return F.col(self.share) > F.lit(self.value) if self.above else F.col(self.share) <= F.lit(self.value)


Rule = tuple[Threshold, ...]


def _covered(rule: Rule, rows: pd.DataFrame) -> np.ndarray:
    return reduce(and_, (t.covers(rows) for t in rule), np.ones(len(rows), bool))


def _best_threshold(rows: pd.DataFrame, bad: np.ndarray) -> Threshold | None:
    """The threshold that gains most: bad rows kept, times the bits by which their share among all kept rows grows."""
    best, most = None, 1e-9
    before = np.log2(bad.mean())
    for share in SHARES:
        values = rows[share].to_numpy()
        order = np.argsort(values, kind="stable")
        values, of_bad = values[order], np.cumsum(bad[order])
        cuts = np.flatnonzero(values[1:] > values[:-1])
        for above in (False, True):
            kept = len(values) - cuts - 1 if above else cuts + 1
            kept_bad = of_bad[-1] - of_bad[cuts] if above else of_bad[cuts]
            gain = kept_bad * (np.log2(np.maximum(kept_bad, 0.5) / kept) - before)
            if len(cuts) and gain.max() > most:
                most, at = gain.max(), cuts[gain.argmax()]
                best = Threshold(share, above, float((values[at] + values[at + 1]) / 2))
    return best


def learn_rules(rows: pd.DataFrame, min_precision: float = 0.9, min_covered: int = 5, seed: int = 5) -> list[Rule]:
    """Rules that each cover bad rows, in the order in which they are to be asked.

    ``rows`` has the ``SHARES`` and ``good`` (true or false). A rule must be right for ``min_precision`` of what
    it covers among the rows that it is pruned on, and cover ``min_covered`` of all rows; the first that fails ends the list.
    """
    rules, rng = [], np.random.default_rng(seed)
    while True:
        bad = ~rows["good"].to_numpy(bool)
        grows = rng.permutation(len(rows)) % 3 > 0
        grown, rule = rows[grows], ()
        while len(grown) and 0 < (of_bad := ~grown["good"].to_numpy(bool)).sum() < len(grown):
            step = _best_threshold(grown, of_bad)
            if step is None:
                break
            rule += (step,)
            grown = grown[step.covers(grown)]
        judged = rows[~grows]
        best, worth = (), 0.0
        for length in range(1, len(rule) + 1):
            covered = _covered(rule[:length], judged)
            right = (covered & bad[~grows]).sum()
            # Of equally precise rules the one that covers more is worth more, and the shorter one comes first.
            value = (right + 1) / (covered.sum() + 2)
            if right >= min_precision * covered.sum() and value > worth:
                best, worth = rule[:length], value
        covered = _covered(best, rows)
        if not best or covered.sum() < min_covered or worth <= 0.5:
            return rules
        # A later threshold on the same share, in the same direction, is the tighter one.
        rules.append(tuple({(t.share, t.above): t for t in best}.values()))
        rows = rows[~covered]


def verdict(rules: list[Rule]) -> Column:
    """True for texts that no rule covers, over the ``SHARES``: one condition after the other."""
    list_so_far = F
    for rule in rules:
        list_so_far = list_so_far.when(reduce(and_, (t.column() for t in rule)), F.lit(False))
    return list_so_far.otherwise(F.lit(True)) if rules else F.lit(True)


def judge_texts(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality", most: int = 50_000
) -> DataFrame:
    """``text_statistics`` and ``SHARES`` of every row, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of fewer than 50 words or with more than half their words in repeated windows.
    ``kept`` is false for these, and otherwise the verdict of rules learnt from at most ``most`` rows of each
    label (1 good, 0 bad; others are ignored), taken in the order of a hash of the identifier. Without rows of
    both labels there are no rules, and every text that passes the base is kept.
    """
    scratch_root(docs.sparkSession)
    # Read twice: for the labelled rows and for the answer.
    counted = text_statistics(docs, id_col, text_col).select("*", *shares()).checkpoint()
    known = counted.join(labels.select(id_col, F.col(label_col).alias("label")), id_col)
    taken = None
    for label in (0, 1):
        part = known.where(F.col("label") == label).orderBy(F.xxhash64(id_col), id_col, *SHARES).limit(most)
        taken = part if taken is None else taken.unionByName(part)
    rows = taken.select((F.col("label") == 1).alias("good"), *SHARES).toPandas()
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return counted.select("*", base_failed.alias("base_failed"), (~base_failed & verdict(learn_rules(rows))).alias("kept"))
