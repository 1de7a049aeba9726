"""Periodic runs against plain Python, on word rows made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from postlens.llm.periodic_runs import collapse_runs, find_runs, run_report

SCHEMA = "doc_id long, text string, id string, runs int"


def plain_runs(words, min_words=24, min_periods=3):
    """Every maximal stretch of every period; the smallest period of equal stretches stays."""
    found = {}
    for q in range(1, len(words) // min_periods + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(min_words, min_periods * q):
                found.setdefault((i, j + q), q)
            i = j + 1
    return sorted((start, end - start, q) for (start, end), q in found.items())


def looping_words(rng):
    letters, words = rng.choice([1, 2, 3, 6]), []
    for _ in range(rng.randrange(6)):
        phrase = [rng.randrange(letters) for _ in range(rng.choice([1, 2, 3, 5, 8, 9, 13, 16, 17, 30]))]
        words += (phrase * rng.choice([1, 1, 3, 4, 9, 30]))[: rng.randrange(1, 200)]
    return words


def test_runs_match_plain_search():
    rng = random.Random(1)
    for _ in range(400):
        words = looping_words(rng)
        for limits in ((24, 3), (3, 3), (10, 4), (50, 5)):
            assert find_runs(np.array(words, np.int64), *limits) == plain_runs(words, *limits)


def test_collapsed_texts_match_plain_search(spark):
    rng = random.Random(2)
    texts = [None, "", " \n\t", "one", "ab " * 23, "ab\n" * 24, "Ab ab " * 40, "x y " * 30, "word " * 30_000]
    texts += [" ".join(f"w{w}é" for w in looping_words(rng)) for _ in range(40)]
    docs = spark.createDataFrame([(k % 45 if k else None, t, "x", 1) for k, t in enumerate(texts)], SCHEMA).repartition(3)
    want = []
    for k, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = plain_runs(words) if len(words) < 10_000 else [(0, len(words), 1)]
        dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
        want.append((k % 45 if k else None, len(words), runs, b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()))
    got = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in collapse_runs(docs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_report_names_the_run_of_most_periods(spark):
    text = " ".join(["a b c"] * 10 + ["x"] + ["d e"] * 20 + ["y"] + ["f g"] * 20)
    docs = spark.createDataFrame([(1, text, "x", 1), (2, "nothing here", "x", 1)], SCHEMA)
    found, none = run_report(docs).orderBy("doc_id").collect()
    assert (found.n_runs, found.start, found.length, found.period, found.exponent_milli) == (3, 31, 40, 2, 20_000)
    assert found.runs_sha256 == hashlib.sha256(b"0,30,3\n31,40,2\n72,40,2\n").hexdigest()
    assert found.collapsed_sha256 == hashlib.sha256(b"a b c x d e y f g").hexdigest()
    assert (none.n_runs, none.start, none.period, none.exponent_milli) == (0, None, None, None)
    assert none.runs_sha256 == hashlib.sha256(b"").hexdigest()


def test_empty_table_and_too_short_runs(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert run_report(empty).collect() == []
    with pytest.raises(ValueError):
        collapse_runs(empty, min_periods=2)
