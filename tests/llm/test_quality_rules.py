"""Text statistics against plain Python, and rules learnt from texts made up for the test."""

import random
import re
from collections import Counter

import numpy as np
import pandas as pd

from postlens.llm import quality_rules

SCHEMA = "doc_id long, text string, n_words string, label int"


def plain_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
    recent = sum(w in words[max(0, i - 50) : i] for i, w in enumerate(words))
    letters = "".join(words)
    return (
        len(words), len(letters), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), recent,
        len(lines), len(re.findall("[A-Z]", letters)), len(re.findall("[0-9]", letters)),
    )


def test_statistics_match_plain_counts(spark):
    rng = random.Random(3)
    texts = [None, "", " \n ", "one", "a b", "a b c", "a b c a b c", "a a a a", "é ñ 😄 | #x\r\n#x\r\n#x", "x" * 100_000]
    texts += ["".join(rng.choice(["a", "B", "7", "ü", "#", " ", " ", "\n"]) for _ in range(rng.randrange(400))) for _ in range(60)]
    docs = spark.createDataFrame([(k, t, "x", 1) for k, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in quality_rules.text_statistics(docs).collect()}
    assert got == {k: plain_statistics(t) for k, t in enumerate(texts)}


def labelled_texts(count, seed):
    """Sentences, and two kinds of junk: shouted texts and texts strewn with symbols."""
    rng, rows = random.Random(seed), []
    for k in range(count):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(rng.randrange(60, 200))]
        kind = rng.choice(["good", "good", "shout", "symbols"])
        text = " ".join(words)
        if kind != "good":
            text = text.upper() if kind == "shout" else text.replace(" ", " # ")
        rows.append((k, text, "x", int(kind == "good")))
    return rows


def test_rules_hold_for_texts_they_have_not_seen(spark):
    docs = spark.createDataFrame(labelled_texts(600, 1), SCHEMA)
    labels = docs.selectExpr("doc_id", "label AS quality").where("doc_id % 3 > 0")
    judged = quality_rules.judge_texts(docs.drop("label"), labels).join(docs.select("doc_id", "label"), "doc_id").where("doc_id % 3 = 0")
    right = judged.where("kept = (label = 1)").count()
    assert right >= 0.98 * judged.count()


def test_no_rule_without_both_labels(spark):
    docs = spark.createDataFrame([(1, "good word " * 5, "x", 1), (2, " ".join(map(str, range(60))), "x", 1), (3, None, "x", 1)], SCHEMA)
    labels = docs.selectExpr("doc_id", "label AS quality")
    rows = {r.doc_id: (r.base_failed, r.kept) for r in quality_rules.judge_texts(docs, labels).collect()}
    assert rows == {1: (True, False), 2: (False, True), 3: (True, False)}
    assert quality_rules.judge_texts(docs.where("false"), labels).collect() == []


def test_rules_are_readable_and_ignore_chance():
    rng = np.random.default_rng(0)
    rows = pd.DataFrame({share: rng.random(3000) for share in quality_rules.SHARES})
    rows["good"] = rows["symbols_per_char"] < 0.8
    assert [len(rule) for rule in quality_rules.learn_rules(rows)] == [1]
    assert str(quality_rules.learn_rules(rows)[0][0]).startswith("symbols_per_char > 0.")
    rows["good"] = rng.random(3000) < 0.5
    assert len(quality_rules.learn_rules(rows)) <= 2
