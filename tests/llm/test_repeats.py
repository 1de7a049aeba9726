"""Suffix arrays and the removal of repeated strings against brute force, on texts made up for the tests."""

import random

import pytest

from postlens.llm import repeated_text
from postlens.llm.suffix_array import suffix_array


def test_suffix_array():
    rng = random.Random(1)
    for k in range(600):
        text = bytes(rng.choice(b"ab" if k % 2 else b"abcd") for _ in range(rng.randrange(40)))
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def brute_force(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for k, d in enumerate(data):
        for s in range(len(d) - length + 1):
            seen.setdefault(d[s : s + length], []).append((k, s))
    gone = [bytearray(len(d)) for d in data]
    for places in seen.values():
        for k, s in places if len(places) > 1 else []:
            gone[k][s : s + length] = b"\1" * length
    return [bytes(b for b, g in zip(d, own) if not g) for d, own in zip(data, gone)]


@pytest.mark.parametrize("length", [60, 200])
def test_remove_repeats(spark, length):
    rng = random.Random(length)
    words = ["the", "of", "erea", "ñandú", *[f"w{k}" for k in range(60)]]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passages = [some(70), some(30), "ab " * 150, "x" * 500]
    texts = [None, "", "short", some(100), passages[0], passages[0], "é" * 300]
    for _ in range(40):
        parts = [some(rng.choice([1, 5, 60])), rng.choice(passages), some(rng.choice([1, 30]))]
        if rng.random() < 0.5:
            cut = rng.randrange(len(parts[1]))
            parts[1] = parts[1][cut // 2 : cut // 2 + 250]
        texts.append(rng.choice([" ", ""]).join(parts))
    copy = texts[12]
    texts += [copy[:150] + "#" + copy[151:], copy]
    docs = spark.createDataFrame([(k, t, 0, "x") for k, t in enumerate(texts)], "doc_id long, text string, gram int, id string").repartition(4)
    got = repeated_text.remove_repeats(docs, length=length).orderBy("doc_id").collect()
    assert [bytes(r.kept) for r in got] == brute_force(texts, length)
    for row in got:
        assert row.n_bytes - sum(s.end - s.start for s in row.spans) == len(row.kept)


def test_long_texts_take_several_turns(monkeypatch):
    rng = random.Random(3)
    text = bytes(rng.choice(b"abcd") for _ in range(5000))
    gram, anchor, first, last = repeated_text.anchors(text, 60)
    monkeypatch.setattr(repeated_text, "TOGETHER", 700)
    parts = repeated_text.anchors(text, 60)
    picked = lambda first, last, values: [v for f, l, v in zip(first, last, values) for _ in range(f, l + 1)]
    assert len(parts[0]) > len(gram) and parts[2][0] == 0 and parts[3][-1] == len(text) - 60
    assert picked(*parts[2:], parts[1]) == picked(first, last, anchor) and picked(*parts[2:], parts[0]) == picked(first, last, gram)


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "abc " * 5 + "0123456789" * 30)] * 2 + [(2, None)], "doc_id long, text string")
    assert [(r.doc_id, len(r.kept)) for r in repeated_text.remove_repeats(docs).orderBy("doc_id").collect()] == [(1, 0), (1, 0), (2, 0)]
    assert repeated_text.remove_repeats(docs.where("false")).count() == 0
