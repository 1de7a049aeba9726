"""The emoji model's tables against plain naive Bayes, on posts made up for the test."""

import math
import random
from collections import Counter

from postlens.operators import model


def test_scores_are_those_of_naive_bayes(spark, workdir):
    rng = random.Random(6)
    draw = lambda: [rng.choice(["the", "a", "cat", "dog", "sun", f"w{rng.randrange(30)}"]) for _ in range(rng.randrange(7))]
    train = [(draw(), rng.choice("😀😀😀😂🐱🌞")) for _ in range(150)]
    held = [(k, draw() + ["unseen"] * (k % 3 == 0), "😀") for k in range(60)] + [(60, [], "😂")]
    model.fit(spark.createDataFrame(train, "words array<string>, label string"), workdir)
    got = model.predict(spark, workdir, spark.createDataFrame(held, "status_id long, words array<string>, label string")).collect()
    posts, words = Counter(label for _, label in train), Counter((w, label) for own, label in train for w in own)
    known, size = len({w for w, _ in words}) + 1, Counter()
    for (_, label), n in words.items():
        size[label] += n
    assert len(got) == len(held)
    for r in got:
        logs = {e: math.log(posts[e]) + sum(math.log((words[w, e] + 1) / (size[e] + known)) for w in held[r.status_id][1]) for e in posts}
        total = sum(math.exp(x - max(logs.values())) for x in logs.values())
        assert math.isclose(logs[r.predicted], max(logs.values())) and math.isclose(r.score, 1 / total, rel_tol=1e-9)


def test_blocks_fetch_a_word_once(spark, monkeypatch):
    monkeypatch.setattr(model, "BLOCK_POSTS", 100)
    posts = spark.createDataFrame([(k, ["the", "cat", "the", f"new{k}"]) for k in range(390)], "status_id long, words array<string>")
    weights = spark.createDataFrame([(w, e, float(e)) for w in ("the", "cat", "dog") for e in range(40)], "word string, emoji int, weight double")
    found = model.block_words(model.in_blocks(posts), weights).collect()
    assert sorted((r.block, r.word) for r in found) == [(b, w) for b in range(4) for w in ("cat", "the")]
    assert all(sorted(zip(r.emoji, r.weight)) == [(e, float(e)) for e in range(40)] for r in found)


def test_blocks_do_not_change_predictions(spark, workdir, monkeypatch):
    train = [(["cat"], "🐱"), (["sun", "the"], "🌞"), (["the"], "😀")] * 5
    held = [(k, [["cat"], ["sun"], ["unseen"], []][k % 4], "😀") for k in range(40)]
    model.fit(spark.createDataFrame(train, "words array<string>, label string"), workdir)
    rows = spark.createDataFrame(held, "status_id long, words array<string>, label string")
    whole = {r.status_id: r for r in model.predict(spark, workdir, rows).collect()}
    monkeypatch.setattr(model, "BLOCK_POSTS", 1)
    monkeypatch.setattr(model, "HELD_SUMS", 1)
    assert {r.status_id: r for r in model.predict(spark, workdir, rows).collect()} == whole
    assert [whole[k].predicted for k in (0, 1)] == ["🐱", "🌞"] and len(whole) == 40
