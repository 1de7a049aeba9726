"""Repost cascades, word trends, alike emoji and watched cells against plain Python, on rows made up for the test."""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict

from postlens.operators.cells import activity_in_cells
from postlens.operators.reposts import cascades, repost_sources
from postlens.operators.similarity import emoji_similarity
from postlens.operators.text import word_trends

T0 = dt.datetime(2025, 1, 1)


def test_cascades_follow_the_latest_earlier_post(spark):
    rng, texts = random.Random(2), ["hi", "RT @a: ", "RT @a:b: hi", "RT @: hi", None, "", "x: y"]
    posts = []
    for k in range(300):
        text = rng.choice(texts if rng.random() < 0.3 or not posts else [f"RT @u{k % 3}: {rng.choice(posts)[1]}"])
        posts.append((k * 1000 + rng.randrange(1000), text, T0 + dt.timedelta(seconds=rng.randrange(9999))))
    # One long chain: every post passes on the one before it.
    chain = "start"
    for k in range(70):
        posts.append((10**9 + k, chain, T0))
        chain = f"RT @line\nbreak: {chain}"
    source = {}
    for at, (status, text, _) in enumerate(posts):
        match = re.match(r"RT @[^ :]+: (.+)\Z", text or "", re.DOTALL)
        earlier = [s for s, t, _ in posts[:at] if match and t == match[1]]
        if earlier:
            source[status] = max(earlier)
    made, want = {s: t for s, _, t in posts}, defaultdict(list)
    for status in source:
        top, steps = status, 0
        while top in source:
            top, steps = source[top], steps + 1
        want[top].append((steps, made[status]))
    df = spark.createDataFrame(posts, "status_id long, text string, created_at timestamp").repartition(3)
    got = {r.status_id: tuple(r)[1:] for r in cascades(repost_sources(df)).collect()}
    assert got == {top: (len(x), sum(s == 1 for s, _ in x), max(x)[0], max(t for _, t in x)) for top, x in want.items()}
    assert max(depth for _, _, depth, _ in got.values()) == 69
    assert cascades(repost_sources(df.where("false"))).collect() == []


def test_trends_compare_with_the_hour_before(spark):
    rng = random.Random(3)
    counts = {(60 * rng.randrange(200), rng.choice(["", "a", "b", "c", f"w{k}"])): rng.randrange(1, 9) for k in range(150)}
    tokens = Counter()
    for (at, _), n in counts.items():
        tokens[at] += n
    rows = [(T0 + dt.timedelta(seconds=at), word, n) for (at, word), n in counts.items()]
    got = word_trends(spark.createDataFrame(rows, "window_start timestamp, word string, count long")).collect()
    assert len(got) == len(counts)
    for r in got:
        at = int((r.window_start - T0).total_seconds())
        n, earlier = counts[at, r.word], range(at - 3600, at, 60)
        hour, all_tokens = sum(counts.get((t, r.word), 0) for t in earlier), sum(tokens[t] for t in earlier)
        share, hour_share = n / tokens[at], hour / all_tokens if all_tokens else None
        assert (r["count"], r.share, r.hour_count, r.hour_share, r.lift) == (n, share, hour, hour_share, share / hour_share if hour_share else None)


def test_similarity_is_the_cosine_of_word_totals(spark):
    rng = random.Random(4)
    emoji = [chr(0x1F300 + k) for k in range(150)]
    totals = {("the", e): rng.randrange(1, 50) for e in emoji} | {(f"w{rng.randrange(60)}", rng.choice(emoji)): rng.randrange(0, 9) for _ in range(300)}
    lists = defaultdict(dict)
    for (word, e), n in totals.items():
        if n:
            lists[e][word] = n
    size = {e: math.sqrt(sum(n * n for n in own.values())) for e, own in lists.items()}
    df = spark.createDataFrame([(*key, n) for key, n in totals.items()], "word string, emoji string, emoji_count long")
    got = {(r.emoji_a, r.emoji_b): (r.shared_words, r.similarity) for r in emoji_similarity(df).collect()}
    assert len(got) == 150 * 149 // 2
    for (a, b), (shared, similarity) in got.items():
        both = lists[a].keys() & lists[b].keys()
        assert a < b and shared == len(both)
        assert math.isclose(similarity, sum(lists[a][w] * lists[b][w] for w in both) / size[a] / size[b], rel_tol=1e-12) and similarity <= 1


def test_watched_cells_of_every_size(spark):
    rng = random.Random(5)
    near = lambda: (rng.choice([0.0, 51.5, 90.0, rng.uniform(-90, 90)]), rng.choice([0.0, -0.12, -180.0, rng.uniform(-180, 180)]))
    points = [(*near(), rng.randrange(9), T0 + dt.timedelta(seconds=k)) for k in range(200)]

    def bits(lat, lon, depth):
        code, ranges, values = 0, [[-180.0, 180.0], [-90.0, 90.0]], (lon, lat)
        for k in range(depth):
            low, high = ranges[k % 2]
            middle = (low + high) / 2
            above = values[k % 2] > middle
            ranges[k % 2] = [middle, high] if above else [low, middle]
            code = 2 * code + above
        return code

    watched = [(d, bits(*rng.choice(points)[:2], d)) for d in [1, 2, 3, 7, 25, 52, 59, 60] * 3] + [(40, 5), (1, 0), (1, 1)]
    df = spark.createDataFrame(points, "lat double, lon double, user_id long, created_at timestamp")
    cells = spark.createDataFrame(watched + watched[:4], "bits int, cell long")
    got = {(r.bits, r.cell): (r.posts, r.users, r.last_at) for r in activity_in_cells(df, cells).collect()}
    assert got.keys() == set(watched)
    for (depth, cell), found in got.items():
        inside = [p for p in points if bits(*p[:2], depth) == cell]
        assert found == (len(inside), len({p[2] for p in inside}), max((p[3] for p in inside), default=None))
    assert activity_in_cells(df, cells.where("false")).collect() == []
