"""The corpus operators against plain Python on small tables made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.llm import counters, decontamination, exact_dedup, mixing, near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, size int, id string, row int"


def table(spark, texts, partitions=3):
    """Documents with columns whose names clash with those the operators use inside."""
    rows = [(k, t, None, f"s{k % 3}" if k % 5 else None, k, "x", 1) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(partitions)


WORDS = [f"w{k}" for k in range(400)] + ["ñandú", "été", "the", "of"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    out = [None, "", " \n", "one", "one two", "One TWO", "one two three", "a" * 5000]
    for _ in range(25):
        words = [rng.choice(WORDS) for _ in range(rng.choice([5, 40, 120]))]
        out += [" ".join(words)] * rng.choice([1, 1, 3])
        for _ in range(rng.choice([0, 2, 8])):
            changed = list(words)
            for _ in range(rng.choice([1, 1, 2, 4])):
                changed[rng.randrange(len(changed))] = rng.choice(WORDS)
            out.append(" ".join(changed))
    return out


@pytest.mark.parametrize("largest", [False, True])
def test_exact_duplicates(spark, texts, largest):
    docs = table(spark, texts)
    groups = {}
    for k, t in enumerate(texts):
        groups.setdefault(t or "", []).append(k)
    pick = max if largest else min
    got = {r.doc_id: r for r in exact_dedup.duplicate_groups(docs, keep_largest=largest).collect()}
    assert len(got) == len(texts)
    for text, ids in groups.items():
        for k in ids:
            assert (got[k].keep_id, got[k].group_size, got[k].kept) == (pick(ids), len(ids), k == pick(ids))
            assert got[k].text_sha256 == hashlib.sha256(text.encode()).hexdigest()
    kept = exact_dedup.drop_exact_duplicates(docs.union(docs), keep_largest=largest)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(pick(ids) for ids in groups.values())


def test_one_text_fills_many_ranges(spark):
    docs = table(spark, ["same text"] * 300 + ["other"])
    sizes = exact_dedup.duplicate_groups(docs.repartition(6)).groupBy("keep_id", "group_size").count().collect()
    assert sorted(map(tuple, sizes)) == [(0, 300, 300), (300, 1, 1)]


def shingle_set(text, size):
    words = (text or "").encode().lower().split()
    size = min(size, len(words))
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if size else set()


def components(sets, percent):
    label = list(range(len(sets)))

    def root(k):
        while label[k] != k:
            k = label[k]
        return k

    for i, x in enumerate(sets):
        for j in range(i):
            y = sets[j]
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                a, b = sorted((root(i), root(j)))
                label[b] = a
    return [root(k) for k in range(len(sets))]


@pytest.mark.parametrize("size,percent,part_sets", [(3, 90, 1500), (5, 80, 1500), (1, 60, 5)])
def test_near_duplicates_equal_brute_force(spark, texts, monkeypatch, size, percent, part_sets):
    monkeypatch.setattr(near_duplicates, "PART_SETS", part_sets)
    sets = [shingle_set(t, size) for t in texts]
    got = near_duplicates.near_duplicate_groups(table(spark, texts), shingle_words=size, percent=percent).orderBy("doc_id").collect()
    assert [r.n_shingles for r in got] == [len(s) for s in sets]
    expected = components(sets, percent)
    assert [r.component_id for r in got] == expected
    kept = near_duplicates.drop_near_duplicates(table(spark, texts), shingle_words=size, percent=percent)
    assert {r.doc_id for r in kept.collect()} == set(expected)


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rng = random.Random(12)
    a, b, c, d = (" ".join(rng.choice(WORDS) for _ in range(100)) for _ in range(4))
    rows = [(1, a), (2, a + " end"), (2, b), (None, c), (None, c + " end"), (3, d), (3, d), (3, d + " end"), (4, None), (4, None), (None, "")]
    kept = near_duplicates.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text or "")[:100] for r in kept) == sorted(["", "", "", a[:100], b[:100], c[:100], d[:100]])
    assert {r.doc_id for r in kept if r.text in (a, b)} == {1, 2}


@pytest.mark.parametrize("pass_words", [decontamination.PASS_WORDS, 10])
def test_benchmark_hits_equal_brute_force(spark, pass_words):
    rng = random.Random(9)
    items = [None, "", "two words", *[" ".join(rng.choice(WORDS) for _ in range(n)) for n in (10, 12, 30, 3, 30)]]
    items.append(items[-1])
    texts = [None, "", "Two-WORDS!", *[" ".join(rng.choice(WORDS) for _ in range(60)) for _ in range(20)]]
    texts += [texts[5] + ", " + items[5][:60].upper() + " " + items[4], items[7] + " " + items[5], items[7][4:]]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    got = decontamination.benchmark_hits(table(spark, texts), benchmark, pass_words=pass_words).orderBy("doc_id").collect()
    cut = decontamination.alphanumeric_words
    for text, row in zip(texts, got):
        words, hit, found = cut(text), set(), set()
        for k, item in enumerate(items):
            own = cut(item)
            n = min(10, len(own))
            windows = {tuple(own[s : s + n]) for s in range(len(own) - n + 1)} if n else set()
            for s in range(len(words) - n + 1):
                if tuple(words[s : s + n]) in windows:
                    hit.update(range(s, s + n))
                    found.add(str(k))
        assert row.n_words == len(words)
        assert sum(s.end - s.start for s in row.spans) == len(hit)
        assert row["items"] == sorted(found)
    clean = decontamination.drop_contaminated(table(spark, texts), benchmark, pass_words=pass_words)
    assert {r.doc_id for r in clean.collect()} == {r.doc_id for r in got if not r.spans}


def test_targets_follow_weights_and_stop_at_three_times(spark):
    sizes = spark.createDataFrame([("b", 10), ("a", 600), ("c", 300), (None, 90)], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    target, left, weights, full = {}, 1000.0, {"a": 5, "b": 2, "c": 1, None: 5}, {"a": 1800, "b": 30, "c": 900, None: 270}
    while left > 1e-9:
        open_ones = {s: w for s, w in weights.items() if target.get(s, 0) < full[s]}
        share, left = left / sum(open_ones.values()), 0.0
        for s, w in open_ones.items():
            target[s] = target.get(s, 0) + share * w
            left += max(0.0, target[s] - full[s])
            target[s] = min(target[s], full[s])
    assert got == pytest.approx(target)


def test_mix_meets_targets_and_repeats_itself(spark, texts, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_DOCS", 30)
    monkeypatch.setattr(mixing, "FAN_IN", 2)
    docs = table(spark, texts * 4)
    got = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(5)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, again))
    assert len(got) == docs.count()
    by_source = {}
    for r in got:
        assert 0 <= r.taken <= 3 * r.size and r.taken == r.copies * r.size
        source = f"s{r.doc_id % 3}" if r.doc_id % 5 else None
        by_source[source, r.target] = by_source.get((source, r.target), 0) + r.taken
    for (_, target), taken in by_source.items():
        assert abs(target - taken) <= max(r.size for r in got)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in got)


def test_rounding_keeps_chances(spark):
    size, chance = np.array([9.0, 5, 4, 4, 1]), np.array([0.3, 0.5, 0.2, 0.9, 0.6])
    runs = [mixing.round_pairs(chance, size, np.random.default_rng(k)) for k in range(4000)]
    assert np.allclose([r @ size for r in runs], chance @ size)
    assert np.abs(np.mean(runs, axis=0) - chance).max() < 0.03
    assert max(((r > 0) & (r < 1)).sum() for r in runs) == 1


def test_empty_tables(spark):
    docs, items = table(spark, ["x"]).where("false"), spark.createDataFrame([], "item_id int, text string")
    for result in (
        exact_dedup.duplicate_groups(docs), exact_dedup.drop_exact_duplicates(docs), near_duplicates.near_duplicate_groups(docs),
        mixing.mix_sources(docs), mixing.mixed_documents(docs), decontamination.benchmark_hits(docs, items),
    ):
        assert result.count() == 0
    assert decontamination.benchmark_hits(table(spark, ["x", None]), items).where(F.size("spans") > 0).count() == 0


def test_parity_bitmaps_never_rule_out_partners():
    rng = np.random.default_rng(3)
    for n in (1, 7, 60, 64, 65, 500, 1030):
        base = rng.integers(0, 1 << 63, n, dtype=np.uint64)
        for percent in (80, 90):
            other = base[: -(-percent * n // 100)]
            stranger = rng.integers(0, 1 << 63, n, dtype=np.uint64)
            sets = [base, other, stranger]
            found = near_duplicates.possible_partners([len(s) for s in sets], [near_duplicates.parity_bits(s) for s in sets], percent)
            assert found[:2].all()
            assert n < 60 or not found[2]


@pytest.mark.parametrize("pass_words", [decontamination.PASS_WORDS, 2])
def test_equal_rows_stay_apart_however_large_the_benchmark(spark, pass_words):
    docs = table(spark, ["a b c", "d"]).union(table(spark, ["a b c"]))
    benchmark = spark.createDataFrame([("x", "a b"), ("y", "b c"), ("z", "q r")], "item_id string, text string")
    got = decontamination.benchmark_hits(docs, benchmark, pass_words=pass_words).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_words, r["items"]) for r in got] == [(0, 3, ["x", "y"])] * 2 + [(1, 1, [])]


def test_counters_of_all_tasks_add_up_and_travel_small(spark):
    counts = np.zeros(2 * counters.CHUNK, np.int64)
    counts[[0, 5, counters.CHUNK]] = 200, 1, 70_000
    chunk, parts = counters.chunks(counts)
    assert [len(p.as_py()) for p in parts] == [counters.CHUNK, 4 * counters.CHUNK]
    rows = spark.createDataFrame([(c, bytearray(p)) for c, p in zip(chunk.to_pylist(), parts.to_pylist())] * 3, "chunk int, counts binary")
    assert (counters.total(rows.repartition(3), len(counts)) == 3 * counts).all()
