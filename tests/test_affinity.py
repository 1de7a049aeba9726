"""Affinity arithmetic, the support and plain-word filters, top-k order and samples."""

from pyspark.sql import functions as F

from postlens.operators import affinity as A
from postlens.operators.sampling import draws_per_group, sample_without_replacement


def stored(spark, rows):
    return spark.createDataFrame(rows, "word string, emoji string, count bigint")


def test_worked_example(spark):
    # Per-window counts: yay/😄 20 and 10, yay/😂 10, lol/😂 6 and 5, 😄!/😄 50, rare/😄 1.
    rows = [("yay", "😄", 20), ("yay", "😄", 10), ("yay", "😂", 10), ("lol", "😂", 6), ("lol", "😂", 5),
            ("😄!", "😄", 50), ("rare", "😄", 1), (None, "😄", 9), ("x", None, 9)]
    scores = A.affinity(A.pair_totals(stored(spark, rows)))
    got = {(r.word, r.emoji): (r.emoji_count, r.overall_count, r.ratio) for r in scores.collect()}
    assert got[("yay", "😄")] == (30, 40, 0.75)
    assert got[("yay", "😂")] == (10, 40, 0.25)
    assert got[("lol", "😂")] == (11, 11, 1.0)
    assert (None, "😄") not in got and ("x", None) not in got
    supported = {(r.word, r.emoji) for r in A.supported(scores).collect()}
    assert supported == {("yay", "😄"), ("lol", "😂"), ("😄!", "😄")}
    plain = {(r.word, r.emoji) for r in A.plain_words(A.supported(scores)).collect()}
    assert plain == {("yay", "😄"), ("lol", "😂")}


def test_ratios_sum_to_one_per_word(spark):
    rows = [(w, e, c) for w, e, c in [("a", "😄", 3), ("a", "😂", 5), ("b", "😄", 1), ("a", "🎉", 2)]]
    scores = A.affinity(A.pair_totals(stored(spark, rows)))
    sums = {r.word: r.s for r in scores.groupBy("word").agg(F.sum("ratio").alias("s")).collect()}
    assert all(abs(v - 1.0) < 1e-12 for v in sums.values())


def test_symbols_outside_the_block_keep_a_word(spark):
    rows = [("❤", "😄", 20), ("✨yay", "😄", 20), ("yay😄", "😄", 20)]
    scores = A.plain_words(A.supported(A.affinity(A.pair_totals(stored(spark, rows)))))
    assert {r.word for r in scores.collect()} == {"❤", "✨yay"}


def test_top_k_breaks_ties_by_word_then_emoji(spark):
    rows = [(f"w{i % 4}", e, 1) for i, e in enumerate(["😄", "😂", "🎉", "🌍"] * 4)]
    top = A.top_affinity(A.affinity(A.pair_totals(stored(spark, rows))), 3).collect()
    assert [r.rank for r in top] == [1, 2, 3]
    keys = [(r.word, r.emoji) for r in top]
    assert keys == sorted(keys)


def test_top_k_plan_has_no_global_sort(spark):
    rows = [("a", "😄", 1), ("b", "😂", 2)]
    plan = A.top_affinity(A.affinity(A.pair_totals(stored(spark, rows)))).limit(10)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "BatchEvalPython" not in plan and "CartesianProduct" not in plan


def test_sample_without_replacement_sizes_and_stability(spark):
    for n, expected in ((0, 0), (3, 3), (100, 10)):
        df = spark.createDataFrame([(i, f"r{i}") for i in range(n)], "id bigint, v string")
        s1 = sample_without_replacement(df, ["id"], 10, seed=1)
        s2 = sample_without_replacement(df.repartition(7), ["id"], 10, seed=1)
        a, b = sorted(r.id for r in s1.collect()), sorted(r.id for r in s2.collect())
        assert len(a) == expected and len(set(a)) == expected and a == b


def test_draws_with_replacement(spark):
    rows = [("w1", 1)] + [("w2", i) for i in range(2, 102)]
    df = spark.createDataFrame(rows, "g string, id bigint")
    draws = draws_per_group(df, ["g"], "id", [], 10, seed=3)
    got = {}
    for r in draws.collect():
        got.setdefault(r.g, []).append((r.draw, r.id))
    assert sorted(d for d, _ in got["w1"]) == list(range(1, 11))
    assert {i for _, i in got["w1"]} == {1}
    assert len(got["w2"]) == 10 and all(2 <= i <= 101 for _, i in got["w2"])
    again = {(r.g, r.draw, r.id) for r in draws_per_group(df.repartition(5), ["g"], "id", [], 10, seed=3).collect()}
    assert again == {(g, d, i) for g, v in got.items() for d, i in v}
