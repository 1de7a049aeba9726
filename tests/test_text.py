"""Tokens, emoji and pairing on small inline posts, including the five classic scenarios."""

from pyspark.sql import functions as F

from postlens.functions.text import tokens
from postlens.operators import text

# 😄 is U+1F604 and 😂 is U+1F602.
SCENARIOS = [
    (1, "no emoji here"),
    (2, "yay for emoji 😄!"),
    (3, "yay for emoji 😄, so 😂!"),
    (4, "yay for emoji 😄, so 😂, 😄!"),
    (5, "yay for yay emoji 😄!"),
]


def posts(spark, rows):
    return spark.createDataFrame(rows, "status_id bigint, text string")


def test_tokens_follow_single_space_split(spark):
    cases = [
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a  ", ["a"]),
        ("", [""]),
        ("   ", []),
        ("a\nb\tc", ["a\nb\tc"]),
        ("a \n", ["a", "\n"]),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "text string")
    got = [r[0] for r in df.select(tokens("text")).collect()]
    assert got == [expected for _, expected in cases]


def test_null_text_gives_no_tokens(spark):
    df = posts(spark, [(1, None), (2, "x")])
    rows = text.status_tokens(df).collect()
    assert [(r.status_id, r.pos, r.word) for r in rows] == [(2, 1, "x")]


def test_emoji_code_points(spark):
    cases = [
        ("❤ ☺", []),
        ("\U0001F1EC\U0001F1E7", ["\U0001F1EC", "\U0001F1E7"]),
        ("\U0001F44D\U0001F3FD", ["\U0001F44D", "\U0001F3FD"]),
        ("\U0001F468‍\U0001F469‍\U0001F467", ["\U0001F468", "\U0001F469", "\U0001F467"]),
        ("\U0001EFFF\U0001F000\U0001FFFF\U00020000", ["\U0001F000", "\U0001FFFF"]),
    ]
    df = posts(spark, [(i, t) for i, (t, _) in enumerate(cases)])
    found = text.status_emoji(df).groupBy("status_id").agg(F.sort_array(F.collect_list(F.struct("first_pos", "emoji"))).alias("e"))
    got = {r.status_id: [x.emoji for x in r.e] for r in found.collect()}
    for i, (_, expected) in enumerate(cases):
        assert got.get(i, []) == expected


def test_emoji_occurrences_and_first_positions(spark):
    df = posts(spark, SCENARIOS)
    rows = {(r.status_id, r.emoji): (r.first_pos, r.occurrences) for r in text.status_emoji(df).collect()}
    assert rows == {
        (2, "😄"): (1, 1),
        (3, "😄"): (1, 1),
        (3, "😂"): (2, 1),
        (4, "😄"): (1, 2),
        (4, "😂"): (2, 1),
        (5, "😄"): (1, 1),
    }


def test_pairing_last_keeps_latest_first_seen_emoji(spark):
    df = posts(spark, SCENARIOS)
    rows = text.word_emoji_pairs(df).collect()
    by_post = {}
    for r in rows:
        by_post.setdefault(r.status_id, {})[r.word] = r.emoji
    assert 1 not in by_post
    assert by_post[2] == {"yay": "😄", "for": "😄", "emoji": "😄", "😄!": "😄"}
    assert set(by_post[3].values()) == {"😂"} and len(by_post[3]) == 6
    assert set(by_post[4].values()) == {"😂"} and len(by_post[4]) == 7
    assert by_post[5] == {"yay": "😄", "for": "😄", "emoji": "😄", "😄!": "😄"}


def test_pairing_all_is_the_full_product(spark):
    df = posts(spark, SCENARIOS)
    counts = {r.status_id: r["count"] for r in text.word_emoji_pairs(df, pairing="all").groupBy("status_id").count().collect()}
    assert counts == {2: 4, 3: 12, 4: 14, 5: 4}
    last = text.word_emoji_pairs(df).select("status_id", "word", "emoji")
    assert last.exceptAll(text.word_emoji_pairs(df, pairing="all")).count() == 0


def test_repeated_emoji_first_seen_order_decides(spark):
    df = posts(spark, [(1, "😄 😂 😄")])
    assert {r.emoji for r in text.word_emoji_pairs(df).collect()} == {"😂"}


def test_word_counts_sum_to_tokens(spark):
    df = posts(spark, SCENARIOS + [(6, "a  b a"), (7, "   "), (8, "")])
    toks = text.status_tokens(df)
    counts = text.word_counts(toks)
    assert counts.agg(F.sum("count")).first()[0] == toks.count()
    assert {r.word: r["count"] for r in counts.collect()}[""] == 2
