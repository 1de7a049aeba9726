"""Text extraction, personal data, language-model scores and the two classifiers on small tables made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from postlens.llm import html_text, lm_scoring, personal_data, quality, toxicity
from postlens.llm.labelled import in_fold

SCHEMA = "doc_id long, text string, found string, score double"


def table(spark, texts):
    return spark.createDataFrame([(k, t, "x", 0.0) for k, t in enumerate(texts)], SCHEMA).repartition(3)


def test_main_text():
    page = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body><nav><a href=/>Home</a></nav>
    <header><h1>Site</h1></header><div class="ad">Buy this very good thing today</div><article><h1>A &amp; B</h1><p>First  one,
    <a href=x>link</a> inside.<p>Second &#233;t&eacute;.<ul><li>x<li>y</ul></article><div id="comments"><p>I disagree with all
    of this, and at length.</p></div><form>Name <input></form><footer>&copy; us</footer><script>var t="</p>";</script></body></html>"""
    assert html_text.main_text(page) == "A & B\nFirst one, link inside.\nSecond été.\nx\ny"
    assert html_text.main_text("<article><h1>H</h1><p>Only paragraph.</p></article>") == "H\nOnly paragraph."
    assert [html_text.main_text(t) for t in (None, "", "<nav>menu</nav>", "plain", "<p" * 50)] == ["", "", "", "plain", "<p" * 50]
    assert html_text.main_text("<div>" * 3000 + "deep" + "</div>" * 3000) == "deep"


@pytest.mark.parametrize("outer", ["article", "main", "div"])
def test_articles_of_several_parts_stay_whole(outer):
    line = lambda k, size: f"{k} " + "word " * (size // 5) + "end."
    lines = [line(k, 500) for k in range(20)]
    items = [line(k, 200) for k in range(30)]
    wrap = lambda tag, texts: "".join(f"<{tag}>{t}</{tag}>" for t in texts)
    page = lambda inner: f"<body><div><a href=/>Home</a> <a href=/b>More of this</a></div><{outer}>{inner}</{outer}><div>Made by us</div></body>"
    sections = f"<section><h2>One</h2>{wrap('p', lines[:10])}</section><section><h2>Two</h2>{wrap('p', lines[10:])}</section>"
    assert html_text.main_text(page(sections)).split("\n") == ["One", *lines[:10], "Two", *lines[10:]]
    assert html_text.main_text(page(wrap("p", lines[:6]) + f"<ul>{wrap('li', items)}</ul>")).split("\n") == lines[:6] + items
    rows = "".join(f"<tr><td>{k}</td><td>{t}</td></tr>" for k, t in enumerate(items))
    assert html_text.main_text(page(wrap("p", lines[:3]) + f"<table>{rows}</table>" + wrap("p", lines[3:6]))).count("end.") == 36


def test_layouts_named_after_boilerplate_keep_their_article():
    text = "<p>" + "A first long line of the article. " * 5 + "</p><p>" + "A second long line of the article. " * 5 + "</p>"
    # Invented reader comments, longer than the article.
    around = '<div class="sidebar"><p>Archive of this site</p></div>'
    comments = '<div id="comments">' + "<article><p>I disagree with all of this, and at length.</p></article>" * 20 + "</div>"
    wanted = html_text.main_text(f"<article>{text}</article>")
    assert wanted.count("line") == 10
    for name in ("content-sidebar-wrap", "has-sidebar", "elementor-widget elementor-widget-text-editor"):
        assert html_text.main_text(f'<div class="{name}"><main>{text}</main></div>{around}{comments}') == wanted
        assert html_text.main_text(f'<div class="{name}">{text}</div>{around}') == wanted
    parts = "".join(f'<div class="elementor-widget elementor-widget-text-editor"><p>{k} {"word " * 60}</p></div>' for k in range(5))
    assert html_text.main_text(f"<div>{parts}</div>{around}").count("\n") == 4


def test_only_the_article_of_a_page():
    body = "".join(f"<p>Paragraph {k} tells of a river, its mills and the people who worked there.</p>" for k in range(6))
    wanted = html_text.main_text(f"<article>{body}</article>").split("\n")
    after = "<section><h2>Read next</h2><p>Another story altogether, told in a line or two of plain text.</p></section>"
    assert html_text.main_text(f"<main><article>{body}</article>{after}</main>").split("\n") == wanted
    assert html_text.main_text(f"<main><h1>Mills</h1><article>{body}</article>{after}</main>").split("\n") == ["Mills", *wanted]
    assert html_text.main_text(f"<main><h1>Site</h1><article><h1>Mills</h1>{body}</article>{after}</main>").split("\n") == ["Mills", *wanted]


def test_names_that_only_begin_like_page_furniture():
    body = "<p>The company was founded by two brothers.</p>" * 4
    page = lambda name, inner: html_text.main_text(f'<article>{body}<section class="{name}">{inner}</section></article>').count("\n") == 4
    for name in ("share-price", "search-results", "chart share-price", "related-work", "menu-planning", "notice-period"):
        assert page(name, "Up by two per cent.") and not page(name, "<a href=/>One</a> <a href=/>Two</a> or")
    for name in ("share", "share-buttons", "search-form", "related-posts", "cookie-notice", "ad share-price", "social", "newsletter-signup", "comments"):
        assert not page(name, "Up by two per cent.")



def test_pages_keep_their_columns(spark):
    out = html_text.extract_main_text(table(spark, ["<p>a</p>", None]), "text", "body").orderBy("doc_id")
    assert [r.body for r in out.collect()] == ["a", ""] and out.columns[:4] == ["doc_id", "text", "found", "score"]


# Invented identifiers; none belongs to anyone.
LINES = [
    "write to ann.b@example.com, or a@b", "10.0.0.1 and 1.2.3.4.5.6.7.8 not 300.1.1.1", "card 4111 1111 1111 1111 or 4111-1111-1111-1112",
    "call +44 (0)20 7946 0958 now", "@@x@y.z", "a" * 3000 + "@b.c", "0" * 3000, "5" * 16 + " +1 2", "ñ@ü.com é+x@a-b.co.uk@c.d", "", None,
]


def brute_force(text):
    text = text or ""
    digits = lambda s: re.sub("[^0-9]", "", s)
    email = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    ip = [m.span() for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
    card = [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 13 <= len(digits(m[0])) <= 19 and personal_data.passes_luhn(digits(m[0]))]
    phone = [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]
    return [(kind, *span) for kind, spans in zip(personal_data.KINDS, (email, ip, card, phone)) for span in spans]


def test_identifiers_equal_the_plain_patterns(spark):
    rng = random.Random(2)
    pieces = [*"0123456789", "@", ".", "-", " ", "+", "(", ")", "a", "b.c", "4111111111111111", "10.0.0.1", "x@y.z", "é"]
    texts = LINES + ["".join(rng.choice(pieces) for _ in range(60)) for _ in range(300)]
    got = personal_data.find_personal_data(table(spark, texts)).orderBy("doc_id").collect()
    assert [[(s.kind, s.start, s.end) for s in r.spans if s.kind != "term"] for r in got] == [brute_force(t) for t in texts]


def test_words_that_give_an_identifier_away(spark):
    rng, words = random.Random(3), ["river", "stone", "cloud", "paper", "green", "table", "seven", "north"]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    # An invented address whose owner is always called by a name that occurs nowhere else.
    told = [f"{some(6)} Zorblatt zor@example.org {some(6)}" for _ in range(5)]
    other = [f"{some(6)} {some(1)} info{k}@example.org {some(6)}" for k in range(20)]
    docs = table(spark, told + other + [some(12) for _ in range(40)])
    rows = personal_data.find_personal_data(docs).orderBy("doc_id")
    terms = {r.doc_id: [(s.start, s.end) for s in r.spans if s.kind == "term"] for r in rows.collect()}
    assert {told[k][s:e] for k in range(5) for s, e in terms[k]} == {"Zorblatt"}
    assert not any(terms[k] for k in range(5, 65))
    clean = docs.select("doc_id", "text").join(rows, "doc_id").select("doc_id", personal_data.redact(F.col("text"), F.col("spans")).alias("t")).orderBy("doc_id").collect()
    assert "Zorblatt" not in clean[0].t and "[EMAIL]" in clean[0].t and clean[64].t == docs.where("doc_id = 64").first().text


def test_cross_entropy_difference(spark):
    rng = random.Random(5)
    draw = lambda words: " ".join(rng.choice(words) for _ in range(50))
    left, right = [f"l{k}" for k in range(40)], [f"r{k}" for k in range(40)]
    docs = table(spark, [draw(left) for _ in range(30)] + [draw(right) for _ in range(30)] + [None, "", "unseen"])
    scored = lm_scoring.cross_entropy_difference(docs, docs.where("doc_id < 15")).orderBy("doc_id").collect()
    assert max(r.difference for r in scored[:30]) < min(r.difference for r in scored[30:60])
    assert [(r.n_words, r.difference) for r in scored[60:62]] == [(0, None)] * 2
    assert lm_scoring.cross_entropy_difference(docs, docs.where("false")).count() == 63
    assert lm_scoring.cross_entropy_difference(docs.where("false"), docs).count() == 0


def test_words_far_from_the_identifier_they_give_away(spark):
    rng, words = random.Random(4), ["river", "stone", "cloud", "paper", "green", "table", "seven", "north"]
    some = lambda n: " ".join(rng.choice(words) for _ in range(n))
    # Invented letters: the writer's short name at the top and in the text, an invented address at the bottom.
    letters = [f"From Xu {some(30)} Xu {some(30)} bo@example.org" for _ in range(5)]
    # Copies of one text prove nothing about its words.
    copies = [f"Quorn {'stone ' * 20} info@example.org"] * 5
    rows = personal_data.find_personal_data(table(spark, letters + copies + [f"From {some(12)}" for _ in range(60)])).orderBy("doc_id").collect()
    terms = [[(s.start, s.end) for s in r.spans if s.kind == "term"] for r in rows]
    assert all([t[s:e] for s, e in own] == ["Xu", "Xu"] for t, own in zip(letters, terms))
    assert not any(terms[5:])


@pytest.mark.parametrize("common", [1, 5, 10**9])
def test_every_word_and_pair_has_its_own_count(spark, monkeypatch, common):
    monkeypatch.setattr(lm_scoring, "COMMON", common)
    monkeypatch.setattr(lm_scoring, "BUCKET_WORDS", 1000)
    rng = random.Random(6)
    texts = [" ".join(f"w{int(rng.paretovariate(0.3)) % 10**6}" for _ in range(80)) for _ in range(60)] + ["W1 w1 w1", None]
    cut = [(t or "").lower().split() for t in texts]
    models = []
    for part in (cut[:20], cut):
        pairs, words = Counter(p for t in part for p in zip(t, t[1:])), Counter(w for t in part for w in t)
        models.append((pairs, words, words.total()))
    n_distinct, scales = len(models[1][1]), (1, models[0][2] / models[1][2])

    def loss(text, model, scale):
        pairs, words, total = model
        chance = lambda w: (words[w] * scale + lm_scoring.UNIFORM / n_distinct) / (total * scale + lm_scoring.UNIFORM)
        parts = [chance(text[0])] + [
            (pairs[b, w] * scale + lm_scoring.BACKOFF * chance(w)) / (words[b] * scale + lm_scoring.BACKOFF) for b, w in zip(text, text[1:])]
        return -np.log(parts).mean()

    docs = table(spark, texts)
    got = lm_scoring.cross_entropy_difference(docs, docs.where("doc_id < 20")).orderBy("doc_id").collect()
    assert [r.n_words for r in got] == [len(t) for t in cut]
    for row, text in zip(got[:-1], cut):
        assert [row.target_loss, row.background_loss] == pytest.approx([loss(text, m, s) for m, s in zip(models, scales)])


def test_target_may_be_marked_among_the_documents(spark):
    docs = table(spark, [f"a{k % 7} b{k % 5} c{k % 3} d{k}" for k in range(60)] + [None, ""])
    marked = lm_scoring.cross_entropy_difference(docs, F.col("doc_id") % 3 == 0).orderBy("doc_id").collect()
    apart = lm_scoring.cross_entropy_difference(docs, docs.where("doc_id % 3 = 0")).orderBy("doc_id").collect()
    assert [r.n_words for r in marked] == [r.n_words for r in apart] == [4] * 60 + [0, 0]
    assert [r.difference for r in marked[:60]] == pytest.approx([r.difference for r in apart[:60]])


def test_pairs_travel_in_few_bytes():
    rng = random.Random(9)
    texts = [" ".join(f"w{int(rng.paretovariate(0.5)) % 10**5}" for _ in range(500)) for _ in range(200)]
    batch = pa.RecordBatch.from_pydict({"id": range(200), "text": texts, "target": [False] * 200, "background": [True] * 200})
    (block,) = lm_scoring._blocks(iter([batch]))
    none = np.zeros(0, np.uint64)
    rows = lm_scoring._pack(block, lm_scoring.Models(1, [0, 0], none, np.zeros((0, 2), np.int64), none), 8)
    assert len(block.words) == 100_000 and len(rows.pop("bucket")) == 8
    assert sum(len(part) for column in rows.values() for part in column) < 14 * len(block.words)


@pytest.mark.parametrize("label", ["toxic", "quality"])
def test_classifiers_hold_out(spark, data_dir, label):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    train, score = (toxicity.train_toxicity, toxicity.toxicity_score) if label == "toxic" else (quality.train_quality, quality.quality_score)
    held_out = in_fold("doc_id", 3, 1)
    model = train(docs, labels.where(~held_out))
    rows = docs.join(labels.where(held_out), "doc_id").select(label, score(spark, model, F.col("text")).alias("s")).toPandas()
    true = rows[label] == 1
    predicted = rows["s"] >= (0.7 if label == "toxic" else 0.3)
    assert (predicted == true).mean() > 0.95 and (predicted & true).sum() > 0.9 * true.sum()
    odd = table(spark, [None, "", " ", "x" * 200_000]).select(score(spark, model, F.col("text")).alias("s")).toPandas()["s"]
    assert odd.between(0, 1).all()


@pytest.mark.parametrize("joint", ["", "/", "_", "."])
def test_toxic_words_late_in_a_long_token(spark, joint):
    rng, words = random.Random(8), ["river", "stone", "cloud", "paper", "green", "table", "seven", "north"]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    # An invented insult.
    texts = [some(20) + ["zorkface"] * (k % 2) + some(20) for k in range(200)]
    model = toxicity.fit([" ".join(t) for t in texts] + [joint.join(t) + " a b" for t in texts], np.array([0, 1] * 200))
    docs = table(spark, [joint.join(t) for t in texts[:40]])
    scores = [r.s for r in docs.select("doc_id", toxicity.toxicity_score(spark, model, F.col("text")).alias("s")).orderBy("doc_id").collect()]
    assert max(scores[::2]) < min(scores[1::2])


def test_training_without_both_classes():
    assert toxicity.fit(["a b c d"], np.array([0])).bias < 0
    assert 0 <= quality.fit(["a b c d"], np.array([1])).scores([b"x"])[0] <= 1


def test_named_queries_run(spark, data_dir):
    from postlens.llm import queries

    for query, count in ((queries.personal_data_in_documents, "documents"), (queries.page_texts, "pages"), (queries.language_model_scores, "documents")):
        assert query(spark, f"{data_dir}/sf0.001").count() == spark.read.parquet(f"{data_dir}/sf0.001/{count}.parquet").count()
        assert query(spark, f"{data_dir}/odd").toPandas().shape[0] > 0
