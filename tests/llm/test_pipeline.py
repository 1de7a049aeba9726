"""The whole preparation of documents on a folder whose outcome is known. All texts are made up for the test."""

import random

import corpus_pipeline


def test_only_clean_single_documents_are_left(spark, workdir):
    rng = random.Random(5)
    words = [f"{a}{b}{c}" for a in "bdglmnrst" for b in "aeiou" for c in ("ra", "lin", "t", "mo", "sk")]
    some = lambda n, extra=(): " ".join(rng.choice([*words, *extra]) for _ in range(n))
    clean = {k: some(80) for k in range(120)}
    # Invented insults, so that the model has something to learn.
    insults = ["vrokscum", "vrokface", "zgitvrok"] * 20
    toxic = {k: some(60, insults) for k in range(200, 320)}
    copies = {400 + k: clean[k] for k in range(10)}
    near = {500 + k: clean[20 + k] + " sut" for k in range(10)}
    passage = some(30)
    leaks = {600: f"{some(40)} {passage} {some(40)}"}
    texts = clean | toxic | copies | near | leaks
    docs = spark.createDataFrame([(k, t, "en", "web") for k, t in texts.items()], "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{workdir}/documents.parquet")
    labels = [(k, int(k in toxic), 1) for k in [*clean, *toxic]]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{workdir}/labels.parquet")
    spark.createDataFrame([("q1", passage)], "item_id string, text string").write.parquet(f"{workdir}/benchmark.parquet")

    left = corpus_pipeline.run(spark, workdir)
    rows = left.collect()
    assert left.columns[:4] == docs.columns and len(rows) == len({r.doc_id for r in rows})
    # One of each group of copies stays, whichever it is.
    assert {r.doc_id % 400 if r.doc_id in copies else r.doc_id - 480 if r.doc_id in near else r.doc_id for r in rows} == set(clean)
