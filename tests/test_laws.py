"""Queries without a SQL statement of their result, checked against brute force or their laws."""

import math

import pytest
from pyspark.sql import functions as F

from postlens.functions import geohash as G
from postlens.functions.text import tokens
from postlens.functions.time import window_start
from postlens.operators import cells as C
from postlens.plans import affinity, approx, cells, model, samples, text
from postlens.plans.common import geo_posts, posts


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_approx_distinct_words_within_bounds(spark, folder):
    words = posts(spark, folder, "created_at", "text").select(
        window_start("created_at", 60).alias("window_start"), F.explode(tokens("text")).alias("word")
    )
    exact = words.groupBy("window_start").agg(F.count_distinct("word").alias("n"))
    got = approx.approx_distinct_words_by_window(spark, folder).join(exact, "window_start", "full")
    for r in got.collect():
        assert r.n is not None and r.distinct_words is not None
        if r.n < 100:
            assert r.distinct_words == r.n
        assert abs(r.distinct_words - r.n) <= 0.05 * r.n


def test_approx_quantile_ranks(spark, folder):
    sizes = posts(spark, folder, "created_at", "text").select(
        window_start("created_at", 60).alias("window_start"), F.coalesce(F.size(tokens("text")), F.lit(0)).alias("s")
    )
    by_window = {}
    for r in sizes.collect():
        by_window.setdefault(r.window_start, []).append(r.s)
    for r in approx.approx_window_word_quantiles(spark, folder).collect():
        values = sorted(by_window[r.window_start])
        assert r.posts == len(values)
        tol = max(1, 0.01 * r.posts)
        for p, v in ((0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(p * r.posts)
            lo = sum(1 for x in values if x < v) + 1
            hi = sum(1 for x in values if x <= v)
            assert lo - tol <= target <= hi + tol


def test_approx_top_words_against_exact(spark, folder):
    exact = {r.word: r["count"] for r in text.word_counts(spark, folder).collect()}
    ranked = sorted(exact.values(), reverse=True)
    c20 = ranked[19]
    got = approx.approx_top_words(spark, folder).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert abs(r.est_count - exact[r.word]) <= 0.02 * exact[r.word]
        assert exact[r.word] >= 0.96 * c20
    names = {r.word for r in got}
    assert all(w in names for w, c in exact.items() if c > 1.04 * c20)


def test_neighbourhood_counts_against_adjacency_joins(spark, folder):
    counts = C.cell_counts(geo_posts(spark, folder), 5)
    adj = C.adjacency(counts, 5)
    members = adj.select("cell", F.col("neighbour").alias("member")).union(
        counts.select("cell", F.col("cell").alias("member"))
    ).distinct()
    joined = members.join(counts.select(F.col("cell").alias("member"), F.col("posts").alias("mp")), "member")
    expected = joined.groupBy("cell").agg(F.sum("mp").cast("long").alias("posts"), F.count(F.lit(1)).cast("int").alias("cells"))
    expected = expected.join(counts.select("cell", F.col("posts").alias("own_posts")), "cell").select(
        "cell", "own_posts", "posts", "cells"
    )
    got = cells.neighbourhood_counts(spark, folder)
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_adaptive_split_laws(spark, folder):
    got = cells.adaptive_cell_split(spark, folder, threshold=20).collect()
    total = geo_posts(spark, folder).count()
    assert sum(r.posts for r in got) == total
    names = [r.cell for r in got]
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    assert all(r.posts <= 20 or r.depth == 8 for r in got)


def test_hotspot_clusters_are_connected_groups(spark, folder):
    got = cells.hotspot_clusters(spark, folder, min_posts=2).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.cluster, []).append(r)
    for name, members in groups.items():
        assert name == min(m.cell for m in members)
        assert all(m.cluster_cells == len(members) for m in members)
        assert all(m.cluster_posts == sum(x.posts for x in members) for m in members)


def test_cell_polygon_ring(spark, folder):
    import json

    row = cells.cell_polygons(spark, folder).where(F.col("cell") == "gcp").first()
    if row is None:
        pytest.skip("no post in gcp")
    feature = json.loads(row.feature)
    ring = feature["geometry"]["coordinates"][0]
    assert ring == [[-1.40625, 50.625], [-1.40625, 52.03125], [0.0, 52.03125], [0.0, 50.625], [-1.40625, 50.625]]
    assert feature["properties"]["cell"] == "gcp"


def test_window_sample_laws(spark, folder):
    draws = samples.window_sample(spark, folder)
    buckets = samples.window_buckets(spark, folder)
    per_window = draws.groupBy("window_start").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("draw").alias("d"))
    assert per_window.where((F.col("n") != 10) | (F.col("d") != 10)).count() == 0
    assert per_window.count() == buckets.select("window_start").distinct().count()
    assert draws.join(buckets, ["status_id", "window_start"], "left_anti").count() == 0


def test_featured_post_belongs_to_its_window(spark, folder):
    featured = samples.featured_post(spark, folder)
    assert featured.where(window_start("window_start", 10) != F.col("window_start")).count() == 0
    geo = samples.geotagged_statuses(spark, folder).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    back = featured.join(geo.select("status_id", "created_at"), "status_id")
    assert back.where(window_start("created_at", 10) != F.col("window_start")).count() == 0
    assert back.count() == featured.count()


def test_area_affinity_ratios_sum_to_one(spark, folder):
    sums = affinity.area_affinity(spark, folder).groupBy("area_id", "word").agg(F.sum("ratio").alias("s"))
    assert sums.where(F.abs(F.col("s") - F.lit(1.0)) > 1e-9).count() == 0


def test_tracked_cell_decode_rejects_invalid_keys(spark, workdir):
    rows = [(1, "GCP"), (2, "gcpa"), (3, " gcp"), (4, ""), (5, None), (6, "ezs42"), (7, "0123456789bcd")]
    df = spark.createDataFrame(rows, "tracked_id bigint, geohash string")
    df.write.mode("overwrite").parquet(f"{workdir}/tracked_cells.parquet")
    got = {r.tracked_id: r for r in cells.tracked_cell_decode(spark, workdir).collect()}
    assert (got[1].cell, got[1].min_lat, got[1].min_lon, got[1].max_lat, got[1].max_lon) == ("gcp", 50.625, -1.40625, 52.03125, 0.0)
    assert all(got[i].cell is None and got[i].lat is None for i in (2, 3, 4, 5, 7))
    assert got[6].lat_err == 0.02197265625 and got[6].lon_err == 0.02197265625


def test_emoji_predictor_beats_majority_label(spark, folder, workdir):
    from postlens.operators import model as M

    rows = M.labelled_posts(posts(spark, folder, "text"))
    train, held = M.split_holdout(rows)
    predictions = model.emoji_predictor(spark, folder, f"{workdir}/model")
    acc, base = M.accuracy(predictions, train)
    assert acc >= base
    seen = {r.label for r in train.select("label").distinct().collect()}
    assert {r.predicted for r in predictions.select("predicted").distinct().collect()} <= seen
    assert predictions.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert predictions.count() == held.count()


def test_latest_sample_shows_only_the_last_closed_window(spark, workdir):
    import datetime as dt

    end = dt.datetime(2025, 3, 14, 18, 0, tzinfo=dt.timezone.utc)
    schema = (
        "status_id bigint, created_at timestamp, received_at timestamp, user_id bigint, lang string, text string, "
        "geo struct<lat: double, lon: double>"
    )
    rows = [
        (1, end - dt.timedelta(seconds=5), end, 1, "en", "x", (1.0, 2.0)),
        (2, end - dt.timedelta(seconds=15), end, 1, "en", "x", (3.0, 4.0)),
        (3, end - dt.timedelta(seconds=1), end, 1, "en", "x", None),
    ]
    spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/statuses.parquet")
    got = samples.latest_sample(spark, workdir).collect()
    assert sorted(r.draw for r in got) == list(range(1, 11))
    assert {(r.id, r.lat, r.lon) for r in got} == {("1", 1.0, 2.0)}
    empty = samples.latest_sample(spark, workdir, as_of=end + dt.timedelta(seconds=10)).collect()
    assert empty == []
