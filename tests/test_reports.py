"""Reports, activity and samples compared with plain Python, and how often they scan the feed."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postlens.plans import affinity, cells, samples, storage, text
from postlens.sources import tables

MINUTE = dt.timedelta(minutes=1)


@pytest.fixture(scope="module")
def first(spark, data_dir):
    """The first delivery of every status, chosen in Python."""
    kept = {}
    for row in tables.statuses(spark, f"{data_dir}/sf0.001").orderBy("received_at").collect():
        kept.setdefault(row.status_id, row)
    return list(kept.values())


def start_of(row):
    return row.created_at.replace(second=0, microsecond=0)


def has_emoji(value):
    return any(0x1F000 <= ord(c) <= 0x1FFFF for c in value or "")


def test_user_window_activity(spark, data_dir, first):
    posts, emoji, windows = Counter(), Counter(), Counter()
    for row in first:
        key = start_of(row), row.user_id
        posts[key] += 1
        emoji[key] += has_emoji(row.text)
        windows[key[0]] += 1
    got = {(r.window_start, r.user_id): (r.posts, r.emoji_posts, r.share) for r in text.user_window_activity(spark, f"{data_dir}/sf0.001").collect()}
    assert got == {k: (n, emoji[k], n / windows[k[0]]) for k, n in posts.items()}


def test_top_emoji_by_window(spark, data_dir, first):
    used = defaultdict(Counter)
    for row in first:
        used[start_of(row)].update({c for c in row.text or "" if has_emoji(c)})
    expected = {
        (window, rank, emoji, n)
        for window, counts in used.items()
        for rank, (emoji, n) in enumerate(sorted(counts.items(), key=lambda e: (-e[1], e[0]))[:3], 1)
    }
    assert {tuple(r) for r in text.top_emoji_by_window(spark, f"{data_dir}/sf0.001").collect()} == expected


def test_latest_sample_draws_from_its_window_only(spark, data_dir, first):
    located = [r for r in first if r.geo and r.geo.lat is not None and r.geo.lon is not None]
    newest = max(r.created_at for r in located)
    start = newest.replace(second=newest.second // 10 * 10, microsecond=0)
    as_of = (start + dt.timedelta(seconds=10)).astimezone(dt.timezone.utc)
    inside = {str(r.status_id): (r.geo.lat, r.geo.lon) for r in located if r.created_at >= start}
    got = samples.latest_sample(spark, f"{data_dir}/sf0.001", as_of).collect()
    assert [r.draw for r in sorted(got, key=lambda r: r.draw)] == list(range(1, 11))
    assert all(inside[r.id] == (r.lat, r.lon) for r in got)


def test_location_feed(spark, data_dir, first):
    expected = {r.status_id: (r.geo.lat, r.geo.lon) for r in first if r.geo and r.geo.lat is not None and r.geo.lon is not None}
    got = {r.status_id: json.loads(r.json) for r in samples.location_feed(spark, f"{data_dir}/sf0.001").collect()}
    assert {k: (v["location"]["lat"], v["location"]["lon"]) for k, v in got.items()} == expected
    assert all(v["id"] == str(k) for k, v in got.items())


def test_cell_polygons_are_the_written_ones(spark, data_dir, workdir):
    folder = f"{data_dir}/sf0.001"
    got = cells.cell_polygons(spark, folder, output=f"{workdir}/cells").collect()
    counts = {r.cell: r.posts for r in cells.cell_counts(spark, folder).collect()}
    assert {r.cell: json.loads(r.feature)["properties"]["posts"] for r in got} == counts


@pytest.mark.parametrize("query", [text.user_window_activity, text.window_geotag_share, cells.adaptive_cell_split, cells.cell_polygons])
def test_feed_is_scanned_once_at_most(spark, data_dir, query):
    plan = query(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("received_at") == 0 or plan.count("Relation [") == 1


def test_reports_and_migrations_read_a_folder_of_datasets(spark, workdir):
    name = "start2025-03-13T14:0{}:00.100Z_window60000ms{}.parquet"
    for minute, copy in [(0, ""), (1, ""), (1, " (copy)")]:
        stamp = 1741874400100 + 60000 * minute
        pairs = spark.range(1).select(
            F.lit(stamp).alias("_1"), F.lit(60000).cast("long").alias("_2"),
            F.struct(F.lit("word").alias("_1"), F.struct(F.lit("🎉").alias("chars")).alias("_2")).alias("_3"), F.lit(6).cast("long").alias("_4"),
        )
        pairs.write.parquet(f"{workdir}/stored_pair_counts/{name.format(minute, copy)}")
        pairs.withColumn("_3", F.lit("word")).write.parquet(f"{workdir}/stored_word_counts/{name.format(minute, copy)}")
    report = affinity.emoji_affinity_reports(spark, workdir, show=lambda title, df: df.collect()).collect()
    assert [(r.word, r.emoji, r.emoji_count) for r in report] == [("word", "🎉", 18)]
    for migrate in (storage.migrate_stored_word_counts, storage.migrate_stored_pair_counts):
        assert {r.dataset for r in migrate(spark, workdir).collect()} == {name.format(0, ""), name.format(1, "")}
    assert storage.scan_stored_datasets(spark, workdir).count() == 3
