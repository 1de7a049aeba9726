"""Stored dataset selection, the folder layout, migration re-runs and backfill merges."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from postlens.plans import affinity, storage
from postlens.plans import text as text_plans
from postlens.sources import datasets

NAMES = [
    "start2025-03-13T14:00:00.100Z_window60000ms.parquet",
    "start2025-03-13T14:01:00.200Z_window60000ms (copy).parquet",
    "start2025-03-13T14:02:00.300Z_window60000ms.parquet.tmp",
    "_temporary_start2025-03-13T14:03:00.400Z_window60000ms.parquet",
    "start2025-03-13T11:00:10.000Z_window10000ms.parquet",
]


def table(spark):
    rows = [(n, 1741874400100 + i, 60000, f"w{i}", i + 1) for i, n in enumerate(NAMES)]
    return spark.createDataFrame(rows, "dataset string, _1 bigint, _2 bigint, _3 string, _4 bigint")


def test_whole_name_match(spark):
    df = table(spark)

    def names(pattern):
        return {r.dataset for r in datasets.select_datasets(df, pattern).collect()}

    assert names(datasets.ANY_DATASET) == {NAMES[0], NAMES[1], NAMES[3], NAMES[4]}
    assert names(datasets.WINDOW_DATASET) == {NAMES[0], NAMES[4]}
    assert names(r"start2025-03-13T1[45].*_window60000ms\.parquet") == {NAMES[0]}


def test_empty_match_fails_clearly(spark):
    with pytest.raises(datasets.NoDatasetsError):
        datasets.select_datasets(table(spark), r"nothing\.parquet")


def test_folder_layout(spark, workdir):
    for i, name in enumerate(NAMES):
        rows = [(1741874400100 + i, 60000, f"w{i}", i + 1)] * (i + 1)
        spark.createDataFrame(rows, "_1 bigint, _2 bigint, _3 string, _4 bigint").write.parquet(f"{workdir}/{name}")
    got = datasets.read_dataset_folder(spark, workdir, datasets.WINDOW_DATASET)
    counts = {r.dataset: r["count"] for r in got.groupBy("dataset").count().collect()}
    assert counts == {NAMES[0]: 1, NAMES[4]: 5}
    with pytest.raises(datasets.NoDatasetsError):
        datasets.list_datasets(spark, workdir, r"nothing\.parquet")


def test_named_rows_use_write_time(spark):
    row = datasets.word_count_rows(table(spark)).orderBy("word").first()
    assert row.emitted_at.replace(tzinfo=None) == dt.datetime(2025, 3, 13, 14, 0, 0, 100000)
    assert row.window_ms == 60000 and row.word == "w0"


def test_migration_rerun_replaces(spark, data_dir, workdir):
    folder = f"{data_dir}/sf0.001"
    first = storage.migrate_stored_word_counts(spark, folder, f"{workdir}/t").count()
    again = storage.migrate_stored_word_counts(spark, folder, f"{workdir}/t").count()
    assert first == again > 0


def test_migration_replaces_datasets_not_dates(spark, workdir):
    schema = "dataset string, _1 bigint, _2 bigint, _3 string, _4 bigint"
    for k, (name, word) in enumerate([(NAMES[0], "a"), (NAMES[0].replace("T14", "T15"), "b"), (NAMES[0], "c")]):
        spark.createDataFrame([(name, 1741874400100, 60000, word, 1)], schema).write.parquet(f"{workdir}/{k}/stored_word_counts.parquet")
        table = storage.migrate_stored_word_counts(spark, f"{workdir}/{k}", f"{workdir}/t")
    assert sorted(r.word for r in table.collect()) == ["b", "c"]


def test_dataset_names_of_a_folder_are_decoded(spark, workdir):
    name = "start2025-03-13T14:00:00+00:00_window60000ms (copy).parquet"
    spark.createDataFrame([(1, 60000, "a", 1)], "_1 bigint, _2 bigint, _3 string, _4 bigint").write.parquet(f"{workdir}/{name}")
    assert datasets.read_dataset_folder(spark, workdir).first()["dataset"] == name


def test_backfill_empties_windows_and_dates_without_pairs(spark, workdir):
    schema = "status_id long, created_at timestamp, received_at timestamp, user_id long, lang string, text string, geo struct<lat: double, lon: double>"

    def backfill(k, *texts):
        rows = [(i, t, t, 1, "en", text, None) for i, (t, text) in enumerate(texts)]
        spark.createDataFrame(rows, schema).write.parquet(f"{workdir}/{k}/statuses.parquet")
        return sorted(r.word for r in storage.backfill_pair_counts(spark, f"{workdir}/{k}", f"{workdir}/t").collect())

    first, second = dt.datetime(2025, 3, 14, 9, tzinfo=dt.timezone.utc), dt.datetime(2025, 3, 15, 9, tzinfo=dt.timezone.utc)
    assert backfill(0, (first, "plain")) == []
    assert backfill(1, (first, "a 😄"), (second, "b 😄")) == ["a", "b", "😄", "😄"]
    assert backfill(2, (second, "no more")) == ["a", "😄"]


def span(counts):
    return counts.selectExpr("min(window_start)", "max(window_start)").first()


def test_backfill_is_idempotent_and_keeps_other_windows(spark, workdir):
    target = f"{workdir}/pairs"
    old = spark.createDataFrame(
        [
            (dt.datetime(2025, 3, 14, 9, 0, tzinfo=dt.timezone.utc), 60000, "keep", "😄", 5),
            (dt.datetime(2025, 3, 14, 12, 1, tzinfo=dt.timezone.utc), 60000, "stale", "😄", 7),
        ],
        "window_start timestamp, window_ms bigint, word string, emoji string, count bigint",
    )
    storage.merge_window_counts(spark, old, target, *span(old))
    fresh = spark.createDataFrame(
        [
            (dt.datetime(2025, 3, 14, 12, 0, tzinfo=dt.timezone.utc), 60000, "new", "😂", 2),
            (dt.datetime(2025, 3, 14, 12, 2, tzinfo=dt.timezone.utc), 60000, "new", "😂", 3),
        ],
        "window_start timestamp, window_ms bigint, word string, emoji string, count bigint",
    )
    storage.merge_window_counts(spark, fresh, target, *span(fresh))
    once = sorted((r.word, r["count"]) for r in spark.read.parquet(target).collect())
    storage.merge_window_counts(spark, fresh, target, *span(fresh))
    twice = sorted((r.word, r["count"]) for r in spark.read.parquet(target).collect())
    assert once == twice == [("keep", 5), ("new", 2), ("new", 3)]


def test_sample_of_stored_rows_counts_positions(spark, workdir):
    rows = [(NAMES[0], 1741874400100, 60000, "same", 1)] * 6 + [(NAMES[2], 1741874400100, 60000, "tmp", 1)] * 20
    rows += [(NAMES[1], 1741874400100, 60000, f"w{i}", i) for i in range(8)]
    spark.createDataFrame(rows, "dataset string, _1 bigint, _2 bigint, _3 string, _4 bigint").coalesce(1).write.parquet(
        f"{workdir}/stored_word_counts.parquet"
    )
    first = storage.sample_stored_word_counts(spark, workdir, seed=5).collect()
    again = storage.sample_stored_word_counts(spark, workdir, seed=5).collect()
    assert len(first) == 10 and sorted(map(tuple, first)) == sorted(map(tuple, again))
    assert all(r.word != "tmp" for r in first)
    assert sum(1 for r in first if r.word == "same") <= 6


def test_sample_of_stored_rows_fails_without_datasets(spark, workdir):
    rows = [("x.parquet.tmp", 1, 60000, "a", 1)]
    spark.createDataFrame(rows, "dataset string, _1 bigint, _2 bigint, _3 string, _4 bigint").write.parquet(
        f"{workdir}/stored_word_counts.parquet"
    )
    with pytest.raises(datasets.NoDatasetsError):
        storage.sample_stored_word_counts(spark, workdir)


def test_one_dataset_per_window_and_reports_from_the_folder(spark, data_dir, workdir):
    """Counts written window by window read back whole, a second run replaces them, and a sample reads the folder."""
    folder, stored = f"{data_dir}/sf0.001", f"{workdir}/stored_pair_counts"
    counts = text_plans.windowed_pair_counts(spark, folder)
    for _ in range(2):
        reports = affinity.feed_folder_reports(spark, folder, stored).collect()
        back = datasets.pair_count_rows(datasets.read_dataset_folder(spark, stored, datasets.WINDOW_DATASET, pairs=True))
        starts = back.selectExpr("emitted_at - make_dt_interval(0, 0, 0, window_ms / 1000) AS window_start", "window_ms", "word", "emoji", "count")
        assert starts.exceptAll(counts).count() == 0 and counts.exceptAll(starts).count() == 0
    names = {r.dataset for r in back.select("dataset").distinct().collect()}
    assert len(names) == counts.select("window_start").distinct().count()
    assert "start2025-03-14T12:01:00.000Z_window60000ms.parquet" in names
    plain = affinity.emoji_affinity_reports(spark, workdir).collect()
    assert [r[1:] for r in reports if r.report == "top_affinity_plain"] == [tuple(r) for r in plain]
    assert {r.report for r in reports} <= {"top_pairs", "top_words", "top_affinity_raw", "top_affinity_supported", "top_affinity_plain"}
    datasets.write_dataset_folder(text_plans.windowed_word_counts(spark, folder), f"{workdir}/stored_word_counts")
    assert storage.sample_stored_word_counts(spark, workdir).distinct().count() == 10
