"""Compare queries with their DuckDB reference SQL on the smallest test tables."""

import duckdb
import pandas as pd
import pytest

from postlens.plans import affinity, quality, reference_sql as R, samples, storage, text

CASES = {
    "status_tokens": (text.status_tokens, R.STATUS_TOKENS_SQL),
    "status_emoji": (text.status_emoji, R.STATUS_EMOJI_SQL),
    "word_emoji_pairs": (text.word_emoji_pairs, R.WORD_EMOJI_PAIRS_SQL),
    "word_emoji_pairs_all": (text.word_emoji_pairs_all, R.WORD_EMOJI_PAIRS_ALL_SQL),
    "word_counts": (text.word_counts, R.WORD_COUNTS_SQL),
    "windowed_word_counts": (text.windowed_word_counts, R.WINDOWED_WORD_COUNTS_SQL),
    "windowed_pair_counts": (text.windowed_pair_counts, R.WINDOWED_PAIR_COUNTS_SQL),
    "emoji_counts_by_window": (text.emoji_counts_by_window, R.EMOJI_COUNTS_BY_WINDOW_SQL),
    "window_geotag_share": (text.window_geotag_share, R.WINDOW_GEOTAG_SHARE_SQL),
    "arrival_window_word_counts": (text.arrival_window_word_counts, R.ARRIVAL_WINDOW_WORD_COUNTS_SQL),
    "affinity_from_statuses": (affinity.affinity_from_statuses, R.AFFINITY_FROM_STATUSES_SQL),
    "pair_totals": (affinity.pair_totals, R.PAIR_TOTALS_SQL),
    "word_pair_totals": (affinity.word_pair_totals, R.WORD_PAIR_TOTALS_SQL),
    "pairs_in_context": (affinity.pairs_in_context, R.PAIRS_IN_CONTEXT_SQL),
    "affinity_scores": (affinity.affinity_scores, R.AFFINITY_SCORES_SQL),
    "affinity_supported": (affinity.affinity_supported, R.AFFINITY_SUPPORTED_SQL),
    "affinity_plain_words": (affinity.affinity_plain_words, R.AFFINITY_PLAIN_WORDS_SQL),
    "top_pairs": (affinity.top_pairs, R.TOP_PAIRS_SQL),
    "top_words": (affinity.top_words, R.TOP_WORDS_SQL),
    "top_affinity_raw": (affinity.top_affinity_raw, R.TOP_AFFINITY_RAW_SQL),
    "top_affinity_supported": (affinity.top_affinity_supported, R.TOP_AFFINITY_SUPPORTED_SQL),
    "top_affinity_plain": (affinity.top_affinity_plain, R.TOP_AFFINITY_PLAIN_SQL),
    "scan_stored_datasets": (storage.scan_stored_datasets, R.SCAN_STORED_DATASETS_SQL),
    "scan_datasets_by_pattern": (storage.scan_datasets_by_pattern, R.SCAN_DATASETS_BY_PATTERN_SQL),
    "flatten_stored_pairs": (storage.flatten_stored_pairs, R.FLATTEN_STORED_PAIRS_SQL),
    "duplicate_status_report": (quality.duplicate_status_report, R.DUPLICATE_STATUS_REPORT_SQL),
    "geotagged_statuses": (samples.geotagged_statuses, R.GEOTAGGED_STATUSES_SQL),
}

TABLES = ["statuses", "stored_pair_counts", "stored_word_counts", "areas", "tracked_cells", "socket_lines"]


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if pd.api.types.is_datetime64_any_dtype(df[c]):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]").astype("int64")
        elif df[c].dtype == object:
            df[c] = df[c].map(lambda v: v if v is None or isinstance(v, str) else repr(v))
    cols = list(df.columns)
    return df.sort_values(cols, na_position="first").reset_index(drop=True)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_reference_sql(spark, folder, name):
    query, sql = CASES[name]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    expected = _normalise(con.execute(sql).df())
    got = _normalise(query(spark, folder).toPandas())
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected)
    for c in expected.columns:
        if pd.api.types.is_float_dtype(expected[c]):
            assert ((got[c].astype(float) - expected[c].astype(float)).abs().fillna(0) <= 1e-9).all(), c
        else:
            assert (got[c].astype(str) == expected[c].astype(str)).all(), c
