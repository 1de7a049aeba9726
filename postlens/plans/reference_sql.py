"""DuckDB SQL stating what the text, affinity and storage queries return, over the same tables
registered as views under their table names. The test suite runs it next to the Spark queries.

Shared pieces: ``uniq`` keeps each status's first delivery; ``toks`` splits like the JDK (U+0020 only,
trailing empty tokens dropped, all-space text has none); ``EMOJI`` is the U+1F000..U+1FFFF code point class.
"""

_UNIQ = """
uniq AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY received_at) AS rn FROM statuses
  ) WHERE rn = 1
)"""

_TOKENS = """
toks AS (
  SELECT status_id, created_at, text,
    CASE WHEN text IS NULL THEN NULL
         WHEN rtrim(text, ' ') = '' AND text <> '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(text, ' '), ' ') END AS words
  FROM uniq
)"""

_EMOJI_LISTS = """
emo AS (
  SELECT status_id, created_at, text, words,
    list_filter(m, lambda x, i: list_position(m, x) = i) AS em
  FROM (SELECT *, regexp_extract_all(text, '[\\x{1F000}-\\x{1FFFF}]') AS m FROM toks)
)"""

_PAIRS = """
pairs AS (
  SELECT DISTINCT status_id, created_at, unnest(words) AS word, em[len(em)] AS emoji
  FROM emo WHERE len(em) > 0
)"""

_WINDOW = "make_timestamp(epoch_us(created_at) - (epoch_us(created_at) % 60000000))"

STATUS_TOKENS_SQL = f"""
WITH {_UNIQ}, {_TOKENS}
SELECT status_id, CAST(generate_subscripts(words, 1) AS INTEGER) AS pos, unnest(words) AS word FROM toks
"""

WORD_COUNTS_SQL = f"""
WITH {_UNIQ}, {_TOKENS}
SELECT word, CAST(count(*) AS BIGINT) AS count FROM (SELECT unnest(words) AS word FROM toks) GROUP BY word
"""

WINDOWED_WORD_COUNTS_SQL = f"""
WITH {_UNIQ}, {_TOKENS}
SELECT window_start, CAST(60000 AS BIGINT) AS window_ms, word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT {_WINDOW} AS window_start, unnest(words) AS word FROM toks)
GROUP BY window_start, word
"""

STATUS_EMOJI_SQL = f"""
WITH {_UNIQ}, {_TOKENS}, {_EMOJI_LISTS}
SELECT status_id, emoji, CAST(first_pos AS INTEGER) AS first_pos,
  CAST(length(text) - length(replace(text, emoji, '')) AS INTEGER) AS occurrences
FROM (SELECT status_id, text, unnest(em) AS emoji, generate_subscripts(em, 1) AS first_pos FROM emo)
"""

WORD_EMOJI_PAIRS_SQL = f"""
WITH {_UNIQ}, {_TOKENS}, {_EMOJI_LISTS}, {_PAIRS}
SELECT status_id, word, emoji FROM pairs
"""

WORD_EMOJI_PAIRS_ALL_SQL = f"""
WITH {_UNIQ}, {_TOKENS}, {_EMOJI_LISTS}
SELECT DISTINCT status_id, word, emoji FROM (
  SELECT status_id, unnest(words) AS word, em FROM emo WHERE len(em) > 0
), LATERAL (SELECT unnest(em) AS emoji)
"""

WINDOWED_PAIR_COUNTS_SQL = f"""
WITH {_UNIQ}, {_TOKENS}, {_EMOJI_LISTS}, {_PAIRS}
SELECT {_WINDOW} AS window_start, CAST(60000 AS BIGINT) AS window_ms, word, emoji, CAST(count(*) AS BIGINT) AS count
FROM pairs GROUP BY ALL
"""

AFFINITY_FROM_STATUSES_SQL = f"""
WITH {_UNIQ}, {_TOKENS}, {_EMOJI_LISTS}, {_PAIRS},
t AS (SELECT word, emoji, CAST(count(*) AS BIGINT) AS emoji_count FROM pairs GROUP BY word, emoji),
c AS (SELECT *, CAST(sum(emoji_count) OVER (PARTITION BY word) AS BIGINT) AS overall_count FROM t)
SELECT word, emoji, emoji_count, overall_count, emoji_count::DOUBLE / overall_count AS ratio FROM c
WHERE emoji_count > 10 AND overall_count > 10 AND NOT regexp_matches(word, '[\\x{{1F000}}-\\x{{1FFFF}}]')
"""

EMOJI_COUNTS_BY_WINDOW_SQL = f"""
WITH {_UNIQ}, {_TOKENS}, {_EMOJI_LISTS}
SELECT window_start, emoji, CAST(count(*) AS BIGINT) AS posts,
  CAST(sum(length(text) - length(replace(text, emoji, ''))) AS BIGINT) AS occurrences
FROM (SELECT {_WINDOW} AS window_start, text, unnest(em) AS emoji FROM emo)
GROUP BY window_start, emoji
"""

WINDOW_GEOTAG_SHARE_SQL = f"""
WITH {_UNIQ}
SELECT {_WINDOW} AS window_start, CAST(count(*) AS BIGINT) AS posts,
  CAST(count(geo) AS BIGINT) AS geotagged,
  CAST(count(*) FILTER (WHERE regexp_matches(text, '[\\x{{1F000}}-\\x{{1FFFF}}]')) AS BIGINT) AS emoji_posts,
  count(geo)::DOUBLE / count(*) AS share
FROM uniq GROUP BY 1
"""

_STORED_PAIRS = """
sp AS (
  SELECT dataset, _3._1 AS word, _3._2.chars AS emoji, _4 AS count FROM stored_pair_counts
  WHERE regexp_full_match(dataset, '.+\\.parquet')
),
pt AS (
  SELECT word, emoji, CAST(sum(count) AS BIGINT) AS emoji_count FROM sp
  WHERE word IS NOT NULL AND emoji IS NOT NULL GROUP BY word, emoji
),
sc AS (
  SELECT word, emoji, emoji_count, CAST(sum(emoji_count) OVER (PARTITION BY word) AS BIGINT) AS overall_count,
    emoji_count::DOUBLE / sum(emoji_count) OVER (PARTITION BY word) AS ratio
  FROM pt
)"""

PAIR_TOTALS_SQL = f"WITH {_STORED_PAIRS} SELECT word, emoji, emoji_count FROM pt"

WORD_PAIR_TOTALS_SQL = f"WITH {_STORED_PAIRS} SELECT word, CAST(sum(emoji_count) AS BIGINT) AS overall_count FROM pt GROUP BY word"

PAIRS_IN_CONTEXT_SQL = f"WITH {_STORED_PAIRS} SELECT word, emoji, emoji_count, overall_count FROM sc"

AFFINITY_SCORES_SQL = f"WITH {_STORED_PAIRS} SELECT * FROM sc"

AFFINITY_SUPPORTED_SQL = f"WITH {_STORED_PAIRS} SELECT * FROM sc WHERE emoji_count > 10 AND overall_count > 10"

AFFINITY_PLAIN_WORDS_SQL = f"""WITH {_STORED_PAIRS} SELECT * FROM sc
WHERE emoji_count > 10 AND overall_count > 10 AND NOT regexp_matches(word, '[\\x{{1F000}}-\\x{{1FFFF}}]')"""

_RANKED = """
SELECT CAST(row_number() OVER (ORDER BY ratio DESC, word, emoji) AS INTEGER) AS rank, word, emoji, emoji_count,
  overall_count, ratio FROM ({inner}) ORDER BY ratio DESC, word, emoji LIMIT 10"""

TOP_AFFINITY_RAW_SQL = f"WITH {_STORED_PAIRS}" + _RANKED.format(inner="SELECT * FROM sc")
TOP_AFFINITY_SUPPORTED_SQL = f"WITH {_STORED_PAIRS}" + _RANKED.format(
    inner="SELECT * FROM sc WHERE emoji_count > 10 AND overall_count > 10"
)
TOP_AFFINITY_PLAIN_SQL = f"WITH {_STORED_PAIRS}" + _RANKED.format(
    inner="SELECT * FROM sc WHERE emoji_count > 10 AND overall_count > 10 "
    "AND NOT regexp_matches(word, '[\\x{1F000}-\\x{1FFFF}]')"
)

TOP_PAIRS_SQL = f"""WITH {_STORED_PAIRS}
SELECT CAST(row_number() OVER (ORDER BY emoji_count DESC, word, emoji) AS INTEGER) AS rank, word, emoji, emoji_count
FROM pt ORDER BY emoji_count DESC, word, emoji LIMIT 10"""

TOP_WORDS_SQL = f"""WITH {_STORED_PAIRS}, wt AS (SELECT word, CAST(sum(emoji_count) AS BIGINT) AS overall_count FROM pt GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY overall_count DESC, word) AS INTEGER) AS rank, word, overall_count
FROM wt ORDER BY overall_count DESC, word LIMIT 10"""

SCAN_STORED_DATASETS_SQL = """
SELECT dataset, make_timestamp(_1 * 1000) AS emitted_at, _2 AS window_ms, _3._1 AS word, _3._2.chars AS emoji, _4 AS count
FROM stored_pair_counts WHERE regexp_full_match(dataset, '.+\\.parquet')
"""

SCAN_DATASETS_BY_PATTERN_SQL = """
SELECT dataset, make_timestamp(_1 * 1000) AS emitted_at, _2 AS window_ms, _3 AS word, _4 AS count
FROM stored_word_counts WHERE regexp_full_match(dataset, 'start2025-03-13T1[45].*_window60000ms\\.parquet')
"""

FLATTEN_STORED_PAIRS_SQL = """
SELECT _3._1 AS word, _3._2.chars AS emoji, _4 AS count
FROM stored_pair_counts WHERE regexp_full_match(dataset, '.+\\.parquet')
"""

DUPLICATE_STATUS_REPORT_SQL = """
SELECT status_id, CAST(count(*) AS BIGINT) AS deliveries, min(received_at) AS first_received_at,
  max(received_at) AS last_received_at,
  count(DISTINCT (created_at, user_id, lang, text, geo)) > 1 AS conflicting
FROM statuses GROUP BY status_id HAVING count(*) > 1
"""

GEOTAGGED_STATUSES_SQL = f"""
WITH {_UNIQ}
SELECT status_id, created_at, geo.lat AS lat, geo.lon AS lon FROM uniq WHERE geo IS NOT NULL
"""

ARRIVAL_WINDOW_WORD_COUNTS_SQL = """
WITH t AS (
  SELECT make_timestamp(epoch_us(received_at) - (epoch_us(received_at) % 60000000)) AS window_start,
    CASE WHEN text IS NULL THEN NULL
         WHEN rtrim(text, ' ') = '' AND text <> '' THEN []::VARCHAR[]
         ELSE string_split(rtrim(text, ' '), ' ') END AS words
  FROM statuses
)
SELECT window_start, CAST(60000 AS BIGINT) AS window_ms, window_start + INTERVAL 60 SECOND AS emitted_at, word,
  CAST(count(*) AS BIGINT) AS count
FROM (SELECT window_start, unnest(words) AS word FROM t) GROUP BY window_start, word
"""
