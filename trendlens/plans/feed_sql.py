"""Reference SQL (DuckDB dialect) for the raw-feed queries, over a view named ``feed_events``.

It uses DuckDB's own JSON functions, so it shares no parsing code with the
Spark jobs it checks.
"""

from trendlens.functions.emoji import EMOJI_PATTERN
from trendlens.plans.posts_sql import FREQUENCY_TABLES_UNION_SQL, normalized

_COUNTERS = ("retweet_count", "reply_count", "quote_count", "favorite_count")
_NUMBER = "('BIGINT', 'UBIGINT', 'DOUBLE')"


def _lenient(expr: str) -> str:
    return rf"TRY_CAST(regexp_extract({expr}, '^[ \t\n\x0B\f\r]*([+-]?[0-9]+)', 1) AS BIGINT)"


FEED = f"""
feed_docs AS (
  SELECT line_id, received_at, value,
         CASE WHEN try(json_type(value)) = 'OBJECT' THEN value END AS doc
  FROM feed_events
),
feed_parsed AS (
  SELECT line_id, received_at, value, doc,
    json_extract_string(doc, '$.id_str') AS id_str,
    json_extract_string(doc, '$.text') AS text,
    json_extract_string(doc, '$.created_at') AS created_at,
    CASE WHEN json_type(doc, '$.user') <> 'NULL' THEN CAST(json_extract(doc, '$.user') AS VARCHAR) END AS "user",
    json_extract_string(doc, '$.place.country') AS country,
    json_extract_string(doc, '$.place.full_name') AS full_name,
    json_extract_string(doc, '$.place.place_type') AS place_type,
    json_extract_string(doc, '$.extended_tweet.full_text') AS full_text,
    {", ".join(f"json_extract_string(doc, '$.{c}') AS {c}" for c in _COUNTERS)},
    json_extract_string(doc, '$.lang') AS lang,
    CASE WHEN json_type(doc, '$.lon') IN {_NUMBER} THEN CAST(json_extract_string(doc, '$.lon') AS DOUBLE) END AS lon,
    CASE WHEN json_type(doc, '$.lat') IN {_NUMBER} THEN CAST(json_extract_string(doc, '$.lat') AS DOUBLE) END AS lat,
    json_type(doc, '$.id_str') AS id_str_type,
    json_type(doc, '$.text') AS text_type,
    json_type(doc, '$.user') AS user_type,
    json_type(doc, '$.place') AS place_json_type,
    json_type(doc, '$.created_at') AS created_at_type,
    json_type(doc, '$.extended_tweet.full_text') AS full_text_type
  FROM feed_docs
),
feed_labelled AS (
  SELECT *,
    CASE
      WHEN doc IS NULL THEN 'malformed_json'
      WHEN NOT (coalesce(user_type IN ('OBJECT', 'ARRAY'), false)
                AND coalesce(id_str_type = 'VARCHAR', false)
                AND coalesce(text_type = 'VARCHAR', false)) THEN 'not_a_post'
      WHEN place_json_type IS NULL OR place_json_type = 'NULL' THEN 'missing_place'
      WHEN NOT coalesce(created_at_type = 'VARCHAR', false)
           OR len(string_split(created_at, ' ')) < 4 THEN 'bad_created_at'
    END AS reject_reason
  FROM feed_parsed
),
feed_accepted AS (
  SELECT *,
    string_split(created_at, ' ')[1] AS day,
    string_split(string_split(created_at, ' ')[4], ':')[1] AS hour,
    string_split(string_split(created_at, ' ')[4], ':')[2] AS minute,
    CASE WHEN regexp_full_match(created_at, '[A-Za-z]{{3}} [A-Za-z]{{3}} [0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}} [0-9]{{4}}')
         THEN try_strptime(substr(created_at, 5), '%b %d %H:%M:%S %z %Y') END AS ts,
    coalesce(regexp_extract_all(text, '(?:^| )(#[^ ]+)', 1), []) AS raw_hashtags,
    coalesce(regexp_extract_all(text, '{EMOJI_PATTERN}', 0), []) AS emojis
  FROM feed_labelled WHERE reject_reason IS NULL
)"""


def with_feed(select: str) -> str:
    return f"WITH {FEED}\n{select}"


RESOLVED = (
    "CASE WHEN full_text_type = 'VARCHAR' THEN full_text WHEN text_type = 'VARCHAR' THEN text END"
)

PARSE_FEED_EVENTS_SQL = with_feed(
    'SELECT line_id, id_str, text, created_at, "user", country, full_name, place_type, full_text, '
    f"{', '.join(_COUNTERS)}, lang, lon, lat FROM feed_parsed"
)
VALIDATE_FEED_EVENTS_SQL = with_feed("SELECT line_id, reject_reason FROM feed_labelled")
REJECT_REASON_COUNTS_SQL = with_feed(
    "SELECT reject_reason, count(*) AS lines FROM feed_labelled GROUP BY reject_reason"
)
FLATTEN_FEED_EVENTS_SQL = with_feed(
    "SELECT line_id, id_str AS post_id, text, created_at, country, full_name AS location, place_type, "
    '"user" AS user_json FROM feed_accepted'
)
DERIVE_TIME_PARTS_SQL = with_feed(
    "SELECT line_id, day, hour, minute, CASE WHEN minute IS NOT NULL THEN hour || ':' || minute END "
    "AS hour_and_minute, ts FROM feed_accepted"
)
COERCE_ENGAGEMENT_COUNTERS_SQL = with_feed(
    f"SELECT line_id, {', '.join(f'{_lenient(c)} AS {c}' for c in _COUNTERS)} FROM feed_accepted"
)
EXTRACT_HASHTAGS_SQL = with_feed("SELECT line_id, raw_hashtags AS hashtags FROM feed_accepted")
NORMALIZE_HASHTAGS_SQL = with_feed(
    f"SELECT line_id, list_transform(raw_hashtags, lambda h: {normalized('h')}) AS hashtags FROM feed_accepted"
)
EXTRACT_EMOJIS_SQL = with_feed("SELECT line_id, emojis FROM feed_accepted")
INGEST_FEED_EVENTS_SQL = with_feed(
    "SELECT line_id, id_str AS post_id, ts, text, created_at, country, full_name AS location, place_type, "
    f"emojis, list_transform(raw_hashtags, lambda h: {normalized('h')}) AS hashtags, hour, minute, "
    "CASE WHEN minute IS NOT NULL THEN hour || ':' || minute END AS hour_and_minute, day, "
    f"{', '.join(f'{_lenient(c)} AS {c}' for c in _COUNTERS)}, "
    '"user" AS user_json FROM feed_accepted'
)
INGEST_FEED_STREAM_SQL = INGEST_FEED_EVENTS_SQL
RESOLVE_FULL_TEXT_SQL = with_feed(
    f"SELECT line_id, text FROM (SELECT line_id, {RESOLVED} AS text FROM feed_parsed) WHERE text IS NOT NULL"
)
EVENTS_IN_BOUNDING_BOX_SQL = with_feed(
    "SELECT line_id, lon, lat FROM feed_parsed "
    "WHERE lon BETWEEN -124.848974 AND -66.885444 AND lat BETWEEN 24.396308 AND 49.384358"
)
EVENTS_WITH_KEYWORDS_SQL = with_feed(
    f"SELECT line_id FROM feed_parsed WHERE contains(lower({RESOLVED}), '#')"
)
EVENTS_IN_LANGUAGES_SQL = with_feed("SELECT line_id, lang FROM feed_parsed WHERE lang IN ('en')")
LIVE_TEXTS = (
    f"SELECT line_id, {RESOLVED} AS value FROM feed_parsed "
    f"WHERE lang IN ('en') AND contains(lower({RESOLVED}), '#')"
)
RELAY_FEED_TO_TEXT_LINES_SQL = with_feed(LIVE_TEXTS)
LIVE_PATH_HASHTAG_COUNTS_SQL = with_feed(
    "SELECT word, count(*) AS count FROM (SELECT unnest(regexp_split_to_array(value, '[ \r\n]')) AS word "
    f"FROM ({LIVE_TEXTS})) WHERE starts_with(word, '#') AND length(word) > 1 GROUP BY word"
)
BOX_LOCATION_COUNTS_SQL = with_feed(
    "SELECT full_name AS location, count(*) AS count FROM feed_accepted "
    "WHERE lon BETWEEN -124.848974 AND -66.885444 AND lat BETWEEN 24.396308 AND 49.384358 GROUP BY 1"
)
LATE_ARRIVALS_SQL = with_feed(
    "SELECT line_id, id_str AS post_id, ts, received_at, "
    "CAST(floor((epoch_us(received_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS delay_seconds "
    "FROM feed_accepted WHERE ts IS NOT NULL AND epoch_us(received_at) - epoch_us(ts) > 3600000000"
)
STREAM_HASHTAG_COUNTS_BY_HOUR_SQL = with_feed(
    "SELECT hour, hashtag, count(*) AS count FROM (SELECT hour, "
    f"unnest(list_transform(raw_hashtags, lambda h: {normalized('h')})) AS hashtag FROM feed_accepted) "
    "GROUP BY hour, hashtag"
)
STREAM_LOCATION_COUNTS_SQL = with_feed(
    "SELECT full_name AS location, count(*) AS count FROM feed_accepted GROUP BY 1"
)
STREAM_EMOJI_COUNTS_SQL = with_feed(
    "SELECT emoji, count(*) AS count FROM (SELECT unnest(emojis) AS emoji FROM feed_accepted) GROUP BY emoji"
)
STREAM_TIME_COUNTS_SQL = with_feed(
    "SELECT hour, minute, count(*) AS count FROM feed_accepted GROUP BY hour, minute"
)
STREAM_DEDUPE_POSTS_SQL = with_feed(
    "SELECT id_str AS post_id, line_id, received_at FROM (SELECT *, row_number() OVER "
    "(PARTITION BY id_str ORDER BY line_id) AS n FROM feed_accepted) WHERE n = 1"
)
FEED_GAPS_SQL = """
SELECT gap_start, gap_end, CAST(floor((epoch_us(gap_end) - epoch_us(gap_start)) / 1000000) AS BIGINT) AS seconds
FROM (SELECT lag(received_at) OVER (ORDER BY received_at) AS gap_start, received_at AS gap_end
      FROM (SELECT DISTINCT received_at FROM feed_events WHERE received_at IS NOT NULL))
WHERE epoch_us(gap_end) - epoch_us(gap_start) > 600000000
"""
HASHTAG_VELOCITY_ALERTS_SQL = with_feed(
    f"""SELECT * FROM (
  SELECT h.hour_start, h.hashtag, h.count, coalesce(sum(b.count), 0) / 24 AS trailing_avg
  FROM hourly h LEFT JOIN hourly b ON b.hashtag = h.hashtag
    AND b.hour_start < h.hour_start AND b.hour_start >= h.hour_start - INTERVAL 24 HOUR
  GROUP BY ALL)
WHERE count >= 3 AND count > 3 * trailing_avg
  AND hour_start < (SELECT date_trunc('hour', max(received_at)) FROM feed_events)"""
).replace(
    "\nSELECT * FROM (",
    f""", hourly AS (
  SELECT date_trunc('hour', received_at) AS hour_start, hashtag, count(*) AS count
  FROM (SELECT received_at, unnest(list_transform(raw_hashtags, lambda h: {normalized('h')})) AS hashtag FROM feed_accepted)
  GROUP BY ALL)
SELECT * FROM (""",
)
LOAD_FEED_INTO_POSTS_SQL = f"""
WITH ingested AS ({INGEST_FEED_EVENTS_SQL}),
deleted AS (
  SELECT json_extract_string(value, '$.delete.status.id_str') AS post_id FROM feed_events
  WHERE try(json_type(value)) = 'OBJECT' AND json_type(value, '$.delete.status.id_str') = 'VARCHAR'
)
SELECT * FROM (
  SELECT * FROM posts
  UNION ALL
  SELECT * EXCLUDE (line_id, n) FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY line_id) AS n FROM ingested)
  WHERE n = 1 AND post_id NOT IN (SELECT post_id FROM posts WHERE post_id IS NOT NULL)
) WHERE post_id IS NULL OR post_id NOT IN (SELECT post_id FROM deleted)
"""
UPDATE_TREND_REPORT_SQL = f"""
WITH old_counts AS ({FREQUENCY_TABLES_UNION_SQL}),
batch AS ({INGEST_FEED_EVENTS_SQL}),
new_counts AS ({FREQUENCY_TABLES_UNION_SQL.replace("FROM posts", "FROM batch")})
SELECT n.kind, n.item, coalesce(o.count, 0) AS old_count, coalesce(o.count, 0) + n.count AS new_count
FROM new_counts n LEFT JOIN old_counts o ON o.kind = n.kind AND o.item IS NOT DISTINCT FROM n.item
"""
STREAM_REJECT_REASON_COUNTS_SQL = REJECT_REASON_COUNTS_SQL
