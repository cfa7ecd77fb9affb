"""Reference SQL (DuckDB dialect) for the posts queries, over a view named ``posts``.

Each constant states in plain SQL what the query of the same name returns;
the tests run it with DuckDB and compare its rows with the Spark result.
"""

from trendlens.functions.stopwords import DEFAULT_STOP_WORDS


def _quoted(words) -> str:
    return ", ".join("'" + w.replace("'", "''") + "'" for w in words)


STOP_WORD_LIST = _quoted(DEFAULT_STOP_WORDS)
LEGACY_HOUR_LIST = ", ".join(f"'{h:02d}'" for h in range(1, 24))


def normalized(expr: str) -> str:
    """SQL for the stored form of a hashtag expression."""
    return f"regexp_replace(lower({expr}), '[^a-z0-9# ]', '', 'g')"


ACCOUNT_ID = (
    "CASE WHEN try(json_type(user_json)) = 'OBJECT' "
    "AND try(json_type(user_json, '$.id')) IN ('BIGINT', 'UBIGINT') "
    "THEN TRY_CAST(json_extract_string(user_json, '$.id') AS BIGINT) END"
)

WORDS = "SELECT word FROM (SELECT unnest(string_split(text, ' ')) AS word FROM posts) WHERE word <> ''"
LOWER_TOKENS = (
    r"SELECT post_id, token FROM (SELECT post_id, "
    r"unnest(regexp_split_to_array(lower(text), '[ \t\n\x0B\f\r]')) AS token FROM posts) "
    r"WHERE token <> ''"
)
IMPORTANT = (
    f"SELECT token AS word FROM ({LOWER_TOKENS}) "
    f"WHERE token NOT IN ({STOP_WORD_LIST}) AND NOT regexp_matches(token, '[#@&-]')"
)
TAGS = "SELECT unnest(hashtags) AS hashtag FROM posts"
EMOJIS = "SELECT unnest(emojis) AS emoji FROM posts"

WORD_COUNTS_SQL = f"SELECT word, count(*) AS count FROM ({WORDS}) GROUP BY word"
IMPORTANT_WORD_COUNTS_SQL = f"SELECT word, count(*) AS count FROM ({IMPORTANT}) GROUP BY word"
EMOJI_COUNTS_SQL = f"SELECT emoji, count(*) AS count FROM ({EMOJIS}) GROUP BY emoji"
HASHTAG_COUNTS_SQL = f"SELECT hashtag, count(*) AS count FROM ({TAGS}) GROUP BY hashtag"
NORMALIZED_HASHTAG_COUNTS_SQL = (
    f"SELECT {normalized('hashtag')} AS hashtag, count(*) AS count FROM ({TAGS}) GROUP BY 1"
)
LOCATION_COUNTS_SQL = "SELECT location, count(*) AS count FROM posts GROUP BY location"
PLACE_TYPE_COUNTS_SQL = "SELECT place_type, count(*) AS count FROM posts GROUP BY place_type"
COUNTRY_COUNTS_SQL = (
    "SELECT country, count(*) AS posts, count(DISTINCT location) AS locations FROM posts GROUP BY country"
)
HASHTAG_COUNTS_BY_HOUR_SQL = (
    "SELECT hour, hashtag, count(*) AS count "
    "FROM (SELECT hour, unnest(hashtags) AS hashtag FROM posts) GROUP BY hour, hashtag"
)
HOUR_HASHTAGS_REFERENCE_HOURS_SQL = (
    "SELECT hashtag, count(*) AS count, hour "
    "FROM (SELECT hour, unnest(hashtags) AS hashtag FROM posts) "
    f"WHERE hour IN ({LEGACY_HOUR_LIST}) GROUP BY hour, hashtag"
)
EMOJI_COUNTS_BY_HOUR_SQL = (
    "SELECT hour, emoji, count(*) AS count "
    "FROM (SELECT hour, unnest(emojis) AS emoji FROM posts) GROUP BY hour, emoji"
)
TIME_COUNTS_SQL = "SELECT hour, minute, count(*) AS count FROM posts GROUP BY hour, minute"
POSTS_PER_DATE_HOUR_SQL = (
    "SELECT CAST(timezone('UTC', ts) AS DATE) AS date, CAST(hour(timezone('UTC', ts)) AS INTEGER) AS hour, "
    "count(*) AS rows, count(DISTINCT post_id) AS posts FROM posts WHERE ts IS NOT NULL GROUP BY 1, 2"
)
AVERAGE_COUNTS_SQL = f"""
SELECT
  (SELECT avg(count) FROM ({WORD_COUNTS_SQL})) AS word_avg,
  (SELECT avg(count) FROM ({EMOJI_COUNTS_SQL})) AS emoji_avg,
  (SELECT avg(count) FROM ({LOCATION_COUNTS_SQL})) AS location_avg,
  (SELECT avg(count) FROM ({HASHTAG_COUNTS_SQL})) AS hashtags_avg,
  (SELECT avg(count) FROM ({IMPORTANT_WORD_COUNTS_SQL})) AS important_words_avg
"""
BUILD_TREND_REPORT_SQL = AVERAGE_COUNTS_SQL
READ_AVERAGES_SQL = AVERAGE_COUNTS_SQL
FREQUENCY_TABLES_UNION_SQL = f"""
SELECT 'word' AS kind, word AS item, count FROM ({WORD_COUNTS_SQL})
UNION ALL SELECT 'important_word', word, count FROM ({IMPORTANT_WORD_COUNTS_SQL})
UNION ALL SELECT 'emoji', emoji, count FROM ({EMOJI_COUNTS_SQL})
UNION ALL SELECT 'hashtag', hashtag, count FROM ({HASHTAG_COUNTS_SQL})
UNION ALL SELECT 'location', location, count FROM ({LOCATION_COUNTS_SQL})
"""
DEDUPE_POSTS_SQL = (
    "SELECT post_id, count(*) AS copies, max(retweet_count) AS retweet_count, max(reply_count) AS reply_count, "
    "max(quote_count) AS quote_count, max(favorite_count) AS favorite_count FROM posts GROUP BY post_id"
)


def ranked(table_sql: str, key: str, k: int | None = None, count: str = "count") -> str:
    """Rows of a table with ``rank`` by count desc, key asc (NULL last), optionally the first k."""
    limit = f" WHERE rank <= {k}" if k is not None else ""
    return (
        f"SELECT * FROM (SELECT *, CAST(row_number() OVER (ORDER BY {count} DESC, {key} ASC NULLS LAST) "
        f"AS INTEGER) AS rank FROM ({table_sql})){limit}"
    )


RANKED_HASHTAG_COUNTS_SQL = ranked(HASHTAG_COUNTS_SQL, "hashtag")
TOP_WORDS_SQL = ranked(WORD_COUNTS_SQL, "word", 10)
TOP_IMPORTANT_WORDS_SQL = ranked(IMPORTANT_WORD_COUNTS_SQL, "word", 10)
TOP_HASHTAGS_SQL = ranked(HASHTAG_COUNTS_SQL, "hashtag", 10)
TOP_LOCATIONS_SQL = ranked(LOCATION_COUNTS_SQL, "location", 10)
TOP_EMOJIS_SQL = ranked(EMOJI_COUNTS_SQL, "emoji", 10)
TOP_HASHTAGS_FOR_HOUR_SQL = ranked(f"SELECT * FROM ({HASHTAG_COUNTS_BY_HOUR_SQL}) WHERE hour = '07'", "hashtag", 10)
TOP_HASHTAGS_PER_HOUR_SQL = f"""
SELECT * FROM (
  SELECT hour, hashtag, count,
    CAST(row_number() OVER (PARTITION BY hour ORDER BY count DESC, hashtag ASC NULLS LAST) AS INTEGER) AS rank
  FROM ({HASHTAG_COUNTS_BY_HOUR_SQL})) WHERE rank <= 20
"""
ACTIVITY_TIMELINE_SQL = (
    "SELECT hour, minute, count, CAST(row_number() OVER (ORDER BY hour ASC NULLS LAST, minute ASC NULLS LAST) "
    f"AS INTEGER) AS position FROM ({TIME_COUNTS_SQL})"
)
TOP_ENGAGED_POSTS_SQL = ranked(
    "SELECT post_id, max(coalesce(retweet_count, 0) + coalesce(favorite_count, 0)) AS engagement "
    "FROM posts GROUP BY post_id",
    "post_id",
    10,
    count="engagement",
)
TOP_POSTING_USERS_SQL = f"""
SELECT * FROM (
  SELECT user_id, posts, CAST(row_number() OVER (ORDER BY posts DESC, user_id ASC) AS INTEGER) AS rank
  FROM (SELECT user_id, count(DISTINCT post_id) AS posts
        FROM (SELECT post_id, {ACCOUNT_ID} AS user_id FROM posts) WHERE user_id IS NOT NULL GROUP BY user_id))
WHERE rank <= 10
"""
EXPLODE_WORDS_SQL = (
    "SELECT post_id, word FROM (SELECT post_id, unnest(string_split(text, ' ')) AS word FROM posts) "
    "WHERE word <> ''"
)
EXPLODE_LOWERCASE_TOKENS_SQL = LOWER_TOKENS
REMOVE_STOP_WORDS_SQL = f"SELECT post_id, token FROM ({LOWER_TOKENS}) WHERE token NOT IN ({STOP_WORD_LIST})"
DROP_NOISE_TOKENS_SQL = f"SELECT post_id, token FROM ({LOWER_TOKENS}) WHERE NOT regexp_matches(token, '[#@&-]')"
POSTS_WITH_HASHTAGS_SQL = "SELECT post_id, ts, hashtags FROM posts WHERE len(hashtags) > 0"
POSTS_IN_HOUR_SQL = "SELECT post_id, hour, minute FROM posts WHERE hour = '07'"

NORMALIZED_TAGS = f"SELECT *, {normalized('raw_tag')} AS hashtag FROM (SELECT *, unnest(hashtags) AS raw_tag FROM posts)"
DISTINCT_TAG_ROWS = (
    "SELECT * EXCLUDE (tags), unnest(tags) AS hashtag FROM ("
    f"SELECT *, list_distinct(list_transform(hashtags, lambda h: {normalized('h')})) AS tags FROM posts)"
)
HASHTAG_COUNTS_BY_WEEKDAY_SQL = (
    f"SELECT day, hashtag, count(*) AS count FROM ({NORMALIZED_TAGS}) GROUP BY day, hashtag"
)
HASHTAG_DAILY_COUNTS_SQL = (
    "SELECT CAST(timezone('UTC', ts) AS DATE) AS date, hashtag, count(*) AS count, "
    f"count(DISTINCT post_id) AS posts FROM ({NORMALIZED_TAGS}) WHERE ts IS NOT NULL GROUP BY 1, 2"
)
HASHTAG_DAY_OVER_DAY_SQL = f"""
WITH daily AS ({HASHTAG_DAILY_COUNTS_SQL})
SELECT d.date, d.hashtag, d.count, coalesce(p.count, 0) AS prev_count, d.count - coalesce(p.count, 0) AS change
FROM daily d LEFT JOIN daily p ON p.hashtag = d.hashtag AND p.date = d.date - 1
WHERE d.count > 0
"""
HASHTAG_FIRST_LAST_SEEN_SQL = (
    "SELECT hashtag, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS rows "
    f"FROM ({DISTINCT_TAG_ROWS}) GROUP BY hashtag"
)
TOP_HASHTAGS_PER_LOCATION_SQL = f"""
SELECT * FROM (
  SELECT location, hashtag, count,
    CAST(row_number() OVER (PARTITION BY location ORDER BY count DESC, hashtag ASC) AS INTEGER) AS rank
  FROM (SELECT location, hashtag, count(*) AS count FROM ({NORMALIZED_TAGS})
        WHERE location IS NOT NULL GROUP BY location, hashtag))
WHERE rank <= 5
"""
HASHTAG_ENGAGEMENT_SQL = (
    "SELECT hashtag, count(*) AS rows, coalesce(sum(retweet_count), 0) AS retweets, "
    "coalesce(sum(reply_count), 0) AS replies, coalesce(sum(quote_count), 0) AS quotes, "
    f"coalesce(sum(favorite_count), 0) AS favorites FROM ({DISTINCT_TAG_ROWS}) GROUP BY hashtag"
)
DISTINCT_USERS_PER_HASHTAG_SQL = (
    f"SELECT hashtag, count(DISTINCT {ACCOUNT_ID}) AS users, count(*) AS rows "
    f"FROM ({DISTINCT_TAG_ROWS}) GROUP BY hashtag"
)
HASHTAG_COOCCURRENCE_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, * FROM posts),
t AS (SELECT rid, unnest(list_distinct(list_transform(hashtags, lambda h: {normalized('h')}))) AS tag FROM r)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS rows
FROM t a JOIN t b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY 1, 2
"""
HASHTAG_COOCCURRENCE_CLUSTERS_SQL = f"""
WITH RECURSIVE pairs AS (SELECT * FROM ({HASHTAG_COOCCURRENCE_SQL}) WHERE rows >= 5),
edges AS (SELECT tag_a AS a, tag_b AS b FROM pairs UNION SELECT tag_b, tag_a FROM pairs),
reach(v, c) AS (
  SELECT a, a FROM edges
  UNION
  SELECT e.b, reach.c FROM reach JOIN edges e ON e.a = reach.v
),
comp AS (SELECT v AS hashtag, min(c) AS cluster FROM reach GROUP BY v)
SELECT hashtag, cluster, count(*) OVER (PARTITION BY cluster) AS size FROM comp
"""
BACKFILL_HASHTAGS_SQL = (
    "SELECT * REPLACE (list_transform(hashtags, lambda h: "
    f"{normalized('h')}) AS hashtags) FROM posts"
)

MENTIONS = (
    r"SELECT lower(unnest(regexp_extract_all(text, '(?:^|[ \t\n\x0B\f\r])(@[A-Za-z0-9_]+)', 1))) AS mention "
    "FROM posts"
)
MENTION_COUNTS_SQL = f"SELECT mention, count(*) AS count FROM ({MENTIONS}) GROUP BY mention"
TOP_MENTIONS_SQL = ranked(MENTION_COUNTS_SQL, "mention", 10)
HASHTAG_COUNTS_BY_WEEKDAY_HOUR_SQL = (
    f"SELECT day, hour, hashtag, count(*) AS count FROM ({NORMALIZED_TAGS}) GROUP BY day, hour, hashtag"
)
TRENDING_HASHTAGS_SQL = f"""
WITH daily AS ({HASHTAG_DAILY_COUNTS_SQL}),
scored AS (
  SELECT date, hashtag, count,
    CAST(coalesce(sum(count) OVER (PARTITION BY hashtag ORDER BY CAST(date - DATE '1970-01-01' AS BIGINT)
         RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) / 7 AS baseline
  FROM daily)
SELECT * FROM (
  SELECT date, hashtag, count, baseline, (count + 1) / (baseline + 1) AS lift,
    CAST(row_number() OVER (PARTITION BY date ORDER BY (count + 1) / (baseline + 1) DESC, count DESC, hashtag ASC)
         AS INTEGER) AS rank
  FROM scored WHERE count >= 3)
WHERE rank <= 10
"""
LOCAL_HASHTAG_LIFT_SQL = f"""
WITH pairs AS (
  SELECT location, hashtag, count(*) AS count FROM ({NORMALIZED_TAGS})
  WHERE location IS NOT NULL GROUP BY location, hashtag),
places AS (SELECT location, sum(count) AS place_total FROM pairs GROUP BY location),
tags AS (SELECT hashtag, sum(count) AS tag_total FROM pairs GROUP BY hashtag),
scored AS (
  SELECT p.location, p.hashtag, p.count,
    (CAST(p.count AS DOUBLE) / pl.place_total) / (CAST(t.tag_total AS DOUBLE) / (SELECT sum(count) FROM pairs)) AS lift
  FROM pairs p JOIN places pl USING (location) JOIN tags t USING (hashtag)
  WHERE p.count >= 5)
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY location ORDER BY lift DESC, count DESC, hashtag ASC) AS INTEGER)
    AS rank
  FROM scored)
WHERE rank <= 10
"""
HASHTAG_EMOJI_PAIRS_SQL = f"""
WITH r AS (SELECT row_number() OVER () AS rid, * FROM posts),
t AS (SELECT DISTINCT rid, tag FROM (SELECT rid, unnest(list_transform(hashtags, lambda h: {normalized('h')})) AS tag FROM r)
      WHERE tag IS NOT NULL),
e AS (SELECT DISTINCT rid, emoji FROM (SELECT rid, unnest(emojis) AS emoji FROM r) WHERE emoji IS NOT NULL),
pairs AS (SELECT t.tag AS hashtag, e.emoji, count(*) AS rows FROM t JOIN e USING (rid) GROUP BY 1, 2)
SELECT * FROM (
  SELECT hashtag, emoji, rows,
    CAST(row_number() OVER (PARTITION BY hashtag ORDER BY rows DESC, emoji ASC) AS INTEGER) AS rank
  FROM pairs)
WHERE rank <= 3
"""
HASHTAG_HOURLY_SPIKES_SQL = f"""
WITH hourly AS (
  SELECT CAST(floor(epoch(ts) / 3600) AS BIGINT) AS hour_number, hashtag, count(*) AS count
  FROM ({NORMALIZED_TAGS}) WHERE ts IS NOT NULL GROUP BY 1, 2),
scored AS (
  SELECT to_timestamp(hour_number * 3600) AS hour_start, hashtag, count,
    CAST(coalesce(sum(count) OVER (PARTITION BY hashtag ORDER BY hour_number
         RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING), 0) AS DOUBLE) / 24 AS trailing_mean
  FROM hourly)
SELECT hour_start, hashtag, count, trailing_mean, count / (trailing_mean + 1) AS ratio
FROM scored WHERE count >= 5 AND count / (trailing_mean + 1) >= 3.0
"""

ACCOUNT_PROFILES_SQL = f"""
WITH rows AS (SELECT *, {ACCOUNT_ID} AS user_id FROM posts),
latest AS (
  SELECT user_id, user_json AS j FROM rows WHERE user_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, user_json DESC) = 1
)
SELECT user_id,
  CASE WHEN json_type(j, '$.screen_name') = 'VARCHAR' THEN json_extract_string(j, '$.screen_name') END AS screen_name,
  CASE WHEN json_type(j, '$.name') = 'VARCHAR' THEN json_extract_string(j, '$.name') END AS name,
  CASE WHEN json_type(j, '$.followers_count') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract_string(j, '$.followers_count') AS BIGINT) END AS followers_count,
  CASE WHEN json_type(j, '$.verified') = 'BOOLEAN' THEN CAST(json_extract_string(j, '$.verified') AS BOOLEAN) END AS verified,
  posts, first_post, last_post
FROM latest JOIN (
  SELECT user_id, count(DISTINCT post_id) AS posts, min(ts) AS first_post, max(ts) AS last_post
  FROM rows WHERE user_id IS NOT NULL GROUP BY user_id) USING (user_id)
"""
SERVE_TREND_REPORT_SQL = " UNION ALL ".join(
    [
        f"SELECT '{board}' AS board, rank, {key} AS item, count FROM ({top})"
        for board, key, top in (
            ("words", "word", TOP_WORDS_SQL),
            ("important_words", "word", TOP_IMPORTANT_WORDS_SQL),
            ("hashtags", "hashtag", TOP_HASHTAGS_SQL),
            ("locations", "location", TOP_LOCATIONS_SQL),
            ("emojis", "emoji", TOP_EMOJIS_SQL),
        )
    ]
    + [f"SELECT 'times', position, hour || ':' || minute, count FROM ({ACTIVITY_TIMELINE_SQL})"]
)
