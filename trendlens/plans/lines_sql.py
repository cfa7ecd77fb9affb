"""Reference SQL (DuckDB dialect) for the live-text queries, over a view named ``feed_lines``."""

from trendlens.plans.posts_sql import ranked

RAW_TOKENS = (
    "SELECT line_id, word FROM (SELECT line_id, unnest(regexp_split_to_array(value, '[ \r\n]')) AS word "
    "FROM feed_lines) WHERE starts_with(word, '#') AND length(word) > 1"
)
EXPLODE_RAW_HASHTAGS_SQL = RAW_TOKENS
RAW_HASHTAG_COUNTS_SQL = f"SELECT word, count(*) AS count FROM ({RAW_TOKENS}) GROUP BY word"
LIVE_HASHTAG_LEADERBOARD_SQL = RAW_HASHTAG_COUNTS_SQL
LIVE_TOP_HASHTAGS_SQL = ranked(RAW_HASHTAG_COUNTS_SQL, "word", 10)
