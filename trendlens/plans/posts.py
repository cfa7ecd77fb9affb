"""Queries over the stored post collection (``posts.parquet`` in ``data_dir``).

Each function reads the whole table with column pruning and returns a lazy
DataFrame; jobs that store results write under the session's checkpoint
folder and return what they stored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.operators import (
    approx,
    copies,
    counts,
    feed,
    filters,
    graph,
    hashtags,
    rankings,
    tokens,
    users,
)
from trendlens.plans import backfill, collection, report, report_update
from trendlens.sources.tables import read_lines, read_posts, table_path
from trendlens.workspace import new_run_dir

# Hour used by the single-hour queries when none is given.
DEFAULT_HOUR = 7
# Parameters of the leaderboards.
TOP_K = 10
TOP_K_PER_HOUR = 20
TOP_K_PER_LOCATION = 5
CLUSTER_MIN_ROWS = 5
EMOJIS_PER_TAG = 3
# Hours of the older per-hour hashtag table: 01 to 23, midnight left out.
LEGACY_HOURS = tuple(range(1, 24))


def posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored post collection of ``data_dir``, read with its explicit schema."""
    return read_posts(spark, table_path(data_dir, "posts"))


# Frequency tables -----------------------------------------------------------


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, count): every space-separated token of the post texts, case kept."""
    return counts.word_counts(posts(spark, data_dir))


def important_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(word, count): lower-cased tokens without stop words or tag/mention/entity/hyphen tokens."""
    return counts.important_word_counts(posts(spark, data_dir))


def emoji_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(emoji, count): occurrences of the stored emoji elements."""
    return counts.emoji_counts(posts(spark, data_dir))


def hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hashtag, count): occurrences of the stored hashtags, as stored."""
    return counts.hashtag_counts(posts(spark, data_dir))


def normalized_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hashtag, count): occurrences of the stored hashtags in normalized form."""
    return counts.normalized_hashtag_counts(posts(spark, data_dir))


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(mention, count): occurrences of @handles in the post texts, lower-cased."""
    return counts.mention_counts(posts(spark, data_dir))


def location_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(location, count): posts per place name, NULL as its own group."""
    return counts.location_counts(posts(spark, data_dir))


def country_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(country, posts, locations): posts and distinct place names per country."""
    return counts.country_counts(posts(spark, data_dir))


def place_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(place_type, count): posts per kind of place."""
    return counts.place_type_counts(posts(spark, data_dir))


def hashtag_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hour, hashtag, count): stored hashtags per stored hour of day, all hours."""
    return counts.hashtag_counts_by_hour(posts(spark, data_dir))


def hour_hashtags_reference_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-hour hashtag table in its older form: hours 01-23 only, columns (hashtag, count, hour)."""
    table = counts.hashtag_counts_by_hour(posts(spark, data_dir), hours=LEGACY_HOURS)
    return table.select("hashtag", "count", "hour")


def emoji_counts_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hour, emoji, count): stored emoji per stored hour of day."""
    return counts.emoji_counts_by_hour(posts(spark, data_dir))


def time_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hour, minute, count): posts per minute of the day."""
    return counts.time_counts(posts(spark, data_dir))


def posts_per_date_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """(date, hour, rows, posts): rows and distinct post ids per UTC date and hour."""
    return counts.posts_per_date_hour(posts(spark, data_dir))


def average_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the mean count of each of the five frequency tables."""
    return report.average_counts(report.report_tables(posts(spark, data_dir)))


def frequency_tables_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """(kind, item, count): the five frequency tables stacked."""
    p = posts(spark, data_dir)
    return counts.frequency_tables_union(
        [
            ("word", counts.word_counts(p)),
            ("important_word", counts.important_word_counts(p)),
            ("emoji", counts.emoji_counts(p)),
            ("hashtag", counts.hashtag_counts(p)),
            ("location", counts.location_counts(p)),
        ]
    )


def dedupe_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, copies, counters...): one row per post id with its highest counters."""
    return counts.dedupe_posts(posts(spark, data_dir))


# Leaderboards ----------------------------------------------------------------
#
# They read the tables of the last report on the same folder, or of the one in ``store``.


def _reported(
    table: str,
    count: Callable[[SparkSession, str], DataFrame],
    spark: SparkSession,
    data_dir: str,
    store: str | None,
) -> DataFrame:
    """The last report's stored ``table``; counted from the posts if the report has not run."""
    place = store or report.last_report(spark, data_dir)
    stored = report.stored_table(spark, place, table) if report.has_run(spark, place) else None
    return count(spark, data_dir) if stored is None else stored


def ranked_hashtag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hashtag, count, rank): the whole hashtag table in leaderboard order."""
    return rankings.rank_counts(hashtag_counts(spark, data_dir), "hashtag")


def top_words(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """(word, count, rank): the ten most frequent words."""
    return rankings.top_words(_reported("words", word_counts, spark, data_dir, store), TOP_K)


def top_important_words(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """(word, count, rank): the ten most frequent important words."""
    return rankings.top_important_words(_reported("important_words", important_word_counts, spark, data_dir, store), TOP_K)


def top_hashtags(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """(hashtag, count, rank): the ten most used stored hashtags."""
    return rankings.top_hashtags(_reported("hashtags", hashtag_counts, spark, data_dir, store), TOP_K)


def top_locations(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """(location, count, rank): the ten busiest places, NULL competing."""
    return rankings.top_locations(_reported("locations", location_counts, spark, data_dir, store), TOP_K)


def top_emojis(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """(emoji, count, rank): the ten most frequent emoji."""
    return rankings.top_emojis(_reported("emojis", emoji_counts, spark, data_dir, store), TOP_K)


def top_hashtags_for_hour(spark: SparkSession, data_dir: str, hour: int | str = DEFAULT_HOUR) -> DataFrame:
    """(hour, hashtag, count, rank): the ten leading hashtags of one hour of the day."""
    h = filters.pad_hour(hour)
    table = counts.hashtag_counts_by_hour(posts(spark, data_dir), hours=[h])
    return rankings.top_hashtags_for_hour(table, h, TOP_K)


def top_hashtags_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hour, hashtag, count, rank): every hour's twenty leading hashtags."""
    return rankings.top_hashtags_per_hour(hashtag_counts_by_hour(spark, data_dir), TOP_K_PER_HOUR)


def activity_timeline(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """(hour, minute, count, position): posts per minute in clock order."""
    return rankings.activity_timeline(_reported("times", time_counts, spark, data_dir, store))


def top_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """(mention, count, rank): the ten most mentioned handles."""
    return rankings.top_k(mention_counts(spark, data_dir), "mention", TOP_K)


def top_engaged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, engagement, rank): the ten posts with most retweets plus favorites."""
    return users.top_engaged_posts(posts(spark, data_dir), TOP_K)


def account_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account: latest profile, distinct posts, first and last post time."""
    return users.account_profiles(posts(spark, data_dir))


def copied_post_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, group_id, posts, accounts): posts whose words are at least 80 % the same as another's."""
    return copies.copied_post_groups(posts(spark, data_dir))


def top_posting_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, posts, rank): the ten accounts with most distinct posts."""
    return users.top_posting_users(posts(spark, data_dir), TOP_K)


# Token streams and row selections ---------------------------------------------


def explode_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, word): one row per non-empty space-separated token."""
    return tokens.explode_words(posts(spark, data_dir))


def explode_lowercase_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, token): one row per lower-cased white-space-separated token."""
    return tokens.explode_lowercase_tokens(posts(spark, data_dir))


def remove_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, token): the lower-cased tokens that are not stop words."""
    return tokens.remove_stop_words(explode_lowercase_tokens(spark, data_dir))


def drop_noise_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, token): the lower-cased tokens without tag, mention, entity or hyphen marks."""
    return tokens.drop_noise_tokens(explode_lowercase_tokens(spark, data_dir))


def posts_with_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(post_id, ts, hashtags): posts carrying at least one hashtag."""
    return filters.filter_has_hashtags(posts(spark, data_dir)).select("post_id", "ts", "hashtags")


def posts_in_hour(spark: SparkSession, data_dir: str, hour: int | str = DEFAULT_HOUR) -> DataFrame:
    """(post_id, hour, minute): posts of one hour of the day (7, '7' or '07')."""
    return filters.filter_hour(posts(spark, data_dir), hour).select("post_id", "hour", "minute")


# Normalized-hashtag analytics ------------------------------------------------


def hashtag_counts_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """(day, hashtag, count): normalized hashtags per stored weekday."""
    return hashtags.hashtag_counts_by_weekday(posts(spark, data_dir))


def hashtag_counts_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """(day, hour, hashtag, count): normalized hashtags per weekday and hour."""
    return hashtags.hashtag_counts_by_weekday_hour(posts(spark, data_dir))


def hashtag_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(date, hashtag, count, posts): normalized-hashtag use per UTC day."""
    return hashtags.hashtag_daily_counts(posts(spark, data_dir))


def hashtag_day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """(date, hashtag, count, prev_count, change): daily change of each tag."""
    return hashtags.hashtag_day_over_day(hashtag_daily_counts(spark, data_dir))


def trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ten rising normalized tags, by lift over their previous seven days."""
    return hashtags.trending_hashtags(hashtag_daily_counts(spark, data_dir), TOP_K)


def hashtag_hourly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hour_start, hashtag, count, trailing_mean, ratio): hours where a tag jumps 3x its last day."""
    return hashtags.hashtag_hourly_spikes(posts(spark, data_dir))


def hashtag_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hashtag, first_ts, last_ts, rows): when each normalized tag was used."""
    return hashtags.hashtag_first_last_seen(posts(spark, data_dir))


def top_hashtags_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """(location, hashtag, count, rank): each place's five leading tags."""
    return hashtags.top_hashtags_per_location(posts(spark, data_dir), TOP_K_PER_LOCATION)


def local_hashtag_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """(location, hashtag, count, lift, rank): each place's ten most over-represented tags."""
    return hashtags.local_hashtag_lift(posts(spark, data_dir), TOP_K)


def hashtag_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hashtag, rows, retweets, replies, quotes, favorites) per normalized tag."""
    return hashtags.hashtag_engagement(posts(spark, data_dir))


def distinct_users_per_hashtag(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hashtag, users, rows): distinct accounts and rows per normalized tag."""
    return hashtags.distinct_users_per_hashtag(posts(spark, data_dir))


def hashtag_emoji_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hashtag, emoji, rows, rank): the three emoji most often found with each normalized tag."""
    return hashtags.hashtag_emoji_pairs(posts(spark, data_dir), EMOJIS_PER_TAG)


def hashtag_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tag_a, tag_b, rows): posts rows holding both normalized tags."""
    return hashtags.hashtag_cooccurrence(posts(spark, data_dir))


def hashtag_cooccurrence_clusters(
    spark: SparkSession, data_dir: str, min_rows: int = CLUSTER_MIN_ROWS
) -> DataFrame:
    """Connected components of the graph of tag pairs seen together in >= ``min_rows`` rows."""
    pairs = hashtags.hashtag_cooccurrence(posts(spark, data_dir)).where(F.col("rows") >= min_rows)
    components = graph.connected_components(pairs, "tag_a", "tag_b")
    return components.select(
        F.col("vertex").alias("hashtag"), F.col("component").alias("cluster"), F.col("size").cast("bigint")
    )


# Estimates -------------------------------------------------------------------


def approx_distinct_hashtags_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hour, hashtags): estimated distinct normalized tags per hour."""
    return approx.approx_distinct_hashtags_per_hour(posts(spark, data_dir))


def approx_distinct_users_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """(location, users): estimated distinct accounts per place."""
    return approx.approx_distinct_users_per_location(posts(spark, data_dir))


def approx_top_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """(hashtag, est_count, rank): leading normalized tags from a bounded sketch."""
    return approx.approx_top_hashtags(posts(spark, data_dir), TOP_K)


def approx_counter_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """(counter, p50, p90, p99): estimated quantiles of each engagement counter."""
    return approx.approx_counter_quantiles(posts(spark, data_dir))


# Stored results --------------------------------------------------------------


def build_trend_report(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Run the batch report; return the mean row.

    The tables replace the last report on ``data_dir``, or those in ``store``.
    """
    target = store or report.last_report(spark, data_dir)
    return report.build_trend_report(posts(spark, data_dir), target)


def read_averages(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The mean row that the last report stored; the report runs first if it never has.

    A given ``store`` in which no report ran has no row.
    """
    return report.read_averages(spark, store or _stored_report(spark, data_dir))


def _stored_report(spark: SparkSession, data_dir: str) -> str:
    """Where the last report on ``data_dir`` is, after running it if it never has."""
    store = report.last_report(spark, data_dir)
    if not report.has_run(spark, store):
        report.build_trend_report(posts(spark, data_dir), store)
    return store


def serve_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """(board, rank, item, count): the dashboard's boards, answered from the last stored report."""
    return report.stored_boards(spark, _stored_report(spark, data_dir), TOP_K)


def update_trend_report(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """(kind, item, old_count, new_count): what the feed's posts change in the last report.

    The updated report goes to ``target``, a fresh folder by default.
    """
    batch = feed.enrich_posts(read_lines(spark, table_path(data_dir, "feed_events")))
    target = target or new_run_dir(spark, "updated-report")
    return report_update.update_trend_report(batch, _stored_report(spark, data_dir), target)


def load_feed_into_posts(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The post collection with the feed's new posts and without those it reports as deleted.

    It is stored in ``target``, a fresh folder by default, beside a quarantine of rejected lines.
    """
    lines = read_lines(spark, table_path(data_dir, "feed_events"))
    target = target or new_run_dir(spark, "post-collection")
    return collection.load_feed_into_posts(posts(spark, data_dir), lines, target)


def backfill_hashtags(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Backfill the posts table into ``target`` (a fresh folder by default) and return it."""
    out = target or new_run_dir(spark, "backfilled-posts")
    return backfill.run_backfill(spark, table_path(data_dir, "posts"), out)
