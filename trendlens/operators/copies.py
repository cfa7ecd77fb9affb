"""Groups of posts with almost the same words, such as copy-and-paste campaigns.

Posts are compared as sets of words.  With a set's words ordered from the
rarest on, two sets that are similar enough share at least two of their first
few words, so each set is indexed by pairs of those (large sets, whose rare
words tell enough, by single ones).  The more posts there are, the more
unrelated ones share a key.  So keys carry 64 bits of their set (of large sets
also 1,024), which differ in no more places than the sets do, and only sets with a close one under the
same key go on.  Those are first compared with the least of them only.  That joins most of a campaign at once; what
remains apart is then compared with each other, so no link is missed and the
members of a large campaign are never all paired up.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.functions import json as J
from trendlens.functions import text as T
from trendlens.operators.graph import connected_components
from trendlens.workspace import new_run_dir

SIMILARITY = 80  # percent of all words of either post
SMALL = 64  # words up to which pairs of words are indexed
FREQUENT = 100_000  # words ordered by their counts; all others are rarer
BITS = "aggregate(words, 0L, (bits, w) -> bits ^ shiftleft(1L, cast(pmod(xxhash64(w), 64) as int)))"
MORE_BITS = f"""if(n > {SMALL}, transform(sequence(0, 15), i -> aggregate(
    filter(words, w -> pmod(shiftright(xxhash64(w), 6), 16) = i), 0L,
    (bits, w) -> bits ^ shiftleft(1L, cast(pmod(xxhash64(w), 64) as int)))), null)"""
NOT_WORDS = r"^(@|https?://)"


def _store_in(folder: str) -> Callable[[DataFrame, str], DataFrame]:
    """Writes rows to a table of the folder and reads them from there, so that they are computed once."""

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/{name}")

    return stored


def _word_set() -> Column:
    words = F.array_distinct(T.ascii_whitespace_split_lower("text"))
    return F.array_sort(F.filter(words, lambda w: (w != "") & ~w.rlike(NOT_WORDS)))


def _keys(percent: int) -> str:
    """SQL for the keys of a set whose ``words`` are ordered from the rarest on."""
    least = f"cast(ceil({percent} * n / 100) as int)"
    pairs = f"""transform(array(slice(words, 1, n - {least} + 2)), w -> flatten(transform(
        sequence(0, size(w) - 2), i -> transform(sequence(i + 1, size(w) - 1), j -> xxhash64(w[i], w[j])))))[0]"""
    single = f"transform(slice(words, 1, n - {least} + 1), w -> xxhash64(w))"
    none = "cast(array() as array<bigint>)"
    return f"concat(if({least} <= {SMALL}, {pairs}, {none}), if(n > {SMALL}, {single}, {none}))"


def _rarest_first(sets: DataFrame) -> Callable[[str], Column]:
    """Orders an array of words by how many of the ``sets`` have them."""
    counts = sets.select(F.explode("words").alias("word")).groupBy("word").count()
    frequent = counts.orderBy(F.desc("count"), "word").limit(FREQUENT).collect()
    known = sets.sparkSession.sparkContext.broadcast({word: count for word, count in frequent})

    @F.pandas_udf("array<string>")
    def ordered(words: pd.Series) -> pd.Series:
        count = known.value
        return words.map(lambda own: sorted(own, key=lambda word: (count.get(word, 0), word)))

    return ordered


def _close(percent: int) -> Column:
    """Whether sizes and bits of the rows a and b allow their sets to be similar enough."""
    most = f"(100 - {percent}) * (a.n + b.n) / (100 + {percent})"
    differ = "aggregate(zip_with(a.more_bits, b.more_bits, (x, y) -> bit_count(x ^ y)), 0, (sum, x) -> sum + x)"
    return F.expr(f"""100 * least(a.n, b.n) >= {percent} * greatest(a.n, b.n)
        and bit_count(a.bits ^ b.bits) <= {most} + 0.001 and coalesce({differ} <= {most} + 0.001, true)""")


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those (one, other) whose sets are similar enough."""
    one = sets.select(F.col("at").alias("one"), F.col("words").alias("one_words"))
    other = sets.select(F.col("at").alias("other"), F.col("words").alias("other_words"))
    shared = F.size(F.array_intersect("one_words", "other_words"))
    union = F.size("one_words") + F.size("other_words") - shared
    return pairs.join(one, "one").join(other, "other").where(100 * shared >= percent * union).select("one", "other")


def similar_sets(sets: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """(form, group): distinct word sets (form, words) joined by links; sets without one are left out.

    Two sets are linked if they share at least ``percent`` (75 or more) of the words of either.
    """
    if not 75 <= percent <= 100:
        raise ValueError("percent must be from 75 to 100")
    stored = _store_in(new_run_dir(sets.sparkSession, "similar-sets"))
    # A smaller set can't be this similar to a different one.
    sets = sets.where(F.size("words") * 100 >= percent * (F.size("words") + 1))
    sets = stored(sets.select(F.monotonically_increasing_id().alias("at"), "form", "words"), "sets")
    keys = stored(
        sets.select("at", _rarest_first(sets)("words").alias("words"))
        .withColumns({"n": F.size("words"), "bits": F.expr(BITS)})
        .withColumn("more_bits", F.expr(MORE_BITS))
        .select("at", "n", "bits", "more_bits", F.explode(F.array_distinct(F.expr(_keys(percent)))).alias("key")),
        "keys",
    )
    same_key, close = F.expr("a.key = b.key"), _close(percent)
    met = stored(keys.alias("a").join(keys.alias("b"), same_key & F.expr("a.at != b.at") & close, "left_semi"), "met")
    sets = stored(sets.join(met.select("at").distinct(), "at", "left_semi"), "met-sets")
    least = met.groupBy("key").agg(F.min(F.struct("at", "n", "bits", "more_bits")).alias("least")).select("key", "least.*")
    star = least.alias("a").join(met.alias("b"), same_key & F.expr("a.at < b.at") & close)
    star = star.select(F.col("a.at").alias("one"), F.col("b.at").alias("other")).distinct()
    links = stored(_verified(star, sets, percent), "links")
    joined = connected_components(links, "one", "other").select(F.col("vertex").alias("at"), "component")
    apart = met.join(joined, "at", "left").withColumn("component", F.coalesce("component", "at"))
    mixed = apart.groupBy("key").agg(F.min("component").alias("first"), F.max("component").alias("last"))
    apart = stored(apart.join(mixed.where("first < last").select("key"), "key"), "apart")
    rest = apart.alias("a").join(apart.alias("b"), same_key & F.expr("a.component < b.component") & close)
    rest = rest.select(F.col("a.at").alias("one"), F.col("b.at").alias("other")).distinct()
    found = connected_components(links.union(_verified(rest, sets, percent)), "one", "other")
    groups = sets.select(F.col("at").alias("component"), F.col("form").alias("group"))
    return (
        found.select(F.col("vertex").alias("at"), "component")
        .join(sets.select("at", "form"), "at").join(groups, "component").select("form", "group")
    )


def copied_post_groups(posts: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """(post_id, group_id, posts, accounts): every post whose words are almost those of another post.

    Case, order, repeats, mentions and links don't matter.  ``posts`` and
    ``accounts`` count the distinct ids in the group, which holds all posts
    joined by links; ``group_id`` is its least post id.
    """
    stored = _store_in(new_run_dir(posts.sparkSession, "copied-posts"))
    rows = posts.where("post_id is not null").select("post_id", _word_set().alias("words")).where("size(words) > 0")
    form = F.md5(F.array_join("words", " "))  # words hold no white space
    rows = stored(rows.select("post_id", form.alias("form"), "words"), "sets")
    sets = rows.groupBy("form").agg(F.first("words").alias("words"))
    members = rows.select("post_id", "form").join(similar_sets(sets, percent), "form", "left")
    members = stored(members.select("post_id", F.coalesce("group", "form").alias("group")), "members")
    # A post stored with several texts joins their groups.
    several = members.groupBy("post_id").agg(F.min("group").alias("group"), F.max("group").alias("last"))
    several = stored(several, "posts")
    bridges = members.join(several.where("group < last").select("post_id", F.col("group").alias("first")), "post_id")
    merged = connected_components(bridges.select("group", "first").distinct(), "group", "first")
    members = (
        several.select("post_id", "group")
        .join(merged.select(F.col("vertex").alias("group"), "component"), "group", "left")
        .select("post_id", F.coalesce("component", "group").alias("group"))
    )
    groups = members.groupBy("group").agg(F.min("post_id").alias("group_id"), F.count(F.lit(1)).alias("posts"))
    copied = stored(members.join(groups.where("posts > 1"), "group").select("post_id", "group_id", "posts"), "copied")
    accounts = (
        posts.select("post_id", J.account_id("user_json").alias("account"))
        .join(copied.select("post_id", "group_id"), "post_id")
        .groupBy("group_id")
        .agg(F.countDistinct("account").alias("accounts"))
    )
    return copied.join(accounts, "group_id").select("post_id", "group_id", "posts", "accounts")
