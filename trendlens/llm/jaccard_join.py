"""Exact Jaccard join of texts in the metric space of their word n-gram sets.

The Jaccard distance is a metric, so distances to a few pivots tell which texts
can be close.  Pivots only tell texts apart that have something in common;
unrelated texts are all at distance 1.  The space is therefore first cut into
regions that lie further apart than the join reaches: a set is dealt into one
more piece than two linked sets can have differences, so linked sets agree in a
piece, and whatever hangs together through equal pieces is one region.  Only
pieces of several n-grams count: empty ones would hang unrelated texts together.

Within a region each text goes to the nearest of some pivots.  If x belongs to
pivot p, a text y within reach r of x is at most 2 r further from p than from
its own pivot, by the triangle inequality; texts in this window are copied to
p's region too.  So each text meets all its partners in the region it belongs
to.  Regions are split again until they are small, then joined exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.marks import Marks
from trendlens.llm.words import row_key
from trendlens.operators.graph import connected_components
from trendlens.workspace import new_run_dir

SHINGLE_WORDS = 3
PERCENT = 90
BAND = 1.25  # sizes of one band differ by this factor at most
MIX = np.uint64(0x9E3779B97F4A7C15)
SPARE = 8  # one more piece for so many differences, as some pieces are too small to tell
DEALS = 4  # ways to deal a set into pieces
DEAL_BY = np.array([pow(0xD1342543DE82EF95, deal, 2**64) for deal in range(DEALS)], np.uint64)
REGION_SHINGLES = 500_000  # of a region joined in one task
REGION_TEXTS = 4_000
PIVOTS = 12
WORTHWHILE = 3.0  # copies of each text, on average, up to which a split by pivots pays
SHRUNK = 0.75  # share of a region's texts that one pivot may keep
MARKS = 2**24  # remainders of row keys in the table of rows to look up
COUNTS_AT_ONCE = 2_000_000
TEXTS = "doc_id long, row long, n_shingles long, form long, pieces array<long>"
MEMBERS = "region string, form long, shingles array<long>, home boolean, other boolean"
LINKS = "form long, near long, links long"


def shingles(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit digests of the text's word n-grams, ASCII letters lower-cased.

    A text with fewer words is one n-gram; one without words has none.
    """
    found = (text or "").encode().lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    size = min(words, len(found))
    grams = map(b" ".join, zip(*(found[at:] for at in range(size))))
    return np.unique(np.fromiter(map(xxhash.xxh3_64_intdigest, grams), np.uint64, len(found) - size + 1))


def _band_starts() -> np.ndarray:
    starts = [1]
    while starts[-1] < 2**40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND)))
    return np.array(starts)


BAND_STARTS = _band_starts()


def pieces(digests: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two sets with at least ``percent`` similarity share one.

    A pair is compared in the size band of its smaller set, so a set takes
    part in the bands of all sizes that a smaller partner can have.

    Pieces of no or one digest are alike in many unrelated sets and give no
    key.  Linked sets whose equal pieces are all that small both have too few
    others, so both are dealt anew, and at last share one of their least digests.
    """
    size, least = digests.size, -(-digests.size * percent // 100)
    if not size:
        return np.zeros(0, np.int64)
    low, high = np.searchsorted(BAND_STARTS, [least, size], "right") - 1
    keys = []
    for band in range(max(low, 0), high + 1):
        most = int(BAND_STARTS[band + 1]) - 1  # the smaller set's size; it bounds the differences
        differences = most * (100 - percent) // percent
        count = differences + 1 + differences // SPARE
        for deal in range(DEALS):
            piece = (((digests * DEAL_BY[deal]) >> np.uint64(24)) % np.uint64(count)).astype(np.int64)
            order = np.argsort(piece, kind="stable")
            held, starts, sizes = np.unique(piece[order], return_index=True, return_counts=True)
            telling = sizes > 1
            name = (held[telling].astype(np.uint64) << np.uint64(16)) + np.uint64(band * 256 + deal + 1)
            keys.append((np.bitwise_xor.reduceat(digests[order], starts)[telling] ^ (name * MIX)) * MIX)
            if telling.sum() > differences:
                break
        else:
            keys.append((digests[: size - least + 1] ^ (np.uint64([band * 256]) * MIX)) * MIX)
    return np.concatenate(keys).view(np.int64)


def _shared(sets: list[np.ndarray], others: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
    """For some ``sets`` at a time, from which number on, how many digests each shares with each other."""
    every, column = np.unique(np.concatenate([*others, np.zeros(0, np.int64)]), return_inverse=True)
    owner = np.repeat(np.arange(len(others)), [own.size for own in others])[np.argsort(column, kind="stable")]
    starts = np.r_[0, np.cumsum(np.bincount(column, minlength=every.size))]
    places = [np.searchsorted(every, own) for own in sets]
    places = [at[every[np.minimum(at, every.size - 1)] == own] if every.size else at[:0] for at, own in zip(places, sets)]
    work = np.cumsum([0, *((starts[at + 1] - starts[at]).sum() + len(others) for at in places)])
    first = 0
    while first < len(sets):
        stop = max(first + 1, int(np.searchsorted(work, work[first] + COUNTS_AT_ONCE, "right")) - 1)
        at = np.concatenate(places[first:stop])
        row = np.repeat(np.arange(stop - first), [own.size for own in places[first:stop]])
        count = starts[at + 1] - starts[at]
        entry = np.repeat(starts[at] - np.r_[0, np.cumsum(count)[:-1]][: at.size], count)
        cell = np.repeat(row, count) * len(others) + owner[entry + np.arange(entry.size)]
        yield first, np.bincount(cell, minlength=(stop - first) * len(others)).reshape(stop - first, -1)
        first = stop


def join_region(members: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Every home text of a region with its number of partners and the least text it hangs on."""
    members = members.sort_values("home", ascending=False).drop_duplicates("form").sort_values("form")
    forms = members["form"].to_numpy()
    home, other = (np.flatnonzero(members[name].to_numpy(bool)) for name in ("home", "other"))
    sets = members["shingles"].tolist()
    sizes = np.array([own.size for own in sets], np.int64)
    links, ends = np.zeros(len(members), np.int64), [np.zeros((0, 2), np.int64)]
    for first, shared in _shared([sets[at] for at in home], [sets[at] for at in other]):
        own = home[first : first + len(shared)]
        union = sizes[own][:, None] + sizes[other] - shared
        left, right = np.nonzero((100 * shared >= percent * union) & (own[:, None] != other))
        links[own] += np.bincount(left, minlength=own.size)
        ends.append(np.column_stack([own[left], other[right]]))
    pairs = np.concatenate(ends)
    label = np.arange(len(members))
    while pairs.size:  # spread the least label; each round also follows labels to their own
        least = label[pairs].min(axis=1)
        after = label.copy()
        np.minimum.at(after, pairs[:, 0], least)
        np.minimum.at(after, pairs[:, 1], least)
        after = after[after]
        if (after == label).all():
            break
        label = after
    return pd.DataFrame({"form": forms, "near": forms[label], "links": links})


def _pivot_distances(sets: list[np.ndarray], pivots: list[np.ndarray]) -> np.ndarray:
    sizes, own = np.array([s.size for s in sets]), np.array([p.size for p in pivots])
    shared = np.concatenate([part for _, part in _shared(sets, pivots)])
    return 1 - shared / (sizes[:, None] + own - shared)


def _split(members: DataFrame, percent: int, folder: str) -> DataFrame:
    """Members of large regions dealt to smaller ones."""
    spark = members.sparkSession
    by_chance = Window.partitionBy("region").orderBy(F.xxhash64("form", "region"), "form")
    pivots = (
        members.withColumn("place", F.row_number().over(by_chance))
        .where(F.col("place") <= PIVOTS)
        .groupBy("region")
        .agg(F.collect_list("shingles").alias("pivots"), F.sum(F.size("shingles")).alias("size"))
    )

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, part in batch.groupby("region", sort=False):
                away = _pivot_distances(part["shingles"].tolist(), list(part["pivots"].iloc[0]))
                reach = away.min(axis=1, keepdims=True) + 2 * (1 - percent / 100) + 1e-9
                to = [np.flatnonzero(own) for own in away <= reach]
                yield part.drop(columns=["pivots"]).assign(nearest=away.argmin(axis=1), to=to)

    members.join(pivots.drop("size"), "region").mapInPandas(
        deal, f"{MEMBERS}, nearest int, to array<int>"
    ).write.parquet(folder)
    dealt = spark.read.parquet(folder)
    largest = F.greatest(*(F.count(F.when(F.array_contains("to", at), 1)) for at in range(PIVOTS)))
    size = dealt.groupBy("region").agg(
        ((F.avg(F.size("to")) <= WORTHWHILE) & (largest <= SHRUNK * F.count(F.lit(1)))).alias("split"),
        F.ceil(F.greatest(F.count(F.lit(1)) / REGION_TEXTS, F.sum(F.size("shingles")) / REGION_SHINGLES) * 2).alias("blocks"),
    )
    dealt = dealt.join(size, "region")
    by_pivot = dealt.where("split").select(
        "region", "form", "shingles", F.col("home"), F.col("other"), "nearest", F.explode("to").alias("at")
    ).select(
        F.concat_ws("/", "region", "at").alias("region"), "form", "shingles",
        (F.col("home") & (F.col("at") == F.col("nearest"))).alias("home"), "other",
    )
    # Texts all close to each other gain nothing from pivots: blocks of home texts meet blocks of all.
    block = F.pmod(F.xxhash64("form", "region"), F.col("blocks"))
    tiles = F.expr("""array_union(transform(sequence(0, blocks - 1), j -> struct(block as i, j as j)),
                                  transform(sequence(0, blocks - 1), i -> struct(i as i, block as j)))""")
    by_block = dealt.where("not split").withColumn("block", block).withColumn("tile", F.explode(tiles)).select(
        F.concat_ws("/", "region", F.lit("tile"), "tile.i", "tile.j").alias("region"), "form", "shingles",
        (F.col("home") & (F.col("tile.i") == F.col("block"))).alias("home"),
        (F.col("other") & (F.col("tile.j") == F.col("block"))).alias("other"),
    )
    return by_pivot.union(by_block)


def _links(members: DataFrame, percent: int, folder: str) -> DataFrame:
    """Joined regions: (form, near, links), one row per home text and region."""
    found, level = [], 0
    while True:
        sizes = members.groupBy("region").agg(
            F.count(F.lit(1)).alias("texts"), F.sum(F.size("shingles")).alias("size")
        )
        large = sizes.where(
            ((F.col("size") > REGION_SHINGLES) | (F.col("texts") > REGION_TEXTS))
            & (F.col("texts") > PIVOTS) & ~F.contains("region", F.lit("tile"))
        ).select("region")
        large = F.broadcast(large)  # one name for at least REGION_SHINGLES digests or REGION_TEXTS texts
        small = members.join(large, "region", "left_anti")
        joined = small.groupBy("region").applyInPandas(lambda own: join_region(own, percent), LINKS)
        joined.write.parquet(f"{folder}/links-{level}")
        found.append(members.sparkSession.read.parquet(f"{folder}/links-{level}"))
        if large.isEmpty():
            return reduce(DataFrame.union, found)
        level += 1
        _split(members.join(large, "region", "left_semi"), percent, f"{folder}/dealt-{level}").write.parquet(
            f"{folder}/members-{level}"
        )
        members = members.sparkSession.read.schema(MEMBERS).parquet(f"{folder}/members-{level}")


def similar_groups(docs: DataFrame, percent: int = PERCENT, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) of every row of ``docs``.

    Texts are linked if their sets of ``words``-word shingles share at least
    ``percent`` (50 to 100) of all that either has.  ``component_id`` is the
    least id reachable over links, ``n_links`` the number of other texts that
    this one links to, however many rows have them.  Texts of fewer words
    are one shingle; null and empty texts, and those without words, link to
    nothing.  Rows that repeat a text are in one component; rows without an id
    take the component of their text, null if no row with an id is in it.
    Two texts count as the same where the 64-bit digests of their sets agree.
    """
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    spark = docs.sparkSession
    folder = new_run_dir(spark, "jaccard")

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(text, words) for text in batch["text"]]
            forms = [xxhash.xxh3_64_intdigest(own.tobytes()) - 2**63 if own.size else None for own in sets]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64"), "row": batch["row"],
                "n_shingles": [own.size for own in sets], "form": pd.array(forms, "Int64"),
                "pieces": [pieces(own, percent) for own in sets],
            })

    rows = docs.select("doc_id", row_key().alias("row"), "text")
    rows.mapInPandas(describe, TEXTS).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    keys = texts.select("form", F.explode("pieces").alias("piece"))
    shared = keys.groupBy("piece").agg(F.min("form").alias("first"), F.max("form").alias("last")).where("first < last")
    hanging = keys.join(shared, "piece").where("form > first").select("form", "first").distinct()
    regions = connected_components(hanging, "form", "first")
    chosen = texts.groupBy("form").agg(F.min("row").alias("row")).join(regions, F.col("form") == F.col("vertex"))
    chosen.select("form", "row", F.col("component").cast("string").alias("region")).write.parquet(f"{folder}/regions")
    chosen = spark.read.parquet(f"{folder}/regions")
    marked = spark.sparkContext.broadcast(Marks(chosen, "row", MARKS))

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[marked.value.may_hold(batch["row"].to_numpy())]
            sets = [shingles(text, words) for text in batch["text"]]
            forms = [xxhash.xxh3_64_intdigest(own.tobytes()) - 2**63 for own in sets]
            found = {"row": batch["row"], "form": forms, "shingles": [own.view(np.int64) for own in sets]}
            yield pd.DataFrame(found)

    rows.select("row", "text").mapInPandas(gather, "row long, form long, shingles array<long>").join(
        chosen, ["row", "form"]
    ).select("region", "form", "shingles", F.lit(True).alias("home"), F.lit(True).alias("other")).write.parquet(
        f"{folder}/members-0"
    )
    links = _links(spark.read.parquet(f"{folder}/members-0"), percent, folder)
    groups = connected_components(links.where("form != near"), "form", "near").select(F.col("vertex").alias("form"), "component")
    counts = links.groupBy("form").agg(F.sum("links").alias("n_links"))
    forms = (
        texts.where("form is not null").groupBy("form").agg(F.min("doc_id").alias("first_id"))
        .join(groups, "form", "left").join(counts, "form", "left")
        .withColumn("component", F.coalesce("component", "form"))
    )
    least = forms.groupBy("component").agg(F.min("first_id").alias("component_id"))
    forms = forms.join(least, "component").select("form", "component_id", "n_links")
    return texts.join(forms, "form", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("form").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
