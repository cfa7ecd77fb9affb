"""SimHash near-duplicates, found through deletion variants of fingerprint halves.

Two 64-bit fingerprints that differ in at most three bits have a half that
differs in at most one.  Each half is therefore indexed 32 times, each time
without one of its bits; fingerprints that agree on such a variant meet under
one key, where their full distance is verified.

A half that very many fingerprints share would fill one task.  Its keys are
split by the four bytes of the other half: at most three bits differ there, so
one of the bytes agrees and no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.words import row_key
from trendlens.operators.graph import connected_components
from trendlens.workspace import checkpoint_root

HASH_SEED = 42
HASHES_AT_ONCE = 60_000  # fits the 16-bit counters of set bits
ROWS_AT_ONCE = 200_000
SHARED_HALF = 10_000  # fingerprints with the same half from which its keys are split


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash: a bit is set if over half of the shingles' hashes set it.

    ASCII letters are lower-cased; a text shorter than a shingle counts as
    one; a text without words, or null, gives 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for start in range(0, total, HASHES_AT_ONCE):
        stop = min(start + HASHES_AT_ONCE, total)
        shingles = map(b" ".join, zip(*(words[start + k : stop + k] for k in range(size))))
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", stop - start
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint16)
    packed = np.packbits(ones * 2 > total, bitorder="little")
    return int(packed.view("<i8")[0])


def with_fingerprint(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every document, the fingerprint as a signed long."""

    @F.pandas_udf("long")
    def of_texts(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(text, shingle_words) for text in texts], dtype="int64")

    return docs.select("doc_id", of_texts("text").alias("fingerprint"))


def _spanning_links(prints: np.ndarray, ids: np.ndarray, max_bits: int) -> Iterator[tuple]:
    """Links that connect whatever one key holds within ``max_bits``, one per document joined."""
    left, left_ids = prints, ids
    while left.size > 1:
        reached = [(left[0], left_ids[0])]
        left, left_ids = left[1:], left_ids[1:]
        while reached and left.size:
            at, at_id = reached.pop()
            near = np.bitwise_count(left ^ at) <= max_bits
            if near.any():
                found = list(zip(left[near], left_ids[near], strict=True))
                left, left_ids = left[~near], left_ids[~near]
                yield from ((at_id, other) for _, other in found)
                reached += found


def _links_by_key(batches: Iterator[pd.DataFrame], max_bits: int) -> Iterator[pd.DataFrame]:
    """Verified links from rows sorted by key; a key may run over several batches."""

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["key"].to_numpy()
        prints = rows["fingerprint"].to_numpy().view(np.uint64)
        ids = rows["first_id"].to_numpy()
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, keys.size])
        pairs = starts[sizes == 2]
        pairs = pairs[np.bitwise_count(prints[pairs] ^ prints[pairs + 1]) <= max_bits]
        found = [np.column_stack([ids[pairs], ids[pairs + 1]])]
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2], strict=True):
            cut = slice(start, start + size)
            more = list(_spanning_links(prints[cut], ids[cut], max_bits))
            if more:
                found.append(np.array(more, np.int64))
        return pd.DataFrame(np.concatenate(found), columns=["src", "dst"]).drop_duplicates()

    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= ROWS_AT_ONCE:
            rows = pd.concat(held, ignore_index=True)
            last = rows["key"].searchsorted(rows["key"].iloc[-1])
            if last:
                yield links(rows.iloc[:last])
            held = [rows.iloc[last:]]
    if held and sum(map(len, held)):
        yield links(pd.concat(held, ignore_index=True))


def _with_split_keys(prints: DataFrame) -> DataFrame:
    """``prints`` with ``split_0`` and ``split_1``: the missing bits whose keys are crowded.

    A key covers two values of a half, with and without the missing bit.  Both
    get the same mark, so that they still meet.
    """
    halves = F.expr(
        "explode(transform(array(0, 1), half -> struct(half, "
        "shiftrightunsigned(fingerprint, half * 32) & 4294967295L as value)))"
    )
    crowded = (
        prints.select(halves.alias("h"))
        .groupBy("h.half", "h.value")
        .agg(F.count(F.lit(1)).alias("sharing"))
        .where(F.col("sharing") > SHARED_HALF)
    )
    reached = (
        crowded.select("half", "value", F.explode(F.sequence(F.lit(0), F.lit(31))).alias("gone"))
        .selectExpr("half", "gone", "explode(array(value, value ^ shiftleft(1L, gone))) as value")
        .groupBy("half", "value")
        .agg(F.expr("bit_or(shiftleft(1L, gone))").alias("split"))
        .checkpoint()
    )
    for half in (0, 1):
        marks = reached.where(F.col("half") == half).select(
            F.col("value").alias(f"value_{half}"), F.col("split").alias(f"split_{half}")
        )
        value = F.expr(f"shiftrightunsigned(fingerprint, {half * 32}) & 4294967295L")
        prints = prints.withColumn(f"value_{half}", value).join(marks, f"value_{half}", "left")
    return prints


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 3
) -> DataFrame:
    """(doc_id, fingerprint, component_id): the least id reachable over close fingerprints.

    ``max_bits`` may be 0 to 3.  Every row of ``docs`` gives one row.  Rows
    without an id take the component of their exact fingerprint and link
    nothing themselves; it is null if no row with an id shares it.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("two halves find distances of 0 to 3 bits")
    checkpoint_root(docs.sparkSession)
    prints = with_fingerprint(docs, shingle_words).checkpoint()
    firsts = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    # Key: half (1 bit), missing bit (5 bits), the half with that bit cleared (32 bits);
    # when split also a mark (1 bit), which byte of the other half (2 bits) and that byte.
    keys = F.expr(
        """flatten(transform(array(0, 1), half -> flatten(transform(sequence(0, 31), gone ->
             transform(
               if(shiftright(coalesce(if(half = 0, split_0, split_1), 0L), gone) & 1L = 0L,
                  array(0L),
                  transform(sequence(0, 3), byte -> 1L | shiftleft(cast(byte as bigint), 1)
                    | shiftleft(shiftrightunsigned(fingerprint, (1 - half) * 32 + byte * 8) & 255L, 3))),
               part -> shiftleft(part, 38)
                 | shiftleft(cast(half * 32 + gone as bigint), 32)
                 | (shiftrightunsigned(fingerprint, half * 32) & 4294967295L
                    & ~shiftleft(1L, gone)))))))"""
    )
    variants = _with_split_keys(firsts.where("first_id is not null")).select(
        F.explode(keys).alias("key"), "fingerprint", "first_id"
    )
    links = (
        variants.repartition("key")
        .sortWithinPartitions("key")
        .mapInPandas(lambda rows: _links_by_key(rows, max_bits), "src long, dst long")
    )
    groups = connected_components(links).select(F.col("vertex").alias("first_id"), "component")
    named = firsts.join(groups, "first_id", "left").select(
        "fingerprint", F.coalesce("component", "first_id").alias("component_id")
    )
    return prints.join(named, "fingerprint", "left").select(
        "doc_id", "fingerprint", "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The documents without near-duplicates: of each group the one with the least id stays.

    Rows without an id come last.  Rows that share an id but not their text
    are documents of their own; of rows that repeat both one stays.
    """
    groups = near_duplicate_groups(
        docs.select(row_key().alias("doc_id"), "text"), shingle_words, max_bits
    ).select(F.col("doc_id").alias("row"), "component_id")
    ids = docs.select(row_key().alias("row"), "doc_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    kept = (
        groups.distinct()
        .join(ids, "row")
        .groupBy("component_id")
        .agg(F.min_by("row", order).alias("row_kept_of_group"))
        .select("row_kept_of_group")
    )
    return (
        docs.withColumn("row_of_group", row_key())
        .join(kept, F.col("row_of_group") == F.col("row_kept_of_group"), "left_semi")
        .dropDuplicates(["row_of_group"])
        .drop("row_of_group")
    )
