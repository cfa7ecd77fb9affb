"""Removal of long word sequences that an earlier document already has.

Runs of words are the edges of a de Bruijn graph.  Where every source of an
edge goes on with the same edge, and every source of that one comes from the
first, the two belong to one nonbranching path, and all sources pass the whole
path.  So only the two ends of each repeated path are joined back to the
documents; the coordinates of the ends give the repeated span.

Most text repeats nowhere.  The least digest among an edge's shorter runs, its
anchor, depends on its words alone: an edge whose anchor occurs in a single
text can't repeat, and takes no part in the graph.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.marks import Marks
from trendlens.llm.words import row_key, split_words, whole_text
from trendlens.workspace import checkpoint_root

PASSAGE_WORDS = 13
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
EDGES_AT_ONCE = 200_000
EDGES = "edge long, doc_id long, row long, at int, around long"
MARKS = 2**26  # bits of the tables of shared anchors, path ends and texts with repeats, 8 MB each


def word_digests(text: str) -> np.ndarray:
    """64-bit digests of the text's words."""
    words = text.encode().split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def run_digests(words: np.ndarray, size: int) -> np.ndarray:
    """64-bit digests of all runs of ``size`` consecutive words, by their first word."""
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for at in range(size if count else 0):
        total = total * MULTIPLIER + words[at : at + count]
    return (total ^ (total >> np.uint64(29))).view(np.int64)


def anchors(words: np.ndarray, size: int) -> np.ndarray:
    """For each run of ``size`` words the least digest of the runs half as long within it."""
    shorter = run_digests(words, (size + 1) // 2)
    count = max(0, len(words) - size + 1)
    least = shorter[:count].copy()
    for at in range(1, size // 2 + 1):
        np.minimum(least, shorter[at : at + count], out=least)
    return least


def _shared_anchors(texts: DataFrame, size: int) -> DataFrame:
    """(anchor): the anchors that several texts have."""

    @F.pandas_udf("array<long>")
    def own(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([np.unique(anchors(word_digests(text), size)) for text in batch])

    named = texts.where("doc_id is not null")
    every = named.select(F.explode(own("text")).alias("anchor"))
    return every.groupBy("anchor").count().where("count > 1").select("anchor")


def _edges(texts: DataFrame, size: int, marks: Marks, key: Callable[[np.ndarray, int], np.ndarray]) -> DataFrame:
    """Runs of words whose ``key`` may be marked, with their place and the words on either side.

    ``around`` holds 32 bits of the word before in its upper half and 32 of
    the word after in its lower half, zeros at the ends of a text.
    """

    shared = texts.sparkSession.sparkContext.broadcast(marks)

    def columns(doc_id: int, row: int, text: str) -> list[np.ndarray]:
        words = word_digests(text)
        at = np.flatnonzero(shared.value.may_hold(key(words, size)))
        half = np.uint64(32)
        upper = np.r_[np.uint64(0), words, np.uint64(0)] >> half
        around = (upper[at] << half | upper[at + size + 1]).view(np.int64)
        own = np.full(at.size, doc_id), np.full(at.size, row)
        return [run_digests(words, size)[at], *own, at, around]

    def table(held: list[list[np.ndarray]]) -> pd.DataFrame:
        names = ["edge", "doc_id", "row", "at", "around"]
        return pd.DataFrame({name: np.concatenate(own) for name, *own in zip(names, *held, strict=True)})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            held, count = [], 0
            for text in batch.itertuples(index=False):
                held.append(columns(*text))
                count += held[-1][0].size
                if count > EDGES_AT_ONCE:
                    yield table(held)
                    held, count = [], 0
            if held:
                yield table(held)

    return texts.where("doc_id is not null").select("doc_id", "row", "text").mapInPandas(cut, EDGES)


def _path_ends(edges: DataFrame) -> DataFrame:
    """(edge, first_id, opens, closes): the ends of nonbranching paths that several ids share."""
    # One number for text and position: neighbours in a text differ by one.
    place = F.col("row").bitwiseAND(F.lit(-(2**32))).bitwiseOR(F.col("at").cast("long"))
    differs = F.col("some").bitwiseXOR(F.col("every"))  # bits of the words around that aren't the same everywhere
    repeated = (
        edges.select("edge", "doc_id", place.alias("place"), "around")
        .groupBy("edge")
        .agg(
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
            F.min_by("place", "doc_id").alias("place"),
            F.bit_or("around").alias("some"),
            F.bit_and("around").alias("every"),
        )
        .where("first_id < last_id")
        .select(
            "edge",
            "first_id",
            "place",
            (F.shiftrightunsigned(differs, 32) == 0).alias("one_before"),
            (differs.bitwiseAND(F.lit(2**32 - 1)) == 0).alias("one_after"),
        )
    )
    # Edges of one path have the same sources, so they are neighbours in the first.
    source = Window.partitionBy("first_id", F.shiftright("place", 32)).orderBy("place", "edge")
    follows = (F.lag("place").over(source) == F.col("place") - 1) & F.lag("one_after").over(source)
    leads = (F.lead("place").over(source) == F.col("place") + 1) & F.lead("one_before").over(source)
    return repeated.select(
        "edge",
        "first_id",
        (~F.coalesce(follows & F.col("one_before"), F.lit(False))).alias("opens"),
        (~F.coalesce(leads & F.col("one_after"), F.lit(False))).alias("closes"),
    ).where("opens or closes")


def repeated_spans(texts: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """(row, starts, stops): first and last edges of the paths that an earlier id has too.

    ``texts`` holds doc_id, row (a key that equal rows share) and text, not null.
    """
    checkpoint_root(texts.sparkSession)
    path_ends = _path_ends(
        _edges(texts, passage_words, Marks(_shared_anchors(texts, passage_words), "anchor", MARKS), anchors)
    ).checkpoint()
    at_ends = _edges(texts, passage_words, Marks(path_ends, "edge", MARKS), run_digests)
    ends = at_ends.select("edge", "doc_id", "row", "at").join(path_ends, "edge")
    return (
        ends.where("doc_id > first_id")
        .groupBy("row")
        .agg(
            F.sort_array(F.collect_set(F.when(F.col("opens"), F.col("at")))).alias("starts"),
            F.sort_array(F.collect_set(F.when(F.col("closes"), F.col("at")))).alias("stops"),
        )
    )


def remove_repeated_passages(docs: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """(doc_id, text, n_words, n_removed): documents without passages of earlier ones.

    A word goes if a run of ``passage_words`` words covers it that also
    starts in a document with a smaller id.  Kept words are joined by single
    spaces.  Repetition within one document, and among rows that share an id,
    is left alone, as are rows without an id; null and empty texts have no
    words.
    """
    gone = F.expr(
        f"""array_distinct(flatten(zip_with(starts, stops,
              (start, stop) -> sequence(int(start), int(stop) + {passage_words - 1}))))"""
    )
    texts = docs.select("doc_id", row_key().alias("row"), whole_text().alias("text"))
    spans = repeated_spans(texts, passage_words).checkpoint()
    marks = texts.sparkSession.sparkContext.broadcast(Marks(spans, "row", MARKS))

    @F.pandas_udf("boolean")
    def may_repeat(rows: pd.Series) -> pd.Series:
        return pd.Series(marks.value.may_hold(rows.to_numpy()))

    # Only texts that may have something to remove move to their spans.
    marked = texts.withColumn("may_repeat", may_repeat("row"))
    with_gone = (
        marked.where("may_repeat")
        .join(spans.select("row", gone.alias("gone")), "row", "left")
        .select("doc_id", "text", "gone")
        .union(marked.where("not may_repeat").select("doc_id", "text", F.lit(None).cast("array<int>")))
    )
    kept = F.expr(
        """if(gone is null, words, transform(
             array_except(sequence(0, size(words) - 1), gone), at -> words[at]))"""
    )
    return (
        with_gone.select("doc_id", "gone", split_words(F.col("text")).alias("words"))
        .select("doc_id", F.size("words").cast("long").alias("n_words"), kept.alias("kept"))
        .select(
            "doc_id",
            F.array_join("kept", " ").alias("text"),
            "n_words",
            (F.col("n_words") - F.size("kept")).alias("n_removed"),
        )
    )
