"""Where the tokens of two tokenizers meet in the same bytes.

Each tokenization of a text is a sparse incidence matrix, tokens by bytes, held
in compressed rows.  The product of one with the transpose of the other counts
the bytes that two tokens share: its entries are the overlap links.  Where both
tokenizers end a token, the text falls into groups; the product of the two
token-by-group matrices links the tokens of one group.  Products are formed row
by row, as Gustavson does: a row is the sum of the other matrix's rows that its
entries name.

No token crosses the cuts between words, so a part of the corpus is aligned by
its distinct words, and a text's figures are sums over its words.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendlens.llm.byte_tokens import ByteLevelTokens, PieceTokens, split_at_spaces
from trendlens.llm.words import in_parts
from trendlens.workspace import new_run_dir

CHARACTERS_AT_ONCE = 5_000_000
PRODUCTS_AT_ONCE = 4_000_000  # terms of a product held at once
PAIRS_AT_ONCE = 2_000_000  # linked id pairs that one pass over the documents looks up
FIGURES = ["n_a", "n_b", "n_groups", "n_links", "n_group_links"]
TEXT_FIGURES = f"doc_id long, {', '.join(f'{name} long' for name in FIGURES)}, groups string"
ALIGNED = f"{TEXT_FIGURES}, pairs array<long>, times array<int>"
LOOKED_UP = f"{TEXT_FIGURES}, row long, n_best long, count_sum long"


@dataclass
class Rows:
    """A sparse 0/1 matrix in compressed rows: row i holds ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Rows:
        row = np.repeat(np.arange(self.starts.size - 1), np.diff(self.starts))
        starts = np.r_[0, np.cumsum(np.bincount(self.columns, minlength=self.width))]
        return Rows(starts, row[np.argsort(self.columns, kind="stable")], self.starts.size - 1)


def product(left: Rows, right: Rows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(rows, columns, values) of ``left`` times ``right``, in order, some rows at a time."""
    terms = right.starts[left.columns + 1] - right.starts[left.columns]
    before = np.r_[0, np.cumsum(terms)]
    work = before[left.starts]  # terms of all rows before each row
    row, last = 0, left.starts.size - 1
    while row < last:
        stop = max(row + 1, int(np.searchsorted(work, work[row] + PRODUCTS_AT_ONCE, "right")) - 1)
        own = slice(left.starts[row], left.starts[stop])
        of_row = np.repeat(np.arange(row, stop), np.diff(left.starts[row : stop + 1]))
        count = terms[own]
        entry = np.repeat(right.starts[left.columns[own]] - (before[own] - work[row]), count)
        column = right.columns[entry + np.arange(entry.size)]
        cell, value = np.unique(np.repeat(of_row, count) * right.width + column, return_counts=True)
        yield cell // right.width, cell % right.width, value
        row = stop


def _token_rows(sizes: np.ndarray) -> Rows:
    """Tokens by bytes, for tokens that follow each other without a gap."""
    starts = np.r_[0, np.cumsum(sizes)]
    return Rows(starts, np.arange(starts[-1]), int(starts[-1]))


@dataclass
class AlignedWords:
    """The alignment of distinct words; all arrays but the links' are by word."""

    figures: np.ndarray  # tokens of a, tokens of b, groups, links, links within groups
    groups: list[str]
    valid: np.ndarray
    link_starts: np.ndarray  # links of word i: link_pairs[link_starts[i]:link_starts[i + 1]]
    link_pairs: np.ndarray  # id of a * vocabulary of b + id of b


def _encode_b(words: list[str], b: PieceTokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of all words, how many each has, and which words they reproduce; others have none."""
    ids = b.encode_all(words)
    valid = np.ones(len(words), bool)
    flat = chain.from_iterable(ids)
    if b"".join(map(b.pieces.__getitem__, flat)) != (" " + " ".join(words)).encode():
        for at, word in enumerate(words):
            if b"".join(map(b.pieces.__getitem__, ids[at])) != b" " + word.encode():
                valid[at], ids[at] = False, []
    counts = np.fromiter(map(len, ids), np.int64, len(words))
    return np.fromiter(chain.from_iterable(ids), np.int64, counts.sum()), counts, valid


@cache
def _numbers(vocabulary: int) -> np.ndarray:
    """Every id as text, with each mark that can follow it."""
    return np.array([f"{number}{mark}" for mark in ",|;\n" for number in range(vocabulary)], object)


def _written(ids: list[np.ndarray], group: list[np.ndarray], last: np.ndarray, vocabulary: int) -> list[str]:
    """The ids by word, group and side; ``last`` marks the last group of each word."""
    side = np.repeat([0, 1], [own.size for own in ids])
    place = np.concatenate(group) * 2 + side
    order = np.argsort(place, kind="stable")
    place = place[order]
    closes = np.r_[place[1:] != place[:-1], np.ones(min(place.size, 1), bool)]
    mark = np.where(closes, np.where(place % 2 == 0, 1, 2 + last[place // 2]), 0)
    return "".join(_numbers(vocabulary)[mark * vocabulary + np.concatenate(ids)[order]].tolist()).split("\n")[:-1]


def align_words(words: list[str], a: ByteLevelTokens, b: PieceTokens) -> AlignedWords:
    """Align words, each with a space before it; one that b can't reproduce has no tokens."""
    if not words:
        none = np.zeros(0, np.int64)
        return AlignedWords(np.zeros((0, 5), np.int64), [], none > 0, np.zeros(1, np.int64), none)
    b_ids, b_counts, valid = _encode_b(words, b)
    a_ids, a_counts = a.encode_words(words)
    a_ids, a_counts = a_ids[np.repeat(valid, a_counts)], a_counts * valid
    word_of = np.repeat(np.arange(len(words)), a_counts)

    left, right = _token_rows(a.sizes[a_ids]), _token_rows(b.sizes[b_ids])
    pairs, links = [np.zeros(0, np.int64)], np.zeros(len(words), np.int64)
    for of_a, of_b, _ in product(left, right.transposed()):
        pairs.append(a_ids[of_a] * len(b.pieces) + b_ids[of_b])
        links += np.bincount(word_of[of_a], minlength=len(words))

    ends = [left.starts[1:], right.starts[1:]]
    both_end = np.intersect1d(*ends, assume_unique=True)
    group = [np.searchsorted(both_end, own) for own in ends]
    of_a, of_b = (Rows(np.arange(own.size + 1), own, both_end.size) for own in group)
    group_links = np.zeros(len(words), np.int64)
    for token, _, _ in product(of_a, of_b.transposed()):
        group_links += np.bincount(word_of[token], minlength=len(words))

    group_word = word_of[np.searchsorted(group[0], np.arange(both_end.size))]
    last = np.r_[group_word[1:] != group_word[:-1], np.ones(min(both_end.size, 1), bool)]
    written = np.full(len(words), "", object)
    written[valid] = _written([a_ids, b_ids], group, last, max(a.sizes.size, b.sizes.size))
    n_groups = np.bincount(group_word, minlength=len(words))
    return AlignedWords(
        np.column_stack([a_counts, b_counts, n_groups, links, group_links]),
        written.tolist(),
        valid,
        np.r_[0, np.cumsum(links)],
        np.concatenate(pairs),
    )


def _aligned(
    part: pd.DataFrame, a: ByteLevelTokens, b: PieceTokens
) -> tuple[AlignedWords, np.ndarray, np.ndarray, np.ndarray]:
    """Alignment of a part's distinct words, each text's words and their bounds, and valid texts."""
    words = [split_at_spaces(text) if text else [] for text in part["text"].fillna("")]
    every = list(chain.from_iterable(words))
    number = {word: at for at, word in enumerate(dict.fromkeys(every))}
    found = align_words(list(number), a, b)
    at = np.fromiter(map(number.__getitem__, every), np.int64, len(every))
    bounds = np.r_[0, np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))]
    broken = np.r_[0, np.cumsum(~found.valid[at])]
    return found, at, bounds, (np.diff(broken[bounds]) == 0) & (np.diff(bounds) > 0)


class _Tokenizers:
    """Both tokenizers, built in the task from what their files hold."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        self.files = byte_level_json, piece_model

    def build(self) -> tuple[ByteLevelTokens, PieceTokens]:
        return ByteLevelTokens(self.files[0]), PieceTokens(self.files[1])


def _slices(values: Sequence, bounds: np.ndarray) -> list:
    return [values[i:j] for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist())]


def _figures(part: pd.DataFrame, a: ByteLevelTokens, b: PieceTokens) -> pd.DataFrame:
    """Each text's own figures, and the id pairs that it links with how often."""
    found, at, bounds, valid = _aligned(part, a, b)
    sums = np.concatenate([np.zeros((1, 5), np.int64), np.cumsum(found.figures[at], axis=0)])
    rows = pd.DataFrame(np.diff(sums[bounds], axis=0) * valid[:, None], columns=FIGURES)
    rows.insert(0, "doc_id", part["doc_id"].astype("Int64").to_numpy())
    rows["groups"] = [
        hashlib.sha256(";".join(own).encode()).hexdigest() if good else ""
        for own, good in zip(_slices(np.array(found.groups, object)[at].tolist(), bounds), valid)
    ]
    text_of = np.repeat(np.arange(len(part)), np.diff(bounds))
    at, text_of = at[valid[text_of]], text_of[valid[text_of]]
    links = np.diff(found.link_starts)[at]
    entry = np.repeat(found.link_starts[at] - np.r_[0, np.cumsum(links)[:-1]][: at.size], links)
    pairs, local = np.unique(found.link_pairs, return_inverse=True)
    cells = np.repeat(text_of, links) * max(pairs.size, 1) + local[entry + np.arange(entry.size)]
    cells, times = np.unique(cells, return_counts=True)
    stops = np.searchsorted(cells // max(pairs.size, 1), np.arange(len(part) + 1))
    rows["pairs"] = _slices(pairs[cells % max(pairs.size, 1)], stops)
    rows["times"] = _slices(times.astype(np.int32), stops)
    return rows


def align_tokenizers(docs: DataFrame, byte_level_json: str, piece_model: bytes) -> DataFrame:
    """One row per document: how tokenizer a (byte-level BPE) and b (sentencepiece) align in it.

    n_a, n_b: tokens; n_groups: stretches between bytes where tokens of both
    end; n_links: pairs of tokens that share bytes; n_group_links: pairs in
    one group; n_best: links whose id pair is linked in as many documents as
    any pair of its a id; count_sum: those document counts over all links;
    groups: SHA-256 of the ids by group, written ``a1,a2|b1;a3|b2,b3``.

    Both read the text with a space before it; special strings are plain
    text.  Null and empty texts, and those that a tokenizer doesn't reproduce
    byte for byte, have no tokens: zeros and an empty ``groups``.  Rows that
    repeat each count as a document; an empty table gives an empty one.

    Every text is aligned once; the linked pairs are stored in the shared
    checkpoint folder.  The corpus-wide counts are then looked up in blocks
    of bounded size, each in one pass over the stored pairs.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "alignment")
    tokenizers = _Tokenizers(byte_level_json, piece_model)

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = tokenizers.build()
        for part in in_parts(batches, CHARACTERS_AT_ONCE):
            yield _figures(part, a, b)

    docs.select("doc_id", "text").mapInPandas(align, ALIGNED).withColumn(
        "row", F.monotonically_increasing_id()
    ).write.option("compression", "zstd").parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    of_a = Window.partitionBy(F.floor(F.col("pair") / len(PieceTokens(piece_model).pieces)))
    counts = texts.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    counts.withColumn("best", F.col("documents") == F.max("documents").over(of_a)).write.parquet(f"{folder}/pairs")
    counted = spark.read.parquet(f"{folder}/pairs")
    blocks = max(1, math.ceil(counted.count() / PAIRS_AT_ONCE))

    def looked_up(block: int) -> DataFrame:
        own = counted.where(F.pmod(F.xxhash64("pair"), F.lit(blocks)) == block).toPandas().sort_values("pair")
        known = spark.sparkContext.broadcast(
            (own["pair"].to_numpy(np.int64), own["documents"].to_numpy(np.int64), own["best"].to_numpy(bool))
        )

        def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            pairs, documents, best = known.value
            for batch in batches:
                best_sum, count_sum = np.zeros((2, len(batch)), np.int64)
                for at, (wanted, times) in enumerate(zip(batch["pairs"], batch["times"])):
                    place = np.searchsorted(pairs, wanted)
                    if blocks > 1:
                        place[place == pairs.size] = 0
                        here = pairs[place] == wanted if pairs.size else np.zeros(place.size, bool)
                        place, times = place[here], times[here]
                    best_sum[at] = times[best[place]].sum()
                    count_sum[at] = times.astype(np.int64) @ documents[place]
                yield batch.drop(columns=["pairs", "times"]).assign(n_best=best_sum, count_sum=count_sum)

        return texts.mapInPandas(look_up, LOOKED_UP)

    if blocks == 1:
        return looked_up(0).drop("row")
    every = reduce(DataFrame.union, map(looked_up, range(blocks)))
    return every.groupBy("row", "doc_id", *FIGURES, "groups").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")
    ).drop("row")
