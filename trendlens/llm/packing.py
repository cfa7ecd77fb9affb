"""Best-two-fit packing of tokenized documents into sequences of fixed length."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendlens.llm.byte_tokens import ByteLevelTokens
from trendlens.llm.tokenizing import tokenizer_text
from trendlens.llm.words import whole_text

SEPARATOR = 0
BYTES_AT_ONCE = 20_000_000  # of text; the more, the fewer words are encoded again
CHARACTERS_PER_SHARD = 8_000_000  # some thousand sequences: at most one is left part-empty
PIECES = "doc_id long, piece int, start long, length long, ids binary"
LAYOUT = f"{PIECES}, sequence_id long, offset long"


def best_two_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indices of ``lengths`` by bin; no bin exceeds ``capacity``.

    A bin is filled greedily with the longest item that fits.  If a gap is
    left, its smallest item gives way to the two waiting items that fit the
    widened gap most tightly, where they fill it better.
    """
    waiting: list[list[int]] = [[] for _ in range(capacity + 1)]
    stock = 0  # bit n is set while an item of length n waits
    for index, length in enumerate(lengths):
        waiting[length].append(index)
        stock |= 1 << length

    def longest(room: int) -> int:
        return (stock & ((2 << room) - 1)).bit_length() - 1 if room > 0 else -1

    def take(length: int) -> int:
        nonlocal stock
        index = waiting[length].pop()
        if not waiting[length]:
            stock ^= 1 << length
        return index

    bins = []
    while stock:
        held, gap = [], capacity
        while (length := longest(gap)) >= 0:
            held.append(take(length))
            gap -= length
        if gap and stock:
            smallest = lengths[held[-1]]
            room, best, pair = gap + smallest, smallest, None
            first = longest(room - 1)
            while 2 * first > best and best < room:
                second = longest(min(room - first, first))
                if second == first and len(waiting[first]) < 2:
                    second = longest(first - 1)
                if second > 0 and first + second > best:
                    best, pair = first + second, (first, second)
                first = longest(first - 1)
            if pair:
                back = held.pop()
                held += [take(pair[0]), take(pair[1])]
                waiting[smallest].append(back)
                stock |= 1 << smallest
        bins.append(held)
    return bins


def _pieces(docs: DataFrame, tokenizer_path: str, capacity: int) -> DataFrame:
    """Documents as token ids with a closing separator, cut only where longer than a sequence."""
    tokenizer = tokenizer_text(tokenizer_path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = ByteLevelTokens(tokenizer)

        @cache
        def library() -> Tokenizer:
            made = Tokenizer.from_str(tokenizer)
            made.no_truncation()
            made.no_padding()
            return made

        def with_special(text: str) -> list[int]:
            return library().encode(text, add_special_tokens=False).ids

        for batch in batches:
            read = np.cumsum(np.asarray(pc.binary_length(batch["text"]), np.int64)) // BYTES_AT_ONCE
            bounds = [0, *(np.flatnonzero(np.diff(read)) + 1).tolist(), len(batch)]
            for begin, stop in zip(bounds, bounds[1:]):
                part = batch.slice(begin, stop - begin)
                if len(part):
                    yield _cut(part["doc_id"], *words.encode_texts(part["text"], with_special), capacity)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return texts.mapInArrow(cut, PIECES)


def _cut(doc_ids: pa.Array, ids: np.ndarray, counts: np.ndarray, capacity: int) -> pa.RecordBatch:
    """One row per piece of documents whose ids follow each other; separators are added."""
    ids = np.insert(ids, np.cumsum(counts), SEPARATOR).astype("<u4")
    total = counts + 1
    pieces = -(-total // capacity)
    doc = np.repeat(np.arange(len(total)), pieces)
    piece = np.arange(len(doc), dtype=np.int32) - (np.cumsum(pieces) - pieces)[doc].astype(np.int32)
    end = total[doc] - (pieces[doc] - 1 - piece) * capacity
    start = np.maximum(end - capacity, 0)
    places = np.r_[0, 4 * np.cumsum(end - start)].astype(np.int32)
    held = pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(places), pa.py_buffer(ids)])
    columns = [doc_ids.take(pa.array(doc)), *map(pa.array, (piece, start, end - start)), held]
    return pa.RecordBatch.from_arrays(columns, ["doc_id", "piece", "start", "length", "ids"])


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048) -> DataFrame:
    """Every document's tokens laid out in sequences of at most ``capacity`` tokens.

    One row per piece: doc_id, piece, start (the document's tokens before
    it), length, ids (little-endian unsigned 32-bit), sequence_id and offset.
    Each document ends in the separator, id 0; a null or empty text is that
    separator alone.  Only documents longer than a sequence are cut; their
    first piece takes the remainder.  Pieces are dealt at random into shards
    of bounded size, each packed on its own.
    """
    characters = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    shards = math.ceil((characters + 1) / CHARACTERS_PER_SHARD)

    def pack(rows: pd.DataFrame) -> pd.DataFrame:
        bins = best_two_fit(rows["length"].tolist(), capacity)
        order = np.concatenate([np.array(held, np.int64) for held in bins])
        sizes = [len(held) for held in bins]
        out = rows.iloc[order].reset_index(drop=True)
        number = np.repeat(np.arange(len(bins)), sizes)
        out["sequence_id"] = out["shard"].astype("int64") * 2**32 + number
        before = out["length"].cumsum() - out["length"]
        out["offset"] = before - before.groupby(number).transform("first")
        return out.drop(columns="shard")

    shard = F.pmod(F.xxhash64("doc_id", "piece", F.crc32("ids")), F.lit(shards))
    dealt = _pieces(docs, tokenizer_path, capacity).withColumn("shard", shard)
    return dealt.groupBy("shard").applyInPandas(pack, LAYOUT)
