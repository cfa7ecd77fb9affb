"""Benchmark items in documents, found with a bounded number of edits.

An item with an error budget of k edits is split into k + 1 pieces.  Wherever
the item occurs within its budget at least one piece occurs unchanged, so an
exact search for all pieces finds every candidate; Myers' bit-parallel edit
distance then verifies the text around it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.words import row_key

ERROR_RATE = 0.05
LEAST_CHARACTERS = 20  # shorter items have no budget for edits and must match whole words
BLOCK_CHARACTERS = 5_000_000  # of benchmark text searched in one pass over the documents
MATCHES = "doc_id long, item_id long, first_word long, last_word long, edits int"

GAPS = re.compile(r"[\W_]+")


def normalise(text: str | None) -> str:
    """Lower-cased words joined by single spaces, without punctuation."""
    return GAPS.sub(" ", (text or "").lower()).strip()


def myers_search(item: str, text: str, from_start: bool = False) -> tuple[int, int]:
    """Least edit distance of ``item`` to any stretch of ``text``, and where that stretch ends.

    With ``from_start`` only stretches from the start of ``text`` count.
    """
    size = len(item)
    full, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = {}
    for at, character in enumerate(item):
        places[character] = places.get(character, 0) | 1 << at
    up, down, distance = full, 0, size
    best, end = size, 0
    for at, character in enumerate(text, 1):
        match = places.get(character, 0)
        across = (((match & up) + up) ^ up) | match
        match |= down
        rise, fall = down | (full & ~(across | up)), up & across
        distance += bool(rise & top) - bool(fall & top)
        rise, fall = (rise << 1 | from_start) & full, fall << 1 & full
        up, down = fall | (full & ~(match | rise)), rise & match
        if distance < best:
            best, end = distance, at
    return best, end


class PassageSearch:
    """Search for one block of items; ``items`` maps ids to normalised texts."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        self.items = [(item_id, text, int(error_rate * len(text))) for item_id, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, budget) in enumerate(self.items):
            cuts = [len(text) * k // (budget + 1) for k in range(budget + 2)]
            for start, stop in zip(cuts, cuts[1:], strict=False):
                pieces.setdefault(text[start:stop], []).append((number, stop))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        self.pieces.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """(item_id, first word, last word, edits) of each occurrence in a normalised text."""
        tried, found = set(), set()
        for last, places in self.pieces.iter(text):
            for number, stop in places:
                item_id, item, budget = self.items[number]
                if len(item) < LEAST_CHARACTERS:
                    first, after = last + 1 - len(item), last + 1
                    if text[first - 1 : first] in ("", " ") and text[after : after + 1] in ("", " "):
                        yield item_id, text.count(" ", 0, first), text.count(" ", 0, after), 0
                    continue
                band = (last + 1 - stop) // (budget + 1)  # of places where the item may start
                if (number, band) in tried:
                    continue
                tried.add((number, band))
                start = max(0, band * (budget + 1) - budget)
                reach = (band + 1) * (budget + 1) + len(item) + budget
                edits, end = myers_search(item, text[start:reach])
                end += start
                if edits <= budget and (number, end) not in found:
                    found.add((number, end))
                    before = text[max(0, end - len(item) - budget) : end]
                    length = myers_search(item[::-1], before[::-1], from_start=True)[1]
                    yield item_id, text.count(" ", 0, end - length), text.count(" ", 0, end), edits


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """(doc_id, item_id, first_word, last_word, edits): every benchmark item in every document.

    Case, punctuation and white space don't count.  Words are numbered from 0
    in the normalised document.  Items of fewer than 20 characters match
    as whole words without edits; items without a word, and null texts on either
    side, match nothing.  Repeated documents each give their own rows, repeated
    items count once.  The benchmark is searched in blocks
    of bounded size, each in one pass over the documents without a shuffle.
    """
    items = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil((characters + 1) / BLOCK_CHARACTERS)

    def search(block: int) -> DataFrame:
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        wanted = sorted({(row.item_id, normalise(row.text)) for row in rows.collect()})
        wanted = [(item_id, text) for item_id, text in wanted if text]

        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            passages = PassageSearch(wanted, error_rate) if wanted else None
            for batch in batches:
                found = [
                    (doc_id, *match)
                    for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                    if passages
                    for match in passages.find(normalise(text))
                ]
                columns = ["doc_id", "item_id", "first_word", "last_word", "edits"]
                yield pd.DataFrame(found, columns=columns).astype({"doc_id": "Int64"})

        return docs.where("text is not null").select("doc_id", "text").mapInPandas(scan, MATCHES)

    return reduce(DataFrame.union, map(search, range(blocks)))


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, error_rate: float = ERROR_RATE
) -> DataFrame:
    """``docs`` without the documents in which a benchmark item occurs."""
    rows = docs.select(row_key().alias("doc_id"), "text")  # ids may be null or repeat
    found = find_benchmark_items(rows, benchmark, error_rate).select(F.col("doc_id").alias("row_with_item"))
    return docs.join(found.distinct(), row_key() == F.col("row_with_item"), "left_anti")
