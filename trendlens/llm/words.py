"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def whole_text(text: str = "text") -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(text), F.lit(""))


def split_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; an empty array if there are none."""
    return F.filter(F.split(text, "[ \\t-\\r]+"), lambda word: word != "")


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """A key for one row: equal only for rows that repeat both id and text."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def in_parts(batches: Iterator[pd.DataFrame], characters: int) -> Iterator[pd.DataFrame]:
    """The same rows in parts of about so many characters of ``text`` at most, or single rows."""
    for batch in batches:
        size = batch["text"].str.len().fillna(0).cumsum()
        for _, part in batch.groupby((size // characters).to_numpy(), sort=False):
            yield part
