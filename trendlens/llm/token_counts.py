"""Token counts of whole texts by a compiled finite-state tokenizer."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.tokenizing import Transducer, tokenizer_text
from trendlens.llm.words import whole_text


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``docs`` with ``n_tokens``: the tokens of each whole text, without added ones.

    The file must hold a byte-level BPE tokenizer.  Null and empty texts have
    no tokens.  Rows are independent of each other; no shuffle takes place.
    """
    tokenizer = tokenizer_text(tokenizer_path)

    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        machine = Transducer(tokenizer, len)
        for texts in batches:
            yield pd.Series([sum(counts) for counts in machine.read(list(texts))], dtype="int64")

    return docs.withColumn("n_tokens", count(whole_text()))
