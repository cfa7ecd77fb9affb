"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir), works on all that the one before it
kept, and is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendlens.llm import decontamination, lines, packing, simhash, toxicity
from trendlens.llm.queries import tokenizer_path
from trendlens.sources.tables import read_table, table_path
from trendlens.workspace import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model, learned from the labels, does not reject."""
    model = toxicity.train_toxicity(docs, read_table(spark, table_path(data_dir, "labels")))
    return toxicity.with_toxicity(docs, model).where("toxicity < 0.5").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without line passages that an earlier one has."""
    return lines.remove_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.remove_contaminated(
        docs, read_table(spark, table_path(data_dir, "benchmark"))
    )


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of the remaining documents, laid out in training sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = read_table(spark, table_path(data_dir, "documents"))
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        target = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(target)
        docs = spark.read.parquet(target)
    return docs
