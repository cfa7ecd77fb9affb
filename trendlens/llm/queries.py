"""The corpus operators applied to whole tables of a data folder.

Each function takes (spark, data_dir); ``data_dir`` holds ``documents``,
``embeddings``, ``labels`` and ``benchmark`` as Parquet tables.  The tokenizer folder is named
by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendlens.llm import (
    alignment,
    decontamination,
    jaccard_join,
    licenses,
    lines,
    packing,
    passages,
    privacy,
    quality,
    simhash,
    token_counts,
    toxicity,
    vector_codes,
)
from trendlens.llm.tokenizing import tokenizer_text
from trendlens.sources.tables import read_table, table_path

TOKENIZER = "byte_bpe_50k.json"
OTHER_TOKENIZER = "piece_bpe_32k.model"


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, name))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = _table(spark, data_dir, "documents")
    model = toxicity.train_toxicity(docs, _table(spark, data_dir, "labels").where(~held_out))
    return toxicity.with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that documents, their paragraphs or their lines consist of."""
    return licenses.find_licenses(_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 2048."""
    packed = packing.pack_documents(_table(spark, data_dir, "documents"), tokenizer_path())
    return packed.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def private_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, and the words near it that would give it away."""
    found = privacy.find_private_spans(_table(spark, data_dir, "documents"))
    listed = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [
        F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}")
        for kind in privacy.KINDS
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(F.expr(listed.format("base")), 256).alias("base_sha256"),
        F.expr(listed.format("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    docs = _table(spark, data_dir, "documents")
    rules = quality.train_rules(docs, _table(spark, data_dir, "labels"))
    return quality.judge_quality(docs, rules).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items that occur in documents, within the error budget."""
    return decontamination.find_benchmark_items(
        _table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")
    )


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that start in an earlier one."""
    kept = passages.remove_repeated_passages(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def lines_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the three-line windows seen earlier in the corpus."""
    return lines.remove_repeated_lines(_table(spark, data_dir, "documents"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, tokenizer_path()).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > 512).alias("over_limit"),
    )


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles are at least nine tenths the same."""
    return jaccard_join.similar_groups(_table(spark, data_dir, "documents"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four-part code of every embedding, with its error and the summed error of its label."""
    found = vector_codes.encode_vectors(_table(spark, data_dir, "embeddings"))
    by_label = found.codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digits = ",".join(map(str, found.codebooks.ravel().tolist()))
    return found.codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        "code",
        "error",
        "label_error",
        F.lit(hashlib.sha256(digits.encode()).hexdigest()).alias("codebooks_sha256"),
    )


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a sentencepiece tokenizer align in every document."""
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, OTHER_TOKENIZER), "rb") as file:
        piece_model = file.read()
    found = alignment.align_tokenizers(
        _table(spark, data_dir, "documents"), tokenizer_text(tokenizer_path()), piece_model
    )
    return found.select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        F.col("groups").alias("groups_sha256"), "n_group_links",
    )
