"""Removal of passages that repeat line by line, through overlapping three-line windows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.words import row_key

# Positions of the windows of three lines, each with two digests of its lines,
# since one of 64 bits would meet by chance among the lines of a very large corpus.
# Windows with no word in them repeat everywhere and mean nothing.
WINDOWS = """
transform(array(split(coalesce(text, ''), '\n')), lines -> filter(
  transform(sequence(0, greatest(size(lines) - 3, 0)), at -> struct(
    at as at,
    case when concat(lines[at], get(lines, at + 1), get(lines, at + 2)) rlike '[^\\\\s]'
         then struct(xxhash64(lines[at], lines[at + 1], lines[at + 2]),
                     hash(lines[at], lines[at + 1], lines[at + 2])) end as window)),
  w -> w.window is not null))[0]
"""

# The text without the lines that the windows starting at ``starts_of_lines`` cover, merged.
UNCOVERED = """
transform(array(split(text, '\n')), lines -> array_join(transform(
  array_except(sequence(0, size(lines) - 1),
               flatten(transform(starts_of_lines, at -> sequence(at, at + 2)))),
  at -> lines[at]), '\n'))[0]
"""


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` free of every three-line window seen earlier in the corpus.

    Earlier means a smaller (doc_id, position); the first occurrence stays.
    Overlapping windows are merged: a line goes if any repeated window covers
    it.  Texts of fewer than three lines, empty and null texts stay as they
    are; a text of which nothing is left becomes empty.  Rows repeating both
    id and text count as one document.  ``n_chars``, where present, follows
    the new text.  Other columns are passed through.
    """
    windows = docs.select(
        "doc_id", row_key().alias("row"), F.explode(F.expr(WINDOWS)).alias("w")
    ).select("w.window", F.struct("doc_id", "row", "w.at").alias("place"))
    repeated = (
        windows.groupBy("window")
        .agg(F.min("place").alias("first"), F.max("place").alias("last"))
        .where("first != last")
        .select("window", "first")
    )
    covered = (
        windows.join(repeated, "window")
        .where("place > first")
        .groupBy("place.row")
        .agg(F.collect_set("place.at").alias("starts_of_lines"))
    )
    marked = docs.withColumn("row_of_lines", row_key()).join(
        covered.withColumnRenamed("row", "row_of_lines"), "row_of_lines", "left"
    )
    out = marked.withColumn("text", F.when(F.col("starts_of_lines").isNull(), F.col("text")).otherwise(F.expr(UNCOVERED)))
    if "n_chars" in docs.columns:
        changed = F.col("starts_of_lines").isNotNull()
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(changed, length).otherwise(F.col("n_chars")))
    return out.select(docs.columns)
