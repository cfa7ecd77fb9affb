"""Personal data in texts, and the words that give it away.

Patterns find e-mail addresses, IP addresses, card and phone numbers.  Corpus
co-occurrence over sentences then estimates how strongly each word reveals such
an entity: the pointwise mutual information of word and kind, discounted for
rare words, is held against the kind's own information content.  Words that
reach the set share of it are marked wherever they stand, also far from any
entity, so that they can be removed along with it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.words import row_key, whole_text
from trendlens.workspace import checkpoint_root

DISCLOSURE = 0.9  # share of a kind's information content
BROADCAST_BYTES = 16 << 20  # of revealing words; more of them are joined by shuffling
LISTED_BYTES = 256 << 10  # of revealing words, some 10,000, that each text is searched for in place
SENTENCE_END = r"\n+|(?<=[.!?])\s+(?=\p{L})"

# kind: (what any match contains, pattern, what a match must satisfy).  The
# patterns start only where a run of their first characters starts, or right
# after a match, and never give characters back, so long runs take linear time.
KINDS = {
    "email": (
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (
        ".",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"forall(split(hit, '[.]'), part -> length(ltrim('0', part)) <= 3 "
        r"and coalesce(try_cast(right(part, 3) as int), 0) <= 255)",
    ),
    "card": (
        "",
        r"[0-9](?:[\x20-]?[0-9])++",
        r"length(translate(hit, ' -', '')) between 12 and 19 and "
        r"transform(array(reverse(translate(hit, ' -', ''))), digits -> "
        r"aggregate(sequence(1, length(digits)), 0, (total, i) -> total + "
        r"if(i % 2 = 1, int(substr(digits, i, 1)), "
        r"int(substr('0246813579', int(substr(digits, i, 1)) + 1, 1)))) % 10 = 0)[0]",
    ),
    "phone": (
        "+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        "length(translate(hit, '+ ().-', '')) between 9 and 15",
    ),
}
TERM = ("", r"\p{L}++", "array_contains(terms, hit)")  # any of the words in ``terms``
SPAN = "array<struct<start: int, rank: int, end: int, kind: string>>"


def _spans_of(kind: str) -> str:
    """SQL for the spans of one kind: lengths of gaps and matches add up to positions."""
    kinds = {**KINDS, "term": TERM}
    mark, pattern, valid = kinds[kind]
    rank = list(kinds).index(kind)
    return f"""
    if(contains(text, '{mark}'), transform(array(
        zip_with(split(text, r'{pattern}', -1), regexp_extract_all(text, r'{pattern}', 0),
                 (gap, hit) -> struct(gap as gap, hit as hit))),
      parts -> aggregate(parts, struct(0 as at, cast(array() as {SPAN}) as found), (state, part) ->
        transform(array(struct(state.at + length(part.gap) as start, part.hit as hit)), x -> struct(
          x.start + coalesce(length(x.hit), 0) as at,
          if(x.hit is not null and {valid.replace("hit", "x.hit")},
             concat(state.found, array(struct(x.start as start, {rank} as rank,
                    x.start + length(x.hit) as end, '{kind}' as kind))),
             state.found) as found))[0]).found)[0], cast(array() as {SPAN}))"""


def _revealing_words(text: DataFrame) -> DataFrame:
    """(word): lower-cased words that disclose a kind of entity.

    Each distinct sentence counts once, so copies of a document don't make its
    words look typical of the address it holds.
    """
    sentences = text.select(F.explode(F.split("text", SENTENCE_END)).alias("text")).distinct()
    address = KINDS["email"][1]
    prose = F.when(F.contains("text", F.lit("@")), F.regexp_replace("text", address, " ")).otherwise(
        F.col("text")
    )
    # The empty word stands in every sentence, so its counts are the totals.
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.lower(prose), r"\P{L}+")))
    holds = [
        F.expr(f"text rlike '[0-9@]' and size({_spans_of(kind)}) > 0").alias(kind) for kind in KINDS
    ]
    counts = (
        sentences.select(words.alias("words"), *holds)
        .select(F.explode("words").alias("word"), *KINDS)
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("alone"), *(F.count_if(kind).alias(kind) for kind in KINDS))
        .checkpoint()
    )
    total = counts.where("word = ''").first()
    reveals = F.lit(False)
    for kind in KINDS:
        if total and 0 < total[kind] < total.alone:
            chance = total[kind] / total.alone
            # PMI = log(p(kind | word) / p(kind)), information content = -log p(kind).
            information = F.log2(F.col(kind) / F.col("alone") / chance)
            support = F.col(kind) / (F.col(kind) + 1)
            reveals |= (F.col(kind) > 0) & (information * support >= -DISCLOSURE * math.log2(chance))
    return counts.where(reveals & (F.col("word") != "")).select("word")


def _with_terms(text: DataFrame, revealing: DataFrame) -> DataFrame:
    """``text`` with ``terms``: the revealing words in it as written there, null or empty if none.

    As long as few words reveal anything, the texts themselves are not shuffled.
    """
    written = F.array_distinct(F.split("text", r"\P{L}+"))
    size = revealing.agg(F.sum(F.octet_length("word") + 16)).first()[0] or 0
    if size <= BROADCAST_BYTES:
        if size <= LISTED_BYTES:
            words = [row.word for row in revealing.collect()]
            found = F.filter(written, lambda word: F.lower(word).isin(words))
            return text.withColumn("terms", found if words else F.lit(None).cast("array<string>"))
        revealing = F.broadcast(revealing)
    terms = (
        text.select("row", F.explode(written).alias("written"))
        .join(revealing, F.lower("written") == F.col("word"))
        .groupBy("row")
        .agg(F.collect_set("written").alias("terms"))
    )
    return text.join(terms, "row", "left")


def find_private_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, row, base, spans) for every document.

    ``base`` holds the pattern matches, ``spans`` these and the revealing
    words (kind ``term``), each as (start, rank, end, kind) in code points,
    end exclusive, sorted by start and then by kind.  Null and empty texts
    have none.  ``row`` identifies rows by id and text; repeated rows each
    give their own row.
    """
    checkpoint_root(docs.sparkSession)
    text = docs.select("doc_id", row_key().alias("row"), whole_text().alias("text"))
    every = ", ".join(map(_spans_of, KINDS))
    both = f"if(size(terms) > 0, sort_array(concat(base, {_spans_of('term')})), base)"
    return (
        _with_terms(text, _revealing_words(text))
        .withColumn("base", F.expr(f"sort_array(concat({every}))"))
        .select("doc_id", "row", "base", F.expr(both).alias("spans"))
        .checkpoint()
    )


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans merge."""

    def put(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        mark = F.when(span["start"] >= state["at"], F.concat(F.lit("["), span["kind"], F.lit("]")))
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.concat(state["out"], gap, F.coalesce(mark, F.lit(""))).alias("out"),
        )

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(
        spans, start, put, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text)))
    )


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data and disclosing words replaced by their kind."""
    spans = find_private_spans(docs).where("size(spans) > 0").select("row", F.col("spans").alias("private_spans"))
    marked = docs.withColumn("row_of_spans", row_key()).join(
        spans.dropDuplicates(["row"]).withColumnRenamed("row", "row_of_spans"), "row_of_spans", "left"
    )
    text = F.when(F.col("private_spans").isNull(), F.col("text")).otherwise(
        redacted(F.col("text"), F.col("private_spans"))
    )
    return marked.withColumn("text", text).select(docs.columns)
