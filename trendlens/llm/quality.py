"""Quality rules: text statistics and decision lists learned from labelled documents.

Everything is a Spark expression: the statistics, the counts from which rules
are learned, and the learned list, an ordered CASE.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendlens.llm.words import BLANKS, let, whole_text
from trendlens.workspace import checkpoint_root

SYMBOLS = "#*$%&|<>"
TRAINING_DOCUMENTS = 20_000
RATIOS = {
    "mean_word": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_lines": "cast(n_dup_lines as double)",
    "words": "cast(n_words as double)",
    "distinct_share": "n_distinct_words / greatest(n_words, 1)",
}

# Words in three-word windows that occur at least twice.  A window's digest
# and position share one long, so equal windows become neighbours in a plain
# sort; neighbours are then compared by their full digests.
REPEATED_WORDS = """
transform(array(transform(sequence(0, size(words) - 3), i ->
            xxhash64(words[i], words[i + 1], words[i + 2]))), full ->
transform(array(length(bin(size(words)))), bits ->
transform(array(sort_array(transform(full, (h, i) -> shiftleft(h, bits) | i))), sorted ->
transform(array(transform(sorted, x -> cast(x & (shiftleft(1L, bits) - 1) as int))), places ->
transform(array(sort_array(filter(places, (p, i) ->
            (i > 0 and full[p] = full[places[greatest(i - 1, 0)]])
            or (i + 1 < size(places) and full[p] = full[places[least(i + 1, size(places) - 1)]])
          ))), found ->
  cast(aggregate(found, struct(-3 as last, 0 as covered), (state, p) ->
    struct(p as last, state.covered + least(3, p - state.last) as covered)).covered as bigint)
)[0])[0])[0])[0])[0]
"""


def with_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the statistics of each whole text; null texts count as empty."""
    text = docs.select("doc_id", whole_text().alias("text"))
    lines = F.filter(
        F.split("text", "\n"), lambda line: F.length(F.translate(line, BLANKS, "")) > 0
    )
    counted = F.expr(
        f"""transform(array(filter(split(text, '[ \\\\t-\\\\r]+'), word -> word != '')), words -> struct(
              cast(size(words) as bigint) as n_words,
              cast(size(array_distinct(words)) as bigint) as n_distinct_words,
              if(size(words) < 3, 0L, {REPEATED_WORDS}) as n_repeat_words))[0]"""
    )
    characters = F.length("text")
    return text.select(
        "doc_id",
        F.length(F.translate("text", BLANKS, "")).cast("long").alias("word_chars"),
        (characters - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own)))
        .cast("long")
        .alias("n_dup_lines"),
        counted.alias("w"),
    ).select("doc_id", "word_chars", "n_symbols", "n_dup_lines", "w.*")


@dataclass
class Rule:
    """A conjunction of thresholds, and whether the documents that meet it are kept."""

    conditions: list[str]
    keeps: bool

    @property
    def sql(self) -> str:
        return " and ".join(self.conditions) or "true"


def decide(rules: list[Rule]) -> Column:
    """The ordered rules as one conditional expression; the first rule that holds decides."""
    cases = " ".join(f"when {rule.sql} then {str(rule.keeps).lower()}" for rule in rules)
    return F.expr(f"case {cases} else true end") if rules else F.lit(True)


def _ratios(statistics: DataFrame) -> DataFrame:
    return statistics.withColumns({name: F.expr(sql) for name, sql in RATIOS.items()})


def _counts(rows: DataFrame, conditions: list[str]) -> list[tuple[int, int]]:
    """(low, high): labelled rows of each quality that meet each condition, in one pass."""
    row = rows.agg(
        *(
            F.count(F.when(F.expr(f"({sql}) and quality = {label}"), 1)).alias(f"c{number}_{label}")
            for number, sql in enumerate(conditions)
            for label in (0, 1)
        )
    ).first()
    return [(row[f"c{n}_0"], row[f"c{n}_1"]) for n in range(len(conditions))]


def _precision(counts: tuple[int, int]) -> float:
    low, high = counts
    return (low + 1) / (low + high + 2)


def learn_rules(
    rows: DataFrame,
    max_rules: int = 6,
    max_conditions: int = 3,
    least_precision: float = 0.7,
    cuts: int = 12,
) -> list[Rule]:
    """A decision list for low quality, by sequential covering.

    ``rows`` holds the ratios and ``quality``.  Two thirds of the rows grow a
    rule, threshold by threshold, while its precision rises; the last third
    prunes conditions that don't help it there.  A rule is kept if its
    pruned precision reaches ``least_precision``; rows it covers then leave.
    Thresholds are approximate quantiles.  Only counts reach the driver.
    """
    grow, prune = rows.where("part < 2"), rows.where("part = 2")
    shares = [k / (cuts + 1) for k in range(1, cuts + 1)]
    points = grow.agg(*(F.percentile_approx(n, shares, 1000).alias(n) for n in RATIOS)).first()
    candidates = [
        f"{name} {sign} {value!r}D"
        for name in RATIOS
        for value in sorted(set(points[name] or []))
        for sign in ("<=", ">")
    ]
    rules: list[Rule] = []
    while candidates and len(rules) < max_rules:
        rest = " and ".join(f"not ({rule.sql})" for rule in rules) or "true"
        held: list[str] = []
        best = _precision(_counts(grow, [rest])[0])
        while len(held) < max_conditions:
            tried = [" and ".join([rest, *held, condition]) for condition in candidates]
            scored = [
                (_precision(counts), counts[0], condition)
                for counts, condition in zip(_counts(grow, tried), candidates, strict=True)
            ]
            value, low, condition = max(scored)
            if value <= best or not low:
                break
            held.append(condition)
            best = value
        if not held:
            break
        prefixes = [held[:size] for size in range(1, len(held) + 1)]
        counts = _counts(prune, [" and ".join([rest, *own]) for own in prefixes])
        value, _, chosen = max(
            (_precision(own), -len(prefix), prefix)
            for own, prefix in zip(counts, prefixes, strict=True)
        )
        if value < least_precision:
            break
        rules.append(Rule(chosen, keeps=False))
    return rules


def train_rules(
    docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS
) -> list[Rule]:
    """Learn from at most ``max_documents`` labelled documents, chosen by a hash of their id."""
    checkpoint_root(docs.sparkSession)
    chosen = (
        labels.where("quality is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )
    rows = with_statistics(docs.join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_semi"))
    part = F.pmod(F.xxhash64(F.lit("part"), "doc_id"), F.lit(3)).alias("part")
    known = _ratios(rows).join(F.broadcast(chosen), "doc_id").select(*RATIOS, "quality", part)
    return learn_rules(known.checkpoint())


def judge_quality(docs: DataFrame, rules: list[Rule]) -> DataFrame:
    """Per document its statistics, ``base_failed`` and ``kept``.

    The base rule fails texts of fewer than 50 words and those of which over
    half the words repeat; the learned list decides on the rest.  Null and
    empty texts have no words and fail.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = _ratios(with_statistics(docs)).withColumn("base_failed", failed)
    kept = ~F.col("base_failed") & decide(rules)
    return judged.withColumn("kept", kept).drop(*RATIOS)
