"""Toxicity scores from a subsequence string kernel, Nyström landmarks and a linear SVM.

Two words are alike as far as they share subsequences of three characters,
each weighed down by the gaps it spans, so an insult stays recognisable with
characters inserted or left out.  Two sentences are compared by the sum over
their word pairs.  Nyström landmarks turn the kernel into a few features, in
which a support vector machine is a plain weight vector: a sentence's margin
is the sum of its words' margins.

A text is judged by its worst sentence, which one insult decides, and by its
share of suspect words: some families of words also stray into clean texts, so
there only their share tells.
"""

from __future__ import annotations

import pickle
import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.llm.words import whole_text

SUBSEQUENCE = 3
DECAY = 0.99
POWER = 3  # of the normalised word kernel: keeps chance likeness of many words small
LANDMARKS = 96  # at most; room for the insults of several languages
COMMON_EXCESS = 2.2  # of toxic texts with a word; some words reach it by chance
LEAST_EXCESS = 4.5  # in standard deviations, for a family of similar words
CLOSE = 0.6  # likeness to a landmark that makes a word suspect
RELATED = 0.3  # likeness of words of one family
DISTANT = 0.25  # likeness to an insult that clean texts hardly reach
HARDEST = 0.25  # share of altered insults that count for less than a plain one
STRAYS = 0.05  # clean texts with words like an insult, for each toxic one with them, at most
PAIR_CODES = 512
STRAY_SHARE = 0.003  # of suspect words, about where their share begins to tell
ALTERED = 20  # variants of each insult with one character inserted, for the calibration
WINDOW = 24  # longer words are read in overlapping windows of so many characters
SENTENCE_WORDS = 32
WORDS_KEPT = 1_000_000
TRAINING_DOCUMENTS = 3_000

SENTENCE_END = re.compile(r"[.!?\n|]+(?=\s|$)")
SPACED_LETTERS = re.compile(r"(?<!\S)\w(?: \w){3,}(?!\S)")
INSERTED = re.compile(r"[\W_]+")  # such characters within a word say nothing
EDGES = ".,;:!?\"'()[]{}*#$%&|<>-_"


def sentences(text: str) -> Iterator[list[str]]:
    """Lower-cased words by sentence; very long sentences come in parts, spelt-out words joined."""
    joined = SPACED_LETTERS.sub(lambda found: found[0].replace(" ", ""), text.lower())
    for sentence in SENTENCE_END.split(joined):
        words = [word.strip(EDGES) for word in sentence.split()]
        for start in range(0, len(words), SENTENCE_WORDS):
            yield words[start : start + SENTENCE_WORDS]


def _codes(words: list[str]) -> np.ndarray:
    width = max(map(len, words), default=1) or 1
    return np.array([word.ljust(width, "\0") for word in words], f"<U{width}").view(
        np.uint32
    ).reshape(len(words), width)


def _subsequence_kernel(words: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Gap-weighted common subsequences; ``others`` is (1 or words, landmarks, characters)."""
    same = (words[:, :, None, None] == others[:, None]) & (words != 0)[:, :, None, None]
    match = same.astype(np.float32) * DECAY**2
    steps = np.arange(others.shape[2])
    gap = steps[None, :] - steps[:, None] - 1
    ahead = np.where(gap >= 0, DECAY ** np.maximum(gap, 0).astype(np.float32), 0)
    ending = match
    for _ in range(SUBSEQUENCE - 1):
        before = np.zeros_like(ending[:, 0])
        longer = np.empty_like(ending)
        for at in range(words.shape[1]):
            longer[:, at] = match[:, at] * (before @ ahead.astype(np.float32))
            before = before * np.float32(DECAY) + ending[:, at]
        ending = longer
    return ending.sum(axis=(1, 3))


def _letter_pairs(codes: np.ndarray, reach: int) -> np.ndarray:
    """Which hashed pairs of characters at most ``reach`` apart each word has."""
    pairs = np.zeros((len(codes), PAIR_CODES), np.float32)
    for apart in range(1, min(reach + 1, codes.shape[1])):
        left, right = codes[:, :-apart], codes[:, apart:]
        word, at = np.nonzero(right)
        pairs[word, (left[word, at] * 31 + right[word, at]) % PAIR_CODES] = 1
    return pairs


def word_likeness(words: list[str], landmarks: list[str]) -> np.ndarray:
    """Normalised kernel of each word with each landmark, raised to ``POWER``.

    It is 0 where less than half of the landmark's neighbouring characters
    stand in the word in this order with at most one character between them.
    """
    words = [INSERTED.sub("", word) for word in words]
    marks = _codes(landmarks)
    mark_norm = _subsequence_kernel(marks, marks[:, None])[:, 0]
    mark_pairs = _letter_pairs(marks, 1)
    enough = np.maximum(mark_pairs.sum(axis=1), 1) / 2
    out = np.zeros((len(words), len(landmarks)), np.float32)
    by_length = np.argsort([len(word) for word in words], kind="stable")
    for start in range(0, len(words), 5000):
        part = by_length[start : start + 5000]
        codes = _codes([words[i] for i in part])
        word, mark = np.nonzero(_letter_pairs(codes, 2) @ mark_pairs.T >= enough)
        for at in range(0, len(word), 5000):
            own, other = word[at : at + 5000], mark[at : at + 5000]
            alike, place = np.unique(own, return_inverse=True)
            norm = _subsequence_kernel(codes[alike], codes[alike][:, None])[place, 0]
            likeness = _subsequence_kernel(codes[own], marks[other][:, None])[:, 0]
            scale = np.sqrt(np.maximum(norm * mark_norm[other], 1e-12))
            out[part[own], other] = (likeness / scale) ** POWER
    return out


def _windows(word: str) -> list[str]:
    if len(word) <= WINDOW:
        return [word]
    return [word[at : at + WINDOW] for at in range(0, len(word) - WINDOW // 2, WINDOW // 2)]


def _evidence(worst: np.ndarray, share: np.ndarray, enough: float) -> np.ndarray:
    """What the calibration sees of a text: its worst sentence and its share of suspect words."""
    return np.column_stack([np.minimum(worst / enough, 1), np.log1p(share / STRAY_SHARE)])


@dataclass
class ToxicityModel:
    """Landmark words, the SVM's weights on them, and the calibration of the evidence."""

    landmarks: list[str]
    weights: np.ndarray
    enough: float  # margin of the least recognisable altered insult; more adds nothing
    slopes: np.ndarray
    offset: float

    def word_marks(self, words: list[str]) -> np.ndarray:
        """Each word's part in its sentence's margin, plus 1j if it is suspect.

        A long word counts as its worst window.
        """
        parts = [_windows(word) for word in words]
        flat = word_likeness([part for own in parts for part in own], self.landmarks)
        starts = np.cumsum([0, *(len(own) for own in parts[:-1])])
        if not words:
            return np.zeros(0, complex)
        suspect = np.maximum.reduceat(flat.max(axis=1) > CLOSE, starts)
        return np.maximum.reduceat(flat @ self.weights, starts) + 1j * suspect

    def score(self, texts: list[str], known: dict[str, complex]) -> list[float]:
        """Probability of toxicity per text; ``known`` carries word marks between calls."""
        split = [list(sentences(text)) for text in texts]
        new = list({w for text in split for words in text for w in words}.difference(known))
        if len(known) + len(new) > WORDS_KEPT:
            known.clear()
            new = list({w for text in split for words in text for w in words})
        known.update(zip(new, self.word_marks(new).tolist(), strict=True))
        sums = [[sum(map(known.__getitem__, words), 0j) for words in text] for text in split]
        worst = [max((mark.real for mark in text), default=0.0) for text in sums]
        share = [
            sum(mark.imag for mark in own) / max(sum(map(len, text)), 1)
            for own, text in zip(sums, split, strict=True)
        ]
        margins = _evidence(np.array(worst), np.array(share), self.enough) @ self.slopes + self.offset
        return (1 / (1 + np.exp(-margins))).tolist()


def _fit_svm(rows: np.ndarray, signs: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Squared-hinge linear SVM by Newton steps; the last weight is the bias."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    cost = np.where(signs > 0, len(signs) / (signs > 0).sum(), len(signs) / (signs < 0).sum())
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        active = signs * (rows @ weights) < 1
        near, pull = rows[active], cost[active]
        curve = near.T @ (near * pull[:, None]) + penalty * np.eye(rows.shape[1])
        after = np.linalg.solve(curve, near.T @ (pull * signs[active]))
        if np.allclose(after, weights, atol=1e-6):
            break
        weights = after
    return weights


def _calibrate(evidence: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Slopes and offset of the logistic curve from evidence to labels."""
    rows = np.column_stack([evidence, np.ones(len(evidence))])
    fit = np.zeros(rows.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(rows @ fit, -30, 30)))
        curve = rows.T @ (rows * (chance * (1 - chance))[:, None]) + 1e-2 * np.eye(len(fit))
        fit = fit + np.linalg.solve(curve, rows.T @ (toxic - chance) - 1e-2 * fit)
    return fit[:-1], float(fit[-1])


def _landmarks(vocabulary: list[str], seen: np.ndarray, share: float) -> list[str]:
    """Words of toxic texts whose family of similar words is in more of them than chance puts there.

    ``seen`` counts the clean and the toxic texts with each word.
    """
    every = seen.sum(axis=0)
    excess = (seen[1] - share * every) / np.sqrt(share * every + 1)
    order = (at for at in np.argsort(-excess, kind="stable") if len(vocabulary[at]) > 2)
    leading = [(vocabulary[at][:WINDOW], excess[at]) for at in islice(order, 4 * LANDMARKS) if excess[at] > 0]
    if not leading:
        return ["none"]
    words, values = [word for word, _ in leading], np.array([value for _, value in leading])
    family = word_likeness(words, words) > RELATED
    # Of many words some exceed chance by 3 deviations; a family of them does not by chance.
    strength = np.where(values >= COMMON_EXCESS, COMMON_EXCESS + family @ np.maximum(values - COMMON_EXCESS, 0), values)
    chosen = [word for word, value in zip(words, strength, strict=True) if value >= LEAST_EXCESS]
    return chosen[:LANDMARKS] or words[:1]


def _altered(word: str) -> list[str]:
    """The word with a letter or digit inserted, at places and with characters drawn by its name."""
    draw = random.Random(word)
    places = [draw.randint(1, max(len(word) - 1, 1)) for _ in range(ALTERED)]
    signs = string.digits + string.ascii_lowercase
    return [word[:at] + draw.choice(signs) + word[at:] for at in places]


def fit_toxicity(texts: list[str], toxic: list[int]) -> ToxicityModel:
    """Learn from labelled texts: landmarks, then sentence weights, then calibration.

    A label speaks of a whole text; its toxic sentences are taken to be those
    with a word close to an insult, a landmark whose like clean texts lack.
    Only insults weigh in a sentence; the other landmarks make words suspect.
    The calibration also sees each insult alone with a character inserted.
    Without examples of both labels every text scores the share of toxic labels.
    """
    labels = np.array(toxic, float)
    if not 0 < labels.sum() < len(labels):
        share = float(np.clip(labels.mean() if len(labels) else 0.0, 1e-6, 1 - 1e-6))
        return ToxicityModel(["none"], np.zeros(1), 1.0, np.zeros(2), float(np.log(share / (1 - share))))
    place: dict[str, int] = {}  # words become numbers at once, which take little memory
    words_of, lengths = [], []
    for text in texts:
        split = list(sentences(text)) or [[]]
        lengths.append(len(split))
        words_of += [
            np.array([place.setdefault(word, len(place)) for word in words], np.int32)
            for words in split
        ]
    starts = np.cumsum([0, *lengths[:-1]])
    vocabulary, seen = list(place), np.zeros((2, len(place)), np.int32)
    for start, length, label in zip(starts, lengths, toxic, strict=True):
        seen[int(label), np.unique(np.concatenate(words_of[start : start + length]))] += 1
    landmarks = _landmarks(vocabulary, seen, labels.mean())

    likeness = word_likeness([word[:WINDOW] for word in vocabulary], landmarks)
    word, mark = np.nonzero(likeness > DISTANT)
    clean_with, toxic_with = (np.bincount(mark, own[word], len(landmarks)) for own in seen)
    insult = clean_with <= STRAYS * toxic_with
    weights = np.zeros(len(landmarks))
    if insult.any():
        insults = [word for word, alone in zip(landmarks, insult, strict=True) if alone]
        values, axes = np.linalg.eigh(word_likeness(insults, insults).astype(float))
        nystrom = axes @ np.diag(1 / np.sqrt(np.maximum(values, 1e-3))) @ axes.T
        to_insults = likeness[:, insult]
        rows = np.array([to_insults[own].sum(axis=0) for own in words_of]) @ nystrom
        close = np.array([to_insults[own].max(initial=0) for own in words_of]) > CLOSE
        of_toxic = np.repeat(labels == 1, lengths)
        use = ~of_toxic | close
        signs = np.where((of_toxic & close)[use], 1.0, -1.0)
        weights[insult] = nystrom @ _fit_svm(rows[use], signs)[:-1]
    else:
        insults = []
    margins = likeness @ weights.astype(np.float32)
    suspect = likeness.max(axis=1) > CLOSE
    worst = np.maximum.reduceat([margins[own].sum() for own in words_of], starts)
    suspects = np.add.reduceat([suspect[own].sum() for own in words_of], starts)
    sizes = np.add.reduceat([len(own) for own in words_of], starts)
    variants = [variant for word in insults for variant in _altered(word)]
    alone = word_likeness(variants, landmarks) @ weights if variants else np.zeros(0)
    enough = max(float(np.quantile(alone, HARDEST)), 0.1) if insults else 1.0
    worst, shares = np.r_[worst, alone], np.r_[suspects / np.maximum(sizes, 1), np.zeros(len(alone))]
    evidence = _evidence(worst, shares, enough)
    slopes, offset = _calibrate(evidence, np.concatenate([labels, np.ones(len(alone))]))
    return ToxicityModel(landmarks, weights, enough, slopes, offset)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_documents: int = TRAINING_DOCUMENTS
) -> ToxicityModel:
    """Fit on at most ``max_documents`` labelled documents, chosen by a hash of their id.

    Rows whose label or id is null are left out.
    """
    chosen = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_documents)
    )

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([*batches, pd.DataFrame({"doc_id": [], "text": [], "toxic": []})])
        rows = rows.sort_values(["doc_id", "text"])
        model = fit_toxicity(rows["text"].tolist(), rows["toxic"].astype(int).tolist())
        yield pd.DataFrame({"model": [pickle.dumps(model)]})

    # The sample is bounded, so one task learns from it; the driver gets the model alone.
    learned = (
        docs.select("doc_id", whole_text().alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
        .repartition(1)
        .mapInPandas(fit, "model binary")
        .collect()
    )
    return pickle.loads(learned[0].model) if learned else fit_toxicity([], [])


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1; null and empty texts score like clean ones."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, complex] = {}
        for texts in batches:
            every = texts.tolist()
            parts = (every[at : at + 500] for at in range(0, len(every), 500))
            yield pd.Series([s for part in parts for s in model.score(part, known)], dtype=float)

    return docs.withColumn("toxicity", score(whole_text()))
