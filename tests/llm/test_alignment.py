"""Token alignment against a plain comparison of whole encodings."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from trendlens.llm import alignment
from trendlens.llm.byte_tokens import ByteLevelTokens, PieceTokens


@pytest.fixture(scope="module")
def files() -> tuple[str, bytes]:
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def spans(pieces: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, pieces[: at + 1])) for at in range(len(pieces))]
    return [(end - len(piece), end) for end, piece in zip(ends, pieces)]


def expected(texts: list[str | None], files: tuple[str, bytes]) -> list[tuple]:
    """Every text encoded whole by the two libraries, every token pair compared."""
    byte_level = Tokenizer.from_str(files[0])
    byte_level.encode_special_tokens = True
    model = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    a_bytes, b_bytes = ByteLevelTokens(files[0]).pieces, PieceTokens(files[1]).pieces
    found = []
    for text in texts:
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = model.encode(text) if text else []
        pieces = [[a_bytes[i] for i in a], [b_bytes[i] for i in b]]
        if not text or any(b"".join(own) != f" {text}".encode() for own in pieces):
            found.append(None)
            continue
        at = [spans(own) for own in pieces]
        links = [(i, j) for i, (s, e) in zip(a, at[0]) for j, (t, f) in zip(b, at[1]) if s < f and t < e]
        ends = sorted({e for _, e in at[0]} & {e for _, e in at[1]})
        groups = [
            [[i for i, (_, e) in zip(ids, own) if start < e <= end] for ids, own in zip((a, b), at)]
            for start, end in zip([0, *ends], ends)
        ]
        found.append((a, b, groups, links))
    held = Counter(pair for own in found if own for pair in set(own[3]))
    highest: dict[int, int] = defaultdict(int)
    for (i, _), count in held.items():
        highest[i] = max(highest[i], count)
    rows = []
    for own in found:
        if own is None:
            rows.append((0,) * 7 + ("",))
            continue
        a, b, groups, links = own
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        rows.append((
            len(a), len(b), len(groups), len(links), sum(len(x) * len(y) for x, y in groups),
            sum(held[i, j] == highest[i] for i, j in links), sum(held[pair] for pair in links),
            hashlib.sha256(written.encode()).hexdigest(),
        ))
    return rows


def odd_texts() -> list[str | None]:
    """Made-up texts of pieces that tokenizers treat in different ways."""
    draw = random.Random(5)
    parts = [
        "the", "Reef", "foo", "'s", "123", "-", "...", "é", "ﬁ", "你好", "🙂", "▁", "<s>", "<0x41>", "\x00", "\x85",
        "<|endoftext|>", " ", "  ", "\n", "\t", " \n", "\r\n", "　", "​", " ", " ", " ",
    ]
    made = ["".join(draw.choice(parts) for _ in range(draw.randint(1, 40))) for _ in range(250)]
    return [None, "", " ", "\n", "one word", "one word", *made, "ab" * 3000]


@pytest.mark.parametrize("pairs_at_once", [2_000_000, 150])
def test_alignment_equals_comparison_of_all_tokens(spark, files, monkeypatch, pairs_at_once):
    monkeypatch.setattr(alignment, "PAIRS_AT_ONCE", pairs_at_once)
    texts = odd_texts()[: 80 if pairs_at_once < 1000 else None]
    docs = spark.createDataFrame(
        [(at, text, "kept out") for at, text in enumerate(texts)], "doc_id long, text string, pairs string"
    )
    got = alignment.align_tokenizers(docs.repartition(3), *files)
    names = [*alignment.FIGURES, "n_best", "count_sum", "groups"]
    rows = {row.doc_id: tuple(row[name] for name in names) for row in got.collect()}
    assert [rows[at] for at in range(len(texts))] == expected(texts, files)


def test_repeated_rows_null_ids_and_empty_tables(spark, files):
    docs = spark.createDataFrame([(7, "one two"), (7, "one two"), (None, "two")], "doc_id long, text string")
    rows = alignment.align_tokenizers(docs, *files).collect()
    assert sorted((row.doc_id or 0, row.n_links, row.count_sum) for row in rows) == [(0, 1, 3), (7, 2, 5), (7, 2, 5)]
    assert alignment.align_tokenizers(docs.limit(0), *files).count() == 0


def test_products_in_blocks_equal_one_product(monkeypatch):
    import numpy as np

    draw = np.random.default_rng(1)
    dense = [draw.random((40, 30)) < 0.2, draw.random((30, 25)) < 0.2]
    rows = [
        alignment.Rows(np.r_[0, np.cumsum(m.sum(axis=1))], np.nonzero(m)[1], m.shape[1]) for m in dense
    ]
    monkeypatch.setattr(alignment, "PRODUCTS_AT_ONCE", 20)
    out = np.zeros((40, 25), int)
    for row, column, value in alignment.product(*rows):
        out[row, column] += value
    assert (out == dense[0].astype(int) @ dense[1]).all()
