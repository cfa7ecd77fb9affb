"""Two public tokenizers as functions from text to ids, with the bytes of every token.

A text is cut before a space that a word follows, unless another space stands
before it.  Neither tokenizer ever forms a token across such a cut, so the
words between cuts are encoded on their own, each distinct one once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken

WORD_CUT = re.compile(r"(?<=[^ ▁]) (?=[^\s▁])")
# White space spelt out, since Arrow's patterns take \s for its ASCII part only.
BLANK = "\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNEVEN = re.compile(f"^[{BLANK}]| [{BLANK}▁]| $|▁")
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def split_at_spaces(text: str) -> list[str]:
    """The words between the cuts, each without the space before it."""
    return WORD_CUT.split(text) if UNEVEN.search(text) else text.split(" ")


def _byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, the others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + at): byte for at, byte in enumerate(other)}


class ByteLevelTokens:
    """A byte-level BPE tokenizer from the text of its JSON file.

    ``sizes[id]`` and ``pieces[id]`` give each token's bytes.  Special strings
    in a text are plain text.
    """

    def __init__(self, tokenizer_json: str):
        kind = json.loads(tokenizer_json)
        split = kind.get("pre_tokenizer") or {}
        if (split.get("type"), split.get("add_prefix_space"), kind.get("normalizer")) != (
            "ByteLevel", False, None,
        ):
            raise ValueError("only byte-level BPE without a normalizer is supported")
        decoded = _byte_of_character()
        special = {token["content"] for token in kind.get("added_tokens", [])}
        self.special = sorted(special)
        ranks = {
            bytes(decoded[character] for character in token): number
            for token, number in kind["model"]["vocab"].items()
            if token not in special
        }
        self.pieces = [b""] * (max(ranks.values(), default=0) + 1)
        for piece, number in ranks.items():
            self.pieces[number] = piece
        self.sizes = np.array(list(map(len, self.pieces)))
        self.encode = tiktoken.Encoding(
            "byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary


    def encode_words(self, words: list[str] | pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words, each with a space before it, and how many each has.

        Words that end in white space are encoded alone; all others in one
        text, in which the bytes tell whose token it is.
        """
        if isinstance(words, list):
            words = pa.array(words, pa.string())
        loose = np.asarray(pc.match_substring_regex(words, f"(^|[{BLANK}])$"))
        joined = words.filter(pa.array(~loose)) if loose.any() else words
        ids = np.array(self.encode("".join(f" {word}" for word in _strings(joined))), np.int64)
        stops = np.cumsum(np.asarray(pc.binary_length(joined), np.int64) + 1)
        counts = np.diff(np.searchsorted(np.cumsum(self.sizes[ids]), stops, side="right"), prepend=0)
        if not loose.any():
            return ids, counts
        apart = [self.encode(" " + word) for word in _strings(words.filter(pa.array(loose)))]
        counts = np.r_[counts, list(map(len, apart))]
        order = np.argsort(np.r_[np.flatnonzero(~loose), np.flatnonzero(loose)])
        return _lists(np.r_[ids, np.concatenate(apart)].astype(np.int64), counts, order), counts[order]

    def encode_texts(
        self, texts: pa.StringArray, with_special: Callable[[str], list[int]] | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids of whole texts in one row, and how many each text has.

        Each distinct word is encoded once.  Texts that contain one of the
        tokenizer's special strings are left to ``with_special``, if given.
        """
        special = np.zeros(len(texts), bool)
        for mark in self.special if with_special else []:
            special |= np.asarray(pc.match_substring(texts, mark))
        split = pc.split_pattern(texts, " ")
        apart = np.flatnonzero(special | np.asarray(pc.match_substring_regex(texts, UNEVEN.pattern)))
        if apart.size:
            own = [
                [text] if odd else split_at_spaces(text)
                for text, odd in zip(_strings(texts.take(pa.array(apart))), special[apart])
            ]
            order = np.arange(len(texts))
            order[apart] = len(texts) + np.arange(apart.size)
            split = pa.concat_arrays([split, pa.array(own, split.type)]).take(pa.array(order))
        sizes = np.asarray(pc.list_value_length(split), np.int64)
        begin = np.cumsum(sizes) - sizes
        every = split.flatten()
        first = [
            with_special(word) if odd else self.encode(word)
            for word, odd in zip(_strings(every.take(pa.array(begin))), special)
        ]
        rest = np.ones(len(every), bool)
        rest[begin] = False
        coded = every.filter(pa.array(rest)).dictionary_encode()
        ids, counts = self.encode_words(coded.dictionary)
        # The first words, which no space precedes, stand behind the others.
        at = np.empty(len(every), np.int64)
        at[rest] = np.asarray(coded.indices)
        at[begin] = len(counts) + np.arange(len(texts))
        counts = np.r_[counts, np.fromiter(map(len, first), np.int64, len(first))]
        ids = np.concatenate([ids, *first]).astype(np.uint32)
        return _lists(ids, counts, at), np.add.reduceat(counts[at], begin)


def _strings(values: pa.StringArray) -> list[str]:
    return values.to_numpy(zero_copy_only=False).tolist()


def _lists(ids: np.ndarray, counts: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Runs of ``ids``, as long as ``counts`` says, in another order or repeated."""
    runs = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)], pa.int32()), pa.array(ids))
    return np.asarray(runs.take(pa.array(order)).flatten())


class PieceTokens:
    """A sentencepiece tokenizer from its serialized model; it puts a space before every text."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.pieces = [
            bytes([int(piece[3:-1], 16)])
            if self.model.is_byte(number)
            else piece.replace("▁", " ").encode()
            for number, piece in enumerate(map(self.model.id_to_piece, range(len(self.model))))
        ]
        self.sizes = np.array(list(map(len, self.pieces)))

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)
