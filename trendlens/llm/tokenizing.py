"""A byte-level BPE tokenizer compiled to a finite-state transducer.

The machine reads one symbol per character and says where the tokenizer cuts
its text into pieces; no token crosses a cut.  Its transitions within a piece
are compiled as pieces appear: each distinct piece is one path, annotated with
the tokens that it emits.

A long stream need not be read from its start.  It is laid out in equal
chunks; every chunk maps each possible state before it to the state after it,
and these maps compose by a parallel prefix scan, which gives the true state
at each chunk's start.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import regex
from tokenizers import Tokenizer

from trendlens.llm.byte_tokens import ByteLevelTokens

# Symbol classes of characters.  Letters that occur in the contractions
# 's 't 'm 'd 're 've 'll have their own.
SPACE, BLANK, LETTER, NUMBER, OTHER, QUOTE, STMD, RV, E, L, END = range(11)
# States: at a sure cut; in a run of letters, numbers or other characters; in
# white space, of length one or more, ending in a space or another blank;
# after a quote that may open a contraction, and after its first letter.
FRESH, WORD, DIGITS, MARKS, SP, BL, SPS, BLS, QUOTED, WANTS_E, WANTS_L = range(11)
CUT_HERE, CUT_BEFORE = 1, 2  # a piece starts at this character; at the one before it
CHUNK = 512
CHARACTERS_AT_ONCE = 1_000_000
PATHS_KEPT = 250_000


def _step(state: int, symbol: int) -> tuple[int, int]:
    """Next state, and the cuts that the symbol makes known."""
    if state in (WANTS_E, WANTS_L):
        if symbol == (E if state == WANTS_E else L):
            return FRESH, 0
        after, cuts = _step(WORD, symbol)
        return after, cuts | CUT_BEFORE
    if symbol == END:
        return FRESH, 0
    if symbol in (SPACE, BLANK):
        if state in (SP, BL, SPS, BLS):
            return (SPS if symbol == SPACE else BLS), 0
        return (SP if symbol == SPACE else BL), CUT_HERE
    kind = {NUMBER: DIGITS, OTHER: MARKS, QUOTE: MARKS}.get(symbol, WORD)
    if state in (SP, SPS):  # the last space joins what follows
        return kind, CUT_BEFORE if state == SPS else 0
    if state == QUOTED:
        if symbol in (STMD, RV, L):
            return {STMD: FRESH, RV: WANTS_E, L: WANTS_L}[symbol], 0
        return kind, 0 if kind == MARKS else CUT_HERE
    if state == kind:
        return kind, 0
    cuts = CUT_HERE | (CUT_BEFORE if state == BLS else 0)
    return (QUOTED if symbol == QUOTE else kind), cuts


@cache
def _symbols() -> np.ndarray:
    """Symbol class of every code point; the one past the last marks a text's end."""
    table = np.full(0x110001, OTHER, np.uint8)
    for plane in range(0, 0x110000, 0x10000):
        characters = "".join(chr(at) for at in range(plane, plane + 0x10000) if not 0xD800 <= at < 0xE000)
        for pattern, symbol in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", BLANK)):
            table[[ord(c) for c in regex.findall(pattern, characters)]] = symbol
    for characters, symbol in ((" ", SPACE), ("'", QUOTE), ("stmd", STMD), ("rv", RV)):
        table[[ord(c) for c in characters]] = symbol
    table[ord("e")], table[ord("l")], table[0x110000] = E, L, END
    return table


class Transducer:
    """The compiled tokenizer; ``emit`` turns a piece's token ids into what its path carries."""

    def __init__(self, tokenizer_json: str, emit: Callable[[list[int]], object]):
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.no_truncation()
        self.library.no_padding()
        kind = json.loads(tokenizer_json)
        split = kind.get("pre_tokenizer") or {}
        if (split.get("type"), split.get("add_prefix_space"), kind.get("normalizer")) != (
            "ByteLevel", False, None,
        ):
            raise ValueError("only byte-level BPE without a normalizer can be compiled")
        self.bytes_of = ByteLevelTokens(tokenizer_json)
        self.special = self.bytes_of.special
        self.emit = emit
        self.paths: dict[str, object] = {}
        self.symbols = _symbols()
        steps = [[_step(state, symbol) for symbol in range(11)] for state in range(11)]
        self.next = np.array([[after for after, _ in row] for row in steps], np.uint8)
        self.cuts = np.array([[cuts for _, cuts in row] for row in steps], np.uint8)

    def _piece_starts(self, symbols: np.ndarray) -> np.ndarray:
        """Positions at which pieces start, in a stream whose texts end in END."""
        chunks = -(-symbols.size // CHUNK)
        grid = np.full(chunks * CHUNK, END, np.uint8)
        grid[: symbols.size] = symbols
        grid = np.ascontiguousarray(grid.reshape(chunks, CHUNK).T)
        maps = np.tile(np.arange(11, dtype=np.uint8), (chunks, 1))
        for column in grid:
            maps = self.next[maps, column[:, None]]
        reach = 1  # prefix scan: afterwards each map covers all chunks up to its own
        while reach < chunks:
            maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
            reach *= 2
        state = np.r_[np.uint8(FRESH), maps[:-1, FRESH]]
        cuts = np.empty_like(grid)
        for row, column in enumerate(grid):
            cuts[row] = self.cuts[state, column]
            state = self.next[state, column]
        flat = cuts.T.ravel()[: symbols.size]
        starts = (flat & CUT_HERE).astype(bool)
        starts[:-1] |= (flat[1:] & CUT_BEFORE).astype(bool)
        return np.flatnonzero(starts | (symbols == END))

    def _outputs(self, pieces: list[str]) -> list:
        """What each piece's path emits; new paths are compiled first."""
        new = list(set(pieces).difference(self.paths))
        if len(self.paths) + len(new) > PATHS_KEPT:
            self.paths, new = {}, list(set(pieces))
        for piece in new:
            self.paths[piece] = self.emit(self.bytes_of.encode(piece))
        return list(map(self.paths.__getitem__, pieces))

    def read(self, texts: list[str]) -> Iterator[list]:
        """For each text what its pieces emit, in order.

        A text that contains one of the tokenizer's own special strings is
        given to the library whole.
        """
        held: list[str] = []
        size = 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size > CHARACTERS_AT_ONCE:
                yield from self._read(held)
                held, size = [], 0
        yield from self._read(held)

    def _read(self, texts: list[str]) -> Iterator[list]:
        special = [any(mark in text for mark in self.special) for text in texts]
        plain = ["" if odd else text for text, odd in zip(texts, special, strict=True)]
        stream = "\n".join([*plain, ""])  # one character stands for each end
        points = np.frombuffer(stream.encode("utf-32-le"), np.uint32).copy()
        ends = np.cumsum([len(text) + 1 for text in plain], dtype=np.int64) - 1
        points[ends] = 0x110000
        starts = self._piece_starts(self.symbols[points])
        after = np.r_[starts[1:], points.size]
        last = np.searchsorted(starts, ends)  # each end is listed as a start of its own
        real = np.ones(starts.size, bool)
        real[last] = False
        bounds = zip(starts[real].tolist(), after[real].tolist(), strict=True)
        outputs = self._outputs([stream[a:b] for a, b in bounds])
        begin = 0
        for number, (stop, odd) in enumerate(zip(last.tolist(), special, strict=True)):
            if odd:
                ids = self.library.encode(texts[number], add_special_tokens=False).ids
                yield [self.emit(ids)]
            else:
                yield outputs[begin : stop - number]
            begin = stop - number


def tokenizer_text(path: str) -> str:
    """The tokenizer file, read where the job is planned; tasks get its text."""
    with open(path, encoding="utf-8") as file:
        return file.read()
