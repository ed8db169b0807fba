"""Byte-level token encoding that encodes each distinct piece once.

A byte-level BPE tokenizer first splits text into pieces (a word with the
space before it, a number, a run of symbols, white space, an English
contraction) and then encodes each piece by itself. Pieces repeat a lot, so
this module finds all pieces of many texts with array operations, encodes
only those not seen before, and puts the ids together by array look-ups.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Callable, Iterator, Sequence
from functools import cache

import numpy as np
import pyarrow as pa

from prospecta.llm.text_arrays import freeing, span_hashes, text_slices

BLANK, OTHER_SPACE, LETTER, NUMBER, SYMBOL = range(5)

# Code points with the Unicode property White_Space, besides the plain space.
WHITE_SPACE = [*range(0x09, 0x0E), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
# What may follow an apostrophe in a piece of its own, longest first where two fit.
CONTRACTIONS = (b"re", b"ve", b"ll", b"s", b"t", b"m", b"d")

# Memory for pieces whose ids a worker remembers, at most; beyond it starts
# afresh. A piece takes its length and about PIECE_BYTES more.
MEMORY_BYTES, PIECE_BYTES = 64 << 20, 100


@cache
def _character_kinds() -> np.ndarray:
    kinds = np.full(sys.maxunicode + 1, SYMBOL, np.uint8)
    for code in range(sys.maxunicode + 1):
        major = unicodedata.category(chr(code))[0]
        if major in "LN":
            kinds[code] = LETTER if major == "L" else NUMBER
    kinds[WHITE_SPACE] = OTHER_SPACE
    kinds[0x20] = BLANK
    return kinds


def _byte_kinds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kind of the character that each byte belongs to, and whether it is the
    character's first byte."""
    kinds = _character_kinds()
    out = kinds[:256][data]
    first = (data & 0xC0) != 0x80
    at = np.flatnonzero(data >= 0xC0)
    if len(at):
        lead = data[at].astype(np.int32)
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        b, c, d = (padded[at + i].astype(np.int32) & 0x3F for i in (1, 2, 3))
        code = np.where(lead < 0xE0, (lead & 0x1F) << 6 | b,
                        np.where(lead < 0xF0, (lead & 0x0F) << 12 | b << 6 | c,
                                 (lead & 0x07) << 18 | b << 12 | c << 6 | d))
        kind = kinds[code]
        for i, rows in ((0, slice(None)), (1, slice(None)), (2, lead >= 0xE0), (3, lead >= 0xF0)):
            out[at[rows] + i] = kind[rows]
    return out, first


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Byte positions at which pieces begin, over all texts of the buffer."""
    if not len(data):
        return np.zeros(0, np.int64)
    kind, first = _byte_kinds(data)
    new_text = np.zeros(len(data) + 1, bool)
    new_text[offsets] = True
    at = np.flatnonzero(first)
    kind, new, text_ends = kind[at], new_text[at], np.append(new_text[at[1:]], True)
    space = kind <= OTHER_SPACE
    before = np.concatenate([[SYMBOL], kind[:-1]]).astype(np.uint8)
    # The last white-space character before a visible one is a piece by itself
    # or, if a plain space, the first character of the visible piece.
    gives_way = space & ~text_ends & ~np.append(space[1:], True)
    starts = np.where(space, new | (before > OTHER_SPACE) | gives_way,
                      new | ((kind != before) & (before != BLANK)))
    marks = np.zeros(len(data) + 4, bool)
    marks[at] = starts
    quotes = np.flatnonzero(marks[:-4] & (data == ord("'")))
    if len(quotes):
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        ends = offsets[np.searchsorted(offsets, quotes, "right")]
        for tail in CONTRACTIONS:
            fits = quotes + 1 + len(tail) <= ends
            for i, letter in enumerate(tail, 1):
                fits &= padded[quotes + i] == letter
            found = quotes[fits]
            marks[found + 1] = False
            after = found + 1 + len(tail)
            after = after[after < len(data)]
            # Letters behind the contraction begin a new piece; anything else did already.
            marks[after] |= _byte_kinds_at(data, after)
    return np.flatnonzero(marks[:len(data)])


def _byte_kinds_at(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a letter begins at each of a few positions."""
    kinds = _character_kinds()
    return np.array([kinds[ord(bytes(data[i:i + 4]).decode("utf-8", "ignore")[0])] == LETTER for i in at], bool)


class PieceEncoder:
    """Encodes texts with ``encode``, which turns a list of distinct pieces
    (bytes) into one id sequence each.

    A text that contains one of the ``special`` strings is split there, and
    the string becomes its own id.
    """

    def __init__(self, encode: Callable[[list[bytes]], Sequence[Sequence[int]]], special: dict[str, int]):
        self.encode = encode
        self.special = {text.encode(): i for text, i in special.items()}
        self.forget()

    def forget(self) -> None:
        """Free the memory of pieces seen so far, at the end of a task at the latest."""
        self.known: dict[bytes, int] = dict.fromkeys(self.special)
        self.ids = np.fromiter(self.special.values(), np.uint32)
        self.known.update({text: i for i, text in enumerate(self.special)})
        self.bounds = np.arange(len(self.special) + 1)
        self.held = 0

    def _look_up(self, pieces: list[bytes]) -> np.ndarray:
        """Row of every piece in the table of known pieces."""
        if self.held > MEMORY_BYTES:
            self.forget()
        new = [p for p in pieces if p not in self.known]
        if new:
            coded = self.encode(new)
            sizes = np.fromiter(map(len, coded), np.int64, len(coded))
            flat = np.fromiter((i for ids in coded for i in ids), np.uint32, int(sizes.sum()))
            base = len(self.bounds) - 1
            self.known.update(zip(new, range(base, base + len(new))))
            self.held += sum(map(len, new)) + PIECE_BYTES * len(new)
            self.ids = np.concatenate([self.ids, flat])
            self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])
        return np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))

    def over(self, batches: Iterator[pa.Array], use: Callable[[pa.Array], pa.Array]) -> Iterator[pa.Array]:
        """``use`` of every batch of one task; pieces are forgotten at its end."""
        def remembering() -> Iterator[pa.Array]:
            try:
                yield from map(use, batches)
            finally:
                self.forget()
        return freeing(remembering())

    def _special_spans(self, raw: bytes, offsets: np.ndarray) -> list[tuple[int, int]]:
        spans = []
        for text in self.special:
            at = raw.find(text)
            while at >= 0:
                inside = offsets[np.searchsorted(offsets, at, "right")] >= at + len(text)
                if inside:
                    spans.append((at, at + len(text)))
                at = raw.find(text, at + (len(text) if inside else 1))
        return sorted(spans)

    def slices(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(first row, ids, offsets into ids)`` of consecutive slices."""
        for row, data, offsets in text_slices(texts):
            raw = data.tobytes()
            cuts, spans = offsets, self._special_spans(raw, offsets)
            if spans:
                cuts = np.unique(np.concatenate([offsets, np.array(spans).ravel()]))
            starts = piece_starts(data, cuts)
            for low, high in spans:
                inner = (starts > low) & (starts < high)
                starts = starts[~inner]
            ends = np.append(starts[1:], len(data))
            _, pick, which = np.unique(span_hashes(data, starts, ends), return_index=True, return_inverse=True)
            pieces = [raw[s:e] for s, e in zip(starts[pick].tolist(), ends[pick].tolist())]
            entry = self._look_up(pieces)[which]
            sizes = self.bounds[entry + 1] - self.bounds[entry]
            total = np.concatenate([[0], np.cumsum(sizes)])
            take = np.repeat(self.bounds[entry] - total[:-1], sizes) + np.arange(total[-1])
            yield row, self.ids[take], total[np.searchsorted(starts, offsets)]
