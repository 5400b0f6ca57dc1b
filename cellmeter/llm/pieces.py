"""Vocabulary pieces inside words: which spans of a word are pieces.

Words of equal length form one matrix of code points. The hash of every span
is built for all words at once and looked up among the sorted hashes of the
pieces, so no string is cut out of a word.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: SentencePiece writes a space as this character.
SPACE = "▁"
#: A run of letters or of other characters, with the spaces before it. Pieces that mix the two are not used.
WORD = re.compile(rf"{SPACE}*[^\W\d_]+|{SPACE}*(?:(?!{SPACE})[\W\d_])+|{SPACE}+")
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Spans looked at together at most; bounds the memory for long words.
BLOCK = 1 << 19


class PieceTable:
    """Finds the pieces that end at each position of many words of one length."""

    def __init__(self, pieces: list[str], ids: np.ndarray):
        self.longest = max(map(len, pieces))
        keys = np.array([self._key(p) for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], ids[order].astype(np.int32)
        # Most spans are no piece: one look into this table tells for nearly all of them.
        self.seen = np.zeros(1 << 20, bool)
        self.seen[keys >> np.uint64(44)] = True

    @staticmethod
    def _key(piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * int(BASE) + ord(c) + 1) % (1 << 64)
        return h * int(BASE) % (1 << 64)

    def ending_at(self, codes: np.ndarray, first: int, last: int) -> np.ndarray:
        """Piece ids (words, positions first..last-1, length - 1), or -1; no length above the words' own."""
        n, longest = len(codes), min(self.longest, codes.shape[1])
        found = np.full((n, last - first, longest), -1, np.int32)
        start = max(0, first - longest + 1)
        part = codes[:, start:last].astype(np.uint64) + np.uint64(1)
        h = part.copy()
        for k in range(1, min(longest, last) + 1):
            if k > 1:
                h = h[:, :-1] * BASE + part[:, k - 1 :]
                if not h.shape[1]:
                    break
            # h[:, i] is the span of length k that ends at start + k - 1 + i.
            skip = max(0, first - (start + k - 1))
            keys = h[:, skip:] * BASE
            row, col = np.nonzero(self.seen[keys >> np.uint64(44)])
            if len(row):
                probe = keys[row, col]
                at = np.minimum(np.searchsorted(self.keys, probe), len(self.keys) - 1)
                hit = self.keys[at] == probe
                found[row[hit], col[hit] + (start + k - 1 + skip - first), k - 1] = self.ids[at[hit]]
        return found


def parts(rows: pa.Array | pa.RecordBatch, texts: pa.Array, size: int = 1 << 20) -> Iterator[pa.Array | pa.RecordBatch]:
    """`rows` in order, in slices with about `size` bytes of `texts`.

    An Arrow batch may hold a hundred megabytes of text, and Python strings and
    what is made of them take much more memory than Arrow's buffers do.
    """
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    for a, b in pairwise([0, *(np.flatnonzero(np.diff(ends // size)) + 1).tolist(), len(texts)]):
        yield rows.slice(a, b - a)


def by_length(words: list[str], longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The words' indices and code points, in groups of equal length of bounded size."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order])) + 1
    for group in np.split(order, cuts):
        if not len(group) or not lengths[group[0]]:
            continue
        size = int(lengths[group[0]])
        step = max(1, BLOCK // (min(size, BLOCK) * longest))
        for a in range(0, len(group), step):
            some = group[a : a + step]
            text = "".join([words[i] for i in some])
            yield some, np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).reshape(len(some), size)


@lru_cache(maxsize=2)
def processor(model: bytes):
    """The SentencePiece vocabulary in `model`, the bytes of a .model file."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_proto=model)


def text_pieces(model: bytes) -> tuple[list[str], np.ndarray]:
    """The vocabulary's pieces that stand for text (no control, unknown or byte pieces) and their ids."""
    sp = processor(model)
    ids = [i for i in range(sp.vocab_size()) if not (sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) or sp.is_unused(i))]
    return [sp.id_to_piece(i) for i in ids], np.array(ids)


def read_file(path: str) -> bytes:
    """A vocabulary file, read on the driver; its bytes travel to the executors with the functions that use it."""
    with open(path, "rb") as f:
        return f.read()
