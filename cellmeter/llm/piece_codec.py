"""SentencePiece ids of texts, and texts from ids.

A word is cut into the pieces with the largest sum of weights. The search runs
in numpy over all new words of a batch that have the same length: at each
position it compares the pieces ending there for every word at once and keeps
the best one's length as the way back. Words repeat, so each worker remembers
the ids of those it has seen.

Weights: ``"scores"`` takes those in the model file, which is exact for a
unigram vocabulary. A BPE vocabulary has merge ranks instead of weights;
``"ranks"`` takes the rank as frequency order (Zipf's law), which prefers few,
frequent pieces. Such ids decode to the same text, but may differ from those
that BPE merges give.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cellmeter.llm.pieces import BLOCK, SPACE, WORD, PieceTable, by_length, parts, processor, text_pieces
from cellmeter.llm.worker_memory import kept

#: Words that a worker remembers before it starts afresh, and the longest of them.
REMEMBERED, REMEMBERED_CHARS = 300_000, 64


class PieceCodec:
    """Encodes and decodes with one vocabulary."""

    def __init__(self, model: bytes, weights: str = "ranks"):
        sp = processor(model)
        pieces, ids = text_pieces(model)
        self.table = PieceTable(pieces, ids)
        size = sp.vocab_size()
        self.weight = np.full(size + 1, -np.inf)
        if weights == "scores":
            self.weight[ids] = [sp.get_score(int(i)) for i in ids]
        elif weights == "ranks":
            rank = np.argsort(np.argsort([-sp.get_score(int(i)) for i in ids], kind="stable"), kind="stable")
            self.weight[ids] = -np.log(rank + 10.0) - np.log(np.log(len(ids)))
        else:
            raise ValueError(f"weights are 'scores' or 'ranks', not {weights!r}")
        self.unknown_weight = self.weight[ids].min() - 10
        self.unknown = sp.unk_id()
        names = [sp.id_to_piece(i) for i in range(size)]
        self.byte_ids = [names.index(f"<0x{b:02X}>") for b in range(256)] if "<0x00>" in names else None
        self.bytes_of = [bytes([int(p[3:5], 16)]) if sp.is_byte(i) else b"" if sp.is_control(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(names)]
        self.known: dict[str, bytes] = {}

    def _fallback(self, char: str) -> list[int]:
        return [self.byte_ids[b] for b in char.encode("utf-8", "replace")] if self.byte_ids else [self.unknown]

    def segment(self, words: list[str]) -> list[bytes]:
        """The ids of each word, as little-endian 32-bit integers."""
        out = [b""] * len(words)
        for which, codes in by_length(words, self.table.longest):
            n, size = codes.shape
            width = min(self.table.longest, size)
            best = np.full((n, size + width), -np.inf)  # best[:, width + j]: up to position j, exclusive of j
            best[:, width - 1] = 0.0
            length, piece = np.zeros((n, size), np.int16), np.zeros((n, size), np.int32)
            rows, step = np.arange(n), max(1, BLOCK // (n * width))
            for a in range(0, size, step):
                b = min(size, a + step)
                ids = self.table.ending_at(codes, a, b)[:, :, ::-1]  # longest first: it wins a tie
                gain = self.weight[ids]
                one = gain[:, :, -1]
                one[ids[:, :, -1] < 0] = self.unknown_weight
                for j in range(a, b):
                    total = best[:, j : j + width] + gain[:, j - a]
                    pick = total.argmax(axis=1)
                    best[:, j + width] = total[rows, pick]
                    length[:, j], piece[:, j] = width - pick, ids[rows, j - a, pick]
            # All words go back from their ends together.
            at, paths = np.full(n, size - 1), []
            while (live := at >= 0).any():
                safe = np.maximum(at, 0)
                paths.append(np.where(live, piece[rows, safe], -2))
                unknown = live & (paths[-1] == -1)
                if unknown.any():
                    paths[-1][unknown] = -3 - codes[unknown, at[unknown]].astype(np.int64)
                at = np.where(live, at - length[rows, safe], at)
            steps = np.array(paths[::-1]).T
            real = steps != -2
            flat, ends = steps[real].astype("<i4").tobytes(), (np.cumsum(real.sum(axis=1)) * 4).tolist()
            for i, a, b in zip(which.tolist(), [0, *ends], ends):
                out[i] = flat[a:b]
            for r in np.flatnonzero((steps < -2).any(axis=1)):
                path = [x for p in steps[r, real[r]].tolist() for x in ([p] if p >= 0 else self._fallback(chr(-3 - p)))]
                out[which[r]] = np.array(path, "<i4").tobytes()
        return out

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text; none for null and empty texts."""
        split = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        known = self.known
        new = list({w for words in split for w in words if w not in known})
        fresh = dict(zip(new, self.segment(new)))
        known.update(fresh)
        ids = [np.frombuffer(b"".join([known[w] for w in words]), "<i4") for words in split]
        for w in new:
            if len(w) > REMEMBERED_CHARS:
                del known[w]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text that `ids` stand for; bytes that are no UTF-8 become U+FFFD."""
        table = self.bytes_of
        return b"".join([table[i] for i in ids.tolist()]).decode("utf-8", "replace")[1:]


def codec(model: bytes, weights: str) -> PieceCodec:
    return kept(("pieces", model, weights), lambda: PieceCodec(model, weights))


def _lists(ids: list[np.ndarray]) -> pa.ListArray:
    """The ids of several texts as one Arrow array of lists."""
    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
    return pa.ListArray.from_arrays(ends, np.concatenate([np.zeros(0, np.int32), *ids]))


def encode(text: Column, model: bytes, weights: str = "ranks") -> Column:
    """array<int>: the ids of `text`; empty for null or empty texts."""

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in parts(batch, batch):
                yield _lists(codec(model, weights).encode(texts.to_pylist()))

    return ids(text)


def encode_and_compare(text: Column, model: bytes, weights: str = "ranks") -> Column:
    """struct<ids: array<int>, same_text: boolean>: the ids of `text`, and whether they decode to it.

    Does both in one Python process; null counts as the empty text.
    """

    @F.arrow_udf("ids array<int>, same_text boolean")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(model, weights)
        for batch in batches:
            for part in parts(batch, batch):
                texts = part.to_pylist()
                ids = own.encode(texts)
                same = pa.array([own.decode(i) == (t or "") for i, t in zip(ids, texts)], pa.bool_())
                yield pa.StructArray.from_arrays([_lists(ids), same], ["ids", "same_text"])

    return both(text)


def decode(ids: Column, model: bytes, weights: str = "ranks") -> Column:
    """string: the text of `ids`; empty for no ids, null for null.

    Texts come back unchanged, except that U+2581, the mark for a space,
    comes back as a space.
    """

    @F.pandas_udf("string")
    def text(rows: pd.Series) -> pd.Series:
        own = codec(model, weights)
        return pd.Series([None if r is None else own.decode(r) for r in rows], dtype=object)

    return text(ids)
