"""Documents as token sequences of one length, packed with as little padding as possible.

Best-fit decreasing: the pieces of documents, longest first, each go to the
open sequence that has the least room still enough for them. A segment tree
over the possible rooms finds it in logarithmic time.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from itertools import compress, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.pieces import parts
from cellmeter.llm.storage import stored
from cellmeter.llm.worker_memory import kept, trim

#: New words after which a worker forgets those not met since as many before, and the longest that it remembers.
REMEMBERED, REMEMBERED_BYTES = 350_000, 64
#: The tokenizer reads A-Z as a-z and a line break as a space.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\n", b"abcdefghijklmnopqrstuvwxyz ")
#: Pieces packed together. Each such group leaves at most one sequence half empty.
GROUP = 50_000
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


class _Encoder:
    """Token ids of texts, one word at a time: the tokenizer never joins characters across a space."""

    def __init__(self, tokenizer: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer.decode())
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self.tokenizer.get_vocab()
        #: Which ids end a word, if the vocabulary marks them.
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if suffix and token.endswith(suffix)]] = True
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null and empty texts."""
        if len(self.known) > REMEMBERED:
            self.older, self.known = self.known, {}
        # A text that may name a special token is left to the tokenizer, which knows those by their exact form.
        split = [(t or "").encode().translate(PLAIN).split(b" ") if "<|" not in (t or "") else [] for t in texts]
        known, older = self.known, self.older
        unknown = set().union(*split).difference(known)
        new = unknown.difference(older)
        met = list(unknown - new)
        known.update(zip(met, map(older.__getitem__, met)))
        # A stop or comma at the end of a word is a token of its own.
        ended = {w for w in new if w.endswith((b".", b",")) and w[-2:-1].isalnum()}
        whole = [w for w in (new - ended).union([b".", b","], [w[:-1] for w in ended]) if w not in known]
        known.update(self._encode_words([w.decode() for w in whole], whole))
        known.update([(w, known[w[:-1]] + known[w[-1:]]) for w in ended])
        for text, words in zip(texts, split):
            yield b"".join(map(known.__getitem__, words)) if words else self._bytes(self.tokenizer.encode(text, add_special_tokens=False))
        for w in new.union(whole):
            if len(w) > REMEMBERED_BYTES:
                del known[w]

    def _encode_words(self, words: list[str], keys: list[bytes]) -> Iterator[tuple[bytes, bytes]]:
        """Each of `keys` with the ids of its word.

        Words of letters are read as one text, which takes half the time. Each
        gives at least one id that ends a word, so if there are as many of those
        as words, they tell the words apart.
        """
        plain = [w.isalpha() for w in words]
        letters = list(compress(words, plain))
        ids = np.array(self.tokenizer.encode_batch_fast([" ".join(letters)], add_special_tokens=False)[0].ids, "<u4")
        ends = 4 * (np.flatnonzero(self.ends[ids]) + 1)
        if len(ends) == len(letters):
            data = ids.tobytes()
            yield from zip(compress(keys, plain), [data[a:b] for a, b in pairwise([0, *ends.tolist()])])
            rest = [not p for p in plain]
            words, keys = list(compress(words, rest)), list(compress(keys, rest))
        yield from zip(keys, map(self._bytes, self.tokenizer.encode_batch_fast(words, add_special_tokens=False)))

    @staticmethod
    def _bytes(found) -> bytes:
        return struct.pack(f"<{len(found.ids)}I", *found.ids)


def _encoder(tokenizer: bytes) -> _Encoder:
    return kept(("packing", tokenizer), lambda: _Encoder(tokenizer))


def token_pieces(docs: DataFrame, tokenizer: bytes, end_id: int, size: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): each document's ids and `end_id`, cut every `size` tokens."""
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _encoder(tokenizer)
        for batch in batches:
            for docs in parts(batch, batch["text"]):
                rows = []
                for doc_id, ids in zip(docs["doc_id"].to_pylist(), own.encode(docs["text"].to_pylist())):
                    ids += end
                    for k, a in enumerate(range(0, len(ids), 4 * size)):
                        part = ids[a : a + 4 * size]
                        rows.append((doc_id, k, a // 4, len(part) // 4, zlib.crc32(part)))
                columns = list(zip(*rows)) or [()] * 5
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, types)), ["doc_id", "piece", "start", "length", "ids_crc32"])
        trim()

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE)


class OpenBins:
    """The open sequences by the room they have left."""

    def __init__(self, size: int):
        self.leaves = 1 << size.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, room: int, by: int) -> None:
        at = room + self.leaves
        while at:
            self.count[at] += by
            at >>= 1

    def put(self, room: int, which: int) -> None:
        self.bins[room].append(which)
        if len(self.bins[room]) == 1:
            self._add(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """The sequence with the least room of `least` or more, and that room; it is no longer open."""
        count, at = self.count, least + self.leaves
        if not count[at]:
            # Up until a subtree to the right holds one, then down to its leftmost.
            while at > 1 and (at & 1 or not count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if count[2 * at] else 2 * at + 1
        room = at - self.leaves
        which = self.bins[room].pop()
        if not self.bins[room]:
            self._add(room, -1)
        return which, room


def best_fit(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each length, its sequence (from 0) and its place there; equal lengths go in the order given."""
    bins, new = OpenBins(size), 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        which, room = bins.take(length) or (new, size)
        new += which == new
        sequence[i], offset[i] = which, size - room
        if room > length:
            bins.put(room - length, which)
    return sequence, offset


def pack(docs: DataFrame, tokenizer: bytes, end_id: int = 1, size: int = 4096) -> DataFrame:
    """Pack `docs` (doc_id, text) into sequences of at most `size` tokens.

    One row per piece: doc_id, piece, start (its document's tokens before it),
    length, ids_crc32, sequence_id and offset (its place in the sequence). Only
    documents over `size` tokens are cut. Null and empty texts are a single
    `end_id`. Rows that repeat a doc_id are packed each for itself. Documents
    are spread by hash over groups of about 50,000 pieces, which are packed
    apart.
    """
    pieces = stored(token_pieces(docs, tokenizer, end_id, size), "token-pieces")
    groups = -(-pieces.count() // GROUP) or 1

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "piece"], kind="stable")
        sequence, offset = best_fit(group["length"].to_numpy(), size)
        return group.assign(sequence_id=(group["group"].to_numpy() << 32) + sequence, offset=offset).drop(columns="group")

    spread = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)))
    return spread.groupBy("group").applyInPandas(fill, PIECE + ", sequence_id long, offset long")
