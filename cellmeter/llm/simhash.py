"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set if most of the document's word shingles have it set
in their hash. Documents whose fingerprints differ in a few bits are linked.

To find such pairs, the 64 bits are a ring of eight segments. If two
fingerprints differ in at most d bits, some start on the ring exists from
which the first k segments, for every k, differ in at most d * k / 8 bits.
For d up to 3 the first two segments are then equal and the next three differ
in one bit at most, so if those are cut into parts, all parts but one are equal
too. These equal bits are the join key: 28 with two parts, and more with more
parts, which also means more keys. The chain of budgets then discards most
candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.components import components
from cellmeter.llm.pieces import parts as slices
from cellmeter.llm.storage import stored
from cellmeter.llm.worker_memory import release, trim

LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
SEED, SEGMENTS, BLOCK = 42, 8, 1 << 14


def simhash(text: str | None, words: int = 3) -> int:
    """The 64-bit fingerprint of `text`; 0 for a null text or one without words.

    Words are separated by ASCII white space, A-Z count as a-z. A text of fewer
    than `words` words is a single shingle.
    """
    found = (text or "").encode("utf-8", "replace").translate(LOWER).split()
    if not found:
        return 0
    shingles = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in map(b" ".join, shingles)], ">u8")
    ones = np.zeros(64, np.int64)
    for a in range(0, len(hashes), BLOCK):
        ones += np.unpackbits(hashes[a : a + BLOCK].view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, words: int = 3) -> Column:
    """long: the fingerprint of `text`, its highest bit as the sign."""

    @F.arrow_udf("long")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release()
        for batch in batches:
            found = [simhash(t, words) for some in slices(batch, batch) for t in some.to_pylist()]
            yield pa.array(np.array(found, np.uint64).astype(np.int64))
        trim()

    return of(text)


def _turned(bits: Column, by: int) -> Column:
    return F.shiftleft(bits, by).bitwiseOR(F.shiftrightunsigned(bits, 64 - by)) if by else bits


def key_parts(fingerprints: int) -> int:
    """Parts for keys so long that among so many fingerprints hardly any two share one by chance."""
    return next((p for p in (2, 4) if fingerprints < 1 << (40 - 24 // p)), 8)


def links(nodes: DataFrame, distance: int = 3, parts: int = 2) -> DataFrame:
    """Pairs (a, b), a < b, of `nodes` (node, bits) whose bits differ in 1 to `distance` places.

    `bits` must be unique. A pair may come more than once. `parts` (2, 4 or 8)
    sets the length of the join keys; see `key_parts`.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the join key holds for distances up to 3")
    keys = []
    for start in range(SEGMENTS):
        ring = _turned(F.col("bits"), 8 * start)
        for part in range(parts):
            left_out = ((1 << 24 // parts) - 1) << 24 // parts * part
            key = F.shiftrightunsigned(ring, 24).bitwiseAND(F.lit((1 << 40) - 1 - left_out))
            keys.append(F.struct(key.bitwiseOR(F.lit((parts * start + part) << 40)).alias("key"), ring.alias("ring")))
    spread = nodes.select("node", F.explode(F.array(*keys)).alias("k")).select("node", "k.key", "k.ring")
    differ = F.col("x.ring").bitwiseXOR(F.col("y.ring"))
    chain = [F.bit_count(F.shiftrightunsigned(differ, 64 - 8 * k)) <= distance * k // SEGMENTS for k in range(3, SEGMENTS)]
    near = reduce(Column.__and__, [*chain, F.bit_count(differ) <= distance])
    pairs = spread.alias("x").join(spread.alias("y"), (F.col("x.key") == F.col("y.key")) & (F.col("x.node") < F.col("y.node")) & near)
    return pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b"))


def near_duplicates(docs: DataFrame, words: int = 3, distance: int = 3) -> DataFrame:
    """Group `docs` (doc_id, text) by fingerprints that differ in at most `distance` bits.

    One row per document: doc_id, fingerprint (16 hex digits) and component_id,
    the smallest doc_id that can be reached over links. Null and empty texts
    have fingerprint zero and are linked like any other. Equal fingerprints
    count as one node, so copies add no links.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), words).alias("bits")), "fingerprints")
    nodes = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "fingerprint-nodes")
    close = links(nodes.where("node is not null"), distance, key_parts(nodes.count()))
    group = components(stored(close, "fingerprint-links"))
    named = nodes.join(group, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
