"""Secrets in texts: keys, tokens and passwords.

Assignments to telling names, access key ids and long hexadecimal strings are
found by their form. Other long strings are secrets if they look drawn at
random. A battery of tests asks that, for the alphabet each is written in: are
its characters equally frequent (chi-squared), do they change sides of the
alphabet as often as chance would have it (runs), and does none depend on the
one before (serial correlation)? Ordinary long words, slugs and paths pass now
and then, so a string must also be far likelier as random characters than as
words, whose pairs of characters are counted over all documents. If it is words,
a ratio of r or more comes up with probability 1 / r at most. The
Benjamini-Hochberg rule on that probability keeps the share of false finds down
among the strings of one alphabet and length.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.spans import Covered, Span, in_order, pattern_counts, report, span_table

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"
    r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")
LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")
DIGIT, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Encodings by name, the smallest alphabet first.
ALPHABETS = {
    "hex": DIGIT + "abcdef", "upperhex": DIGIT + "ABCDEF", "base32": UPPER + "234567", "lower": DIGIT + LOWER, "upper": DIGIT + UPPER,
    "base64": UPPER + LOWER + DIGIT + "+/", "base64url": UPPER + LOWER + DIGIT + "-_",
}
PLACE = {name: {c: i for i, c in enumerate(a)} for name, a in ALPHABETS.items()}
#: Strings compete with those of a like length, up to each of these.
BANDS = (24, 32, 48, 64, 128)
#: Least probability under chance for the battery, and steps to a power of ten in which the other one is counted.
CHANCE, STEPS, LAST = 0.001, 10, 400
#: What a character is in a word: one of 26 letters in either case, a digit, or a gap between words; other alphabets are left out.
DIGITS, GAP, OTHER = 26, 27, 28
ROLE = np.array([LOWER.find(chr(b).lower()) if chr(b).isalpha() else DIGITS if chr(b) in DIGIT else GAP for b in range(128)] + [OTHER] * 128)
#: Share of pairs that follow no rule, and of small letters after which a capital begins a new word.
ODD_PAIRS, NEW_WORD = 0.2, 0.05


def encoding(token: str) -> str | None:
    """The smallest alphabet that `token`, without padding, is written in; none for plain numbers and mixtures."""
    found = set(token.rstrip("="))
    return None if found <= set(DIGIT) else next((name for name, places in PLACE.items() if found <= places.keys()), None)


def _two_sided(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def looks_random(token: str, alphabet: str) -> float:
    """Probability that a random string does no better in the three tests together."""
    at = [PLACE[alphabet][c] for c in token.rstrip("=")]
    n, k = len(at), len(ALPHABETS[alphabet])
    chi = k / n * sum(c * c for c in Counter(at).values()) - n
    # Wilson and Hilferty's normal approximation of chi-squared.
    spread = 2 / (9 * (k - 1))
    uniform = math.erfc((max(chi / (k - 1), 0) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread)) / 2
    high = [a >= k / 2 for a in at]
    up = sum(high)
    down = n - up
    if up and down:
        mean = 2 * up * down / n + 1
        runs = _two_sided((1 + sum(a != b for a, b in zip(high, high[1:])) - mean) / math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9)))
    else:
        runs = 2.0 ** (1 - n)
    centre = sum(at) / n
    spread = sum((a - centre) ** 2 for a in at)
    serial = _two_sided(sum((a - centre) * (b - centre) for a, b in zip(at, at[1:])) / spread * math.sqrt(n)) if spread else 0.0
    # Fisher's method: twice the sum of logarithms is chi-squared with six degrees of freedom.
    x = -sum(math.log(max(p, 1e-300)) for p in (uniform, runs, serial))
    return math.exp(-x) * (1 + x + x * x / 2)


def word_pairs(counts: np.ndarray) -> dict[str, np.ndarray]:
    """For each alphabet, the log10 probability of every character (column) after every other (row) in words.

    The last row is for the first character. `counts` (role, next role) are
    those of text. Words may be in any case and joined by signs or capitals.
    """
    seen = counts[:OTHER, :OTHER] + 1 / OTHER
    follows = (1 - ODD_PAIRS) * seen / seen.sum(axis=1, keepdims=True) + ODD_PAIRS / OTHER
    out = {}
    for name, alphabet in ALPHABETS.items():
        role = ROLE[[ord(c) for c in alphabet]]
        small, capital = (np.array([c in case for c in alphabet]) for case in (LOWER, UPPER))
        p = follows[np.append(role, GAP)][:, role]
        p[:, role == DIGITS] /= 10
        p[:, role == GAP] /= max((role == GAP).sum(), 1)
        p[:, small | capital] /= 2
        p[np.ix_(np.append(small, False), small)] *= 2 * (1 - NEW_WORD)
        p[np.ix_(np.append(small, False), capital)] = 2 * NEW_WORD * p[-1, capital]
        out[name] = np.log10(p / p.sum(axis=1, keepdims=True))
    return out


def reads_as_words(token: str, pairs: dict[str, np.ndarray], alphabet: str) -> float:
    """Log10 of the highest probability that words in this alphabet look as random as `token`."""
    at = [PLACE[alphabet][c] for c in token.rstrip("=")]
    return min(0.0, float(pairs[alphabet][[-1, *at[:-1]], at].sum()) + len(at) * math.log10(len(ALPHABETS[alphabet])))


def certain_spans(text: str) -> list[Span]:
    """Assignments, access key ids and hexadecimal strings; per kind the leftmost, without overlap."""
    found: list[Span] = [(*m.span(), "assign", None) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(*m.span(), "access", None) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    return found + [(*m.span(), "hex", None) for m in HEX.finditer(text)]


def find_spans(text: str, pairs: dict[str, np.ndarray]) -> list[Span]:
    """Certain spans, and other long strings with ``alphabet-length band:probability`` as their pattern."""
    certain = certain_spans(text)
    found, known = list(certain), Covered(certain)
    for m in LONG.finditer(text):
        alphabet = encoding(m[0])
        if alphabet and not known.overlaps(*m.span()):
            band = sum(len(m[0]) > b for b in BANDS)
            p = reads_as_words(m[0], pairs, alphabet) if looks_random(m[0], alphabet) >= CHANCE else 0.0
            found.append((*m.span(), "random", f"{alphabet}-{band}:{min(LAST, int(-STEPS * p))}"))
    return in_order(found, KINDS)


def count_pairs(text: bytes) -> np.ndarray:
    """How often each role follows each other one in `text`, with a gap before and after it."""
    role = ROLE[np.frombuffer(b" " + text + b" ", np.uint8)]
    return np.bincount(role[:-1] * (OTHER + 1) + role[1:], minlength=(OTHER + 1) ** 2)


def character_pairs(docs: DataFrame) -> np.ndarray:
    """Counts (role, next role) over all texts, without the long strings that are to be judged."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((OTHER + 1) ** 2, np.int64)
        for batch in batches:
            for text in batch["text"]:
                if text:
                    total += count_pairs(text)
        yield pd.DataFrame({"pair": range(len(total)), "n": total})

    words = F.regexp_replace("text", "[A-Za-z0-9+/_=-]{20,}+", " ").cast("binary")
    counted = docs.select(words.alias("text")).mapInPandas(count, "pair int, n long")
    out = np.zeros((OTHER + 1) ** 2)
    for r in counted.groupBy("pair").agg(F.sum("n").alias("n")).collect():
        out[r["pair"]] = r["n"]
    return out.reshape(OTHER + 1, OTHER + 1)


def discoveries(counts: dict[str, int], false_share: float = 0.01) -> list[str]:
    """The patterns to accept so that at most `false_share` of them are expected to be ordinary text."""
    strata: dict[str, list[tuple[int, int]]] = defaultdict(list)
    for pattern, n in counts.items():
        stratum, step = pattern.rsplit(":", 1)
        strata[stratum].append((int(step), n))
    accepted = []
    for stratum, steps in strata.items():
        total, seen, last = sum(n for _, n in steps), 0, None
        for step, n in sorted(steps, reverse=True):
            seen += n
            if 10.0 ** (-step / STEPS) <= false_share * seen / total:
                last = step
        accepted += [f"{stratum}:{step}" for step, _ in steps if last is not None and step >= last]
    return accepted


def secrets(docs: DataFrame, false_share: float = 0.01) -> DataFrame:
    """Find secrets in `docs` (doc_id, text).

    One row per document: doc_id, n_assign, n_access, n_hex, base_sha256
    (digest of those spans as ``kind:start:end``) and spans (these and the
    strings that look random). Null and empty texts have none; a repeated row
    is reported again.
    """
    pairs = word_pairs(character_pairs(docs))
    table = span_table(docs, lambda text: find_spans(text, pairs), "secrets")
    return report(table, KINDS, discoveries(pattern_counts(table), false_share))
