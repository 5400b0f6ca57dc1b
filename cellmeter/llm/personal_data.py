"""Personal data in texts.

E-mail and IP addresses, payment cards and international phone numbers are
found by their form alone. Other candidates (local phone numbers, bank
accounts, national numbers, names after a form of address) look like much else,
so three labelers vote on each: one checks its form, one looks its parts up in
lists, one reads the words before it. Expectation-maximisation over the votes
of all documents estimates how far each labeler can be relied on, and so how
likely each candidate is right. These likelihoods train a logistic regression
on votes, kind and form, which decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellmeter.llm.pieces import parts
from cellmeter.llm.spans import Covered, Span, in_order, pattern_counts, report, span_table
from cellmeter.llm.worker_memory import release, trim

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")

CANDIDATES = {
    "local_phone": re.compile(r"(?<![\w+.-])(?:\([0-9]{2,5}\)|[0-9]{2,5})[ ./-][0-9]{3,4}[ .-]?[0-9]{3,4}(?![\w-])"),
    "account": re.compile(r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?!\w)"),
    "national_number": re.compile(r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "name": re.compile(r"(?<!\w)(?:Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Monsieur|Madame|Señor|Señora)\.? [A-ZÀ-Þ][\w'-]+(?: [A-ZÀ-Þ][\w'-]+)?"),
}
#: Words that announce each kind of candidate in the text before it.
CONTEXT = {
    "local_phone": re.compile(r"(?i)\b(?:tel|phone|call|mobile|fax|telefon|teléfono|téléphone|handy|rufen)\b"),
    "account": re.compile(r"(?i)\b(?:iban|account|konto|compte|cuenta|bank)\b"),
    "national_number": re.compile(r"(?i)\b(?:ssn|social security|national (?:id|number))\b"),
    "name": re.compile(r"(?i)\b(?:dear|name|contact|signed|regards|liebe|chère?|querid[oa]|kontakt)\b"),
}
#: Words before a number that is none of these.
OTHERWISE = re.compile(r"(?i)\b(?:version|isbn|figure|fig|table|page|order|item|part|id|no|nr)\b\.?\W*\Z")
#: Countries that issue international bank account numbers, a selection by use.
ACCOUNT_COUNTRIES = frozenset("AT BE BG CH CY CZ DE DK EE ES FI FR GB GR HR HU IE IS IT LI LT LU LV MC MT NL NO PL PT RO SE SI SK TR".split())
#: Frequent given names in English, German, French and Spanish.
GIVEN_NAMES = frozenset("Anna Anne Antonio Carlos Carmen Claire David Elena Emma Hans Jean John José Juan Julia Karl Laura Lucas Luis Maria María Marie Mark Mary Michael Paul Peter Pierre Sarah Sophie Thomas".split())
VOTERS, ROUNDS, REACH = 3, 50, 40


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def certain_spans(text: str) -> list[Span]:
    """E-mail and IP addresses, card and phone numbers; per kind the leftmost, without overlap."""
    found: list[Span] = []
    end = 0
    for m in DOMAIN.finditer(text):
        # The part before the @ reaches back to the last address or character that can't belong to it.
        start = m.start()
        while start > end and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        if start < m.start():
            end = m.end()
            found.append((start, end, "email", None))
    for m in ADDRESS.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in m[0].split("."))):
            found.append((*m.span(), "ip", None))
    for m in DIGITS.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := NO_DIGIT.sub("", m[0])) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card", None))
    for m in PHONE.finditer(text):
        if 10 <= len(NO_DIGIT.sub("", m[0])) <= 15:
            found.append((*m.span(), "phone", None))
    return found


def _form(kind: str, found: str) -> bool:
    digits = NO_DIGIT.sub("", found)
    if kind == "account":
        turned = found.replace(" ", "")
        return int("".join(str(int(c, 36)) for c in turned[4:] + turned[:4])) % 97 == 1
    if kind == "national_number":
        return digits[:3] not in ("000", "666") and digits[0] != "9" and digits[3:5] != "00" and digits[5:] != "0000"
    return 9 <= len(digits) <= 11 if kind == "local_phone" else len(found.split()) > 2


def _listed(kind: str, found: str) -> bool | None:
    """None where no list tells."""
    if kind == "account":
        return found[:2] in ACCOUNT_COUNTRIES
    return any(w in GIVEN_NAMES for w in found.split()) if kind == "name" else None


def votes(kind: str, text: str, start: int, end: int) -> str:
    """One character for each labeler: 1 for personal data, 0 against, - for no opinion."""
    before = text[max(0, start - REACH) : start]
    context = True if CONTEXT[kind].search(before) else False if OTHERWISE.search(before) else None
    return "".join("-" if v is None else str(int(v)) for v in (_form(kind, text[start:end]), _listed(kind, text[start:end]), context))


def find_spans(text: str) -> list[Span]:
    """Certain spans, and candidates apart from them with ``kind:votes`` as their pattern."""
    certain = certain_spans(text)
    found, known = list(certain), Covered(certain)
    for kind, form in CANDIDATES.items():
        for m in form.finditer(text):
            if not known.overlaps(*m.span()):
                found.append((*m.span(), kind, f"{kind}:{votes(kind, text, *m.span())}"))
    return in_order(found, KINDS)


def reliabilities(given: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How likely each row of votes (1, 0, nan) is right, and each labeler's (right, wrong) rates of voting 1.

    Rates start at, and with few votes stay near, 0.8 and 0.2. A labeler
    without opinion tells nothing.
    """
    said = ~np.isnan(given)
    vote = np.where(said, given, 0.0)
    rates, share = np.tile([0.8, 0.2], (given.shape[1], 1)), 0.5
    for _ in range(ROUNDS):
        chance = [np.where(said, np.where(vote == 1, r, 1 - r), 1.0).prod(axis=1) for r in rates.T]
        right = share * chance[0] / (share * chance[0] + (1 - share) * chance[1])
        for k, (weight, start) in enumerate(((right, 0.8), (1 - right, 0.2))):
            weight = (weight * counts)[:, None] * said
            rates[:, k] = ((weight * vote).sum(axis=0) + 20 * start) / (weight.sum(axis=0) + 20)
        share = ((right * counts).sum() + 5) / (counts.sum() + 10)
    return right, rates


def train(counts: dict[str, int], least: float = 0.8) -> list[str]:
    """The candidate patterns that are personal data with a probability of at least `least`."""
    if not counts:
        return []
    patterns, n = list(counts), np.array(list(counts.values()), float)
    kinds, said = zip(*(p.split(":") for p in patterns))
    given = np.array([[np.nan if v == "-" else float(v) for v in s] for s in said])
    right, _ = reliabilities(given, n)
    x = np.column_stack([np.ones(len(n)), np.nan_to_num(2 * given - 1), *[[k == c for k in kinds] for c in CANDIDATES]]).astype(float)
    weights = np.zeros(x.shape[1])
    for _ in range(ROUNDS):  # Newton's method, with a small penalty on large weights
        p = 1 / (1 + np.exp(-x @ weights))
        slope = x.T @ (n * (right - p)) - 0.1 * weights
        weights += np.linalg.solve((x.T * (n * p * (1 - p))) @ x + 0.1 * np.eye(len(weights)), slope)
    return [p for p, score in zip(patterns, 1 / (1 + np.exp(-x @ weights))) if score >= least]


def personal_data(docs: DataFrame) -> DataFrame:
    """Find personal data in `docs` (doc_id, text).

    One row per document: doc_id, n_email, n_ip, n_card, n_phone, base_sha256
    (digest of those spans as ``kind:start:end``) and spans (these and the
    accepted candidates). Null and empty texts have none; a repeated row is
    reported again.
    """
    table = span_table(docs, find_spans, "personal-data")
    return report(table, KINDS, train(pattern_counts(table)))


def redacted(text: Column, accepted: list[str]) -> Column:
    """`text` with each span of personal data replaced by its kind in square brackets; null stays null."""
    wanted = {None, *accepted}

    def without(t: str | None) -> str | None:
        kept, at = [], 0
        for start, end, kind, pattern in find_spans(t) if t else []:
            if pattern in wanted and end > at:
                kept += [t[at:start], f"[{kind}]"] if start >= at else []
                at = end
        return "".join([*kept, t[at:]]) if kept else t

    @F.arrow_udf("string")
    def clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release()
        for batch in batches:
            yield pa.concat_arrays([pa.array(map(without, some.to_pylist()), pa.string()) for some in parts(batch, batch)])
        trim()

    return clean(text)
