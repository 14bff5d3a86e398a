"""Finding personal data: patterns propose, checks confirm, context adjusts.

Email addresses, IP addresses, card numbers and phone numbers that pass their
checks are always reported. Two more kinds depend on evidence: an IBAN needs
its country's length and a valid mod-97 checksum, and a US social security
number, which has no checksum, needs a word nearby that says what it is.
Every span carries a score from 0 to 1: a start value for its kind, raised by
a checksum and by context words shortly before the span.

Positions are in code points, ends exclusive. A null text has no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from shopwright.llm.texts import pieces

#: Kinds in the order in which spans at one place are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "ssn")
#: Kinds that are reported whatever their score.
CERTAIN = ("email", "ip", "card", "phone")
START_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.4, "phone": 0.5, "iban": 0.3, "ssn": 0.3}
CHECKSUM_SCORE = 0.4
CONTEXT_SCORE = 0.3
#: Spans of the other kinds need at least this score.
LEAST_SCORE = 0.6
#: Code points before a span that are searched for context words.
CONTEXT_CHARS = 40
CONTEXT = {
    "email": re.compile(r"e-?mail|contact|write to", re.I),
    "ip": re.compile(r"\bip\b|address|host|server", re.I),
    "card": re.compile(r"card|visa|credit|payment", re.I),
    "phone": re.compile(r"phone|\btel\b|call|mobile|fax", re.I),
    "iban": re.compile(r"iban|account|bank|transfer", re.I),
    "ssn": re.compile(r"\bssn\b|social security", re.I),
}
#: Length of an IBAN by country, from the public IBAN registry.
IBAN_LENGTH = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22,
    "BI": 27, "BR": 29, "BY": 28, "CH": 21, "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DJ": 27,
    "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FK": 18, "FO": 18, "FR": 27,
    "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HN": 28, "HR": 21, "HU": 28,
    "IE": 22, "IL": 23, "IQ": 23, "IS": 26, "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28,
    "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27, "MD": 24, "ME": 22,
    "MK": 19, "MN": 20, "MR": 27, "MT": 31, "MU": 30, "NI": 28, "NL": 18, "NO": 15, "OM": 23,
    "PK": 24, "PL": 28, "PS": 29, "PT": 25, "QA": 29, "RO": 24, "RS": 22, "RU": 33, "SA": 24,
    "SC": 31, "SD": 18, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "SO": 23, "ST": 25, "SV": 28,
    "TL": 23, "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20, "YE": 30,
}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN_START = re.compile(r"[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
_IBAN_REST = {country: re.compile(f"(?: ?[A-Z0-9]){{{length - 4}}}") for country, length in IBAN_LENGTH.items()}
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_NOT_DIGIT = re.compile(r"[^0-9]+")

SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of those before it."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[0::2]) + sum(2 * d - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def mod97(iban: str) -> bool:
    """Whether an IBAN without spaces has valid check digits."""
    return int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # Starting at each "@" keeps the time linear where the pattern itself would not be.
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(done, at + 1))


def _ips(text: str) -> Iterator[tuple[int, int]]:
    for chain in _DOTTED.finditer(text):
        parts = chain[0].split(".")
        start = chain.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k:k + 4]
            end = start + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield start, end
            start = end + 1


def _cards(text: str) -> Iterator[tuple[int, int]]:
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and luhn(digits):
                yield m.span()


def _phones(text: str) -> Iterator[tuple[int, int]]:
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
            yield m.span()


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    # Another IBAN may begin right behind one, or within what only looked like one.
    start = _IBAN_START.search(text)
    while start:
        at = start.start() + 1
        rest = _IBAN_REST[start[0][:2]].match(text, start.end()) if start[0][:2] in IBAN_LENGTH else None
        if rest and mod97(start[0] + rest[0].replace(" ", "")):
            at = rest.end()
            yield start.start(), at
        start = _IBAN_START.search(text, at)


def _ssns(text: str) -> Iterator[tuple[int, int]]:
    return (m.span() for m in _SSN.finditer(text))


_FINDERS = {"email": _emails, "ip": _ips, "card": _cards, "phone": _phones, "iban": _ibans, "ssn": _ssns}
_HAS_CHECKSUM = ("card", "iban")


def find(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all personal data in ``text``, by start and kind."""
    found = []
    for order, (kind, finder) in enumerate(_FINDERS.items()):
        for start, end in finder(text):
            score = START_SCORE[kind] + CHECKSUM_SCORE * (kind in _HAS_CHECKSUM)
            if CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start):
                score += CONTEXT_SCORE
            if kind in CERTAIN or score >= LEAST_SCORE:
                found.append((start, order, kind, end, min(1.0, round(score, 2))))
    return [(kind, start, end, score) for start, _, kind, end, score in sorted(found)]


def redact(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """``text`` with each span replaced by its kind, like ``<EMAIL>``; overlapping spans by the first."""
    parts, done = [], 0
    for kind, start, end, _ in spans:
        if start >= done:
            parts += [text[done:start], f"<{kind.upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal_data(documents: DataFrame, replace: bool = False) -> DataFrame:
    """``documents`` with an array column ``pii_spans``; with ``replace``, redacted texts too.

    An existing column ``pii_spans`` is replaced.
    """
    rest = documents.drop("pii_spans")
    schema = T.StructType([*rest.schema.fields, *T._parse_datatype_string(f"pii_spans {SPANS}").fields])
    at = rest.columns.index("text")
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                               ("score", pa.float64())]))

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            texts = piece["text"].to_pylist()
            spans = [find(t) if t else [] for t in texts]
            columns = piece.columns
            if replace:
                columns[at] = pa.array([redact(t, s) if s else t for t, s in zip(texts, spans)], pa.string())
            flat = [x for s in spans for x in s]
            values = pa.StructArray.from_arrays(
                [pa.array([x[i] for x in flat], kind.value_type[i].type) for i in range(4)],
                fields=list(kind.value_type))
            ends = np.cumsum([0, *map(len, spans)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([*columns, pa.ListArray.from_arrays(pa.array(ends), values)],
                                             names=schema.names)

    return rest.mapInArrow(scan, schema)
