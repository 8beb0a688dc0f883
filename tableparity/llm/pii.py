"""Personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Spans are [start, end) in code points. Four kinds are always reported once their own check passes:
email addresses, IP addresses with parts up to 255, payment cards of 13 to 19 digits that pass the
Luhn test, and international phone numbers of 9 to 15 digits. Three more kinds are easily confused
with other text and count only with a score of at least `THRESHOLD`: bank accounts (IBAN, confirmed by
mod 97), national insurance style numbers (three, two and four digits) and secrets (access keys and
values assigned to names like "token"). All patterns take time in proportion to the text.

A null text counts as empty and has no spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

THRESHOLD = 0.5
#: Characters on either side of a span in which context words count.
CONTEXT = 40
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "ssn", "secret")

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z0-9])")
_SSN = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_ACCESS_KEY = re.compile(r"(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])")
_ASSIGNED = re.compile(r"[=:] ?[\"']?([A-Za-z0-9+/_.-]{8,})")
_SECRET_NAME = re.compile(r"(?:key|token|secret|passw(?:or)?d|pwd)[\"']? ?$", re.IGNORECASE)

#: What raises a kind's score when it stands near a span.
_HINTS = {
    "email": re.compile(r"mail|contact|write", re.IGNORECASE),
    "ip": re.compile(r"\bip\b|address|host|server|login", re.IGNORECASE),
    "card": re.compile(r"card|visa|credit|debit|payment|master", re.IGNORECASE),
    "phone": re.compile(r"phone|\btel|call|mobile|fax", re.IGNORECASE),
    "iban": re.compile(r"iban|account|bank|konto|compte|cuenta", re.IGNORECASE),
    "ssn": re.compile(r"ssn|social|security|insurance", re.IGNORECASE),
    "secret": re.compile(r"key|token|secret|passw", re.IGNORECASE),
}
#: What lowers any score: words that announce samples and other numbers.
_DOUBTS = re.compile(r"example|sample|version|isbn|order n|serial|part n", re.IGNORECASE)
#: Score of a span without context, after its checks.
_PRIOR = {"email": 0.9, "ip": 0.7, "card": 0.9, "phone": 0.8, "iban": 0.9, "ssn": 0.4, "secret": 0.8}


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn test: every second one from the right counts double, less 9 if over 9."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod97(account: str) -> bool:
    """Whether an IBAN's remainder by 97 is 1, its first four characters moved to the end and letters read as 10 to 35."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    # The pattern for a whole address would rescan the local part from each of its characters, so
    # the search starts at the @ sign and steps back.
    free = 0
    at = text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        match = _DOMAIN.match(text, at) if start < at else None
        free = match.end() if match else at + 1
        if match:
            yield start, free
        at = text.find("@", free)


def _proposals(text: str) -> Iterator[tuple[str, int, int]]:
    """Confirmed spans by kind in the order of `KINDS`, then by start."""
    for start, end in _emails(text):
        yield "email", start, end
    if re.search("[0-9]", text):
        for m in _IP.finditer(text):
            if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split(".")):
                yield "ip", *m.span()
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 13:
                digits = m.group().replace(" ", "").replace("-", "")
                if 13 <= len(digits) <= 19 and luhn(digits):
                    yield "card", *m.span()
        for m in _PHONE.finditer(text) if "+" in text else ():
            if 9 <= sum(map(str.isdigit, m.group())) <= 15:
                yield "phone", *m.span()
        for m in _IBAN.finditer(text):
            if mod97(m.group().replace(" ", "")):
                yield "iban", *m.span()
        for m in _SSN.finditer(text):
            if m.group()[:3] not in ("000", "666") and m.group()[0] != "9":
                yield "ssn", *m.span()
    secrets = [m.span() for m in _ACCESS_KEY.finditer(text)] if "AKIA" in text else []
    secrets += [m.span(1) for m in _ASSIGNED.finditer(text) if _SECRET_NAME.search(text, max(0, m.start() - 16), m.start())]
    for start, end in sorted(set(secrets)):
        yield "secret", start, end


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of personal data in a text, by kind in the order of `KINDS`, then by start."""
    found = []
    for kind, start, end in _proposals(text or ""):
        near = text[max(0, start - CONTEXT) : start] + " " + text[end : end + CONTEXT]
        score = _PRIOR[kind] + 0.2 * bool(_HINTS[kind].search(near)) - 0.3 * bool(_DOUBTS.search(near))
        if kind in BASE_KINDS or score >= THRESHOLD:
            found.append((kind, start, end, round(min(1.0, max(0.0, score)), 2)))
    return found


def redact(text: str | None) -> str | None:
    """The text with each span replaced by its kind in brackets; overlapping spans become one, named by the first."""
    if text is None:
        return None
    out, at = [], 0
    for kind, start, end, _ in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join(out) + text[at:] if out else text


SPAN_TYPE = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()), T.StructField("score", T.DoubleType())]))


def personal_data(text: str = "text") -> Column:
    """The spans of each text as an array of (kind, start, end, score)."""

    @F.pandas_udf(SPAN_TYPE)
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in find_spans(x)]
                          for x in texts], dtype=object)

    return spans(F.col(text))


def redacted(text: str = "text") -> Column:
    """Each text without its personal data; null stays null."""

    @F.pandas_udf(T.StringType())
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(x) for x in texts], dtype=object)

    return clean(F.col(text))
