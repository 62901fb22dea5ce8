"""Personal data in texts: patterns propose spans, checksums confirm them and
nearby context words adjust their score.

Four kinds are always reported once their pattern and check hold (``email``,
``ip``, ``card``, ``phone``). Three more are ambiguous by themselves and need a
score of at least ``min_score``: ``iban`` (confirmed by mod-97), ``local_phone``
(a number without a country code) and ``national_id``, which both rest on context.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from storeline.llm.tables import SPAN_TYPE, id_and_text

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "local_phone", "national_id")

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match that fails from the start of a digit run also fails from inside it, so
# starting at run starts only finds the same matches in linear time.
IP = re.compile(r"(?<![0-9])([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# The lookahead lets a match start inside an earlier one that fails its check or ends too late.
IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}))")
IBAN_LENGTHS = {country: int(n) for n, countries in {
    "15": "NO", "16": "BE", "18": "DK FI FK FO GL NL SD", "19": "MK SI", "20": "AT BA EE KZ LT LU MN XK",
    "21": "CH HR LI LV", "22": "BG BH CR DE GB GE IE ME RS VA", "23": "AE GI IL IQ OM SO TL",
    "24": "AD CZ ES MD PK RO SA SE SK TN VG", "25": "LY PT ST", "26": "IS TR", "27": "BI DJ FR GR IT MC MR SM",
    "28": "AL AZ BY CY DO GT HN HU LB NI PL SV", "29": "BR EG PS QA UA", "30": "JO KW MU YE", "31": "MT SC",
    "32": "LC", "33": "RU"}.items() for country in countries.split()}
LOCAL_PHONE = re.compile(r"(?<![0-9+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9-])")
NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
DIGIT = re.compile(r"[0-9]")
WORD_CHAR = re.compile(r"[A-Za-z0-9]")

CONTEXT_CHARS = 40
# Words that make a kind likelier when they stand shortly before or after a span.
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|contact|write)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server)\b", re.I),
    "card": re.compile(r"\b(?:card|credit|debit|visa|payment|tarjeta|carte|karte)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax|telefon|tel[eé]fono|t[eé]l[eé]phone)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|konto|cuenta|compte)\b", re.I),
    "local_phone": re.compile(r"\b(?:phone|tel|call|mobile|fax|telefon|tel[eé]fono|t[eé]l[eé]phone)\b", re.I),
    "national_id": re.compile(r"\b(?:ssn|social security|national id|tax id)\b", re.I),
}
# Score of a span whose pattern and check hold, before context adds CONTEXT_BONUS.
SCORES = {"email": 0.8, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "local_phone": 0.4, "national_id": 0.4}
CONTEXT_BONUS = 0.2


def luhn_valid(digits: str) -> bool:
    """Whether a digit string passes the Luhn checksum."""
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def iban_valid(text: str) -> bool:
    """Whether an account number leaves 1 modulo 97 after moving its first four characters."""
    s = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in s[4:] + s[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping addresses, found from their ``@`` outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_CHARS:
            start -= 1
        m = DOMAIN.match(text, at) if start < at else None
        if m:
            yield start, m.end()
            done = m.end()
        else:
            done = at + 1
        at = text.find("@", done)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost non-overlapping account numbers. One ends where its country's length says,
    or, for a country without a known length, at the last word end that passes the check."""
    done = 0
    for m in IBAN.finditer(text):
        start, far = m.span(1)
        if start < done:
            continue
        length, n, ends = IBAN_LENGTHS.get(text[start:start + 2]), 0, []
        for at in range(start, far):
            n += text[at] != " "
            if text[at] != " " and (n == length if length else n >= 15) and not WORD_CHAR.match(text, at + 1):
                ends.append(at + 1)
        done = next((e for e in reversed(ends) if iban_valid(text[start:e])), done)
        if done > start:
            yield start, done


def _apart(spans: list[tuple[str, int, int]], taken: list[tuple[int, int]]) -> Iterator[tuple[str, int, int]]:
    """The spans that overlap none of ``taken``, found in one pass over both in order."""
    taken, k, far = sorted(taken), 0, 0
    for kind, start, end in sorted(spans, key=lambda x: x[2]):
        while k < len(taken) and taken[k][0] < end:
            far, k = max(far, taken[k][1]), k + 1
        if far <= start:
            yield kind, start, end


def _digits(s: str) -> str:
    return "".join(c for c in s if c in "0123456789")


def _octet(s: str) -> bool:
    s = s.lstrip("0")
    return len(s) <= 3 and int(s or "0") <= 255


def find_spans(text: str, min_score: float = 0.6) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of each span, by start and then by kind."""
    found = [("email", s, e) for s, e in _emails(text)]
    if DIGIT.search(text):
        found += [("ip", *m.span()) for m in IP.finditer(text) if all(map(_octet, m.groups()))]
        found += [("card", *m.span()) for m in CARD.finditer(text)
                  if 14 <= len(d := _digits(m.group())) <= 19 and luhn_valid(d)]
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= len(_digits(m.group())) <= 15]
        # A confirmed account number stands even where its digits also pass as a card's.
        found += [("iban", *span) for span in _ibans(text)]
        extra = [("local_phone", *m.span()) for m in LOCAL_PHONE.finditer(text)]
        extra += [("national_id", *m.span()) for m in NATIONAL_ID.finditer(text)]
        found += _apart(extra, [(s, e) for _, s, e in found])
    out = []
    for kind, s, e in found:
        near = text[max(0, s - CONTEXT_CHARS):s] + " " + text[e:e + CONTEXT_CHARS]
        score = SCORES[kind] + (CONTEXT_BONUS if CONTEXT[kind].search(near) else 0.0)
        if kind in BASE_KINDS or score >= min_score - 1e-9:
            out.append((kind, s, e, round(score, 3)))
    return sorted(out, key=lambda x: (x[1], KINDS.index(x[0])))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       min_score: float = 0.6) -> DataFrame:
    """One row per document: ``doc_id`` and ``spans``, an array of (kind, start,
    end, score) in code points with an exclusive end. A NULL or empty text has no
    spans; repeated rows each keep their own result; an empty table gives none.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            spans = [[dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t, min_score)]
                     for t in b.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), pa.array(spans, SPANS_ARROW)], ["doc_id", "spans"])

    rows = id_and_text(docs, id_col, text_col)
    return rows.mapInArrow(scan, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, spans {SPAN_TYPE}")


SPANS_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()),
                                  ("score", pa.float64())]))
