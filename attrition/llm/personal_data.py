"""Personal data in texts: patterns propose spans, checksums confirm them, context scores them.

Emails, IPv4 addresses, card numbers and phone numbers are found by fixed patterns and their
checks. International bank account numbers come on top where their mod-97 checksum holds.
All searches take time in proportion to the text, also on long runs of digits or letters.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
ACCOUNT = re.compile(r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}\b")
ACCOUNT_START = re.compile(r"\b[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")

#: Characters of an account number, without blanks, by country code.
ACCOUNT_LENGTHS = {code: length for length, codes in {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}.items() for code in codes.split()}
ACCOUNT_OF = {code: re.compile(rf"[A-Z0-9](?: ?[A-Z0-9]){{{length - 1}}}\b") for code, length in ACCOUNT_LENGTHS.items()}

#: Words that, near a span, make its kind likelier.
CONTEXT = {
    "email": ("mail", "contact", "address", "kontakt", "correo", "courriel"),
    "ip": ("ip", "host", "server", "address", "login"),
    "card": ("card", "visa", "credit", "payment", "karte", "carte", "tarjeta"),
    "phone": ("phone", "call", "tel", "mobile", "fax", "telefon"),
    "iban": ("iban", "account", "bank", "konto", "compte", "cuenta"),
}
BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.7, "phone": 0.7, "iban": 0.8}
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.5

FOUND = ["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans", "scores"]
Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the Luhn check digit of the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an account number without blanks passes the mod-97 check."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[Span]:
    """From each @: the longest run of name characters before it that no earlier match took."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_CHARS:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            end = match.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[Span]:
    """Emails, addresses, cards and phones, by kind in this order, then by start."""
    spans = list(_emails(text))
    for m in ADDRESS.finditer(text):
        parts = m[0].split(".")
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts):
            spans.append(("ip", m.start(), m.end()))
    for m in CARD.finditer(text):
        if 13 <= m.end() - m.start() and 13 <= len(digits := m[0].replace(" ", "").replace("-", "")) <= 19 and luhn(digits):
            spans.append(("card", m.start(), m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 9 <= sum(c.isdigit() for c in m[0]) <= 15:
                spans.append(("phone", m.start(), m.end()))
    return spans


def account_spans(text: str) -> list[Span]:
    """Bank account numbers that pass their checksum.

    A number is as long as its country's numbers are, so words or digits after it don't count as
    part of it. With an unknown country code it goes on as far as capitals and digits do.
    """
    spans, start = [], ACCOUNT_START.search(text)
    while start:
        match = ACCOUNT_OF.get(start[0][:2], ACCOUNT).match(text, start.start())
        found = match and mod_97(match[0].replace(" ", ""))
        if found:
            spans.append(("iban", match.start(), match.end()))
        start = ACCOUNT_START.search(text, match.end() if found else start.end())
    return spans


def score(text: str, span: Span) -> float:
    """The kind's base score, raised towards 1 where one of its context words is near."""
    kind, start, end = span
    near = (text[max(0, start - CONTEXT_CHARS):start] + " " + text[end:end + CONTEXT_CHARS]).lower()
    base = BASE_SCORE[kind]
    found = any(re.search(rf"\b{word}", near) for word in CONTEXT[kind])
    return base + (1 - base) * CONTEXT_GAIN * found


def _written(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """The spans of every whole text, one row for each row of ``docs``.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the spans by kind. ``base_sha256``
    is the digest of those spans as text, and ``spans`` lists them with the account numbers, as
    kind:start:end in code points with an exclusive end. ``scores`` runs parallel to ``spans``.
    Null and empty texts have no spans.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for value in batch.column(1):
                text = value.as_py() or ""
                base = base_spans(text)
                spans = base + account_spans(text)
                kinds = [kind for kind, _, _ in base]
                rows.append((*map(kinds.count, ("email", "ip", "card", "phone")),
                             hashlib.sha256(_written(base).encode()).hexdigest(), _written(spans),
                             [score(text, span) for span in spans]))
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.list_(pa.float64())]
            columns = [pa.array([row[i] for row in rows], kind) for i, kind in enumerate(types)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=FOUND)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
              "spans string, scores array<double>")


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """The personal data found in every document."""
    return find_personal_data(spark.read.parquet(f"{base}/documents.parquet"))
