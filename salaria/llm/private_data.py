"""Personal data in texts: patterns propose, checksums confirm, context scores.

Regular expressions propose spans.  Card numbers must pass the Luhn check and bank
account numbers (IBAN) the mod-97 check.  Words near a span, such as "call" before
a phone number, raise its score; a span that the pattern alone cannot settle, such as
a nine-digit identity number, is reported only with such a word nearby.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salaria.llm.corpus import read_corpus
from salaria.llm.spans import SPAN_TYPE, count_of, written

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "identity")

_LOCAL_PART = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A run of digits is tried from its first digit only: later starts end the same way.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
                   r"(?![A-Za-z0-9])")
#: Characters of an account number by country.
_IBAN_LENGTHS = {country: length for length, countries in {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU", 31: "MT SC",
    32: "LC"}.items() for country in countries.split()}
_IDENTITY = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")

#: Score of a confirmed span before its context is read.
BASE_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9, "identity": 0.4}
CONTEXT_BONUS = 0.3
CONTEXT_CHARS = 40
REPORT_FROM = 0.5
#: Words that make a kind likelier when they stand near the span.
CONTEXT_WORDS = {
    "email": ("mail", "contact", "write", "correo"),
    "ip": ("ip", "host", "server", "address", "login"),
    "card": ("card", "visa", "mastercard", "credit", "payment", "tarjeta", "karte", "carte"),
    "phone": ("call", "phone", "tel", "mobile", "fax", "llame", "telefon"),
    "iban": ("iban", "account", "bank", "cuenta", "konto", "compte"),
    "identity": ("ssn", "social security", "identity", "tax id"),
}
_CONTEXT = {kind: re.compile(r"\b(?:" + "|".join(words) + ")", re.IGNORECASE)
            for kind, words in CONTEXT_WORDS.items()}


def luhn_valid(digits: str) -> bool:
    """The Luhn checksum: every second digit from the right doubled, sum divisible by ten."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def iban_valid(text: str) -> bool:
    """The mod-97 checksum of a bank account number, letters counting from ten."""
    compact = text.replace(" ", "")
    return (15 <= len(compact) <= 34
            and int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1)


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses around each ``@``; walking left from it keeps long words linear."""
    last, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            last = domain.end()
            yield start, last
        at = text.find("@", at + 1)


def _ibans(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers; a match may run on into the words after one, or start before it.

    Of the ends at group borders the one with the country's length is tried first, then
    the longest.
    """
    m = _IBAN.search(text)
    while m:
        start, wanted = m.start(), _IBAN_LENGTHS.get(m[0][:2])
        ends = [m.end(), *(e for e in range(m.end() - 1, start, -1) if text[e] == " ")]
        ends.sort(key=lambda e: e - start - text.count(" ", start, e) != wanted)
        end = next((e for e in ends if iban_valid(text[start:e])), None)
        if end:
            yield start, end
        m = _IBAN.search(text, end or start + 1)


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of one text, by start and then kind; null has none."""
    if not text:
        return []
    found = [("email", s, e) for s, e in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255
               for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() <= 38 and 14 <= len(d := _digits(m[0])) <= 19 and luhn_valid(d):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text)
                  if 10 <= len(_digits(m[0])) <= 15]
    found += [("iban", *span) for span in _ibans(text)]
    found += [("identity", *m.span()) for m in _IDENTITY.finditer(text)]

    spans = []
    for kind, start, end in sorted(found, key=lambda s: (s[1], KINDS.index(s[0]))):
        near = f"{text[max(0, start - CONTEXT_CHARS):start]} {text[end:end + CONTEXT_CHARS]}"
        score = BASE_SCORES[kind] + CONTEXT_BONUS * bool(_CONTEXT[kind].search(near))
        if kind in BASE_KINDS or score >= REPORT_FROM:
            spans.append((kind, start, end, min(1.0, score)))
    return spans


def _find(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [dict(zip(("kind", "start", "end", "score"), s, strict=True))
                                for s in find_spans(t)])


def private_spans(text: Column) -> Column:
    """All personal data of each whole text as an array of spans; null and empty texts have none."""
    return F.pandas_udf(_find, SPAN_TYPE)(text)


def mask_private(docs: DataFrame, text_col: str = "text", from_score: float = REPORT_FROM,
                 spans_col: str = "private_spans") -> DataFrame:
    """``docs`` with ``spans_col`` added and each span scoring enough replaced by ``<kind>``."""
    @F.pandas_udf("string")
    def mask(texts: pd.Series, spans: pd.Series) -> pd.Series:
        out = []
        for text, own in zip(texts, spans, strict=True):
            parts, at = [], 0
            for s in own if text else []:
                if s["score"] >= from_score and s["start"] >= at:
                    parts += [text[at:s["start"]], f"<{s['kind']}>"]
                    at = s["end"]
            out.append("".join(parts) + text[at:] if text else text)
        return pd.Series(out, dtype=object)

    found = docs.withColumn(spans_col, private_spans(F.col(text_col)))
    return found.withColumn(text_col, mask(F.col(text_col), F.col(spans_col)))


def private_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of each kind and where the spans lie."""
    docs = read_corpus(spark, data_dir).select("doc_id", private_spans(F.col("text")).alias("found"))
    return docs.select(
        "doc_id", *[count_of(F.col("found"), k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(written(F.col("found"), BASE_KINDS), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"))
