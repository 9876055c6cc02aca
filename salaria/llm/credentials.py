"""Leaked credentials: fixed patterns, plus anything spelled like a known credential.

Assignments to a secret's name, access key ids and long hexadecimal strings are found
by pattern.  Other credentials have no pattern but still a format.  From labelled
examples of each format a probabilistic automaton is learned, and every string with a
letter is scored by how much likelier the best format spells it than ordinary text does.
"""

from __future__ import annotations

import math
import random
import re
import string
import zlib
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salaria.llm.automata import FormatAutomaton
from salaria.llm.corpus import read_corpus
from salaria.llm.memory import release_memory
from salaria.llm.spans import SPAN_TYPE, count_of, written

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "format")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
                     r"([A-Za-z0-9+/_.=-]+)", re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=.-]+")
_PLAIN = re.compile(r"[A-Za-z]{4,}")

_COMMON = """about after again also among because before between called chapter children city
company could country depth different during education every example family first follow from
government group have history house important information just know language large life made
many might more most music national never number often other people place point power president
problem program public question right school section should small some state still such system
than that their there these they thing think this through time under university until very
water week well were what when where which while with without word work world would year young
""".split()

#: Publicly documented token formats: prefix, alphabet and length of what follows.
KNOWN_FORMATS = {
    "github token": ("ghp_", string.ascii_letters + string.digits, 36),
    "gitlab token": ("glpat-", string.ascii_letters + string.digits + "_-", 20),
    "payment key": ("sk_live_", string.ascii_letters + string.digits, 24),
    "maps key": ("AIza", string.ascii_letters + string.digits + "_-", 35),
    "chat token": ("xoxb-", string.digits + string.ascii_letters + "-", 50),
    "web token": ("eyJ", string.ascii_letters + string.digits + "_-", 100),
}
EXAMPLES_PER_FORMAT = 300
#: Documents searched for labelled examples, chosen by a hash of their id.
EXAMPLE_DOCS = 20_000
#: Ordinary words taken from each of them.
WORDS_PER_DOC = 20
#: Log-likelihood a character by which a format must beat ordinary text.
LEAST_ADVANTAGE = 1.5
#: The same for the whole string, so that a short one must be all the more unlike text.
LEAST_EVIDENCE = 30.0
CACHED_STRINGS = 200_000


def _base_spans(text: str) -> list[tuple[str, int, int, str]]:
    """(kind, start, end, credential) of every match of the fixed patterns."""
    return ([("assign", *m.span(), m[2]) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
            + [("access", *m.span(), m[0]) for m in _ACCESS.finditer(text)]
            + [("hex", *m.span(), m[0]) for m in _HEX.finditer(text)])


class CredentialScanner:
    """Finds credentials by the fixed patterns and by learned formats."""

    def __init__(self, examples: Mapping[str, Sequence[str]], ordinary: Sequence[str]):
        self.formats = {kind: FormatAutomaton(own) for kind, own in examples.items() if own}
        self.ordinary = FormatAutomaton(ordinary or ["text"])
        self._known: dict[str, bool] = {}

    def advantage(self, text: str) -> float:
        """How much likelier, per character, the best format spells ``text`` than plain words do."""
        best = max((f.log_likelihood(text) for f in self.formats.values()), default=-math.inf)
        return (best - self.ordinary.log_likelihood(text)) / max(1, len(text))

    def is_credential(self, text: str) -> bool:
        """Whether a format spells ``text`` much likelier than plain words do."""
        known = self._known.get(text)
        if known is None:
            # No format is likelier than certain, so most words need no look at the formats.
            known = (-self.ordinary.log_likelihood(text) >= LEAST_EVIDENCE
                     and any(c.isalpha() for c in text)
                     and self.advantage(text) >= max(LEAST_ADVANTAGE, LEAST_EVIDENCE / len(text)))
            if len(self._known) >= CACHED_STRINGS:
                self._known.clear()
            if len(text) <= 100:
                self._known[text] = known
        return known

    def scan(self, text: str | None) -> list[dict]:
        """Spans by start and then kind; null and empty texts have none."""
        if not text:
            return []
        found = [(kind, start, end, self._score(value))
                 for kind, start, end, value in _base_spans(text)]
        for m in _CANDIDATE.finditer(text):
            own = m[0]
            if (self.is_credential(own)
                    and not any(a < m.end() and m.start() < b for _, a, b, _ in found)):
                found.append(("format", *m.span(), self._score(own)))
        found.sort(key=lambda s: (s[1], KINDS.index(s[0])))
        return [dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in found]

    def mask(self, text: str | None) -> str | None:
        """The text with every credential replaced by its kind; null stays null."""
        parts, at = [], 0
        for span in self.scan(text):
            if span["start"] >= at:
                parts += [text[at:span["start"]], f"<{span['kind']}>"]
            at = max(at, span["end"])
        return "".join([*parts, text[at:]]) if parts else text

    def forget(self) -> None:
        """Drop the strings judged so far."""
        self._known.clear()

    def _score(self, value: str) -> float:
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, 4 * self.advantage(value)))))


def _examples(texts: pd.Series) -> pd.DataFrame:
    """Labelled credentials and some ordinary words of each text, drawn by hash from all of it."""
    def some_words(text: str) -> list[str]:
        return sorted(set(_PLAIN.findall(text)), key=lambda w: (zlib.crc32(w.encode()), w))[:WORDS_PER_DOC]
    return pd.DataFrame({
        "found": [[f"{kind} {value}" for kind, _, _, value in _base_spans(t or "")] for t in texts],
        "words": [some_words(t or "") for t in texts]})


def learn_formats(docs: DataFrame, id_col: str = "doc_id",
                  text_col: str = "text") -> CredentialScanner:
    """Learn from credentials whose kind is known: by pattern in the corpus, or by public format.

    At most about ``EXAMPLE_DOCS`` documents are searched, whole, and ``EXAMPLES_PER_FORMAT``
    examples kept of each kind, with ``WORDS_PER_DOC`` ordinary words of each document.
    """
    every = max(1, docs.count() // EXAMPLE_DOCS)
    sample = docs.where(F.pmod(F.xxhash64(id_col), F.lit(every)) == 0).limit(2 * EXAMPLE_DOCS)
    read = sample.select(F.pandas_udf(_examples, "found array<string>, words array<string>")(
        F.col(text_col)).alias("e")).checkpoint()

    def some(values: Column, limit: int) -> list[str]:
        rows = read.select(F.explode(values).alias("v")).distinct()
        return [r["v"] for r in rows.orderBy(F.xxhash64("v"), "v").limit(limit).collect()]

    draw = random.Random(7)
    examples = {name: [prefix + "".join(draw.choices(alphabet, k=length))
                       for _ in range(EXAMPLES_PER_FORMAT)]
                for name, (prefix, alphabet, length) in KNOWN_FORMATS.items()}
    for kind in BASE_KINDS:
        own = F.filter("e.found", lambda v, k=kind: v.startswith(f"{k} "))
        examples[kind] = [v.partition(" ")[2] for v in some(own, EXAMPLES_PER_FORMAT)]
    words = some(F.col("e.words"), 10 * EXAMPLES_PER_FORMAT)
    # A small corpus, or one in another script, may have too few words to learn from.
    words += [form for w in _COMMON for form in (w, w.capitalize(), w.upper())]
    # Paths, file names and identifiers are words too, joined by marks and numbered.
    parts = [w if draw.random() < 0.6 else str(draw.randrange(10 ** draw.randrange(1, 5)))
             for w in words * 2]
    names = ["".join(p + draw.choice("./-_=") for p in parts[i:i + 4]) + draw.choice(parts)
             for i in range(0, len(parts), 4)]
    return CredentialScanner(examples, words + names)


def _per_text(scanner: CredentialScanner, give: Callable[[str | None], object],
              kind: str) -> Callable[[Column], Column]:
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([give(t) for t in texts], dtype=object)
        scanner.forget()
        release_memory()
    run.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(run, kind)


def credential_spans(scanner: CredentialScanner, text: Column) -> Column:
    """All credentials of each whole text as an array of spans."""
    return _per_text(scanner, scanner.scan, SPAN_TYPE)(text)


def masked_text(scanner: CredentialScanner, text: Column) -> Column:
    """Whole texts with every credential replaced by ``<kind>``; of overlapping ones the first counts."""
    return _per_text(scanner, scanner.mask, "string")(text)


def credential_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts of each kind and where the spans lie."""
    docs = read_corpus(spark, data_dir)
    found = docs.select("doc_id", credential_spans(learn_formats(docs), F.col("text")).alias("found"))
    return found.select(
        "doc_id", *[count_of(F.col("found"), k).alias(f"n_{k}") for k in BASE_KINDS],
        F.sha2(written(F.col("found"), BASE_KINDS), 256).alias("base_sha256"),
        written(F.col("found")).alias("spans"))
