"""Benchmark passages in training texts, found in one pass with one automaton.

A benchmark item leaks when a document repeats thirteen of its words in a row.  All
such windows of all items go into one Aho-Corasick automaton over words, which reads
each document once however many items there are.  Hits are ranges of words and also
of characters of the original text, so passages can be shown or cut out.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salaria.llm.corpus import read_corpus

WINDOW_WORDS = 13
#: A document is contaminated when at least one word in this many lies in a leaked passage.
CONTAMINATED_ONE_IN = 20
#: UTF-8 bytes of benchmark text per automaton; larger benchmarks take several passes.
BLOCK_BYTES = 4_000_000

#: Letters, digits and everything beyond ASCII make words; A-Z count as a-z.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_TO_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127
                  else 32 for b in range(256))
_RESULT = ("n_words long, hits array<struct<item_id:string,first_word:long,end_word:long,"
           "start:long,end:long>>")


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_WORDS).split()


class LeakScanner:
    """The automaton over the windows of a set of benchmark items."""

    def __init__(self, items: list[tuple[str, str | None]], window: int = WINDOW_WORDS):
        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, text in items:
            ids = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words_of(text)]
            for at in range(max(1, len(ids) - window + 1) if ids else 0):
                owners[tuple(ids[at:at + window])].add(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for key, names in owners.items():
            self.automaton.add_word(key, (len(key), sorted(names)))
        if owners:
            self.automaton.make_automaton()
        self.empty = not owners

    def scan(self, text: str | None) -> tuple[int, list[dict]]:
        """Number of words, and per item the ranges of words its windows cover, merged."""
        words = words_of(text)
        if self.empty or not words:
            return len(words), []
        number = self.numbers.get
        ranges: dict[str, list[list[int]]] = defaultdict(list)
        for last, (length, items) in self.automaton.iter(tuple([number(w, 0) for w in words])):
            first = last + 1 - length
            for item in items:
                own = ranges[item]
                if own and first <= own[-1][1]:
                    own[-1] = [min(first, own[-1][0]), last + 1]
                else:
                    own.append([first, last + 1])
        if not ranges:
            return len(words), []
        places = [m.span() for m in _WORD.finditer(text)]
        return len(words), [
            {"item_id": item, "first_word": a, "end_word": b,
             "start": places[a][0], "end": places[b - 1][1]}
            for item, own in sorted(ranges.items()) for a, b in own]


def _scan(items: list[tuple[str, str | None]]):
    @F.pandas_udf(_RESULT)
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scanner = LeakScanner(items)
        for texts in batches:
            yield pd.DataFrame([scanner.scan(t) for t in texts], columns=["n_words", "hits"])
    return run


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``hits``, the places where benchmark items occur.

    An item of fewer words than a window occurs where all of its words do; null and
    empty texts have no words, and an item without words occurs nowhere.  Rows sharing
    an item id count as one item.  Columns of ``docs`` named like the results are replaced.

    The benchmark is read in blocks of at most about ``BLOCK_BYTES``, one automaton
    each; documents are written between passes, so only one is in memory at a time.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"),
                             F.col(item_text_col).alias("text")).where("item is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // BLOCK_BYTES + 1
    out = docs
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        found = _scan([(r["item"], r["text"]) for r in part.toLocalIterator()])
        if block:
            out = out.checkpoint()
        out = out.withColumn("__leaks", found(F.col(text_col))).withColumns({
            "n_words": F.col("__leaks.n_words"),
            "hits": F.concat("hits", "__leaks.hits") if block else F.col("__leaks.hits"),
        }).drop("__leaks")
    return out


def words_hit(hits: Column) -> Column:
    """How many words of a document lie inside any hit; overlapping hits count once."""
    in_order = F.array_sort(F.transform(hits, lambda h: F.struct(h["first_word"], h["end_word"])))
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(in_order, start, lambda seen, h: F.struct(
        (seen["total"] + F.greatest(F.lit(0), h["end_word"] - F.greatest(
            h["first_word"], seen["end"]))).alias("total"),
        F.greatest(seen["end"], h["end_word"]).alias("end")), lambda seen: seen["total"])


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (n_hit * CONTAMINATED_ONE_IN >= n_words)


def contamination_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    found = find_leaks(docs, read_corpus(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"])))
    measured = found.select("doc_id", "n_words", words_hit(F.col("hits")).alias("n_hit"),
                            items.alias("items"))
    return measured.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))
