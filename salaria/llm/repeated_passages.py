"""Removing long passages that occur more than once, found by locally consistent parsing.

Each text is recompressed for a few rounds: a run of equal symbols becomes one symbol, then
pairs do, where a bit of their names calls the first a left and the second a right half.  A
symbol's name is a hash of what it stands for, so every run and pair has the same name
wherever it occurs, without a naming table.  Whether symbols merge depends on near neighbours
alone: equal passages get equal symbols inside, whatever stands around them.

Each window of words is assigned to the symbol of least name among those that it decides by
itself; equal windows choose the same one.  Neighbouring windows mostly share their symbol, so
a text becomes a short list of segments, and Spark counts segments in place of windows:

* a segment that occurs again is repeated with all its windows;
* a symbol with a single segment occurs nowhere else, nor do its windows;
* only where one symbol has different segments, at the ends of repeated passages, single
  windows are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salaria.llm.corpus import read_corpus
from salaria.session import new_run_dir

WINDOW_WORDS = 35
ROUNDS = 3
#: Texts are parsed together up to about this many words; a longer one alone.
BLOCK_WORDS = 1 << 19

_ODD, _BASE = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_KEY = ["text_key", "row_key"]
_SEGMENT = pa.schema([("text_key", pa.int64()), ("row_key", pa.int64()), ("first", pa.int32()),
                      ("windows", pa.int32()), ("symbol", pa.int64()), ("segment", pa.int64())])
_WINDOW = pa.schema([("text_key", pa.int64()), ("row_key", pa.int64()), ("first", pa.int32()),
                     ("symbol", pa.int64()), ("window", pa.int64()), ("known", pa.bool_())])


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _BASE
    return x ^ (x >> np.uint64(32))


class _Words:
    """Hashed words of several texts in a row, a unique mark before, between and after them."""

    def __init__(self, texts: list[str | None]):
        split = [(text or "").encode("utf-8", "surrogatepass").split() for text in texts]
        self.sizes = np.array([len(words) for words in split], np.int64)
        self.firsts = np.cumsum(self.sizes + 1) - self.sizes
        count = int(self.firsts[-1] + self.sizes[-1]) + 1
        self.hashes = _mix(np.arange(1, count + 1, dtype=np.uint64))
        for first, words in zip(self.firsts, split, strict=True):
            self.hashes[first:first + len(words)] = np.fromiter(
                map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        self._powers = np.cumprod(np.full(count, _BASE))
        self._unpowers = np.cumprod(np.full(count, _UNBASE))
        self._sums = np.concatenate([[np.uint64(0)], np.cumsum(self.hashes * self._powers)])

    def content(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of stretches of words; equal stretches have equal hashes."""
        return _mix((self._sums[end] - self._sums[start]) * self._unpowers[start]
                    + (end - start).astype(np.uint64)).view(np.int64)


def _recompress(names: np.ndarray, low: np.ndarray, high: np.ndarray,
                number: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One round: merge runs, then pairs.  ``low`` to ``high`` is what a symbol depends on."""
    salt = _mix(np.array([2 * number + 1, 2 * number + 2], np.uint64))
    first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
    length = np.diff(np.append(first, len(names)))
    # Where a run ends is only known from the symbols around it.
    low, high = low[np.maximum(first - 1, 0)], high[np.minimum(first + length, len(names) - 1)]
    names = names[first]
    runs = length > 1
    names[runs] = _mix(names[runs] + _mix(length[runs].astype(np.uint64) + salt[0]))

    left = _mix(names + salt[1]) >> np.uint64(63) == 1
    pair = np.append(left[:-1] & ~left[1:], False)
    at = np.flatnonzero(pair)
    # A left half looks at the next symbol, a right half at the one before.
    new_low = np.where(left, low, np.append(low[:1], low[:-1]))
    new_high = np.where(left, np.append(high[1:], high[-1:]), high)
    merged = names.copy()
    merged[at] = _mix(names[at] * np.uint64(3) + _mix(names[at + 1] + salt[1]))
    stays = np.ones(len(names), bool)
    stays[at + 1] = False
    return merged[stays], new_low[stays], new_high[stays]


def _least(order: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The least entry of each range; ranges are not empty and hold at most a window."""
    found, span, level = np.empty(len(start), order.dtype), 1, order
    while True:
        now = (end - start >= span) & (end - start < 2 * span)
        found[now] = np.minimum(level[start[now]], level[end[now] - span])
        if not (end - start >= 2 * span).any():
            return found
        level = np.minimum(level[:-span], level[span:])
        span *= 2


def _segments(words: _Words, size: int) -> tuple[np.ndarray, ...]:
    """Text number, first window, window count and symbol of each segment, by position."""
    counts = np.maximum(words.sizes - size + 1, 0)
    text = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts) + words.firsts[text]
    names = words.hashes
    low = np.arange(len(names))
    high = low + 1
    for number in range(ROUNDS):
        names, low, high = _recompress(names, low, high, number)

    begin, end = np.searchsorted(low, start), np.searchsorted(high, start + size, "right")
    inside = end > begin
    # Equal names: the leftmost counts.  Positions take as many low bits as they need.
    bits = np.uint64(max(1, int(len(names)).bit_length()))
    order = (_mix(names) >> bits << bits) | np.arange(len(names), dtype=np.uint64)
    chosen = -1 - start  # a window that decides no symbol stands for itself
    if inside.any():
        least = _least(order, begin[inside], end[inside])
        chosen[inside] = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    opens = np.flatnonzero(np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])])
                           ) if len(start) else np.empty(0, np.int64)
    windows = np.diff(np.append(opens, len(start)))
    start, chosen = start[opens], chosen[opens]
    symbol = np.where(chosen < 0, words.content(start, start + size),
                      words.content(low[np.maximum(chosen, 0)], high[np.maximum(chosen, 0)]))
    return text[opens], start, windows, symbol


def _blocks(texts: pa.Array) -> Iterator[tuple[int, _Words]]:
    """The first row and the words of texts that are parsed together."""
    start, waiting, letters = 0, [], 0
    for row, text in enumerate(texts):
        text = text.as_py()
        if waiting and letters + len(text or "") > 4 * BLOCK_WORDS:
            yield start, _Words(waiting)
            start, waiting, letters = row, [], 0
        waiting.append(text)
        letters += len(text or "")
    if waiting:
        yield start, _Words(waiting)


def _parse(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in _blocks(batch.column(2)):
                text, start, windows, symbol = _segments(words, size)
                rows = pa.array(text + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows),
                     pa.array((start - words.firsts[text]).astype(np.int32)),
                     pa.array(windows.astype(np.int32)), pa.array(symbol),
                     pa.array(words.content(start, start + windows + size - 1))], schema=_SEGMENT)
    return run


def _single_windows(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The windows of chosen segments, one row each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(3)
            for row, words in _blocks(batch.column(2)):
                part = wanted.slice(row, len(words.sizes))
                text = np.repeat(np.arange(len(part)), part.value_lengths().to_numpy())
                first, windows, symbol, known = (
                    part.flatten().field(k).to_numpy(zero_copy_only=False) for k in range(4))
                each = np.repeat(np.arange(len(text)), windows)
                at = np.arange(len(each)) - np.repeat(np.cumsum(windows) - windows, windows) + first[each]
                start, rows = at + words.firsts[text[each]], pa.array(text[each] + row)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(at.astype(np.int32)),
                     pa.array(symbol[each]), pa.array(words.content(start, start + size)),
                     pa.array(known[each])], schema=_WINDOW)
    return run


def _cut(size: int, names: list[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Texts without the words that any marked window covers."""
    def keep(text: str | None, marks: list[dict] | None) -> tuple[int, int, str]:
        words = (text or "").encode("utf-8", "surrogatepass").split()
        kept, end = [], 0
        for first, last in sorted((m["first"], m["first"] + m["windows"] + size - 1) for m in marks or []):
            if first > end:
                kept += words[end:first]
            end = max(end, last)
        kept += words[end:]
        return len(words), len(words) - len(kept), b" ".join(kept).decode("utf-8", "surrogatepass")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                ids, texts, marks = (c.slice(start, 256) for c in batch.columns)
                rows = [keep(t.as_py(), m.as_py()) for t, m in zip(texts, marks, strict=True)]
                total, removed, kept = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(total, pa.int64()), pa.array(removed, pa.int64()),
                     pa.array(kept, pa.string())], names)
    return run


def _stored(table: DataFrame, path: str) -> DataFrame:
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def repeated_windows(docs: DataFrame, size: int) -> DataFrame:
    """(``text_key``, ``row_key``, ``first``, ``windows``): neighbouring windows that all occur again.

    ``docs`` holds the two keys and ``text``.  All copies are marked, the first one too.
    """
    run = new_run_dir(docs.sparkSession, "repeated-passages")
    schema = "text_key long, row_key long, first int, windows int, symbol long, segment long"
    segments = _stored(docs.select(*_KEY, "text").mapInArrow(_parse(size), schema), f"{run}/segments")

    # One occurrence of each segment, the one of least hash, stands for all in comparisons.
    place = F.xxhash64(*_KEY, "first")
    counted = _stored(segments.groupBy("symbol", "segment").agg(
        F.count("*").alias("copies"), F.min(place).alias("sample")), f"{run}/counted")
    several = counted.groupBy("symbol").agg(F.count("*").alias("kinds")).where("kinds > 1")
    shared = _stored(counted.join(several, "symbol", "left").where("copies > 1 or kinds > 1").select(
        "symbol", "segment", "sample", (F.col("copies") > 1).alias("known"),
        F.col("kinds").isNotNull().alias("mixed")), f"{run}/shared")
    found = _stored(segments.join(shared, ["symbol", "segment"]).select(
        *_KEY, "first", "windows", "symbol", "known",
        (F.col("mixed") & (~F.col("known") | (F.col("sample") == place))).alias("compare")),
        f"{run}/found")

    wanted = _stored(found.where("compare").groupBy(*_KEY).agg(
        F.collect_list(F.struct("first", "windows", "symbol", "known")).alias("wanted")), f"{run}/wanted")
    windows = _stored(docs.join(wanted, _KEY).select(*_KEY, "text", "wanted").mapInArrow(
        _single_windows(size), "text_key long, row_key long, first int, symbol long, window long, known boolean"),
        f"{run}/windows")
    again = windows.groupBy("symbol", "window").agg(
        F.count("*").alias("copies"), F.max("known").alias("known")).where("copies > 1 or known")
    single = windows.where("not known").join(again.select("symbol", "window"), ["symbol", "window"])
    return (found.where("known").select(*_KEY, "first", "windows")
            .unionByName(single.select(*_KEY, "first", F.lit(1).alias("windows"))))


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          size: int = WINDOW_WORDS) -> DataFrame:
    """(id, ``n_words``, ``n_removed``, ``kept``): each text without passages found elsewhere too.

    A word goes if any ``size`` consecutive words around it also start at another place, in
    the same document or any other.  Words are runs without ASCII white space, compared as
    they are; ``kept`` holds the others with one space between them.  Null and empty texts have
    no words, texts of fewer words than ``size`` stay whole.  Every row is a document of its
    own: of repeated rows all long enough passages go.  One text has to fit into a task.
    """
    # Ids may repeat or be null; rows equal in both keys are equal and have equal repeats.
    keyed = docs.select(F.xxhash64(text_col, id_col).alias("text_key"),
                        F.xxhash64(id_col, text_col).alias("row_key"),
                        F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    marks = _stored(repeated_windows(keyed, size).groupBy(*_KEY).agg(
        F.collect_set(F.struct("first", "windows")).alias("marks")),
        new_run_dir(docs.sparkSession, "repeated-marks"))
    schema = T.StructType([docs.schema[id_col], *(T.StructField(n, T.LongType()) for n in ("n_words", "n_removed")),
                           T.StructField("kept", T.StringType())])
    return (keyed.join(marks, _KEY, "left").select("id", "text", "marks")
            .mapInArrow(_cut(size, schema.names), schema))


def repeated_passage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document belong to passages found elsewhere, and what is left."""
    cut = cut_repeated_passages(read_corpus(spark, data_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
