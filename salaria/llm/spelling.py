"""Spelling variants: words one edit apart, found by walking a shared trie as a table.

The trie of all words is a table of edges.  A node is a stretch of letters after which words
part or end, so an edge may carry many letters and long words cost few steps.  Every word
starts on its own path with no edit made, makes one where another word branches off, and then
follows the edges that match its remaining letters, one join for each level.  A walk that
ends together with a word has found a neighbour.

Two words one edit apart share at least half of their letters from the front or from the
back.  Words are therefore also entered reversed, and edits are only made in the second half
of a path, where few words are left on a node.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salaria.session import new_run_dir

MIN_LETTERS = 6
MIN_COUNT = 5
#: A word's form is a neighbour this many times as frequent.
FORM_RATIO = 5

#: Latin-1 letters from A to ÿ, A-Z in lower case; a blank for everything else.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32
                 for c in range(256))
_PRIME, _BASE = (1 << 61) - 1, 1_000_003
_STEP = pa.schema([("key", pa.binary()), ("side", pa.int32()), ("at", pa.int32()),
                   ("node", pa.int64()), ("letter", pa.int32())])


def letter_runs(text: str) -> bytes:
    """A text in Latin-1 with a blank for each code point that is no letter, A-Z as a-z."""
    return text.encode("latin-1", "replace").translate(_LETTERS)


def word_counts(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS,
                min_count: int = MIN_COUNT) -> DataFrame:
    """(``word``, ``n``): runs of letters in all whole texts, A-Z counted as a-z."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for text in batch.column(0):
                counts.update(letter_runs(text.as_py() or "").split())
            found = [(w.decode("latin-1"), n) for w, n in counts.items() if len(w) >= min_letters]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in found], pa.string()), pa.array([n for _, n in found], pa.int64())],
                ["word", "n"])

    return (docs.select(text_col).mapInArrow(run, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def _path(word: str) -> Iterator[tuple[int, int, int]]:
    """(position, node, next letter or 0 at the end) along the later half of a word."""
    node, first = 1, (len(word) - 1) // 2
    for at, letter in enumerate([*map(ord, word), 0]):
        if at >= first:
            yield at, node, letter
        node = (node * _BASE + letter) % _PRIME


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The paths of all words; a reversed word's nodes are negative."""
    for batch in batches:
        for start in range(0, len(batch), 1000):
            rows = []
            for key, word in zip(*(c.slice(start, 1000).to_pylist() for c in batch.columns), strict=True):
                rows += [(key, 0, *step) for step in _path(word)]
                rows += [(key, 1, at, -node, letter) for at, node, letter in _path(word[::-1])]
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), _STEP.types, strict=True)],
                _STEP.names)


def _part(text: str | Column, start: Column, length: Column | None = None) -> Column:
    """Letters from a position counted from 0."""
    return F.substring(text, start + 1, F.lit(1) if length is None else length)


def _trie(words: DataFrame, run: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Edges, the nodes on each word's own path, and the nodes where words end."""
    spark = words.sparkSession
    keyed = words.withColumn("key", F.unhex(F.md5("word")))
    keyed.select("key", "word").mapInArrow(
        _steps, "key binary, side int, at int, node long, letter int").write.parquet(f"{run}/steps")
    steps = spark.read.parquet(f"{run}/steps")
    parting = (steps.groupBy("node").agg(F.min("letter").alias("low"), F.max("letter").alias("high"))
               .where("low = 0 or low != high").select("node"))
    stops = (steps.join(parting, "node").groupBy("key", "side")
             .agg(F.array_sort(F.collect_list(F.struct("at", "node"))).alias("stops")))
    (stops.join(keyed, "key").withColumn(
        "text", F.when(F.col("side") == 1, F.reverse("word")).otherwise(F.col("word")))
     .select("side", "word", "text", "n", "stops").write.parquet(f"{run}/paths"))
    paths = spark.read.parquet(f"{run}/paths")

    links = paths.select("text", F.explode(F.arrays_zip(
        F.expr("slice(stops, 1, size(stops) - 1)").alias("a"),
        F.expr("slice(stops, 2, size(stops) - 1)").alias("b"))).alias("link"))
    start, end = F.col("link.a.at"), F.col("link.b.at")
    links.select(F.col("link.a.node").alias("node"), _part("text", start).alias("head"),
                 _part("text", start, end - start).alias("label"),
                 F.col("link.b.node").alias("child")).distinct().write.parquet(f"{run}/edges")
    # Of n letters, n - 1 at least are shared from the two ends together.
    half = F.floor((F.char_length("text") + 1 - F.col("side")) / 2)
    own = paths.select("word", "text", half.alias("half"), F.explode("stops").alias("stop")).where(
        "stop.at >= half").select("word", "text", F.col("stop.at").alias("at"), F.col("stop.node").alias("node"))
    ends = paths.select(F.element_at("stops", -1)["node"].alias("node"),
                        F.col("word").alias("near"), F.col("n").alias("near_n"))
    return spark.read.parquet(f"{run}/edges"), own, ends


def near_words(words: DataFrame) -> DataFrame:
    """(``word``, ``near``, ``near_n``): all ordered pairs of words exactly one edit apart.

    ``words`` holds distinct ``word`` with ``n``, stored or cheap to compute; an edit inserts,
    deletes or replaces one code point.
    """
    spark, run = words.sparkSession, new_run_dir(words.sparkSession, "spelling")
    edges, own, ends = _trie(words, run)
    at, size, label = F.col("at"), F.char_length("text"), F.col("label")
    length, rest = F.char_length("label"), F.expr("substring(label, 2)")

    # One edit where another word branches off: a letter less, another letter, a letter more.
    less = own.where((at < size) & (_part("text", at) != _part("text", at + 1))).withColumn("at", at + 1)
    other = own.join(edges, "node").where(F.col("head") != _part("text", at)).withColumn(
        "at", F.explode(F.array(
            F.when((at < size) & (_part("text", at + 1, length - 1) == rest), at + length),
            F.when(_part("text", at, length - 1) == rest, at + length - 1))))
    other = other.where("at is not null").withColumn("node", F.col("child"))
    state = ["word", "text", "at", "node"]
    less.select(state).unionByName(other.select(state)).write.parquet(f"{run}/walks/level=0")

    level, walks = 0, spark.read.parquet(f"{run}/walks/level=0")
    while not walks.where(at < size).isEmpty():
        level += 1
        moved = (walks.where(at < size).withColumn("head", _part("text", at)).join(edges, ["node", "head"])
                 .where(_part("text", at, length) == label)
                 .select("word", "text", (at + length).alias("at"), F.col("child").alias("node")))
        moved.write.parquet(f"{run}/walks/level={level}")
        walks = spark.read.schema(walks.schema).parquet(f"{run}/walks/level={level}")

    ended = spark.read.parquet(f"{run}/walks").where(at == size).join(ends, "node")
    # Nodes are known by hashes; the words themselves have the last say.
    return (ended.where(F.levenshtein("word", "near", 1) == 1)
            .select("word", "near", "near_n").distinct())


def _follow(links: DataFrame) -> DataFrame:
    """(``word``, ``root``): the end of the chain of forms that starts at each word.

    Each round doubles how far a link reaches.  Frequencies grow along a chain, so it ends.
    """
    links = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = links.join(ahead, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).checkpoint()
        links = further.select("word", "root")
        if further.where("moved").isEmpty():
            return links


def spelling_variants(docs: DataFrame, text_col: str = "text", min_letters: int = MIN_LETTERS,
                      min_count: int = MIN_COUNT, form_ratio: int = FORM_RATIO) -> DataFrame:
    """Each frequent word of a corpus with the more frequent spelling that it is a variant of.

    One row per word of at least ``min_letters`` and ``min_count`` occurrences: its count ``n``,
    the number of words one edit away ``n_near``, the most frequent of them as ``form`` with
    its ``form_n`` if it is at least ``form_ratio`` times as frequent (ties: first in code-point
    order; null if none), and ``root``, the last word when forms are followed from word to word.
    Null and empty texts have no words; every row counts, repeated ones too.
    """
    spark, run = docs.sparkSession, new_run_dir(docs.sparkSession, "spelling-counts")
    word_counts(docs, text_col, min_letters, min_count).write.parquet(f"{run}/words")
    words = spark.read.parquet(f"{run}/words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))
    is_form = F.col("form_n") >= form_ratio * F.col("n")
    found = found.withColumns({"form": F.when(is_form, F.col("form")),
                               "form_n": F.when(is_form, F.col("form_n"))}).checkpoint()
    roots = _follow(found.where("form is not null"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
