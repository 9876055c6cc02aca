"""A toxicity score that does not react to which group a sentence mentions.

Labelled texts often mention a group where they insult it, so a plain classifier
learns that the mention itself is toxic.  This one also sees every labelled text with
its identity terms swapped, and pays for each difference between the two scores.  What
is left to learn from is the insult.

The model is a logistic regression over which words and word beginnings a text holds;
beginnings carry over to inflected and compound forms.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salaria.llm.corpus import read_corpus

#: Labelled rows the model is fitted on at most, chosen by a hash of their id.
TRAINING_ROWS = 20_000
#: Share of documents never used for fitting: one in this many, by a checksum of their id.
HELD_OUT_ONE_IN = 5
PREFIXES = (4, 5)
#: A feature must tell the classes apart by this many standard errors.
LEAST_EVIDENCE = 2.5
SWAP_PENALTY = 5.0
DECAY = 1e-4
STEPS = 400

#: Groups of identity terms; a term is swapped for the next one of its group.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("black", "white", "asian", "latino", "arab"),
    ("african", "european", "american", "mexican", "chinese", "indian"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "deaf", "blind", "elderly", "young"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"),
    ("frauen", "männer"), ("muslime", "christen", "juden"),
)
_SWAP = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS
         for i, term in enumerate(group)}
_WORD = re.compile(r"[^\W\d_]+")


def features(words: set[str]) -> set[str]:
    """Words and word beginnings; beginnings end in ``*``."""
    out = set(words)
    for n in PREFIXES:
        out.update([w[:n] + "*" for w in words if len(w) >= n])
    return out


def words_in(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


@dataclass
class ToxicityModel:
    """Weights by word and by word beginning, and the score of a text with none of them."""

    weights: dict[str, float]
    bias: float

    def __post_init__(self):
        self.words = {f: w for f, w in self.weights.items() if f[-1] != "*"}
        self.starts = [(n, {f[:-1]: w for f, w in self.weights.items()
                            if f[-1] == "*" and len(f) == n + 1}) for n in PREFIXES]

    def score(self, text: str | None) -> float:
        words = words_in(text)
        total = self.bias + sum(map(self.words.get, words & self.words.keys()))
        for n, known in self.starts:
            total += sum(map(known.get, {w[:n] for w in words} & known.keys()))
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % HELD_OUT_ONE_IN == 0


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many toxic and clean texts of each batch hold each feature."""
    for batch in batches:
        seen = (Counter(), Counter())
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
            seen[toxic].update(features(words_in(text.as_py())))
        names = list(seen[0].keys() | seen[1].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string()), pa.array([seen[1][n] for n in names], pa.int64()),
             pa.array([seen[0][n] for n in names], pa.int64())], ["feature", "toxic", "clean"])


def _rows(vocabulary: dict[str, int]):
    """Feature numbers of each text as written and with its identity terms swapped."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, swapped = [], []
            for text in batch.column(0):
                words = words_in(text.as_py())
                for held, seen in ((own, words), (swapped, {_SWAP.get(w, w) for w in words})):
                    held.append(sorted(vocabulary[f] for f in features(seen) & vocabulary.keys()))
            kind = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(1), pa.array(own, kind), pa.array(swapped, kind)],
                ["toxic", "own", "swapped"])
    return run


class _Presence:
    """A 0/1 matrix given by the columns set in each row."""

    def __init__(self, rows: list[list[int]], width: int):
        self.columns = np.fromiter((c for r in rows for c in r), np.int64)
        self.of_row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.shape = (len(rows), width)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.of_row, weights[self.columns], self.shape[0])

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, values[self.of_row], self.shape[1])


def fit_weights(rows: list[list[int]], swapped: list[list[int]], toxic: np.ndarray,
                width: int) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise log loss plus the squared change of the score under swaps."""
    own, other = _Presence(rows, width), _Presence(swapped, width)
    changed = max(1, sum(a != b for a, b in zip(rows, swapped, strict=True)))
    point = np.zeros(width + 1)
    point[-1] = np.log((toxic.sum() + 0.5) / (len(toxic) - toxic.sum() + 0.5))
    mean, spread = np.zeros(width + 1), np.zeros(width + 1)
    for step in range(1, STEPS + 1):
        scores = own.times(point[:-1])
        error = (1 / (1 + np.exp(-np.clip(scores + point[-1], -500, 500))) - toxic) / len(toxic)
        change = 2 * SWAP_PENALTY * (scores - other.times(point[:-1])) / changed
        slope = np.append(own.transposed_times(error + change) - other.transposed_times(change)
                          + DECAY * point[:-1], error.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        point -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-9)
    return point[:-1], float(point[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic",
                   max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit on at most ``max_rows`` labelled documents that are not held out.

    Rows without an id or label are not used.  With no usable row, or only one class, the
    model knows no feature and every text gets the same score.
    """
    chosen = (labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)
                           & ~held_out(F.col(id_col)))
              .select(id_col, F.col(label_col).cast("int").alias("__toxic"))
              .orderBy(F.xxhash64(id_col), id_col).limit(max_rows))
    # The sample has at most ``max_rows`` rows, so texts need not move to meet it.
    sample = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(
        text_col, "__toxic")
    totals = {r[0]: r[1] for r in chosen.groupBy("__toxic").count().collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    rate = F.log((F.col("t") + 0.5) / (toxic + 1)) - F.log((F.col("c") + 0.5) / (clean + 1))
    error = F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5))
    telling = (sample.mapInArrow(_counts, "feature string, toxic long, clean long")
               .groupBy("feature").agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c"))
               .where((F.col("t") >= 3) & (rate / error >= LEAST_EVIDENCE)))
    vocabulary = {r["feature"]: i for i, r in enumerate(telling.select("feature")
                                                        .orderBy("feature").collect())}
    rows = (sample.mapInArrow(_rows(vocabulary), "toxic int, own array<long>, swapped array<long>")
            .toPandas())
    # One neutral sentence per identity term, clean by construction, joins the labelled ones.
    mentions = [[sorted(vocabulary[f] for f in features({w}) & vocabulary.keys())
                 for w in pair] for pair in _SWAP.items()]
    weights, bias = fit_weights(
        [list(r) for r in rows["own"]] + [a for a, _ in mentions],
        [list(r) for r in rows["swapped"]] + [b for _, b in mentions],
        np.append(rows["toxic"].to_numpy(float), np.zeros(len(mentions))), len(vocabulary))
    return ToxicityModel(dict(zip(vocabulary, weights.tolist(), strict=True)), bias)


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score from 0 to 1 of each whole text; null and empty texts get that of no words."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(model.score, na_action=None).astype(float)
    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, "double")(text)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out ones."""
    docs = read_corpus(spark, data_dir)
    model = train_toxicity(docs, read_corpus(spark, data_dir, "labels"))
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"),
        toxicity_score(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
