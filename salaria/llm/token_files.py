"""Token ids on disk: one compressed frame per document, one dictionary for all.

Short documents compress badly alone, because each frame starts from nothing.  A
zstandard dictionary trained on serialized id arrays gives every frame a common
start, so documents can be compressed separately and read one at a time.

A token table is a Parquet folder in ascending document order.  Each row is a
block of neighbouring documents:

* ``shard``, ``block``: place of the block; shards and blocks ascend
* ``block_start``: ids of all earlier blocks of the shard
* ``doc_ids``, ``lengths``: the documents and how many ids each has
* ``offsets``: where each document's frame starts in ``frames``, plus the end
* ``frames``: the compressed documents, back to back
* ``dictionary_sha256``, ``id_bytes``: what is needed to decompress them

The dictionary itself lies beside the blocks in ``dictionary``.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salaria.llm.corpus import read_corpus
from salaria.session import new_run_dir

END_ID = 1
BLOCK_DOCS = 256
BLOCK_IDS = 4_000_000
DICTIONARY_BYTES = 64 * 1024
#: The dictionary is trained on about this many documents, spread over the corpus.
DICTIONARY_DOCS = 1000
SAMPLE_BYTES = 16 * 1024
LEVEL = 3
CACHED_WORDS = 1_000_000
#: Texts are encoded together up to about this many characters.
ENCODED_CHARS = 4_000_000

_BLOCKS = ("shard int, block long, block_start long, doc_ids array<long>, lengths array<long>, "
           "offsets array<long>, frames binary, dictionary_sha256 string, id_bytes int")


#: Words of ASCII characters and Latin-1 letters, and what the tokenizer takes as one
#: word in them once they are in lower case.
_PLAIN = re.compile("[\x00-\x7f\u00c0-\u00ff]*")
_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]"
                     "|[^\x20\x09-\x0da-z0-9\u00df-\u00f6\u00f8-\u00ff]+")
_PROBE = ("Ab", "they'll", "x-12,", "<|endoftext|>", "\u00e9t\u00e9.", "(3.5%)", "'S", "end.")


class WordCachingEncoder:
    """Ids of whole texts, encoding each distinct word once.

    Tokenizers that lower-case, drop white space and never join words give a text the
    ids of its space-separated words in turn.  Ids of words seen before come from a
    cache that is emptied when full; a new word in Latin letters is put together from its letter
    runs, digits and marks, and only those not seen before go to the library.
    A tokenizer that works otherwise encodes whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, added)) or "(?!)")
        self.known: dict[str, bytes] = {"": b""}
        self._learn(list(_PROBE))
        self.by_word = (self._library(["  ".join(_PROBE) + "\n"])
                        == [b"".join(self.known[w] for w in _PROBE)])

    def _library(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, self.dtype).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _pieces(self, word: str) -> list[str]:
        if not _PLAIN.fullmatch(word) or self.special.search(word):
            return [word]
        return _PIECES.findall(word.lower())

    def _learn(self, words: list[str]) -> None:
        """Add words to the cache."""
        pieces = [self._pieces(w) for w in words]
        fresh = [p for p in set(chain.from_iterable(pieces)) if p not in self.known]
        for start in range(0, len(fresh), 10_000):
            part = fresh[start:start + 10_000]
            self.known.update(zip(part, self._library(part), strict=True))
        known = self.known
        known.update((w, b"".join([known[p] for p in own]))
                     for w, own in zip(words, pieces, strict=True))

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        start = size = 0
        for i, text in enumerate(texts, 1):
            size += len(text)
            if size >= ENCODED_CHARS or i == len(texts):
                if self.by_word:
                    yield from self._encode_together(texts[start:i])
                else:
                    yield from (np.frombuffer(ids, self.dtype)
                                for ids in self._library(texts[start:i]))
                start, size = i, 0

    def _encode_together(self, texts: list[str]) -> list[np.ndarray]:
        split = pc.split_pattern(pc.replace_substring(
            pa.array(texts, pa.large_string()), "\n", " "), " ")
        coded = split.flatten().dictionary_encode()
        words, codes = coded.dictionary.to_pylist(), coded.indices.to_numpy()
        new = [w for w in words if w not in self.known]
        if len(self.known) + len(new) > CACHED_WORDS:
            self.known, new = {"": b""}, [w for w in words if w]
        self._learn(new)
        ids = [self.known[w] for w in words]
        table = np.frombuffer(b"".join(ids), self.dtype)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // self.dtype.itemsize
        # The ids of word k of the texts are table[first[k]:first[k] + n[k]].
        n, first = sizes[codes], (np.cumsum(sizes) - sizes)[codes]
        ends = np.concatenate([[0], np.cumsum(n)])
        flat = table[np.repeat(first - ends[:-1], n) + np.arange(ends[-1])]
        return np.split(flat, ends[split.offsets.to_numpy()[1:-1]])


@lru_cache(maxsize=2)
def _encoder(path: str) -> WordCachingEncoder:
    return WordCachingEncoder(path)


def _id_arrays(path: str):
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([a.tobytes() for a in _encoder(path).encode(texts.fillna("").tolist())],
                         dtype=object)
    return encode


def train_dictionary(docs: DataFrame, tokenizer_path: str, id_col: str, text_col: str) -> bytes:
    """A dictionary from about ``DICTIONARY_DOCS`` documents; empty if there is too little to learn.

    Of a long document it sees ``SAMPLE_BYTES`` of ids, from a place given by its id.
    """
    every = max(1, docs.count() // DICTIONARY_DOCS)
    sample = (docs.where(F.pmod(F.xxhash64(id_col), F.lit(every)) == 0).limit(2 * DICTIONARY_DOCS)
              .select(F.substring(_id_arrays(tokenizer_path)(F.col(text_col)), 1, 16_384)
                      .alias("ids")).where(F.length("ids") > 0))
    arrays = [bytes(r["ids"]) for r in sample.toLocalIterator()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, arrays).as_bytes()
    except zstandard.ZstdError:
        return b""


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)


def _pack(tokenizer_path: str, dictionary: bytes, end_id: int | None):
    digest = hashlib.sha256(dictionary).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, compressor = _encoder(tokenizer_path), _compressor(dictionary)
        shard, block, before, held = TaskContext.get().partitionId(), 0, 0, 0
        end = np.array([] if end_id is None else [end_id], encoder.dtype)
        ids: list[int | None] = []
        lengths: list[int] = []
        frames: list[bytes] = []

        def flush() -> pa.RecordBatch:
            nonlocal block, before, held
            row = {"shard": shard, "block": block, "block_start": before, "doc_ids": ids[:],
                   "lengths": lengths[:], "frames": b"".join(frames),
                   "offsets": np.cumsum([0, *map(len, frames)]).tolist(),
                   "dictionary_sha256": digest, "id_bytes": encoder.dtype.itemsize}
            block, before, held = block + 1, before + held, 0
            for part in (ids, lengths, frames):
                part.clear()
            return pa.RecordBatch.from_pylist([row], schema=_BLOCK_ARROW)

        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for doc, own in zip(batch.column(0).to_pylist(), encoder.encode(texts), strict=True):
                own = np.concatenate([own, end])
                ids.append(doc)
                lengths.append(len(own))
                held += len(own)
                frames.append(compressor.compress(own.tobytes()))
                if len(ids) >= BLOCK_DOCS or held >= BLOCK_IDS:
                    yield flush()
        if ids:
            yield flush()
    return run


_BLOCK_ARROW = pa.schema([
    ("shard", pa.int32()), ("block", pa.int64()), ("block_start", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("offsets", pa.list_(pa.int64())), ("frames", pa.binary()),
    ("dictionary_sha256", pa.string()), ("id_bytes", pa.int32())])


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, id_col: str = "doc_id",
                 text_col: str = "text", end_id: int | None = END_ID) -> None:
    """Encode every whole text and write a token table to the new folder ``path``.

    A null text is an empty one; ``end_id``, if given, closes each document.  Rows
    sharing an id all stay, ordered by their text; null ids come first.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer_path, id_col, text_col)
    spark.createDataFrame([(dictionary,)], "dictionary binary").write.parquet(f"{path}/dictionary")
    shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The second key only spreads and orders rows that share an id.
    tie = F.xxhash64(text_col)
    (docs.select(F.col(id_col).cast("long"), F.col(text_col), tie.alias("__tie"))
     .repartitionByRange(shards, F.col(id_col).asc(), F.col("__tie").asc())
     .sortWithinPartitions(F.col(id_col).asc(), F.col("__tie").asc())
     .select(id_col, text_col)
     .mapInArrow(_pack(tokenizer_path, dictionary, end_id), _BLOCKS)
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def _unpack(dictionary: bytes):
    digest = hashlib.sha256(dictionary).hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        reader = zstandard.ZstdDecompressor(dict_data=shared)
        for batch in batches:
            for row in (batch.slice(i, 1).to_pylist()[0] for i in range(batch.num_rows)):
                if row["dictionary_sha256"] != digest:
                    raise ValueError(f"shard {row['shard']} was written with another dictionary")
                frames, at = memoryview(row["frames"]), row["offsets"]
                arrays = [np.frombuffer(reader.decompress(frames[a:b]), f"<u{row['id_bytes']}")
                          .astype("<u4").tobytes() for a, b in zip(at, at[1:], strict=False)]
                starts = row["block_start"] + np.cumsum([0, *row["lengths"]])[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["shard"]] * len(arrays), pa.int32()),
                     pa.array(row["doc_ids"], pa.int64()), pa.array(starts, pa.int64()),
                     pa.array(arrays, pa.binary()),
                     pa.array([zlib.crc32(a) for a in arrays], pa.int64())],
                    ["shard", "doc_id", "start_in_shard", "ids", "ids_crc32"])
    return run


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a token table: ``doc_id``, ``start``, ``n_tokens``, ``ids``, ``ids_crc32``.

    ``start`` counts the ids of all documents before; ``ids`` holds little-endian
    unsigned 32-bit integers.  With ``doc_ids``, only blocks holding one of them are
    decompressed.
    """
    dictionary = bytes(spark.read.parquet(f"{path}/dictionary").first()["dictionary"])
    blocks = spark.read.schema(_BLOCKS).parquet(f"{path}/blocks")
    # One row per shard, so the window below stays small at any corpus size.
    sizes = blocks.select("shard", (F.col("block_start") + F.aggregate(
        "lengths", F.lit(0).cast("long"), lambda total, n: total + n)).alias("end"))
    before = (Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = sizes.groupBy("shard").agg(F.max("end").alias("size")).select(
        "shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shard_start"))
    if doc_ids is not None:
        wanted = F.array(*[F.lit(i).cast("long") for i in doc_ids])
        blocks = blocks.where(F.arrays_overlap("doc_ids", wanted))
    docs = blocks.mapInArrow(_unpack(dictionary), "shard int, doc_id long, start_in_shard long, "
                                                  "ids binary, ids_crc32 long")
    if doc_ids is not None:
        docs = docs.where(F.col("doc_id").isin(doc_ids))
    return docs.join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("shard_start") + F.col("start_in_shard")).alias("start"),
        (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", "ids_crc32")


def token_file_job(spark: SparkSession, data_dir: str,
                   tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as a token table, read it back, and report each document's place."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out = new_run_dir(spark, "token-files")
    write_tokens(read_corpus(spark, data_dir), path, out)
    return read_tokens(spark, out).drop("ids")
