"""Token counts from a digest cache.

Counting tokens is the slow part, and corpora are full of copies and of texts
counted in earlier runs.  So each text is reduced to a digest, digests are joined
with the counts stored for this tokenizer version, only one row of each unknown
digest is encoded, and its count is appended to the cache for the next run.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salaria.llm.corpus import read_corpus
from salaria.session import new_run_dir

CONTEXT_TOKENS = 4096
_DIGEST, _TEXT, _ROW, _COUNT = "__digest", "__text", "__row", "__count"
_CACHE_SCHEMA = f"{_DIGEST} binary, tokenizer string, {_COUNT} long"


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file; counts made with another file never match it."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


@lru_cache(maxsize=2)
def _counter(path: str):
    """A function from a list of texts to their token counts, loaded once per worker."""
    if path.endswith(".json"):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda texts: [len(e.ids) for e in
                              tokenizer.encode_batch(texts, add_special_tokens=False)]
    from sentencepiece import SentencePieceProcessor

    pieces = SentencePieceProcessor(model_file=path)
    return lambda texts: [len(ids) for ids in
                          pieces.encode(texts, add_bos=False, add_eos=False, num_threads=1)]


def _encode(path: str, version: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        count = _counter(path)
        for batch in batches:
            # A few hundred texts at a time, so that the ids of a batch never pile up.
            texts, counts = batch.column(1), []
            for start in range(0, len(texts), 256):
                counts += count(texts.slice(start, 256).to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([version] * len(counts), pa.string()),
                 pa.array(counts, pa.int64())], [_DIGEST, "tokenizer", _COUNT])
    return run


def _stored(spark: SparkSession, cache_path: str, version: str) -> DataFrame:
    """Counts of one tokenizer version, one row per digest; none if nothing is stored yet."""
    path = spark._jvm.org.apache.hadoop.fs.Path(cache_path)
    if path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        rows = spark.read.schema(_CACHE_SCHEMA).parquet(cache_path)
    else:
        rows = spark.createDataFrame([], _CACHE_SCHEMA)
    return (rows.where(F.col("tokenizer") == version)
            .groupBy(_DIGEST).agg(F.max(_COUNT).alias(_COUNT)))


def count_tokens(docs: DataFrame, tokenizer_path: str, cache_path: str,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes`` and ``n_tokens`` of each whole text.

    ``tokenizer_path`` must be readable on every executor; ``cache_path`` is a
    Parquet table in shared storage, created on first use and appended to.  The
    content is normalised only where no tokenizer can tell the difference: a null
    text counts as an empty one.  Rows may repeat, and ids may repeat or be null;
    every row comes back with its count.  Columns of ``docs`` named like the
    results are replaced; names starting with two underscores are reserved.
    """
    spark = docs.sparkSession
    version = tokenizer_version(tokenizer_path)
    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.unhex(F.sha2(text, 256))

    # One row stands for all copies: only ids and digests are aggregated, and texts
    # move once, keyed by digest and id, so a text with many copies is spread out.
    keyed = docs.select(digest.alias(_DIGEST), F.col(id_col).alias(_ROW),
                        text.alias(_TEXT))
    misses = (keyed.groupBy(_DIGEST).agg(F.min(_ROW).alias(_ROW))
              .join(_stored(spark, cache_path, version), _DIGEST, "left_anti"))
    chosen = keyed.alias("k").join(
        misses.alias("m"), (F.col(f"k.{_DIGEST}") == F.col(f"m.{_DIGEST}"))
        & F.col(f"k.{_ROW}").eqNullSafe(F.col(f"m.{_ROW}")), "left_semi")
    (chosen.select(_DIGEST, _TEXT).mapInArrow(_encode(tokenizer_path, version), _CACHE_SCHEMA)
     .write.mode("append").parquet(cache_path))

    return (docs.withColumns({_DIGEST: digest, "n_bytes": F.octet_length(text).cast("long")})
            .join(_stored(spark, cache_path, version), _DIGEST, "left")
            .withColumn("n_tokens", F.col(_COUNT)).drop(_DIGEST, _COUNT))


def token_count_job(spark: SparkSession, data_dir: str,
                    tokenizer_path: str | None = None) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it overflows the context."""
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    counted = count_tokens(docs, path, new_run_dir(spark, "token-counts"))
    return counted.select("doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
