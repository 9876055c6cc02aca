"""From raw documents to training pieces.

Toxic documents go, one document of each group of near-copies stays, documents that
leak benchmark items go, credentials are masked, and what is left is cut into
sampled pieces.  Each stage's result is written before the next one starts, so a failed
run can be taken up from the last finished stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salaria.llm import contamination, credentials, near_duplicates, segmentation, toxicity
from salaria.llm.corpus import read_corpus
from salaria.session import new_run_dir

TOXIC_FROM = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the model trained on the labelled ones does not call toxic."""
    model = toxicity.train_toxicity(docs, read_corpus(spark, data_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-copies.

    Rows sharing an id are one document and stay or go together; rows without an id stay.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    return docs.join(groups.where("not kept").select(F.col("id").alias("doc_id")).distinct(),
                     "doc_id", "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that do not consist to a notable part of benchmark passages."""
    found = contamination.find_leaks(docs, read_corpus(spark, data_dir, "benchmark"))
    hit = contamination.words_hit(F.col("hits"))
    return found.where(~contamination.is_contaminated(hit, F.col("n_words"))).select(*docs.columns)


def mask_credentials(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, each credential replaced by its kind."""
    scanner = credentials.learn_formats(docs)
    masked = docs.withColumn("text", credentials.masked_text(scanner, F.col("text")))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def cut_into_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sampled segmentations of every document as piece ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return segmentation.sampled_segmentations(docs, model)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", mask_credentials),
    ("segmentation", cut_into_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    out = new_run_dir(spark, "corpus-pipeline")
    docs = read_corpus(spark, data_dir)
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
