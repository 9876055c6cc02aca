"""Reading the corpus tables that the operators of this package work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_corpus(spark: SparkSession, data_dir: str, table: str = "documents") -> DataFrame:
    """One table of a data folder, with the columns of its own files."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")
