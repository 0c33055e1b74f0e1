"""From raw documents to packed training sequences, one written table for each stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.line_dedup import drop_repeated_lines
from riverbed.llm.packing import pack_documents
from riverbed.llm.quality_rules import keep_good_documents
from riverbed.llm.secrets import mask_secrets
from riverbed.llm.similar_sets import keep_one_of_each_group
from riverbed.session import scratch_path
from riverbed.sources.tables import read_table


def _measured(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, if it has that column, as the length of the text that is left."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return keep_good_documents(docs)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that they share with others."""
    return _measured(drop_repeated_lines(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of similar ones."""
    return keep_one_of_each_group(docs)


def secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with secrets masked."""
    return _measured(mask_secrets(docs))


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("secrets", secrets),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written to the shared folder and read by the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, "corpus", name.replace(" ", "_"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
