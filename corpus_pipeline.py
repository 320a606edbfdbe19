"""From raw documents to packed training sequences.

Poor documents go, one of each group of near copies stays, passages that
repeat across documents are cut out, personal values become pseudonyms, and
the rest is packed. Each stage's result is written before the next one reads
it, so a lost executor costs at most one stage.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelab.llm.near_copies import without_near_copies
from invoicelab.llm.packing import pack_documents
from invoicelab.llm.pseudonyms import with_pseudonyms
from invoicelab.llm.quality import has_enough_words, with_quality
from invoicelab.llm.repeated_passages import without_repeated_passages
from invoicelab.llm.tables import read_corpus_table
from invoicelab.session import shared_dir


def _with_length(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` brought up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = with_quality(docs, out_col="quality_rules_of_pipeline")
    return judged.where("quality_rules_of_pipeline.kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles are 80 % the same."""
    return without_near_copies(docs, percent=80)


def cut_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages of 200 bytes and more that occur elsewhere; those left too short go."""
    return _with_length(without_repeated_passages(docs).where(has_enough_words("text")))


def hide_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with pseudonyms for personal values."""
    return _with_length(with_pseudonyms(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in sequences of 1024."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_passages),
    ("pseudonyms", hide_private),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces.

    Stages are written to a new folder under the cluster's shared folder. A
    stage's files are removed once the next stage is written; the last ones
    hold the result.
    """
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs, before = read_corpus_table(spark, sf_dir, "documents"), None
    for number, (_, stage) in enumerate(STAGES):
        made = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(made)
        docs = spark.read.parquet(made)
        if before:
            path = spark._jvm.org.apache.hadoop.fs.Path(before)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
        before = made
    return docs
