"""Corpus pipeline: from raw documents to a deduplicated, mixed and encoded training set.

Each stage takes ``(spark, docs, root)`` and returns a DataFrame, which is
written to the shared work folder and read again as the next stage's input.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mallscope.llm.common import work_dir
from mallscope.llm.line_dedup import dedup_lines
from mallscope.llm.mixing import mix_sources
from mallscope.llm.quality_rules import judge_quality
from mallscope.llm.queries import table, tokenizer_file
from mallscope.llm.sentencepiece_codec import encode_texts
from mallscope.llm.simhash_dedup import drop_near_copies


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality rules keep; rows without an id go."""
    good = judge_quality(docs).where("kept").select(F.col("doc_id").alias("good"))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    return rows.join(good, F.col("row.doc_id") == F.col("good"), "left_semi").select("row.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that many sites share."""
    return dedup_lines(docs)


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents repeated to the target weights of their sources, in random order."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Subword ids of each document."""
    return encode_texts(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality_rules", keep_good),
    ("line_dedup", drop_boilerplate),
    ("simhash_near_dedup", drop_copies),
    ("source_mixing", mix),
    ("sentencepiece_encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``."""
    docs, folder = table(spark, root, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
