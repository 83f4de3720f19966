"""The corpus operators applied to the tables of a folder, with production parameters.

Each function takes ``(spark, root)``, where ``root`` holds ``documents``,
``pages`` and ``embeddings`` as Parquet.  Tokenizer files come from the folder
that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from mallscope.llm import (
    collocations,
    embedding_dedup,
    license_scan,
    line_dedup,
    mixing,
    packing,
    passage_dedup,
    quality_rules,
    sentencepiece_codec,
    simhash_dedup,
    token_files,
    url_filter,
)
from mallscope.llm.common import work_dir

#: Token that ends each document in token files and packed sequences.
END_OF_DOCUMENT = 2


def tokenizer_file(name: str) -> str:
    """Path of a vocabulary file in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What removing passages of earlier documents leaves of each document."""
    return passage_dedup.removal_digests(passage_dedup.remove_repeated_passages(table(spark, root, "documents")))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to keep by their URL."""
    return url_filter.filter_urls(table(spark, root, "pages"))


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Write all documents to token files, read them back and summarise each document's tokens."""
    docs, folder = table(spark, root, "documents"), work_dir(spark, "tokens")
    frames = token_files.write_tokens(docs, tokenizer_file("byte_bpe_50k.json"), folder, END_OF_DOCUMENT)
    return token_files.token_digests(token_files.read_tokens(frames))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights."""
    return mixing.mix_sources(table(spark, root, "documents"))


def licensed_documents(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and license texts in each document."""
    return license_scan.scan_licenses(table(spark, root, "documents"))


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Documents without the lines that many sites share."""
    return line_dedup.dedup_lines(table(spark, root, "documents"))


def judged_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the quality verdict of each document."""
    return quality_rules.judge_quality(table(spark, root, "documents"))


def linked_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate links and groups of embeddings."""
    return embedding_dedup.link_embeddings(table(spark, root, "embeddings"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of each document's subword ids and of the text they decode to."""
    return sentencepiece_codec.encoding_digests(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-copy group of each document."""
    return simhash_dedup.simhash_groups(table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document stands in training sequences of 1024 tokens."""
    pieces = packing.pack_documents(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return packing.piece_digests(pieces)


def frequent_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The most telling phrases of two to four words in each language."""
    return collocations.mine_collocations(table(spark, root, "documents"))
