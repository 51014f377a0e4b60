"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm.bpe import encode_documents
from sensorlake.llm.collocations import collocations
from sensorlake.llm.common import load
from sensorlake.llm.decontaminate import find_benchmark_items
from sensorlake.llm.embedding_dedup import link_embeddings
from sensorlake.llm.language_id import hold_out_languages
from sensorlake.llm.licenses import scan_licenses
from sensorlake.llm.line_dedup import count_repeated_lines
from sensorlake.llm.ngram_join import link_documents
from sensorlake.llm.packing import pack_documents
from sensorlake.llm.substring_dedup import remove_repeats
from sensorlake.llm.token_counts import count_tokens
from sensorlake.llm.token_files import write_and_read_tokens
from sensorlake.llm.variants import spelling_variants


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers, names or units."""
    return find_benchmark_items(load(spark, folder, "documents"), load(spark, folder, "benchmark"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as one stream of byte-level token ids in compressed blocks, described as read back."""
    return write_and_read_tokens(load(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in documents."""
    return scan_licenses(load(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share most of their five-word shingles."""
    return link_documents(load(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of embeddings with a cosine of 0.9 or more."""
    return link_embeddings(load(spark, folder, "embeddings"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 200 bytes that occur elsewhere."""
    return remove_repeats(load(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram tokens of each document."""
    return count_tokens(load(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of each document that repeat an earlier line of the corpus."""
    return count_repeated_lines(load(spark, folder, "documents"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, with a quarter of them held out from training."""
    return hold_out_languages(load(spark, folder, "documents"))


def word_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Ids and decoded text of each document under the word-end vocabulary."""
    return encode_documents(load(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The firmest phrases of each language."""
    return collocations(load(spark, folder, "documents"))


def variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the corpus, each with the more frequent word that it is a spelling variant of."""
    return spelling_variants(load(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' places in training sequences of 4,096 tokens."""
    return pack_documents(load(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
