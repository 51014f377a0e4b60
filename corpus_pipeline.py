"""Prepares a document corpus for training, in stages that each write what they keep.

``run(spark, folder)`` applies the stages to the folder's documents and returns
the last one's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm.bpe import encode_documents
from sensorlake.llm.common import load, stored
from sensorlake.llm.decontaminate import without_benchmark_items
from sensorlake.llm.language_id import keep_known_languages
from sensorlake.llm.line_dedup import drop_repeated_lines
from sensorlake.llm.ngram_join import keep_one_of_each
from sensorlake.llm.queries import tokenizer_file


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language."""
    return keep_known_languages(docs)


def no_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier one.

    Documents that would lose over half of their text stay whole: near copies of
    whole documents are left to the next stage, which compares whole texts.
    """
    return drop_repeated_lines(docs, most=0.5)


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_of_each(docs)


def no_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_benchmark_items(docs, load(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with checksums of the ids and of the text decoded from them."""
    return encode_documents(docs, tokenizer_file("word_bpe_49k.json"), ids=True)


STAGES = [("languages", known_languages), ("repeated lines", no_repeated_lines), ("near copies", no_near_copies),
          ("benchmarks", no_benchmarks), ("tokens", encoded)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
