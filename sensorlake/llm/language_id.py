"""Language identification with a blended-spectrum string kernel, Nyström landmarks and kernel ridge regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.llm.common import map_batches, row_slices, text_buffer, unused

UNKNOWN = "und"
BUCKETS = 1 << 13
ORDERS = (1, 2, 3, 4)
LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32


def presence(buffer: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which byte n-grams of 1 to 4 bytes each text holds, hashed into ``BUCKETS`` columns, as rows of length 1.

    ASCII letters count in lower case; digits and punctuation count as spaces.
    """
    rows = len(starts) - 1
    found = np.zeros(rows * BUCKETS, np.float32)
    known = LOWER[buffer]
    known[(known < 97) | ((known > 122) & (known < 128))] = 32
    row = np.repeat(np.arange(rows, dtype=np.int64) * BUCKETS, np.diff(starts))
    left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(buffer))
    gram = np.zeros(len(buffer), np.uint32)
    for n in ORDERS:
        gram = gram[:len(buffer) - n + 1] * np.uint32(0x9E3779B1) + known[n - 1:] + np.uint32(n)
        inside = left[:len(gram)] >= n
        bucket = (gram * np.uint32(0x85EBCA6B)) >> np.uint32(32 - BUCKETS.bit_length() + 1)
        found[(row[:len(gram)] + bucket)[inside]] = 1.0
    found = found.reshape(rows, BUCKETS)
    return found / np.maximum(np.sqrt(found.sum(1, keepdims=True)), 1.0)


@dataclass
class LanguageModel:
    """Landmark texts' n-grams, and for every language a weight for each landmark."""

    languages: list[str]
    landmarks: np.ndarray
    weights: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        return (features @ self.landmarks.T) @ self.weights


def fit_languages(documents: DataFrame, per_language: int = 250, landmarks: int = 200,
                  ridge: float = 1e-3) -> LanguageModel:
    """Learns from up to ``per_language`` different texts of every non-null ``lang``, chosen by a hash of text and language.

    The kernel of two texts is the share of n-grams that they have in common.
    ``landmarks`` of the texts span the space (Nyström); one-versus-rest ridge
    regression on it gives each language its weights.
    """
    labelled = documents.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text")
    share = F.lit(0.0)
    order = F.xxhash64("lang", "text")
    for row in labelled.groupBy("lang").agg(F.approx_count_distinct(order).alias("texts")).collect():
        share = F.when(F.col("lang") == row["lang"], min(1.0, (2.0 * per_language + 20) / row["texts"])).otherwise(share)
    near = labelled.where(F.pmod(order, F.lit(1 << 30)) < share * (1 << 30)).select("lang", "text", order.alias("o"))
    ranked = near.groupBy("lang").agg(F.slice(F.sort_array(F.collect_set(F.struct("o", "text"))), 1, per_language).alias("s"))
    sample = ranked.select("lang", F.explode("s.text").alias("text")).toPandas().sort_values(["lang", "text"])
    languages = sorted(sample["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((0, BUCKETS), np.float32), np.zeros((0, 0), np.float32))
    features = presence(*text_buffer(pa.array(sample["text"].tolist(), pa.string())))
    chosen = np.random.default_rng(7).permutation(len(features))[:landmarks]
    base = features[chosen]
    among, across = (base @ base.T).astype(float), (features @ base.T).astype(float)
    target = np.where(sample["lang"].to_numpy()[:, None] == np.array(languages), 1.0, 0.0)
    weights = np.linalg.solve(across.T @ across + ridge * len(features) * (among + 1e-6 * np.eye(len(base))),
                              across.T @ target)
    return LanguageModel(languages, base, weights.astype(np.float32))


def add_languages(documents: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (all, if not given) of every document, with ``lang_pred`` and ``score`` (0 to 1).

    Only the whole text decides. ``und`` with score 0 where it is null or has no
    letter, or where no language was learnt. Columns that already have one of the
    two names are replaced.
    """
    keep = [c for c in (documents.columns if keep is None else keep) if c not in ("lang_pred", "score")]
    # A text that is kept travels only once.
    text, letter = "text" if "text" in keep else unused(documents, "whole_text"), unused(documents, "has_letter")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in batches:
            buffer, starts = text_buffer(batch.column(text))
            for low, high in row_slices(starts, 1 << 20):
                for a in range(low, high, 256):
                    b = min(a + 256, high)
                    letters = np.asarray(batch.column(letter)[a:b].to_numpy(zero_copy_only=False), bool)
                    best, score = np.full(b - a, len(names) - 1), np.zeros(b - a)
                    if known.languages:
                        values = known.scores(presence(buffer[starts[a]:starts[b]], starts[a:b + 1] - starts[a]))
                        best = np.where(letters, values.argmax(1), best)
                        score = np.where(letters, np.clip(values.max(1), 0.0, 1.0), 0.0)
                    columns = [batch.column(c)[a:b] for c in keep]
                    yield pa.RecordBatch.from_arrays(
                        columns + [pa.array(names[best], pa.string()), pa.array(score, pa.float64())],
                        names=[*keep, "lang_pred", "score"])

    fields = [documents.schema[c] for c in keep]
    schema = T.StructType(fields).add("lang_pred", T.StringType()).add("score", T.DoubleType())
    read = [] if text in keep else [F.col("text").alias(text)]
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias(letter)
    return map_batches(documents.select(*keep, *read, has_letter), run, schema)


def fold(doc_id: Column, folds: int = 4) -> Column:
    """Fold of a document: the checksum of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def hold_out_languages(documents: DataFrame) -> DataFrame:
    """Predictions for all documents by a model that saw no document of fold 2; ``held_out`` marks that fold."""
    out = fold(F.col("doc_id")) == 2
    model = fit_languages(documents.where(~out))
    return add_languages(documents, model, ["doc_id"]).select("doc_id", out.alias("held_out"), "lang_pred", "score")


def keep_known_languages(documents: DataFrame) -> DataFrame:
    """Documents in which a labelled document's language is recognised; those without a letter go."""
    return add_languages(documents, fit_languages(documents)).where(F.col("lang_pred") != UNKNOWN).select(documents.columns)
