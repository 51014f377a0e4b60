"""Finds phrases whose words occur together more often than apart.

Phrases are counted level by level: a phrase can only be frequent if its parts
are. The counts of frequent phrases are then read as streams in prefix order and
in suffix order, and merge joins walk both beside the candidates to give the
counts of their left and right parts, and of their extensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import map_batches, row_slices, stored, text_buffer

# Bytes of a text after lower-casing A to Z: line ends and .,;:!? end a piece, space and tab a word.
PIECE_END, WORD_END = 0x0A, 0x20
BYTES = np.arange(256, dtype=np.uint8)
BYTES[0x41:0x5B] += 0x20
BYTES[[0x0A, 0x0B, 0x0C, 0x0D, *b".,;:!?"]] = PIECE_END
BYTES[0x09] = WORD_END
PART_BYTES = 1 << 20
# Bits of the filters that hold frequent parts. A full filter only lets more through; counts stay exact.
FILTER_BITS = 26
FILTER_SEED = 42  # of Spark's own hash function
SALTS = 64
COUNTS = "lang string, phrase string, n bigint"


def tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of the texts, and for each whether the next one follows it in the same piece."""
    data, starts = text_buffer(texts)
    data = BYTES[data]
    inside = (data != PIECE_END) & (data != WORD_END)
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True  # a text's start ends the word before it
    first = np.flatnonzero(inside & (edge[:-1] | ~np.concatenate([[False], inside[:-1]])))
    last = np.flatnonzero(inside & (edge[1:] | ~np.concatenate([inside[1:], [False]]))) + 1
    offsets = np.concatenate([[0], np.cumsum(last - first)])
    words = pa.Array.from_buffers(pa.large_string(), len(first), [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])])
    edge[1:] |= data == PIECE_END
    ends = np.cumsum(edge, dtype=np.int32)
    follows = ends[first[1:]] == ends[first[:-1]] if len(first) else np.zeros(0, bool)
    return words.dictionary_encode(), np.append(follows, False)[:len(first)]


def held(phrases: pa.Array, bits: np.ndarray) -> np.ndarray:
    """Whether each phrase may be in a filter."""
    at = np.fromiter((xxhash.xxh64_intdigest(p, FILTER_SEED) for p in phrases.to_pylist()), np.uint64, len(phrases))
    at &= np.uint64((1 << FILTER_BITS) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def frequent_filter(counts: DataFrame) -> np.ndarray:
    """A filter of fixed size of the phrases in ``counts``."""
    place = F.xxhash64("phrase").bitwiseAND((1 << FILTER_BITS) - 1)
    rows = counts.groupBy(F.bitmap_bucket_number(place + 1).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place + 1)).alias("bits")).collect()
    bits = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for r in rows:
        part = np.frombuffer(r["bits"], np.uint8)
        bits[(r["part"] - 1) * len(part):][:len(part)] = part
    return bits


def count_phrases(documents: DataFrame, sizes: tuple[int, ...], known: np.ndarray | None = None) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of ``sizes`` words whose parts may be frequent.

    ``known`` is the filter of frequent words and, for phrases of more than 2, of
    frequent pairs. Tasks count in parts of some megabytes of text, and Spark adds up.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch.column("lang")).to_pylist():
                texts = batch.filter(pc.equal(batch.column("lang"), lang)).column("text")
                for low, high in row_slices(text_buffer(texts)[1], PART_BYTES):
                    for phrases, n in count_part(texts.slice(low, high - low), sizes, known):
                        yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(lang, pa.string()), len(n)), phrases.cast(pa.string()), pa.array(n, pa.int64())],
                                                         names=["lang", "phrase", "n"])

    rows = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(rows, run, COUNTS).groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def count_part(texts: pa.Array, sizes: tuple[int, ...], known: np.ndarray | None) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Distinct phrases of each size in some texts, with their counts."""
    coded, follows = tokens(texts)
    code, names = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    if 1 in sizes:
        yield names, np.bincount(code, minlength=len(names))
    if max(sizes) == 1 or not len(code):
        return
    frequent = held(names, known)[code]
    starts = np.flatnonzero(follows)
    starts = starts[frequent[starts] & frequent[starts + 1]]
    phrase = code
    for size in range(2, max(sizes) + 1):
        # Phrases of one more word: where the phrase stands, and the word that follows it.
        pair, which, n = np.unique(phrase[starts] * len(coded.dictionary) + code[starts + size - 1], return_inverse=True, return_counts=True)
        before, after = np.divmod(pair, max(1, len(coded.dictionary)))
        names = pc.binary_join_element_wise(names.take(pa.array(before)), coded.dictionary.take(pa.array(after)),
                                             pa.scalar(" ", names.type))
        if size in sizes:
            yield names, n
        if size == max(sizes):
            return
        phrase = np.full(len(code), -1)
        phrase[starts] = which
        if size == 2:
            good = np.zeros(len(code) + 1, bool)
            good[starts] = held(names, known)[which]
        # The last two words of the longer phrase must be a frequent pair, too.
        starts = starts[good[starts] & good[starts + size - 1]]


def part(words: Column, first: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(documents: DataFrame, min_count: int = 30, longest: int = 4, covered: float = 0.8, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to ``longest`` words of each language, by how firmly their words belong together.

    Texts are split at line ends and ``.,;:!?``, and there at spaces and tabs; A to
    Z are lower-cased. A phrase of ``a >= min_count`` occurrences is cut in two
    where 2,000,000 ``a / (l + r)``, rounded down, is least, ``l`` and ``r`` being the counts of its
    parts; that is its ``score``. Phrases that mostly occur within a longer one
    (``covered`` of their occurrences) are left out. Null languages count as
    ``und``, null texts as empty. ``n`` counts all words of the language.
    """
    words = stored(count_phrases(documents, (1,)), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    common = words.where(F.col("n") >= min_count)
    pairs = stored(count_phrases(documents, (2,), frequent_filter(common)).where(F.col("n") >= min_count), "pairs")
    longer = count_phrases(documents, tuple(range(3, longest + 1)), frequent_filter(common.union(pairs))).where(F.col("n") >= min_count)
    counts = stored(common.union(pairs).union(longer), "phrases")

    split = F.split("phrase", " ")
    candidates = counts.select("lang", "phrase", F.col("n").alias("a"), split.alias("w")).where(F.size("w") > 1)
    cuts = candidates.select("lang", "phrase", "a", F.size("w").alias("size"), "w",
                             F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "size", "k", part(F.col("w"), F.lit(1), F.col("k")).alias("left"),
                       part(F.col("w"), F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    by_prefix = counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")).hint("merge")
    by_suffix = counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")).hint("merge")
    joined = cuts.join(by_prefix, ["lang", "left"]).join(by_suffix, ["lang", "right"])
    score = F.expr("CAST(CAST(2000000 AS DECIMAL(18,0)) * CAST(a AS DECIMAL(20,0)) DIV CAST(l + r AS DECIMAL(20,0)) AS BIGINT)")
    scored = (joined.withColumn("score", score).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    # A phrase's extensions by one word are candidates whose prefix or suffix it is; longer ones are no more frequent.
    ends = F.array(F.when(F.col("k") == F.col("size") - 1, F.col("left")), F.when(F.col("k") == 1, F.col("right")))
    extended = cuts.where("size > 2").select("lang", "a", F.explode(F.array_compact(ends)).alias("phrase")).groupBy("lang", "phrase").agg(
        F.max("a").alias("most"))
    whole = scored.join(extended.hint("merge"), ["lang", "phrase"], "left").where(
        F.col("most").isNull() | (F.col("most").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * round(100 * covered)))

    order = [F.desc("score"), F.desc("a"), "phrase"]
    salted = whole.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALTS)))
    some = salted.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "salt").orderBy(*order))).where(F.col("rank") <= top)
    best = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
