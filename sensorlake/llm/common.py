"""Helpers shared by the corpus operators: stored tables, column bindings, text buffers and connected components."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.session import fresh_workspace

# ``*+`` keeps Java from going one call deeper for each part of a number, as a long list without spaces has thousands.
WORDS = r"\p{L}+|\p{N}+(?:[.,]\p{N}+)*+"
BATCH_BYTES = 4 << 20


def load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read back.

    Cuts the lineage with files that outlive any executor, and gives Spark the
    table's true size when it picks a join strategy.
    """
    path = f"{fresh_workspace(df.sparkSession, label)}/data"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_batches(df: DataFrame, run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                schema: T.StructType | str) -> DataFrame:
    """``df.mapInArrow(run, schema)`` in batches of about ``BATCH_BYTES``.

    Spark counts only rows otherwise, and 10,000 long texts fill tens of megabytes several times over: in the JVM, on
    their way and in Python. The setting holds for the session, as Spark reads it when the rows are computed.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(run, schema)


def unused(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    return name


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, even where ``body`` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """Runs of letters and numbers of a text; an empty array for null."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORDS), F.lit(0))


def word_windows(tokens: Column, size: int) -> Column:
    """64-bit hashes of every ``size`` consecutive tokens, in order.

    Fewer tokens than ``size`` give one hash of them all, and no tokens give an empty array.
    """
    def windows(h: Column) -> Column:
        starts = F.slice(h, F.lit(1), F.greatest(F.size(h) - size + 1, F.lit(1)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, *[F.get(h, i + k) for k in range(1, size)]))
    return bind(F.transform(tokens, lambda t: F.xxhash64(t)), windows)


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column end to end, and where each row starts; null counts as empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    ends = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + len(column) + 1].astype(np.int64) \
        if len(column) else np.zeros(1, np.int64)
    data = column.buffers()[2] if len(column) else None
    buffer = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return buffer[ends[0]:ends[-1]], ends - ends[0]


def row_slices(starts: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``limit`` bytes each; a longer row stands alone."""
    low, rows = 0, len(starts) - 1
    while low < rows:
        high = max(low + 1, int(np.searchsorted(starts, starts[low] + limit, "right")) - 1)
        yield low, min(high, rows)
        low = high


def pair_blocks(df: DataFrame, size: Column, block: int) -> DataFrame:
    """Deals the rows of large groups out to tasks so that every two rows of a group still meet.

    ``size`` is the row count of the row's group. A group of up to ``block``
    rows stays whole. A larger one is split at random into parts of about
    ``block`` rows, and each two parts meet in a task of their own. Adds
    ``part``, ``part_a`` and ``part_b``: rows of a task with equal ``part_a``
    and ``part_b`` compare all pairs, else only pairs of different parts.
    """
    parts = F.ceil(size / F.lit(block)).cast("int")
    mine = df.withColumn("_parts", parts).withColumn(
        "part", F.pmod(F.xxhash64(F.struct(*df.columns)), F.col("_parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    return (mine.withColumn("_other", other)
            .withColumn("part_a", F.least("part", "_other")).withColumn("part_b", F.greatest("part", "_other"))
            .drop("_parts", "_other"))


def components(edges: DataFrame) -> DataFrame:
    """``(id, component)`` of every node that is not the smallest of its connected component.

    ``edges`` has two bigint columns ``a`` and ``b``. Alternates large-star and
    small-star steps, each a grouped minimum joined back, until the edges stay
    the same; every step is written to the shared folder.
    """
    def tidy(e: DataFrame) -> tuple[DataFrame, tuple]:
        e = stored(e.where("a > b").distinct(), "components")
        row = e.agg(F.count(F.lit(1)), F.sum("b"), F.bit_xor(F.xxhash64("a", "b"))).first()
        return e, tuple(row)

    edges = edges.select(F.col("a").cast("bigint"), F.col("b").cast("bigint"))
    now, mark = tidy(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while mark[0]:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        now, after = tidy(small.select("e.a", "e.b"))
        if after == mark:
            break
        mark = after
    return now.select(F.col("a").alias("id"), F.col("b").alias("component"))
