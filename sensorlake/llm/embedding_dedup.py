"""Links near-duplicate embeddings through Euclidean locality-sensitive hashing and exact cosines."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import components, pair_blocks, stored

WIDTH = 2.0  # of a bucket, for vectors of length 1


def same_bucket(distance: float) -> float:
    """Probability that a random projection, cut into buckets of ``WIDTH``, puts two vectors at ``distance`` together."""
    if distance <= 0:
        return 1.0
    r = WIDTH / distance
    tail = 0.5 * math.erfc(r / math.sqrt(2))
    return 1 - 2 * tail - 2 / (math.sqrt(2 * math.pi) * r) * (1 - math.exp(-r * r / 2))


def table_plan(vectors: int, cosine: float, recall: float) -> tuple[int, int]:
    """Projections per table, and tables.

    As many projections as leave an unrelated vector in a bucket with probability
    1/4 among all ``vectors``; as many tables as find a pair at the threshold with
    probability ``recall``.
    """
    projections = max(1, math.ceil(math.log(4 * max(vectors, 2)) / -math.log(same_bucket(math.sqrt(2)))))
    hit = same_bucket(math.sqrt(2 - 2 * cosine)) ** projections
    return projections, max(1, math.ceil(math.log(1 - recall) / math.log1p(-hit)))


class Buckets:
    """The hash tables' random projections, drawn from a fixed seed."""

    def __init__(self, dimensions: int, projections: int, tables: int) -> None:
        draw = np.random.default_rng(11)
        self.shape = (tables, projections)
        self.lines = draw.standard_normal((dimensions, tables * projections))
        self.shift = draw.uniform(0, WIDTH, tables * projections)
        self.mix = draw.integers(1, 2**63, projections, dtype=np.uint64) | np.uint64(1)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        cells = np.floor((vectors @ self.lines + self.shift) / WIDTH).astype(np.int64).astype(np.uint64)
        cells = cells.reshape(len(vectors), *self.shape) * self.mix
        keys = cells.sum(2, dtype=np.uint64)
        return ((keys ^ (keys >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)


@lru_cache(maxsize=1)
def drawn_buckets(dimensions: int, projections: int, tables: int) -> Buckets:
    """The same tables in every worker, drawn there once instead of being sent."""
    return Buckets(dimensions, projections, tables)


def link_runs(run: np.ndarray, side: np.ndarray, whole: np.ndarray, vectors: np.ndarray,
              cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of one run whose cosine reaches the threshold; rows are sorted by ``run``.

    Unless ``whole``, only rows of different parts make a pair.
    """
    first, second = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for gap in range(1, len(run)):
        i = np.flatnonzero(run[:-gap] == run[gap:])
        if not len(i):
            break
        i = i[whole[i] | (side[i] != side[i + gap])]
        i = i[np.einsum("ij,ij->i", vectors[i], vectors[i + gap]) >= cosine]
        first.append(i)
        second.append(i + gap)
    return np.concatenate(first), np.concatenate(second)


def link_embeddings(embeddings: DataFrame, cosine: float = 0.9, recall: float = 0.999, block: int = 1000) -> DataFrame:
    """One row per vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their cosine, in double precision, is at least
    ``cosine``. Copies of a vector are compared once and counted in full. A pair
    right at the threshold is found with probability ``recall``, closer ones more
    surely. Buckets of more than ``block`` vectors are split so that all their
    pairs still meet.

    Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing; so do vectors of different lengths. ``component_id`` is
    the smallest ``vec_id`` reachable by links, and ``kept`` marks that vector.
    """
    numbers = F.transform("embedding", lambda x: x.cast("double"))
    usable = (F.forall(numbers, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(numbers, lambda x: x != 0))
    valid = embeddings.where(F.coalesce(usable, F.lit(False))).select("vec_id", numbers.alias("v"))
    distinct = stored(valid.groupBy("v").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")), "vectors")
    links = [_link_distinct(distinct.where(F.size("v") == n), n, cosine, recall, block)
             for n in sorted(r[0] for r in distinct.select(F.size("v")).distinct().collect())]
    found = distinct.select("id", F.lit(0).cast("bigint").alias("links"), F.col("id").alias("root")).limit(0)
    for part in links:
        found = found.union(part)
    found = stored(found, "vector-links")
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    counted = (distinct.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
               .join(roots, "id", "left")
               .select("v", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    linked = valid.join(stored(counted, "vector-components"), "v").select("vec_id", "n_links", "component_id")
    return (embeddings.select("vec_id").join(linked, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                    F.coalesce("component_id", "vec_id").cast("bigint").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _link_distinct(distinct: DataFrame, dimensions: int, cosine: float, recall: float, block: int) -> DataFrame:
    """``id``, ``links`` (to copies of other vectors) and ``root`` (a linked vector, or itself), maybe several rows an id."""
    projections, tables = table_plan(distinct.count(), cosine, recall)

    def unit(column: pa.Array) -> np.ndarray:
        v = column.flatten().to_numpy().reshape(-1, dimensions)
        v = v / np.abs(v).max(1, keepdims=True)
        return v / np.linalg.norm(v, axis=1, keepdims=True)

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                keys = drawn_buckets(dimensions, projections, tables).keys(unit(part.column("v")))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(part.column("id").to_numpy(), tables)),
                     pa.array(np.tile(np.arange(tables, dtype=np.int32), part.num_rows)), pa.array(keys.reshape(-1))],
                    names=["id", "table", "key"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([batch])])
            run = _runs(rows)
            done = int(np.searchsorted(run, run[-1])) if len(run) else 0
            if done:
                yield from count(rows.slice(0, done), run[:done])
            rest = rows.slice(done)
        if rest is not None and rest.num_rows:
            yield from count(rest, _runs(rest))

    def _runs(rows: pa.Table) -> np.ndarray:
        """Number of the task that each row belongs to, in order."""
        marks = [rows.column(c).to_numpy() for c in ("table", "key", "part_a", "part_b")]
        new = np.zeros(rows.num_rows, np.int64)
        for m in marks:
            new[1:] |= m[1:] != m[:-1]
        return np.cumsum(new)

    def count(rows: pa.Table, run: np.ndarray) -> Iterator[pa.RecordBatch]:
        ids, copies, side, table = (rows.column(c).to_numpy() for c in ("id", "copies", "part", "table"))
        vectors = unit(rows.column("v").combine_chunks())
        whole = rows.column("part_a").to_numpy() == rows.column("part_b").to_numpy()
        i, j = link_runs(run, side, whole, vectors, cosine)
        # A pair counts only in the first table that puts it in one bucket.
        _, row, at = np.unique(np.concatenate([ids[i], ids[j]]), return_index=True, return_inverse=True)
        keys = drawn_buckets(dimensions, projections, tables).keys(vectors[np.concatenate([i, j])[row]])
        new = np.concatenate([np.zeros(0, bool), *(
            (keys[at[:len(i)][k:k + 10_000]] == keys[at[len(i):][k:k + 10_000]]).argmax(1) == table[i[k:k + 10_000]]
            for k in range(0, len(i), 10_000))])
        i, j = i[new], j[new]
        links = np.bincount(i, copies[j], len(ids)) + np.bincount(j, copies[i], len(ids))
        root = np.arange(len(ids))
        while len(i):
            low = np.minimum(root[i], root[j])
            after = root.copy()
            np.minimum.at(after, i, low)
            np.minimum.at(after, j, low)
            if (after == root).all():
                break
            root = after
        some = np.flatnonzero(links)
        yield pa.RecordBatch.from_arrays([pa.array(ids[some]), pa.array(links[some].astype(np.int64)), pa.array(ids[root[some]])],
                                         names=["id", "links", "root"])

    keyed = stored(distinct.select("id", "v").mapInArrow(hashed, "id bigint, table int, key bigint"), "vector-keys")
    shared_keys = keyed.groupBy("table", "key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    met = pair_blocks(keyed.join(shared_keys, ["table", "key"]), F.col("size"), block).drop("size")
    tasks = (met.join(distinct, "id").repartition("table", "key", "part_a", "part_b")
             .sortWithinPartitions("table", "key", "part_a", "part_b"))
    return tasks.mapInArrow(linked, "id bigint, links bigint, root bigint")
