"""Joins documents whose sets of word n-grams are alike, through a forest of min-hash tries and exact verification."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import components, map_batches, row_slices, stored, text_buffer

WORDS = 5
TREES = 16
LEVELS = 8  # min-hashes in a label, 16 bits each
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
BYTE_VALUES = np.random.default_rng(3).integers(1, 2**63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shortest_prefix(similarity: float, recall: float) -> int:
    """Min-hashes that two labels may share at most if a pair of exactly ``similarity`` must meet in a trie with probability ``recall``."""
    length = LEVELS
    while length > 1 and 1 - (1 - similarity ** length) ** TREES < recall:
        length -= 1
    return length


def adapted_prefix(shared: dict[int, int], shortest: int, recall: float) -> int:
    """The longest prefix that keeps ``recall`` of the pairs that meet at the ``shortest`` one.

    ``shared`` counts those pairs by the longest prefix that they share in any trie.
    Starts at whole labels and gives up one level at a time.
    """
    length = LEVELS
    while length > shortest and sum(n for s, n in shared.items() if s >= length) < recall * sum(shared.values()):
        length -= 1
    return length


def shingles(buffer: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of every text's runs of five words, and where each text's begin.

    Words are what ASCII white space separates. A text of fewer words gives one hash of them all.
    """
    rows = len(starts) - 1
    space = (buffer == 32) | ((buffer >= 9) & (buffer <= 13))
    begins = ~space
    begins[1:] &= space[:-1]
    first = starts[:-1][starts[:-1] < starts[1:]]
    begins[first] = ~space[first]
    at = np.flatnonzero(begins)
    if not len(at):
        return np.zeros(0, np.uint64), np.zeros(rows + 1, np.int64)
    row = np.searchsorted(starts, at, "right") - 1
    place = np.arange(len(buffer))
    offset = (place - np.maximum.accumulate(np.where(begins, place, 0))).astype(np.uint64)
    values = np.where(space, np.uint64(0), mixed(BYTE_VALUES[buffer] + offset * MULTIPLIER))
    words = mixed(np.add.reduceat(values, at))
    count = np.bincount(row, minlength=rows)
    left = np.repeat(np.cumsum(count), count) - np.arange(len(at))
    grams = words.copy()
    for k in range(1, min(WORDS, len(at))):
        grams[:-k] = np.where(left[:-k] > k, mixed(grams[:-k] * MULTIPLIER + words[k:]), grams[:-k])
    whole = (left >= WORDS) | (np.repeat(count, count) == left)
    grams, row = grams[whole], row[whole]
    order = np.lexsort((grams, row))
    grams, row = grams[order], row[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
    return grams[new], np.concatenate([[0], np.cumsum(np.bincount(row[new], minlength=rows))])


def labels(grams: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """For every text with shingles and every tree, a label of eight min-hashes in two 64-bit numbers."""
    seeds = np.random.default_rng(5).integers(1, 2**32, TREES * LEVELS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
    short = (grams >> np.uint64(32)).astype(np.uint32)
    out = np.zeros((len(starts) - 1, TREES * 2), np.uint64)
    for n, seed in enumerate(seeds):
        x = (short ^ seed) * seed
        low = np.minimum.reduceat((x ^ (x >> np.uint32(15))) * np.uint32(0x2C1B3C6D), starts[:-1])
        half = n // (LEVELS // 2)
        out[:, half] = (out[:, half] << np.uint64(16)) | (mixed(low * MULTIPLIER) >> np.uint64(48))
    return out


def sketch(documents: DataFrame) -> DataFrame:
    """``doc_id``, two hashes of the whole shingle set, and its labels in all trees, for every text with a word."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, starts = text_buffer(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            for low, high in row_slices(starts, 1 << 21):
                grams, ends = shingles(buffer[starts[low]:starts[high]], starts[low:high + 1] - starts[low])
                some = np.flatnonzero(np.diff(ends))
                if not len(some):
                    continue
                begin = ends[:-1][some]
                found = labels(grams, np.append(begin, len(grams)))
                both = [np.add.reduceat(mixed(grams * m), begin).view(np.int64) for m in (np.uint64(1), MULTIPLIER)]
                trees = pa.ListArray.from_arrays(pa.array(np.arange(0, found.size + 1, TREES * 2, dtype=np.int32)),
                                                 pa.array(found.reshape(-1).view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(ids[low:high][some]), *map(pa.array, both), trees],
                                                 names=["doc_id", "set_a", "set_b", "labels"])

    return map_batches(_texts(documents), run, "doc_id bigint, set_a bigint, set_b bigint, labels array<bigint>")


def _texts(documents: DataFrame) -> DataFrame:
    return documents.select(F.col("doc_id").cast("bigint"), F.lower(F.coalesce("text", F.lit(""))).cast("binary").alias("text"))


def overlaps(grams: np.ndarray, starts: np.ndarray, cells: int = 1 << 22) -> np.ndarray:
    """Number of common shingles of every two texts, from products of 0/1 matrices of up to ``cells`` cells."""
    n = len(starts) - 1
    order = np.argsort(grams, kind="stable")
    ranked = grams[order]
    column = np.cumsum(np.append(False, ranked[1:] != ranked[:-1])) if len(ranked) else np.zeros(0, np.int64)
    row = np.repeat(np.arange(n), np.diff(starts))[order]
    common, width = np.zeros((n, n)), max(1, cells // n)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [low, low + width])
        here = np.zeros((n, min(width, int(column[b - 1]) - low + 1)), np.float32)
        here[row[a:b], column[a:b] - low] = 1
        common += here @ here.T
    return common


def trie_node(length: int) -> Column:
    """The node that a label's first ``length`` min-hashes lead to, from ``tree``, ``head`` and ``tail``."""
    half = LEVELS // 2
    head = F.shiftrightunsigned("head", 16 * max(half - length, 0))
    return F.xxhash64("tree", head, F.shiftrightunsigned("tail", 16 * (LEVELS - length)) if length > half else F.lit(0))


def shared_levels(a: Column, b: Column) -> Column:
    """How many min-hashes two labels share from their start."""
    def lanes(field: str) -> Column:
        gap = a[field].bitwiseXOR(b[field])
        return sum((F.shiftrightunsigned(gap, 16 * k) == 0).cast("int") for k in range(LEVELS // 2))
    return F.when(a["head"] == b["head"], lanes("tail") + LEVELS // 2).otherwise(lanes("head"))


def prefix_tries(sets: DataFrame, similarity: float, recall: float) -> DataFrame:
    """``id`` and ``node`` of every set that shares a trie node with another, at the depth that the data need.

    All sets first descend to the depth that finds any pair at the threshold. How deep
    they stay together with the first set of their node tells how long a prefix may be.
    """
    shortest = shortest_prefix(similarity, recall)
    halves = F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.struct(
        t.alias("tree"), F.get("labels", t * 2).alias("head"), F.get("labels", t * 2 + 1).alias("tail")))
    rows = sets.select("id", F.inline(halves)).withColumn("node", trie_node(shortest))
    first = rows.groupBy("node").agg(F.min(F.struct("id", "head", "tail")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    tries = stored(rows.join(first.drop("n"), "node").select(
        "id", "tree", "head", "tail", F.col("first.id").alias("first"),
        shared_levels(F.struct("head", "tail"), F.col("first")).alias("levels")), "ngram-tries")
    pairs = tries.where("id <> first").groupBy("id", "first").agg(F.max("levels").alias("levels"))
    length = adapted_prefix({r.levels: r.n for r in pairs.groupBy("levels").agg(F.count(F.lit(1)).alias("n")).collect()}, shortest, recall)
    return tries.select("id", trie_node(length).alias("node"))


def deal_candidates(nodes: DataFrame, block: int) -> DataFrame:
    """``id``, ``part``, ``part_a`` and ``part_b``: tasks in which every two sets of a node meet once.

    A set's home is the largest node of the first set in its own largest node, which brings nearly all
    of a large group together. Homes of over ``block`` sets are split at random. The sets of a part meet in one
    task. Sets of different parts meet in a task of the two parts, which gets only those that share a
    node with the other part. Sets without a common node hardly ever meet.
    """
    sizes = nodes.groupBy("node").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("first")).where("n > 1")
    sized = stored(nodes.join(sizes, "node"), "ngram-nodes")
    largest = stored(sized.groupBy("id").agg(F.max(F.struct("n", "node", "first")).alias("top")).select("id", "top.node", "top.first"), "ngram-largest")
    homes = largest.select("id", "first").join(largest.select(F.col("id").alias("first"), F.col("node").alias("home")), "first")
    parts = homes.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / block).alias("parts"))
    placed = homes.join(parts, "home").select("id", F.xxhash64("home", F.pmod(F.xxhash64("id"), "parts")).alias("part"))
    placed = stored(sized.select("id", "node").join(placed, "id"), "ngram-homes")
    there = placed.select("node", F.col("part").alias("other")).distinct()
    return (placed.join(there, "node").select("id", "part", F.least("part", "other").alias("part_a"), F.greatest("part", "other").alias("part_b"))
            .distinct())


def link_documents(documents: DataFrame, similarity: float = 0.8, recall: float = 0.999, block: int = 256) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``n_links`` and ``kept``.

    Two documents are linked if the Jaccard similarity of their sets of five-word
    shingles, in lower case, is at least ``similarity``. Each set gets a label of
    eight min-hashes in every trie of a forest. Sets whose labels share a prefix in
    a trie are compared exactly. The prefix is shortened from the whole label until
    at least ``recall`` of the likely pairs meet, however the corpus's copies differ.

    Documents with equal sets are compared once and counted in full. ``class_id``
    is the smallest ``doc_id`` reachable by links, and ``kept`` marks that
    document. Null texts and those without a word link with nothing. Texts of any
    length are compared whole.
    """
    sketched = stored(sketch(documents), "ngram-sketches")
    sets = sketched.groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.min("labels").alias("labels"))
    sets = stored(sets, "ngram-sets")
    dealt = deal_candidates(prefix_tries(sets, similarity, recall), block).join(sets.select("id", "copies"), "id")
    found = stored(_compare(dealt.join(_texts(documents).withColumnRenamed("doc_id", "id"), "id"), similarity), "ngram-links")
    roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    classes = (sets.join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(roots, "id", "left")
               .select("set_a", "set_b", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("class_id")))
    linked = sketched.select("doc_id", "set_a", "set_b").join(classes, ["set_a", "set_b"]).select("doc_id", "class_id", "n_links")
    return (documents.select("doc_id").join(linked, "doc_id", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
            .withColumn("kept", F.col("doc_id") == F.col("class_id")))


def _compare(tasks: DataFrame, similarity: float) -> DataFrame:
    """``id``, ``links`` and ``root`` (the smallest document connected within the task) of every linked text."""
    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        ids, copies, part = (rows.column(c).to_numpy() for c in ("id", "copies", "part"))
        grams, starts = shingles(*text_buffer(rows.column("text").combine_chunks()))
        sizes, common = np.diff(starts), overlaps(grams, starts)
        linked = common >= similarity * (sizes[:, None] + sizes - common) - 1e-9
        np.fill_diagonal(linked, False)
        if rows.column("part_a")[0].as_py() != rows.column("part_b")[0].as_py():
            linked &= part[:, None] != part
        root = np.arange(len(ids))
        while True:
            after = np.minimum(root, np.where(linked, root, len(ids)).min(1))
            if (after == root).all():
                break
            root = after
        some = np.flatnonzero(linked.any(1))
        return pa.table({"id": ids[some], "links": (linked @ copies)[some].astype(np.int64), "root": ids[root[some]]})

    return tasks.groupBy("part_a", "part_b").applyInArrow(run, "id bigint, links bigint, root bigint")


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """Documents without the near copies of an earlier one."""
    gone = stored(link_documents(documents).where(~F.col("kept")).select("doc_id"), "near-copies")
    return documents.join(gone, "doc_id", "left_anti").select(documents.columns)
