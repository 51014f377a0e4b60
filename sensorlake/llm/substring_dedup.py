"""Removes passages of 200 bytes and more that occur elsewhere in the corpus, by a depth-limited radix sort."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import row_slices, stored, text_buffer

DEPTH = 200  # bytes of a suffix that are compared
GRAM = 32  # bytes of the substring that names a suffix's first bucket
REACH = DEPTH - GRAM + 1
LONGEST_SEGMENT = 1000
BASE = 0x5851F42D4C957F2D
BYTE_VALUES = np.random.default_rng(9).integers(1, 2**63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    def of(base: int) -> np.ndarray:
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)
    return of(BASE), of(pow(BASE, -1, 2**64))


class Hashes:
    """Position-independent 64-bit hashes of any substring of a buffer."""

    def __init__(self, buffer: np.ndarray) -> None:
        up, self.down = powers(max(1 << 20, 1 << len(buffer).bit_length()))
        self.sums = np.zeros(len(buffer) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[buffer] * up[:len(buffer)], out=self.sums[1:])

    def at(self, starts: np.ndarray, size: int) -> np.ndarray:
        return mixed((self.sums[starts + size] - self.sums[starts]) * self.down[starts])

    def all(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return mixed((self.sums[size:] - self.sums[:n]) * self.down[:n])


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    n = len(values)
    table = np.full(-(-n // width) * width, np.iinfo(values.dtype).max, values.dtype)
    table[:n] = values
    table = table.reshape(-1, width)
    ahead = np.minimum.accumulate(table, 1).reshape(-1)
    behind = np.minimum.accumulate(table[:, ::-1], 1)[:, ::-1].reshape(-1)
    return np.minimum(behind[:n - width + 1], ahead[width - 1:n])


def first_buckets(buffer: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring suffixes that fall into one bucket: text, first suffix, suffixes, bucket, and a mark.

    A suffix's bucket is the least hash among the 32-byte substrings of its first
    200 bytes, so equal suffixes share it, and neighbours mostly do. The mark says
    that a bucket's substring occurs twice within reach, as when a text repeats itself.
    """
    none = np.zeros(0, np.int64)
    if len(buffer) < DEPTH:
        return none, none, none, none, none.astype(bool)
    grams = Hashes(buffer).all(GRAM)
    bits = np.uint64(max(20, int(len(grams)).bit_length()))
    place = np.arange(len(grams), dtype=np.uint64)
    last = np.uint64((1 << int(bits)) - 1)
    high = (grams >> bits) << bits
    first = sliding_minimum(high | place, REACH) & last
    final = last - (sliding_minimum(high | (last - place), REACH) & last)
    bucket = grams[first.astype(np.int64)]
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))[:len(bucket)]
    inside = np.arange(len(bucket)) + DEPTH <= starts[1:][text]
    at = np.flatnonzero(inside)
    if not len(at):
        return none, none, none, none, none.astype(bool)
    new = np.ones(len(at), bool)
    new[1:] = (bucket[at[1:]] != bucket[at[:-1]]) | (text[at[1:]] != text[at[:-1]])
    begin = np.flatnonzero(new)
    since = np.arange(len(at)) - np.repeat(begin, np.diff(np.append(begin, len(at))))
    begin = np.flatnonzero(new | (since % LONGEST_SEGMENT == 0))
    size = np.diff(np.append(begin, len(at)))
    twice = np.maximum.reduceat((first != final)[at], begin) | (size > REACH)
    head = at[begin]
    return text[head], head - starts[text[head]], size, bucket[head].view(np.int64), twice


def equal_groups(digits: list[np.ndarray]) -> np.ndarray:
    """Marks the suffixes that are equal to another one in all digits.

    Sorts by the most significant digit first. Each pass orders only suffixes that still share a group.
    """
    left = np.arange(len(digits[0]))
    group = np.zeros(len(left), np.int64)
    for digit in digits:
        order = np.argsort(digit[left], kind="stable")
        order = order[np.argsort(group[order], kind="stable")] if group.any() else order
        left, group = left[order], group[order]
        value = digit[left]
        new = np.ones(len(left), bool)
        new[1:] = (value[1:] != value[:-1]) | (group[1:] != group[:-1])
        group = np.cumsum(new)
        shared = ~(new & np.append(new[1:], True))
        left, group = left[shared], group[shared]
    marks = np.zeros(len(digits[0]), bool)
    marks[left] = True
    return marks


def packed_texts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the text's UTF-8 bytes as a zstd frame, for joins that move every text."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = zstandard.ZstdCompressor(level=3)
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                frames = [codec.compress(t.as_buffer()) for t in part.column("text")]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(frames, pa.binary())], names=["doc_id", "frame"])

    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(pack, "doc_id bigint, frame binary")


def repeated_passages(documents: DataFrame, bucket_rows: int = 20_000) -> DataFrame:
    """``doc_id``, ``begin`` and ``end`` of passages made up of 200-byte strings that also start elsewhere.

    The first pass deals suffixes to buckets and keeps only buckets that hold more
    than one. The next digits are hashes of bytes 1 to 100 and 101 to 200 of each
    suffix; what is equal in them is a repeat. Buckets travel as one piece of text
    for each run of neighbouring suffixes.

    A bucket of more than ``bucket_rows`` runs, as the copies of a frequent passage
    make, is split at random, so no task holds it whole. Each part sorts its own
    suffixes and finds nearly all repeats. Suffixes that are alone in their part are
    then looked up by their digits among those of the other parts.
    """
    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, starts = text_buffer(batch.column("text"))
            ids = batch.column("doc_id").to_numpy()
            for low, high in row_slices(starts, 1 << 20):
                text, begin, size, bucket, twice = first_buckets(buffer[starts[low]:starts[high]], starts[low:high + 1] - starts[low])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[low:high][text]), pa.array(begin), pa.array(size.astype(np.int32)), pa.array(bucket), pa.array(twice)],
                    names=["doc_id", "begin", "size", "bucket", "twice"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text of each run."""
        def rows(out: list[tuple]) -> pa.RecordBatch:
            kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)],
                                              names=["bucket", "part", "split", "doc_id", "begin", "data"])

        codec = zstandard.ZstdDecompressor()
        out: list[tuple] = []
        for batch in batches:
            for row in range(batch.num_rows):
                text, doc = codec.decompress(batch.column("frame")[row].as_buffer()), batch.column("doc_id")[row].as_py()
                found = pa.RecordBatch.from_struct_array(batch.column("runs")[row].values)
                for b, a, n, part, split in zip(*(found.column(c).to_pylist() for c in ("bucket", "begin", "size", "part", "split"))):
                    out.append((b, part, split, doc, a, text[a:a + n - 1 + DEPTH]))
                    if len(out) >= 5000:
                        yield rows(out)
                        out = []
        if out:
            yield rows(out)

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sorts whole buckets, or whole parts of them, many at a time."""
        rest: list[pa.RecordBatch] = []
        for batch in (b.slice(low, 2000) for b in batches for low in range(0, b.num_rows, 2000)):
            bucket, part = batch.column("bucket").to_numpy(), batch.column("part").to_numpy()
            new = np.flatnonzero((bucket[1:] != bucket[:-1]) | (part[1:] != part[:-1])) + 1
            before = (rest[-1].column("bucket")[-1], rest[-1].column("part")[-1]) if rest else None
            if before and before != (batch.column("bucket")[0], batch.column("part")[0]):
                yield from sort(pa.Table.from_batches(rest))
                rest = []
            if len(new):
                yield from sort(pa.Table.from_batches([*rest, batch.slice(0, new[-1])]))
                rest = []
            rest.append(batch.slice(new[-1] if len(new) else 0))
        if rest:
            yield from sort(pa.Table.from_batches(rest))

    def sort(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        """Passages that repeat among ``rows``, and each different suffix of split buckets with its digits."""
        def found(row: np.ndarray, begin: np.ndarray, end: np.ndarray, *digits: np.ndarray) -> pa.RecordBatch:
            one, two = (pa.array(d.view(np.int64)) for d in digits) if digits else [pa.nulls(len(row), pa.int64())] * 2
            start = rows.column("begin").to_numpy()[row]
            return pa.RecordBatch.from_arrays([pa.array(rows.column("doc_id").to_numpy()[row]), pa.array(start + begin),
                                               pa.array(start + end), one, two], names=["doc_id", "begin", "end", "one", "two"])

        data, starts = text_buffer(rows.column("data").combine_chunks())
        size = np.diff(starts) - DEPTH + 1
        row = np.repeat(np.arange(rows.num_rows), size)
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        hashes = Hashes(data)
        one, two = hashes.at(starts[row] + at, DEPTH // 2), hashes.at(starts[row] + at + DEPTH // 2, DEPTH // 2)
        marks = equal_groups([one, two])
        open_ends = np.flatnonzero(rows.column("split").to_numpy()[row])
        if len(open_ends):
            order = open_ends[np.lexsort((two[open_ends], one[open_ends]))]
            new = np.append(True, (one[order[1:]] != one[order[:-1]]) | (two[order[1:]] != two[order[:-1]]))
            each = order[new]
            # A suffix that is known to repeat needs no place of its own, so its row covers nothing.
            yield found(row[each], at[each], at[each] + np.where(marks[each], 0, DEPTH), one[each], two[each])
        row, at = row[marks], at[marks]
        if len(row):
            head = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (at[1:] - at[:-1] > DEPTH)))
            tail = np.append(head[1:], len(row)) - 1
            yield found(row[head], at[head], at[tail] + DEPTH)

    found = stored(texts.mapInArrow(runs, "doc_id bigint, begin bigint, size int, bucket bigint, twice boolean"), "suffix-runs")
    full = found.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.max("twice").alias("twice")).where("n > 1 or twice")
    part = F.pmod(F.xxhash64("doc_id", "begin"), F.ceil(F.col("n") / bucket_rows)).cast("bigint").alias("part")
    by_text = found.drop("twice").join(full, "bucket").groupBy("doc_id").agg(
        F.collect_list(F.struct("begin", "size", "bucket", part, (F.col("n") > bucket_rows).alias("split"))).alias("runs"))
    dealt = packed_texts(documents).join(by_text, "doc_id").mapInArrow(
        pieces, "bucket bigint, part bigint, split boolean, doc_id bigint, begin bigint, data binary")
    dealt = dealt.repartition("bucket", "part").sortWithinPartitions("bucket", "part")
    passages = stored(dealt.mapInArrow(repeats, "doc_id bigint, begin bigint, end bigint, one bigint, two bigint"), "passages")
    # One row for each part at most, so even the digits of a very frequent passage make a small group.
    across = (passages.where("one is not null").groupBy("one", "two")
              .agg(F.count(F.lit(1)).alias("n"), F.collect_list(F.when(F.col("end") > F.col("begin"), F.struct("doc_id", "begin", "end"))).alias("alone"))
              .where("n > 1").select(F.inline("alone")))
    return passages.where("one is null").select("doc_id", "begin", "end").union(across)


def remove_repeats(documents: DataFrame, texts: bool = False) -> DataFrame:
    """Removes every byte that a 200-byte string covers which also starts anywhere else, in the same text or another.

    Texts are UTF-8 bytes, null counts as empty, and repeats are judged on the
    input; all copies of a passage go. One row per document: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` of
    the bytes that stay and, with ``texts``, those bytes as ``kept``.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = zstandard.ZstdDecompressor()
        for batch in (b.slice(low, 500) for b in batches for low in range(0, b.num_rows, 500)):
            rows = []
            for doc, frame, spans in zip(batch.column("doc_id").to_pylist(), batch.column("frame"), batch.column("spans")):
                data = codec.decompress(frame.as_buffer())
                merged: list[list[int]] = []
                for span in sorted((s["begin"], s["end"]) for s in spans.as_py() or ()):
                    if merged and span[0] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span[1])
                    else:
                        merged.append(list(span))
                edges = [0, *(e for m in merged for e in m), len(data)]
                kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
                rows.append((doc, len(data), len(data) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), kept if texts else None))
            columns = list(zip(*rows)) or [()] * 6
            kinds = [pa.int64()] * 4 + [pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)][:5 + texts], names=names[:5 + texts])

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    schema = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string" + ", kept binary" * texts
    spans = stored(repeated_passages(documents), "repeated-passages").groupBy("doc_id").agg(
        F.collect_list(F.struct("begin", "end")).alias("spans"))
    return packed_texts(documents).join(spans, "doc_id", "left").mapInArrow(cut, schema)
