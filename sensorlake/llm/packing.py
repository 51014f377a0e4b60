"""Packs documents into as few fixed-size sequences as it can, by vector best-fit.

Documents of equal length are interchangeable, so only the number of pieces of
each length decides how sequences are filled. That table has one row per length,
however large the corpus is. It is packed once, and every piece then looks up its
place from its length and its number among the pieces of that length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import row_slices, stored, text_buffer
from sensorlake.llm.token_files import byte_letters

BUCKETS = 256  # pieces of one length are numbered in so many parts
PART_BYTES = 4 << 20


class PieceEncoder:
    """Encodes texts as the tokenizers library does with a word-end vocabulary, each distinct word once.

    Texts are cut at spaces, and a cut piece after its leading Latin letters, where
    the vocabulary's own split cuts too. The rest goes through the library. The
    cache starts anew beyond ``limit`` pieces.
    """

    LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]*")

    def __init__(self, path: str, limit: int = 1_000_000) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer, self.spelt, self.limit = Tokenizer.from_file(path), byte_letters(), limit
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.heads: dict[str, list[int]] = {}
        self.ids, self.used = np.zeros(1 << 20, np.uint32), 0
        self.starts, self.sizes = np.zeros(1 << 18, np.int64), np.zeros(1 << 18, np.int64)

    def piece(self, text: str) -> list[int]:
        head = self.LETTERS.match(text)[0]
        rest = text[len(head):]
        if not head or not rest[:1].isascii():  # a mark may change the letter before it
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        ids = self.heads.get(head)
        if ids is None:
            word = head.lower()
            if not word.isascii():
                word = word.encode().decode("latin-1").translate(self.spelt)
            ids = self.heads[head] = [t.id for t in self.tokenizer.model.tokenize(word)]
        if rest and rest not in self.heads:
            self.heads[rest] = self.tokenizer.encode(rest, add_special_tokens=False).ids
        return ids + self.heads[rest] if rest else ids

    def learn(self, text: str) -> int:
        ids, place = self.piece(text), len(self.places)
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros(max(len(ids), len(self.ids)), np.uint32)])
        if place == len(self.starts):
            self.starts, self.sizes = (np.concatenate([a, np.zeros_like(a)]) for a in (self.starts, self.sizes))
        self.ids[self.used:self.used + len(ids)] = ids
        self.starts[place], self.sizes[place] = self.used, len(ids)
        self.used += len(ids)
        self.places[text] = place
        return place

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts end to end, and where each text's ids start and end."""
        if len(self.places) > self.limit:
            self.forget()
        split = pc.split_pattern(texts, " ")
        coded = split.flatten().dictionary_encode()
        names = coded.dictionary.to_pylist()
        known = [self.learn(p) if k is None else k for p, k in zip(names, map(self.places.get, names))]
        place = np.array(known, np.int64)[coded.indices.to_numpy()]
        sizes = self.sizes[place]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[place] - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = split.offsets.to_numpy().astype(np.int64)
        return ids, ends[bounds - bounds[0]]


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> PieceEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return PieceEncoder(path)


def document_pieces(documents: DataFrame, tokenizer: str, end_id: int = 1, longest: int = 4096) -> DataFrame:
    """Each document's ids with ``end_id`` after them, cut into pieces of ``longest`` ids; the last may be shorter.

    Columns: ``doc_id``, ``piece``, ``start`` (the document's ids before it),
    ``length`` and ``ids_crc32``. Null texts count as empty and have the end id alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            texts = batch.column("text").cast(pa.large_string())
            docs = batch.column("doc_id").to_pylist()
            for low, high in row_slices(text_buffer(texts)[1], PART_BYTES):
                ids, bounds = encoder.encode(texts.slice(low, high - low))
                rows = []
                for doc, a, b in zip(docs[low:high], bounds[:-1].tolist(), bounds[1:].tolist()):
                    data = ids[a:b].astype("<u4").tobytes() + end
                    for piece, at in enumerate(range(0, len(data), 4 * longest)):
                        part = data[at:at + 4 * longest]
                        rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
                        ("ids_crc32", pa.int64())])
    return documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


@dataclass(frozen=True)
class Limits:
    """What one sequence holds at most, and how much each limit weighs in the choice of a sequence.

    ``documents`` and ``attention`` (the sum of squared lengths) may be left open;
    they then neither bind nor weigh.
    """

    tokens: int = 4096
    documents: int | None = None
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1.0, 1.0)
    rule: str = "norm"

    def needs(self, length: int) -> np.ndarray:
        return np.array([length, 1, length * length], np.int64)[self.bound()]

    def bound(self) -> list[bool]:
        return [True, self.documents is not None, self.attention is not None]

    def room(self) -> np.ndarray:
        return np.array([c for c in (self.tokens, self.documents, self.attention) if c is not None], np.int64)


def plan_sequences(counts: dict[int, int], limits: Limits) -> np.ndarray:
    """Fills sequences with ``counts[length]`` pieces of each length, the longest first.

    Sequences of equal content are kept as one group. Each piece goes to the open
    sequence that it fits into under every limit and that is left with the
    smallest weighted norm of free room (rule ``norm``), or whose free room has the
    largest weighted dot product with what the piece needs (rule ``dot``).

    Rows of the result: length, number of the first piece, number of pieces,
    first sequence, offset; following pieces lie in following sequences.
    """
    room = limits.room()
    weights = np.array(limits.weights)[limits.bound()]
    free, size, first, used = np.zeros((0, len(room)), np.int64), *(np.zeros(0, np.int64) for _ in range(3))
    plan, sequences = [], 0
    for length in sorted(counts, reverse=True):
        need, left, number = limits.needs(length), counts[length], 0
        if (need > room).any():
            raise ValueError(f"a piece of {length} ids fits into no sequence")
        while left:
            fits = np.flatnonzero((free >= need).all(axis=1))
            if len(fits):
                after, share = (free[fits] - need) / room, need / room
                score = (after * after * weights).sum(axis=1) if limits.rule == "norm" else -(free[fits] / room * share * weights).sum(axis=1)
                at = fits[np.argmin(score)]
                have, start, offset, space = int(size[at]), int(first[at]), int(used[at]), free[at].copy()
            else:
                at, start, offset, space = -1, sequences, 0, room
                have = -(-left // int((room // need).min()))
                sequences += have
            copies = min(int((space // need).min()), left)
            full = min(have, left // copies)
            for copy in range(copies):
                plan.append((length, number + copy * full, full, start, offset + copy * length))
            left, number = left - copies * full, number + copies * full
            # The filled sequences become a group of their own; the rest stay as they were.
            groups = [(space - need * copies, full, start, offset + copies * length)] if space[0] > copies * length else []
            if have > full:
                groups.append((space, have - full, start + full, offset))
            keep = np.arange(len(size)) != at
            free = np.concatenate([free[keep], np.array([g[0] for g in groups], np.int64).reshape(-1, len(room))])
            size, first, used = (np.concatenate([a[keep], [g[i] for g in groups]]).astype(np.int64)
                                 for i, a in ((1, size), (2, first), (3, used)))
    return np.array(plan, np.int64).reshape(-1, 5)


def numbered(pieces: DataFrame) -> DataFrame:
    """Adds ``number``, which counts the pieces of each length from 0.

    A common length is dealt into buckets that are numbered apart, so copies of
    one document don't meet in one task.
    """
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(BUCKETS)))
    sizes = pieces.groupBy("length", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    own = F.row_number().over(Window.partitionBy("length", "bucket").orderBy("doc_id", "piece"))
    return (pieces.withColumn("own", own).join(offsets, ["length", "bucket"])
            .withColumn("number", F.col("own") - 1 + F.col("earlier")).drop("bucket", "own", "earlier"))


def pack_documents(documents: DataFrame, tokenizer: str, end_id: int = 1, limits: Limits = Limits()) -> DataFrame:
    """The place of every document in sequences that obey ``limits``.

    Only documents longer than a sequence are cut. Columns: those of
    ``document_pieces``, ``sequence_id`` and ``offset``, the piece's place in its
    sequence, where pieces follow each other without a gap.
    """
    pieces = stored(document_pieces(documents, tokenizer, end_id, limits.tokens), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = plan_sequences(counts, limits)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    lengths = np.unique(plan[:, 0])
    parts = {n: plan[a:b] for n, a, b in zip(lengths.tolist(), np.searchsorted(plan[:, 0], lengths).tolist(),
                                             np.searchsorted(plan[:, 0], lengths, "right").tolist())}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            found = np.zeros((2, len(length)), np.int64)
            for n in np.unique(length).tolist():
                rows, part = np.flatnonzero(length == n), parts[n]
                entry = part[np.searchsorted(part[:, 1], number[rows], "right") - 1]
                found[:, rows] = entry[:, 3] + number[rows] - entry[:, 1], entry[:, 4]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in columns] + [pa.array(f) for f in found],
                                             names=[*columns, "sequence_id", "offset"])

    columns = pieces.columns
    return numbered(pieces).mapInArrow(
        place, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")
