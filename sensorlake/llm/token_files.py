"""Encodes documents into compressed, checksummed blocks of token ids and reads them back."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.llm.common import row_slices, stored, text_buffer
from sensorlake.llm.id_coder import decode_ids, encode_ids

BLOCK_IDS = 1 << 21
PART_BYTES = 16 << 20  # texts that a task encodes at once
BLOCKS = "shard int, block int, first bigint, n_ids bigint, doc_ids array<bigint>, lengths array<bigint>, data binary"


def byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes for themselves, then from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(256 + n) for n, b in enumerate(hidden)}


def strings(column: pa.Array) -> list[str]:
    """``column.to_pylist()``, several times faster for many short strings."""
    return column.to_numpy(zero_copy_only=False).tolist()


class BatchEncoder:
    """Encodes many texts at once as ``Tokenizer.encode`` does, merging each distinct word once.

    The byte-level split starts a pre-token at every single space before a
    visible character, and ends one after every run of letters. Texts are cut at
    those spaces, and their distinct pieces after the leading letters; the parts
    encode independently. Arrow numbers pieces and puts the ids of texts
    together, and a call of the merge step takes many words. Texts that spell
    out a special token are encoded whole.
    """

    LOOSE_SPACE = r" (?:[\t-\r\x1c-\x20\x{85}\p{Z}]|\z)"
    LETTERS = re.compile(r"[^\W\d_]*")
    WORDS = 100  # merged in one call

    def __init__(self, path: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.merges = self.tokenizer.model
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.size = max(vocabulary.values()) + 1
        letters = byte_letters()
        self.letters = np.array([ord(letters.get(b, chr(b))) for b in range(256)], "<u4")
        self.after_space = np.zeros(self.size, bool)
        self.after_space[[i for t, i in vocabulary.items() if t.startswith(letters[0x20])]] = True

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def words(self, words: list[str]) -> pa.Array:
        """Ids of runs of letters that each follow a space.

        Words merged in one call stay apart unless a token reaches over a space.
        Then fewer tokens than words start with one, and each word is encoded alone.
        """
        ids: list[int] = []
        for low in range(0, len(words), self.WORDS):
            text = "".join([" " + w for w in words[low:low + self.WORDS]]).encode()
            spelt = self.letters[np.frombuffer(text, np.uint8)].tobytes().decode("utf-32-le")
            ids += [t.id for t in self.merges.tokenize(spelt)]
        codes = np.array(ids, "<u4")
        starts = np.flatnonzero(self.after_space[codes])
        if len(starts) != len(words):
            return pa.array([self.whole(" " + w) for w in words], pa.large_binary())
        ends = np.append(starts, len(codes)) * 4
        return pa.Array.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends), pa.py_buffer(codes)])

    def pieces(self, pieces: list[str]) -> pa.Array:
        """Ids of pieces that each follow a space: those of the leading letters, then those of the rest."""
        heads = [p if p.isalpha() else self.LETTERS.match(p)[0] for p in pieces]
        heads = [h if h.isalpha() else None for h in heads]
        tails = [" " + p if h is None else p[len(h):] for p, h in zip(pieces, heads)]
        head, tail = pa.array(heads, pa.string()).dictionary_encode(), pa.array(tails, pa.string()).dictionary_encode()
        rest = pa.array(map(self.whole, strings(tail.dictionary)), pa.large_binary())
        return pc.binary_join_element_wise(self.words(strings(head.dictionary)).take(head.indices), rest.take(tail.indices),
                                           pa.scalar(b"", pa.large_binary()), null_handling="replace")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and where each text starts and the last one ends; there are no nulls."""
        cut = pc.split_pattern(texts, " ")
        odd = pc.match_substring_regex(texts, self.LOOSE_SPACE)
        for token in self.special:
            odd = pc.or_(odd, pc.match_substring(texts, token))
        rows = np.flatnonzero(odd)
        if len(rows):
            order = np.arange(len(texts))
            order[rows] = len(texts) + np.arange(len(rows))
            cut = pa.concat_arrays([cut, pa.array(map(self.split, texts.take(pa.array(rows)).to_pylist()), cut.type)]).take(pa.array(order))
        numbered = cut.flatten().dictionary_encode()
        at = numbered.indices.to_numpy().astype(np.int64)
        pieces = strings(numbered.dictionary)
        bounds = np.append(0, np.cumsum(pc.list_value_length(cut).to_numpy()))
        first = pa.array([self.whole(pieces[n]) for n in at[bounds[:-1]]], pa.large_binary())
        at[bounds[:-1]] = np.arange(len(first)) + len(pieces)
        data, starts = text_buffer(pa.concat_arrays([self.pieces(pieces), first]).take(pa.array(at)))
        return data.view("<u4"), starts[bounds] // 4

    def split(self, text: str) -> list[str]:
        """The text's start, then its pieces after single spaces that a visible character follows."""
        if any(map(text.__contains__, self.special)):
            return [text]
        first, *rest = text.split(" ")
        joined = [[first]]
        for piece in rest:
            if not piece or piece[0].isspace():
                joined[-1].append(piece)
            else:
                joined.append([piece])
        return [*map(" ".join, joined)]


@lru_cache(maxsize=1)
def shared_encoder(path: str) -> BatchEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return BatchEncoder(path)


def write_blocks(documents: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """The documents' ids, each followed by ``end_id``, in blocks in ascending ``doc_id`` order.

    A block holds whole documents, about two million ids or one longer document.
    It is one row of a Parquet table: its place, its documents' ids and lengths,
    and the code with its checksum. Null texts count as empty.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer)
        shard = TaskContext.get().partitionId()
        waiting: list[tuple[int, np.ndarray]] = []
        held = number = first = 0

        def block() -> pa.RecordBatch:
            ids = np.concatenate([i for _, i in waiting])
            row = {"shard": shard, "block": number, "first": first, "n_ids": len(ids), "doc_ids": [d for d, _ in waiting],
                   "lengths": [len(i) for _, i in waiting], "data": encode_ids(ids, encoder.size)}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for low, high in row_slices(text_buffer(batch.column("text"))[1], PART_BYTES):
                part = batch.slice(low, high - low)
                ids, bounds = encoder.encode(part.column("text"))
                ids, bounds = np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
                for doc, (start, stop) in zip(part.column("doc_id").to_pylist(), pairwise(bounds.tolist())):
                    waiting.append((doc, ids[start:stop]))
                    held += stop - start
                    if held >= BLOCK_IDS:
                        yield block()
                        waiting, first, number, held = [], first + held, number + 1, 0
        if waiting:
            yield block()

    schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
                        ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("data", pa.binary())])
    ordered = (documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return stored(ordered.mapInArrow(blocks, BLOCKS), "token-blocks")


def read_documents(blocks: DataFrame) -> DataFrame:
    """One row per document of a table of blocks: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it. A damaged block fails the read.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = {n: batch.column(n)[row].as_py() for n in batch.schema.names}
                data = decode_ids(one["data"]).astype("<u4").tobytes()
                ends = np.cumsum(np.array(one["lengths"], np.int64))
                starts = ends - one["lengths"]
                sums = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(starts.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(one["doc_ids"], pa.int64()), pa.array(list(repeat(one["shard"], len(sums))), pa.int32()),
                     pa.array(starts + one["first"], pa.int64()), pa.array(one["lengths"], pa.int64()),
                     pa.array(sums, pa.int64())], names=["doc_id", "shard", "place", "n_tokens", "ids_crc32"])

    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    rows = blocks.mapInArrow(documents, "doc_id bigint, shard int, place bigint, n_tokens bigint, ids_crc32 bigint")
    return rows.join(offsets, "shard").select(
        "doc_id", (F.col("place") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def write_and_read_tokens(documents: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Writes the documents' ids as a table of blocks and describes each document as read back from it."""
    return read_documents(write_blocks(documents, tokenizer, end_id))
