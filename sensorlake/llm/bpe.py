"""Byte-pair encoding with word ends, merged through a segment tree, and its decoding."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.common import map_batches

NEVER = np.iinfo(np.int64).max


class MergeTable:
    """Ranks of adjacent pairs and the symbols that they merge into."""

    def __init__(self, model: dict) -> None:
        self.ids = model["vocab"]
        self.end = model["end_of_word_suffix"] or ""
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.size = len(self.ids)
        code = np.array([self.ids[a] * self.size + self.ids[b] for a, b in pairs], np.int64)
        self.order = np.argsort(code)
        self.codes = code[self.order]
        self.merged = np.array([self.ids[a + b] for a, b in pairs], np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or ``NEVER``; a negative symbol pairs with nothing."""
        code = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[at] == code, self.order[at], NEVER)

    def symbols(self, word: str) -> list[int]:
        """Ids of a word's characters, the last with the word end; characters outside the vocabulary go."""
        if not word:
            return []
        ids = map(self.ids.get, [*word[:-1], word[-1] + self.end])
        return [i for i in ids if i is not None]

    def merge(self, words: list[list[int]]) -> list[list[int]]:
        """Merges every word until no adjacent pair has a rank.

        Each word has a segment tree over its adjacent pairs; a leaf's key is the
        pair's rank, then its position, so the root is the leftmost pair of lowest
        rank. A merge changes three leaves and the nodes above them. Words of about
        the same length are merged together, one merge of each in a step.
        """
        out: list[list[int]] = [[]] * len(words)
        groups: dict[int, list[int]] = {}
        for i, w in enumerate(words):
            groups.setdefault(max(2, 1 << (len(w) - 1).bit_length()) if w else 0, []).append(i)
        for width, members in groups.items():
            room = max(1, (1 << 20) // max(1, width))
            for low in range(0, len(members) if width else 0, room):
                some = members[low:low + room]
                for i, merged in zip(some, self._merge_alike([words[i] for i in some], width)):
                    out[i] = merged
        return out

    def _merge_alike(self, words: list[list[int]], width: int) -> list[list[int]]:
        n = len(words)
        lengths = np.fromiter(map(len, words), np.int64, n)
        table = np.full((n, width + 1), -1, np.int64)
        table[:, :width][np.arange(width) < lengths[:, None]] = np.concatenate(words)
        after = np.tile(np.minimum(np.arange(width + 1) + 1, width), (n, 1))
        before = np.tile(np.arange(width + 1) - 1, (n, 1))
        place = np.arange(width)

        def keys(rank: np.ndarray, at: np.ndarray) -> np.ndarray:
            return np.where(rank == NEVER, NEVER, np.where(rank == NEVER, 0, rank) * width + at)

        tree = np.full((n, 2 * width), NEVER)
        tree[:, width:] = keys(self.ranks(table[:, :width], table[:, 1:]), place)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2

        def put(rows: np.ndarray, at: np.ndarray, value: np.ndarray) -> None:
            node = at + width
            tree[rows, node] = value
            while node[0] > 1:
                node = node >> 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])

        rows = np.flatnonzero(tree[:, 1] != NEVER)
        while len(rows):
            rank, at = np.divmod(tree[rows, 1], width)
            gone = after[rows, at]
            then = after[rows, gone]
            table[rows, at] = new = self.merged[rank]
            table[rows, gone] = -1
            after[rows, at] = then
            before[rows, then] = at
            put(rows, gone, np.full(len(rows), NEVER))
            put(rows, at, keys(self.ranks(new, table[rows, then]), at))
            has = np.flatnonzero(before[rows, at] >= 0)
            r, left = rows[has], before[rows, at][has]
            if len(r):
                put(r, left, keys(self.ranks(table[r, left], new[has]), left))
            rows = rows[tree[rows, 1] != NEVER]
        return [row[row >= 0].tolist() for row in table]


class WordBpe:
    """Encodes and decodes texts by a tokenizer file with word ends.

    Normalisation and the split into words follow the file; merging is done here,
    once for each distinct piece between spaces. The cache of pieces starts anew
    when it holds ``limit`` of them, about 60 MB, as a worker keeps it for later tasks.
    """

    def __init__(self, path: str, limit: int = 200_000) -> None:
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(path)
        self.normal, self.pre = tokenizer.normalizer, tokenizer.pre_tokenizer
        with open(path, encoding="utf-8") as file:
            self.table = MergeTable(json.load(file)["model"])
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.names = [""] * (1 + max([*self.table.ids.values(), *self.special.values()]))
        for name, i in [*self.table.ids.items(), *self.special.items()]:
            self.names[i] = name
        self.limit = limit
        self.pieces: dict[str, bytes] = {}

    def learn(self, pieces: list[str]) -> None:
        """Encodes new pieces; one of ASCII letters is a word as it stands, in lower case."""
        words = [[p.lower()] if p.isascii() and p.isalpha() else
                 [w for w, _ in self.pre.pre_tokenize_str(self.normal.normalize_str(p))] for p in pieces]
        distinct = list(dict.fromkeys(w for ws in words for w in ws))
        merged = self.table.merge([self.table.symbols(w) for w in distinct])
        ids = {w: np.array(m, "<u4").tobytes() for w, m in zip(distinct, merged)}
        self.pieces.update((p, b"".join(map(ids.__getitem__, ws))) for p, ws in zip(pieces, words))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.pieces) > self.limit:
            self.pieces = {}
        split = [[(s, s.split(" ")) for s in self.cut.split(t)] if self.cut and any(map(t.__contains__, self.special))
                 else [("", t.split(" "))] for t in texts]
        self.learn(list(set().union(*(ps for parts in split for s, ps in parts)).difference(self.pieces)))
        return [b"".join(np.array([self.special[s]], "<u4").tobytes() if s in self.special
                         else b"".join(map(self.pieces.__getitem__, ps)) for s, ps in parts) for parts in split]

    def decode(self, ids: bytes) -> str:
        """The tokens' strings with a space between them, special ones included."""
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=1)
def shared_bpe(path: str) -> WordBpe:
    """One encoder for all tasks that a Python worker runs."""
    return WordBpe(path)


def encode_documents(documents: DataFrame, tokenizer: str, ids: bool = False) -> DataFrame:
    """Encodes every document and decodes it again.

    Null texts count as empty and give no ids. Columns: ``doc_id``, ``n_tokens``,
    ``ids_sha256`` (of the ids as little-endian unsigned 32-bit integers),
    ``decoded_sha256`` (of the decoded text in UTF-8) and, with ``ids``, the
    ``ids`` themselves in that binary form.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        bpe = shared_bpe(tokenizer)
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                codes = bpe.encode(part.column("text").to_pylist())
                columns = [part.column("doc_id"), pa.array([len(c) // 4 for c in codes], pa.int64()),
                           pa.array([hashlib.sha256(c).hexdigest() for c in codes]),
                           pa.array([hashlib.sha256(bpe.decode(c).encode()).hexdigest() for c in codes])]
                yield pa.RecordBatch.from_arrays(columns + [pa.array(codes, pa.binary())] * ids, names=names)

    names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"] + ["ids"] * ids
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids binary" * ids
    texts = documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return map_batches(texts, run, schema)
