"""Lossless compression of token ids: mixed predictions from the ids before drive a range coder.

A block is coded on its own. Its ids are cut into equally long lanes, and one
step codes the next id of every lane, so that numpy handles all lanes at once
while they teach one model.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np

HEADER = struct.Struct("<4sIQIII")
MAGIC = b"TID3"
BASE = 1 << 20  # weight of the order-0 distribution; vocabularies are smaller
WORD = np.uint64(32)  # bits written at once
EDGE = np.uint64(1 << 32)
SLOTS = 1 << 18
LEVELS = 16
U = np.uint64


class Model:
    """Predicts the next id of every lane.

    Order 0 is a frequency table of all ids so far. Orders 1 and 2 each name the
    id that followed last after the same one or two ids, weighted by the odds
    that a prediction with as many hits in a row has had. Each of the three has a
    part of the range: first that of order 1, then of order 2, then of order 0.
    """

    def __init__(self, vocabulary: int, lanes: int) -> None:
        self.counts = np.full(vocabulary, 0.02)
        self.waiting: list[np.ndarray] = []
        self.results: tuple[list[np.ndarray], list[np.ndarray]] = ([], [])  # level, plus LEVELS for a hit
        self.seen, self.due = 0, 0
        self.before = [np.zeros(lanes, np.int64), np.zeros(lanes, np.int64)]
        self.guess = [np.zeros(vocabulary, np.int32), np.zeros(SLOTS, np.int32)]  # id * LEVELS + hits in a row
        self.hits = np.full((2, LEVELS), 0.5)
        self.misses = np.full((2, LEVELS), 0.5)
        self.misses[:, 0] = 50.0
        self.refresh()

    def refresh(self) -> None:
        if self.waiting:
            self.counts += np.bincount(np.concatenate(self.waiting), minlength=len(self.counts))
            for k in (0, 1):
                seen = np.bincount(np.concatenate(self.results[k]), minlength=2 * LEVELS)
                self.misses[k] += seen[:LEVELS]
                self.hits[k] += seen[LEVELS:]
        self.waiting, self.results = [], ([], [])
        steps = np.concatenate([[0.0], np.cumsum(self.counts)])
        n = len(self.counts)
        self.edges = (steps * ((BASE - n) / steps[-1])).astype(np.int64) + np.arange(n + 1)
        self.edges[-1] = BASE
        self.sizes = np.diff(self.edges)
        self.owners = None
        self.odds = np.minimum(BASE * self.hits / self.misses, BASE * 64).astype(np.int64)
        self.due = self.seen + max(self.seen // 2, 4 * len(self.before[0]))

    def owner(self, points: np.ndarray) -> np.ndarray:
        """The ids whose shares of the order-0 distribution hold ``points``."""
        if self.owners is None:
            self.owners = np.repeat(np.arange(len(self.counts), dtype=np.int32), self.sizes)
        return self.owners[points]

    def predict(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For every lane, the ids guessed by orders 1 and 2 and their weights."""
        if self.seen >= self.due:
            self.refresh()
        one, two = self.before
        self.keys = [one, (one * 40503 + two * 9973) & (SLOTS - 1)]
        both = [self.guess[k][self.keys[k]].astype(np.int64) for k in (0, 1)]
        self.guesses, self.levels = [g >> 4 for g in both], [g & 15 for g in both]
        a, b = self.odds[0][self.levels[0]], self.odds[1][self.levels[1]]
        return self.guesses[0], self.guesses[1], a, b

    def learn(self, ids: np.ndarray) -> None:
        fresh = (ids * LEVELS).astype(np.int32)
        for k in (0, 1):
            hit, result, entry = np.flatnonzero(self.guesses[k] == ids), self.levels[k].astype(np.int8), fresh.copy()
            entry[hit] += np.minimum(result[hit] + 1, LEVELS - 1)
            result[hit] += LEVELS
            self.results[k].append(result)
            self.guess[k][self.keys[k]] = entry
        self.before = [ids, self.before[0]]
        self.waiting.append(ids)
        self.seen += len(ids)


def _settled(low: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lanes whose top 32 bits can be written, and their widths, cut where a carry could still change those bits."""
    lanes = np.flatnonzero(((low ^ (low + width)) < EDGE) | (width < EDGE))
    at, wide = low[lanes], width[lanes]
    return lanes, np.where((at ^ (at + wide)) < EDGE, wide, (~at + U(1)) & (EDGE - U(1)))


def encode_ids(ids: np.ndarray, vocabulary: int) -> bytes:
    """A block: header, the lanes' lengths in 32-bit words, their code, and a checksum of all of it."""
    n = len(ids)
    lanes = int(min(8192, max(1, n // 256)))
    steps = -(-n // lanes)
    table = np.zeros(lanes * steps, np.int64)
    table[:n] = ids
    table = np.ascontiguousarray(table.reshape(lanes, steps).T)
    model = Model(vocabulary, lanes)
    low, width = np.zeros(lanes, U), np.full(lanes, U(2**64 - 1))
    out, used = np.zeros((steps + 4, lanes), np.uint32), np.zeros(lanes, np.int64)  # lanes side by side, as they fill alike
    for step in range(steps):
        x = table[step]
        one, two, a, b = model.predict()
        guessed = a + b
        start, share = model.edges[x] + guessed, model.sizes[x]
        for guess, first, weight in ((two, a, b), (one, np.zeros_like(a), a)):
            hit = np.flatnonzero(x == guess)
            hit = hit[weight[hit] > share[hit]]
            start[hit], share[hit] = first[hit], weight[hit]
        unit = width // (BASE + guessed).astype(U)
        low += unit * start.astype(U)
        width = unit * share.astype(U)
        go, cut = _settled(low, width)
        while len(go):
            if used[go].max() + 4 > len(out):
                out = np.pad(out, ((0, len(out)), (0, 0)))
            out[used[go], go] = low[go] >> WORD
            used[go] += 1
            low[go] <<= WORD
            width[go] = cut << WORD
            again, cut = _settled(low[go], width[go])
            go = go[again]
        model.learn(x)
    for _ in range(2):
        out[used, np.arange(lanes)] = low >> WORD
        used += 1
        low <<= WORD
    code = out[:used.max()].T[np.arange(used.max()) < used[:, None]]
    body = HEADER.pack(MAGIC, vocabulary, n, lanes, steps, len(code)) + used.astype("<u4").tobytes() + code.astype("<u4").tobytes()
    return body + struct.pack("<I", zlib.crc32(body))


def decode_ids(block: bytes) -> np.ndarray:
    """The ids of a block; ``ValueError`` if its checksum or header is wrong."""
    if len(block) < HEADER.size + 4 or zlib.crc32(block[:-4]) != struct.unpack("<I", block[-4:])[0]:
        raise ValueError("damaged block of token ids")
    magic, vocabulary, n, lanes, steps, size = HEADER.unpack_from(block)
    if magic != MAGIC:
        raise ValueError("not a block of token ids")
    used = np.frombuffer(block, "<u4", lanes, HEADER.size).astype(np.int64)
    code = np.append(np.frombuffer(block, "<u4", size, HEADER.size + 4 * lanes), np.zeros(4, "<u4")).astype(U)
    at = np.cumsum(used) - used
    value = np.zeros(lanes, U)
    for _ in range(2):
        value = (value << WORD) | code[at]
        at += 1
    model = Model(vocabulary, lanes)
    low, width = np.zeros(lanes, U), np.full(lanes, U(2**64 - 1))
    table = np.zeros((steps, lanes), np.int64)
    for step in range(steps):
        one, two, a, b = model.predict()
        guessed = a + b
        total = (BASE + guessed).astype(U)
        unit = width // total
        t = np.minimum((value - low) // unit, total - U(1)).astype(np.int64)
        x = model.owner(np.maximum(t - guessed, 0)).astype(np.int64)
        start, share = model.edges[x] + guessed, model.sizes[x]
        hit = np.flatnonzero(t < guessed)
        first = t[hit] < a[hit]
        x[hit] = np.where(first, one[hit], two[hit])
        start[hit], share[hit] = np.where(first, 0, a[hit]), np.where(first, a[hit], b[hit])
        low += unit * start.astype(U)
        width = unit * share.astype(U)
        go, cut = _settled(low, width)
        while len(go):
            value[go] = (value[go] << WORD) | code[at[go]]
            at[go] += 1
            low[go] <<= WORD
            width[go] = cut << WORD
            again, cut = _settled(low[go], width[go])
            go = go[again]
        model.learn(x)
        table[step] = x
    return table.T.reshape(-1)[:n]
