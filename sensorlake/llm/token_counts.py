"""Counts each document's tokens under a unigram segmentation, scored once per shared word prefix."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
SHARED = 200  # characters of a word that the trie keeps


def piece_scores(path: str) -> dict[str, float]:
    """Log-probabilities of a sentencepiece model's ordinary pieces.

    The file orders pieces by merge rank, not by probability; Zipf's law gives the
    piece of rank r a probability in proportion to 1 / (r + 3).
    """
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / (r + 3) for r in range(len(pieces))))
    return {p: -math.log(r + 3) - total for r, p in enumerate(pieces)}


class PrefixTrie:
    """A trie of pre-tokens that keeps, at every node, the best segmentation of the prefix up to it.

    Each prefix is scored once, from its own prefixes, however many words share
    it. A character outside all pieces costs as many tokens as it has UTF-8
    bytes, each less likely than any piece. Of equally likely segmentations the
    one with fewer tokens counts.
    """

    def __init__(self, scores: dict[str, float]) -> None:
        self.scores = scores
        self.longest = max(map(len, scores))
        self.endings = {}
        for piece in scores:
            self.endings.setdefault(piece[-1], set()).add(len(piece))
        self.endings = {c: sorted(n) for c, n in self.endings.items()}
        self.byte = min(scores.values()) - 10.0
        self.clear()

    def clear(self) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.best: list[tuple[float, int]] = [(0.0, 0)]
        self.terminal: dict[str, int] = {}

    def count(self, word: str) -> int:
        """Tokens of a word with its word-start mark; kept in ``terminal``.

        Prefixes of over ``SHARED`` characters are hardly ever shared; they are scored but not kept.
        """
        node, marked, scores = 0, SPACE + word, [self.best[0]]
        for end, char in enumerate(marked, 1):
            if end > SHARED:
                if len(scores) > 4 * self.longest:
                    del scores[:-self.longest]
                scores.append(self.forward(marked, end, scores))
                continue
            after = self.children[node].get(char)
            if after is None:
                after = len(self.best)
                self.children[node][char] = after
                self.children.append({})
                self.best.append(self.forward(marked, end, scores))
            scores.append(self.best[after])
            node = after
        self.terminal[word] = tokens = -scores[-1][1]
        return tokens

    def forward(self, word: str, end: int, scores: list[tuple[float, int]]) -> tuple[float, int]:
        """Best segmentation of the first ``end`` characters; ``scores`` ends with that of the prefix before."""
        score, fewer = scores[-1]
        size = len(word[end - 1].encode("utf-8", "replace"))
        found = (score + size * self.byte, fewer - size)
        for length in self.endings.get(word[end - 1], ()):
            if length > end:
                break
            piece = self.scores.get(word[end - length:end])
            if piece is not None:
                score, fewer = scores[-length]
                found = max(found, (score + piece, fewer - 1))
        return found


@lru_cache(maxsize=1)
def shared_trie(model: str) -> PrefixTrie:
    """One trie for all tasks that a Python worker runs."""
    return PrefixTrie(piece_scores(model))


def count_tokens(documents: DataFrame, model: str, limit: int = 1_000_000) -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every document.

    Pre-tokens are the runs of visible characters, each with a word-start mark
    before it. Null and empty texts have none. A trie serves the texts of a worker
    and starts anew beyond ``limit`` nodes, also within a long text; counts do not
    depend on that.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = shared_trie(model)
        for batch in batches:
            words, tokens = [], []
            for text in batch.column("text").to_pylist():
                pieces, total = text.split(), 0
                for low in range(0, len(pieces), 10_000):
                    part = pieces[low:low + 10_000]
                    if len(trie.best) > limit:
                        trie.clear()
                    for word in set(part).difference(trie.terminal):
                        trie.count(word)
                    total += sum(map(trie.terminal.__getitem__, part))
                words.append(len(pieces))
                tokens.append(total)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                             names=["doc_id", "n_words", "n_tokens"])

    return documents.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(
        run, "doc_id bigint, n_words bigint, n_tokens bigint")
