"""Encoders against the tokenizers library, the id coder's round trip, and unigram counts against a plain search."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from sensorlake.llm.bpe import encode_documents
from sensorlake.llm.id_coder import decode_ids, encode_ids
from sensorlake.llm.token_counts import SPACE, PrefixTrie, count_tokens, piece_scores
from sensorlake.llm.token_files import BatchEncoder, read_documents, write_and_read_tokens, write_blocks

# Made-up texts with unusual spaces, marks, cases and special tokens.
ODD = [None, "", " ", "  a", "a ", "a  b", "a\n b", " \n b", "a\n\n  b\tc", "x<|startoftext|>y <|endoftext|>", "ΑΣ ΟΔΟΣ Σ", "é é ñ",
       "12 3,4 5.6", "全角 テスト 日本", "\x1c a\x1db", "\x85 b", "İstanbul", "don't I'll 's", "a" * 700, "ab " * 50, "🎉🎉 x🎉",
       "&&& #### ---- ...", "\r\n a \r\n", "ǅ ß ŉ", "x a²3 a²b ½5 Ⅷa aⅷ5 ٣a", "a \xad b\x00c \x7f",
       "a b", "a b"]


def file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_files_read_back_as_encoded(texts):
    tokenizer = Tokenizer.from_file(file("byte_bpe_50k.json"))
    found = {r.doc_id: r for r in write_and_read_tokens(texts(*ODD).repartition(5), file("byte_bpe_50k.json")).collect()}
    start = 0
    for i, text in enumerate(ODD):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


class CountedMerges:
    """The merge step of a tokenizer, with its calls counted."""

    def __init__(self, model) -> None:
        self.model, self.calls = model, 0

    def tokenize(self, text: str) -> list:
        self.calls += 1
        return self.model.tokenize(text)


def test_many_words_are_merged_in_one_call():
    rng = random.Random(8)
    words = ["".join(rng.choice("aeinrstéж中") for _ in range(rng.randrange(1, 12))) for _ in range(3000)]
    texts = [" ".join(words[i:i + 300]) + "." for i in range(0, 3000, 300)]
    encoder = BatchEncoder(file("byte_bpe_50k.json"))
    encoder.merges = CountedMerges(encoder.merges)
    ids, bounds = encoder.encode(pa.array(texts))
    assert encoder.merges.calls <= 30
    assert [ids[a:b].tolist() for a, b in zip(bounds, bounds[1:])] == [
        encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_words_are_encoded_alone_if_a_token_reaches_over_a_space():
    encoder = BatchEncoder(file("byte_bpe_50k.json"))
    encoder.after_space[:] = False  # as if every word had been merged into the one before
    ids, _ = encoder.encode(pa.array(["some plain words"]))
    assert ids.tolist() == encoder.tokenizer.encode("some plain words", add_special_tokens=False).ids


def test_no_documents_make_no_blocks(texts):
    assert read_documents(write_blocks(texts("x").limit(0), file("byte_bpe_50k.json"), 2)).count() == 0


@pytest.mark.parametrize("size", [0, 1, 255, 256, 5000])
@pytest.mark.parametrize("kinds", [1, 2, 300])
def test_id_blocks_round_trip(size, kinds):
    ids = np.random.default_rng(size + kinds).integers(0, kinds, size)
    assert (decode_ids(encode_ids(ids, 301)) == ids).all()


def test_repetition_compresses_and_damage_is_noticed():
    block = encode_ids(np.tile(np.arange(100), 300), 50_000)
    assert len(block) < 30_000
    with pytest.raises(ValueError):
        decode_ids(block[:50] + bytes([block[50] ^ 1]) + block[51:])


def test_word_bpe_matches_the_library(texts):
    tokenizer = Tokenizer.from_file(file("word_bpe_49k.json"))
    for row in encode_documents(texts(*ODD), file("word_bpe_49k.json")).collect():
        ids = tokenizer.encode(ODD[row.doc_id] or "", add_special_tokens=False).ids
        text = tokenizer.decode(ids, skip_special_tokens=False)
        assert (row.n_tokens, row.ids_sha256, row.decoded_sha256) == (
            len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())


def test_unigram_counts_match_a_search_of_all_segmentations(texts):
    scores = piece_scores(file("piece_bpe_32k.model"))
    trie = PrefixTrie(scores)

    def best(word: str) -> tuple[float, int]:
        if not word:
            return 0.0, 0
        size = len(word[-1].encode())
        options = [(best(word[:-1])[0] + size * trie.byte, best(word[:-1])[1] - size)]
        for n in range(1, len(word) + 1):
            if word[-n:] in scores:
                score, fewer = best(word[:-n])
                options.append((score + scores[word[-n:]], fewer - 1))
        return max(options)

    rng = random.Random(4)
    words = ["".join(rng.choice("aeinrstéж") for _ in range(rng.randrange(1, 9))) for _ in range(60)]
    assert [trie.count(w) for w in words] == [-best(SPACE + w)[1] for w in words]
    rows = count_tokens(texts(" ".join(words), None, "  "), file("piece_bpe_32k.model")).collect()
    assert [(r.n_words, r.n_tokens) for r in rows] == [(60, sum(map(trie.count, words))), (0, 0), (0, 0)]


def test_very_long_words_and_texts_keep_the_trie_small(texts):
    path = file("piece_bpe_32k.model")
    rng = random.Random(6)
    trie, whole = PrefixTrie(piece_scores(path)), "".join(rng.choice("aeinrst") for _ in range(50_000))
    tokens = trie.count(whole)
    assert len(trie.best) < 1000
    wide = PrefixTrie(trie.scores)
    parts = [whole[i:i + 7] for i in range(0, len(whole), 7)] * 3
    rows = count_tokens(texts(whole, " ".join(parts)), path, limit=100).collect()
    assert [(r.n_words, r.n_tokens) for r in rows] == [(1, tokens), (len(parts), sum(map(wide.count, parts)))]
