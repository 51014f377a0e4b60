"""Phrases, spelling variants and packed sequences against plain Python versions on made-up texts."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sensorlake.llm.collocations import collocations
from sensorlake.llm.packing import Limits, pack_documents, plan_sequences
from sensorlake.llm.variants import near_words, spelling_variants, word_counts

LOWER = {i: i + 32 for i in range(65, 91)}


def _phrases(rows, least, top):
    found = []
    for lang in {r[2] or "und" for r in rows}:
        f = collections.Counter()
        for _, text, own, *_ in rows:
            for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)) if (own or "und") == lang else []:
                words = re.findall(r"[^ \t]+", piece)
                f.update(" ".join(words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
        n = sum(c for p, c in f.items() if " " not in p)
        many = {p: a for p, a in f.items() if " " in p and a >= least}
        ranked = []
        for p, a in many.items():
            words = p.split(" ")
            if any(f" {p} " in f" {q} " and p != q and 100 * b >= 80 * a for q, b in many.items()):
                continue
            cuts = [(" ".join(words[:k]), " ".join(words[k:])) for k in range(1, len(words))]
            score, _, left, right = min((2_000_000 * a // (f[x] + f[y]), k, f[x], f[y]) for k, (x, y) in enumerate(cuts))
            ranked.append((-score, -a, p.encode(), left, right))
        found += [(lang, i + 1, p.decode(), -a, left, right, n, -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(found)


def test_phrases_match_a_plain_count(spark):
    draw = random.Random(3)
    words = ["the", "The", "of", "a", "é", "\u00a0x", "\x00", "now", "here", "new york city", "as well as"]
    texts = [draw.choice(["", " "]).join(draw.choice(words) + draw.choice([" ", " ", " ", "\t", ". ", "\n", "  "]) for _ in range(40))
             for _ in range(120)] + [None, "", " . ", "end"]
    rows = [(i, t, draw.choice(["en", None, "fr"]), None, None) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n long, phrase string").repartition(3)
    for top in (2000, 7):
        found = [tuple(r) for r in collocations(docs, min_count=8, top=top).collect()]
        assert sorted(found) == _phrases(rows, 8, top) and found
    assert collocations(docs.limit(0)).count() == 0


def _variants(rows):
    n = collections.Counter()
    for doc, text, *_ in rows:
        for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = word.translate(LOWER)
            h = zlib.crc32(f"{doc}:{word}".encode())
            if h % 97 == 0:
                word = word[:h % len(word)] + word[h % len(word) + 1:]
            n[word] += 1
    n = {w: c for w, c in n.items() if len(w) >= 5 and c >= 3}

    def near(a, b):
        if len(a) < len(b):
            a, b = b, a
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))

    around = {w: [v for v in n if near(w, v)] for w in n}
    best = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in best.items() if n[v] >= 2 * n[w]}
    found = set()
    for w in n:
        root = w
        while root in form:
            root = form[root]
        found.add((w, form.get(w), root, n[w], len(around[w]), n[form[w]] if w in form else None))
    return found


def test_variants_match_all_pairs(spark):
    draw = random.Random(8)

    def typo(word):
        i, c = draw.randrange(len(word)), draw.choice("aeàÉ÷z")
        return draw.choice([word[:i] + word[i + 1:], word[:i] + c + word[i:], word[:i] + c + word[i + 1:]])

    known = ["cellar", "Cellars", "greenhouse", "naïveté", "aaaaaa", "freezer", "breezer"]
    words = known * 30 + [typo(w) for w in known for _ in range(25) for _ in range(3)] + [typo(typo("freezer")) for _ in range(90)]
    words += ["lantern"] * 45 + ["lanterns"] * 15 + ["lanternss"] * 5
    draw.shuffle(words)
    rows = [(i, draw.choice([" ", "-", "1"]).join(words[i * 9:i * 9 + 9]), None) for i in range(len(words) // 9)] + [(900, None, 1), (901, "", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, word long").repartition(3)
    found = [tuple(r) for r in spelling_variants(docs).collect()]
    assert len(found) == len(set(found)) > 20 and set(found) == _variants(rows)
    assert len({r[2] for r in found} - {r[0] for r in found}) == 0 and any(r[1] != r[2] for r in found if r[1])
    assert spelling_variants(docs.limit(0)).count() == 0
    assert word_counts(docs.where("doc_id >= 900")).count() == 0


def test_keys_of_words_are_never_broadcast(spark, tmp_path, capsys):
    """A small stored vocabulary still has dozens of keys a word."""
    spark.createDataFrame([("lantern", 9), ("lanterns", 3)], "word string, n long").write.parquet(f"{tmp_path}/words")
    near = near_words(spark.read.parquet(f"{tmp_path}/words"))
    near.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {tuple(r) for r in near.collect()} == {("lantern", "lanterns", 3), ("lanterns", "lantern", 9)}


def test_packed_documents_read_back(texts):
    """Every document's ids, pieced together from the sequences, are the library's."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    odd = [None, "", "x<|startoftext|>y <|endoftext|>", "don't I'll 's", "é é ñ Größe, ÉTÉ. ß ÿ×", "İstanbul Ὀ", "a" * 700, "12 3,4", "a\n b\tc",
           "e\u0301 a.\u0301", "word. word, Word word.word"] + ["same text here"] * 40 + ["one two three " * 90]
    found = pack_documents(texts(*odd).repartition(4), path, limits=Limits(tokens=64)).collect()
    tokenizer, pieces = Tokenizer.from_file(path), collections.defaultdict(list)
    for r in found:
        pieces[r.doc_id].append(r)
    for i, text in enumerate(odd):
        ids, start = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], 0
        for n, r in enumerate(sorted(pieces[i], key=lambda r: r.piece)):
            part = ids[start:start + 64]
            assert (r.piece, r.start, r.length, r.ids_crc32) == (n, start, len(part), zlib.crc32(np.array(part, "<u4").tobytes())), text
            start += 64
        assert start >= len(ids)
    _check([(r.sequence_id, r.offset, r.length) for r in found], Limits(tokens=64))
    assert pack_documents(texts("x").limit(0), path).count() == 0


def _check(places, limits):
    sequences = collections.defaultdict(list)
    for sequence, offset, length in places:
        sequences[sequence].append((offset, length))
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= limits.tokens and len(own) <= (limits.documents or at)
        assert sum(n * n for _, n in own) <= (limits.attention or at * at)
    return len(sequences)


@pytest.mark.parametrize("limits", [Limits(), Limits(rule="dot"), Limits(documents=9, attention=6_000_000), Limits(documents=3, rule="dot")])
def test_planned_sequences_obey_every_limit(limits):
    draw = np.random.default_rng(2)
    lengths = np.minimum(draw.lognormal(5.5, 1.2, 20_000).astype(int) + 1, 2400 if limits.attention else 4096)
    counts = dict(zip(*(a.tolist() for a in np.unique(lengths, return_counts=True))))
    places, numbers = [], collections.defaultdict(set)
    for length, number, n, first, offset in plan_sequences(counts, limits).tolist():
        assert not numbers[length] & set(range(number, number + n))
        numbers[length] |= set(range(number, number + n))
        places += [(first + i, offset, length) for i in range(n)]
    assert {k: len(v) for k, v in numbers.items()} == counts and all(max(v) < counts[k] for k, v in numbers.items())
    # As many as, at most, when each piece goes to the first sequence that has room for it.
    open_rooms = np.tile(limits.room(), (len(lengths), 1))
    for length in sorted(lengths.tolist(), reverse=True):
        need = limits.needs(length)
        open_rooms[np.argmax((open_rooms[:, :] >= need).all(axis=1))] -= need
    first_fit = int((open_rooms[:, 0] < limits.tokens).sum())
    used = _check(places, limits)
    assert used <= first_fit * 1.02
    if limits == Limits():
        assert used <= -(-int(lengths.sum()) // limits.tokens) + 1
