"""Joins, passage dedup and language ID against brute-force versions over small invented tables."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from sensorlake.llm.embedding_dedup import link_embeddings
from sensorlake.llm.language_id import add_languages, fit_languages, hold_out_languages, keep_known_languages
from sensorlake.llm.ngram_join import TREES, adapted_prefix, deal_candidates, keep_one_of_each, link_documents, shortest_prefix
from sensorlake.llm.substring_dedup import repeated_passages, remove_repeats


def classes(ids: list[int], linked) -> dict[int, tuple[int, int]]:
    """Links and smallest reachable id of each id."""
    root, links = {i: i for i in ids}, Counter()
    for a in ids:
        for b in ids:
            if a < b and linked(a, b):
                links.update((a, b))
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (links[i], root[i]) for i in ids}


@pytest.mark.parametrize("block", [256, 7])
def test_ngram_join_matches_all_pairs(texts, block):
    rng = random.Random(block)
    base = [[rng.choice("abcdefgh") + str(rng.randrange(50)) for _ in range(rng.choice([3, 60, 200]))] for _ in range(6)]
    rows = []
    for _ in range(70):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"new{rng.randrange(9)}"
        rows.append(" ".join(words))
    rows += [None, "", " \n", "ONE two", "one  TWO"]

    def grams(text: str | None) -> set:
        words = (text or "").lower().split()
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    sets = [grams(t) for t in rows]
    wanted = classes(list(range(len(rows))), lambda a, b: bool(sets[a]) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]))
    found = {r.doc_id: (r.n_links, r.class_id) for r in link_documents(texts(*rows), block=block).collect()}
    assert found == wanted
    assert {r.doc_id for r in keep_one_of_each(texts(*rows)).collect()} == {i for i, (_, c) in wanted.items() if i == c}


@pytest.mark.parametrize("block", [1000, 6])
def test_embedding_links_match_all_pairs(spark, block):
    draw = np.random.default_rng(block)
    centres = draw.standard_normal((12, 16))
    vectors = [(centres[draw.integers(12)] + draw.standard_normal(16) * draw.choice([0.05, 0.3])).tolist() for _ in range(120)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[1]], None, [], [0.0] * 16, [None] + [1.0] * 15,
                [float("nan")] * 16, [float("inf")] + [0.0] * 15, [1.0, 0.0], [1.0, 0.1]]
    table = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")

    def linked(a: int, b: int) -> bool:
        x, y = vectors[a], vectors[b]
        if not x or not y or len(x) != len(y) or None in x or None in y or not np.isfinite(x + y).all() or not any(x) or not any(y):
            return False
        return np.dot(x, y) / np.linalg.norm(x) / np.linalg.norm(y) >= 0.9

    found = {r.vec_id: (r.n_links, r.component_id) for r in link_embeddings(table, recall=1 - 1e-9, block=block).collect()}
    assert found == classes(list(range(len(vectors))), linked)


@pytest.mark.parametrize("bucket_rows", [20_000, 2])
def test_passages_match_a_count_of_all_strings(texts, bucket_rows):
    rng = random.Random(5)
    passage = [" ".join(rng.choice(["lorem", "ipsum", "été", "x"]) for _ in range(n)) for n in (40, 60, 300)]
    rows = [f"{rng.random()} {rng.choice(passage)[rng.randrange(60):]} {rng.random()}" for _ in range(25)]
    rows += ["a" * 205, "b" * 200, "ab" * 2500, None, "", passage[0], passage[0]]
    data = [(t or "").encode() for t in rows]
    seen = Counter(b[i:i + 200] for b in data for i in range(len(b) - 199))
    covered = []
    for b in data:
        mark = np.zeros(len(b) + 2, bool)
        for i in range(len(b) - 199):
            if seen[b[i:i + 200]] > 1:
                mark[i + 1:i + 201] = True
        covered.append(mark)
    marks = {i: np.zeros(len(b) + 2, bool) for i, b in enumerate(data)}
    for r in repeated_passages(texts(*rows), bucket_rows).collect():
        marks[r.doc_id][r.begin + 1:r.end + 1] = True
    assert all((marks[i] == covered[i]).all() for i in marks)
    for r in remove_repeats(texts(*rows), texts=True).collect():
        mark = covered[r.doc_id]
        kept = bytes(np.frombuffer(data[r.doc_id], np.uint8)[~mark[1:-1]])
        assert (r.n_bytes, r.n_removed, r.n_spans) == (len(data[r.doc_id]), mark.sum(), (mark[1:] > mark[:-1]).sum())
        assert (bytes(r.kept), r.kept_sha256) == (kept, hashlib.sha256(kept).hexdigest())


def test_languages_of_held_out_documents(spark, small):
    documents = spark.read.parquet(f"{small}/documents.parquet")
    rows = hold_out_languages(documents).join(documents.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert len(rows) > 20 and sum(r.lang == r.lang_pred for r in rows) >= 0.95 * len(rows)


def test_texts_without_letters_have_no_language(texts):
    documents = texts("some plain words", None, "", "12 !?", "more plain words").withColumnRenamed("source", "score")
    found = {r.doc_id: (r.lang_pred, r.score > 0) for r in add_languages(documents, fit_languages(documents)).collect()}
    assert found == {0: ("en", True), 1: ("und", False), 2: ("und", False), 3: ("und", False), 4: ("en", True)}
    assert keep_known_languages(documents).columns == documents.columns
    assert {r.lang_pred for r in add_languages(documents, fit_languages(documents.limit(0))).collect()} == {"und"}


@pytest.mark.parametrize("operator", [link_documents, remove_repeats, keep_known_languages])
def test_empty_tables(texts, operator):
    assert operator(texts("x").limit(0)).count() == 0


def test_prefixes_are_shortened_until_enough_pairs_meet():
    shortest = shortest_prefix(0.8, 0.999)
    assert 1 - (1 - 0.8 ** shortest) ** TREES >= 0.999 > 1 - (1 - 0.8 ** (shortest + 1)) ** TREES
    assert adapted_prefix({8: 1000}, shortest, 0.999) == 8
    assert adapted_prefix({8: 990, 6: 10}, shortest, 0.999) == 6
    assert adapted_prefix({8: 900, 5: 99, 4: 1}, shortest, 0.999) == 5
    assert adapted_prefix({8: 1, 4: 1}, shortest, 0.999) == shortest
    assert adapted_prefix({}, shortest, 0.999) == 8


def test_sets_without_a_common_node_do_not_meet(spark):
    # A chain: each set shares a node with the next one only.
    nodes = spark.createDataFrame([(i, n) for i in range(40) for n in (i, i + 1)], "id bigint, node bigint")
    tasks = {}
    for r in deal_candidates(nodes, 256).collect():
        tasks.setdefault((r.part_a, r.part_b), []).append((r.id, r.part))
    met = [(a, b) for (x, y), rows in tasks.items() for a, p in rows for b, q in rows if a < b and (x == y or p != q)]
    assert {(i, i + 1) for i in range(39)} <= set(met)
    assert len(met) == len(set(met)) < 120
