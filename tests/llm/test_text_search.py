"""Benchmark items and licence notices planted in invented texts."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from sensorlake.llm.common import words
from sensorlake.llm.decontaminate import find_benchmark_items, tokens_of, without_benchmark_items
from sensorlake.llm.licenses import NOTICES, scan_licenses

ITEM = "Anna buys 12 apples and 3 pears for 5 dollars, then gives 12 of them to Bert before the long train ride home."
FILLER = "the quick grey stone rolls over some quiet hill while nobody looks at the pale evening sky"


def filler(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(FILLER.split()) for _ in range(n))


def test_finds_items_with_other_numbers_and_names(spark, texts):
    benchmark = spark.createDataFrame([(7, ITEM), (8, "too short to count"), (9, None), (7, ITEM)], "item_id bigint, text string")
    rng = random.Random(1)
    swapped = ITEM.replace("12", "40").replace("Anna", "Clara").replace("dollars", "euros")
    torn = ITEM.replace("12", "40", 1)
    documents = texts(f"{filler(rng, 30)}. {ITEM} {filler(rng, 30)}", f"{filler(rng, 9)} {swapped}", f"{filler(rng, 5)} {torn}",
                      filler(rng, 200), None, "", ITEM[:30])
    found = {r.doc_id: (r.item_id, r.first_word, r.share, r.changed) for r in find_benchmark_items(documents, benchmark).collect()}
    assert found == {0: (7, 30, 1.0, False), 1: (7, 9, 1.0, True)}
    assert {r.doc_id for r in without_benchmark_items(documents, benchmark).collect()} == {2, 3, 4, 5, 6}


def test_finds_items_with_added_words_and_other_units(spark, texts):
    timed = "The old pump runs for 1 hour and then rests for 2 days before anyone dares to open the heavy door again."
    benchmark = spark.createDataFrame([(7, ITEM), (8, timed)], "item_id bigint, text string")
    added = ITEM.replace("pears", "ripe pears").replace("long", "very long")
    longer = ITEM.replace("Bert", "Maria Garcia Lopez").replace("Anna", "New Neighbour")
    units = timed.replace("1 hour", "2 hours").replace("2 days", "1 day")
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(texts(added, longer, units), benchmark).collect()}
    assert found == {(0, 7), (1, 7), (2, 8)}


def test_changed_values_may_coincide(spark, texts):
    """Every filling of a template that keeps equal values equal is found, whatever else coincides, and no other."""
    item = "In the old shop {0} red apples and {1} green pears cost as much as {2} plums or {0} loaves of dark bread do today."
    benchmark = spark.createDataFrame([(7, item.format(12, 3, 5))], "item_id bigint, text string")
    fillings = [(a, b, c, d) for a in (4, 12) for b in (4, 3) for c in (4, 7) for d in (4, 12)]
    documents = texts(*[item.replace("{0} loaves", f"{d} loaves").format(a, b, c) for a, b, c, d in fillings])
    found = {r.doc_id for r in find_benchmark_items(documents, benchmark).collect()}
    assert found == {i for i, (a, _, _, d) in enumerate(fillings) if a == d}


def test_letter_case_hides_no_item(spark, texts):
    benchmark = spark.createDataFrame([(7, ITEM)], "item_id bigint, text string")
    found = find_benchmark_items(texts(ITEM.upper(), ITEM.lower(), ITEM.title()), benchmark)
    assert {r.doc_id for r in found.collect()} == {0, 1, 2}


def test_long_runs_of_names_and_numbers_are_one_token(texts):
    """Lists of thousands of names or numbers, made up here, as in registers and tables."""
    documents = texts("Ada Bo-Li " * 20_000, "1 2:3 " * 20_000 + "end")
    assert [r[0] for r in documents.orderBy("doc_id").select(F.size(tokens_of(F.col("text")))).collect()] == [1, 2]


def test_long_lists_without_spaces_are_one_word(texts):
    assert texts("1,2.3," * 20_000 + "4 end").select(words(F.col("text"))[1]).first()[0] == "end"


def test_every_notice_is_found_at_any_offset(texts):
    rng = random.Random(2)
    rows = [f"{filler(rng, lead)} {text.upper() if lead % 2 else text} {filler(rng, 40)}"
            for lead, (_, text) in enumerate(NOTICES * 4)]
    found = {(r.doc_id, r.license) for r in scan_licenses(texts(*rows, None, "", "license", filler(rng, 300))).collect()}
    assert {(i, name) for i, (name, _) in enumerate(NOTICES * 4)} <= found
    assert max(d for d, _ in found) < len(rows)


def test_part_of_a_notice_is_not_enough(texts):
    mit = NOTICES[1][1].split()
    documents = texts(" ".join(mit[:len(mit) // 2]), " ".join(mit[:int(len(mit) * 0.9)]))
    assert [r.doc_id for r in scan_licenses(documents).collect()] == [1]


def test_versions_of_a_licence_are_told_apart(texts):
    rng = random.Random(3)
    notices = [(n, t) for n, t in NOTICES if "General Public" in t or "Creative Commons" in t or "reserved" in t]
    documents = texts(*[f"{filler(rng, 20)} {text} {filler(rng, 20)}" for _, text in notices], "some rights are reserved")
    assert {"GPL-2.0", "AGPL-3.0", "LGPL-2.1", "CC-BY-3.0", "LicenseRef-All-Rights-Reserved"} <= {n for n, _ in notices}
    found = {(r.doc_id, r.license) for r in scan_licenses(documents).collect()}
    assert found == {(i, n) for i, (n, _) in enumerate(notices)}


def test_bsd_licences_are_told_apart(texts):
    shared = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
              "following conditions are met: ")
    second = ("2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
              "following disclaimer in the documentation and/or other materials provided with the distribution. ")
    third = ("3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
             "products derived from this software without specific prior written permission. ")
    end = 'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS".'
    documents = texts(shared + second + end, shared + second + third + end, shared)
    assert sorted((r.doc_id, r.license) for r in scan_licenses(documents).collect()) == [
        (0, "BSD-2-Clause"), (1, "BSD-3-Clause"), (2, "BSD-2-Clause OR BSD-3-Clause")]


def test_no_documents_hold_no_notice(texts):
    assert scan_licenses(texts("x").limit(0)).count() == 0
