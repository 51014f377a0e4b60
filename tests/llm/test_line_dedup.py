"""Repeated lines against a plain dynamic-programming edit distance over invented lines."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sensorlake.llm import line_dedup
from sensorlake.llm.line_dedup import count_repeated_lines, drop_repeated_lines, repeated_lines


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


def edited(rng: random.Random, line: str) -> str:
    at = rng.randrange(len(line))
    return rng.choice([line[:at] + line[at + 1:], line[:at] + "x" + line[at:], line[:at] + "z" + line[at + 1:]])


@pytest.mark.parametrize("edits", [1, 2, 3])
def test_matches_pairwise_distances(texts, edits):
    rng = random.Random(edits)
    base = ["".join(rng.choice("abcdeé tn") for _ in range(rng.randrange(18, 40))) for _ in range(12)]
    lines = []
    for _ in range(90):
        line = rng.choice(base)
        for _ in range(rng.randrange(edits + 3)):
            line = edited(rng, line)
        lines.append(line)
    documents = ["\n".join(lines[i:i + 3]) for i in range(0, 90, 3)]
    seen, gone, firsts = {}, set(), []
    for i, line in enumerate(lines):
        if line in seen:
            gone.add((i // 3, i % 3))
            continue
        seen[line] = i
        firsts.append(line)
    late = {b for n, b in enumerate(firsts) if len(b) >= 20 and any(len(a) >= 20 and distance(a, b) <= edits for a in firsts[:n])}
    gone |= {(i // 3, i % 3) for i, line in enumerate(lines) if line in late}
    found = {tuple(r) for r in repeated_lines(texts(*documents), edits).collect()}
    assert found == gone


def test_first_copy_stays_and_emptied_documents_go(texts):
    line, other = "a line that is long enough to count", "something else that is long enough"
    documents = texts(f"{line}\n{other}", line, None, "", f"short\n{line}", "short\nshort")
    kept = {r.doc_id: (r.text, r.n_chars) for r in drop_repeated_lines(documents).collect()}
    assert kept == {0: (f"{line}\n{other}", 70), 2: (None, 0), 3: ("", 0), 4: ("short", 5)}
    assert {r.doc_id: (r.n_lines, r.removed) for r in count_repeated_lines(documents).collect()} == {
        0: (2, []), 1: (1, [0]), 2: (0, []), 3: (1, []), 4: (2, [1]), 5: (2, [0, 1])}


def test_short_lines_repeat_only_equal_ones(texts):
    documents = texts("Read on.\n\n \t\nan unrelated line of some length", "Read on.\n\n \t\nRead in.")
    assert {tuple(r) for r in repeated_lines(documents).collect()} == {(1, 0)}


def test_lines_with_another_number_or_short_word_are_near_copies(texts):
    line = "Page 12 of the report was last changed in May"
    documents = texts(line, line.replace("12", "47"), line.replace("May", "Jul"), line.replace("report", "minutes"))
    assert {tuple(r) for r in repeated_lines(documents).collect()} == {(1, 0), (2, 0)}


def test_mostly_repeated_documents_can_stay_whole(texts):
    line, own = "a line that is long enough to count", "words of its own that fill most of this other document"
    documents = texts(line, f"{line}\n{own}", f"{line}\nand more", line).withColumn("gone", F.lit(1))
    kept = {r.doc_id: r.text for r in drop_repeated_lines(documents, most=0.5).collect()}
    assert kept == {0: line, 1: own, 2: f"{line}\nand more", 3: line}


def test_large_groups_of_near_copies(texts):
    """Hundreds of lines that differ in a number, some of which match only each other."""
    rows = [f"Sensor {i:03d} reports every hour, day and night" for i in range(300)]
    rows += [f"Sensor 1{i} reports every hour, but not at night at all" for i in range(10, 40)]
    assert {tuple(r) for r in repeated_lines(texts(*rows)).collect()} == {(i, 0) for i in range(len(rows)) if i not in (0, 300)}


def test_crowds_match_pairwise_distances(texts):
    """Over a hundred copies of one made-up line, each with letters of its own put in somewhere, and some edited copies of those."""
    rng = random.Random(5)
    base = "".join(rng.choice("abcdefgh tnor") for _ in range(44))
    lines = [base]
    while len(lines) < 140:
        at = rng.randrange(len(base))
        line = base[:at] + "".join(rng.choice("uvwxyzkm") for _ in range(4)) + base[at:]
        lines += [line] if rng.random() < 0.8 else [line, edited(rng, edited(rng, line))]
    lines = list(dict.fromkeys(lines))
    late = {(i, 0) for i, b in enumerate(lines) if any(distance(a, b) <= 3 for a in lines[:i])}
    assert {tuple(r) for r in repeated_lines(texts(*lines)).collect()} == late


def test_copies_changed_in_places_of_their_own_do_not_all_meet(texts, monkeypatch):
    """Made-up copies of a long line, each four letters longer, so that no two match but all share segments."""
    rng = random.Random(6)
    base = "".join(rng.choice("abcdefgh tnor") for _ in range(400))
    rows = [base] + [base[:at] + "uuuu" + base[at:] for at in range(0, 400, 2)]
    pairs, store = [], line_dedup.stored

    def counted(df, label):
        out = store(df, label)
        if label == "line-pairs":
            pairs.append(out.count())
        return out
    monkeypatch.setattr(line_dedup, "stored", counted)
    repeated_lines(texts(*rows)).count()
    assert sum(pairs) < len(rows) ** 2 / 10


def test_empty_table(texts, spark):
    none = texts("x").limit(0)
    assert count_repeated_lines(none).count() == 0
    assert drop_repeated_lines(none).columns == none.columns
