"""The stages of the corpus pipeline that remove text, over a few invented documents."""

from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

from corpus_pipeline import STAGES, run


def test_rare_repeats_go_from_unlike_documents(spark, texts, tmp_path):
    spark.createDataFrame([(1, "an item of eight words that nobody has copied")], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    line = "Subscribe to our weekly letter"
    docs = texts(f"The river rose over its banks in the night\n{line}", f"A recipe for bread needs flour, water and salt\n{line}")
    for name, stage in STAGES:
        if name not in ("languages", "tokens"):
            docs = stage(spark, docs, str(tmp_path))
    assert {r.doc_id: r.text.count(line) for r in docs.collect()} == {0: 1, 1: 0}


def test_whole_run_keeps_one_of_each(spark, tmp_path):
    """Extra columns named like the stages' own do no harm; one document of each group of copies stays."""
    words = [f"word{i}" for i in range(400)]
    unlike = [" ".join(words[i::7]) for i in range(7)]
    rows = [(i, t, "en", 1, 2, 3) for i, t in enumerate([*unlike, unlike[0], unlike[1] + " end", None, "123", "an item that everyone knows by heart in town"])]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, gone int, whole_text int, has_letter int").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, rows[-1][1])], "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r.n_tokens for r in run(spark, str(tmp_path)).collect()}
    assert found.keys() == set(range(7)) and all(found.values())
