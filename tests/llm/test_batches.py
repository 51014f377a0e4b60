"""Batches that Python tasks receive."""

from __future__ import annotations

import pyarrow as pa

from sensorlake.llm import collocations
from sensorlake.llm.common import BATCH_BYTES, map_batches


def test_long_texts_come_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], names=["rows", "size"])

    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat(cast(id % 10 AS string), 10000) AS text")
    found = map_batches(texts, sizes, "rows bigint, size bigint").collect()
    assert sum(r.rows for r in found) == 3000
    assert max(r["size"] for r in found) < 2 * BATCH_BYTES


def test_phrases_are_counted_in_small_batches(spark, monkeypatch):
    """Each batch is counted as one part here, and gives its size in place of phrases."""
    def size(texts, sizes, known):
        yield pa.array([str(texts.nbytes)]), [1]

    monkeypatch.setattr(collocations, "row_slices", lambda starts, limit: [(0, len(starts) - 1)])
    monkeypatch.setattr(collocations, "count_part", size)
    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    documents = spark.range(0, 3000, 1, 1).selectExpr("'en' AS lang", "repeat(cast(id % 10 AS string), 10000) AS text")
    found = collocations.count_phrases(documents, (1,)).collect()
    assert max(int(r.phrase) for r in found) < 2 * BATCH_BYTES
