"""The whole corpus pipeline over documents with repeated rows, missing values and repeated ids."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline


def test_the_mix_holds_whole_and_distinct_documents(spark, tables_odd):
    docs = spark.read.parquet(f"{tables_odd}/documents.parquet")
    mixed = corpus_pipeline.run(spark, tables_odd)
    assert mixed.columns == [*docs.columns, "copy"]
    given = Counter(tuple(r) for r in docs.collect())
    found = Counter(tuple(r)[:-1] for r in mixed.collect())
    assert found and set(found) <= set(given) and max(found.values()) <= 2
    text = docs.columns.index("text")
    assert max(Counter(row[text] for row in found).values()) == 1  # one document of every text
    items = [r.text for r in spark.read.parquet(f"{tables_odd}/benchmark.parquet").collect() if r.text]
    assert any(item in (row[text] or "") for row in given for item in items)
    assert not any(item in (row[text] or "") for row in found for item in items)
