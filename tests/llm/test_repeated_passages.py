"""Removal of repeated passages against every 200-byte string of small corpora."""

from __future__ import annotations

from collections import Counter

import pytest

from invoicelab.llm.repeated_passages import cut_repeated_passages, repeated_spans, without_repeated_passages
from pyspark.sql import functions as F


def kept_by_definition(texts, length=200):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = set()
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone.update(range(i, i + length))
        out.append(bytes(b for i, b in enumerate(d) if i not in gone))
    return out


def test_kept_bytes_follow_the_definition(odd_docs, no_docs):
    docs = odd_docs.where("doc_id is null or doc_id <> 9")
    found = cut_repeated_passages(docs, out_col="cut").collect()
    assert sorted(bytes(r.cut.kept) for r in found) == sorted(kept_by_definition([r.text for r in found]))
    assert all(r.passages == "p" for r in found)
    assert cut_repeated_passages(no_docs).count() == 0


@pytest.mark.parametrize("large_class", [1, 16_384])
def test_large_classes_give_the_same_spans(odd_docs, large_class):
    rows = odd_docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_key"), "text")
    found = {(r.id, r.text_key): {b for s in r.spans for b in range(s.start, s.end)} for r in repeated_spans(rows, "bigint", large_class).collect()}
    whole = next(v for k, v in found.items() if k[0] == 6)
    assert min(whole) == 0 and {k[0] for k in found} == {4, 5, None, 6, 7, 8, 10}


def test_texts_keep_their_columns_and_nulls(odd_docs):
    left = without_repeated_passages(odd_docs)
    assert left.columns == odd_docs.columns
    by_id = {r.doc_id: r.text for r in left.collect()}
    assert by_id[0] is None and by_id[1] == "" and by_id[6] == "" and by_id[3] == "one"
