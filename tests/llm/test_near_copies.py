"""Near-duplicate components against all pairs of shingle sets."""

from __future__ import annotations

import numpy as np
from made_up_text import prose

from invoicelab.llm.near_copies import linked_to, near_copies, shingle_set, without_near_copies
from invoicelab.llm.repeated_passages import without_repeated_passages


def word_shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components_by_all_pairs(texts, percent=85):
    sets, root = [word_shingles(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    return root


def test_components_equal_all_pairs(spark):
    words = prose(9, 200).split()
    texts = [" ".join(words[:k] + ["changed"] * (k % 4) + words[k:]) for k in range(0, 200, 9)] + [prose(s, 100) for s in range(4)] + ["One two", "one TWO", ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for tile in (2_000_000, 500):  # the second compares in blocks
        found = {r.doc_id: r for r in near_copies(rows, tile_shingles=tile).collect()}
        assert [found[i].component_id for i in range(len(texts))] == components_by_all_pairs(texts)
        assert [found[i].n_shingles for i in range(len(texts))] == [len(word_shingles(t)) for t in texts]


def test_chains_stay_connected():
    sets = [np.arange(i, i + 100, dtype=np.uint64) for i in range(0, 60, 5)]
    assert linked_to(sets, 85) == [0] * len(sets)
    assert linked_to(sets, 95) == list(range(len(sets)))


def test_odd_rows(odd_docs, no_docs):
    found = [(r.doc_id, r.component_id, r.kept) for r in near_copies(odd_docs).collect()]
    assert len(found) == odd_docs.count()
    assert {f for f in found if f[0] in (4, 5, None)} == {(4, 4, True), (5, 4, False), (None, 4, False)}
    assert all(f[2] for f in found if f[0] in (0, 1, 2, 3))
    left = without_near_copies(odd_docs)
    assert left.columns == odd_docs.columns and {r.doc_id for r in left.collect()} == {0, 1, 2, 3, 4, 6, 7, 9, 10}  # 8 is 6 twice over
    assert near_copies(no_docs).count() == 0


def test_one_of_repeated_rows_stays_and_keeps_its_text(spark):
    text, other = prose(20, 100), prose(21, 100)
    rows = [(1, text, "a"), (1, text, "b"), (1, text, "b"), (2, text, "a"), (2, text, "a"), (3, other, "a"), (None, None, "a"), (None, None, "a"), (4, None, "a")]
    left = without_near_copies(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(map(str, [(r.doc_id, r.text) for r in left.collect()])) == sorted(map(str, [(1, text), (3, other), (None, None), (4, None)]))
    assert {r.doc_id: r.text for r in without_repeated_passages(left).collect()} == {1: text, 3: other, None: None, 4: None}


def test_null_text_has_no_shingles():
    assert len(shingle_set(None)) == len(shingle_set(" \t")) == 0
