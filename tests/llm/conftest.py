"""Small invented tables for the corpus operators, with the odd rows each must take."""

from __future__ import annotations

import pytest
from made_up_text import prose

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty and long texts, equal texts, a repeated row and clashing column names."""
    passage = prose(1, 60)
    texts = [None, "", " \n\t", "one", prose(2, 40), prose(2, 40), passage, f"{prose(3, 30)} {passage} {prose(4, 30)}", f"{passage} é{passage}", prose(5, 20_000), "a" * 700]
    rows = [(i, t, "en" if i % 3 else None, None if i % 4 == 0 else f"s{i % 2}", len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[4], (None, prose(2, 40), None, None, None)]
    clashing = "score double, id string, same string, kept boolean, shard string, passages string, home int, row string"
    return spark.createDataFrame([(*r, 0.5, "x", "y", False, "z", "p", 1, "r") for r in rows], f"{DOCS}, {clashing}")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
