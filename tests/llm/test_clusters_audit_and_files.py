"""Clusters, source divergence and token files against plain versions of their definitions."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from made_up_text import prose
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from invoicelab.llm import source_audit
from invoicelab.llm.clusters import Centroids, cluster_vectors
from invoicelab.llm.source_audit import audit_sources, shares
from invoicelab.llm.token_files import TokenFile, read_token_files, token_file, write_token_files

WORDS = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def nearest_by_definition(vectors, centroids):
    gaps = ((vectors[:, None, :] - centroids[None]) ** 2).sum(axis=2)
    return gaps.argmin(axis=1), gaps.min(axis=1)


@pytest.mark.parametrize("k, high", [(1, 5), (7, 2), (40, 4), (40, 300)])
def test_the_search_finds_the_nearest_centroid_and_the_smaller_number_on_ties(k, high):
    draw = np.random.default_rng(k)
    centroids, vectors = draw.integers(-high, high, (k, 3)), draw.integers(-high, high, (2000, 3))
    best, distance = Centroids(centroids).nearest(vectors)
    expected = nearest_by_definition(vectors, centroids)
    assert (best == expected[0]).all() and (distance == expected[1]).all()


def test_clusters_follow_their_definition(spark):
    draw = np.random.default_rng(4)
    vectors = draw.integers(-3, 4, (300, 4)) / 2
    odd = [(300, None), (301, [1.0, None, 0.0, 0.0]), (302, [float("nan")] * 4), (303, [1.0]), (304, [float("inf")] * 4), (5, vectors[5].tolist())]
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)] + [(*r, "x") for r in odd], "vec_id long, embedding array<float>, cluster string")
    found, places = cluster_vectors(table, F.col("id"), k=12, rounds=3, size=4, scale=3)
    whole = np.floor(np.concatenate([vectors, vectors[5:6]]) * 3).astype(int)
    ids = [*range(300), 5]
    centroids = whole[sorted(range(301), key=lambda i: (ids[i], i))[:12]]
    for _ in range(3):
        best = nearest_by_definition(whole, centroids)[0]
        centroids = np.array([whole[best == c].sum(axis=0) // (best == c).sum() if (best == c).any() else centroids[c] for c in range(12)])
    best, distance = nearest_by_definition(whole, centroids)
    assert (places == centroids).all()
    assert Counter(tuple(r) for r in found.collect()) == Counter(zip(ids, best.tolist(), distance.tolist(), strict=True))
    assert cluster_vectors(table.limit(0), F.col("id"), size=4)[0].count() == 0
    assert cluster_vectors(table.where("vec_id < 3"), F.col("id"), size=4)[0].agg(F.sum("distance")).first()[0] == 0


def audit_by_definition(docs, least):
    """The audit worked out term by term in plain Python."""
    counts, seen, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in docs:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        counts[lang, source].update(terms)
        seen[lang].update(set(terms))
        groups[lang].add(source)
    rows = set()
    for lang, sources in groups.items():
        kept = sorted(t for t, n in seen[lang].items() if n >= least)
        whole = sum((counts[lang, s] for s in sources), Counter())
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[k] for k in kept) + 2 * len(kept)) for t in kept}
        p = {s: share(counts[lang, s]) for s in sources}
        q = share(whole)
        gap = lambda a, b: (a - b) ** 2 // (a + b)
        for s in sources:
            pairs = [(sum(gap(p[s][t], p[o][t]) for t in kept), o) for o in sources - {s}]
            typical = [(gap(p[s][t], q[t]), t) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", typical, 10)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                rows |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return rows


@pytest.mark.parametrize("tile", [(4096, 128), (3, 2)])
def test_the_audit_follows_its_definition(spark, monkeypatch, tile):
    monkeypatch.setattr(source_audit, "TILE_TERMS", tile[0])
    monkeypatch.setattr(source_audit, "TILE_SOURCES", tile[1])
    draw = random.Random(8)
    words = [*prose(1, 30).split(), "Élan", "élan", "ab", "abcd", "abcdefgh", "abcdefghi", "中文", "x" * 3000]
    docs = [(draw.choice(["en", "de"]), draw.choice("abcde"), " ".join(draw.choices(words, k=12)) + draw.choice(["", "-It's", " 12AB"])) for _ in range(150)]
    docs += [("fr", "a", "un deux"), ("fr", "b", ""), ("", "", "alone"), docs[0]]
    table = spark.createDataFrame([(lang or None, source or None, text or None, 1) for lang, source, text in docs], "lang string, source string, text string, value int")
    found = audit_sources(table, least_documents=10).select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == audit_by_definition(docs, 10)


def test_shares_are_exact_for_large_counts():
    counts, total = np.array([0, 10**15 - 7, 3]), np.array([10**15])
    assert shares(counts, total, 3).tolist() == [1 + 10**9 * (int(c) + 2) // (10**15 + 6) for c in counts]


def test_the_audit_takes_odd_and_empty_tables(odd_docs, no_docs):
    pairs = audit_sources(odd_docs).where("part = 'pair'").count()
    groups = odd_docs.fillna("", ["lang", "source"]).select("lang", "source").distinct().groupBy("lang").count().collect()
    assert pairs == sum(g["count"] * (g["count"] - 1) for g in groups)
    assert audit_sources(no_docs).count() == 0


def test_any_token_of_a_file_can_be_read_alone():
    draw = np.random.default_rng(2)
    documents = [draw.integers(0, high, n, dtype=np.uint32) for high, n in ((200, 70), (2**32, 1000), (70_000, 0), (60_000, 5000))]
    data = token_file([3, None, 0, -5], [d.tobytes() for d in documents], (4, 2))
    file = TokenFile(data + b"\n")
    assert file.doc_ids == [3, None, 0, -5] and file.place == (4, 2)
    assert all((file.document(i) == d).all() for i, d in enumerate(documents))
    places = draw.integers(0, 6070, 500)
    assert (file.tokens(places) == np.concatenate(documents)[places]).all() and len(file.tokens(np.zeros(0, int))) == 0


@pytest.mark.parametrize("file_tokens", [1 << 24, 50])
def test_written_documents_come_back_in_order(spark, tmp_path, odd_docs, no_docs, file_tokens):
    library = Tokenizer.from_file(WORDS)
    strange = ["ΣΑΣ İ, İ. ﬁ é, é.", "x\x1cy\x85z　!", "it's 12½, 3² <|endoftext|>don't.", "中文, test!!", "ab" * 3000 + "."]
    rows = odd_docs.select("doc_id", "text", "id").union(spark.createDataFrame(list(enumerate(strange, -2)), "doc_id long, text string").selectExpr("*", "'x'"))
    write_token_files(rows, WORDS, f"{tmp_path}/tokens", file_tokens=file_tokens)
    found = sorted(read_token_files(spark, f"{tmp_path}/tokens").collect(), key=lambda r: r.start)
    encoded = Counter((r.doc_id, np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4").tobytes()) for r in rows.collect())
    assert Counter((r.doc_id, bytes(r.ids)) for r in found) == encoded
    assert [r.start for r in found] == np.cumsum([0, *(len(r.ids) // 4 for r in found[:-1])]).tolist()
    ids = [r.doc_id for r in found]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    write_token_files(no_docs, WORDS, f"{tmp_path}/none")
    assert read_token_files(spark, f"{tmp_path}/none").count() == 0
