"""Encoding against the tokenizers library; packing against its rules and lower bounds."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from invoicelab.llm.bpe import encode_texts
from invoicelab.llm.packing import best_fit_decreasing, fewest_sequences, offsets_in, pack_documents, repacked

FOLDER = os.environ["TOKENIZER_DIR"]
WORDS, BYTES = f"{FOLDER}/word_bpe_49k.json", f"{FOLDER}/byte_bpe_50k.json"


def test_ids_and_decoded_texts_equal_the_library(spark, odd_docs, no_docs):
    library = Tokenizer.from_file(WORDS)
    strange = ["ΣΑΣ İ ﬁ é", "x\x1cy\x85z　!", "it's 12½ <|endoftext|>don't", "中文 test!!", "ab" * 3000]
    rows = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(strange, 100)), "doc_id long, text string"))
    texts = defaultdict(set)
    for row in rows.collect():
        texts[row.doc_id].add(row.text or "")
    for row in encode_texts(rows, WORDS).collect():
        expected = [library.encode(t, add_special_tokens=False).ids for t in texts[row.doc_id]]
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids in expected and row.decoded == library.decode(ids, skip_special_tokens=False)
    assert encode_texts(no_docs, WORDS).count() == 0


def test_packed_pieces_hold_every_token_once(odd_docs, no_docs):
    library = Tokenizer.from_file(BYTES)
    pieces, fill = defaultdict(list), defaultdict(list)
    for row in pack_documents(odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]), BYTES, partition_pieces=8).collect():
        pieces[row.doc_id].append(row)
        fill[row.sequence_id].append((row.offset, row.length))
    for row in odd_docs.where("doc_id is not null").collect():
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        ordered = sorted(pieces[row.doc_id], key=lambda p: p.piece)
        assert [p.ids_crc32 for p in ordered] == [zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in ordered]
        assert sum(p.length for p in ordered) == len(ids) and all(p.length == 1024 for p in ordered[1:])
    for spans in fill.values():
        ends = np.cumsum([length for _, length in sorted(spans)])
        assert [o for o, _ in sorted(spans)] == [0, *ends[:-1]] and ends[-1] <= 1024
    assert pack_documents(no_docs, BYTES).count() == 0


@pytest.mark.parametrize("lengths, least", [([6, 6, 6], 3), ([5, 5, 5, 5], 2), ([4, 4, 4, 4], 2), ([10], 1), ([7, 3, 7, 3], 2)])
def test_bounds_and_best_fit_agree_on_small_cases(lengths, least):
    lengths = np.array(lengths)
    assert fewest_sequences(lengths, 10) == least == best_fit_decreasing(lengths, 10)[1]


def test_sequences_with_space_are_packed_again():
    lengths = np.array([6, 5, 3, 3, 2, 2, 2, 2, 5])  # longest first needs one sequence more than necessary
    lengths = np.concatenate([lengths, [4, 3, 3, 4, 3, 3]])
    bins, count = best_fit_decreasing(lengths, 10)
    new, fewer = repacked(lengths, bins.copy(), count, 10, fewest_sequences(lengths, 10))
    assert fewer == fewest_sequences(lengths, 10) <= count and np.bincount(new, lengths).max() <= 10 and len(set(new.tolist())) == fewer
    offsets = offsets_in(lengths, new)
    for b in range(fewer):
        spans = sorted(zip(offsets[new == b], lengths[new == b]))
        assert [o for o, _ in spans] == np.cumsum([0, *(n for _, n in spans[:-1])]).tolist()


def test_very_long_white_space_gives_the_ids_of_the_library(spark):
    library = Tokenizer.from_file(BYTES)
    texts = [" " * 2_000_000, "a" + " \n" * 60_000 + "b c", "\t" * 50_000 + "<|endoftext|>x", " " * 49_999 + "1"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(spark.createDataFrame([(None, "a b"), (None, "a b"), (None, None)], "doc_id long, text string"))
    found = pack_documents(rows, BYTES).collect()
    for i, text in enumerate(texts):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], "<u4")
        pieces = sorted((r for r in found if r.doc_id == i), key=lambda r: r.piece)
        assert [p.ids_crc32 for p in pieces] == [zlib.crc32(ids[p.start : p.start + p.length].tobytes()) for p in pieces] and sum(p.length for p in pieces) == len(ids)
    assert sorted(r.length for r in found if r.doc_id is None) == [1, 3, 3]
