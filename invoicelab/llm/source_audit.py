"""How the sources of each language differ in the words they use.

Only terms that occur in enough documents of a language are compared. They are
found without counting the long tail of rare ones: the documents are counted
for short beginnings of terms first, and only terms whose beginning is common
enough are looked at one level further, until whole terms remain. What is
known of a level is sent to the tasks as a bit table of fixed size. Beginnings
are counted by their hashes and can share a bit, which only lets a rare one
through to the next level; whole terms are counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from invoicelab.llm.hashing import Stretches, mixed
from invoicelab.llm.tables import checkpointed, read_corpus_table, small_batches

#: Lengths in bytes of the beginnings that are counted before whole terms. Shorter ones are nearly all common.
LEVELS = (8, 12)
#: Size of the bit table of a level: a megabyte.
BITS = 1 << 23
#: Counts and terms that a task holds before it hands them on.
MOST_COUNTS, MOST_TERMS = 3_000_000, 600_000
#: Shares of a term are whole billionths.
UNIT = 1_000_000_000
#: Terms and sources that are compared in one task.
TILE_TERMS, TILE_SOURCES = 4096, 128

#: Each byte of a text as it stands in terms; a space for those that are in none.
_TERM_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint8)


class BatchTerms:
    """The terms of a batch of texts: runs of ASCII letters and of characters beyond ASCII, in UTF-8.

    Only A to Z are lower-cased. All texts are taken apart at once, and rare
    terms never become Python objects.
    """

    def __init__(self, langs: list[str], texts: pa.Array) -> None:
        texts = texts.cast(pa.large_string())
        edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        data = _TERM_BYTES[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0] : edges[-1]]]
        inside = data != 32
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        heads = edges[:-1][edges[:-1] < edges[-1]] - edges[0]
        begins[heads] = inside[heads]  # a term ends with its text
        starts = np.flatnonzero(begins)
        self.owners = np.searchsorted(edges - edges[0], starts, side="right") - 1
        self.places = np.append(np.cumsum(inside)[starts] - 1, inside.sum())
        self.letters = data[inside]
        self.stretches = Stretches(self.letters)
        self.langs = np.array([crc32(lang.encode("utf-8")) for lang in langs], np.uint64)[self.owners]

    def keys(self, length: int) -> np.ndarray:
        """A hash of each term's language and first ``length`` bytes."""
        starts, ends = self.places[:-1], self.places[1:]
        return mixed(self.stretches.hashes(starts, np.minimum(starts + length, ends)) + self.langs)

    def whole(self, wanted: np.ndarray) -> pa.DictionaryArray:
        """The terms themselves where ``wanted``."""
        buffers = [None, pa.py_buffer(self.places), pa.py_buffer(self.letters)]
        return pa.Array.from_buffers(pa.large_binary(), len(wanted), buffers).filter(pa.array(wanted)).dictionary_encode()


def _candidates(terms: BatchTerms, before: int, common: np.ndarray | None) -> np.ndarray:
    """Which terms have a beginning that was common enough on the level before."""
    if common is None:
        return np.ones(len(terms.owners), bool)
    bit = terms.keys(before) % np.uint64(BITS)
    return (common[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _added(held: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    """Keys and their counts, each key once."""
    keys, place = np.unique(np.concatenate([h[0] for h in held]), return_inverse=True)
    return keys, *(np.bincount(place, np.concatenate(n), len(keys)).astype(np.int64) for n in list(zip(*held, strict=True))[1:])


def _common_beginnings(docs: DataFrame, before: int, common: np.ndarray | None, length: int, least_documents: int) -> np.ndarray:
    """The bit table of the beginnings of ``length`` bytes in enough documents of their language."""
    bits = docs.sparkSession.sparkContext.broadcast(common)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def handed_on() -> pa.RecordBatch:
            keys, documents = _added(held)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(documents)], names=["key", "documents"])

        for batch in small_batches(batches):
            terms = BatchTerms(batch.column("lang").to_pylist(), batch.column("text"))
            known = _candidates(terms, before, bits.value)
            keys, place = np.unique(terms.keys(length)[known], return_inverse=True)
            once = np.unique(terms.owners[known] << 32 | place)  # one per document and beginning
            held.append((keys, np.bincount(once & 0xFFFFFFFF, minlength=len(keys))))
            if sum(len(h[0]) for h in held) > MOST_COUNTS:
                yield handed_on()
        if held:
            yield handed_on()

    counted = docs.select("lang", "text").mapInArrow(count, "key long, documents long").groupBy("key").agg(F.sum("documents").alias("documents"))
    # The bits are put together in words of 64 before they reach the driver.
    bit = F.pmod("key", F.lit(BITS)).alias("bit")
    words = counted.where(F.col("documents") >= least_documents).select(bit).groupBy(F.floor(F.col("bit") / 64).alias("word"))
    found = words.agg(F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).toArrow()
    table = np.zeros(BITS // 64, "<i8")
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint8)


def _whole_terms(docs: DataFrame, before: int, common: np.ndarray | None) -> DataFrame:
    """Documents and occurrences per source of every term whose beginning is common."""
    bits = docs.sparkSession.sparkContext.broadcast(common)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[bytes, int] = {}
        groups: dict[tuple[str, str], int] = {}
        held = []

        def handed_on() -> Iterator[pa.RecordBatch]:
            keys, documents, occurrences = _added(held)
            names = pa.array(numbers, pa.binary())
            for group, number in groups.items():
                a, b = np.searchsorted(keys, [number << 32, (number + 1) << 32])
                arrays = [*(pa.repeat(pa.scalar(x, pa.string()), b - a) for x in group), names.take(pa.array(keys[a:b] & 0xFFFFFFFF))]
                yield pa.RecordBatch.from_arrays([*arrays, pa.array(documents[a:b]), pa.array(occurrences[a:b])], names=["lang", "source", "term", "documents", "n"])
            numbers.clear(), groups.clear(), held.clear()

        for batch in small_batches(batches):
            langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
            terms = BatchTerms(langs, batch.column("text"))
            known = _candidates(terms, before, bits.value)
            found = terms.whole(known)
            number = np.array([numbers.setdefault(t, len(numbers)) for t in found.dictionary.to_pylist()], np.int64)[found.indices.to_numpy()]
            group = np.array([groups.setdefault(g, len(groups)) for g in zip(langs, sources, strict=True)], np.int64)
            once, n = np.unique(terms.owners[known] << 32 | number, return_counts=True)  # one per document and term
            held.append((group[once >> 32] << 32 | once & 0xFFFFFFFF, np.ones(len(once)), n))
            if sum(len(h[0]) for h in held) > MOST_COUNTS or len(numbers) > MOST_TERMS:
                yield from handed_on()
        if held:
            yield from handed_on()

    found = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term binary, documents long, n long")
    return found.groupBy("lang", "source", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("n"))


def common_terms(docs: DataFrame, least_documents: int = 10, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """Documents and occurrences per source of every term in at least ``least_documents`` documents of its language.

    ``docs`` has ``lang``, ``source`` and ``text`` without nulls, and is read
    once per level and once more. Returns ``lang``, ``source``, ``term``, ``n``
    (occurrences in the source) and ``total`` (in the language).
    """
    common, before = None, 0
    for length in levels:
        common, before = _common_beginnings(docs, before, common, length, least_documents), length
    counted = checkpointed(_whole_terms(docs, before, common))
    kept = counted.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.sum("n").alias("total"))
    return counted.join(kept.where(F.col("documents") >= least_documents).drop("documents"), ["lang", "term"]).select(
        "lang", "source", F.decode("term", "UTF-8").alias("term"), "n", "total"
    )


def shares(counts: np.ndarray, total: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(UNIT * (count + 2) / (total + 2 * terms)), by long division in thousands so that nothing overflows."""
    size = total + 2 * terms
    rest, share = counts + 2, np.zeros(np.broadcast_shapes(counts.shape, size.shape), np.int64)
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // size, rest % size
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """The part of each term in the divergence of two sets of shares."""
    return (p - q) ** 2 // (p + q)


def _compare_tile(most_terms: int):
    """The function that compares the sources of one tile over its terms.

    Rows with a term only name a kept term, rows with a source only a source
    with its totals; the others are counts.
    """

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lang, _, a, b = key
        groups = rows[rows["term"].isna()].sort_values(["home", "source"])
        terms = rows[rows["source"].isna()].sort_values("term")
        cells = rows[rows["term"].notna() & rows["source"].notna()]
        if groups.empty:  # no source of the language falls into this tile
            return pd.DataFrame([], columns=["lang", "source", "part", "item", "value"], dtype=object)
        names, homes = groups["source"].to_numpy(), groups["home"].to_numpy()
        words = terms["term"].to_numpy()
        counts = np.zeros((len(words), len(names)), np.int64)
        counts[pd.Index(words).get_indexer(cells["term"]), pd.Index(names).get_indexer(cells["source"])] = cells["n"]
        known = int(groups["kept_terms"].iloc[0])
        p = shares(counts, groups["n"].to_numpy(np.int64), known)
        found = []
        for i, name in enumerate(names):
            others = np.flatnonzero(homes == b)
            if homes[i] == a:
                others = others[others > i]
                values = divergence(p[:, i : i + 1], p[:, others]).sum(axis=0).tolist()
                found += [("pair", x, y, v) for j, v in zip(others, values, strict=True) for x, y in ((name, names[j]), (names[j], name))]
        if a == b and len(words):
            q = shares(terms["n"].to_numpy(np.int64), groups["lang_n"].to_numpy(np.int64)[:1], known)
            for i, name in enumerate(names):
                typical = np.flatnonzero((counts[:, i] > 0) & (p[:, i] > q))
                values = divergence(p[typical, i], q[typical])
                first = np.argsort(-values, kind="stable")[:most_terms]
                found += [("term", name, words[typical[j]], int(values[j])) for j in first]
        out = pd.DataFrame(found, columns=["part", "source", "item", "value"])
        return out.assign(lang=lang)[["lang", "source", "part", "item", "value"]]

    return compare


def audit_sources(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    source_col: str = "source",
    least_documents: int = 10,
    most_terms: int = 10,
) -> DataFrame:
    """Compare every source with the other sources of its language, and name its most typical terms.

    Shares of terms are smoothed by two occurrences and rounded to billionths,
    so all values are whole numbers and exact. Returns ``lang``, ``source``,
    ``part``, ``item``, ``value`` and ``rank``. In part ``pair`` an item is
    another source and the value its divergence over all kept terms, largest
    first. In part ``term`` an item is one of the ``most_terms`` terms that are
    most over-represented against the whole language.

    Nulls count as empty texts. A source without kept terms is compared like
    any other; in a language without kept terms all divergences are 0. Ties go
    to the item that comes first in UTF-8. Repeated rows are documents of their
    own. Other columns are not read.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(a) for c, a in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    cells = checkpointed(common_terms(rows, least_documents))
    terms = cells.groupBy("lang", "term").agg(F.max("total").alias("n"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept_terms"), F.sum("n").alias("lang_n"))
    sizes = cells.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = rows.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left").fillna(0)
    groups = checkpointed(groups)

    most = groups.groupBy("lang").agg(F.count("*").alias("sources"), F.max("kept_terms").alias("terms")).agg(F.max("sources"), F.max("terms")).first()
    source_blocks, term_blocks = (max(1, -(-(n or 0) // size)) for n, size in zip(most, (TILE_SOURCES, TILE_TERMS), strict=True))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    home = F.pmod(F.xxhash64("source"), F.lit(source_blocks)).cast("int")
    block = F.pmod(F.xxhash64("term"), F.lit(term_blocks)).cast("int")
    pair = [F.least("home", "other").alias("a"), F.greatest("home", "other").alias("b")]
    columns = ["lang", "block", "a", "b", "home", "source", "term", "n", "kept_terms", "lang_n"]

    none = lambda name, kind: F.lit(None).cast(kind).alias(name)
    no_totals = [none("kept_terms", "long"), none("lang_n", "long")]
    of_cells = cells.select("lang", "source", "term", "n", home.alias("home"), block.alias("block"), *no_totals, every(source_blocks).alias("other"))
    of_groups = groups.select("*", none("term", "string"), home.alias("home"), every(source_blocks).alias("other")).select("*", every(term_blocks).alias("block"))
    of_terms = terms.select("*", none("source", "string"), *no_totals, block.alias("block"), every(source_blocks).alias("home")).select("*", every(source_blocks).alias("other"))
    tiles = [t.select("*", *pair).select(columns) for t in (of_cells, of_groups, of_terms.where("home <= other"))]
    compared = tiles[0].union(tiles[1]).union(tiles[2]).groupBy("lang", "block", "a", "b").applyInPandas(
        _compare_tile(most_terms), "lang string, source string, part string, item string, value long"
    )
    values = checkpointed(compared).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return values.withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= most_terms))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and each source's typical terms."""
    return audit_sources(read_corpus_table(spark, tables_dir, "documents"))
