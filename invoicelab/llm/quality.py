"""Quality rules that compare a document's make-up with its language.

Two histograms are taken of every document: its characters by class and its
words by the common words of its language. Their Jensen-Shannon distances to
the same histograms over all documents of the language tell prose from lists,
shouting, symbol noise and repetition. Short documents differ from their
language by chance alone, so the allowed distance falls with length, and
below a least length there is no verdict.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelab.llm.tables import checkpointed, read_corpus_table, small_batches

SYMBOLS = "#*$%&|<>"
#: Character classes, by UTF-8 byte: small and capital letters, digits, white space, symbols, other ASCII, beyond ASCII.
CLASSES = ("small", "capital", "digit", "space", "symbol", "mark", "beyond")
#: Words that a document needs.
LEAST_WORDS = 20
#: Least part of a language's words that makes a word common, so a language has at most 500.
COMMON_SHARE = 0.002
#: Least words of a language that make a reference: its rarest common words are then seen ten times.
KNOWN_WORDS = 5000
#: Allowed distances: a floor and a part that falls with the root of the word count.
CHAR_LIMIT, WORD_LIMIT = (0.12, 1.2), (0.13, 2.4)


def _class_of_bytes() -> np.ndarray:
    """The class of each byte value; continuation bytes of UTF-8 have none (the last number)."""
    table = np.full(256, CLASSES.index("mark"), np.uint8)
    for name, members in (("small", range(97, 123)), ("capital", range(65, 91)), ("digit", range(48, 58)), ("space", [32, *range(9, 14)]), ("symbol", map(ord, SYMBOLS))):
        table[list(members)] = CLASSES.index(name)
    table[0x80:0xC0] = len(CLASSES)
    table[0xC0:] = CLASSES.index("beyond")
    return table


BYTE_CLASS = _class_of_bytes()


def words_of(text: str) -> list[bytes]:
    """Runs of anything but ASCII white space, as UTF-8."""
    return text.encode("utf-8").split()


def class_counts(text: str) -> np.ndarray:
    """Characters of each class."""
    data = np.frombuffer(text.encode("utf-8"), np.uint8)
    return np.bincount(BYTE_CLASS[data], minlength=len(CLASSES) + 1)[: len(CLASSES)]


def js_distance(a: np.ndarray, b: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms, from 0 to 1."""
    p, q = a / max(a.sum(), 1), b / max(b.sum(), 1)
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        parts = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return float(np.sqrt(max(parts.sum() / 2, 0)))


def repeated_words(words: list[bytes], window: int = 8) -> int:
    """Words covered by a run of ``window`` words that the text has twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    runs = np.zeros(n, np.uint64)
    for k in range(window):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + (hashes[k : k + n] ^ (hashes[k : k + n] >> np.uint64(29)))
    _, name, count = np.unique(runs, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(count[name] > 1)
    if not len(starts):
        return 0
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return len(lines) - len(set(lines))


def language_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> dict[str, dict]:
    """Character classes and common words of each language, counted over all documents.

    Every language with ``KNOWN_WORDS`` words has a reference, however small
    its part of the corpus. Each has at most 500 common words, so the size of
    all grows with the number of languages only.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 2500):  # few enough for their words to fit in memory
            counts: dict[str, Counter[bytes]] = {}
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if lang is None or not text:
                    continue
                counter = counts.setdefault(lang, Counter())
                words = words_of(text)
                counter.update(words)
                counter[b" words"] += len(words)
                for name, n in zip(CLASSES, class_counts(text).tolist(), strict=True):
                    counter[b" " + name.encode()] += n
            for lang, counter in counts.items():
                words = pa.array(counter, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(lang, len(words)), words, pa.array(counter.values(), pa.int64())], names=["lang", "word", "n"]
                )

    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    counted = checkpointed(rows.mapInArrow(count, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")))
    # Each total is there 64 times, so the words of one large language spread over as many tasks.
    totals = counted.where((F.col("word") == " words") & (F.col("n") >= KNOWN_WORDS)).select(
        "lang", F.col("n").alias("total"), F.explode(F.sequence(F.lit(0), F.lit(63))).alias("part")
    )
    parted = counted.withColumn("part", F.pmod(F.xxhash64("word"), F.lit(64)).cast("int"))
    common = parted.join(totals, ["lang", "part"]).where(F.col("word").startswith(" ") | ((F.col("n") >= COMMON_SHARE * F.col("total")) & F.col("word").rlike(r"\p{L}")))
    references: dict[str, dict] = {}
    for row in common.select("lang", "word", "n").collect():
        references.setdefault(row.lang, {})[row.word] = row.n
    return {lang: _reference(found) for lang, found in references.items()}


def _reference(found: dict[str, int]) -> dict:
    words = sorted(w for w in found if not w.startswith(" "))
    counts = [found[w] for w in words]
    return {
        "classes": np.array([found.get(f" {c}", 0) for c in CLASSES], float),
        "place": {w.encode("utf-8"): i for i, w in enumerate(words)},
        "words": np.array([*counts, found[" words"] - sum(counts)], float),
    }


def distances(words: list[bytes], classes: np.ndarray, reference: dict) -> tuple[float, float]:
    """Distances of a document's character classes and common words to a language's."""
    other = len(reference["place"])
    places = np.fromiter(map(reference["place"].get, words, repeat(other)), np.int64, len(words))
    return js_distance(classes, reference["classes"]), js_distance(np.bincount(places, minlength=other + 1), reference["words"])


MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, char_distance double, word_distance double, base_failed boolean, kept boolean"


def has_enough_words(text: Column | str) -> Column:
    """Whether a text has as many words as a document needs."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")) >= LEAST_WORDS


def judge_text(text: str | None, lang: str | None, references: dict[str, dict], least_words: int = LEAST_WORDS) -> tuple:
    """The measures and the verdict of one document, in the order of ``MEASURES``."""
    text = text or ""
    words = words_of(text)
    n, classes = len(words), class_counts(text)
    repeats = repeated_words(words)
    failed = n < least_words or 100 * repeats > 30 * n
    base = n, int(classes.sum() - classes[CLASSES.index("space")]), int(classes[CLASSES.index("symbol")]), repeated_lines(text), repeats
    near = references.values() if lang is None else [references[lang]] if lang in references else []
    if not n or not near:
        return *base, None, None, failed, not failed
    chars, common = min((distances(words, classes, r) for r in near), key=sum)
    fits = all(d <= floor + noise / n**0.5 for d, (floor, noise) in ((chars, CHAR_LIMIT), (common, WORD_LIMIT)))
    return *base, chars, common, failed, fits and not failed


def with_quality(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", out_col: str = "quality_rules") -> DataFrame:
    """``docs`` with a struct of measures and the verdict ``kept`` for every document.

    A document fails when it has under 20 words, when over 30 % of its words
    lie in repeated runs of 8 words, or when its characters or common words are
    further from its language's than its length explains. Documents of a null
    language are held against the nearest one; those of a language with too
    little text for a reference only have to pass the first two rules. Null
    texts count as empty, and empty ones fail. A column named ``out_col`` is
    replaced; other columns, repeated rows and ties stay as they are. ``docs``
    is read twice.
    """
    references = docs.sparkSession.sparkContext.broadcast(language_references(docs, text_col, lang_col))

    @F.pandas_udf(MEASURES)
    def judge(texts: pd.Series, langs: pd.Series) -> pd.DataFrame:
        rows = [judge_text(t, lang, references.value) for t, lang in zip(texts, langs, strict=True)]
        return pd.DataFrame(rows, columns=[c.split()[0] for c in MEASURES.split(", ")])

    return docs.withColumn(out_col, judge(F.col(f"`{text_col}`"), F.col(f"`{lang_col}`").cast("string")))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, measures and verdict of every document."""
    docs = read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return with_quality(docs).select("doc_id", "quality_rules.*")
