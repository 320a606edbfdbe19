"""Toxic passages: the highest-scoring runs of words of a document.

Every word has a log-odds weight, learned from labelled documents. Words are
too many to count each well, so the toxic share of a word has a Dirichlet
prior centred on that of its beginning, and so on down to one share for all
words. A linear scan finds each passage whose weights sum highest. Chance
alone makes a long document's best passage score more, by extreme-value
theory with the logarithm of its length; passages are measured beyond that.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from math import log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelab.llm.tables import read_corpus_table, small_batches

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the beginnings that a word's prior rests on, from the shortest; 0 is the whole word.
BEGINNINGS = (3, 5, 7, 0)
#: Beginnings and words share this many counters, which bounds the model's size.
COUNTERS = 1 << 20
#: Weight of a prior, in words.
PRIOR = 5.0
#: What each word costs a passage, so that chance runs end.
COST = 1.0


def lower_words(text: str | None) -> list[str]:
    """The words of a text in lower case, each at its place in the text; lower-casing first could split a word."""
    return [word.lower() for word in WORD.findall(text or "")]


def counters_of(word: str) -> tuple[int, ...]:
    """The counters of a word's beginnings."""
    return tuple([crc32(f"{n}{word[:n] if n else word}".encode()) % COUNTERS for n in BEGINNINGS])


class Places(dict):
    """Words mapped to their counters, worked out when first asked for; holds at most ``keep`` words."""

    def __init__(self, make, keep: int = 300_000) -> None:
        super().__init__()
        self.make, self.keep = make, keep

    def __missing__(self, word: str):
        if len(self) >= self.keep:
            self.clear()
        value = self[word] = self.make(word)
        return value


def count_words(labelled: DataFrame) -> np.ndarray:
    """Words in clean and in toxic documents per counter; ``labelled`` has ``text`` and ``toxic``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = Places(lambda word: (counters_of(word), tuple(c + COUNTERS for c in counters_of(word))))
        totals = np.zeros(2 * COUNTERS, np.int64)
        for batch in small_batches(batches):
            found = array("q")
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                for word in set(lower_words(text)):
                    found.extend(places[word][toxic])
            totals += np.bincount(np.frombuffer(found, np.int64), minlength=2 * COUNTERS)
        used = np.flatnonzero(totals)
        for start in range(0, len(used), 50_000):
            part = used[start : start + 50_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(totals[part])], names=["counter", "n"])

    sums = labelled.mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(2 * COUNTERS, np.float32)
    totals[sums["counter"].to_numpy()] = sums["n"].to_numpy()
    return totals.reshape(2, COUNTERS)


def word_weights(counts: np.ndarray):
    """The function that gives a word's log-odds of toxic text against all text, less ``COST``."""
    total = counts.sum(axis=1, dtype=float) + 1
    base = float(total[1] / total.sum())
    clean, toxic = (array("f", c.astype(np.float32).tobytes()) for c in counts)
    start = log(base / (1 - base)) + COST

    def weight(word: str) -> float:
        share = base
        for c in counters_of(word):
            bad = toxic[c]
            share = (bad + PRIOR * share) / (bad + clean[c] + PRIOR)
        return log(share / (1 - share)) - start

    return weight


def best_passages(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal scoring runs: first word, word after the last, and sum (Ruzzo and Tompa's linear scan)."""
    sums = np.cumsum(weights)
    done: list[tuple[int, int, float]] = []
    runs: list[tuple[int, int, float, float, int]] = []  # first, end, sum before, sum after, nearest run with a lower sum before
    for i in np.flatnonzero(weights > 0).tolist():
        first, before, after = i, float(sums[i - 1]) if i else 0.0, float(sums[i])
        lower = len(runs) - 1
        while True:
            while lower >= 0 and runs[lower][2] >= before:
                lower = runs[lower][4]
            if lower < 0:  # nothing earlier can grow any more
                done += [(r[0], r[1], r[3] - r[2]) for r in runs]
                runs = [(first, i + 1, before, after, -1)]
                break
            if runs[lower][3] >= after:
                runs.append((first, i + 1, before, after, lower))
                break
            first, before = runs[lower][0], runs[lower][2]
            del runs[lower:]
            lower -= 1
    return done + [(r[0], r[1], r[3] - r[2]) for r in runs]


def _fit_chance(words: np.ndarray, best: np.ndarray) -> tuple[float, float, float]:
    """Extreme-value law of clean documents' best passages: location at + slope * ln(words), and scale."""
    kept = np.ones(len(words), bool)
    at, slope, scale = 0.0, 0.0, 1.0
    for _ in range(3):  # mislabelled documents lie far out and are left aside
        if np.ptp(np.log(words[kept])) > 0:
            slope, at = np.polyfit(np.log(words[kept]), best[kept], 1)
            slope = max(slope, 0.0)
        else:
            at = float(best[kept].mean())
        rest = best - at - slope * np.log(words)
        scale = max(float(np.std(rest[kept])) * 6**0.5 / np.pi, 0.1)
        kept = np.abs(rest) <= 5 * scale
    return at - 0.5772 * scale, slope, scale


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic curve, by Newton's method with a light pull to zero."""
    a, b = 0.0, 0.0
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a + b * x, -30, 30)))
        w = p * (1 - p)
        slope = np.array([(y - p).sum() - 0.01 * a, ((y - p) * x).sum() - 0.01 * b])
        bend = np.array([[w.sum() + 0.01, (w * x).sum()], [(w * x).sum(), (w * x * x).sum() + 0.01]])
        step = np.linalg.solve(bend, slope)
        a, b = a + step[0], b + step[1]
        if np.abs(step).max() < 1e-8:
            break
    return float(a), max(float(b), 0.0)


class Evidence:
    """Sums a document's passages beyond chance and turns the sum into a probability."""

    def __init__(self, words: np.ndarray, best: np.ndarray, toxic: np.ndarray) -> None:
        """The chance level, from the best passage of each labelled document."""
        clean = toxic == 0
        self.chance = _fit_chance(np.maximum(words[clean], 1), best[clean]) if clean.any() else (0.0, 0.0, 1.0)
        self.curve = (-2.0, 1.0)

    def learn(self, sums: np.ndarray, toxic: np.ndarray) -> None:
        """The probabilities, from the sums of labelled documents."""
        if len(set(toxic.tolist())) == 2:
            self.curve = _fit_logistic(np.log1p(sums), toxic)

    def beyond(self, score: float, words: int) -> float:
        """A passage's score beyond chance, in scales of the extreme-value law."""
        at, slope, scale = self.chance
        return (score - at - slope * np.log(max(words, 1))) / scale

    def sum(self, scores: list[float], words: int) -> float:
        return sum(max(0.0, self.beyond(s, words)) for s in scores)

    def probability(self, scores: list[float], words: int) -> float:
        a, b = self.curve
        return float(1 / (1 + np.exp(-(a + b * np.log1p(self.sum(scores, words))))))


#: A passage this far beyond chance would come up in one clean document of a hundred.
SIGNIFICANT = 4.6


def score_toxicity(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probability that each document is toxic, and its significant toxic passages.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1). A fifth of it, by a hash
    of the text, sets the chance level and the probabilities; the rest the
    word weights. The model is a fixed number of counters. Returns the id,
    ``score``, ``words`` and ``passages`` (character ``start`` and ``end``
    and ``score`` beyond chance), one row per row of ``docs``. Null and empty
    texts have no passages and the lowest score. Without labels every
    document scores the same or by chance alone. Other columns are not read.
    """
    spark = docs.sparkSession
    usable = labelled.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    for_curve = F.pmod(F.xxhash64(F.coalesce("text", F.lit(""))), F.lit(5)) == 0
    weights = spark.sparkContext.broadcast(count_words(usable.where(~for_curve)))

    def passages_of(texts: list[str | None], places: Places) -> Iterator[tuple[list[str], list[tuple[int, int, float]]]]:
        for text in texts:
            words = lower_words(text)
            yield words, best_passages(np.fromiter(map(places.__getitem__, words), float, len(words)))

    def measured(of_scores) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Label, words and one number from all passages of each document that sets the probabilities."""

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            places = Places(word_weights(weights.value))
            for batch in small_batches(batches):
                found = [(len(words), [p[2] for p in passages]) for words, passages in passages_of(batch.column("text").to_pylist(), places)]
                numbers = pa.array([float(of_scores(scores, n)) for n, scores in found], pa.float64())
                yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array([n for n, _ in found], pa.float64()), numbers], names=["toxic", "words", "number"])

        seen = usable.where(for_curve).mapInArrow(measure, "toxic int, words double, number double").toArrow()
        return tuple(seen[c].to_numpy() for c in ("words", "number", "toxic"))

    evidence = Evidence(*measured(lambda scores, words: max(scores, default=0.0)))
    evidence.learn(*measured(evidence.sum)[1:])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = Places(word_weights(weights.value))
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
        for batch in small_batches(batches):
            texts = batch.column(1).to_pylist()
            scores, lengths, spans = [], [], []
            for text, (words, passages) in zip(texts, passages_of(texts, places), strict=True):
                n = len(words)
                scores.append(evidence.probability([p[2] for p in passages], n))
                lengths.append(n)
                far = [(a, b, evidence.beyond(s, n)) for a, b, s in passages if evidence.beyond(s, n) >= SIGNIFICANT]
                at = [m.span() for m in WORD.finditer(text)] if far else []
                spans.append([{"start": at[a][0], "end": at[b - 1][1], "score": float(s)} for a, b, s in far])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores, pa.float64()), pa.array(lengths, pa.int64()), pa.array(spans, kind)],
                names=["id", "score", "words", "passages"],
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    scored = rows.mapInArrow(score, f"id {kind}, score double, words long, passages array<struct<start:int,end:int,score:double>>")
    return scored.withColumnRenamed("id", id_col)


def toxic_documents(spark: SparkSession, tables_dir: str, most_labels: int = 200_000) -> DataFrame:
    """Toxicity of every document, learned from labels outside the held-out fifth of the ids.

    At most ``most_labels`` labelled documents are learned from, chosen by a
    hash of their id, so that their ids can be sent to every task.
    """
    docs = read_corpus_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_corpus_table(spark, tables_dir, "labels").where(~held_out & F.col("toxic").isNotNull())
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_labels).select("doc_id", "toxic")
    scored = score_toxicity(docs, docs.join(F.broadcast(chosen), "doc_id").select("text", "toxic"))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages"
    )
