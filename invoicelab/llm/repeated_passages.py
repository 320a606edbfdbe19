"""Removal of long byte strings that occur more than once in the corpus.

This is the question a suffix array answers, asked block by block. A cover of
sample positions stands for all positions: whenever two strings of ``LENGTH``
bytes are equal, both have a sample at the same place inside, because samples
are chosen by content. The corpus is then sorted one block of equal samples at
a time:

* samples that occur once are dropped, which leaves most text untouched;
* samples whose whole surroundings occur again settle every string around them
  at once, so long repeats never have to be compared byte by byte;
* the others lie near the ends of repeats. Only they are sent with their
  surroundings, and the strings around equal samples are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelab.llm.hashing import Stretches, mixed
from invoicelab.llm.tables import checkpointed, free_shuffles, read_corpus_table, whole_groups

#: Bytes of a repeated string, and of the sample inside it.
LENGTH, SAMPLE = 200, 32
#: Most bytes of a string that can lie before its sample.
BEFORE = LENGTH - SAMPLE
#: Classes of equal samples with more surroundings than this are compared string by string across tasks.
LARGE_CLASS = 8_192


def sample_positions(stretches: Stretches) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the sample strings: the leftmost least hash inside every string of ``LENGTH`` bytes."""
    hashes = stretches.of_length(SAMPLE)
    places = np.arange(len(hashes), dtype=np.uint64)
    least = (hashes & np.uint64(0xFFFFFFFF00000000)) | places
    width, covered = BEFORE + 1, 1
    if len(least) < width:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    chosen = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    chosen = chosen[np.concatenate([[True], chosen[1:] != chosen[:-1]])]
    return chosen, hashes[chosen]


def _samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each sample with the hash of all bytes that strings around it can reach."""
    names = ["id", "text_key", "place", "sample", "around"]
    for batch in batches:
        for start in range(0, batch.num_rows, 1000):
            part = batch.slice(start, 1000)
            owners, columns = [], ([], [], [])
            for row, text in enumerate(part.column("text").to_pylist()):
                data = np.frombuffer((text or "").encode("utf-8"), np.uint8)
                if len(data) < LENGTH:
                    continue
                stretches = Stretches(data)
                places, hashes = sample_positions(stretches)
                left, right = np.maximum(places - BEFORE, 0), np.minimum(places + LENGTH, len(data))
                edge = ((places - left) * 1000 + right - places).astype(np.uint64)
                owners.append(np.full(len(places), row))
                for column, values in zip(columns, (places, hashes, stretches.hashes(left, right) ^ mixed(edge)), strict=True):
                    column.append(values)
            if owners:
                rows = pa.array(np.concatenate(owners))
                place, sample, around = (np.concatenate(c) for c in columns)
                arrays = [part.column("id").take(rows), part.column("text_key").take(rows)]
                arrays += [pa.array(place.astype(np.int32)), pa.array(sample.view(np.int64)), pa.array(around.view(np.int64))]
                yield pa.RecordBatch.from_arrays(arrays, names=names)


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each asked sample of a document."""
    for batch in batches:
        for start in range(0, batch.num_rows, 200):
            part = batch.slice(start, 200)
            asked = part.column("asked")
            rows, flat = pa.compute.list_parent_indices(asked), asked.flatten()
            places = flat.field("place").to_numpy(zero_copy_only=False)
            texts = [t.encode("utf-8") for t in part.column("text").to_pylist()]
            left = np.maximum(places - BEFORE, 0)
            around = [texts[r][a : p + LENGTH] for r, a, p in zip(rows.to_numpy(), left.tolist(), places.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(rows), part.column("text_key").take(rows), flat.field("sample"), flat.field("large"),
                    pa.array(places, pa.int32()), pa.array((places - left).astype(np.int32)), pa.array(around, pa.binary()),
                ],
                names=["id", "text_key", "sample", "large", "place", "before", "around"],
            )


def _string_hashes(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Hash, with the sample's, of the string that starts each distance before the sample, and whether there is one."""
    around = table.column("around").to_pylist()
    before = table.column("before").to_numpy()[:, None]
    sample = table.column("sample").to_numpy().view(np.uint64)[:, None]
    after = np.array([len(a) for a in around])[:, None] - before
    back = np.arange(BEFORE + 1)
    there = (before >= back) & (after >= LENGTH - back)
    hashes = np.zeros(there.shape, np.uint64)
    for start in range(0, len(around), 1000):  # running sums over a few surroundings at a time
        part = slice(start, start + 1000)
        sizes = (before + after)[part, 0]
        rows, backs = np.nonzero(there[part])
        starts = (np.cumsum(sizes) - sizes + before[part, 0])[rows] - backs
        hashes[part][rows, backs] = Stretches(np.frombuffer(b"".join(around[part]), np.uint8)).hashes(starts, starts + LENGTH)
    return hashes ^ mixed(sample + back.astype(np.uint64)), there


def _repeated_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of bytes covered by strings that occur twice or more around equal samples."""
    for table in whole_groups(batches, "sample", 2_000):
        found = np.zeros((table.num_rows, BEFORE + 3), np.int8)
        strings, there = _string_hashes(table)
        for back in range(BEFORE + 1):
            rows = np.flatnonzero(there[:, back])
            hashes = strings[rows, back]
            order = np.argsort(hashes)
            equal = hashes[order[1:]] == hashes[order[:-1]]
            found[rows[order[1:][equal]], back + 1] = 1
            found[rows[order[:-1][equal]], back + 1] = 1
        steps = np.diff(found, axis=1)
        rows, nearest = np.nonzero(steps == 1)
        farthest = np.nonzero(steps == -1)[1] - 1
        places = table.column("place").to_numpy()[rows]
        taken = table.select(["id", "text_key"]).take(pa.array(rows)).combine_chunks()
        spans = [pa.array((places - farthest).astype(np.int32)), pa.array((places - nearest + LENGTH).astype(np.int32))]
        for chunk in taken.to_batches():
            yield pa.RecordBatch.from_arrays([chunk.column(0), chunk.column(1), *spans], names=["id", "text_key", "start", "end"])


def _single_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per string around each sample."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            strings, there = _string_hashes(part)
            rows, backs = np.nonzero(there)
            taken = pa.array(rows)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("id").take(taken), part.column("text_key").take(taken), part.column("sample").take(taken),
                    pa.array(strings[there].view(np.int64)), pa.array((part.column("place").to_numpy()[rows] - backs).astype(np.int32)),
                ],
                names=["id", "text_key", "sample", "string", "start"],
            )


def _repeated_samples(rows: DataFrame, ident: str) -> DataFrame:
    """All samples that occur twice or more, and whether the surroundings of all equal ones are ``alike``."""
    samples = rows.mapInArrow(_samples, f"{ident}, place int, sample long, around long")
    classes = samples.groupBy("sample").agg(F.count("*").alias("n"), F.min("around").alias("a"), F.max("around").alias("b")).where("n > 1")
    return checkpointed(samples.join(classes.select("sample", (F.col("a") == F.col("b")).alias("alike")), "sample"))


def _judged_samples(repeated: DataFrame, large_class: int) -> DataFrame:
    """Repeated samples: ``settled`` if their surroundings occur again, ``asked`` if those have to be compared with others."""
    rest = repeated.where("not alike").withColumn("row", F.xxhash64("id", "text_key", "place"))
    surroundings = rest.groupBy("sample", "around").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    sizes = surroundings.groupBy("sample").agg((F.count("*") > large_class).alias("large"))
    judged = rest.join(surroundings, ["sample", "around"]).join(sizes, "sample")
    columns = ["id", "text_key", "place", "sample"]
    alike = repeated.where("alike").select(*columns, F.lit(False).alias("large"), F.lit(True).alias("settled"), F.lit(False).alias("asked"))
    return checkpointed(alike.union(judged.select(*columns, "large", F.expr("n > 1"), F.expr("n = 1 or row = first"))))


def repeated_spans(rows: DataFrame, kind: str, large_class: int = LARGE_CLASS) -> DataFrame:
    """``spans`` of repeated bytes, unordered and overlapping, of each row (``id``, ``text_key``, ``text``) that has any."""
    ident = f"id {kind}, text_key long"
    repeated = _repeated_samples(rows, ident)
    free_shuffles(rows.sparkSession)
    judged = _judged_samples(repeated, large_class)
    free_shuffles(rows.sparkSession)
    whole = judged.where("settled").select(
        "id", "text_key", F.greatest(F.col("place") - BEFORE, F.lit(0)).alias("start"), (F.col("place") + LENGTH).alias("end")
    )
    asked = judged.where("asked").groupBy("id", "text_key").agg(F.collect_list(F.struct("place", "sample", "large")).alias("asked"))
    asked = asked.select(F.col("id").alias("asked_id"), F.col("text_key").alias("asked_key"), "asked")
    same_row = F.col("id").eqNullSafe(F.col("asked_id")) & (F.col("text_key") == F.col("asked_key"))
    around = rows.join(asked, same_row).select("id", "text_key", "text", "asked").mapInArrow(
        _surroundings, f"{ident}, sample long, large boolean, place int, before int, around binary"
    )
    near = around.where("not large").repartition("sample").sortWithinPartitions("sample").mapInArrow(_repeated_around, f"{ident}, start int, end int")
    single = around.where("large").mapInArrow(_single_strings, f"{ident}, sample long, string long, start int")
    twice = single.groupBy("sample", "string").agg(F.count("*").alias("n")).where("n > 1")
    far = single.join(twice, ["sample", "string"]).select("id", "text_key", "start", (F.col("start") + LENGTH).alias("end"))
    found = near.unionByName(far).unionByName(whole).groupBy("id", "text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return checkpointed(found)


def _merged(spans, size: int) -> list[tuple[int, int]]:
    """Spans joined where they touch or overlap, within a text of ``size`` bytes."""
    out: list[tuple[int, int]] = []
    for start, end in sorted((s["start"], min(s["end"], size)) for s in spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(out[-1][1], end)
        else:
            out.append((start, end))
    return out


def _cutter(kind: str):
    """The function that cuts spans out of texts; what is kept is bytes or, for the kind ``string``, whole characters."""

    @F.pandas_udf(f"kept {kind}, n_bytes long, removed array<struct<start:int,end:int>>")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans, strict=True):
            data = (text or "").encode("utf-8")
            removed = _merged(found, len(data)) if found is not None else []
            edges = [0, *(x for span in removed for x in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            rows.append((kept.decode("utf-8", "ignore") if kind == "string" else kept, len(data), removed))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "removed"])

    return cut


def cut_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", out_col: str = "passages", kept_as: str = "binary") -> DataFrame:
    """``docs`` with a struct of each text's bytes outside repeated passages, its size, and the removed spans.

    A byte is removed if it lies in a string of 200 bytes that also starts
    anywhere else in the corpus, in the same text too; every copy goes.
    Strings are judged on the input and never cross documents. Null texts
    count as empty; texts under 200 bytes stay whole. Rows may repeat: equal
    rows are copies of each other like any others. A column named ``out_col``
    is replaced, other columns stay. With ``kept_as="string"`` the rest of a
    text is text again, without characters that a cut runs through. ``docs``
    is read four times.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    spans = repeated_spans(rows, kind).withColumnsRenamed({"id": "found_id", "text_key": "found_key", "spans": "found_spans"})
    free_shuffles(docs.sparkSession)
    same_row = docs[id_col].eqNullSafe(spans["found_id"]) & (F.xxhash64(docs[text_col]) == spans["found_key"])
    kept = [docs[c] for c in docs.columns if c != out_col]
    return docs.join(spans, same_row, "left").select(*kept, _cutter(kept_as)(docs[text_col], spans["found_spans"]).alias(out_col))


def without_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages taken out of the texts."""
    held = "passages" + "_" * max(map(len, docs.columns))
    cut = cut_repeated_passages(docs, id_col, text_col, held, "string")
    text = F.when(F.col(text_col).isNotNull(), F.col(held)["kept"])
    return cut.withColumn(text_col, text).select(docs.columns)


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, removed bytes and runs, and a digest of the rest, of every document."""
    cut = cut_repeated_passages(read_corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    removed = F.aggregate("passages.removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        "passages.n_bytes",
        removed.alias("n_removed"),
        F.size("passages.removed").cast("long").alias("n_spans"),
        F.sha2("passages.kept", 256).alias("kept_sha256"),
    )
