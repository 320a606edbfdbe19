"""Packing documents into training sequences of a fixed length.

Documents become token pieces of at most one sequence. Pieces are spread over
partitions and each partition packs its own by best-fit decreasing. A lower
bound from dual feasible functions certifies partitions that used as few
sequences as possible. The others take sequences with space apart and pack
their pieces in another order; then they keep their full sequences, exchange
the rest of their pieces and pack again.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelab.llm.bpe import byte_letters
from invoicelab.llm.tables import checkpointed, read_corpus_table, small_batches

#: The split of a text into chunks that byte-level vocabularies never merge across.
CHUNKS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: White space that the split could not take in one go; it is cut off before.
LONG_SPACE = regex.compile(r"\p{White_Space}{50000,}+")

_LOADED: dict[str, tiktoken.Encoding] = {}


def loaded_encoding(name: str) -> tiktoken.Encoding:
    """The byte-level vocabulary file that Spark has sent to this executor, read once per Python worker.

    Its ids are in the order of its merges, so they serve as ranks.
    """
    if name not in _LOADED:
        with open(SparkFiles.get(name), encoding="utf-8") as file:
            vocabulary = json.load(file)
        special = {t["content"]: t["id"] for t in vocabulary["added_tokens"]}
        value = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(map(value.__getitem__, token)): i for token, i in vocabulary["model"]["vocab"].items() if token not in special}
        _LOADED[name] = tiktoken.Encoding(name, pat_str=CHUNKS, mergeable_ranks=ranks, special_tokens=special)
    return _LOADED[name]


def token_ids(encoding: tiktoken.Encoding, text: str) -> bytes:
    """The ids of a text as little-endian unsigned 32-bit integers, however long its white space is."""
    parts, done = [], 0
    for run in LONG_SPACE.finditer(text):
        # The last character of white space belongs to the word that follows.
        joined = run.end() < len(text) and not text.startswith(tuple(encoding.special_tokens_set), run.end())
        parts.append(encoding.encode_to_numpy(text[done : run.start()], allowed_special="all"))
        done = run.end() - joined
        parts.append(encoding._encode_single_piece(text[run.start() : done]))
    parts.append(encoding.encode_to_numpy(text[done:], allowed_special="all"))
    return b"".join(np.asarray(p, "<u4").tobytes() for p in parts)


def token_pieces(docs: DataFrame, vocabulary: str, id_col: str, text_col: str, capacity: int, end_id: int) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens; of a longer document only the first piece is shorter."""
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = loaded_encoding(name)
        for batch in small_batches(batches):
            owner, piece, start, length, crc = [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = token_ids(encoding, text or "") + end
                total = len(ids) // 4
                edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for k, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                    owner.append(row), piece.append(k), start.append(a), length.append(b - a)
                    crc.append(zlib.crc32(ids[4 * a : 4 * b]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(owner, pa.int64())),
                    pa.array(piece, pa.int32()),
                    pa.array(start, pa.int64()),
                    pa.array(length, pa.int64()),
                    pa.array(crc, pa.int64()),
                ],
                names=["id", "piece", "start", "length", "ids_crc32"],
            )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, f"id {kind}, piece int, start long, length long, ids_crc32 long")


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the sequences that ``lengths`` need, by two families of dual feasible functions."""
    count = np.bincount(lengths, minlength=capacity + 1).astype(np.int64)
    size = np.arange(capacity + 1)
    bounds = [-(-int(count @ size) // capacity)]
    for k in range(1, 21):  # rounds a size down to a multiple of 1 / (k + 1), but keeps exact multiples
        scaled = (k + 1) * size
        weight = np.where(scaled % capacity == 0, size * k, scaled // capacity * capacity)
        bounds.append(-(-int(count @ weight) // (capacity * k)))
    below = np.cumsum(count * size)
    above = np.cumsum(count[::-1])[::-1]
    for least in range(1, capacity // 2 + 1):  # sizes over capacity - least fill a sequence, those under least vanish
        middle = int(below[capacity - least] - below[least - 1])
        bounds.append(-(-middle // capacity) + int(above[capacity - least + 1]))
    return max(bounds)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Put each length, in the order given, in the bin where it leaves least space; the bins and their number.

    Bins of equal free space are kept together; a bit mask of the free spaces
    in use finds the tightest fit at once.
    """
    bins, count = np.empty(len(lengths), np.int64), 0
    free: list[list[int]] = [[] for _ in range(capacity + 1)]
    mask = 0
    for i, length in enumerate(lengths.tolist()):
        fits = mask >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            place = free[space].pop()
            if not free[space]:
                mask ^= 1 << space
        else:
            space, place, count = capacity, count, count + 1
        bins[i] = place
        if space > length:
            free[space - length].append(place)
            mask |= 1 << (space - length)
    return bins, count


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """The bin of every length and the number of bins, the longest placed first."""
    order = np.argsort(-lengths, kind="stable")
    bins = np.empty(len(lengths), np.int64)
    bins[order], count = best_fit(lengths[order], capacity)
    return bins, count


def repacked(lengths: np.ndarray, bins: np.ndarray, count: int, capacity: int, least: int, tries: int = 2000) -> tuple[np.ndarray, int]:
    """Try to do with fewer bins, down to ``least``.

    Each try takes the two emptiest bins and 40 others apart and packs their
    lengths again in a slightly different order. The result stays if it needs
    fewer bins, or as many with the free space in fewer of them.
    """
    draw = np.random.default_rng(count)
    for _ in range(tries):
        if count <= least:
            break
        fill = np.bincount(bins, lengths, count)
        apart = np.zeros(count, bool)
        apart[np.argpartition(fill, 1)[:2]] = True
        apart[draw.integers(0, count, 40)] = True
        rows = np.flatnonzero(apart[bins])
        rows = rows[np.argsort(-lengths[rows] * draw.uniform(0.6, 1, len(rows)), kind="stable")]
        new, needed = best_fit(lengths[rows], capacity)
        saved = int(apart.sum()) - needed
        if saved > 0 or (saved == 0 and (np.bincount(new, lengths[rows]) ** 2).sum() >= (fill[apart] ** 2).sum()):
            bins[rows] = np.flatnonzero(apart)[new]
            if saved:
                bins = np.unique(bins, return_inverse=True)[1]
                count -= saved
    return bins, count


def offsets_in(lengths: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Where each length begins when every bin is filled without gaps."""
    order = np.argsort(bins, kind="stable")
    ends = np.cumsum(lengths[order])
    first = np.flatnonzero(np.diff(bins[order], prepend=-1))
    before = np.repeat((ends - lengths[order])[first], np.diff(np.append(first, len(bins))))
    offsets = np.empty(len(lengths), np.int64)
    offsets[order] = ends - lengths[order] - before
    return offsets


def _pack_partition(capacity: int, attempt: int):
    """The function that packs one partition's pieces."""

    def pack(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        lengths = rows["length"].to_numpy()
        least = fewest_sequences(lengths, capacity)
        bins, count = repacked(lengths, *best_fit_decreasing(lengths, capacity), capacity, least)
        return rows.drop(columns="home").assign(
            sequence_id=(attempt << 56) + (int(key[0]) << 28) + bins,
            offset=offsets_in(lengths, bins),
            settled=(count == least) | (np.bincount(bins, lengths)[bins] == capacity),
        )

    return pack


def pack_documents(
    docs: DataFrame,
    vocabulary: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    end_id: int = 2,
    partition_pieces: int = 65_536,
    attempts: int = 4,
) -> DataFrame:
    """Place every document's tokens in as few sequences of ``capacity`` tokens as possible.

    A document is its token ids and then ``end_id``; null and empty texts are
    that one id. Only documents longer than a sequence are cut. Returns one row
    per piece: the id, ``piece``, ``start`` and ``length`` in the document's
    tokens, ``ids_crc32``, and its place, ``sequence_id`` and ``offset``.
    Repeated rows and ids are packed as documents of their own; other columns
    are not read.

    Partitions hold about ``partition_pieces`` pieces, at random. After each
    attempt the partitions above their lower bound exchange the pieces of
    sequences that are not full; a new attempt counts only if it needs fewer
    sequences than the one before.
    """
    pieces = checkpointed(token_pieces(docs, vocabulary, id_col, text_col, capacity, end_id))
    columns = pieces.columns
    placed = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in pieces.schema)}, sequence_id long, offset long, settled boolean"
    done: list[DataFrame] = []
    waiting, before, left = pieces, None, pieces.count()
    for attempt in range(attempts):
        homes = max(1, -(-left // partition_pieces))
        home = F.pmod(F.xxhash64("id", "piece", "ids_crc32", F.lit(attempt)), F.lit(homes)).alias("home")
        packed = checkpointed(waiting.select(*columns, home).groupBy("home").applyInPandas(_pack_partition(capacity, attempt), placed))
        is_open = ~F.col("settled")
        first = F.col("offset") == 0
        used, left, left_used = packed.agg(
            F.count_if(first), F.count_if(is_open), F.count_if(is_open & first)
        ).first()
        if before is not None and used >= before[1]:
            done.append(before[0])
            break
        done.append(packed.where("settled"))
        before = packed.where(is_open), left_used
        if not left or homes == 1:
            done.append(before[0])
            break
        waiting = before[0]
    else:
        done.append(before[0])
    return reduce(DataFrame.unionByName, done).drop("settled").withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_corpus_table(spark, tables_dir, "documents"), vocabulary)
