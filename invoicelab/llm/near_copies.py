"""Near-duplicate documents by min-max hashing.

A document is its set of five-word shingles. Under each hash permutation both
the least and the greatest shingle are kept, so half the permutations give a
full signature. Signatures are cut into bands; documents that share a band are
compared on their full sets, and the links join documents into components.

Documents with equal sets are one from the start. The documents of a band
value are compared inside one task, which grows components and tests only what
is not yet connected, so neither all pairs nor all copies are ever written
out. Band values with very many documents are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelab.llm.hashing import Stretches, mixed
from invoicelab.llm.tables import checkpointed, read_corpus_table, small_batches, whole_groups

SHINGLE = 5
#: Two permutations, each with its least and greatest value, make a band.
BANDS, BAND_PERMUTATIONS = 20, 2
_FACTORS = np.random.default_rng(7).integers(0, 2**63, BANDS * BAND_PERMUTATIONS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_WORD_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_WHITE = np.isin(np.arange(256), [32, *range(9, 14)])


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles; A-Z are lower-cased, shorter texts are one shingle."""
    data = np.frombuffer((text or "").encode("utf-8").lower(), np.uint8)
    white = np.concatenate([[True], _WHITE[data], [True]])
    starts = np.flatnonzero(white[:-1] & ~white[1:])
    if not len(starts):
        return np.zeros(0, np.uint64)
    words = Stretches(data).hashes(starts, np.flatnonzero(~white[:-1] & white[1:]))
    size = min(SHINGLE, len(words))
    shingles = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        shingles = shingles * _WORD_FACTOR + words[k : k + len(shingles)]
    return np.unique(mixed(shingles))


def band_values(shingles: np.ndarray) -> list[int]:
    """One number per band of the min-max signature."""
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    greatest = np.zeros(len(_FACTORS), np.uint64)
    for start in range(0, len(shingles), 4096):
        permuted = shingles[start : start + 4096] * _FACTORS[:, None]
        least = np.minimum(least, permuted.min(axis=1))
        greatest = np.maximum(greatest, permuted.max(axis=1))
    values = np.arange(BANDS, dtype=np.uint64)
    for extremes in (least, greatest):
        for permutation in extremes.reshape(BAND_PERMUTATIONS, BANDS):
            values = mixed(values + permutation)
    return values.view(np.int64).tolist()


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        sets = [shingle_set(t) for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column("id"),
                batch.column("text_key"),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([band_values(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ],
            names=["id", "text_key", "n", "same", "bands"],
        )


def _sets_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle sets of the documents to compare, once for each tile they are in."""
    for part in small_batches(batches, 200):
        sets = [shingle_set(t).tobytes() for t in part.column("text").to_pylist()]
        tiles = part.column("tiles")
        rows = pa.compute.list_parent_indices(tiles)
        yield pa.RecordBatch.from_arrays(
            [tiles.flatten(), part.column("same").take(rows), pa.array(sets, pa.binary()).take(rows)], names=["tile", "same", "shingles"]
        )


def linked_to(sets: list[np.ndarray], percent: int) -> list[int]:
    """For each set, the first set of its component; links are ``percent`` of the union or more in common.

    Components grow one member at a time: a member is compared at once with
    all sets that are in no component yet.
    """
    root = np.full(len(sets), -1)
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    marked = np.zeros(int(codes.max()) + 1, np.int64)
    free = np.arange(len(sets))
    free_codes, free_starts = codes, ends - sizes
    for first in range(len(sets)):
        if root[first] >= 0:
            continue
        root[first] = first
        growing = [first]
        while growing:
            if (root[free] >= 0).sum() * 4 >= len(free):  # drop the connected ones from what is compared
                kept = root[free] < 0
                free_codes = free_codes[np.repeat(kept, sizes[free])]
                free = free[kept]
                free_starts = np.cumsum(sizes[free]) - sizes[free]
            if not len(free):
                break
            member = growing.pop()
            own = codes[ends[member] - sizes[member] : ends[member]]
            marked[own] = 1
            common = np.add.reduceat(marked[free_codes], free_starts)
            marked[own] = 0
            near = free[(100 * common >= percent * (sizes[free] + sizes[member] - common)) & (root[free] < 0)]
            root[near] = first
            growing += near.tolist()
    return root.tolist()


def _links(percent: int):
    """The function that compares the documents of each tile and gives the links that hold its components."""

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "tile", 2_000):
            tiles = table.column("tile").to_numpy()
            names = table.column("same").to_pylist()
            sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
            edges = np.flatnonzero(np.concatenate([[True], tiles[1:] != tiles[:-1], [True]]))
            pairs = []
            for a, b in zip(edges, edges[1:], strict=False):
                pairs += [(names[a + i], names[a + r]) for i, r in enumerate(linked_to(sets[a:b], percent)) if i != r]
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.binary()) for i in (0, 1)], names=["a", "b"])

    return link


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is connected with, for links between ``a`` and ``b``.

    Alternates between hanging each node's greater neighbours and its lesser
    neighbours on the least of them, until nothing changes.
    """
    links = checkpointed(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        greater = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = greater.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        links = checkpointed(small.where("a != b").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 85, tile_shingles: int = 2_000_000) -> DataFrame:
    """The near-duplicate component of every document.

    Two documents are linked when their shingle sets have ``percent`` of their
    union or more in common; every link is checked on the full sets. Returns
    per row the id, ``text_key`` (a hash of the text), ``n_shingles``,
    ``component_id`` (the smallest id that can be reached, its own included)
    and ``kept``, true for the one document that stands for its component.
    Null texts and texts without words have no shingles and are linked with
    nothing. Null ids come after all others; rows equal in id and text count as
    one document. Other columns are not read. ``docs`` is read twice.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    sketches = checkpointed(rows.mapInArrow(_sketches, f"id {kind}, text_key long, n long, same binary, bands array<long>"))
    ident = F.struct(F.col("id").isNull().alias("last"), "id", "text_key")
    sets = sketches.where("n > 0").groupBy("same").agg(F.min(ident).alias("least"), F.max("n").alias("n"), F.max("bands").alias("bands"))
    sets = checkpointed(sets)

    members = sets.select("same", "n", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("m"), F.sum("n").alias("size"), F.bit_xor(F.xxhash64("same")).alias("who")).where("m > 1")
    shared = shared.groupBy("m", "size", "who").agg(F.min("band").alias("band"))  # bands with the same documents need one comparison
    blocks = F.ceil(F.col("size") / tile_shingles).cast("int")
    own = F.pmod(F.xxhash64("same"), F.col("blocks")).cast("int")
    tiled = members.join(shared.select("band", blocks.alias("blocks")), "band").select(
        "same", "band", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    )
    tile = F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other"))
    wanted = tiled.groupBy("same").agg(F.collect_set(tile).alias("tiles")).join(sets.select("same", "least"), "same")
    asked = wanted.select("same", "tiles", F.col("least.id").alias("asked_id"), F.col("least.text_key").alias("asked_key"))
    same_row = F.col("id").eqNullSafe(F.col("asked_id")) & (F.col("text_key") == F.col("asked_key"))
    compared = rows.join(asked, same_row).select("tiles", "same", "text").mapInArrow(_sets_by_tile, "tile long, same binary, shingles binary")
    links = compared.repartition("tile").sortWithinPartitions("tile").mapInArrow(_links(percent), "a binary, b binary")

    found = components(links)
    rooted = sets.join(found, sets.same == found.node, "left").select("same", "least", F.coalesce("root", "same").alias("root"))
    leaders = rooted.groupBy("root").agg(F.min("least").alias("leader"))
    named = rooted.join(leaders, "root").select("same", "leader")
    leader = F.coalesce("leader", ident)
    return sketches.join(named, "same", "left").select(
        F.col("id").alias(id_col), "text_key", F.col("n").alias("n_shingles"), leader["id"].alias("component_id"), (leader == ident).alias("kept")
    )


def without_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` with one row of each near-duplicate component, all columns as they were.

    Of rows equal in id and text one stays, whatever their other columns hold.
    """
    found = near_copies(docs, id_col, text_col, percent).groupBy(F.col(id_col).alias("found_id"), F.col("text_key").alias("found_key"))
    marked = checkpointed(found.agg(F.bool_or("kept").alias("found_kept"), F.count("*").alias("found_rows")).where("not found_kept or found_rows > 1"))
    same_row = docs[id_col].eqNullSafe(marked["found_id"]) & (F.xxhash64(docs[text_col]) == marked["found_key"])
    single = docs.join(marked, same_row, "left_anti")
    repeated = marked.where("found_kept")
    if repeated.isEmpty():
        return single
    return single.union(docs.join(repeated, same_row, "left_semi").dropDuplicates([id_col, text_col]))


def near_copy_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shingle count, component and verdict of every document."""
    found = near_copies(read_corpus_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")
