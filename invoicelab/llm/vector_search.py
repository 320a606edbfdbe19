"""Exact nearest vectors by inner product, in tiles of queries and shards.

Query vectors are cut into blocks and all vectors into shards. Each pair of a
query block and a shard is one tile: a matrix product, from which only the
best ``k`` of each query leave the task. The per-tile lists of a query are
then merged in a tree, a bounded number of lists at a time.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelab.llm.tables import read_corpus_table

#: Products and their sums below this are exact in a double.
EXACT_DOUBLE = 2.0**53

#: Memory for either side of a tile, as doubles.
SIDE_BYTES = 32 << 20


def _whole_components(vectors: DataFrame, id_col: str, vector_col: str, scale: int) -> DataFrame:
    """Ids and vectors with each component turned into floor(scale * x); unusable vectors are left out."""
    usable = F.col(id_col).isNotNull() & F.forall(
        vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    )
    return vectors.where(usable).select(
        F.col(id_col).cast("long").alias("id"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v"),
    )


def _tile_products(queries: np.ndarray, shard: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers."""
    if not queries.size or not shard.size:
        return np.zeros((len(queries), len(shard)), np.int64)
    queries, shard = queries.astype(np.float64), shard.astype(np.float64)
    if np.abs(queries).max() * np.abs(shard).max() * queries.shape[1] < EXACT_DOUBLE:
        return (queries @ shard.T).astype(np.int64)
    return queries.astype(np.int64) @ shard.astype(np.int64).T


def _best_of_tile(k: int):
    """The tile function: best ``k`` shard vectors of each query, ties to the smaller id."""

    def best(key: tuple, queries: pd.DataFrame, shard: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(shard):
            return pd.DataFrame([], columns=["query_id", "part", "best"], dtype=object)
        shard = shard.sort_values("id", kind="stable")
        ids = shard["id"].to_numpy()
        candidates = np.stack(shard["v"].to_numpy())
        rows = []
        for start in range(0, len(queries), 512):
            part = queries.iloc[start : start + 512]
            scores = _tile_products(np.stack(part["v"].to_numpy()), candidates)
            for query_id, line in zip(part["id"].to_numpy(), scores, strict=True):
                usable = np.flatnonzero(ids != query_id)
                line = line[usable]
                if len(line) > k:
                    least = np.partition(line, len(line) - k)[len(line) - k]
                    near = np.flatnonzero(line >= least)
                    usable, line = usable[near], line[near]
                order = np.argsort(-line, kind="stable")[:k]
                rows.append((query_id, key[1], [(-int(line[i]), int(ids[usable[i]])) for i in order]))
        return pd.DataFrame(rows, columns=["query_id", "part", "best"])

    return best


def _extent(vectors: DataFrame) -> tuple[int, int, float]:
    """Number of vectors, their greatest length and their greatest component, signs aside."""
    reach = F.greatest(F.array_max("v"), -F.array_min("v"))
    row = vectors.agg(F.count(F.lit(1)), F.max(F.size("v")), F.max(reach)).first()
    return row[0], row[1] or 0, row[2] or 0.0


def _component_type(reach: float) -> str:
    """The smallest SQL type that holds whole components up to ``reach``."""
    return "smallint" if reach < 2**15 else "int" if reach < 2**31 else "double"


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    k: int = 10,
    scale: int = 1024,
    query_block: int | None = None,
    shard_rows: int | None = None,
    fan_in: int = 32,
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Components are first turned into whole numbers, floor(``scale`` * x), so
    scores are exact. A query never matches its own id. Ties go to the smaller
    id. Queries and candidates only meet when they have the same length.
    Null ids, null vectors and vectors with null or non-finite components take
    no part; a query without candidates has no rows; a repeated id counts
    once. Returns ``query_id``, ``rank`` (from 1), the candidate's id as
    ``vec_id`` and ``score``; other input columns are not read.

    Memory of a task is one query block and one shard. Both sides are copied
    once per tile they belong to, so tiles are as large as :data:`SIDE_BYTES`
    allows for the vectors' length, up to 16,384 queries by 8,192 vectors, and
    components travel as the smallest integers that hold them.
    ``query_block`` and ``shard_rows`` set the sides of a tile instead.
    """
    asked = _whole_components(queries, id_col, vector_col, scale)
    all_rows = _whole_components(vectors, id_col, vector_col, scale)
    (n_asked, asked_length, asked_reach), (n_rows, length, reach) = _extent(asked), _extent(all_rows)
    fitting = max(1, SIDE_BYTES // (8 * max(1, asked_length, length)))
    n_shards = max(1, -(-n_rows // (shard_rows or min(8192, fitting))))
    n_blocks = max(1, -(-n_asked // (query_block or min(16384, fitting))))
    components = F.col("v").cast(f"array<{_component_type(max(asked_reach, reach))}>").alias("v")
    asked, all_rows = (side.select("id", components).dropDuplicates(["id"]) for side in (asked, all_rows))
    size = F.size("v").alias("size")
    shard = F.pmod(F.xxhash64("id"), F.lit(n_shards)).cast("int").alias("shard")
    block = F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int").alias("block")
    every = lambda n, name: F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)
    left = asked.select("id", "v", size, block, every(n_shards, "shard"))
    right = all_rows.select("id", "v", size, shard, every(n_blocks, "block"))
    tile = ["block", "shard", "size"]
    lists = (
        left.groupBy(*tile)
        .cogroup(right.groupBy(*tile))
        .applyInPandas(_best_of_tile(k), "query_id long, part int, best array<struct<negative:long,id:long>>")
    )
    while True:
        lists = lists.groupBy("query_id", F.floor(F.col("part") / fan_in).cast("int").alias("part")).agg(
            F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias("best")
        )
        n_shards = -(-n_shards // fan_in)
        if n_shards == 1:
            break
    return lists.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id",
        (F.col("place") + 1).cast("int").alias("rank"),
        F.col("hit.id").alias("vec_id"),
        (-F.col("hit.negative")).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest other embeddings of every embedding whose id is divisible by 100."""
    vectors = read_corpus_table(spark, tables_dir, "embeddings")
    return exact_top_k(vectors.where(F.col("vec_id") % 100 == 0), vectors)
