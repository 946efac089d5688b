"""Approximate nearest neighbour search by inner product, using collision-counting LSH.

Vectors are hash-partitioned into shards and queries into batches, both of bounded size. Each task
searches one shard for one batch, so nothing is broadcast and duplicate vectors cause no skew.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spikewatch.llm import frames
from spikewatch.llm.collisions import CollisionIndex, LSHParams
from spikewatch.session import get_shuffle_partitions

# Sizes in vector components: at 64 dimensions, 65,536 vectors and 32,768 queries.
SHARD_COMPONENTS = 2**22
BATCH_COMPONENTS = 2**21

_MIN_COMPONENTS = 64
# Batches smaller than this don't justify the cost of rebuilding a shard's index.
_SMALL_BATCH_COMPONENTS = 2**15
_TILE_KEYS = ("dimensions", "shard", "batch")


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    hashing: LSHParams = LSHParams(),
    shard_components: int = SHARD_COMPONENTS,
    batch_components: int = BATCH_COMPONENTS,
) -> DataFrame:
    """Return the approximate top ``k`` per query: ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. Every vector is
    indexed. The score is the exact inner product in double precision. Rank 1 is the highest score,
    and ties are broken by the smaller id. The expected recall is at least ``1 - hashing.miss``.

    A query's candidates are the vectors with the same dimension and a different id; if there are
    ``k`` or fewer, all are returned. Rows are dropped if the id is null, or the vector is null,
    empty, zero or has a null or non-finite component. Rows are deduplicated by id, keeping the
    lexicographically greatest vector. If either input is empty, so is the result.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1: {k}")
    num_shards = math.ceil(_count_components(vectors) / shard_components)
    query_components = _count_components(queries)
    batches_to_fill_cluster = math.ceil(
        get_shuffle_partitions(vectors.sparkSession) / num_shards
    )
    num_batches = max(
        math.ceil(query_components / batch_components),
        min(batches_to_fill_cluster, query_components // _SMALL_BATCH_COMPONENTS),
    )
    vectors = _clean_vectors(vectors)
    queries = _clean_vectors(queries)
    tiled_dfs = [
        vectors.withColumn("shard", _hash_partition_id(num_shards)).withColumn(
            "batch", _explode_partition_ids(num_batches)
        ),
        queries.withColumn("shard", _explode_partition_ids(num_shards)).withColumn(
            "batch", _hash_partition_id(num_batches)
        ),
    ]
    schema = "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    candidates_df = frames.map_groups(
        tiled_dfs, _TILE_KEYS, partial(_search_shard, k, hashing), schema
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    top_k_df = candidates_df.withColumn(
        "rank", F.row_number().over(rank_window)
    ).filter(f"rank <= {k}")
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def _clean_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return (
        df.filter(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max("embedding").alias("embedding"))
        .withColumn("dimensions", F.size("embedding"))
    )


def _count_components(df: DataFrame) -> int:
    """Count components in all rows: an upper bound for the valid rows that avoids a shuffle."""
    return (
        df.selectExpr(f"sum(greatest(size(embedding), {_MIN_COMPONENTS}))").first()[0]
        or 1
    )


def _hash_partition_id(num_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_partitions)).cast("int")


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))


def _search_shard(
    k: int, hashing: LSHParams, shard: pa.Table, batch: pa.Table
) -> frames.Columns:
    if not shard or not batch:
        return [[], [], []]
    index, (query_ids, queries) = CollisionIndex(
        *_to_numpy_arrays(shard), hashing
    ), _to_numpy_arrays(batch)
    neighbour_ids, scores = zip(
        *(index.nearest(*query, k) for query in zip(query_ids, queries))
    )
    return [
        np.repeat(query_ids, list(map(len, neighbour_ids))),
        np.concatenate(neighbour_ids),
        np.concatenate(scores),
    ]


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.astype(np.float64).reshape(
        len(table), -1
    )
