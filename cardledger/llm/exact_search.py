"""Exact top-k search of integer vectors by tiled matrix products.

Every candidate goes to one tile, and tiles are dealt over as many shards as there are
shuffle partitions. The queries, a stated subset of the rows, are packed into blocks
that visit every shard. Each tile yields its best few per query; the lists are merged
within a task and then per query.

Components are scaled and rounded down to whole numbers, so scores are exact and ties
go to the smaller id. A query's own row is no candidate. An empty table gives an empty
result.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.vectors import nearest, tiles, usable


def exact_nearest(vectors: DataFrame, is_query: Column, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` for the rows where ``is_query`` (a condition on ``id``) holds."""
    rows = usable(vectors, id_col, vector_col).withColumn("vector", F.transform("vector", lambda v: F.floor(v * scale).cast("double")))
    shards = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def one_shard(ids: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = -(-len(ids) // 512)
        return np.arange(len(ids)), (ids[0] + np.arange(len(ids)) % parts) % shards

    def every_shard(ids: np.ndarray, _: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.tile(np.arange(len(ids)), shards), np.repeat(np.arange(shards), len(ids))

    return nearest(tiles(rows.filter(is_query), every_shard, "query"), tiles(rows, one_shard, "shard"), k, integers=True)
