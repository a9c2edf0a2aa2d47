"""Vectors in packed tiles, and the best partners of query vectors among them.

Tiles are rows that hold many vectors as one matrix, so a task scores a tile with one
matrix product, selects each query's best few, and merges them with its earlier ones.
A vector takes no part if it is null or holds a null or non-finite component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.tables import arrow_map

TILE_ROWS = 8192


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id long, vector array<double>`` of the rows that take part."""
    x = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
            .filter(x.isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size(x) > 0)))


def matrix_of(vectors: pa.Array) -> np.ndarray:
    return np.asarray(vectors.flatten().to_numpy(zero_copy_only=False), np.float64).reshape(len(vectors), -1)


def tiles(vectors: DataFrame, keys: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]], side: str) -> DataFrame:
    """Pack vectors by key: ``key, {side}_ids, {side}_matrix``.

    ``keys`` takes the ids and the matrix of a batch; it returns row numbers and the key
    of each, so that a vector may go to several keys or none.
    """
    names = ["key", f"{side}_ids", f"{side}_matrix"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, TILE_ROWS):
                part = batch.slice(low, TILE_ROWS)
                ids, x = part.column(0).to_numpy(), matrix_of(part.column(1))
                row, key = keys(ids, x)
                order = np.argsort(key, kind="stable")
                row, key = row[order], key[order]
                bounds = np.flatnonzero(np.concatenate((key[:1] == key[:1], key[1:] != key[:-1], key[:1] == key[:1])))
                spans = [row[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key[bounds[:-1]], pa.int64()), pa.array([ids[r].tobytes() for r in spans], pa.binary()),
                     pa.array([x[r].tobytes() for r in spans], pa.binary())], names=names)

    return arrow_map(vectors, pack, f"key long, {names[1]} binary, {names[2]} binary")


def _best(query: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's ``k`` best entries: highest score, then smallest id."""
    order = np.lexsort((ids, -scores, query))
    q = query[order]
    start = np.flatnonzero(np.concatenate((q[:1] == q[:1], q[1:] != q[:-1])))
    place = np.arange(len(q)) - np.repeat(start, np.diff(np.append(start, len(q))))
    return order[place < k]


def _scores_in_groups(queries: np.ndarray, wanted: np.ndarray, x: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Inner products of each query with the vectors of its ``wanted`` groups; minus infinity elsewhere.

    ``groups`` is sorted; ``wanted`` holds a bit per query and group.
    """
    scores = np.full((len(queries), len(x)), -np.inf)
    bounds = np.flatnonzero(np.concatenate(([True], groups[1:] != groups[:-1], [True])))
    for low, high in zip(bounds[:-1], bounds[1:]):
        group = groups[low]
        among = np.flatnonzero(wanted[:, group >> 3] & (128 >> (group & 7)))
        scores[among, low:high] = queries[among] @ x[low:high].T
    return scores


def _candidates(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, x: np.ndarray, k: int, integers: bool,
                worst: np.ndarray, wanted: np.ndarray | None = None, groups: np.ndarray | None = None,
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query, partner and score of each query's ``k`` best in a tile, itself left out.

    ``worst`` is the score that a partner must reach to matter: the last of the query's ``k``
    best so far, or minus infinity while it has fewer. With ``groups``, only vectors of a
    query's ``wanted`` groups count.
    """
    wide = integers and float(np.abs(queries).max(initial=0)) * np.abs(x).max(initial=0) * x.shape[1] >= 2.0**53
    if wide:
        queries, x = queries.astype(np.int64), x.astype(np.int64)
    scores = queries @ x.T if groups is None else _scores_in_groups(queries, wanted, x, groups)
    other = query_ids[:, None] != ids[None, :]
    if groups is not None:
        other &= scores > -np.inf
    ranked = np.where(other, scores.astype(np.float64), -np.inf)
    limit, fresh = worst.copy(), np.isneginf(worst)
    if len(ids) > k and fresh.any():
        limit[fresh] = np.partition(ranked[fresh], len(ids) - k, axis=1)[:, len(ids) - k]
    # products of equal vectors may differ in the last bits, so near ties are kept and scored anew
    other &= ranked >= (limit - np.abs(limit) * 1e-9 - 1e-12)[:, None]
    q, c = np.nonzero(other)
    exact = scores[q, c] if integers else (queries[q] * x[c]).sum(axis=1)
    best = _best(q, ids[c], exact, k)
    return query_ids[q[best]], ids[c[best]], exact[best]


def nearest(queries: DataFrame, shards: DataFrame, k: int, integers: bool) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products among tiles of equal key.

    Where the tiles also have ``query_groups`` (bits) and ``shard_groups``, a query meets only
    the vectors of its groups.
    """
    score_type = ("long", np.int64) if integers else ("double", np.float64)
    grouped = "shard_groups" in shards.columns

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []
        rows, most_rows = 0, 50_000
        full, worst = np.zeros(0, np.int64), np.zeros(0)  # queries with k partners, and the last one's score
        tile = b""

        def merged() -> tuple[np.ndarray, ...]:
            query, ids, scores = (np.concatenate(x) for x in zip(*held))
            best = _best(query, ids, scores, k)
            return query[best], ids[best], scores[best]

        def lists() -> pa.RecordBatch:
            query, ids, scores = merged()
            return pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores.astype(score_type[1]))],
                                              names=["query_id", "vec_id", "score"])

        for batch in batches:
            for row in zip(*batch.columns):
                # a query tile meets all its partners in turn, so only one tile's lists are held
                if held and row[0].as_buffer() != tile:
                    yield lists()
                    held, rows, most_rows, full, worst = [], 0, 50_000, full[:0], worst[:0]
                tile = row[0].as_buffer()
                q_ids, ids = (np.frombuffer(v.as_buffer(), np.int64) for v in (row[0], row[2]))
                q, x = (np.frombuffer(v.as_buffer()).reshape(n, -1) for v, n in ((row[1], len(q_ids)), (row[3], len(ids))))
                wanted = np.frombuffer(row[4].as_buffer(), np.uint8).reshape(len(q_ids), -1) if grouped else None
                groups = np.frombuffer(row[5].as_buffer(), np.int64) if grouped else None
                limit = np.full(len(q_ids), -np.inf)
                if len(full):
                    at = np.minimum(np.searchsorted(full, q_ids), len(full) - 1)
                    limit = np.where(full[at] == q_ids, worst[at], limit)
                for low in range(0, len(q_ids), 256):
                    part = slice(low, low + 256)
                    held.append(_candidates(q_ids[part], q[part], ids, x, k, integers, limit[part],
                                            wanted[part] if grouped else None, groups))
                    rows += len(held[-1][0])
                if rows > most_rows:
                    held = [merged()]
                    query, _, scores = held[0]
                    rows = len(query)
                    most_rows = max(2 * rows, 50_000)
                    last = np.flatnonzero(query[k - 1:] == query[:rows - k + 1]) + k - 1
                    full, worst = query[last], scores[last].astype(np.float64)
        if held:
            yield lists()

    columns = ["query_ids", "query_matrix", "shard_ids", "shard_matrix"] + ["query_groups", "shard_groups"] * grouped
    pairs = queries.join(shards.hint("merge"), "key").select(*columns)
    found = arrow_map(pairs, search, f"query_id long, vec_id long, score {score_type[0]}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
