"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on at most ``SAMPLE`` vectors, drawn by a hash of the id; every
vector is then put into its leaf. The larger the table, the finer the tree, so that a leaf
keeps about ``LEAF_ROWS`` vectors (up to ``SAMPLE / LEAST_SAMPLED`` leaves). A query visits leaves best bin first: a priority
queue holds the branches seen so far by the inner product with their centre. How many
leaves a query visits is calibrated on the sample, widening until the recall against
brute force reaches the target.

Vectors are sorted by leaf and cut into tiles, so a crowded leaf is divided over several.
The tiles are dealt over ``SHARDS`` shards. A query goes to each shard once, with a bit for
every leaf that it visits, and is scored against those leaves by matrix products. So what is
moved grows with the table, not with the number of leaves that a query visits.

Nearness is the largest inner product; ties go to the smaller id. Zero vectors take no
part. A query's own row is no candidate. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.tables import arrow_map
from cardledger.llm.vectors import TILE_ROWS, matrix_of, nearest, usable

SAMPLE = 20_000
BRANCHES = 8
LEAF_ROWS = 300
LEAST_SAMPLED = 10
CALIBRATION_QUERIES = 300
SHARDS = 16
QUERY_ROWS = 4096


class Tree(NamedTuple):
    centres: list[np.ndarray]   # per inner node, its children's centres
    children: list[np.ndarray]  # per inner node: numbers of inner nodes, or leaves as -1 - leaf
    leaves: int


def _split(x: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Centres of a k-means clustering."""
    centres = x[rng.choice(len(x), BRANCHES, replace=False)]
    for _ in range(10):
        own = _closest(x, centres)
        centres = np.array([x[own == i].mean(axis=0) if (own == i).any() else c for i, c in enumerate(centres)])
    return centres


def _closest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (x @ centres.T - (centres**2).sum(axis=1) / 2).argmax(axis=1)


def fit_tree(sample: np.ndarray, leaf_rows: int) -> Tree:
    """A tree whose leaves hold ``leaf_rows`` of the sampled vectors at most, copies of one vector apart."""
    rng = np.random.default_rng(5)
    tree = Tree([], [], 0)
    leaves, waiting = 0, [(sample, None)]
    while waiting:
        x, parent = waiting.pop()
        own = np.zeros(0, np.int64)
        if len(x) > leaf_rows:
            centres = _split(x, rng)
            own = _closest(x, centres)
        if len(np.unique(own)) > 1:
            node = len(tree.centres)
            tree.centres.append(centres), tree.children.append(np.zeros(BRANCHES, np.int64))
            waiting += [(x[own == i], (node, i)) for i in range(BRANCHES)]
        else:  # few rows, or copies of one vector
            leaves += 1
            node = -leaves
        if parent:
            tree.children[parent[0]][parent[1]] = node
    return tree._replace(leaves=leaves)


def leaf_of(tree: Tree, x: np.ndarray) -> np.ndarray:
    at = np.full(len(x), 0 if tree.centres else -1)
    while (at >= 0).any():
        for node in np.unique(at[at >= 0]):
            rows = np.flatnonzero(at == node)
            at[rows] = tree.children[node][_closest(x[rows], tree.centres[node])]
    return -1 - at


def leaves_to_visit(tree: Tree, query: np.ndarray, visits: int) -> list[int]:
    """The first ``visits`` leaves, best bin first."""
    found: list[int] = []
    queue = [(0.0, 0 if tree.centres else -1)]
    while queue and len(found) < visits:
        _, node = heapq.heappop(queue)
        if node < 0:
            found.append(-1 - node)
            continue
        for worth, child in zip((tree.centres[node] @ query).tolist(), tree.children[node].tolist()):
            heapq.heappush(queue, (-worth, child))
    return found


def calibrated_visits(tree: Tree, sample: np.ndarray, k: int, recall: float) -> int:
    """Leaves to visit so that sampled queries find ``recall`` of their ``k`` nearest in the sample."""
    own = leaf_of(tree, sample)
    needed = []
    for i in range(min(CALIBRATION_QUERIES, len(sample))):
        scores = sample @ sample[i]
        scores[i] = -np.inf
        near = np.argsort(-scores)[:min(k, len(sample) - 1)]
        turn = np.empty(tree.leaves, np.int64)
        turn[leaves_to_visit(tree, sample[i], tree.leaves)] = np.arange(tree.leaves)
        needed.append(turn[own[near]])
    found = np.sort(np.concatenate(needed)) if needed else np.zeros(0, np.int64)
    return int(found[int(np.ceil(recall * len(found))) - 1]) + 1 if len(found) else 1


def tree_nearest(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.96, id_col: str = "vec_id",
                 vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score`` for the rows where ``is_query`` (a condition on ``id``) holds."""
    rows = usable(vectors, id_col, vector_col).filter(F.exists("vector", lambda v: v != 0))
    total = rows.count()
    draw = F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(1_000_003)) / 1_000_003
    drawn = rows.filter(draw < 0.95 * SAMPLE / max(total, 1)).limit(SAMPLE) if total > SAMPLE else rows
    drawn = drawn.toArrow().combine_chunks()
    sample = matrix_of(drawn.column("vector").combine_chunks())[np.argsort(drawn.column("id").to_numpy())] if total else np.zeros((0, 1))
    sample = np.random.default_rng(7).permutation(sample)
    tree = fit_tree(sample, max(LEAST_SAMPLED, LEAF_ROWS * len(sample) // max(total, 1)))
    visits = calibrated_visits(tree, sample, k, recall)

    def with_leaf(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = leaf_of(tree, matrix_of(batch.column(1))) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=["id", "vector", "leaf"])

    def shard_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _tile([batch.column(3)[0].as_py()], batch, batch.column(2).to_numpy(), "shard")

    def query_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, QUERY_ROWS):
                part = batch.slice(low, QUERY_ROWS)
                visited = np.zeros((part.num_rows, tree.leaves), bool)
                for row, query in zip(visited, matrix_of(part.column(1))):
                    row[leaves_to_visit(tree, query, visits)] = True
                yield _tile([0], part, np.packbits(visited, axis=1), "query")

    count = -(-total // TILE_ROWS) or 1
    shards = min(SHARDS, count)
    placed = (arrow_map(rows, with_leaf, "id long, vector array<double>, leaf long")
              .repartitionByRange(count, "leaf", "id").sortWithinPartitions("leaf", "id")
              .withColumn("shard", F.spark_partition_id() % shards))
    candidates = arrow_map(placed, shard_tiles, "key int, shard_ids binary, shard_matrix binary, shard_groups binary")
    queries = rows.filter(is_query)
    queries = queries.repartition(-(-queries.count() // QUERY_ROWS) or 1)
    queries = (arrow_map(queries, query_tiles, "key int, query_ids binary, query_matrix binary, query_groups binary")
               .withColumn("key", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))
    return nearest(queries, candidates, k, integers=False)


def _tile(key: list[int], rows: pa.RecordBatch, groups: np.ndarray, side: str) -> pa.RecordBatch:
    """One row that holds the ids, the vectors and the leaves of many."""
    packed = (rows.column(0).to_numpy(), matrix_of(rows.column(1)), groups)
    return pa.RecordBatch.from_arrays([pa.array(key, pa.int32()), *(pa.array([x.tobytes()], pa.binary()) for x in packed)],
                                      names=["key", f"{side}_ids", f"{side}_matrix", f"{side}_groups"])
