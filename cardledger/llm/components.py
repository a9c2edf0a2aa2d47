"""Connected components: of small graphs in a task, and of a graph held as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.tables import arrow_map, saved

#: A task looks for needless links among so many at a time.
LINKS_AT_ONCE = 1_000_000


def roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` vertices the smallest vertex that the links ``left[i] - right[i]`` reach from it."""
    root = np.arange(n)
    while len(left):
        low = np.minimum(root[left], root[right])
        np.minimum.at(root, root[left], low)
        np.minimum.at(root, root[right], low)
        root = root[root]
        apart = root[left] != root[right]
        left, right = left[apart], right[apart]
    while (root[root] != root).any():
        root = root[root]
    return root


def spanning_links(links: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect the same ids as ``links``, fewer than there are ids in each task's share."""
    id_type = links.schema["a"].dataType.simpleString()

    def forest(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        ends = pa.chunked_array(table.column("a").chunks + table.column("b").chunks).combine_chunks().dictionary_encode()
        left, right = ends.indices.to_numpy().reshape(2, -1)
        root = roots(len(ends.dictionary), left, right)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([ends.dictionary.take(pa.array(x)) for x in (root[linked], linked)], names=["a", "b"])

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows >= LINKS_AT_ONCE:
                kept = forest(held)
                held, rows = [kept], kept.num_rows
                if 2 * rows > LINKS_AT_ONCE:
                    yield kept
                    held, rows = [], 0
        if rows:
            yield forest(held)

    return arrow_map(links.select("a", "b").dropna(), reduce, f"a {id_type}, b {id_type}")


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in the links ``a, b``; a component is named by its smallest id.

    Ids that many links tie to each other keep only the links that connect them. Then, every
    round, each id takes the smallest name among its neighbours' and then its name's own
    name, so names travel fast along chains. Rounds go through saved tables.
    """
    found = saved(links.select("a", "b"), "links", narrow=True)
    few = spanning_links(found)
    edges = saved(few.union(few.select("b", "a")).distinct(), "links", narrow=True)
    names = saved(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.min("a")).alias("component")), "components", narrow=True)
    while True:
        near = (edges.join(names.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        offered = names.join(near, "id").select("id", "component", F.least("component", "near").alias("next"))
        further = names.select(F.col("id").alias("next"), F.col("component").alias("beyond"))
        renamed = saved(offered.join(further, "next")
                        .select("id", F.least("next", "beyond").alias("name"), "component"), "components", narrow=True)
        names = renamed.select("id", F.col("name").alias("component"))
        if renamed.filter("name <> component").isEmpty():
            return names
