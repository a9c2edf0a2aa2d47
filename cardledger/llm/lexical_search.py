"""Ranked lexical search: every query text against all documents, by dense matrix products.

Terms are runs of digits, ASCII letters and characters beyond ASCII, with only A-Z
lower-cased. With ``N`` documents that hold a term, ``L`` terms in them, ``n`` terms in a
document, ``df`` documents that hold a term and ``tf`` its occurrences in a document:

* a term weighs ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``
* a document's length counts as ``m = 75 + (25 * n * N) div L``
* a term adds ``w * ((1000000000 * tf) div (1000 * tf + 12 * m))``, once per occurrence in
  the query text

Documents are read once per block of query texts and reduced to the terms that the block
holds. A task then turns its documents into tiles of a dense matrix (terms by documents)
and multiplies them with tiles of the block's term weights. Each tile's partial sums stay
below 2**53, so float64 products are exact; tiles are added as 64-bit integers.

Null and empty texts have no terms and are never found. Rows without an id take no part. Rows of the queries with equal id
count as one text, exact copies of a row once. Documents with a repeated id are ranked
one by one. Equal scores go to the smaller id. Empty tables give an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.tables import arrow_map, saved, slices
from cardledger.llm.words import TERM_BYTES, words_of

#: Query text that one block holds at most, but for a single longer text; it is sent to every task.
BLOCK_BYTES = 4 << 20
TILE_ITEMS, TILE_TERMS, TILE_DOCUMENTS = 256, 1024, 2048
#: No term of a document adds more than this per unit of weight.
_MOST_IMPACT = 10**6
#: Weight that one matrix element may hold, so that a tile's sums stay below 2**53.
_MOST_WEIGHT = 2**53 // (_MOST_IMPACT * TILE_TERMS) - 1


def best_documents(queries: DataFrame, documents: DataFrame, k: int = 20, query_id: str = "item_id",
                   document_id: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``query_id, rank, document_id, score`` (long) of each query's ``k`` best documents with a score above 0."""
    items = queries.select(F.col(query_id).cast("long").alias("item"), F.col(text_col).alias("text")).filter("item IS NOT NULL").distinct()
    texts = documents.select(F.col(document_id).cast("long").alias("id"), F.col(text_col).alias("text")).filter("id IS NOT NULL")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // (BLOCK_BYTES // 2)
    items = saved(items.withColumn("block", F.pmod(F.xxhash64("item"), F.lit(blocks))), "query-texts", narrow=True)
    found = None
    for block in range(blocks):
        lists = _block_lists(items.filter(F.col("block") == block), texts, k)
        found = lists if found is None else found.unionAll(lists)
    order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select(F.col("item").alias(query_id), "rank", F.col("id").alias(document_id), "score"))


def _block_lists(block: DataFrame, texts: DataFrame, k: int) -> DataFrame:
    """``item, id, score``: the best documents that each task finds for a block of queries."""
    item, term, count, vocabulary = _item_terms(block)
    held = saved(arrow_map(texts, _terms_in(vocabulary), "id long, n long, terms binary, counts binary"), "document-terms")
    totals = held.filter("n > 0").agg(F.count("*").alias("documents"), F.sum("n").alias("terms")).first()
    df = np.zeros(len(vocabulary), np.int64)
    for row in arrow_map(held.select("terms"), _document_counts, "term int, documents long").groupBy("term").agg(F.sum("documents")).collect():
        df[row[0]] = row[1]  # one row per term of the block
    weight = np.array([math.floor(1000 * math.log((2 * totals[0] + 2) / (2 * d + 1))) for d in df.tolist()], np.int64)
    search = _search(item, term, count * weight[term], totals[0], totals[1] or 1, k)
    return arrow_map(held.filter(F.octet_length("terms") > 0), search, "item long, id long, score long")


def _item_terms(block: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Item, term number and count of every term in every item, and the sorted hashes of all terms."""
    rows = block.select("item", "text").collect()  # BLOCK_BYTES bounds the block
    words = words_of(pa.array([r["text"] for r in rows], pa.string()), fold_case=True, word_bytes=TERM_BYTES)
    vocabulary, term = np.unique(words.hashes, return_inverse=True)
    item = np.repeat(np.array([r["item"] for r in rows], np.int64), np.diff(words.first))
    pairs, count = np.unique(np.stack((item, term)), axis=1, return_counts=True)
    return pairs[0], pairs[1], count, vocabulary


def _terms_in(vocabulary: np.ndarray):
    """Reduce texts to their number of terms, and the numbers and counts of those in ``vocabulary``."""
    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                words = words_of(part.column(1), fold_case=True, word_bytes=TERM_BYTES)
                at = np.searchsorted(vocabulary, words.hashes)
                known = np.flatnonzero(np.append(vocabulary, 0)[at] == words.hashes) if len(vocabulary) else at[:0]
                row = np.searchsorted(words.first, known, side="right") - 1
                pairs, count = np.unique(row * (len(vocabulary) + 1) + at[known], return_counts=True)
                row, term = np.divmod(pairs, len(vocabulary) + 1)
                ends = np.searchsorted(row, np.arange(part.num_rows + 1)).tolist()
                term, count = term.astype("<i4"), count.astype("<i4")
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(words.first)),
                     *(pa.array([x[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary()) for x in (term, count))],
                    names=["id", "n", "terms", "counts"])
    return reduce


def _numbers(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(v.as_buffer() for v in column), "<i4")


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents of this task that hold each term."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        counts = np.bincount(_numbers(batch.column(0)), minlength=len(total))
        counts[:len(total)] += total
        total = counts
    term = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(term, pa.int32()), pa.array(total[term], pa.int64())], names=["term", "documents"])


def _weight_tiles(item: np.ndarray, term: np.ndarray, weight: np.ndarray) -> list[tuple[np.ndarray, list]]:
    """Per group of items: their ids, and tiles of terms with the items' weights as a dense matrix."""
    groups = []
    ids = np.unique(item)
    for low in range(0, len(ids), TILE_ITEMS):
        group = ids[low:low + TILE_ITEMS]
        mine = np.flatnonzero((item >= group[0]) & (item <= group[-1]) & (weight > 0))
        vocabulary, column = np.unique(term[mine], return_inverse=True)
        matrices = []
        for first in range(0, len(vocabulary), TILE_TERMS):
            here = (column >= first) & (column < first + TILE_TERMS)
            terms = vocabulary[first:first + TILE_TERMS]
            rest = np.zeros((len(group), len(terms)), np.int64)
            rest[np.searchsorted(group, item[mine[here]]), column[here] - first] = weight[mine[here]]
            while rest.any():  # a weight too large for exact sums is spread over several products
                part = np.minimum(rest, _MOST_WEIGHT)
                matrices.append((terms, part.astype(np.float64)))
                rest -= part
        groups.append((group, matrices))
    return groups


def _search(item: np.ndarray, term: np.ndarray, weight: np.ndarray, documents: int, terms: int, k: int):
    """Score a task's documents tile by tile and keep each item's ``k`` best."""
    def best(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        items, ids, scores = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((ids, -scores, items))
        start = np.searchsorted(items[order], items[order])
        order = order[np.arange(len(order)) - start < k]
        return items[order], ids[order], scores[order]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = _weight_tiles(item, term, weight)
        place = np.full(int(term.max(initial=0)) + 1, -1)
        found, rows = [], 0
        for batch in batches:
            for low in range(0, batch.num_rows, TILE_DOCUMENTS):
                part = batch.slice(low, TILE_DOCUMENTS)
                ids, n = part.column(0).to_numpy(), part.column(1).to_numpy()
                held, tf = _numbers(part.column(2)), _numbers(part.column(3)).astype(np.int64)
                row = np.repeat(np.arange(len(ids)), [len(v.as_buffer()) // 4 for v in part.column(2)])
                length = 75 + (25 * n * documents) // terms
                impact = (10**9 * tf) // (1000 * tf + 12 * length[row])
                for group, matrices in groups:
                    scores = np.zeros((len(group), len(ids)), np.int64)
                    for tile, weights in matrices:
                        place[tile] = np.arange(len(tile))
                        here = np.flatnonzero(place[held] >= 0)
                        dense = np.zeros((len(tile), len(ids)))
                        dense[place[held[here]], row[here]] = impact[here]
                        place[tile] = -1
                        scores += (weights @ dense).astype(np.int64)
                    # documents that tie with the k-th score stay until their ids decide
                    limit = np.partition(scores, len(ids) - k, axis=1)[:, -k] if len(ids) > k else np.ones(len(group), np.int64)
                    i, d = np.nonzero(scores >= np.maximum(limit, 1)[:, None])
                    found.append(best([(group[i], ids[d], scores[i, d])]))
                    rows += len(found[-1][0])
                if rows > 500_000:
                    found = [best(found)]
                    rows = 0
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in best(found)], names=["item", "id", "score"])
    return search
