"""Removing passages that repeat across documents, by difference-cover anchors.

A passage repeats if ``window`` consecutive words also start in a document of smaller
id. Comparing every window of every document would shuffle the corpus several times
over, so windows are found in two steps:

1. Anchors are runs of 7 words at positions whose remainder modulo 7 is 1, 2 or 4.
   For any two positions there is a shift below 7 that takes both to such a remainder,
   so two equal windows of 13 words or more always share an anchor at the same place.
   Anchors that occur in one document only are dropped.
2. Around shared anchors the match is extended: the whole windows that contain one are
   hashed, and each is compared with the smallest document that has it.

Hashes travel as packed arrays, one row per batch and bucket. Within a batch every hash
is sent once, for its smallest document, so a passage that a third of all documents
hold reaches its bucket a few times only. The texts are shuffled once; both steps read
the same exchange. A task holds one part of the texts at a time, of about ``PART_BYTES``
however large the table is, and works through it in slices.

Null texts have no words. Rows that repeat an id are one document to the comparison and
stay separate rows. Ids must be whole numbers. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructType

from cardledger.llm.tables import arrow_map, offsets_of, ship_package, slices, whole_groups
from cardledger.llm.words import Words, mix, shingles_of, words_of

ANCHOR = 7
PART_BYTES = 16 << 20
SLICE_BYTES = 2 << 20
_AT_ANCHOR = np.isin(np.arange(ANCHOR), (1, 2, 4))
_REFERENCES = "docs binary, hashes binary"


def _matches(doc: np.ndarray, value: np.ndarray, smaller: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order by value and document; which entries are the first of their value; which match another document.

    With ``smaller`` only entries whose value occurs in a document of smaller id match.
    """
    order = np.lexsort((doc, value))
    d, v = doc[order], value[order]
    new = np.ones(len(v), bool)
    new[1:] = v[1:] != v[:-1]
    group = np.cumsum(new) - 1
    start = np.flatnonzero(new)
    least = d[start][group]
    if smaller:
        match = d > least
    else:
        match = (d[np.append(start[1:], len(v)) - 1][group] != least) if len(v) else new
    match[1:] &= new[1:] | (d[1:] != d[:-1])
    return order, new, match


def _packed(doc: np.ndarray, value: np.ndarray, bucket: np.ndarray, name: str) -> pa.RecordBatch:
    """One row per bucket with its documents, in order, and hashes."""
    order = np.lexsort((doc, bucket))
    doc, value, bucket = doc[order], value[order], bucket[order]
    bounds = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True]))) if len(bucket) else np.zeros(1, int)
    spans = list(zip(bounds[:-1], bounds[1:]))
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket[bounds[:-1]].astype(np.int64) if len(bucket) else [], pa.int64()),
         pa.array([doc[a:b].tobytes() for a, b in spans], pa.binary()),
         pa.array([value[a:b].tobytes() for a, b in spans], pa.binary())], names=[name, "docs", "hashes"])


def _unpacked(table: pa.Table, kind: type) -> tuple[np.ndarray, np.ndarray]:
    return (np.frombuffer(b"".join(table.column("docs").to_pylist()), np.int64),
            np.frombuffer(b"".join(table.column("hashes").to_pylist()), kind))


def _to_compare(doc: np.ndarray, value: np.ndarray, buckets: int, smaller: bool, narrow: bool) -> list[pa.RecordBatch]:
    """What a batch sends on: each value once, by bucket; and all matches found here, in one bucket below 0."""
    order, first, match = _matches(doc, value, smaller)
    doc, value = doc[order], value[order]
    bucket = (value % np.uint64(buckets)).astype(np.int64)
    sent = (value >> np.uint64(32)).astype(np.uint32) if narrow else value
    return [_packed(doc[first], sent[first], bucket[first], "bucket"),
            _packed(doc[match], sent[match], np.full(match.sum(), -1 - bucket[:1].sum()), "bucket")]


def _matching(sent: DataFrame, parts: int, smaller: bool, kind: type) -> DataFrame:
    """Documents and hashes that match across batches, packed by part of the documents."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, values, held = [], [], 0
        for table in whole_groups(batches, "bucket", least_rows=1):
            bucket = table.column("bucket").to_numpy()
            bounds = np.flatnonzero(np.concatenate(([True], bucket[1:] != bucket[:-1], [True])))
            for a, b in zip(bounds[:-1], bounds[1:]):
                doc, value = _unpacked(table.slice(a, b - a), kind)
                if bucket[a] >= 0:
                    order, _, match = _matches(doc, value, smaller)
                    doc, value = doc[order][match], value[order][match]
                docs.append(doc), values.append(value)
                held += len(doc)
            if held > 2_000_000:
                doc = np.concatenate(docs)
                yield _packed(doc, np.concatenate(values), doc % parts, "part")
                docs, values, held = [], [], 0
        if held:
            doc = np.concatenate(docs)
            yield _packed(doc, np.concatenate(values), doc % parts, "part")

    return arrow_map(sent.repartition("bucket").sortWithinPartitions("bucket"), compare, f"part long, {_REFERENCES}")


def _anchors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, word position (from the first text's first word) and hash of every anchor."""
    runs, first = shingles_of(words.hashes, words.first, ANCHOR)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    place = np.arange(len(runs)) - first[text]
    at = _AT_ANCHOR[place % ANCHOR]
    text, place = text[at], place[at]
    return text, words.first[text] + place, runs[at]


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, word position and hash of every window."""
    runs, first = shingles_of(words.hashes, words.first, window)
    long_enough = np.diff(words.first) >= window
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    keep = long_enough[text]
    text, place = text[keep], np.flatnonzero(keep) - first[text[keep]]
    return text, words.first[text] + place, runs[keep]


def _own_matches(matches: pa.Table, kind: type) -> np.ndarray:
    """The matches of a part's documents as sorted keys of document and hash."""
    doc, hashes = _unpacked(matches, kind)
    return np.sort(mix(doc.astype(np.uint64)) ^ mix(hashes.astype(np.uint64)))


def _found(text: np.ndarray, value: np.ndarray, ids: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which values are among the matches of their own document."""
    if not len(keys):
        return np.zeros(len(value), bool)
    wanted = mix(ids.astype(np.uint64))[text] ^ mix(value.astype(np.uint64))
    return keys[np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)] == wanted


def _kept_text(words: Words, bounds: np.ndarray, removed: np.ndarray, keep_layout: bool) -> list[bytes]:
    """Each text's remaining words, one blank apart or with the white space that followed them."""
    n = len(words.data)
    stop = bounds[1:][np.searchsorted(bounds[1:], words.start, side="right")]  # end of the word's text
    if keep_layout:
        reach = np.append(words.start[1:], n)
    else:
        reach = words.end + 1
    reach = np.minimum(reach, stop)
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, words.start[~removed], 1)
    np.add.at(change, reach[~removed], -1)
    keep = np.cumsum(change[:-1]) > 0
    data = words.data
    if not keep_layout:
        data = data.copy()
        data[(data >= 9) & (data <= 13)] = 32
    out, at = data[keep].tobytes(), np.concatenate(([0], np.cumsum(keep)))[bounds]
    return [out[a:b].rstrip(b" \t\n\v\f\r") for a, b in zip(at[:-1], at[1:])]


def without_repeated_passages(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text",
                              keep_layout: bool = True) -> DataFrame:
    """``id, n_words, n_removed, text, rest`` per row: the text without words of repeated windows.

    ``rest`` holds the other columns. With ``keep_layout`` kept words keep the white space
    after them; else one blank separates them. Windows are judged on the given texts.
    """
    if window < 2 * ANCHOR - 1:
        raise ValueError(f"a window needs {2 * ANCHOR - 1} words at least")
    spark = docs.sparkSession
    ship_package(spark)
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text_col}`")))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // PART_BYTES))
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (id_col, text_col)]
    rest = F.struct(*others) if others else F.struct(F.lit(None).cast("int").alias("none"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    full = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), rest.alias("rest"))
    full = full.withColumn("part", F.pmod("id", F.lit(parts)))

    def send_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, 1):
                text, _, value = _anchors(words_of(rows.column(1)))
                yield from _to_compare(rows.column(0).to_numpy()[text], value, parts, smaller=False, narrow=True)

    def send_windows(rows: pa.Table, shared: pa.Table) -> pa.Table:
        docs_near, values, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], _own_matches(shared, np.uint32)
        for batch in rows.select(["id", "text"]).to_batches():
            for part in slices(batch, 1, SLICE_BYTES):
                ids, words = part.column(0).to_numpy(), words_of(part.column(1))
                text, place, value = _anchors(words)
                hit = place[_found(text, value >> np.uint64(32), ids, keys)]
                near = np.zeros(len(words.hashes) + 1, bool)  # windows that contain a shared anchor
                for back in range(window - ANCHOR + 1):
                    near[hit[hit >= back] - back] = True
                text, place, value = _windows(words, window)
                near = near[place]
                docs_near.append(ids[text[near]]), values.append(value[near])
        return pa.Table.from_batches(_to_compare(np.concatenate(docs_near), np.concatenate(values), parts, smaller=True, narrow=False))

    def remove(rows: pa.Table, repeated: pa.Table) -> pa.Table:
        out, keys = [], _own_matches(repeated, np.uint64)
        for batch in rows.select(["id", "text", "rest"]).to_batches():
            for part in slices(batch, 1, SLICE_BYTES):
                ids, words = part.column(0).to_numpy(), words_of(part.column(1))
                text, place, value = _windows(words, window)
                hit = place[_found(text, value, ids, keys)]
                cover = np.zeros(len(words.hashes) + 1, np.int64)
                np.add.at(cover, hit, 1)
                np.add.at(cover, hit + window, -1)
                gone = np.cumsum(cover[:-1]) > 0
                count = np.concatenate(([0], np.cumsum(gone)))[words.first]
                kept = _kept_text(words, offsets_of(part.column(1)), gone, keep_layout)
                out.append(pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(words.first)), pa.array(np.diff(count)),
                     pa.array(kept, pa.binary()).cast(pa.string()), part.column(2)],
                    names=["id", "n_words", "n_removed", "text", "rest"]))
        return pa.Table.from_batches(out) if out else result_schema.empty_table()

    by_part = full.groupBy("part")
    shared = _matching(arrow_map(texts, send_anchors, f"bucket long, {_REFERENCES}"), parts, smaller=False, kind=np.uint32)
    windows = by_part.cogroup(shared.groupBy("part")).applyInArrow(send_windows, f"bucket long, {_REFERENCES}")
    repeated = _matching(windows, parts, smaller=True, kind=np.uint64)
    schema = (StructType().add("id", LongType()).add("n_words", LongType()).add("n_removed", LongType())
              .add("text", StringType()).add("rest", full.schema["rest"].dataType))
    result_schema = to_arrow_schema(schema)
    return by_part.cogroup(repeated.groupBy("part")).applyInArrow(remove, schema)
