"""Scratch tables and Arrow plumbing shared by the operators."""

from __future__ import annotations

import os
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.session import new_workspace


#: Rows go to Python in batches of so many bytes, however long their texts are.
BATCH_BYTES = 8 << 20
_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application."""
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = Path(__file__).resolve().parents[1]
        archive = os.path.join(os.path.realpath(tempfile.mkdtemp()), f"{package.name}.zip")
        with zipfile.ZipFile(archive, "w") as z:
            for source in package.rglob("*.py"):
                z.write(source, source.relative_to(package.parent))
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def arrow_map(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``df.mapInArrow`` for executors that may not have this package."""
    ship_package(df.sparkSession)
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    return df.mapInArrow(function, schema)


def saved(df: DataFrame, purpose: str, narrow: bool = False) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and return the table read back.

    It cuts the lineage, and a lost executor costs no recomputation of what is saved.
    The folder is unique to this call and may be removed when the job has ended. Tables
    of a few numbers a row are ``narrow``: they are written in three files per core at
    most, since many tiny files cost more than the rows in them.
    """
    path = new_workspace(df.sparkSession, purpose)
    if narrow:
        df = df.coalesce(3 * df.sparkSession.sparkContext.defaultParallelism)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_that_may_match(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``wanted``, dropped before any shuffle.

    Hashed keys set bits of a filter of 16 MB at most, so it can be sent to every task. Where
    it fills up, more rows stay; none that is wanted is ever lost.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(1 << 27))
    bits = (wanted.select(bit.alias("_bit")).groupBy(F.expr("bitmap_bucket_number(_bit)").alias("_bucket"))
            .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(_bit))").alias("_bits")))
    byte = F.expr("cast(conv(hex(substring(_bits, cast(bitmap_bit_position(_bit) div 8 as int) + 1, 1)), 16, 10) as int)")
    found = F.expr("cast(bitmap_bit_position(_bit) % 8 as int)")
    return (rows.withColumn("_bit", bit).withColumn("_bucket", F.expr("bitmap_bucket_number(_bit)"))
            .join(F.broadcast(bits), "_bucket").filter(F.getbit(byte, found) == 1).select(*rows.columns))


def slices(batch: pa.RecordBatch, column: int, max_bytes: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose ``column`` holds about ``max_bytes`` (one row at least)."""
    if not batch.num_rows:
        return
    ends = offsets_of(batch.column(column))[1:]
    start = 0
    while start < batch.num_rows:
        base = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, base + max_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def offsets_of(texts: pa.Array) -> np.ndarray:
    """Byte positions of each value in the values' concatenation, from 0 (nulls are empty)."""
    sizes = pc.fill_null(pc.binary_length(texts), 0)
    return np.concatenate(([0], np.cumsum(sizes.to_numpy(zero_copy_only=False), dtype=np.int64)))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str, least_rows: int = 20_000) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no key is divided between two tables."""
    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        rows += batch.num_rows
        if rows < least_rows:
            continue
        table = pa.Table.from_batches(held)
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1], side="left"))
        if cut:
            yield table.slice(0, cut)
            held = table.slice(cut).combine_chunks().to_batches()
            rows = table.num_rows - cut
    if held:
        yield pa.Table.from_batches(held)
