"""Neighbours of each transaction in its card's time order, safe under skew.

The fraud rules look at the next transaction of the same card and the two before
it. A plain ``lead``/``lag`` window partitioned by card puts a card's whole history
into one task, and one card may hold a large share of all rows. Here the window is
partitioned by (card, time chunk) instead, so a task holds at most one chunk of one
card. Only rows at chunk edges can have neighbours in another chunk; those edge rows
(at most four per chunk) are re-windowed by card alone, which is small even for the
busiest card, and replace their in-chunk values. The result equals the plain window
exactly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_EPOCH = dt.datetime(2000, 1, 1)
DEFAULT_CHUNK_SECONDS = 3600


def sequence_neighbours(df: DataFrame, part: str, ts: str, tiebreak: str,
                        lead_cols: dict[str, str], lag_cols: dict[str, str],
                        chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Add the next row's values and the two previous rows' values per ``part``.

    Rows are ordered by ``ts`` then ``tiebreak``; ``part`` and ``ts`` must not be NULL.
    ``lead_cols`` maps a column to the name of its next-row value; ``lag_cols`` maps a
    column to a suffix, giving ``prev_<suffix>`` and ``prev2_<suffix>``.
    """
    out_cols = list(df.columns)
    new_cols = list(lead_cols.values())
    for suffix in lag_cols.values():
        new_cols += [f"prev_{suffix}", f"prev2_{suffix}"]
    seconds = F.expr(f"timestampdiff(SECOND, TIMESTAMP_NTZ '{_EPOCH:%Y-%m-%d %H:%M:%S}', {ts})")
    d = df.select("*", F.floor(seconds / F.lit(int(chunk_seconds))).alias("_chunk"))
    in_chunk = Window.partitionBy(part, "_chunk").orderBy(ts, tiebreak)
    whole_chunk = Window.partitionBy(part, "_chunk")
    exprs = [F.row_number().over(in_chunk).alias("_rn"),
             F.count(F.lit(1)).over(whole_chunk).alias("_cnt")]
    exprs += [F.lead(src).over(in_chunk).alias(name) for src, name in lead_cols.items()]
    for src, suffix in lag_cols.items():
        exprs += [F.lag(src, 1).over(in_chunk).alias(f"prev_{suffix}"),
                  F.lag(src, 2).over(in_chunk).alias(f"prev2_{suffix}")]
    d = d.select("*", *exprs)

    rn, cnt = F.col("_rn"), F.col("_cnt")
    cols = out_cols + new_cols
    interior = d.where((rn > 2) & (rn < cnt)).select(*cols)
    # First two and last two rows of every chunk, in card order: the previous two and
    # the next row of any chunk-edge row are among them.
    edges = d.where((rn <= 2) | (rn >= cnt - 1))
    by_card = Window.partitionBy(part).orderBy(ts, tiebreak)
    fixed = {name: F.when(rn == cnt, F.lead(src).over(by_card)).otherwise(F.col(name))
             for src, name in lead_cols.items()}
    for src, suffix in lag_cols.items():
        p1, p2 = f"prev_{suffix}", f"prev2_{suffix}"
        fixed[p1] = F.when(rn <= 2, F.lag(src, 1).over(by_card)).otherwise(F.col(p1))
        fixed[p2] = F.when(rn <= 2, F.lag(src, 2).over(by_card)).otherwise(F.col(p2))
    edges = edges.select(*out_cols, *[fixed[c].alias(c) for c in new_cols], "_rn", "_cnt")
    edges = edges.where((rn <= 2) | (rn == cnt)).select(*cols)
    return interior.unionByName(edges)


def plain_neighbours(df: DataFrame, part: str, ts: str, tiebreak: str,
                     lead_cols: dict[str, str], lag_cols: dict[str, str]) -> DataFrame:
    """The same columns with one window per ``part``: exact but not skew-safe."""
    w = Window.partitionBy(part).orderBy(ts, tiebreak)
    for src, name in lead_cols.items():
        df = df.withColumn(name, F.lead(src).over(w))
    for src, suffix in lag_cols.items():
        df = df.withColumn(f"prev_{suffix}", F.lag(src, 1).over(w))
        df = df.withColumn(f"prev2_{suffix}", F.lag(src, 2).over(w))
    return df

