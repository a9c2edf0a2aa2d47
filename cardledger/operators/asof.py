"""As-of joins: attach the history version in force at each fact's time.

A version is in force from its ``effective_from`` until the next version of the
key starts; ``effective_to`` is ignored (it lags the next start by a day). The
key's earliest version also covers all earlier times, because a first version
starts at the row's last change, or the first night a terminal was seen, while
facts can be older. A tombstone in force gives NULL attributes.

The join is an equi-join on the key with a range condition on time, which Catalyst
plans as a sort-merge (or, for a small history, broadcast hash) join with a
residual filter; each fact matches at most one interval.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def version_intervals(hist: DataFrame, key: Column, attrs: list[str], prefix: str,
                      order_extra: list[str] | None = None) -> DataFrame:
    """Intervals ``[<prefix>from, <prefix>until)`` per key; NULL bounds are open."""
    k = f"{prefix}key"
    h = hist.select(key.alias(k), "effective_from", "deleted_flg", *attrs, *(order_extra or []))
    w = Window.partitionBy(k).orderBy("effective_from", *(order_extra or []))
    first = F.row_number().over(w) == 1
    live = F.col("deleted_flg") == 0
    return h.select(
        k,
        F.when(first, F.lit(None)).otherwise(F.col("effective_from")).alias(f"{prefix}from"),
        F.lead("effective_from").over(w).alias(f"{prefix}until"),
        *[F.when(live, F.col(a)).alias(f"{prefix}{a}") for a in attrs],
    )


def in_interval(ts: Column, start: Column, until: Column) -> Column:
    return (start.isNull() | (start <= ts)) & (until.isNull() | (ts < until))


def overlaps(a_from: Column, a_until: Column, b_from: Column, b_until: Column) -> Column:
    """Two half-open intervals with NULL as an open end intersect."""
    return ((a_until.isNull() | b_from.isNull() | (b_from < a_until))
            & (b_until.isNull() | a_from.isNull() | (a_from < b_until)))


def asof_join(facts: DataFrame, fact_key: str, fact_ts: str, intervals: DataFrame,
              prefix: str) -> DataFrame:
    """Left join each fact to the interval of its key that contains its time."""
    cond = (F.col(fact_key) == F.col(f"{prefix}key")) & in_interval(
        F.col(fact_ts), F.col(f"{prefix}from"), F.col(f"{prefix}until"))
    return facts.join(intervals, cond, "left").drop(f"{prefix}key", f"{prefix}from", f"{prefix}until")


def intersect_intervals(left: DataFrame, left_prefix: str, link: str, right: DataFrame,
                        right_prefix: str, out_prefix: str) -> DataFrame:
    """Refine ``left``'s intervals by the intervals of the key ``link`` points to.

    Both sides partition time per key, so the pieces partition ``left``'s intervals;
    a left interval whose link has no history stays whole with NULL right columns.
    """
    lf, lu = F.col(f"{left_prefix}from"), F.col(f"{left_prefix}until")
    rf, ru = F.col(f"{right_prefix}from"), F.col(f"{right_prefix}until")
    cond = (F.col(link) == F.col(f"{right_prefix}key")) & overlaps(lf, lu, rf, ru)
    j = left.join(right, cond, "left")
    start = F.greatest(lf, rf)
    until = F.least(lu, ru)
    keep = [c for c in j.columns if c not in (f"{left_prefix}from", f"{left_prefix}until",
                                              f"{right_prefix}key", f"{right_prefix}from",
                                              f"{right_prefix}until")]
    return j.select(*keep, start.alias(f"{out_prefix}from"), until.alias(f"{out_prefix}until"))
