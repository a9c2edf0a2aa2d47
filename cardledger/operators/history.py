"""Type-2 dimension history (SCD2) with deletions.

A history table holds, per key, versions ``effective_from`` .. ``effective_to`` with
``deleted_flg`` 1 on *tombstones* (the key vanished from its source). Every row also
carries ``run_date``: the business day of the run that wrote it (the bootstrap is
labelled with the day before the first business day).

Two ways to the same table:

* ``rebuild_*`` derives the history after a whole span of nightly runs in one pass
  over the change log (one shuffle by key, windows, no per-day loop). It is what a
  backfill, an audit or a disaster recovery runs.
* ``dimension_changes`` and ``snapshot_changes`` give the rows one night adds, and
  ``touched_histories`` the whole histories of the keys they touch. Only these are
  stored for the night; ``with_later_histories`` puts them in place when reading.

Rules shared by both: a source row whose change time is after the high-water mark
becomes a new version from that change time; a key whose latest version is live
but that is absent from the source gets one tombstone from the run's midnight (one
second after its last version if that starts later); ``effective_to`` is the next
version's start minus one day, or ``OPEN_END`` for the last version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import OPEN_END, date_literal, ts_literal
from cardledger.operators.source_state import CHANGE_DT, Dimension, image_order, images

RUN_DATE = "run_date"
TERMINAL_KEY = "terminal_id"
TERMINAL_ATTRS = ("terminal_type", "terminal_city", "terminal_address")
CLOSE_GAP = "1 DAY"


def midnight(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def bootstrap_label(first_day: dt.date) -> dt.date:
    """``run_date`` of bootstrap rows: the day before the first business day."""
    return first_day - dt.timedelta(days=1)


def with_effective_to(hist: DataFrame, key: str, close_gap: str = CLOSE_GAP) -> DataFrame:
    """(Re)compute ``effective_to`` from the next version's start."""
    w = Window.partitionBy(key).orderBy("effective_from")
    nxt = F.lead("effective_from").over(w)
    return hist.withColumn(
        "effective_to", F.coalesce(nxt - F.expr(f"INTERVAL {close_gap}"), ts_literal(OPEN_END))
    )


def _finish(rows: DataFrame, key: str, attrs: tuple[str, ...]) -> DataFrame:
    return with_effective_to(rows, key).select(
        key, *attrs, "effective_from", "effective_to", "deleted_flg", RUN_DATE
    )


def history_after_run(hist: DataFrame, key: str, day: dt.date) -> DataFrame:
    """The history as it stood after the run of ``day`` (rows written later dropped)."""
    cols = [c for c in hist.columns]
    past = hist.where(F.col(RUN_DATE) <= date_literal(day))
    return with_effective_to(past.drop("effective_to"), key).select(*cols)


def _explode_versions(df: DataFrame, keep: list[str], version: Column, tombstone: Column) -> DataFrame:
    both = F.filter(F.array(version, tombstone), lambda v: v.isNotNull())
    return df.select(*keep, F.explode(both).alias("_v")).select(*keep, "_v.*")


# --------------------------------------------------------------------------------------
# Rebuild from a change log
# --------------------------------------------------------------------------------------


def present_images(log: DataFrame, dim: Dimension, first_day: dt.date,
                   last_day: dt.date) -> DataFrame:
    """Images present at one or more runs of the span, with their first and last run.

    Run ``r`` (0 = bootstrap at ``first_day`` 00:00, ``r`` >= 1 = business day
    ``first_day + r - 1``) sees the source at instant ``t_r = first_day + r days``.
    An image with change time ``c`` that stays current and unremoved until ``e``
    (the next image's change time or its removal) is present exactly at the runs
    with ``c < t_r <= e``, so its first and last run (``run_first``, ``run_last``)
    follow from date arithmetic. Columns: key, attributes, ``change_dt``,
    ``run_first``, ``run_last``.
    """
    n_runs = (last_day - first_day).days + 1
    day0 = date_literal(first_day)
    ct = F.col(CHANGE_DT)
    key = dim.key
    by_tie = Window.partitionBy(key).orderBy(ct.asc(), *image_order(dim))
    by_time = Window.partitionBy(key).orderBy(ct.asc())
    # One image per key and change time: the first in tie order wins, repeats vanish.
    distinct_times = images(log, dim).withColumn("_prev_ct", F.lag(ct).over(by_tie)).where(
        F.col("_prev_ct").isNull() | (F.col("_prev_ct") != ct)
    )
    end = F.col("_end")
    return (
        distinct_times.withColumn("_end", F.least(F.lead(ct).over(by_time), F.col("removed_dt")))
        .withColumn("run_first", F.greatest(F.lit(0), F.datediff(F.to_date(ct), day0) + 1))
        .withColumn("run_last", F.when(end.isNull(), F.lit(n_runs)).otherwise(
            F.least(F.lit(n_runs), F.datediff(F.to_date(end), day0))))
        .where(F.col("run_first") <= F.col("run_last"))
        .select(key, *dim.attrs, CHANGE_DT, "run_first", "run_last")
    )


def rebuild_dimension_history(log: DataFrame, dim: Dimension, first_day: dt.date,
                              last_day: dt.date) -> DataFrame:
    """History of a card, account or holder table after bootstrap and runs ``first_day..last_day``.

    Every image present at some run (``present_images``) is a version from its change
    time; a key present at run ``r`` and absent at ``r + 1`` gets a tombstone at run
    ``r + 1``. Keys are independent, so the whole job is one shuffle by key.
    """
    n_runs = (last_day - first_day).days + 1
    day0 = date_literal(first_day)
    start = ts_literal(midnight(first_day))
    ct = F.col(CHANGE_DT)
    key = dim.key
    by_time = Window.partitionBy(key).orderBy(ct.asc())
    present = present_images(log, dim, first_day, last_day)
    present = present.withColumn("_next_first", F.lead("run_first").over(by_time))
    gone = (F.col("run_last") < n_runs) & (
        F.col("_next_first").isNull() | (F.col("_next_first") > F.col("run_last") + 1)
    )
    tomb_at = start + F.make_dt_interval(F.col("run_last"))
    tomb_from = F.when(ct >= tomb_at, ct + F.expr("INTERVAL 1 SECOND")).otherwise(tomb_at)
    version = F.struct(
        ct.alias("effective_from"), F.lit(0).alias("deleted_flg"),
        F.date_add(day0, F.col("run_first") - 1).alias(RUN_DATE),
    )
    tombstone = F.when(gone, F.struct(
        tomb_from.alias("effective_from"), F.lit(1).alias("deleted_flg"),
        F.date_add(day0, F.col("run_last")).alias(RUN_DATE),
    ))
    rows = _explode_versions(present, [key, *dim.attrs], version, tombstone)
    for src, dst in dim.renames().items():
        if src != dst:
            rows = rows.withColumnRenamed(src, dst)
    return _finish(rows, dim.out_key, dim.out_attrs)


def terminal_snapshots(drops: DataFrame) -> DataFrame:
    """One row per terminal and file day (repeated lines collapse deterministically)."""
    from cardledger.functions import business_date_of_file

    return (
        drops.withColumn("business_date", business_date_of_file("file_name"))
        .groupBy("business_date", TERMINAL_KEY)
        .agg(F.max(F.struct(*TERMINAL_ATTRS)).alias("_a"))
        .select(TERMINAL_KEY, *[F.col(f"_a.{a}").alias(a) for a in TERMINAL_ATTRS], "business_date")
    )


def _file_days(snaps: DataFrame) -> DataFrame:
    # One row per day that has a file: bounded by the calendar, not by the data.
    w = Window.orderBy("business_date")
    return (
        snaps.select("business_date").distinct()
        .withColumn("_idx", F.row_number().over(w))
        .withColumn("_next_day", F.lead("business_date").over(w))
    )


def rebuild_terminal_history(snaps: DataFrame, first_day: dt.date, last_day: dt.date,
                             track_changes: bool = True, file_days: DataFrame | None = None) -> DataFrame:
    """Terminal history after the runs of ``first_day..last_day`` from daily full snapshots.

    ``snaps`` has one row per terminal and file day (``terminal_snapshots``). With
    ``track_changes`` a terminal gets a version on a file day when it was not in the
    previous file, or its type, city or address changed (NULL-safe); without it, only
    the first time it is ever seen. A terminal in one file and missing from the next
    file gets a tombstone on that next file day (insert-only: only the first time).
    Days without a file change nothing. ``file_days`` lists the days that have a file
    (``business_date``) when ``snaps`` holds only some terminals.
    """
    in_span = snaps.where(
        (F.col("business_date") >= date_literal(first_day))
        & (F.col("business_date") <= date_literal(last_day))
    )
    days = _file_days(in_span if file_days is None else file_days)
    s = in_span.join(F.broadcast(days), "business_date")
    w = Window.partitionBy(TERMINAL_KEY).orderBy("_idx")
    day_ts = F.to_timestamp_ntz(F.col("business_date"))
    next_ts = F.to_timestamp_ntz(F.col("_next_day"))
    attrs = list(TERMINAL_ATTRS)
    if track_changes:
        prev_idx = F.lag("_idx").over(w)
        same = F.lit(True)
        for a in attrs:
            same = same & F.col(a).eqNullSafe(F.lag(a).over(w))
        s = s.withColumn("_new", prev_idx.isNull() | (prev_idx != F.col("_idx") - 1) | ~same)
        s = s.withColumn("_next_idx", F.lead("_idx").over(w))
        s = s.withColumn("_gone", F.col("_next_day").isNotNull() & (
            F.col("_next_idx").isNull() | (F.col("_next_idx") != F.col("_idx") + 1)))
        tomb_attrs = [F.col(a) for a in attrs]
        ver_attrs = [F.col(a) for a in attrs]
    else:
        rn = F.row_number().over(w)
        s = s.withColumn("_grp", F.col("_idx") - rn)
        s = s.withColumn("_first_grp", F.first("_grp").over(w))
        for a in attrs:
            s = s.withColumn(f"_first_{a}", F.first(a).over(w))
        s = s.withColumn("_new", F.col("_idx") == F.first("_idx").over(w))
        next_grp = F.lead("_grp").over(w)
        s = s.withColumn("_gone", (F.col("_grp") == F.col("_first_grp"))
                         & (next_grp.isNull() | (next_grp != F.col("_first_grp")))
                         & F.col("_next_day").isNotNull())
        tomb_attrs = [F.col(f"_first_{a}") for a in attrs]
        ver_attrs = [F.col(a) for a in attrs]
    version = F.when(F.col("_new"), F.struct(
        *[c.alias(a) for c, a in zip(ver_attrs, attrs)],
        day_ts.alias("effective_from"), F.lit(0).alias("deleted_flg"),
        F.col("business_date").alias(RUN_DATE),
    ))
    tombstone = F.when(F.col("_gone"), F.struct(
        *[c.alias(a) for c, a in zip(tomb_attrs, attrs)],
        next_ts.alias("effective_from"), F.lit(1).alias("deleted_flg"),
        F.col("_next_day").alias(RUN_DATE),
    ))
    rows = _explode_versions(s, [TERMINAL_KEY], version, tombstone)
    return _finish(rows, TERMINAL_KEY, TERMINAL_ATTRS)


# --------------------------------------------------------------------------------------
# Nightly incremental step
# --------------------------------------------------------------------------------------


def latest_versions(hist: DataFrame) -> DataFrame:
    """Each key's last version: the only one that ``with_effective_to`` leaves open."""
    return hist.where(F.col("effective_to") == ts_literal(OPEN_END))


def _tombstones(latest_live: DataFrame, key: str, attrs: tuple[str, ...], day: dt.date) -> DataFrame:
    at = ts_literal(midnight(day))
    eff = F.when(F.col("effective_from") >= at,
                 F.col("effective_from") + F.expr("INTERVAL 1 SECOND")).otherwise(at)
    return latest_live.select(
        key, *attrs, eff.alias("effective_from"), F.lit(1).alias("deleted_flg"),
        date_literal(day).alias(RUN_DATE),
    )


def touched_histories(prev: DataFrame, added: DataFrame, key: str, attrs: tuple[str, ...]) -> DataFrame:
    """Whole histories of the keys that ``added`` names, with the new rows in them.

    With ``added`` read from a written table, Spark knows its size and broadcasts it when
    it is small, so the bulk of the history is neither shuffled nor written. A new row
    replaces an existing row with the same key and start.
    """
    cols = [key, *attrs, "effective_from", "effective_to", "deleted_flg", RUN_DATE]
    kept = (
        prev.join(added.select(key), key, "left_semi")
        .join(added.select(key, "effective_from"), [key, "effective_from"], "left_anti")
        .drop("effective_to")
    )
    return with_effective_to(kept.unionByName(added.select(*kept.columns)), key).select(*cols)


def with_later_histories(whole: DataFrame, later: DataFrame, key: str, order: str) -> DataFrame:
    """A stored history in which the keys of ``later`` have the history last written for them.

    ``later`` holds whole histories per key, one per write that touched the key; the
    greatest ``order`` is the last write.
    """
    last = later.groupBy(key).agg(F.max(order).alias(order))
    return whole.join(last, key, "left_anti").select(*whole.columns).unionByName(
        later.join(last, [key, order], "left_semi").select(*whole.columns))


def dimension_changes(prev: DataFrame, state: DataFrame, dim: Dimension, day: dt.date,
                      mark: dt.datetime | None, inclusive: bool = False) -> DataFrame:
    """The rows one night adds to a card, account or holder history.

    ``state`` is the source as read that night (``source_state``); rows changed after
    ``mark`` become versions, and live keys missing from ``state`` get tombstones.
    """
    staged = state
    if mark is not None:
        m = ts_literal(mark)
        staged = state.where((F.col(CHANGE_DT) >= m) if inclusive else (F.col(CHANGE_DT) > m))
    renames = dim.renames()
    versions = staged.select(
        *[F.col(s).alias(d) for s, d in renames.items()],
        F.col(CHANGE_DT).alias("effective_from"), F.lit(0).alias("deleted_flg"),
        date_literal(day).alias(RUN_DATE),
    )
    live = state.select(F.col(dim.key).alias(dim.out_key))
    latest_live = latest_versions(prev).where(F.col("deleted_flg") == 0)
    vanished = latest_live.join(live, dim.out_key, "left_anti")
    return versions.unionByName(_tombstones(vanished, dim.out_key, dim.out_attrs, day))


def snapshot_changes(prev: DataFrame, snapshot: DataFrame, key: str, attrs: tuple[str, ...], day: dt.date,
                     track_changes: bool = True) -> DataFrame:
    """The rows that a full snapshot adds to a history at ``day`` 00:00.

    ``snapshot`` has one row per key. A key gets a version when it has none, when its last
    one is a tombstone, or (``track_changes``) when a value differs; a key that is missing
    from the snapshot gets a tombstone.
    """
    latest = latest_versions(prev)
    snap = snapshot.select(key, *attrs)
    lat = latest.select(key, *[F.col(a).alias(f"_l_{a}") for a in attrs],
                        F.col("deleted_flg").alias("_l_del"))
    j = snap.join(lat, key, "left")
    if track_changes:
        same = F.lit(True)
        for a in attrs:
            same = same & F.col(a).eqNullSafe(F.col(f"_l_{a}"))
        is_new = F.col("_l_del").isNull() | (F.col("_l_del") == 1) | ~same
    else:
        is_new = F.col("_l_del").isNull()
    versions = j.where(is_new).select(
        key, *attrs, ts_literal(midnight(day)).alias("effective_from"),
        F.lit(0).alias("deleted_flg"), date_literal(day).alias(RUN_DATE),
    )
    vanished = latest.where(F.col("deleted_flg") == 0).join(snap.select(key), key, "left_anti")
    return versions.unionByName(_tombstones(vanished, key, attrs, day))


# --------------------------------------------------------------------------------------
# Repair
# --------------------------------------------------------------------------------------


def repaired_history(damaged: DataFrame, state: DataFrame, key: str, attrs: tuple[str, ...], day: dt.date) -> DataFrame:
    """A history with sound validity, from one with reopened versions and undated tombstones.

    ``damaged`` may leave every version of a deleted key open, and hold any number of
    tombstones that start at ``OPEN_END``; these say nothing about the time of the deletion
    and are dropped. ``state`` holds the source's rows at ``day`` 00:00, one per key. From
    then on, keys it lacks are deleted, and keys whose last version differs have its values.
    All rows count as written by the run before ``day``. A sound history stays as it is.
    """
    undated = (F.col("deleted_flg") == 1) & (F.col("effective_from") == ts_literal(OPEN_END))
    kept = damaged.where(~undated).select(key, *attrs, "effective_from", "deleted_flg").dropDuplicates([key, "effective_from"])
    added = snapshot_changes(with_effective_to(kept, key), state, key, attrs, day).drop(RUN_DATE)
    return _finish(kept.unionByName(added).withColumn(RUN_DATE, date_literal(day - dt.timedelta(days=1))), key, attrs)


def missed_changes(hist: DataFrame, state: DataFrame, dim: Dimension, day: dt.date) -> DataFrame:
    """What a card, account or holder history lacks of the source as read at ``day`` 00:00.

    A nightly load takes what changed after its mark, so a change that was committed late
    and is stamped before the mark never arrives. Here every source row is compared with
    the key's last version. Returns the rows that repair the history, with ``problem``:

    * ``missing``: in the source, but without a version or with a tombstone as its last one
    * ``changed``: other values than the last version
    * ``removed``: a live last version, but not in the source

    The first two start at the source row's change time (one second after the last version,
    should that start later), ``removed`` is a tombstone from ``day`` 00:00.
    """
    key, attrs = dim.out_key, dim.out_attrs
    source = state.select(*[F.col(s).alias(d) for s, d in dim.renames().items()], CHANGE_DT)
    latest = latest_versions(hist)
    last = latest.select(key, F.struct(*attrs).alias("_values"), F.col("effective_from").alias("_from"), F.col("deleted_flg").alias("_gone"))
    problem = (F.when(F.col("_gone").isNull() | (F.col("_gone") == 1), "missing")
               .when(~F.struct(*attrs).eqNullSafe(F.col("_values")), "changed"))
    start = F.when(F.col(CHANGE_DT) < F.col("_from"), F.col("_from") + F.expr("INTERVAL 1 SECOND")).otherwise(F.col(CHANGE_DT))
    label = date_literal(day - dt.timedelta(days=1))
    found = source.join(last, key, "left").withColumn("problem", problem).where(F.col("problem").isNotNull()).select(
        key, *attrs, start.alias("effective_from"), F.lit(0).alias("deleted_flg"), label.alias(RUN_DATE), "problem")
    gone = latest.where("deleted_flg = 0").join(source.select(key), key, "left_anti")
    removed = _tombstones(gone, key, attrs, day).withColumn(RUN_DATE, label).withColumn("problem", F.lit("removed"))
    return found.unionByName(removed)
