"""Corrections of what earlier nights loaded: a day's drop files, and changes the marks skipped.

``resync_sources`` compares the card, account and holder histories with the whole source
tables, repairs them and replaces the report dates that change.

``correct_day`` replaces a business day's drop files after later days were loaded. It restates what the day's files decided, and carries only what they change
through the later nights:

* transactions whose lines differ, and the fact partitions of later days that hold them
* terminals whose lines differ, with their histories from that day on
* blacklist listings, when the day's list differs
* the marks of the nights since, and the report dates that change

Inputs come from the lines that every night stages. Tables are replaced by whole files or
by files that later readers prefer, and the day's staged lines last of all. So a correction
that stopped part-way is simply run again, and a repeated one changes nothing.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.functions import date_literal, ts_literal
from cardledger.operators.history import (
    RUN_DATE, TERMINAL_ATTRS, TERMINAL_KEY, history_after_run, latest_versions, midnight, missed_changes,
    rebuild_terminal_history, terminal_snapshots, touched_histories, with_effective_to,
)
from cardledger.operators.source_state import DIMENSIONS
from cardledger.operators.transactions import first_deliveries, parse_transaction_lines
from cardledger.plans.inputs import days_between
from cardledger.plans.warehouse import FILE_MARK_START, NightInputs, Warehouse

PAIR = ["passport_num", "entry_dt"]


def changed_report_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Report rows whose number of copies differs, with both numbers; ``report_dt`` is left aside."""
    cols = [c for c in before.columns if c != "report_dt"]
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    both = before.select(*cols, one.alias("_b"), none.alias("_a")).unionByName(
        after.select(*cols, none.alias("_b"), one.alias("_a")))
    return both.groupBy(*cols).agg(F.sum("_b").alias("copies_before"), F.sum("_a").alias("copies_after")).where(
        "copies_before <> copies_after")


def correct_day(wh: Warehouse, files: NightInputs, day: dt.date, report_dt: dt.date) -> DataFrame:
    """Replace the files of ``day`` and restate everything loaded since; return the report rows that change.

    A file that is ``None`` keeps what was loaded; one without lines counts as missing. The
    operational tables in ``files`` are not used: drop files decide nothing about them.
    """
    if not {day, day - dt.timedelta(days=1)} <= set(wh.committed_days()):
        raise RuntimeError(f"{day} and the night before it must be loaded before {day} can be corrected")
    last = wh.last_committed()
    tag = wh.next_correction(last)
    new = {name: wh._write_read(lines, "staging", f"corrected_{name}", f"as_of={day}")
           for name, lines in (("transactions", files.lines), ("terminals", files.terminals), ("blacklist", files.blacklist))
           if lines is not None}
    facts = _correct_facts(wh, new["transactions"], day, last)
    terminals = _correct_terminals(wh, new["terminals"], day, last, tag) if "terminals" in new else None
    listed = _correct_blacklist(wh, new["blacklist"], day, last) if "blacklist" in new else None
    _correct_marks(wh, day, last)

    cards = (wh.cards_of_passports(last, listed) if listed is not None
             else wh.spark.createDataFrame([], schemas.struct(("card_key", schemas.S), ("start", schemas.TS))))
    if terminals is None:
        terminals = wh.spark.createDataFrame([], schemas.struct(("k", schemas.S), ("start", schemas.TS)))
    loaded = wh.facts(through=last)
    wh.replace_report(tag, last, wh.cards_affected_by(facts, cards, terminals, loaded), loaded, report_dt, [])
    for name, lines in new.items():
        wh._write(lines, "staging", name, f"as_of={day}")
    return changed_report_rows(wh.current_report(before=tag), wh.current_report())


def resync_sources(wh: Warehouse, states: dict[str, DataFrame], report_dt: dt.date) -> DataFrame:
    """Repair what the last night's histories lack of the source tables; list the keys.

    ``states`` holds the operational tables as read at the midnight after the last night.
    Returns ``source, key, problem, effective_from``, one row per repaired key.
    """
    last = wh.last_committed()
    day, tag = last + dt.timedelta(days=1), wh.next_correction(last)
    states = wh.without_erased_data(states)
    found = []
    for d in DIMENSIONS:
        hist = wh.history(d.source, last, before=tag)
        rows = wh._write_read(missed_changes(hist, states[d.source], d, day), "staging", f"missed_{d.source}", f"as_of={tag}")
        wh.write_history_changes(d.source, touched_histories(hist, rows.drop("problem"), d.out_key, d.out_attrs), tag)
        found.append(rows.select(F.lit(d.source).alias("source"), F.col(d.out_key).alias("key"), "problem", "effective_from"))
    facts = wh.facts(through=last)
    no_terminals = wh.spark.createDataFrame([], schemas.struct(("k", schemas.S), ("start", schemas.TS)))
    affected = wh.cards_affected_by(facts.where(F.lit(False)), wh.changed_card_keys(last, tag), no_terminals, facts)
    wh.replace_report(tag, last, affected, facts, report_dt, [])
    return reduce(DataFrame.unionByName, found)


def _differing(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows that only one of two tables holds."""
    return a.subtract(b).unionByName(b.subtract(a))


def _correct_facts(wh: Warehouse, lines: DataFrame, day: dt.date, last: dt.date) -> DataFrame:
    """Load the day's partition anew, and those of later days that deliver a changed transaction.

    Returns the changed transactions, in all their old and new forms.
    """
    def delivered(rows: DataFrame) -> DataFrame:
        return first_deliveries(parse_transaction_lines(rows)).drop("file_name")

    old = wh.staged("transactions", [day], lines.schema).drop("as_of")
    later = wh.staged("transactions", days_between(day + dt.timedelta(days=1), last), lines.schema)
    changed = _differing(delivered(old), delivered(lines)).select("trans_id").distinct()
    changed = wh._write_read(changed, "staging", "changed_transactions", f"as_of={day}")
    again = later.join(changed, "trans_id", "left_semi")
    nights = sorted(r["as_of"] for r in again.select("as_of").distinct().collect())
    wh.load_transaction_facts(NightInputs(lines, None, None, {}), day)
    for night in nights:  # in order, since each skips the ids of earlier days
        wh.load_transaction_facts(NightInputs(later.where(F.col("as_of") == date_literal(night)).drop("as_of"), None, None, {}), night)
    forms = parse_transaction_lines(reduce(DataFrame.unionByName, [old, lines, again.select(*lines.columns)]))
    return forms.join(changed, "trans_id", "left_semi")


def _correct_terminals(wh: Warehouse, lines: DataFrame, day: dt.date, last: dt.date, tag: str) -> DataFrame:
    """Restate the histories of terminals whose lines differ; return them as ``k, start``.

    What was live before the day stands for a file of the day before, so that the later
    files decide about these terminals as they did night by night.
    """
    before = day - dt.timedelta(days=1)
    later = wh.staged("terminals", days_between(day + dt.timedelta(days=1), last), lines.schema).drop("as_of")
    old, new = terminal_snapshots(wh.staged("terminals", [day], lines.schema)), terminal_snapshots(lines)
    past = history_after_run(wh.history("terminals", last, before=tag), TERMINAL_KEY, before)
    live = latest_versions(past).where("deleted_flg = 0").select(TERMINAL_KEY, *TERMINAL_ATTRS, date_literal(before).alias("business_date"))
    changed = _differing(old, new).select(TERMINAL_KEY)
    if old.isEmpty() != new.isEmpty():  # a file that appears or vanishes decides about every terminal
        changed = changed.unionByName(live.select(TERMINAL_KEY))
    changed = wh._write_read(changed.distinct(), "staging", "changed_terminals", f"as_of={day}")

    files = terminal_snapshots(lines.unionByName(later))
    days = files.select("business_date").unionByName(wh.spark.range(1).select(date_literal(before).alias("business_date")))
    mine = live.unionByName(files.select(*live.columns)).join(changed, TERMINAL_KEY, "left_semi")
    since = rebuild_terminal_history(mine, before, last, file_days=days).where(F.col(RUN_DATE) >= date_literal(day))
    past = past.join(changed, TERMINAL_KEY, "left_semi")
    history = with_effective_to(past.unionByName(since).drop("effective_to"), TERMINAL_KEY).select(*past.columns)
    wh.write_history_changes("terminals", history, tag)
    known = past.select(TERMINAL_KEY).distinct().withColumn("start", ts_literal(midnight(day)))
    return changed.join(known, TERMINAL_KEY, "left").select(F.col(TERMINAL_KEY).alias("k"), "start")


def _correct_blacklist(wh: Warehouse, lines: DataFrame, day: dt.date, last: dt.date) -> DataFrame | None:
    """Load the listings of the nights since ``day`` anew if the day's list differs.

    Each night loads what is dated after the mark before it, so every later night can
    change. Returns the listings that may have come or gone, ``None`` if the list is the same.
    """
    old = wh.staged("blacklist", [day], lines.schema)
    first = _differing(old.select(*PAIR), lines.select(*PAIR)).agg(F.min("entry_dt")).first()[0]
    if first is None:
        return None
    later = wh.staged("blacklist", days_between(day + dt.timedelta(days=1), last), lines.schema)
    mark = wh.marks(day - dt.timedelta(days=1)).get("blacklist") or FILE_MARK_START
    for night in days_between(day, last):
        given = lines if night == day else later.where(F.col("as_of") == date_literal(night))
        loaded = wh.load_blacklist_facts(NightInputs(given, None, given, {}), night, mark)
        mark = wh.with_file_marks({"blacklist": mark}, {"blacklist": loaded})["blacklist"]
    listings = reduce(DataFrame.unionByName, [t.select(*PAIR) for t in (old, lines, later)])
    return listings.where(F.col("entry_dt") >= date_literal(first)).distinct()


def _correct_marks(wh: Warehouse, day: dt.date, last: dt.date) -> None:
    """Write the file marks of the nights since ``day`` as their facts now give them."""
    nights = days_between(day, last)
    since = F.col("business_date") >= date_literal(day)
    latest = {name: {r[0]: r[1] for r in facts.where(since).groupBy("business_date").agg(F.max(time)).collect()}
              for name, facts, time in (("transactions", wh.facts(), F.col("trans_date")),
                                        ("blacklist", wh.blacklist_facts(), F.to_timestamp_ntz(F.col("entry_dt"))))}
    running = wh.marks(day - dt.timedelta(days=1))
    for night in nights:
        held = wh.marks(night)
        for name, by_night in latest.items():
            running[name] = max((m for m in (running.get(name), by_night.get(night)) if m is not None), default=None)
        marks = held | {name: running[name] for name in latest}
        if marks != held:
            wh.write_marks(night, marks)
