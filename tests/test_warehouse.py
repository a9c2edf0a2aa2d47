"""The nightly job against the rebuild from the same inputs, reruns and restores."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardledger.plans import warehouse
from cardledger.plans.inputs import load_tables
from cardledger.plans.queries import compare_report_dates
from cardledger.plans.rebuild import SpanRebuild
from cardledger.plans.warehouse import Warehouse, backfill, night_inputs_from_tables
from cardledger.session import new_workspace
from compare import data_dir

NIGHTS = 4
SOURCES = ("cards", "accounts", "clients", "terminals")


@pytest.fixture(scope="module")
def setup(spark):
    tables = load_tables(spark, data_dir("sf0.001"))
    full = SpanRebuild(spark, tables)
    last = full.first_day + dt.timedelta(days=NIGHTS - 1)
    rdt = full.last_day + dt.timedelta(days=1)
    wh = Warehouse(spark, new_workspace(spark, "test-backfill"))
    copies = pytest.MonkeyPatch()
    copies.setattr(warehouse, "NIGHTS_PER_COPY", 3)  # some nights copy the histories, others don't
    # Keep the rows, not the plan: later tests rerun nights and replace their files.
    report = backfill(wh, tables, full.first_day, last, rdt)
    report = spark.createDataFrame(report.collect(), report.schema)
    copies.undo()
    return tables, SpanRebuild(spark, tables, full.first_day, last), wh, report, last, rdt


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_backfill_equals_rebuild(setup):
    tables, rb, wh, report, last, rdt = setup
    assert _same(report, rb.report_as_loaded(last, rdt))
    for s in SOURCES:
        assert _same(wh.history(s, last), rb.history(s)), s
    assert wh.marks(last) == rb.marks_after(last)
    assert _same(wh.facts().drop("business_date"), rb.facts.drop("business_date"))
    assert _same(wh.blacklist_facts().select("passport_num", "entry_dt"), rb.blacklist_facts())


def test_a_night_writes_only_the_keys_it_touched(setup):
    _, _, wh, _, last, _ = setup
    assert wh._days("dim_cards", "as_of")[-1] < last  # the last night wrote no copy
    for source, key in (("cards", "card_num"), ("terminals", "terminal_id")):
        written = wh._history_changes(source, [last.isoformat()])
        touched = {r[0] for r in wh.history(source, last).where(F.col("run_date") == F.lit(last)).select(key).collect()}
        assert {r[0] for r in written.select(key).collect()} == touched
        assert len(touched) < wh.history(source, last).select(key).distinct().count()


def test_marks_never_move_back(setup):
    _, _, wh, _, _, _ = setup
    days = wh.committed_days()
    for a, b in zip(days, days[1:]):
        ma, mb = wh.marks(a), wh.marks(b)
        for s, v in ma.items():
            assert v is None or (mb[s] is not None and mb[s] >= v), (s, a, b)


def test_rerun_after_stop_changes_nothing(setup, spark):
    tables, rb, wh, _, last, rdt = setup
    before = {r["target"]: r["row_count"] for r in wh.row_counts().collect()}
    prev = last - dt.timedelta(days=1)
    staged = wh.stage(night_inputs_from_tables(tables, last), last)
    wh.load_transaction_facts(staged, last)
    wh.update_histories(staged, last, prev, wh.marks(prev))
    wh.daily_run(night_inputs_from_tables(tables, last), last, rdt)
    after = {r["target"]: r["row_count"] for r in wh.row_counts().collect()}
    assert before == after


def test_report_dates_are_exact(setup, spark):
    tables, rb, wh, _, last, rdt = setup
    listed = wh._read("rep_fraud_dates", f"as_of={last.isoformat()}").collect()
    got = {r["event_date"] for r in listed}
    brute = compare_report_dates(rb.report_as_loaded(last - dt.timedelta(days=1), rdt),
                                 rb.report_as_loaded(last, rdt))
    changed = {r["event_date"] for r in brute.collect()}
    fixed = {last - dt.timedelta(days=1), last}
    assert got == fixed | changed


def test_restore_then_one_night(setup, spark):
    tables, rb, wh, report, last, rdt = setup
    wh2 = Warehouse(spark, new_workspace(spark, "test-restore"))
    wh2.restore(rb, last - dt.timedelta(days=1), rdt)
    rows = wh2.daily_run(night_inputs_from_tables(tables, last), last, rdt)
    assert _same(wh2.current_report(), report)
    listed = [r["event_date"] for r in
              wh2._read("rep_fraud_dates", f"as_of={last.isoformat()}").collect()]
    assert _same(rows, report.where(F.to_date("event_dt").isin(listed)))


def test_backfill_resumes_with_the_first_night_without_report(spark):
    tables = load_tables(spark, data_dir("sf0.001"))
    first = SpanRebuild(spark, tables).first_day
    second = first + dt.timedelta(days=1)
    rdt = second + dt.timedelta(days=1)
    wh = Warehouse(spark, new_workspace(spark, "test-resume"))
    wh.bootstrap(tables, first)
    wh.daily_load(night_inputs_from_tables(tables, first), first)  # stopped before its report
    report = backfill(wh, tables, first, second, rdt)
    assert _same(report, SpanRebuild(spark, tables, first, second).report_as_loaded(second, rdt))
