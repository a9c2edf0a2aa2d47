"""Erased holders: no personal data stays, no reported event is lost, and later nights keep it so."""

import datetime as dt

from pyspark.sql import functions as F

from cardledger.operators.erased import PERSONAL
from cardledger.plans.erasure import erase_holders
from cardledger.plans.inputs import load_tables
from cardledger.plans.rebuild import SpanRebuild
from cardledger.plans.warehouse import Warehouse, night_inputs_from_tables
from cardledger.session import new_workspace
from compare import data_dir

EVENT = ["event_dt", "event_type", "report_dt"]


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_erased_holders_stay_erased(spark):
    tables = load_tables(spark, data_dir("sf0.001"))
    rebuild = SpanRebuild(spark, tables)
    last = rebuild.last_day
    before, report_dt = last - dt.timedelta(days=1), last + dt.timedelta(days=1)
    wh = Warehouse(spark, new_workspace(spark, "test-erasure"))
    wh.restore(rebuild, before, report_dt)
    old, old_report = wh.history("clients", before), wh.current_report()
    theirs = F.crc32("client_id") % 2 == 0
    request = old.where(theirs).select("client_id").union(spark.createDataFrame([(None,), ("nobody",)], "client_id string"))

    report = erase_holders(wh, request)
    new = wh.history("clients", before)
    blank = [F.when(~theirs, F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in old.columns]
    assert same(new, old.select(*blank))
    assert same(report.select(*EVENT), old_report.select(*EVENT))
    gone = old.where(theirs).select("passport_num").subtract(old.where(~theirs).select("passport_num")).dropna()
    assert old_report.join(gone, F.col("passport") == F.col("passport_num")).count() > 0
    assert report.join(gone, F.col("passport") == F.col("passport_num")).count() == 0
    assert same(erase_holders(wh, request), report) and same(wh.history("clients", before), new)

    wh.daily_run(night_inputs_from_tables(tables, last), last, report_dt)
    later, whole = wh.current_report(), rebuild.report_as_loaded(last, report_dt)
    assert later.join(gone, F.col("passport") == F.col("passport_num")).count() == 0
    assert wh.history("clients", last).where(theirs).join(new.select("client_id"), "client_id", "left_semi").where(
        F.coalesce(*[F.col(c).cast("string") for c in PERSONAL]).isNotNull()).count() == 0
    assert same(later.select(*EVENT), whole.select(*EVENT))
    # the night's recomputed rows of all cards are those that are stored
    fresh = wh.report_from_tables(last, report_dt)
    assert same(fresh.select(*later.columns), later)
