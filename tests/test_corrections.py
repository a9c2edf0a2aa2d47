"""A day's corrected files that take lines away, against a rebuild from the corrected files."""

import dataclasses
import datetime as dt

from pyspark.sql import functions as F

from cardledger.functions import business_date_of_file, date_literal
from cardledger.plans.corrections import correct_day
from cardledger.plans.inputs import load_tables
from cardledger.plans.rebuild import SpanRebuild
from cardledger.plans.warehouse import Warehouse, night_inputs_from_tables
from cardledger.session import new_workspace
from compare import data_dir

DAY = dt.date(2025, 3, 28)


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_lines_withdrawn_by_a_correction(spark):
    tables = load_tables(spark, data_dir("sf0.001"))
    that_day = business_date_of_file("file_name") == date_literal(DAY)
    # made-up mistakes: a listing dated ahead, which hides the next days' listings, and a moved terminal
    ahead = tables.blacklist.where(that_day).limit(1).withColumn("entry_dt", date_literal(DAY + dt.timedelta(days=1)))
    first = dataclasses.replace(
        tables, blacklist=tables.blacklist.unionByName(ahead.withColumn("passport_num", F.lit("0000 000000"))),
        terminals=tables.terminals.withColumn("terminal_city", F.when(that_day & F.col("terminal_id").startswith("A"), "Elsewhere")
                                              .otherwise(F.col("terminal_city"))))
    third = F.coalesce(F.crc32("trans_id") % 3 == 0, F.lit(False))
    right = dataclasses.replace(tables, transactions=tables.transactions.where(F.coalesce(~that_day, F.lit(True)) | ~third))
    rebuild = SpanRebuild(spark, first)
    last = rebuild.last_day
    report_dt = last + dt.timedelta(days=1)
    wh = Warehouse(spark, new_workspace(spark, "test-correction"))
    wh.restore_marks(rebuild)
    wh.restore(rebuild, last, report_dt)
    wh.restore_staging(first, DAY, last)

    changed = correct_day(wh, night_inputs_from_tables(right, DAY), DAY, report_dt)
    expected = SpanRebuild(spark, right, rebuild.first_day, last)
    assert same(wh.current_report(), expected.report_as_loaded(last, report_dt))
    assert changed.where("copies_before > copies_after").count() > 0
    assert same(wh.facts(), expected.facts.select(*wh.facts().columns))
    assert same(wh.blacklist_facts(), expected.blacklist_loads)
    assert same(wh.history("terminals", last), expected.history("terminals"))
    assert wh.marks(last) == expected.marks_after(last)
