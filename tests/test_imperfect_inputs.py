"""Inputs that are split, malformed or interrupted."""

import datetime as dt

from pyspark.sql import functions as F

from cardledger.plans.inputs import load_tables
from cardledger.plans.warehouse import Warehouse, backfill, night_inputs_from_tables
from cardledger.session import new_workspace
from cardledger.sources.jdbc import key_slices
from cardledger.streaming.file_stream import _file_day


def test_key_slices_cover_every_card_once_and_evenly(spark, data_root):
    cards = spark.read.parquet(f"{data_root}/sf0.01/bank_cards.parquet").select("card_num")
    counts = cards.agg(*(F.count(F.when(F.expr(p), 1)).alias(f"s{i}")
                         for i, p in enumerate(key_slices("card_num", 4)))).first()
    assert sum(counts) == cards.count()
    assert max(counts) < 2 * min(counts)


def test_impossible_file_day_is_no_day():
    assert _file_day("transactions_20251399.csv") is None


def test_backfill_completes_a_night_that_stopped_before_its_report(spark, data_root):
    tables = load_tables(spark, f"{data_root}/sf0.001")
    first, last = dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    report_dt = dt.date(2025, 3, 3)
    whole = Warehouse(spark, new_workspace(spark, "whole"))
    expected = sorted(map(str, backfill(whole, tables, first, last, report_dt).collect()))
    stopped = Warehouse(spark, new_workspace(spark, "stopped"))
    backfill(stopped, tables, first, first, report_dt)
    stopped.daily_load(night_inputs_from_tables(tables, last), last)
    assert not stopped.report_written(last)
    assert sorted(map(str, backfill(stopped, tables, first, last, report_dt).collect())) == expected
