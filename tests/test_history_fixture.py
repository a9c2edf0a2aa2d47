"""Card history through update, delete, idle night and re-creation, two ways.

The change log below is made up for the test: C1 and C2 exist before the span;
on 2021-03-01 C1 moves to account A9 and C3 is created; C1 is deleted on 2021-03-02;
nothing happens on 2021-03-03; C1 is created again on 2021-03-04.
"""

import datetime as dt

import pytest

from cardledger.functions import OPEN_END
from cardledger.operators import asof
from cardledger.operators.history import history_after_run, rebuild_dimension_history
from cardledger.operators.source_state import CARDS
from cardledger.plans.inputs import DropTables
from cardledger.plans.warehouse import Warehouse, night_inputs_from_tables
from cardledger.session import new_workspace
from pyspark.sql import functions as F

D = dt.datetime
FIRST, LAST = dt.date(2021, 3, 1), dt.date(2021, 3, 4)
LOG = [
    ("C1 ", "A1", D(2021, 1, 1), None, None),
    ("C2 ", "A2", D(2021, 1, 1), None, None),
    ("C1 ", "A9", D(2021, 1, 1), D(2021, 3, 1), D(2021, 3, 2)),
    ("C3 ", "A3", D(2021, 3, 1), None, None),
    ("C1 ", "A1", D(2021, 3, 4), None, None),
]
EXPECTED = {
    ("C1 ", "A1", D(2021, 1, 1), D(2021, 2, 28), 0),
    ("C1 ", "A9", D(2021, 3, 1), D(2021, 3, 1), 0),
    ("C1 ", "A9", D(2021, 3, 2), D(2021, 3, 3), 1),
    ("C1 ", "A1", D(2021, 3, 4), OPEN_END, 0),
    ("C2 ", "A2", D(2021, 1, 1), OPEN_END, 0),
    ("C3 ", "A3", D(2021, 3, 1), OPEN_END, 0),
}
COLS = ["card_num", "account_num", "effective_from", "effective_to", "deleted_flg"]


@pytest.fixture(scope="module")
def log(spark):
    return spark.createDataFrame(LOG, "card_num string, account string, create_dt timestamp_ntz, "
                                      "update_dt timestamp_ntz, removed_dt timestamp_ntz")


def test_rebuild(log):
    hist = rebuild_dimension_history(log, CARDS, FIRST, LAST)
    assert {tuple(r[c] for c in COLS) for r in hist.collect()} == EXPECTED


def test_nightly_equals_rebuild(spark, log):
    empty_tx = spark.createDataFrame([], "trans_id string, trans_date timestamp_ntz, amt string, "
                                         "card_num string, oper_type string, oper_result string, "
                                         "terminal string, file_name string")
    empty_t = spark.createDataFrame([], "terminal_id string, terminal_type string, terminal_city "
                                        "string, terminal_address string, file_name string")
    empty_b = spark.createDataFrame([], "entry_dt date, passport_num string, file_name string")
    empty_a = spark.createDataFrame([], "account string, valid_to date, client string, create_dt "
                                        "timestamp_ntz, update_dt timestamp_ntz, removed_dt timestamp_ntz")
    empty_c = spark.createDataFrame([], "client_id string, last_name string, first_name string, "
                                        "patronymic string, date_of_birth date, passport_num string, "
                                        "passport_valid_to date, phone string, create_dt timestamp_ntz, "
                                        "update_dt timestamp_ntz, removed_dt timestamp_ntz")
    tables = DropTables(empty_tx, empty_t, empty_b, log, empty_a, empty_c)
    wh = Warehouse(spark, new_workspace(spark, "history-fixture"))
    wh.bootstrap(tables, FIRST)
    marks = []
    day = FIRST
    while day <= LAST:
        wh.daily_load(night_inputs_from_tables(tables, day), day)
        marks.append(wh.marks(day)["cards"])
        day += dt.timedelta(days=1)
    got = {tuple(r[c] for c in COLS) for r in wh.history("cards", LAST).collect()}
    assert got == EXPECTED
    assert marks == [D(2021, 3, 1), D(2021, 3, 1), D(2021, 3, 1), D(2021, 3, 4)]
    # A rerun of the idle night writes no second tombstone.
    wh.daily_load(night_inputs_from_tables(tables, LAST), LAST)
    assert wh.history("cards", LAST).where("deleted_flg = 1").count() == 1


def test_history_after_each_run(log):
    hist = rebuild_dimension_history(log, CARDS, FIRST, LAST)
    after_2 = {tuple(r[c] for c in COLS) for r in history_after_run(hist, "card_num", dt.date(2021, 3, 2)).collect()}
    assert ("C1 ", "A9", D(2021, 3, 2), OPEN_END, 1) in after_2
    assert len(after_2) == 5


@pytest.mark.parametrize("at, account", [
    (D(2021, 2, 28, 12), "A1"), (D(2021, 3, 1), "A9"), (D(2021, 3, 3, 12), None),
    (D(2020, 1, 1), "A1"),
])
def test_as_of_lookup(spark, log, at, account):
    hist = rebuild_dimension_history(log, CARDS, FIRST, LAST)
    iv = asof.version_intervals(hist, F.rtrim(F.col("card_num")), ["account_num"], "c_")
    facts = spark.createDataFrame([("x", "C1", at)], "trans_id string, card_num string, trans_date timestamp_ntz")
    row = asof.asof_join(facts, "card_num", "trans_date", iv, "c_").first()
    assert row["c_account_num"] == account
