"""Repair of histories with reopened versions and undated tombstones, and the nights after it."""

import datetime as dt

import pytest

from cardledger.functions import OPEN_END
from cardledger.operators.history import midnight
from cardledger.operators.source_state import CARDS, DIMENSIONS, source_state
from cardledger.plans.legacy import HISTORY_ATTRS, adopt_legacy_histories
from cardledger.plans.rebuild import HISTORY_KEYS
from cardledger.plans.warehouse import NightInputs, Warehouse, _hist_schema
from cardledger.session import new_workspace

DAY = dt.date(2025, 3, 31)
JAN, FEB, MAR = (dt.datetime(2025, m, 1, 8) for m in (1, 2, 3))
LOG = "card_num string, account string, create_dt timestamp_ntz, update_dt timestamp_ntz, removed_dt timestamp_ntz"
# made-up cards: live and unchanged, changed unseen, deleted, deleted and back, never loaded
VERSIONS = [("live", "a1", JAN, FEB - dt.timedelta(days=1), 0), ("live", "a2", FEB, OPEN_END, 0), ("changed", "a1", JAN, OPEN_END, 0),
            ("gone", "a1", JAN, OPEN_END, 0), ("gone", None, FEB, OPEN_END, 0), ("back", "a1", JAN, OPEN_END, 0),
            *[("gone", "a1", OPEN_END, OPEN_END, 1)] * 2, ("gone", None, OPEN_END, OPEN_END, 1), ("back", "a1", OPEN_END, OPEN_END, 1)]
SOURCE = [("live", "a2", JAN, FEB, None), ("changed", None, JAN, MAR, None), ("back", "a1", JAN, None, None), ("new", "a9", MAR, None, None),
          ("gone", "a1", JAN, None, MAR)]


@pytest.fixture(scope="module")
def setup(spark):
    wh = Warehouse(spark, new_workspace(spark, "test-legacy"))
    log = spark.createDataFrame(SOURCE, LOG)
    tables = {s: spark.createDataFrame([], _hist_schema(f"dim_{s}")) for s in HISTORY_KEYS}
    tables["cards"] = spark.createDataFrame(VERSIONS, "card_num string, account_num string, effective_from timestamp_ntz, "
                                                      "effective_to timestamp_ntz, deleted_flg int")
    empty = {d.source: spark.createDataFrame([], f"{d.key} string, " + ", ".join(
        f"{a} {_hist_schema(f'dim_{d.source}')[b].dataType.simpleString()}" for a, b in zip(d.attrs, d.out_attrs)) + ", change_dt timestamp_ntz")
        for d in DIMENSIONS}
    states = empty | {"cards": source_state(log, CARDS, midnight(DAY)), "terminals": tables["terminals"].select("terminal_id", *HISTORY_ATTRS["terminals"])}
    return wh, tables, states, adopt_legacy_histories(wh, tables, states, DAY)


def test_versions_get_their_validity_back(setup):
    wh, _, _, listed = setup
    at, day = midnight(DAY), dt.timedelta(days=1)
    expected = {("live", "a2", FEB, OPEN_END, 0), ("live", "a1", JAN, FEB - day, 0), ("changed", "a1", JAN, at - day, 0),
                ("changed", None, at, OPEN_END, 0), ("gone", "a1", JAN, FEB - day, 0), ("gone", None, FEB, at - day, 0),
                ("gone", None, at, OPEN_END, 1), ("back", "a1", JAN, OPEN_END, 0), ("new", "a9", at, OPEN_END, 0)}
    rows = wh.history("cards", DAY - day).drop("run_date").collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected
    assert {(r["key"], r["effective_from"], r["effective_to"], r["deleted_flg"]) for r in listed.collect()} == {
        (r[0], *r[2:]) for r in expected}


def test_a_second_repair_changes_nothing(setup, spark):
    wh, tables, states, listed = setup
    again = Warehouse(spark, new_workspace(spark, "test-legacy-again"))
    repaired = {s: wh.history(s, DAY - dt.timedelta(days=1)) for s in tables}
    assert sorted(map(tuple, adopt_legacy_histories(again, repaired, states, DAY).collect())) == sorted(map(tuple, listed.collect()))


def test_the_next_night_goes_on_from_the_repair(setup, spark):
    wh, _, states, listed = setup
    lines = spark.createDataFrame([], "trans_id string, trans_date timestamp_ntz, amt string, card_num string, oper_type string, "
                                      "oper_result string, terminal string, file_name string")
    later = spark.createDataFrame([*SOURCE[:3], ("new", "a9", MAR, dt.datetime(2025, 3, 31, 9), None)], LOG)
    sources = {d.source: states[d.source] for d in DIMENSIONS} | {"cards": source_state(later, CARDS, midnight(DAY + dt.timedelta(days=1)))}
    marks = {r["source"]: r["last_update_dt"] for r in wh.daily_load(NightInputs(lines, None, None, sources), DAY).collect()}
    assert marks["cards"] == dt.datetime(2025, 3, 31, 9)
    assert wh.history("cards", DAY).count() == listed.count() + 1
