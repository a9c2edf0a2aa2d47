"""The four fraud rules, their priority and the report columns on hand-made rows.

Every name, number and passport below is made up for the test. Person n is holder
Kn with account An, card Cn, passport Pn and phone +n; card numbers carry trailing
blanks in the card history only. Terminals T1 and T2 are in Moscow, T3 in Kazan.
"""

import datetime as dt
from decimal import Decimal

import pytest

from cardledger.functions import OPEN_END
from cardledger.operators import fraud

V0 = dt.datetime(2021, 1, 1)
PEOPLE = [
    # n, last, first, patronymic, passport_valid_to, account valid_to, blacklist entry
    (1, "Ivanov", "Ivan", "Ivanovich", None, None, None),
    (2, "Petrova", "Anna", None, dt.date(2021, 3, 1), dt.date(2030, 1, 1), None),
    (3, "Sidorov", "Oleg", "Olegovich", None, dt.date(2030, 1, 1), dt.date(2021, 3, 2)),
    (4, "Orlova", "Vera", "Pavlovna", None, dt.date(2021, 3, 1), None),
    (5, "Belov", "Yuri", "Ilyich", dt.date(2030, 1, 1), dt.date(2030, 1, 1), None),
]
TX = [
    ("01", "C1", "2021-03-01 10:00:00", "T1", "SUCCESS", "100.00", "different cities"),
    ("02", "C1", "2021-03-01 10:59:59", "T3", "SUCCESS", "100.00", None),
    ("03", "C1", "2021-03-01 11:59:59", "T1", "SUCCESS", "100.00", None),
    ("04", "C1", "2021-03-01 14:00:00", "T1", "REJECT", "900.00", None),
    ("05", "C1", "2021-03-01 14:05:00", "T2", "REJECT", "800.00", None),
    ("06", "C1", "2021-03-01 14:19:59", "T1", "SUCCESS", "700.00", "selection amount"),
    ("07", "C1", "2021-03-01 16:00:00", "T1", "REJECT", "900.00", None),
    ("08", "C1", "2021-03-01 16:05:00", "T1", "REJECT", "800.00", None),
    ("09", "C1", "2021-03-01 16:20:00", "T1", "SUCCESS", "700.00", None),
    ("10", "C1", "2021-03-01 18:00:00", "T1", "REJECT", "900.00", None),
    ("11", "C1", "2021-03-01 18:01:00", "T1", "REJECT", "900.00", None),
    ("12", "C1", "2021-03-01 18:02:00", "T1", "SUCCESS", "700.00", None),
    ("13", "C1", "2021-03-01 23:50:00", "T1", "SUCCESS", "100.00", "different cities"),
    ("14", "C1", "2021-03-02 00:10:00", "T3", "SUCCESS", "100.00", None),
    ("15", "C2", "2021-03-01 12:00:00", "T1", "SUCCESS", "100.00", None),
    ("16", "C2", "2021-03-02 12:00:00", "T1", "SUCCESS", "100.00", "different cities"),
    ("17", "C2", "2021-03-02 12:30:00", "T3", "REJECT", "100.00", "invalid passport"),
    ("18", "C3", "2021-03-01 09:00:00", "T1", "SUCCESS", "100.00", None),
    ("19", "C3", "2021-03-02 09:00:00", "T1", "SUCCESS", "100.00", "invalid passport"),
    ("20", "C4", "2021-03-01 09:00:00", "T1", "SUCCESS", "100.00", None),
    ("21", "C4", "2021-03-02 09:00:00", "T1", "SUCCESS", "100.00", "invalid account"),
    ("22", "C8", "2021-03-02 15:00:00", "T1", "SUCCESS", "100.00", None),
    ("23", "C9", "2021-03-02 15:10:00", "T3", "SUCCESS", "100.00", None),
]


def _hist(spark, rows, schema):
    full = [r + (V0, OPEN_END, 0) for r in rows]
    return spark.createDataFrame(
        full, schema + ", effective_from timestamp_ntz, effective_to timestamp_ntz, deleted_flg int")


@pytest.fixture(scope="module")
def enriched(spark):
    cards = _hist(spark, [(f"C{n}  ", f"A{n}") for n, *_ in PEOPLE], "card_num string, account_num string")
    accounts = _hist(spark, [(f"A{n}", av, f"K{n}") for n, _, _, _, _, av, _ in PEOPLE],
                     "account_num string, valid_to date, client string")
    clients = _hist(spark, [(f"K{n}", last, first, patr, dt.date(1980, 1, 1), f"P{n}", pv, f"+{n}")
                            for n, last, first, patr, pv, _, _ in PEOPLE],
                    "client_id string, last_name string, first_name string, patronymic string, "
                    "date_of_birth date, passport_num string, passport_valid_to date, phone string")
    terms = _hist(spark, [("T1", "ATM", "Moscow", "a"), ("T2", "POS", "Moscow", "b"),
                          ("T3", "ATM", "Kazan", "c")],
                  "terminal_id string, terminal_type string, terminal_city string, terminal_address string")
    bl = spark.createDataFrame([(f"P{n}", e) for n, *_, e in PEOPLE if e is not None],
                               "passport_num string, entry_dt date")
    tx = spark.createDataFrame(
        [(i, dt.datetime.fromisoformat(t), c, Decimal(a), r, term) for i, c, t, term, r, a, _ in TX],
        "trans_id string, trans_date timestamp_ntz, card_num string, amt decimal(10,2), "
        "oper_result string, terminal string")
    profile = fraud.card_profile(cards, accounts, clients)
    return fraud.enrich_transactions(tx, profile, terms, fraud.blacklist_first_entries(bl))


def test_labels_and_priority(enriched):
    got = {r["trans_id"]: r["event_type"] for r in fraud.classify(fraud.with_neighbours(enriched)).collect()}
    expected = {i: label for i, *_, label in TX if label is not None}
    assert got == expected


def test_chunked_neighbours_match_for_any_chunk(enriched):
    for chunk in (60, 600, 3600, 86400):
        got = {r["trans_id"]: r["event_type"] for r in
               fraud.classify(fraud.with_neighbours(enriched, chunk)).collect()}
        assert got == {i: label for i, *_, label in TX if label is not None}, chunk


def test_report_columns(enriched):
    rows = fraud.fraud_report(enriched, dt.date(2021, 3, 3)).collect()
    assert len(rows) == 7
    by_time = {r["event_dt"]: r for r in rows}
    r16 = by_time[dt.datetime(2021, 3, 2, 12, 0)]
    assert r16["fio"] == "Petrova Anna " and r16["passport"] == "P2" and r16["phone"] == "+2"
    assert all(r["report_dt"] == dt.date(2021, 3, 3) for r in rows)


def test_unknown_cards_have_no_holder(enriched):
    e = {r["trans_id"]: r for r in enriched.collect()}
    assert e["22"]["client_id"] is None and e["22"]["account_num"] is None
    assert e["01"]["account_num"] == "A1" and e["01"]["terminal_city"] == "Moscow"


def test_common_point_terminals(spark):
    # C1 moves from T1 (Moscow) to T3 (Kazan) within the hour, so it is misused at 10:00.
    tx = spark.sql("""SELECT id AS trans_id, CAST(at AS timestamp_ntz) AS trans_date, card_num,
        terminal, CAST(100 AS decimal(10,2)) AS amt, 'SUCCESS' AS oper_result FROM VALUES
        ('1', '2021-03-01 08:00:00', 'C1', 'T2'), ('2', '2021-03-01 08:30:00', 'C1', 'T2'),
        ('3', '2021-03-01 10:00:00', 'C1', 'T1'), ('4', '2021-03-01 10:30:00', 'C1', 'T3'),
        ('5', '2021-03-01 09:00:00', 'C2', 'T2'), ('6', '2021-03-01 09:00:00', NULL, 'T2'),
        ('7', '2021-03-01 09:00:00', 'C2', NULL), ('8', NULL, 'C3', 'T2') AS t(id, at, card_num, terminal)""")
    terminals = _hist(spark, [("T1", "Moscow"), ("T2", "Moscow"), ("T3", "Kazan")],
                      "terminal_id string, terminal_city string")
    got = {tuple(r) for r in fraud.common_point_terminals(tx, terminals).collect()}
    assert got == {("T1", 1, 0, 0.0), ("T2", 2, 1, 0.5), ("T3", 1, 0, 0.0)}
