"""Monitoring views: the report difference against a brute-force multiset count."""

import collections
import datetime as dt

from cardledger import schemas
from cardledger.operators.fraud import report_difference
from cardledger.plans import queries as q
from compare import data_dir

COLS = [c for c in schemas.REP_FRAUD.fieldNames() if c != "report_dt"]


def _brute(corrected, original):
    a = collections.Counter(tuple(r[c] for c in COLS) for r in corrected.collect())
    b = collections.Counter(tuple(r[c] for c in COLS) for r in original.collect())
    out = collections.Counter()
    for row, n in (a - b).items():
        out[row + ("corrected only", n)] += 1
    for row, n in (b - a).items():
        out[row + ("original only", n)] += 1
    return out


def _rows(df):
    return collections.Counter(tuple(r) for r in df.select(*COLS, "side", "copies").collect())


def test_difference_of_built_rows(spark):
    t = dt.datetime(2025, 3, 2, 10, 0)
    rd = dt.date(2025, 3, 31)
    # Made-up report rows: a shared row, a row repeated on one side, NULL holder data,
    # and a row present only in the original form.
    corrected = [(t, "P1", "A B C", "+7", "invalid passport", rd),
                 (t, None, None, None, "different cities", rd),
                 (t, None, None, None, "different cities", rd)]
    original = [(t, "P1", "A B C", "+7", "invalid passport", rd),
                (t, None, None, None, "different cities", rd),
                (t, "P1", "A B C", "+7", "invalid passport", rd),
                (None, "P2", "D E ", None, None, rd)]
    c = spark.createDataFrame(corrected, schemas.REP_FRAUD)
    o = spark.createDataFrame(original, schemas.REP_FRAUD)
    got = _rows(report_difference(c, o))
    assert got == _brute(c, o)
    assert sum(got.values()) == 3


def test_holder_summary_adds_up(spark):
    folder = data_dir("odd")
    s = q.holder_fraud_summary(spark, folder).collect()
    labels = ["different_cities", "invalid_passport", "invalid_account", "selection_amount"]
    assert all(r["events"] == sum(r[c] for c in labels) for r in s)
    assert sum(r["events"] for r in s) == q.fraud_report(spark, folder).count()


def test_changed_dates_match_date_comparison(spark):
    from cardledger.plans.queries import compare_report_dates
    from cardledger.plans.warehouse import changed_dates

    d1, d2 = dt.datetime(2025, 3, 2, 10, 0), dt.datetime(2025, 3, 3, 9, 0)
    rd, rd2 = dt.date(2025, 3, 31), dt.date(2025, 4, 1)
    # Made-up rows: an unchanged row (only the report date differs), a copy that
    # disappears on 03-03, a NULL-holder row gained on 03-04.
    before = [(d1, "P1", "A B C", "+7", "invalid passport", rd),
              (d2, "P2", None, None, "different cities", rd),
              (d2, "P2", None, None, "different cities", rd)]
    after = [(d1, "P1", "A B C", "+7", "invalid passport", rd2),
             (d2, "P2", None, None, "different cities", rd2),
             (dt.datetime(2025, 3, 4, 0, 0), None, None, None, "selection amount", rd2)]
    b = spark.createDataFrame(before, schemas.REP_FRAUD)
    a = spark.createDataFrame(after, schemas.REP_FRAUD)
    got = sorted(r["event_date"] for r in changed_dates(b, a).collect())
    exp = sorted(r["event_date"] for r in compare_report_dates(b, a).collect())
    assert got == exp == [dt.date(2025, 3, 3), dt.date(2025, 3, 4)]
