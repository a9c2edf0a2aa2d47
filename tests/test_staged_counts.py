"""Counts of staged rows against the files' lines and the rows each night extracts."""

import re
from collections import Counter

from cardledger.plans import queries as q
from cardledger.plans.inputs import load_tables
from compare import data_dir


def test_staged_rows_of_every_source(spark):
    folder = data_dir("sf0.001")
    rows = q.staged_row_counts(spark, folder).collect()
    staged = {(r["source"], f"{r['business_date']:%Y%m%d}"): r["staged"] for r in rows}
    assert len(staged) == len(rows) and all(n is not None for n in staged.values())
    days = sorted({day for _, day in staged})
    tables = load_tables(spark, folder)
    for source in ("transactions", "terminals"):
        files = getattr(tables, source).select("file_name").collect()
        lines = Counter(re.search(r"\d{8}", r["file_name"])[0] for r in files)
        assert {day: staged[source, day] for day in days} == {day: lines[day] for day in days}
    extracted = {"cards": q.extract_card_changes, "accounts": q.extract_account_changes,
                 "clients": q.extract_client_changes, "blacklist": q.load_blacklist_facts}
    for source, query in extracted.items():
        assert staged[source, days[-1]] == query(spark, folder).count(), source
