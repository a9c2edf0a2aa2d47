"""Linked holders against a plain search through all shared values."""

import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from cardledger.operators.holder_groups import linked_groups, shared_values
from cardledger.plans import queries as q
from compare import data_dir


def plain_groups(ties):
    """Group of each holder, from ``(holder, value)`` pairs."""
    holders, values = defaultdict(set), defaultdict(set)
    for holder, value in ties:
        holders[value].add(holder)
        values[holder].add(value)
    group = {}
    for start in sorted(values):
        waiting = [] if start in group else [start]
        while waiting:
            holder = waiting.pop()
            if holder not in group:
                group[holder] = start
                waiting += [other for value in values[holder] for other in holders[value]]
    size = Counter(group.values())
    return {h: g for h, g in group.items() if size[g] > 1}


def test_links_of_every_kind(spark):
    # made-up holders: h0 to h299 form a chain, each sharing a phone with the one before and a passport with the next
    clients = [(f"h{i}", f"P{i // 2}", f"+7 900 {(i + 1) // 2:07d}") for i in range(300)]
    clients += [("a", None, None), ("b", None, "12345"), ("c", "X 1", "12345"), ("d", "X1", None), ("e", None, ""), ("f", "Q", "8(911)0000001"),
                ("g", None, "+7 911 000-00-01"), ("g", None, None)]
    accounts = [("A1", "a"), ("A1", "b"), ("A2", "c"), ("A3", "d"), ("A4", "stranger"), ("A4", "e"), ("A5", "stranger"), ("A5", "f"), ("A6", None)]
    cards = [("K1  ", "A2"), ("K1", "A3"), ("K2", "A6"), ("K3", None)]
    ties = shared_values(spark.createDataFrame(cards, "card_num string, account_num string"),
                         spark.createDataFrame(accounts, "account_num string, client string"),
                         spark.createDataFrame(clients, "client_id string, passport_num string, phone string"))
    expected = {f"h{i}": "h0" for i in range(300)} | {"a": "a", "b": "a", "c": "c", "d": "c", "f": "f", "g": "f"}
    rows = linked_groups(ties).collect()
    assert len(rows) == len(expected) and {r["client_id"]: r["group_id"] for r in rows} == expected
    assert linked_groups(ties.limit(0)).count() == 0


def test_groups_and_events_of_the_tables(spark):
    folder = data_dir("odd")
    holders = q.client_history(spark, folder).collect()
    owners = defaultdict(set)
    for r in q.account_history(spark, folder).collect():
        owners[r["account_num"]].add(r["client"])
    known = {r["client_id"] for r in holders}
    ties = {(c, ("account", a)) for a, who in owners.items() for c in who & known}
    ties |= {(c, ("card", r["card_num"].rstrip(" "))) for r in q.card_history(spark, folder).collect() for c in owners[r["account_num"]] & known}
    ties |= {(r["client_id"], ("passport", r["passport_num"])) for r in holders if r["passport_num"] is not None}
    phones = [(r["client_id"], re.sub("[^0-9]", "", r["phone"] or "")) for r in holders]
    ties |= {(c, ("phone", p[-10:])) for c, p in phones if len(p) >= 10}
    group = plain_groups(ties)
    labelled = q.classify_transactions(spark, folder).join(q.enrich_transactions(spark, folder), "trans_id")
    events = Counter(group.get(r["client_id"]) for r in labelled.select("client_id").collect())
    size = Counter(group.values())
    got = q.linked_holder_groups(spark, folder).orderBy(F.col("client_id")).collect()
    assert [tuple(r) for r in got] == [(c, g, size[g], events[g]) for c, g in sorted(group.items())]
    assert group
