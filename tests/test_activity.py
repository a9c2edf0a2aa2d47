"""Card activity and missed blacklist hits against plain restatements."""

import dataclasses
import datetime as dt
import re

from pyspark.sql import functions as F

from cardledger.operators import fraud
from cardledger.operators.activity import card_activity
from cardledger.plans import queries as q
from cardledger.plans.inputs import load_tables
from cardledger.plans.rebuild import SpanRebuild
from compare import data_dir

HOUR, DAY = dt.timedelta(hours=1), dt.timedelta(days=1)


def test_activity_equals_a_count_over_all_pairs(spark):
    folder = data_dir("odd")
    got = {r["trans_id"]: tuple(r)[3:] for r in q.card_activity_profile(spark, folder).collect()}
    cards = {}
    for r in q.transaction_facts(spark, folder).where("trans_date IS NOT NULL AND card_num IS NOT NULL").collect():
        cards.setdefault(r["card_num"], []).append(r)
    assert len(got) == sum(map(len, cards.values()))
    for rows in cards.values():
        for r in rows[:40]:
            def within(span):
                return [x for x in rows if r["trans_date"] - span < x["trans_date"] <= r["trans_date"]]

            hour, day, week = within(HOUR), within(DAY), within(7 * DAY)
            sums = [sum(a) if (a := [x["amt"] for x in span if x["amt"] is not None]) else None for span in (day, week)]
            assert got[r["trans_id"]] == (len(hour), len(day), len(week), sum(x["oper_result"] == "REJECT" for x in hour), *sums,
                                          len({x["terminal"] for x in day} - {None}))


def test_activity_reads_the_transactions_three_times_at_most(spark):
    # made-up uses of one card: two at the same second, then one a day and one a week after it
    at = F.expr("TIMESTAMP_NTZ '2025-03-01 12:00:00' + make_dt_interval(element_at(array(0, 0, 1, 7), cast(id + 1 as int)))")
    tx = spark.range(4).select(
        F.col("id").cast("string").alias("trans_id"), F.lit("c").alias("card_num"), at.alias("trans_date"),
        F.when(F.col("id") != 1, F.lit(2)).cast("decimal(20,2)").alias("amt"), F.lit("REJECT").alias("oper_result"),
        F.when(F.col("id") != 2, F.lit("t")).alias("terminal"))
    activity = card_activity(tx)
    assert activity._jdf.queryExecution().optimizedPlan().toString().count("Range (") <= 3
    got = [tuple(r)[3:] for r in activity.orderBy("trans_id").collect()]
    assert got == [(2, 2, 2, 2, 2, 2, 1)] * 2 + [(1, 1, 3, 1, 2, 4, 0), (1, 1, 2, 1, 2, 4, 1)]


def test_missed_hits_equal_a_search_by_digits(spark):
    tables = load_tables(spark, data_dir("sf0.01"))
    # made-up listings: every other one is written without a blank, and so are all passports that were replaced
    first = F.min_by("passport_num", F.coalesce("update_dt", "create_dt"))
    replaced = tables.clients.groupBy("client_id").agg(first.alias("passport_num"), F.countDistinct("passport_num").alias("n")).where("n > 1")
    respelled = F.when(F.crc32("passport_num") % 2 == 0, F.replace("passport_num", F.lit(" "))).otherwise(F.col("passport_num"))
    blacklist = tables.blacklist.withColumn("passport_num", respelled).unionByName(replaced.select(
        F.lit(dt.date(2025, 3, 5)).alias("entry_dt"), F.replace("passport_num", F.lit(" ")).alias("passport_num"),
        F.lit("passport_blacklist_20250305.xlsx").alias("file_name")))
    rb = SpanRebuild(spark, dataclasses.replace(tables, blacklist=blacklist))

    def digits(passport):
        return re.sub("[^0-9]", "", passport or "")

    listed, versions = {}, {}
    for r in rb.tables.blacklist.select("passport_num", "entry_dt").distinct().collect():
        listed[digits(r[0])] = min(r[1], listed.get(digits(r[0]), r[1]))
    listed.pop("", None)
    for r in rb.history("clients").orderBy("effective_from").collect():
        versions.setdefault(r["client_id"], []).append(r)
    expected = set()
    for r in rb.enriched().where("client_id IS NOT NULL").collect():
        day = r["trans_date"].date()
        if r["blacklist_entry_dt"] is not None and r["blacklist_entry_dt"] <= day:
            continue
        own = versions[r["client_id"]]
        had = [v["passport_num"] for v in own if v["effective_from"] <= r["trans_date"]] or [own[0]["passport_num"]]
        entries = [listed[digits(p)] for p in had if digits(p) in listed]
        if entries and min(entries) <= day:
            now = listed.get(digits(had[-1]))
            expected.add((r["trans_id"], r["trans_date"], r["client_id"], had[-1], min(entries),
                          "spelling" if now is not None and now <= day else "replaced"))
    got = fraud.missed_blacklist_hits(rb.enriched(), rb.history("clients"), blacklist).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert {r["reason"] for r in got} == {"spelling", "replaced"}
