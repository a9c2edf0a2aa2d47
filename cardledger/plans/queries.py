"""Named queries over a folder of input tables.

Each public function takes ``(spark, folder)``, reads the six input tables from
``folder`` and returns a DataFrame. Parameters the jobs need are derived from the
data: the span is the first to the last business day named by a drop file, the
"day" of a per-day query is the span's last business day (the latest nightly run),
and the report date is the day after the span.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions import OPEN_END, business_date_of_file, date_literal, full_name, ts_literal
from cardledger.operators import fraud
from cardledger.operators import transactions as txo
from cardledger.operators.activity import card_activity
from cardledger.operators.asof import asof_join, version_intervals
from cardledger.operators.history import RUN_DATE, TERMINAL_KEY, history_after_run
from cardledger.operators.holder_groups import linked_groups, shared_values, with_events
from cardledger.operators.source_state import CARDS, CLIENTS, DIMENSIONS, ACCOUNTS, live_keys, extract_changes
from cardledger.plans.inputs import load_tables
from cardledger.plans.rebuild import HISTORY_KEYS, SpanRebuild

HISTORY_SOURCES = ("cards", "accounts", "clients", "terminals")


def _rebuild(spark: SparkSession, folder: str) -> SpanRebuild:
    return SpanRebuild(spark, load_tables(spark, folder))


def report_date(rb: SpanRebuild) -> dt.date:
    return rb.last_day + dt.timedelta(days=1)


def latest_day(rb: SpanRebuild) -> dt.date:
    return rb.last_day


def _public(hist: DataFrame) -> DataFrame:
    return hist.drop(RUN_DATE)


# ----------------------------------------------------------------- transactions
def read_transaction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Typed transaction lines, repeats kept, amounts as exact decimals."""
    return _rebuild(spark, folder).lines


def transaction_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction once, in the business day of its first delivery."""
    return _rebuild(spark, folder).facts


def load_transaction_facts(spark: SparkSession, folder: str) -> DataFrame:
    """The fact rows the latest night loads: its lines minus ids of earlier days."""
    rb = _rebuild(spark, folder)
    return rb.facts.where(F.col("business_date") == date_literal(latest_day(rb)))


def validate_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return txo.validate_transactions(load_tables(spark, folder).transactions)


def late_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return txo.late_transactions(_rebuild(spark, folder).lines)


def redelivered_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return txo.redelivered_transactions(_rebuild(spark, folder).lines)


def transaction_batch_summary(spark: SparkSession, folder: str) -> DataFrame:
    return txo.transaction_batch_summary(_rebuild(spark, folder).lines)


def unknown_card_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose card number matches no card of the card history."""
    rb = _rebuild(spark, folder)
    known = rb.history("cards").select(F.rtrim("card_num").alias("card_num")).distinct()
    return (rb.facts.where(F.col("card_num").isNotNull()).join(known, "card_num", "left_anti")
            .select("trans_id", "card_num", "business_date"))


def unknown_terminal_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose terminal never appears in the terminal history."""
    rb = _rebuild(spark, folder)
    known = rb.terminal_history().select(F.col(TERMINAL_KEY).alias("terminal")).distinct()
    return (rb.facts.where(F.col("terminal").isNotNull()).join(known, "terminal", "left_anti")
            .select("trans_id", "terminal", "business_date"))


# -------------------------------------------------------------------- blacklist
def blacklist_first_entry(spark: SparkSession, folder: str) -> DataFrame:
    bl = load_tables(spark, folder).blacklist
    return bl.groupBy("passport_num").agg(
        F.min("entry_dt").alias("first_entry_dt"),
        F.countDistinct("entry_dt").alias("entry_dates"),
        F.min("file_name").alias("first_file"),
    )


def blacklist_facts(spark: SparkSession, folder: str) -> DataFrame:
    return _rebuild(spark, folder).blacklist_facts()


def load_blacklist_facts(spark: SparkSession, folder: str) -> DataFrame:
    rb = _rebuild(spark, folder)
    return rb.blacklist_loads.where(F.col("business_date") == date_literal(latest_day(rb))).select(
        "passport_num", "entry_dt")


# -------------------------------------------------------------------- histories
def card_history(spark: SparkSession, folder: str) -> DataFrame:
    return _public(_rebuild(spark, folder).history("cards"))


def account_history(spark: SparkSession, folder: str) -> DataFrame:
    return _public(_rebuild(spark, folder).history("accounts"))


def client_history(spark: SparkSession, folder: str) -> DataFrame:
    return _public(_rebuild(spark, folder).history("clients"))


def terminal_history(spark: SparkSession, folder: str) -> DataFrame:
    return _public(_rebuild(spark, folder).terminal_history())


def terminal_history_insert_only(spark: SparkSession, folder: str) -> DataFrame:
    return _public(_rebuild(spark, folder).terminal_history(track_changes=False))


def current_client_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Open, live holder versions after the last run, with the full name."""
    h = _rebuild(spark, folder).history("clients")
    return h.where((F.col("effective_to") == ts_literal(OPEN_END)) & (F.col("deleted_flg") == 0)).select(
        "client_id", full_name("last_name", "first_name", "patronymic").alias("fio"),
        "passport_num", "passport_valid_to", "phone", "effective_from")


def state_instant(rb: SpanRebuild) -> dt.datetime:
    """Instant of the point-in-time holder view: midday of the span's middle day."""
    mid = rb.first_day + dt.timedelta(days=rb.n_runs // 2)
    return dt.datetime(mid.year, mid.month, mid.day, 12)


def client_state_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Holders as they stood at one instant: the version in force, tombstones dropped."""
    rb = _rebuild(spark, folder)
    return clients_at(rb.history("clients"), state_instant(rb))


def clients_at(hist: DataFrame, instant: dt.datetime) -> DataFrame:
    from pyspark.sql import Window

    w = Window.partitionBy("client_id").orderBy(F.col("effective_from").desc())
    started = hist.where(F.col("effective_from") <= ts_literal(instant))
    latest = started.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    return latest.where(F.col("deleted_flg") == 0).select(
        "client_id", "passport_num", "passport_valid_to", "phone", "effective_from")


def history_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """Broken invariants of the four histories, one row per source, key and problem."""
    from pyspark.sql import Window

    rb = _rebuild(spark, folder)
    out = None
    for source in HISTORY_SOURCES:
        key = HISTORY_KEYS[source]
        h = rb.history(source).select(F.col(key).alias("key"), "effective_from", "effective_to",
                                      "deleted_flg")
        w = Window.partitionBy("key").orderBy("effective_from")
        h = h.withColumn("_next_del", F.lead("deleted_flg").over(w)).withColumn(
            "_prev_del", F.lag("deleted_flg").over(w))
        dup = h.groupBy("key", "effective_from").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        per_key = [
            h.where(F.col("effective_to") == ts_literal(OPEN_END)).groupBy("key")
            .agg(F.count(F.lit(1)).alias("count")).where("count > 1")
            .withColumn("problem", F.lit("several open versions")),
            dup.groupBy("key").agg(F.sum("_n").alias("count"))
            .withColumn("problem", F.lit("duplicate start")),
            h.where((F.col("deleted_flg") == 1) & ((F.col("_next_del") == 1) | (F.col("_prev_del") == 1)))
            .groupBy("key").agg(F.count(F.lit(1)).alias("count"))
            .withColumn("problem", F.lit("consecutive tombstones")),
            h.where(F.col("effective_to") < F.col("effective_from")).groupBy("key")
            .agg(F.count(F.lit(1)).alias("count"))
            .withColumn("problem", F.lit("inverted interval")),
        ]
        for p in per_key:
            p = p.select(F.lit(source).alias("source"), "key", "problem",
                         F.col("count").cast("bigint").alias("count"))
            out = p if out is None else out.unionByName(p)
    return out


# ------------------------------------------------------- per-night audit queries
def _day_rows(rb: SpanRebuild, day: dt.date, deleted: int) -> DataFrame:
    out = None
    for source in HISTORY_SOURCES:
        key = HISTORY_KEYS[source]
        p = rb.history(source).where(
            (F.col(RUN_DATE) == date_literal(day)) & (F.col("deleted_flg") == deleted)
        ).select(F.lit(source).alias("source"), F.col(key).alias("key"), "effective_from")
        out = p if out is None else out.unionByName(p)
    return out


def versions_added_for_day(spark: SparkSession, folder: str) -> DataFrame:
    rb = _rebuild(spark, folder)
    return _day_rows(rb, latest_day(rb), 0)


def tombstones_for_day(spark: SparkSession, folder: str) -> DataFrame:
    rb = _rebuild(spark, folder)
    return _day_rows(rb, latest_day(rb), 1)


def versions_to_close_for_day(spark: SparkSession, folder: str) -> DataFrame:
    """Open versions the latest night closes, with the end each one gets."""
    rb = _rebuild(spark, folder)
    day = latest_day(rb)
    out = None
    for source in HISTORY_SOURCES:
        key = HISTORY_KEYS[source]
        hist = rb.history(source)
        before = history_after_run(hist, key, day - dt.timedelta(days=1)).where(
            F.col("effective_to") == ts_literal(OPEN_END)).select(key, "effective_from")
        after = history_after_run(hist, key, day).where(
            F.col("effective_to") < ts_literal(OPEN_END)).select(
            key, "effective_from", F.col("effective_to").alias("new_effective_to"))
        p = before.join(after, [key, "effective_from"]).select(
            F.lit(source).alias("source"), F.col(key).alias("key"), "effective_from",
            "new_effective_to")
        out = p if out is None else out.unionByName(p)
    return out


def _live_keys(rb: SpanRebuild, day: dt.date) -> DataFrame:
    logs = {"cards": rb.tables.cards, "accounts": rb.tables.accounts, "clients": rb.tables.clients}
    out = None
    for d in DIMENSIONS:
        p = live_keys(logs[d.source], d, day).select(F.lit(d.source).alias("source"), "key")
        out = p if out is None else out.unionByName(p)
    snaps = rb.terminal_snapshots.where(F.col("business_date") == date_literal(day))
    return out.unionByName(snaps.select(F.lit("terminals").alias("source"),
                                        F.col(TERMINAL_KEY).alias("key")).distinct())


def live_keys_for_day(spark: SparkSession, folder: str) -> DataFrame:
    rb = _rebuild(spark, folder)
    return _live_keys(rb, latest_day(rb))


def previous_terminal_day(rb: SpanRebuild, day: dt.date) -> dt.date | None:
    row = rb.terminal_snapshots.where(F.col("business_date") < date_literal(day)).agg(
        F.max("business_date").alias("d")).first()
    return row["d"] if row else None


def has_terminal_file(rb: SpanRebuild, day: dt.date) -> bool:
    return not rb.terminal_snapshots.where(F.col("business_date") == date_literal(day)).isEmpty()


def vanished_keys_for_day(spark: SparkSession, folder: str) -> DataFrame:
    """Keys live at the previous run and gone at the latest one."""
    rb = _rebuild(spark, folder)
    day = latest_day(rb)
    now = _live_keys(rb, day)
    before = _live_keys(rb, day - dt.timedelta(days=1)).where(F.col("source") != "terminals")
    prev_t = previous_terminal_day(rb, day) if has_terminal_file(rb, day) else None
    if prev_t is not None:
        snaps = rb.terminal_snapshots.where(F.col("business_date") == date_literal(prev_t))
        before = before.unionByName(snaps.select(F.lit("terminals").alias("source"),
                                                 F.col(TERMINAL_KEY).alias("key")).distinct())
    return before.join(now, ["source", "key"], "left_anti")


def terminal_changes_for_day(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals of the latest file that are new or changed, and those missing from it."""
    rb = _rebuild(spark, folder)
    day = rb.terminal_snapshots.agg(F.max("business_date").alias("d")).first()["d"]
    prev = previous_terminal_day(rb, day)
    cur = rb.terminal_snapshots.where(F.col("business_date") == date_literal(day)).drop("business_date")
    attrs = ["terminal_type", "terminal_city", "terminal_address"]
    if prev is None:
        return cur.select(TERMINAL_KEY, F.lit("new").alias("change"))
    old = rb.terminal_snapshots.where(F.col("business_date") == date_literal(prev)).select(
        TERMINAL_KEY, *[F.col(a).alias(f"_o_{a}") for a in attrs], F.lit(True).alias("_in_old"))
    j = cur.withColumn("_in_new", F.lit(True)).join(old, TERMINAL_KEY, "full")
    same = F.lit(True)
    for a in attrs:
        same = same & F.col(a).eqNullSafe(F.col(f"_o_{a}"))
    change = (F.when(F.col("_in_old").isNull(), "new")
              .when(F.col("_in_new").isNull(), "removed")
              .when(~same, "changed"))
    return j.select(TERMINAL_KEY, change.alias("change")).where(F.col("change").isNotNull())


# ------------------------------------------------------------ marks and extracts
def init_watermarks(spark: SparkSession, folder: str) -> DataFrame:
    return _rebuild(spark, folder).bootstrap_marks()


def watermark_history(spark: SparkSession, folder: str) -> DataFrame:
    return _rebuild(spark, folder).watermark_history()


def staged_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    return _rebuild(spark, folder).staged_row_counts()


def _extract(spark: SparkSession, folder: str, source: str) -> DataFrame:
    rb = _rebuild(spark, folder)
    day = latest_day(rb)
    mark = rb.marks_after(day - dt.timedelta(days=1))[source]
    dim = {d.source: d for d in DIMENSIONS}[source]
    log = {"cards": rb.tables.cards, "accounts": rb.tables.accounts, "clients": rb.tables.clients}[source]
    return extract_changes(log, dim, day, mark).drop("change_dt")


def extract_card_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _extract(spark, folder, CARDS.source)


def extract_account_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _extract(spark, folder, ACCOUNTS.source)


def extract_client_changes(spark: SparkSession, folder: str) -> DataFrame:
    return _extract(spark, folder, CLIENTS.source)


# ------------------------------------------------------------------ the report
def enrich_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _rebuild(spark, folder).enriched()


def card_account_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction with the card's account in force at its time."""
    rb = _rebuild(spark, folder)
    tx = rb.facts.where(F.col("trans_date").isNotNull()).select("trans_id", "card_num", "trans_date")
    iv = version_intervals(rb.history("cards"), F.rtrim(F.col("card_num")), ["account_num"], "c_",
                           order_extra=["card_num"]).drop("card_num")
    return asof_join(tx, "card_num", "trans_date", iv, "c_").select(
        "trans_id", "card_num", F.col("c_account_num").alias("account_num"))


def _neighboured(rb: SpanRebuild) -> DataFrame:
    return rb.neighboured()


def card_transaction_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    n = _neighboured(_rebuild(spark, folder))
    return n.select("trans_id", "card_num", "next_trans_date", "next_city", "prev_trans_date",
                    "prev_amt", "prev_result", "prev2_trans_date", "prev2_amt", "prev2_result")


def city_change_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions whose card's next one is in another city within the hour."""
    rb = _rebuild(spark, folder)
    placed = fraud.with_terminal_city(rb.facts, rb.terminal_history()).select(
        "trans_id", "trans_date", "card_num", "terminal_city")
    n = fraud.with_neighbours(placed, lag_columns={})
    return n.where(fraud.city_change()).select("trans_id", "trans_date", "terminal_city",
                                               "next_trans_id", "next_city")


def amount_guessing_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Successes after two rejects of falling amount; reads nothing but transactions."""
    facts = _rebuild(spark, folder).facts.select("trans_id", "trans_date", "card_num", "amt",
                                                 "oper_result")
    n = fraud.with_neighbours(facts, lead_columns={})
    return n.where(fraud.amount_guessing()).select("trans_id", "trans_date", "amt", "prev_amt",
                                                   "prev2_amt")


def common_point_terminals(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals by the share of their cards misused later: where cards may have been copied."""
    rb = _rebuild(spark, folder)
    return fraud.common_point_terminals(rb.facts, rb.terminal_history())


def blacklisted_passport_flags(spark: SparkSession, folder: str) -> DataFrame:
    e = _rebuild(spark, folder).enriched()
    return e.where(fraud.blacklisted_passport()).select("trans_id", "passport_num",
                                                        "blacklist_entry_dt")


def expired_passport_flags(spark: SparkSession, folder: str) -> DataFrame:
    e = _rebuild(spark, folder).enriched()
    return e.where(fraud.expired_passport()).select("trans_id", "passport_num", "passport_valid_to")


def expired_account_flags(spark: SparkSession, folder: str) -> DataFrame:
    e = _rebuild(spark, folder).enriched()
    return e.where(fraud.expired_account()).select("trans_id", "account_num", "valid_to")


def sentinel_expiry_flags(spark: SparkSession, folder: str) -> DataFrame:
    return fraud.sentinel_expiry_flags(_rebuild(spark, folder).enriched())


def classify_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return fraud.classify(_neighboured(_rebuild(spark, folder))).select("trans_id", "event_type")


def fraud_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    labelled = fraud.classify(_neighboured(_rebuild(spark, folder)))
    return labelled.groupBy(F.to_date("trans_date").alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("events"))


def fraud_report(spark: SparkSession, folder: str) -> DataFrame:
    rb = _rebuild(spark, folder)
    return rb.report(report_date(rb))


def report_dates_affected_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Event dates whose report rows change with the latest night's load.

    Computed by definition: the report over everything loaded up to the day against
    the report over everything loaded up to the day before, compared per date.
    """
    rb = _rebuild(spark, folder)
    day = latest_day(rb)
    rdt = report_date(rb)
    before = rb.report_as_loaded(day - dt.timedelta(days=1), rdt)
    after = rb.report_as_loaded(day, rdt)
    return compare_report_dates(before, after)


def compare_report_dates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per event date whose multiset of rows differs: row counts before and after.

    Copies of each row are counted on both sides in one aggregation, then per date.
    """
    cols = [c for c in before.columns if c != "report_dt"]
    one, none = F.lit(1).cast("bigint"), F.lit(0).cast("bigint")
    copies = before.select(*cols, one.alias("_b"), none.alias("_a")).unionByName(
        after.select(*cols, none.alias("_b"), one.alias("_a"))).groupBy(*cols).agg(
        F.sum("_b").alias("_b"), F.sum("_a").alias("_a"))
    return (copies.groupBy(F.to_date("event_dt").alias("event_date"))
            .agg(F.sum("_b").alias("rows_before"), F.sum("_a").alias("rows_after"),
                 F.max(F.col("_b") != F.col("_a")).alias("_differs"))
            .where("_differs").drop("_differs"))


# ---------------------------------------------------------------- monitoring
def quarantine_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined transaction lines per business day (of the file) and reason.

    Lines and distinct ids; a jump in one reason points at a broken upstream
    extract before anyone reads the report.
    """
    bad = txo.validate_transactions(load_tables(spark, folder).transactions)
    return bad.groupBy(business_date_of_file("file_name").alias("business_date"), "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.countDistinct("trans_id").alias("ids"))


def holder_fraud_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per holder passport over the span: events in all and per label, first and last time.

    The case-review view of the report: which holders keep appearing, and for what.
    """
    return fraud.holder_summary(fraud_report(spark, folder))


def missed_blacklist_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions of blacklisted people whose passport was replaced or is written differently on the list."""
    rb = _rebuild(spark, folder)
    return fraud.missed_blacklist_hits(rb.enriched(), rb.history("clients"), rb.tables.blacklist)


def card_activity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """How active each transaction's card was in the hour, day and week up to it."""
    facts = _rebuild(spark, folder).facts
    return card_activity(facts.where(F.col("trans_date").isNotNull() & F.col("card_num").isNotNull()))


def linked_holder_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Holders connected by shared cards, accounts, phones or passports, with their group's reported events."""
    rb = _rebuild(spark, folder)
    ties = shared_values(rb.history("cards"), rb.history("accounts"), rb.history("clients"))
    return with_events(linked_groups(ties), fraud.classify(_neighboured(rb)))
