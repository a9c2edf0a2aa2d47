"""Fraud rules and the fraud report.

Four rules, in priority order; a transaction gets the label of the first that holds:

1. ``different cities``: the card's next transaction is in another city less than an
   hour later (the earlier transaction is flagged; both cities known, exact text).
2. ``invalid passport``: the holder's passport was on the blacklist on or before the
   transaction day, or expired before it (NULL never expires).
3. ``invalid account``: the account expired before the transaction day.
4. ``selection amount``: a success after two rejects of the same card, amounts
   strictly falling, first to third under twenty minutes (the success is flagged).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import OPEN_END, date_literal, full_name, ts_literal, within
from cardledger.operators.asof import asof_join, intersect_intervals, version_intervals
from cardledger.operators.sequence import DEFAULT_CHUNK_SECONDS, sequence_neighbours

DIFFERENT_CITIES = "different cities"
INVALID_PASSPORT = "invalid passport"
INVALID_ACCOUNT = "invalid account"
SELECTION_AMOUNT = "selection amount"
LABELS = (DIFFERENT_CITIES, INVALID_PASSPORT, INVALID_ACCOUNT, SELECTION_AMOUNT)

CITY_WINDOW = "1 HOUR"
AMOUNT_WINDOW = "20 MINUTES"

HOLDER_COLUMNS = ("client_id", "last_name", "first_name", "patronymic", "passport_num",
                  "passport_valid_to", "phone")
ENRICHED_COLUMNS = ("trans_id", "trans_date", "card_num", "amt", "oper_result", "terminal_city",
                    "account_num", "valid_to", *HOLDER_COLUMNS, "blacklist_entry_dt")
LEAD_COLUMNS = {"trans_id": "next_trans_id", "trans_date": "next_trans_date",
                "terminal_city": "next_city"}
LAG_COLUMNS = {"trans_date": "trans_date", "amt": "amt", "oper_result": "result"}


def card_profile(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Time intervals per card number (trailing blanks trimmed) with account and holder.

    The card, account and holder histories are intersected on the dimension side, so
    the transactions need one as-of join instead of three. Output: ``pr_key``,
    ``pr_from``, ``pr_until`` and the account and holder columns.
    """
    c = version_intervals(cards, F.rtrim(F.col("card_num")), ["account_num"], "c_",
                          order_extra=["card_num"]).drop("card_num")
    a = version_intervals(accounts, F.col("account_num"), ["valid_to", "client"], "a_")
    k = version_intervals(clients, F.col("client_id"), list(HOLDER_COLUMNS), "k_")
    p = intersect_intervals(c, "c_", "c_account_num", a, "a_", "p_")
    p = intersect_intervals(p, "p_", "a_client", k, "k_", "q_")
    return p.select(
        F.col("c_key").alias("pr_key"), F.col("q_from").alias("pr_from"),
        F.col("q_until").alias("pr_until"), F.col("c_account_num").alias("account_num"),
        F.col("a_valid_to").alias("valid_to"),
        *[F.col(f"k_{h}").alias(h) for h in HOLDER_COLUMNS],
    )


def blacklist_first_entries(blacklist: DataFrame) -> DataFrame:
    """Earliest listing per passport (exact text): the day it counts from."""
    return blacklist.groupBy("passport_num").agg(F.min("entry_dt").alias("blacklist_entry_dt"))


def with_terminal_city(tx: DataFrame, terminals: DataFrame) -> DataFrame:
    """Attach ``terminal_city``: the terminal's city in force at the transaction's time."""
    t = version_intervals(terminals, F.col("terminal_id"), ["terminal_city"], "t_")
    return asof_join(tx, "terminal", "trans_date", t, "t_").withColumnRenamed("t_terminal_city",
                                                                              "terminal_city")


def enrich_transactions(tx: DataFrame, profile: DataFrame, terminals: DataFrame,
                        blacklist_first: DataFrame) -> DataFrame:
    """Attach terminal city, card account, account and holder data, and blacklist date.

    ``tx`` holds one row per transaction with a known time. Two as-of joins: terminal,
    then card profile.
    """
    return with_holders(with_terminal_city(tx, terminals), profile, blacklist_first).select(*ENRICHED_COLUMNS)


def with_holders(tx: DataFrame, profile: DataFrame, blacklist_first: DataFrame) -> DataFrame:
    """Attach the card's account and holder in force at each transaction's time, and the passport's blacklist date.

    The date is looked up per holder, so the transactions go through one join.
    """
    bl = blacklist_first.withColumnRenamed("passport_num", "_bl_passport")
    listed = profile.join(bl, F.col("passport_num") == F.col("_bl_passport"), "left").drop("_bl_passport")
    return asof_join(tx, "card_num", "trans_date", listed, "pr_")


def neighboured_transactions(tx: DataFrame, profile: DataFrame, terminals: DataFrame, blacklist_first: DataFrame,
                             chunk_seconds: int = DEFAULT_CHUNK_SECONDS) -> DataFrame:
    """Enriched transactions of known cards with their card's neighbours: all that the rules read.

    Neighbours come before holders. So names and passports don't travel with every sort by
    time, and the join by card is followed by nothing that needs a card's rows in one place:
    Spark may divide the rows of a busy card among tasks.
    """
    placed = with_terminal_city(tx, terminals).select(
        "trans_id", "trans_date", "card_num", "amt", "oper_result", "terminal_city")
    return with_holders(with_neighbours(placed, chunk_seconds), profile, blacklist_first)


def with_neighbours(enriched: DataFrame, chunk_seconds: int = DEFAULT_CHUNK_SECONDS,
                    lead_columns: dict[str, str] = LEAD_COLUMNS,
                    lag_columns: dict[str, str] = LAG_COLUMNS, part: str = "card_num") -> DataFrame:
    """Next and two previous transactions of the same card (card and time known).

    ``part`` may name a column that divides each card's transactions further.
    """
    seq = enriched.where(F.col("card_num").isNotNull() & F.col("trans_date").isNotNull())
    return sequence_neighbours(seq, part, "trans_date", "trans_id", lead_columns,
                               lag_columns, chunk_seconds)


def _day() -> Column:
    return F.to_date("trans_date")


def city_change() -> Column:
    c, n = F.col("terminal_city"), F.col("next_city")
    return F.coalesce(c.isNotNull() & n.isNotNull() & (c != n), F.lit(False)) & within(
        "trans_date", "next_trans_date", CITY_WINDOW)


def blacklisted_passport() -> Column:
    return F.coalesce(F.col("blacklist_entry_dt") <= _day(), F.lit(False))


def expired_passport(valid_at: Column | None = None) -> Column:
    return F.coalesce(F.col("passport_valid_to") < (valid_at if valid_at is not None else _day()),
                      F.lit(False))


def expired_account(valid_at: Column | None = None) -> Column:
    return F.coalesce(F.col("valid_to") < (valid_at if valid_at is not None else _day()),
                      F.lit(False))


def amount_guessing() -> Column:
    cond = ((F.col("oper_result") == "SUCCESS") & (F.col("prev_result") == "REJECT")
            & (F.col("prev2_result") == "REJECT") & (F.col("amt") < F.col("prev_amt"))
            & (F.col("prev_amt") < F.col("prev2_amt")))
    return F.coalesce(cond, F.lit(False)) & within("prev2_trans_date", "trans_date", AMOUNT_WINDOW)


def event_type(passport_rule: Column | None = None, account_rule: Column | None = None) -> Column:
    """The highest-priority label, or NULL."""
    passport_rule = passport_rule if passport_rule is not None else (
        blacklisted_passport() | expired_passport())
    account_rule = account_rule if account_rule is not None else expired_account()
    return (F.when(city_change(), DIFFERENT_CITIES)
            .when(passport_rule, INVALID_PASSPORT)
            .when(account_rule, INVALID_ACCOUNT)
            .when(amount_guessing(), SELECTION_AMOUNT))


def classify(neighboured: DataFrame) -> DataFrame:
    """Labelled transactions only, with their label in ``event_type``."""
    return neighboured.withColumn("event_type", event_type()).where(F.col("event_type").isNotNull())


def event_columns() -> list[Column]:
    """What a report row says of a labelled transaction: time, passport, full name, phone, label."""
    fio = F.when(F.col("client_id").isNotNull(), full_name("last_name", "first_name", "patronymic"))
    return [F.col("trans_date").alias("event_dt"), F.col("passport_num").alias("passport"), fio.alias("fio"),
            F.col("phone"), F.col("event_type")]


def report_rows(labelled: DataFrame, report_dt: dt.date, keys: bool = False) -> DataFrame:
    """Report columns: those of the event, then the report date.

    With ``keys`` the transaction id and card number follow, so stored rows can be
    matched with recomputed ones.
    """
    extra = ["trans_id", "card_num"] if keys else []
    return labelled.select(*event_columns(), date_literal(report_dt).alias("report_dt"), *extra)


def fraud_report(enriched: DataFrame, report_dt: dt.date,
                 chunk_seconds: int = DEFAULT_CHUNK_SECONDS, keys: bool = False) -> DataFrame:
    return report_rows(classify(with_neighbours(enriched, chunk_seconds)), report_dt, keys)


def sentinel_expiry_flags(enriched: DataFrame) -> DataFrame:
    """The original expiry test: any expiry date before ``OPEN_END`` counts as expired."""
    sentinel = F.to_date(ts_literal(OPEN_END))
    return (
        enriched.select(
            "trans_id",
            F.coalesce(F.col("passport_valid_to") < sentinel, F.lit(False)).alias("passport_expired"),
            F.coalesce(F.col("valid_to") < sentinel, F.lit(False)).alias("account_expired"),
        )
        .where(F.col("passport_expired") | F.col("account_expired"))
    )


def label_column(label: str) -> str:
    """Column name of a label's count (``different cities`` -> ``different_cities``)."""
    return label.replace(" ", "_")


def holder_summary(report: DataFrame) -> DataFrame:
    """Per passport: reported events in all and per label, first and last event time.

    Events without a holder (NULL passport) form one row. All aggregates are
    algebraic, so a holder with a large share of events is combined map-side.
    """
    per_label = [F.count(F.when(F.col("event_type") == lab, 1)).alias(label_column(lab))
                 for lab in LABELS]
    return report.groupBy("passport").agg(
        F.count(F.lit(1)).alias("events"), *per_label,
        F.min("event_dt").alias("first_event_dt"), F.max("event_dt").alias("last_event_dt"))


def report_difference(corrected: DataFrame, original: DataFrame) -> DataFrame:
    """Report rows held by only one of two reports, as multisets.

    Each row counts +1 in ``corrected`` and -1 in ``original``; rows whose count
    does not net to zero are listed once with ``side`` and the surplus ``copies``.
    """
    cols = [c for c in corrected.columns if c != "report_dt"]
    signed = corrected.select(*cols, F.lit(1).alias("_n")).unionByName(
        original.select(*cols, F.lit(-1).alias("_n")))
    n = F.col("_n")
    return signed.groupBy(*cols).agg(F.sum("_n").alias("_n")).where(n != 0).select(
        *cols, F.when(n > 0, "corrected only").otherwise("original only").alias("side"),
        F.abs(n).cast("bigint").alias("copies"))


def common_point_terminals(tx: DataFrame, terminals: DataFrame) -> DataFrame:
    """Per terminal, how many of the cards used there were misused after their first use.

    ``tx`` holds each transaction once. A card is misused when a transaction of it meets
    the city or the amount rule, at any terminal. Only a card's last misuse matters: some
    misuse is later than a first use exactly when the last one is. So uses shrink to one
    row per terminal and card, and misuses to one row per card, before they are joined.
    """
    used = F.col("terminal").isNotNull()
    timed = tx.where(F.col("trans_date").isNotNull() & F.col("card_num").isNotNull())
    placed = with_terminal_city(timed, terminals).select(
        "trans_id", "trans_date", "card_num", "amt", "oper_result", "terminal_city")
    misused = with_neighbours(placed).where(city_change() | amount_guessing()).groupBy(
        F.col("card_num").alias("_card")).agg(F.max("trans_date").alias("_last_misuse"))
    first_use = timed.where(used).groupBy("terminal", "card_num").agg(
        F.min("trans_date").alias("_first_use"))
    later = F.coalesce(F.col("_last_misuse") > F.col("_first_use"), F.lit(False)).cast("bigint")
    return (first_use.join(misused, F.col("card_num") == F.col("_card"), "left")
            .groupBy("terminal").agg(F.count(F.lit(1)).alias("cards"), F.sum(later).alias("misused_later"))
            .withColumn("share", F.col("misused_later") / F.col("cards")))


def _digits(passport: Column | str) -> Column:
    """A passport's digits, NULL if it has none."""
    return F.nullif(F.regexp_replace(passport, "[^0-9]", ""), F.lit(""))


def missed_blacklist_hits(enriched: DataFrame, clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Transactions of blacklisted people that the passport rule misses.

    The rule compares the passport in force with the list as written. Here all passports
    that the holder had up to then count, and only their digits. ``reason`` is ``spelling`` if
    the passport in force is listed by its digits, else ``replaced``. The list is matched with
    the holders' versions, so transactions meet only holders with a listed passport.
    """
    listed = blacklist.select(_digits("passport_num").alias("_digits"), "entry_dt").where(
        F.col("_digits").isNotNull()).groupBy("_digits").agg(F.min("entry_dt").alias("own_entry"))
    versions = clients.withColumn("_digits", _digits("passport_num")).join(listed, "_digits", "left")
    so_far = Window.partitionBy("client_id").orderBy("effective_from").rowsBetween(Window.unboundedPreceding, 0)
    versions = versions.withColumn("first_entry", F.min("own_entry").over(so_far))
    intervals = version_intervals(versions, F.col("client_id"), ["own_entry", "first_entry"], "h_").where("h_first_entry IS NOT NULL")
    found = asof_join(enriched.where(F.col("client_id").isNotNull()), "client_id", "trans_date", intervals, "h_")
    reason = F.when(F.col("h_own_entry") <= _day(), "spelling").otherwise("replaced")
    return found.where((F.col("h_first_entry") <= _day()) & ~blacklisted_passport()).select(
        "trans_id", "trans_date", "client_id", "passport_num", F.col("h_first_entry").alias("entry_dt"), reason.alias("reason"))
