"""The warehouse's inputs as DataFrames.

``DropTables`` holds the six inputs in table form: the daily file drops with the
name of the file each line came from, and the change logs of the operational card,
account and holder tables. ``load_tables`` reads them from a folder of Parquet
tables; the readers in ``cardledger.sources`` produce the same shapes from raw CSV
files, workbooks and JDBC tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions import business_date_of_file
from cardledger.session import configure, fit_partitions

TABLES = ("card_txn", "terminal_drop", "blacklist_drop", "bank_cards", "bank_accounts",
          "bank_clients")


@dataclass(frozen=True)
class DropTables:
    transactions: DataFrame  # trans_id, trans_date, amt (text), card_num, ..., file_name
    terminals: DataFrame  # terminal_id, terminal_type, terminal_city, terminal_address, file_name
    blacklist: DataFrame  # entry_dt, passport_num, file_name
    cards: DataFrame  # change log: card_num, account, create_dt, update_dt, removed_dt
    accounts: DataFrame  # change log: account, valid_to, client, create/update/removed_dt
    clients: DataFrame  # change log: client_id, names, passport, phone, create/update/removed_dt


def load_tables(spark: SparkSession, folder: str) -> DropTables:
    """The tables of ``folder``; the session is set up for their size."""
    def t(name: str) -> DataFrame:
        return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")

    transactions = t("card_txn")
    fit_partitions(configure(spark), transactions.count())
    return DropTables(transactions, t("terminal_drop"), t("blacklist_drop"), t("bank_cards"),
                      t("bank_accounts"), t("bank_clients"))


def files_by_day(tables: DropTables) -> dict[dt.date, list[str]]:
    """Names of the drop files of each business day (a few per day go to the driver)."""
    rows = _file_names(tables).select(
        "file_name", business_date_of_file("file_name").alias("day")).where("day IS NOT NULL").collect()
    out: dict[dt.date, list[str]] = {}
    for r in rows:
        out.setdefault(r["day"], []).append(r["file_name"])
    return out


def business_span(tables: DropTables) -> tuple[dt.date, dt.date]:
    """First and last business day named by any drop file (two scalars to the driver)."""
    row = _file_names(tables).select(business_date_of_file("file_name").alias("d")).agg(
        F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    if row is None or row["lo"] is None:
        raise ValueError("no drop file names a business day")
    return row["lo"], row["hi"]


def _file_names(tables: DropTables) -> DataFrame:
    # Distinct before the day is read from a name: one match per file, not per line.
    return (
        tables.transactions.select("file_name")
        .unionByName(tables.terminals.select("file_name"))
        .unionByName(tables.blacklist.select("file_name"))
        .distinct()
    )


def days_between(first_day: dt.date, last_day: dt.date) -> list[dt.date]:
    return [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
