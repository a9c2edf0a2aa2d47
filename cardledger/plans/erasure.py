"""Erasure of holders' personal data from the holder history and the fraud report.

Names, date of birth, passport number and phone become NULL in every version of an erased
holder and in the report rows of transactions made while they held the card. Keys, dates,
flags and labels stay. What the passport rule needs from then on is kept as the date of the
passport's first blacklist entry, without the passport (``erased_holders``); later nights
use it, and blank the holder's data as they stage the operational tables.

Files that earlier nights wrote are never changed, so they hold the data until the
storage's retention removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger import schemas
from cardledger.operators import fraud
from cardledger.operators.asof import asof_join
from cardledger.operators.erased import without_personal_data
from cardledger.plans.warehouse import Warehouse


def erase_holders(wh: Warehouse, request: DataFrame) -> DataFrame:
    """Erase the holders whose ``client_id`` is in ``request``; return the whole report.

    Ids that are NULL or unknown, and holders erased before, change nothing. An erasure
    that stopped part-way is run again.
    """
    last = wh.last_committed()
    tag = wh.next_correction(last)
    versions = wh.history("clients", last, before=tag).join(request.select("client_id"), "client_id", "left_semi")
    listed = fraud.blacklist_first_entries(wh.blacklist_facts(last))
    first_time = versions.join(wh.erased_holders(before=tag), "client_id", "left_anti")
    wh._write(first_time.join(listed, "passport_num", "left").select(*schemas.ERASED_HOLDERS.fieldNames()),
              "erased_holders", f"as_of={tag}")
    wh.write_history_changes("clients", without_personal_data(versions), tag)

    holders = fraud.card_profile(wh.history("cards", last), wh.history("accounts", last), versions)
    holders = holders.where("client_id IS NOT NULL").select("pr_key", "pr_from", "pr_until", "client_id")
    rows = asof_join(wh.report_rows(before=tag), "card_num", "event_dt", holders, "pr_")
    rows = wh._write_read(rows, "staging", "erased_report_rows", f"as_of={tag}")
    event_date, theirs = F.to_date("event_dt"), F.col("client_id").isNotNull()
    dates = [r[0] for r in rows.where(theirs).select(event_date).distinct().collect()]
    for column in ("passport", "fio", "phone"):
        rows = rows.withColumn(column, F.when(~theirs, F.col(column)))
    wh._write_report(rows.where(event_date.isin(dates)), tag, sorted(dates))
    return wh.current_report()
