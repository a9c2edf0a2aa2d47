"""State of an operational table, rebuilt from its change log.

Each row of a change log is one *image* of a source row: the row's content from its
change time (``update_dt``, else ``create_dt``) until the next image of the same key,
or until its ``removed_dt``. The state at an instant ``t`` holds, per key, the image
with the greatest change time before ``t``; the key is absent if that image was
removed before ``t``. Exact repeats count once, and images tied on key and change
time are resolved by a per-table attribute (greater wins, NULL lowest).

In production the state at the end of a business day is simply the operational
table as read that night (``sources.jdbc``); the change log lets every past night
be replayed exactly.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import change_time, ts_literal


@dataclass(frozen=True)
class Dimension:
    """How an operational table maps onto its history table."""

    source: str  # name used in watermarks and reports
    key: str  # key column in the change log
    attrs: tuple[str, ...]  # attribute columns in the change log
    tie: str  # attribute that resolves images tied on key and change time
    out_key: str  # key column in the history table
    out_attrs: tuple[str, ...]  # attribute columns in the history table

    def renames(self) -> dict[str, str]:
        return {self.key: self.out_key, **dict(zip(self.attrs, self.out_attrs))}


CARDS = Dimension("cards", "card_num", ("account",), "account", "card_num", ("account_num",))
ACCOUNTS = Dimension(
    "accounts", "account", ("valid_to", "client"), "valid_to", "account_num", ("valid_to", "client")
)
_CLIENT_ATTRS = (
    "last_name", "first_name", "patronymic", "date_of_birth", "passport_num",
    "passport_valid_to", "phone",
)
CLIENTS = Dimension("clients", "client_id", _CLIENT_ATTRS, "phone", "client_id", _CLIENT_ATTRS)
DIMENSIONS = (CARDS, ACCOUNTS, CLIENTS)

CHANGE_DT = "change_dt"


def image_order(dim: Dimension) -> list[Column]:
    """Order of the images of one key and change time: the first one wins a tie.

    The named tie attribute decides; the remaining columns only make the choice
    deterministic when two differing images agree on it as well.
    """
    rest = [a for a in dim.attrs if a != dim.tie]
    cols = [F.col(dim.tie).desc_nulls_last()]
    cols += [F.col(a).desc_nulls_last() for a in rest]
    cols += [F.col("create_dt").desc_nulls_last(), F.col("update_dt").desc_nulls_last(),
             F.col("removed_dt").desc_nulls_last()]
    return cols


def images(log: DataFrame, dim: Dimension) -> DataFrame:
    """The change log with its change time, restricted to the columns the table needs."""
    cols = [dim.key, *dim.attrs, "create_dt", "update_dt", "removed_dt"]
    return log.select(*cols).withColumn(CHANGE_DT, change_time())


def changed_before(instant: dt.datetime) -> Column:
    """``change_time < instant`` written so that Parquet and JDBC sources can push it down."""
    t = ts_literal(instant)
    return (F.col("update_dt") < t) | (F.col("update_dt").isNull() & (F.col("create_dt") < t))


def changed_after(mark: dt.datetime, inclusive: bool = False) -> Column:
    """``change_time > mark`` (or ``>=``) in the pushable form."""
    m = ts_literal(mark)
    if inclusive:
        return (F.col("update_dt") >= m) | (F.col("update_dt").isNull() & (F.col("create_dt") >= m))
    return (F.col("update_dt") > m) | (F.col("update_dt").isNull() & (F.col("create_dt") > m))


def source_state(log: DataFrame, dim: Dimension, instant: dt.datetime,
                 since: Column | None = None) -> DataFrame:
    """Rows present in the source at ``instant``: key, attributes, create/update times.

    ``since`` optionally keeps only images changed after a mark; it is applied before
    the latest image is chosen (exact: a key whose latest image is older than the
    mark is not wanted), so it reaches the scan.
    """
    t = ts_literal(instant)
    w = Window.partitionBy(dim.key).orderBy(F.col(CHANGE_DT).desc(), *image_order(dim))
    scoped = log.where(changed_before(instant))
    if since is not None:
        scoped = scoped.where(since)
    latest = (
        images(scoped, dim)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") == 1)
    )
    present = latest.where(F.col("removed_dt").isNull() | (F.col("removed_dt") >= t))
    return present.select(dim.key, *dim.attrs, "create_dt", "update_dt", CHANGE_DT)


def end_of_day(day: dt.date) -> dt.datetime:
    """The instant a business day's nightly run sees: the next midnight."""
    return dt.datetime(day.year, day.month, day.day) + dt.timedelta(days=1)


def extract_changes(log: DataFrame, dim: Dimension, day: dt.date, mark: dt.datetime | None,
                    inclusive: bool = False) -> DataFrame:
    """Rows present at the end of ``day`` whose change time is after ``mark``.

    The comparison is strict unless ``inclusive``; a NULL mark selects every row.
    """
    if mark is None:
        return source_state(log, dim, end_of_day(day))
    return source_state(log, dim, end_of_day(day), since=changed_after(mark, inclusive))


def live_keys(log: DataFrame, dim: Dimension, day: dt.date) -> DataFrame:
    """Every key present at the end of ``day`` (deletions cannot be seen in a delta)."""
    return source_state(log, dim, end_of_day(day)).select(F.col(dim.key).alias("key"))
