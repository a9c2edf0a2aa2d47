"""Transaction lines: parsing, first delivery, quality checks.

A transaction file may repeat lines, and the next day's file may deliver a line
again; a transaction belongs to the business day of the earliest file that holds
it. Deduplication is one aggregation by ``trans_id`` with map-side combining.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions import amount_is_blank, blank_to_null, business_date_of_file, parse_amount

TEXT_COLUMNS = ("trans_id", "card_num", "oper_type", "oper_result", "terminal")
FACT_COLUMNS = ("trans_id", "trans_date", "card_num", "oper_type", "amt", "oper_result",
                "terminal", "business_date")


def parse_transaction_lines(raw: DataFrame) -> DataFrame:
    """Typed transaction lines from raw lines (amount still text, ``file_name`` attached).

    Text keeps its value exactly (leading zeros, case, blanks); empty text is NULL.
    ``trans_date`` must already be a ``timestamp_ntz`` (the CSV reader parses it).
    One output row per input line: repeats stay.
    """
    ts = F.col("trans_date")
    if dict(raw.dtypes)["trans_date"] != "timestamp_ntz":  # a needless cast keeps Spark from reusing a shuffle
        ts = ts.cast("timestamp_ntz").alias("trans_date")
    return raw.select(
        blank_to_null("trans_id").alias("trans_id"),
        ts,
        parse_amount("amt").alias("amt"),
        blank_to_null("card_num").alias("card_num"),
        blank_to_null("oper_type").alias("oper_type"),
        blank_to_null("oper_result").alias("oper_result"),
        blank_to_null("terminal").alias("terminal"),
        F.col("file_name"),
        business_date_of_file("file_name").alias("business_date"),
    )


def first_deliveries(lines: DataFrame) -> DataFrame:
    """One row per ``trans_id``: its line in the earliest file (names sort by day).

    Lines with the same id and file are copies, so the first line by file name is
    the earliest delivery. Spark plans ``row_number() = 1`` with a partial group
    limit before the shuffle (a map-side combine), and only the columns a query uses
    travel.
    """
    w = Window.partitionBy("trans_id").orderBy("file_name")
    return (lines.withColumn("_first", F.row_number().over(w)).where(F.col("_first") == 1)
            .drop("_first"))


def transaction_facts(lines: DataFrame) -> DataFrame:
    """The fact table: each transaction once, in the business day of its first file."""
    return first_deliveries(lines).select(*FACT_COLUMNS)


def validate_transactions(raw: DataFrame) -> DataFrame:
    """Lines that cannot be loaded or judged, with the first failing check.

    Checks in order: missing trans_date, missing card_num, bad amount (text that is
    not a number), missing amount (NULL or blank), missing terminal. Repeated lines
    are reported once per line.
    """
    amt = parse_amount("amt")
    blank_amt = amount_is_blank("amt")
    reason = (
        F.when(F.col("trans_date").isNull(), "missing trans_date")
        .when(blank_to_null("card_num").isNull(), "missing card_num")
        .when(~blank_amt & amt.isNull(), "bad amount")
        .when(blank_amt, "missing amount")
        .when(blank_to_null("terminal").isNull(), "missing terminal")
    )
    return (
        raw.select(blank_to_null("trans_id").alias("trans_id"), "file_name", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def late_transactions(lines: DataFrame) -> DataFrame:
    """Transactions that arrived in a file for a later day than the day they happened."""
    first = first_deliveries(lines)
    days_late = F.datediff(F.col("business_date"), F.to_date("trans_date"))
    return (
        first.where(F.col("trans_date").isNotNull())
        .select("trans_id", "trans_date", "business_date", days_late.cast("int").alias("days_late"))
        .where(F.col("days_late") >= 1)
    )


def redelivered_transactions(lines: DataFrame) -> DataFrame:
    """Ids that occur on more than one line, in one file or across files."""
    return (
        lines.groupBy("trans_id")
        .agg(F.min("file_name").alias("first_file"),
             F.countDistinct("file_name").alias("files"),
             F.count(F.lit(1)).alias("lines"))
        .where(F.col("lines") > 1)
    )


def transaction_batch_summary(lines: DataFrame) -> DataFrame:
    """Per transaction file: day, previous day, line counts, time range, late lines."""
    late = F.to_date("trans_date") < F.col("business_date")
    return (
        lines.groupBy("file_name", "business_date")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("trans_id").alias("distinct_ids"),
            F.count(F.when(F.col("amt").isNull(), 1)).alias("bad_amount"),
            F.min("trans_date").alias("min_trans_date"),
            F.max("trans_date").alias("max_trans_date"),
            F.count(F.when(late, 1)).alias("late_lines"),
        )
        .select("file_name", "business_date", F.date_sub("business_date", 1).alias("prev_date"),
                "lines", "distinct_ids", "bad_amount", "min_trans_date", "max_trans_date",
                "late_lines")
    )
