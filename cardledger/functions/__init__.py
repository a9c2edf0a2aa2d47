"""Column-level helpers shared by every job."""

from cardledger.functions.columns import (
    OPEN_END,
    FILE_MARK_START,
    amount_is_blank,
    blank_to_null,
    business_date_of_file,
    change_time,
    full_name,
    parse_amount,
    ts_literal,
    date_literal,
    minus_day,
    within,
)

__all__ = [
    "OPEN_END",
    "FILE_MARK_START",
    "amount_is_blank",
    "blank_to_null",
    "business_date_of_file",
    "change_time",
    "full_name",
    "parse_amount",
    "ts_literal",
    "date_literal",
    "minus_day",
    "within",
]
