"""Declared schemas of every input and warehouse table (nothing is inferred)."""

from pyspark.sql import types as T

S, TS, D, I = T.StringType(), T.TimestampNTZType(), T.DateType(), T.IntegerType()
AMOUNT = T.DecimalType(10, 2)


def struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Daily transaction file, columns in file order; amt is still text.
TRANSACTION_FILE = struct(
    ("trans_id", S), ("trans_date", S), ("amt", S), ("card_num", S),
    ("oper_type", S), ("oper_result", S), ("terminal", S),
)
# Parsed transaction line, as read_transaction_files returns it.
TRANSACTION_LINE = struct(
    ("trans_id", S), ("trans_date", TS), ("amt", AMOUNT), ("card_num", S), ("oper_type", S),
    ("oper_result", S), ("terminal", S), ("file_name", S), ("business_date", D),
)
TERMINAL_SNAPSHOT = struct(
    ("terminal_id", S), ("terminal_type", S), ("terminal_city", S), ("terminal_address", S),
    ("file_name", S),
)
BLACKLIST_SNAPSHOT = struct(("entry_dt", D), ("passport_num", S), ("file_name", S))

CARD_SOURCE = struct(("card_num", S), ("account", S), ("create_dt", TS), ("update_dt", TS))

FACT_TRANSACTIONS = struct(
    ("trans_id", S), ("trans_date", TS), ("card_num", S), ("oper_type", S), ("amt", AMOUNT),
    ("oper_result", S), ("terminal", S), ("business_date", D),
)
FACT_BLACKLIST = struct(("passport_num", S), ("entry_dt", D))

HIST = (("effective_from", TS), ("effective_to", TS), ("deleted_flg", I))
DIM_CARDS = struct(("card_num", S), ("account_num", S), *HIST)
DIM_ACCOUNTS = struct(("account_num", S), ("valid_to", D), ("client", S), *HIST)
DIM_CLIENTS = struct(
    ("client_id", S), ("last_name", S), ("first_name", S), ("patronymic", S),
    ("date_of_birth", D), ("passport_num", S), ("passport_valid_to", D), ("phone", S), *HIST,
)
ERASED_HOLDERS = struct(("client_id", S), ("effective_from", TS), ("blacklist_entry_dt", D))
DIM_TERMINALS = struct(
    ("terminal_id", S), ("terminal_type", S), ("terminal_city", S), ("terminal_address", S), *HIST,
)
WATERMARKS = struct(("source", S), ("last_update_dt", TS))
REP_FRAUD = struct(
    ("event_dt", TS), ("passport", S), ("fio", S), ("phone", S), ("event_type", S),
    ("report_dt", D),
)


def with_fields(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    """A copy of ``schema`` with extra nullable fields (``StructType.add`` mutates)."""
    return T.StructType(list(schema.fields) + [T.StructField(n, t, True) for n, t in fields])


FACT_BLACKLIST_LOADED = with_fields(FACT_BLACKLIST, ("business_date", D))
