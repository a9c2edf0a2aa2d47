from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardledger.functions import business_date_of_file, full_name, parse_amount


@pytest.mark.parametrize("text, value", [
    ("1046,40", Decimal("1046.40")), ("1 046,40", Decimal("1046.40")), ("12.50", Decimal("12.50")),
    ("", None), (None, None), ("n/a", None), ("007", Decimal("7.00")), ("1.046,40", None),
    ("12 238,11", Decimal("12238.11")), ("-5,5", Decimal("-5.50")), ("1e3", None),
])
def test_parse_amount(spark, text, value):
    row = spark.createDataFrame([(text,)], "amt string").select(parse_amount("amt").alias("a")).first()
    assert row["a"] == value


def test_full_name_keeps_blank_of_missing_part(spark):
    df = spark.createDataFrame([("Petrova", "Anna", None), ("Иванов", "Иван", "Иванович")],
                               "l string, f string, p string")
    got = [r[0] for r in df.select(full_name("l", "f", "p")).collect()]
    assert got == ["Petrova Anna ", "Иванов Иван Иванович"]


def test_business_date_of_file(spark):
    df = spark.createDataFrame([("transactions_20250301.csv",), ("readme.txt",),
                                ("terminals_20251399.xlsx",)], "f string")
    got = [r[0] for r in df.select(business_date_of_file(F.col("f"))).collect()]
    assert [str(g) if g else None for g in got] == ["2025-03-01", None, None]
