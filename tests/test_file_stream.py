"""Drop files that arrive in several deliveries, one after the first was archived."""

import datetime as dt

from cardledger.operators.source_state import DIMENSIONS
from cardledger.plans.warehouse import Warehouse
from cardledger.streaming.file_stream import NightlyFromDrops, start_drop_stream

DAY = dt.date(2025, 3, 1)
HEADER = "trans_id;trans_date;amt;card_num;oper_type;oper_result;terminal\n"


def _line(n: int) -> str:
    # Made-up transactions.
    return f"t{n};2025-03-01 10:00:0{n}.00001;{n}00,50;card {n};PAYMENT;SUCCESS;T1\n"


def _no_sources(spark):
    def empty(d):
        fields = [f"{c} {'date' if c.endswith('valid_to') or c == 'date_of_birth' else 'string'}"
                  for c in (d.key, *d.attrs)]
        return spark.createDataFrame([], ", ".join([*fields, "change_dt timestamp_ntz"]))

    return lambda day: {d.source: empty(d) for d in DIMENSIONS}


def test_split_and_late_deliveries_lose_nothing(spark, tmp_path):
    drop, archive = tmp_path / "drop", tmp_path / "archive"
    drop.mkdir()
    wh = Warehouse(spark, str(tmp_path / "warehouse"))
    handler = NightlyFromDrops(wh, _no_sources(spark), DAY, DAY, run_report=False)
    for part in (1, 2, 3):
        (drop / f"transactions_20250301_{part}.csv").write_text(HEADER + _line(part))
        start_drop_stream(spark, str(drop), str(tmp_path / "checkpoint"), str(archive), handler
                          ).awaitTermination()
        assert not list(drop.iterdir())  # every consumed file is in the archive
        assert len(list(archive.rglob("transactions_20250301_*.csv"))) == part
    got = {r["trans_id"]: r["trans_date"] for r in wh.facts().collect()}
    assert got == {f"t{n}": dt.datetime(2025, 3, 1, 10, 0, n, 10) for n in (1, 2, 3)}


class _Ignore:
    archive = None

    def __call__(self, batch, batch_id):
        batch.count()


def test_stream_keeps_its_state_in_one_partition(spark, tmp_path):
    (tmp_path / "drop").mkdir()
    (tmp_path / "drop" / "transactions_20250301.csv").write_text("trans_id\n")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    start_drop_stream(spark, str(tmp_path / "drop"), str(tmp_path / "ckpt"), str(tmp_path / "archive"), _Ignore()).awaitTermination()
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert [p.name for p in (tmp_path / "ckpt" / "state" / "0").iterdir() if p.name.isdigit()] == ["0"]
