"""Physical plans: filters reach the scan, no Python or nested-loop joins in the report."""

import datetime as dt

from cardledger.operators.source_state import CARDS, extract_changes
from cardledger.plans import queries as q
from cardledger.plans.inputs import load_tables
from cardledger.session import ROWS_PER_PARTITION, fit_partitions
from compare import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_extract_pushes_change_filter_to_scan(spark):
    tables = load_tables(spark, data_dir("sf0.001"))
    df = extract_changes(tables.cards, CARDS, dt.date(2025, 3, 10), dt.datetime(2025, 3, 1))
    plan = _plan(df)
    pushed = [line for line in plan.splitlines() if "PushedFilters" in line]
    assert any("update_dt" in line and "create_dt" in line for line in pushed), plan


def test_report_plan_is_jvm_only(spark):
    plan = _plan(q.fraud_report(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad
    assert "Window" in plan


def test_fact_scan_prunes_columns(spark):
    plan = _plan(q.unknown_terminal_transactions(spark, data_dir("sf0.001")))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line and "card_txn" in line]
    assert scans and all("oper_type" not in line for line in scans), plan



def test_time_bound_reaches_fact_scan(spark, tmp_path):
    from pyspark.sql import functions as F

    from cardledger.plans.warehouse import _since

    path = str(tmp_path / "facts")
    spark.sql("SELECT TIMESTAMP_NTZ '2025-03-01 10:00:00' AS trans_date, 'c1' AS card_num"
              ).write.parquet(path)
    facts = spark.read.parquet(path)
    bounded = _since(facts, dt.datetime(2025, 3, 1, 10, 10, 0, 500), F.expr("INTERVAL 20 MINUTES"))
    pushed = [line for line in _plan(bounded).splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(trans_date" in line for line in pushed), pushed
    assert bounded.count() == 1
    assert _since(facts, dt.datetime(2025, 3, 1, 10, 0, 1)).count() == 0
    assert _since(facts, None).count() == 0


def test_fact_scan_selects_affected_cards(spark, tmp_path):
    from pyspark.sql import functions as F

    from cardledger.plans.warehouse import _affected_scan

    path = str(tmp_path / "facts")
    spark.sql("""SELECT * FROM VALUES
        (TIMESTAMP_NTZ '2025-01-05 08:00:00', 'c1'), (TIMESTAMP_NTZ '2025-03-01 10:00:00', 'c1'),
        (TIMESTAMP_NTZ '2025-01-05 09:00:00', 'c2'), (TIMESTAMP_NTZ '2025-03-01 11:00:00', 'c2'),
        (TIMESTAMP_NTZ '2025-01-06 09:00:00', 'c3') AS t(trans_date, card_num)""").write.parquet(path)
    facts = spark.read.parquet(path)
    # c1 is first seen (affected from the start of history), c2 from a time, c3 not at all.
    affected = spark.sql("""SELECT * FROM VALUES
        ('c1', TIMESTAMP_NTZ '1900-01-01 00:00:00'), ('c2', TIMESTAMP_NTZ '2025-03-01 10:30:00')
        AS a(card_key, from_ts)""")
    scan = _affected_scan(facts, affected, F.expr("INTERVAL 20 MINUTES"))
    got = sorted((r["card_num"], r["trans_date"].month) for r in scan.collect())
    assert got == [("c1", 1), ("c1", 3), ("c2", 3)]
    later = _affected_scan(facts, affected.where("card_key = 'c2'"), F.expr("INTERVAL 20 MINUTES"))
    pushed = [line for line in _plan(later).splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(trans_date" in line for line in pushed), pushed
    assert [r["card_num"] for r in later.collect()] == ["c2"]
    assert _affected_scan(facts, affected.where(F.lit(False)), F.expr("INTERVAL 20 MINUTES")
                          ).count() == 0


def test_redelivery_lookup_skips_days_with_other_ids(spark, tmp_path):
    from cardledger.plans.warehouse import ids_in_range

    for day, ids in ((1, ("001", "002")), (2, ("003", "004")), (3, ("005", "006"))):
        spark.createDataFrame([(i,) for i in ids], "trans_id string").coalesce(1).write.parquet(f"{tmp_path}/day={day}")
    tonight = spark.createDataFrame([("004",), ("007",), (None,)], "trans_id string")
    ids = ids_in_range(spark.read.parquet(str(tmp_path)), tonight)
    pushed = [line for line in _plan(ids).splitlines() if "PushedFilters" in line]
    assert any("GreaterThanOrEqual(trans_id,004)" in line and "LessThanOrEqual(trans_id,007)" in line for line in pushed), pushed
    assert sorted(r["trans_id"] for r in ids.collect()) == ["004", "005", "006"]
    assert ids_in_range(ids, tonight.limit(0)).count() == 0


def test_holders_are_joined_after_the_windows(spark):
    # Above the join nothing needs a card's rows in one place, so a busy card can be divided.
    lines = _plan(q.fraud_report(spark, data_dir("sf0.001"))).splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line and "pr_key" in line)
    windows = [i for i, line in enumerate(lines) if "Window" in line and "_chunk" in line]
    assert windows and join < min(windows)


def test_shuffles_start_with_partitions_for_the_table(spark):
    key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = spark.conf.get(key, None)
    try:
        fit_partitions(spark, 100)
        assert spark.conf.get(key, None) == before
        fit_partitions(spark, 100 * ROWS_PER_PARTITION)
        assert spark.conf.get(key) == "100"
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)
