"""Holders whose personal data was erased: blank columns, and the passport rule without a passport."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators.asof import asof_join, version_intervals

PERSONAL = ("last_name", "first_name", "patronymic", "date_of_birth", "passport_num", "phone")


def without_personal_data(clients: DataFrame, erased: DataFrame | None = None) -> DataFrame:
    """``clients`` with NULL personal data: all rows, or those whose ``client_id`` is in ``erased``."""
    if erased is None:
        hit, rows = F.lit(True), clients
    else:
        ids = erased.select("client_id").distinct().withColumn("_erased", F.lit(True))
        hit, rows = F.col("_erased").isNotNull(), clients.join(ids, "client_id", "left")
    return rows.select(*[F.when(~hit, F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in clients.columns])


def with_erased_holders(enriched: DataFrame, erased: DataFrame) -> DataFrame:
    """Enriched transactions whose erased holders keep their blacklist date but have no name.

    ``erased`` has ``client_id, effective_from, blacklist_entry_dt``, one row per erased
    version. Versions that came after the erasure count like the last erased one.
    """
    spans = version_intervals(erased.withColumn("deleted_flg", F.lit(0)), F.col("client_id"),
                              ["client_id", "blacklist_entry_dt"], "e_")
    return (asof_join(enriched, "client_id", "trans_date", spans, "e_")
            .withColumn("blacklist_entry_dt", F.coalesce("blacklist_entry_dt", "e_blacklist_entry_dt"))
            .withColumn("client_id", F.when(F.col("e_client_id").isNull(), F.col("client_id")))
            .select(*enriched.columns))
