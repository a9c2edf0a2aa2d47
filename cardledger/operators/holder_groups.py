"""Groups of holders connected by shared cards, accounts, phones or passports.

A shared value joins its holders through the least of them, so a phone that thousands share
gives thousands of links, not all their pairs. Links are then drawn towards the least holder of
each group in alternating star steps; the number of steps grows with the logarithm of the
longest chain. Links go through tables on shared storage after every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.session import new_workspace


def shared_values(cards: DataFrame, accounts: DataFrame, clients: DataFrame) -> DataFrame:
    """``client_id, kind, value``: what any version of the histories ties to each holder.

    A phone counts by its last ten digits; shorter ones, and nulls, tie nobody. Ids that are in
    no holder version are left out.
    """
    owners = accounts.select("account_num", F.col("client").alias("client_id")).where("client_id IS NOT NULL").distinct()
    owners = owners.join(clients.select("client_id").distinct(), "client_id", "left_semi")
    used = cards.select(F.rtrim("card_num").alias("value"), "account_num").distinct()
    digits = F.regexp_replace("phone", "[^0-9]", "")
    ties = {
        "account": owners.withColumnRenamed("account_num", "value"),
        "card": used.join(owners, "account_num"),
        "phone": clients.where(F.length(digits) >= 10).withColumn("value", F.right(digits, F.lit(10))),
        "passport": clients.withColumn("value", F.col("passport_num")),
    }
    out = None
    for kind, rows in ties.items():
        part = rows.select("client_id", F.lit(kind).alias("kind"), "value").where("value IS NOT NULL")
        out = part if out is None else out.unionByName(part)
    return out.distinct()


def _saved(links: DataFrame) -> DataFrame:
    path = new_workspace(links.sparkSession, "holder-links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _drawn_to_least(links: DataFrame) -> DataFrame:
    """One step: link every holder's larger neighbours, then its smaller ones, to the least of them."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    links = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    smaller = links.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.withColumnRenamed("least", "b").union(smaller).distinct()


def linked_groups(ties: DataFrame) -> DataFrame:
    """``client_id, group_id`` of every holder that shares a value with another, directly or through others."""
    least = ties.groupBy("kind", "value").agg(F.min("client_id").alias("b"))
    links = _saved(ties.join(least, ["kind", "value"]).where("client_id <> b")
                   .select(F.col("client_id").alias("a"), "b").distinct())
    while True:
        # done once every holder has one link, to a holder that has none itself
        open_ends = links.groupBy("a").count().where("count > 1").select("a").union(
            links.join(links.select(F.col("a").alias("b")), "b", "left_semi").select("a"))
        if open_ends.isEmpty():
            break
        links = _saved(_drawn_to_least(links))
    return links.union(links.select("b", "b")).distinct().toDF("client_id", "group_id")


def with_events(groups: DataFrame, labelled: DataFrame) -> DataFrame:
    """Add each group's number of holders and of reported events (``labelled`` transactions)."""
    events = labelled.where("client_id IS NOT NULL").groupBy("client_id").agg(F.count(F.lit(1)).alias("own_events"))
    totals = groups.join(events, "client_id", "left").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("holders"), F.coalesce(F.sum("own_events"), F.lit(0)).alias("events"))
    return groups.join(totals, "group_id").select("client_id", "group_id", "holders", "events")
