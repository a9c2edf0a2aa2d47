"""How active a card was in the time up to each of its transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AMOUNT = "decimal(20,2)"
#: Types of what is added up per card and second.
MOMENT = {"count": "long", "rejects": "long", "amount": "decimal(30,2)", "paid": "long"}


def card_activity(tx: DataFrame) -> DataFrame:
    """Counts, rejects, amounts and terminals of the same card in the hour, day and week up to each transaction.

    ``tx`` holds each transaction once, with card and time. Transactions enter every window
    at their own time and leave it an hour, a day or a week later, so all figures are running
    sums over such moments. Transactions are added up per card and second first, and only then
    brought together by card: a card with any number of transactions sends no more rows than
    there are seconds. The moments of leaving are made where a card's rows already are.
    A terminal counts from each use to the next one there, or for a day.
    """
    ts = F.col("trans_date")
    zero = F.lit(0).cast(AMOUNT)
    paid, amount = F.col("amt").isNotNull().cast("long"), F.coalesce(F.col("amt").cast(AMOUNT), zero)
    one, rejected = F.lit(1).cast("long"), F.coalesce((F.col("oper_result") == "REJECT").cast("long"), F.lit(0).cast("long"))
    figures = {"count": one, "rejects": rejected, "amount": amount, "paid": paid}
    spans = {"1h": ("1 HOUR", ("count", "rejects")), "24h": ("1 DAY", ("count", "amount", "paid")),
             "7d": ("7 DAYS", ("count", "amount", "paid"))}
    windowed = {f"{n}_{w}": (n, w) for w, (_, names) in spans.items() for n in names}

    uses = tx.where(F.col("terminal").isNotNull()).select("card_num", "terminal", "trans_date").distinct()
    next_use = F.lead(ts).over(Window.partitionBy("card_num", "terminal").orderBy("trans_date"))
    until = F.least(next_use, ts + F.expr("INTERVAL 1 DAY"))
    turns = F.array(*[F.struct(at.alias("at"), F.lit(n).cast("long").alias("terminals_24h")) for at, n in ((ts, 1), (until, -1))])
    terminals = uses.select("card_num", turns.alias("turns")).select("card_num", F.inline("turns"))
    entries = tx.select("card_num", ts.alias("at"), *[v.alias(n) for n, v in figures.items()])
    by_card = (entries.unionByName(terminals, allowMissingColumns=True).groupBy("card_num", "at")
               .agg(*[F.sum(n).alias(n) for n in (*figures, "terminals_24h")]).repartition("card_num"))

    def moment(at: Column, sign: int, span: str | None) -> Column:
        """The figures that enter (``span`` is None: all windows) or leave one window at a time."""
        changes = [(F.col(n) * sign if span in (None, w) else F.lit(None)).cast(MOMENT[n]).alias(name)
                   for name, (n, w) in windowed.items()]
        return F.struct(at.alias("at"), *changes, (F.col("terminals_24h") if span is None else F.lit(None).cast("long")).alias("terminals_24h"),
                        (F.col("count").isNotNull() if span is None else F.lit(False)).alias("used"))

    entered = moment(F.col("at"), 1, None)
    left = [moment(F.col("at") + F.expr(f"INTERVAL {length}"), -1, w) for w, (length, _) in spans.items()]
    # seconds at which only a terminal's use ends have nothing that could leave later
    moments = F.when(F.col("count").isNotNull(), F.array(entered, *left)).otherwise(F.array(entered))
    names = [*windowed, "terminals_24h"]
    every = (by_card.select("card_num", moments.alias("moments")).select("card_num", F.inline("moments"))
             .groupBy("card_num", "at").agg(*[F.sum(n).alias(n) for n in names], F.max("used").alias("used")))
    so_far = Window.partitionBy("card_num").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = every.select("card_num", F.col("at").alias("trans_date"), "used",
                           *[F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in names]).where("used").drop("used")
    amounts = {f"amount_{w}": F.when(F.col(f"paid_{w}") > 0, F.col(f"amount_{w}").cast(AMOUNT)) for w in ("24h", "7d")}
    return (tx.select("trans_id", "card_num", "trans_date").join(running, ["card_num", "trans_date"]).withColumns(amounts)
            .select("trans_id", "card_num", "trans_date", "count_1h", "count_24h", "count_7d", "rejects_1h", "amount_24h", "amount_7d",
                    "terminals_24h"))
