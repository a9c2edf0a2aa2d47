"""The warehouse after a span of nightly runs, derived directly from its inputs.

``SpanRebuild`` answers "what do facts, histories, marks and the report look like
after the bootstrap and the runs of ``first_day .. last_day``?" without replaying
the nights one by one: every table is a closed-form function of the change logs
and drops, computed in a few shuffles. It serves backfills, audits, restores of a
lost warehouse (``Warehouse.restore``) and the checks of the incremental job.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.functions import FILE_MARK_START, business_date_of_file, date_literal, ts_literal
from cardledger.operators import fraud
from cardledger.operators.history import (
    TERMINAL_KEY,
    history_after_run,
    present_images,
    rebuild_dimension_history,
    rebuild_terminal_history,
    terminal_snapshots,
)
from cardledger.operators.source_state import DIMENSIONS, Dimension
from cardledger.operators.transactions import parse_transaction_lines, transaction_facts
from cardledger.plans.inputs import DropTables, business_span

SOURCES = ("cards", "accounts", "clients", "blacklist", "transactions")
HISTORY_KEYS = {"cards": "card_num", "accounts": "account_num", "clients": "client_id",
                "terminals": TERMINAL_KEY}


def calendar(spark: SparkSession, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """One row per business day of the span (bounded by the calendar)."""
    n = (last_day - first_day).days + 1
    return spark.range(n).select(F.date_add(date_literal(first_day), F.col("id").cast("int"))
                                 .alias("business_date"))


class SpanRebuild:
    def __init__(self, spark: SparkSession, tables: DropTables, first_day: dt.date | None = None,
                 last_day: dt.date | None = None):
        self.spark = spark
        self.tables = tables
        if first_day is None or last_day is None:
            lo, hi = business_span(tables)
            first_day, last_day = first_day or lo, last_day or hi
        self.first_day, self.last_day = first_day, last_day
        self.n_runs = (last_day - first_day).days + 1
        self._histories: dict[tuple[str, bool], DataFrame] = {}

    # ----------------------------------------------------------------- inputs
    @cached_property
    def lines(self) -> DataFrame:
        """Parsed transaction lines of the span's files (repeats kept).

        Lines of a file whose name carries no day are kept; they belong to no night.
        """
        lines = parse_transaction_lines(self.tables.transactions)
        day = F.col("business_date")
        return lines.where(day.isNull() | (day <= date_literal(self.last_day)))

    @cached_property
    def facts(self) -> DataFrame:
        return transaction_facts(self.lines.where(F.col("business_date").isNotNull()))

    def run_index(self, day: dt.date) -> int:
        return (day - self.first_day).days + 1

    # --------------------------------------------------------------- histories
    def _memo(self, key: tuple[str, bool], build) -> DataFrame:
        # Histories are dimension-sized and read by several steps: keep them cached.
        if key not in self._histories:
            self._histories[key] = build().cache()
        return self._histories[key]

    def release(self) -> None:
        """Drop the cached histories."""
        for df in self._histories.values():
            df.unpersist()
        self._histories.clear()

    def dimension_history(self, dim: Dimension) -> DataFrame:
        log = {"cards": self.tables.cards, "accounts": self.tables.accounts,
               "clients": self.tables.clients}[dim.source]
        return self._memo((dim.source, True), lambda: rebuild_dimension_history(
            log, dim, self.first_day, self.last_day))

    @cached_property
    def terminal_snapshots(self) -> DataFrame:
        return terminal_snapshots(self.tables.terminals)

    def terminal_history(self, track_changes: bool = True) -> DataFrame:
        return self._memo(("terminals", track_changes), lambda: rebuild_terminal_history(
            self.terminal_snapshots, self.first_day, self.last_day, track_changes))

    def history(self, source: str) -> DataFrame:
        if source == "terminals":
            return self.terminal_history()
        return self.dimension_history({d.source: d for d in DIMENSIONS}[source])

    def history_after(self, source: str, day: dt.date) -> DataFrame:
        return history_after_run(self.history(source), HISTORY_KEYS[source], day)

    # ------------------------------------------------------------- blacklist
    @cached_property
    def blacklist_loads(self) -> DataFrame:
        """Blacklist pairs each night loads: entry_dt after the mark the previous night left.

        Columns: passport_num, entry_dt, business_date (the night that loaded it).
        """
        bl = self.tables.blacklist.select(
            "passport_num", "entry_dt", business_date_of_file("file_name").alias("business_date")
        ).where(F.col("business_date") <= date_literal(self.last_day)).distinct()
        # Mark before each file day: greatest entry_dt of all earlier files.
        per_day = bl.groupBy("business_date").agg(F.max("entry_dt").alias("_day_max"))
        w = Window.orderBy("business_date").rowsBetween(Window.unboundedPreceding, -1)
        marks = per_day.withColumn("_mark_before", F.max("_day_max").over(w)).select(
            "business_date", "_mark_before")
        floor = F.lit(FILE_MARK_START.date())
        return (
            bl.join(F.broadcast(marks), "business_date")
            .where(F.col("entry_dt") > F.coalesce(F.col("_mark_before"), floor))
            .select("passport_num", "entry_dt", "business_date")
        )

    def blacklist_facts(self, through: dt.date | None = None) -> DataFrame:
        loads = self.blacklist_loads
        if through is not None:
            loads = loads.where(F.col("business_date") <= date_literal(through))
        return loads.select("passport_num", "entry_dt")

    # -------------------------------------------------------------- watermarks
    def dimension_marks(self, dim: Dimension) -> DataFrame:
        """Mark of a dimension after each run: greatest change time staged so far.

        Columns: run (0 = bootstrap .. n_runs), last_update_dt (NULL while empty).
        """
        log = {"cards": self.tables.cards, "accounts": self.tables.accounts,
               "clients": self.tables.clients}[dim.source]
        present = present_images(log, dim, self.first_day, self.last_day)
        per_run = present.groupBy(F.col("run_first").alias("run")).agg(
            F.max("change_dt").alias("_m"))
        runs = self.spark.range(self.n_runs + 1).select(F.col("id").cast("int").alias("run"))
        w = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, 0)
        return (
            runs.join(F.broadcast(per_run), "run", "left")
            .select("run", F.max("_m").over(w).alias("last_update_dt"))
        )

    def bootstrap_marks(self) -> DataFrame:
        """Marks after the bootstrap: dimensions from their histories, files at 1900-01-01."""
        parts = [
            self.dimension_marks(d).where(F.col("run") == 0)
            .select(F.lit(d.source).alias("source"), "last_update_dt")
            for d in DIMENSIONS
        ]
        files = self.spark.createDataFrame(
            [("blacklist", FILE_MARK_START), ("transactions", FILE_MARK_START)],
            "source string, last_update_dt timestamp_ntz")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.unionByName(files)

    def watermark_history(self) -> DataFrame:
        """Marks of every source after each business day of the span."""
        cal = calendar(self.spark, self.first_day, self.last_day)
        run = F.datediff("business_date", date_literal(self.first_day)) + 1
        dims = [
            cal.withColumn("run", run.cast("int"))
            .join(F.broadcast(self.dimension_marks(d)), "run")
            .select("business_date", F.lit(d.source).alias("source"), "last_update_dt")
            for d in DIMENSIONS
        ]
        w = Window.orderBy("business_date").rowsBetween(Window.unboundedPreceding, 0)
        bl = self.tables.blacklist.select(
            business_date_of_file("file_name").alias("business_date"), "entry_dt"
        ).groupBy("business_date").agg(F.max(F.to_timestamp_ntz(F.col("entry_dt"))).alias("_m"))
        tx = self.lines.where(F.col("trans_date").isNotNull()).groupBy("business_date").agg(
            F.max("trans_date").alias("_m"))
        files = []
        for name, per_day in (("blacklist", bl), ("transactions", tx)):
            files.append(
                cal.join(F.broadcast(per_day), "business_date", "left")
                .select("business_date", F.lit(name).alias("source"),
                        F.coalesce(F.max("_m").over(w), ts_literal(FILE_MARK_START))
                        .alias("last_update_dt"))
            )
        out = dims[0]
        for p in dims[1:] + files:
            out = out.unionByName(p)
        return out

    def marks_after(self, day: dt.date | None) -> dict[str, dt.datetime | None]:
        """Marks after the run of ``day`` (``None`` or the bootstrap label: bootstrap)."""
        if day is None or day < self.first_day:
            rows = self.bootstrap_marks().collect()
        else:
            rows = self.watermark_history().where(
                F.col("business_date") == date_literal(day)).collect()
        return {r["source"]: r["last_update_dt"] for r in rows}

    def staged_row_counts(self) -> DataFrame:
        """Rows each source stages on each night; zero where nothing is staged."""
        cal = calendar(self.spark, self.first_day, self.last_day)
        parts = []
        for d in DIMENSIONS:
            log = {"cards": self.tables.cards, "accounts": self.tables.accounts,
                   "clients": self.tables.clients}[d.source]
            staged = present_images(log, d, self.first_day, self.last_day).where(
                F.col("run_first") >= 1).groupBy(
                F.date_add(date_literal(self.first_day), F.col("run_first") - 1)
                .alias("business_date")).agg(F.count(F.lit(1)).alias("staged"))
            parts.append((d.source, staged))
        tx = self.lines.groupBy("business_date").agg(F.count(F.lit(1)).alias("staged"))
        term = self.tables.terminals.groupBy(
            business_date_of_file("file_name").alias("business_date")).agg(
            F.count(F.lit(1)).alias("staged"))
        bl = self.blacklist_loads.groupBy("business_date").agg(F.count(F.lit(1)).alias("staged"))
        parts += [("transactions", tx), ("terminals", term), ("blacklist", bl)]
        out = None
        for name, counts in parts:
            p = cal.join(F.broadcast(counts), "business_date", "left").select(
                "business_date", F.lit(name).alias("source"),
                F.coalesce(F.col("staged"), F.lit(0)).cast("bigint").alias("staged"))
            out = p if out is None else out.unionByName(p)
        return out

    # ------------------------------------------------------------------ report
    def profile(self, day: dt.date | None = None) -> DataFrame:
        if day is None:
            return fraud.card_profile(self.history("cards"), self.history("accounts"),
                                      self.history("clients"))
        return fraud.card_profile(self.history_after("cards", day),
                                  self.history_after("accounts", day),
                                  self.history_after("clients", day))

    def _known(self, day: dt.date | None = None) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
        """Timed transactions, card profile, terminals and blacklist: all, or as loaded after the run of ``day``."""
        tx = self.facts.where(F.col("trans_date").isNotNull())
        if day is None:
            return tx, self.profile(), self.terminal_history(), fraud.blacklist_first_entries(self.tables.blacklist)
        return (tx.where(F.col("business_date") <= date_literal(day)), self.profile(day),
                self.history_after("terminals", day), fraud.blacklist_first_entries(self.blacklist_facts(day)))

    def enriched(self) -> DataFrame:
        """Every transaction with a known time, with the data in force at that time."""
        return fraud.enrich_transactions(*self._known())

    def neighboured(self) -> DataFrame:
        """Enriched transactions of known cards with their card's neighbours."""
        return fraud.neighboured_transactions(*self._known())

    def enriched_as_loaded(self, day: dt.date) -> DataFrame:
        """Enriched transactions as the warehouse holds them after the run of ``day``."""
        return fraud.enrich_transactions(*self._known(day))

    def report(self, report_dt: dt.date) -> DataFrame:
        return fraud.report_rows(fraud.classify(self.neighboured()), report_dt)

    def report_as_loaded(self, day: dt.date, report_dt: dt.date, keys: bool = False) -> DataFrame:
        return fraud.report_rows(fraud.classify(fraud.neighboured_transactions(*self._known(day))), report_dt, keys)
